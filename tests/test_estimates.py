"""Test approximate aggregations and models against exact values and NumPy reference fits."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when

from cagebook.functions.genotypes import COUNT_COLUMNS
from cagebook.operators import models
from cagebook.operators.clustering import cluster_by_counts
from tests import by_hand
from tests.by_hand import clean_tag, group_by, parse_date
from tests.helpers import bag, collect_dicts, create_df


def test_inventory_estimates_are_within_tolerance(run, tables):
    records = tables["roster"] + tables["roster_archive"]
    by_lineage = group_by(
        records, lambda row: "NA" if row["lineage"] is None else row["lineage"]
    )
    groups = {("lineage", lineage): rows for lineage, rows in by_lineage.items()}
    groups["all", "*"] = records
    actual = {
        (row["level"], row["lineage"]): row
        for row in run("approx_colony_inventory").rows
    }
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        tags = {clean_tag(row["tag"]) for row in rows}
        cages = {row["cage"] for row in rows}
        assert actual[key]["sheet_rows"] == len(rows)
        assert actual[key]["animals"] == pytest.approx(len(tags - {None}), rel=0.03)
        assert actual[key]["cages"] == pytest.approx(len(cages - {None}), rel=0.03)


def test_lifespan_quantiles_are_within_one_rank_of_exact(run, tables):
    lifespans = [
        (row["lineage"], (death_date - birth_date).days)
        for row in tables["roster"] + tables["roster_archive"]
        if (birth_date := parse_date(row["dob"]))
        and (death_date := parse_date(row["dod"]))
        if birth_date <= death_date and row["lineage"] is not None
    ]
    actual = {row["lineage"]: row for row in run("approx_lifespan_quantiles").rows}
    assert actual.keys() == group_by(lifespans, 0).keys()
    for lineage, group in group_by(lifespans, 0).items():
        days = sorted(lifespan for _, lifespan in group)
        assert actual[lineage]["deaths"] == len(days)
        for percentile in (25, 50, 75, 95):
            estimate = actual[lineage][f"p{percentile}"]
            ranks = [
                rank for rank, lifespan in enumerate(days, 1) if lifespan == estimate
            ]
            assert min(abs(rank - len(days) * percentile / 100) for rank in ranks) <= 1


def test_offspring_prediction_matches_least_squares_fit_on_earlier_litters(run, tables):
    def filter_valid_genotypes(rows):
        return [row for row in rows if by_hand.counts(row["genotype"])[1]]

    max_active_by_tag = {}
    for row in filter_valid_genotypes(tables["roster"] + tables["roster_archive"]):
        tag = clean_tag(row["tag"])
        max_active_by_tag[tag] = max(
            max_active_by_tag.get(tag, 0), by_hand.count_active_alleles(row["genotype"])
        )
    train_rows, test_rows = [], []
    for row in filter_valid_genotypes(tables["roster"]):
        parent_tags = [
            clean_tag((row[column] or "").split("/")[0])
            for column in ("father", "mother")
        ]
        if (birth_date := parse_date(row["dob"])) and all(
            tag and tag in max_active_by_tag for tag in parent_tags
        ):
            example = (
                row["row_id"],
                *map(max_active_by_tag.get, parent_tags),
                by_hand.count_active_alleles(row["genotype"]),
            )
            (train_rows if birth_date < date(2021, 1, 1) else test_rows).append(example)
    weights = np.linalg.lstsq(
        [(1, *row[1:3]) for row in train_rows], [row[3] for row in train_rows]
    )[0]

    job = run("predict_offspring_active")
    assert bag(job.result.drop_columns("predicted").to_pylist()) == bag(test_rows)
    for row in job.rows:
        features = (1, row["father_active"], row["mother_active"])
        assert row["predicted"] == pytest.approx(weights @ features)
    expected_rmse = np.sqrt(
        np.mean([(row["predicted"] - row["actual"]) ** 2 for row in job.rows])
    )
    reported_rmse = job.report("offspring_prediction_error")[0][
        "root_mean_squared_error"
    ]
    assert float(reported_rmse) == pytest.approx(expected_rmse)


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_surplus_scores_match_logistic_regression_fit_on_training_rows_only(
    run, tables
):
    rows = [
        row for row in by_hand.filter_living(tables["roster"]) if parse_date(row["dob"])
    ]
    birth_dates = [parse_date(row["dob"]) for row in rows]
    features = np.array(
        [
            (
                1,
                row["sex"] in ("M", "m"),
                (birth_date - birth_dates[0]).days,
                by_hand.count_active_alleles(row["genotype"]),
            )
            for row, birth_date in zip(rows, birth_dates)
        ]
    )
    labels = np.array([by_hand.is_surplus(row) for row in rows])
    test_mask = np.array([birth_date.day % 4 == 0 for birth_date in birth_dates])
    weights = np.zeros(4)
    train_features = features[~test_mask]
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-train_features @ weights))
        hessian = (
            train_features.T * (probabilities * (1 - probabilities)) @ train_features
        )
        weights += np.linalg.solve(
            hessian, train_features.T @ (labels[~test_mask] - probabilities)
        )
    expected = 1 / (1 + np.exp(-features[test_mask] @ weights))

    job = run("predict_surplus")
    predictions_by_id = {row["row_id"]: row for row in job.rows}
    ordered_predictions = [
        predictions_by_id.pop(row["row_id"])
        for row, is_test in zip(rows, test_mask)
        if is_test
    ]
    assert not predictions_by_id
    assert [row["surplus"] for row in ordered_predictions] == list(labels[test_mask])
    assert [row["score"] for row in ordered_predictions] == pytest.approx(
        expected, abs=1e-3
    )
    reported_auc = float(job.report("surplus_score_quality")[0]["area_under_roc"])
    assert reported_auc == pytest.approx(
        area_under_roc(expected, labels[test_mask]), abs=1e-3
    )


def compute_centroids(
    points: np.ndarray, cluster_ids: np.ndarray, weights: np.ndarray
) -> dict:
    return {
        n: np.average(points[cluster_ids == n], 0, weights[cluster_ids == n])
        for n in set(cluster_ids)
    }


def compute_inertia(
    points: np.ndarray, cluster_ids: np.ndarray, weights: np.ndarray | None = None
) -> float:
    weights = np.ones(len(points)) if weights is None else weights
    centroids = compute_centroids(points, cluster_ids, weights)
    return weights @ (
        (points - [centroids[cluster_id] for cluster_id in cluster_ids]) ** 2
    ).sum(axis=1)


def compute_best_kmeans_inertia(points: np.ndarray, weights: np.ndarray) -> float:
    best_inertia = np.inf
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(
            points, 5, False, weights / weights.sum()
        )
        for _ in range(50):
            cluster_ids = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                list(compute_centroids(points, cluster_ids, weights).values())
            )
        best_inertia = min(best_inertia, compute_inertia(points, cluster_ids, weights))
    return best_inertia


def test_cluster_inertia_is_close_to_best_of_ten_kmeans_restarts(run, tables):
    job = run("cluster_genotypes")
    valid_row_ids = {
        row["row_id"] for row in tables["roster"] if by_hand.counts(row["genotype"])[1]
    }
    assert sorted(row["row_id"] for row in job.rows) == sorted(valid_row_ids)
    points = np.array(
        [[row[name] for name in COUNT_COLUMNS] for row in job.rows], float
    )
    cluster_ids = np.array([row["cluster_no"] for row in job.rows])

    assert compute_inertia(points, cluster_ids) <= 1.1 * compute_best_kmeans_inertia(
        points, np.ones(len(points))
    )
    cluster_sizes = [int(row["animals"]) for row in job.report("genotype_profiles")]
    assert cluster_sizes == list(np.bincount(cluster_ids))


def test_well_separated_profiles_form_distinct_clusters(spark):
    profile = col("id") % 3
    count_cols = [
        (profile * 500 + pmod(F.hash("id", lit(n)), 40)).alias(n) for n in COUNT_COLUMNS
    ]
    counts_df = spark.range(3000).select(profile.alias("profile"), *count_cols)
    clustered_df = cluster_by_counts(counts_df, 3).select("profile", "cluster_no")
    assert bag(clustered_df) == {(0, 0): 1000, (1, 1): 1000, (2, 2): 1000}


def test_clustering_separates_adjacent_frequent_genotypes_in_skewed_data(spark):
    # Every genotype with counts up to 10 occurs once, plus two million rows for each of five adjacent ones.
    genotype_code = when(col("id") < 11**4, col("id")).otherwise(
        11**4 // 2 - 2 + col("id") % 5
    )
    count_cols = [
        (floor(genotype_code / 11**n) % 11).alias(name)
        for n, name in enumerate(COUNT_COLUMNS)
    ]
    clustered_df = cluster_by_counts(spark.range(11**4 + 10**7).select(count_cols), 5)
    actual = np.array(
        clustered_df.groupBy(*COUNT_COLUMNS, "cluster_no").count().collect(), float
    )
    points = actual[:, :4]
    cluster_ids = actual[:, 4]
    weights = actual[:, 5]
    assert len(points) == 11**4
    assert compute_inertia(
        points, cluster_ids, weights
    ) <= 1.1 * compute_best_kmeans_inertia(points, weights)


@pytest.mark.parametrize("examples", [0, 1, 3])
def test_models_handle_insufficient_training_data(spark, examples):
    columns = [
        *models.PARENT_FEATURES,
        "actual",
        *models.SURPLUS_FEATURES,
        "surplus",
        *COUNT_COLUMNS,
    ]
    df = create_df(
        spark,
        ", ".join(f"{name} bigint" for name in columns),
        [(1,) * len(columns)] * 3,
    )
    train_df = df.limit(examples)
    assert collect_dicts(models.predict_active_count(train_df, df))[0][
        "predicted"
    ] == pytest.approx(1)
    assert 0.5 <= collect_dicts(models.score_surplus(train_df, df))[0]["score"] <= 1
    assert bag(cluster_by_counts(train_df, 5).select("cluster_no")) == bag(
        [(0,)] * examples
    )
