"""Machine learning jobs trained on colony records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth

from cagebook.functions.genotypes import COUNT_COLUMNS
from cagebook.operators import models
from cagebook.operators.clustering import cluster_by_counts, summarize_clusters
from cagebook.operators.genotypes import filter_complete_counts
from cagebook.plans.inputs import read_all_animals, read_all_records, read_live_animals
from cagebook.sinks.output import Output
from cagebook.sinks.scratch import materialize
from cagebook.sources.tables import read_table


def predict_offspring_active(
    spark: SparkSession,
    source: str,
    out: Output | None = None,
    *,
    learn_before: date = date(2021, 1, 1),
) -> DataFrame:
    """Predict offspring active counts from their parents' counts.

    Trains on litters born before ``learn_before`` and predicts for the rest. Writes the
    predictions and their error metrics, which indicate how predictable the outcome of a cross is.
    """
    examples_df = materialize(
        models.build_inheritance_examples(
            read_all_animals(spark, source), read_all_records(spark, source)
        )
    )
    is_train = col("birth_date") < learn_before
    scored_df = models.predict_active_count(
        examples_df.filter(is_train), examples_df.filter(~is_train)
    )
    predictions_df = scored_df.drop("birth_date")
    if out:
        out.table("offspring_predictions", predictions_df)
        out.report(
            "offspring_prediction_error",
            models.compute_regression_metrics(predictions_df),
        )
    return predictions_df


def predict_surplus(
    spark: SparkSession, source: str, out: Output | None = None
) -> DataFrame:
    """Score how likely held-out animals are to be marked surplus from sex, age and active count.

    Animals born on a day of the month divisible by four form the test set, which keeps each litter
    in one split; the rest form the training set. Writes the scores and their ROC AUC.
    """
    examples_df = models.build_surplus_examples(read_live_animals(spark, source))
    is_held_out = dayofmonth("birth_date") % 4 == 0
    scored_df = models.score_surplus(
        examples_df.filter(~is_held_out), examples_df.filter(is_held_out)
    )
    scores_df = scored_df.select("row_id", "surplus", "score")
    if out:
        scores_df = out.table("surplus_scores", scores_df)
        out.report("surplus_score_quality", models.compute_roc_auc(scores_df))
    return scores_df


def cluster_genotypes(
    spark: SparkSession, source: str, out: Output | None = None, *, clusters: int = 5
) -> DataFrame:
    """Cluster animals with complete genotype counts, to help identify outliers within a lineage.

    Writes the cluster assignments and each cluster's size and mean counts.
    """
    counts_df = filter_complete_counts(read_table(spark, source, "roster"))
    clustered_df = cluster_by_counts(
        counts_df.select("row_id", "lineage", *COUNT_COLUMNS), clusters
    )
    if out:
        clustered_df = out.table("genotype_clusters", clustered_df)
        out.report(
            "genotype_profiles", summarize_clusters(clustered_df).sort("cluster_no")
        )
    return clustered_df
