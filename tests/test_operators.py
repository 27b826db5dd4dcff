"""Tests for the general-purpose operators, including on skewed inputs with one hot key."""

import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    floor,
    last_day,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from cagebook.operators import summaries
from cagebook.operators.cages import check_consecutive_tags
from cagebook.operators.census import MAX_PERIODS, pivot_periods
from cagebook.operators.genotypes import compute_weighted_histogram
from cagebook.operators.joins import semi_join, anti_join, skew_join, with_group_totals
from cagebook.operators.quality import suggest_spellings
from cagebook.operators.ranking import add_row_numbers, parse_sort_keys, get_top_n_rows
from tests.by_hand import group_by
from tests.helpers import bag, collect_dicts, create_df

NUM_ROWS = 60_000
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has two thirds of the rows and other keys have a few each."""
    id_col = col("id")
    return spark.range(NUM_ROWS, numPartitions=8).select(
        id_col.alias("row_id"),
        when(id_col % 3 > 0, 0).otherwise(floor(id_col / 12)).alias("key"),
        when(id_col % 11 > 0, id_col * 7919 % 101).alias("value"),
    )


def get_max_partition_fraction(df) -> float:
    partition_counts = df.groupBy(spark_partition_id()).count().collect()
    return max(row["count"] for row in partition_counts) / NUM_ROWS


def test_group_totals_match_window_without_partition_skew(skewed, configured):
    with configured(CLUSTER_LIKE_CONF):
        totals_df = with_group_totals(skewed, ["key"], total=F.sum("value"))
        expected_df = skewed.withColumn(
            "total", F.sum("value").over(Window.partitionBy("key"))
        )
        assert bag(totals_df) == bag(expected_df)
        assert get_max_partition_fraction(totals_df) < 0.2


def test_skew_join_splits_hot_key_between_two_aggregations(skewed, configured, capsys):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(CLUSTER_LIKE_CONF | small_partition_conf):
        joined = skew_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
        aggregated = joined.groupBy("key").agg(F.max("count"), F.max("row_id"))
        aggregated.collect()
        aggregated.explain()
    assert "skew=true" in capsys.readouterr().out


def test_skew_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="key"):
        skew_join(skewed, skewed.select(col("key").cast("int")), ["key"])


def test_null_keys_never_match(spark):
    df = create_df(spark, "tag string", [("1",), ("1",), ("2",), (None,)])
    keys_df = create_df(spark, "tag string", [("1",), ("1",), (None,)])
    assert bag(semi_join(df, keys_df)) == bag([("1",), ("1",)])
    assert bag(anti_join(df, keys_df)) == bag([("2",), (None,)])


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_match_window_without_partition_skew(skewed, configured, within):
    order = ["-value", "row_id"]
    with configured(CLUSTER_LIKE_CONF | {"spark.sql.files.maxPartitionBytes": "64k"}):
        numbered = add_row_numbers(skewed, order, within=within)
        rank = row_number().over(
            Window.partitionBy(*within).orderBy(parse_sort_keys(order))
        )
        assert bag(numbered) == bag(skewed.withColumn("rank_no", rank))
        assert get_max_partition_fraction(numbered) < 0.2


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    top_df = get_top_n_rows(skewed, ["-row_id"], 2, within=["key"])
    top_df.explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]
    assert bag(top_df.filter("key = 0").select("rank_no", "row_id")) == bag(
        [(1, 59999), (2, 59998)]
    )


def test_summarize_supports_all_aggregates(spark):
    df = create_df(
        spark,
        "row_id bigint, cage string, color string, weight double",
        [(900, "a", "black", 4.0), (1, "a", "white", None), (5, "a", None, 1.0)]
        + [(7000, "a", "white", None), (2, None, "grey", 9.0)],
    )
    aggs = {
        "size": summaries.count_where(),
        "weighed": summaries.count_non_null("weight"),
        "mean": summaries.mean("weight"),
        "least": summaries.min_value("weight"),
        "most": summaries.max_value("color"),
        "first": summaries.first_non_null("weight"),
        "last": summaries.last_non_null("weight"),
    }
    expected = ("a", 4, 2, 2.5, 1.0, "white", 1.0, 4.0)
    assert bag(summaries.summarize(df, ["cage"], **aggs)) == bag([expected])
    distinct_aggs = {
        "colors": summaries.distinct_list("color"),
        "kinds": summaries.distinct_count("color"),
    }
    summary_df = summaries.summarize(df, ["cage"], **aggs, **distinct_aggs)
    assert bag(summary_df) == bag([(*expected, "white|-|black", 2)])


def test_consecutive_tag_check_on_all_short_sequences(spark):
    values = ["1", "2", "3", "03", "4", "2.0", None]
    sequences = [
        tags for length in range(1, 5) for tags in product(values, repeat=length)
    ]
    rows = [
        (cage, n, tag)
        for cage, tags in enumerate(sequences)
        for n, tag in enumerate(tags)
    ]
    df = create_df(spark, "cage int, row_id int, tag_clean string", rows)
    actual = check_consecutive_tags(df, ["cage"])

    def is_consecutive(prev_tag, next_tag):
        are_numeric = all(tag and tag.isdigit() for tag in (prev_tag, next_tag))
        return are_numeric and int(next_tag) - int(prev_tag) == 1

    assert bag(actual) == bag(
        (cage, len(tags), all(map(is_consecutive, tags, tags[1:])))
        for cage, tags in enumerate(sequences)
    )


def test_spelling_suggestions_match_brute_force_comparison(spark):
    rng = random.Random(2)
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab:1", repeat=length)
    ]
    counts = {word: rng.choice([1, 1, 1, 2, 10, 20]) for word in rng.sample(words, 120)}
    df = create_df(
        spark,
        "lineage string",
        [(word,) for word, n in counts.items() for _ in range(n)],
    )

    def is_within_one_edit(a, b):
        shorter, longer = sorted([a, b], key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    similar_pairs = [(a, b) for a in counts for b in counts if is_within_one_edit(a, b)]
    candidate_pairs = [(a, b) for a, b in similar_pairs if counts[b] >= 10 * counts[a]]
    expected = {
        word: min((-counts[candidate], candidate) for _, candidate in group)[1]
        for word, group in group_by(candidate_pairs, 0).items()
    }
    actual = collect_dicts(suggest_spellings(df, "lineage"))
    assert {row["lineage"]: row["suggestion"] for row in actual} == expected


def test_histogram_of_single_value_has_one_bin(spark):
    df = create_df(
        spark, "x bigint, kind string, amount bigint", [(5, "e", 2), (5, "e", 3)]
    )
    assert bag(compute_weighted_histogram(df, "x", "kind", "amount")) == bag(
        [(0, "e", 5.0, 5.0, 2, 5)]
    )


def test_pivot_merges_periods_over_the_limit_into_one_column(spark):
    months = last_day(add_months(lit("1000-01-01"), col("id").cast("int")))
    births = spark.range(12_000).select(
        lit("a").alias("lineage"), months.alias("month_end"), lit(1).alias("animals")
    )
    pivoted = pivot_periods(
        births.withColumn("total", lit(12_000)), ["lineage"], "month_end"
    )
    assert pivoted.first()[-3:] == (1, 12_000 - MAX_PERIODS, 12_000)
