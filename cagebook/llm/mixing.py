"""Mix sources to target weights on a low-discrepancy schedule, using DataFrame operations only.

Each source's documents are shuffled once per epoch and split into blocks of equal word count. The
mix is a sequence of slots that hold one block each. A slot's van der Corput point (its bit-reversed
index) falls into one source's interval of the cumulative weights, and the n-th slot assigned to a
source gets that source's n-th block. The points cover every interval evenly, so any contiguous
range of slots has nearly the same proportions as the whole mix.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    lpad,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    reverse,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cagebook.functions.text import ColumnOrName
from cagebook.llm import documents
from cagebook.llm.documents import KEY_COLUMNS
from cagebook.operators.joins import skew_join
from cagebook.sinks.scratch import materialize

# The range join of points to intervals runs as an equi-join on cells of 2**10 points.
_CELL_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources. All sizes are word counts.

    ``weights`` is either a mapping by source, where missing sources have weight 0, or a sequence
    cycled over the sources in code point order, null last. A budget of ``volume`` times the corpus
    size is allocated by weight. Each source is capped at ``max_epochs`` times its own size, and the
    excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0:
            raise ValueError(
                "weights are needed, and neither they nor the volume may be negative"
            )
        if self.max_epochs < 1 or self.block_words < 1:
            raise ValueError("max_epochs and block_words must be at least 1")


class MixPlan(NamedTuple):
    """The per-document allocations and slot schedule of a mix.

    ``shares`` has one row per input row: doc_id, source, size, source_size, the source's target,
    and the number of words ``taken`` from the document, including repeats.

    ``schedule`` has one row per document segment in a slot: the ``slot`` (increasing but not
    consecutive), the ``offset`` within it, doc_id, source, epoch, ``first_word`` and ``n_words``.
    """

    shares: DataFrame
    schedule: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Schedule documents so that each source contributes its target, rounded to a whole word.

    Null is treated as a regular source. Null or empty text has size 0 and is never scheduled, and
    long text spans multiple slots. Duplicate rows and rows without an id are mixed individually.
    Other columns are ignored, and empty input gives an empty mix. The result depends only on the
    rows and the seed, not on row order or partitioning.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            *documents.key("source"),
            col("source").cast("string").alias("source"),
            xxhash64("source").alias("source_key"),
            documents.word_count(documents.text()).alias("size"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    sources = materialize(_compute_source_targets(doc_sizes, config))
    docs_with_targets = skew_join(doc_sizes, sources.drop("source"), ["source_key"])
    schedule = _blocks(docs_with_targets, config).join(
        _assign_slots(sources), ["source_key", "block"]
    )

    scheduled_words = schedule.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    shares = docs_with_targets.join(scheduled_words, "row_no", "left").fillna(
        0, "taken"
    )
    return MixPlan(
        shares.select("doc_id", "source", "size", "source_size", "target", "taken"),
        schedule.drop("source_key", "block"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return full rows in ``plan_mix`` order, once for each epoch that samples them.

    Text is never truncated. A document that crosses its source's target is included or dropped
    whole, whichever ends closer to the target, and is included on a tie.
    """
    doc_epochs = (
        plan_mix(docs, config)
        .schedule.groupBy("row_no", "epoch", "size", *KEY_COLUMNS)
        .agg(
            F.min(struct("slot", "offset")).alias("place"),
            F.sum("n_words").alias("n_words"),
        )
        .filter(2 * col("n_words") >= col("size"))
    )
    scheduled_docs = skew_join(
        documents.deduplicate_by_doc_key(docs, "source"), doc_epochs, KEY_COLUMNS
    )
    return scheduled_docs.orderBy("place.slot", "place.offset").select("doc.*")


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target and its interval of ``n_blocks`` points from ``first_point``.

    The unpartitioned windows only see one row per source. The sources that hit their cap are those
    with the lowest capacity per unit of weight, so a single pass in that order is equivalent to
    redistributing the excess iteratively.
    """
    by_name = Window.orderBy(asc_nulls_last("source"))
    all_sources = by_name.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = col("weight")
    capacity = col("source_size") * config.max_epochs
    by_capacity_ratio = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    # Words per unit of weight, assuming that exactly the preceding sources are capped.
    rate = try_divide(
        col("volume") - _exclusive_running_sum(capacity, by_capacity_ratio),
        col("all_weight") - _exclusive_running_sum(weight, by_capacity_ratio),
    )
    target = least(capacity, weight * coalesce(F.max("rate").over(all_sources), lit(0)))
    return (
        doc_sizes.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_docs"))
        .withColumn(
            "weight", _get_source_weight(config, row_number().over(by_name) - 1)
        )
        .withColumn(
            "volume", F.sum("source_size").over(all_sources) * float(config.volume)
        )
        .withColumn("all_weight", F.sum(weight).over(all_sources))
        .withColumn("rate", when(weight > 0, rate))
        .withColumn("target", target)
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("n_blocks", ceil(col("quota") / config.block_words))
        .withColumn("first_point", _exclusive_running_sum("n_blocks", by_name))
        .drop("weight", "volume", "all_weight", "rate")
    )


def _get_source_weight(config: MixConfig, source_index: Column) -> Column:
    if isinstance(config.weights, Mapping):
        named_weights = {
            name: float(w) for name, w in config.weights.items() if name is not None
        }
        names = lit(list(named_weights)).cast("array<string>")
        weight_map = map_from_arrays(
            names, lit(list(named_weights.values())).cast("array<double>")
        )
        null_source_weight = when(
            col("source").isNull(), float(config.weights.get(None, 0))
        )
        return coalesce(
            null_source_weight, try_element_at(weight_map, col("source")), lit(0.0)
        )
    return lit([float(w) for w in config.weights])[source_index % len(config.weights)]


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    Bit reversal permutes the integers below a power of two, so each interval gets exactly as many
    slots as it has points. Slots whose point lies beyond the last interval are unused.
    """
    n_points = sources.agg(F.sum("n_blocks")).first()[0] or 1
    n_bits = max(1, (n_points - 1).bit_length())
    point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("bigint")
    points = sources.sparkSession.range(1 << n_bits).select(
        col("id").alias("slot"), point.alias("point")
    )

    first_point = col("first_point")
    last_point = col("first_point") + col("n_blocks") - 1
    cells = sequence(
        shiftright(first_point, _CELL_BITS), shiftright(last_point, _CELL_BITS)
    )
    intervals = sources.filter(col("n_blocks") > 0).withColumn("cell", explode(cells))
    slots = (
        points.withColumn("cell", shiftright("point", _CELL_BITS))
        .join(intervals.hint("merge"), "cell")
        .filter(col("point").between(first_point, last_point))
        .select("source_key", "slot", shiftright("slot", n_bits // 2).alias("bucket"))
    )
    ranked = _with_running_sum(slots, "block", lit(1), ["bucket"], ["slot"])
    return ranked.select("source_key", "block", "slot")


def _blocks(docs_with_targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source, up to its quota."""
    start = col("start")
    size = col("size")
    quota = col("quota")
    epochs = sequence(lit(0), ceil(quota / col("source_size")) - 1)
    doc_epochs = (
        docs_with_targets.filter((size > 0) & (quota > 0))
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(lit(config.seed), "epoch", *KEY_COLUMNS))
        .withColumn("bucket", pmod("draw", ceil(sqrt("n_docs"))))
    )
    shuffled = _with_running_sum(
        doc_epochs, "start", size, ["epoch", "bucket"], ["draw", *KEY_COLUMNS, "row_no"]
    )

    block_size = config.block_words
    end = least(start + size, quota)
    block_start = col("block") * block_size
    segment_start = greatest(start, block_start)
    blocks = sequence(floor(start / block_size), floor((end - 1) / block_size))
    return (
        shuffled.filter(start < quota)
        .withColumn("block", explode(blocks))
        .select(
            *("source_key", "block", "doc_id", "source", "size", "epoch"),
            (segment_start - block_start).alias("offset"),
            (segment_start - start).alias("first_word"),
            (least(end, block_start + block_size) - segment_start).alias("n_words"),
            *("row_no", *KEY_COLUMNS),
        )
    )


def _with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    bucket_cols: list[str],
    order: list[str],
) -> DataFrame:
    """Add the exclusive running sum of ``value`` per source, ordered by bucket and then ``order``.

    The result is the total of earlier buckets plus the running sum within the bucket. With about as
    many buckets as rows per bucket, no window partition exceeds the square root of a source's row
    count, however skewed the sources are.
    """
    bucket_keys = ["source_key", *bucket_cols]
    bucket_offset = _exclusive_running_sum(
        F.sum(value), Window.partitionBy("source_key").orderBy(bucket_cols)
    )
    sum_within_bucket = _exclusive_running_sum(
        value, Window.partitionBy(bucket_keys).orderBy(order)
    )
    offsets = df.groupBy(bucket_keys).agg(bucket_offset.alias(output_col))
    return df.join(offsets, bucket_keys).withColumn(
        output_col, col(output_col) + sum_within_bucket
    )


def _exclusive_running_sum(value: ColumnOrName, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
