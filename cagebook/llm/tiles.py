"""Split the pairwise comparisons within arbitrarily large buckets into tiles of bounded size.

The rows of a bucket are hash-partitioned into blocks, and a tile is one pair of blocks. A typical
bucket is a single tile. In a hot bucket, each row is replicated once per block it is compared with.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cagebook.operators.joins import skew_join, union_by_name


def tile_self_join(
    df: DataFrame, bucket_cols: Sequence[str], id_col: str, block_rows: int
) -> DataFrame:
    """Add ``tile`` so that any two rows in a bucket share a tile. Drop single-row buckets."""
    buckets = (
        df.groupBy(*bucket_cols)
        .count()
        .filter(col("count") > 1)
        .select(*bucket_cols, ceil(col("count") / block_rows).alias("blocks"))
    )
    own_block = pmod(xxhash64(id_col), "blocks")
    tile = xxhash64(
        *bucket_cols, least(own_block, "other"), greatest(own_block, "other")
    )
    # The input is usually exploded to one row per id and bucket. Spark estimates its size from
    # before the explode, so without the merge hint it would collect it all for a broadcast join.
    return (
        skew_join(df, buckets.hint("merge"), bucket_cols)
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(*df.columns, tile.alias("tile"))
    )


def tile_probe_join(
    probes: DataFrame,
    targets: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    block_rows: int,
) -> DataFrame:
    """Union both sides and add ``is_probe`` and ``tile``.

    Each probe shares exactly one tile with each target in its bucket.
    """
    is_probe = col("is_probe")
    combined = union_by_name(
        probes.withColumn("is_probe", lit(True)),
        targets.withColumn("is_probe", lit(False)),
    )
    buckets = (
        combined.groupBy(*bucket_cols)
        .agg(
            ceil(count_if(is_probe) / block_rows).alias("probe_blocks"),
            ceil(count_if(~is_probe) / block_rows).alias("target_blocks"),
        )
        .filter(least("probe_blocks", "target_blocks") > 0)
    )
    tiled = skew_join(combined, buckets, bucket_cols)
    for side, is_own_side in (("probe", is_probe), ("target", ~is_probe)):
        num_blocks = col(f"{side}_blocks")
        own_block = array(pmod(xxhash64(id_col), num_blocks))
        all_blocks = sequence(lit(0), num_blocks - 1)
        tiled = tiled.withColumn(
            f"{side}_block", explode(when(is_own_side, own_block).otherwise(all_blocks))
        )
    tile = xxhash64(*bucket_cols, "probe_block", "target_block")
    return tiled.select(*combined.columns, tile.alias("tile"))
