"""Bloom filtering to split off most of a join's unmatched rows before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from cagebook.sinks.scratch import materialize

# A block has 16 words of 64 bits, giving 16 bits per key until the filter reaches its 32 MB cap.
_WORDS = 16
_KEYS_PER_BLOCK = 64
_MOST_BLOCKS = 1 << 18


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on all ``keys_df`` columns.

    Each key is hashed to one bit of a bounded-size Bloom filter, which is broadcast. The false
    positive rate is about 1 in 16 and rises as the filter saturates, so the possible matches still
    need an exact join. ``keys_df`` is read twice.
    """
    for key in keys_df.columns:
        if rows.schema[key].dataType != keys_df.schema[key].dataType:
            raise TypeError(f"the key {key} has a different type on each side")
    num_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
    bit_index = pmod(xxhash64(*keys_df.columns), lit(num_blocks * _WORDS * 64)).cast(
        "int"
    )
    block = floor(bit_index / (_WORDS * 64))
    word = shiftright(bit_index, 6) % _WORDS
    bit = bit_index % 64

    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    words = array(*(bit_or(when(word == n, mask)) for n in range(_WORDS)))
    bloom_filter_df = materialize(
        keys_df.groupBy(block.alias("_block")).agg(words.alias("_words"))
    )
    probed_df = rows.join(broadcast(bloom_filter_df), block == col("_block"), "left")
    might_match = bit_get(get("_words", word), bit).eqNullSafe(1)
    return probed_df.filter(might_match).select(rows.columns), probed_df.filter(
        ~might_match
    ).select(rows.columns)
