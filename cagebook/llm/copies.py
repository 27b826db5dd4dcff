"""Grouping of exact and near duplicates, so that corpus statistics can count each group once.

Each text gets a MinHash signature over its 16-byte shingles, split into LSH bands, and is assigned
to the group of its largest bucket. No candidate pairs are generated, so groups can be of any size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, struct, xxhash64

from cagebook.llm import documents
from cagebook.llm.batches import to_utf8_bytes, to_list_array, sliced_udf
from cagebook.llm.hashing import hash_windows
from cagebook.operators.joins import skew_join
from cagebook.sinks.scratch import freeing_shuffles, materialize, temporary_tables

_NUM_BANDS = 16
_BINS_PER_BAND = 4
_NUM_BINS = _NUM_BANDS * _BINS_PER_BAND
_EMPTY_BIN = np.iinfo(np.int64).max


def group_near_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return one row per distinct text and ``lang``, with its ``key_hash``, its ``group``, and
    ``share``, the weight within the group of each input row with that text.

    Distinct texts in a group have equal weight regardless of frequency; its row weights sum to 1.
    """
    signature = sliced_udf(_compute_minhashes, "array<long>")(documents.text())
    bands = [
        xxhash64("lang", F.slice("minima", offset + 1, _BINS_PER_BAND))
        for offset in range(0, _NUM_BINS, _BINS_PER_BAND)
    ]
    signatures_df = docs_df.select(
        *documents.key("lang"), "lang", signature.alias("minima")
    )
    with freeing_shuffles(docs_df.sparkSession), temporary_tables() as materialize_temp:
        texts_df = materialize_temp(
            signatures_df.groupBy("key_hash", array(*bands).alias("bands")).count()
        )
        members_df = texts_df.select(
            "key_hash", "count", explode("bands").alias("bucket")
        )
        buckets_df = members_df.groupBy("bucket").agg(
            count("*").alias("size"), F.min("key_hash").alias("group")
        )
        largest_bucket_group = F.max(struct("size", "group"))["group"]
        grouped_df = materialize_temp(
            skew_join(
                members_df,
                materialize_temp(buckets_df.filter("size > 1")),
                ["bucket"],
                "left",
            )
            .groupBy("key_hash", "count")
            .agg(coalesce(largest_bucket_group, "key_hash").alias("group"))
        )
        group_sizes_df = grouped_df.groupBy("group").agg(count("*").alias("size"))
        share = (1 / col("size") / col("count")).alias("share")
        return materialize(
            skew_join(grouped_df, group_sizes_df, ["group"]).select(
                "key_hash", "group", share
            )
        )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute each text's minimum hash per bin, deriving empty bins from its overall minimum."""
    signatures = np.full((len(texts), _NUM_BINS), _EMPTY_BIN)
    for signature, text in zip(signatures, to_utf8_bytes(texts)):
        hashes = hash_windows(text)
        np.minimum.at(signature, hashes & _NUM_BINS - 1, hashes)
    fill_values = signatures.min(axis=1, keepdims=True) ^ np.arange(_NUM_BINS)
    return to_list_array(
        [_NUM_BINS] * len(texts),
        np.where(signatures == _EMPTY_BIN, fill_values, signatures).ravel(),
    )
