"""Per-language interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998).

The model operates on UTF-8 bytes, so it needs no vocabulary and supports any script. Spark counts
every n-gram in every document and estimates the model with joins, so it scales to any model size.

The model is stored as a table of *shards*. Each has sorted ``keys`` (hashes of a language and an
n-gram) and matching ``weights``: the n-gram's log probability or, if its last symbol is blank, the
log backoff weight of its context. Weights are fixed-point integers in millionths, so sums are
independent of order. The table can be written and read like any other.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cagebook.llm import documents
from cagebook.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    to_struct_array,
    sliced_udf,
    iter_slices,
)
from cagebook.llm.documents import KEY_COLUMNS
from cagebook.llm.hashing import hash_longs
from cagebook.operators.joins import skew_join, union_by_name
from cagebook.sinks.scratch import freeing_shuffles, materialize, release_materialized

# An n-gram is packed into a long, one symbol per byte. A symbol is a text byte with inverted bits.
# UTF-8 uses neither 0xFE, which marks text boundaries, nor 0xFF, whose symbol 0 is the blank.
_BOUNDARY_BYTE = b"\xfe"
_ALPHABET_SIZE = 255
_MAX_ORDER = 6
_FIXED_POINT_SCALE = 1_000_000
_UNIFORM_WEIGHT = round(-log(_ALPHABET_SIZE) * _FIXED_POINT_SCALE)
_ENTRIES_PER_SHARD = 1 << 14
_NGRAM_KEY_COLUMNS = ["lang_key", "gram"]


def train_ngram_model(
    docs: DataFrame,
    order: int = 5,
    *,
    min_frequency: int = 2,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Train a model for each ``lang`` and return the shards. Null counts as a language.

    N-grams seen fewer than ``min_frequency`` times are pruned, and their full count goes to the
    lower orders. Otherwise the model would memorize gibberish and score it as fluent.

    The model would also memorize heavily duplicated text. Given ``groups`` from
    ``group_near_duplicates``, each row is weighted by its ``share``, so a group counts as one text.
    Weighted counts are rounded, with a minimum of 1. Texts with a share of 0 are excluded.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {_MAX_ORDER}")
    texts = docs.select(
        *documents.key("lang"), documents.text().alias("text"), _lang_key()
    )
    if groups is None:
        texts = texts.withColumn("share", lit(1.0))
    else:
        downweighted = groups.filter(col("share") < 1).select("key_hash", "share")
        texts = skew_join(texts, downweighted, ["key_hash"], "left").fillna(
            1.0, "share"
        )
    # The epsilon keeps floating-point summation order from affecting how halves are rounded.
    frequency = greatest(floor(F.sum("frequency") + 0.500001), lit(1))
    counts = texts.filter(col("share") > 0).mapInArrow(
        partial(_count_ngrams, order=order),
        "lang_key long, gram long, frequency double",
    )
    with freeing_shuffles(docs.sparkSession):
        highest_order = materialize(
            counts.groupBy(_NGRAM_KEY_COLUMNS).agg(frequency.alias("frequency"))
        )
        grams = materialize(_with_lower_orders(highest_order, order))
        discounted = materialize(_apply_discounting(grams, min_frequency))
        n_shards = max(1, ceil(discounted.count() / _ENTRIES_PER_SHARD))
        entry = struct(
            xxhash64(*_NGRAM_KEY_COLUMNS).alias("keys"),
            rint(F.log("value") * _FIXED_POINT_SCALE).cast("int").alias("weights"),
            log2("frequency").cast("byte").alias("levels"),
        )
        shards = materialize(
            _build_model_entries(discounted, order)
            .filter(col("frequency") >= min_frequency)
            .groupBy(pmod(xxhash64(*_NGRAM_KEY_COLUMNS), lit(n_shards)).alias("shard"))
            .agg(
                sort_array(collect_list(entry)).alias("all"), lit(order).alias("order")
            )
            .select("shard", "order", "all.keys", "all.weights", "all.levels")
        )
    release_materialized(highest_order, grams, discounted)
    return shards


def compute_perplexities(
    docs: DataFrame, model: DataFrame, head_entries: int = 1 << 22
) -> DataFrame:
    """Return ``key("lang")``, ``lang_key``, ``n_grams`` and ``log_perplexity`` per unique document.

    The model's *head*, up to ``head_entries`` of its most frequent entries at 12 bytes each, is
    broadcast and searched locally, which covers all hot n-grams. The remaining n-grams are joined
    with the shards, so a model of any size works and the head size never affects the result.
    """
    head, order, is_whole = _broadcast_model_head(model, head_entries)
    score_udf = sliced_udf(
        partial(_score_texts, head=head, order=order, is_whole=is_whole),
        "struct<n_grams: long, weight: long, pending: array<long>>",
    )
    scored = docs.select(
        *documents.key("lang"),
        _lang_key(),
        score_udf(documents.text(), _lang_key()).alias("score"),
    )
    scored = materialize(scored.select(*KEY_COLUMNS, "lang_key", "score.*").distinct())
    weight = col("weight")
    if not is_whole:
        scored = scored.join(
            _lookup_tail_weights(scored, model, order), KEY_COLUMNS, "left"
        )
        weight += coalesce("pending_weight", lit(0))
    log_perplexity = -weight / _FIXED_POINT_SCALE / col("n_grams")
    return scored.select(
        *KEY_COLUMNS, "lang_key", "n_grams", log_perplexity.alias("log_perplexity")
    )


def _lang_key() -> Column:
    return xxhash64("lang").alias("lang_key")


def _ngram_suffix(length: int) -> Column:
    return col("gram").bitwiseAND((1 << 8 * length) - 1)


def _ngram_context(gram: Column) -> Column:
    return gram.bitwiseAND(-256)


def _with_lower_orders(highest_order: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams, whose ``count`` is the number of distinct preceding symbols."""
    order_dfs = [
        highest_order.withColumns({"count": col("frequency"), "order": lit(order)})
    ]
    for lower_order in range(order - 1, 0, -1):
        by_suffix = order_dfs[-1].groupBy(
            "lang_key", _ngram_suffix(lower_order).alias("gram")
        )
        counts = by_suffix.agg(
            F.sum("frequency").alias("frequency"), count("*").alias("count")
        )
        order_dfs.append(counts.withColumn("order", lit(lower_order)))
    return union_by_name(*order_dfs)


def _apply_discounting(grams: DataFrame, min_frequency: int) -> DataFrame:
    """Compute discounted probabilities (``keeps``) and context backoff weights (``passes``)."""
    count_of_counts = [count_if(col("count") == k) for k in range(5)]
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * ratio * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        # Fall back to a default when there is too little data for a valid estimate.
        return when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounts = grams.groupBy("lang_key", "order").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )
    standard_discount = col("discounts")[least("count", lit(3)) - 1]
    discount = when(col("frequency") >= min_frequency, standard_discount).otherwise(
        col("count")
    )
    # Window partitions stay small: a context has at most one row per symbol.
    by_context = Window.partitionBy("lang_key", _ngram_context(col("gram")))
    context_total = F.sum("count").over(by_context)
    return skew_join(grams, discounts, ["lang_key", "order"]).select(
        *_NGRAM_KEY_COLUMNS,
        "order",
        "frequency",
        ((col("count") - discount) / context_total).alias("keeps"),
        (F.sum(discount).over(by_context) / context_total).alias("passes"),
    )


def _build_model_entries(discounted: DataFrame, order: int) -> DataFrame:
    """Compute each entry's ``value``: a context's backoff weight or an interpolated probability."""
    contexts = discounted.groupBy("lang_key", _ngram_context(col("gram")).alias("gram"))
    entries = [
        contexts.agg(
            F.sum("frequency").alias("frequency"), F.max("passes").alias("value")
        )
    ]
    probability = col("keeps") + col("passes") * col("lower")
    for length in range(1, order + 1):
        grams = discounted.filter(col("order") == length)
        if length == 1:
            grams = grams.withColumn("lower", lit(1 / _ALPHABET_SIZE))
        else:
            lower_order_probs = (
                entries[-1]
                .select(*_NGRAM_KEY_COLUMNS, "value")
                .toDF("lang_key", "suffix", "lower")
            )
            grams = grams.withColumn("suffix", _ngram_suffix(length - 1))
            grams = grams.join(lower_order_probs, ["lang_key", "suffix"])
        entries.append(
            grams.select(*_NGRAM_KEY_COLUMNS, "frequency", probability.alias("value"))
        )
    return union_by_name(*entries)


def _unpack_model(model: DataFrame) -> DataFrame:
    entries = model.select(inline(arrays_zip("keys", "weights", "levels")))
    return entries.toDF("key", "weight", "level")


def _broadcast_model_head(
    model: DataFrame, max_entries: int
) -> tuple[Broadcast, int, bool]:
    """Broadcast the sorted keys and weights of the top frequency levels that fit ``max_entries``.

    Returns the broadcast variable, the model order, and whether the whole model fit.
    """
    levels = model.select("order", explode("levels").alias("level"))
    level_counts = sorted(
        levels.groupBy("level", "order").count().collect(), reverse=True
    )
    running_totals = accumulate(row["count"] for row in level_counts)
    head_levels = [
        row["level"]
        for row, total in zip(level_counts, running_totals)
        if total <= max_entries
    ]
    head = (
        _unpack_model(model)
        .filter(col("level").isin(head_levels))
        .toArrow()
        .sort_by("key")
    )
    arrays = head["key"].to_numpy(), head["weight"].to_numpy()
    order = level_counts[0]["order"] if level_counts else 1
    return (
        model.sparkSession.sparkContext.broadcast(arrays),
        order,
        len(head_levels) == len(level_counts),
    )


def _lookup_tail_weights(scored: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Sum each document's weights for n-grams missing from the head, looking up each only once."""
    pending = scored.select(*KEY_COLUMNS, "lang_key", explode("pending").alias("gram"))
    suffixes = [_ngram_suffix(length) for length in range(1, order + 1)]
    backoff_keys = [
        xxhash64("lang_key", gram)
        for gram in [*suffixes, *map(_ngram_context, suffixes)]
    ]
    lookups = pending.select(_NGRAM_KEY_COLUMNS).distinct()
    lookups = lookups.select(
        *_NGRAM_KEY_COLUMNS, posexplode(array(*backoff_keys)).alias("link", "key")
    )

    key_weights = [
        F.max(when(col("link") == i, col("weight"))) for i in range(2 * order)
    ]
    weight = lit(_UNIFORM_WEIGHT)
    for log_prob, backoff in zip(key_weights[:order], key_weights[order:]):
        weight = coalesce(log_prob, coalesce(backoff, lit(0)) + weight)
    by_gram = skew_join(lookups, _unpack_model(model), ["key"], "left").groupBy(
        _NGRAM_KEY_COLUMNS
    )
    weighted_grams = skew_join(
        pending, by_gram.agg(weight.alias("weight")), _NGRAM_KEY_COLUMNS
    )
    return weighted_grams.groupBy(KEY_COLUMNS).agg(
        F.sum("weight").alias("pending_weight")
    )


def _extract_ngrams(
    texts: pa.Array, lang_keys: pa.Array, languages: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text marker, and their count per text.

    Each n-gram is tagged in its unused high bits with its index into the sorted ``languages``.
    """
    encoded_texts = to_utf8_bytes(texts)
    data = b"".join(
        _BOUNDARY_BYTE * (order - 1) + text + _BOUNDARY_BYTE for text in encoded_texts
    )
    symbols = ~np.frombuffer(data + bytes(8), np.uint8)
    windows = np.ndarray(len(data), ">u8", symbols, strides=1) >> 64 - 8 * order

    sizes = np.array([len(text) + 1 for text in encoded_texts])
    is_within_text = np.ones(len(data), bool)
    is_within_text[np.cumsum(sizes + order - 1)[:, None] - np.arange(1, order)] = False
    tagged = windows[is_within_text].view(np.int64)
    tagged |= np.repeat(np.searchsorted(languages, lang_keys) << 8 * _MAX_ORDER, sizes)
    return tagged, sizes


def _split_language_tags(
    tagged: np.ndarray, languages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return languages[tagged >> 8 * _MAX_ORDER], tagged & (1 << 8 * _MAX_ORDER) - 1


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.unique(batch["lang_key"])
        keys = np.empty(0, np.int64)
        frequencies = np.empty(0)
        for chunk in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            tagged, sizes = _extract_ngrams(
                chunk["text"], chunk["lang_key"], languages, order
            )
            encoded = pa.array(tagged).dictionary_encode()
            chunk_counts = np.bincount(
                encoded.indices, np.repeat(chunk["share"].to_numpy(), sizes)
            )
            keys, frequencies = _merge_counts(
                keys, frequencies, encoded.dictionary.to_numpy(), chunk_counts
            )
        yield pa.record_batch(
            [*_split_language_tags(keys, languages), frequencies],
            [*_NGRAM_KEY_COLUMNS, "frequency"],
        )


def _merge_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    other_keys: np.ndarray,
    other_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum two sets of counts by key and return the result sorted by key."""
    keys = np.append(keys, other_keys)
    counts = np.append(counts, other_counts)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _score_texts(
    texts: pa.Array, lang_keys: pa.Array, head: Broadcast, order: int, is_whole: bool
) -> pa.Array:
    languages = np.unique(lang_keys)
    tagged, sizes = _extract_ngrams(texts, lang_keys, languages, order)
    encoded = pa.array(tagged).dictionary_encode()
    gram_indices = encoded.indices.to_numpy()
    langs, grams = _split_language_tags(encoded.dictionary.to_numpy(), languages)
    weights, is_resolved = _lookup_weights(*head.value, hash_longs(langs, grams))

    # A lookup miss implies an unseen n-gram only when the head contains the whole model.
    if is_whole:
        unseen = np.flatnonzero(~is_resolved)
        for length in range(order, 0, -1):
            suffixes = grams[unseen] & (1 << 8 * length) - 1
            log_probs, is_seen = _lookup_weights(
                *head.value, hash_longs(langs[unseen], suffixes)
            )
            backoff, _ = _lookup_weights(
                *head.value, hash_longs(langs[unseen], suffixes & -256)
            )
            weights[unseen] += np.where(is_seen, log_probs, backoff)
            unseen = unseen[~is_seen]
        weights[unseen] += _UNIFORM_WEIGHT
        is_resolved[:] = True

    starts = np.cumsum(sizes) - sizes
    pending = np.flatnonzero(~is_resolved[gram_indices])
    n_pending = np.diff(np.searchsorted(pending, starts), append=len(pending))
    return to_struct_array(
        n_grams=sizes,
        weight=np.add.reduceat(weights[gram_indices], starts),
        pending=to_list_array(n_pending, grams[gram_indices[pending]]),
    )


def _lookup_weights(
    keys: np.ndarray, weights: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight of each query key (0 if missing) and a mask of the keys that were found."""
    positions = np.empty(len(query_keys), np.int64)
    sort_order = np.argsort(query_keys)
    positions[sort_order] = np.searchsorted(keys, query_keys[sort_order])
    is_found = positions < len(keys)
    is_found[is_found] = keys[positions[is_found]] == query_keys[is_found]
    query_weights = np.zeros(len(query_keys), np.int64)
    query_weights[is_found] = weights[positions[is_found]]
    return query_weights, is_found
