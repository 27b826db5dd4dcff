"""Exact set-similarity self-join of lines, each treated as a set of words.

Based on Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).

When every set is sorted in the same global order, rarest word first, two similar sets share a word
in their *prefixes*. Each set is therefore indexed by its prefix words, and only sets in the same
posting list are paired. A pair must then pass three filters, none of which has false negatives: a
length filter (the sizes must be close), a positional filter (enough words must follow the shared
word in both sets), and a bitmap filter (the Hamming distance between 128-bit sketches must not
exceed the number of words in which the sets may differ). Jaccard similarity is then verified on the
actual words.

The join only checks whether a set has *any* earlier match, so a large cluster of near duplicates
never has to be expanded into all pairs. The first pass stops after a few candidates and verifies
the earliest. Unresolved sets are retried with a growing candidate limit until they match or their
posting lists are exhausted.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    inline,
    monotonically_increasing_id,
    split,
    struct,
    transform,
)

from cagebook.llm.batches import to_utf8_bytes, map_groups, sliced_udf, iter_slices
from cagebook.llm.documents import KEY_COLUMNS
from cagebook.llm.hashing import hash_longs, hash_spans
from cagebook.llm.tiles import tile_probe_join
from cagebook.operators.joins import semi_join, anti_join, skew_join, union_by_name
from cagebook.sinks.scratch import freeing_shuffles, materialize, release_materialized

_POSTING_DTYPE = np.dtype(
    [(name, "<i8") for name in ("token", "id", "sketch_low", "sketch_high")]
    + [(name, "<i4") for name in ("size", "position")]
)
_SEARCH_RESULT_SCHEMA = (
    "token long, id long, sketch_low long, sketch_high long, size int, position int,"
    " is_open boolean, other long"
)
_SIGNATURE_COLUMNS = ["digest", "size", "sketch_low", "sketch_high", "prefix"]
_LINE_KEY_COLUMNS = [*KEY_COLUMNS, "line_no"]
# Words are ordered by frequency level, which increases by 2 each time the count doubles, and then
# by hash bits. A word's token, used as the index key, packs the level above 32 of those bits.
_LEVEL_BITS, _HASH_BITS, _TOKEN_BITS = 7, 42, 32
_POSTINGS_PER_CELL = 1 << 17
_FIRST_TRIES, _MORE_TRIES = 3, 32


def lines_without_earlier_match(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    counter_bits: int = 22,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``KEY_COLUMNS`` and ``line_no`` for each non-blank line with no similar earlier line.

    ``docs`` must have ``KEY_COLUMNS`` and a non-null ``text``. Lines are similar if their Jaccard
    similarity is at least ``threshold``. The earlier line may itself have an earlier match.

    The other arguments only affect performance. Words are hashed into 2**``counter_bits`` frequency
    counters, which are broadcast at one byte each; use more for a larger corpus. Posting lists are
    compared in blocks of about ``block_rows`` postings.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(10**6)
    with freeing_shuffles(docs.sparkSession):
        sets = materialize(
            _build_distinct_sets(
                docs, _broadcast_frequency_levels(docs, counter_bits), least
            )
        )
        search_results = materialize(_generate_candidates(sets, least, block_rows))
        texts = materialize(_fetch_candidate_texts(search_results, sets, docs))
        matched_dfs = _find_matched_sets(search_results, texts, least, block_rows)
        unmatched_lines = materialize(
            sets.join(union_by_name(*matched_dfs), "id", "anti").select(
                _LINE_KEY_COLUMNS
            )
        )
    release_materialized(sets, search_results, texts, *matched_dfs)
    return unmatched_lines


def _broadcast_frequency_levels(docs: DataFrame, counter_bits: int) -> Broadcast:
    """Broadcast each counter's frequency level. Hash collisions only overestimate frequencies."""
    counts_schema = "part int, counts binary"
    level_parts = (
        docs.select("text")
        .mapInArrow(partial(_count_words, counter_bits=counter_bits), counts_schema)
        .repartition("part")
        .mapInArrow(_reduce_to_frequency_levels, "part int, levels binary")
    )
    levels = _partition_counters(np.zeros(1 << counter_bits, np.uint8))
    for part, values in level_parts.collect():
        levels[part] = np.frombuffer(values, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(levels.ravel())


def _partition_counters(counters: np.ndarray) -> np.ndarray:
    """Reshape the counters into rows, each a range that is summed by a single task."""
    return counters.reshape(-1, min(len(counters), 1 << 12))


def _build_distinct_sets(
    docs: DataFrame, levels: Broadcast, least: Fraction
) -> DataFrame:
    """Return each distinct line's signature and first occurrence, with an ``id`` in that order."""
    signatures = docs.select(*KEY_COLUMNS, "text").mapInArrow(
        partial(_iter_line_signatures, levels=levels, least=least),
        "key_id long, key_hash long, line_no int,"
        " digest long, size int, sketch_low long, sketch_high long, prefix binary",
    )
    return (
        signatures.groupBy(_SIGNATURE_COLUMNS)
        .agg(F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"))
        .select("first.*", *_SIGNATURE_COLUMNS[1:])
        .orderBy(_LINE_KEY_COLUMNS)
        .withColumn("id", monotonically_increasing_id())
    )


def _generate_candidates(
    sets: DataFrame, least: Fraction, block_rows: int
) -> DataFrame:
    """Return candidate pairs ``(id, other)`` and the postings of all incompletely searched lists.

    Postings are numerous and tiny, so posting lists are hash-partitioned into cells, and each
    batch's postings for a cell are packed into a single row for the shuffle.
    """
    n_postings = sets.agg(F.sum(col("size") * float(1 - least) + 1)).first()[0] or 1
    n_cells = ceil(n_postings / _POSTINGS_PER_CELL)
    max_unsalted_level = int(2 * log2(block_rows))
    packed_postings = sets.select(
        "id", "size", "sketch_low", "sketch_high", "prefix"
    ).mapInArrow(
        lambda batches: (
            _build_postings(batch, n_cells, max_unsalted_level) for batch in batches
        ),
        "cell long, postings binary",
    )
    return packed_postings.groupBy("cell").applyInArrow(
        lambda cell: _search_cell(cell["postings"], least, max_unsalted_level),
        _SEARCH_RESULT_SCHEMA,
    )


def _fetch_candidate_texts(
    search_results: DataFrame, sets: DataFrame, docs: DataFrame
) -> DataFrame:
    """Fetch the line text for only the sets that may need verification."""
    candidate_ids = search_results.select(
        explode(array_compact(array("id", "other"))).alias("id")
    )
    lines_by_doc = semi_join(
        sets.select("id", *_LINE_KEY_COLUMNS), candidate_ids
    ).groupBy(KEY_COLUMNS)
    lines_by_doc = lines_by_doc.agg(
        collect_list(struct("id", "line_no")).alias("wanted")
    )
    lines_with_text = transform(
        "wanted", lambda line: line.withField("text", col("lines")[line["line_no"]])
    )
    return (
        skew_join(docs, lines_by_doc, KEY_COLUMNS)
        # The explode stops Spark from inlining the split into the lambda and rerunning it per line.
        .select("wanted", explode(array(split("text", "\n"))).alias("lines"))
        .select(inline(lines_with_text))
        .select("id", "text")
        .distinct()
    )


def _find_matched_sets(
    search_results: DataFrame, texts: DataFrame, least: Fraction, block_rows: int
) -> list[DataFrame]:
    """Return materialized DataFrames whose union holds each set ``id`` with an earlier match."""
    postings = search_results.filter("other IS NULL")
    candidates = search_results.select("id", "other").dropna()
    earliest_candidates = candidates.groupBy("id").agg(F.min("other").alias("other"))
    matched_dfs = [materialize(_verify_candidates(earliest_candidates, texts, least))]

    tries = 1
    unresolved = materialize(anti_join(search_results, matched_dfs[0]))
    while not unresolved.filter("is_open OR other IS NOT NULL").isEmpty():
        tries *= _MORE_TRIES
        tiles = tile_probe_join(
            unresolved.filter("is_open"), postings, ["token"], "id", block_rows
        )
        search = partial(_search_tiles, least=least, tries=tries)
        retry_results = materialize(
            map_groups(tiles, col("tile"), search, _SEARCH_RESULT_SCHEMA)
        )
        candidates = (
            union_by_name(unresolved, retry_results)
            .select("id", "other")
            .dropna()
            .distinct()
        )
        matched_dfs.append(materialize(_verify_candidates(candidates, texts, least)))
        release_materialized(unresolved)
        unresolved = materialize(
            anti_join(retry_results.filter("is_open").distinct(), matched_dfs[-1])
        )
        release_materialized(retry_results)
    release_materialized(unresolved)
    return matched_dfs


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, least: Fraction
) -> DataFrame:
    """Return the ``id`` of each similar candidate pair, fetching both texts with a single join."""
    pair_members = candidates.selectExpr(
        "struct(id, other) AS pair", "explode(array(id, other)) AS id"
    )
    pairs = skew_join(pair_members, texts, ["id"]).groupBy("pair")
    pairs = pairs.agg(F.min("text").alias("text"), F.max("text").alias("other_text"))
    are_similar = sliced_udf(partial(_are_similar, least=least), "boolean")
    return pairs.filter(are_similar("text", "other_text")).select("pair.id")


def _are_similar(texts: pa.Array, others: pa.Array, least: Fraction) -> pa.Array:
    pairs = (
        (set(a.split()), set(b.split()))
        for a, b in zip(to_utf8_bytes(texts), to_utf8_bytes(others))
    )
    return pa.array(
        [_meets_threshold(len(a & b), len(a) + len(b), least) for a, b in pairs]
    )


def _meets_threshold[T](overlap: T, size_sum: T, least: Fraction) -> T:
    """Check whether an overlap meets the Jaccard threshold ``least``, for scalars or arrays."""
    return overlap * (least.numerator + least.denominator) >= size_sum * least.numerator


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the word count of each text."""
    rows = to_utf8_bytes(texts)
    data = b" ".join([*rows, b""])
    byte_values = np.frombuffer(data, np.uint8)
    is_in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(is_in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    cumulative_words = np.searchsorted(
        starts, np.cumsum([len(row) + 1 for row in rows])
    )
    return hash_spans(data, starts, ends), np.diff(cumulative_words, prepend=0)


def _count_words(
    batches: Iterator[pa.RecordBatch], counter_bits: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << counter_bits, np.uint32)
    for batch in batches:
        for part in iter_slices(batch["text"]):
            hashes, _ = _hash_words(batch["text"][part])
            np.add.at(counts, (hashes & len(counts) - 1).view(np.int64), np.uint32(1))
    parts = [part.tobytes() for part in _partition_counters(counts)]
    yield pa.record_batch(
        {"part": pa.array(range(len(parts)), pa.int32()), "counts": parts}
    )


def _reduce_to_frequency_levels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(np.int64)
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
            sums[part] += np.frombuffer(counts.as_buffer(), np.uint32)
    for part, counts in sums.items():
        levels = np.ceil(2 * np.log2(counts.clip(1))).astype(np.uint8)
        yield pa.record_batch(
            {"part": pa.array([part], pa.int32()), "levels": [levels.tobytes()]}
        )


def _iter_line_signatures(
    batches: Iterator[pa.RecordBatch], levels: Broadcast, least: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the key and signature of each non-blank line."""
    for docs in (
        batch[part] for batch in batches for part in iter_slices(batch["text"])
    ):
        line_lists = pc.split_pattern(docs["text"], "\n")
        lines = line_lists.flatten()
        line_no = _positions_within_lists(line_lists.value_lengths().to_numpy())
        line_keys = [
            *docs.select(KEY_COLUMNS).take(line_lists.value_parent_indices()),
            line_no.astype(np.int32),
        ]
        for part in iter_slices(lines):
            columns = [column[part] for column in line_keys] + _compute_signatures(
                lines[part], levels, least
            )
            signatures = pa.record_batch(
                columns, _LINE_KEY_COLUMNS + _SIGNATURE_COLUMNS
            )
            yield signatures.filter(pc.greater(signatures["size"], 0))


def _compute_signatures(texts: pa.Array, levels: Broadcast, least: Fraction) -> list:
    """Compute each text's word digest, distinct word count, sketch and prefix."""
    hashes, n_words = _hash_words(texts)
    digests = np.diff(
        np.append(0, np.cumsum(hashes.view(np.int64)))[np.cumsum(n_words)], prepend=0
    )
    level = levels.value[(hashes & len(levels.value) - 1).view(np.int64)]
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    sort_keys = np.sort(
        (row << _LEVEL_BITS | level) << _HASH_BITS | hashes >> 64 - _HASH_BITS
    )
    sort_keys = sort_keys[np.diff(sort_keys, prepend=sort_keys[:1] - 1) != 0]

    row_start_keys = (
        np.arange(len(texts) + 1, dtype=np.uint64) << _LEVEL_BITS + _HASH_BITS
    )
    bounds = np.searchsorted(sort_keys, row_start_keys)
    sizes = np.diff(bounds)
    prefix_sizes = np.minimum(sizes, sizes - _min_overlap(sizes, least) + 1)
    prefixes = sort_keys[
        np.repeat(bounds[:-1], prefix_sizes) + _positions_within_lists(prefix_sizes)
    ]
    tokens = prefixes >> _HASH_BITS - _TOKEN_BITS & (1 << _LEVEL_BITS + _TOKEN_BITS) - 1

    def compute_sketch(half: int) -> np.ndarray:
        """Compute one 64-bit half of the 128-bit sketch, in which each word flips one bit."""
        bit_masks = (sort_keys >> 6 & 1 ^ half) << (sort_keys & 63)
        cumulative_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(bit_masks))[
            bounds
        ]
        return (cumulative_xor[1:] ^ cumulative_xor[:-1]).view(np.int64)

    packed_prefixes = _packed(tokens, prefix_sizes)
    return [
        digests,
        sizes.astype(np.int32),
        compute_sketch(0),
        compute_sketch(1),
        packed_prefixes,
    ]


def _positions_within_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each item's index within its list, given the lengths of consecutive lists."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _packed(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive runs of values as binary, which Spark transfers much faster than arrays."""
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _min_overlap(sizes: np.ndarray, least: Fraction) -> np.ndarray:
    """Return the minimum overlap with a similar set, which is also that set's minimum size."""
    return -(-sizes * least.numerator // least.denominator)


def _posting_list_key(postings: np.ndarray, max_unsalted_level: int) -> np.ndarray:
    """Return each posting's list key, salting frequent words since frequency bounds list length."""
    tokens = postings["token"].copy()
    frequent = np.flatnonzero(tokens >> _TOKEN_BITS > max_unsalted_level)
    n_salts = np.ceil(
        2 ** (((tokens[frequent] >> _TOKEN_BITS) - max_unsalted_level) / 2)
    ).astype(np.int64)
    tokens[frequent] += hash_longs(hash_longs(postings["id"][frequent]) % n_salts)
    return hash_longs(tokens)


def _build_postings(
    sets: pa.RecordBatch, n_cells: int, max_unsalted_level: int
) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(sets["prefix"].to_pylist()), np.int64)
    lengths = pc.binary_length(sets["prefix"]).to_numpy() // tokens.itemsize
    postings = np.empty(len(tokens), _POSTING_DTYPE)
    postings["token"], postings["position"] = tokens, _positions_within_lists(lengths)
    for name in ("id", "size", "sketch_low", "sketch_high"):
        postings[name] = np.repeat(sets[name].to_numpy(), lengths)
    # Skip level-0 words: they occur only once in the corpus, so their lists cannot produce pairs.
    non_singletons = np.flatnonzero(tokens >> _TOKEN_BITS)
    cell_ids = _posting_list_key(postings, max_unsalted_level)[non_singletons] % n_cells
    distinct_cells, cell_sizes = np.unique(cell_ids, return_counts=True)
    sorted_postings = postings.take(non_singletons[np.argsort(cell_ids)])
    return pa.record_batch(
        {"cell": distinct_cells, "postings": _packed(sorted_postings, cell_sizes)}
    )


def _search_cell(
    packed_postings: pa.ChunkedArray, least: Fraction, max_unsalted_level: int
) -> pa.Table:
    records = np.frombuffer(b"".join(packed_postings.to_pylist()), _POSTING_DTYPE)
    list_keys = _posting_list_key(records, max_unsalted_level)
    all_rows = np.ones(len(records), bool)
    postings = pa.table({name: records[name] for name in _POSTING_DTYPE.names})
    pairs, is_open = _find_candidate_pairs(
        postings, list_keys, all_rows, all_rows, least, _FIRST_TRIES
    )
    is_open |= records["token"] >> _TOKEN_BITS > max_unsalted_level
    pending_postings = postings.append_column("is_open", [is_open]).filter(
        pc.is_in(list_keys, pa.array(list_keys[is_open]))
    )
    return pa.concat_tables([pending_postings, pairs], promote_options="default")


def _search_tiles(rows: pa.Table, least: Fraction, tries: int) -> Iterator[pa.Table]:
    """Yield candidate pairs and the postings of probes that stopped at ``tries`` candidates."""
    tiles = rows["group"].to_numpy()
    is_probe = rows["is_probe"].to_numpy()
    pairs, is_open = _find_candidate_pairs(
        rows, tiles, is_probe, ~is_probe, least, tries
    )
    pending_probes = rows.select([*_POSTING_DTYPE.names, "is_open"]).filter(is_open)
    yield pa.concat_tables([pending_probes, pairs], promote_options="default")


def _find_candidate_pairs(
    postings: pa.Table,
    groups: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    least: Fraction,
    tries: int,
) -> tuple[pa.Table, np.ndarray]:
    """Pair each probe with up to ``tries`` earlier targets in its group that pass the filters.

    Also return a mask of the probes that stopped before scanning all their targets. Each step is
    vectorized across all probes.
    """
    ids, *sketches = (
        postings[name].to_numpy() for name in ("id", "sketch_low", "sketch_high")
    )
    size = postings["size"].to_numpy().astype(np.int64)
    suffix_size = size - postings["position"].to_numpy()
    group_offset = np.unique(groups, return_inverse=True)[1] << 32
    sort_order = np.lexsort((ids, group_offset + size))
    probes = sort_order[is_probe[sort_order]]
    targets = sort_order[is_target[sort_order]]

    # The length filter and the probe's positional filter limit targets to one range of sizes.
    max_size = (
        suffix_size * (least.numerator + least.denominator) // least.numerator - size
    )
    range_start, same_size_start, range_end = (
        np.searchsorted((group_offset + size)[targets], (group_offset + bound)[probes])
        for bound in (_min_overlap(size, least), size, max_size + 1)
    )
    n_candidates = np.zeros(len(probes), np.int64)
    is_open = np.zeros(len(postings), bool)
    pairs = [np.empty((2, 0), np.int64)]
    active = np.flatnonzero(range_start < range_end)
    for step in count():
        if not len(active):
            return pa.table(list(np.hstack(pairs)), ["id", "other"]), is_open
        # Scan the range cyclically from the earliest set of the probe's size, the likeliest match.
        start = range_start[active]
        width = range_end[active] - range_start[active]
        a, b = (
            probes[active],
            targets[start + (same_size_start[active] - start + step) % width],
        )
        size_sum = size[a] + size[b]
        passing = np.flatnonzero(
            (ids[b] < ids[a]) & _meets_threshold(suffix_size[b], size_sum, least)
        )
        a, b, size_sum = a[passing], b[passing], size_sum[passing]
        hamming_distance = sum(
            np.bitwise_count((bits[a] ^ bits[b]).view(np.uint64)) for bits in sketches
        )
        is_candidate = _meets_threshold(
            (size_sum - hamming_distance) // 2, size_sum, least
        )
        pairs.append([ids[a[is_candidate]], ids[b[is_candidate]]])
        n_candidates[active[passing[is_candidate]]] += 1

        active = active[width > step + 1]
        reached_limit = n_candidates[active] >= tries
        is_open[probes[active[reached_limit]]] = True
        active = active[~reached_limit]
