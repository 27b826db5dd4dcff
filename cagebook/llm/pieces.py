"""SentencePiece encoding and decoding for BPE models, using a backtracking encoder.

A sequence of pieces is the encoding of a text if and only if every adjacent pair is *compatible*:
running BPE on the pair's characters yields the same two pieces. The encoder starts with the longest
piece that an Aho-Corasick automaton matches at the current position, then tries shorter ones until
one is compatible with the previous piece. If none is, it backtracks. Only one compatible sequence
leads to any position, so failed positions are recorded in a bitset and never retried, which keeps
the running time linear in the length of the text.

The sentencepiece library is only used to load the model. Executors need neither the library nor
the model file.
"""

import hashlib
import os
import re
import struct
from collections.abc import Callable, Container
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from cagebook.functions.text import ColumnOrName
from cagebook.llm.batches import to_list_array, to_struct_array, sliced_udf

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "\u2581"
# Pre-tokenization patterns. Both split before spaces; the finer one also splits before newlines and
# between a letter and a period or comma. A pattern that splits no piece cannot change an encoding.
_WORD_PATTERNS = [r"(?: ++|[^ ])(?:[^ \n.,]++|(?<![A-Za-z])[.,])*+", " *[^ ]+| +"]
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Cache limits per Python worker: about 150 MB in total.
_REMEMBERED_WORDS = 690_000
_REMEMBERED_LENGTH = 40
_REMEMBERED_PAIRS = 340_000
# A model that normalizes text, or is not BPE, encodes this text differently from Codec.
_VALIDATION_TEXT = (
    "  Unmistakably \ufb01ne\t\uff21\u00c5 e\u0301  tokenization\n12345 \U00010348 "
)


def default_model_path() -> str:
    """Return the path of the default model in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class PieceTokenizer:
    """Column functions that encode and decode with a SentencePiece model, broadcast once.

    The model must use byte fallback and a dummy prefix, and must not normalize text; otherwise
    ``ValueError`` is raised. Null text is treated as empty and encodes to the BOS and EOS ids.
    Texts are encoded independently and never truncated, so duplicate rows get identical results.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        processor = SentencePieceProcessor(
            model_file=model_path or default_model_path()
        )
        self.version = hashlib.sha256(processor.serialized_model_proto()).hexdigest()[
            :12
        ]
        self._shared = spark.sparkContext.broadcast(
            {"vocabulary": read_vocabulary(processor)}
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids, including BOS and EOS."""
        return self._udf(Codec.encode, "array<int>")(text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids. A null list is treated as empty; null or out-of-range ids as UNK."""
        return self._udf(Codec.decode, "string")(ids)

    def count(self, text: ColumnOrName) -> Column:
        """Return the number of token ids that ``encode`` produces."""
        return self._udf(Codec.count, "bigint")(text)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return the ``ids``, their SHA-256 as 32-bit integers and the decoded text in one pass."""
        schema = "struct<ids: array<int>, ids_sha256: string, decoded: string>"
        return self._udf(Codec.round_trip, schema)(text)

    def _udf(self, method: Callable, result_type: str) -> Callable[..., Column]:
        broadcast = self._shared

        def apply(values: pa.Array) -> pa.Array:
            # Workers keep broadcast values between tasks, so the codec and its caches are reused.
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = Codec(**broadcast.value["vocabulary"])
            return method(broadcast.value["codec"], values)

        return sliced_udf(apply, result_type)


def read_vocabulary(processor: SentencePieceProcessor) -> dict:
    """Return the ``Codec`` arguments for a loaded model, with space markers replaced by spaces."""
    pieces, surfaces, byte_ids = {}, [], []
    for token_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
        if processor.is_byte(token_id):
            byte_ids.append(token_id)
            surfaces.append(bytes.fromhex(piece[3:5]))
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            surfaces.append(processor.decode([token_id]).encode())
        else:
            pieces[piece] = (token_id, processor.get_score(token_id))
            surfaces.append(piece.encode())
    safe_patterns = (
        p for p in _WORD_PATTERNS if all(map(re.compile(p).fullmatch, pieces))
    )
    special_ids = (processor.bos_id(), processor.eos_id(), processor.unk_id())
    vocabulary = {
        "pieces": pieces,
        "surfaces": surfaces,
        "byte_ids": byte_ids,
        "special_ids": special_ids,
        "word_pattern": next(safe_patterns, None),
    }
    if not vocabulary["word_pattern"] or len(byte_ids) != 256 or min(special_ids) < 0:
        raise ValueError(
            "the model needs byte fallback, begin and end ids, and one-word pieces"
        )
    expected = processor.encode([_VALIDATION_TEXT], add_bos=True, add_eos=True)
    if Codec(**vocabulary).encode(pa.array([_VALIDATION_TEXT])).to_pylist() != expected:
        raise ValueError(
            "the model must be of the merge type, and must not normalize text"
        )
    return vocabulary


class _BoundedCache(dict):
    """Memoization cache for short string keys that is cleared when it reaches capacity.

    It uses half the memory of ``lru_cache``, and a cache hit is a plain dict lookup.
    """

    def __init__(self, compute: Callable, capacity: int):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: str):
        result = self._compute(key)
        if len(key) <= _REMEMBERED_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = result
        return result


class Codec:
    """Per-worker encoder and decoder between Arrow arrays of texts and token ids."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        surfaces: list[bytes],
        byte_ids: list[int],
        special_ids: tuple[int, int, int],
        word_pattern: str,
    ):
        pack = struct.Struct("<I").pack
        bos_id, eos_id, self._unknown_id = special_ids
        self._begin = pack(bos_id)
        self._end = pack(eos_id)
        self._packed = {
            piece: pack(token_id) for piece, (token_id, _) in pieces.items()
        }
        self._packed_bytes = [pack(token_id) for token_id in byte_ids]
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in surfaces])
        self._opens_word = {
            token_id for piece, (token_id, _) in pieces.items() if piece[0] == " "
        }
        self._automaton = ahocorasick.Automaton()
        for piece in pieces:
            if len(piece) > 1:
                self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()
        self._shorter = {
            piece: _longest_proper_prefix(piece, pieces) for piece in pieces
        }
        self._find_words = re.compile(word_pattern).findall
        self._packed_words = _BoundedCache(self._pack_word, _REMEMBERED_WORDS)
        self._merged_at = _BoundedCache(self._boundary_after_merging, _REMEMBERED_PAIRS)

    def encode(self, texts: pa.Array) -> pa.Array:
        return _unpack_token_ids(self._pack_texts(texts))

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) // 4 for ids in self._pack_texts(texts)], pa.int64())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        packed = self._pack_texts(texts)
        ids = _unpack_token_ids(packed)
        digests = [hashlib.sha256(row).hexdigest() for row in packed]
        return to_struct_array(
            ids=ids, ids_sha256=pa.array(digests), decoded=self.decode(ids)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        row_ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        # Decode each run between control ids separately: a character cannot span a control id.
        control_indices = np.flatnonzero(self._is_control[ids])
        bounds = np.unique(
            np.concatenate([[0], row_ends, control_indices, control_indices + 1])
        )
        runs = pc.binary_join(
            to_list_array(np.diff(bounds), self._surfaces.take(ids)), b""
        ).to_pylist()

        texts = [[] for _ in row_ends]
        for row, first_id, run in zip(
            np.searchsorted(row_ends, bounds[1:]), ids[bounds[:-1]], runs
        ):
            if run:
                has_dummy_prefix = not texts[row] and first_id in self._opens_word
                texts[row].append(_decode_utf8(run[has_dummy_prefix:]))
        return pa.array(["".join(parts) for parts in texts], pa.string())

    def _pack_texts(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as token ids packed into little-endian 32-bit integers."""
        pack_word = self._packed_words.__getitem__
        packed = []
        for text in texts.to_pylist():
            words = (
                self._find_words(" " + text.replace(_SPACE_MARKER, " ")) if text else []
            )
            packed.append(b"".join([self._begin, *map(pack_word, words), self._end]))
        return packed

    def _pack_word(self, word: str) -> bytes:
        lookup = self._packed.get
        return b"".join(
            [lookup(piece) or self._pack_bytes(piece) for piece in self._split(word)]
        )

    def _pack_bytes(self, character: str) -> bytes:
        return b"".join([self._packed_bytes[byte] for byte in character.encode()])

    def _split(self, word: str) -> list[str]:
        """Split a word into its unique sequence of compatible pieces.

        Any single character counts as a piece.
        """
        longest_match = list(word)
        for end_index, (offset, piece) in self._automaton.iter(word):
            longest_match[end_index - offset] = piece

        failed = bytearray(len(word) // 8 + 1)
        boundaries = self._merged_at
        stack, position, piece = [""], 0, longest_match[0]
        while True:
            prev, end = stack[-1], position + len(piece)
            if (
                boundaries[prev + piece] == len(prev)
                and not failed[end >> 3] >> (end & 7) & 1
            ):
                stack.append(piece)
                if end == len(word):
                    return stack[1:]
                position, piece = end, longest_match[end]
                continue
            while len(piece) == 1:
                failed[position >> 3] |= 1 << (position & 7)
                piece = stack.pop()
                position -= len(piece)
            piece = self._shorter[piece]

    def _boundary_after_merging(self, text: str) -> int | None:
        """Apply BPE merges by descending score, breaking ties leftmost first.

        Return the start offset of the last piece, or None if more than two pieces remain.
        """
        get_score, parts = self._scores.get, list(text)
        pair_scores = [get_score(left + right, -inf) for left, right in pairwise(parts)]
        while (best_score := max(pair_scores, default=-inf)) > -inf:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], -inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], -inf)
        return len(text) - len(parts[-1]) if len(parts) <= 2 else None


def _longest_proper_prefix(piece: str, pieces: Container[str]) -> str:
    prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
    return next((prefix for prefix in prefixes if prefix in pieces), piece[0])


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )


def _unpack_token_ids(packed: list[bytes]) -> pa.Array:
    return to_list_array(
        (len(ids) // 4 for ids in packed), np.frombuffer(b"".join(packed), "<i4")
    )
