"""Vectorized hash functions."""

import numpy as np
import xxhash

# The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 32


def hash_longs(*columns: np.ndarray) -> np.ndarray:
    """Hash columns of longs, matching the output of Spark's ``xxhash64``."""
    hashes = np.full(len(columns[0]), 42, np.uint64)
    for column in columns:
        hashes = _xxh64_long(hashes, column.view(np.uint64))
    return hashes.view(np.int64)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of the bytes in each span."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    first_bytes = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _avalanche(lengths.view(np.uint64) * _P5 + first_bytes)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        next_bytes = (
            uint64_windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = _avalanche(hashes[pending] + next_bytes)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_windows(data: bytes) -> np.ndarray:
    """Compute a signed 64-bit hash of each 16-byte sliding window, zero-padding shorter input."""
    data = data.ljust(16, b"\0")
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _P1
    return _avalanche(_rotate_left(uint64_windows[:-8], 31) + uint64_windows[8:]).view(
        np.int64
    )


def _xxh64_long(seeds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each 8-byte value."""
    hashes = (seeds + _P5 + 8) ^ _rotate_left(values * _P2, 31) * _P1
    return _avalanche(_rotate_left(hashes, 27) * _P1 + _P4)


def _avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finalizer in place: a bijection in which each bit affects all others."""
    for shift, prime in ((33, _P2), (29, _P3)):
        values ^= values >> shift
        values *= prime
    values ^= values >> 32
    return values


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
