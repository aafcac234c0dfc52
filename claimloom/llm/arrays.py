"""Vectorised helpers for processing Arrow batches inside a task.

Variable-length lists are stored as flat values plus *offsets*: list `i` is `values[offsets[i] : offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Odd constant with well-distributed bits (2**64 divided by the golden ratio), used for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array, which must not contain nulls."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each numeric list into a single binary value."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = byte_lengths(words) > 0
    return (
        words.filter(is_word),
        lengths_to_offsets(is_word)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value, hashing each distinct value only once."""
    encoded = pc.dictionary_encode(strings)
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine prefix hashes (`earlier`) with last-element hashes (`later`) into sequence hashes."""
    mixed = earlier * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += later
    return mixed
