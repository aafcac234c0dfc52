"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved coders (Giesen, 2014), in NumPy.

Symbols are split into blocks that share one frequency table. Within a block, symbols are assigned round-robin to 32
coders that share one stream of 32-bit words. The coders' final states act as a checkpoint: given these and the table,
each block decodes independently, so coding is vectorized across blocks. The binary layout is little-endian:

    header      number of symbols, blocks, steps per block and table entries, 4 bytes each
    table       per entry: symbol and frequency, 4 bytes each; the frequencies sum to a power of two
    directory   per block: 32 states of 8 bytes, the word count, and the CRC-32 of its symbols
    words       the word streams of all blocks, concatenated in order
"""

import math
import struct
import zlib

import numpy as np

from claimloom.llm.arrays import lengths_to_offsets

LANES = 32
BLOCK_SYMBOLS = 2**15

_HEADER = struct.Struct("<IIII")
_WORD = np.dtype("<u4")
_ENTRY = np.dtype([("symbol", _WORD), ("frequency", _WORD)])
_BLOCK = np.dtype([("states", "<u8", LANES), ("n_words", _WORD), ("checksum", _WORD)])
_WORD_BITS = 32
# States stay between 2**31 and 2**63. Each coder starts at the lower bound.
_STATE_BITS = 63
_STATE_LOWER_BOUND = 1 << (_STATE_BITS - _WORD_BITS)


class CorruptDataError(ValueError):
    """Raised when stored data fails checksum validation."""


def encode(symbols: np.ndarray, block_symbols: int = BLOCK_SYMBOLS) -> bytes:
    """Compress a non-empty array of unsigned integers from a vocabulary-sized alphabet."""
    table, precision = _build_frequency_table(symbols)
    freqs, cum_freqs = np.zeros((2, int(table["symbol"][-1]) + 1), np.uint64)
    freqs[table["symbol"]] = table["frequency"]
    cum_freqs[table["symbol"]] = lengths_to_offsets(table["frequency"])[:-1]

    n_blocks = math.ceil(len(symbols) / block_symbols)
    n_steps = math.ceil(len(symbols) / (n_blocks * LANES))
    padded = np.full(
        (n_blocks, n_steps, LANES), table["symbol"][table["frequency"].argmax()], _WORD
    )
    padded.reshape(-1)[: len(symbols)] = symbols

    states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty_like(padded)
    is_emitted = np.empty(padded.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = padded[:, step].astype(np.intp)
        freq = freqs[symbol]
        needs_renorm = states >= freq << (_STATE_BITS - precision)
        words[:, step], is_emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> _WORD_BITS, states), freq
        )
        states = (quotient << precision) + remainder + cum_freqs[symbol]

    directory = np.empty(n_blocks, _BLOCK)
    directory["states"], directory["n_words"] = states, is_emitted.sum(axis=(1, 2))
    directory["checksum"] = [zlib.crc32(block) for block in padded]
    header = _HEADER.pack(len(symbols), n_blocks, n_steps, len(table))
    return b"".join(
        [header, table.tobytes(), directory.tobytes(), words[is_emitted].tobytes()]
    )


def decode(
    data: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the symbols in `[start, stop)`, or all by default. Only blocks in that range are decoded and verified."""
    n_symbols, n_blocks, n_steps, n_entries = _HEADER.unpack_from(data)
    table = np.frombuffer(data, _ENTRY, n_entries, _HEADER.size)
    directory = np.frombuffer(data, _BLOCK, n_blocks, _HEADER.size + table.nbytes)
    words = np.frombuffer(
        data, _WORD, offset=_HEADER.size + table.nbytes + directory.nbytes
    )
    word_offsets = lengths_to_offsets(directory["n_words"])

    block_size = n_steps * LANES
    stop = n_symbols if stop is None else stop
    start_block = start // block_size
    stop_block = math.ceil(stop / block_size)
    blocks = _decode_blocks(
        table,
        directory[start_block:stop_block],
        words[word_offsets[start_block] : word_offsets[stop_block]],
        n_steps,
    )
    return blocks.reshape(-1)[
        start - start_block * block_size : stop - start_block * block_size
    ]


def _decode_blocks(
    table: np.ndarray, directory: np.ndarray, words: np.ndarray, n_steps: int
) -> np.ndarray:
    freqs = table["frequency"].astype(np.uint64)
    cum_freqs = lengths_to_offsets(table["frequency"]).astype(np.uint64)
    entry_to_symbol = table["symbol"].copy()
    slot_to_entry = np.repeat(np.arange(len(table), dtype=np.int32), table["frequency"])
    precision = len(slot_to_entry).bit_length() - 1
    # A corrupt block may read past the end of the stream. It gets this sentinel word, then fails its checksum.
    words = np.append(words, _WORD.type(0))

    states = directory["states"].copy()
    last_read = lengths_to_offsets(directory["n_words"])[:-1, None] - 1
    blocks = np.empty((len(directory), n_steps, LANES), _WORD)
    for step in range(n_steps):
        slot = states & (len(slot_to_entry) - 1)
        entry = slot_to_entry[slot.view(np.int64)].astype(np.intp)
        blocks[:, step] = entry_to_symbol[entry]
        states = freqs[entry] * (states >> precision) + slot - cum_freqs[entry]
        needs_renorm = states < _STATE_LOWER_BOUND
        read_indices = last_read + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm,
            states << _WORD_BITS | words.take(read_indices, mode="clip"),
            states,
        )
        last_read = read_indices[:, -1:]

    checksums = [zlib.crc32(block) for block in blocks]
    if (directory["checksum"] != checksums).any() or (
        states != _STATE_LOWER_BOUND
    ).any():
        raise CorruptDataError(
            "A block does not decode to the symbols that were encoded."
        )
    return blocks


def _build_frequency_table(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the frequency table and its precision. Counts are scaled to sum to `2**precision`, each at least 1."""
    counts = np.bincount(symbols)
    unique_symbols = np.flatnonzero(counts)
    precision = max(12, len(unique_symbols).bit_length() + 5)
    remaining_slots = (1 << precision) - len(unique_symbols)
    table = np.empty(len(unique_symbols), _ENTRY)
    table["symbol"] = unique_symbols
    table["frequency"] = 1 + np.diff(
        lengths_to_offsets(counts[unique_symbols]) * remaining_slots // len(symbols)
    )
    return table, precision
