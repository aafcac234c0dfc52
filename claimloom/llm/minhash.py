"""Shingle sets, b-bit MinHash signatures (Li and König, 2010), and their multi-index keys (Norouzi et al., 2012).

The Hamming distance between two signatures is the number of positions where their b-bit symbols differ. Split the
positions into `m` chunks. By the pigeonhole principle, two signatures at a distance below `m * (e + 1)` differ in at
most `e` positions of some chunk. Each signature therefore gets one key per chunk and choice of `e` masked positions,
which guarantees that every pair within the radius shares a key.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from claimloom.llm.arrays import lengths_to_offsets, chain, hash_strings, split_words

SYMBOL_DTYPE = np.dtype("<u2")


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words yields
    a single shingle, or none if it has no words.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_hashes = shingle_hashes = hash_strings(words)
    for offset in range(1, shingle_words):
        shingle_hashes = chain(shingle_hashes[:-1], word_hashes[offset:])

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < shingle_words:
            return (
                reduce(chain, word_hashes[start:stop, None])
                if stop > start
                else word_hashes[:0]
            )
        sorted_hashes = np.sort(shingle_hashes[start : stop - shingle_words + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [
        get_distinct_shingles(start, stop)
        for start, stop in pairwise(word_offsets.tolist())
    ]


@dataclass(frozen=True)
class MultiIndex:
    """Generates signatures and keys for finding sets with a Jaccard similarity of at least `similarity`.

    The radius is the smallest for which a pair at exactly that similarity is missed with probability at most
    `miss_rate`.
    """

    similarity: float
    n_symbols: int = 96
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or not 1 <= self.bits <= 8 * SYMBOL_DTYPE.itemsize
        ):
            raise ValueError(
                "The similarity must be above 0 and at most 1, and a symbol has 1 to 16 bits."
            )
        if min(map(len, self.chunks)) <= self.chunk_errors:
            raise ValueError(
                "The signature is too short for this similarity: every pair would share a key."
            )

    @cached_property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures form a candidate pair."""
        n = self.n_symbols
        p_mismatch = (1 - self.similarity) * (1 - 2.0**-self.bits)
        pmf = (
            math.comb(n, d) * p_mismatch**d * (1 - p_mismatch) ** (n - d)
            for d in range(n + 1)
        )
        return next(
            (d for d, cdf in enumerate(accumulate(pmf)) if 1 - cdf <= self.miss_rate), n
        )

    @cached_property
    def chunks(self) -> list[range]:
        """The position range of each chunk, using the fewest chunks that satisfy the pigeonhole bound."""
        n_chunks = self.radius // (self.chunk_errors + 1) + 1
        return [
            range(*bounds)
            for bounds in pairwise(
                self.n_symbols * i // n_chunks for i in range(n_chunks + 1)
            )
        ]

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per set. An empty set yields all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = np.zeros((len(shingle_sets), self.n_symbols), SYMBOL_DTYPE)
        non_empty = np.flatnonzero(sizes)
        if len(non_empty):
            # Multiplying by an odd number permutes the odd 32-bit integers.
            hashes = np.concatenate(shingle_sets).astype(np.uint32) | 1
            starts = lengths_to_offsets(sizes)[non_empty]
            permuted = np.empty_like(hashes)
            for position in range(self.n_symbols):
                np.multiply(hashes, xxh32_intdigest(b"", position) | 1, out=permuted)
                signatures[non_empty, position] = (
                    np.minimum.reduceat(permuted, starts) >> 1 & (1 << self.bits) - 1
                )
        return signatures

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of signatures is within the Hamming radius."""
        return (left != right).sum(axis=1, dtype=np.uint16) <= self.radius

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Explode each `id` and binary `signature` into one (`id`, `key`) row per multi-index key."""
        width = SYMBOL_DTYPE.itemsize
        variants = [
            [
                width * chunk.start + 1,
                width * len(chunk),
                *(width * position + 1 for position in masked_positions),
            ]
            for chunk in self.chunks
            for masked_positions in combinations(range(len(chunk)), self.chunk_errors)
        ]
        variant = F.col("variant")
        masked = F.substring("signature", variant[0], variant[1])
        for i in range(self.chunk_errors):
            masked = F.overlay(masked, F.lit(bytes(width)), variant[2 + i])
        variants_array = F.from_json(F.lit(str(variants)), "array<array<int>>")
        exploded = signatures.select(
            "id", "signature", F.explode(variants_array).alias("variant")
        )
        return exploded.select("id", F.xxhash64(variant, masked).alias("key"))
