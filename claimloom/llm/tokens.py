"""Encode texts as token IDs, without truncation, using any tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimloom.llm.arrays import lengths_to_offsets, byte_lengths, slices, split_words
from claimloom.llm.tasks import Batches, slice_text_batches
from claimloom.sources import folders

# Token IDs are stored in binary columns as packed values of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 8 * 2**20
_CALL_BYTES = 2**16
_CACHE_BYTES = 64 * 2**20
_LATIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(128), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PUNCTUATION = ".,;:!?#$%&*"
# Covers several kinds of words, separated by every kind of ASCII whitespace.
_PROBE_TEXT = f" One two  THREE\nfour,\tfive\r\n\n6 78 isn't\x0b(é)\x0c… Mr. Été!! etc. {_LATIN_LETTERS}{_PUNCTUATION} "


class Encoder:
    """Tokenizes texts and appends `end_id` to each.

    A word-level tokenizer ignores case and whitespace, and encodes words independently of trailing punctuation. For
    these tokenizers, each distinct word is encoded once and stored in a size-limited cache, which is several times
    faster and produces the same IDs. A probe text detects word-level tokenizers; all others encode the full text.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        token_lists = (
            self._encode_by_word(texts)
            if self._is_word_level
            else self._encode_each(texts)
        )
        offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        token_ids = np.insert(
            token_lists.flatten().to_numpy(), offsets[1:], self._end_id
        )
        return token_ids.astype(TOKEN_ID_DTYPE, copy=False), offsets + np.arange(
            len(offsets)
        )

    def encode_batches(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the `doc_id` column, token IDs and offsets for each slice of the input batches."""
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield batch["doc_id"], *self.encode(batch["text"])
        # The Python worker is reused and would otherwise hold its peak memory through all later stages.
        pa.default_memory_pool().release_unused()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_word_level(self) -> bool:
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array([_PROBE_TEXT, added_tokens, added_tokens.swapcase()])
        return self._encode_by_word(probes).equals(self._encode_each(probes))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._word_ids[:0]]
        for row_slice in slices(byte_lengths(texts), _CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._word_ids.type)
            )
        return pa.concat_arrays(chunks)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = split_words(texts.cast(pa.string()))
        words = pc.dictionary_encode(words)
        word_parts = pc.dictionary_encode(
            pa.concat_arrays(_split_trailing_punctuation(words.dictionary))
        )
        interleaved_indices = word_parts.indices.to_numpy().reshape(2, -1).T.ravel()
        word_ids = _concat_lists(
            self._recall(word_parts.dictionary).take(interleaved_indices),
            slice(None, None, 2),
        )
        return _concat_lists(word_ids.take(words.indices), word_offsets)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up token IDs for distinct `words` in the cache, tokenizing any misses."""
        cache_hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()

        # Words containing only a-z can skip normalization and pre-tokenization, which dominate tokenizer time.
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
            zero_copy_only=False
        )
        plain_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & (is_plain == flag))
            for flag in (True, False)
        )
        tokenized = map(
            self._tokenizer.model.tokenize,
            words.take(plain_misses).to_numpy(zero_copy_only=False),
        )
        plain_ids = pa.array(
            [[token.id for token in tokens] for tokens in tokenized],
            self._word_ids.type,
        )
        word_ids = pa.concat_arrays(
            [self._word_ids, plain_ids, self._encode_each(words.take(other_misses))]
        )

        cache_misses = np.concatenate([plain_misses, other_misses])
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        if self._words.nbytes + word_ids.nbytes <= _CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(cache_misses)]),
                word_ids,
            )
        return word_ids.take(cache_indices)


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split words of Latin letters into a lowercase stem and trailing punctuation. Other words are left unchanged."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    is_splittable = byte_lengths(stems) + byte_lengths(suffixes) == byte_lengths(words)
    return [
        pc.if_else(is_splittable, pc.utf8_lower(stems), words),
        pc.if_else(is_splittable, suffixes, ""),
    ]


def _concat_lists(
    lists: pa.ListArray, group_offsets: np.ndarray | slice
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `group_offsets`."""
    return pa.ListArray.from_arrays(
        lists.offsets.to_numpy()[group_offsets], lists.values
    )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast an `Encoder`, about the size of the tokenizer file, to the executors. Workers reuse it across tasks."""
    return spark.sparkContext.broadcast(
        Encoder(folders.read_text(spark, tokenizer_file), end_id)
    )


def default_tokenizer_file() -> str:
    """Return the path of the word-level tokenizer file in the folder set by the TOKENIZER_DIR environment variable."""
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
