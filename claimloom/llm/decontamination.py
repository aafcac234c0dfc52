"""Find approximate matches of benchmark passages in documents using q-gram filtering (Rasmussen et al., 2006).

By the q-gram lemma, if a passage of `m` characters occurs with at most `k` edits, at least `m + 1 - q * (k + 1)` of
its q-grams are intact, and they lie on at most `k + 1` adjacent diagonals. Shared q-grams are therefore counted in
overlapping diagonal bands. Each item is indexed once, the threshold is checked for the passage at every offset, and
a passage is aligned only in the bands where it meets the threshold. The filter has no false negatives.

Texts are normalised before comparison: lowercased, with each run of non-alphanumeric characters replaced by one space.
"""

import logging
import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    slices,
)
from claimloom.llm.tasks import Batches, map_records, apply_text_udf, sanitize_text
from claimloom.plans.lineage import materialize, materialize_measured

log = logging.getLogger(__name__)

PASSAGES_PER_BLOCK = 50_000

_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)
_EMPTY_MATCHES = np.empty((4, 0), np.int64)
_SPACE = ord(" ")
_CODE_POINT_BITS = sys.maxunicode.bit_length()
# Code point ranges of scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),
        (0x1000, 0x10A0),
        (0x1780, 0x1800),
        (0x3000, 0x3130),
        (0x31F0, 0x3200),
        (0x3400, 0xA000),
        (0xF900, 0xFB00),
        (0xFF66, 0xFFA0),
        (0x20000, 0x40000),
    ]
)
# A task searches chunks of _SEARCH_CHARS characters, splitting any chunk with more than _SEARCH_HITS q-gram hits.
_SEARCH_CHARS = 2**18
_SEARCH_HITS = 2**21
_PASSAGES_PER_ALIGNMENT = 2**13


@dataclass(frozen=True)
class MatchRule:
    """Contamination criteria: a benchmark passage matches if at most `error_rate` of its characters are edited.

    Passages are sliding windows of `passage_chars` characters over an item; a shorter item is a single passage.
    Items shorter than `min_chars` must match exactly on word boundaries, as fuzzy matches would occur by chance.
    """

    passage_chars: int = 100
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24

    def __post_init__(self):
        if (
            not 1 <= self.q <= min(8, self.min_chars)
            or self.passage_chars < self.min_chars
        ):
            raise ValueError(
                "q must be from 1 to 8, and no passage may be shorter than q or min_chars."
            )

    def edit_budget(self, length: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each passage length, capped so at least one q-gram stays intact."""
        return np.minimum(
            (length * self.error_rate + 1e-9).astype(np.int64), length // self.q - 1
        )


def find_benchmark_passages(
    rows: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_column: str = "text",
    passages_per_block: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Add a `matches` column with each row's sorted, deduplicated matches against `benchmark` (`item_id`, `text`).

    Each match has an `item_id`, the `start` and exclusive `end` (in code points) of the span covered by overlapping
    passages of that item, and the minimum `edits` among those passages. Documents are never shuffled: whole items
    are broadcast in blocks of about `passages_per_block` passage lengths, with one pass over the corpus per block.

    Texts are searched in full, and null or empty texts match nothing. Items with no alphanumeric characters are
    skipped and counted in a warning. Items without an id match with a null id. Items with identical text are all
    reported. Duplicate rows are each searched. Other columns are preserved, but an existing `matches` column is
    overwritten. Either input may be empty.
    """

    def normalize(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield from (
                (item["item_id"], normalize_text(item["text"]))
                for item in batch.to_pylist()
            )

    length = F.length("passage")
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    passages_df = map_records(
        items_df, normalize, "item_id bigint, passage string"
    ).distinct()
    passages_df, metrics = materialize_measured(
        passages_df,
        "passages",
        passages=F.zeroifnull(F.sum(F.ceil(length / rule.passage_chars))),
        blank=F.count_if(length == 0),
        short=F.count_if(length.between(1, rule.min_chars - 1)),
    )
    if metrics["blank"]:
        log.warning(
            "%d benchmark items have no letters or digits to search for.",
            metrics["blank"],
        )
    if metrics["short"]:
        log.warning(
            "%d benchmark items are short: they match only exactly, perhaps by chance.",
            metrics["short"],
        )
    passages_df = passages_df.filter(length > 0)
    n_blocks = math.ceil(metrics["passages"] / passages_per_block)

    result_df = rows.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    for block_id in range(n_blocks):
        if block_id:
            # Materialise between blocks so that a task never holds more than one index.
            result_df = materialize(result_df, "matches")
        block = passages_df.filter(
            F.pmod(F.xxhash64("item_id", "passage"), F.lit(n_blocks)) == block_id
        )
        result_df = result_df.withColumn(
            "matches",
            F.array_union("matches", _build_matches_column(block, rule, text_column)),
        )
    return result_df.withColumn("matches", F.array_sort("matches"))


def _build_matches_column(
    block: DataFrame, rule: MatchRule, text_column: str
) -> Column:
    passages = block.toArrow()
    if not passages.num_rows:
        return F.array().cast(_MATCHES_SCHEMA)
    index = block.sparkSession.sparkContext.broadcast(PassageIndex(passages, rule))
    return apply_text_udf(
        block.sparkSession,
        lambda texts: index.value.search(texts),
        _MATCHES_SCHEMA,
        sanitize_text(text_column),
    )


def normalize_text(text: str) -> str:
    """Lowercase the text, replace each run of non-alphanumeric characters with one space, and trim it."""
    return (
        _collapse_spaces(_build_case_fold_table()[_to_code_points(text)])[0]
        .tobytes()
        .decode("utf-32-le")
        .strip()
    )


class PassageIndex:
    """Hashed q-gram inverted index over a table of `item_id` and `passage` (the item's full normalised text)."""

    def __init__(self, passages: pa.Table, rule: MatchRule):
        self._q = rule.q
        self._item_ids = passages["item_id"].combine_chunks()
        self._codes = _to_code_points("".join(passages["passage"].to_pylist()))
        self._lengths = pc.utf8_length(passages["passage"]).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._passage_chars = np.minimum(self._lengths, rule.passage_chars)
        is_short = self._lengths < rule.min_chars
        self._short_items = _PhraseTrie(
            self._codes, self._starts, self._lengths, np.flatnonzero(is_short)
        )
        self._budgets = np.where(is_short, 0, rule.edit_budget(self._passage_chars))
        self._needed = self._passage_chars + 1 - rule.q * (self._budgets + 1)
        # A band spans two adjacent bins, so any bin_width + 1 consecutive diagonals fit within one band.
        self._bin_width = max(1, int(self._budgets.max()))
        self._reach = int(self._passage_chars.max()) + self._bin_width
        self._longest = int(self._lengths.max())

        n_grams = np.where(is_short, 0, self._lengths - rule.q + 1)
        self._slot_bits = min(24, int(n_grams.sum()).bit_length() + 4)
        slots = self._slots(self._codes)[concat_ranges(self._starts, n_grams)]
        order = np.argsort(slots)
        self._item_of = offsets_to_parent_indices(lengths_to_offsets(n_grams)).astype(
            np.int32
        )[order]
        self._offset_of = concat_ranges(np.zeros_like(n_grams), n_grams).astype(
            np.int32
        )[order]
        self._is_used = np.zeros(1 << self._slot_bits, bool)
        self._is_used[slots] = True
        self._slot_bounds = np.zeros(len(self._is_used) + 1, np.int32)
        np.add.at(self._slot_bounds, slots + 1, np.int32(1))
        np.cumsum(self._slot_bounds, out=self._slot_bounds)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of matches for each text."""
        # Concatenate the texts with padding too wide for any alignment to cross within its edit budget.
        gap = self._bin_width + 1
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + gap)
        folded = _build_case_fold_table().take(
            _to_code_points("".join(text + " " * gap for text in texts.to_pylist()))
        )
        folded[offsets[1:, None] - np.arange(1, gap + 1)] = 0
        codes, keep_mask = _collapse_spaces(folded)
        source_positions = np.flatnonzero(keep_mask)

        def clip_to_texts(found: np.ndarray) -> np.ndarray:
            # Spans from adjacent texts could overlap in the padding, so clip them before comparing.
            key, start, end, edits = found
            text_idx = (
                np.searchsorted(offsets, source_positions[(start + end) // 2], "right")
                - 1
            )
            start = np.maximum(
                source_positions.take(start, mode="clip"), offsets[text_idx]
            )
            end = np.minimum(
                source_positions.take(end - 1, mode="clip") + 1,
                offsets[text_idx + 1] - gap,
            )
            return np.stack([key, start, end, edits])

        found = map(_merge_overlapping_matches, self._occurrences(codes, clip_to_texts))
        item, start, end, edits = _merge_overlapping_matches(
            np.hstack([clip_to_texts(self._short_items.search(codes)), *found])
        )
        text_idx = np.searchsorted(offsets, start, "right") - 1
        matches = pa.StructArray.from_arrays(
            [
                self._item_ids.take(item),
                start - offsets[text_idx],
                end - offsets[text_idx],
                edits,
            ],
            ["item_id", "start", "end", "edits"],
        )
        order = np.argsort(text_idx, kind="stable")
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx[order], np.arange(len(texts) + 1)),
            matches.take(order),
        )

    def _occurrences(
        self, codes: np.ndarray, map_spans: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield passage matches as stacked (item, start, end, edits) arrays, one batch of items at a time."""
        chunk_starts = range(0, len(codes), _SEARCH_CHARS)
        runs = np.hstack(
            [
                self._dense_runs(codes, start, start + _SEARCH_CHARS)
                for start in chunk_starts
            ]
        )
        runs = runs[:, np.argsort(runs[0], kind="stable")]
        item_offsets = np.append(find_run_starts(runs[0]), runs.shape[1])
        for batch in slices(
            np.add.reduceat(runs[3], item_offsets[:-1]), _PASSAGES_PER_ALIGNMENT
        ):
            batch_runs = runs[:, item_offsets[batch.start] : item_offsets[batch.stop]]
            parts = slices(batch_runs[3], _PASSAGES_PER_ALIGNMENT)
            aligned = [
                _select_best_matches(map_spans(self._align(codes, batch_runs[:, part])))
                for part in parts
            ]
            found = _select_best_matches(np.hstack(aligned))
            found[0] = np.searchsorted(self._starts, found[0], "right") - 1
            yield found

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions only add false positives to the filter."""
        low_bytes = np.append(codes.astype(np.uint8), np.zeros(8, np.uint8))
        grams = np.ndarray(len(codes), "<u8", low_bytes, strides=(1,)) << 8 * (
            8 - self._q
        )
        grams *= HASH_MULTIPLIER
        grams >>= 64 - self._slot_bits
        return grams.view(np.int64)

    def _dense_runs(self, codes: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Find runs of consecutive passages that meet the q-gram threshold in one band, within a chunk of text.

        Return stacked arrays of item, first diagonal to align, first passage offset and passage count.
        """
        slots = self._slots(codes[start : stop + self._reach])
        positions = np.flatnonzero(self._is_used.take(slots))
        posting_starts = self._slot_bounds.take(slots[positions])
        n_hits = self._slot_bounds.take(slots[positions] + 1) - posting_starts
        if n_hits.sum() > _SEARCH_HITS and stop - start > self._reach:
            middle = (start + stop) // 2
            return np.hstack(
                [
                    self._dense_runs(codes, start, middle),
                    self._dense_runs(codes, middle, stop),
                ]
            )

        hits = concat_ranges(posting_starts, n_hits)
        offsets = self._offset_of.take(hits)
        n_bins = (len(slots) + self._longest) // self._bin_width + 2
        bins = (
            np.repeat(positions + self._longest, n_hits) - offsets
        ) // self._bin_width
        bins += self._item_of.take(hits) * np.int64(n_bins)
        order = np.argsort(bins)
        bins = bins.take(order)
        starts = find_run_starts(bins)
        counts = np.diff(starts, append=len(bins))
        bins = bins[starts]
        counts[:-1] += counts[1:] * (np.diff(bins) == 1)
        is_candidate = counts >= self._needed.take(bins // n_bins)
        item, first_bin = np.divmod(bins[is_candidate], n_bins)
        hit_offsets = offsets[
            order[concat_ranges(starts[is_candidate], counts[is_candidate])]
        ]
        band, offset, n_passages = self._dense_passages(
            item, hit_offsets, counts[is_candidate]
        )
        # The alignment may extend one bin before the first bin containing an intact q-gram.
        diagonal = start + (first_bin[band] - 1) * self._bin_width - self._longest
        return np.stack([item[band], diagonal, offset, n_passages])

    def _dense_passages(
        self, item: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each candidate run's band, first offset and length, given each band's item and q-gram hit offsets."""
        # Flatten the bands onto one axis, with a stride large enough that no passage spans two bands.
        stride = self._longest + self._reach
        grams = np.sort(
            offsets_to_parent_indices(lengths_to_offsets(counts)) * stride + offsets
        )
        grams = grams[find_run_starts(grams)]
        item = item[grams // stride]
        band_start = grams - grams % stride
        # A passage meets a threshold of n hits if it contains the nth hit, counting from its own first hit.
        last_required = np.append(grams, len(counts) * stride).take(
            np.arange(len(grams)) + self._needed[item] - 1, mode="clip"
        )
        starts = np.maximum(np.append(0, grams + 1)[:-1], band_start)
        starts = np.maximum(starts, last_required + self._q - self._passage_chars[item])
        sizes = (
            np.minimum(
                grams, band_start + self._lengths[item] - self._passage_chars[item]
            )
            + 1
            - starts
        )
        starts = starts[sizes > 0]
        sizes = sizes[sizes > 0]
        runs = find_run_starts(starts - lengths_to_offsets(sizes)[:-1])
        return *np.divmod(starts[runs], stride), np.add.reduceat(sizes, runs)

    def _align(self, codes: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Return stacked (index position, start, end, edits) arrays for passages that align within the edit budget.

        Banded edit distance is computed for all passages in lockstep, one character at a time, pruning those over
        budget. Each DP cell encodes `edits * band width + starting diagonal`.
        """
        item, diagonal = np.repeat(runs[:2], runs[3], axis=1)
        offset = concat_ranges(runs[2], runs[3])
        passage = self._starts[item] + offset
        diagonal = diagonal + offset
        width = 3 * self._bin_width
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        cells = np.tile(band_offsets, len(item))
        chars = codes.take(diagonal + band_offsets, mode="wrap")
        found = [_EMPTY_MATCHES]
        for row in range(self._passage_chars[item].max()):
            deletion_costs = cells[1:] + width
            cells += (chars != self._codes.take(passage + row, mode="clip")) * np.int32(
                width
            )
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            for previous, current in pairwise(cells):
                np.minimum(current, previous + width, out=current)

            edits, start_offset = np.divmod(cells.min(axis=0), width)
            within_budget = edits <= self._budgets[item]
            chars_left = self._passage_chars[item] - row - 1
            if (is_match := within_budget & (chars_left == 0)).any():
                end = diagonal[is_match] + row + 1 + cells[:, is_match].argmin(axis=0)
                found.append(
                    np.stack(
                        [
                            passage[is_match],
                            (diagonal + start_offset)[is_match],
                            end,
                            edits[is_match],
                        ]
                    )
                )
            is_active = within_budget & (chars_left > 0)
            if not is_active.any():
                break
            # Pruning copies the remaining passages, so defer it until enough are inactive.
            if is_active.mean() < 0.75:
                state = (cells, chars, item, passage, diagonal)
                cells, chars, item, passage, diagonal = (
                    array.compress(is_active, axis=-1) for array in state
                )
            chars = np.vstack(
                [chars[1:], codes.take(diagonal + row + width, mode="wrap")]
            )
        return np.hstack(found)


class _PhraseTrie:
    """Character trie for exact, whole-word matching of a subset of the indexed items."""

    def __init__(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        items: np.ndarray,
    ):
        # Each level stores its sorted (parent, character) node keys, the items ending at each node, and their offsets.
        self._levels = []
        node = np.zeros(len(items), np.int64)
        for depth in range(lengths[items].max(initial=0)):
            nodes, node = np.unique(
                node << _CODE_POINT_BITS | codes[starts[items] + depth],
                return_inverse=True,
            )
            is_terminal = lengths[items] == depth + 1
            offsets = lengths_to_offsets(
                np.bincount(node[is_terminal], minlength=len(nodes))
            )
            self._levels.append(
                (nodes, items[is_terminal][np.argsort(node[is_terminal])], offsets)
            )
            items = items[~is_terminal]
            node = node[~is_terminal]

    def search(self, codes: np.ndarray) -> np.ndarray:
        """Return matches as stacked (item, start, end, edits) arrays. Each text must end with padding."""
        if not self._levels:
            return _EMPTY_MATCHES
        # In scripts written without spaces, any character can be a word boundary.
        is_break = (codes <= _SPACE) | (
            np.searchsorted(_UNSPACED_SCRIPT_RANGES, codes, "right") % 2 == 1
        )
        is_boundary = np.append(True, is_break) | np.append(is_break, True)
        start = np.flatnonzero(is_boundary[:-1] & (codes > _SPACE))
        node, found = np.zeros_like(start), []
        for depth, (nodes, items, offsets) in enumerate(self._levels):
            child_keys = node << _CODE_POINT_BITS | codes[start + depth]
            node = np.searchsorted(nodes, child_keys)
            exists = nodes.take(node, mode="clip") == child_keys
            start, node = start[exists], node[exists]
            n_items = (offsets[node + 1] - offsets[node]) * is_boundary[
                start + depth + 1
            ]
            pos = np.repeat(start, n_items)
            found.append(
                np.stack(
                    [
                        items[concat_ranges(offsets[node], n_items)],
                        pos,
                        pos + depth + 1,
                        np.zeros_like(pos),
                    ]
                )
            )
        return np.hstack(found)


def _group_overlapping_spans(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort stacked (key, start, end, edits) arrays and assign a group id to overlapping spans with the same key."""
    key, start, end, _ = found = found[:, np.lexsort(found[2::-1])]
    shift = key * (end.max(initial=0) - start.min(initial=0))
    is_new_group = (start + shift)[1:] >= np.maximum.accumulate(end + shift)[:-1]
    return found, lengths_to_offsets(is_new_group)[: len(key)]


def _select_best_matches(found: np.ndarray) -> np.ndarray:
    """Deduplicate passage matches reported by adjacent bands, keeping the one with the fewest edits."""
    found, group_ids = _group_overlapping_spans(found)
    return found[:, np.lexsort((found[3], group_ids))[find_run_starts(group_ids)]]


def _merge_overlapping_matches(found: np.ndarray) -> np.ndarray:
    """Merge an item's overlapping passage matches into one span with the minimum edit count."""
    (item, start, end, edits), group_ids = _group_overlapping_spans(found)
    first_idx = find_run_starts(group_ids)
    return np.stack(
        [
            item[first_idx],
            start[first_idx],
            np.maximum.reduceat(end, first_idx),
            np.minimum.reduceat(edits, first_idx),
        ]
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _collapse_spaces(folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collapse repeated spaces in case-folded code points, returning the result and a mask of retained positions."""
    keep_mask = folded != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return folded[keep_mask], keep_mask


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters),
        "<u4",
    )
