"""Main-text extraction from web pages using two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density, and leaves
ambiguous blocks unresolved. The second pass labels those from the nearest resolved blocks on either side.
Both passes use the markup: thresholds are more lenient inside a marked-up article, or among the sibling paragraphs
that make up most of a page without semantic markup.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.html_blocks import (
    ARTICLE,
    ARTICLE_HEADER,
    FURNITURE,
    HEADINGS,
    MAIN,
    TITLED,
    Block,
    split_blocks,
)
from claimloom.llm.tasks import apply_text_udf, sanitize_text

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von war zu
    au aux avec ce dans de du elle en est et il la le les ne ou par pas pour que qui se son sur un une
    al como con del el las lo los más no para pero por su sus una y
    """.split())

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"

_SENTENCE_ENDS = tuple('.!?…。"”')
# Common comment-section headings, in the same languages as the stop words.
_COMMENTS_HEADING = re.compile(
    r"((readers?'?|user|all) )?(comments|(leser)?kommentare|commentaires|comentarios)( ?\(\d+\))?:?"
    r"|\d+ (comments?|responses?|repl(y|ies)|kommentare?|commentaires?|comentarios?)( (to|on|zu|sur|en) [“„«\"].*)?:?"
    r"|(leave|add|post) a (comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters, and densities are ratios from 0 to 1."""

    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.6
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block, in_article: bool) -> str:
        """Classify a block independently of its neighbours."""
        if in_article and block.tag == "h1":
            return GOOD
        length = len(block.text)
        words = block.text.lower().split()
        if block.link_chars > length * (
            self.max_link_density_in_article if in_article else self.max_link_density
        ):
            return BAD
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        is_prose = stop_density >= self.low_stop_density
        is_sentence = block.text.endswith(_SENTENCE_ENDS)
        if in_article:
            if (length >= self.short_chars and is_prose) or length >= self.long_chars:
                return GOOD
            return NEAR_GOOD if length >= self.short_chars or is_sentence else SHORT
        if "©" in block.text:
            return BAD
        if length < self.short_chars:
            return BAD if block.link_chars else SHORT
        if length >= self.long_chars and stop_density >= self.high_stop_density:
            return GOOD
        # A sentence or two may lack stop words by chance.
        return (
            NEAR_GOOD
            if is_prose
            else SHORT if is_sentence and length < self.long_chars else BAD
        )


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's good blocks, in page order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space. Pages are parsed in
    full, however long or malformed. Null or empty HTML, or a page with no good blocks, yields an empty string.
    Duplicate rows are processed independently, and other columns pass through, except that an existing `text` is
    overwritten. Empty input yields an empty result. No shuffle is needed.
    """

    def extract(documents: pa.Array) -> pa.Array:
        texts = (
            "\n\n".join(main_blocks(split_blocks(html), rules))
            for html in documents.to_pylist()
        )
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text",
        apply_text_udf(
            pages.sparkSession, extract, "string", sanitize_text(html_column)
        ),
    )


def main_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[str]:
    """Return the text of each block labelled good after both passes."""
    blocks = _remove_teasers(
        _remove_comment_sections(_remove_boilerplate(blocks), rules), rules
    )
    regions = _find_article_regions(blocks)
    if regions:
        # Text outside a marked-up article should not influence the labels of its boundary blocks.
        blocks = [block for block in blocks if block.region in regions]
    article_indices = range(len(blocks)) if regions else _find_main_paragraphs(blocks)
    labels = [
        rules.judge(block, i in article_indices) for i, block in enumerate(blocks)
    ]
    if GOOD not in labels and NEAR_GOOD in labels:
        # An article of short paragraphs has no good block after the first pass, so promote the longest near-good one.
        labels[
            max(
                range(len(blocks)),
                key=lambda i: (labels[i] == NEAR_GOOD, len(blocks[i].text)),
            )
        ] = GOOD
    final_labels = propagate_labels(
        labels, [block.tag in HEADINGS for block in blocks], GOOD if regions else BAD
    )
    return [block.text for block, label in zip(blocks, final_labels) if label == GOOD]


def propagate_labels(
    labels: Sequence[str], is_heading: Sequence[bool], boundary_label: str
) -> list[str]:
    """Resolve ambiguous labels from their neighbours (the second pass), assuming `boundary_label` beyond both ends.

    A near-good block becomes good if the nearest resolved block on either side is good. A short block then becomes
    good if those on both sides are good; a short heading only needs the following one to be good.
    """

    def find_neighbour_labels(current: Sequence[str]) -> list[tuple[str, str]]:
        def forward_fill(sequence: Sequence[str]) -> list[str]:
            return list(
                accumulate(
                    sequence,
                    lambda acc, x: x if x in (GOOD, BAD) else acc,
                    initial=boundary_label,
                )
            )

        return list(
            zip(forward_fill(current)[:-1], reversed(forward_fill(current[::-1])[:-1]))
        )

    labels = [
        (GOOD if GOOD in neighbours else BAD) if label == NEAR_GOOD else label
        for label, neighbours in zip(labels, find_neighbour_labels(labels))
    ]
    return [
        (
            (GOOD if after == GOOD and (heading or before == GOOD) else BAD)
            if label == SHORT
            else label
        )
        for label, heading, (before, after) in zip(
            labels, is_heading, find_neighbour_labels(labels)
        )
    ]


def _remove_boilerplate(blocks: Sequence[Block]) -> list[Block]:
    """Drop boilerplate regions, forms, and non-heading blocks in article headers.

    If a form contains an `h1`, it is assumed to wrap the whole page, and form content is kept.
    """
    form_wraps_page = any(block.in_form and block.tag == "h1" for block in blocks)
    return [
        block
        for block in blocks
        if block.region != FURNITURE
        and (block.region != ARTICLE_HEADER or block.tag in HEADINGS)
        and (form_wraps_page or not block.in_form)
    ]


def _remove_comment_sections(blocks: Sequence[Block], rules: BlockRules) -> list[Block]:
    """Drop comment sections that follow body text, up to the next heading of the same or a higher level."""
    content_blocks = []
    comment_tag = None
    seen_body_text = False
    for block in blocks:
        if block.tag == "h1":
            comment_tag, seen_body_text = None, False
        elif block.tag not in HEADINGS:
            seen_body_text |= block.prose >= rules.short_chars
        elif comment_tag is None or block.tag <= comment_tag:
            comment_tag = (
                block.tag
                if seen_body_text and _COMMENTS_HEADING.fullmatch(block.text)
                else None
            )
        if comment_tag is None:
            content_blocks.append(block)
    return content_blocks


def _remove_teasers(blocks: Sequence[Block], rules: BlockRules) -> list[Block]:
    """If any article element has both a title and body text, drop those missing either as teasers or comments."""
    with_title = {
        block.article for block in blocks if block.article and block.tag == "h1"
    }
    with_text = {
        block.article
        for block in blocks
        if block.tag not in HEADINGS and block.prose >= rules.short_chars
    }
    full_articles = with_title & with_text
    return [
        block
        for block in blocks
        if not full_articles or not block.article or block.article in full_articles
    ]


def _find_main_paragraphs(blocks: Sequence[Block]) -> range:
    """Return the index range spanning the sibling paragraphs that hold over half the prose, or an empty range."""
    paragraphs = {
        i: block
        for i, block in enumerate(blocks)
        if block.tag == "p" and "©" not in block.text
    }
    prose_lengths = Counter()
    for block in paragraphs.values():
        prose_lengths[block.container] += block.prose
    container = max(prose_lengths, key=prose_lengths.get, default=0)
    if not container or 2 * prose_lengths[container] <= sum(
        block.prose for block in blocks
    ):
        return range(0)
    indices = [i for i, block in paragraphs.items() if block.container == container]
    return range(indices[0], indices[-1] + 1)


def _find_article_regions(blocks: Sequence[Block]) -> tuple[str, ...]:
    """Return the regions that contain the article, or an empty tuple if none qualify.

    Marked-up regions qualify if they contain the title or a third of the prose. A `TITLED` region needs half the prose.
    """

    def count_prose_chars(subset: Sequence[Block]) -> int:
        return sum(block.prose for block in subset)

    for regions in ((ARTICLE, ARTICLE_HEADER), (MAIN, ARTICLE, ARTICLE_HEADER)):
        region_blocks = [block for block in blocks if block.region in regions]
        has_body = any(block.region != ARTICLE_HEADER for block in region_blocks)
        if has_body and (
            3 * count_prose_chars(region_blocks) >= count_prose_chars(blocks)
            or any(block.tag == "h1" for block in region_blocks)
        ):
            return regions
    titled_blocks = [block for block in blocks if block.region == TITLED]
    return (
        (TITLED,)
        if titled_blocks
        and 2 * count_prose_chars(titled_blocks) >= count_prose_chars(blocks)
        else ()
    )
