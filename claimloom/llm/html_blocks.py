"""Split an HTML page into text blocks, each with the features used by the extraction rules."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Region labels inferred from the markup around a block. FURNITURE denotes boilerplate.
UNMARKED = "unmarked"
MAIN = "main"
ARTICLE = "article"
ARTICLE_HEADER = "article header"
FURNITURE = "furniture"
# An otherwise unmarked div or section that starts with the page title.
TITLED = "titled"

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that are implicitly closed by the next start tag of the same type if their end tag is missing.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_REGION_TAGS = _BOILERPLATE_TAGS | {"article"}
# Keywords in class names, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# A class name containing one of these words describes the article or page layout, even if it has a boilerplate keyword.
_NEUTRAL_NAMES = frozenset("category has no tag with without".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_BODY_NAMES = frozenset("body content text".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A boilerplate element containing a title is treated as a page wrapper if it has at least _WRAPPER_CHARS non-link
# characters and at least _WRAPPER_FACTOR times as many as the non-boilerplate blocks.
_WRAPPER_CHARS = 300
_WRAPPER_FACTOR = 4


class Block(NamedTuple):
    """A block of whitespace-normalised text with its link character count, tag and location in the page.

    `article` is the number of the outermost enclosing article element, and `container` is that of the block
    element's parent. Each is 0 if there is no such element below the page root.
    """

    text: str
    link_chars: int
    tag: str
    region: str
    in_form: bool
    article: int
    container: int

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.link_chars


class _Element(NamedTuple):
    number: int = 0
    tag: str = ""
    block_tag: str = "body"
    region: str = UNMARKED
    is_read: bool = True
    in_link: bool = False
    article: int = 0
    container: int = 0
    blocks_before: int = 0


def split_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order. Unclosed and stray tags are tolerated, as in a browser.

    If elements classified as boilerplate turn out to wrap the whole article, the page is parsed again with their
    boilerplate markers ignored.
    """
    parser = _BlockParser(html, frozenset())
    wrappers = parser.misnamed_wrappers()
    return _BlockParser(html, wrappers).blocks if wrappers else parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self, html: str, wrappers: frozenset[int]):
        super().__init__()
        self.blocks: list[Block] = []
        self._wrappers = wrappers
        self._open = [_Element()]
        self._n_open = Counter()
        self._n_elements = 0
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._last_title = -1
        self._titled_furniture: dict[int, range] = {}
        self.feed(html)
        self.close()
        self.end_block()
        while self._open:
            self._close_element()

    def misnamed_wrappers(self) -> frozenset[int]:
        """Return the numbers of the boilerplate elements that contain all page titles and most of the non-link text."""
        content = [block for block in self.blocks if block.region != FURNITURE]
        if not self._titled_furniture or any(
            block.tag == "h1" or block.region != UNMARKED for block in content
        ):
            return frozenset()
        min_chars = max(
            _WRAPPER_CHARS, _WRAPPER_FACTOR * sum(block.prose for block in content)
        )
        offsets = list(accumulate((block.prose for block in self.blocks), initial=0))
        spans = self._titled_furniture.items()
        return frozenset(
            number
            for number, span in spans
            if offsets[span.stop] - offsets[span.start] >= min_chars
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block_tag,
        ):
            self.handle_endtag(tag)
        if tag == "h1":
            self._open[-1] = _mark_title_container(self._open[-1], len(self.blocks))
        if tag not in _VOID_TAGS:
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._n_open[tag] - 1
        while 0 <= target_depth < self._n_open[tag]:
            self._close_element()

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_read:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._open[-1]
                in_form = self._n_open["form"] > 0
                if element.block_tag == "h1":
                    self._last_title = len(self.blocks)
                location = element.region, in_form, element.article, element.container
                self.blocks.append(
                    Block(text, self._link_chars, element.block_tag, *location)
                )
            self._parts, self._link_chars, self._after_break = [], 0, False

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        self._n_elements += 1
        parent, number = self._open[-1], self._n_elements
        if number in self._wrappers:
            region = ARTICLE if tag == "article" else parent.region
        elif self._n_open["pre"] and tag not in _BLOCK_TAGS:
            # Inside code blocks, class names such as "comment" are for syntax highlighting.
            region = parent.region
        else:
            region = _classify_region(parent.region, tag, attributes)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        is_visible = parent.is_read and tag not in _IGNORED_TAGS and not is_hidden
        if tag in _BLOCK_TAGS:
            block_tag = tag
            container = 0 if parent.tag in ("html", "body") else parent.number
        else:
            is_visible &= region in (parent.region, ARTICLE, MAIN)
            block_tag = parent.block_tag
            container = parent.container
            region = parent.region
        in_link = parent.in_link or (
            tag == "a" and _is_link(attributes.get("href"), block_tag)
        )
        article = parent.article or (number if tag == "article" else 0)
        element = _Element(
            number,
            tag,
            block_tag,
            region,
            is_visible,
            in_link,
            article,
            container,
            len(self.blocks),
        )
        self._open.append(element)
        self._n_open[tag] += 1

    def _close_element(self) -> None:
        if self._open[-1].tag in _BLOCK_TAGS:
            self.end_block()
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if element.region == FURNITURE and element.blocks_before <= self._last_title:
            self._titled_furniture[element.number] = range(
                element.blocks_before, len(self.blocks)
            )


def _mark_title_container(element: _Element, n_blocks: int) -> _Element:
    """Reclassify the parent of an h1, since the title is a stronger signal than the names of enclosing wrappers."""
    if element.tag == "article":
        return element._replace(region=ARTICLE)
    if (
        element.tag in ("div", "section")
        and element.region == UNMARKED
        and element.blocks_before == n_blocks
    ):
        return element._replace(region=TITLED)
    return element


def _is_link(href: str | None, block_tag: str) -> bool:
    """Return whether an anchor counts as a link. Anchors without an href and fragment links in headings do not."""
    return href is not None and not (block_tag in HEADINGS and href.startswith("#"))


def _classify_region(parent_region: str, tag: str, attributes: dict[str, str]) -> str:
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE if parent_region == ARTICLE else MAIN
    if (
        parent_region == FURNITURE
        or tag in ("html", "body")
        or not (attributes or tag in _REGION_TAGS)
    ):
        return parent_region
    # Ignore heading ids, which are usually generated from the heading text.
    label_attrs = (
        ("class", "role", "itemprop")
        if tag in HEADINGS
        else ("class", "id", "role", "itemprop")
    )
    labels = " ".join(attributes.get(name, "") for name in label_attrs).split()
    label_words = [
        {word.lower() for word in _NAME_WORD.findall(label)} for label in labels
    ]
    markers = {tag} & _BOILERPLATE_TAGS
    markers.update(
        *(
            words & _BOILERPLATE_NAMES
            for words in label_words
            if words.isdisjoint(_NEUTRAL_NAMES)
        )
    )
    if markers:
        return (
            ARTICLE_HEADER
            if markers == {"header"} and parent_region != UNMARKED
            else FURNITURE
        )
    is_body = any(
        words & _ARTICLE_NAMES and words <= _ARTICLE_NAMES | _BODY_NAMES
        for words in label_words
    )
    return ARTICLE if tag == "article" or is_body else parent_region
