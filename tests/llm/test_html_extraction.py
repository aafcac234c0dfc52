"""Tests for HTML block classification and main text extraction on synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.html_blocks import split_blocks
from claimloom.llm.html_extraction import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    BlockRules,
    extract_main_text,
    propagate_labels,
    main_blocks,
)
from claimloom.llm.queries import page_texts
from tests.llm.corpus import (
    PAGE_SCHEMA,
    assert_clashing_columns_preserved,
    with_clashing_columns,
)
from tests.support import connect_duckdb, create_dataframe, collect_sorted_rows

LONG_PARAGRAPH = (
    "This is one of the paragraphs of the article, and it goes on for a while in the way that prose does. "
    * 3
)
FIRST = f"First. {LONG_PARAGRAPH}".strip()
SECOND = f"Second. {LONG_PARAGRAPH}".strip()
MEDIUM_PARAGRAPH = "It is a block of middling length that has some of the words which are common in prose."
KEYWORD_SPAM = "cheap shoes discount boots sale sandals outlet trainers bargain slippers wholesale laces"
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About this site</a></ul>"


def extract_main_blocks(page):
    return main_blocks(split_blocks(page), BlockRules())


def test_extracts_article_without_semantic_markup():
    blocks = [
        "Site name",
        NAV_LINKS_HTML,
        "<h2>A title</h2>",
        FIRST,
        "Short, inside.",
        SECOND,
        MEDIUM_PARAGRAPH,
        "Short, outside.",
    ]
    blocks += [
        KEYWORD_SPAM,
        MEDIUM_PARAGRAPH,
        f"© {LONG_PARAGRAPH}",
        f"<a href=/x>{LONG_PARAGRAPH}</a>",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_main_blocks(page) == [
        "A title",
        FIRST,
        "Short, inside.",
        SECOND,
        MEDIUM_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{LONG_PARAGRAPH}</p></{tag}>"
            for tag in ("nav", "header", "footer", "aside", "form", "noscript")
        ),
        *(
            f'<div class="x {css_class}"><p>{LONG_PARAGRAPH}</div>'
            for css_class in ("cookie-notice", "ad", "leftSidebar", "comment_list")
        ),
        f'<section id="comments"><article><h3>A reader</h3><p>{LONG_PARAGRAPH}</p></article></section>',
        f'<div role="navigation">{LONG_PARAGRAPH}</div><p hidden>{LONG_PARAGRAPH}<p style="display: none">{LONG_PARAGRAPH}',
        f'<script>var a = "<p>{LONG_PARAGRAPH}</p>";</script><style>p {{}}</style><!-- {LONG_PARAGRAPH} -->',
    ],
)
@pytest.mark.parametrize("wrapper", ["div", "main", "article"])
def test_removes_prose_like_boilerplate_at_any_position(furniture, wrapper):
    page = f"{furniture}<{wrapper}><h1>Title</h1><p>{FIRST}</p>{furniture}<p>Yes</p><p>{SECOND}</{wrapper}>{furniture}"
    assert extract_main_blocks(page) == ["Title", FIRST, "Yes", SECOND]


def test_article_element_keeps_short_and_non_prose_blocks_but_drops_link_lists():
    page = f"""<body class="has-sidebar nav-open"><div class="with-sidebar"><p>{LONG_PARAGRAPH}</p>
        <article class="post tag-social"><header><h1>Title</h1><p>By a writer</p></header><p>{KEYWORD_SPAM}</p>
        <ul><li>One<li>Two</ul><p>The end.</p><h3>More to read</h3>{NAV_LINKS_HTML}</article></div>"""
    assert extract_main_blocks(page) == [
        "Title",
        KEYWORD_SPAM,
        "One",
        "Two",
        "The end.",
    ]


@pytest.mark.parametrize(
    "opening", ["<div class=x1><div>", "<div class=content-sidebar-wrap><article>"]
)
def test_title_identifies_article_container(opening):
    page = f"<div>{MEDIUM_PARAGRAPH}</div>{opening}<h1>Title</h1><p>{FIRST}<p>{SECOND}<p>The end.</div></div><div>{LONG_PARAGRAPH}</div>"
    assert extract_main_blocks(page) == ["Title", FIRST, SECOND, "The end."]


def test_drops_teaser_and_keeps_article_wrapped_in_form():
    page = f"<form><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>{NAV_LINKS_HTML}<article>Read this too.</article></form>"
    assert extract_main_blocks(page) == ["Title", FIRST, SECOND]


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="layout sidebar-left"><div><h1>Title</h1>',
        "<div class=menu-push><div id=content-sidebar-wrap><div class=post><h1>Title</h1>",
        '<article class="post comments-open"><header><h1>Title</h1></header>',
        f"<nav>{NAV_LINKS_HTML}<div><h1>Title</h1>",
    ],
)
def test_keeps_article_inside_wrapper_with_boilerplate_name(opening):
    page = f"<div class=notice>{LONG_PARAGRAPH}</div>{opening}<p>{FIRST}<div class=ad>{LONG_PARAGRAPH}</div><p>{SECOND}"
    assert extract_main_blocks(page) == ["Title", FIRST, SECOND]


@pytest.mark.parametrize(
    "cell", ["<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
)
def test_keeps_paragraph_without_stop_words_only_with_content_siblings(cell):
    keyword_text = " ".join([KEYWORD_SPAM] * 3)
    body = f"<p>{keyword_text}<p>{FIRST}<p>Yes<p>{SECOND}<p>The end.<p>© A publisher."
    page = "".join(
        map(
            cell.format,
            [NAV_LINKS_HTML, "<h2>Title</h2>", body, f"<p>{keyword_text}</p>"],
        )
    )
    assert extract_main_blocks(page) == [
        "Title",
        keyword_text,
        FIRST,
        "Yes",
        SECOND,
        "The end.",
    ]


def test_site_header_with_title_is_not_treated_as_article_wrapper():
    assert (
        extract_main_blocks(
            f"<div class=header><h1>Site</h1><p>{MEDIUM_PARAGRAPH}</p>{NAV_LINKS_HTML}</div>"
        )
        == []
    )
    assert extract_main_blocks(
        f"<div class=header><h1>Site</h1><p>{LONG_PARAGRAPH * 2}</p></div><div>{FIRST}</div>"
    ) == [FIRST]
    page = f"<header><h1>Site</h1><p>{LONG_PARAGRAPH * 2}</p></header><article><h1>Title</h1><p>Brief.</p></article>"
    assert extract_main_blocks(page) == ["Title", "Brief."]


@pytest.mark.parametrize(
    "heading",
    ["Comments", "Reader comments (2)", "2 Responses to “Title”", "Kommentare:"],
)
@pytest.mark.parametrize("wrapper", ["div", "article"])
def test_detects_unmarked_comment_section_by_heading(wrapper, heading):
    comments = (
        f"<h2>{heading}</h2>"
        + f"<div><h4>A reader</h4><p>{LONG_PARAGRAPH}</p></div>" * 2
    )
    page = f"<{wrapper}><h1>Title</h1><p>{FIRST}</p>{comments}<h2>Response</h2><p>{SECOND}</p></{wrapper}>"
    assert extract_main_blocks(page) == ["Title", FIRST, "Response", SECOND]


def test_comment_count_above_body_does_not_truncate_article():
    assert (
        extract_main_blocks(
            f"<p>{LONG_PARAGRAPH}</p><article><h1>Title</h1><h5>3 comments</h5><p>{FIRST}</p></article>"
        )[-1]
        == FIRST
    )


def test_siblings_of_titled_article_are_treated_as_teasers():
    teaser = f"<article><h3>Another story</h3><p>{LONG_PARAGRAPH}</p></article>"
    assert extract_main_blocks(
        f"{teaser}<article><h1>Title</h1><p>{FIRST}</p></article>{teaser}"
    ) == ["Title", FIRST]
    assert extract_main_blocks(
        f"<article><h1>Title</h1></article><article><p>{FIRST}</p></article>"
    ) == ["Title", FIRST]


def test_keeps_linked_titles_anchors_and_highlighted_code():
    page = f"""<article><h1><a href=/here>Title</a></h1><p>{FIRST}</p><h2 id=related-work>Related work</h2>
        <h3><a href=#one>One</a></h3><p><a name=two>{SECOND}</a></p>
        <pre><code>x = 1 <span class=code-comment># why</span></code></pre></article>"""
    assert extract_main_blocks(page) == [
        "Title",
        FIRST,
        "Related work",
        "One",
        SECOND,
        "x = 1 # why",
    ]


def test_handles_html_entities_whitespace_and_line_breaks():
    page = "<article><h1> a&amp;lt;\n\tb&nbsp;&#233;&#x1F600; </h1>"
    page += "<p>in<b>line <i>x</b><br>y.<br> <br>z &unknown; <![x]>."
    assert extract_main_blocks(page) == [
        "a&lt; b é\N{GRINNING FACE}",
        "inline x y.",
        "z &unknown; .",
    ]


@pytest.mark.parametrize(
    "given_labels, expected",
    [
        ("GSG", "GGG"),
        ("GSB", "GBB"),
        ("BNSNB", "BBBBB"),
        ("BSNSGSNS", "BBGGGGGB"),
        ("", ""),
    ],
)
def test_ambiguous_blocks_inherit_labels_from_nearest_classified_neighbours(
    given_labels, expected
):
    label_map = {"G": GOOD, "N": NEAR_GOOD, "S": SHORT, "B": BAD}
    resolved_labels = propagate_labels(
        [label_map[label] for label in given_labels], [False] * len(given_labels), BAD
    )
    assert resolved_labels == [label_map[label] for label in expected]


@settings(database=None)
@given(
    st.lists(
        st.sampled_from(
            '< </ > <! <![ -- & &# ; = " a p br div svg main 1 é'.split() + [" "]
        ),
        max_size=40,
    )
)
def test_split_blocks_handles_arbitrary_markup(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in split_blocks("".join(fragments))
    )


def test_handles_edge_case_rows(spark):
    large_page = "<article>" + f"<div><b><p>{FIRST}" * 20_000
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", NAV_LINKS_HTML),
        (3, "u", large_page),
        *[(4, "u", FIRST)] * 2,
    ]
    result_df = extract_main_text(
        with_clashing_columns(create_dataframe(spark, PAGE_SCHEMA, pages))
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, "\n\n".join([FIRST] * 20_000)),
        (4, FIRST),
        (4, FIRST),
        (None, ""),
    ]
    assert collect_sorted_rows(result_df, "page_id", "text") == expected
    assert_clashing_columns_preserved(result_df)
    assert (
        collect_sorted_rows(extract_main_text(create_dataframe(spark, PAGE_SCHEMA, [])))
        == []
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_tables):
    expected = []
    for page_id, url, page in (
        connect_duckdb(sample_tables).sql("FROM pages ORDER BY page_id").fetchall()
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        expected.append(
            (page_id, url, text := "\n\n".join(filter(None, blocks)), len(text))
        )
    assert collect_sorted_rows(page_texts(spark, sample_tables)) == expected
