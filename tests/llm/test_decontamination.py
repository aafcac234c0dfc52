"""Tests for the q-gram filter and banded alignment, using brute-force alignment as the reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import decontamination
from claimloom.llm.decontamination import (
    MatchRule,
    PassageIndex,
    find_benchmark_passages,
    normalize_text,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    documents,
    prose,
)
from tests.support import create_dataframe, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    text_chars = np.array([*text], str)
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for char in passage:
        dp_row = np.append(
            dp_row[0] + 1,
            np.minimum(dp_row[1:] + 1, dp_row[:-1] + (text_chars != char)),
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row.min()


def apply_random_edits(rng, text, n_edits, alphabet):
    """Apply either evenly spaced edits of one type (the filter's worst case) or mixed edits at random positions."""
    edit_types = rng.choice(["d", "i", "s", "dis"])
    for i in reversed(range(n_edits)):
        pos = (
            (i + 1) * len(text) // (n_edits + 1)
            if len(edit_types) == 1
            else rng.randrange(len(text))
        )
        edit_type = rng.choice(edit_types)
        text = (
            text[:pos]
            + ("" if edit_type == "d" else rng.choice(alphabet))
            + text[pos + (edit_type != "i") :]
        )
    return text


@pytest.mark.parametrize("alphabet", ["ab", "abcdefghijklmnop", "aš乡ѡbc"])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(60, 0.2, q=4), MatchRule(40, 0, q=8)], ids=str
)
def test_search_returns_exactly_the_matches_within_edit_budget(
    monkeypatch, rule, alphabet
):
    monkeypatch.setattr(decontamination, "_SEARCH_CHARS", 700)
    monkeypatch.setattr(decontamination, "_SEARCH_HITS", 500)
    rng = random.Random(1)

    def generate_text(max_chars, min_chars=0):
        return "".join(rng.choices(alphabet, k=rng.randint(min_chars, max_chars)))

    passages = [generate_text(rule.passage_chars, rule.min_chars) for _ in range(5)]
    budgets = rule.edit_budget(np.array([*map(len, passages)]))
    texts = [
        generate_text(30)
        + apply_random_edits(
            rng, passage, max(0, budget + rng.randint(-1, 2)), alphabet
        )
        + generate_text(30 * (i % 2))
        for passage, budget in zip(passages, budgets)
        for i in range(40)
    ]
    index = PassageIndex(pa.table({"item_id": range(5), "passage": passages}), rule)
    for text, matches in zip(texts, index.search(pa.array(texts)).to_pylist()):
        distances = {
            item_id: substring_edit_distance(passage, text)
            for item_id, passage in enumerate(passages)
        }
        min_edits_by_item = {
            match["item_id"]: match["edits"]
            for match in sorted(matches, key=lambda match: -match["edits"])
        }
        assert min_edits_by_item == {
            item_id: edits
            for item_id, edits in distances.items()
            if edits <= budgets[item_id]
        }
        for match in matches:
            assert (
                substring_edit_distance(
                    passages[match["item_id"]], text[match["start"] : match["end"]]
                )
                == match["edits"]
            )


@pytest.mark.parametrize("n_edits", [0, 5, 10])
def test_finds_excerpts_at_every_item_offset(spark, n_edits):
    rng = random.Random(2)
    item = "".join(rng.choices("abcdefghijklmnop", k=330))
    excerpts = [
        apply_random_edits(rng, item[offset : offset + 100], n_edits, "xyz")
        for offset in range(231)
    ]
    rows = [
        (offset, f"{prose(offset, 5)} {excerpt} {prose(offset + 500, 5)}")
        for offset, excerpt in enumerate(excerpts)
    ]
    result_df = find_benchmark_passages(
        documents(spark, rows), create_dataframe(spark, BENCHMARK_SCHEMA, [(1, item)])
    )
    assert collect_sorted_rows(result_df, "doc_id", "matches.item_id") == [
        (offset, [1]) for offset in range(231)
    ]


@pytest.mark.parametrize("alphabet", ["ab", "abcdefghijklmnop", "aš乡ѡbc"])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(60, 0.2, q=4), MatchRule(40, 0, q=8)], ids=str
)
def test_excerpt_search_matches_brute_force_alignment(monkeypatch, rule, alphabet):
    monkeypatch.setattr(decontamination, "_SEARCH_CHARS", 700)
    monkeypatch.setattr(decontamination, "_SEARCH_HITS", 500)
    monkeypatch.setattr(decontamination, "_PASSAGES_PER_ALIGNMENT", 300)
    rng = random.Random(3)
    passage_chars = rule.passage_chars

    def generate_text(n_chars):
        return "".join(rng.choices(alphabet, k=n_chars))

    item = generate_text(passage_chars + 25)
    budget = rule.edit_budget(np.array(passage_chars))
    passages = [item[offset : offset + passage_chars] for offset in range(26)]
    texts = [
        generate_text(offset % 3 * 9)
        + apply_random_edits(
            rng, passage, max(0, budget + rng.randint(-1, 2)), alphabet
        )
        + generate_text(offset % 2)
        for offset, passage in enumerate(passages)
    ]
    index = PassageIndex(pa.table({"item_id": [1], "passage": [item]}), rule)
    for text, matches in zip(texts, index.search(pa.array(texts)).to_pylist()):
        min_distance = min(
            substring_edit_distance(passage, text) for passage in passages
        )
        assert [match["edits"] for match in matches] == (
            [min_distance] if min_distance <= budget else []
        )


def test_match_covers_full_contaminated_span_within_text_bounds():
    item = prose(5, 60).replace(" ", "")[:300]
    index = PassageIndex(pa.table({"item_id": [1], "passage": [item]}), MatchRule())
    texts = [f"0 {item} 0 {item}", item[25:125], item[35:135], item[25:114]]
    spans = [
        [(match["start"], match["end"]) for match in matches]
        for matches in index.search(pa.array(texts)).to_pylist()
    ]
    assert spans == [[(2, 302), (305, 605)], [(0, 100)], [(0, 100)], []]


def test_matches_do_not_cross_document_boundaries():
    passage = prose(1, 12)
    index = PassageIndex(pa.table({"item_id": [1], "passage": [passage]}), MatchRule())
    assert index.search(pa.array([passage[:40], passage[40:], ""])).to_pylist() == [
        [],
        [],
        [],
    ]


def test_normalizes_case_punctuation_and_whitespace():
    assert normalize_text("  Él dit: «OUI»,\n\t2 fois_! ") == "él dit oui 2 fois"


@pytest.mark.parametrize("passages_per_block", [1000, 8])
def test_handles_edge_case_rows_and_partial_matches_across_block_sizes(
    spark, passages_per_block
):
    short_item = prose(2, 8)
    long_item = prose(3, 150)
    large_text = EDGE_CASE_ROWS[4][1]
    items = [
        (1, short_item),
        (2, short_item),
        (2, short_item),
        (3, long_item),
        (4, None),
        (5, ""),
        (6, "one"),
        (None, prose(4, 8)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"\N{GRINNING FACE} {short_item.upper().replace(' ', ', ')}!"),
        (11, f"{large_text} {long_item[333:500]}"),
        *[(12, prose(4, 8))] * 2,
        (13, long_item[:60]),
    ]
    benchmark_df = create_dataframe(spark, BENCHMARK_SCHEMA, items)
    result_df = find_benchmark_passages(
        documents(spark, rows), benchmark_df, passages_per_block=passages_per_block
    )
    matches = collect_sorted_rows(result_df.selectExpr("doc_id", "inline(matches)"))
    large_text_matches = [
        (doc_id, 6, *word_match.span(), 0)
        for doc_id in (5, 11)
        for word_match in re.finditer(r"\bone\b", large_text)
    ]
    assert [match for match in matches if match[1] == 6] == [
        (-7, 6, 0, 3, 0),
        *large_text_matches,
    ]
    matches = [match for match in matches if match[1] != 6]
    assert matches[:2] == [
        (10, item_id, 2, 2 + len(short_item) + 7, 0) for item_id in (1, 2)
    ]
    assert {match[:2] for match in matches} == {(10, 1), (10, 2), (11, 3), (12, None)}
    assert matches[2][2] > len(large_text) - 20 and result_df.count() == len(rows)
    assert_clashing_columns_preserved(result_df)


def test_short_items_require_exact_whole_word_match_and_blank_items_are_logged(
    spark, caplog
):
    # These benchmark questions are synthetic.
    items = [(1, "Who rang the bell?"), (2, "谁敲了钟？"), (3, "?!"), (4, None)]
    texts = [
        "who rang the bell",
        "So: WHO rang, the bell!",
        "who rang the bells",
        "who sang the bell",
        "请问谁敲了钟呢",
    ]
    result_df = find_benchmark_passages(
        documents(spark, [*enumerate(texts)]),
        create_dataframe(spark, BENCHMARK_SCHEMA, items),
    )
    matches = collect_sorted_rows(result_df.selectExpr("doc_id", "inline(matches)"))
    assert matches == [(0, 1, 0, 17, 0), (1, 1, 4, 22, 0), (4, 2, 2, 6, 0)]
    assert (
        "2 benchmark items have no letters" in caplog.text
        and "2 benchmark items are short" in caplog.text
    )


def test_short_item_search_matches_naive_whole_word_search():
    rng = random.Random(4)

    def generate_phrase(n_words):
        return " ".join(rng.choices(["a", "ab", "b", "ba", "šb"], k=n_words))

    items = [generate_phrase(1 + i % 5) for i in range(60)]
    texts = [generate_phrase(i % 30) for i in range(200)]
    index = PassageIndex(
        pa.table({"item_id": range(60), "passage": items}), MatchRule()
    )
    for text, matches in zip(texts, index.search(pa.array(texts)).to_pylist()):
        expected = {
            item_id for item_id, item in enumerate(items) if f" {item} " in f" {text} "
        }
        assert {match["item_id"] for match in matches} == expected


def test_empty_passage_blocks_produce_no_matches(spark):
    rows = [(i, prose(i, 8)) for i in range(5)]
    result_df = find_benchmark_passages(
        documents(spark, rows),
        create_dataframe(spark, BENCHMARK_SCHEMA, rows),
        passages_per_block=1,
    )
    assert collect_sorted_rows(result_df, "doc_id", "matches.item_id") == [
        (i, [i]) for i in range(5)
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, prose(1, 20))]
    assert collect_sorted_rows(
        find_benchmark_passages(
            documents(spark, rows), create_dataframe(spark, BENCHMARK_SCHEMA, [])
        ),
        "matches",
    ) == [([],)]
    assert (
        collect_sorted_rows(
            find_benchmark_passages(
                documents(spark, []), create_dataframe(spark, BENCHMARK_SCHEMA, rows)
            )
        )
        == []
    )
