"""Tests for the LLM queries and pipeline stages on sample, edge-case and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimloom.llm import queries, sql, stages
from claimloom.llm.__main__ import main
from claimloom.plans.lineage import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    PAGE_SCHEMA,
    documents,
    prose,
    token_ids,
)
from tests.support import add_parquet_file, assert_matches_sql, collect_sorted_rows

REFERENCE_SQL = {
    queries.exact_duplicates: sql.EXACT_DUPLICATE_GROUPS,
    queries.near_duplicates: sql.NEAR_DUPLICATE_GROUPS,
    queries.archived_pages: sql.RESPONSES_AND_REVISITS,
}
LEAKED_PASSAGE = prose(99, 20)
SPAM_TEXT = "BUY!!! NOW!!! " * 30
SAMPLE_DOCUMENTS = {
    **{n: prose(n, 200) for n in range(40)},
    **{40: SPAM_TEXT, 41: SPAM_TEXT + "!", 42: SPAM_TEXT * 2, 43: None},
    50: prose(0, 200),
    51: prose(1, 199),
    52: f"{prose(52, 100)} {LEAKED_PASSAGE} {prose(53, 100)}",
}


def write_corpus(data_dir, texts):
    add_parquet_file(data_dir, "documents", list(texts.items()), DOCUMENT_SCHEMA)
    add_parquet_file(
        data_dir, "pages", [(n, None, text) for n, text in texts.items()], PAGE_SCHEMA
    )
    add_parquet_file(
        data_dir,
        "labels",
        [(n, int(n < 40)) for n in texts if n < 42],
        "doc_id bigint, quality int",
    )
    add_parquet_file(
        data_dir,
        "benchmark",
        [(1, LEAKED_PASSAGE)] if texts else [],
        "item_id bigint, text string",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("planted"), SAMPLE_DOCUMENTS)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("nothing"), {})


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample_tables", "planted_corpus", "empty_corpus"])
def test_query_matches_reference_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.stored_tokens,
        queries.shuffled_shards,
    ],
    ids=lambda query: query.__name__,
)
def test_stage_recomputation_does_not_change_results(
    spark, request, small_tables, query
):
    expected = collect_sorted_rows(query(spark, small_tables))
    request.getfixturevalue("vanishing_shuffles")
    assert collect_sorted_rows(query(spark, small_tables)) == expected


def test_pipeline_resumes_after_failure_and_each_stage_drops_expected_documents(
    spark, planted_corpus, tmp_path
):
    def fail_stage(*_):
        raise OSError("stopped by the test")

    first, second, *rest = corpus_pipeline.STAGES
    with pytest.raises(OSError):
        stages.run_stages(
            spark,
            planted_corpus,
            [first, second, (rest[0][0], fail_stage)],
            str(tmp_path),
        )
    pieces_df = stages.run_stages(
        spark,
        planted_corpus,
        [(first[0], fail_stage), (second[0], fail_stage), *rest],
        str(tmp_path),
    )

    ids_by_stage = [set(SAMPLE_DOCUMENTS)]
    for stage_dir in sorted(tmp_path.glob("[1-4]-*/*/")):
        ids_by_stage.append(
            {row.doc_id for row in spark.read.parquet(str(stage_dir)).collect()}
        )
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{40, 41, 42, 43}, {0}, {51}, {52}]
    assert collect_sorted_rows(pieces_df, "doc_id", "length") == [
        (n, len(token_ids(SAMPLE_DOCUMENTS[n], 1))) for n in sorted(ids_by_stage[-1])
    ]


@pytest.mark.parametrize(
    "stage, expected",
    [
        (stages.keep_good_quality, [-7, 4, 5, 6, 6, None]),
        (stages.drop_exact_copies, [-7, 2, 3, 4, 5, 6, None]),
        (stages.drop_near_copies, [-7, 1, 2, 3, 4, 5, 6, None]),
        (stages.drop_contaminated, [-7, 1, 2, 3, 4, 5, 6, 6, None]),
    ],
)
def test_filter_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, as_if_large, empty_corpus, stage, expected
):
    clashing_columns = (
        "kept",
        "keep_id",
        "group_size",
        "component_id",
        "matches",
        "log_weight",
        "rank",
    )
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit(name) for name in clashing_columns}
    )
    docs_df = docs_df.withColumn(
        "nested", F.expr("map('a', array(named_struct('at', now(), 'paid', 1.50)))")
    )
    docs_df = materialize(docs_df, "documents")
    filtered_df = stage(spark, docs_df, empty_corpus)
    rows_by_id = {row[0]: row for row in collect_sorted_rows(docs_df)}
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        filtered_df
    ) == [rows_by_id[doc_id] for doc_id in expected]


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, empty_corpus), "doc_id", "sequence_id"
        )
        == []
    )


def test_cli_writes_packed_sequences(spark, planted_corpus, tmp_path):
    main(
        f"packed_pieces {planted_corpus} --output {tmp_path} --sequence-tokens 512 --save {tmp_path}/places".split()
    )
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert max(row.length for row in sequences) == 512
    assert sum(len(row.ids) for row in sequences) == 4 * sum(
        len(token_ids(text, 1)) for text in SAMPLE_DOCUMENTS.values()
    )
