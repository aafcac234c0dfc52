"""Round-trip tests for the rANS entropy coder and token files."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from claimloom.llm import rans
from claimloom.llm.token_files import read_token_files, write_token_files
from claimloom.llm.tokens import TOKEN_ID_DTYPE, default_tokenizer_file
from tests import support
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    token_ids,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (6, "a second text for one id"),
    *((1000 - 3 * n, prose(n, n % 70)) for n in range(300)),
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1, max_size=400),
    st.integers(1, 200),
    st.data(),
)
def test_rans_round_trips_full_sequence_and_any_slice(symbols, block_symbols, data):
    encoded = rans.encode(np.array(symbols, np.uint32), block_symbols)
    start, stop = sorted(data.draw(st.integers(0, len(symbols))) for _ in range(2))
    assert rans.decode(encoded).tolist() == symbols
    assert rans.decode(encoded, start, stop).tolist() == symbols[start:stop]


@pytest.mark.parametrize("exponent", [1.1, 2, 50])
def test_encoded_size_is_close_to_entropy(exponent):
    symbols = (np.random.default_rng(1).zipf(exponent, 500_000) % 1000).astype(
        np.uint32
    )
    counts = np.unique(symbols, return_counts=True)[1]
    encoded = rans.encode(symbols)
    assert (
        len(encoded)
        < 1.01 * -(counts * np.log2(counts / len(symbols))).sum() / 8
        + 8 * len(counts)
        + 5000
    )
    assert np.array_equal(rans.decode(encoded), symbols)


def test_corruption_is_detected_and_isolated_to_its_block():
    symbols = np.random.default_rng(2).integers(0, 500, 8192, dtype=np.uint32)
    corrupted = bytearray(rans.encode(symbols, 1024))
    corrupted[-50] ^= 1
    assert np.array_equal(rans.decode(corrupted, 0, 7168), symbols[:7168])
    with pytest.raises(rans.CorruptDataError):
        rans.decode(corrupted, 7168)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "my tokens é")
    with support.settings(spark, support.NO_COALESCING):
        write_token_files(
            documents(spark, ROWS),
            path,
            default_tokenizer_file(),
            2,
            segment_tokens=1000,
        )
    return path


def get_stored_token_rows(df):
    return [
        (*row[:3], tuple(np.frombuffer(row[3], TOKEN_ID_DTYPE).tolist()))
        for row in support.collect_sorted_rows(df)
    ]


@pytest.mark.parametrize("id_range", [None, (6, 500), (-7, -7), (104, 105)])
def test_documents_round_trip_in_id_order(spark, folder, id_range):
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    doc_tokens = [token_ids(text, 2) for _, text in sorted_rows]
    expected = zip(
        (doc_id for doc_id, _ in sorted_rows),
        accumulate(map(len, doc_tokens), initial=0),
        map(len, doc_tokens),
        doc_tokens,
    )
    if id_range:
        expected = [
            row
            for row in expected
            if row[0] is not None and id_range[0] <= row[0] <= id_range[1]
        ]
    assert get_stored_token_rows(
        read_token_files(spark, folder, id_range)
    ) == sort_rows(expected)


def test_null_id_rows_are_written_by_multiple_tasks_in_text_order(spark, tmp_path):
    texts = sorted(prose(n, 1 + n % 20) for n in range(200))
    docs_df = support.create_dataframe(
        spark, DOCUMENT_SCHEMA, [(None, text) for text in reversed(texts)]
    )
    with support.settings(spark, support.NO_COALESCING):
        write_token_files(docs_df, f"{tmp_path}/out", default_tokenizer_file(), 2)
    assert len([*tmp_path.glob("out/*.rans")]) > 4
    assert [
        ids
        for *_, ids in get_stored_token_rows(read_token_files(spark, f"{tmp_path}/out"))
    ] == [token_ids(t, 2) for t in texts]


def test_write_fails_if_output_directory_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), folder, default_tokenizer_file(), 2)


def test_read_fails_on_corrupt_file(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "some text")]),
        f"{tmp_path}/out",
        default_tokenizer_file(),
        2,
    )
    (file,) = tmp_path.glob("out/*.rans")
    file.write_bytes(file.read_bytes().replace(b"\x01", b"\x03", 2))
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, f"{tmp_path}/out").collect()


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), f"{tmp_path}/out", default_tokenizer_file(), 2
    )
    assert get_stored_token_rows(read_token_files(spark, f"{tmp_path}/out")) == []
