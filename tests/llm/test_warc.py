"""Tests for WARC writing, reading and capture assembly. All pages and records are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimloom.llm.captures import assemble_captures, with_originals
from claimloom.llm.warc import extract_field, read_warc, write_warc
from tests.llm.corpus import PAGE_SCHEMA, sort_rows, prose, with_clashing_columns
from tests.support import create_dataframe, collect_sorted_rows

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5)
RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"


def round_trip(spark, output_dir, pages):
    write_warc(
        with_clashing_columns(create_dataframe(spark, PAGE_SCHEMA, pages)).repartition(
            3
        ),
        str(output_dir),
        CAPTURED_AT,
    )
    captures_df = with_originals(assemble_captures(read_warc(spark, str(output_dir))))

    def extract_page_id(metadata_column):
        return extract_field(F.get(f"{metadata_column}.payload", 0), "page-id").cast(
            "bigint"
        )

    payload = F.coalesce("original.response.payload", "response.payload").cast("string")
    capture_columns = [
        "response.record_type",
        extract_page_id("original.metadata"),
        F.size("requests"),
    ]
    return collect_sorted_rows(
        captures_df.select(
            extract_page_id("metadata"),
            "response.target_uri",
            payload,
            *capture_columns,
        )
    )


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    url = "https://example.org/a?b=c"
    large_payload = "é" * 500
    small_payload = "x" * 999
    nested_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" + prose(
        1, 400_000
    )
    pages = [
        (1, url, large_payload),
        (9, url, large_payload),
        (None, url, large_payload),
        (3, url, small_payload),
        (4, None, small_payload),
        (5, url, None),
    ]
    pages += [
        (6, url, ""),
        (6, url, ""),
        (7, "http://example.org/é\r\nWARC-Type: x", nested_warc),
    ]
    assert round_trip(spark, tmp_path / "my archives é", pages) == [
        (1, url, large_payload, "revisit", 9, 1),
        (3, url, small_payload, "response", None, 1),
        (4, None, small_payload, "response", None, 1),
        (5, url, "", "response", None, 1),
        (6, url, "", "response", None, 1),
        (
            7,
            "http://example.org/%C3%A9%0D%0AWARC-Type:%20x",
            nested_warc,
            "response",
            None,
            1,
        ),
        (9, url, large_payload, "response", None, 1),
        (None, url, large_payload, "revisit", 9, 1),
    ]


def test_heavily_duplicated_payload_is_stored_once(spark, as_if_large, tmp_path):
    payload = prose(2, 2000)
    actual = round_trip(
        spark, tmp_path / "out", [(n, "u", payload) for n in range(300)]
    )
    assert actual == [(n, "u", payload, "revisit", 299, 1) for n in range(299)] + [
        (299, "u", payload, "response", None, 1)
    ]
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(payload.encode())
            for file in tmp_path.glob("out/*.gz")
        )
        == 1
    )


def test_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path / "out", []) == []


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("deep/b.warc.gz", gzip.compress)]
)
def test_reads_third_party_archives_up_to_first_corrupt_record(
    spark, tmp_path, name, pack
):
    content = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <r>\r\nWARC-Concurrent-To: <q>\r\n"
        b"WARC-Concurrent-To: <m>\r\nContent-Type: application/http\r\nContent-Length: 22\r\n\r\n"
        b"HTTP/1.0 404 No\r\n\r\n\xff\r\n\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 99999999999999\r\n\r\ncut short"
    )
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_bytes(pack(content))
    records_df = read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(
        records_df, "record_id", "concurrent_to", "http_head", "payload", "error"
    ) == [
        ("<r>", ["<q>", "<m>"], "HTTP/1.0 404 No", b"\xff\r\n", None),
        (None, None, None, None, "A record is cut short."),
    ]


def test_reads_complete_records_from_truncated_gzip_archive(spark, tmp_path):
    record = gzip.compress(
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    (tmp_path / "a.warc.gz").write_bytes(record * 2 + record[:30])
    assert collect_sorted_rows(read_warc(spark, str(tmp_path)), "payload") == [
        (b"ok",),
        (b"ok",),
        (None,),
    ]


def test_decodes_chunked_bodies_and_leaves_others_unchanged(spark, tmp_path):
    chunked_body = b"3\r\n<p>\r\nA;note=1\r\none\r\ntwo..\r\n0\r\nTrailer: x\r\n\r\n"
    undecodable_bodies = [
        b"<p>joined already",
        b"3\r\ncut\r\n9\r\nshort",
        b"f" * 40 + b"\r\nx",
        b"",
    ]
    blocks = [
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body
        for body in (chunked_body, *undecodable_bodies)
    ]
    blocks.append(b"HTTP/1.1 200 OK\r\n\r\n" + chunked_body)
    record_template = b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        b"".join(record_template % (len(block), block) for block in blocks)
    )
    expected = sorted([b"<p>one\r\ntwo..", *undecodable_bodies, chunked_body])
    assert collect_sorted_rows(read_warc(spark, str(tmp_path)), "payload") == [
        (payload,) for payload in expected
    ]


def test_resolves_record_links_bidirectionally_and_transitively(spark):
    records = [
        *[
            ("a", "response", []),
            ("a1", "request", ["a"]),
            ("a2", "metadata", ["a1"]),
            ("a2", "metadata", ["a1"]),
        ],
        *[
            ("b", "revisit", ["b1", None]),
            ("b1", "request", None),
            ("b2", "metadata", ["b"]),
            ("b3", None, ["b"]),
        ],
        *[
            ("both", "metadata", ["b", "a"]),
            ("lost", "request", ["missing"]),
            (None, "metadata", ["b"]),
        ],
    ]
    captures_df = assemble_captures(
        with_clashing_columns(create_dataframe(spark, RECORDS_SCHEMA, records))
    )
    id_columns = [
        f"{column}.record_id"
        for column in ("response", "requests", "metadata", "others")
    ]
    assert collect_sorted_rows(captures_df, "capture_id", *id_columns) == [
        ("a", "a", ["a1"], ["a2", "both"], []),
        ("b", "b", ["b1"], [None, "b2"], ["b3"]),
        ("lost", None, ["lost"], [], []),
    ]


def test_oversized_capture_is_split_across_rows(spark, as_if_large):
    records = [("a", "response", [])] + [
        (str(n), "metadata", ["a"]) for n in range(500)
    ]
    rows = assemble_captures(
        create_dataframe(spark, RECORDS_SCHEMA, records), records_per_row=50
    ).collect()
    assert sort_rows(
        tuple(record) for row in rows for record in row.metadata
    ) == sort_rows(records[1:])
    assert max(len(row.metadata) for row in rows) < 80 and [
        row.part for row in rows if row.response
    ] == [0]
