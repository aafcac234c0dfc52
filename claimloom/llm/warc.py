"""Writing and reading web archives in the WARC 1.1 format (ISO 28500)."""

import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import takewhile
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.tasks import Batches, map_records, sanitize_text
from claimloom.operators.joins import join_lookup
from claimloom.plans.lineage import materialize
from claimloom.sources import folders, task_files

MIN_REVISIT_BYTES = 1000

_RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, http_head string, payload binary, file string, error string"
)
# WARC profile for a revisit record whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Characters other than space that must be percent-encoded in a URI, such as line breaks.
_INVALID_URI_CHARS = '[^ -~]|["<>]'
_HTTP_OK = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_FIELD = re.compile(r"^([^:\n]+):[ \t]*(.*)", re.MULTILINE)
# Header folding: a line that starts with whitespace continues the previous field.
_FOLD = re.compile(r"\r\n[ \t]+")
_CHUNKED = re.compile(r"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(;[^\r\n]*)?\r\n")
_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_INFLATE_BYTES = 2**13
_READ_BYTES = 2**20


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write pages as WARC files to the new folder `path`, and return each `file` with its `pages` count.

    Each page produces a request, a response and a metadata record with its id, all gzipped individually. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets the response and
    the others get revisit records. Null ids rank lowest, and the greater URL breaks ties. Null HTML becomes an empty
    payload, and long HTML is not truncated. A null id or URL is omitted from the records. Duplicate rows produce
    identical records, so they count as one capture. Other columns are ignored, and empty input produces a folder
    with no archives. `captured_at` is in UTC.
    """
    spark = pages.sparkSession
    folder = task_files.create_output_folder(spark, path)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    hashed_pages = pages.select(
        F.struct(
            F.col(id_column).cast("bigint").alias("id"),
            sanitize_text(url_column).alias("url"),
        ).alias("page"),
        sanitize_text(html_column).alias("text"),
    ).withColumn("content", F.unhex(F.sha2("text", 256)))
    originals = (
        hashed_pages.filter(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )

    def write_partition(batches: Batches) -> Iterator[tuple]:
        file_name = task_files.get_part_file_name("warc.gz")
        n_pages = 0
        with task_files.publishing(folder, file_name) as stream:
            for batch in batches:
                n_pages += batch.num_rows
                for transaction in zip(
                    *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
                ):
                    stream.writelines(
                        zlib.compress(record, level=1, wbits=_GZIP_WINDOW)
                        for record in transaction
                    )
        yield file_name, n_pages

    joined = join_lookup(
        hashed_pages, materialize(originals, "originals"), "content", "left"
    )
    manifest = materialize(
        map_records(
            _serialize_transactions(joined, warc_date),
            write_partition,
            "file string, pages bigint",
        ),
        "archives",
    )
    folders.create_file_atomically(spark, f"{path}/_SUCCESS", b"")
    return manifest


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `path` recursively, returning one row per record.

    Each file is streamed by a single task. HTTP messages are split into `http_head` and `payload`, and chunked
    transfer encoding is decoded; any other block is returned entirely as `payload`. A corrupt or truncated file
    yields the records read so far, followed by one row with only `file` and `error` set.
    """

    def read_partition(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for uri in batch["file"].to_pylist():
                with task_files.open_file(uri) as source:
                    stream = io.BufferedReader(source, _READ_BYTES)
                    if stream.peek(2).startswith(_GZIP_MAGIC):
                        stream = io.BufferedReader(
                            _MultiMemberGzipReader(stream), _READ_BYTES
                        )
                    try:
                        yield from (
                            (*record, uri, None) for record in _parse_records(stream)
                        )
                    except (ValueError, EOFError, zlib.error) as error:
                        yield *[None] * 9, uri, str(error)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return map_records(
        reader.load(path).select(F.col("_metadata.file_path").alias("file")),
        read_partition,
        _RECORD_SCHEMA,
    )


def extract_field(block: Column, name: str) -> Column:
    """Return the value of the first `name: value` line in HTTP headers or a metadata payload, or null."""
    return F.nullif(
        F.regexp_extract(block.cast("string"), rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1),
        F.lit(""),
    )


def _serialize_transactions(pages: DataFrame, warc_date: str) -> DataFrame:
    """Serialize each page's request, response or revisit, and metadata records to bytes."""
    page, original, uri, is_revisit = map(
        F.col, ("page", "original", "uri", "is_revisit")
    )

    def concat(*parts: Column | str) -> Column:
        return F.concat(*map(F.lit, parts))

    def build_id_prefix(page_struct: Column) -> Column:
        """Derive a deterministic version 8 UUID from a page and its payload, omitting the last digit."""
        digest = F.md5(F.concat(F.to_json(page_struct).cast("binary"), "content"))
        return F.regexp_replace(
            digest, "(.{8})(.{4})(.{3})(.{3})(.{11}).*", "<urn:uuid:$1-$2-8$3-8$4-$5"
        )

    def build_record(
        record_type: Column | str,
        id_suffix: int,
        content_type: str,
        block_column: str,
        **fields: Column,
    ) -> Column:
        fields = {
            "Record_ID": concat(F.col("stem"), f"{id_suffix}>"),
            "Target_URI": F.nullif(uri, F.lit("")),
            **fields,
        }
        lines = [
            concat(f"WARC-{name.replace('_', '-')}: ", value)
            for name, value in fields.items()
        ]
        header_start = concat(
            "WARC/1.1\r\nWARC-Type: ", record_type, f"\r\nWARC-Date: {warc_date}"
        )
        header_end = concat(
            f"Content-Type: {content_type}\r\nContent-Length: ",
            F.octet_length(block_column),
            _BLANK_LINE,
        )
        return concat(
            F.concat_ws("\r\n", header_start, *lines, header_end),
            F.col(block_column),
            _BLANK_LINE,
        ).cast("binary")

    characters = F.split(page["url"], "")
    escaped = F.transform(
        characters,
        lambda char: F.when(
            char.rlike(_INVALID_URI_CHARS), F.url_encode(char)
        ).otherwise(char),
    )
    escaped = F.replace(F.array_join(escaped, ""), F.lit(" "), F.lit("%20"))
    host, target = (
        F.regexp_extract(uri, "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    annotated_pages = pages.withColumns(
        {
            "uri": F.when(
                page["url"].rlike(f" |{_INVALID_URI_CHARS}"), escaped
            ).otherwise(page["url"]),
            "is_revisit": original.isNotNull() & (original != page),
            "stem": build_id_prefix(page),
        }
    )
    payload = F.when(is_revisit, "").otherwise(F.col("text"))
    blocks = annotated_pages.withColumns(
        {
            "request": concat(
                "GET /", target, " HTTP/1.1\r\nHost: ", host, _BLANK_LINE
            ),
            "answer": concat(_HTTP_OK, F.octet_length("text"), _BLANK_LINE, payload),
            "metadata": F.coalesce(concat("page-id: ", page["id"], "\r\n"), F.lit("")),
        }
    )
    response_id = concat(F.col("stem"), "1>")
    return blocks.select(
        build_record(
            "request",
            0,
            "application/http; msgtype=request",
            "request",
            Concurrent_To=response_id,
        ),
        build_record(
            *(
                F.when(is_revisit, "revisit").otherwise("response"),
                1,
                "application/http; msgtype=response",
                "answer",
            ),
            Payload_Digest=concat("sha1:", F.sha1("text")),
            Profile=F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            Refers_To=F.when(is_revisit, concat(build_id_prefix(original), "1>")),
        ),
        build_record(
            "metadata",
            2,
            "application/warc-fields",
            "metadata",
            Concurrent_To=response_id,
        ),
    ).toDF("request", "answer", "metadata")


class _MultiMemberGzipReader(io.RawIOBase):
    """Read concatenated gzip members as one stream. The `gzip` module is several times slower on small members."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self._input = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            compressed = self._input or self._source.read(_INFLATE_BYTES)
            if self._inflater.eof:
                if not compressed:
                    return 0
                self._inflater = zlib.decompressobj(_GZIP_WINDOW)
            data = self._inflater.decompress(compressed, len(buffer))
            self._input = self._inflater.unused_data or self._inflater.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed and not self._inflater.eof:
                raise EOFError("A gzip member is cut short.")


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    while line := stream.readline(_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not begin with a WARC version line.")
        fields = _read_fields(stream)
        headers = dict(reversed(fields))
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("A record has no valid Content-Length.")
        http_head = None
        payload = _read_block(stream, int(headers["content-length"]))
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head, _, payload = payload.partition(_BLANK_LINE.encode())
            http_head = http_head.decode("latin-1")
            if _CHUNKED.search(http_head):
                payload = _decode_chunked_body(payload)
        yield (
            *map(
                headers.get,
                ("warc-record-id", "warc-type", "warc-target-uri", "warc-date"),
            ),
            [value for name, value in fields if name == "warc-concurrent-to"],
            *map(headers.get, ("warc-refers-to", "warc-payload-digest")),
            http_head,
            payload,
        )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not validly chunked.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if body[chunk_end : chunk_end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : chunk_end])
        offset = chunk_end + 2
    return body


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    lines = takewhile(bytes.strip, iter(partial(stream.readline, _READ_BYTES), b""))
    header_text = _FOLD.sub(" ", b"".join(lines).decode(errors="replace"))
    return [
        (name.lower(), value.rstrip()) for name, value in _FIELD.findall(header_text)
    ]


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot allocate more memory than the file's contents need."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise EOFError("A record is cut short.")
        length -= len(chunks[-1])
    return b"".join(chunks)
