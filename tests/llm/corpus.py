"""Small test corpora and helpers. All text is synthetic."""

import random
import string
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimloom.llm.tokens import default_tokenizer_file
from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "id",
    "row",
    "hash",
    "size",
    "bucket",
    "content",
    "group",
    "tile",
    "lane",
    "level",
    "a.b c",
)


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]


def prose(seed: int, n_words: int) -> str:
    """Generate a text of `n_words` random words."""
    return " ".join(generate_words(random.Random(seed), n_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (
        4,
        "é \N{GRINNING FACE}\x00 İ <|endoftext|> e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}x",
    ),
    (5, prose(0, 200_000)),
    (6, "twice the same row"),
    (6, "twice the same row"),
    (None, "a row without an id"),
    (-7, "one"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add the `CLASHING_COLUMNS`, each populated with its own name."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of document IDs and texts, with the `CLASHING_COLUMNS` added."""
    return with_clashing_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows)
    ).repartition(3, "doc_id")


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the `CLASHING_COLUMNS` are present and unchanged."""
    assert [
        tuple(row)
        for row in result_df.select([f"`{name}`" for name in CLASHING_COLUMNS])
        .distinct()
        .collect()
    ] == [CLASHING_COLUMNS]


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls last, matching the order of `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


@cache
def token_ids(
    text: str | None, end_id: int, tokenizer_file: str | None = None
) -> tuple[int, ...]:
    """Encode a text directly with the tokenizer library and append `end_id`."""
    return (
        *_tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False).ids,
        end_id,
    )


@cache
def _tokenizer(file: str | None) -> Tokenizer:
    return Tokenizer.from_file(file or default_tokenizer_file())
