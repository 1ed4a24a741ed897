"""Synthetic texts and DataFrame helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tollwake.functions.frames import literal_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "carried_0",
    "lot",
    "group",
    "weight",
    "cell",
    "offset",
    "digest",
    "size",
    "first",
    "address",
    "doc",
    "a.b",
)


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("th", "er", "on", "an", "ing", "st", "ea"),
) -> str:
    """Generate ``n_words`` random words from ``syllables``, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


# Synthetic texts that are empty, very long, duplicated, or full of unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "word",
    "  Two  SPACES,\r\nthen\ttabs;\n\n\n and                   a gap ",
    "naïve İstanbul ΟΔΟΣ e\u0301 a\u00a0b \u2003c\u2028d \x85 \x1c \x00 \ufffd \u2581x\u2581",
    "漢字かな 😀👩‍👩‍👧 \U0010fffd",
    "<s> </s> <unk> <0x41> <|endoftext|>it's 1,234.5 we'll ?!...",
    "a" * 30_000,
    generate_text(0, 40_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts_df(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return literal_frame(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def assert_conflicting_columns_preserved(rows: Sequence[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Assert that column names are unique and collect rows as dicts, sorted by ``sort_cols`` (default ``doc_id``)."""
    assert len(set(df.columns)) == len(df.columns)
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session configs that are otherwise unset. Previous values are not restored on exit."""
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)
