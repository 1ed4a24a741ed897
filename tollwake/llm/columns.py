"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
)

from tollwake.functions.frames import quoted

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(quoted(text_col)).cast("string"), lit("")))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def columns_except(df: DataFrame, exclude_cols: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``exclude_cols``, ignoring case."""
    return [col(quoted(name)) for name in _retained_columns(df, exclude_cols).values()]


def alias_passthrough_columns(df: DataFrame) -> list[Column]:
    """Alias all columns to avoid name collisions with an operator's own. Unlike struct fields, Spark prunes these."""
    return [
        col(quoted(name)).alias(f"carried_{index}")
        for index, name in enumerate(df.columns)
    ]


def restore_passthrough_columns(
    df: DataFrame, exclude_cols: Iterable[str] = ()
) -> list[Column]:
    """Restore the column names of ``df`` after ``alias_passthrough_columns``, omitting ``exclude_cols``."""
    return [
        col(f"carried_{index}").alias(name)
        for index, name in _retained_columns(df, exclude_cols).items()
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, even when filtering on a field."""
    fields = inline(array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def _retained_columns(df: DataFrame, exclude_cols: Iterable[str]) -> dict[int, str]:
    excluded_names = {name.lower() for name in exclude_cols}
    return {
        index: name
        for index, name in enumerate(df.columns)
        if name.lower() not in excluded_names
    }
