"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, for character-level operators."""
    return make_valid_utf8(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, used to avoid shuffling the full text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def place() -> Column:
    """Return a document key that sorts by `doc_id`, with null ids last.

    The key is never null. Rows with the same id but different text get different keys; duplicate rows share a key.
    """
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once per row even if `func` references it for every array element."""
    return transform(array(expr), lambda x: func(x))[0]


def int_range(start: Column | int, count: Column) -> Column:
    """Return an array of `count` consecutive integers from `start`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(start), count + start - 1)).otherwise(
        array().cast("array<int>")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any existing columns of the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
