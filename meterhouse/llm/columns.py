"""Column expressions over documents, which are rows with a `doc_id` and a `text`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """Build a composite document key from `doc_id` and a hash of the text.

    The key is never null, so joins on it also match rows with a null ID. The hash distinguishes
    different texts that share an ID.
    """
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash)


def assign_fold(n_folds: int) -> Column:
    """Assign a holdout fold by hashing `doc_id`. A null ID gives a null fold."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def sequence_from_one(count: Column) -> Column:
    """Return the array [1, 2, ..., count], or an empty array if `count` is below 1."""
    return when(count >= 1, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates expressions inside a lambda for every array element, which would make
    per-word processing quadratic.
    """
    return transform(array(value), lambda x: body(x))[0]
