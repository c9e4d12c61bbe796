"""Column expressions for document DataFrames, which have `doc_id` and `text` columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.operators.rows import alias_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would collide across billions of texts."""
    return F.coalesce(F.unhex(F.substring(F.sha2(text, 256), 1, 32)), F.lit(b""))


def composite_key(text_digest: Column, value: Column) -> Column:
    """Build a null-safe join key from a digest and a value."""
    suffix = F.coalesce(F.concat(F.lit(":"), value.cast("string")), F.lit(""))
    return F.concat(text_digest, suffix.cast("binary"))


def document_key() -> Column:
    """Build a join key that matches only when both `doc_id` and `text` are equal."""
    return composite_key(digest(text_or_empty()), F.col("doc_id"))


def make_struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(**fields))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Array functions would otherwise re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
