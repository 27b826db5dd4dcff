"""Definitions of a document's text, words and key, shared by all operators.

Null text is treated as empty. ``doc_id`` may be null or non-unique, so results are joined back to
documents on a *key*: the ID plus a content hash. Rows with the same key are *duplicates* of one
document and always get the same result. Keys sort by ID, and documents without an ID sort last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    min_by,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    xxhash64,
)

from cagebook.functions.text import ColumnOrName

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
KEY_COLUMNS = ["key_id", "key_hash"]


def text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(value: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(value, lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def word_count(value: ColumnOrName) -> Column:
    return size(split_words(value)).cast("bigint")


def key(*extra_columns: str) -> list[Column]:
    """Build ``KEY_COLUMNS``, hashing the text and any ``extra_columns`` that a result depends on."""
    content_hash = xxhash64(text(), *extra_columns)
    fallback_id = shiftrightunsigned(content_hash, 2).bitwiseOR(1 << 62)
    key_id = coalesce(col("doc_id").cast("bigint"), fallback_id)
    return [key_id.alias("key_id"), content_hash.alias("key_hash")]


def with_doc_key(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the key columns and nest the original row in a ``doc`` struct to avoid name collisions."""
    return docs_df.select(*key(*extra_columns), struct("*").alias("doc"))


def deduplicate_by_doc_key(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply ``with_doc_key`` and deduplicate, keeping the row whose non-text columns sort first."""
    tiebreaker = to_json(col("doc").dropFields("text"))
    return (
        with_doc_key(docs_df, *extra_columns)
        .groupBy(KEY_COLUMNS)
        .agg(min_by("doc", tiebreaker).alias("doc"))
    )


def replace_text(keyed_df: DataFrame, new_text: Column) -> Column:
    """Return the ``doc`` struct with its text replaced, updating ``n_chars`` if present."""
    updated_doc = col("doc").withField("text", new_text)
    if "n_chars" in keyed_df.schema["doc"].dataType.names:
        return updated_doc.withField("n_chars", length(new_text).cast("bigint"))
    return updated_doc
