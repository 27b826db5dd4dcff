"""Remove lines that are near-duplicates of an earlier line anywhere in the corpus."""

from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
)

from cagebook.llm import documents
from cagebook.llm.documents import KEY_COLUMNS
from cagebook.llm.set_join import lines_without_earlier_match
from cagebook.operators.joins import skew_join


def dedup_lines(docs: DataFrame, threshold: float = 0.8, **join_options) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the deduplicated ``text`` for every row.

    Lines are split on line feeds and ordered by document key, then position. A line is removed if
    its word set has a Jaccard similarity of at least ``threshold`` with that of any earlier line,
    in the same document or another. Blank lines are kept.

    Null text stays null and counts as one blank line. Texts and lines are never truncated.
    Duplicate rows are treated as one document and all keep the same lines. Other columns are
    ignored, and empty input gives an empty result.
    """
    deduped = _with_kept_lines(docs, threshold, join_options)
    return deduped.select(
        "doc.doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        (size("lines") - size("kept")).cast("bigint").alias("n_removed"),
        "text",
    )


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, **join_options
) -> DataFrame:
    """Return full rows with the text from ``dedup_lines``, dropping rows that lost every word."""
    deduped = _with_kept_lines(docs, threshold, join_options)
    had_words = coalesce(_has_words(col("doc.text")), lit(False))
    return (
        deduped.filter(col("firsts").isNotNull() | ~had_words)
        .select(documents.replace_text(deduped, col("text")).alias("doc"))
        .select("doc.*")
    )


def _has_words(text: Column) -> Column:
    return btrim(text, lit(whitespace)) != ""


def _with_kept_lines(
    docs: DataFrame, threshold: float, join_options: dict
) -> DataFrame:
    texts = docs.select(*documents.key(), documents.text().alias("text"))
    first_occurrences = (
        lines_without_earlier_match(texts, threshold, **join_options)
        .groupBy(KEY_COLUMNS)
        .agg(collect_list("line_no").alias("firsts"))
    )
    blank_line_nos = array_compact(
        transform("lines", lambda line, i: when(~_has_words(line), i))
    )
    deduped_text = array_join(transform("kept", lambda i: col("lines")[i]), "\n")
    return (
        skew_join(documents.with_doc_key(docs), first_occurrences, KEY_COLUMNS, "left")
        .withColumn("lines", split(coalesce("doc.text", lit("")), "\n"))
        .withColumn(
            "kept", sort_array(concat(coalesce("firsts", array()), blank_line_nos))
        )
        .withColumn("text", when(col("doc.text").isNotNull(), deduped_text))
    )
