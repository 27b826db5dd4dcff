"""Quality filtering of documents that are too short, too repetitive, or perplexity outliers.

Gibberish, markup and text in the wrong language have higher perplexity than prose, while formulaic
text has lower perplexity. Each language therefore gets both a lower and an upper bound.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    lit,
    min_by,
    percentile,
    sqrt,
    when,
)

from cagebook.functions.text import ColumnOrName
from cagebook.llm import documents
from cagebook.llm.batches import to_utf8_bytes, sliced_udf
from cagebook.llm.copies import group_near_duplicates
from cagebook.llm.documents import KEY_COLUMNS
from cagebook.llm.markup import find_markup_heavy_texts
from cagebook.llm.ngram_model import train_ngram_model, compute_perplexities
from cagebook.operators.joins import semi_join, skew_join, with_match_flag
from cagebook.sinks.scratch import materialize, release_materialized

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW_WORDS = 5

_IQR_PER_SIGMA = 1.349


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter.

    The accepted range runs from ``spreads_below`` spreads below to ``spreads_above`` spreads above
    the median log perplexity of the language's distinct texts. The spread is the standard deviation
    estimated from their interquartile range, floored at ``min_spread`` so that the range does not
    collapse for small samples. The upper margin is larger because names and numbers raise the
    perplexity of good text. Texts shorter than ``steady_bytes`` have higher sampling variance, so
    their range widens in proportion to the standard error.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    spreads_below: float = 6.0
    spreads_above: float = 14.0
    min_spread: float = 0.03
    steady_bytes: int = 2000


def compute_text_metrics(text: ColumnOrName) -> Column:
    """Return a struct of ``METRIC_COLUMNS``: counts of words, code points in words, ``SYMBOLS``,
    non-blank lines that duplicate an earlier line, and words covered by a repeated word 5-gram.
    """
    fields = ", ".join(f"{name}: bigint" for name in METRIC_COLUMNS)
    return sliced_udf(_compute_batch_metrics, f"struct<{fields}>")(text)


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    model: DataFrame | None = None,
) -> DataFrame:
    """Return doc_id, ``METRIC_COLUMNS``, ``base_failed``, ``kept``, perplexity and bounds per row.

    If no ``model`` from ``train_ngram_model`` is given, one is trained on the documents themselves.
    Documents flagged by ``find_markup_heavy_texts`` are scored but excluded from training, since
    the model would otherwise assign markup a low perplexity. Each group of exact or near duplicates
    counts as one text, both in that model and in the quartiles.

    Null or empty text has no words and fails. A null ``lang`` is treated as a separate language.
    Long texts are not truncated. Perplexity bounds are inclusive. Duplicate rows are preserved.
    Other columns are ignored, and empty input produces an empty result.
    """
    return _compute_verdicts(docs, thresholds, model).drop(*KEY_COLUMNS)


def drop_low_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    model: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    passed = materialize(
        _compute_verdicts(docs, thresholds, model).select(*KEY_COLUMNS, "kept")
    ).filter("kept")
    return semi_join(
        documents.with_doc_key(docs, "lang"), passed.select(KEY_COLUMNS)
    ).select("doc.*")


def _compute_verdicts(
    docs: DataFrame, thresholds: QualityThresholds, model: DataFrame | None
) -> DataFrame:
    groups = group_near_duplicates(docs)
    scores = compute_perplexities(docs, model or _train_default_model(docs, groups))
    # Round to limit the number of distinct values that the exact percentile holds in memory.
    quartiles = percentile(F.round("log_perplexity", 3), [0.25, 0.5, 0.75])
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA, lit(thresholds.min_spread)
    )
    group_scores = (
        skew_join(scores, groups, ["key_hash"])
        .groupBy("lang_key", "group")
        .agg(min_by("log_perplexity", "key_hash").alias("log_perplexity"))
    )
    lang_stats = group_scores.groupBy("lang_key").agg(
        quartiles[1].alias("median"), spread.alias("spread")
    )
    adjusted_spread = col("spread") * sqrt(
        greatest(thresholds.steady_bytes / col("n_grams"), lit(1))
    )
    lower = col("median") - thresholds.spreads_below * adjusted_spread
    upper = col("median") + thresholds.spreads_above * adjusted_spread

    metrics = docs.select(
        "doc_id",
        *documents.key("lang"),
        compute_text_metrics(documents.text()).alias("figures"),
    ).select("doc_id", *KEY_COLUMNS, "figures.*")
    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeated_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < thresholds.min_words) | is_repetitive
    return skew_join(
        metrics, skew_join(scores, lang_stats, ["lang_key"]), KEY_COLUMNS
    ).select(
        *metrics.columns,
        base_failed.alias("base_failed"),
        (~base_failed & col("log_perplexity").between(lower, upper)).alias("kept"),
        exp("log_perplexity").alias("perplexity"),
        exp(lower).alias("min_perplexity"),
        exp(upper).alias("max_perplexity"),
    )


def _train_default_model(docs: DataFrame, groups: DataFrame) -> DataFrame:
    markup = find_markup_heavy_texts(docs, groups)
    weight = when(col("is_markup"), 0.0).otherwise(col("share"))
    training_groups = materialize(
        with_match_flag(groups, markup, "is_markup").withColumn("share", weight)
    )
    model = train_ngram_model(docs, groups=training_groups)
    release_materialized(markup, training_groups)
    return model


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    metrics = np.zeros((len(METRIC_COLUMNS), len(texts)), np.int64)
    n_code_points = pc.utf8_length(texts).fill_null(0).to_pylist()
    for row, text in enumerate(to_utf8_bytes(texts)):
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_whitespace = len(text) - sum(map(len, words))
        metrics[:, row] = (
            len(words),
            n_code_points[row] - n_whitespace,
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_repeated_words(words),
        )
    return pa.StructArray.from_arrays(list(metrics), METRIC_COLUMNS)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(WINDOW_WORDS)))
