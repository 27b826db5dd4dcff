"""Detect markup-heavy texts without assuming a particular markup syntax.

A *symbol* is any character other than a letter, mark, digit or whitespace. Symbols that appear in
at least half of a language's texts count as its punctuation. A text is markup-heavy if any other
symbol has more than one run per hundred characters.
"""

import re
import unicodedata
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, min_by, xxhash64

from cagebook.llm import documents
from cagebook.llm.batches import to_struct_array, sliced_udf
from cagebook.operators.joins import anti_join, skew_join
from cagebook.sinks.scratch import freeing_shuffles, materialize, temporary_tables

_SYMBOL_RUN_PATTERN = r"([^\w\s]|_)\1*"
_CHARACTERS_PER_RUN = 100


def find_markup_heavy_texts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the ``key_hash`` of each markup-heavy text.

    Each group from ``group_near_duplicates`` counts as one text when inferring punctuation.
    """
    symbols_udf = sliced_udf(
        _extract_symbols, "struct<held: array<string>, dense: array<string>>"
    )
    doc_symbols = docs.select(
        *documents.key("lang"),
        xxhash64("lang").alias("lang_key"),
        symbols_udf(documents.text()).alias("symbols"),
    )
    with freeing_shuffles(docs.sparkSession), temporary_tables() as materialize_temp:
        texts = materialize_temp(
            doc_symbols.select("key_hash", "lang_key", "symbols.*").distinct()
        )
        representatives = materialize_temp(
            skew_join(texts, groups, ["key_hash"])
            .groupBy("lang_key", "group")
            .agg(min_by("held", "key_hash").alias("held"))
        )
        lang_totals = representatives.groupBy("lang_key").agg(count("*").alias("total"))
        symbols = representatives.select("lang_key", explode("held").alias("symbol"))
        doc_frequencies = skew_join(
            symbols.groupBy(symbols.columns).count(), lang_totals, ["lang_key"]
        )
        punctuation = materialize_temp(
            doc_frequencies.filter("2 * count >= total").select(symbols.columns)
        )
        dense_symbols = texts.select(
            "key_hash", "lang_key", explode("dense").alias("symbol")
        )
        return materialize(
            anti_join(dense_symbols, punctuation).select("key_hash").distinct()
        )


def _extract_symbols(texts: pa.Array) -> pa.Array:
    all_symbols, dense_symbols = [], []
    for text in texts.fill_null("").to_pylist():
        run_counts = Counter(re.findall(_SYMBOL_RUN_PATTERN, text))
        symbols = sorted(
            symbol for symbol in run_counts if unicodedata.category(symbol)[0] != "M"
        )
        all_symbols.append(symbols)
        dense_symbols.append(
            [
                symbol
                for symbol in symbols
                if run_counts[symbol] * _CHARACTERS_PER_RUN > len(text)
            ]
        )
    list_type = pa.list_(pa.string())
    return to_struct_array(
        held=pa.array(all_symbols, list_type), dense=pa.array(dense_symbols, list_type)
    )
