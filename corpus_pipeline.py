"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the columns of their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cagebook.llm import documents
from cagebook.llm.line_dedup import drop_duplicate_lines
from cagebook.llm.mixing import mix_documents
from cagebook.llm.pieces import PieceTokenizer
from cagebook.llm.quality import drop_low_quality
from cagebook.llm.queries import TRAINING_MIX
from cagebook.llm.simhash import HammingSearchConfig, drop_near_duplicates
from cagebook.llm.tables import read_table
from cagebook.sinks.scratch import freeing_shuffles, materialize, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their language's perplexity band.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines at least 80% similar to an earlier line, and drop documents left empty.

    Texts that had no words to begin with are unchanged. Duplicate rows retain the same lines.
    """
    return drop_duplicate_lines(docs, threshold=0.8)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Duplicate rows belong to the same cluster, as do all texts with no words.
    """
    return drop_near_duplicates(
        docs, shingle_words=3, ring=HammingSearchConfig(max_distance=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source's target.

    A null source is treated as its own group. Texts with no words are never sampled.
    """
    return mix_documents(docs, TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ``ids`` and flag whether they decode to the original text.

    Null text is treated as empty. Duplicate rows are each encoded, and extra columns are dropped.
    """
    text = documents.text()
    encoded = PieceTokenizer(spark).round_trip(text)
    return docs.select(
        "doc_id", "lang", "source", text.alias("text"), encoded.alias("coded")
    ).select(
        "doc_id",
        "lang",
        "source",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        "coded.ids",
        (col("coded.decoded") == col("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor recomputes at most part of one stage. It is released once the next output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dfs = []
    for _, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        with freeing_shuffles(spark):
            docs = materialize(result_df)
        release_materialized(*previous_dfs)
        previous_dfs = [docs]
    return docs
