"""Corpus tables, each stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from cagebook.filesystem import escape_glob
from cagebook.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored schema, which has at least the columns in ``TABLE_SCHEMAS``."""
    return spark.read.parquet(table_path(escape_glob(folder), name))
