"""Read the colony's Parquet tables, each stored as ``<name>.parquet`` in a shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cagebook.filesystem import escape_glob
from cagebook.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(escape_glob(base_dir), name)
    )


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that ingests every new file, regardless of age.

    By default Spark ignores files more than a week older than the newest one it has seen, which
    would drop late-arriving files copied in with their modification time preserved.
    """
    reader = spark.readStream.option("maxFileAge", "3650000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up every Parquet file added to it."""
    reader = create_stream_reader(spark, files_per_batch).schema(TABLE_SCHEMAS[name])
    # Use a glob so the path can be either a single file or a directory.
    return reader.parquet(table_path(escape_glob(base_dir), f"{{{name}}}"))
