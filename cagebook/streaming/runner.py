"""Run streaming queries over all available input with exactly-once micro-batch semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cagebook.sinks.output import Output
from cagebook.sinks.scratch import temporary_tables

# Materializes a DataFrame for the duration of the micro-batch.
CheckpointFn = Callable[[DataFrame], DataFrame]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def process_available_batches(
    stream_df: DataFrame,
    out: Output,
    name: str,
    batch_fn: Callable[[DataFrame, int, CheckpointFn], None],
) -> None:
    """Call ``batch_fn(batch_df, version, checkpoint)`` on all new input since the last run.

    An interrupted micro-batch is replayed with the same rows and version. To be idempotent,
    ``batch_fn`` must read stored tables as they were before that version and write at that version.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables() as checkpoint:
            batch_fn(batch_df, batch_id + 1, checkpoint)

    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", out.path(f"_checkpoints/{name}"))
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def materialize_aggregate(
    aggregate_df: DataFrame, out: Output, name: str, *keys: str
) -> DataFrame:
    """Upsert a streaming aggregate into a stored table, writing only the changed groups."""
    spark = aggregate_df.sparkSession
    table = out.stored(spark, name, *keys)
    table.create(create_empty_df(spark, aggregate_df.schema))
    # Spark only commits state when a batch is evaluated, so materialize replayed batches too.
    process_available_batches(
        aggregate_df,
        out,
        name,
        lambda df, version, checkpoint: table.replace(checkpoint(df), None, version),
    )
    return table.read()
