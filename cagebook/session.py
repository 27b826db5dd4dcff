"""Spark session builders with tuned settings. The jobs also run correctly in any other session."""

import os

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Edits can arrive arbitrarily late, so streaming state never expires and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The pedigree jobs repeat more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def cluster_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``spark-submit`` sets its master, resources and checkpoint dir."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=RECOMMENDED_CONFIG | (settings or {})).getOrCreate()


def local_session(
    app_name: str, cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with partitions sized for a few cores and small files."""
    cores = cores or os.cpu_count() or 1
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Share one class loader so that generated code is not recompiled for tasks.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return cluster_session(app_name, local_config | (settings or {}))
