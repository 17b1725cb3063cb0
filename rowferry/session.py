"""SparkSession setup for the CLI. The jobs themselves run on any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def build_session(
    cores: int | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Start a local session with `cores` threads, or use the `spark-submit` master if `cores` is not set."""
    config = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Each feed's table has its own generated code, which is reused across micro-batches.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Artifact isolation recompiles that code for each stream and makes a network request for every class.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    if cores:
        config |= {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            # Local mode runs in a single JVM, so favor throughput over short GC pauses.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=256m",
            "spark.sql.shuffle.partitions": str(cores),
            # Messages compress about 20x, so even small files are worth splitting.
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            # Without Hadoop's native library, the default manager spawns several processes for each local rename.
            "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_FILE_MANAGER,
            "spark.ui.showConsoleProgress": "false",
        }
    return (
        SparkSession.builder.appName("rowferry")
        .config(map=config | (overrides or {}))
        .getOrCreate()
    )
