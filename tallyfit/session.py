"""SparkSession builder and default configuration tuned for tallyfit jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Lets Spark delete this run's checkpoints once no DataFrame references them.
_CLEAN_CHECKPOINTS_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

SETTINGS = {
    # Adaptive query execution sizes shuffle partitions and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM never JIT-compiles larger methods; wide tables would run about ten times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Lets a task write to several table partitions without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Keeps streaming state on executor disks and checkpoints only the changelog for each batch.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Results don't depend on the time zone; this only controls how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
}

# For a single JVM and small data, where job and task overhead dominates the runtime.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=384m -XX:ReservedCodeCacheSize=512m"
    ),
    # Splits files across cores even when they are only a few megabytes.
    "spark.sql.files.openCostInBytes": "1m",
    # Kept small: each task allocates full pages and each training iteration full broadcast blocks.
    "spark.buffer.pageSize": "2m",
    "spark.broadcast.blockSize": "256k",
    # Lets all queries and streams share one class loader and reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A plain rename is atomic on local disk and much cheaper than the default manager's rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Avoids inspecting the Python call stack for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyfit", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and spark-submit options override ``SETTINGS``."""
    startup_settings = {_CLEAN_CHECKPOINTS_SETTING: "true", **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    for name, value in SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
