"""SparkSession setup tuned for these jobs. Every job also runs on a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The pipeline and streaming jobs use more generated classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only when not already set by the cluster or the caller.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep streaming state off-heap and checkpoint only the changes on each trigger.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use JVM case mappings to avoid several seconds of ICU initialization on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Unlike INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Connector settings required for warehouses stored in Delta Lake format.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and connector jars come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
