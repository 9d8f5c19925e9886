"""SparkSession setup for the CLI. Library calls accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_SETTINGS = {
    # Clean up unreferenced checkpoints so that a long-running stream does not fill the disk.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# These apply only if the cluster configuration does not already set them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Write ancient dates without calendar rebasing so that they match the source.
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The streaming jobs keep state for every key, which may not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "lakehaul", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with the recommended config overridden by `settings`."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
