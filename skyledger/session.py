"""Spark session settings that the jobs rely on."""

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Let AQE split join partitions skewed by a hot city key; see operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition is within this size at run time.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Documents are large, so limit the Arrow batches sent to Python by bytes as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # JSON allows duplicate keys in an object; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults for sessions created by this library.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load generates more classes than the default cache size of 100, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to a session. The time zone is unchanged because no job depends on it."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, the one set by ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("skyledger").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
