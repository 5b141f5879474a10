"""Spark session setup, with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SKEW_JOIN_SETTINGS = {
    # Let AQE split partitions skewed by hot seller and listing keys, even if that adds a shuffle later.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows sharing a hot key compress well, so partition size in bytes understates the skew in row count.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **_SKEW_JOIN_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM won't JIT-compile larger methods, and interpreting them is far slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Micro-batches and loop iterations generate identical code; these two settings let Spark compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("stallbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join(spark: SparkSession) -> None:
    """Apply the skew join settings to an existing session without overriding explicitly set values."""
    for name, value in _SKEW_JOIN_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
