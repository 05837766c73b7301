"""Spark session settings the library is written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution
# (runtime join conversion, partition coalescing, skew splitting) and
# overwriting only the partitions a write touches.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "ledgerlens") -> SparkSession:
    """A local session with the recommended settings, for tests and trials."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    b = b.config("spark.driver.memory", "8g")
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable recommended settings to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        if k != "spark.ui.enabled":
            spark.conf.set(k, v)
    return spark
