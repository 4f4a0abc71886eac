"""Session settings the jobs are designed for, applied only where the cluster has not set them."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The RocksDB store keeps streaming state off the heap; counting its rows would cost a lookup for every write.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Adaptive execution re-plans joins and partition counts from measured sizes and
# splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **STATE_CONF,
}


def fill_unset(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply those of ``settings`` that the session has not set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def get_session(app_name: str = "cabwise") -> SparkSession:
    """The active session, or a new one, with :data:`RECOMMENDED_CONF` filled in where unset."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    fill_unset(spark, RECOMMENDED_CONF)
    return spark
