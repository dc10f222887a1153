"""Session defaults shared by every job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Timestamps in the tables are UTC wall-clock values without a zone; every
# date derived from them (UTC day, month) assumes a UTC session.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Day rows of one patient look alike, so a megabyte of shuffled ones takes many in memory.
FINE_SHUFFLES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
}


def ship_library() -> None:
    """Send this package's Python functions to executors by value.

    Pandas UDFs and grouped-map functions defined in the package then run on
    executors that do not have the package installed.
    """
    from pyspark import cloudpickle

    import carelens

    cloudpickle.register_pickle_by_value(carelens)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (UTC, AQE)."""
    ship_library()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def fine_shuffles(spark: SparkSession) -> Iterator[None]:
    """Give every task few shuffled rows, however large the tables, while jobs run that sort day rows."""
    before = {key: spark.conf.get(key, None) for key in FINE_SHUFFLES}
    for key, value in FINE_SHUFFLES.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None) or None


def local_session(app: str = "carelens", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint: str | None = None) -> SparkSession:
    """A local session for development and tests.

    On a cluster, build the session with the cluster's own settings instead;
    ``prepare`` is all the jobs need.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint and not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark
