"""Intermediate tables in the shared folder of the cluster's checkpoints."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.streaming.storage import run_folder

PACKAGE = Path(__file__).parents[1]
TEXTS_AT_A_TIME = 2000
_SHIPPED: set[str] = set()


@contextmanager
def few_texts_at_a_time(spark: SparkSession, texts: int = TEXTS_AT_A_TIME) -> Iterator[None]:
    """Hand Python workers small batches while a job runs that holds a whole batch in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, texts)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ship_package(spark: SparkSession) -> None:
    """Give executors this package as a file; they need not have it."""
    application = spark.sparkContext.applicationId
    if application not in _SHIPPED:
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='carelens-')}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(application)


def input_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An input table of a corpus job."""
    ship_package(spark)
    return spark.read.parquet(f"{path}/{name}.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once and read it back: its lineage ends there and its size is known."""
    folder = run_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` saved with a key that no two rows share, whatever their ids, and the new column's name."""
    key = "row_key"
    while key in (c.lower() for c in docs.columns):
        key += "_"
    return saved(docs.withColumn(key, F.monotonically_increasing_id()), "keyed"), key
