"""Table access for the jobs.

``Tables`` reads each input once per job with its declared schema and
memoises derived frames, so a job that needs the same intermediate twice
builds one logical subtree (Spark then reuses its exchanges).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelens.session import prepare
from carelens.sources import schemas


class Tables:
    """Inputs under one folder holding ``<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = prepare(spark)
        self.path = path
        self._memo: dict[str, DataFrame] = {}

    def location(self, name: str) -> str:
        return os.path.join(self.path, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Scan one table; a declared schema when one is known."""
        schema = schemas.BY_NAME.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.location(name))

    def with_table(self, name: str, frame: DataFrame) -> Tables:
        """The same inputs with table ``name`` replaced by ``frame``."""
        other = Tables(self.spark, self.path)
        other._memo[f"table:{name}"] = frame
        return other

    def with_derived(self, key: str, frame: DataFrame) -> Tables:
        """The same inputs and intermediates with ``key`` pinned to ``frame``."""
        other = Tables(self.spark, self.path)
        other._memo = dict(self._memo)
        other._memo[key] = frame
        return other

    def derived(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Memoise an intermediate frame under ``key`` for this job."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.derived(f"table:{name}", lambda: self.read(name))
