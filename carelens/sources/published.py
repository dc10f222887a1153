"""Tables that others read under one name while earlier versions stay readable.

A run writes each table under a version of its own and lets the names point to
the new versions only when all are written.  A failed run thus leaves the tables
of the last good run in force, and going back is pointing a name elsewhere.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from carelens.streaming.storage import shared_root

DATABASE = "carelens"


class Published:
    """The published tables of one database, which is made in the shared folder if it is missing."""

    def __init__(self, spark: SparkSession, database: str = DATABASE):
        self.spark, self.database = spark, database
        if not spark.catalog.databaseExists(database):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{os.path.join(shared_root(spark), 'carelens', 'published', database)}'")

    def write(self, tables: Iterable[tuple[str, DataFrame]], by: str | None = None, buckets: int | None = None) -> None:
        """Write all ``tables`` as a new version, then put it in force.

        ``by`` names a column by which rows are bucketed and sorted: joins and
        windows on it then need no shuffle.  A value with very many rows is
        spread over several files of its bucket.  ``tables`` may build each frame
        on those that were written before it, with ``latest``.
        """
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        self.written: dict[str, str] = {}
        for name, frame in tables:
            writer = frame.write
            if by:
                buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                writer = frame.hint("rebalance", by).write.bucketBy(buckets, by).sortBy(by)
            writer.saveAsTable(f"`{self.database}`.`{name}__{version}`")
            self.written[name] = version
        for name in self.written:
            self.restore(name, version)

    def latest(self, name: str) -> DataFrame:
        """A table as the current run has written it, in force or not yet."""
        return self.read(name, self.written[name])

    def restore(self, name: str, version: str) -> None:
        """Put a version in force."""
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS SELECT * FROM `{self.database}`.`{name}__{version}`")

    def versions(self, name: str) -> list[str]:
        """All versions of a table, oldest first."""
        found = self.spark.sql(f"SHOW TABLES IN `{self.database}` LIKE '{name}__*'").collect()
        return sorted(r.tableName.rsplit("__", 1)[1] for r in found)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The version in force, or an earlier one."""
        return self.spark.table(f"`{self.database}`.`{name}__{version}`" if version else f"`{self.database}`.`{name}`")
