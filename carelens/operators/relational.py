"""Generic relational operators.

Each operator is written so that Catalyst can keep partial work on the map
side: top-1-per-key uses ``row_number() = 1`` which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle, so a hot key ships one row
per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import col_or_name


def _orders(order: Sequence) -> list[Column]:
    return [col_or_name(o) for o in order]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (Column sort orders)."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str) -> DataFrame:
    """Row with the largest ``ts`` per key; ties go to the largest ``tiebreak``."""
    return first_per_key(df, keys, [F.col(ts).desc_nulls_last(), F.col(tiebreak).desc_nulls_last()])


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str) -> DataFrame:
    """Row with the smallest ``ts`` per key; ties go to the smallest ``tiebreak``."""
    return first_per_key(df, keys, [F.col(ts).asc_nulls_last(), F.col(tiebreak).asc_nulls_last()])


def ties_at_extreme(df: DataFrame, value: str, highest: bool) -> DataFrame:
    """All rows whose ``value`` equals its maximum (or minimum), ties kept.

    The extreme is a one-row global aggregate joined back by broadcast, so no
    single-partition window is needed.
    """
    agg = F.max(value) if highest else F.min(value)
    extreme = df.agg(agg.alias("_extreme"))
    return (df.join(F.broadcast(extreme), F.col(value) == F.col("_extreme"), "inner")
              .drop("_extreme"))


def with_global(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Attach one-row global aggregates of ``df`` to every row (broadcast)."""
    one_row = df.agg(*[c.alias(name) for name, c in aggregates.items()])
    return df.crossJoin(F.broadcast(one_row))
