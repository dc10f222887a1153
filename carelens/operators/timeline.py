"""Per-entity daily timelines: calendar spines, runs (gaps and islands).

A timeline has one row per (entity, day), so the rows per entity are
bounded by the calendar span, not by the event volume: windows partitioned
by the entity stay small even for an entity that owns a large share of the
raw events.  All run computations below use a single window specification
(partition by entity, order by day) so Spark sorts once and reuses the
exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def calendar_spine(starts: DataFrame, key: str, first: str, last_day: Column | DataFrame,
                   day: str = "day") -> DataFrame:
    """Every date from each entity's ``first`` date up to a global last day.

    ``last_day`` is a one-row frame holding column ``last_day`` (broadcast)
    or a Column available on ``starts``.  Dates are generated per entity
    with ``sequence`` + ``explode``, so no entity x calendar cross join is
    built and filtered.
    """
    if isinstance(last_day, DataFrame):
        starts = starts.crossJoin(F.broadcast(last_day))
        end = F.col("last_day")
    else:
        end = last_day
    other = [c for c in starts.columns if c not in (first, "last_day")]
    return starts.select(*other, F.explode(F.sequence(F.col(first), end)).alias(day))


def ordered(key: str, day: str = "day") -> Window:
    return Window.partitionBy(key).orderBy(day)


def running(key: str, day: str = "day") -> Window:
    return ordered(key, day).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def run_length(flag: Column, key: str, day: str = "day") -> Column:
    """Length of the current run of consecutive rows where ``flag`` holds.

    1 on the first row of a run, 0 on rows where ``flag`` is false.  Uses the
    row index minus the index of the last row where the flag was false, so
    only one window specification is needed.
    """
    idx = F.row_number().over(ordered(key, day))
    last_break = F.max(F.when(~flag, idx)).over(running(key, day))
    return F.when(flag, idx - F.coalesce(last_break, F.lit(0))).otherwise(F.lit(0)).cast("bigint")


def run_length_staged(df: DataFrame, flag: str, key: str, out: str, day: str = "day") -> DataFrame:
    """``run_length`` materialised in two steps (row index first)."""
    df = df.withColumn("_idx", F.row_number().over(ordered(key, day)))
    df = df.withColumn("_break", F.max(F.when(~F.col(flag), F.col("_idx"))).over(running(key, day)))
    df = df.withColumn(out, F.when(F.col(flag), F.col("_idx") - F.coalesce(F.col("_break"), F.lit(0)))
                       .otherwise(F.lit(0)).cast("bigint"))
    return df.drop("_idx", "_break")
