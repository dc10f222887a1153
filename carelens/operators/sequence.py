"""Ordered-sequence operators that stay balanced under a hot key.

A window partitioned by entity alone sends all rows of an entity to one
task; when one entity owns a third of the rows that task dominates the
job.  These operators partition the row-level window by (entity, day) and
stitch neighbouring days through per-(entity, day) summary rows, whose
count per entity is bounded by the calendar, not by the event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_later(df: DataFrame, key: str, ts: str, out: str = "next_ts",
               last_out: str | None = None) -> DataFrame:
    """Add ``out`` = the smallest ``ts`` of the same ``key`` strictly after this row's.

    Rows with equal (key, ts) get the same answer.  With ``last_out`` the
    entity's largest ``ts`` is attached as well.
    """
    times = df.select(key, ts).filter(F.col(ts).isNotNull()).distinct() \
              .withColumn("_bucket", F.to_date(F.col(ts)))
    within = Window.partitionBy(key, "_bucket").orderBy(ts)
    times = times.withColumn("_next_in_bucket", F.lead(ts).over(within))
    days = times.groupBy(key, "_bucket").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    days = days.withColumn("_next_bucket_first", F.lead("_first").over(per_key))
    if last_out:
        days = days.withColumn(last_out, F.max("_last").over(Window.partitionBy(key)))
    keep = [key, "_bucket", "_next_bucket_first"] + ([last_out] if last_out else [])
    times = times.join(days.select(*keep), [key, "_bucket"], "inner")
    times = times.select(key, ts, F.coalesce("_next_in_bucket", "_next_bucket_first").alias(out),
                         *([last_out] if last_out else []))
    return df.join(times, [key, ts], "left")


def next_rows(df: DataFrame, key: str, order: Sequence[str], value: str, n: int = 2,
              prefix: str = "next") -> DataFrame:
    """Add ``{prefix}_1 .. {prefix}_n``: ``value`` of the next n rows of the same key.

    Rows are ordered by ``order`` (first column a timestamp).  The row-level
    window is partitioned by (key, day); the first ``n`` rows of each day are
    carried to the previous day through a per-(key, day) summary.
    """
    ts = order[0]
    df = df.withColumn("_bucket", F.to_date(F.col(ts)))
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    df = df.withColumn("_pos", F.row_number().over(within))
    for i in range(1, n + 1):
        df = df.withColumn(f"_in_{i}", F.lead(value, i).over(within))
    heads = (df.filter(F.col("_pos") <= n)
               .groupBy(key, "_bucket")
               .agg(*[F.max(F.when(F.col("_pos") == i, F.struct(F.col(value).alias("v"))))
                      .alias(f"_head_{i}") for i in range(1, n + 1)],
                    F.count(F.lit(1)).alias("_head_n")))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    # Values of the following days' first rows, enough to fill n positions.
    carried = []
    for d in range(1, n + 1):
        for i in range(1, n + 1):
            carried.append(F.lead(f"_head_{i}", d).over(per_key).alias(f"_d{d}_{i}"))
    heads = heads.select(key, "_bucket", *carried)
    df = df.join(heads, [key, "_bucket"], "left")
    # Sequence of (set, value) pairs after the end of this day, in order.
    tail = [F.col(f"_d{d}_{i}") for d in range(1, n + 1) for i in range(1, n + 1)]
    tail_arr = F.filter(F.array(*tail), lambda s: s.isNotNull())
    size_day = F.max("_pos").over(Window.partitionBy(key, "_bucket"))
    df = df.withColumn("_left", size_day - F.col("_pos"))
    for i in range(1, n + 1):
        from_tail = F.get(tail_arr, F.lit(i - 1) - F.col("_left"))
        df = df.withColumn(f"{prefix}_{i}", F.when(F.col("_left") >= i, F.col(f"_in_{i}"))
                           .otherwise(from_tail.getField("v")))
    drop = ["_bucket", "_pos", "_left"] + [f"_in_{i}" for i in range(1, n + 1)] + \
           [f"_d{d}_{i}" for d in range(1, n + 1) for i in range(1, n + 1)]
    return df.drop(*drop)

