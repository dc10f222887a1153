"""Keep the daily adherence table current as events arrive.

Events arrive in batches cut by arrival time (``received_at``).  A batch can
change the rows of a patient in three ways: new readings (taken counts,
possibly an earlier first day or a new time zone), new settings (expected
counts on every day), and a later global last day (new rows for every
patient).  ``merge_batch`` recomputes only the patients named by the
batch's readings and settings, from their own events, adds the new days of
every other patient from a small per-patient state table, and rewrites only
the month partitions of the daily table that hold a changed row.

Layout under ``state``:

* ``patients/v<N>``: one row per cohort patient after batch N (region,
  expected counts, first and last reading day).  Each batch writes a new
  version, which also cuts the lineage of the next batch.
* ``counts/v<N>``, ``rows/v<N>``: staging tables of batch N.
* ``progress``: one appended row per merged batch with the arrival time it
  covers and the global last day.  A batch whose arrival time is already
  covered is skipped, so re-running it changes nothing; a batch that failed
  half way is redone from the previous version and gives the same table.

The daily table itself is partitioned by month and replaced partition by
partition (dynamic partition overwrite) from the staged rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.plans.adherence import SHORT, cohort, daily_counts, timeline_rows
from carelens.plans.ingest import SETTINGS, VITAL
from carelens.session import fine_shuffles
from carelens.sources.tables import Tables

# Arrival time that stands for "unknown": such events join the last batch.
NEVER = dt.datetime(9999, 12, 31)

DAILY_SCHEMA = T.StructType(
    [T.StructField("source_id", T.StringType()), T.StructField("day", T.DateType()),
     T.StructField("region", T.StringType())]
    + [f for m in SHORT for f in (T.StructField(f"sup_{m}", T.IntegerType()),
                                  T.StructField(f"taken_{m}", T.LongType()),
                                  T.StructField(f"missed_{m}", T.IntegerType()))])
TABLE_SCHEMA = T.StructType(DAILY_SCHEMA.fields + [T.StructField("month", T.DateType())])
STATE_SCHEMA = T.StructType(
    [T.StructField("source_id", T.StringType()), T.StructField("region", T.StringType())]
    + [T.StructField(f"sup_{m}", T.IntegerType()) for m in SHORT]
    + [T.StructField("first_day", T.DateType()), T.StructField("last_day", T.DateType())])
PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()), T.StructField("received_upto", T.TimestampType()),
    T.StructField("last_day", T.DateType())])
COUNT_COLUMNS = ["source_id", "day"] + [f"taken_{m}" for m in SHORT]


def arrival() -> F.Column:
    return F.coalesce(F.col("received_at"), F.lit(NEVER))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def last_progress(spark: SparkSession, state: str):
    """The latest progress row (batch, received_upto, last_day), or None."""
    path = os.path.join(state, "progress")
    if not _exists(spark, path):
        return None
    rows = spark.read.schema(PROGRESS_SCHEMA).parquet(path).orderBy(F.desc("batch")).limit(1)
    found = rows.collect()
    return found[0] if found else None


def _patient_state(spark: SparkSession, state: str, version) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(os.path.join(state, "patients", f"v{version}"))


def touched_patients(batch: DataFrame) -> DataFrame:
    """Patients whose readings or settings arrive in ``batch``."""
    return (batch.filter(F.col("type").isin([VITAL, SETTINGS]))
            .select(F.col("payload.source_id").alias("source_id"))
            .filter(F.col("source_id").isNotNull()).distinct())


def _events_of(seen: DataFrame, patients: DataFrame) -> DataFrame:
    """All events of ``patients`` plus every copy of their readings.

    Copies of a reading under another patient are kept so that the
    earliest-arrival rule for a reading id sees every copy.
    """
    ids = patients.select(F.col("source_id").alias("_sid"))
    own = seen.join(ids, seen["payload.source_id"] == ids["_sid"], "left_semi")
    reading_ids = (own.filter(F.col("type") == VITAL)
                   .select(F.col("payload.vital.vital_id").alias("_vid"))
                   .filter(F.col("_vid").isNotNull()).distinct())
    copies = (seen.filter(F.col("type") == VITAL)
              .join(reading_ids, seen["payload.vital.vital_id"] == reading_ids["_vid"], "left_semi"))
    return own.unionByName(copies)


def _month_list(frame: DataFrame) -> list[dt.date]:
    """Distinct months of a frame's ``day`` column (one value per month)."""
    return [r.month for r in frame.select(F.trunc("day", "month").alias("month"))
            .distinct().collect()]


def _months_between(a: dt.date, b: dt.date) -> list[dt.date]:
    lo, hi = min(a, b), max(a, b)
    out, m = [], lo.replace(day=1)
    while m <= hi:
        out.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def merge_batch(spark: SparkSession, path: str, seen: DataFrame, batch: DataFrame,
                received_upto: dt.datetime, target: str, state: str) -> bool:
    """Merge one arrival batch into the daily table at ``target``.

    ``seen`` holds every event that arrived up to and including this batch,
    ``batch`` the events of this batch; ``path`` holds the patients table.
    Returns False when the batch was already merged.
    """
    done = last_progress(spark, state)
    if done is not None and done.received_upto >= received_upto:
        return False
    with fine_shuffles(spark):
        _merge(spark, path, seen, batch, received_upto, target, state, done)
    return True


def _merge(spark: SparkSession, path: str, seen: DataFrame, batch: DataFrame,
           received_upto: dt.datetime, target: str, state: str, done) -> None:
    """Merge a batch that follows the progress row ``done``."""
    number = 0 if done is None else done.batch + 1
    previous = None if done is None else done.batch
    old_last = None if done is None else done.last_day

    patients = touched_patients(batch)
    scoped = Tables(spark, path).with_table("app_events", _events_of(seen, patients))
    counts_path = os.path.join(state, "counts", f"v{number}")
    (daily_counts(scoped).join(patients, "source_id", "left_semi").select(*COUNT_COLUMNS)
     .write.mode("overwrite").parquet(counts_path))
    counts = spark.read.parquet(counts_path)

    spans = counts.groupBy("source_id").agg(F.min("day").alias("first_day"),
                                            F.max("day").alias("last_day"))
    fresh = (cohort(scoped).join(patients, "source_id", "left_semi")
             .join(spans, "source_id", "inner").select(*STATE_SCHEMA.fieldNames()))
    prior = _patient_state(spark, state, previous)
    others = prior.join(patients, "source_id", "left_anti")
    state_path = os.path.join(state, "patients", f"v{number}")
    others.unionByName(fresh).write.mode("overwrite").parquet(state_path)
    current = spark.read.schema(STATE_SCHEMA).parquet(state_path)
    new_last = current.agg(F.max("last_day")).first()[0]

    if new_last is not None:
        mine = current.join(patients, "source_id", "left_semi").drop("last_day")
        changed = timeline_rows(mine, counts, F.lit(new_last))
        rest = current.join(patients, "source_id", "left_anti").drop("last_day")
        if old_last is not None:
            # Days past the old last day of patients this batch leaves alone:
            # nothing was read on them, so only the expected counts show.
            rest = rest.withColumn("first_day", F.greatest(
                F.col("first_day"), F.date_add(F.lit(old_last), 1)))
        extended = (timeline_rows(rest.filter(F.col("first_day") <= F.lit(new_last)),
                                  spark.createDataFrame([], counts.schema), F.lit(new_last)))
        if old_last is None or not _exists(spark, target):
            (changed.unionByName(extended).withColumn("month", F.trunc("day", "month"))
             .write.mode("overwrite").partitionBy("month").parquet(target))
        else:
            table = spark.read.schema(TABLE_SCHEMA).parquet(target).filter("source_id IS NOT NULL")
            months = set(_month_list(changed))
            months |= set(_month_list(table.join(patients, "source_id", "left_semi")))
            if new_last != old_last:
                months |= set(_months_between(old_last, new_last))
            keep = (table.join(patients, "source_id", "left_anti")
                    .filter(F.col("day") <= F.least(F.lit(old_last), F.lit(new_last)))
                    .drop("month"))
            rows = (keep.unionByName(changed).unionByName(extended)
                    .withColumn("month", F.trunc("day", "month"))
                    .filter(F.col("month").isin(sorted(months))))
            rows_path = os.path.join(state, "rows", f"v{number}")
            rows.write.mode("overwrite").partitionBy("month").parquet(rows_path)
            filled = set(_month_list(spark.read.schema(TABLE_SCHEMA).parquet(rows_path)))
            # Overwriting replaces months that have rows.  One that has lost all
            # of its rows gets a row without a patient, which readers skip.
            emptied = spark.createDataFrame([(m, m) for m in sorted(months - filled)], "day date, month date")
            (emptied.select(*(F.col(f.name) if f.name in ("day", "month") else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in TABLE_SCHEMA.fields))
             .write.mode("append").partitionBy("month").parquet(rows_path))
            (spark.read.schema(TABLE_SCHEMA).parquet(rows_path).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target))

    record = spark.createDataFrame([(number, received_upto, new_last)], PROGRESS_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(os.path.join(state, "progress"))


def read_daily_table(spark: SparkSession, target: str) -> DataFrame:
    if not _exists(spark, target):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(target).filter("source_id IS NOT NULL").drop("month")


def arrival_cuts(events: DataFrame, batches: int) -> list[dt.datetime]:
    """Upper arrival bounds of ``batches`` batches of about equal size.

    Inner bounds are approximate quantiles of the arrival time; the last
    bound covers events without an arrival time.
    """
    if batches <= 1:
        return [NEVER]
    probs = [i / batches for i in range(1, batches)]
    micros = events.select(F.unix_micros(F.col("received_at")).cast("double").alias("m")) \
                   .filter(F.col("m").isNotNull()).approxQuantile("m", probs, 0.001)
    epoch = dt.datetime(1970, 1, 1)
    inner = sorted({epoch + dt.timedelta(microseconds=int(m)) for m in micros})
    return inner + [NEVER]


def merge_in_batches(spark: SparkSession, path: str, events: DataFrame, cuts: list[dt.datetime],
                     target: str, state: str) -> DataFrame:
    """Merge ``events`` batch by batch at the given arrival bounds."""
    lower = None
    for upper in cuts:
        seen = events.filter(arrival() <= F.lit(upper))
        batch = seen if lower is None else seen.filter(arrival() > F.lit(lower))
        merge_batch(spark, path, seen, batch, upper, target, state)
        lower = upper
    return read_daily_table(spark, target)
