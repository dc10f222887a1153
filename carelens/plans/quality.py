"""Data-quality report on the raw event table, with quarantine output.

Copies of a delivery share every column, so rows are first reduced to one
per event id carrying boolean check flags; each check is then a plain sum,
with no distinct aggregate per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import valid_json
from carelens.plans.ingest import SETTINGS, TREATMENT, VITAL
from carelens.sources.tables import Tables

ROW_CHECKS = ["unknown_patient", "bad_json", "late", "null_tenant", "missing_payload_part"]
CHECKS = ["redelivered", "vital_resent", *ROW_CHECKS]


def flagged_events(t: Tables) -> DataFrame:
    """One row per event id with a flag per row-level check."""
    def build():
        ev = t.app_events.select(
            "event_id", "type", "tenant", "event_ts", "received_at",
            F.col("payload.client_id").alias("client_id"),
            (F.col("type").isin(TREATMENT, SETTINGS) & ~F.coalesce(valid_json("payload.value"), F.lit(False))).alias("bad_json"),
            F.col("payload.vital.vital_id").alias("vital_id"),
            F.col("payload.vital").isNull().alias("_no_vital"))
        ev = ev.groupBy(*ev.columns).agg(F.count(F.lit(1)).alias("copies"))
        known = t.patients.select("client_id").distinct().withColumn("_known", F.lit(True))
        ev = ev.join(known, "client_id", "left")
        return ev.select(
            "event_id", "type", "client_id", "vital_id", "event_ts", "received_at", "tenant", "copies",
            F.col("_known").isNull().alias("unknown_patient"),
            "bad_json",
            (F.col("received_at") > F.col("event_ts") + F.expr("INTERVAL 1 DAY")).alias("late"),
            F.col("tenant").isNull().alias("null_tenant"),
            ((F.col("type") == VITAL) & F.col("_no_vital")).alias("missing_payload_part"))
    return t.derived("flagged_events", build)


def events_quality_report(t: Tables) -> DataFrame:
    per_event = flagged_events(t)
    sums = per_event.agg(
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(F.col("type") == VITAL, 1)).alias("_vital_events"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("_rows"),
        *[F.count(F.when(F.col(f), 1)).alias(f) for f in ROW_CHECKS])
    vital_ids = (per_event.filter((F.col("type") == VITAL) & F.col("vital_id").isNotNull())
                 .groupBy("vital_id").count().agg(F.count(F.lit(1)).alias("_vital_ids")))
    wide = sums.crossJoin(vital_ids)
    wide = wide.withColumn("redelivered", F.col("_rows") - F.col("_events")).withColumn(
        "vital_resent", F.col("_vital_events") - F.col("_vital_ids"))
    stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in CHECKS)
    return wide.select(F.expr(f"stack({len(CHECKS)}, {stack}) AS (check_name, rows)"))


def quarantine(t: Tables) -> DataFrame:
    """Events failing a check, one row per (check, event).

    Of a reading sent under several event ids, the first to arrive is sound.
    """
    arrivals = Window.partitionBy("vital_id").orderBy("received_at", "event_id")
    resent = (F.col("type") == VITAL) & F.col("vital_id").isNotNull() & (F.row_number().over(arrivals) > 1)
    rows = flagged_events(t)
    vitals = rows.filter(F.col("vital_id").isNotNull()).withColumn("vital_resent", resent)
    rows = vitals.unionByName(rows.filter(F.col("vital_id").isNull()).withColumn("vital_resent", F.lit(False)))
    rows = rows.withColumn("redelivered", F.col("copies") > 1)
    failed = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in CHECKS]))
    return rows.select(F.explode(failed).alias("check_name"), "event_id", "type", "client_id", "event_ts", "received_at")


def write_quarantine(t: Tables, destination: str) -> None:
    """Write quarantined rows to a side table partitioned by check."""
    quarantine(t).write.mode("overwrite").partitionBy("check_name").parquet(destination)
