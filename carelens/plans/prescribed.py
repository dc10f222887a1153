"""Adherence measured against the prescription in force on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import care_day, expected_per_day
from carelens.plans.adherence import SHORT, adherence_daily
from carelens.plans.ingest import known_zone, patient_time_zone, prescription_settings
from carelens.sources.tables import Tables


def prescription_changes(t: Tables) -> DataFrame:
    """Per patient and care day with new settings: the ``last`` and the ``first`` of them.

    Both are structs that sort by time.  Of settings at the same time the larger
    event id counts, so ``first`` sorts by its negative.
    """
    zones = patient_time_zone(t).select("source_id", known_zone(t, "time_zone").alias("zone"))
    expected = [expected_per_day(f"{m}_order").alias(f"sup_{m}") for m in SHORT]
    return prescription_settings(t).join(zones, "source_id").groupBy(
        "source_id", care_day(F.from_utc_timestamp("event_ts", F.col("zone"))).alias("day")).agg(
        F.max(F.struct("event_ts", "event_id", *expected)).alias("last"),
        F.min(F.struct("event_ts", (-F.col("event_id")).alias("event_id"), *expected)).alias("first"))


def adherence_as_prescribed(t: Tables) -> DataFrame:
    """The daily timeline with the readings that were expected at the time.

    Settings hold from their own care day until the next ones; days before the
    first settings take those.  Changes are put between the days of the patient's
    timeline and carried forward, in one window per patient.
    """
    days = adherence_daily(t).select("source_id", "day", "region", *[f"taken_{m}" for m in SHORT])
    rows = days.withColumn("is_day", F.lit(True)).unionByName(prescription_changes(t), allowMissingColumns=True)
    patient = Window.partitionBy("source_id")
    first = F.min("first").over(patient)
    first = F.struct(first["event_ts"].alias("event_ts"), (-first["event_id"]).alias("event_id"), *[first[f"sup_{m}"].alias(f"sup_{m}") for m in SHORT])
    # Ordered by day, the window takes in all changes of the same day.
    in_force = rows.withColumn("own", F.coalesce(F.max("last").over(patient.orderBy("day")), first)).where("is_day")
    measures = []
    for m in SHORT:
        expected, taken = F.col(f"own.sup_{m}"), F.col(f"taken_{m}")
        measures += [expected.alias(f"sup_{m}"), taken, F.greatest(expected - taken, F.lit(0)).cast("int").alias(f"missed_{m}")]
    return in_force.select("source_id", "day", "region", F.col("own.event_id").alias("settings_event_id"), *measures)
