"""Which patients there are, counted and compared: totals at all levels, coverage of two lists, readings side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import utc_month_start
from carelens.plans.adherence import adherence_daily
from carelens.plans.ingest import SETTINGS, TREATMENT, VITAL, active_patients, device_log_clean, local_day
from carelens.sources.published import DATABASE, Published
from carelens.sources.tables import Tables

SOURCES = {VITAL: "vitals", TREATMENT: "treatments", SETTINGS: "settings"}
LEVELS = {"month": "all_months", "region": "all_regions", "source": "all_sources"}


def patient_totals(t: Tables) -> DataFrame:
    """Active patients per month, region and data source, with every subtotal and the grand total.

    Events shrink to one row per patient, month and source before they are
    counted at the eight levels.  ``all_...`` tells a total from an unknown region.
    """
    source = F.element_at(F.create_map(*[F.lit(x) for pair in SOURCES.items() for x in pair]), F.col("type"))
    active = t.app_events.filter(F.col("type").isin(list(SOURCES))).select(
        "payload.source_id", utc_month_start("event_ts").alias("month"), source.alias("source")).distinct()
    people = active_patients(t).select("source_id", "region")
    totals = active.join(people, "source_id").cube(*LEVELS).agg(
        *[(F.grouping(level) == 1).alias(name) for level, name in LEVELS.items()], F.count_distinct("source_id").alias("patients"))
    return totals.filter(F.col("patients") > 0).select(*LEVELS, *LEVELS.values(), "patients")


def patient_list_coverage(t: Tables) -> DataFrame:
    """Patients of the daily timeline and of the device log: who is in both, and who is missing from one."""
    timeline = adherence_daily(t).groupBy("source_id").agg(F.count(F.lit(1)).alias("care_days"))
    logged = device_log_clean(t).groupBy("source_id").agg(F.count(F.lit(1)).alias("log_entries"))
    found_in = (F.when(F.col("log_entries").isNull(), "timeline only").when(F.col("care_days").isNull(), "log only").otherwise("both"))
    regions = active_patients(t).select("source_id", "region").dropDuplicates(["source_id"])
    return timeline.join(logged, "source_id", "full").join(regions, "source_id", "left").select(
        "source_id", F.coalesce("region", F.lit("Unknown")).alias("region"), found_in.alias("found_in"), "care_days", "log_entries")


MOST_TYPES = 1000  # a wide table needs a column for each


def vital_columns(t: Tables, store: Published) -> list[str]:
    """The vital types found so far in their stored order; new ones are added at its end."""
    known = [r.vital_type for r in store.read("vital_columns").orderBy("place").collect()] if store.exists("vital_columns") else []
    types = local_day(t).select("vital_type").filter(F.col("vital_type").isNotNull()).distinct()
    found = [r.vital_type for r in types.limit(MOST_TYPES + 1).collect()]
    if len(found) > MOST_TYPES:
        raise ValueError(f"more than {MOST_TYPES} vital types, too many for a column each")
    new = sorted(set(found) - set(known))
    if new:
        columns = list(enumerate([*known, *new]))
        store.write([("vital_columns", t.spark.createDataFrame(columns, "place int, vital_type string"))])
    return [*known, *new]


def daily_vitals_wide(t: Tables, database: str = DATABASE) -> DataFrame:
    """Readings per patient and care day, one column for each vital type in the data.

    The order of the columns is stored in ``database``, so later runs keep it, also
    for types that have no reading any more.
    """
    columns = vital_columns(t, Published(t.spark, database))
    readings = local_day(t).filter(F.col("care_day").isNotNull()).groupBy("source_id", F.col("care_day").alias("day"))
    return readings.pivot("vital_type", columns).count().fillna(0)
