"""Activity, churn and reactivation of patients over time.

Churn questions ("no later treatment within a month", "came back after 60
days") are answered with the next strictly later treatment of the same
patient (``next_later``) instead of correlated NOT EXISTS subqueries, so
each treatment is compared with one neighbour rather than with all of the
patient's treatments.  Distinct-patient counts per segment are reduced to
one row per (segment, patient) with flags before counting, which avoids
one Expand per distinct aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import count_where, exact_ratio, utc_month_start, year_month
from carelens.operators.sequence import next_later
from carelens.plans.ingest import (
    TREATMENT, VITAL, active_patients, local_day, treatment_sessions,
)
from carelens.sources.tables import Tables

AS_OF = dt.date(2025, 1, 31)
REACTIVATION_REGIONS = ["PRD-4", "PRD-8"]
# Display names of the regions in lifecycle reports.
REGION_NAMES = {"PRD-4": "US Canada", "PRD-8": "Latin America"}


def _region_or_unknown(c):
    return F.coalesce(c, F.lit("Unknown"))


def treatments(t: Tables) -> DataFrame:
    """Timed treatments of real patients with the next later treatment time."""
    def build():
        people = active_patients(t).select("source_id")
        rows = (treatment_sessions(t).filter(F.col("treatment_time").isNotNull())
                .join(people, "source_id", "left_semi")
                .select("source_id", "treatment_time", "region"))
        return next_later(rows, "source_id", "treatment_time", "next_ts", last_out="last_ts")
    return t.derived("treatments_with_next", build)


def _midnight_after(ts, days: int | None = None, months: int | None = None):
    d = F.to_date(ts)
    if months is not None:
        d = F.add_months(d, months)
    if days is not None:
        d = F.date_add(d, days)
    return d.cast("timestamp")


def churn_monthly(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    def build():
        tr = treatments(t)
        bound = _midnight_after(F.col("treatment_time"), months=1)
        churn = tr.filter(F.col("next_ts").isNull() | (F.col("next_ts") > bound))
        churn = churn.withColumn("month", year_month("treatment_time")).filter(
            F.col("month") != F.lit(as_of.strftime("%Y-%m")))
        g = churn.groupBy("month", "region").agg(
            F.count_distinct("source_id").alias("churned"),
            F.max(F.to_date("treatment_time")).alias("_latest"))
        return g.filter(F.datediff(F.lit(as_of), F.col("_latest")) >= 30).select(
            "month", "region", "churned")
    return t.derived(f"churn_monthly:{as_of}", build)


def churn_rate(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    tr = treatments(t).withColumn("month", year_month("treatment_time")).filter(
        F.col("month") != F.lit(as_of.strftime("%Y-%m")))
    active = tr.groupBy("month", "region").agg(F.count_distinct("source_id").alias("active"))
    churned = churn_monthly(t, as_of).withColumnRenamed("month", "_m").withColumnRenamed(
        "region", "_r")
    joined = active.join(churned, (F.col("month") == F.col("_m"))
                         & F.col("region").eqNullSafe(F.col("_r")), "left")
    return joined.select("month", "region", "active",
                         F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned")).withColumn(
        "churn_rate", exact_ratio("churned", "active", 2))


def churn_reactivation(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    tr = treatments(t).withColumn("month", year_month("treatment_time")).filter(
        F.col("month") != F.lit(as_of.strftime("%Y-%m")))
    months = tr.groupBy("month").agg(F.max(F.to_date("treatment_time")).alias("_latest")).filter(
        F.datediff(F.lit(as_of), F.col("_latest")) >= 30).select("month")
    d30 = _midnight_after(F.col("treatment_time"), days=30)
    d60 = _midnight_after(F.col("treatment_time"), days=60)
    churns = F.col("next_ts").isNull() | (F.col("next_ts") > d30)
    reactivates = churns & (F.col("last_ts") > d60)
    rows = tr.filter(F.col("region").isin(REACTIVATION_REGIONS)).join(months, "month", "left_semi")
    g = rows.groupBy("month", "region").agg(
        F.count_distinct(F.when(churns, F.col("source_id"))).alias("churned"),
        F.count_distinct(F.when(reactivates, F.col("source_id"))).alias("reactivated"))
    return g.withColumn("net_churned", F.col("churned") - F.col("reactivated"))


def lifecycle_label(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    tr = treatments(t).filter(
        (year_month("treatment_time") != F.lit(as_of.strftime("%Y-%m")))
        & (F.datediff(F.lit(as_of), F.to_date("treatment_time")) >= 30))
    tr = _with_count_between(t, tr, 30, 60, "_in_30_60")
    d30 = _midnight_after(F.col("treatment_time"), days=30)
    nxt, last = F.col("next_ts"), F.col("last_ts")
    none_within_30 = nxt.isNull() | (nxt > d30)
    any_after_30 = last > d30
    in_30_60 = F.col("_in_30_60") > 0
    tracked = F.col("region").isin(REACTIVATION_REGIONS)
    status = (F.when(tracked & none_within_30 & any_after_30 & in_30_60, "reactivated then churned")
              .when(tracked & ~in_30_60, "reactivated")
              .otherwise("churned"))
    region_name = None
    for code, name in REGION_NAMES.items():
        cond = F.col("region") == F.lit(code)
        region_name = F.when(cond, F.lit(name)) if region_name is None else region_name.when(
            cond, F.lit(name))
    return tr.select("source_id", region_name.alias("region_name"), status.alias("status")).distinct()


def _day_number(day):
    return F.datediff(day, F.lit(dt.date(1970, 1, 1)))


def _with_count_between(t: Tables, rows: DataFrame, lo_days: int, hi_days: int,
                        out: str) -> DataFrame:
    """Attach the number of the patient's treatments in (D_lo, D_hi].

    D_n is the midnight starting date(treatment_time) + n days.  A treatment
    at time u lies in (midnight(x), midnight(y)] exactly when the date of
    (u - 1 microsecond) lies in [x, y - 1], so per-(patient, shifted day)
    counts and a RANGE window over day numbers answer the question; the
    rows per patient are bounded by the calendar.
    """
    shifted = F.to_date(F.col("treatment_time") - F.expr("INTERVAL 1 MICROSECOND"))
    counts = (treatments(t).groupBy("source_id", _day_number(shifted).alias("_dn"))
              .agg(F.count(F.lit(1)).alias("_cnt")).withColumn("_probe", F.lit(False)))
    probes = (rows.select("source_id", _day_number(F.to_date("treatment_time")).alias("_dn"))
              .distinct().withColumn("_cnt", F.lit(0).cast("bigint"))
              .withColumn("_probe", F.lit(True)))
    w = Window.partitionBy("source_id").orderBy("_dn").rangeBetween(lo_days, hi_days - 1)
    answered = (counts.unionByName(probes)
                .withColumn(out, F.coalesce(F.sum("_cnt").over(w), F.lit(0)).cast("bigint"))
                .filter(F.col("_probe")).select("source_id", "_dn", out))
    return (rows.withColumn("_dn", _day_number(F.to_date("treatment_time")))
                .join(answered, ["source_id", "_dn"], "left").drop("_dn"))


# --------------------------------------------------------------------------- active users

def monthly_activity(t: Tables) -> DataFrame:
    """One row per month and real patient with an event, with a 0/1 flag per kind of activity.

    Events are reduced before patients are joined, so a busy patient joins as few rows.
    """
    def build():
        people = active_patients(t).select("client_id", _region_or_unknown(F.col("region"))
                                           .alias("region")).distinct()
        vital, entry = F.col("type") == VITAL, F.col("payload.vital.source.type")
        flags = {"v": vital, "tr": F.col("type") == TREATMENT,
                 "bt": vital & (entry == "bluetooth"), "mn": vital & (entry == "manual")}
        months = t.app_events.groupBy(
            F.col("payload.client_id").alias("client_id"), utc_month_start("event_ts").alias("month")).agg(
            *[F.max(flag.cast("int")).alias(name) for name, flag in flags.items()])
        return months.join(people, "client_id", "inner")
    return t.derived("monthly_activity", build)


def mau(t: Tables) -> DataFrame:
    return monthly_activity(t).groupBy("month", "region").agg(
        F.count(F.lit(1)).alias("active_patients"),
        F.sum("v").cast("bigint").alias("vital_patients"),
        F.sum("tr").cast("bigint").alias("treatment_patients"),
        F.sum("bt").cast("bigint").alias("bluetooth_patients"),
        F.sum("mn").cast("bigint").alias("manual_patients"))


def monthly_patient_sketches(t: Tables, lg_config_k: int = 12) -> DataFrame:
    """HyperLogLog sketch of active patients per (month, region).

    Sketches are small binary values that can be stored and merged
    (``hll_union_agg``) for roll-ups over any set of months or regions.
    """
    return monthly_activity(t).groupBy("month", "region").agg(
        F.hll_sketch_agg("client_id", lg_config_k).alias("patients_sketch"))


def mau_approx(t: Tables, lg_config_k: int = 12) -> DataFrame:
    s = monthly_patient_sketches(t, lg_config_k)
    return s.select("month", "region",
                    F.hll_sketch_estimate("patients_sketch").cast("bigint").alias("active_patients_approx"))


def _readings_with_region(t: Tables) -> DataFrame:
    people = active_patients(t).select("source_id", _region_or_unknown(F.col("region")).alias("region"))
    return local_day(t).join(people, "source_id", "inner")


def dau(t: Tables) -> DataFrame:
    r = _readings_with_region(t).filter(F.col("care_day").isNotNull())
    per_patient = r.groupBy("care_day", "region", "source_id").agg(F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("care_day", "region").agg(
        F.count(F.lit(1)).alias("active_patients"), F.sum("n").cast("bigint").alias("readings"))


def _first_days(t: Tables) -> DataFrame:
    r = _readings_with_region(t).filter(F.col("care_day").isNotNull())
    return t.derived("first_days", lambda: r.groupBy("source_id", "region").agg(
        F.min("care_day").alias("first_day")))


def _day_range(t: Tables) -> DataFrame:
    r = local_day(t).join(active_patients(t).select("source_id"), "source_id", "left_semi")
    return r.filter(F.col("care_day").isNotNull()).agg(
        F.min("care_day").alias("lo"), F.max("care_day").alias("hi"))


def new_users_by_day(t: Tables) -> DataFrame:
    firsts = _first_days(t)
    new = firsts.groupBy("region", F.col("first_day").alias("day")).agg(
        F.count(F.lit(1)).alias("new_users"))
    regions = firsts.select("region").distinct().crossJoin(F.broadcast(_day_range(t)))
    spine = regions.select("region", F.explode(F.sequence("lo", "hi")).alias("day"))
    rows = spine.join(new, ["region", "day"], "left").withColumn(
        "new_users", F.coalesce("new_users", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    return rows.select("day", "region", "new_users",
                       F.sum("new_users").over(w).cast("bigint").alias("cumulative_users"))


def cumulative_users(t: Tables) -> DataFrame:
    """Per care day and region, the distinct patients seen so far."""
    return new_users_by_day(t).select("day", "region", "cumulative_users")


def completion_rate(t: Tables) -> DataFrame:
    r = _readings_with_region(t).filter(F.col("care_day").isNotNull())
    daily = r.groupBy("care_day").agg(F.count_distinct("source_id").alias("daily_users"))
    new = _first_days(t).groupBy("first_day").agg(F.count(F.lit(1)).alias("new"))
    spine = F.broadcast(_day_range(t)).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    rows = (spine.join(new, spine.day == new.first_day, "left")
                 .join(daily, spine.day == daily.care_day, "left")
                 .select("day", F.coalesce("new", F.lit(0)).alias("new"),
                         F.coalesce("daily_users", F.lit(0)).cast("bigint").alias("daily_users")))
    # One row per calendar day: the running total runs over the calendar only.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("cumulative_users", F.sum("new").over(w).cast("bigint"))
    rows = rows.withColumn("missed_users", F.col("cumulative_users") - F.col("daily_users"))
    return rows.select("day", "cumulative_users", "daily_users", "missed_users",
                       (F.lit(1.0) - exact_ratio("missed_users", "cumulative_users", 2))
                       .alias("completion_rate"))


def segment_totals(t: Tables) -> DataFrame:
    people = active_patients(t).select("source_id", "client_id",
                                       _region_or_unknown(F.col("region")).alias("region"))
    ev = t.app_events.filter(F.col("type").isin(VITAL, TREATMENT)).select(
        F.col("payload.source_id").alias("source_id"), "type")
    kinds = ev.groupBy("source_id").agg(
        F.max((F.col("type") == VITAL).cast("int")).alias("_v"),
        F.max((F.col("type") == TREATMENT).cast("int")).alias("_t"))
    logs = t.device_logs.select("client_id").distinct().withColumn("_l", F.lit(1))
    p = (people.join(kinds, "source_id", "left").join(logs, "client_id", "left"))
    g = p.groupBy("region").agg(
        F.count(F.lit(1)).alias("patients"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("with_vitals"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("with_treatments"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("with_logs"))
    total = people.agg(F.count(F.lit(1)).alias("_all"))
    return g.crossJoin(F.broadcast(total)).select(
        "region", "patients", "with_vitals", "with_treatments", "with_logs",
        exact_ratio("patients", "_all", 4).alias("share"))


def method_counts(t: Tables) -> DataFrame:
    r = _readings_with_region(t).withColumn("month", utc_month_start("event_ts"))
    per_patient = r.groupBy("month", "region", "entry_method", "source_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("month", "region", "entry_method").agg(
        F.sum("n").cast("bigint").alias("readings"), F.count(F.lit(1)).alias("patients"))


def monthly_cohort_retention(t: Tables) -> DataFrame:
    """Share of the patients who started in a month that are active again k months later.

    Months without any active patient of a cohort stay, with 0.
    """
    activity = monthly_activity(t).select("client_id", "region", "month")
    firsts = Window.partitionBy("client_id")
    rows = activity.withColumn("cohort_month", F.min("month").over(firsts))
    later = F.months_between("month", "cohort_month").cast("int")
    active = rows.groupBy("cohort_month", "region", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active"))
    sizes = active.filter(F.col("months_later") == 0).select("cohort_month", "region", F.col("active").alias("cohort_size"))
    last = activity.agg(F.max("month").alias("last_month"))
    ages = F.sequence(F.lit(0), F.months_between("last_month", "cohort_month").cast("int"))
    cells = sizes.crossJoin(F.broadcast(last)).select("cohort_month", "region", "cohort_size", F.explode(ages).alias("months_later"))
    return cells.join(active, ["cohort_month", "region", "months_later"], "left").select(
        "cohort_month", "region", "months_later", "cohort_size", F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))


# Regions whose missing patients are counted apart.
MISSED_BY_REGION = {"missed_us_canada": "PRD-4", "missed_latin_america": "PRD-8"}


def users_missed_day(t: Tables) -> DataFrame:
    """Per calendar day, the patients enrolled so far who recorded nothing on it.

    A patient is enrolled from the first care day on.  Days on which nobody
    recorded or enrolled carry the enrolment of the day before.
    """
    regions = active_patients(t).groupBy("source_id").agg(F.min("region").alias("region"))
    days = local_day(t).filter(F.col("care_day").isNotNull()).select("source_id", F.col("care_day").alias("day")).distinct()
    days = days.withColumn("new", F.col("day") == F.min("day").over(Window.partitionBy("source_id"))).join(regions, "source_id")
    groups = {"missed_users": F.lit(True), **{name: F.col("region") == code for name, code in MISSED_BY_REGION.items()}}
    daily = days.groupBy("day").agg(
        *[count_where(which & F.col("new")).alias(f"new_{name}") for name, which in groups.items()],
        *[count_where(which).alias(f"seen_{name}") for name, which in groups.items()])
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per calendar day: the running totals run over the calendar only.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = calendar.join(daily, "day", "left").na.fill(0)
    enrolled = {name: F.sum(f"new_{name}").over(so_far) for name in groups}
    return rows.select("day", enrolled["missed_users"].alias("enrolled_users"),
                       *[(total - F.col(f"seen_{name}")).alias(name) for name, total in enrolled.items()])
