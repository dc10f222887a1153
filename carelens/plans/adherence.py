"""Adherence to the prescribed vital readings, per patient and care day.

Pipeline: readings (one per vital id, on the local care day) are counted
per (patient, day, measure) with a partial hash aggregate; a calendar spine
gives every day from the patient's first reading to the last day in the
data, so days without readings appear as missed; expected counts come from
the patient's current prescription.  Status ladders, runs and streaks are
window functions over the per-patient day rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import (
    count_where, exact_ratio, iso_week, iso_year, percent, weekday_name,
)
from carelens.operators.relational import first_per_key
from carelens.operators.timeline import (
    calendar_spine, ordered, run_length_staged, running,
)
from carelens.plans.ingest import MEASURES, active_patients, current_prescription, local_day
from carelens.session import fine_shuffles
from carelens.sources.tables import Tables
from carelens.streaming.storage import shared_root

EXCLUDED_REGION = "PRD-3"

CORRECT = "Correctly Recorded All Vitals"
TOOK_MORE = "Incorrectly Taken Vitals, Took more than needed"
SOME = "Only Recorded Some Vitals"
MISSED = "Did not Record Vital At All"
UNKNOWN = "Unknown"

# Column suffix of each measure -> column of current_prescription.
_PRESCRIPTION_COLUMN = {
    "bp": "sup_blood_pressure", "pulse": "sup_pulse", "glucose": "sup_blood_glucose",
    "temperature": "sup_temperature", "weight": "sup_weight",
}
SHORT = [short for _vt, short in MEASURES]


def _sup(m):
    return F.col(f"sup_{m}")


def _taken(m):
    return F.col(f"taken_{m}")


def _any(cols):
    return reduce(lambda a, b: a | b, cols)


def _all(cols):
    return reduce(lambda a, b: a & b, cols)


def cohort(t: Tables) -> DataFrame:
    """Patients in the adherence cohort with region and expected counts."""
    def build():
        people = active_patients(t).filter(
            F.col("region").isNull() | (F.col("region") != EXCLUDED_REGION)
        ).select("source_id", F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"))
        cp = current_prescription(t).select(
            "source_id", *[F.col(_PRESCRIPTION_COLUMN[m]).alias(f"sup_{m}") for m in SHORT])
        return people.join(cp, "source_id", "inner")
    return t.derived("adherence_cohort", build)


def daily_counts(t: Tables) -> DataFrame:
    """Readings per (patient, care day) and measure, cohort patients only."""
    def build():
        readings = local_day(t).filter(F.col("care_day").isNotNull())
        readings = readings.join(cohort(t).select("source_id"), "source_id", "left_semi")
        return readings.groupBy("source_id", F.col("care_day").alias("day")).agg(
            *[count_where(F.col("vital_type") == F.lit(vt)).alias(f"taken_{short}")
              for vt, short in MEASURES])
    return t.derived("daily_counts", build)


def timeline_rows(starts: DataFrame, counts: DataFrame, last_day) -> DataFrame:
    """Daily rows from each patient's ``first_day`` to ``last_day``.

    ``starts`` holds source_id, region, sup_* and first_day per patient,
    ``counts`` the taken_* counts per (source_id, day) and ``last_day`` is a
    one-row frame or a date Column.
    """
    spine = calendar_spine(starts, "source_id", "first_day", last_day)
    daily = spine.join(counts, ["source_id", "day"], "left")
    cols = ["source_id", "day", "region"]
    for m in SHORT:
        taken = F.coalesce(_taken(m), F.lit(0)).cast("bigint")
        cols += [_sup(m).cast("int").alias(f"sup_{m}"), taken.alias(f"taken_{m}"),
                 F.greatest(_sup(m) - taken, F.lit(0)).cast("int").alias(f"missed_{m}")]
    return daily.select(*cols)


def adherence_daily(t: Tables) -> DataFrame:
    """Expected, taken and missed readings per measure on every care day."""
    def build():
        counts = daily_counts(t)
        firsts = counts.groupBy("source_id").agg(F.min("day").alias("first_day"))
        last = counts.agg(F.max("day").alias("last_day"))
        starts = cohort(t).join(firsts, "source_id", "inner")
        return timeline_rows(starts, counts, last)
    return t.derived("adherence_daily", build)


def adherence_weekly(t: Tables) -> DataFrame:
    d = adherence_daily(t)
    return d.groupBy("source_id", iso_year("day").alias("iso_year"),
                     iso_week("day").alias("iso_week")).agg(
        F.first("region").alias("region"),
        F.sum(sum(_sup(m) for m in SHORT)).cast("bigint").alias("total_supposed"),
        F.sum(sum(_taken(m) for m in SHORT)).cast("bigint").alias("total_taken"),
        F.sum(sum(F.col(f"missed_{m}") for m in SHORT)).cast("bigint").alias("total_missed"),
        F.count(F.lit(1)).alias("days"),
    )


def adherence_monthly(t: Tables) -> DataFrame:
    d = adherence_daily(t)
    g = d.groupBy("source_id", F.trunc("day", "month").alias("month")).agg(
        F.first("region").alias("region"),
        F.sum(sum(_sup(m) for m in SHORT)).cast("bigint").alias("total_supposed"),
        F.sum(sum(_taken(m) for m in SHORT)).cast("bigint").alias("total_taken"),
        F.sum(sum(F.col(f"missed_{m}") for m in SHORT)).cast("bigint").alias("total_missed"),
        *[F.sum(f"missed_{m}").alias(f"_missed_{m}") for m in SHORT],
        *[F.sum(f"sup_{m}").alias(f"_sup_{m}") for m in SHORT],
    )
    return g.select("source_id", "month", "region", "total_supposed", "total_taken",
                    "total_missed",
                    *[exact_ratio(f"_missed_{m}", f"_sup_{m}", 2).alias(f"miss_rate_{m}")
                      for m in SHORT])


def miss_rates(t: Tables) -> DataFrame:
    """Per patient and month, the share of expected readings missed, by measure."""
    names = {"bp": SHORT[0], **{m: m for m in SHORT[1:]}}
    return adherence_monthly(t).select("source_id", "month", *[
        F.col(f"miss_rate_{m}").alias(f"{name}_miss_rate") for name, m in names.items()])


def strict_status() -> F.Column:
    """Strict ladder: all matched; took more; some taken; nothing taken."""
    return (F.when(_all([_sup(m) == _taken(m) for m in SHORT]), F.lit(CORRECT))
            .when(_any([_taken(m) > _sup(m) for m in SHORT]), F.lit(TOOK_MORE))
            .when(_any([_taken(m) > 0 for m in SHORT]), F.lit(SOME))
            .when(_any([_sup(m) > 0 for m in SHORT]), F.lit(MISSED))
            .otherwise(F.lit(UNKNOWN)))


def lenient_status() -> F.Column:
    """Lenient ladder with the precedence of the original expression.

    ``a & b | c`` groups as ``(a & b) | c``, so a matched blood pressure
    alone, or an over-taken measure followed by a matched one, counts as
    fully recorded.
    """
    eq = {m: _sup(m) == _taken(m) for m in SHORT}
    lt = {m: _sup(m) < _taken(m) for m in SHORT}
    correct = (eq["bp"] | (lt["bp"] & eq["pulse"]) | (lt["pulse"] & eq["glucose"])
               | (lt["glucose"] & eq["temperature"]) | (lt["temperature"] & eq["weight"])
               | lt["weight"])
    some = _any([_taken(m) > 0 for m in SHORT]) & ~_all(list(eq.values()))
    missed = _any([_sup(m) > 0 for m in SHORT]) & _all([_taken(m) == 0 for m in SHORT])
    return (F.when(correct, F.lit(CORRECT)).when(some, F.lit(SOME))
            .when(missed, F.lit(MISSED)).otherwise(F.lit(UNKNOWN)))


def adherence_status(t: Tables) -> DataFrame:
    return t.derived("adherence_status", lambda: adherence_daily(t).select(
        "source_id", "day", "region", weekday_name("day").alias("day_of_week"),
        strict_status().alias("status")))


def adherence_status_lenient(t: Tables) -> DataFrame:
    return adherence_daily(t).select("source_id", "day", lenient_status().alias("status_lenient"))


def running_compliance(t: Tables) -> DataFrame:
    s = adherence_status(t)
    w = running("source_id")
    correct = F.sum(F.when(F.col("status") == CORRECT, 1).otherwise(0)).over(w).cast("bigint")
    days = F.count(F.lit(1)).over(w)
    return s.select("source_id", "day", correct.alias("correct_so_far"),
                    days.alias("days_so_far")).withColumn(
        "running_compliance_rate", percent("correct_so_far", "days_so_far", 2))


def missed_streak(t: Tables) -> DataFrame:
    def build():
        s = adherence_status(t).withColumn("_missed", F.col("status") == F.lit(MISSED))
        w = ordered("source_id")
        s = s.withColumn("prev_status", F.lag("status").over(w)).withColumn(
            "date_diff", F.datediff("day", F.lag("day").over(w)).cast("int"))
        s = run_length_staged(s, "_missed", "source_id", "continuous_inactive_days")
        return s.select("source_id", "day", "status", "prev_status", "date_diff",
                        "continuous_inactive_days",
                        F.col("continuous_inactive_days").alias("consecutive_days_missed"))
    return t.derived("missed_streak", build)


def activity_flags(t: Tables, active_limit: int = 7, churn_limit: int = 30) -> DataFrame:
    def build():
        s = missed_streak(t)
        run = F.col("continuous_inactive_days")
        missed = F.col("status") == F.lit(MISSED)
        return s.select(
            "source_id", "day", "continuous_inactive_days",
            F.when((run <= active_limit) | ~missed, F.lit("Active")).otherwise(F.lit("Inactive"))
             .alias("is_active"),
            F.when(missed & (run > churn_limit), F.lit("Churned")).otherwise(F.lit("Not Churned"))
             .alias("is_churned"))
    return t.derived(f"activity_flags:{active_limit}:{churn_limit}", build)


def active_at_least_n(t: Tables, window_rows: int = 7) -> DataFrame:
    s = missed_streak(t)
    w = ordered("source_id").rowsBetween(-(window_rows - 1), Window.currentRow)
    missed = F.col("status") == F.lit(MISSED)
    s = s.withColumn("did_not_record_days",
                     F.sum(F.when(missed, 1).otherwise(0)).over(w).cast("bigint"))
    cols = ["source_id", "day", "did_not_record_days"]
    for n in range(2, window_rows + 1):
        k = window_rows - n
        ok = (F.col("continuous_inactive_days") <= k) & (F.col("did_not_record_days") <= k) & ~missed
        cols.append(F.when(ok, F.lit("Active")).otherwise(F.lit("Inactive")).alias(f"active_at_least_{n}"))
    return s.select(*cols)


def rolling7_missed(t: Tables, window_rows: int = 7) -> DataFrame:
    """Missed days among each patient's last seven, beside the run of missed days that ends today."""
    recent = ordered("source_id").rowsBetween(-(window_rows - 1), Window.currentRow)
    missed = F.coalesce(F.col("status") == F.lit(MISSED), F.lit(False))
    return missed_streak(t).select(
        "source_id", "day", F.sum(missed.cast("bigint")).over(recent).alias("missed_last7"),
        F.col("continuous_inactive_days").alias("current_missed_run"))


def status_with_flags(t: Tables, active_limit: int = 7, churn_limit: int = 30) -> DataFrame:
    """Status rows with the activity flags, in one pass over the timeline."""
    def build():
        missed = F.col("status") == F.lit(MISSED)
        s = run_length_staged(adherence_status(t).withColumn("_missed", missed),
                              "_missed", "source_id", "_run")
        run = F.col("_run")
        return s.select(
            "source_id", "day", "region", "day_of_week", "status",
            F.when((run <= active_limit) | ~missed, F.lit("Active")).otherwise(F.lit("Inactive"))
             .alias("is_active"),
            F.when(missed & (run > churn_limit), F.lit("Churned")).otherwise(F.lit("Not Churned"))
             .alias("is_churned"))
    return t.derived(f"status_with_flags:{active_limit}:{churn_limit}", build)


def streaks(t: Tables) -> DataFrame:
    def build():
        s = status_with_flags(t)
        w = ordered("source_id")
        correct = F.col("status") == F.lit(CORRECT)
        s = s.withColumn("_streak_day", correct & F.coalesce(
            F.lag(correct).over(w), F.lit(False)))
        s = s.withColumn("_active", F.col("is_active") == F.lit("Active"))
        s = run_length_staged(s, "_streak_day", "source_id", "streak_len")
        s = run_length_staged(s, "_active", "source_id", "active_len")
        return s.groupBy("source_id").agg(
            F.max("streak_len").alias("max_streak"),
            F.avg("streak_len").alias("avg_streak"),
            F.max("active_len").alias("max_active_run"),
            F.avg("active_len").alias("avg_active_run"))
    return t.derived("streaks", build)


def entry_profile(t: Tables) -> DataFrame:
    def build():
        # A patient has a timeline from the first reading with a care day on.
        counted = ~F.col("vital_type").eqNullSafe(F.lit("temperature"))
        p = local_day(t).groupBy("source_id").agg(
            F.count("care_day").alias("dated"),
            count_where(counted & (F.col("entry_method") == "manual")).alias("manual_count"),
            count_where(counted & (F.col("entry_method") == "bluetooth")).alias("bluetooth_count"))
        p = p.filter(F.col("dated") > 0).join(cohort(t), "source_id", "left_semi").drop("dated")
        total = F.col("manual_count") + F.col("bluetooth_count")
        p = p.withColumn("manual_share", exact_ratio("manual_count", total, 2)).withColumn(
            "bluetooth_share", exact_ratio("bluetooth_count", total, 2))
        ms, bs = F.col("manual_share"), F.col("bluetooth_share")
        pattern = (F.when(ms >= 0.85, "Heavy Manual").when(ms >= 0.56, "Regular Manual")
                   .when(ms.between(0.45, 0.55), "Equal").when(bs >= 0.85, "Heavy Bluetooth")
                   .when(bs >= 0.56, "Regular Bluetooth").otherwise("Other"))
        most = (F.when(total == 0, F.lit(None).cast("string"))
                .when(F.col("manual_count") >= F.col("bluetooth_count"), F.lit("manual"))
                .otherwise(F.lit("bluetooth")))
        return p.select("source_id", "manual_count", "bluetooth_count", "manual_share",
                        "bluetooth_share", most.alias("most_used"), pattern.alias("entry_pattern"))
    return t.derived("entry_profile", build)


# Lowest share of the readings for each degree of use; the last is exclusive.
ENTRY_BANDS = [(1.0, "{} only"), (0.9, "Mostly {}"), (0.75, "Heavy {}"), (0.6, "Medium {}"), (0.5, "Light {}")]


def entry_pattern_bands(t: Tables) -> DataFrame:
    """Per patient, how much the preferred way of entering readings dominates, in eleven bands."""
    def bands(share: str, method: str) -> list[tuple[F.Column, str]]:
        return [(F.col(share) > low if low == 0.5 else F.col(share) >= low, label.format(method)) for low, label in ENTRY_BANDS]

    label = F.when(F.col("manual_share") == F.col("bluetooth_share"), "Equally used")
    for condition, name in bands("bluetooth_share", "Bluetooth") + bands("manual_share", "Manual"):
        label = label.when(condition, name)
    return entry_profile(t).select("source_id", "manual_share", "bluetooth_share", label.otherwise("Other").alias("entry_band"))


def worst_weekday(t: Tables) -> DataFrame:
    def build():
        s = adherence_status(t)
        patients = s.select("source_id").distinct()
        missed = s.filter(F.col("status") == MISSED).groupBy("source_id", "day_of_week").agg(
            F.count(F.lit(1)).alias("missed_days"),
            # Monday first: dayofweek is 1 for Sunday .. 7 for Saturday.
            F.min((F.dayofweek("day") + 5) % 7).alias("_weekday_index"))
        top = first_per_key(missed, ["source_id"], [F.col("missed_days").desc(),
                                                     F.col("_weekday_index").asc()])
        return patients.join(top, "source_id", "left").select(
            "source_id", F.col("day_of_week").alias("worst_weekday"),
            F.coalesce("missed_days", F.lit(0)).cast("bigint").alias("missed_days"))
    return t.derived("worst_weekday", build)


def latest_status(t: Tables) -> DataFrame:
    def build():
        s = status_with_flags(t)
        latest = first_per_key(s, ["source_id"], [F.col("day").desc()])
        return latest.select("source_id", F.col("day").alias("last_day"), "region", "status",
                             "is_active", "is_churned")
    return t.derived("latest_status", build)


def missed_breakdown(t: Tables) -> DataFrame:
    d = adherence_daily(t)
    pairs = ", ".join(f"'{m}', sup_{m}, taken_{m}" for m in SHORT)
    long = d.select("source_id", F.expr(f"stack({len(SHORT)}, {pairs}) AS (measure, sup, taken)"))
    return long.groupBy("source_id", "measure").agg(
        count_where(F.col("sup") > 0).alias("prescribed_days"),
        count_where((F.col("sup") > 0) & (F.col("taken") == 0)).alias("completely_missed_days"),
        count_where((F.col("taken") > 0) & (F.col("taken") < F.col("sup"))).alias("partly_missed_days"))


def compliance_category(t: Tables) -> DataFrame:
    def build():
        s = adherence_status(t)
        g = s.groupBy("source_id").agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day"),
            count_where(F.col("status") == CORRECT).alias("_correct"),
            F.count(F.lit(1)).alias("_days"))
        rate = F.col("compliance_rate")
        category = (F.when(rate > 90, "Very Compliant").when(rate > 60, "Compliant")
                    .when(rate > 30, "Seldom Compliant").when(rate >= 0, "Non-Compliant")
                    .otherwise("Invalid Compliance Rate"))
        weeks = F.round(F.datediff("last_day", "first_day").cast("decimal(20,0)") / F.lit(7), 0)
        return g.withColumn("compliance_rate", percent("_correct", "_days", 2)).select(
            "source_id", "first_day", "last_day", "compliance_rate",
            category.alias("compliance_category"), weeks.cast("double").alias("number_of_weeks"))
    return t.derived("compliance_category", build)


def compliance_weeks(t: Tables) -> DataFrame:
    s = adherence_status(t)
    recorded = F.col("status").isin(CORRECT, SOME, TOOK_MORE)
    weeks = s.groupBy("source_id", iso_year("day").alias("y"), iso_week("day").alias("w")).agg(
        count_where(F.col("status") == CORRECT).alias("c"), count_where(recorded).alias("r"))
    c, r = F.col("c"), F.col("r")
    klass = (F.when(c == 7, "Perfect").when(c.between(5, 6), "Full").when(c.between(1, 4), "Partial")
             .when((c == 0) & (r > 0), "Low").otherwise("Non"))
    weeks = weeks.withColumn("k", klass)
    out = weeks.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("week_count"),
        *[count_where(F.col("k") == name).alias(f"{name.lower()}_weeks")
          for name in ["Perfect", "Full", "Partial", "Low", "Non"]])
    return out.withColumn("full_combined", F.col("perfect_weeks") + F.col("full_weeks"))


# Longest-streak size buckets as the cohort report counts them: no streak,
# more than 1 and under 5, then open-ended thresholds from 5 up.
STREAK_BUCKETS = [
    ("no_streak", lambda s: s == 0),
    ("less_than_five", lambda s: (s > 1) & (s < 5)),
    ("five_or_more", lambda s: s >= 5),
    ("ten_or_more", lambda s: s >= 10),
    ("twenty_or_more", lambda s: s >= 20),
    ("forty_or_more", lambda s: s >= 40),
    ("eighty_or_more", lambda s: s >= 80),
    ("one_sixty_or_more", lambda s: s >= 160),
]


def streak_buckets(t: Tables) -> DataFrame:
    joined = (streaks(t).join(entry_profile(t).select("source_id", "entry_pattern"), "source_id")
              .join(latest_status(t).select("source_id", "region"), "source_id")
              .filter(F.col("region") != "Unknown"))
    s = F.col("max_streak")
    return joined.select("source_id", "region", "entry_pattern",
                         *[F.when(rule(s), 1).otherwise(0).cast("bigint").alias(name)
                           for name, rule in STREAK_BUCKETS])


def cohort_profile(t: Tables) -> DataFrame:
    """One wide row per patient: entry profile, streaks, weekday, status, rates, log errors.

    Seven per-patient aggregates read the daily timeline, each with its own
    columns, so their plans would not share exchanges: the timeline is
    written once to the checkpoint folder and all of them read that.  So is
    the result, because a task that joins them sorts the timeline several times
    and must get few rows of it.
    """
    from carelens.plans.device_logs import error_ratio

    shared_root(t.spark)
    with fine_shuffles(t.spark):
        t = t.with_derived("adherence_daily", adherence_daily(t).checkpoint(eager=True))

        errors = error_ratio(t).select("source_id", "reading_errors", "pairing_errors",
                                       "login_failed", "reading_error_ratio")
        weeks = compliance_weeks(t).select("source_id", "week_count", "perfect_weeks", "full_weeks",
                                           "partial_weeks", "low_weeks", "non_weeks")
        p = (entry_profile(t)
             .join(streaks(t), "source_id", "left")
             .join(worst_weekday(t), "source_id", "left")
             .join(latest_status(t), "source_id", "left")
             .join(compliance_category(t).drop("last_day"), "source_id", "left")
             .join(weeks, "source_id", "left")
             .join(errors, "source_id", "left"))
        return p.fillna(0, subset=["reading_errors", "pairing_errors", "login_failed"]).checkpoint(eager=True)


def write_daily_table(t: Tables, destination: str) -> None:
    """Overwrite the daily adherence table, partitioned by month."""
    (adherence_daily(t).withColumn("month", F.trunc("day", "month"))
     .write.mode("overwrite").partitionBy("month").parquet(destination))
