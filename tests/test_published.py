"""Published tables: versions, failed runs, tables laid out by patient, and the reports that read them."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelens import jobs
from carelens.plans import activation, adherence, corrections, patient_lists
from carelens.sources.published import Published
from carelens.sources.tables import Tables

from .compare import assert_same


def rows_of(frame):
    return sorted(frame.collect(), key=str)


def test_a_failed_run_leaves_all_tables_in_force(spark):
    store = Published(spark, "failing_run")
    store.write([("one", spark.range(3)), ("two", spark.range(4))])

    def tables():
        yield "one", spark.range(30)
        yield "two", spark.range(1).select(F.raise_error(F.lit("made to fail")).alias("id"))

    with pytest.raises(Exception, match="made to fail"):
        store.write(tables())
    assert (store.read("one").count(), store.read("two").count()) == (3, 4)
    store.write([("one", spark.range(5))])
    assert store.read("one").count() == 5
    store.restore("one", store.versions("one")[0])
    assert store.read("one").count() == 3


def test_daily_table_by_month(spark, sf0001, tmp_path):
    adherence.write_daily_table(Tables(spark, sf0001), f"{tmp_path}/daily")
    stored = spark.read.parquet(f"{tmp_path}/daily")
    assert (tmp_path / "daily" / "month=2024-01-01").exists()
    assert rows_of(stored.drop("month")) == rows_of(jobs.adherence_daily(spark, sf0001))


def test_corrections_can_be_undone(spark, sf0001):
    t = Tables(spark, sf0001)
    log = corrections.property_corrections(t, "register")
    store = Published(spark, "register")
    assert {r.column_name for r in log.select("column_name").distinct().collect()} == set(corrections.CORRECTED)
    corrected, raw = store.read("property_register"), rows_of(t.property_sales)
    assert corrected.columns == t.property_sales.columns and rows_of(corrected) != raw
    assert rows_of(corrections.undone(corrected, log)) == raw
    assert corrections.changes(corrections.with_corrections(corrected)).isEmpty()
    store.restore("property_register", store.versions("property_register")[-2])
    assert rows_of(store.read("property_register")) == raw


def within(values, found, share):
    """Whether ``found`` stands near the given share of the sorted values."""
    n, low, high = len(values), (values < found).sum() + 1, (values <= found).sum()
    return low <= high and max(low - share * n, share * n - high, 0) <= max(0.01 * n, 1)


def test_quartiles_of_any_period_from_stored_summaries(spark, sf001):
    funnel = jobs.referral_funnel(spark, sf001).toPandas().dropna(subset="referral_to_activation_days")
    funnel["month"] = pd.to_datetime(funnel.referral_date).dt.to_period("M")
    summaries = activation.activation_summaries(Tables(spark, sf001)).cache()
    for months in (1, 5, 12):
        found = activation.rolling_activation_days(summaries, months).toPandas()
        assert len(found) == len(funnel[["clinic_id", "month"]].drop_duplicates())
        for r in found.itertuples():
            last = pd.Period(r.month, "M")
            same = funnel.clinic_id.isna() if pd.isna(r.clinic_id) else funnel.clinic_id == r.clinic_id
            values = funnel[same & (funnel.month <= last) & (funnel.month > last - months)].referral_to_activation_days
            assert r.n == len(values)
            assert all(within(values, getattr(r, q), share) for q, share in activation.QUARTILES.items())
    assert_same(jobs.activation_days_rolling(spark, sf001), activation.rolling_activation_days(summaries).toPandas())


def test_large_summaries_keep_to_one_percent(spark):
    days = spark.range(300_000).select(F.lit(1).alias("clinic_id"), (F.xxhash64("id") % 100_000).alias("d"), (F.col("id") % 6).alias("m"))
    summaries = days.groupBy("clinic_id", F.add_months(F.lit(dt.date(2024, 1, 1)), F.col("m").cast("int")).alias("month")).agg(
        F.count("d").alias("n"), F.kll_sketch_agg_bigint("d", F.lit(activation.SKETCH_SIZE)).alias("days"))
    last = activation.rolling_activation_days(summaries, 6).orderBy(F.desc("month")).first()
    values = days.toPandas().d
    assert last.n == 300_000 and all(within(values, last[q], share) for q, share in activation.QUARTILES.items())


def test_wide_vitals_keep_the_order_of_their_columns(spark, sf0001):
    t = Tables(spark, sf0001)
    readings = jobs.local_day(spark, sf0001)
    some = t.with_derived("local_day", readings.filter("vital_type IN ('weight', 'pulse')"))
    assert patient_lists.daily_vitals_wide(some, "wide").columns == ["source_id", "day", "pulse", "weight"]
    wide = patient_lists.daily_vitals_wide(t, "wide")
    order = ["pulse", "weight", "bloodGlucose", "bloodPressure", "temperature"]
    assert wide.columns == ["source_id", "day", *order]
    assert patient_lists.daily_vitals_wide(some, "wide").columns == wide.columns
    frame = readings.toPandas().dropna(subset=["care_day"])
    expected = frame.pivot_table(index=["source_id", "care_day"], columns="vital_type", values="vital_id", aggfunc="count", fill_value=0)
    found = wide.toPandas().set_index(["source_id", "day"]).sort_index()
    assert (found[order].to_numpy() == expected.sort_index()[order].to_numpy()).all()
