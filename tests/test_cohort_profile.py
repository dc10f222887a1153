"""The wide cohort table equals the per-patient results it is built from."""

from __future__ import annotations

import pandas as pd

from carelens import jobs, session


def _parts(spark, folder: str) -> pd.DataFrame:
    frames = [
        jobs.entry_profile(spark, folder),
        jobs.streaks(spark, folder),
        jobs.worst_weekday(spark, folder),
        jobs.latest_status(spark, folder),
        jobs.compliance_category(spark, folder).drop("last_day"),
        jobs.compliance_weeks(spark, folder).select(
            "source_id", "week_count", "perfect_weeks", "full_weeks", "partial_weeks",
            "low_weeks", "non_weeks"),
        jobs.error_ratio(spark, folder).select(
            "source_id", "reading_errors", "pairing_errors", "login_failed",
            "reading_error_ratio"),
    ]
    out = frames[0].toPandas()
    for f in frames[1:]:
        out = out.merge(f.toPandas(), on="source_id", how="left")
    for c in ["reading_errors", "pairing_errors", "login_failed"]:
        out[c] = out[c].fillna(0)
    return out


def _check(spark, folder: str) -> None:
    got = jobs.cohort_profile(spark, folder).toPandas()
    want = _parts(spark, folder)
    assert sorted(got.columns) == sorted(want.columns)
    cols = sorted(want.columns)
    got = got[cols].sort_values("source_id").reset_index(drop=True)
    want = want[cols].sort_values("source_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False, check_exact=False, rtol=1e-9)


def test_cohort_profile_is_the_join_of_its_parts(spark, sf001):
    _check(spark, sf001)


def test_cohort_profile_on_odd_rows(spark, odd):
    _check(spark, odd)


def test_tasks_get_few_rows_however_many_partitions_the_session_asks_for(spark, sf001, monkeypatch):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    monkeypatch.setitem(session.FINE_SHUFFLES, key, "4k")
    monkeypatch.setitem(session.FINE_SHUFFLES, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    assert jobs.cohort_profile(spark, sf001).rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get(key) == before
