"""One odd row must not end or change a job.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carelens import jobs
from carelens.functions.columns import valid_json
from carelens.plans import hr, ingest, nps, property, survey
from carelens.sources.schemas import APP_EVENTS, PATIENTS
from carelens.sources.tables import Tables
from carelens.streaming import adherence


def patients(spark, *rows):
    """source_id and time zone of each patient."""
    full = [{"patient_id": i, "source_id": s, "client_id": f"c{i}", "time_zone": z, "is_test": False,
             "region": "PRD-4", "created_at": dt.datetime(2023, 1, 1)} for i, (s, z) in enumerate(rows)]
    return spark.createDataFrame(full, PATIENTS)


def readings(spark, *rows):
    """event id, patient, reading id, time."""
    full = [{"event_id": e, "type": "vital-recorded", "event_ts": at, "received_at": at + dt.timedelta(seconds=e), "payload": {
        "source_id": s, "client_id": "c", "vital": {"vital_id": v, "vital_type": "pulse", "source": {"type": "manual"}}}}
        for e, s, v, at in rows]
    return spark.createDataFrame(full, APP_EVENTS)


def test_care_day_ignores_unknown_devices_and_zones(spark, sf0001):
    at = dt.datetime(2024, 2, 1, 12)
    t = (Tables(spark, sf0001).with_table("patients", patients(spark, ("a", "Europe/London"), ("b", "Mars/Base"))))
    t = t.with_derived("table:app_events", readings(spark, (1, "unknown", "v1", at), (2, "a", "v1", at), (3, "b", "v2", at)))
    got = {r.vital_id: (r.source_id, r.care_day) for r in ingest.local_day(t).collect()}
    assert got == {"v1": ("a", dt.date(2024, 2, 1)), "v2": ("b", None)}


def test_month_that_loses_its_rows(spark):
    folder = tempfile.mkdtemp(prefix="emptied-month-")
    first, later = dt.datetime(2024, 2, 1, 2), dt.datetime(2024, 2, 5, 2)
    events = readings(spark, (1, "a", "v1", first), (2, "a", "v2", later))
    zones = [("London", "Europe/London"), ("Auckland", "Pacific/Auckland")]
    rows = []
    for (e, at), (_, zone) in zip([(1, first), (2, later)], zones):
        row = [r for r in events.collect() if r.event_id == e][0].asDict(recursive=True)
        row["payload"]["vital"]["time_zone"] = zone
        rows.append(row)
    spark.createDataFrame(rows, APP_EVENTS).coalesce(1).write.parquet(f"{folder}/app_events.parquet")
    patients(spark, ("a", None)).write.parquet(f"{folder}/patients.parquet")
    raw = Tables(spark, folder).app_events
    got = adherence.merge_in_batches(spark, folder, raw, [dt.datetime(2024, 2, 3), adherence.NEVER], f"{folder}/table", f"{folder}/state")
    assert sorted(got.collect()) == sorted(jobs.adherence_daily(spark, folder).select(got.columns).collect())


def test_groups_without_scores_and_empty_tables(spark, sf0001):
    t = Tables(spark, sf0001)
    unscored = spark.createDataFrame([(2020, "smb", None, None)], "year int, account_type string, nps_val int, category string")
    lone = t.with_derived("nps_categories", unscored)
    assert [r.nps for r in nps.nps_segment_means(lone).collect()] == [None]
    folder = tempfile.mkdtemp(prefix="empty-table-")
    t.property_sales.limit(0).write.parquet(f"{folder}/property_sales.parquet")
    assert {r.null_share for r in property.null_profile(Tables(spark, folder)).collect()} == {None}


def test_equal_scales_correlate_fully(spark, sf0001):
    t = Tables(spark, sf0001)
    line = spark.range(20).select(F.col("id").alias("respondent_id"), *[F.col("id").cast("double").alias(s) for s in survey.SCALES])
    rows = survey.corr_matrix(t.with_derived("clean_scores", line)).collect()
    assert all(round(r.r, 9) == 1 and r.p < 1e-9 for r in rows)


def test_answers_add_up_per_variable(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = survey.value_label_decode(t).toPandas()
    answers = t.survey_responses.toPandas()
    totals = rows.groupby("variable").respondents.sum()
    assert len(totals) > 0 and all(answers[v].notna().sum() == n for v, n in totals.items())


def test_only_whole_json_texts_are_valid(spark):
    good = ['{"a":"x"}', " [1,2] ", "5", '"s"', "null", '{"a":1,"a":2}', '{"a":"it\'s"}']
    bad = ['{"a":"x"} junk', "{'a':'x'}", '{"a":1},{"b":1}', '{"a":1}]', '{"a":1}],[1', '{"a":1}}', '{"a":', "", " ", "x", "1 2"]
    rows = spark.createDataFrame([(v,) for v in [*good, *bad, None]], "v string").select("v", valid_json("v").alias("ok")).collect()
    assert {r.v: r.ok for r in rows} == dict.fromkeys(good, True) | dict.fromkeys(bad, False) | {None: None}


def test_text_after_a_treatment_goes_to_quarantine(spark, sf0001):
    at = dt.datetime(2024, 2, 1, 12)
    values = ['{"treatmentId":"a"}', '{"treatmentId":"b"} junk', "{'treatmentId':'c'}"]
    events = spark.createDataFrame([{"event_id": i, "type": "capd-treatment-recorded", "event_ts": at, "received_at": at, "payload": {
        "source_id": "s", "client_id": "c", "value": v}} for i, v in enumerate(values)], APP_EVENTS)
    t = Tables(spark, sf0001).with_table("app_events", events)
    assert [r.treatment_id for r in ingest.treatment_sessions(t).collect()] == ["a"]
    assert sorted(r.event_id for r in ingest.treatment_quarantine(t).collect()) == [1, 2]


def test_averages_that_round_alike_are_no_tie(spark, sf0001):
    """100.0000049975 and 100.0000049950 agree in six decimals."""
    def staff(job, department, people, extra):
        return [(job, department, decimal.Decimal("100.01" if i < extra else "100.00")) for i in range(people)]

    rows = staff("A", 1, 2001, 1) + staff("B", 2, 2002, 1) + staff("C", 3, 4004, 2)
    frame = spark.createDataFrame(rows, "job_id string, department_id long, salary decimal(8,2)")
    found = hr.job_salary_extremes(Tables(spark, sf0001).with_table("employees", frame)).collect()
    assert sorted((r.kind, r.group_id) for r in found) == [("highest_department", "1"), ("lowest_job", "B"), ("lowest_job", "C")]
