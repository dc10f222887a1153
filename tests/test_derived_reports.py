"""Reports built on other jobs, recomputed with pandas from those jobs' own results."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
import pytest

from carelens import jobs
from carelens.functions.stats import t_two_sided_p
from carelens.plans import hr, nps, survey
from carelens.sources.schemas import NPS_ACCOUNTS, NPS_RESPONSES
from carelens.sources.tables import Tables


def test_last_seven_days(spark, sf0001):
    want = jobs.missed_streak(spark, sf0001).toPandas().sort_values(["source_id", "day"])
    missed = (want.status == "Did not Record Vital At All").astype(int)
    want["missed_last7"] = missed.groupby(want.source_id).transform(lambda m: m.rolling(7, min_periods=1).sum())
    got = jobs.rolling7_missed(spark, sf0001).toPandas().sort_values(["source_id", "day"])
    assert (got.missed_last7.to_numpy() == want.missed_last7.to_numpy()).all()
    assert (got.current_missed_run.to_numpy() == want.continuous_inactive_days.to_numpy()).all()


def test_patients_who_recorded_nothing(spark, sf0001):
    rows = jobs.local_day(spark, sf0001).toPandas().dropna(subset="care_day")
    region = Tables(spark, sf0001).patients.toPandas().set_index("source_id").region
    first = rows.groupby("source_id").care_day.min()
    got = jobs.users_missed_day(spark, sf0001).toPandas().set_index("day")
    days = pd.date_range(rows.care_day.min(), rows.care_day.max()).date
    assert sorted(got.index) == list(days)
    for day in days[::17]:
        enrolled = set(first.index[first <= day])
        missing = enrolled - set(rows.source_id[rows.care_day == day])
        by_region = [sum(region[p] == code for p in missing) for code in ("PRD-4", "PRD-8")]
        assert list(got.loc[day]) == [len(enrolled), len(missing), *by_region]


def test_message_rates_per_workflow(spark, sf0001):
    t = Tables(spark, sf0001)
    real = set(t.patients.where("is_test = false").toPandas().client_id)
    events = t.app_events.select("type", "payload.client_id", "payload.message.workflow_id").toPandas().dropna()
    events = events[events.client_id.isin(real)]
    reached = {key: set(part.client_id) for key, part in events.groupby(["workflow_id", "type"])}
    got = jobs.message_rates(spark, sf0001).toPandas().set_index("workflow_id")
    assert set(got.index) == {workflow for workflow, kind in reached if kind == "iterable-emailSend"}
    for row in got.itertuples():
        sent = reached[row.Index, "iterable-emailSend"]
        bounced, opened, clicked = (len(sent & reached.get((row.Index, f"iterable-email{kind}"), set())) for kind in ("Bounce", "Open", "Click"))
        assert (row.sent, row.bounced, row.opened, row.clicked) == (len(sent), bounced, opened, clicked)
        for text, count in ((row.bounce_rate, bounced), (row.no_open_rate, len(sent) - opened), (row.no_click_rate, len(sent) - clicked)):
            assert text.endswith("%") and float(text[:-1]) == pytest.approx(100 * count / len(sent), abs=0.00501)


def test_approximate_active_patients(spark, sf001):
    exact = jobs.mau(spark, sf001).toPandas().set_index(["month", "region"]).active_patients
    got = jobs.mau_approx(spark, sf001).toPandas().set_index(["month", "region"]).active_patients_approx
    assert set(got.index) == set(exact.index)
    assert ((got - exact).abs() <= 1 + 0.05 * exact).all()


def test_activation_quartiles_per_clinic(spark, sf001):
    funnel = jobs.referral_funnel(spark, sf001).toPandas().dropna(subset="referral_to_activation_days")
    days = {clinic: np.sort(part.to_numpy()) for clinic, part in funnel.groupby("clinic_id").referral_to_activation_days}
    got = jobs.activation_median_approx(spark, sf001).toPandas().set_index("clinic_id")
    assert set(got.index) == set(days)
    for row in got.itertuples():
        values = days[row.Index]
        assert row.n == len(values)
        for share, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert value in values
            low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
            assert low - 0.01 * row.n <= share * row.n <= high + 0.01 * row.n


def test_activity_log_order(spark, sf0001):
    timeline = set(jobs.adherence_daily(spark, sf0001).select("source_id").distinct().toPandas().source_id)
    readings = jobs.local_day(spark, sf0001).toPandas()
    logs = jobs.device_log_clean(spark, sf0001).toPandas()
    logs = logs[logs.name.str.fullmatch("bluetooth_(reading|pairing)_(initiated|error|successful)")]
    want = sorted([(r.source_id, r.event_ts, 0, 0, r.vital_id) for r in readings.itertuples() if r.source_id in timeline]
                  + [(r.source_id, r.log_ts, 1, r.log_id, str(r.log_id)) for r in logs.itertuples() if r.source_id in timeline])
    got = jobs.activity_log(spark, sf0001).toPandas().sort_values(["source_id", "seq"])
    assert list(got.entry_id) == [r[-1] for r in want]
    assert (got.groupby("source_id").cumcount() + 1 == got.seq).all()


def test_clinic_report(spark, sf001):
    rows = (jobs.referral_funnel(spark, sf001).toPandas()
            .merge(jobs.message_engagement(spark, sf001).toPandas()[["client_id", "engaged"]], how="left")
            .merge(jobs.program_progress(spark, sf001).toPandas(), how="left"))
    got = jobs.clinic_report(spark, sf001).toPandas().set_index("clinic_id")
    assert len(got) == rows.clinic_id.nunique(dropna=False)
    for clinic, part in rows.dropna(subset="clinic_id").groupby("clinic_id"):
        active, row = part[part.activation_date.notna()], got.loc[clinic]
        assert (row.referred, row.activated, row.completed) == (len(part), len(active), part.completion_date.notna().sum())
        if len(active):
            assert row.engaged_pct == pytest.approx(100 * active.engaged.eq(True).mean(), abs=0.0051)
            assert row.avg_program_progress == pytest.approx(active.program_progress.fillna(0).mean())
            assert row.avg_days_to_activate == pytest.approx(active.referral_to_activation_days.mean(), abs=0.0051)
        else:
            assert row.engaged_pct == 0 and np.isnan(row.avg_aid_progress)
    chosen = int(got.index.dropna()[0])
    assert [r.clinic_id for r in jobs.clinic_report(spark, sf001, clinic_ids=[chosen]).collect()] == [chosen]
    assert jobs.clinic_report(spark, sf001, clinic_ids=[]).isEmpty()


def test_item_correlations(spark, sf0001):
    items = [c for _, cols in survey._items() for c in cols]
    raw = Tables(spark, sf0001).survey_responses.toPandas()[items].astype(float)
    got = jobs.corr_stars(spark, sf0001).toPandas()
    assert len(got) == len(items) * (len(items) - 1) // 2
    r = raw.corr(min_periods=3)
    for row in got.iloc[::97].itertuples():
        n = raw[[row.item_a, row.item_b]].dropna().shape[0]
        want = r.loc[row.item_a, row.item_b]
        p = t_two_sided_p(want * np.sqrt((n - 2) / (1 - want ** 2)), n - 2)
        assert (row.n, row.r, row.p) == (n, pytest.approx(want, abs=1e-9), pytest.approx(p, abs=1e-9))


def test_item_correlations_at_the_edges(spark, sf0001):
    """Made-up answers: a falling line, a constant item and a pair that two respondents share."""
    raw = Tables(spark, sf0001).survey_responses.limit(3).toPandas()
    raw["caas_1"], raw["caas_2"], raw["caas_3"], raw["caas_4"] = [1, 2, 3], [3, 2, 1], [4, 4, 4], [1, 5, None]
    schema = Tables(spark, sf0001).survey_responses.schema
    rows = spark.createDataFrame([[None if pd.isna(v) else int(v) for v in r] for r in raw.itertuples(index=False)], schema)
    got = {(r.item_a, r.item_b): (r.n, r.r, r.p, r.stars) for r in survey.corr_stars(
        Tables(spark, sf0001).with_table("survey_responses", rows)).collect()}
    assert got["caas_1", "caas_2"] == (3, -1.0, 0.0, "***")
    assert got["caas_1", "caas_3"] == (3, None, None, "")
    assert got["caas_1", "caas_4"] == (2, None, None, "")


def test_residuals(spark, sf001):
    clean = survey.clean_scores(Tables(spark, sf001)).toPandas().set_index("respondent_id")
    got = jobs.ols_residuals(spark, sf001).toPandas()
    assert len(got) == len(clean) * len(survey.RESIDUAL_MODELS)
    for model, part in got.groupby("model"):
        x = np.column_stack([np.ones(len(clean)), clean[survey.RESIDUAL_MODELS[model]]])
        beta = np.linalg.lstsq(x, clean[model].to_numpy(), rcond=None)[0]
        want = pd.Series(x @ beta, clean.index)
        np.testing.assert_allclose(part.fitted, want[part.respondent_id], rtol=1e-9)
        assert abs(part.residual.sum()) < 1e-8


def test_name_patterns(spark, sf0001):
    """Made-up names."""
    people = Tables(spark, sf0001).employees.limit(1).drop("employee_id", "first_name")
    names = ["Ché", "Ché", "E", "Chen", "a_b", "a\\b", "Zoë ", None]
    rows = spark.createDataFrame(list(enumerate(names)), "employee_id long, first_name string").crossJoin(people)
    t = Tables(spark, sf0001).with_table("employees", rows)

    def found(*patterns):
        return sorted(r.employee_id for r in hr.employee_search(t, [("first_name", p) for p in patterns]).collect())

    assert found("%e") == [0, 1, 2]
    assert found("__É", "che%") == [0, 1, 3]
    assert found("a\\b") == [5] and found("a_b") == [4, 5] and found() == []


def test_survey_from_csv(spark):
    """Made-up texts that a careless CSV reader would change."""
    texts = [None, "", " x ", "a,b", 'say "hi"', "back\\slash", "\\", '"', "two\nlines", "two\r\nlines", "cr\rhere", "éß中", "2020-01-01", "#no", "null"]
    responses = spark.createDataFrame([(i, i % 3, text, None if i == 4 else i) for i, text in enumerate(texts)], NPS_RESPONSES)
    accounts = spark.createDataFrame([(0, None), (1, "")], NPS_ACCOUNTS)
    folder = tempfile.mkdtemp(prefix="survey-csv-")
    responses.repartition(4).write.options(**nps.CSV_FORMAT).csv(f"{folder}/responses")
    accounts.write.options(**nps.CSV_FORMAT).csv(f"{folder}/accounts")
    got = nps.nps_from_csv(spark, f"{folder}/responses", f"{folder}/accounts")
    want = responses.join(accounts, "account_id").select(got.columns)
    assert sorted(got.collect(), key=lambda r: r.response_id) == sorted(want.collect(), key=lambda r: r.response_id)
