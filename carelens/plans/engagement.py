"""Referral funnel, onboarding, programme progress and messaging engagement.

Patients are keyed by their app client id here.  Per-patient flags are
reduced with one aggregate each (conditional counts, distinct titles) and
channels are combined with full outer joins of per-patient rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import count_where, exact_ratio, iso_week, iso_year, percent
from carelens.operators.relational import first_per_key, latest_per_key
from carelens.plans.ingest import active_patients
from carelens.sources.tables import Tables

REFERRED = "clinician-patient-referred"
VIDEOASK = "videoask-responses-sent"
TYPEFORM_TYPES = ["typeform-responses-sent", "typeform-completed"]
ONBOARDING = "Onboarding Questions"
# Decision-aid parts and programme modules, matched exactly.
AID_PARTS = [f"Decision Aid - Part {i}" for i in range(1, 6)]
MODULES = [f"Module {i:02d}" for i in range(1, 18)]
TASK_KINDS = ["sent", "completed", "skipped", "continued"]
SMS_SEND, SMS_CLICK = "iterable-smsSend", "iterable-smsClick"
EMAIL_SEND, EMAIL_OPEN = "iterable-emailSend", "iterable-emailOpen"
EMAIL_CLICK, EMAIL_BOUNCE = "iterable-emailClick", "iterable-emailBounce"
APPOINTMENT = "appointment-scheduled"


def patient_events(t: Tables, types: list[str] | None = None, *extra: tuple[str, F.Column]) -> DataFrame:
    """Events of real patients keyed by client id, re-delivered copies included."""
    ev = t.app_events
    if types is not None:
        ev = ev.filter(F.col("type").isin(types))
    cols = [F.col("event_id"), F.col("type"), F.col("event_ts"),
            F.col("payload.client_id").alias("client_id")] + [c.alias(n) for n, c in extra]
    people = active_patients(t).select("client_id")
    return ev.select(*cols).join(people, "client_id", "left_semi")


def decision_aid_complete(t: Tables) -> DataFrame:
    def build():
        ev = patient_events(t, [VIDEOASK], ("title", F.col("payload.form.title"))).filter(
            F.col("title").isin(AID_PARTS))
        g = ev.groupBy("client_id").agg(F.count_distinct("title").alias("parts_done"),
                                        F.max(F.to_date("event_ts")).alias("completion_date"))
        return g.filter(F.col("parts_done") == len(AID_PARTS))
    return t.derived("decision_aid_complete", build)


def referral_funnel(t: Tables, start: dt.datetime | None = None,
                    end: dt.datetime | None = None) -> DataFrame:
    def build():
        refs = patient_events(t, [REFERRED])
        if start is not None:
            refs = refs.filter(F.col("event_ts") >= F.lit(start))
        if end is not None:
            refs = refs.filter(F.col("event_ts") <= F.lit(end))
        referred = refs.groupBy("client_id").agg(F.min(F.to_date("event_ts")).alias("referral_date"))
        answered = F.exists(F.col("payload.form.answers"), lambda a: F.size(a["options"]) > 0)
        onboarding = (t.app_events.filter((F.col("type") == VIDEOASK)
                                          & (F.col("payload.form.title") == ONBOARDING) & answered)
                      .groupBy(F.col("payload.client_id").alias("client_id"))
                      .agg(F.min(F.to_date("event_ts")).alias("activation_date")))
        done = decision_aid_complete(t).select("client_id", "completion_date")
        clinics = active_patients(t).select("client_id", "clinic_id")
        f = (referred.join(clinics, "client_id", "inner")
                     .join(onboarding, "client_id", "left").join(done, "client_id", "left"))
        stage = (F.when(F.col("completion_date").isNotNull(), "Completed")
                 .when(F.col("activation_date").isNotNull(), "Activated").otherwise("Referred"))
        return f.select(
            "client_id", "clinic_id", "referral_date", "activation_date", "completion_date",
            F.datediff("activation_date", "referral_date").cast("int").alias("referral_to_activation_days"),
            F.datediff("completion_date", "activation_date").cast("int").alias("activation_to_completion_days"),
            stage.alias("stage"))
    return t.derived(f"referral_funnel:{start}:{end}", build)


def funnel_counts(t: Tables, start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> DataFrame:
    f = referral_funnel(t, start, end)
    g = f.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("referred"),
        F.count("activation_date").alias("activated"),
        F.count("completion_date").alias("completed"),
        F.avg("referral_to_activation_days").alias("avg_days_to_activate"))
    return g.select("clinic_id", "referred", "activated", "completed",
                    exact_ratio("activated", "referred", 4).alias("activation_rate"),
                    "avg_days_to_activate")


def activation_time_stats(t: Tables, excluded_clinics: list[int] | None = None,
                          start: dt.datetime | None = None,
                          end: dt.datetime | None = None) -> DataFrame:
    f = referral_funnel(t, start, end).filter(F.col("referral_to_activation_days").isNotNull())
    if excluded_clinics:
        f = f.filter(~F.col("clinic_id").isin(excluded_clinics))
    d = F.col("referral_to_activation_days")
    return f.agg(
        F.count(F.lit(1)).alias("n"), F.avg(d).alias("mean_days"),
        F.min(d).cast("int").alias("min_days"), F.max(d).cast("int").alias("max_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY referral_to_activation_days)")
        .cast("int").alias("median_days"))


def activation_median_approx(t: Tables, accuracy: int = 10000) -> DataFrame:
    f = referral_funnel(t).filter(F.col("referral_to_activation_days").isNotNull())
    q = F.percentile_approx("referral_to_activation_days", [0.25, 0.5, 0.75], accuracy)
    g = f.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("clinic_id", "n", *[F.col("q")[i].cast("int").alias(name)
                                        for i, name in enumerate(["q25", "q50", "q75"])])


def message_engagement(t: Tables, engaged_at: float = 75.0) -> DataFrame:
    ev = patient_events(t, [SMS_SEND, SMS_CLICK, EMAIL_SEND, EMAIL_CLICK]).distinct()
    g = ev.groupBy("client_id").agg(
        count_where(F.col("type") == SMS_SEND).alias("sms_sent"),
        count_where(F.col("type") == SMS_CLICK).alias("sms_clicks"),
        count_where(F.col("type") == EMAIL_SEND).alias("email_sent"),
        count_where(F.col("type") == EMAIL_CLICK).alias("email_clicks"))
    g = g.withColumn("sms_rate", F.least(percent("sms_clicks", "sms_sent", 2), F.lit(100.0))) \
         .withColumn("email_rate", F.least(percent("email_clicks", "email_sent", 2), F.lit(100.0)))
    engaged = F.coalesce(F.col("sms_rate") >= engaged_at, F.lit(False)) | F.coalesce(
        F.col("email_rate") >= engaged_at, F.lit(False))
    return g.select("client_id", "sms_sent", "sms_clicks", "sms_rate", "email_sent",
                    "email_clicks", "email_rate", engaged.alias("engaged"))


def _percent_text(c: F.Column) -> F.Column:
    return F.concat(c.cast("string"), F.lit("%"))


def message_rates(t: Tables) -> DataFrame:
    ev = patient_events(t, [EMAIL_SEND, EMAIL_OPEN, EMAIL_CLICK, EMAIL_BOUNCE],
                        ("workflow_id", F.col("payload.message.workflow_id"))).filter(
        F.col("workflow_id").isNotNull())
    flags = ev.groupBy("workflow_id", "client_id").agg(
        *[F.max((F.col("type") == kind).cast("int")).alias(name) for name, kind in
          [("s", EMAIL_SEND), ("b", EMAIL_BOUNCE), ("o", EMAIL_OPEN), ("c", EMAIL_CLICK)]])
    sent = flags.filter(F.col("s") == 1)
    g = sent.groupBy("workflow_id").agg(
        F.count(F.lit(1)).alias("sent"), F.sum("b").cast("bigint").alias("bounced"),
        F.sum("o").cast("bigint").alias("opened"), F.sum("c").cast("bigint").alias("clicked"))
    return g.select(
        "workflow_id", "sent", "bounced", "opened", "clicked",
        _percent_text(percent("bounced", "sent", 2)).alias("bounce_rate"),
        _percent_text(percent(F.col("sent") - F.col("opened"), "sent", 2)).alias("no_open_rate"),
        _percent_text(percent(F.col("sent") - F.col("clicked"), "sent", 2)).alias("no_click_rate"))


def program_progress(t: Tables, program_total: int = len(MODULES),
                     aid_total: int = len(AID_PARTS)) -> DataFrame:
    ev = patient_events(t, TYPEFORM_TYPES + [VIDEOASK], ("title", F.col("payload.form.title")))
    typeform = F.col("type").isin(TYPEFORM_TYPES)
    g = ev.groupBy("client_id").agg(
        F.count_distinct(F.when(typeform & F.col("title").isin(MODULES), F.col("title")))
        .alias("modules_done"),
        F.count_distinct(F.when((F.col("type") == VIDEOASK) & F.col("title").isin(AID_PARTS),
                                F.col("title"))).alias("aid_parts_done"))
    return g.select("client_id", "modules_done", "aid_parts_done",
                    percent("modules_done", F.lit(program_total), 2).alias("program_progress"),
                    percent("aid_parts_done", F.lit(aid_total), 2).alias("aid_progress"))


def task_counts_last7(t: Tables, as_of: dt.date = dt.date(2024, 12, 30)) -> DataFrame:
    kinds = {k: f"program-task-{k}" for k in TASK_KINDS}
    ev = patient_events(t, list(kinds.values())).distinct()
    recent = F.to_date("event_ts").between(F.date_sub(F.lit(as_of), 6), F.lit(as_of))
    return ev.groupBy("client_id").agg(
        *[count_where(F.col("type") == v).alias(k) for k, v in kinds.items()],
        *[count_where((F.col("type") == v) & recent).alias(f"{k}_7d") for k, v in kinds.items()])


def daily_task_counts(t: Tables) -> DataFrame:
    ev = patient_events(t, [f"program-task-{k}" for k in TASK_KINDS]).distinct()
    per_patient = ev.groupBy(F.to_date("event_ts").alias("day"), "type", "client_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("day", "type").agg(
        F.sum("n").cast("bigint").alias("events"), F.count(F.lit(1)).alias("patients"))


def weekly_active_list(t: Tables, week_start: dt.date = dt.date(2024, 12, 23)) -> DataFrame:
    lo = F.lit(week_start).cast("timestamp")
    hi = F.date_add(F.lit(week_start), 7).cast("timestamp")
    ev = patient_events(t, None, ("appointment_at", F.col("payload.appointment_at"))).filter(
        (F.col("event_ts") >= lo) & (F.col("event_ts") < hi)).distinct()
    appt = F.col("type") == APPOINTMENT
    g = ev.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("events"), count_where(appt).alias("appointments"),
        F.min(F.when(appt, F.col("appointment_at"))).alias("next_appointment"))
    clinics = active_patients(t).select("client_id", "clinic_id")
    return g.join(clinics, "client_id", "inner").select(
        "client_id", "clinic_id", "events", "appointments", "next_appointment")


# Onboarding questions and the output column each one fills.
ONBOARDING_NUMBERS = {"age": "Q-age", "dialysis_years": "Q-dialysis-years"}
ONBOARDING_TEXTS = {"caregiver": "Q-caregiver", "support": "V-support"}


def _answer(question: str) -> F.Column:
    match = F.get(F.filter(F.col("answers"), lambda a: a["question_id"] == F.lit(question)), 0)
    first_option = F.get(match["options"], 0)
    return F.when(F.size(match["options"]) > 0, first_option).otherwise(match["input_text"])


def onboarding_answers(t: Tables) -> DataFrame:
    ev = patient_events(t, [VIDEOASK], ("title", F.col("payload.form.title")),
                        ("answers", F.col("payload.form.answers"))).filter(
        F.col("title") == ONBOARDING)
    latest = latest_per_key(ev, ["client_id"], "event_ts", "event_id")
    cols = ["client_id"]
    for out, q in ONBOARDING_NUMBERS.items():
        v = F.trim(_answer(q))
        cols.append(F.when(v.rlike("^[0-9]+$"), v.try_cast("int")).alias(out))
    for out, q in ONBOARDING_TEXTS.items():
        v = F.lower(F.trim(_answer(q)))
        cols.append(F.when(v != "", v).alias(out))
    return latest.select(*cols)


def weekly_events_by_type(t: Tables, week_start: dt.date = dt.date(2024, 12, 23), types: list[str] | None = None,
                          clinic_ids: list[int] | None = None) -> DataFrame:
    """What each patient did in a week: events of each type with the first and last time, for all or chosen types and clinics."""
    day = F.to_date("event_ts")
    events = patient_events(t, types).filter((day >= F.lit(week_start)) & (day < F.date_add(F.lit(week_start), 7))).distinct()
    clinics = active_patients(t).select("client_id", "clinic_id")
    if clinic_ids is not None:
        clinics = clinics.filter(F.col("clinic_id").isin(clinic_ids))
    per_type = events.groupBy("client_id", "type").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    return per_type.join(clinics, "client_id").select("client_id", "clinic_id", "type", "events", "first_ts", "last_ts")


# Where onboarding answers are found, best place first: field, question, and the part of the answer.
ONBOARDING_PATHS = [
    ("age", "Q-age", "text"), ("years", "Q-dialysis-years", "text"),
    ("helper", "V-support", "option"), ("helper", "Q-caregiver", "option"),
    ("goal", "Q-goal", "option"), ("goal", "Q-goal", "text"),
]


def onboarding_fields(t: Tables, paths: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Latest onboarding answers by field, read by a list of places that may hold them.

    A new question needs a new entry in ``paths`` (field, question id, ``text`` or
    ``option``) and no new code.  The latest event that answers a field counts, and
    in it the first place that does.
    """
    places = [(rank, *path) for rank, path in enumerate(ONBOARDING_PATHS if paths is None else paths)]
    places = t.spark.createDataFrame(places, "rank int, field string, question_id string, part string")
    events = patient_events(t, [VIDEOASK], ("title", F.col("payload.form.title")), ("answers", F.col("payload.form.answers")))
    answers = events.filter(F.col("title") == ONBOARDING).select(
        "client_id", "event_ts", "event_id", F.posexplode("answers").alias("at", "answer")).withColumn("question_id", F.col("answer.question_id"))
    value = F.when(F.col("part") == "text", F.col("answer.input_text")).when(F.col("part") == "option", F.get("answer.options", F.lit(0)))
    found = answers.join(places, "question_id").withColumn("value", F.trim(value)).filter(F.col("value") != "")
    best = first_per_key(found, ["client_id", "field"], [F.desc("event_ts"), F.desc("event_id"), "rank", "at"])
    return best.select("client_id", "field", "value", "question_id", "event_ts")


MESSAGES = [SMS_SEND, EMAIL_SEND]


def activated_weekly_behaviour(t: Tables) -> DataFrame:
    """Events, completed tasks and received messages of activated patients per ISO week."""
    activated = referral_funnel(t).filter(F.col("activation_date").isNotNull()).select("client_id")
    week = F.format_string("%04d-W%02d", iso_year(F.to_date("event_ts")), iso_week(F.to_date("event_ts")))
    events = t.app_events.select("event_id", "type", F.col("payload.client_id").alias("client_id"), week.alias("week"))
    return events.join(activated, "client_id", "left_semi").distinct().groupBy("client_id", "week").agg(
        F.count(F.lit(1)).alias("events"),
        count_where(F.col("type") == "program-task-completed").alias("tasks_completed"),
        count_where(F.col("type").isin(MESSAGES)).alias("messages_received"))


def clinic_report(t: Tables, clinic_ids: list[int] | None = None) -> DataFrame:
    """Funnel, engagement and progress per clinic.

    ``clinic_ids`` None reports all clinics, a list those in it, an empty list none.
    """
    funnel = referral_funnel(t)
    if clinic_ids is not None:
        funnel = funnel.filter(F.col("clinic_id").isin(clinic_ids) if clinic_ids else F.lit(False))
    rows = (funnel.join(message_engagement(t).select("client_id", "engaged"), "client_id", "left")
            .join(program_progress(t).select("client_id", "program_progress", "aid_progress"), "client_id", "left"))
    activated = F.col("activation_date").isNotNull()
    lag = "referral_to_activation_days"
    g = rows.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("referred"), F.count("activation_date").alias("activated"),
        F.count("completion_date").alias("completed"), F.sum(lag).alias("_days"), F.count(lag).alias("_lags"),
        count_where(activated & F.col("engaged")).alias("_engaged"),
        *[F.avg(F.when(activated, F.coalesce(c, F.lit(0.0)))).alias(f"avg_{c}") for c in ("program_progress", "aid_progress")])
    return g.select(
        "clinic_id", "referred", "activated", "completed", percent("activated", "referred").alias("activated_pct"),
        exact_ratio("_days", "_lags", 2).alias("avg_days_to_activate"),
        F.coalesce(percent("_engaged", "activated"), F.lit(0.0)).alias("engaged_pct"),
        "avg_program_progress", "avg_aid_progress")
