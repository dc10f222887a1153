"""Report on activated patients for their care team."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import count_where, days_between
from carelens.plans.engagement import MODULES, TYPEFORM_TYPES, onboarding_answers, patient_events, program_progress, referral_funnel
from carelens.sources.tables import Tables

TASK_DONE = "program-task-completed"
SPANS, SPAN_DAYS = 3, 14


def patient_report(t: Tables, as_of: dt.date = dt.date(2024, 12, 30)) -> DataFrame:
    """Time in the program, progress, last lesson, tasks, next appointment, engagement and answers per activated patient.

    Only events up to ``as_of`` count.  A patient is engaged who completed a task
    in each of the last three fortnights, of which those before the activation are
    left out.
    """
    t = t.with_table("app_events", t.app_events.filter(F.to_date("event_ts") <= F.lit(as_of)))
    day, title, appointment = F.to_date("event_ts"), F.col("title"), F.col("appointment_at")
    ends = [as_of - dt.timedelta(days=SPAN_DAYS * i) for i in range(SPANS)]
    done = F.col("type") == TASK_DONE
    events = patient_events(t, None, ("title", F.col("payload.form.title")), ("appointment_at", F.col("payload.appointment_at")))
    lesson = F.col("type").isin(TYPEFORM_TYPES) & title.isin(MODULES)
    own = events.filter(lesson | done | appointment.isNotNull()).distinct().groupBy("client_id").agg(
        F.max(F.when(lesson, F.struct("event_ts", "event_id", "title")))["title"].alias("last_lesson"),
        count_where(done).alias("tasks_completed"),
        F.min(F.when(F.to_date(appointment) >= F.lit(as_of), appointment)).alias("next_appointment"),
        *[F.max(done & day.between(F.lit(end - dt.timedelta(days=SPAN_DAYS - 1)), F.lit(end))).alias(f"_span{i}") for i, end in enumerate(ends)])
    engaged = F.lit(True)
    for i, end in enumerate(ends):
        engaged = engaged & ((F.lit(end) < F.col("activation_date")) | F.coalesce(f"_span{i}", F.lit(False)))
    activated = referral_funnel(t).filter(F.col("activation_date").isNotNull()).select("client_id", "clinic_id", "activation_date")
    return (activated.join(program_progress(t), "client_id", "left").join(own, "client_id", "left")
            .join(onboarding_answers(t), "client_id", "left").select(
        "client_id", "clinic_id", "activation_date", days_between(F.lit(as_of), "activation_date").alias("days_in_program"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("program_progress", "aid_progress")], "last_lesson",
        F.coalesce("tasks_completed", F.lit(0)).alias("tasks_completed"), "next_appointment", engaged.alias("engaged"),
        "age", "dialysis_years", "caregiver", "support"))
