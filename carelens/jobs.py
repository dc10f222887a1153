"""Published jobs: one callable ``(spark, path, **params) -> DataFrame`` each.

``path`` is a folder holding the input tables as ``<name>.parquet``.  Most jobs
only build a plan.  The stream, survey-statistics and cohort jobs also run work
when they are called, and write intermediate tables to the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from carelens.plans import (
    activation, activity, adherence, corrections, device_logs, engagement, football, hr, ingest, nps,
    pages, patient_lists, patient_report as reports, prescribed, property, publish, quality, risk, survey,
)
from carelens.sources.tables import Tables
from carelens.streaming import jobs as stream_jobs


def job(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Turn a plan of ``Tables`` into a job of ``(spark, path)``."""
    @wraps(plan)
    def run(spark: SparkSession, path: str, **params) -> DataFrame:
        return plan(Tables(spark, path), **params)
    return run


# Event ingest
treatment_sessions = job(ingest.treatment_sessions)
prescription_settings = job(ingest.prescription_settings)
current_prescription = job(ingest.current_prescription)
device_log_clean = job(ingest.device_log_clean)
patient_time_zone = job(ingest.patient_time_zone)
local_day = job(ingest.local_day)
session_vitals = job(ingest.session_vitals)
treatment_device_use = job(ingest.treatment_device_use)

# Adherence timeline
adherence_daily = job(adherence.adherence_daily)
adherence_weekly = job(adherence.adherence_weekly)
adherence_monthly = job(adherence.adherence_monthly)
miss_rates = job(adherence.miss_rates)
adherence_status = job(adherence.adherence_status)
adherence_status_lenient = job(adherence.adherence_status_lenient)
running_compliance = job(adherence.running_compliance)
missed_streak = job(adherence.missed_streak)
activity_flags = job(adherence.activity_flags)
active_at_least_n = job(adherence.active_at_least_n)
rolling7_missed = job(adherence.rolling7_missed)
streaks = job(adherence.streaks)
entry_profile = job(adherence.entry_profile)
entry_pattern_bands = job(adherence.entry_pattern_bands)
worst_weekday = job(adherence.worst_weekday)
latest_status = job(adherence.latest_status)
missed_breakdown = job(adherence.missed_breakdown)
compliance_category = job(adherence.compliance_category)
compliance_weeks = job(adherence.compliance_weeks)
streak_buckets = job(adherence.streak_buckets)
cohort_profile = job(adherence.cohort_profile)
adherence_as_prescribed = job(prescribed.adherence_as_prescribed)

# Patient lists and tables
patient_totals = job(patient_lists.patient_totals)
patient_list_coverage = job(patient_lists.patient_list_coverage)
daily_vitals_wide = job(patient_lists.daily_vitals_wide)
patient_tables_refresh = job(publish.patient_tables_refresh)

# HR reporting
annual_compensation = job(hr.annual_compensation)
salary_grades = job(hr.salary_grades)
employee_details_view = job(hr.employee_details_view)
manager_hierarchy = job(hr.manager_hierarchy)
org_payroll = job(hr.org_payroll)
departments_without_employees = job(hr.departments_without_employees)
job_salary_extremes = job(hr.job_salary_extremes)
above_department_average = job(hr.above_department_average)
department_salary_stats = job(hr.department_salary_stats)
same_department_as_u = job(hr.same_department_as_u)
hr_integrity_check = job(hr.hr_integrity_check)
employee_tenure = job(hr.employee_tenure)
employee_search = job(hr.employee_search)

# Football
match_results = job(football.match_results)
league_season_ranking = job(football.league_season_ranking)
team_heavy_losses = job(football.team_heavy_losses)
league_vs_overall_goals = job(football.league_vs_overall_goals)
running_goal_totals = job(football.running_goal_totals)
season_month_max = job(football.season_month_max)
league_standings = job(football.league_standings)

# Property register
property_clean = job(property.property_clean)
property_duplicates = job(property.property_duplicates)
null_profile = job(property.null_profile)
vacancy_value_counts = job(property.vacancy_value_counts)
property_corrections = job(corrections.property_corrections)

# Score survey
nps_categories = job(nps.nps_categories)
nps_crosstab_counts = job(nps.nps_crosstab_counts)
nps_crosstab_props = job(nps.nps_crosstab_props)
nps_segment_means = job(nps.nps_segment_means)

# Activity and churn
churn_monthly = job(activity.churn_monthly)
churn_rate = job(activity.churn_rate)
churn_reactivation = job(activity.churn_reactivation)
lifecycle_label = job(activity.lifecycle_label)
mau = job(activity.mau)
mau_approx = job(activity.mau_approx)
dau = job(activity.dau)
new_users_by_day = job(activity.new_users_by_day)
cumulative_users = job(activity.cumulative_users)
completion_rate = job(activity.completion_rate)
segment_totals = job(activity.segment_totals)
method_counts = job(activity.method_counts)
monthly_cohort_retention = job(activity.monthly_cohort_retention)
users_missed_day = job(activity.users_missed_day)
churn_risk = job(risk.churn_risk)

# Device log
error_ratio = job(device_logs.error_ratio)
error_breakdown = job(device_logs.error_breakdown)
retry_avg = job(device_logs.retry_avg)
bluetooth_tries = job(device_logs.bluetooth_tries)
next_action_mode = job(device_logs.next_action_mode)
next_actions_list = job(device_logs.next_actions_list)
error_days = job(device_logs.error_days)
activity_log = job(device_logs.activity_log)

# Referral, programme and messaging engagement
referral_funnel = job(engagement.referral_funnel)
funnel_counts = job(engagement.funnel_counts)
activation_time_stats = job(engagement.activation_time_stats)
activation_median_approx = job(engagement.activation_median_approx)
decision_aid_complete = job(engagement.decision_aid_complete)
message_engagement = job(engagement.message_engagement)
message_rates = job(engagement.message_rates)
program_progress = job(engagement.program_progress)
task_counts_last7 = job(engagement.task_counts_last7)
daily_task_counts = job(engagement.daily_task_counts)
weekly_active_list = job(engagement.weekly_active_list)
weekly_events_by_type = job(engagement.weekly_events_by_type)
onboarding_answers = job(engagement.onboarding_answers)
onboarding_fields = job(engagement.onboarding_fields)
activation_days_rolling = job(activation.activation_days_rolling)
activated_weekly_behaviour = job(engagement.activated_weekly_behaviour)
clinic_report = job(engagement.clinic_report)
patient_report = job(reports.patient_report)

# Likert survey statistics
survey_scale_scores = job(survey.survey_scale_scores)
mahalanobis_outliers = job(survey.mahalanobis_outliers)
corr_matrix = job(survey.corr_matrix)
corr_stars = job(survey.corr_stars)
pairwise_regression = job(survey.pairwise_regression)
ols_table = job(survey.ols_table)
ols_residuals = job(survey.ols_residuals)
mediation_single = job(survey.mediation_single)
mediation_parallel = job(survey.mediation_parallel)
fdr_bh = job(survey.fdr_bh)
qq_points = job(survey.qq_points)
survey_demographics = job(survey.survey_demographics)
value_label_decode = job(survey.value_label_decode)

# Streams (drained to the end of the available input)
event_stream_ingest = stream_jobs.event_stream_ingest
vital_stream_dedup = stream_jobs.vital_stream_dedup
event_stream_daily_counts = stream_jobs.event_stream_daily_counts
inactivity_alerts = stream_jobs.inactivity_alerts
adherence_daily_incremental = stream_jobs.adherence_daily_incremental

# Data quality
events_quality_report = job(quality.events_quality_report)

# Web pages
html_links = job(pages.html_links)
html_class_text = job(pages.html_class_text)
