"""Declared schemas of the input tables.

Reading with a declared schema keeps the plan stable (no inference job),
lets Parquet prune nested fields, and reads zone-less timestamps as UTC
``TimestampType`` values.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ANSWER = _struct(("question_id", S), ("options", T.ArrayType(S)), ("input_text", S))

APP_EVENTS = _struct(
    ("event_id", L), ("tenant", S), ("type", S), ("event_ts", TS), ("received_at", TS),
    ("payload", _struct(
        ("source_id", S), ("client_id", S), ("value", S),
        ("vital", _struct(
            ("vital_id", S), ("vital_type", S), ("measured_at", TS), ("time_zone", S),
            ("source", _struct(("type", S))), ("source_metadata", S))),
        ("form", _struct(("title", S), ("answers", T.ArrayType(ANSWER)))),
        ("message", _struct(("workflow_id", S), ("message_id", S))),
        ("appointment_at", TS),
    )),
)

DEVICE_LOGS = _struct(
    ("log_id", L), ("client_id", S), ("log_ts", TS), ("name", S), ("app_os_type", S),
    ("app_version", S), ("app_os_version", S),
    ("data", _struct(("device_name", S), ("error", S))),
)

PATIENTS = _struct(
    ("patient_id", L), ("source_id", S), ("client_id", S), ("clinic_id", L), ("region", S),
    ("time_zone", S), ("is_test", B), ("created_at", TS),
)

EMPLOYEES = _struct(
    ("employee_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone_number", S),
    ("hire_date", DT), ("job_id", S), ("salary", T.DecimalType(8, 2)),
    ("commission_pct", T.DecimalType(2, 2)), ("manager_id", L), ("department_id", L),
)

DEPARTMENTS = _struct(
    ("department_id", L), ("department_name", S), ("manager_id", L), ("location_id", L),
    ("city", S), ("state_province", S), ("country_id", S), ("country_name", S), ("region_name", S),
)

JOBS = _struct(("job_id", S), ("job_title", S), ("min_salary", I), ("max_salary", I))

TEAMS = _struct(
    ("team_id", L), ("team_long_name", S), ("team_short_name", S), ("country_id", L),
    ("country_name", S), ("league_name", S),
)

MATCHES = _struct(
    ("match_id", L), ("country_id", L), ("season", S), ("stage", I), ("match_date", TS),
    ("home_team_id", L), ("away_team_id", L), ("home_team_goal", I), ("away_team_goal", I),
)

PROPERTY_SALES = _struct(
    ("unique_id", L), ("parcel_id", S), ("land_use", S), ("property_address", S), ("sale_date", S),
    ("sale_price", D), ("legal_reference", S), ("sold_as_vacant", S), ("owner_name", S),
    ("total_value", D),
)

NPS_ACCOUNTS = _struct(("account_id", L), ("account_type", S))
NPS_RESPONSES = _struct(("response_id", L), ("account_id", L), ("dt", S), ("nps_val", I))

# Likert item blocks of the survey: (scale, number of items, highest answer).
SURVEY_SCALES = [
    ("caas", 24, 5), ("pcb", 13, 5), ("scci", 25, 5), ("pp", 10, 7),
    ("cf", 12, 7), ("pcs", 5, 5), ("ti", 6, 5), ("pjfit", 6, 7),
]
SURVEY_ITEM_BLOCKS = ["caas", "pcb", "scci", "pcs", "ti", "pp", "cf", "pjfit"]

SURVEY_RESPONSES = _struct(
    ("respondent_id", L), ("gender", I), ("age", I), ("gpa_code", I), ("coop_exp", I),
    *[(f"{name}_{j}", I)
      for name in SURVEY_ITEM_BLOCKS
      for (scale, k, _top) in SURVEY_SCALES if scale == name
      for j in range(1, k + 1)],
)

PAGES = _struct(("page_id", L), ("url", S), ("html", S))

BY_NAME = {
    "app_events": APP_EVENTS,
    "device_logs": DEVICE_LOGS,
    "patients": PATIENTS,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "jobs": JOBS,
    "teams": TEAMS,
    "matches": MATCHES,
    "property_sales": PROPERTY_SALES,
    "nps_accounts": NPS_ACCOUNTS,
    "nps_responses": NPS_RESPONSES,
    "survey_responses": SURVEY_RESPONSES,
    "pages": PAGES,
}
