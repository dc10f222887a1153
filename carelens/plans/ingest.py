"""Shred the raw app event stream into clean typed tables.

The raw stream is polymorphic: which payload fields exist depends on the
event type, and treatment and settings details arrive as JSON text (the
prescription even as JSON inside JSON).  These plans parse that text with
declared schemas (``from_json``) on the executors, drop exact
re-deliveries, and split rows whose text does not parse into quarantine
frames instead of failing or silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.columns import blank_to_null, care_day, expected_per_day, utc_month_start, valid_json
from carelens.operators.relational import earliest_per_key, latest_per_key
from carelens.sources.tables import Tables

TREATMENT = "capd-treatment-recorded"
SETTINGS = "sharesource-patient-settings-configured"
VITAL = "vital-recorded"

MALFORMED = "_malformed"
_PARSE = {"columnNameOfCorruptRecord": MALFORMED, "mode": "PERMISSIVE"}

_S = T.StringType()


def _json_schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields]
                        + [T.StructField(MALFORMED, _S, True)])


TREATMENT_JSON = _json_schema(
    ("patientId", _S), ("treatmentId", _S), ("treatmentTime", _S), ("patientRegion", _S),
    ("patientTimeZone", _S), ("deviceSoftwareVersion", _S))

SETTINGS_JSON = _json_schema(
    ("patientRegion", _S), ("patientTimeZone", _S), ("storeDataString", _S))

_ORDER = T.StructType([T.StructField("collectionOrder", _S, True)])
PRESCRIPTION_JSON = _json_schema(
    ("prescription", T.StructType([T.StructField("patientSettings", T.StructType([
        T.StructField("dayOfTheWeek", _S, True),
        T.StructField("BPCollectionOrder", _S, True),
        T.StructField("pulse", _ORDER, True),
        T.StructField("glucose", _ORDER, True),
        T.StructField("temperature", _ORDER, True),
        T.StructField("weight", _ORDER, True),
        T.StructField("urineOutput", T.BooleanType(), True),
    ]), True)])))

# Vital types in the order the adherence tables list their measures,
# with the short column suffix each measure uses.
MEASURES = [
    ("bloodPressure", "bp"),
    ("pulse", "pulse"),
    ("bloodGlucose", "glucose"),
    ("temperature", "temperature"),
    ("weight", "weight"),
]


def _parsed(text, schema) -> F.Column:
    return F.from_json(text, schema, _PARSE)


def _parses(parsed: F.Column, text) -> F.Column:
    return F.coalesce(valid_json(text), F.lit(False)) & parsed.isNotNull() & parsed[MALFORMED].isNull()


def active_patients(t: Tables) -> DataFrame:
    """Enrolled patients that are not test accounts."""
    return t.derived("active_patients", lambda: t.patients.filter(F.col("is_test") == F.lit(False)))


def typed_events(t: Tables, types: list[str], *fields: tuple[str, F.Column]) -> DataFrame:
    """Distinct events of some types, projected to atomic columns.

    Re-deliveries are exact copies, so ``distinct`` over the projection
    equals deduplication by event_id and runs as a hash aggregate with a
    map-side partial step.
    """
    ev = t.app_events.filter(F.col("type").isin(types))
    cols = [F.col("event_id"), F.col("type"), F.col("event_ts")] + [c.alias(n) for n, c in fields]
    return ev.select(*cols).distinct()


# --------------------------------------------------------------------------- treatments

def _treatment_rows(t: Tables) -> DataFrame:
    def build():
        # Parsed before copies are dropped, so only typed fields and broken text are shuffled.
        ev = t.app_events.filter(F.col("type") == TREATMENT).select(
            "event_id", "event_ts", "payload.source_id", "payload.value",
            _parsed(F.col("payload.value"), TREATMENT_JSON).alias("j"))
        ev = ev.withColumn("ok", _parses(F.col("j"), "value"))
        return ev.withColumn("value", F.when(~F.col("ok"), F.col("value"))).distinct()
    return t.derived("treatment_rows", build)


def treatment_quarantine(t: Tables) -> DataFrame:
    """Treatment events whose JSON text does not parse."""
    return (_treatment_rows(t).filter(~F.col("ok"))
            .select("event_id", "event_ts", "source_id", "value"))


def treatment_sessions(t: Tables) -> DataFrame:
    """One session row per treatment id: the latest event that carries it."""
    def build():
        rows = _treatment_rows(t).filter(F.col("ok")).select(
            F.col("j.treatmentId").alias("treatment_id"),
            "source_id",
            F.try_to_timestamp(F.col("j.treatmentTime"),
                               F.lit("yyyy-MM-dd'T'HH:mm:ss")).alias("treatment_time"),
            F.col("j.patientRegion").alias("region"),
            F.col("j.patientTimeZone").alias("time_zone"),
            F.col("j.deviceSoftwareVersion").alias("software_version"),
            "event_ts", "event_id",
        ).filter(F.col("treatment_id").isNotNull() & (F.col("treatment_id") != ""))
        return latest_per_key(rows, ["treatment_id"], "event_ts", "event_id").drop("event_id")
    return t.derived("treatment_sessions", build)


# --------------------------------------------------------------------------- prescriptions

def _settings_rows(t: Tables) -> DataFrame:
    def build():
        ev = t.app_events.filter((F.col("type") == SETTINGS) & F.col("payload.source_id").isNotNull()).select(
            "event_id", "event_ts", "payload.source_id", "payload.value",
            _parsed(F.col("payload.value"), SETTINGS_JSON).alias("o"))
        inner = ev.withColumn("store", F.col("o.storeDataString")).withColumn(
            "i", _parsed(F.col("store"), PRESCRIPTION_JSON))
        ok = _parses(F.col("o"), "value") & _parses(F.col("i"), "store")
        return inner.withColumn("ok", ok).select(
            "event_id", "event_ts", "source_id", "ok", F.when(~F.col("ok"), F.col("value")).alias("value"),
            F.col("o.patientRegion").alias("region"), F.col("o.patientTimeZone").alias("time_zone"),
            F.col("i.prescription.patientSettings").alias("settings")).distinct()
    return t.derived("settings_rows", build)


def settings_quarantine(t: Tables) -> DataFrame:
    """Settings events whose outer or inner JSON text does not parse."""
    return (_settings_rows(t).filter(~F.col("ok"))
            .select("event_id", "event_ts", "source_id", "value"))


def prescription_settings(t: Tables) -> DataFrame:
    """One row per settings event with the collection order of each measure."""
    def build():
        ps = "settings"
        return _settings_rows(t).filter(F.col("ok")).select(
            "event_id", "source_id", "event_ts", "region", "time_zone",
            F.col(f"{ps}.dayOfTheWeek").alias("day_of_week"),
            F.col(f"{ps}.BPCollectionOrder").alias("bp_order"),
            F.col(f"{ps}.pulse.collectionOrder").alias("pulse_order"),
            F.col(f"{ps}.glucose.collectionOrder").alias("glucose_order"),
            F.col(f"{ps}.temperature.collectionOrder").alias("temperature_order"),
            F.col(f"{ps}.weight.collectionOrder").alias("weight_order"),
            F.col(f"{ps}.urineOutput").alias("urine_output"),
        )
    return t.derived("prescription_settings", build)


def current_prescription(t: Tables) -> DataFrame:
    """Latest valid prescription per device with readings expected per day."""
    def build():
        latest = latest_per_key(prescription_settings(t), ["source_id"], "event_ts", "event_id")
        return latest.select(
            "source_id",
            F.col("event_ts").alias("settings_ts"),
            expected_per_day("bp_order").alias("sup_blood_pressure"),
            expected_per_day("pulse_order").alias("sup_pulse"),
            expected_per_day("glucose_order").alias("sup_blood_glucose"),
            expected_per_day("temperature_order").alias("sup_temperature"),
            expected_per_day("weight_order").alias("sup_weight"),
        )
    return t.derived("current_prescription", build)


# --------------------------------------------------------------------------- device log

def device_log_clean(t: Tables) -> DataFrame:
    """Device connection log of real patients with normalised OS and error fields."""
    def build():
        logs = t.device_logs.select(
            "log_id", "client_id", "log_ts", "name",
            F.upper(F.trim(F.col("app_os_type"))).alias("os_type"),
            "app_version", "app_os_version",
            blank_to_null(F.col("data.device_name")).alias("device_name"),
            F.col("data.error").alias("error"),
        ).distinct()
        people = active_patients(t).select("client_id", "source_id")
        return logs.join(people, "client_id", "inner").select(
            "log_id", "source_id", "log_ts", "name", "os_type", "app_version",
            "app_os_version", "device_name", "error")
    return t.derived("device_log_clean", build)


# --------------------------------------------------------------------------- vitals

def vital_rows(t: Tables, *extra: str) -> DataFrame:
    """Vital readings as flat rows, re-delivered copies included.

    Each use picks one row per reading or patient, so copies need no shuffle of
    their own.  ``extra`` names further fields of the vital record to carry along.
    """
    return t.derived(f"vital_rows:{extra}", lambda: t.app_events.filter(F.col("type") == VITAL).select(
        "event_id", "event_ts", "received_at", "payload.source_id", "payload.vital.vital_id", "payload.vital.vital_type",
        "payload.vital.time_zone", F.col("payload.vital.source.type").alias("entry_method"),
        *[f"payload.vital.{name}" for name in extra]))


def patient_time_zone(t: Tables) -> DataFrame:
    """Time zone per real patient: the register's, else the latest vital's."""
    def build():
        people = active_patients(t).select("source_id", "client_id", blank_to_null("time_zone").alias("own_zone"))
        # Only patients without a registered zone are looked up in the readings.
        unknown = people.filter(F.col("own_zone").isNull()).select("source_id")
        zoned = vital_rows(t).filter(F.col("time_zone").isNotNull()).select(
            "source_id", "event_ts", "event_id", F.col("time_zone").alias("vital_zone")).join(unknown, "source_id", "left_semi")
        from_vitals = latest_per_key(zoned, ["source_id"], "event_ts", "event_id").select("source_id", "vital_zone")
        return people.join(from_vitals, "source_id", "left").select(
            "source_id", "client_id", F.coalesce("own_zone", "vital_zone").alias("time_zone"))
    return t.derived("patient_time_zone", build)


def known_zone(t: Tables, column: str) -> F.Column:
    """The zone name, or null for one that Spark can't convert to."""
    names = [str(z) for z in t.spark._jvm.java.time.ZoneId.getAvailableZoneIds()]
    zone = F.col(column)
    return F.when(zone.isin(names) | zone.rlike(r"^[+-](0\d|1[0-7]):[0-5]\d$"), zone)


def first_copies(t: Tables, people: DataFrame, *extra: str) -> DataFrame:
    """The earliest copy of each reading of ``people``, with their columns."""
    # Patients first: a copy sent under an unknown device must not win.
    own = vital_rows(t, *extra).drop("time_zone").filter(F.col("vital_id").isNotNull()).join(people, "source_id")
    return earliest_per_key(own, ["vital_id"], "received_at", "event_id")


def local_day(t: Tables) -> DataFrame:
    """Each distinct reading of a real patient with its local time and care day."""
    def build():
        zones = patient_time_zone(t).select("source_id", known_zone(t, "time_zone").alias("zone"))
        local_ts = F.from_utc_timestamp(F.col("event_ts"), F.col("zone"))
        return first_copies(t, zones).select(
            "vital_id", "source_id", "vital_type", "entry_method", "event_ts",
            local_ts.alias("local_ts"),
            care_day(local_ts).alias("care_day"),
        )
    return t.derived("local_day", build)


def session_vitals(t: Tables) -> DataFrame:
    """Per treatment session, the latest same-day reading of each vital type."""
    def build():
        sessions = treatment_sessions(t).filter(F.col("treatment_time").isNotNull()).select(
            "treatment_id", "source_id", F.to_date("treatment_time").alias("session_day"))
        readings = local_day(t).filter(F.col("care_day").isNotNull()).select(
            "source_id", F.col("care_day").alias("session_day"), "vital_type", "vital_id",
            "event_ts")
        # The latest reading of a patient's day is the same for all sessions of that day.
        last = latest_per_key(readings, ["source_id", "session_day", "vital_type"], "event_ts", "vital_id")
        latest = sessions.join(last, ["source_id", "session_day"], "inner")
        supposed = supposed_long(t)
        return latest.join(supposed, ["source_id", "vital_type"], "left").select(
            "treatment_id", "source_id", "session_day", "vital_type", "vital_id", "event_ts",
            "supposed")
    return t.derived("session_vitals", build)


def supposed_long(t: Tables) -> DataFrame:
    """Expected readings per day as rows (source_id, vital_type, supposed)."""
    cp = current_prescription(t)
    pairs = ", ".join(f"'{vt}', sup_{name}" for vt, name in [
        ("bloodPressure", "blood_pressure"), ("pulse", "pulse"), ("bloodGlucose", "blood_glucose"),
        ("temperature", "temperature"), ("weight", "weight")])
    return cp.select("source_id", F.expr(f"stack(5, {pairs}) AS (vital_type, supposed)"))


# --------------------------------------------------------------------------- reading metadata

METADATA_KEYS = {"device": "treatmentDevice", "region": "patientRegion"}


def _reading_metadata(t: Tables) -> DataFrame:
    """Readings with their metadata record as a map, null where it is no JSON object."""
    return t.derived("reading_metadata", lambda: first_copies(t, active_patients(t).select("source_id"), "source_metadata").select(
        "vital_id", "source_id", "event_ts", F.col("source_metadata").alias("metadata"),
        F.from_json("source_metadata", "map<string,string>").alias("record")))


def _complete() -> F.Column:
    keys = [F.map_contains_key("record", key) for key in METADATA_KEYS.values()]
    return F.coalesce(keys[0] & keys[1], F.lit(False))


def treatment_device_use(t: Tables) -> DataFrame:
    """Readings and patients per UTC month, treatment device and region, as the metadata names them.

    A reading whose metadata lacks a key or does not parse is left out here and
    listed by ``skipped_metadata``.
    """
    rows = _reading_metadata(t).filter(_complete()).select(
        "source_id", utc_month_start("event_ts").alias("month"),
        *[F.col("record")[key].alias(name) for name, key in METADATA_KEYS.items()])
    per_patient = rows.groupBy("month", "device", "region", "source_id").agg(F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("month", "device", "region").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("patients"))


def skipped_metadata(t: Tables) -> DataFrame:
    """Readings without a usable metadata record."""
    return _reading_metadata(t).filter(~_complete()).select("vital_id", "metadata")
