"""Corrections of the property sales register that can be checked and undone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import blank_to_null
from carelens.plans.property import parcel_addresses, parse_sale_date, recode_vacancy
from carelens.sources.published import DATABASE, Published
from carelens.sources.tables import Tables

CORRECTED = ["property_address", "sale_date", "sold_as_vacant"]
REGISTER, LOG = "property_register", "property_corrections"


def with_corrections(sales: DataFrame) -> DataFrame:
    """``sales`` with a struct ``new`` that holds the corrected columns.

    Addresses are filled from the parcel's other sales, dates become yyyy-MM-dd or
    null, vacancy codes are spelt out.  Corrected rows stay as they are.
    """
    address = blank_to_null("property_address")
    written = F.when(F.col("sale_date").rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_date("sale_date", "yyyy-MM-dd"))
    date = F.date_format(F.coalesce(written, parse_sale_date(F.col("sale_date"))), "yyyy-MM-dd")
    return sales.join(parcel_addresses(sales), "parcel_id", "left").withColumn("new", F.struct(
        F.coalesce(address, F.col("_parcel_address")).alias("property_address"), date.alias("sale_date"),
        recode_vacancy(F.col("sold_as_vacant")).alias("sold_as_vacant"))).drop("_parcel_address")


def changes(corrected: DataFrame) -> DataFrame:
    """One row per value that differs after the corrections."""
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in CORRECTED]
    rows = corrected.select("unique_id", F.inline(F.array(*values)))
    return rows.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def undone(register: DataFrame, log: DataFrame) -> DataFrame:
    """The register with every old value of ``log`` put back."""
    old = log.groupBy("unique_id").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "old_value"))).alias("_old"))
    back = {c: F.when(F.map_contains_key("_old", c), F.col("_old")[c]).otherwise(F.col(c)) for c in CORRECTED}
    return register.join(old, "unique_id", "left").withColumns(back).select(register.columns)


def property_corrections(t: Tables, database: str = DATABASE) -> DataFrame:
    """Publish the register as it is, then the corrected one as its next version with a log of the changes; return the log.

    The version before the corrections stays readable, and ``Published.restore``
    goes back to it.
    """
    store = Published(t.spark, database)
    store.write([(REGISTER, t.property_sales)])
    corrected = with_corrections(t.property_sales)
    register = corrected.withColumns({c: F.col(f"new.{c}") for c in CORRECTED}).select(t.property_sales.columns)
    store.write([(REGISTER, register), (LOG, changes(corrected))])
    return store.read(LOG)
