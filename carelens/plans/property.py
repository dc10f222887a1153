"""Cleaning of the property sales register.

The original cleaning ran in-place UPDATEs; here each step is a column
expression and the cleaned register is written to a new table, leaving the
raw one unchanged.  Filling a missing address from another sale of the same
parcel is a per-parcel aggregate joined back, not a self join of all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import blank_to_null
from carelens.sources.tables import Tables

# Columns that identify a repeated sale.
SALE_KEYS = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]

# Vacancy flag codes and their uniform spelling; other values stay as they are.
VACANCY_CODES = {"Y": "Yes", "N": "No"}


def recode_vacancy(c: F.Column) -> F.Column:
    out = None
    for code, label in VACANCY_CODES.items():
        out = (F.when(c == F.lit(code), F.lit(label)) if out is None
               else out.when(c == F.lit(code), F.lit(label)))
    return out.otherwise(c)


def parse_sale_date(c: F.Column) -> F.Column:
    """'Month d, yyyy' with stray spaces or a missing space after the comma."""
    text = F.regexp_replace(F.trim(c), r"\s+", " ")
    text = F.regexp_replace(text, r"\s*,\s*", ", ")
    return F.try_to_date(text, "MMMM d, yyyy")


def _before_comma(c: F.Column) -> F.Column:
    return F.trim(F.split(c, ",", 2).getItem(0))


def _after_comma(c: F.Column) -> F.Column:
    return F.trim(F.get(F.split(c, ",", 2), 1))


def _ranked_sales(t: Tables) -> DataFrame:
    w = Window.partitionBy(*SALE_KEYS).orderBy("unique_id")
    return t.property_sales.withColumn("_dup_rank", F.row_number().over(w)).withColumn(
        "_kept", F.min("unique_id").over(Window.partitionBy(*SALE_KEYS)))


def property_duplicates(t: Tables) -> DataFrame:
    return (_ranked_sales(t).filter(F.col("_dup_rank") > 1)
            .select("unique_id", F.col("_kept").alias("kept_unique_id"),
                    F.col("_dup_rank").cast("int").alias("dup_rank")))


def parcel_addresses(sales: DataFrame) -> DataFrame:
    """The address of each parcel's first sale that has one."""
    sales = sales.withColumn("_address", blank_to_null(F.col("property_address")))
    return (sales.filter(F.col("_address").isNotNull())
            .groupBy("parcel_id")
            .agg(F.min_by("_address", "unique_id").alias("_parcel_address")))


def property_clean(t: Tables) -> DataFrame:
    sales = t.property_sales.withColumn("_address", blank_to_null(F.col("property_address")))
    known = parcel_addresses(t.property_sales)
    kept = (sales.withColumn("_dup_rank", F.row_number().over(
                Window.partitionBy(*SALE_KEYS).orderBy("unique_id")))
            .filter(F.col("_dup_rank") == 1))
    filled = kept.join(known, "parcel_id", "left").withColumn(
        "_address", F.coalesce(F.col("_address"), F.col("_parcel_address")))
    owner = F.col("owner_name")
    return filled.select(
        "unique_id", "parcel_id", "land_use",
        _before_comma(F.col("_address")).alias("street"),
        _after_comma(F.col("_address")).alias("town"),
        parse_sale_date(F.col("sale_date")).alias("sale_date"),
        "sale_price", "legal_reference",
        recode_vacancy(F.col("sold_as_vacant")).alias("sold_as_vacant"),
        _before_comma(owner).alias("owner_last"),
        _after_comma(owner).alias("owner_first"),
        "total_value")


def vacancy_value_counts(t: Tables) -> DataFrame:
    s = t.property_sales.filter(F.col("sold_as_vacant").isNotNull())
    return (s.groupBy(F.col("sold_as_vacant").alias("raw_value")).count()
             .select("raw_value", recode_vacancy(F.col("raw_value")).alias("recoded"),
                     F.col("count").alias("rows"))
             .orderBy(F.desc("rows"), "raw_value"))


def null_profile(t: Tables, table: str = "property_sales") -> DataFrame:
    """Nulls and empty strings per top-level column, in one aggregate pass."""
    df = t.read(table)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
        if f.dataType.typeName() == "string":
            aggs.append(F.count(F.when(F.col(f.name) == "", 1)).alias(f"e_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e_{f.name}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', `n_{f.name}`, `e_{f.name}`" for f in df.schema.fields)
    long = wide.select("_rows", F.expr(
        f"stack({len(df.schema.fields)}, {stack}) AS (column_name, nulls, empty_strings)"))
    return long.select("column_name", F.col("nulls").cast("bigint"),
                       F.col("empty_strings").cast("bigint"), F.col("_rows").alias("rows"),
                       F.try_divide("nulls", "_rows").alias("null_share"))
