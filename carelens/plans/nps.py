"""Score survey (net promoter) categories, crosstabs and segment means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.sources import schemas
from carelens.sources.tables import Tables

# Score categories with right-closed bins (0, 6], (6, 8], (8, 10]; a score of
# 0 falls outside every bin.
CATEGORIES = [("detractors", 1, 6), ("passives", 7, 8), ("promoters", 9, 10)]
DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy"]


def response_year(dt: F.Column) -> F.Column:
    text = F.trim(dt)
    parsed = F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])
    return F.year(parsed).cast("int")


def score_category(score: F.Column) -> F.Column:
    out = None
    for name, low, high in CATEGORIES:
        cond = score.between(low, high)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def nps_categories(t: Tables) -> DataFrame:
    def build():
        r = t.nps_responses.join(t.nps_accounts, "account_id", "inner")
        return r.select("response_id", "account_id", "account_type",
                        response_year(F.col("dt")).alias("year"), "nps_val",
                        score_category(F.col("nps_val")).alias("category"))
    return t.derived("nps_categories", build)


def nps_crosstab_counts(t: Tables) -> DataFrame:
    def build():
        rows = nps_categories(t).filter(F.col("year").isNotNull() & F.col("account_type").isNotNull()
                                        & F.col("category").isNotNull())
        counts = rows.groupBy("year", "account_type", "category").agg(
            F.count(F.lit(1)).alias("responses"))
        cells = (counts.select("year", "account_type").distinct()
                 .withColumn("category", F.explode(F.array(*[F.lit(c) for c, _, _ in CATEGORIES]))))
        return cells.join(counts, ["year", "account_type", "category"], "left").select(
            "year", "account_type", "category",
            F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"))
    return t.derived("nps_crosstab_counts", build)


def nps_crosstab_props(t: Tables) -> DataFrame:
    c = nps_crosstab_counts(t)
    total = F.sum("responses").over(Window.partitionBy("year", "account_type"))
    return c.select("year", "account_type", "category", F.try_divide("responses", total).alias("share"))


def nps_segment_means(t: Tables) -> DataFrame:
    rows = nps_categories(t).filter(F.col("year").isNotNull() & F.col("account_type").isNotNull())
    cat = F.col("category")
    return rows.groupBy("year", "account_type").agg(
        F.count("nps_val").alias("responses"),
        F.avg("nps_val").alias("mean_score"),
        F.try_divide(F.lit(100.0) * (F.count(F.when(cat == "promoters", 1)) - F.count(F.when(cat == "detractors", 1))),
                     F.count(cat)).alias("nps"))


# Null is an unquoted and empty text a quoted empty field; quotes are doubled.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


EMPTY_TEXT = "\ue000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header line that names the columns of ``schema`` in order.

    Spark would read empty text as null, so it passes through a private-use character.
    """
    rows = spark.read.options(**CSV_FORMAT, multiLine=True, enforceSchema=False, emptyValue=EMPTY_TEXT).schema(schema).csv(path)
    return rows.replace(EMPTY_TEXT, "")


def nps_from_csv(spark: SparkSession, responses: str, accounts: str) -> DataFrame:
    """Responses of known accounts with the account's type, from CSV files of the two tables."""
    answers = read_csv(spark, responses, schemas.NPS_RESPONSES)
    return answers.join(read_csv(spark, accounts, schemas.NPS_ACCOUNTS), "account_id").select(
        "response_id", "account_id", "account_type", "dt", "nps_val")
