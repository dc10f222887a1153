"""Days from referral to activation for any period, from stored monthly summaries.

A summary is a quantile sketch: it holds a sample of bounded size from which any
quantile can be read within a small error, and sketches of several months merge
into one.  Reports on a new period thus never read the events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.plans.engagement import referral_funnel
from carelens.sources.published import DATABASE, Published
from carelens.sources.tables import Tables

SKETCH_SIZE = 4096  # keeps the rank error near 0.1 %, and up to so many values exact
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def activation_summaries(t: Tables) -> DataFrame:
    """Per clinic and month of referral: how many patients were activated and a sketch of the days it took."""
    days = referral_funnel(t).filter(F.col("referral_to_activation_days").isNotNull())
    return days.groupBy("clinic_id", F.trunc("referral_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_bigint(F.col("referral_to_activation_days").cast("bigint"), F.lit(SKETCH_SIZE)).alias("days"))


def rolling_activation_days(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Quartiles per clinic over each month that has a summary and the ``months - 1`` before it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    reached = summaries.select("clinic_id", "month", "n", "days", ahead).withColumn("month", F.add_months("month", F.col("ahead")).cast("date"))
    merged = reached.groupBy("clinic_id", "month").agg(
        F.min("ahead").alias("nearest"), F.sum("n").alias("n"), F.kll_merge_agg_bigint("days", F.lit(SKETCH_SIZE)).alias("days"))
    return merged.filter("nearest = 0").select("clinic_id", "month", "n", *[
        F.kll_sketch_get_quantile_bigint("days", F.lit(q)).cast("int").alias(name) for name, q in QUARTILES.items()])


def activation_days_rolling(t: Tables, months: int = 12, database: str = DATABASE) -> DataFrame:
    """Store the monthly summaries in ``database`` and answer from them alone."""
    store = Published(t.spark, database)
    store.write([("activation_summaries", activation_summaries(t))])
    return rolling_activation_days(store.read("activation_summaries"), months)
