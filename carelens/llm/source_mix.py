"""Mix sources to target weights by repeating documents.

Words are summed per source, each source gets a target, and the target over the
size is its repetition rate.  A document is emitted floor(rate) times, and once
more with a probability equal to the fraction.  That draw is a hash of the
document's id, so reruns agree and no document depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelens.llm.store import input_table, saved

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SEED = 20


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets for ``source`` and ``source_size``: source, source_size, target, rate.

    Sources by name, null last, weigh 1, 2, 3 and so on again.  They share the
    sum of all sizes by weight, but none gets more than three times its size;
    what a source can't take goes to the others by weight.  That is one common
    level per unit of weight, found in a running sum over the sources ordered
    by the level at which they are full.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS) + 1).cast("int"))
    full = MOST_REPEATS * F.col("source_size")
    by_level = W.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    # With all earlier sources full, the level is what remains over the weights that remain.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("full_at", full / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least(full.cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.lit(0.0))))
        .select("source", "source_size", "target",
                F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")))


def copies_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: ``row`` (the input columns), size, source_size, target and copies.

    Rows with equal ids share one draw; rows without an id draw by their text.  An empty table gives no rows.
    """
    own = F.col(f"`{id_col}`")
    own = F.when(own.isNull(), F.xxhash64(F.col(f"`{text_col}`"))).otherwise(own)
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                        F.xxhash64(own, F.lit(SEED)).alias("seed"), F.col(f"`{source_col}`").alias("source"),
                        word_count(F.col(f"`{text_col}`")).alias("size"))
    # Read back from a table, the targets have a known size: Spark sends a small
    # one to every task and joins a large one by shuffle.
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "source_targets")
    draw = F.pmod("seed", F.lit(1 << 52)) / float(1 << 52)
    whole = F.floor("rate")
    mixed = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return mixed.select("row", "size", "source_size", "target",
                        (whole + (draw < F.col("rate") - whole).cast("long")).alias("copies"))


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = input_table(spark, path, "documents").select("doc_id", "source", "text")
    return copies_of(docs).select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def emit_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    return (copies_of(docs).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))
