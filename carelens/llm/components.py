"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b``: every linked ``id`` with ``root``, the smallest id it is connected to.

    In each round an id learns the smallest root among its neighbours and also
    hands it to its own root, so whole groups move at once.  Then every id takes
    its root's root.  A chain of links thus takes few rounds, whatever its
    length.  Rounds are written to the shared folder, which keeps the plan short.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        told = labels.join(near, "id").select("root", F.inline(F.array(
            F.struct("id", F.least("root", "near").alias("low"), F.col("root").alias("old")),
            F.struct(F.col("root").alias("id"), F.col("near").alias("low"), F.lit(None).cast("long").alias("old")))))
        lowest = told.groupBy("id").agg(F.min("low").alias("root"), F.max("old").alias("old"))
        jump = lowest.select(F.col("id").alias("root"), F.col("root").alias("next"))
        step = saved(lowest.join(jump, "root").select("id", "old", F.least("root", "next").alias("root")), "roots")
        labels = step.select("id", "root")
        if step.where("root <> old").isEmpty():
            return labels


def joined_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` of earlier links after ``links`` were added: only the groups that these join are walked again."""
    of_a, of_b = (roots.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab")
    ends = links.select("a", "b").join(of_a, "a", "left").join(of_b, "b", "left").select(
        "a", "b", F.coalesce("root_a", "a").alias("root_a"), F.coalesce("root_b", "b").alias("root_b"))
    ends = saved(ends, "new_links")
    moved = components(ends.where("root_a <> root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    fresh = ends.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.col("root_a").alias("root")),
                                         F.struct(F.col("b").alias("id"), F.col("root_b").alias("root"))))).distinct()
    every = roots.select("id", "root").union(fresh).distinct()
    moved = moved.select(F.col("id").alias("root"), F.col("root").alias("now"))
    return saved(every.join(moved, "root", "left").select("id", F.coalesce("now", "root").alias("root")), "roots")
