"""Totals over everything below each node of a hierarchy of any depth.

Instead of one join per level, every node looks up its ancestor 1, 2, 4, 8 ...
steps above and hands it what it has gathered so far.  A chain of a million levels
takes twenty rounds, and no list of all ancestors is ever written.  Rounds are
written to the checkpoint folder, which keeps each plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.streaming.storage import shared_root


def _kept(frame: DataFrame) -> DataFrame:
    shared_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def ring_members(links: DataFrame) -> DataFrame:
    """The ``id`` of all nodes of ``links`` (id, up) that are their own ancestor.

    The ancestors reached by ever longer steps become fewer until none is left, or
    only the members of rings, which no step leaves.
    """
    links, before = links.where("up IS NOT NULL"), None
    while True:
        reached = _kept(links.select(F.col("up").alias("id")).distinct())
        count = reached.count()
        if count in (0, before):
            return reached
        before = count
        above = links.select(F.col("id").alias("up"), F.col("up").alias("next"))
        links = _kept(links.join(above, "up").select("id", F.col("next").alias("up")))


def gathered(nodes: DataFrame) -> DataFrame:
    """``nodes`` (id, up, n, amount) of a forest with sums over each node and all below it, and ``levels`` below it."""
    state, step = _kept(nodes.withColumn("levels", F.lit(0).cast("long"))), 1
    while not state.where("up IS NOT NULL").isEmpty():
        given = state.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(
            F.sum("n").alias("_n"), F.sum("amount").alias("_amount"), F.max(F.col("levels") + step).alias("_levels"))
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"))
        state = _kept(state.join(above, "up", "left").join(given, "id", "left").select(
            "id", F.col("next").alias("up"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
            (F.col("amount") + F.coalesce("_amount", F.lit(0))).cast(nodes.schema["amount"].dataType).alias("amount"),
            F.greatest("levels", "_levels").alias("levels")))
        step *= 2
    return state.drop("up")


def _places(ring: DataFrame) -> DataFrame:
    """For the members ``id``, ``up`` of rings: the smallest id of the ring, and the steps up to it."""
    state, before = _kept(ring.withColumn("low", F.least("id", "up"))), None
    while True:
        total = state.agg(F.sum(F.col("low").cast("decimal(38,0)"))).first()[0]
        if total == before:
            break
        before = total
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("low").alias("far"))
        state = _kept(state.join(above, "up").select("id", F.col("next").alias("up"), F.least("low", "far").alias("low")))
    steps = ring.join(state.select("id", "low"), "id").select(
        "id", "low", F.when(F.col("id") != F.col("low"), F.col("up")).alias("up"), (F.col("id") != F.col("low")).cast("long").alias("place"))
    while not steps.where("up IS NOT NULL").isEmpty():
        above = steps.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("place").alias("rest"))
        steps = _kept(steps.join(above, "up", "left").select(
            "id", "low", F.col("next").alias("up"), (F.col("place") + F.coalesce("rest", F.lit(0))).alias("place")))
    return steps.drop("up")


def totals_below(nodes: DataFrame) -> DataFrame:
    """For ``nodes`` (id, up, amount): ``below`` (their number), ``levels`` and ``amount`` of all nodes below each.

    A node is below all its ancestors.  An ``up`` that is no node ends the chain.
    In a ring each member is below every other one, but not below itself.
    """
    ids = nodes.select(F.col("id").alias("up"), F.lit(True).alias("_known"))
    links = _kept(nodes.join(ids, "up", "left").select("id", F.when(F.col("_known"), F.col("up")).alias("up"), "amount"))
    ring = ring_members(links.select("id", "up")).withColumn("in_ring", F.lit(True))
    marked = links.join(ring, "id", "left")
    tree = gathered(marked.select("id", F.when(F.col("in_ring").isNull(), F.col("up")).alias("up"), F.lit(1).cast("long").alias("n"), "amount"))
    own = links.select("id", F.col("amount").alias("own"))
    plain = tree.join(ring, "id", "left_anti").join(own, "id")
    out = plain.select("id", (F.col("n") - 1).alias("below"), "levels", (F.col("amount") - F.col("own")).alias("amount"))
    if ring.isEmpty():
        return out
    # The members of a ring share what is below all of them; the way round decides the levels.
    members = tree.join(_places(links.select("id", "up").join(ring.select("id"), "id")), "id").join(own, "id")
    whole = Window.partitionBy("low")
    later = whole.orderBy("place").rowsBetween(1, Window.unboundedFollowing)
    earlier = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    depth = F.col("place") + F.col("levels")
    levels = F.greatest("levels", F.max(depth).over(later) - F.col("place"), F.max(depth).over(earlier) + F.count("id").over(whole) - F.col("place"))
    return out.unionByName(members.select(
        "id", (F.sum("n").over(whole) - 1).alias("below"), levels.alias("levels"), (F.sum("amount").over(whole) - F.col("own")).alias("amount")))
