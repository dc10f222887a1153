"""A manifest that proves which documents a dataset holds, as a tree of hashes.

Every document is a leaf.  Runs of three nodes are hashed into one until a source
has a single hash, and the sources' hashes are joined in the same way.  A
document's siblings on the way up prove that it belongs to the root.

The trees are built by many small builders.  Each takes an aligned run of nodes
and appends to a log every node it completes, so a parent follows its children.
A node's place in the log follows from the sizes of the subtrees before it, hence
siblings are read from the log by their number, without searching.  The builders'
own roots are the leaves of the next tier, so no task sees more than one run,
however large a source is.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelens.llm.store import saved

FAN = 3
LEVELS = 6  # levels that one builder completes: up to 729 nodes
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: list[Column]) -> Column:
    """The hash of a row's values, each with its length, so that no two rows read alike."""
    def framed(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(framed, fields)), 256))


def joined(nodes: list[bytes]) -> bytes:
    return sha256("".join(n.hex() for n in nodes).encode()).digest()


def completed(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes of a tree over ``leaves`` in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(levels):
            if len(waiting[level]) < FAN and i < len(leaves):
                break
            node = joined(waiting[level])
            waiting[level] = []
            waiting[level + 1].append(node)
            log.append(node)
    return log


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """The place of a node in the log of a tree with so many leaves and levels.

    Before it lie all nodes below it and to its left, and those above that were
    complete before its own first leaf.
    """
    end = min((index + 1) * FAN ** level, leaves)
    within = sum(-(-end // FAN ** j) for j in range(level + 1))
    return within - 1 + sum(index // FAN ** (j - level) for j in range(level + 1, levels + 1))


def path_from(log: bytes, leaf: int, leaves: int, levels: int) -> bytes:
    """The siblings of a leaf and of its parents: per level a byte with their number and the node's own place, then they."""
    out = []
    for level in range(levels):
        index = leaf // FAN ** level
        first, count = index - index % FAN, -(-leaves // FAN ** level)
        run = [i for i in range(first, min(first + FAN, count)) if i != index]
        out.append(bytes([len(run) * FAN + index % FAN]))
        for i in run:
            at = position(level, i, leaves, levels) * DIGEST
            out.append(log[at:at + DIGEST])
    return b"".join(out)


def steps(path: bytes) -> list[tuple[int, list[bytes]]]:
    """Own place and siblings, level by level."""
    out, at = [], 0
    while at < len(path):
        count, place = divmod(path[at], FAN)
        out.append((place, [path[at + 1 + i * DIGEST:at + 1 + (i + 1) * DIGEST] for i in range(count)]))
        at += 1 + count * DIGEST
    return out


def folded(leaf: bytes, path: bytes) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for place, siblings in steps(path):
        leaf = joined([*siblings[:place], leaf, *siblings[place:]])
    return leaf


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` saved with ``place``, their number within ``tree`` by ``order``, and the tree's ``height``.

    Rows are sorted in ranges and numbered within each, so a large tree is
    spread over many tasks.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = saved(ranges.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    parts = ranges.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    tree = W.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(W.unboundedPreceding, -1))
    total = F.sum("_n").over(tree)
    height = sum((total > FAN ** k).cast("int") for k in range(39))
    parts = parts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), height.alias("height"))
    return ranges.join(parts, ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


TIER = "tree string, block long, height int, leaves int, levels int, digest binary, log binary"


def logs_of(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The builders' logs for all trees over ``nodes`` (tree, height, place, digest), tier by tier."""
    def builder(tier: int):
        def build(table: pa.Table) -> pa.Table:
            table = table.sort_by("place")
            row = table.slice(0, 1).to_pylist()[0]
            rising = min(levels, row["height"] - tier * levels)
            log = completed(table["digest"].to_pylist(), rising)
            return pa.Table.from_pylist([{
                "tree": row["tree"], "block": row["place"] // FAN ** levels, "height": row["height"], "leaves": len(table),
                "levels": rising, "digest": log[-1], "log": b"".join(log)}], _TIER)
        return build

    tallest = nodes.agg(F.max("height")).first()[0] or 0
    tiers: list[DataFrame] = []
    for tier in range(max(1, -(-tallest // levels))):
        if tier:
            nodes = tiers[-1].where(F.col("height") > tier * levels).withColumnRenamed("block", "place")
        blocks = nodes.select("tree", "height", "place", "digest").groupBy("tree", _block(levels))
        tiers.append(saved(blocks.applyInArrow(builder(tier), TIER), "manifest_log"))
    return tiers


_TIER = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("height", pa.int32()), ("leaves", pa.int32()),
                   ("levels", pa.int32()), ("digest", pa.binary()), ("log", pa.binary())])


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / F.lit(FAN ** levels)).alias("block")


def _lowest_tier(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The logs of the lowest tier, each with the ``path`` from its own root up, and the tree's ``subroot``.

    ``above`` holds tree, subroot and the path that goes on from there.
    """
    def climb(children: pa.Table, parent: pa.Table) -> pa.Table:
        if not len(children):  # a tree that ends here
            return _PATHS.empty_table()
        up = parent.to_pylist()[0]
        places = children["place"].to_pylist()
        paths = [path_from(up["log"], p % FAN ** levels, up["leaves"], up["levels"]) + up["path"] for p in places]
        return pa.table([children["tree"], children["place"], [up["subroot"]] * len(places), paths], _PATHS)

    found = None
    for tier in reversed(range(len(tiers))):
        logs = tiers[tier]
        ended = logs.where(F.col("height") <= (tier + 1) * levels).select("tree", "block").join(above, "tree")
        if found is None:
            paths = ended
        else:
            children = logs.where(F.col("height") > (tier + 1) * levels).select("tree", F.col("block").alias("place"))
            climbed = children.groupBy("tree", _block(levels)).cogroup(found.groupBy("tree", "block")).applyInArrow(
                climb, "tree string, place long, subroot binary, path binary")
            paths = ended.unionByName(climbed.withColumnRenamed("place", "block"))
        found = logs.join(paths, ["tree", "block"])
    return found


_PATHS = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("subroot", pa.binary()), ("path", pa.binary())])


def manifest(docs: DataFrame, claimed: Column, fields: tuple[str, ...] = FIELDS, group: str = "source",
             text_col: str = "text", levels: int = LEVELS) -> DataFrame:
    """Per document its proof, and whether the text ``claimed`` for it passes that proof.

    Leaves are ordered by the first of ``fields`` within ``group``, groups by
    their UTF-8 bytes; null comes first in both.  Rows that agree in that field
    follow in the order of their hashes, so reruns agree.  Returns the first
    field and, as hex text, leaf, subroot (of the group), root, proof_sha256 (the
    hash of all siblings from the leaf up) and folded_root, the root that the
    claimed text leads to; ``verified`` tells whether that is the root.  An empty
    table has no root and no rows.
    """
    key = fields[0]
    columns = [F.col(f"`{c}`") for c in fields]
    claim = [claimed if c == text_col else F.col(f"`{c}`") for c in fields]
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`")), F.lit("")).alias("tree"),  # null before the empty name
        F.col(f"`{key}`").alias("key"), leaf_digest(columns).alias("digest"), leaf_digest(claim).alias("claim"))
    leaves = numbered(leaves, ["key", "digest"])
    tiers = logs_of(leaves, levels)

    ends = [logs.where(F.col("height") <= (tier + 1) * levels) for tier, logs in enumerate(tiers)]
    subroots = reduce(DataFrame.unionByName, ends)
    tops = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    top_tiers = logs_of(tops, levels)
    last = top_tiers[-1].select("digest").first()
    root = last[0] if last else b""

    def attach(rows: pa.Table, parent: pa.Table) -> pa.Table:
        up = parent.to_pylist()[0]
        paths = [path_from(up["log"], p % FAN ** levels, up["leaves"], up["levels"]) + up["path"] for p in rows["place"].to_pylist()]
        return pa.table({"tree": rows["name"], "subroot": rows["digest"], "path": pa.array(paths, pa.binary())})

    nothing = docs.sparkSession.createDataFrame([("", bytearray(root), bytearray())], "tree string, subroot binary, path binary")
    above = (tops.groupBy("tree", _block(levels)).cogroup(_lowest_tier(top_tiers, nothing, levels).groupBy("tree", "block"))
             .applyInArrow(attach, "tree string, subroot binary, path binary"))
    above = saved(above, "manifest_paths")

    def prove(rows: pa.Table, parent: pa.Table) -> pa.Table:
        up = parent.to_pylist()[0]
        out = []
        for place, claimed_leaf in zip(rows["place"].to_pylist(), rows["claim"].to_pylist()):
            path = path_from(up["log"], place % FAN ** levels, up["leaves"], up["levels"]) + up["path"]
            out.append((joined([s for _, siblings in steps(path) for s in siblings]).hex(), folded(claimed_leaf, path).hex()))
        proof, reached = zip(*out)
        return pa.table({
            "key": rows["key"], "leaf": [d.hex() for d in rows["digest"].to_pylist()],
            "subroot": [up["subroot"].hex()] * len(out), "root": [root.hex()] * len(out), "proof_sha256": proof, "folded_root": reached})

    kind = docs.schema[key].dataType.simpleString()
    proved = (leaves.groupBy("tree", _block(levels)).cogroup(_lowest_tier(tiers, above, levels).groupBy("tree", "block"))
              .applyInArrow(prove, f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"))
    return proved.withColumnRenamed("key", key).withColumn("verified", F.col("folded_root") == F.col("root"))

