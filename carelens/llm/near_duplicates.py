"""Join texts whose sets of word shingles are alike, by a MinHash LSH forest.

Each tree of the forest is a prefix trie over a few MinHash values per text,
stored as one sorted list.  The longer the prefix two texts share, the more alike
they are, and the closer they stand in the list.  Every text looks at its
neighbours and accepts shorter prefixes down to the length at which the trees
together find a pair at the threshold with the recall asked for.

Every pair found is verified on the full shingle sets.  Copies are one text with
a class, and pairs inside a class that is already connected are not needed to
find the classes.

Where many texts share a prefix, two of them may stand too far apart to meet.  So
every such crowd that still holds several classes is compared as a whole, first by
signature and then, for the texts that look alike, by shingles.  To count every
text's links, the texts of a class are compared in the same way: as matrices of a
bounded size, so that no pair is written and a large group is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelens.llm import words
from carelens.llm.components import components, joined_components
from carelens.llm.store import input_table, keyed, saved

SHINGLE = 5
TREES, DEPTH = 20, 8
REACH = 2  # neighbours looked at on one side of a text in each tree
PICKS = 2  # partners of a text that are verified first


def shingle_sets(column) -> list[np.ndarray]:
    """Each text's distinct shingles; a text of fewer words is one shingle, an empty one has none."""
    found = words.find_words(*words.text_bytes(column), words.NOT_SPACE)
    at, size = words.windows(found, SHINGLE), found.counts
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    hashes = found.hashes()
    keys = words.range_hashes(hashes, at, at + SHINGLE)
    cuts = np.searchsorted(at, found.first)
    sets = [np.unique(keys[a:b]) for a, b in zip(cuts, cuts[1:])]
    for text, key in zip(short, words.range_hashes(hashes, found.first[short], found.first[short + 1])):
        sets[text] = np.array([key])
    return sets


_DRAWS = words.mixed(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over the set."""
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(least, (values[at:at + 2048] * (_DRAWS[0] | np.uint32(1)) + _DRAWS[1]).min(axis=1), out=least)
    return least


def prefix_length(threshold: float, recall: float) -> int:
    """The longest shared prefix that still finds a pair at the threshold with the recall asked for."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - threshold ** length) ** TREES >= recall:
            return length
    return 1


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches, "text"):
        sets = shingle_sets(part["text"])
        flat, ends = np.concatenate([*sets, np.empty(0, np.uint64)]), np.cumsum([len(s) for s in sets])
        keys = words.range_hashes(flat, ends - [len(s) for s in sets], ends) if sets else np.empty(0, np.uint64)
        yield pa.record_batch({
            "doc_id": part["doc_id"], "n": pa.array([len(s) for s in sets], pa.int32()), "key": pa.array(keys.view(np.int64)),
            "signature": pa.array([signature(s).astype(">u4").tobytes() for s in sets], pa.binary())})


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = np.frombuffer(b"".join(batch["signature"].to_pylist()), f"V{4 * DEPTH}")
        yield pa.record_batch({
            "tree": np.tile(np.arange(TREES, dtype=np.int32), batch.num_rows),
            "label": pa.array(labels.tolist(), pa.binary()), "id": np.repeat(batch["id"].to_numpy(), TREES)})


def _neighbours(shortest: int):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.table([batch[c] for c in ("tree", "label", "id")], names=["tree", "label", "id"])
            seam = 0 if last is None else len(last)
            table = pa.concat_tables([last, table]) if seam else table
            last = table.slice(max(0, len(table) - REACH))
            ids, tree = table["id"].to_numpy(), table["tree"].to_numpy()
            label = np.frombuffer(b"".join(table["label"].to_pylist()), ">u4").reshape(-1, DEPTH)
            for lag in range(1, REACH + 1):
                same = np.logical_and.accumulate(label[lag:] == label[:-lag], axis=1).sum(axis=1)
                hit = (same >= shortest) & (tree[lag:] == tree[:-lag]) & (ids[lag:] != ids[:-lag])
                hit[:max(0, seam - lag)] = False  # pairs of an earlier batch
                a, b = ids[:-lag][hit], ids[lag:][hit]
                yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b), "depth": same[hit].astype(np.int64)})

    return walk


def _verified(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices([batch], "text_a"):
                left, right = shingle_sets(part["text_a"]), shingle_sets(part["text_b"])
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
                total = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64) - shared
                alike = shared >= threshold * total
                yield pa.record_batch([part["a"], part["b"]], names=["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return compare


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 2048) -> np.ndarray:
    """How many elements each set on the left has in common with each on the right."""
    sets = [*left, *right]
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = times[codes] > 1
    _, codes = np.unique(codes[often], return_inverse=True)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[often][order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, [low, low + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[a:b], codes[a:b] - low] = 1
        shared += present[:len(left)] @ present[len(left):].T
    return shared.astype(np.int64)


def _alike(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets on the left are alike to which on the right."""
    shared = shared_counts(left, right)
    total = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - shared
    return shared >= threshold * total


def in_parts(members: DataFrame, group: str, shingles: int = 1 << 20, texts: int = 2048) -> DataFrame:
    """Deal groups of ``members`` (n shingles each) so that every two texts of a group meet.

    A group is cut into parts of about so many shingles and texts, and every two
    parts meet in one batch.  Small groups share batches.
    """
    size = F.greatest(F.sum("n") / shingles, F.count(F.lit(1)) / texts)
    sizes = saved(members.groupBy(group).agg(F.ceil(size).cast("int").alias("parts"), size.alias("size")), "group_sizes")
    batches = int(sizes.where("parts = 1").agg(F.sum("size")).first()[0] or 0) + 1
    batch = F.when(F.col("parts") > 1, F.col(group)).otherwise(-1 - F.pmod(F.xxhash64(group), F.lit(batches)))
    return (members.join(sizes.drop("size"), group)
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")).withColumn("batch", batch)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
            .drop("parts", "other", "n"))


def _meetings(table: pa.Table, group: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of a batch to compare with each other; both are the same array inside one part."""
    groups, parts, one, other = (table[c].to_numpy() for c in (group, "part", "first", "second"))
    order = np.lexsort((parts, groups))
    for members in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        if not len(members):
            continue
        first = one[members[0]]
        if first == other[members[0]]:
            yield members, members
        elif len(set(parts[members])) > 1:
            yield members[parts[members] == first], members[parts[members] != first]


def _links_within(threshold: float):
    def count(table: pa.Table) -> pa.Table:
        sets = shingle_sets(table["text"])
        links = np.zeros(len(sets), np.int64)
        for rows, columns in _meetings(table, "root"):
            alike = _alike([sets[i] for i in rows], [sets[i] for i in columns], threshold)
            links[rows] += alike.sum(axis=1) - (rows is columns)  # a text is no link of its own
            if rows is not columns:
                links[columns] += alike.sum(axis=0)
        return pa.table({"id": table["doc_id"], "n_links": links})

    return count


def link_counts(members: DataFrame, threshold: float, **limits: int) -> DataFrame:
    """Per text in ``members`` (doc_id, root, n, text): how many texts of its class are alike."""
    return (in_parts(members, "root", **limits).groupBy("batch", "first", "second")
            .applyInArrow(_links_within(threshold), "id long, n_links long").groupBy("id").agg(F.sum("n_links").alias("n_links")))


def crowds(texts: DataFrame, length: int) -> DataFrame:
    """``texts`` (doc_id, root, signature) by ``node``, the prefixes shared by too many to have all met."""
    prefixes = [F.xxhash64(F.lit(tree), F.substring("signature", 1 + 4 * DEPTH * tree, 4 * length)) for tree in range(TREES)]
    nodes = texts.select("doc_id", "root", F.explode(F.array(*prefixes)).alias("node"))
    several = (F.count(F.lit(1)) > REACH + 1) & (F.min("root") < F.max("root"))
    crowded = saved(nodes.groupBy("node").agg(several.alias("several")).where("several").select("node"), "crowded_nodes")
    return nodes.join(crowded, "node")


def _look_alike(threshold: float):
    size = TREES * DEPTH
    least = size * threshold - 5 * (size * threshold * (1 - threshold)) ** 0.5  # five standard deviations below

    def find(table: pa.Table) -> pa.Table:
        roots = table["root"].to_numpy()
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, size)
        found = np.zeros(len(roots), bool)
        for rows, columns in _meetings(table, "node"):
            for root in np.unique(roots[rows]):
                left = rows[roots[rows] == root]
                right = columns[roots[columns] > root if rows is columns else roots[columns] != root]
                for part in np.array_split(left, 1 + len(left) * len(right) // (1 << 16)):
                    same = (values[part][:, None] == values[right]).sum(axis=2) >= least
                    found[part] |= same.any(axis=1)
                    found[right] |= same.any(axis=0)
        return table.select(["node", "doc_id"]).filter(pa.array(found))

    return find


def spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Few links that connect whatever a symmetric matrix of links connects."""
    links, fresh = [], np.ones(len(alike), bool)
    for seed in range(len(alike)):
        queue = [seed] if fresh[seed] else []
        fresh[seed] = False
        while queue:
            at = queue.pop()
            reached = np.flatnonzero(alike[at] & fresh)
            fresh[reached] = False
            links += [(at, to) for to in reached]
            queue += reached.tolist()
    return links


def _connections(threshold: float):
    def connect(table: pa.Table) -> pa.Table:
        ids, sets = table["doc_id"].to_numpy(), shingle_sets(table["text"])
        found = [np.empty((0, 2), np.int64)]
        for rows, columns in _meetings(table, "node"):
            alike = _alike([sets[i] for i in rows], [sets[i] for i in columns], threshold)
            if rows is not columns:
                alike = np.block([[np.zeros((len(rows),) * 2, bool), alike], [alike.T, np.zeros((len(columns),) * 2, bool)]])
                rows = np.concatenate([rows, columns])
            found.append(ids[rows[np.array(spanning_links(alike), np.int64).reshape(-1, 2)]])
        pairs = np.sort(np.concatenate(found), axis=1)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return connect


def links_in_crowds(classed: DataFrame, threshold: float, length: int, **limits: int) -> DataFrame:
    """Links that connect the classes of ``classed`` (doc_id, root, n, signature, text) within shared prefixes."""
    signed = crowds(classed, length).join(classed.select("doc_id", "signature"), "doc_id").withColumn("n", F.lit(TREES * DEPTH))
    meet = ("batch", "first", "second")
    similar = saved(in_parts(signed, "node", **limits).groupBy(*meet)
                    .applyInArrow(_look_alike(threshold), "node long, doc_id long").distinct(), "similar_signatures")
    members = similar.join(classed.select("doc_id", "n", "text"), "doc_id")
    return in_parts(members, "node", **limits).groupBy(*meet).applyInArrow(_connections(threshold), "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999,
                           id_col: str = "doc_id", text_col: str = "text", count_links: bool = True) -> DataFrame:
    """Per document: doc_id, class_id, n_copies and n_links.

    ``class_id`` is the smallest id of all documents connected by copies and by
    verified pairs of at least ``threshold`` Jaccard similarity over shingles of
    five words.  ``n_copies`` counts documents with the same shingles, itself
    included; ``n_links`` the other texts of its class that are alike (null without
    ``count_links``, which saves the comparison).  Texts without a word, and
    documents without an id, are alone.  Rows with equal ids are taken as one.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(_sketches, "doc_id long, n int, key long, signature binary"), "sketches")
    full = sketches.where("n > 0 AND doc_id IS NOT NULL")
    classes = saved(full.groupBy("key", "n").agg(F.min("doc_id").alias("id"), F.count("*").alias("n_copies"), F.min("signature").alias("signature")), "text_classes")

    length = prefix_length(threshold, recall)
    forest = classes.select("id", "signature").mapInArrow(_branches, "tree int, label binary, id long")
    forest = forest.repartitionByRange("tree", "label", "id").sortWithinPartitions("tree", "label", "id")
    pairs = saved(forest.mapInArrow(_neighbours(length), "a long, b long, depth long")
                  .groupBy("a", "b").agg(F.sum("depth").alias("depth")), "candidate_pairs")

    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    near = saved(texts.join(ids, "doc_id"), "candidate_texts")

    def verify(some: DataFrame, name: str) -> DataFrame:
        sides = [near.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
        return saved(some.select("a", "b").join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
                     .mapInArrow(_verified(threshold), "a long, b long"), name)

    # Each text's likeliest partners first; then only pairs that these leave unconnected.
    ranked = pairs.select("a", "b", "depth", F.explode(F.array("a", "b")).alias("of"))
    best = W.partitionBy("of").orderBy(F.desc("depth"), "a", "b")
    first = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PICKS).select("a", "b").distinct()
    first = saved(first, "likely_pairs")
    links = verify(first, "links")
    roots = components(links)
    of_a, of_b = (roots.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab")
    left = (pairs.join(first, ["a", "b"], "left_anti").join(of_a, "a", "left").join(of_b, "b", "left")
            .where(~F.coalesce(F.col("root_a") == F.col("root_b"), F.lit(False))))
    roots = joined_components(roots, verify(left, "links"))

    sizes = classes.select(F.col("id").alias("doc_id"), "n", "signature")
    members = near.dropDuplicates(["doc_id"]).join(sizes, "doc_id")
    of_text = roots.withColumnRenamed("id", "doc_id")
    grouped = members.join(of_text, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    more = saved(links_in_crowds(grouped, threshold, length), "links")
    if not more.isEmpty():
        roots = joined_components(roots, more)
        of_text = roots.withColumnRenamed("id", "doc_id")

    degree = roots.select("id", F.lit(None).cast("long").alias("n_links"))
    if count_links:
        degree = link_counts(members.drop("signature").join(of_text, "doc_id"), threshold)
    known = saved(classes.drop("signature").join(roots, "id", "left").join(degree, "id", "left")
                  .where("n_copies > 1 OR root IS NOT NULL"), "near_duplicates")
    return sketches.select("doc_id", "key", "n").join(known, ["key", "n"], "left").select(
        "doc_id", F.when(F.col("n") > 0, F.coalesce("root", "id", "doc_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), (F.coalesce("n_links", F.lit(0)) if count_links else F.col("n_links")).alias("n_links"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicate_classes(input_table(spark, path, "documents").select("doc_id", "text"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class stays, the one with the smallest id; rows without an id go first."""
    rows, key = keyed(docs)
    found = saved(near_duplicate_classes(rows.select(key, "text"), id_col=key, count_links=False)
                  .where("n_copies > 1 OR class_id <> doc_id").select("class_id", F.col("doc_id").alias(key)), "copies")
    # A class that only near copies joined lacks its first text so far.
    found = found.union(found.select("class_id", F.col("class_id").alias(key))).distinct()
    ids = found.join(rows.select(key, "doc_id"), key)
    best = ids.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key)).alias("best"))
    extra = saved(found.join(best.select(F.col(f"best.{key}").alias(key)), key, "left_anti").select(key), "extra_copies")
    return rows.join(extra, key, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
