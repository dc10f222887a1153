"""Passages, byte strings, lines and near copies against plain Python over all rows."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa

from carelens.llm import blocks
from carelens.llm.line_dedup import drop_frequent_lines, frequent_lines_removed
from carelens.llm.near_duplicates import keep_one_of_each, link_counts, links_in_crowds, near_duplicate_classes, shingle_sets, signature
from carelens.llm.substring_dedup import repeated_words
from carelens.llm.suffix_dedup import SuffixLevels, repeated_strings

SPACE = " \t\n\x0b\x0c\r"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def place(doc_id):
    return math.inf if doc_id is None else doc_id


def collected(frame, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in frame.collect()}


def test_words_of_an_earlier_document_go(docs, rows, no_docs):
    for window in (2, 13):
        first = {}
        for doc_id, text in rows:
            w = split(text)
            for p in range(len(w) - window + 1):
                key = tuple(w[p:p + window])
                first[key] = min(first.get(key, math.inf), place(doc_id))
        expected = {}
        for doc_id, text in rows:
            w = split(text)
            gone = set()
            for p in range(len(w) - window + 1):
                if first[tuple(w[p:p + window])] < place(doc_id):
                    gone.update(range(p, p + window))
            expected[doc_id] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
        assert collected(repeated_words(docs, window), "n_words", "n_removed", "kept") == expected
    assert repeated_words(no_docs).count() == 0


def test_strings_that_start_earlier_go(docs, rows, no_docs):
    length, seen, expected = 100, set(), {}
    for doc_id, text in sorted(rows, key=lambda r: place(r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(data[p:p + length])
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(x for x, g in zip(data, gone) if not g))
    found = collected(repeated_strings(docs, length), "n_bytes", "n_removed", "n_spans", "kept")
    assert {k: (*v[:3], bytes(v[3])) for k, v in found.items()} == expected
    assert repeated_strings(no_docs).count() == 0


def test_frequent_lines_go(docs, rows, no_docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    counts = {}
    for _, text in rows:
        for k in {key(line) for line in (text or "").split("\n")} - {""}:
            counts[k] = counts.get(k, 0) + 1
    expected, first_home = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: place(r[0])):
        lines = (text or "").split("\n")
        for line in lines:
            first_home.setdefault(key(line), doc_id)
        kept = [line for line in lines if counts.get(key(line), 0) < 10]
        expected[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert any(n for _, n, _ in expected.values())
    assert collected(frequent_lines_removed(docs), "n_lines", "n_dropped", "kept") == expected

    kept_first = collected(frequent_lines_removed(docs, keep_first=True), "kept")
    footers = [d for d, (text,) in kept_first.items() if "Shared FOOTER" in text]
    assert footers == [first_home["shared footer line"]]

    clean = drop_frequent_lines(docs)
    assert clean.columns == docs.columns
    assert all(r.n_chars == len(r.text) for r in clean.collect())
    assert frequent_lines_removed(no_docs).count() == 0


def test_near_copies_share_a_class(spark, docs, rows, no_docs):
    base = [f"word{i}" for i in range(200)]
    family = [(1000 + i, " ".join(base[:i * 3] + [f"edit{i}"] + base[i * 3 + 1:])) for i in range(40)]
    rows = [*rows, *family]
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(family, "doc_id long, text string"))
    sets = {}
    for doc_id, text in rows:
        w = split(text)
        sets[doc_id] = {tuple(w[p:p + 5]) for p in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    ids = sorted((d for d in sets if d is not None and sets[d]))
    for _ in range(4):
        for a in ids:
            for b in ids:
                if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = collected(near_duplicate_classes(more), "class_id", "n_copies", "n_links")
    assert {d: c for d, (c, _, _) in found.items()} == root
    texts = {frozenset(s) for s in sets.values() if s}
    for doc_id, (_, _, links) in found.items():
        mine = sets[doc_id]
        assert links == (sum(len(mine & s) >= 0.8 * len(mine | s) for s in texts) - 1 if mine and doc_id is not None else 0)
    assert found[100][1] == 3
    kept = {r.doc_id for r in keep_one_of_each(more).collect()}
    assert kept == {d for d in root if root[d] == d and d is not None}  # the row without an id is a copy
    assert near_duplicate_classes(no_docs).count() == 0


def test_links_of_a_class_in_many_parts(spark):
    base = [f"word{i}" for i in range(60)]
    texts = [" ".join(base[:i % 50] + [f"edit{i}"] + base[i % 50 + 1:]) for i in range(90)]
    sets = [{tuple(w[p:p + 5]) for p in range(len(w) - 4)} for w in (t.split() for t in texts)]
    members = spark.createDataFrame([(i, i % 2, len(sets[i]), t) for i, t in enumerate(texts)], "doc_id long, root long, n int, text string")
    got = {r.id: r.n_links for r in link_counts(members, 0.8, shingles=500).collect()}
    assert got == {i: sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j % 2 == i % 2) - 1 for i, a in enumerate(sets)}


def template_texts():
    """Pairs at 0.81, each among hundreds of texts at 0.73 that fill in the same template."""
    rng = random.Random(3)
    texts = []
    for pair in range(150):
        places = [5 * p for p in rng.sample(range(1, 79), 8)]
        for i, own in enumerate((places[4:6], places[6:])):
            text = [f"word{p}" for p in range(400)]
            for place in places[:4]:
                text[place] = f"pair{pair}"
            for place in own:
                text[place] = f"own{pair}.{i}"
            texts.append(" ".join(text))
    return texts


def classes_by_hand(sets):
    root = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if len(one & sets[b]) >= 0.8 * len(one | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_pairs_in_a_crowd_of_less_alike_texts(spark):
    texts = template_texts()
    expected = classes_by_hand([set(s.tolist()) for s in shingle_sets(pa.array(texts))])
    assert len(set(expected)) > 100
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {d: c for d, (c,) in collected(found, "class_id").items()} == dict(enumerate(expected))


def test_a_crowd_in_many_parts(spark):
    texts = template_texts()[:120]
    sets = shingle_sets(pa.array(texts))
    rows = [(i, i, len(s), signature(s).tobytes(), t) for i, (s, t) in enumerate(zip(sets, texts))]
    links = links_in_crowds(spark.createDataFrame(rows, "doc_id long, root long, n int, signature binary, text string"), 0.8, 4, texts=20).collect()
    root = list(range(len(texts)))
    for link in links:
        low, high = sorted((root[link.a], root[link.b]))
        root = [low if r == high else r for r in root]
    assert root == classes_by_hand([set(s.tolist()) for s in sets])


def test_blocks_whose_rows_come_in_another_order_each_time(docs, rows, monkeypatch):
    """Spark fetches the rows of a group in any order, so every step must put them in its own."""
    expected = [collected(repeated_words(docs), "n_removed", "kept"), collected(repeated_strings(docs), "n_removed", "kept")]

    def shuffled(block, put_in_order=blocks.in_order):
        return put_in_order(block.take(random.sample(range(len(block)), len(block))))

    monkeypatch.setattr(blocks, "in_order", shuffled)
    assert [collected(repeated_words(docs), "n_removed", "kept"), collected(repeated_strings(docs), "n_removed", "kept")] == expected


def test_of_copies_with_equal_or_no_ids_one_stays(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (None, "g h"), (None, "g h"), (4, None), (4, "")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id int, text string, row_key int")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "g h"), (3, "a b c d e f"), (4, ""), (4, "")]


def test_batches_scanned_against_levels_find_every_repeat():
    for size in (7, 20):
        repeats_by_levels(random.Random(size), size)


def repeats_by_levels(rng, size):
    strings = [rng.choice(["", "a" * (size - 7)]).ljust(size - 7, "b") + "".join(rng.choice("ab") for _ in range(7)) for _ in range(900)]
    rank = np.array([rng.randrange(700) for _ in strings])  # some places share a rank
    levels, at = SuffixLevels(rank), 0
    while at < len(strings):
        end = min(len(strings), at + rng.choice([1, 5, 40, 120]))
        levels.add(np.array(strings[at:end], f"S{size}"), np.arange(at, end))
        at = end
    least = {s: min(r for t, r in zip(strings, rank) if t == s) for s in set(strings)}
    assert levels.repeats().tolist() == [bool(r > least[s]) for s, r in zip(strings, rank)]
    held = [s for level, _ in levels.levels for s in level.tolist()]
    assert len(held) == len(set(held)) == len(least)
