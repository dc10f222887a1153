"""Sequence and timeline operators against brute force on small built rows."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from carelens.operators.hierarchy import totals_below
from carelens.operators.relational import first_per_key, ties_at_extreme
from carelens.operators.sequence import next_later, next_rows
from carelens.operators.timeline import calendar_spine, run_length_staged

T0 = dt.datetime(2024, 3, 1, 8, 0)


def ts(days=0, hours=0, minutes=0):
    return T0 + dt.timedelta(days=days, hours=hours, minutes=minutes)


def test_next_later_matches_brute_force(spark):
    rows = [
        ("a", ts(0)), ("a", ts(0)), ("a", ts(0, 5)), ("a", ts(3)), ("a", ts(3, 1)), ("a", ts(40)),
        ("b", ts(0, 23)), ("b", ts(1)), ("c", ts(0)), ("d", None), ("a", ts(0, 15, 59)),
    ]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = sorted(next_later(df, "k", "t", "nxt", last_out="last").collect(),
                 key=lambda r: (r.k, r.t or dt.datetime.min))
    for r in got:
        same = [t for k, t in rows if k == r.k and t is not None]
        later = [t for t in same if r.t is not None and t > r.t]
        assert r.nxt == (min(later) if later else None)
        if r.t is not None:
            assert r.last == max(same)
    assert len(got) == len(rows)


def test_next_rows_crosses_day_boundaries(spark):
    names = ["e", "i", "x", "e", "i", "i", "s", "e"]
    # Spread over days so that some days hold a single row.
    times = [ts(0, 1), ts(0, 2), ts(1, 0), ts(3, 5), ts(3, 6), ts(4), ts(9), ts(9, 1)]
    rows = [("p", t, i, n) for i, (t, n) in enumerate(zip(times, names))]
    rows += [("q", ts(0), 100, "e"), ("q", ts(0), 101, "i"), ("q", ts(2), 102, "e")]
    df = spark.createDataFrame(rows, "k string, t timestamp, id long, name string")
    got = {r.id: (r.next_1, r.next_2) for r in next_rows(df, "k", ["t", "id"], "name", 2).collect()}
    for key in ["p", "q"]:
        seq = sorted([r for r in rows if r[0] == key], key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            n1 = seq[i + 1][3] if i + 1 < len(seq) else None
            n2 = seq[i + 2][3] if i + 2 < len(seq) else None
            assert got[r[2]] == (n1, n2), r


def test_run_length_counts_consecutive_rows(spark):
    flags = [True, True, False, True, True, True, False, False, True]
    rows = [("a", dt.date(2024, 1, 1) + dt.timedelta(days=i), f) for i, f in enumerate(flags)]
    df = spark.createDataFrame(rows, "k string, day date, f boolean")
    got = [r.n for r in run_length_staged(df, "f", "k", "n").orderBy("day").collect()]
    assert got == [1, 2, 0, 1, 2, 3, 0, 0, 1]


def test_calendar_spine_has_no_gaps(spark):
    starts = spark.createDataFrame([("a", dt.date(2024, 2, 27)), ("b", dt.date(2024, 3, 2))],
                                   "k string, first date")
    last = spark.createDataFrame([(dt.date(2024, 3, 2),)], "last_day date")
    got = calendar_spine(starts, "k", "first", last).groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi")).collect()
    assert {(r.k, r.n) for r in got} == {("a", 5), ("b", 1)}
    assert all(r.hi == dt.date(2024, 3, 2) for r in got)


def test_first_per_key_and_ties(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("b", 3, 1), ("c", 4, 9), ("c", 5, 9)],
                               "k string, id int, v int")
    top = {r.k: r.id for r in first_per_key(df, ["k"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    assert top == {"a": 1, "b": 3, "c": 4}
    assert sorted(r.id for r in ties_at_extreme(df, "v", highest=True).collect()) == [4, 5]
    assert sorted(r.id for r in ties_at_extreme(df, "v", highest=False).collect()) == [3]


def test_totals_below_each_node_of_any_hierarchy(spark):
    """Trees, long chains, rings with trees on them, a node above itself, and parents that don't exist."""
    rng = random.Random(7)
    up = {i: rng.choice([None, 999, *range(i)][:i + 2][-6:]) for i in range(60)}
    up |= {i: i - 1 for i in range(101, 140)} | {100: None}
    up |= {200: 201, 201: 202, 202: 203, 203: 200, 204: 201, 205: 204, 206: 205, 207: 202, 210: 210, 211: 210, 220: 221, 221: 220}
    amount = {i: i % 7 for i in up}
    expected = {i: [0, 0, 0] for i in up}
    for i in up:
        seen, at, steps = {i}, up[i], 1
        while at in up and at not in seen:
            seen.add(at)
            mine = expected[at]
            expected[at] = [mine[0] + 1, max(mine[1], steps), mine[2] + amount[i]]
            at, steps = up[at], steps + 1
    nodes = spark.createDataFrame([(i, u, decimal.Decimal(amount[i])) for i, u in up.items()], "id long, up long, amount decimal(18,2)")
    assert {r.id: [r.below, r.levels, r.amount] for r in totals_below(nodes).collect()} == expected
    assert totals_below(nodes.limit(0)).count() == 0
