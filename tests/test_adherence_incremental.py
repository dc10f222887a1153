"""The daily adherence table kept current batch by batch equals one pass.

Checks several cut points, a re-run of a merged batch and the recorded
arrival time (sf0.001 and the odd tables).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from carelens import jobs, session
from carelens.sources.tables import Tables
from carelens.streaming import adherence

from .compare import assert_same


def _folders():
    run = tempfile.mkdtemp(prefix="adherence-refresh-")
    return os.path.join(run, "table"), os.path.join(run, "state")


@pytest.mark.parametrize("batches", [1, 5])
def test_any_cut_points_give_the_one_pass_table(spark, sf0001, batches):
    raw = Tables(spark, sf0001).app_events
    target, state = _folders()
    got = adherence.merge_in_batches(spark, sf0001, raw, adherence.arrival_cuts(raw, batches),
                                     target, state)
    assert_same(got, jobs.adherence_daily(spark, sf0001).toPandas())


def test_rerun_changes_nothing_and_progress_is_recorded(spark, odd):
    raw = Tables(spark, odd).app_events
    cuts = adherence.arrival_cuts(raw, 2)
    target, state = _folders()
    adherence.merge_in_batches(spark, odd, raw, cuts, target, state)
    before = adherence.read_daily_table(spark, target).toPandas()
    seen = raw.filter(adherence.arrival() <= cuts[0])
    assert not adherence.merge_batch(spark, odd, seen, seen, cuts[0], target, state)
    assert_same(adherence.read_daily_table(spark, target), before)
    done = adherence.last_progress(spark, state)
    assert done.batch == 1 and done.received_upto == adherence.NEVER
    assert isinstance(done.last_day, dt.date)
    assert_same(adherence.read_daily_table(spark, target),
                jobs.adherence_daily(spark, odd).toPandas())


def test_tasks_get_few_rows_however_many_partitions_the_session_asks_for(spark, sf0001, monkeypatch):
    for key in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        monkeypatch.setitem(session.FINE_SHUFFLES, f"spark.sql.adaptive.{key}", "1k")
    raw = Tables(spark, sf0001).app_events
    target, state = _folders()
    adherence.merge_in_batches(spark, sf0001, raw, [adherence.NEVER], target, state)
    # Empty partitions write no file, so the number in a file's name tells how many there were.
    parts = [int(f.split("-")[1]) for f in os.listdir(os.path.join(state, "counts", "v0")) if f.endswith(".parquet")]
    assert max(parts) >= int(spark.conf.get("spark.sql.shuffle.partitions"))
