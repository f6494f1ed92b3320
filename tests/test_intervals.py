"""Runs of heights against a plain map of statuses. Statuses are made up for these tests."""

import random

import pytest

from utxoflow import schemas as S
from utxoflow.operators import intervals as I
from utxoflow.operators.heights import contiguous_height, height_ranges

HEIGHT = "coin string, network string, height long, status string"


@pytest.mark.parametrize("seed", range(3))
def test_runs_follow_changes(spark, monkeypatch, seed):
    monkeypatch.setattr(I, "CHUNK", 7)
    pick = random.Random(seed)
    state = {("a", n, h): pick.choice([S.NEW, S.UNPROCESSED, S.PROCESSED, S.PROCESSED])
             for n in ("x", "y") for h in range(pick.randint(1, 40)) if pick.random() < 0.9}
    runs = I.status_runs(spark.createDataFrame([(*k, s) for k, s in state.items()], HEIGHT))
    changes = [("a", pick.choice("xyz"), pick.randint(0, 50), pick.choice([S.NEW, S.UNPROCESSED, S.PROCESSED]), n) for n in range(25)]
    runs = I.with_changes(runs, spark.createDataFrame(changes, HEIGHT + ", seq int"))
    state |= {tuple(c[:3]): c[3] for c in changes}
    rows = runs.collect()
    assert {(r.coin, r.network, h): r.status for r in rows for h in range(r.lo, r.hi + 1)} == state
    assert len(rows) < len(state) and all(r.lo // 7 == r.hi // 7 == r.chunk for r in rows)

    asked = [("a", n, h) for n in "xyz" for h in range(0, 60, 3)]
    got = I.statuses_at(runs, spark.createDataFrame(asked, "coin string, network string, height long")).collect()
    assert {tuple(r)[:3]: r.status for r in got} == {k: state.get(k) for k in asked}

    latest = spark.createDataFrame([(*k, s) for k, s in state.items()], HEIGHT)
    assert sorted(I.frontier(runs).collect()) == sorted(contiguous_height(None, latest=latest).collect())

    tips = {"x": 55, "y": 3, "w": 9}
    ranges = I.gaps(runs, spark.createDataFrame([("a", n, t) for n, t in tips.items()], "coin string, network string, tip long"))
    missing = {tuple(r) for r in height_ranges(ranges).collect()}
    assert missing == {("a", n, h) for n, t in tips.items() for h in range(t + 1) if ("a", n, h) not in state}
