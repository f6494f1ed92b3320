"""Latest status, frontier, gaps and the stages' work lists on made-up block tables."""

import pytest

from tests.support import block_row, block_rows_frame
from utxoflow.operators import heights as H
from utxoflow.operators.versions import latest_block_status

N, U, P = "new", "unprocessed", "processed"


def _rows(spark, spec, coin="BTC", network="mainnet"):
    return block_rows_frame(spark, [block_row(h, s, i, coin=coin, network=network)
                                    for i, (h, s) in enumerate(spec)])


def _frontier(spark, spec, statuses=(U, P)):
    rows = H.contiguous_height(_rows(spark, spec), statuses).collect()
    return [(r.frontier, r.has_prefix) for r in rows]


def test_last_write_wins_even_backwards(spark):
    got = latest_block_status(_rows(spark, [(0, U), (0, P), (1, P), (1, U)])).collect()
    assert sorted((r.height, r.status) for r in got) == [(0, P), (1, U)]


def test_equal_updated_at_breaks_by_write_seq(spark):
    rows = block_rows_frame(spark, [block_row(0, P, 5, seq=2), block_row(0, U, 5, seq=1)])
    assert latest_block_status(rows).first().status == P


def test_frontier_cases(spark):
    assert _frontier(spark, [(0, P), (1, P), (2, U), (3, N), (5, N)]) == [(2, True)]
    assert _frontier(spark, [(1, P), (2, P)]) == [(0, False)]
    assert _frontier(spark, [(0, P)]) == [(0, True)]
    assert _frontier(spark, [(0, N), (1, P)]) == [(0, False)]
    assert _frontier(spark, [(0, P), (1, U), (2, P)], [P]) == [(0, True)]
    empty = block_rows_frame(spark, [])
    assert H.contiguous_height(empty).count() == 0
    with pytest.raises(ValueError):
        H.contiguous_height(empty, [])


def test_frontier_per_scope(spark):
    rows = _rows(spark, [(0, P), (1, P)]).unionByName(_rows(spark, [(0, P), (2, P)], network="testnet"))
    got = sorted((r.network, r.frontier, r.has_prefix) for r in H.contiguous_height(rows).collect())
    assert got == [("mainnet", 1, True), ("testnet", 0, True)]


def test_missing_and_samples(spark):
    rows = _rows(spark, [(0, U), (1, P), (2, P), (4, U)])
    assert sorted(r.height for r in H.sample_missing_heights(rows, 2, seed=1, max_height=5).collect()) == [3, 5]
    full = _rows(spark, [(0, P), (1, P), (2, P), (3, P)])
    assert H.sample_missing_heights(full, 5, max_height=3).count() == 0
    assert H.sample_missing_heights(rows, 0, max_height=5).count() == 0
    assert sorted(r.height for r in H.sample_unprocessed_heights(rows, 5, 5).collect()) == [0, 4]
    assert H.sample_unprocessed_heights(_rows(spark, [(5, U), (6, P)]), 1, 5).count() == 0
    assert H.sample_unprocessed_heights(_rows(spark, [(0, P), (1, P), (2, P)]), 5, 5).count() == 0
    picked = {r.height for r in H.sample_missing_heights(
        _rows(spark, [(0, P), (50, P)]), 7, seed=3).collect()}
    again = {r.height for r in H.sample_missing_heights(
        _rows(spark, [(0, P), (50, P)]), 7, seed=3).collect()}
    assert len(picked) == 7 and picked == again and picked <= set(range(1, 50))


def test_follower_history_backfill_lists(spark):
    rows = _rows(spark, [(h, P) for h in range(101)] + [(104, P), (105, N)])
    tips = spark.createDataFrame([("BTC", "mainnet", 105)], "coin string, network string, tip long")
    got = [(r.height, r.seq) for r in H.follower_pending_heights(rows, tips).orderBy("seq").collect()]
    assert got == [(101, 1), (102, 2), (103, 3)]
    assert [r.height for r in H.follower_pending_heights(rows, tips, n=2).collect()] == [101, 102]
    hist = _rows(spark, [(60000, N), (70000, N), (110000, N), (0, P)])
    got = sorted((r.height, r.seq) for r in H.history_pending_heights(hist).collect())
    assert got == [(60000, 1), (70000, 2)]
    back = _rows(spark, [(0, P), (1, P), (2, U), (3, P), (4, U), (5, P), (7, U)])
    assert sorted(r.height for r in H.backfill_pending_heights(back).collect()) == [2, 4]
    assert H.backfill_pending_heights(back, n=1).count() == 1


def test_ascending_seq_crosses_chunks(spark):
    df = spark.createDataFrame([("BTC", "mainnet", h) for h in [5, 250_000, 99_999, 100_000, 7]],
                               "coin string, network string, height long")
    got = sorted((r.height, r.seq) for r in H.ascending_seq(df).collect())
    assert got == [(5, 1), (7, 2), (99_999, 3), (100_000, 4), (250_000, 5)]


def test_missing_heights_long_range(spark):
    rows = _rows(spark, [(0, P), (250_001, P)])
    assert H.missing_heights(rows).count() == 250_000
