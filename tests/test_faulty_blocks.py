"""Stages told to fail on faulty blocks, and the size of small appends. All blocks are made up."""

import pytest

from tests.support import block, coinbase_tx, docs_frame, output_row, output_rows_frame
from utxoflow.plans import stages
from utxoflow.plans.store import ChainStore
from utxoflow.sources import raw


def test_history_can_fail_on_a_faulty_block(spark, tmp_path):
    store = ChainStore(spark, str(tmp_path))
    docs = docs_frame(spark, [block(0, [coinbase_tx("c0")]), block(1, [coinbase_tx("c1")], bits="not hex")])
    stages.follow_chain(store, raw.source_tip(docs))
    with pytest.raises(stages.FaultyBlocks, match="block 1: bad_bits"):
        stages.ingest_history(store, docs, on_error="fail")
    assert store.read("transaction_rows").isEmpty() and store.read("quarantine").count() == 1
    stages.ingest_history(store, docs)
    status = {r.height: r.status for r in stages.current_status(store).collect()}
    assert status == {0: "unprocessed", 1: "new"} and store.read("quarantine").count() == 1


def test_a_small_append_makes_a_small_file(spark, tmp_path):
    store = ChainStore(spark, str(tmp_path))
    store.append(output_rows_frame(spark, [output_row("a", 0, 1)]), "output_rows")
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 20_000
    assert store.read("output_rows").where("txid = 'a'").count() == 1
