"""Work in proportion to what is new: sliced lookups, stuck blocks and streamed batches. All blocks are made up."""

from tests.support import block, coinbase_tx, docs_frame, output_row, output_rows_frame, spark_rows, tx, vin, vout
from utxoflow import schemas as S
from utxoflow.operators import intervals
from utxoflow.operators.resolve import lookup_outputs_by_txids
from utxoflow.operators.versions import latest_rows
from utxoflow.plans import stages
from utxoflow.plans import store as store_module
from utxoflow.plans.store import ChainStore
from utxoflow.streaming.ingest import ArrivingBlocks

TXID = "coin string, network string, txid string"


def status_of(store):
    return {r.height: r.status for r in stages.current_status(store).collect()}


def test_lookup_reads_only_the_slices_it_needs(spark, tmp_path):
    rows = [output_row(f"t{n}", k, n, height=n, updated=n, network=net) for n in range(60) for k in (0, 1) for net in ("mainnet", "test")]
    rows += [output_row("t3", 0, 999, height=70, updated=100), output_row("t4", 0, 4, height=4, updated=4)]
    output_rows_frame(spark, rows).write.parquet(f"{tmp_path}/seed")
    store = ChainStore(spark, f"{tmp_path}/store", seeds={"output_rows": [f"{tmp_path}/seed"]}, lookup_slices=8)
    asked = spark.createDataFrame([("BTC", "mainnet", t) for t in ("t3", "t4", "unknown")], TXID)
    expected = spark_rows(lookup_outputs_by_txids(store.read("output_rows"), asked).select(*S.LOOKUP_COLUMNS))
    assert len(expected) == 4

    def found():
        return spark_rows(lookup_outputs_by_txids(store.outputs_of(asked), asked).select(*S.LOOKUP_COLUMNS))

    assert found() == expected  # straight from the seeds
    assert store.index_outputs() and not store.index_outputs()
    assert found() == expected
    plan = store.outputs_of(asked)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "txid_slice" in plan and "seed" not in plan
    read = store.outputs_of(asked).select("value").count()
    assert 0 < read < len(rows) / 2
    # A store opened later, whatever it is told, counts slices as the first one did.
    store = ChainStore(spark, store.root, lookup_slices=3)
    assert found() == expected
    stages.compact_tables(store, ("output_rows", "lookup_rows"))
    assert found() == expected and "compacted/output_rows" not in store.outputs_of(asked)._jdf.queryExecution().executedPlan().toString()


CHAIN = [
    block(0, [coinbase_tx("c0")]),
    block(1, [coinbase_tx("c1"), tx("t1", [vin("late", 0)], [vout(1.0)])]),
    block(2, [coinbase_tx("c2"), tx("t2", [vin("t1", 0), vin("never", 0)], [vout(1.0)])]),
    block(3, [coinbase_tx("late")]),
]


def test_stuck_blocks_wait_for_the_outputs_they_lack(spark, tmp_path):
    store = ChainStore(spark, str(tmp_path))
    tips = spark.createDataFrame([("BTC", "mainnet", 3)], "coin string, network string, tip long")
    early, every = docs_frame(spark, CHAIN[:3]), docs_frame(spark, CHAIN)
    stages.follow_chain(store, tips)
    stages.ingest_history(store, early)
    first = stages.backfill_inputs(store, early)
    assert {r.height for r in first.headers.collect()} == {0} and {r.height for r in first.rejects.collect()} == {1, 2}
    again = stages.backfill_inputs(store, early)
    assert again.written == 0 and again.rejects.isEmpty()  # not even tried
    stages.ingest_history(store, every)
    freed = stages.backfill_inputs(store, every)
    assert {r.height for r in freed.headers.collect()} == {1, 3} and freed.rejects.isEmpty()
    # A new document of a stuck block is tried.
    mended = docs_frame(spark, [*CHAIN, block(2, [coinbase_tx("c2")], received=9, hash_="other")])
    assert {r.height for r in stages.backfill_inputs(store, mended).headers.collect()} == {2}


def test_batches_advance_what_they_unblock(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(intervals, "CHUNK", 2)
    store = ChainStore(spark, str(tmp_path))
    blocks = ArrivingBlocks(store)
    blocks.ingest(docs_frame(spark, [CHAIN[2]]))
    assert status_of(store) == {0: "new", 1: "new", 2: "unprocessed"}
    blocks.ingest(docs_frame(spark, CHAIN[:2]))
    assert status_of(store) == {0: "processed", 1: "unprocessed", 2: "unprocessed"}
    blocks = ArrivingBlocks(store)  # as after a restart
    blocks.ingest(docs_frame(spark, [CHAIN[3], CHAIN[0]]))
    assert status_of(store) == {0: "processed", 1: "processed", 2: "unprocessed", 3: "processed"}
    near = blocks.documents_near(spark.createDataFrame([(3,)], "height long"))
    assert {r.height for r in near.collect()} == {2, 3}
    blocks.ingest(docs_frame(spark, CHAIN).limit(0))
    assert store.read("block_rows").where("status = 'processed'").count() == 3


def test_compaction_rewrites_only_ranges_with_new_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "RANGE_HEIGHTS", 10)
    output_rows_frame(spark, [output_row(f"t{h}", 0, h, height=h, updated=u) for h in range(40) for u in (0, 1)]).write.parquet(f"{tmp_path}/seed")
    store = ChainStore(spark, f"{tmp_path}/store", seeds={"output_rows": [f"{tmp_path}/seed"]})
    assert stages.compact_tables(store, ("output_rows",)).first()[1:] == (80, 40)
    assert store.merge("output_rows") == 0
    store.append(output_rows_frame(spark, [output_row("t12", 0, 1200, height=12), output_row("new", 0, 7, height=15)]), "output_rows")
    expected = spark_rows(latest_rows(store.read("output_rows"), S.OUTPUT_KEY))
    files = set(store.read("output_rows").where("block_height not between 10 and 19").inputFiles())
    assert store.merge("output_rows") == 1
    reopened = ChainStore(spark, store.root)
    assert spark_rows(reopened.read("output_rows")) == expected and len(expected) == 41
    after = set(reopened.read("output_rows").inputFiles())
    assert {f for f in after - files if "height_range=1/" not in f} == set()
    # The lookup never had the seeds' outputs, so they are still found in the table itself.
    asked = spark.createDataFrame([("BTC", "mainnet", "t12")], TXID)
    assert lookup_outputs_by_txids(reopened.outputs_of(asked), asked).first()["value"] == 1200
