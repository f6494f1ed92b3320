"""The writing stages: follow, history, backfill, compaction and continuous ingest."""

import os
import random
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.brute import fixed_point
from tests.support import block, block_row, block_rows_frame, coinbase_tx, data_dir, docs_frame, duckdb_views, normalized, spark_rows
from utxoflow import reference_sql as Q
from utxoflow import schemas as S
from utxoflow.operators import normalize as N
from utxoflow.operators import versions as V
from utxoflow.plans import stages
from utxoflow.plans.store import ChainStore
from utxoflow.sources import raw
from utxoflow.sources.tables import read_table, table_path
from utxoflow.streaming.ingest import run_ingest


@pytest.fixture
def folder():
    return data_dir("sf0.01")


def new_store(spark, folder):
    root = tempfile.mkdtemp(prefix="utxoflow-store-")
    return ChainStore(spark, root, seeds={"block_rows": [table_path(folder, "block_rows")],
                                          "output_rows": [table_path(folder, "output_rows")]})


def status_of(store):
    return {(r.coin, r.network, r.height): r.status for r in stages.current_status(store).collect()}


def test_follow_chain_registers_missing_heights_once(spark, folder):
    store = new_store(spark, folder)
    tips = raw.source_tip(read_table(spark, folder, "block_docs"), read_table(spark, folder, "rpc_replies"))
    first = stages.follow_chain(store, tips)
    expected = normalized(duckdb_views(folder).sql(Q.FOLLOWER_PENDING_HEIGHTS_SQL).fetchall())
    assert sorted((r.coin, r.network, r.height) for r in first.headers.collect()) == \
        sorted((c, n, h) for c, n, h, _ in expected)
    assert first.written == 1
    again = stages.follow_chain(store, tips)
    assert again.written == 0 and again.headers.count() == 0


def _docs(spark, folder):
    return read_table(spark, folder, "block_docs"), read_table(spark, folder, "rpc_replies")


def test_history_writes_children_then_headers_and_reruns_cleanly(spark, folder):
    store = new_store(spark, folder)
    docs, replies = _docs(spark, folder)
    result = stages.ingest_history(store, docs, replies)
    heights = {(r.coin, r.network, r.height) for r in result.headers.collect()}
    latest = {(r.coin, r.network, r.height): r.status for r in
              V.latest_block_status(read_table(spark, folder, "block_rows")).collect()}
    valid = raw.latest_documents(raw.all_documents(docs, replies))
    valid = N.split_valid(valid)[0]
    expected = {(r.coin, r.network, r.height) for r in valid.select("coin", "network", "height").collect()
                if latest.get((r.coin, r.network, r.height)) == "new"}
    assert heights == expected and heights
    # Child tables equal the flattened documents of those heights.
    chosen = valid.join(result.headers.select("coin", "network", "height"), ["coin", "network", "height"], "left_semi")
    assert spark_rows(N.flatten_transactions(chosen)) == spark_rows(
        store.read("transaction_rows").select(*S.TRANSACTION_COLUMNS))
    written_outputs = V.latest_rows(store.read("output_rows"), S.OUTPUT_KEY).join(
        chosen.selectExpr("coin", "network", "height as block_height"), ["coin", "network", "block_height"],
        "left_semi").select(*S.OUTPUT_COLUMNS)
    assert spark_rows(N.flatten_outputs(chosen)) == spark_rows(written_outputs)
    assert store.read("lookup_rows").count() == N.flatten_outputs(chosen).count()
    assert all(s == "unprocessed" for k, s in status_of(store).items() if k in heights)
    again = stages.ingest_history(store, docs, replies)
    assert again.written == 0


def test_history_stopped_before_header_write_is_repaired(spark, folder):
    docs, replies = _docs(spark, folder)
    clean = new_store(spark, folder)
    stages.ingest_history(clean, docs, replies)
    broken = new_store(spark, folder)
    pending = stages.H.history_pending_heights(broken.read("block_rows"), chunk_size=None)
    chosen = N.split_valid(stages._documents_for(pending, docs, replies))[0]
    broken.append(N.flatten_transactions(chosen), "transaction_rows")
    broken.append(N.flatten_outputs(chosen), "output_rows")   # stop: no lookup, no header
    stages.ingest_history(broken, docs, replies)
    assert status_of(broken) == status_of(clean)
    key = S.OUTPUT_KEY
    assert spark_rows(V.latest_rows(broken.read("output_rows"), key).select(*S.OUTPUT_COLUMNS)) == \
        spark_rows(V.latest_rows(clean.read("output_rows"), key).select(*S.OUTPUT_COLUMNS))


def test_backfill_processes_resolvable_blocks_below_frontier(spark, folder):
    store = new_store(spark, folder)
    docs, replies = _docs(spark, folder)
    result = stages.backfill_inputs(store, docs, replies)
    processed = {(r.coin, r.network, r.height) for r in result.headers.collect()}
    con = duckdb_views(folder)
    eligible = {(c, n, h) for c, n, h in con.sql(Q.BACKFILL_PENDING_HEIGHTS_SQL).fetchall()}
    failing = {(c, n, h) for c, n, h, *_ in con.sql(Q.UNRESOLVED_INPUTS_SQL).fetchall()}
    valid = {(c, n, h) for c, n, h, *_ in con.sql(Q.BLOCK_HEADERS_SQL).fetchall()}
    # The reference SQL reads dump documents only; replies feed the regtest scope.
    dumped = {k for k in processed if k[1] != "regtest"}
    assert dumped == {k for k in eligible if k in valid and k not in failing and k[1] != "regtest"}
    assert processed - dumped <= eligible
    inputs = store.read("input_rows")
    assert inputs.where("value is null").count() == 0
    assert {(r.coin, r.network, r.block_height) for r in inputs.select(
        "coin", "network", "block_height").distinct().collect()} == processed
    assert stages.backfill_inputs(store, docs, replies).written == 0


def test_compaction_keeps_latest_rows(spark, folder):
    store = new_store(spark, folder)
    before_status = spark_rows(stages.current_status(store))
    before_rows = spark_rows(V.latest_blocks(store.read("block_rows")))
    before_out = spark_rows(V.latest_outputs(store.read("output_rows")))
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in stages.compact_tables(store).collect()}
    con = duckdb.connect()
    assert counts["block_rows"] == tuple(con.execute(
        f"SELECT count(*), count(DISTINCT (coin, network, height)) FROM '{folder}/block_rows.parquet'").fetchone())
    assert spark_rows(stages.current_status(store)) == before_status
    assert spark_rows(V.latest_blocks(store.read("block_rows"))) == before_rows
    assert spark_rows(V.latest_outputs(store.read("output_rows"))) == before_out
    assert store.read("output_rows").count() == counts["output_rows"][1]
    # A reader that opens the store later sees the compacted copy.
    reopened = ChainStore(spark, store.root)
    assert reopened.read("block_rows").count() == counts["block_rows"][1]


def _split_docs(spark, folder, parts, seed):
    """Write the documents as ``parts`` files in a shuffled arrival order."""
    docs = read_table(spark, folder, "block_docs").toPandas()
    order = list(range(len(docs)))
    random.Random(seed).shuffle(order)
    src = tempfile.mkdtemp(prefix="utxoflow-docs-")
    chunks = [order[i::parts] for i in range(parts)]
    for i, idx in enumerate(chunks):
        spark.createDataFrame(docs.iloc[sorted(idx)], S.RAW_BLOCK_SCHEMA).coalesce(1) \
            .write.parquet(os.path.join(src, f"part-{i:03d}"))
    return src


def test_stream_ingest_reaches_the_fixed_point(spark, folder):
    expected = fixed_point(folder)
    src = _split_docs(spark, folder, parts=3, seed=7)
    store = new_store(spark, folder)
    got = run_ingest(spark, src + "/*", store, max_files_per_trigger=1)
    assert {(r.coin, r.network, r.height): r.status for r in got.collect()} == expected


def small_store(spark, rows):
    root = tempfile.mkdtemp(prefix="utxoflow-store-")
    block_rows_frame(spark, rows).write.parquet(f"{root}/seed")
    return ChainStore(spark, root, seeds={"block_rows": [f"{root}/seed"]})


def test_bounded_runs_pass_a_faulty_height(spark):
    store = small_store(spark, [block_row(h, S.NEW, 0) for h in range(3)])
    # Made-up documents: the lowest height has an invalid version, the next one never arrived.
    docs = docs_frame(spark, [dict(block(0, [coinbase_tx("a")]), version=-1), block(2, [coinbase_tx("c")])])
    for _ in range(3):
        stages.ingest_history(store, docs, limit=1)
    assert status_of(store) == {("BTC", "mainnet", 0): S.NEW, ("BTC", "mainnet", 1): S.NEW, ("BTC", "mainnet", 2): S.UNPROCESSED}
    assert store.read("quarantine").count() == 1


def test_new_rows_are_latest_whatever_the_clock_of_stored_ones(spark):
    row = block_row(0, S.NEW, 0)
    ahead = block_rows_frame(spark, [row]).withColumn("updated_at", F.to_timestamp(F.lit("2031-01-01 00:00:00")))
    root = tempfile.mkdtemp(prefix="utxoflow-store-")
    ahead.write.parquet(f"{root}/seed")
    store = ChainStore(spark, root, seeds={"block_rows": [f"{root}/seed"]})
    stages.ingest_history(store, docs_frame(spark, [block(0, [coinbase_tx("a")])]))
    assert status_of(store) == {("BTC", "mainnet", 0): S.UNPROCESSED}


def test_empty_scope_label_survives_writes_and_compaction(spark):
    store = small_store(spark, [block_row(5, S.NEW, 0)])
    tips = spark.createDataFrame([("BTC", "", 1)], "coin string, network string, tip long")
    assert stages.follow_chain(store, tips).written == 1
    assert stages.follow_chain(store, tips).written == 0
    before = status_of(store)
    stages.compact_tables(store, ("block_rows",))
    assert status_of(store) == before and ("BTC", "", 1) in before
