"""Jobs over stored block documents use the latest one per height without moving whole documents."""

import re

from tests.support import block, coinbase_tx, docs_frame, tx, vin, vout
from utxoflow import jobs
from utxoflow.sources import raw


def stored(spark, folder, *files):
    for blocks in files:
        docs_frame(spark, blocks).coalesce(1).write.mode("append").parquet(f"{folder}/block_docs.parquet")
    return str(folder)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def repeated_blocks():
    """Made-up files in which blocks come again: later, as exact copies and with another hash."""
    first = [block(h, [coinbase_tx(f"a{h}")], received=h % 7, hash_=f"a{h}") for h in range(150)]
    second = [block(h, [coinbase_tx(f"b{h}")], received=3, hash_=f"b{h}") for h in range(0, 150, 5)]
    return first, second + first[:70], [block(3, [coinbase_tx("t")], network="testnet")] + second[:4]


def test_flatten_outputs_ranks_documents_without_their_transactions(spark, tmp_path):
    files = repeated_blocks()
    folder = stored(spark, tmp_path, *files)
    outputs = jobs.flatten_outputs(spark, folder)
    ranked = plan(outputs).split("Window [")
    assert len(ranked) == 2 and "received_at#" in ranked[1] and "tx#" not in ranked[1]
    expected = raw.latest_documents(docs_frame(spark, [b for f in files for b in f])).selectExpr("network", "height", "tx[0].txid")
    assert sorted((r.network, r.block_height, r.txid) for r in outputs.collect()) == sorted(map(tuple, expected.collect()))


def test_output_rows_do_not_carry_their_transaction(spark, tmp_path):
    folder = stored(spark, tmp_path, [block(1, [tx("t", [vin(coinbase="00")], [vout(1.0, address="x"), vout(2.0, address="y")])])])
    addresses = jobs.enrich_addresses(spark, folder)
    carried = re.search(r"Generate posexplode\([^\n]*\), \[([^\]\n]*)\], false, \[output_index", plan(addresses)).group(1)
    assert [re.sub("#.*", "", c.strip()) for c in carried.split(",")] == ["coin", "network", "block_height", "txid"]
    assert sorted((r.output_index, *r.addresses) for r in addresses.collect()) == [(0, "x"), (1, "y")]


def test_output_lookup_moves_no_outputs(spark, tmp_path):
    lookup = jobs.output_lookup(spark, stored(spark, tmp_path, *repeated_blocks()))
    ranked = plan(lookup).split("Window [")
    assert "Exchange hashpartitioning" not in ranked[0].split("BroadcastExchange")[0] and "tx#" not in ranked[1]
    assert lookup.count() == 151
