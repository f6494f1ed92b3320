"""Validation rules and flattening of made-up block documents."""

import math

from tests.support import block, coinbase_tx, docs_frame, tx, vin, vout
from utxoflow.operators import normalize as N
from utxoflow.sources.raw import latest_documents


def _reasons(spark, blocks):
    rejects = N.validate_blocks(docs_frame(spark, blocks))
    return sorted((r.height, r.reason) for r in rejects.collect())


def test_each_rule_rejects_its_block(spark):
    ok = [coinbase_tx("c")]
    blocks = [
        block(1, ok, bits="zzzz"),
        block(2, ok, bits="1d00 ffff"),
        block(4294967305, ok),
        block(4, ok, version=-1),
        block(5, ok, size=-1),
        block(6, [tx("t", [vin(coinbase="01")], [vout(1.0, address="a")], size=-1)]),
        block(7, [tx("t", [vin(coinbase="01")], [vout(1.0, address="a")], vsize=4294967296)]),
        block(8, [tx("t", [vin(coinbase="01")], [vout(1.0, address="a")], version=-5)]),
        block(9, [tx("t", [vin(coinbase="01")], [vout(-0.1, address="a")])]),
        block(10, [tx("t", [vin(coinbase="01")], [vout(math.inf, address="a")])]),
        block(11, [tx("t", [vin(coinbase="01")], [vout(math.nan, address="a")])]),
        block(12, [tx("t", [vin(coinbase="01")], [vout(1.0, hex_="zz")])]),
        block(13, [tx("t", [vin(coinbase="01")], [vout(1.0, hex_="abc", address="has")])]),
        block(14, [tx("t", [vin(coinbase="01")], [vout(1.0, hex_="abc", addresses=["x"])])]),
        block(15, ok, bits="1ffffffff", version=-1),
    ]
    assert _reasons(spark, blocks) == [
        (1, "bad_bits"), (2, "bad_bits"), (4, "bad_version"), (5, "bad_size"), (6, "bad_tx_size"),
        (7, "bad_tx_vsize"), (8, "bad_tx_version"), (9, "bad_value"), (10, "bad_value"),
        (11, "bad_value"), (12, "bad_script_hex"), (15, "bad_bits"), (15, "bad_version"),
        (4294967305, "bad_height")]


def test_latest_received_document_is_used(spark):
    older = block(3, [coinbase_tx("old")], received=0, hash_="a")
    newer = block(3, [coinbase_tx("new")], received=10, hash_="b", version=-1)
    docs = latest_documents(docs_frame(spark, [older, newer]))
    assert [r.hash for r in docs.collect()] == ["b"]
    assert _reasons(spark, [older, newer]) == [(3, "bad_version")]


def _brute_latest(blocks):
    best = {}
    for b in blocks:
        key = (b["coin"], b["network"], b["height"])
        rank = (b["received_at"], b["hash"])
        if key not in best or rank > best[key]:
            best[key] = rank
    return sorted((*k, v[1], str(v[0])) for k, v in best.items())


def test_dedupe_keeps_the_latest_document(spark):
    blocks = [
        block(1, [coinbase_tx("a")], received=5, hash_="x"),
        block(1, [coinbase_tx("a")], received=5, hash_="x"),          # exact copy
        block(2, [coinbase_tx("b")], received=1, hash_="old"),
        block(2, [coinbase_tx("b")], received=9, hash_="new"),        # arrives later
        block(2, [coinbase_tx("b")], received=9, hash_="new"),
        block(3, [coinbase_tx("c")], received=3, hash_="p"),
        block(3, [coinbase_tx("c")], received=3, hash_="q"),          # tie broken by hash
        block(3, [coinbase_tx("c")], network="testnet", received=0, hash_="t"),
        block(3, [coinbase_tx("c")], coin="btc", received=0, hash_="lower"),
        block(4, [coinbase_tx("d")], received=2, hash_="only"),
    ]
    want = _brute_latest(blocks)

    def got(docs):
        return sorted((r.coin, r.network, r.height, r.hash, str(r.received_at)) for r in docs.collect())

    docs = docs_frame(spark, blocks)
    assert got(latest_documents(docs)) == want
    singles = [b for b in blocks if b["height"] == 4 or b["network"] == "testnet"]
    assert got(latest_documents(docs_frame(spark, singles))) == _brute_latest(singles)
    # No winner has an exact copy.
    untied = [b for i, b in enumerate(blocks) if i not in (1, 4)]
    untied.append(dict(block(5, [coinbase_tx("e")], received=1), hash=None))    # reply without a hash
    untied.append(block(5, [coinbase_tx("e")], received=0, hash_="older"))
    want = _brute_latest([dict(b, hash=b["hash"] or "") for b in untied])
    got_untied = [(c, n, h, x or "", t) for c, n, h, x, t in got(latest_documents(docs_frame(spark, untied)))]
    assert sorted(got_untied) == want


def test_headers_and_flattening(spark):
    txs = [tx("txa", [vin(coinbase="01")], [vout(0.5, address="a")], size=10),
           tx("txb", [vin(txid="prev", vout=0, sequence=456, witness=["w1"])],
              [vout(0.7, address="b"), vout(0.00000001, addresses=["c", "d"])], size=11)]
    docs = docs_frame(spark, [block(7, txs, time_=1700000010, bits="1d00ffff", size=1234, version=2, nonce=9)])
    valid, rejects = N.split_valid(docs)
    assert rejects.count() == 0
    h = N.block_headers(valid).first()
    assert (h.height, h.bits, h.tx_count, h.status, str(h.timestamp)) == \
        (7, 486604799, 2, "unprocessed", "2023-11-14 22:13:30")
    t = sorted((r.txid, r.tx_index, r.input_count, r.output_count, r.fee) for r in N.flatten_transactions(valid).collect())
    assert t == [("txa", 0, 1, 1, 0), ("txb", 1, 1, 2, 0)]
    o = sorted((r.txid, r.output_index, r.value, r.addresses) for r in N.flatten_outputs(valid).collect())
    assert o == [("txa", 0, 50000000, ["a"]), ("txb", 0, 70000000, ["b"]), ("txb", 1, 1, ["c", "d"])]
    i = sorted((r.txid, r.input_index, r.prev_txid, r.prev_vout, r.is_coinbase, r.sequence, r.witness,
                r.script_sig_hex, r.value, r.addresses) for r in N.flatten_inputs(valid).collect())
    assert i == [("txa", 0, "", 0, True, 4294967295, [], "", 0, []),
                 ("txb", 0, "prev", 0, False, 456, ["w1"], "", 0, [])]


def test_placeholders(spark):
    heights = spark.createDataFrame([("BTC", "mainnet", 101), ("BTC", "mainnet", 102)],
                                    "coin string, network string, height long")
    rows = N.placeholder_blocks(heights).collect()
    assert [r.height for r in rows] == [101, 102]
    assert all(r.hash == "0" * 64 and r.merkleroot == "0" * 64 and r.status == "new"
               and str(r.timestamp) == "1970-01-01 00:00:00" and r.tx_count == 0 for r in rows)


def test_height_bounds_filter_keeps_each_scope_range(spark):
    from utxoflow.plans.stages import height_bounds_filter
    heights = spark.createDataFrame(
        [("BTC", "mainnet", 5), ("BTC", "mainnet", 9), ("BTC", "testnet", 2), ("btc", "", 0)],
        "coin string, network string, height long")
    rows = spark.createDataFrame(
        [("BTC", "mainnet", h) for h in range(12)] + [("BTC", "testnet", h) for h in range(4)]
        + [("btc", "", 0), ("btc", "", 1), ("LTC", "mainnet", 5)],
        "coin string, network string, height long")
    kept = sorted(tuple(r) for r in rows.where(height_bounds_filter(heights)).collect())
    assert kept == ([("BTC", "mainnet", h) for h in range(5, 10)] + [("BTC", "testnet", 2)]
                    + [("btc", "", 0)])
    empty = heights.where("false")
    assert rows.where(height_bounds_filter(empty)).count() == 0


def test_null_transaction_lists_and_arrays_flatten_to_nothing(spark):
    no_list = dict(block(20, []), tx=None)
    odd_tx = tx("t", None, None, size=5)                      # a tx with neither inputs nor outputs
    docs = docs_frame(spark, [no_list, block(21, [coinbase_tx("c"), odd_tx])])
    valid, rejects = N.split_valid(docs)
    assert rejects.count() == 0
    headers = sorted((h.height, h.tx_count) for h in N.block_headers(valid).collect())
    assert headers == [(20, 0), (21, 2)]
    txs = sorted((t.block_height, t.tx_index, t.txid, t.input_count, t.output_count)
                 for t in N.flatten_transactions(valid).collect())
    assert txs == [(21, 0, "c", 1, 1), (21, 1, "t", 0, 0)]
    assert [(o.txid, o.output_index) for o in N.flatten_outputs(valid).collect()] == [("c", 0)]
    assert [(i.txid, i.input_index) for i in N.flatten_inputs(valid).collect()] == [("c", 0)]
