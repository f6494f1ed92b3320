"""Resolution of inputs: stored and same-block spends, forward references, missing outputs."""

from tests.support import block, coinbase_tx, docs_frame, output_row, output_rows_frame, tx, vin, vout
from utxoflow.operators import normalize as N
from utxoflow.operators import resolve as R


def _resolve(spark, blocks, stored):
    valid = N.split_valid(docs_frame(spark, blocks))[0]
    return R.resolve_all(valid, output_rows_frame(spark, stored))


def test_stored_spend_and_coinbase(spark):
    blocks = [block(10, [coinbase_tx("cb"), tx("spend", [vin("ext", 0, sequence=456, witness=["w1"])],
                                                [vout(1.0, address="x")])])]
    got = {r.txid: r for r in _resolve(spark, blocks, [output_row("ext", 0, 5000000000, ["extAddr"])]).collect()}
    assert (got["cb"].value, got["cb"].addresses, got["cb"].reason) == (0, [], None)
    s = got["spend"]
    assert (s.value, s.addresses, s.witness, s.sequence, s.same_block) == (5000000000, ["extAddr"], ["w1"], 456, False)


def test_missing_vout_and_unknown_txid(spark):
    blocks = [block(10, [coinbase_tx("cb"),
                         tx("a", [vin("prev", 1)], [vout(1.0, address="x")]),
                         tx("b", [vin("nowhere", 0)], [vout(1.0, address="x")]),
                         tx("c", [vin("gappy", 1), vin("gappy", 2)], [vout(1.0, address="x")])])]
    stored = [output_row("prev", 0, 1), output_row("gappy", 0, 1), output_row("gappy", 2, 7, ["g"])]
    got = sorted((r.txid, r.input_index, r.value, r.reason) for r in _resolve(spark, blocks, stored).collect()
                 if not r.is_coinbase)
    assert got == [("a", 0, None, "missing_vout"), ("b", 0, None, "missing_vout"),
                   ("c", 0, None, "missing_vout"), ("c", 1, 7, None)]


def test_same_block_spend_and_forward_reference(spark):
    blocks = [block(20, [coinbase_tx("cb", 50.0, "m"),
                         tx("early", [vin("cb", 0)], [vout(1.0, address="e0"), vout(2.0, address="e1")]),
                         tx("mid", [vin("early", 1), vin("late", 0), vin("early", 5)], [vout(0.5, address="m0")]),
                         tx("late", [vin("early", 0)], [vout(0.1, address="l0")])])]
    # The stored table knows "late" and index 5 of "early": the block's own view wins.
    stored = [output_row("late", 0, 999, ["stored"]), output_row("early", 5, 999, ["stored"])]
    got = {(r.txid, r.input_index): r for r in _resolve(spark, blocks, stored).collect()}
    assert (got[("early", 0)].value, got[("early", 0)].addresses, got[("early", 0)].funding_index) == \
        (5000000000, ["m"], 0)
    assert (got[("mid", 0)].value, got[("mid", 0)].addresses) == (200000000, ["e1"])
    assert (got[("mid", 1)].value, got[("mid", 1)].reason) == (None, "forward_reference")
    assert (got[("mid", 2)].value, got[("mid", 2)].reason) == (None, "missing_vout")
    assert got[("late", 0)].value == 100000000


def test_duplicate_lookup_rows_do_not_multiply_and_networks_do_not_mix(spark):
    blocks = [block(5, [coinbase_tx("cb"), tx("s", [vin("dup", 0)], [vout(1.0, address="x")])])]
    stored = [output_row("dup", 0, 10, ["old"], height=1, updated=1),
              output_row("dup", 0, 10, ["old"], height=1, updated=1),
              output_row("dup", 0, 20, ["new"], height=3, updated=2),
              output_row("dup", 0, 30, ["other"], height=1, updated=9, network="testnet")]
    rows = [r for r in _resolve(spark, blocks, stored).collect() if not r.is_coinbase]
    assert [(r.value, r.addresses, r.funding_height) for r in rows] == [(20, ["new"], 3)]


def test_external_txids_and_resolve_txids(spark):
    blocks = [block(5, [coinbase_tx("cb"), tx("s", [vin("cb", 0), vin("ext", 0), vin("ext", 1)],
                                             [vout(1.0, address="x")])])]
    valid = N.split_valid(docs_frame(spark, blocks))[0]
    ext = R.external_prev_txids(valid).collect()
    assert [(r.block_height, r.prev_txid) for r in ext] == [(5, "ext")]
    req = spark.createDataFrame([("BTC", "mainnet", "cached"), ("BTC", "mainnet", "fetch"),
                                 ("BTC", "mainnet", "cached")], "coin string, network string, txid string")
    stored = output_rows_frame(spark, [output_row("cached", 1, 20, ["b"]), output_row("cached", 0, 10, ["a"])])
    got = {r.txid: r for r in R.resolve_txids(req, stored).collect()}
    assert len(got) == 2
    assert [(o.output_index, o.value, o.addresses) for o in got["cached"].outputs] == [(0, 10, ["a"]), (1, 20, ["b"])]
    assert got["cached"].found and not got["fetch"].found and got["fetch"].outputs == []


def test_input_row_count_is_kept(spark):
    blocks = [block(h, [coinbase_tx(f"cb{h}"), tx(f"t{h}", [vin(f"cb{h}", 0), vin("x", 0)],
                                                   [vout(1.0, address="a")])]) for h in range(20)]
    resolved = _resolve(spark, blocks, [output_row("x", 0, 5)] * 3)
    assert resolved.count() == 60
    assert resolved.where("reason is not null").count() == 0


def test_coinbase_inputs_match_no_output_even_one_with_an_empty_txid(spark):
    # A stored row with an empty txid at index 0 (dirty data) shares the key a
    # coinbase input names; it must not be taken as spent.
    blocks = [block(11, [coinbase_tx("cb11"), tx("pay", [vin("", 0)], [vout(1.0, address="x")])]),
              block(12, [coinbase_tx("cb12")])]
    stored = [output_row("", 0, 777, ["empty"], height=1)]
    got = {r.txid: r for r in _resolve(spark, blocks, stored).collect()}
    for cb in ("cb11", "cb12"):
        r = got[cb]
        assert (r.is_coinbase, r.prev_txid, r.prev_vout, r.value, r.addresses, r.reason,
                r.same_block, r.funding_height) == (True, "", 0, 0, [], None, False, None)
    # A non-coinbase input that really names the empty txid does resolve to it.
    assert (got["pay"].value, got["pay"].addresses, got["pay"].reason) == (777, ["empty"], None)


def test_same_block_spends_stay_with_their_document(spark):
    blocks = [block(7, [tx("a", [vin("old", 0)], [vout(1.0, address="x"), vout(2.0, address="y")]),
                        tx("b", [vin("a", 1), vin("a", 5), vin("c", 0)], [vout(1.0)]), tx("c", [vin("a", 0)], [vout(1.0)])])]
    spends = R.resolve_same_block_spends(N.split_valid(docs_frame(spark, blocks))[0])
    assert sorted((r.txid, r.prev_vout, r.funding_index, r.value, *r.addresses) for r in spends.collect()) == [
        ("b", 1, 0, 200_000_000, "y"), ("c", 0, 0, 100_000_000, "x")]
    plan = spends._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def _joins(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("- Join ")


def test_only_spends_of_older_outputs_are_joined(spark):
    resolved = R.resolve_inputs(N.split_valid(docs_frame(spark, [block(7, [coinbase_tx("a")])]))[0], output_rows_frame(spark, []))
    assert _joins(resolved) == 2    # stored outputs with the txids asked for, inputs with what was found


def test_spend_edges_join_only_stored_outputs(spark):
    spends = [tx("a", [vin("old", 0)], [vout(1.0, address="x")]), tx("b", [vin("a", 0)], [vout(1.0)])]
    resolved = R.resolve_all(N.split_valid(docs_frame(spark, [block(7, spends)]))[0],
                             output_rows_frame(spark, [output_row("old", 0, 5, ["o"], height=2)]))
    edges = R.spend_edges(resolved)
    assert _joins(edges) == 2
    assert sorted((r.txid, r.funding_height, r.same_block, r.value) for r in edges.collect()) == [
        ("a", 2, False, 5), ("b", 7, True, 100_000_000)]


def test_stored_outputs_are_shuffled_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        resolved = _resolve(spark, [block(7, [tx("a", [vin("old", 0)], [vout(1.0)])])], [output_row("old", 0, 5)])
        plan = resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning(") == 3    # stored outputs, the ones asked for, inputs
