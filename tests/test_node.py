"""Fetching block documents from a node, with the node's replies served in-process."""

import json

from utxoflow.sources.node import fetch_replies, scan_live_node


def _fake_node(blocks, calls):
    """A transport answering JSON-RPC batches from ``blocks`` (height -> made-up block)."""
    by_hash = {b["hash"]: b for b in blocks.values()}

    def post(url, body, headers, timeout):
        batch = json.loads(body)
        calls.append((url, headers.get("Authorization"), [c["method"] for c in batch]))
        out = []
        for c in batch:
            if c["method"] == "getblockhash" and c["params"][0] in blocks:
                out.append({"id": c["id"], "result": blocks[c["params"][0]]["hash"], "error": None})
            elif c["method"] == "getblock" and c["params"][0] in by_hash and c["params"][0] != "h2":
                out.append({"id": c["id"], "result": by_hash[c["params"][0]], "error": None})
            else:
                out.append({"id": c["id"], "result": None, "error": {"code": -8, "message": "not found"}})
        return json.dumps(out).encode()
    return post


def _block(height):
    # Made-up block in the node's reply shape.
    return {"hash": f"h{height}", "height": height, "time": 1700000000 + height, "version": 1,
            "merkleroot": "m", "bits": "1d00ffff", "nonce": 7, "difficulty": 1.0, "size": 200,
            "confirmations": 3,
            "tx": [{"txid": f"cb{height}", "size": 100, "vsize": 100, "version": 1, "locktime": 0,
                    "vin": [{"coinbase": "04ff", "sequence": 4294967295}],
                    "vout": [{"value": 50.0, "n": 0,
                              "scriptPubKey": {"asm": "", "hex": "", "type": "pubkeyhash",
                                               "address": f"a{height}"}}]}]}


def test_fetch_replies_one_row_per_height_and_failed_calls_stay_null(spark):
    blocks = {h: _block(h) for h in (0, 1, 2)}
    calls = []
    heights = spark.createDataFrame([("BTC", "regtest", h) for h in (0, 1, 2, 3)],
                                    "coin string, network string, height long")
    # Made-up endpoint and credentials; the transport never leaves the process.
    rows = fetch_replies(heights, "http://node.invalid:18443", partitions=2, user="u", password="p",
                         batch=3, post=_fake_node(blocks, calls)).collect()
    got = {r.height: r.body for r in rows}
    assert set(got) == {0, 1, 2, 3}
    assert json.loads(got[0])["hash"] == "h0" and json.loads(got[1])["tx"][0]["txid"] == "cb1"
    assert got[2] is None and got[3] is None
    assert all(auth == "Basic dTpw" for _, auth, _ in calls)


def test_scan_live_node_parses_documents(spark):
    blocks = {h: _block(h) for h in (0, 1)}
    heights = spark.createDataFrame([("BTC", "regtest", 0), ("BTC", "regtest", 1), ("BTC", "regtest", 9)],
                                    "coin string, network string, height long")
    docs = scan_live_node(heights, "http://node.invalid:18443", partitions=1, post=_fake_node(blocks, []))
    got = sorted((d.height, d.hash, d.tx[0].vout[0].scriptPubKey.address) for d in docs.collect())
    assert got == [(0, "h0", "a0"), (1, "h1", "a1")]
