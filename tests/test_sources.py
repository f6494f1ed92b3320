"""Node replies are decoded like a strict JSON decoder would; document scans keep the latest."""

import datetime as dt
import json

import duckdb

from tests.support import data_dir
from utxoflow.sources import raw
from utxoflow.sources.tables import read_table

UINT32 = 4294967295


def not_json(constant):
    """NaN and Infinity, which Python's decoder would take."""
    raise ValueError(constant)


def strict_ok(body):
    """Plain-Python statement of which reply bodies decode."""
    if body is None:
        return False
    try:
        doc = json.loads(body, parse_constant=not_json)
    except ValueError:
        return False
    if not isinstance(doc, dict):
        return False

    def is_int(v):
        return v is None or (isinstance(v, int) and not isinstance(v, bool))

    def in_u32(v):
        return v is None or 0 <= v <= UINT32

    if not all(is_int(doc.get(k)) for k in ("height", "time", "version", "size", "nonce")):
        return False
    if not in_u32(doc.get("nonce")):
        return False
    for t in doc.get("tx") or []:
        if not all(is_int(t.get(k)) for k in ("size", "vsize", "version", "locktime")):
            return False
        if not in_u32(t.get("locktime")):
            return False
        for i in t.get("vin") or []:
            if not (is_int(i.get("vout")) and is_int(i.get("sequence"))
                    and in_u32(i.get("vout")) and in_u32(i.get("sequence"))):
                return False
    return True


def test_made_up_replies(spark):
    good = {"hash": "h", "height": 3, "time": 1, "version": 1, "merkleroot": "m", "bits": "1d00ffff",
            "nonce": 5, "difficulty": 1.0, "size": 10, "confirmations": 4,
            "tx": [{"txid": "t", "size": 1, "vsize": 1, "version": 1, "locktime": 0,
                    "vin": [{"coinbase": "00", "sequence": UINT32}], "vout": []}]}
    # Made-up node replies, most of them deliberately broken for the test.
    bodies = [
        json.dumps(good),
        json.dumps(good)[:-7],                       # truncated
        None,
        json.dumps({**good, "nonce": UINT32 + 1}),
        json.dumps({**good, "height": "3"}),         # text height
        json.dumps({**good, "tx": []}) + " trailing",
        json.dumps([good]),
        json.dumps({k: v for k, v in good.items() if k != "tx"}),
        "\n" + json.dumps(good, indent=1) + "\r\n",
        json.dumps(good) + json.dumps(good),
        json.dumps(good) + "," + json.dumps(good),
        json.dumps(good).replace('"', "'"),
        json.dumps({**good, "difficulty": float("nan")}),
        "", "null",
        '{"height":1}],"docs":[{"height":5}', '{"height":1}]} {"docs":[{"height":5}', '{"height":1}]] [[{"height":5}',
    ]
    rows = [("BTC", "regtest", 3, dt.datetime(2024, 1, 1), b) for b in bodies]
    df = spark.createDataFrame(rows, "coin string, network string, height long, received_at timestamp, body string")
    got = [(r.ok, r.reason, r.tx_count) for r in raw.parse_rpc_replies(df).collect()]
    assert got == [(True, None, 1), (False, "corrupt_document", None), (False, "corrupt_document", None),
                   (False, "corrupt_document", None), (False, "corrupt_document", None),
                   (False, "corrupt_document", None), (False, "corrupt_document", None), (True, None, 0), (True, None, 1),
                   *[(False, "corrupt_document", None)] * 9]


def test_replies_match_strict_decoder(spark):
    for scale in ("sf0.01", "sf0.1"):
        folder = data_dir(scale)
        parsed = raw.parse_rpc_replies(read_table(spark, folder, "rpc_replies")).collect()
        bodies = duckdb.connect().execute(
            f"SELECT body FROM '{folder}/rpc_replies.parquet'").fetchall()
        assert sorted(r.ok for r in parsed) == sorted(strict_ok(b) for (b,) in bodies)


def test_scan_raw_blocks_keeps_latest_document(spark):
    folder = data_dir("sf0.01")
    scanned = raw.scan_raw_blocks(read_table(spark, folder, "block_docs"),
                                  read_table(spark, folder, "rpc_replies")).collect()
    keys = [(r.coin, r.network, r.height) for r in scanned]
    assert len(keys) == len(set(keys))
    con = duckdb.connect()
    latest = dict(((c, n, h), r) for c, n, h, r in con.execute(
        f"SELECT coin, network, height, max(received_at) FROM '{folder}/block_docs.parquet' GROUP BY ALL"
    ).fetchall())
    for r in scanned:
        if (r.coin, r.network, r.height) in latest and r.network != "regtest":
            want = latest[(r.coin, r.network, r.height)].astimezone(dt.timezone.utc).replace(tzinfo=None)
            assert r.received_at == want
