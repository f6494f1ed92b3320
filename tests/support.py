"""Helpers shared by the tests: data folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["block_docs", "rpc_replies", "block_rows", "output_rows", "op_events", "chain_scopes"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(value, digits: int = 6):
    """A comparable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isinf(value) or math.isnan(value):
            return str(value)
        if value == int(value) and abs(value) < 2 ** 53:
            return int(value)
        return round(value, digits)
    if isinstance(value, int):
        return value
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def normalized(rows, digits: int = 6) -> list:
    out = [tuple(norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return normalized(df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    by_name = {c: i for i, c in enumerate(rel.columns)}
    rows = rel.fetchall()
    return normalized([[r[by_name[c]] for c in columns] for r in rows])


def diff(a: list, b: list, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}"


# Made-up block documents for unit tests ------------------------------------------

def vin(txid=None, vout=None, coinbase=None, sequence=4294967295, sig_hex=None, witness=None):
    sig = None if sig_hex is None else {"asm": "", "hex": sig_hex}
    return {"coinbase": coinbase, "txid": txid, "vout": vout, "sequence": sequence,
            "scriptSig": sig, "txinwitness": witness}


def vout(value, n=0, hex_="", type_="pubkeyhash", address=None, addresses=None):
    return {"value": value, "n": n, "scriptPubKey": {"asm": "", "hex": hex_, "type": type_,
                                                     "address": address, "addresses": addresses}}


def tx(txid, vins, vouts, size=100, vsize=100, version=1, locktime=0):
    return {"txid": txid, "size": size, "vsize": vsize, "version": version, "locktime": locktime,
            "vin": vins, "vout": vouts}


def coinbase_tx(txid, value=50.0, address="miner"):
    return tx(txid, [vin(coinbase="04ffff")], [vout(value, address=address)])


def block(height, txs, coin="BTC", network="mainnet", received=0, hash_=None, time_=1700000000,
          version=1, bits="1d00ffff", nonce=1, difficulty=1.0, size=100):
    import datetime as _dt
    return {"coin": coin, "network": network,
            "received_at": _dt.datetime(2024, 1, 1) + _dt.timedelta(seconds=received),
            "hash": hash_ or f"h{height}", "height": height, "time": time_, "version": version,
            "merkleroot": "m", "bits": bits, "nonce": nonce, "difficulty": difficulty, "size": size,
            "tx": txs}


def docs_frame(spark, blocks):
    from utxoflow.schemas import RAW_BLOCK_SCHEMA
    return spark.createDataFrame(blocks, RAW_BLOCK_SCHEMA)


def block_row(height, status, updated, seq=None, coin="BTC", network="mainnet"):
    import datetime as _dt
    return (coin, network, height, "h", _dt.datetime(2024, 1, 1), 1, "m", 1, 1, 1.0, 100, 1, status,
            _dt.datetime(2024, 1, 1) + _dt.timedelta(seconds=updated), seq if seq is not None else updated)


def block_rows_frame(spark, rows):
    from utxoflow.schemas import BLOCK_SCHEMA
    return spark.createDataFrame(rows, BLOCK_SCHEMA)


def output_row(txid, index, value, addresses=(), height=1, updated=0, seq=None, coin="BTC",
               network="mainnet"):
    import datetime as _dt
    return (coin, network, height, txid, index, value, "pubkeyhash", "", "", list(addresses),
            _dt.datetime(2024, 1, 1) + _dt.timedelta(seconds=updated), seq if seq is not None else updated)


def output_rows_frame(spark, rows):
    from utxoflow.schemas import OUTPUT_SCHEMA
    return spark.createDataFrame(rows, OUTPUT_SCHEMA)
