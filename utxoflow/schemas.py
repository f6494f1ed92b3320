"""Explicit schemas and keys of the raw documents and the five chain tables.

Nothing is inferred: block documents are read or parsed with ``DOC_SCHEMA``
and every stored table has a fixed column list. A chain scope is the pair
``(coin, network)`` and leads every key.
"""

from __future__ import annotations

from pyspark.sql import types as T

SCOPE = ["coin", "network"]

# The fields of a node's verbose block reply that the jobs read.
SCRIPT_SIG = T.StructType([
    T.StructField("asm", T.StringType()),
    T.StructField("hex", T.StringType()),
])
VIN = T.StructType([
    T.StructField("coinbase", T.StringType()),
    T.StructField("txid", T.StringType()),
    T.StructField("vout", T.LongType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("scriptSig", SCRIPT_SIG),
    T.StructField("txinwitness", T.ArrayType(T.StringType())),
])
SCRIPT_PUBKEY = T.StructType([
    T.StructField("asm", T.StringType()),
    T.StructField("hex", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("addresses", T.ArrayType(T.StringType())),
])
VOUT = T.StructType([
    T.StructField("value", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("scriptPubKey", SCRIPT_PUBKEY),
])
TX = T.StructType([
    T.StructField("txid", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("vsize", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("locktime", T.LongType()),
    T.StructField("vin", T.ArrayType(VIN)),
    T.StructField("vout", T.ArrayType(VOUT)),
])
DOC_FIELDS = [
    T.StructField("hash", T.StringType()),
    T.StructField("height", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("merkleroot", T.StringType()),
    T.StructField("bits", T.StringType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("difficulty", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("tx", T.ArrayType(TX)),
]
# Body of one block reply (JSON text).
DOC_SCHEMA = T.StructType(DOC_FIELDS)

# A fetched block document as stored in a dump: scope, arrival time, body.
RAW_BLOCK_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    *DOC_FIELDS,
])

# Raw JSON replies of a node, one per requested height.
RPC_REPLY_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("height", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

VERSION_FIELDS = [
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("write_seq", T.LongType()),
]

BLOCK_FIELDS = [
    T.StructField("coin", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("height", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("version", T.LongType()),
    T.StructField("merkleroot", T.StringType()),
    T.StructField("bits", T.LongType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("difficulty", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("tx_count", T.LongType()),
    T.StructField("status", T.StringType()),
]
BLOCK_SCHEMA = T.StructType(BLOCK_FIELDS + VERSION_FIELDS)
BLOCK_COLUMNS = [f.name for f in BLOCK_FIELDS]
BLOCK_KEY = SCOPE + ["height"]

TRANSACTION_FIELDS = [
    T.StructField("coin", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("txid", T.StringType()),
    T.StructField("block_height", T.LongType()),
    T.StructField("tx_index", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("size", T.LongType()),
    T.StructField("vsize", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("locktime", T.LongType()),
    T.StructField("fee", T.LongType()),
    T.StructField("input_count", T.LongType()),
    T.StructField("output_count", T.LongType()),
]
TRANSACTION_SCHEMA = T.StructType(TRANSACTION_FIELDS + VERSION_FIELDS)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_FIELDS]
TRANSACTION_KEY = SCOPE + ["block_height", "txid"]

OUTPUT_FIELDS = [
    T.StructField("coin", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("block_height", T.LongType()),
    T.StructField("txid", T.StringType()),
    T.StructField("output_index", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("script_type", T.StringType()),
    T.StructField("script_hex", T.StringType()),
    T.StructField("script_asm", T.StringType()),
    T.StructField("addresses", T.ArrayType(T.StringType())),
]
OUTPUT_SCHEMA = T.StructType(OUTPUT_FIELDS + VERSION_FIELDS)
OUTPUT_COLUMNS = [f.name for f in OUTPUT_FIELDS]
OUTPUT_KEY = SCOPE + ["block_height", "txid", "output_index"]

LOOKUP_FIELDS = [
    T.StructField("coin", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("txid", T.StringType()),
    T.StructField("output_index", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("addresses", T.ArrayType(T.StringType())),
]
LOOKUP_SCHEMA = T.StructType(LOOKUP_FIELDS + VERSION_FIELDS)
LOOKUP_COLUMNS = [f.name for f in LOOKUP_FIELDS]
LOOKUP_KEY = SCOPE + ["txid", "output_index"]

INPUT_FIELDS = [
    T.StructField("coin", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("block_height", T.LongType()),
    T.StructField("txid", T.StringType()),
    T.StructField("input_index", T.LongType()),
    T.StructField("prev_txid", T.StringType()),
    T.StructField("prev_vout", T.LongType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("is_coinbase", T.BooleanType()),
    T.StructField("value", T.LongType()),
    T.StructField("script_sig_hex", T.StringType()),
    T.StructField("script_sig_asm", T.StringType()),
    T.StructField("witness", T.ArrayType(T.StringType())),
    T.StructField("addresses", T.ArrayType(T.StringType())),
]
INPUT_SCHEMA = T.StructType(INPUT_FIELDS + VERSION_FIELDS)
INPUT_COLUMNS = [f.name for f in INPUT_FIELDS]
INPUT_KEY = SCOPE + ["block_height", "txid", "input_index"]

NODE_CALL_SCHEMA = T.StructType([
    T.StructField("call_no", T.LongType()),
    T.StructField("coin", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("argument", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

CHAIN_SCOPE_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

OP_EVENT_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("component", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("coin", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("batch_size", T.LongType()),
])

# Block statuses, in the order the three stages advance a height.
NEW, UNPROCESSED, PROCESSED = "new", "unprocessed", "processed"
