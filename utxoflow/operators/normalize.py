"""Validate block documents and flatten them into the five stored row shapes.

All of these are narrow projections of one document at a time
(``posexplode`` over the nested arrays plus column expressions): they need no
shuffle, so they scale with the number of input files.

Transactions are reached one field at a time (``tx.size``, ``tx.vout``) and
exploded as zipped arrays of only the fields a job uses, never as whole
structs, so Parquet reads only those nested columns: flattening outputs, for
example, never reads the inputs' scripts and witnesses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoflow import schemas as S
from utxoflow.functions.addresses import output_addresses
from utxoflow.functions.conversions import (
    amount_is_valid, bits_are_valid, epoch_seconds_to_timestamp, hex_is_valid,
    is_uint32, parse_bits, to_satoshis,
)

ZERO_HASH = "0" * 64

REASONS = ["bad_bits", "bad_height", "bad_version", "bad_size", "bad_tx_size",
           "bad_tx_vsize", "bad_tx_version", "bad_value", "bad_script_hex"]


def _tx_field(name: str) -> Column:
    """One field of every transaction of the document, as an array."""
    return F.coalesce(F.col("tx").getField(name), F.array())


def tx_count() -> Column:
    """Number of tx entries (0 when the list is null); reads only the txids."""
    return F.size(_tx_field("txid")).cast("long")


def output_value() -> Column:
    """Satoshis of all outputs of a document."""
    vouts = F.flatten(F.transform(_tx_field("vout"), lambda v: F.coalesce(v, F.array())))
    return F.aggregate(vouts, F.lit(0).cast("long"), lambda total, o: total + to_satoshis(o.getField("value")))


def _any_tx(name: str, pred) -> Column:
    return F.exists(_tx_field(name), pred)


def _any_vout(pred) -> Column:
    return _any_tx("vout", lambda vouts: F.exists(F.coalesce(vouts, F.array()), pred))


def zipped_txs(*fields: str) -> Column:
    """The transactions as an array of structs holding only ``fields``."""
    return F.coalesce(F.arrays_zip(*[F.col("tx").getField(f).alias(f) for f in fields]), F.array())


def _script_hex_is_bad(o: Column) -> Column:
    spk = o.getField("scriptPubKey")
    has_address = F.coalesce(spk.getField("address"), F.lit("")) != ""
    has_list = F.coalesce(F.size(spk.getField("addresses")), F.lit(0)) > 0
    return ~has_address & ~has_list & ~hex_is_valid(spk.getField("hex"))


def reject_reasons() -> Column:
    """Every conversion rule a document breaks, as an array of reason codes."""
    checks = [
        ("bad_bits", ~bits_are_valid(F.col("bits"))),
        ("bad_height", ~is_uint32("height")),
        ("bad_version", ~is_uint32("version")),
        ("bad_size", ~is_uint32("size")),
        ("bad_tx_size", _any_tx("size", lambda v: ~is_uint32(v))),
        ("bad_tx_vsize", _any_tx("vsize", lambda v: ~is_uint32(v))),
        ("bad_tx_version", _any_tx("version", lambda v: ~is_uint32(v))),
        ("bad_value", _any_vout(lambda o: ~amount_is_valid(o.getField("value")))),
        ("bad_script_hex", _any_vout(_script_hex_is_bad)),
    ]
    return F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name))
                              for name, cond in checks]),
                    lambda r: r.isNotNull())


def split_valid(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into the valid ones and ``(coin, network, height, hash, reason)``
    rejects, one row per broken rule. Any reason rejects the whole block."""
    checked = docs.withColumn("_reasons", reject_reasons())
    valid = checked.where(F.size("_reasons") == 0).drop("_reasons")
    rejects = checked.where(F.size("_reasons") > 0).select(
        "coin", "network", "height", "hash", F.explode("_reasons").alias("reason"))
    return valid, rejects


def validate_blocks(docs: DataFrame) -> DataFrame:
    """Rejects only: one row per document and broken rule."""
    return split_valid(docs)[1]


def block_headers(valid_docs: DataFrame, status: str = S.UNPROCESSED) -> DataFrame:
    """One block row per valid document, with the given status."""
    return valid_docs.select(
        "coin", "network", "height", "hash",
        epoch_seconds_to_timestamp("time").alias("timestamp"),
        F.coalesce("version", F.lit(0)).cast("long").alias("version"),
        "merkleroot",
        parse_bits("bits").alias("bits"),
        F.coalesce("nonce", F.lit(0)).cast("long").alias("nonce"),
        F.coalesce("difficulty", F.lit(0.0)).alias("difficulty"),
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        tx_count().alias("tx_count"),
        F.lit(status).alias("status"),
    )


def _exploded_txs(valid_docs: DataFrame, *fields: str, txs: Column | None = None) -> DataFrame:
    """One row per transaction with ``t`` holding only ``fields``, taken from ``txs`` if given."""
    return valid_docs.select(
        "coin", "network", F.col("height").alias("block_height"), "time",
        F.posexplode(zipped_txs(*fields) if txs is None else txs).alias("tx_index", "t"))


def flatten_transactions(valid_docs: DataFrame) -> DataFrame:
    """One row per transaction with its block's height and time; ``fee`` is 0."""
    t = F.col("t")
    return _exploded_txs(valid_docs, "txid", "size", "vsize", "version", "locktime", "vin", "vout").select(
        "coin", "network",
        t.getField("txid").alias("txid"),
        "block_height",
        F.col("tx_index").cast("long").alias("tx_index"),
        epoch_seconds_to_timestamp("time").alias("timestamp"),
        F.coalesce(t.getField("size"), F.lit(0)).alias("size"),
        F.coalesce(t.getField("vsize"), F.lit(0)).alias("vsize"),
        F.coalesce(t.getField("version"), F.lit(0)).alias("version"),
        F.coalesce(t.getField("locktime"), F.lit(0)).alias("locktime"),
        F.lit(0).cast("long").alias("fee"),
        F.coalesce(F.size(t.getField("vin")), F.lit(0)).cast("long").alias("input_count"),
        F.coalesce(F.size(t.getField("vout")), F.lit(0)).cast("long").alias("output_count"),
    )


def _exploded_outputs(valid_docs: DataFrame) -> DataFrame:
    # With the list in a column of its own, an output's row does not carry all outputs of its transaction.
    return (_exploded_txs(valid_docs, "txid", "vout")
            .select("coin", "network", "block_height", "tx_index", "t.txid", "t.vout")
            .select("coin", "network", "block_height", "tx_index", "txid",
                    F.posexplode(F.coalesce("vout", F.array())).alias("output_index", "o")))


def flatten_outputs(valid_docs: DataFrame, with_tx_index: bool = False) -> DataFrame:
    """One row per output: position in the vout array, satoshi value, script
    fields ('' when absent) and addresses."""
    o = F.col("o")
    spk = o.getField("scriptPubKey")
    cols = [
        "coin", "network", "block_height", "txid",
        F.col("output_index").cast("long").alias("output_index"),
        to_satoshis(o.getField("value")).alias("value"),
        F.coalesce(spk.getField("type"), F.lit("")).alias("script_type"),
        F.coalesce(spk.getField("hex"), F.lit("")).alias("script_hex"),
        F.coalesce(spk.getField("asm"), F.lit("")).alias("script_asm"),
        output_addresses(spk, F.col("network")).alias("addresses"),
    ]
    if with_tx_index:
        cols.append(F.col("tx_index").cast("long").alias("tx_index"))
    return _exploded_outputs(valid_docs).select(*cols)


def enrich_addresses(valid_docs: DataFrame) -> DataFrame:
    """Addresses of every output of valid documents."""
    spk = F.col("o.scriptPubKey")
    return _exploded_outputs(valid_docs).select(
        "coin", "network", "block_height", "txid",
        F.col("output_index").cast("long").alias("output_index"),
        output_addresses(spk, F.col("network")).alias("addresses"))


def output_lookup(outputs: DataFrame) -> DataFrame:
    """Narrow txid-keyed copy of outputs used to resolve later spends."""
    return outputs.select(*S.LOOKUP_COLUMNS)


def is_coinbase(i: Column) -> Column:
    """True for an input with a non-empty ``coinbase``."""
    return F.coalesce(i.getField("coinbase"), F.lit("")) != ""


def flatten_inputs(valid_docs: DataFrame, with_tx_index: bool = False, txs: Column | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per input, before resolution: value 0 and no addresses.

    A coinbase input (non-empty ``coinbase``) spends nothing: ``prev_txid`` is
    '' and ``prev_vout`` 0, and its coinbase text is dropped. ``txs`` may give the
    transactions with more fields in each input; those in ``keep`` become columns.
    """
    i = F.col("i")
    coinbase = is_coinbase(i)
    sig = i.getField("scriptSig")
    exploded = (_exploded_txs(valid_docs, "txid", "vin", txs=txs)
                .select("coin", "network", "block_height", "tx_index", "t.txid", "t.vin")
                .select("coin", "network", "block_height", "tx_index", "txid",
                        F.posexplode(F.coalesce("vin", F.array())).alias("input_index", "i")))
    cols = [
        "coin", "network", "block_height", "txid",
        F.col("input_index").cast("long").alias("input_index"),
        F.when(coinbase, F.lit("")).otherwise(F.coalesce(i.getField("txid"), F.lit(""))).alias("prev_txid"),
        F.when(coinbase, F.lit(0)).otherwise(F.coalesce(i.getField("vout"), F.lit(0))).cast("long").alias("prev_vout"),
        F.coalesce(i.getField("sequence"), F.lit(0)).cast("long").alias("sequence"),
        coinbase.alias("is_coinbase"),
        F.lit(0).cast("long").alias("value"),
        F.coalesce(sig.getField("hex"), F.lit("")).alias("script_sig_hex"),
        F.coalesce(sig.getField("asm"), F.lit("")).alias("script_sig_asm"),
        F.coalesce(i.getField("txinwitness"), F.array().cast("array<string>")).alias("witness"),
        F.array().cast("array<string>").alias("addresses"),
    ]
    if with_tx_index:
        cols.append(F.col("tx_index").cast("long").alias("tx_index"))
    return exploded.select(*cols, *[i.getField(name).alias(name) for name in keep])


def placeholder_blocks(heights: DataFrame, status: str = S.NEW) -> DataFrame:
    """A placeholder block row for each (coin, network, height): zero hashes,
    epoch timestamp, zero numbers."""
    return heights.select(
        "coin", "network", F.col("height").cast("long").alias("height"),
        F.lit(ZERO_HASH).alias("hash"),
        F.timestamp_seconds(F.lit(0)).alias("timestamp"),
        F.lit(0).cast("long").alias("version"),
        F.lit(ZERO_HASH).alias("merkleroot"),
        F.lit(0).cast("long").alias("bits"),
        F.lit(0).cast("long").alias("nonce"),
        F.lit(0.0).alias("difficulty"),
        F.lit(0).cast("long").alias("size"),
        F.lit(0).cast("long").alias("tx_count"),
        F.lit(status).alias("status"),
    )
