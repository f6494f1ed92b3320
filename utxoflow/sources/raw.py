"""Block documents: dumps, node JSON replies, one document per height, source tip.

A document is a row of ``RAW_BLOCK_SCHEMA``. Dumps hold them as nested
Parquet; node replies hold the JSON text, which is parsed with the same schema.
A dump can repeat a block, so every consumer keeps one document per
(coin, network, height): the one received last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxoflow import schemas as S
from utxoflow.functions.conversions import UINT32_MAX
from utxoflow.session import saved

CORRUPT = "corrupt_document"
_RAW = "_raw"
_PARSED = "_doc"
# Where a row of a table read from Parquet files is stored.
PLACE = ["_file", "_row"]


def _uint32_or_null(c: Column) -> Column:
    return c.isNull() | ((c >= 0) & (c <= UINT32_MAX))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse reply bodies with the document schema and flag those that cannot be decoded.

    Returns every reply row with ``ok``, ``reason`` and the parsed document
    ``doc`` (null when corrupt). A body is corrupt when it is null, is not one
    complete JSON object, has a field that does not fit the schema (an integer
    field holding text or a fraction), or has a nonce, locktime, sequence or
    input vout outside 0..2^32-1. Unknown fields are ignored.
    """
    # The parser stops after the first value of a text. As the only element of a
    # list, a body must be one whole value, with nothing but white space around it.
    # A body could close that list itself and go on; none can do so in two kinds of wrapping.
    alone = F.json_array_length(F.concat(F.lit("[["), F.col("body"), F.lit("]]"))) == 1
    wrapped = T.StructType([T.StructField("docs", T.ArrayType(T.StructType(S.DOC_FIELDS))),
                            T.StructField(_RAW, T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"docs":['), F.col("body"), F.lit("]}")), wrapped,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RAW,
                          "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    df = replies.withColumn(_PARSED, parsed)
    doc = F.get(F.col(_PARSED).getField("docs"), 0)
    in_range = (
        _uint32_or_null(doc.getField("nonce"))
        & ~F.exists(F.coalesce(doc.getField("tx"), F.array()), lambda t: (
            ~_uint32_or_null(t.getField("locktime"))
            | F.exists(F.coalesce(t.getField("vin"), F.array()), lambda i: (
                ~_uint32_or_null(i.getField("vout")) | ~_uint32_or_null(i.getField("sequence"))))
        ))
    )
    ok = (F.col("body").isNotNull() & doc.isNotNull() & F.col(_PARSED).getField(_RAW).isNull()
          & (F.size(F.col(_PARSED).getField("docs")) == 1) & in_range & alone)
    ok = F.coalesce(ok, F.lit(False))
    return (df.withColumn("ok", ok)
              .withColumn("reason", F.when(~F.col("ok"), F.lit(CORRUPT)))
              .withColumn("doc", F.when(F.col("ok"), doc))
              .drop(_PARSED))


def parse_rpc_replies(replies: DataFrame) -> DataFrame:
    """One row per reply: whether it decodes and, if so, the document's height,
    hash and tx count."""
    p = parse_replies(replies)
    return p.select(
        "coin", "network",
        F.col("height").alias("requested_height"),
        "received_at", "ok", "reason",
        F.col("doc.height").alias("doc_height"),
        F.col("doc.hash").alias("hash"),
        F.when(F.col("ok"), F.coalesce(F.size("doc.tx"), F.lit(0)).cast("long")).alias("tx_count"),
    )


def reply_documents(replies: DataFrame) -> DataFrame:
    """Decodable replies as documents with the raw block schema."""
    return parsed_documents(parse_replies(replies))


def parsed_documents(parsed: DataFrame) -> DataFrame:
    """The rows of ``parse_replies`` that hold a document, with the raw block schema."""
    p = parsed.where(F.col("ok"))
    cols = [F.col("coin"), F.col("network"), F.col("received_at")]
    for field in S.DOC_FIELDS:
        c = F.col("doc").getField(field.name)
        if field.name == "height":
            # A reply without its own height is the requested block.
            c = F.coalesce(c, F.col("height"))
        cols.append(c.alias(field.name))
    return p.select(*cols)


def all_documents(block_docs: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """Dump documents plus the decodable node replies, all with the raw schema."""
    docs = block_docs.select(*[f.name for f in S.RAW_BLOCK_SCHEMA.fields])
    if replies is None:
        return docs
    return docs.unionByName(reply_documents(replies))


def _rank(*ties: str) -> Column:
    """1 for the latest document of each (coin, network, height), 2 for the one before it, and so on."""
    return F.row_number().over(Window.partitionBy(*S.BLOCK_KEY).orderBy(
        F.col("received_at").desc_nulls_last(), F.col("hash").desc_nulls_last(), *ties))


def latest_documents(docs: DataFrame) -> DataFrame:
    """One document per (coin, network, height): the latest received.

    Ties on ``received_at`` are copies; the hash decides between them, so the
    choice is the same in every run.
    """
    return docs.withColumn("_rn", _rank()).where(F.col("_rn") == 1).drop("_rn")


def latest_stored_documents(block_docs: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """``latest_documents`` of tables read from Parquet files, without moving any document.

    Documents are large and few are superseded. So only their keys, times and
    places in the files are shuffled, and the scan leaves out the superseded
    places. Those are broadcast as one number for every 64 rows of a file.
    Replies are decoded once and kept as documents in the session's shared folder.
    """
    tables = [block_docs] if replies is None else [block_docs, saved(reply_documents(replies), "reply-documents")]
    placed = [table.select(*[f.name for f in S.RAW_BLOCK_SCHEMA.fields], F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row")) for table in tables]
    docs = reduce(DataFrame.unionByName, placed).withColumn("_page", F.expr("_row div 64"))
    superseded = (docs.select(*S.BLOCK_KEY, "received_at", "hash", *PLACE, "_page").withColumn("_rn", _rank(*PLACE))
                  .where("_rn > 1").groupBy("_file", "_page")
                  .agg(F.expr("bit_or(shiftleft(1L, cast(_row % 64 as int)))").alias("_superseded")))
    return (docs.join(F.broadcast(superseded), ["_file", "_page"], "left")
            .where("_superseded is null or getbit(_superseded, cast(_row % 64 as int)) = 0")
            .drop(*PLACE, "_page", "_superseded"))


def scan_raw_blocks(block_docs: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """Latest document per scope and height, summarised as header fields,
    ``tx_count`` and ``tx_total_outputs``."""
    docs = latest_documents(all_documents(block_docs, replies))
    # Field-level access, so only txids and outputs are read from the tx list.
    txids = F.coalesce(F.col("tx").getField("txid"), F.array())
    vouts = F.coalesce(F.col("tx").getField("vout"), F.array())
    return docs.select(
        "coin", "network", "height", "received_at", "hash", "time", "version",
        "merkleroot", "bits", "nonce", "difficulty", "size",
        F.size(txids).cast("long").alias("tx_count"),
        F.aggregate(vouts, F.lit(0).cast("long"),
                    lambda acc, v: acc + F.coalesce(F.size(v), F.lit(0)))
         .alias("tx_total_outputs"),
    )


def source_tip(block_docs: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """Highest height per scope over the dumps and the replies' requested heights,
    whatever the documents' validity."""
    heights = block_docs.select("coin", "network", "height")
    if replies is not None:
        heights = heights.unionByName(replies.select("coin", "network", "height"))
    return heights.groupBy("coin", "network").agg(F.max("height").alias("tip"))
