"""Resolve every input to the output it spends.

An input that spends a transaction of its own block is resolved from that
block alone: the funding transaction must not come after the spender (its
own position counts) and must have the output index. Any other input is
resolved from the stored outputs, read through their latest rows. Inputs with
no output to spend are reported with a cause and fail their block.

Plan shape, per batch of valid documents:

1. Spends of the own block are resolved inside the document, so that neither
   they nor coinbase inputs, which spend nothing, are shuffled.
2. The stored outputs are semi-joined with the distinct outputs the other
   inputs name *before* the latest-row deduplication.
3. One equi-join of those inputs with the deduplicated stored outputs fills
   value and addresses; keys are unique on the output side, so the input row
   count is kept.

Steps 2 and 3 share one key, so the stored outputs are shuffled once at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoflow import schemas as S
from utxoflow.functions.addresses import output_addresses
from utxoflow.functions.conversions import to_satoshis
from utxoflow.operators.normalize import flatten_inputs, is_coinbase, split_valid, zipped_txs
from utxoflow.operators.versions import latest_rows

SCOPE = S.SCOPE
FORWARD_REFERENCE = "forward_reference"
MISSING_VOUT = "missing_vout"


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _own_spend(i: Column, tx_index: Column, block: Column) -> Column:
    """What input ``i`` of the transaction at ``tx_index`` spends of its own block; null if nothing.

    ``funding`` is the last transaction at or before the spender that has the
    output, null without one; ``before`` tells whether any stands there at all.
    """
    prev_txid, prev_vout = _text(i.getField("txid")), F.coalesce(i.getField("vout"), F.lit(0))
    earlier = F.filter(block.getField("funding"), lambda t: (t.getField("txid") == prev_txid) & (t.getField("tx_index") <= tx_index))
    having = F.filter(earlier, lambda t: (prev_vout >= 0) & (prev_vout < F.size(t.getField("vout"))))
    funding = F.transform(having, lambda t: F.struct(
        t.getField("tx_index").cast("long").alias("tx_index"),
        F.get(t.getField("vout"), prev_vout.cast("int")).alias("output")))
    return F.when(~is_coinbase(i) & F.array_contains(block.getField("spent"), prev_txid),
                  F.struct((F.size(earlier) > 0).alias("before"), F.try_element_at(funding, F.lit(-1)).alias("funding")))


def _txs_with_own_spends() -> Column:
    """The document's transactions (``txid``, ``vin``) with what each input spends of its own block as ``own``."""
    txids, vins = F.col("tx").getField("txid"), F.col("tx").getField("vin")
    named = F.flatten(F.transform(vins, lambda v: F.transform(F.coalesce(v, F.array()), lambda i: _text(i.getField("txid")))))
    spent = F.array_intersect(txids, named)
    numbered = F.transform(zipped_txs("txid", "vout"), lambda t, n: F.struct(
        n.alias("tx_index"), t.getField("txid").alias("txid"), t.getField("vout").alias("vout")))

    def inputs(block: Column) -> Column:
        return F.transform(zipped_txs("txid", "vin"), lambda t, n: F.struct(
            t.getField("txid").alias("txid"),
            F.transform(t.getField("vin"), lambda i: i.withField("own", _own_spend(i, n, block))).alias("vin")))

    # As elements of a list, the txids spent and their transactions are worked out once, not for every input.
    blocks = F.transform(F.array(spent), lambda s: F.struct(
        s.alias("spent"), F.filter(numbered, lambda t: F.array_contains(s, t.getField("txid"))).alias("funding")))
    return F.coalesce(F.get(F.transform(blocks, inputs), F.lit(0)), F.array())


def _inputs_with_own_spends(valid_docs: DataFrame) -> DataFrame:
    return flatten_inputs(valid_docs, with_tx_index=True, txs=_txs_with_own_spends(), keep=["own"])


def _own_output() -> dict[str, Column]:
    """Value and addresses of the output of its own block that an input spends."""
    output = F.col("own.funding.output")
    return {"value": F.when(F.col("own.funding").isNotNull(), to_satoshis(output.getField("value"))),
            "addresses": F.when(F.col("own.funding").isNotNull(), output_addresses(output.getField("scriptPubKey"), F.col("network")))}


def requested_txids(inputs: DataFrame) -> DataFrame:
    """Distinct (scope, txid) that non-coinbase inputs spend."""
    return (inputs.where(~F.col("is_coinbase"))
            .select(*SCOPE, F.col("prev_txid").alias("txid")).distinct())


def lookup_outputs_by_txids(output_rows: DataFrame, txids: DataFrame) -> DataFrame:
    """Current stored output per (scope, txid, output_index) for the requested txids.

    Semi join first, then the latest-row window; the key has no height, so a
    txid stored at two heights collapses to its latest-written rows.
    ``block_height`` of the chosen row is kept for the spend graph.
    """
    return _current_outputs(output_rows, txids.select(*SCOPE, "txid"))


def _current_outputs(output_rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Current stored output per ``LOOKUP_KEY`` whose columns of ``wanted`` have a row there."""
    stored = (output_rows.select(*S.LOOKUP_KEY, "value", "addresses", "block_height", "updated_at", "write_seq")
              .join(wanted, wanted.columns, "left_semi"))
    return latest_rows(stored, S.LOOKUP_KEY).drop("updated_at", "write_seq")


def resolve_all(valid_docs: DataFrame, output_rows: DataFrame) -> DataFrame:
    """Every input of the valid documents, resolved where possible.

    Columns: the stored input columns (``value`` and ``addresses`` null when
    unresolved), plus ``tx_index``, ``same_block``, ``funding_index``,
    ``funding_height`` and ``reason`` (null when resolved).
    """
    inputs = _inputs_with_own_spends(valid_docs)
    columns = [c for c in inputs.columns if c != "own"]
    coinbase, funded = F.col("is_coinbase"), F.col("own.funding").isNotNull()
    inside = inputs.where(coinbase | F.col("own").isNotNull()).select(
        *[F.when(coinbase, F.col(c)).otherwise(_own_output()[c]).alias(c) if c in ("value", "addresses") else F.col(c)
          for c in columns],
        F.col("own").isNotNull().alias("same_block"), F.col("own.funding.tx_index").alias("funding_index"),
        F.when(funded, F.col("block_height")).alias("funding_height"),
        F.when(~coinbase & ~funded, F.when(F.col("own.before"), F.lit(MISSING_VOUT)).otherwise(F.lit(FORWARD_REFERENCE)))
         .alias("reason"))

    outside = inputs.where(~coinbase & F.col("own").isNull()).select(*columns)
    spent = outside.select(*SCOPE, F.col("prev_txid").alias("txid"), F.col("prev_vout").alias("output_index")).distinct()
    stored = _current_outputs(output_rows, spent).select(
        *SCOPE, F.col("txid").alias("prev_txid"), F.col("output_index").alias("prev_vout"),
        "value", "addresses", F.col("block_height").alias("funding_height"))
    looked_up = outside.drop("value", "addresses").join(stored, [*SCOPE, "prev_txid", "prev_vout"], "left").select(
        *columns, F.lit(False).alias("same_block"), F.lit(None).cast("long").alias("funding_index"), "funding_height",
        F.when(F.col("value").isNull(), F.lit(MISSING_VOUT)).alias("reason"))
    return inside.unionByName(looked_up)


def resolve_inputs(valid_docs: DataFrame, output_rows: DataFrame) -> DataFrame:
    """One row per input; value and addresses of the spent output, null when unresolved."""
    return resolve_all(valid_docs, output_rows).select(*S.INPUT_COLUMNS)


def resolve_same_block_spends(valid_docs: DataFrame) -> DataFrame:
    """Inputs that spend an earlier (or their own) transaction's output in their block,
    resolved from the document alone."""
    spends = _inputs_with_own_spends(valid_docs).where(F.col("own.funding").isNotNull())
    return spends.select(*SCOPE, "block_height", "txid", "input_index", "prev_txid", "prev_vout",
                         F.col("own.funding.tx_index").alias("funding_index"),
                         *[c.alias(name) for name, c in _own_output().items()])


def unresolved_inputs(resolved: DataFrame) -> DataFrame:
    """Non-coinbase inputs with no output to spend, with the cause."""
    return resolved.where(F.col("reason").isNotNull()).select(
        *SCOPE, "block_height", "txid", "input_index", "prev_txid", "prev_vout", "reason")


def spend_edges(resolved: DataFrame) -> DataFrame:
    """The one-hop spend graph: resolved input -> spent output and its height."""
    return resolved.where(~F.col("is_coinbase") & F.col("reason").isNull()).select(
        *SCOPE, "block_height", "txid", "input_index", "prev_txid", "prev_vout",
        F.col("funding_height").cast("long").alias("funding_height"),
        "same_block", "value", "addresses")


def external_prev_txids(valid_docs: DataFrame) -> DataFrame:
    """Per block, the distinct txids its inputs spend that the block did not create."""
    inputs = flatten_inputs(valid_docs).where(~F.col("is_coinbase"))
    own = valid_docs.select(*SCOPE, F.col("height").alias("block_height"),
                            F.explode(F.coalesce(F.col("tx").getField("txid"), F.array()))
                             .alias("prev_txid"))
    return (inputs.select(*SCOPE, "block_height", "prev_txid")
            .join(own, SCOPE + ["block_height", "prev_txid"], "left_anti")
            .distinct())


def resolve_txids(requested: DataFrame, output_rows: DataFrame) -> DataFrame:
    """Each requested (scope, txid) with its stored outputs in index order; [] if unknown."""
    wanted = requested.select(*SCOPE, "txid").distinct()
    stored = lookup_outputs_by_txids(output_rows, wanted)
    grouped = stored.groupBy(*SCOPE, "txid").agg(F.array_sort(F.collect_list(F.struct(
        "output_index", "value", "addresses"))).alias("outputs"))
    empty = F.array().cast("array<struct<output_index:bigint,value:bigint,addresses:array<string>>>")
    return (wanted.join(grouped, SCOPE + ["txid"], "left")
            .select(*SCOPE, "txid", F.coalesce("outputs", empty).alias("outputs"))
            .withColumn("found", F.size("outputs") > 0))


def block_value_totals(valid_docs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per valid block: transaction, input and output counts and value totals.

    Counts and output value come from the document arrays without a shuffle;
    only the resolved input values are aggregated by block.
    """
    txs = F.coalesce("tx", F.array())
    vins = lambda t: F.coalesce(t.getField("vin"), F.array())
    vouts = lambda t: F.coalesce(t.getField("vout"), F.array())
    zero = F.lit(0).cast("long")
    doc = valid_docs.select(
        *SCOPE, "height",
        F.size(txs).cast("long").alias("tx_count"),
        F.aggregate(txs, zero, lambda a, t: a + F.size(vins(t))).alias("input_count"),
        F.aggregate(txs, zero, lambda a, t: a + F.size(F.filter(
            vins(t), lambda i: F.coalesce(i.getField("coinbase"), F.lit("")) != ""))).alias("coinbase_inputs"),
        F.aggregate(txs, zero, lambda a, t: a + F.size(vouts(t))).alias("output_count"),
        F.aggregate(txs, zero, lambda a, t: a + F.aggregate(
            vouts(t), zero, lambda b, o: b + to_satoshis(o.getField("value")))).alias("output_value"))
    per_block = resolved.groupBy(*SCOPE, F.col("block_height").alias("height")).agg(
        F.sum(F.when(F.col("reason").isNull(), F.col("value"))).alias("input_value"),
        F.count(F.col("reason")).alias("unresolved"))
    return (doc.join(per_block, SCOPE + ["height"], "left")
            .select(*SCOPE, "height", "tx_count", "input_count", "coinbase_inputs", "output_count",
                    "output_value",
                    F.coalesce("input_value", zero).cast("long").alias("input_value"),
                    F.coalesce("unresolved", zero).cast("long").alias("unresolved")))


def block_rejects(docs: DataFrame, output_rows: DataFrame) -> DataFrame:
    """Every reason each block fails ingest, one row per block.

    Validation reasons reject at the history stage; unresolved inputs of
    otherwise valid blocks reject at the backfill stage.
    """
    valid, rejects = split_valid(docs)
    history = (rejects.groupBy(*SCOPE, "height")
               .agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
               .select(*SCOPE, "height", F.lit("history").alias("stage"), "reasons",
                       F.lit(0).cast("long").alias("unresolved")))
    unresolved = unresolved_inputs(resolve_all(valid, output_rows))
    backfill = (unresolved.groupBy(*SCOPE, F.col("block_height").alias("height"))
                .agg(F.array_sort(F.collect_set("reason")).alias("reasons"),
                     F.count(F.lit(1)).cast("long").alias("unresolved"))
                .select(*SCOPE, "height", F.lit("backfill").alias("stage"), "reasons", "unresolved"))
    return history.unionByName(backfill)
