"""The three ingest stages and compaction as batch jobs over a ``ChainStore``.

Heights move through ``new`` (follow), ``unprocessed`` (history) and
``processed`` (backfill). Each stage writes its child tables first and the
block header last: the header row is the commit marker, so a stage stopped
half-way is simply picked up again by the next run, and the rows it wrote
twice collapse under the latest-row rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxoflow import schemas as S
from utxoflow.operators import heights as H
from utxoflow.operators import normalize as N
from utxoflow.operators import resolve as R
from utxoflow.operators.versions import latest_block_status, latest_rows
from utxoflow.plans.store import HEIGHT_OF, TABLES, ChainStore
from utxoflow.sources import raw

SCOPE = S.SCOPE


class FaultyBlocks(Exception):
    """A stage met blocks that it can't ingest and was told to fail on them."""


@dataclass
class StageResult:
    """Headers a stage wrote (``None`` when it wrote none) and its rejects."""
    headers: DataFrame
    rejects: DataFrame
    written: int


def _empty_rejects(store: ChainStore) -> DataFrame:
    return store.spark.createDataFrame([], TABLES["quarantine"][0]).drop("updated_at", "write_seq")


def follow_chain(store: ChainStore, tips: DataFrame, limit: int | None = None) -> StageResult:
    """Register every height up to the source tip that has no stored row as a
    ``new`` placeholder (optionally only the lowest ``limit`` per scope)."""
    pending = H.follower_pending_heights(store.read("block_rows"), tips, n=limit)
    rows = store.stage(N.placeholder_blocks(pending), "follow")
    if rows.isEmpty():
        return StageResult(rows, _empty_rejects(store), 0)
    seq = store.append(rows, "block_rows")
    return StageResult(store.read_write("block_rows", seq).select(*S.BLOCK_COLUMNS),
                       _empty_rejects(store), 1)


def height_bounds_filter(heights: DataFrame) -> Column:
    """A filter on (coin, network, height) that keeps only the height range of
    each scope of ``heights`` (one aggregated row per scope reaches the driver).

    The filter is pushed into the document scan, so Parquet statistics skip
    the row groups and files outside the stage's work list; a document store
    written in height order is then read only where the work is.
    """
    bounds = heights.groupBy(*SCOPE).agg(F.min("height").alias("lo"), F.max("height").alias("hi"))
    cond = F.lit(False)
    for b in bounds.collect():
        cond = cond | ((F.col("coin") == b["coin"]) & (F.col("network") == b["network"])
                       & F.col("height").between(b["lo"], b["hi"]))
    return cond


def _documents_for(heights: DataFrame, block_docs: DataFrame,
                   replies: DataFrame | None) -> DataFrame:
    """Latest document per scope and height, for the given heights only.

    The range filter prunes the scan, and the semi join comes before the
    per-height deduplication, so only documents of wanted heights are read
    and ranked.
    """
    docs = raw.all_documents(block_docs, replies).where(height_bounds_filter(heights))
    wanted = docs.join(heights.select(*SCOPE, "height"), SCOPE + ["height"], "left_semi")
    return raw.latest_documents(wanted)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equal in all ``columns``, where nulls are equal too."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def _quarantine(store: ChainStore, rejects: DataFrame) -> None:
    """Record rejects that aren't recorded yet."""
    known = store.read("quarantine")
    fresh = rejects.join(known, _same(rejects, known, [*SCOPE, "height", "hash", "stage", "reason"]), "left_anti")
    if not fresh.isEmpty():
        store.append(fresh, "quarantine")


def _handle_rejects(store: ChainStore, rejects: DataFrame, on_error: str) -> None:
    """Record rejects; with ``on_error='fail'`` stop the stage if there are any."""
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    first = rejects.orderBy(*SCOPE, "height", "reason").first()
    if first is None:
        return
    _quarantine(store, rejects)
    if on_error == "fail":
        raise FaultyBlocks(f"{first['coin']} {first['network']} block {first['height']}: {first['reason']}")


def _untried(store: ChainStore, block_docs: DataFrame, replies: DataFrame | None) -> DataFrame:
    """Heights with a document that isn't known to be faulty.

    A bounded run picks from these only, so that faulty or missing documents
    never hold up the heights above them. A new document of a height is tried.
    """
    docs = raw.all_documents(block_docs, replies).select(*SCOPE, "height", "received_at", "hash")
    latest = raw.latest_documents(docs)
    faulty = store.read("quarantine").where(F.col("stage") == "history")
    return latest.join(faulty, _same(latest, faulty, [*SCOPE, "height", "hash"]), "left_anti").select(*SCOPE, "height")


def ingest_history(store: ChainStore, block_docs: DataFrame, replies: DataFrame | None = None,
                   chunk_size: int | None = None, limit: int | None = None, on_error: str = "quarantine") -> StageResult:
    """For heights whose latest status is ``new`` and that have a valid document,
    write transactions, outputs and the output lookup, then the header as
    ``unprocessed``. Invalid or undecodable documents are quarantined with
    their reasons and the height stays ``new``.

    ``chunk_size`` limits a run to the lowest chunk of heights that has new
    ones (the work list of ``history_pending_heights``), ``limit`` to so many
    heights per scope; both count only heights with a document that isn't in
    quarantine. By default every new height is taken. With ``on_error='fail'``
    a faulty document stops the run before any block of it is written.
    """
    block_rows = store.read("block_rows")
    if chunk_size is not None or limit is not None:
        block_rows = block_rows.join(_untried(store, block_docs, replies), SCOPE + ["height"], "left_semi")
    pending = store.stage(H.history_pending_heights(block_rows, chunk_size=chunk_size, n=limit), "history-heights")
    return write_history(store, pending, block_docs, replies, on_error)


def write_history(store: ChainStore, pending: DataFrame, block_docs: DataFrame, replies: DataFrame | None = None,
                  on_error: str = "quarantine") -> StageResult:
    """``ingest_history`` for the given heights, whatever their status."""
    if pending.isEmpty():
        return StageResult(N.block_headers(store.spark.createDataFrame([], S.RAW_BLOCK_SCHEMA)),
                           _empty_rejects(store), 0)
    docs = store.stage(_documents_for(pending, block_docs, replies), "history-docs")
    valid, rejects = N.split_valid(docs)
    rejects = rejects.select(*SCOPE, "height", "hash", F.lit("history").alias("stage"), "reason",
                             F.lit(0).cast("long").alias("unresolved"))
    if replies is not None:
        corrupt = (raw.parse_replies(replies).where(~F.col("ok"))
                   .join(pending, SCOPE + ["height"], "left_semi")
                   .join(docs.select(*SCOPE, "height"), SCOPE + ["height"], "left_anti")
                   .select(*SCOPE, "height", F.lit(None).cast("string").alias("hash"),
                           F.lit("history").alias("stage"), F.col("reason"),
                           F.lit(0).cast("long").alias("unresolved"))
                   .distinct())
        rejects = rejects.unionByName(corrupt)
    rejects = store.stage(rejects, "history-rejects")
    _handle_rejects(store, rejects, on_error)
    if valid.isEmpty():
        return StageResult(N.block_headers(valid), rejects, 0)
    store.append(N.flatten_transactions(valid), "transaction_rows")
    out_seq = store.append(N.flatten_outputs(valid), "output_rows")
    store.append(N.output_lookup(store.read_write("output_rows", out_seq)), "lookup_rows")
    seq = store.append(N.block_headers(valid, S.UNPROCESSED), "block_rows")
    return StageResult(store.read_write("block_rows", seq).select(*S.BLOCK_COLUMNS), rejects, 1)


def backfill_inputs(store: ChainStore, block_docs: DataFrame, replies: DataFrame | None = None,
                    limit: int | None = None, on_error: str = "quarantine") -> StageResult:
    """For unprocessed heights at or below the {unprocessed, processed}
    frontier, resolve every input against earlier outputs; write the inputs
    of blocks whose inputs all resolve, then their headers as ``processed``.
    Blocks with an unresolved input are quarantined and keep their status; with
    ``on_error='fail'`` one such block stops the run before anything is written.
    """
    waiting = H.backfill_pending_heights(store.read("block_rows"))
    if on_error != "fail":
        waiting = without_stuck(store, waiting, block_docs, replies)
    if limit is not None:
        waiting = waiting.join(_untried(store, block_docs, replies), SCOPE + ["height"], "left_semi")
        waiting = H.ascending_seq(waiting).where(F.col("seq") <= int(limit)).drop("seq")
    return write_inputs(store, store.stage(waiting, "backfill-heights"), block_docs, replies, on_error)


def without_stuck(store: ChainStore, heights: DataFrame, block_docs: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """``heights`` without blocks that failed and have got nothing they lack since.

    A block is tried again when an output it spends was stored after the last try,
    or when its document is another one.
    """
    lacks = store.read("missing_outputs").join(heights.select(*S.BLOCK_KEY), S.BLOCK_KEY, "left_semi")
    last = F.max("write_seq").over(Window.partitionBy(*S.BLOCK_KEY))
    lacks = store.stage(lacks.withColumn("last", last).where("write_seq = last").drop("last"), "missing-outputs")
    if lacks.isEmpty():
        return heights
    stored = store.outputs_of(lacks).select(*SCOPE, "txid", "output_index", F.col("write_seq").alias("stored_seq"))
    freed = lacks.join(stored, [*SCOPE, "txid", "output_index"]).where("stored_seq > write_seq").select(*S.BLOCK_KEY)
    stuck = lacks.join(freed, S.BLOCK_KEY, "left_anti").select(*S.BLOCK_KEY, "hash").distinct()
    heads = raw.all_documents(block_docs, replies).where(height_bounds_filter(stuck)).select(*S.BLOCK_KEY, "received_at", "hash")
    current = raw.latest_documents(heads.join(stuck.select(*S.BLOCK_KEY), S.BLOCK_KEY, "left_semi"))
    unchanged = current.join(stuck, _same(current, stuck, [*S.BLOCK_KEY, "hash"]), "left_semi")
    return heights.join(unchanged.select(*S.BLOCK_KEY), S.BLOCK_KEY, "left_anti")


def write_inputs(store: ChainStore, eligible: DataFrame, block_docs: DataFrame, replies: DataFrame | None = None,
                 on_error: str = "quarantine") -> StageResult:
    """``backfill_inputs`` for the given heights, whose earlier outputs must all be stored."""
    if eligible.isEmpty():
        return StageResult(N.block_headers(store.spark.createDataFrame([], S.RAW_BLOCK_SCHEMA)),
                           _empty_rejects(store), 0)
    docs = store.stage(_documents_for(eligible, block_docs, replies), "backfill-docs")
    valid, invalid = N.split_valid(docs)
    spent = R.requested_txids(N.flatten_inputs(valid))
    resolved = store.stage(R.resolve_all(valid, store.outputs_of(spent)), "backfill-inputs")
    failed = (resolved.where(F.col("reason").isNotNull())
              .groupBy(*SCOPE, F.col("block_height").alias("height"), "reason")
              .agg(F.count(F.lit(1)).cast("long").alias("unresolved")))
    rejects = (invalid.select(*SCOPE, "height", "hash", F.lit("history").alias("stage"), "reason",
                              F.lit(0).cast("long").alias("unresolved"))
               .unionByName(failed.join(valid.select(*SCOPE, "height", "hash"), SCOPE + ["height"])
                            .select(*SCOPE, "height", "hash", F.lit("backfill").alias("stage"),
                                    "reason", "unresolved")))
    rejects = store.stage(rejects, "backfill-rejects")
    lacks = (resolved.where(F.col("reason").isNotNull())
             .select(*SCOPE, F.col("block_height").alias("height"), F.col("prev_txid").alias("txid"), F.col("prev_vout").alias("output_index"))
             .distinct().join(valid.select(*S.BLOCK_KEY, "hash"), S.BLOCK_KEY))
    if not rejects.isEmpty() and on_error != "fail":
        store.append(lacks, "missing_outputs")
    _handle_rejects(store, rejects, on_error)
    bad = failed.select(*SCOPE, F.col("height").alias("block_height")).distinct()
    good_inputs = resolved.join(bad, SCOPE + ["block_height"], "left_anti")
    good_docs = valid.join(bad.withColumnRenamed("block_height", "height"), SCOPE + ["height"], "left_anti")
    headers = N.block_headers(good_docs, S.PROCESSED)
    if good_docs.isEmpty():
        return StageResult(headers, rejects, 0)
    store.append(good_inputs.select(*S.INPUT_COLUMNS), "input_rows")
    seq = store.append(headers, "block_rows")
    return StageResult(store.read_write("block_rows", seq).select(*S.BLOCK_COLUMNS), rejects, 1)


def compact_tables(store: ChainStore, tables: tuple[str, ...] = ("block_rows", "output_rows")) -> DataFrame:
    """Keep only the latest row per key, in new locations, and switch readers
    once each copy is complete. Returns rows before and after per table.

    Of a table keyed by height only the ranges of heights written to since the last
    compaction are rewritten, so a small append leads to a small rewrite.
    """
    counts = []
    for table in tables:
        rows_before = store.read(table).count()
        if table in HEIGHT_OF:
            store.merge(table)
        else:
            store.replace(table, latest_rows(store.read(table), TABLES[table][1]))
        counts.append((table, rows_before, store.read(table).count()))
    return store.spark.createDataFrame(counts, "table_name string, rows_before long, rows_after long")


def current_status(store: ChainStore) -> DataFrame:
    return latest_block_status(store.read("block_rows"))
