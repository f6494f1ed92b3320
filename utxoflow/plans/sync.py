"""Bring a chain into the store from its first block up to the source's tip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoflow import schemas as S
from utxoflow.operators.normalize import output_value, split_valid
from utxoflow.operators.versions import latest_blocks
from utxoflow.plans.stages import backfill_inputs, follow_chain, ingest_history
from utxoflow.plans.store import ChainStore


def sync_chain(store: ChainStore, tips: DataFrame, documents: DataFrame, limit: int | None = None,
               on_error: str = "quarantine") -> None:
    """Register, ingest and backfill every height up to the tip, until nothing changes.

    ``limit`` takes so many heights per scope at a time. A stopped run is
    resumed by calling this again with the same store. ``on_error`` is that of
    the stages.
    """
    follow_chain(store, tips)
    for stage in (ingest_history, backfill_inputs):
        while True:
            result = stage(store, documents, limit=limit, on_error=on_error)
            # Without a limit one run takes every height that can advance. With one, a
            # run that only met faulty blocks has set them aside, and others may wait.
            if limit is None or not (result.written or not result.rejects.isEmpty()):
                break


def sync_report(store: ChainStore, documents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Status of every stored height and why it did not get further.

    ``outcomes`` has the source's ``outcome`` per height; it explains heights
    without a document. Blocks above a height that is still ``new`` wait for it
    and have no reason of their own.
    """
    stage = F.when(F.col("status") == S.NEW, "history").when(F.col("status") == S.UNPROCESSED, "backfill")
    faults = store.read("quarantine").groupBy(*S.BLOCK_KEY, "stage").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    values = split_valid(documents)[0].select(*S.BLOCK_KEY, output_value().alias("output_value"))
    blocks = latest_blocks(store.read("block_rows")).select(*S.BLOCK_KEY, "status", "tx_count", stage.alias("stage"))
    is_new = F.col("status") == S.NEW
    return (blocks.join(faults, [*S.BLOCK_KEY, "stage"], "left").join(values, S.BLOCK_KEY, "left")
            .join(outcomes.select(*S.BLOCK_KEY, "outcome"), S.BLOCK_KEY, "left")
            .select(*S.BLOCK_KEY, "status",
                    F.coalesce("reasons", F.when(is_new, F.array(F.coalesce("outcome", F.lit("no_hash")))),
                               F.array().cast("array<string>")).alias("reasons"),
                    F.when(is_new, 0).otherwise(F.col("tx_count")).cast("long").alias("tx_count"),
                    F.when(is_new, 0).otherwise(F.coalesce("output_value", F.lit(0))).cast("long").alias("output_value")))
