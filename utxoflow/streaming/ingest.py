"""Continuous ingest: keep all chain tables current as block documents arrive.

Documents are read as a file stream in arrival order, in micro-batches
bounded by a file count (``maxFilesPerTrigger``) or a processing-time
trigger. The latest status of all heights is kept as runs (``operators.intervals``),
so a batch knows what it can advance without reading the block table:

1. its documents are added to a raw document store, split by height; documents
   are deduplicated per height on read, so a replayed batch adds nothing new;
2. heights up to its highest one that have no row are registered;
3. its own heights that are still ``new`` pass history;
4. backfill takes the unprocessed heights it unblocked: its own, those the
   frontier has newly passed, and blocks that lacked an output it brought.

Earlier documents are read again only for these heights. The result equals
running the three stages over all documents until nothing changes.

All durable progress is in the block table itself. A start reads it once and
looks at every waiting height again, so a stopped run neither loses nor repeats
an effect: a replayed batch finds its heights already advanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoflow import schemas as S
from utxoflow.operators import intervals as I
from utxoflow.operators import normalize as N
from utxoflow.operators.heights import height_ranges
from utxoflow.operators.versions import latest_block_status
from utxoflow.plans import stages
from utxoflow.plans.store import ChainStore, read_parquet_or_empty
from utxoflow.streaming.sinks import run_to_end

RAW_CHUNK = "height_chunk"


class ArrivingBlocks:
    """What the batches of one stream share: the store, all documents so far and the state of every height."""

    def __init__(self, store: ChainStore):
        self.store = store
        self.raw_dir = f"{store.root}/raw_documents"
        self._runs = store.stage(I.status_runs(latest_block_status(store.read("block_rows"))), "height-runs")
        self._swept: DataFrame | None = None  # the frontier up to which every waiting block was tried

    def add_documents(self, batch: DataFrame) -> None:
        """Keep the documents in a folder per range of heights."""
        (batch.withColumn(RAW_CHUNK, I.chunk_of(F.col("height"))).repartition(*S.SCOPE, RAW_CHUNK)
         .sortWithinPartitions(RAW_CHUNK, *S.BLOCK_KEY)
         .write.mode("append").partitionBy(RAW_CHUNK).option("compression", "zstd").parquet(self.raw_dir))

    def documents_near(self, heights: DataFrame) -> DataFrame:
        """All documents in the ranges that hold the given heights; a number per range reaches the driver."""
        chunks = [r[0] for r in heights.select(I.chunk_of(F.col("height"))).distinct().collect()]
        schema = S.RAW_BLOCK_SCHEMA
        folders = type(schema)([*schema.fields, type(schema.fields[0])(RAW_CHUNK, schema["height"].dataType)])
        found = read_parquet_or_empty(self.store.spark, folders, self.raw_dir)
        return found.where(F.col(RAW_CHUNK).isin(chunks)).select(*schema.names)

    def ingest(self, batch: DataFrame) -> None:
        """Run follow, history and backfill for what the batch brings or unblocks."""
        store = self.store
        self.add_documents(batch)
        arrived = store.stage(batch.select(*S.BLOCK_KEY, F.col("tx.txid").alias("txids")), "arrived")
        if arrived.isEmpty():
            return
        missing = store.stage(height_ranges(I.gaps(self._runs, arrived.groupBy(*S.SCOPE).agg(F.max("height").alias("tip")))), "follow")
        if not missing.isEmpty():
            store.append(N.placeholder_blocks(missing), "block_rows")
        # A height without a status has just been registered.
        own = arrived.select(*S.BLOCK_KEY).distinct()
        new = I.statuses_at(self._runs, own).where(F.coalesce("status", F.lit(S.NEW)) == S.NEW)
        new = store.stage(new.select(*S.BLOCK_KEY), "history-heights")
        written = stages.write_history(store, new, self.documents_near(new)).headers
        runs = self._advance(missing.withColumn("status", F.lit(S.NEW)).withColumn("seq", F.lit(0)).unionByName(
            written.select(*S.BLOCK_KEY, "status", F.lit(1).alias("seq"))))
        front = I.frontier(runs).where("has_prefix")
        front = store.spark.createDataFrame(front.collect(), front.schema)  # one row per chain scope
        eligible = store.stage(self._unblocked(runs, front, arrived), "backfill-heights")
        done = stages.write_inputs(store, eligible, self.documents_near(eligible)).headers
        self._advance(done.select(*S.BLOCK_KEY, "status", F.lit(0).alias("seq")))
        self._swept = front

    def _advance(self, changes: DataFrame) -> DataFrame:
        self._runs = self.store.stage(I.with_changes(self._runs, changes), "height-runs")
        return self._runs

    def _unblocked(self, runs: DataFrame, front: DataFrame, arrived: DataFrame) -> DataFrame:
        """Unprocessed heights up to the frontier that may resolve now and could not before."""
        waiting = runs.where(F.col("status") == S.UNPROCESSED).join(front, S.SCOPE)
        if self._swept is not None:
            waiting = waiting.join(self._swept.select(*S.SCOPE, F.col("frontier").alias("swept")), S.SCOPE, "left")
        else:
            waiting = waiting.withColumn("swept", F.lit(None).cast("long"))
        passed = height_ranges(waiting.select(
            *S.SCOPE, F.greatest("lo", F.coalesce(F.col("swept") + 1, F.lit(0))).alias("lo"), F.least("hi", "frontier").alias("hi")))
        brought = arrived.select(*S.SCOPE, F.explode("txids").alias("txid")).distinct()
        freed = self.store.read("missing_outputs").join(brought, [*S.SCOPE, "txid"], "left_semi").select(*S.BLOCK_KEY)
        named = I.statuses_at(runs, arrived.select(*S.BLOCK_KEY).unionByName(freed).distinct()).where(F.col("status") == S.UNPROCESSED)
        return passed.unionByName(named.join(front, S.SCOPE).where("height <= frontier").select(*S.BLOCK_KEY)).distinct()


def start_ingest(spark: SparkSession, source: str, store: ChainStore,
                 max_files_per_trigger: int | None = None,
                 processing_time: str | None = None):
    """Start the ingest stream over block-document Parquet files under ``source``.

    Without ``processing_time`` the stream drains what is available and stops
    (``availableNow``); with it, it keeps running on that schedule. While it runs,
    nothing else may write to the store's block table.
    """
    reader = spark.readStream.schema(S.RAW_BLOCK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_files_per_trigger or processing_time:
        store.index_outputs()  # else every batch would read the outputs of seeds in full
    blocks = ArrivingBlocks(store)
    writer = (reader.parquet(source).writeStream.foreachBatch(lambda batch, _: blocks.ingest(batch))
              .option("checkpointLocation", f"{store.root}/_stream_checkpoint"))
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)
    return writer.start()


def run_ingest(spark: SparkSession, source: str, store: ChainStore,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the document stream and return the latest status of every height."""
    run_to_end(start_ingest(spark, source, store, max_files_per_trigger))
    return stages.current_status(store).select(*S.BLOCK_KEY, "status")
