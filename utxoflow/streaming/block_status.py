"""Current status of every height, maintained from the block-version log as a stream.

A streaming aggregation keyed by (coin, network, height) keeps the newest
``(updated_at, write_seq, status)`` per key in the state store, so an older
row arriving late never replaces a newer one, whatever the arrival order or
batch boundaries. Updated keys go to an idempotent change log; the current
table is its newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxoflow import schemas as S
from utxoflow.streaming.sinks import change_log_writer, read_current, run_to_end

STATUS_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()), T.StructField("network", T.StringType()),
    T.StructField("height", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()), T.StructField("write_seq", T.LongType()),
])


def status_updates(block_rows: DataFrame) -> DataFrame:
    """Newest version per height; works on a stream or a table."""
    return (block_rows.groupBy(*S.BLOCK_KEY)
            .agg(F.max(F.struct("updated_at", "write_seq", "status")).alias("_v"))
            .select(*S.BLOCK_KEY, "_v.status", "_v.updated_at", "_v.write_seq"))


def start_block_status(spark: SparkSession, source: str, out_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None):
    """Start the upsert stream from Parquet files of block rows under ``source``
    (a folder or glob) into ``out_dir``; the checkpoint lives beside the output."""
    reader = spark.readStream.schema(S.BLOCK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = reader.parquet(source)
    writer = (status_updates(rows).writeStream.outputMode("update")
              .foreachBatch(change_log_writer(f"{out_dir}/changes"))
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now or not processing_time \
        else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_block_status(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_current(spark, f"{out_dir}/changes", STATUS_SCHEMA, S.BLOCK_KEY)


def run_block_status(spark: SparkSession, source: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the source and return the current-status table."""
    run_to_end(start_block_status(spark, source, out_dir, max_files_per_trigger))
    return current_block_status(spark, out_dir)
