"""Operation rates and p95 latency maintained over a telemetry stream.

Counts per event-time pane of 30 seconds with a watermark that allows rows to
arrive hours late (at least six; seven by default). Panes stay in the state store
until the watermark passes their end, so late rows update them instead of being
dropped; every update rewrites the pane's full counts into an idempotent
change log. The sliding windows are added up from each pane's newest counts when
they are read, so the state holds a tenth of what windows would need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoflow import schemas as S
from utxoflow.operators import telemetry as M
from utxoflow.streaming.sinks import change_log_writer, read_current, run_to_end

DEFAULT_LATENESS = "7 hours"
RATE_KEY = ["w", "component", "operation", "status"]
LATENCY_KEY = ["w", "component", "operation"]


def _events(spark: SparkSession, source: str, lateness: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(S.OP_EVENT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source).withWatermark("ts", lateness)


def _start(counts: DataFrame, out_dir: str):
    return (counts.writeStream.outputMode("update")
            .foreachBatch(change_log_writer(f"{out_dir}/changes"))
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(availableNow=True).start())


def run_operation_rate(spark: SparkSession, source: str, out_dir: str, coin: str = "BTC",
                       network_pattern: str = ".*", lateness: str = DEFAULT_LATENESS,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    ev = M.select_chain(_events(spark, source, lateness, max_files_per_trigger), coin, network_pattern)
    counts = M.operation_rate_counts(ev)
    run_to_end(_start(counts, out_dir))
    return M.finish_rate(read_current(spark, f"{out_dir}/changes", counts.schema, RATE_KEY))


def run_latency_p95(spark: SparkSession, source: str, out_dir: str, coin: str = "BTC",
                    network_pattern: str = ".*", lateness: str = DEFAULT_LATENESS,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    ev = M.select_chain(_events(spark, source, lateness, max_files_per_trigger), coin, network_pattern)
    counts = M.latency_bucket_counts(ev)
    run_to_end(_start(counts, out_dir))
    return M.finish_p95(read_current(spark, f"{out_dir}/changes", counts.schema, LATENCY_KEY))
