"""Streams equal their batch counterparts whatever the arrival order, batch size or restarts."""

import os
import random
import tempfile

import pandas as pd

from tests.support import data_dir, spark_rows
from utxoflow import schemas as S
from utxoflow.operators import telemetry as M
from utxoflow.operators.versions import latest_block_status
from utxoflow.sources.tables import read_table
from utxoflow.streaming.block_status import current_block_status, run_block_status, start_block_status
from utxoflow.streaming.sinks import run_to_end
from utxoflow.streaming.telemetry import run_latency_p95, run_operation_rate


def _write_parts(spark, pdf: pd.DataFrame, schema, parts: int, folder: str, start: int = 0):
    for i in range(parts):
        chunk = pdf.iloc[i::parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{start + i:03d}"))


def test_block_status_stream_in_reverse_order_with_restart(spark):
    folder = data_dir("sf0.01")
    rows = read_table(spark, folder, "block_rows")
    pdf = rows.toPandas().iloc[::-1]          # newest versions arrive first
    src = tempfile.mkdtemp(prefix="utxoflow-rows-")
    out = tempfile.mkdtemp(prefix="utxoflow-status-")
    half = len(pdf) // 2
    _write_parts(spark, pdf.iloc[:half], S.BLOCK_SCHEMA, 3, src)
    run_to_end(start_block_status(spark, src + "/*", out, max_files_per_trigger=1))
    # Restart from the same checkpoint after more files arrive.
    _write_parts(spark, pdf.iloc[half:], S.BLOCK_SCHEMA, 3, src, start=3)
    got = run_block_status(spark, src + "/*", out, max_files_per_trigger=2)
    assert spark_rows(got) == spark_rows(latest_block_status(rows).select(*got.columns))
    assert spark_rows(current_block_status(spark, out)) == spark_rows(got)


def test_telemetry_streams_count_late_rows(spark):
    folder = data_dir("sf0.01")
    events = read_table(spark, folder, "op_events")
    pdf = events.toPandas()
    rng = random.Random(3)
    # Arrival order: by time, but every 20th row arrives up to six hours late.
    delay = [pd.Timedelta(hours=rng.uniform(0, 6)) if i % 20 == 0 else pd.Timedelta(0)
             for i in range(len(pdf))]
    pdf = pdf.assign(_arrival=pdf["ts"] + pd.Series(delay, index=pdf.index)).sort_values("_arrival")
    pdf = pdf.drop(columns="_arrival")
    src = tempfile.mkdtemp(prefix="utxoflow-events-")
    _write_parts_in_order(spark, pdf, src, parts=6)
    rate = run_operation_rate(spark, src + "/*", tempfile.mkdtemp(prefix="utxoflow-rate-"),
                              max_files_per_trigger=1)
    assert spark_rows(rate) == spark_rows(M.operation_rate(events))
    p95 = run_latency_p95(spark, src + "/*", tempfile.mkdtemp(prefix="utxoflow-p95-"),
                          max_files_per_trigger=2)
    assert spark_rows(p95) == spark_rows(M.latency_p95(events))


def _write_parts_in_order(spark, pdf, folder, parts):
    size = -(-len(pdf) // parts)
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, S.OP_EVENT_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}"))
