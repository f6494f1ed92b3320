"""An idempotent change-log sink for streaming aggregations in update mode.

Each micro-batch's updated rows are written to a new folder tagged with the
batch id. A batch replayed after a restart writes the same rows again under
the same id, and readers keep, per key, the row of the highest batch id, so a
replay has no duplicated effect. With update mode every emitted row carries
the aggregate's full current value, so that row is the key's current value.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxoflow.plans.store import read_parquet_or_empty


def change_log_writer(path: str):
    """foreachBatch function appending a batch's rows with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.option("compression", "zstd")
         .parquet(f"{path}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"))
    return write


def read_current(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """Current value per key: the row of the highest batch id in the change log."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    log = read_parquet_or_empty(spark, full, f"{path}/*")
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn", "batch_id"))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
