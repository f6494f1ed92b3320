"""Per-scope progress reports over the block table: counts, gaps, frontiers, lag.

Each report joins a handful of per-scope aggregates. Those frames hold one
row per chain scope, so adaptive execution turns their joins into broadcasts
after measuring them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoflow import schemas as S
from utxoflow.operators.heights import contiguous_height
from utxoflow.operators.versions import latest_block_status

SCOPE = S.SCOPE


def configured_scopes(chain_scopes: DataFrame) -> DataFrame:
    return chain_scopes.select(*SCOPE).distinct()


def max_block_height(chain_scopes: DataFrame, block_rows: DataFrame) -> DataFrame:
    """Highest stored height per configured scope, placeholders included; 0 when empty."""
    stored = block_rows.groupBy(*SCOPE).agg(F.max("height").alias("max_height"))
    return (configured_scopes(chain_scopes).join(stored, SCOPE, "left")
            .select(*SCOPE, F.coalesce("max_height", F.lit(0)).cast("long").alias("max_height")))


def block_table_stats(block_rows: DataFrame) -> DataFrame:
    """Dashboard tiles over the whole table: physical rows, distinct blocks, top height."""
    per_block = block_rows.groupBy(*S.BLOCK_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.max("height").alias("_h"))
    return per_block.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("blocks"),
        F.coalesce(F.max("_h"), F.lit(0)).cast("long").alias("max_height"))


def _block_stats(block_rows: DataFrame, latest: DataFrame) -> DataFrame:
    counts = latest.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("heights"),
        F.max("height").alias("max_height"),
        F.sum(F.when((F.col("height") >= 0), 1).otherwise(0)).alias("_nonneg"),
        F.sum(F.when(F.col("status") == S.NEW, 1).otherwise(0)).alias("n_new"),
        F.sum(F.when(F.col("status") == S.UNPROCESSED, 1).otherwise(0)).alias("n_unprocessed"),
        F.sum(F.when(F.col("status") == S.PROCESSED, 1).otherwise(0)).alias("n_processed"))
    rows = block_rows.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(rows, SCOPE)


def chain_progress(chain_scopes: DataFrame, block_rows: DataFrame) -> DataFrame:
    """One status report per configured or stored scope.

    ``missing`` is (max + 1) minus the distinct heights in 0..max, so no height
    range is generated.
    """
    latest = latest_block_status(block_rows)
    scopes = configured_scopes(chain_scopes).unionByName(latest.select(*SCOPE)).distinct()
    stats = _block_stats(block_rows, latest)
    front = contiguous_height(block_rows, latest=latest)
    done = contiguous_height(block_rows, [S.PROCESSED], latest=latest).select(
        *SCOPE, F.col("frontier").alias("processed_frontier"),
        F.col("has_prefix").alias("has_processed_prefix"))
    out = (scopes.join(stats, SCOPE, "left").join(front, SCOPE, "left").join(done, SCOPE, "left"))
    long0 = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select(
        *SCOPE,
        long0("max_height"), long0("rows"), long0("heights"),
        long0("n_new"), long0("n_unprocessed"), long0("n_processed"),
        F.when(F.col("rows").isNull(), F.lit(0))
         .otherwise(F.col("max_height") + 1 - F.col("_nonneg")).cast("long").alias("missing"),
        long0("frontier"),
        F.coalesce("has_prefix", F.lit(False)).alias("has_prefix"),
        long0("processed_frontier"),
        F.coalesce("has_processed_prefix", F.lit(False)).alias("has_processed_prefix"))


def ingest_lag(tips: DataFrame, block_rows: DataFrame) -> DataFrame:
    """How far stored progress trails the source per scope with a tip."""
    stored = block_rows.groupBy(*SCOPE).agg(F.max("height").alias("stored_max"))
    front = contiguous_height(block_rows)
    out = tips.join(stored, SCOPE, "left").join(front, SCOPE, "left")
    stored_max = F.coalesce("stored_max", F.lit(0))
    frontier = F.coalesce("frontier", F.lit(0))
    return out.select(
        *SCOPE, F.col("tip").cast("long").alias("tip"),
        stored_max.cast("long").alias("stored_max"),
        F.greatest(F.col("tip") - stored_max, F.lit(0)).cast("long").alias("unregistered"),
        frontier.cast("long").alias("frontier"),
        (F.col("tip") - frontier).cast("long").alias("behind_frontier"))


def uncommitted_heights(block_rows: DataFrame, output_rows: DataFrame) -> DataFrame:
    """Heights still ``new`` whose outputs were already stored: a stop between the
    child writes and the header write. A rerun of the history stage repairs them."""
    new = (latest_block_status(block_rows).where(F.col("status") == S.NEW)
           .select(*SCOPE, F.col("height").alias("block_height")))
    # Semi join first: the aggregation reuses the join's partitioning on the key.
    stored = output_rows.join(new, SCOPE + ["block_height"], "left_semi")
    return (stored.groupBy(*SCOPE, "block_height")
            .agg(F.count(F.lit(1)).cast("long").alias("output_rows"),
                 F.count_distinct("txid", "output_index").cast("long").alias("distinct_outputs"))
            .select(*SCOPE, F.col("block_height").alias("height"), "output_rows", "distinct_outputs"))
