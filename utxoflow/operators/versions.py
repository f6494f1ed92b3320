"""Versioned tables: the current row per key of an append-only version log.

Every write appends; per key the row with the largest ``(updated_at,
write_seq)`` is current, so replays and duplicated writes are harmless.
Statuses are never ranked: a later ``unprocessed`` row overrides an earlier
``processed`` one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxoflow import schemas as S

VERSION_ORDER = ["updated_at", "write_seq"]


def latest_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The current full row per key.

    A ``row_number() == 1`` filter: Spark plans it with a window group limit
    on both sides of the shuffle, so superseded versions are mostly dropped
    before they travel. Rows equal in both version columns are copies; which
    one survives does not matter.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_block_status(block_rows: DataFrame) -> DataFrame:
    """Status, ``updated_at`` and ``write_seq`` of the newest row per height.

    One aggregation keyed by (coin, network, height) with partial aggregation
    before the shuffle; only four narrow columns are read from the table.
    """
    newest = F.max(F.struct("updated_at", "write_seq", "status")).alias("_v")
    return (block_rows.groupBy(*S.BLOCK_KEY).agg(newest)
            .select(*S.BLOCK_KEY, "_v.status", "_v.updated_at", "_v.write_seq"))


def latest_blocks(block_rows: DataFrame) -> DataFrame:
    return latest_rows(block_rows, S.BLOCK_KEY)


def latest_outputs(output_rows: DataFrame) -> DataFrame:
    return latest_rows(output_rows, S.OUTPUT_KEY)


def superseded_versions(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table and scope: physical rows, distinct keys, superseded rows and
    exact copies (rows equal in every column to another, beyond the first).

    One scan and one full shuffle per table: rows are first counted per
    distinct content (partial aggregation merges a partition's copies before
    the shuffle), and the much smaller result is rolled up per key and scope.
    """
    parts = []
    for name, (df, key) in tables.items():
        contents = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_key = contents.groupBy(*key).agg(F.sum("_c").alias("_n"),
                                             F.sum(F.col("_c") - 1).alias("_copies"))
        by_scope = per_key.groupBy(*S.SCOPE).agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("keys"),
            F.sum("_copies").alias("exact_copies"))
        parts.append(by_scope.select(
            F.lit(name).alias("table_name"), "coin", "network",
            F.col("rows").cast("long").alias("rows"),
            F.col("keys").cast("long").alias("keys"),
            (F.col("rows") - F.col("keys")).cast("long").alias("superseded"),
            F.coalesce("exact_copies", F.lit(0)).cast("long").alias("exact_copies")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_txids(output_rows: DataFrame) -> DataFrame:
    """Transaction ids stored at two or more heights of a scope, with those heights.

    One aggregation: the set of heights per txid is collected with partial
    aggregation, so a transaction with many outputs sends one small set per
    partition, never its rows.
    """
    return (output_rows.groupBy("coin", "network", "txid")
            .agg(F.array_sort(F.collect_set("block_height")).alias("heights"))
            .where(F.size("heights") >= 2))


def transaction_outputs(output_rows: DataFrame, coin: str, network: str, txid: str) -> DataFrame:
    """Current stored outputs of one txid, by height then index.

    The filter sits on key columns, so it is pushed below the latest-row
    window down to the Parquet scan.
    """
    wanted = output_rows.where((F.col("coin") == coin) & (F.col("network") == network)
                               & (F.col("txid") == txid))
    return (latest_outputs(wanted).select(*S.OUTPUT_COLUMNS)
            .orderBy("block_height", "output_index"))
