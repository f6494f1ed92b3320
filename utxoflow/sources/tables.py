"""Typed scans of the stored tables in a data folder.

Every table is read with its explicit schema, so a folder that lacks a column
fails loudly instead of inferring one. Tables are Parquet; a table name maps
to ``<folder>/<name>.parquet`` (a file or a directory of part files).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxoflow import schemas as S

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "block_docs": S.RAW_BLOCK_SCHEMA,
    "rpc_replies": S.RPC_REPLY_SCHEMA,
    "block_rows": S.BLOCK_SCHEMA,
    "output_rows": S.OUTPUT_SCHEMA,
    "op_events": S.OP_EVENT_SCHEMA,
    "chain_scopes": S.CHAIN_SCOPE_SCHEMA,
    "node_calls": S.NODE_CALL_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named table of a data folder with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_paths(spark: SparkSession, schema: T.StructType, paths: Sequence[str]) -> DataFrame:
    """Scan several folders of one table as a single table; no folder reads as empty."""
    existing = [p for p in paths if p]
    if not existing:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*existing)


def for_scope(df: DataFrame, coin: str | None = None, network: str | None = None) -> DataFrame:
    """Restrict a table to one chain scope (pushed down to the Parquet scan)."""
    if coin is not None:
        df = df.where(F.col("coin") == coin)
    if network is not None:
        df = df.where(F.col("network") == network)
    return df


def register_views(spark: SparkSession, data_dir: str, names: Iterable[str] | None = None) -> None:
    """Register the tables of a data folder as temporary views for SQL users."""
    for name in names or TABLE_SCHEMAS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
