"""Reading corpus tables, naming their rows and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoflow.session import saved

__all__ = ["bound", "joined_with_counted", "possibly_named", "read_table", "row_keys", "saved"]

PAGE = 32768  # bits in one of Spark's bitmaps
MARKS = 1024 * PAGE
# A key in more than one of so many rows is frequent; there can't be more of them than that.
FREQUENT = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_keys(*columns: str) -> list[Column]:
    """Two 64-bit hashes of the named columns, ``_key1`` and ``_key2``.

    They name a row by its content. Unlike an id column they are never null, and
    repeated rows share them, so results can be joined back without loss.
    """
    return [F.xxhash64(*columns).alias("_key1"),
            F.xxhash64(F.lit(1), *columns).alias("_key2")]


def possibly_named(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id may be among ``ids``; all that are, and few others.

    A bitmap of hashed ids of fixed size (``MARKS`` bits, 4 MB) is broadcast, so
    that a following join shuffles these rows only and not every text.
    """
    def place(df: DataFrame) -> DataFrame:
        mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
        return df.withColumn("_page", F.floor(mark / PAGE).cast("int")).withColumn("_bit", mark % PAGE)

    marks = place(ids).groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(F.col("_bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (place(docs).join(F.broadcast(marks), "_page")
            .where(F.get(F.array(*[F.lit(1 << k) for k in range(8)]), (F.col("_bit") % 8).cast("int")).bitwiseAND(byte) > 0)
            .select(*docs.columns))


def joined_with_counted(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, each of which says in ``n`` how many rows have it.

    Rows of frequent keys meet a broadcast list of at most ``FREQUENT`` keys where
    they are, so no task gets all rows of one key; the others are shuffled.
    """
    keys = saved(keys, "counted-keys")
    total = keys.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(keys.where(F.col("n") * FREQUENT > total).drop("n"))
    rare = keys.where(F.col("n") * FREQUENT <= total).drop("n")
    return rows.join(frequent, key).unionByName(rows.join(frequent, key, "left_anti").join(rare, key))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once.

    The optimiser may copy an expression to each place that uses it, also into a
    lambda, where it would run again for every element.
    """
    return F.transform(F.array(value), body)[0]
