"""Reproducible shuffle of a table into shards.

Rows get dense global numbers; a Feistel permutation of 0..rows-1 then says
where each number goes. Shard and slot follow from the row number, the row
count and the seed alone, so the position of any row can be computed without
reading the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utxoflow.llm.tables import read_table

SHARDS = 24
ROUNDS = 6
# Steps of a cycle walk. The walked domain exceeds the row count by less than its
# square root, so 64 steps are more than the whole excess below 4,096 rows, and
# above that a longer walk has a probability under 1e-115.
WALK_STEPS = 64
NUMBERING_BUCKETS = 4096


def with_row_numbers(df: DataFrame, by: list[str], buckets: int = NUMBERING_BUCKETS) -> DataFrame:
    """Add ``_number`` (0..rows-1 without gaps) and ``_rows`` (the row count).

    Rows are hashed by the columns ``by`` into a fixed number of buckets and
    numbered inside each; the offset of a bucket is the count of all rows before
    it. Only the bucket counts (at most ``buckets`` rows) meet in one place, and
    nothing depends on how the input is split into files.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = (keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .select("_bucket",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                       F.sum("_n").over(everything).alias("_rows")))
    inside = Window.partitionBy("_bucket").orderBy(*by)
    return (keyed.withColumn("_place", F.row_number().over(inside) - 1)
            .join(F.broadcast(offsets), "_bucket")
            .withColumn("_number", F.col("_offset") + F.col("_place"))
            .drop("_bucket", "_offset", "_place"))


def _permuted(value: str, seed: int) -> str:
    """SQL for one pass of the Feistel network over 0.._left*_right-1.

    The value is split into two digits; every round adds a hash of one digit to
    the other one, which can be undone, so the whole is a permutation.
    """
    return f"""aggregate(sequence(1, {ROUNDS}),
        named_struct('l', {value} div _right, 'r', {value} % _right),
        (s, i) -> if(i % 2 = 1,
            named_struct('l', (s.l + pmod(xxhash64(s.r, i, {seed}), _left)) % _left, 'r', s.r),
            named_struct('l', s.l, 'r', (s.r + pmod(xxhash64(s.l, i, {seed}), _right)) % _right)),
        s -> s.l * _right + s.r)"""


def shuffle_into_shards(df: DataFrame, by: list[str], shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (0.. without gaps in each shard).

    Shard sizes differ by one row at most. ``by`` names the columns that tell
    rows apart; nulls are ordinary values there, and rows equal in all of them
    may swap places with each other only. The same rows give the same result
    whatever their order or partitioning. An empty table stays empty. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    numbered = (with_row_numbers(df.drop("shard", "slot"), by)
                .withColumn("_left", F.ceil(F.sqrt("_rows")))
                .withColumn("_right", F.ceil(F.col("_rows") / F.col("_left")))
                .withColumn("_target", F.expr(_permuted("_number", seed))))
    walked = F.expr(f"""if(_target < _rows, _target,
        aggregate(sequence(1, {WALK_STEPS}), _target,
                  (v, step) -> if(v < _rows, v, {_permuted('v', seed)})))""")
    return (numbered.withColumn("_target", walked)
            .withColumn("shard", (F.col("_target") % shards).cast("int"))
            .withColumn("slot", F.expr(f"_target div {shards}"))
            .drop("_number", "_rows", "_left", "_right", "_target"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its files in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shuffle_into_shards(docs, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
