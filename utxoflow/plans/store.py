"""An append-only store of the five chain tables in a shared folder.

Every write appends Parquet files stamped with ``updated_at`` and a rising
``write_seq``; readers take the latest row per key, so replays are harmless.
A table can start from read-only seed locations (an existing export), which
are read alongside the store's own appends and never modified.

A small manifest names the folders that make up each table. Compaction
writes a new folder and then writes a new manifest version, so readers
switch only after the new copy is complete. One writer per store is assumed.

The output lookup lies in slices by transaction id, so that a few spends are
resolved from a few folders and not from all outputs ever stored.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from utxoflow import schemas as S
from utxoflow.operators.versions import latest_rows

# Stored tables: schema, key, columns to sort files by, columns with a bloom filter.
TABLES: dict[str, tuple[T.StructType, list[str], list[str], list[str]]] = {
    "block_rows": (S.BLOCK_SCHEMA, S.BLOCK_KEY, ["height"], []),
    "transaction_rows": (S.TRANSACTION_SCHEMA, S.TRANSACTION_KEY, ["block_height", "txid"], ["txid"]),
    "output_rows": (S.OUTPUT_SCHEMA, S.OUTPUT_KEY, ["block_height", "txid", "output_index"], ["txid"]),
    "lookup_rows": (S.LOOKUP_SCHEMA, S.LOOKUP_KEY, ["txid", "output_index"], []),
    "input_rows": (S.INPUT_SCHEMA, S.INPUT_KEY, ["block_height", "txid", "input_index"], []),
    "quarantine": (T.StructType([
        T.StructField("coin", T.StringType()), T.StructField("network", T.StringType()),
        T.StructField("height", T.LongType()), T.StructField("hash", T.StringType()),
        T.StructField("stage", T.StringType()), T.StructField("reason", T.StringType()),
        T.StructField("unresolved", T.LongType()),
        *S.VERSION_FIELDS]), S.BLOCK_KEY + ["stage", "reason"], ["height"], []),
    # Outputs that a block spends and that were not stored when it was last tried.
    "missing_outputs": (T.StructType([
        T.StructField("coin", T.StringType()), T.StructField("network", T.StringType()),
        T.StructField("height", T.LongType()), T.StructField("hash", T.StringType()),
        T.StructField("txid", T.StringType()), T.StructField("output_index", T.LongType()),
        *S.VERSION_FIELDS]), S.BLOCK_KEY + ["txid", "output_index"], ["txid"], []),
}

# Files lie in a folder per chain scope. Its name is an encoded copy of the two
# labels, which stay in the files: a folder name can't tell an empty label from null.
SCOPE_FOLDER = "scope_folder"
# Below it, the lookup has a folder per slice of the transaction ids.
SLICE_FOLDER = "txid_slice"
LOOKUP = "lookup_rows"
# Compacted tables with a height in their key have a folder per range of heights instead.
RANGE_FOLDER = "height_range"
RANGE_HEIGHTS = 10_000
HEIGHT_OF = {"block_rows": "height", "transaction_rows": "block_height", "output_rows": "block_height", "input_rows": "block_height"}
LOOKUP_SLICES = 16


def _scope_folder() -> Column:
    return F.concat_ws("-", *[F.coalesce(F.concat(F.lit("x"), F.hex(c)), F.lit("null")) for c in S.SCOPE])


def _by_scope(df: DataFrame) -> DataFrame:
    return df.withColumn(SCOPE_FOLDER, _scope_folder())


def _txid_slice(slices: int) -> Column:
    """By hash, as some chains' and tests' ids don't begin with even digits."""
    return F.pmod(F.xxhash64("txid"), F.lit(slices)).cast("int")


_MANIFEST_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                                T.StructField("tables", T.StringType())])


def read_parquet_or_empty(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Scan a Parquet location with a fixed schema; a location not written yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class ChainStore:
    """The chain tables of one store root.

    ``seeds`` maps table names to read-only locations that already hold rows
    of that table (for example ``{"block_rows": [".../block_rows.parquet"]}``).
    ``lookup_slices`` holds for a new store: with more outputs, more slices keep
    small lookups small, at the price of more files a write.
    """

    def __init__(self, spark: SparkSession, root: str,
                 seeds: Mapping[str, Sequence[str]] | None = None, lookup_slices: int = LOOKUP_SLICES):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seeds = {k: list(v) for k, v in (seeds or {}).items()}
        self._last_seq = 0
        self._above_stored: set[str] = set()
        self._manifest: dict | None = None
        self._unpublished: dict | None = None
        self._lookup_slices = lookup_slices

    # Layout ---------------------------------------------------------------------

    def _default_layout(self) -> dict:
        tables = {name: {"paths": self._seeds.get(name, []),
                         "append": f"{self.root}/tables/{name}"} for name in TABLES}
        for name in HEIGHT_OF:  # ``parts``: compacted locations, each with the folders of it that still count
            tables[name] |= {"parts": [], "range_heights": RANGE_HEIGHTS}
        # ``covers``: locations of stored outputs that the lookup has as well.
        tables[LOOKUP] |= {"slices": self._lookup_slices, "covers": []}
        return tables

    def layout(self) -> dict:
        if self._manifest is None:
            versions = read_parquet_or_empty(self.spark, _MANIFEST_SCHEMA, f"{self.root}/_manifest")
            newest = versions.orderBy(F.col("version").desc()).first()
            self._manifest = json.loads(newest["tables"]) if newest else self._default_layout()
            self._unpublished = None if newest else self._manifest
        return self._manifest

    def _publish(self, layout: dict) -> None:
        version = self.next_seq()
        (self.spark.createDataFrame([(version, json.dumps(layout))], _MANIFEST_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_manifest"))
        self._manifest = layout

    # Versions -------------------------------------------------------------------

    def next_seq(self) -> int:
        """A write sequence number above every earlier one of this store: the
        current time in microseconds, forced to rise."""
        self._last_seq = max(self._last_seq + 1, time.time_ns() // 1000)
        return self._last_seq

    def _version_above_stored(self, table: str) -> int:
        """A sequence number, and a time, above those of every row the table holds.

        Stored rows may come from a machine whose clock is ahead; a new row must
        still be the latest of its key.
        """
        if table not in self._above_stored:
            stored = self.read(table).agg(F.unix_micros(F.max("updated_at")).alias("time"), F.max("write_seq").alias("seq")).first()
            self._last_seq = max(self._last_seq, (stored["time"] or 0) + 1000, stored["seq"] or 0)
            self._above_stored.add(table)
        return self.next_seq()

    # Reads ----------------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        """All rows of a table (every version), with its fixed column order."""
        schema = TABLES[table][0]
        entry = self.layout()[table]
        frames = [read_parquet_or_empty(self.spark, schema, p) for p in entry["paths"]]
        frames.append(read_parquet_or_empty(self.spark, schema, entry["append"]))
        frames += [self._part(table, path, folders) for path, folders in entry.get("parts", [])]
        out = frames[0].select(*schema.names)
        for f in frames[1:]:
            out = out.unionByName(f.select(*schema.names))
        return out

    def _part(self, table: str, path: str, folders: list[str]) -> DataFrame:
        """The rows of a compacted location in the given folders; others aren't read."""
        schema = TABLES[table][0]
        full = T.StructType([*schema.fields, T.StructField(SCOPE_FOLDER, T.StringType()), T.StructField(RANGE_FOLDER, T.LongType())])
        place = F.concat_ws("/", SCOPE_FOLDER, F.col(RANGE_FOLDER).cast("string"))
        return read_parquet_or_empty(self.spark, full, path).where(place.isin(folders)).select(*schema.names)

    def outputs_of(self, txids: DataFrame) -> DataFrame:
        """Stored outputs of the given transactions, and others: every version, from the
        slices of the lookup that can hold them. At most one number per slice reaches the driver.

        Outputs that only lie in the output table, such as those of seeds, are all read;
        ``index_outputs`` brings them into the lookup.
        """
        entry = self.layout()[LOOKUP]
        places = [r.place for r in txids.select(F.concat_ws("/", _scope_folder(), _txid_slice(entry["slices"]).cast("string"))
                                                .alias("place")).distinct().collect()]
        schema = TABLES[LOOKUP][0]
        folders = T.StructType([*schema.fields, T.StructField(SCOPE_FOLDER, T.StringType()), T.StructField(SLICE_FOLDER, T.IntegerType())])
        scopes = sorted({p.split("/")[0] for p in places})
        wanted = F.lit(False)
        for scope in scopes:
            slices = sorted(int(p.split("/")[1]) for p in places if p.split("/")[0] == scope)
            wanted = wanted | ((F.col(SCOPE_FOLDER) == scope) & F.col(SLICE_FOLDER).isin(slices))
        columns = [*schema.names, F.lit(None).cast("long").alias("block_height")]
        found = self.spark.createDataFrame([], schema).select(*columns)
        for path in [*entry["paths"], entry["append"]]:
            found = found.unionByName(read_parquet_or_empty(self.spark, folders, path).where(wanted).select(*columns))
        for path in self._unindexed():
            rows = read_parquet_or_empty(self.spark, TABLES["output_rows"][0], path)
            found = found.unionByName(rows.select(*schema.names, "block_height"))
        return found

    def _unindexed(self) -> list[str]:
        layout = self.layout()
        stored = layout["output_rows"]["paths"] + [path for path, _ in layout["output_rows"]["parts"]]
        return [p for p in stored if p not in layout[LOOKUP]["covers"]]

    def read_write(self, table: str, seq: int) -> DataFrame:
        """The rows one write appended (a pushed-down filter on ``write_seq``)."""
        return self.read(table).where(F.col("write_seq") == seq)

    # Writes ---------------------------------------------------------------------

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result to the store's staging area and read it back.

        Cuts the lineage: later steps (and retries after a lost executor) read
        the written copy instead of recomputing it, and results derived from a
        table are fixed before anything is appended to that table.
        """
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, df: DataFrame, table: str) -> int:
        """Stamp rows with ``updated_at`` and a new ``write_seq`` and append them.

        Files are partitioned by chain scope and sorted by key, so scans of one
        scope prune folders and key filters prune row groups.
        Returns the write sequence number.
        """
        schema, _key, sort_cols, bloom = TABLES[table]
        seq = self._version_above_stored(table)
        data_cols = [c for c in schema.names if c not in ("updated_at", "write_seq")]
        stamped = df.select(
            *[F.col(c).cast(schema[c].dataType).alias(c) for c in data_cols],
            F.timestamp_millis(F.lit(seq // 1000)).alias("updated_at"),
            F.lit(seq).cast("long").alias("write_seq"))
        if table == LOOKUP and self._manifest is self._unpublished:
            self._publish(self.layout())  # whoever opens the store later must count slices alike
        writer = self._writer(table, stamped, sort_cols).mode("append")
        for c in bloom:
            # Of ten sizes up to a megabyte, each file gets the smallest filter that suits its values.
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true") \
                           .option("parquet.bloom.filter.adaptive.enabled", "true") \
                           .option(f"parquet.bloom.filter.candidates.number#{c}", "10")
        writer.parquet(self.layout()[table]["append"])
        return seq

    def _writer(self, table: str, rows: DataFrame, sort_cols: list[str]) -> DataFrameWriter:
        rows, folders = _by_scope(rows), [SCOPE_FOLDER]
        if table == LOOKUP:
            rows, folders = rows.withColumn(SLICE_FOLDER, _txid_slice(self.layout()[LOOKUP]["slices"])), [SCOPE_FOLDER, SLICE_FOLDER]
            rows = rows.repartition(*folders)  # one file a slice and write
        return rows.sortWithinPartitions(*folders, *S.SCOPE, *sort_cols).write.partitionBy(*folders).option("compression", "zstd")

    def index_outputs(self) -> bool:
        """Copy outputs that only lie in the output table into the lookup, with their versions.

        Returns whether there were any.
        """
        paths = self._unindexed()
        if not paths:
            return False
        schema, key, sort_cols, _bloom = TABLES[LOOKUP]
        rows = self.spark.createDataFrame([], schema)
        for path in paths:
            rows = rows.unionByName(read_parquet_or_empty(self.spark, TABLES["output_rows"][0], path).select(*schema.names))
        copy = f"{self.root}/tables/{LOOKUP}-{self.next_seq()}"
        self._writer(LOOKUP, latest_rows(rows, key), sort_cols).parquet(copy)
        layout = json.loads(json.dumps(self.layout()))
        layout[LOOKUP]["paths"].append(copy)
        layout[LOOKUP]["covers"] += paths
        self._publish(layout)
        return True

    def replace(self, table: str, df: DataFrame) -> str:
        """Write ``df`` (rows that keep their versions) as the table's new single
        location, then switch readers to it."""
        schema, _key, sort_cols, _bloom = TABLES[table]
        path = f"{self.root}/compacted/{table}-{self.next_seq()}"
        self._writer(table, df.select(*schema.names), sort_cols).parquet(path)
        layout = json.loads(json.dumps(self.layout()))
        layout[table] |= {"paths": [path], "append": f"{self.root}/tables/{table}-{self.next_seq()}"}
        self._publish(layout)
        return path

    def merge(self, table: str) -> int:
        """Bring rows written since the last time into the compacted part of a table whose key has a height.

        Only ranges of heights that have such rows are written anew, with the latest row
        per key. Returns the number of ranges.
        """
        schema, key, sort_cols, _bloom = TABLES[table]
        layout = json.loads(json.dumps(self.layout()))
        entry = layout[table]
        fresh = self.spark.createDataFrame([], schema)
        for path in [*entry["paths"], entry["append"]]:
            fresh = fresh.unionByName(read_parquet_or_empty(self.spark, schema, path))
        span = F.floor(F.col(HEIGHT_OF[table]) / entry["range_heights"]).cast("long")
        place = F.concat_ws("/", _scope_folder(), span.cast("string")).alias("place")
        changed = {r.place for r in fresh.select(place).distinct().collect()}  # a name per range of heights
        if not changed:
            return 0
        rows = fresh
        for path, folders in entry["parts"]:
            if again := [f for f in folders if f in changed]:
                rows = rows.unionByName(self._part(table, path, again))
        merged = f"{self.root}/compacted/{table}-{self.next_seq()}"
        (_by_scope(latest_rows(rows, key)).withColumn(RANGE_FOLDER, span).sortWithinPartitions(SCOPE_FOLDER, RANGE_FOLDER, *S.SCOPE, *sort_cols)
         .write.partitionBy(SCOPE_FOLDER, RANGE_FOLDER).option("compression", "zstd").parquet(merged))
        if table == "output_rows" and not self._unindexed():
            layout[LOOKUP]["covers"].append(merged)
        kept = [(path, [f for f in folders if f not in changed]) for path, folders in entry["parts"]]
        entry |= {"paths": [], "append": f"{self.root}/tables/{table}-{self.next_seq()}",
                  "parts": [*([p, f] for p, f in kept if f), [merged, sorted(changed)]]}
        self._publish(layout)
        return len(changed)
