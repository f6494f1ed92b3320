"""Latest block statuses as runs of heights.

Most neighbouring heights have the same status, so a chain's state is a few
runs and not a row per height. The frontier and the gaps follow from the ends of
runs alone, and a change rewrites only the runs near it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxoflow import schemas as S

SCOPE = S.SCOPE
# No run crosses a multiple of this, which bounds what one change rewrites.
CHUNK = 10_000
PLACE = [*SCOPE, "chunk"]


def chunk_of(height: Column) -> Column:
    return F.floor(height / CHUNK).cast("long")


def status_runs(latest: DataFrame) -> DataFrame:
    """Runs (coin, network, chunk, status, lo, hi) of one row per height with its ``status``."""
    rank = F.row_number().over(Window.partitionBy(*PLACE, "status").orderBy("height"))
    return (latest.select(*SCOPE, "height", "status", chunk_of(F.col("height")).alias("chunk"))
            .withColumn("run", F.col("height") - rank)
            .groupBy(*PLACE, "status", "run").agg(F.min("height").alias("lo"), F.max("height").alias("hi")).drop("run"))


def heights_in(runs: DataFrame, chunks: DataFrame | None = None) -> DataFrame:
    """One row per height of the runs, or of those in the given chunks."""
    chosen = runs if chunks is None else runs.join(chunks.select(*PLACE).distinct(), PLACE, "left_semi")
    return chosen.select(*SCOPE, "chunk", F.explode(F.sequence("lo", "hi")).alias("height"), "status")


def with_changes(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """The runs after ``changes`` (coin, network, height, status, seq), of which the one with the largest seq counts."""
    changes = changes.select(*SCOPE, chunk_of(F.col("height")).alias("chunk"), "height", "status", F.col("seq").cast("long").alias("seq"))
    touched = heights_in(runs, changes).withColumn("seq", F.lit(-1).cast("long")).unionByName(changes)
    latest = touched.groupBy(*SCOPE, "height").agg(F.max_by("status", "seq").alias("status"))
    untouched = runs.join(changes.select(*PLACE).distinct(), PLACE, "left_anti")
    return untouched.unionByName(status_runs(latest))


def statuses_at(runs: DataFrame, heights: DataFrame) -> DataFrame:
    """Each given height with its ``status``, null if it has no row."""
    heights = heights.select(*SCOPE, "height", chunk_of(F.col("height")).alias("chunk"))
    return heights.join(heights_in(runs, heights), [*PLACE, "height"], "left").drop("chunk")


def frontier(runs: DataFrame, statuses: Iterable[str] = (S.UNPROCESSED, S.PROCESSED)) -> DataFrame:
    """Per scope the largest height up to which all have one of the statuses; ``has_prefix`` is false where height 0 has none."""
    ready = runs.where(F.col("status").isin(list(statuses)))
    ends = ready.select(*SCOPE, (F.col("hi") + 1).alias("lo")).unionByName(
        runs.select(*SCOPE).distinct().withColumn("lo", F.lit(0).cast("long")))
    hole = ends.join(ready.select(*SCOPE, "lo"), [*SCOPE, "lo"], "left_anti").groupBy(*SCOPE).agg(F.min("lo").alias("hole"))
    return hole.select(*SCOPE, F.greatest(F.col("hole") - 1, F.lit(0)).cast("long").alias("frontier"), (F.col("hole") > 0).alias("has_prefix"))


def gaps(runs: DataFrame, tips: DataFrame) -> DataFrame:
    """Ranges (coin, network, lo, hi) of heights from 0 to each scope's ``tip`` that are in no run."""
    chunks = tips.select(*SCOPE, "tip", F.explode(F.sequence(F.lit(0).cast("long"), chunk_of(F.col("tip")))).alias("chunk"))
    # Marks just outside a chunk turn what lies before its first and behind its last run into gaps between runs.
    marks = chunks.select(*PLACE, F.explode(F.array(F.col("chunk") * CHUNK - 1, (F.col("chunk") + 1) * CHUNK)).alias("lo"))
    ends = runs.join(chunks, PLACE, "left_semi").select(*PLACE, "lo", "hi").unionByName(marks.withColumn("hi", F.col("lo")))
    before = F.lag("hi").over(Window.partitionBy(*PLACE).orderBy("lo"))
    return (ends.select(*SCOPE, (before + 1).alias("lo"), (F.col("lo") - 1).alias("hi")).join(tips.select(*SCOPE, "tip"), SCOPE)
            .select(*SCOPE, "lo", F.least("hi", "tip").alias("hi")).where("lo <= hi"))
