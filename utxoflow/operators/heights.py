"""Height-axis operators: gaps, the contiguous frontier and the stages' work lists.

A chain's heights run densely from 0. Nothing here sorts a whole chain in one
task: ranges are generated chunk by chunk, the frontier is an anti join plus
a minimum, and ascending ranks are per-chunk ranks plus per-chunk offsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxoflow import schemas as S
from utxoflow.functions.sampling import sample_key
from utxoflow.operators.versions import latest_block_status

SCOPE = S.SCOPE
# Heights per generated or ranked chunk: bounds the rows any one task expands or sorts.
RANGE_CHUNK = 100_000
DEFAULT_FRONTIER_STATUSES = (S.UNPROCESSED, S.PROCESSED)
HISTORY_CHUNK = 50_000


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def height_ranges(bounds: DataFrame, lo: str = "lo", hi: str = "hi",
                  chunk: int = RANGE_CHUNK) -> DataFrame:
    """Expand inclusive ranges ``[lo, hi]`` per scope into one row per height.

    Ranges are first cut into chunks and the chunks spread over the shuffle
    partitions, so a long range is expanded by many tasks, each at most
    ``chunk`` heights at a time.
    """
    b = bounds.where(F.col(hi) >= F.col(lo))
    chunks = b.select(*SCOPE, lo, hi, F.explode(F.sequence(
        F.floor(F.col(lo) / chunk).cast("long"), F.floor(F.col(hi) / chunk).cast("long"))).alias("_chunk"))
    chunks = chunks.repartition(_shuffle_partitions(bounds), *SCOPE, "_chunk")
    start = F.greatest(F.col(lo), F.col("_chunk") * chunk)
    end = F.least(F.col(hi), F.col("_chunk") * chunk + (chunk - 1))
    return chunks.select(*SCOPE, F.explode(F.sequence(start, end)).alias("height"))


def stored_heights(block_rows: DataFrame) -> DataFrame:
    return block_rows.select(*SCOPE, "height").distinct()


def max_heights(block_rows: DataFrame) -> DataFrame:
    return block_rows.groupBy(*SCOPE).agg(F.max("height").alias("max_height"))


def missing_between(block_rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Heights in ``[0, hi]`` per scope of ``bounds`` with no row of any status."""
    candidates = height_ranges(bounds.select(*SCOPE, F.lit(0).cast("long").alias("lo"),
                                             F.col("hi").cast("long").alias("hi")))
    return candidates.join(stored_heights(block_rows), SCOPE + ["height"], "left_anti")


def missing_heights(block_rows: DataFrame) -> DataFrame:
    """Heights 0..max per scope (max = its largest stored height) with no row."""
    bounds = max_heights(block_rows).select(*SCOPE, F.col("max_height").alias("hi"))
    return missing_between(block_rows, bounds)


def contiguous_height(block_rows: DataFrame,
                      statuses: Iterable[str] = DEFAULT_FRONTIER_STATUSES,
                      latest: DataFrame | None = None) -> DataFrame:
    """The frontier per scope: largest h such that every height 0..h has its
    latest status in ``statuses``; ``has_prefix`` tells whether such h exists.

    Candidates for the first hole are 0 and h + 1 for each eligible h; the
    first hole is the smallest candidate that is not eligible. An anti join
    and a per-scope minimum, so no chain is sorted in one task.
    """
    statuses = list(statuses)
    if not statuses:
        raise ValueError("contiguous_height needs at least one status")
    if latest is None:
        latest = latest_block_status(block_rows)
    eligible = latest.where(F.col("status").isin(statuses)).select(*SCOPE, "height")
    scopes = latest.select(*SCOPE).distinct()
    candidates = (eligible.select(*SCOPE, (F.col("height") + 1).alias("height"))
                  .unionByName(scopes.select(*SCOPE, F.lit(0).cast("long").alias("height"))))
    holes = candidates.join(eligible, SCOPE + ["height"], "left_anti")
    first = holes.groupBy(*SCOPE).agg(F.min("height").alias("_first_hole"))
    return first.select(
        *SCOPE,
        F.when(F.col("_first_hole") > 0, F.col("_first_hole") - 1).otherwise(F.lit(0))
         .cast("long").alias("frontier"),
        (F.col("_first_hole") > 0).alias("has_prefix"))


def take_sample(candidates: DataFrame, n: int | None, seed: int) -> DataFrame:
    """Up to ``n`` candidates per scope in a seeded pseudo-random order.

    ``row_number() <= n`` plans as a window group limit before the shuffle,
    so each partition sends at most ``n`` rows per scope.
    """
    if n is None:
        return candidates
    if n <= 0:
        return candidates.where(F.lit(False))
    w = Window.partitionBy(*SCOPE).orderBy(sample_key(seed, *SCOPE, "height"), "height")
    return candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def ascending_seq(df: DataFrame, order: str = "height", chunk: int = RANGE_CHUNK) -> DataFrame:
    """Add ``seq``: 1-based rank by ascending ``order`` within each scope.

    Rank within chunks of ``chunk`` values, plus the count of rows in earlier
    chunks (a small per-chunk table), so no task ranks a whole chain.
    """
    d = df.withColumn("_chunk", F.floor(F.col(order) / chunk).cast("long"))
    local = d.withColumn("_local", F.row_number().over(
        Window.partitionBy(*SCOPE, "_chunk").orderBy(order)))
    counts = d.groupBy(*SCOPE, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*SCOPE).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*SCOPE, "_chunk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, SCOPE + ["_chunk"])
            .withColumn("seq", (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_chunk", "_local", "_offset"))


def _bounds_for(block_rows: DataFrame, max_height: int | Mapping[tuple[str, str], int] | None) -> DataFrame:
    stored = max_heights(block_rows)
    if max_height is None:
        return stored.select(*SCOPE, F.col("max_height").alias("hi"))
    if isinstance(max_height, Mapping):
        rows = [(c, n, int(h)) for (c, n), h in max_height.items()]
        return block_rows.sparkSession.createDataFrame(rows, "coin string, network string, hi long")
    return stored.select(*SCOPE, F.lit(int(max_height)).cast("long").alias("hi"))


def sample_missing_heights(block_rows: DataFrame, n: int | None, seed: int = 0,
                           max_height: int | Mapping[tuple[str, str], int] | None = None) -> DataFrame:
    """Up to ``n`` missing heights per scope, chosen by a seeded hash."""
    return take_sample(missing_between(block_rows, _bounds_for(block_rows, max_height)), n, seed)


def heights_with_status(block_rows: DataFrame, status: str, max_height: int | None = None,
                        latest: DataFrame | None = None) -> DataFrame:
    """Heights whose latest status equals ``status``, at or below ``max_height``.

    The bound is applied to the version log before the aggregation; it is on
    a grouping column, so it reaches the Parquet scan.
    """
    rows = block_rows if max_height is None else block_rows.where(F.col("height") <= int(max_height))
    latest = latest_block_status(rows) if latest is None else latest
    out = latest.where(F.col("status") == status)
    if max_height is not None:
        out = out.where(F.col("height") <= int(max_height))
    return out.select(*SCOPE, "height")


def sample_heights_by_status(block_rows: DataFrame, status: str, max_height: int | None,
                             n: int | None, seed: int = 0) -> DataFrame:
    return take_sample(heights_with_status(block_rows, status, max_height), n, seed)


def sample_unprocessed_heights(block_rows: DataFrame, max_height: int | None,
                               n: int | None, seed: int = 0) -> DataFrame:
    return sample_heights_by_status(block_rows, S.UNPROCESSED, max_height, n, seed)


def follower_pending_heights(block_rows: DataFrame, tips: DataFrame,
                             n: int | None = None) -> DataFrame:
    """Heights 0..tip per scope with a tip that have no stored row, ascending with ``seq``;
    with ``n``, the lowest ``n`` of them."""
    bounds = tips.select(*SCOPE, F.col("tip").alias("hi"))
    ranked = ascending_seq(missing_between(block_rows, bounds))
    if n is not None:
        ranked = ranked.where(F.col("seq") <= int(n))
    return ranked.select(*SCOPE, "height", "seq").orderBy(*SCOPE, "height")


def history_pending_heights(block_rows: DataFrame, chunk_size: int | None = HISTORY_CHUNK,
                            n: int | None = None, latest: DataFrame | None = None) -> DataFrame:
    """Heights whose latest status is ``new`` from the lowest ``chunk_size`` chunk
    that has any, per scope, ascending with ``seq``.

    The chunk bound keeps each scope's ranking to at most ``chunk_size`` rows.
    ``chunk_size=None`` takes all new heights (ranked chunk by chunk).
    """
    new = heights_with_status(block_rows, S.NEW, latest=latest)
    if chunk_size is None:
        ranked = ascending_seq(new)
    else:
        c = int(chunk_size)
        new = new.withColumn("_chunk", F.floor(F.col("height") / c).cast("long"))
        lowest = new.groupBy(*SCOPE).agg(F.min("_chunk").alias("_chunk"))
        in_chunk = new.join(lowest, SCOPE + ["_chunk"], "left_semi").drop("_chunk")
        ranked = in_chunk.withColumn("seq", F.row_number().over(
            Window.partitionBy(*SCOPE).orderBy("height")).cast("long"))
    if n is not None:
        ranked = ranked.where(F.col("seq") <= int(n))
    return ranked.select(*SCOPE, "height", "seq").orderBy(*SCOPE, "height")


def backfill_pending_heights(block_rows: DataFrame, n: int | None = None,
                             latest: DataFrame | None = None) -> DataFrame:
    """Unprocessed heights at or below the {unprocessed, processed} frontier of a
    scope that has a prefix; all their earlier outputs are stored. With ``n``,
    the lowest ``n`` per scope."""
    latest = latest_block_status(block_rows) if latest is None else latest
    front = contiguous_height(block_rows, latest=latest).where(F.col("has_prefix"))
    cands = (latest.where(F.col("status") == S.UNPROCESSED)
             .join(front, SCOPE)
             .where(F.col("height") <= F.col("frontier"))
             .select(*SCOPE, "height"))
    if n is not None:
        cands = ascending_seq(cands).where(F.col("seq") <= int(n)).drop("seq")
    return cands


def scope_filter(coin: str | None, network: str | None) -> Column:
    cond = F.lit(True)
    if coin is not None:
        cond = cond & (F.col("coin") == coin)
    if network is not None:
        cond = cond & (F.col("network") == network)
    return cond
