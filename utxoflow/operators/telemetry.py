"""Ingest telemetry: operation counts, duration and batch-size histograms,
sliding-window rates and interpolated p95 latency. Events are counted once, per
pane of 30 seconds; a sliding window adds up its ten panes.

The figures a metrics dashboard shows, computed exactly over an ``op_events``
table or stream. Each one is a single aggregation (histograms keep one
``count_if`` per bucket bound), so all of them also run as streaming
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoflow.functions.labels import full_match, label_or_unknown, outcome

# Duration bucket upper bounds in seconds: store operations, then every other component.
STORE_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 15.0, 20.0, 30.0]
DEFAULT_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0]
# Batch-size bucket upper bounds: powers of two from 1 to 2048.
BATCH_BOUNDS = [float(2 ** i) for i in range(12)]
INF = float("inf")
PANE_SECONDS = 30
WINDOW_SECONDS = 300
QUANTILE = 0.95

LABELS = ["component", "operation", "coin", "network", "status"]


def labelled(events: DataFrame) -> DataFrame:
    """Events with their dashboard labels: '' coin or network as ``unknown``,
    status ``error`` or ``success``."""
    return events.select(
        "ts", "component", "operation",
        label_or_unknown("coin").alias("coin"),
        label_or_unknown("network").alias("network"),
        outcome("error").alias("status"),
        "duration_s", "batch_size")


def operation_counts(events: DataFrame) -> DataFrame:
    return labelled(events).groupBy(*LABELS).agg(F.count(F.lit(1)).cast("long").alias("count"))


def _bucket_aggs(value: str, bounds: list[float], prefix: str) -> list[Column]:
    return [F.count_if(F.col(value) <= F.lit(b)).alias(f"{prefix}{i}") for i, b in enumerate(bounds)]


def _bounds_for_component(component: Column) -> Column:
    store = F.array(*[F.lit(b) for b in STORE_BOUNDS])
    other = F.array(*[F.lit(b) for b in DEFAULT_BOUNDS])
    return F.when(component == "store", store).otherwise(other)


def _cumulative(component: Column, prefix: str, total: Column) -> Column:
    """Array of (le, cumulative count) for the component's bounds, then +Inf."""
    store = [F.struct(F.lit(b).alias("le"), F.col(f"{prefix}{i}").alias("cum"))
             for i, b in enumerate(STORE_BOUNDS)]
    other = store[:len(DEFAULT_BOUNDS)]
    inf = F.struct(F.lit(INF).alias("le"), total.alias("cum"))
    return F.when(component == "store", F.array(*store, inf)).otherwise(F.array(*other, inf))


def duration_histogram(events: DataFrame) -> DataFrame:
    """Cumulative duration buckets per label set, with the set's sum and count."""
    agg = labelled(events).groupBy(*LABELS).agg(
        *_bucket_aggs("duration_s", STORE_BOUNDS, "_b"),
        F.sum("duration_s").alias("sum_s"),
        F.count(F.lit(1)).cast("long").alias("total"))
    buckets = _cumulative(F.col("component"), "_b", F.col("total"))
    return agg.select(*LABELS, F.inline(buckets), "sum_s", "total").select(
        *LABELS, F.col("le").cast("double").alias("le"),
        F.col("cum").cast("long").alias("bucket_count"), "sum_s", "total")


def batch_size_histogram(events: DataFrame) -> DataFrame:
    """Cumulative batch-size buckets per stage and chain (no status label)."""
    keys = ["component", "coin", "network"]
    agg = (labelled(events).where(F.col("batch_size").isNotNull())
           .groupBy(*keys).agg(*_bucket_aggs("batch_size", BATCH_BOUNDS, "_b"),
                               F.sum("batch_size").cast("long").alias("sum"),
                               F.count(F.lit(1)).cast("long").alias("total")))
    buckets = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"_b{i}").alias("cum"))
                        for i, b in enumerate(BATCH_BOUNDS)],
                      F.struct(F.lit(INF).alias("le"), F.col("total").alias("cum")))
    return agg.select(*keys, F.inline(buckets), "sum", "total").select(
        *keys, F.col("le").cast("double").alias("le"),
        F.col("cum").cast("long").alias("bucket_count"), "sum", "total")


def select_chain(events: DataFrame, coin: str = "BTC", network_pattern: str = ".*") -> DataFrame:
    """Labelled events of one coin (exact) and networks fully matching a pattern."""
    ev = labelled(events)
    return ev.where((F.col("coin") == coin) & full_match(F.col("network"), network_pattern))


def _pane() -> Column:
    return F.window("ts", f"{PANE_SECONDS} seconds")


def operation_rate_counts(ev: DataFrame) -> DataFrame:
    """Rows per pane, component, operation and status."""
    return (ev.groupBy(_pane().alias("w"), "component", "operation", "status")
            .agg(F.count(F.lit(1)).alias("n")))


def over_windows(panes: DataFrame) -> DataFrame:
    """Counts of every sliding window that has a row, from those of its panes."""
    counts = [c for c in panes.columns if c not in ("w", "component", "operation", "status")]
    labels = [c for c in panes.columns if c not in ("w", *counts)]
    first = F.unix_seconds("w.start")
    starts = F.sequence(first - (WINDOW_SECONDS - PANE_SECONDS), first, F.lit(PANE_SECONDS))
    sums = panes.select(F.explode(starts).alias("start"), *labels, *counts).groupBy("start", *labels).agg(
        *[F.sum(c).alias(c) for c in counts])
    window = F.struct(F.timestamp_seconds("start").alias("start"), F.timestamp_seconds(F.col("start") + WINDOW_SECONDS).alias("end"))
    return sums.select(window.alias("w"), *labels, *counts)


def finish_rate(panes: DataFrame) -> DataFrame:
    return over_windows(panes).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "component", "operation", "status",
        (F.col("n") / F.lit(float(WINDOW_SECONDS))).alias("rate"))


def operation_rate(events: DataFrame, coin: str = "BTC", network_pattern: str = ".*") -> DataFrame:
    """Operations per second over sliding five-minute windows (30 s steps)."""
    return finish_rate(operation_rate_counts(select_chain(events, coin, network_pattern)))


def latency_bucket_counts(ev: DataFrame) -> DataFrame:
    """Per pane, component and operation: row count and cumulative bucket counts."""
    return (ev.groupBy(_pane().alias("w"), "component", "operation")
            .agg(F.count(F.lit(1)).alias("n"), *_bucket_aggs("duration_s", STORE_BOUNDS, "_b")))


def finish_p95(panes: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Interpolate the quantile from cumulative buckets, as a dashboard's
    histogram quantile does: first bucket whose cumulative count reaches the
    rank, linear inside it from the previous bound (0 for the first); the +Inf
    bucket gives the highest finite bound."""
    buckets = _cumulative(F.col("component"), "_b", F.col("n"))
    rank = F.lit(quantile) * F.col("n")
    indexed = F.transform(buckets, lambda b, i: F.struct(
        b.getField("le").alias("le"), b.getField("cum").alias("cum"), i.alias("i")))
    first = F.filter(indexed, lambda b: b.getField("cum") >= rank)[0]
    i = first.getField("i")
    prev = F.when(i > 0, F.element_at(buckets, i))  # element_at is 1-based: the bucket before
    lower = F.coalesce(prev.getField("le"), F.lit(0.0))
    below = F.coalesce(prev.getField("cum"), F.lit(0)).cast("double")
    upper = first.getField("le")
    count = first.getField("cum").cast("double")
    top_finite = F.element_at(buckets, -2).getField("le")
    value = (F.when(upper == F.lit(INF), top_finite)
             .when(count == below, upper)
             .otherwise(lower + (upper - lower) * (rank - below) / (count - below)))
    return over_windows(panes).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "component", "operation", F.col("n").cast("long").alias("n"),
        (value * F.lit(1000.0)).alias("p95_ms"))


def latency_p95(events: DataFrame, coin: str = "BTC", network_pattern: str = ".*") -> DataFrame:
    """p95 latency in milliseconds per sliding window, component and operation."""
    return finish_p95(latency_bucket_counts(select_chain(events, coin, network_pattern)))


def observed_networks(events: DataFrame) -> DataFrame:
    """Distinct network labels of store operations."""
    return (events.where(F.col("component") == "store")
            .select(label_or_unknown("network").alias("network")).distinct())
