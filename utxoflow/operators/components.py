"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoflow.session import saved


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node ``u`` to the smallest node among them and ``u``.

    ``edges`` lists neighbours as (u, v). With ``larger_only`` just the
    neighbours above ``u`` move, else all of them and ``u`` itself.
    """
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = edges.join(smallest, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes that have links (``node``) with the smallest node they reach (``component``).

    ``links`` has two columns of one orderable type, ``a`` and ``b`` (ids, names
    or structs of them); direction, repeats and self-links don't matter, rows
    with a null are ignored. Each round hangs neighbours on smaller nodes until
    every component is a star, which takes about the logarithm of its size; a
    round's edges are written to the shared folder. No step gathers a component
    in one place.
    """
    edges = saved(links.where("a is not null and b is not null and a <> b")
                  .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = saved(_hang_on_smallest(_hang_on_smallest(both, True), False), "links")
