"""The prefix trie of conversations: which openings they share, and what sharing saves.

A conversation is a path of turn digests. Sorted paths are cut into shards at
splitter paths, taken from a sample. A node whose subtree spans several shards is
always a beginning of some splitter. The trie of the splitters, the skeleton, is
small and goes to every worker. Each shard finishes all its other nodes in one
pass over its sorted rows and adds its share to the skeleton's nodes, which are
then summed up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoflow.llm.tables import saved

DIGEST = 16  # bytes of a turn in a path
SHARDS_PER_PARTITION = 2
SAMPLED_PER_SHARD = 8
# Splitters are cut to so many turns, which bounds the size of the skeleton.
SPLITTER_TURNS = 32
# Equal conversations are packed by ranges of so many ids.
IDS = 4096
ROWS = 5000  # in a batch of finished nodes
NONE = hashlib.sha256(b"").hexdigest()
NODE = pa.schema([
    ("skeleton", pa.binary()), ("above", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("ends_sha256", pa.string()), ("chars", pa.int64())])
NODE_COLUMNS = ("skeleton binary, above binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                "n_leaves long, saved_tokens long, ends_sha256 string, chars long")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Equal conversations together: their path, the characters of each turn, and their ids in ascending ranges."""
    def part(turn: Column, name: str) -> Column:
        return F.coalesce(turn[name], F.lit(""))

    def digest(turn: Column) -> Column:
        role = part(turn, "role")
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, part(turn, "text")))

    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    paths = conversations.where("conv_id is not null").select("conv_id", turns.alias("turns")).select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", digest), "")).alias("path"),
        F.transform("turns", lambda t: F.char_length(part(t, "text")).cast("long")).alias("chars"))
    # A range holds at most IDS conversations, however many are equal.
    return (paths.groupBy("path", F.floor(F.col("conv_id") / IDS).alias("range"))
            .agg(F.first("chars").alias("chars"), F.array_sort(F.collect_set("conv_id")).alias("ids"))
            .select("path", "range", "chars", F.array_join("ids", ",").alias("ids"),
                    F.size("ids").cast("long").alias("count"), F.get("ids", F.lit(0)).alias("least")))


def splitters(paths: DataFrame, shards: int) -> list[bytes]:
    """Paths that cut the sorted rows into about ``shards`` even parts, from a sample by row hash."""
    sample = (paths.select(F.substring("path", 1, SPLITTER_TURNS * DIGEST).alias("path"), F.xxhash64("path", "range").alias("order"))
              .orderBy("order").limit(shards * SAMPLED_PER_SHARD).collect())
    return sorted(set(sorted(bytes(r.path) for r in sample)[SAMPLED_PER_SHARD::SAMPLED_PER_SHARD]))


class _Node:
    """A node on the way to the current path, with what its subtree has held so far."""

    __slots__ = ("chars", "children", "convs", "ends", "least", "leaves", "saved", "waiting")

    def __init__(self, chars: int):
        self.chars, self.convs, self.children, self.leaves, self.saved = chars, 0, 0, 0, 0
        self.least: int | None = None
        self.ends = None
        self.waiting: list[tuple] = []


def shard_nodes(rows: Iterator[tuple], skeleton: set[bytes]) -> Iterator[tuple]:
    """Nodes of one shard, from rows (path, chars, ids, count, least) in the order of paths and ids.

    Only the open nodes of the current path are kept, each with the children that
    wait for its smallest id. Nodes of the skeleton come out with this shard's share.
    """
    path, stack = b"", [_Node(0)]

    def close() -> Iterator[tuple]:
        node, depth = stack.pop(), len(stack)
        ends = node.ends.hexdigest() if node.ends else NONE
        here = path[:depth * DIGEST]
        above = stack[-1] if stack else None
        if shared := here in skeleton:
            yield from ((None, here, *child[:2], None, *child[2:]) for child in node.waiting)
            yield here, None, node.least, depth, None, node.convs, node.children, node.leaves, node.saved, ends, node.chars
        else:
            yield from ((None, None, *child[:2], node.least, *child[2:]) for child in node.waiting)
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.chars
            above.children += 1
            above.waiting.append((node.least, depth, node.convs, node.children, node.leaves, node.saved, ends, node.chars))
        if above:
            above.convs += node.convs
            above.leaves += node.leaves
            above.saved += node.saved
            above.least = node.least if above.least is None else min(above.least, node.least)
        if shared:
            node.waiting = []

    for row_path, chars, ids, count, least in rows:
        shared = 0
        while (shared + 1 < len(stack) and shared < len(chars)
               and path[shared * DIGEST:(shared + 1) * DIGEST] == row_path[shared * DIGEST:(shared + 1) * DIGEST]):
            shared += 1
        while len(stack) > shared + 1:
            yield from close()
        path = row_path
        stack.extend(_Node(n) for n in chars[shared:])
        node = stack[-1]
        node.convs += count
        node.least = least if node.least is None else min(node.least, least)
        if node.ends:
            node.ends.update(b",")
        else:
            node.ends = hashlib.sha256()
        node.ends.update(ids.encode())
    while stack and stack[0].least is not None or len(stack) > 1:
        yield from close()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row for every distinct opening of the conversations.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with ``role``
    and ``text`` in order; other columns are ignored. A null role or text counts as
    empty, and null turns as none. Rows without a conv_id are left out. Equal rows
    count once. An id should have one row; with different turns it counts as several
    conversations.

    A node stands for the first ``depth`` turns, from 0. Conversations that begin with
    them are its members. Returns, for each node, ``conv_id`` (its smallest member),
    ``depth``, ``parent_conv_id`` (the parent's conv_id, null at the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included), ``saved_tokens`` (over its subtree, the characters of a node's last text
    for every member but one) and ``ends_sha256`` (digest of the ids, ascending and
    joined by commas, of members that have no further turn). No rows give no nodes.
    """
    spark = conversations.sparkSession
    paths = saved(conversation_paths(conversations), "conversation-paths")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = splitters(paths, partitions * SHARDS_PER_PARTITION)

    def place(batches):
        for batch in batches:
            shard = pa.array([bisect_right(cuts, p) for p in batch["path"].to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shard], names=[*batch.schema.names, "shard"])

    def finish(batches):
        skeleton = {cut[:end] for cut in [b"", *cuts] for end in range(0, len(cut) + 1, DIGEST)}
        rows = (row for batch in batches
                for row in zip(*(batch[c].to_pylist() for c in ("shard", "path", "chars", "ids", "count", "least")), strict=True))
        nodes = (node for _, shard in groupby(rows, key=itemgetter(0)) for node in shard_nodes((row[1:] for row in shard), skeleton))
        while part := list(islice(nodes, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*part, strict=True), NODE.types, strict=True)],
                                             schema=NODE)

    nodes = saved(paths.mapInArrow(place, "path binary, range long, chars array<long>, ids string, count long, least long, shard int")
                  .repartition(partitions, "shard").sortWithinPartitions("shard", "path", "range")
                  .mapInArrow(finish, NODE_COLUMNS), "trie-nodes")
    shared = saved(_skeleton_nodes(nodes.where("skeleton is not null")), "trie-skeleton")
    inner = nodes.where("skeleton is null").join(
        F.broadcast(shared.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("above_id"))), "above", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id"))
    return inner.select(*COLUMNS).unionByName(shared.select(*COLUMNS))


def _skeleton_nodes(shares: DataFrame) -> DataFrame:
    """The skeleton's nodes, from each shard's share of them."""
    nodes = saved(shares.groupBy("skeleton", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"), F.max(F.when(F.col("ends_sha256") != NONE, F.col("ends_sha256"))).alias("ends"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "trie-shares")
    above = F.substring("skeleton", F.lit(1), ((F.col("depth") - 1) * DIGEST).cast("int"))
    children = nodes.where("depth > 0").groupBy(above.alias("skeleton")).agg(F.count(F.lit(1)).alias("more"))
    nodes = nodes.join(children, "skeleton", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # What the skeleton's nodes are themselves counts for every node above them.
    own = nodes.select((F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("own"),
                       "skeleton", F.explode(F.sequence(F.lit(0), F.col("depth").cast("int"))).alias("up")) \
        .groupBy(F.substring("skeleton", F.lit(1), F.col("up") * DIGEST).alias("skeleton")).agg(
            F.sum("leaf").alias("more_leaves"), F.sum("own").alias("more_saved"))
    parents = nodes.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(own, "skeleton").withColumn("above", F.when(F.col("depth") > 0, above)).join(parents, "above", "left")
            .withColumn("n_leaves", F.col("n_leaves") + F.col("more_leaves"))
            .withColumn("saved_tokens", F.col("saved_tokens") + F.col("more_saved"))
            .withColumn("ends_sha256", F.coalesce("ends", F.lit(NONE))).select("skeleton", *COLUMNS))
