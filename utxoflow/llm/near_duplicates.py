"""Groups of near-duplicate documents by an LSH forest over MinHash signatures.

Every document has a path of MinHash values in each of several trees. Documents
that agree in the first levels of a tree share a region of it. In a small region
all are compared. A crowded region is put in the order of its paths, where each
document meets its neighbours, those with the longest common prefix: the more
documents there are, the deeper the prefix. Linked documents form groups.

Neighbours alone could leave a group in parts. Documents of crowded regions that
ended in different groups are therefore searched exactly: two that are alike
enough have one of their rarest shingles in common. Where even those are common,
as among copies of one form, the largest group is compared with all documents
outside it, and those with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utxoflow.llm.tables import joined_with_counted, possibly_named, read_table, saved
from utxoflow.llm.words import gram_hashes, mixed, word_hashes, words_of
from utxoflow.operators.components import connected_components

TREES = 48
LEVELS = 8
MISSED = 1e-6
# In crowded regions a document is compared with so many neighbours, the deepest over all trees.
NEIGHBOURS = 4
# Up to so many documents of one region, or with one rare shingle, are paired directly.
SMALL_REGION = 24
# Shingles are counted by hash in so many places.
COUNTERS = 1 << 20
# Documents and shingles in a block of those compared all with all, on average at most.
BLOCK_ROWS, BLOCK_SHINGLES = 1_024, 1 << 22
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**31, TREES * LEVELS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, TREES * LEVELS, dtype=np.uint32)[:, None]


def region_depth(similarity: float) -> int:
    """The most levels at which a pair of this similarity still shares a region of
    some tree, but for a chance under one in a million."""
    return max([d for d in range(1, LEVELS + 1) if (1 - similarity ** d) ** TREES < MISSED], default=1)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words (A-Z lower-cased).

    A text of fewer words has its whole sequence as its only shingle, one
    without words has none.
    """
    hashes = word_hashes(words_of(text, fold_case=True))
    if 0 < len(hashes) < size:
        return gram_hashes(hashes, len(hashes)) + np.uint64(len(hashes))
    return np.unique(gram_hashes(hashes, size))


def signature(members: np.ndarray) -> np.ndarray:
    """MinHash values, a row of ``LEVELS`` for each tree."""
    low = (mixed(members) >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(TREES * LEVELS, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 1024):
        np.minimum(smallest, (low[start:start + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=smallest)
    return smallest.reshape(TREES, LEVELS)


def _paths(members: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each tree the hash of the first ``depth`` levels, and the eight levels below, a byte each.

    A path goes on with the levels of the next tree where its own end.
    """
    levels = signature(members).astype(np.uint64)
    levels = np.hstack([levels, np.roll(levels, -1, axis=0)])
    region, below = np.arange(1, TREES + 1, dtype=np.uint64), np.zeros(TREES, np.uint64)
    for level in range(depth):
        region = mixed(region * np.uint64(0x9E3779B97F4A7C15) + levels[:, level])
    for level in range(depth, depth + 8):
        below = (below << np.uint64(8)) | (mixed(levels[:, level]) & np.uint64(255))
    return region.view(np.int64), below.view(np.int64)


def _bytes(column: pa.ChunkedArray | pa.Array) -> Iterator[bytes | None]:
    return (x.as_py() for x in column.cast(pa.binary()))


def _with_signatures(docs: DataFrame, size: int, depth: int) -> DataFrame:
    def read(batches):
        for batch in batches:
            out = []
            for text in _bytes(batch["text"]):
                members = shingles(text, size)
                regions, below = _paths(members, depth) if len(members) else ([], [])
                digest = np.bitwise_xor.reduce(mixed(members)) if len(members) else np.uint64(0)
                out.append((len(members), int(digest.view(np.int64)), int(members.sum(dtype=np.uint64).view(np.int64)), regions, below))
            count, set1, set2, regions, below = zip(*out, strict=True) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(count, pa.int64()), pa.array(set1, pa.int64()), pa.array(set2, pa.int64()),
                 pa.array(regions, pa.list_(pa.int64())), pa.array(below, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set1", "set2", "region", "below"])
    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id long, n_shingles long, set1 long, set2 long, region array<long>, below array<long>")


def _pairs_within(rows: DataFrame, key: str) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents with the same ``key``."""
    return rows.select(key, F.col("doc_id").alias("a")).join(
        rows.select(key, F.col("doc_id").alias("b")), key).where("a < b").select("a", "b")


def deepest_neighbours(rows: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents that stand side by side in the order of a region's paths.

    ``rows`` has ``region``, ``below`` and ``doc_id``. Each document chooses the
    ``NEIGHBOURS`` with the longest common prefixes over all regions it is in.
    The order is cut into ranges of equal size wherever regions begin or end, so
    a crowded region is no task of its own; neighbours across a cut don't meet.
    """
    path = ["region", "below", "doc_id"]

    def meet(batches):
        last = [np.empty(0, np.int64)] * 3
        for batch in batches:
            region, below, ids = (np.append(x, batch[c].to_numpy()) for x, c in zip(last, path, strict=True))
            last = [region[-1:], below[-1:], ids[-1:]]
            differ = (below[1:] ^ below[:-1]).view(np.uint64)
            depth = sum((differ < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(8))
            yield pa.RecordBatch.from_arrays([pa.array(ids[:-1]), pa.array(ids[1:]), pa.array(depth)],
                                             names=["a", "b", "depth"]).filter(pa.array(region[1:] == region[:-1]))

    beside = rows.select(*path).repartitionByRange(*path).sortWithinPartitions(*path).mapInArrow(meet, "a long, b long, depth long")
    sides = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    chosen = beside.select("depth", sides.alias("side")).groupBy("side.a").agg(F.collect_set(F.struct("depth", "side.b")).alias("met"))
    nearest = F.slice(F.array_distinct(F.sort_array("met", False)["b"]), 1, NEIGHBOURS)
    return chosen.select("a", F.explode(nearest).alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def shingle_sets(docs: DataFrame, named: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``members``, the sorted shingle hashes, of the documents in ``named``."""
    def sets(batches):
        for batch in batches:
            members = [shingles(text, size).view(np.int64) for text in _bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(members, pa.list_(pa.int64()))],
                                             names=["doc_id", "members"])

    # The ids are distinct. A semi join would be moved in front of the bitmap and shuffle every text.
    return saved(possibly_named(docs.select("doc_id", "text"), named).join(named, "doc_id")
                 .mapInArrow(sets, "doc_id long, members array<long>"), "shingle-sets")


def _counter(members: np.ndarray) -> np.ndarray:
    return (members.view(np.uint64) % np.uint64(COUNTERS)).astype(np.int64)


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall on each counter."""
    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(_counter(batch["members"].flatten().to_numpy()), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = sets.select("members").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``part`` and ``shingle``: so many of the rarest that any two linked documents share one.

    Linked documents have at least ``percent`` of each one's shingles in common.
    With all shingles in one order, the first common one can't come later in
    either document than those it may lack. The order is by count, then by hash;
    counters that several shingles share make it less sharp, not less complete.
    """
    shared = sets.sparkSession.sparkContext.broadcast(_shingle_counts(sets))

    def read(batches):
        for batch in batches:
            rarest = []
            for members in batch["members"]:
                members = members.values.to_numpy()
                order = np.argsort(shared.value[_counter(members)], kind="stable")
                rarest.append(members[order[:len(members) - -(-percent * len(members) // 100) + 1]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(rarest, pa.list_(pa.int64()))],
                                             names=["doc_id", "part", "rarest"])

    return sets.mapInArrow(read, "doc_id long, part long, rarest array<long>").select("doc_id", "part", F.explode("rarest").alias("shingle"))


def _linked(members: pa.ListArray, left: np.ndarray, percent: int) -> np.ndarray:
    """Which documents (columns) each of the documents at ``left`` (rows) is linked with."""
    lengths = members.value_lengths().to_numpy().astype(np.int64)
    _, place, seen = np.unique(members.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row, repeated = np.repeat(np.arange(len(lengths)), lengths), seen[place] > 1
    row, place = row[repeated], (np.cumsum(seen > 1) - 1)[place[repeated]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    common = np.zeros((len(left), len(lengths)), np.float32)
    for start in range(0, int((seen > 1).sum()), 1024):
        part = slice(*np.searchsorted(place, [start, start + 1024]))
        has = np.zeros((len(lengths), 1024), np.float32)
        has[row[part], place[part] - start] = 1
        common += has[left] @ has.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (lengths[left][:, None] + lengths - common)


def _spanning_links(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Of all links among some documents, as few as connect the same ones."""
    a, b, unseen = [], [], np.ones(len(linked), bool)
    for first in range(len(linked)):
        reached = [first] if unseen[first] else []
        unseen[first] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(unseen & linked[at]).tolist()
            unseen[found] = False
            reached.extend(found)
            a.extend([at] * len(found))
            b.extend(found)
    return a, b


def links_within(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect what all links within each group connect, beside those known.

    ``groups`` has ``doc_id``, ``component`` (the group) and ``part``: documents
    of one part are known to be connected. Every two documents of a group meet in
    a task that holds two blocks of it, except for two of its largest part. So
    the work grows with the square of what is outside that part only.
    """
    sizes = groups.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.sum("n").alias("n"))
    marked = joined_with_counted(groups, largest, "component").select("doc_id", "component", (F.col("part") == F.col("largest")).alias("main"))
    members = saved(marked.join(sets, "doc_id"), "block-sets")

    def blocks(main: bool):
        rows, total = F.count(F.when(F.col("main") == main, 1)), F.sum(F.when(F.col("main") == main, F.size("members")))
        return F.ceil(F.greatest(rows / BLOCK_ROWS, total / BLOCK_SHINGLES))

    counted = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"), blocks(True).alias("inner"), blocks(False).alias("outer")) \
        .where("outer > 0")
    # Tasks 'outer' hold two blocks from outside the largest part, tasks 'both' one from either side.
    tasks = """case when main then transform(sequence(0L, outer - 1), x -> struct('both' as kind, own as low, x as high))
        else concat(transform(filter(sequence(0L, outer - 1), x -> x <> own or outer = 1),
                              x -> struct('outer' as kind, least(own, x) as low, greatest(own, x) as high)),
                    transform(sequence(0L, inner - 1), x -> struct('both' as kind, x as low, own as high))) end"""
    dealt = joined_with_counted(members, counted, "component") \
        .withColumn("own", F.expr("pmod(xxhash64(doc_id), if(main, inner, outer))")) \
        .select("component", "doc_id", "members", "main", F.explode(F.expr(tasks)).alias("task")) \
        .select("component", "task.*", "doc_id", "members", "main")

    def compare(table: pa.Table) -> pa.Table:
        ids, members, main = table["doc_id"].to_numpy(), table["members"].combine_chunks(), table["main"].to_numpy()
        if table["kind"][0].as_py() == "outer":
            a, b = _spanning_links(_linked(members, np.arange(len(ids)), percent))
        else:
            # The largest part is connected, so one link to it is enough.
            rest = np.flatnonzero(~main)
            linked = _linked(members, rest, percent) & main
            joined = linked.any(axis=1)
            a, b = rest[joined], linked.argmax(axis=1)[joined]
        return pa.table({"a": ids[np.array(a, np.int64)], "b": ids[np.array(b, np.int64)]})

    return dealt.groupBy("component", "kind", "low", "high").applyInArrow(compare, "a long, b long")


def confirmed_links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets have at least ``percent`` of their union in common."""
    def compare(batches):
        for batch in batches:
            keep = []
            for k in range(batch.num_rows):
                x, y = (batch[c][k].values.to_numpy() for c in ("x", "y"))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("members").alias("x")), "a") \
                .join(sets.select(F.col("doc_id").alias("b"), F.col("members").alias("y")), "b")
    return both.mapInArrow(compare, "a long, b long")


def find_links(docs: DataFrame, signed: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all documents which links connect.

    ``signed`` has one row per distinct shingle set: ``doc_id``, ``region`` and ``below``.
    """
    rows = signed.select("doc_id", F.explode(F.arrays_zip("region", "below")).alias("path")).select("doc_id", "path.*")
    shared = saved(rows.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("region"))).where("size > 1"),
                   "forest-regions")
    sets = shingle_sets(docs, shared.select("doc_id").distinct(), size)
    pairs = _pairs_within(shared.where(F.col("size") <= SMALL_REGION), "region")
    crowded = shared.where(F.col("size") > SMALL_REGION)
    if crowded.isEmpty():
        return confirmed_links(sets, saved(pairs.distinct(), "candidate-pairs"), percent)

    pairs = saved(pairs.unionByName(deepest_neighbours(crowded)).distinct(), "candidate-pairs")
    parts = saved(connected_components(confirmed_links(sets, pairs, percent)), "forest-groups")
    links = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return links.unionByName(_links_between(crowded.select("doc_id").distinct(), parts, sets, percent))


def _links_between(crowded: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect those of the documents ``crowded`` which are linked, but not in one of ``parts`` yet."""
    labelled = crowded.join(parts.select(F.col("node").alias("doc_id"), "component").distinct(), "doc_id", "left") \
        .select("doc_id", F.coalesce("component", "doc_id").alias("part"))
    rarest = saved(rarest_shingles(sets.join(labelled, "doc_id"), percent), "rarest-shingles")
    holders = rarest.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"),
                                            F.min("part").alias("low"), F.max("part").alias("high")) \
        .where("low <> high").select("shingle", "n", "first_id", F.col("n").alias("size"))
    met = saved(joined_with_counted(rarest, holders, "shingle"), "shared-shingles")
    few = met.where(F.col("size") <= SMALL_REGION)
    pairs = few.select("shingle", "part", F.col("doc_id").alias("a")).join(
        few.select("shingle", F.col("part").alias("other"), F.col("doc_id").alias("b")), "shingle").where("a < b and part <> other")
    links = confirmed_links(sets, saved(pairs.select("a", "b").distinct(), "candidate-pairs"), percent)
    alike = connected_components(met.where(F.col("size") > SMALL_REGION).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    groups = saved(alike.withColumnRenamed("node", "doc_id").join(labelled, "doc_id"), "alike-groups")
    return links.unionByName(links_within(groups, sets, percent))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of ``size``-word shingles have at least
    ``percent`` of their union in common. ``component_id`` is the smallest
    doc_id reachable over links, ``kept`` marks that document. Texts without
    words (null, empty) are linked with nothing. Documents with equal sets count
    as one text while links are sought. Rows without a doc_id are returned with
    a null group and kept; rows that repeat a doc_id share its group. Other
    columns are ignored; an empty table gives an empty result.
    """
    signed = saved(_with_signatures(docs, size, region_depth(percent / 100)), "signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "set1", "set2"]
    texts = named.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    first = named.join(texts, same).where("doc_id = first_id")
    links = find_links(docs, first, size, percent)
    copies = named.join(texts, same).where("doc_id <> first_id").select(F.col("doc_id").alias("b"), F.col("first_id").alias("a"))
    groups = connected_components(links.unionByName(copies.select("a", "b")))
    return (signed.select("doc_id", "n_shingles")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on three-word shingles at 85 percent."""
    return near_duplicates(read_table(spark, folder, "documents"), size=3, percent=85)
