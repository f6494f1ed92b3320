"""Remove passages of fifty words or more that an earlier document has too.

A first pass keeps a few hashes of every text, at least one in every window of
fifty words. Windows around hashes that several texts share are then compared
by their own hash, and the earliest document with a window keeps it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoflow.llm.tables import joined_with_counted, possibly_named, read_table, row_keys, saved
from utxoflow.llm.words import gram_hashes, word_hashes, words_of

WINDOW = 50
ANCHOR = 17
_LONGS = pa.list_(pa.int64())


def window_anchors(hashes: np.ndarray) -> np.ndarray:
    """For each window of ``WINDOW`` words its smallest hash of ``ANCHOR`` words in a row."""
    grams = gram_hashes(hashes, ANCHOR)
    width = WINDOW - ANCHOR + 1
    return sliding_window_view(grams, width).min(axis=1) if len(grams) >= width else grams[:0]


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _texts(batch):
    return (x.as_py() for x in batch["text"].cast(pa.binary()))


def _survey(batches):
    for batch in batches:
        count, digest, anchors = [], [], []
        for text in _texts(batch):
            words = words_of(text)
            count.append(len(words))
            digest.append(_digest(words))
            anchors.append(np.unique(window_anchors(word_hashes(words))).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("doc_id", "_key1", "_text1", "_text2")), pa.array(count, pa.int64()), pa.array(digest, pa.string()),
             pa.array(anchors, _LONGS)], names=["doc_id", "_key1", "_text1", "_text2", "n_words", "digest", "anchors"])


def _windows(batches):
    for batch in batches:
        starts, hashes = [], []
        for text, shared in zip(_texts(batch), batch["shared"], strict=True):
            words = word_hashes(words_of(text))
            places = np.flatnonzero(np.isin(window_anchors(words), shared.values.to_numpy().view(np.uint64)))
            starts.append(places)
            hashes.append(gram_hashes(words, WINDOW)[places].view(np.int64))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["_key1"], pa.array(starts, _LONGS), pa.array(hashes, _LONGS)],
                                         names=["doc_id", "_key1", "starts", "hashes"])


def _cut(batches):
    for batch in batches:
        removed, digest, kept_text = [], [], []
        for text, starts in zip(_texts(batch), batch["starts"], strict=True):
            words = words_of(text)
            edges = np.zeros(len(words) + 1, np.int64)
            places = np.unique(starts.values.to_numpy())
            edges[places] += 1
            edges[places + WINDOW] -= 1
            kept = [words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            removed.append(len(words) - len(kept))
            digest.append(_digest(kept))
            kept_text.append(b" ".join(kept))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["_key1"], pa.array(removed, pa.int64()), pa.array(digest, pa.string()),
             pa.array(kept_text, pa.binary()).cast(pa.string())], names=["doc_id", "_key1", "cut", "cut_digest", "cut_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``, ``cut_text``.

    A word goes if it lies in a window of ``WINDOW`` words that also occurs in a
    document with a smaller doc_id, judged on the texts as they came. Words are
    split at ASCII white space. ``cut_text`` has the words left, joined by
    blanks, or null where nothing was removed. Texts without words (null,
    empty) stay as they are, and so do rows without a doc_id. Repeated rows get
    equal results. Other columns are ignored.
    """
    row = ["doc_id", "_key1"]
    keyed = docs.select("doc_id", "text", row_keys("doc_id", "text")[0],
                        F.xxhash64("text").alias("_text1"), F.xxhash64(F.lit(1), "text").alias("_text2"))
    seen = saved(keyed.mapInArrow(_survey, "doc_id long, _key1 long, _text1 long, _text2 long, n_words long, digest string, "
                                           "anchors array<long>"), "passage-survey")
    # Of equal texts only the first takes part; in the others every window is a repeat.
    firsts = seen.groupBy("_text1", "_text2").agg(F.min("doc_id").alias("first_id"))
    long = seen.where(F.col("n_words") >= WINDOW).join(firsts, ["_text1", "_text2"])
    copies = long.where("doc_id > first_id").select(*row).distinct().withColumn("copy", F.lit(True))
    anchors = saved(long.where("doc_id = first_id").select(*row, F.explode("anchors").alias("anchor")), "passage-anchors")
    number = F.count(F.lit(1)).alias("n")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), number).where("a < b").select("anchor", "n")
    holders = saved(joined_with_counted(anchors, shared, "anchor").groupBy(*row).agg(F.collect_set("anchor").alias("shared")), "passage-holders")
    windows = saved(possibly_named(keyed.select(*row, "text"), holders).join(holders, row)
                    .mapInArrow(_windows, "doc_id long, _key1 long, starts array<long>, hashes array<long>"), "passage-windows") \
        .select(*row, F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select(*row, "w.*")
    earliest = windows.groupBy("hashes").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), number).where("a < b")
    repeats = saved(joined_with_counted(windows, earliest.select("hashes", "a", "n"), "hashes").where("doc_id > a")
                    .groupBy(*row).agg(F.collect_set("starts").alias("starts")), "passage-repeats")
    cut = possibly_named(keyed.select(*row, "text"), repeats).join(repeats, row) \
        .mapInArrow(_cut, "doc_id long, _key1 long, cut long, cut_digest string, cut_text string").dropDuplicates(row)
    nothing = hashlib.sha256(b"").hexdigest()
    return seen.join(copies, row, "left").join(cut, row, "left").select(
        "doc_id", "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("cut", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), F.lit(nothing)).otherwise(F.coalesce("cut_digest", "digest")).alias("kept_sha256"),
        F.when(F.col("copy"), F.lit("")).otherwise(F.col("cut_text")).alias("cut_text"))


def remove_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and a digest of those kept."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("cut_text")
