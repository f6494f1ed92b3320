"""Align the tokens of two tokenizers on the same texts.

Both cut a text's bytes. Their sorted token ends are merged along a merge path:
diagonals cut the merge into pieces of equal length, binary searches find where
each piece starts in both lists, and all pieces then advance together, one token
end a step. Each step yields an overlap of two tokens, or ends a group where both
tokenizers cut. Groups that cross from one piece into the next are put together again.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utxoflow.llm.tables import read_table, saved

PIECE = 64
CHUNK = 4_000_000  # characters of text whose tokens are merged at once
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BLANKS = re.compile(r"\s{5000}")
# Bytes that byte-level vocabularies write as they are; the others follow from U+0100 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]


class ByteLevelTokens:
    """A byte-level BPE tokenizer from its JSON file. Special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = {chr(b): b for b in _PLAIN} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _PLAIN)}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items()}
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self.content = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.content[i] = token
        self._fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._path = path

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 5000 and _BLANKS.search(text):  # more than the fast encoder's stack can take
            plain = tokenizers.Tokenizer.from_file(self._path)
            plain.encode_special_tokens = True
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.int64)
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class PieceTokens:
    """A SentencePiece tokenizer, which puts a blank in front of a text."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.content = [bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.int64)


class Contents:
    """The bytes of every token of a vocabulary, for joining many tokens at once."""

    def __init__(self, content: list[bytes]):
        self.sizes = np.array([len(c) for c in content], np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._bytes = np.frombuffer(b"".join(content), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self._bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[ids] - ends + sizes, sizes)]


def merged_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two sorted lists of token ends that have the same last end.

    Gives the current token of each list at every step, and whether the step
    closes a group instead of finding an overlap. Of equal ends that in ``a`` comes first.
    """
    total = len(a) + len(b)
    if not total:
        return np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, bool)
    starts = np.arange(0, total, piece, dtype=np.int32)
    low, high = np.maximum(starts - len(b), 0), np.minimum(starts, len(a))
    while (unsure := low < high).any():
        middle = (low + high) // 2
        first = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(starts - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(unsure & first, middle + 1, low), np.where(unsure & ~first, middle, high)
    # One more end on either side lets the last piece run past the end.
    a, b = np.concatenate([a[:1] * 0 - 1, a, a[-1:] + 1]), np.concatenate([b, b[-1:] + 1])
    i, j = low.astype(np.int32), (starts - low).astype(np.int32)
    at_a, at_b = np.empty((piece, len(starts)), np.int32), np.empty((piece, len(starts)), np.int32)
    closes = np.empty((piece, len(starts)), bool)
    for step in range(piece):
        at_a[step], at_b[step] = i, j
        end = b[j]
        first = a[i + 1] <= end
        closes[step] = ~first & (a[i] == end)
        i = np.minimum(i + first, len(a) - 2)
        j = np.minimum(j + ~first, len(b) - 1)
    return at_a.T.ravel()[:total], at_b.T.ravel()[:total], closes.T.ravel()[:total]


class Written:
    """Ids in decimal with what stands behind them, as rows of bytes padded with zeros."""

    SEPARATORS = b",|;"

    def __init__(self, count: int):
        width = len(str(count - 1))
        names = [str(i).encode().rjust(width, b"\0") + bytes([sep]) for sep in self.SEPARATORS for i in range(count)]
        self._count = count
        self._cells = np.frombuffer(b"".join(names), np.uint8).reshape(-1, width + 1)
        self._sizes = (self._cells > 0).sum(1)

    def groups(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups ``a1,a2|b1;``, and where each token ends. ``a_ends`` and ``b_ends`` count the tokens up to a group's end."""
        order = np.empty(len(a) + len(b), np.int64)
        behind_a, behind_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        behind_a[a_ends - 1], behind_b[b_ends - 1] = 1, 2
        before_a = np.repeat(np.append(0, b_ends)[:-1], np.diff(a_ends, prepend=0))
        before_b = np.repeat(a_ends, np.diff(b_ends, prepend=0))
        order[np.arange(len(a)) + before_a] = a + behind_a * self._count
        order[np.arange(len(b)) + before_b] = b + behind_b * self._count
        cells = self._cells[order].ravel()
        return cells[cells > 0].tobytes(), np.cumsum(self._sizes[order])


class Aligner:
    """Two tokenizers and what their tokens stand for, loaded once in a worker."""

    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = ByteLevelTokens(byte_level), PieceTokens(pieces)
        self.a_bytes, self.b_bytes = Contents(self.a.content), Contents(self.b.content)
        self.written = Written(max(len(self.a.content), len(self.b.content)))

    def _tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers, none where either does not give the text back."""
        none = np.empty(0, np.int64)
        a = [self.a.encode(" " + t) if t else none for t in texts]
        b = [self.b.encode(t) if t else none for t in texts]
        joined = [(bytes_.joined(np.concatenate(ids)), np.cumsum([0, *(bytes_.sizes[x].sum() for x in ids)]))
                  for ids, bytes_ in ((a, self.a_bytes), (b, self.b_bytes))]
        for k, text in enumerate(texts):
            if text and not all(whole[ends[k]:ends[k + 1]].tobytes() == b" " + text.encode() for whole, ends in joined):
                a[k] = b[k] = none
        return a, b

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray | list]:
        """Counts, groups and links of every text; see ``align_documents``."""
        a, b = self._tokens(texts)
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        a, b = np.concatenate(a), np.concatenate(b)
        at_a, at_b, closes = merged_ends(np.cumsum(self.a_bytes.sizes[a]).astype(np.int32), np.cumsum(self.b_bytes.sizes[b]).astype(np.int32))
        a_ends, b_ends = at_a[closes].astype(np.int64), at_b[closes].astype(np.int64) + 1
        overlap = ~closes
        at_a, at_b = at_a[overlap], at_b[overlap]
        groups, ends = self.written.groups(a, b, a_ends, b_ends)
        edges = np.concatenate([[0], ends])[np.cumsum([0, *(n_a + n_b)])]
        n_groups = np.diff(np.searchsorted(a_ends, np.cumsum([0, *n_a]), side="right"))
        # Links come text by text, so first appearances keep that order.
        inner, pairs = pd.factorize(a[at_a] * len(self.b.content) + b[at_b])
        text = np.repeat(np.arange(len(texts)), n_a + n_b - n_groups)
        inner_of_text, seen = pd.factorize(text * len(pairs) + inner)
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_a + n_b - n_groups,
                "groups": [groups[s:max(e - 1, s)].decode() for s, e in zip(edges, edges[1:], strict=False)],
                "edges": np.searchsorted(seen, np.arange(len(texts) + 1) * max(len(pairs), 1)),
                "held": seen % max(len(pairs), 1), "times": np.bincount(inner_of_text, minlength=len(seen)),
                "pairs": pairs, "counts": np.bincount(inner, minlength=len(pairs))}


_loaded: dict[tuple[str, str], Aligner] = {}


def _aligner(files: tuple[str, str]) -> Aligner:
    if files not in _loaded:
        _loaded[files] = Aligner(*files)
    return _loaded[files]


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = pa.schema([
    ("chunk", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("groups", pa.string()), ("groups_sha256", pa.string()),
    ("held", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
ALIGNED_COLUMNS = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, "
                   "held array<int>, times array<int>, pairs array<long>, counts array<long>")


def align_documents(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, keep_groups: bool = False) -> DataFrame:
    """Aligned tokens of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``byte_level`` is the
    JSON file of a byte-level BPE tokenizer (A), ``pieces`` a SentencePiece model (B); both
    must be readable on every worker and come from the folder in ``TOKENIZER_DIR`` by default.
    A text is read with a blank in front. Null and empty texts have no tokens, nor have
    those that one of the tokenizers doesn't give back byte by byte. Repeated rows count each time.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups`` (stretches between ends that both
    share), ``n_links`` (overlapping tokens of A and B), ``n_best`` (links whose pair of ids is
    linked most often in all texts among those with the same id of B), ``count_sum`` (how
    often each link's pair is linked in all texts, summed), ``groups_sha256``, and ``groups``
    (the ids, as ``a1,a2|b1;a3|b2``) if ``keep_groups`` is set, else null.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = byte_level or os.path.join(folder, BYTE_LEVEL), pieces or os.path.join(folder, PIECES)

    def align(batches):
        aligner = _aligner(files)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].to_pylist()
            sizes = np.cumsum([len(t or "") for t in texts]) // CHUNK
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
                if not len(rows):
                    continue
                found = aligner.align(texts[rows[0]:rows[-1] + 1])
                edges = pa.array(found["edges"], pa.int32())
                of_text = {name: pa.ListArray.from_arrays(edges, pa.array(found[name], pa.int32())) for name in ("held", "times")}
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found["groups"]]
                nothing = pa.nulls(len(rows))
                columns = {"chunk": pa.array([number] * len(rows)), "doc_id": batch["doc_id"].slice(rows[0], len(rows)),
                           **{c: pa.array(found[c]) for c in COUNTS}, "groups": pa.array(found["groups"]) if keep_groups else nothing,
                           "groups_sha256": pa.array(digests), **of_text, "pairs": nothing, "counts": nothing}
                yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in ALIGNED], schema=ALIGNED)
                shared = {"chunk": number, "pairs": found["pairs"], "counts": found["counts"]}
                yield pa.RecordBatch.from_arrays([pa.array([shared.get(f.name)], f.type) for f in ALIGNED], schema=ALIGNED)
                number += 1

    aligned = saved(docs.select("doc_id", "text").mapInArrow(align, ALIGNED_COLUMNS), "aligned-tokens")
    texts = aligned.where("pairs is null")
    chunks = aligned.where("pairs is not null")
    width = F.lit(_width(files[1]))
    totals = saved(chunks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
                   .agg(F.sum("p.counts").alias("total")), "linked-pairs")
    # An id of B meets at most every id of A.
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy(F.col("pair") % width)))
    weights = chunks.select(F.col("chunk").alias("of"), F.posexplode("pairs").alias("place", "pair")) \
                    .join(totals, "pair").select("of", "place", "total", "best")
    return texts.groupBy("chunk").cogroup(weights.groupBy("of")).applyInArrow(_weighed, RESULT_COLUMNS)


RESULT_COLUMNS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                  "groups_sha256 string, groups string")


def _width(pieces: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()


def _weighed(texts: pa.Table, weights: pa.Table) -> pa.Table:
    """Texts of one chunk with the corpus-wide counts of their links."""
    place = weights["place"].to_numpy()
    total, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    total[place], best[place] = weights["total"].to_numpy(), weights["best"].to_numpy()
    held, times = (texts[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("held", "times"))
    edges = np.cumsum([0, *texts["held"].combine_chunks().value_lengths().to_pylist()])

    def summed(weight: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(weight[held] * times))[edges]), pa.int64())

    return pa.table({"doc_id": texts["doc_id"], **{c: texts[c] for c in COUNTS}, "n_best": summed(best), "count_sum": summed(total),
                     "groups_sha256": texts["groups_sha256"], "groups": texts["groups"]})


def align_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    return align_documents(read_table(spark, folder, "documents")).drop("groups")
