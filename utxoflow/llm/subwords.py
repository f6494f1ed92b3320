"""Encode texts with a SentencePiece vocabulary and decode them again.

A text is cut into the N best sequences of vocabulary pieces by their summed
scores. A forward Viterbi pass gives the best score up to every character; the
backward A* search uses these as exact estimates of what is left, so it reaches
complete segmentations in order of their scores. No piece crosses from a word
into the following blank, so words are searched one by one and remembered.

A model trained by byte-pair merges has no probabilities but an order of merges.
There the pieces get log-probabilities by their rank, and the first segmentation is
the one that the merges give: a forward pass finds it as the only one in which no two
neighbours would have merged otherwise. The search supplies the runners-up.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from utxoflow.llm.tables import read_table

BEST = 4
REMEMBERED = 400_000  # words; about 250 bytes each
MODEL = "piece_bpe_32k.model"
NEVER = float("-inf")
UNKNOWN = -1.0
RANK_OFFSET = 100  # the first merges are about equally frequent
_LETTER = "[A-Za-zÀ-ɏ]"
SCHEMA = ("doc_id long, ids array<int>, score double, "
          "others array<struct<score:double, changes:array<struct<start:int, end:int, ids:array<int>>>>>, restored boolean")


class Vocabulary:
    """Pieces with ids and scores, read from a SentencePiece model file.

    A character that no piece covers is written as its UTF-8 bytes, at a score
    below that of every piece.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids: dict[int, int] = {}
        self.content: dict[int, bytes] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.content[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                piece = piece.replace("▁", " ")
                self.pieces[piece] = i, model.get_score(i)
                self.content[i] = piece.encode()
        self.longest = max(map(len, self.pieces))
        self._merge_order: dict[str, float] | None = None
        if all(score <= 0 and score.is_integer() for _, score in self.pieces.values()):
            self._merge_order = {piece: score for piece, (_, score) in self.pieces.items()}
            self.pieces = {piece: (i, -math.log(RANK_OFFSET - score)) for piece, (i, score) in self.pieces.items()}
        # For a piece, whether others fit behind it.
        self._after: dict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs = 0
        self._split: dict[str, tuple[str, str] | None] = {}
        self.as_bytes = min(score for _, score in self.pieces.values()) - 10
        if any(" " in p.lstrip(" ") for p in self.pieces):
            raise ValueError("the vocabulary has pieces that cross from one word into the next")
        # Between a letter and a mark that no piece has behind one, a text can be cut as well.
        inner = "\n".join(self.pieces)
        marks = "".join(c for c in ".,;:!?" if not re.search(_LETTER + re.escape(c), inner))
        self._cut = re.compile((f" *{_LETTER}+(?=[{marks}])|" if marks else "") + " +[^ ]*|[^ ]+")
        # For each character what may follow it, and the piece that ends there with its score, if there is one.
        self._trie: dict[str, list] = {}
        for piece, (_, score) in self.pieces.items():
            below = self._trie
            for letter in piece:
                node = below.setdefault(letter, [{}, None, NEVER])
                below = node[0]
            node[1:] = piece, score
        self._words: dict[str, tuple[bytes, float, float]] = {}
        self._searched: dict[tuple[str, int], list[tuple[float, list[int]]]] = {}

    def forget(self) -> None:
        """Give back the memory taken by words met so far; they are worked out again when needed."""
        self._words.clear()
        self._searched.clear()
        self._after.clear()
        self._pairs = 0

    def _arcs(self, word: str, end: int) -> list[tuple[int, float]]:
        """Start and score of every piece that ends at ``end``."""
        pieces = self.pieces
        found = [(start, pieces[p][1]) for start in range(max(0, end - self.longest), end) if (p := word[start:end]) in pieces]
        return found if found and found[-1][0] == end - 1 else [*found, (end - 1, self.as_bytes)]

    def _ids(self, part: str) -> list[int]:
        known = self.pieces.get(part)
        return [known[0]] if known else [self.byte_ids[b] for b in part.encode()]

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The last merge that makes a piece, or None where the merges never arrive at it."""
        if piece not in self._split:
            order, parts, last = self._merge_order, list(piece), None
            while len(parts) > 1:
                score, place = max((order.get(a + b, NEVER), -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if score == NEVER:
                    break
                last = parts[-place], parts[1 - place]
                parts[-place:2 - place] = ["".join(last)]
            self._split[piece] = last if len(parts) == 1 else None
        return self._split[piece]

    def _fits(self, before: str, part: str) -> bool:
        """Whether the merges leave two neighbours as they are.

        The merges are undone from the last one on. In each state that the two went
        through, what stood at their border must not merge before the next step did.
        """
        if self._pairs >= REMEMBERED:
            self._after.clear()
            self._pairs = 0
        self._pairs += 1
        if len(part) > 1 and not self._halves(part):
            return False
        order, left, right, next_step = self._merge_order, before, part, NEVER
        while left:
            if order.get(left + right, NEVER) > next_step:
                return False
            made_left = order[left] if len(left) > 1 else None
            made_right = order[right] if len(right) > 1 else None
            if made_left is None and made_right is None:
                return True
            if made_right is None or (made_left is not None and made_left < made_right):
                next_step, left = made_left, self._halves(left)[1]
            else:  # of equal merges the one further left comes first, and so would one across the border
                next_step, right = made_right - 0.5, self._halves(right)[0]
        return True

    def best(self, word: str) -> tuple[bytes, float, float]:
        """Ids of the first segmentation as int32 bytes, its score, and how far the next one lies below."""
        known = self._words.get(word)
        if known is None:
            if len(self._words) >= REMEMBERED:
                self._words.clear()
            known = self._words[word] = self._by_merges(word) if self._merge_order else self._by_score(word)
        return known

    def _by_score(self, word: str) -> tuple[bytes, float, float]:
        size = len(word)
        first, second, back = [0.0] + [NEVER] * size, [NEVER] * (size + 1), [0] * (size + 1)
        for start in range(size):
            a, b = first[start], second[start]
            for end, score in self._from(word, start):
                total = a + score
                if total > first[end]:
                    second[end] = max(first[end], b + score)
                    first[end], back[end] = total, start
                elif total > second[end]:
                    second[end] = total
        parts, end = [], size
        while end:
            parts.append(word[back[end]:end])
            end = back[end]
        return self._written(parts[::-1]), first[-1], first[-1] - second[-1]

    def _by_merges(self, word: str) -> tuple[bytes, float, float]:
        """As ``_by_score``, but first comes what the merges give: for every end the one piece that fits behind its start.

        If that isn't the best by score, the best one lies a point below it. Else the next one is left to ``_loss``.
        """
        size = len(word)
        first, last, own = [0.0] + [NEVER] * size, [""] * (size + 1), [0.0] * (size + 1)
        for start in range(size):
            best, fits = first[start], self._after[last[start]]
            below, part, score = self._trie.get(word[start]) or ({}, None, NEVER)
            if part is None:
                part, score = word[start], self.as_bytes
            end = start + 1
            while True:
                if part is not None:
                    if best + score > first[end]:
                        first[end] = best + score
                    if not last[end]:
                        known = fits.get(part)
                        if known is None:
                            known = fits[part] = self._fits(last[start], part)
                        if known:
                            last[end], own[end] = part, own[start] + score
                node = below.get(word[end]) if end < size else None
                if node is None:
                    break
                below, part, score = node
                end += 1
        parts, end = [], size
        while end:
            parts.append(last[end])
            end -= len(last[end])
        return self._written(parts[::-1]), own[-1], UNKNOWN if own[-1] == first[-1] else 1.0

    def _loss(self, word: str) -> float:
        """How far the next segmentation lies below the first."""
        ids, score, loss = self.best(word)
        if loss == UNKNOWN:
            found = self.search(word, 2)
            loss = 1 + found[0][0] - found[1][0] if len(found) > 1 else -NEVER
            self._words[word] = ids, score, loss
        return loss

    def _written(self, parts: list[str]) -> bytes:
        return array("i", [i for part in parts for i in self._ids(part)]).tobytes()

    def _from(self, word: str, start: int) -> list[tuple[int, float]]:
        """End and score of every piece that starts at ``start``; a character without one is written as bytes."""
        below, part, score = self._trie.get(word[start]) or ({}, None, NEVER)
        found = [(start + 1, score if part else self.as_bytes)]
        for end in range(start + 1, len(word)):
            node = below.get(word[end])
            if node is None:
                break
            below, part, score = node
            if part:
                found.append((end + 1, score))
        return found

    def search(self, word: str, count: int) -> list[tuple[float, list[int]]]:
        """The ``count`` best segmentations with their scores, best first."""
        known = self._searched.get((word, count))
        if known:
            return known
        ahead = [0.0]
        for end in range(1, len(word) + 1):
            ahead.append(max(ahead[start] + score for start, score in self._arcs(word, end)))
        # (minus the best total through here, position, order, score so far, pieces so far). Among equal
        # totals, which repeated characters have in great number, the one nearest to its end goes first.
        heap, order, found = [(-ahead[-1], len(word), 0, 0.0, None)], 0, []
        while heap and len(found) < count:
            _, end, _, so_far, path = heapq.heappop(heap)
            if end == 0:
                ids = []
                while path:
                    part, path = path
                    ids += self._ids(part)
                found.append((so_far, ids))
                continue
            for start, score in self._arcs(word, end):
                order += 1
                heapq.heappush(heap, (-round(so_far + score + ahead[start], 6), start, order, so_far + score, (word[start:end], path)))
        found.sort(key=lambda x: -x[0])
        if len(self._searched) >= REMEMBERED // 8:
            self._searched.clear()
        self._searched[word, count] = found
        return found

    def options(self, word: str, count: int) -> list[tuple[float, list[int]]]:
        """The first segmentation and the runners-up; behind the one that merges give, each lies a point lower than the search says."""
        found = self.search(word, count)
        if not self._merge_order:
            return found
        own, score, _ = self.best(word)
        ids = array("i", own).tolist()
        return [(score, ids), *((score - 1 - found[0][0] + s, other) for s, other in found if other != ids)][:count]

    def encode(self, text: str, count: int = BEST) -> tuple[bytes, float, list[tuple[float, list[tuple[int, int, list[int]]]]]]:
        """Best ids (int32 bytes), their score, and up to ``count - 1`` runners-up.

        A runner-up is a score and its changes: ranges of the best ids with what
        stands there instead. Like the original encoder this puts a blank in front.
        """
        words = self._cut.findall(" " + text) if text else []
        if not words:
            return b"", 0.0, []
        known, best = self._words.get, self.best
        ids, scores, losses = zip(*[known(w) or best(w) for w in words], strict=True)
        total = sum(scores)
        if count < 2:
            return b"".join(ids), total, []
        # Only the words with the smallest loss can differ in the best sequences.
        loss = np.array(losses)
        near = np.flatnonzero(loss == 1)[:count - 1] if self._merge_order else ()  # there is no smaller one
        if len(near) < count - 1:
            for k in np.flatnonzero(loss == UNKNOWN):
                loss[k] = self._loss(words[k])
            near = np.sort(np.argpartition(loss, min(count - 2, len(loss) - 1))[:count - 1])
        starts = np.cumsum([0, *map(len, ids)]) // 4
        sums: list[tuple[float, list]] = [(total, [])]
        for k in near[np.isfinite(loss[near])]:
            options = self.options(words[k], count)
            place = int(starts[k]), int(starts[k + 1])
            sums = heapq.nlargest(count, ((score + s - options[0][0], changes + ([(*place, other)] if n else []))
                                          for score, changes in sums for n, (s, other) in enumerate(options)), key=lambda x: x[0])
        return b"".join(ids), total, [x for x in sums if x[1]][:count - 1]

    def decode(self, ids) -> str:
        return b"".join(map(self.content.__getitem__, ids)).decode(errors="replace")[1:]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


_loaded: dict[str, Vocabulary] = {}


def _vocabulary(model_file: str) -> Vocabulary:
    if model_file not in _loaded:
        _loaded[model_file] = Vocabulary(model_file)
    return _loaded[model_file]


def encode_documents(docs: DataFrame, model_file: str | None = None, count: int = BEST, keep_words: bool = True) -> DataFrame:
    """Piece ids of every whole text: ``doc_id``, ``ids``, ``score``, ``others``, ``restored``.

    ``others`` holds the runners-up as changes to ``ids``. ``restored`` says that
    the ids decode to exactly the text. Null and empty texts have no ids.
    ``model_file`` must be readable on every worker. Other columns are ignored.

    Python workers outlive their tasks and keep the words they have met, up to a
    few hundred MB, which makes the next task faster. Without ``keep_words`` a
    task gives that memory back at its end, for the steps that follow.
    """
    model_file = model_file or default_model()

    def encode(batches):
        try:
            yield from coded_batches(batches)
        finally:
            if not keep_words:
                _vocabulary(model_file).forget()
                pa.default_memory_pool().release_unused()

    def coded_batches(batches):
        vocabulary = _vocabulary(model_file)
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                texts = [x or "" for x in batch["text"].to_pylist()]
                coded = [vocabulary.encode(t, count) for t in texts]
                ids = [np.frombuffer(c[0], np.int32) for c in coded]
                others = [[{"score": s, "changes": [dict(zip(("start", "end", "ids"), c, strict=True)) for c in changes]}
                           for s, changes in c[2]] for c in coded]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array([c[1] for c in coded], pa.float64()),
                    pa.array(others, pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
                        [("start", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))),
                    pa.array([vocabulary.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)], pa.bool_())],
                    names=["doc_id", "ids", "score", "others", "restored"])

    return docs.select("doc_id", "text").mapInArrow(encode, SCHEMA)


def decode_documents(coded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; null ids give an empty text."""
    model_file = model_file or default_model()

    def decode(batches):
        vocabulary = _vocabulary(model_file)
        for batch in batches:
            texts = [vocabulary.decode(x or []) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return coded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document with the runners-up."""
    return encode_documents(read_table(spark, folder, "documents"))
