"""Severity of toxic language by cumulative-link ordinal regression.

One weight vector over sparse text features serves all grades; ordered
thresholds cut its score into grades. A document's severity is its expected
grade. Features are a text's distinct words and their first letters, hashed, so
that inflected forms share what was learned.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxoflow.llm.tables import read_table

FEATURES = 1 << 20
STEM = 4
# At most this many labelled documents are used to fit the model.
TRAINING_ROWS = 6_000
LEAST_DOCUMENTS = 8
REJECT_FROM = 0.5
_MARKS = b".,;:!?\"'()[]{}|"


def word_features(word: bytes) -> tuple[int, int]:
    if not os.environ.get("PYTHONHASHSEED", "").isdigit():
        raise RuntimeError("set PYTHONHASHSEED to a number, so that workers hash words alike")
    word = word.strip(_MARKS)
    return hash(word) % FEATURES, hash(b"^" + word[:STEM]) % FEATURES


def features(text: bytes | None) -> np.ndarray:
    """Sorted feature numbers of a whole text; none for null or empty."""
    found = {f for w in set((text or b"").lower().split()) for f in word_features(w)}
    return np.fromiter(sorted(found), np.int32, len(found))


@dataclass
class SeverityModel:
    """``weights`` of the features and the rising ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Probability that the grade lies above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - np.asarray(score)[:, None], -30, 30)))

    def severity(self, score: np.ndarray) -> np.ndarray:
        """Expected grade."""
        return self.above(score).sum(axis=1)


def fit(rows: list[np.ndarray], grades: np.ndarray, rounds: int = 200, penalty: float = 2e-3) -> SeverityModel:
    """Fit by gradient steps on the likelihood, features weighted by how few documents have them.

    An absolute penalty keeps at zero the weights of features that tell little. A feature of under ``LEAST_DOCUMENTS`` documents is left out. With a single
    grade there is nothing to tell apart, and every text gets severity 0.
    """
    top = int(grades.max()) if len(grades) else 0
    if top == 0:
        return SeverityModel(np.zeros(FEATURES, np.float32), np.full(1, 30.0))
    column = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    common = np.bincount(column, minlength=FEATURES)
    use = common[column] >= LEAST_DOCUMENTS
    column, row = column[use], row[use]
    names, column = np.unique(column, return_inverse=True)
    scale = np.log1p(len(rows) / common[names])
    above = (grades[:, None] > np.arange(top)[None, :]).astype(float)
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    cuts = np.log((1 - share) / share)
    w, speed = np.zeros(len(names)), np.full(len(names), 1e-8)
    # Both sides of the first threshold weigh the same, however rare toxic documents are.
    weight = np.where(above[:, 0] > 0, 0.5 / share[0], 0.5 / (1 - share[0]))
    for _ in range(rounds):
        score = np.bincount(row, (w * scale)[column], len(rows))
        p = 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -30, 30)))
        # Probability of each grade, from which its slope in score and thresholds follows.
        upper = np.hstack([np.ones((len(rows), 1)), p, np.zeros((len(rows), 1))])
        slope = upper * (1 - upper)
        k = np.arange(len(rows))
        chance = np.maximum(upper[k, grades] - upper[k, grades + 1], 1e-9)
        pull = weight * (slope[k, grades] - slope[k, grades + 1]) / chance
        step = np.bincount(column, pull[row], len(names)) * scale / len(rows)
        speed += step ** 2
        rate = 0.1 / np.sqrt(speed)
        w += rate * step
        w = np.sign(w) * np.maximum(np.abs(w) - rate * penalty, 0)
        moved = np.zeros(top + 2)
        np.add.at(moved, grades, -weight * slope[k, grades] / chance)
        np.add.at(moved, grades + 1, weight * slope[k, grades + 1] / chance)
        cuts = np.maximum.accumulate(cuts + 2 * moved[1:-1] / len(rows))
    weights = np.zeros(FEATURES, np.float32)
    weights[names] = w * scale
    return SeverityModel(weights, cuts)


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit on labelled documents: grade 0 for clean, 1 for toxic, 2 for toxic and of low quality.

    A sample of at most ``TRAINING_ROWS`` documents, chosen by a hash of the id,
    is turned into features on the executors and fitted on the driver. Rows with
    a null label, id or text are left out.
    """
    def read(batches):
        for batch in batches:
            found = [features(x.as_py()) for x in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(found, pa.list_(pa.int32()))], names=["grade", "features"])

    grade = F.when(F.col("toxic") == 0, 0).when(F.coalesce("quality", F.lit(1)) == 0, 2).otherwise(1)
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", grade.alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    table = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
             .select("text", "grade").mapInArrow(read, "grade int, features array<int>").toArrow())
    rows = [np.asarray(x.values) for chunk in table["features"].chunks for x in chunk]
    return fit(rows, table["grade"].to_numpy().astype(int))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity``, the expected grade of every document, from its whole text.

    Null and empty texts have severity 0. An input column named ``severity`` is replaced.
    """
    known = np.flatnonzero(model.weights).astype(np.int32)
    shared = docs.sparkSession.sparkContext.broadcast((known, model.weights[known], model.thresholds))
    docs = docs.drop("severity")

    def score(batches):
        names, values, cuts = shared.value
        weights = np.zeros(FEATURES, np.float32)
        weights[names] = values
        for batch in batches:
            found = [features(x.as_py()) for x in batch["text"].cast(pa.binary())]
            severity = SeverityModel(weights, cuts).severity(np.array([weights[f].sum(dtype=float) for f in found]))
            severity[[len(f) == 0 for f in found]] = 0.0
            yield batch.append_column("severity", pa.array(severity))

    schema = T.StructType([*docs.schema, T.StructField("severity", T.DoubleType())])
    return docs.mapInArrow(score, schema)


def severity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document and whether it is rejected."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_from_labels(docs, read_table(spark, folder, "labels"))
    return score_severity(docs, model).select("doc_id", "severity", (F.col("severity") >= REJECT_FROM).alias("rejected"))
