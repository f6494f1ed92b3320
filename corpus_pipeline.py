"""Turn raw documents into token ids for training, in five stages.

Each stage works on all that its predecessor kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoflow.llm.decontamination import find_contamination
from utxoflow.llm.near_duplicates import near_duplicates
from utxoflow.llm.personal_data import find_personal_data, mask
from utxoflow.llm.subwords import encode_documents
from utxoflow.llm.tables import read_table, row_keys, saved
from utxoflow.llm.toxicity import REJECT_FROM, fit_from_labels, score_severity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
KEYS = ["_key1", "_key2"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the severity at which a text is rejected."""
    model = fit_from_labels(docs, read_table(spark, folder, "labels"))
    return score_severity(docs, model).where(F.col("severity") < REJECT_FROM).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; a repeated row stays once.

    Rows are told apart by id and text, so different texts under one doc_id are
    judged each on its own, and so are texts without an id.
    """
    rows = docs.select("*", *row_keys("doc_id", "text"))
    groups = saved(near_duplicates(rows.select(F.col("_key1").alias("doc_id"), "text"))
                   .select(F.col("doc_id").alias("_key1"), F.col("component_id").alias("group")).distinct(), "row-groups")
    first = rows.select("doc_id", "_key1").join(groups, "_key1").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key1"))["_key1"].alias("_key1"))
    return rows.join(first.select("_key1"), "_key1", "left_semi").dropDuplicates(KEYS).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    leaks = find_contamination(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0").select(*KEYS).distinct()
    return docs.select("*", *row_keys("doc_id", "text")).join(leaks, KEYS, "left_anti").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    spans = find_personal_data(docs).where(F.size("spans") > 0).select(*KEYS, "spans").dropDuplicates(KEYS)
    masked = docs.select("*", *row_keys("doc_id", "text")).join(spans, KEYS, "left") \
        .withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(mask(F.col("text"), F.col("spans"))))
    return masked.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(
        F.char_length("text").cast("long"))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_documents(docs, keep_words=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("subwords", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
