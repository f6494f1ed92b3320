"""Find benchmark passages in training documents by winnowing.

Of all five-word hashes a text keeps the smallest of every six in a row. Equal
runs of ten words keep an equal hash, so a join on these fingerprints meets every
shared run of that length. Around each hit the ten-word windows are then compared
word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoflow.llm.tables import bound, read_table, row_keys, saved

WINDOW = 10
GRAM = 5
# With this many hashes in a row, a window of WINDOW words always keeps one.
IN_A_ROW = WINDOW - GRAM + 1
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KEYS = ["_key1", "_key2"]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does just that on a text without other letters."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _range(count: Column) -> Column:
    """0..count-1, empty for a count below 1."""
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).otherwise(F.array().cast("array<int>"))


def _grams(hashes: Column, size: int) -> Column:
    return F.transform(_range(F.size(hashes) - size + 1),
                       lambda i: F.xxhash64(*[F.get(hashes, i + n) for n in range(size)]))


def _winnowed(grams: Column) -> Column:
    """Positions of the hashes that are the smallest of some ``IN_A_ROW`` in a row."""
    minima = F.transform(_range(F.size(grams) - IN_A_ROW + 1),
                         lambda j: F.least(*[F.get(grams, j + n) for n in range(IN_A_ROW)]))
    # Such a hash equals the largest minimum among the rows that hold it.
    return bound(minima, lambda least: F.filter(
        _range(F.when(F.size(least) > 0, F.size(grams)).otherwise(0)),
        lambda i: F.get(grams, i) == F.greatest(*[F.get(least, i - n) for n in range(IN_A_ROW)])))


def fingerprints(text_words: Column, short_lengths: list[int]) -> Column:
    """Fingerprints (length, pos, hash) of a text's words.

    Windows of ``WINDOW`` words are winnowed. For each length in
    ``short_lengths`` the text keeps the hash of every run of that many words.
    """
    def entries(positions: Column, length: int, grams: Column) -> Column:
        return F.transform(positions, lambda i: F.struct(
            F.lit(length).alias("length"), i.alias("pos"), F.get(grams, i).alias("hash")))

    def every(hashes: Column, length: int) -> Column:
        return bound(_grams(hashes, length), lambda g: entries(_range(F.size(g)), length, g))

    def of(hashes: Column) -> Column:
        found = [bound(_grams(hashes, GRAM), lambda g: entries(_winnowed(g), WINDOW, g))]
        return F.concat(*found, *[every(hashes, n) for n in short_lengths])

    return bound(F.transform(text_words, lambda w: F.xxhash64(w)), of)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark hits of every document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. An item matches where ten of its
    consecutive words occur in a row, an item of fewer words where all of them do.
    Texts without words (null, empty) match nothing. Items that share an item_id
    count as one; a null item_id marks words but isn't counted. Repeated rows
    get equal results.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a match),
    ``item_ids`` (sorted as strings), and the keys of the row's content.
    """
    items = saved(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
                  .where(F.size("words") > 0), "benchmark-words")
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    prints = saved(items.select(F.inline(fingerprints(F.col("words"), short))).select("length", "hash").distinct(),
                   "benchmark-fingerprints")
    length = F.least(F.size("words"), F.lit(WINDOW))
    windows = saved(items.withColumn("length", length).withColumn("start", F.explode(_range(F.size("words") - F.col("length") + 1)))
                    .select("item_id", "length", F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ").alias("window"))
                    .groupBy("length", "window").agg(F.collect_set("item_id").alias("items")), "benchmark-windows")

    # One pass over the texts: a row with the word count for each, and one for each fingerprint that an item has too.
    def count(found: Column) -> Column:
        return F.array(F.struct(F.lit(0).alias("length"), F.size(found).alias("pos"), F.lit(0).cast("long").alias("hash")))

    rows = docs.select(*row_keys("doc_id", "text"), "doc_id", F.explode(
        bound(words(F.col("text")), lambda w: F.concat(count(w), fingerprints(w, short)))).alias("f")).select(*KEYS, "doc_id", "f.*")
    met = saved(rows.join(prints.withColumn("known", F.lit(True)), ["length", "hash"], "left")
                .where("known or length = 0").select(*KEYS, "doc_id", "length", "pos"), "document-hits")

    around = F.when(F.col("length") < WINDOW, F.array("pos")).otherwise(
        F.sequence(F.greatest(F.col("pos") - IN_A_ROW + 1, F.lit(0)), F.col("pos")))
    starts = met.where("length > 0").select(*KEYS, "length", F.explode(around).alias("start")) \
                .groupBy(*KEYS, "length").agg(F.collect_set("start").alias("starts"))
    near = docs.select(*row_keys("doc_id", "text"), "text").join(starts, KEYS).dropDuplicates([*KEYS, "length"])
    compared = near.select(*KEYS, "length", F.explode(bound(words(F.col("text")), lambda found: F.transform(
        F.filter("starts", lambda s: s + F.col("length") <= F.size(found)),
        lambda s: F.struct(s.alias("start"), F.array_join(F.slice(found, s + 1, F.col("length")), " ").alias("window"))))).alias("w")) \
        .select(*KEYS, "length", "w.*")
    hits = (compared.join(windows, ["length", "window"])
            .groupBy(*KEYS).agg(
                F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("runs"),
                F.collect_set("items").alias("items"))
            .select(*KEYS, F.size(F.array_distinct(F.flatten("runs"))).alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids")))
    return (met.where("length = 0").join(hits, KEYS, "left")
            .select("doc_id", F.col("pos").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), *KEYS))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document come from the benchmark, and from how many items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
