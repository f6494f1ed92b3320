"""Allow or block page addresses: host and path rules first, then a learned model.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoflow.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAMS = (3, 4, 5)
FEATURES = 1 << 14

# (verdict, host, path): a rule covers its host with all subdomains and every path it starts.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Labelled addresses to train from: hosts and paths of link farms, gambling,
# pill and loan adverts against those of ordinary sites.
BLOCKED_URLS = (
    "http://grand-casino.example/en/1", "http://www.casino-bonus.example/play", "https://blog.casino-royal.example/de/20",
    "http://best-casino.example/slots/free", "https://m.online-casino.example/es/77", "http://poker-win.example/bonus",
    "http://spam-pages.example/en/12", "https://www.spam-pages.example/links/9", "http://blog.spam-links.example/fr/3",
    "http://link-farm.example/de/8?page=2", "https://m.link-farm.example/out/4", "http://seo-spam.example/buy-links",
    "http://diet-pills.example/order", "https://www.pills-online.example/viagra", "http://buy-pills.example/es/5",
    "http://fast-loans.example/apply-now", "https://payday-loans.example/cash", "http://www.free-cash-win.example/prize",
    "http://xxx-cams.example/live", "https://www.hot-xxx.example/free", "http://adult-cams.example/en/6",
    "http://lottery-win.example/claim", "https://bet-win.example/odds/1", "http://www.slots-jackpot.example/spin",
)
ALLOWED_URLS = (
    "http://www.city-library.example/en/1", "https://blog.gardening.example/posts/12", "http://news.example/de/20",
    "https://m.weather.example/es/77", "http://museum.example/collection/free-entry", "https://university.example/courses/4",
    "http://www.recipes.example/bread", "https://docs.software.example/install", "http://blog.travel.example/fr/3",
    "http://hospital.example/en/departments", "https://www.farmers-market.example/opening", "http://science.example/de/8?page=2",
    "https://m.football.example/results/9", "http://history.example/articles/5", "https://www.theatre.example/tickets",
    "http://school.example/es/timetable", "https://radio.example/live", "http://www.bookshop.example/order",
    "http://bakery.example/en/42", "https://www.orchestra.example/fr/17", "http://m.railway.example/es/31",
    "https://blog.astronomy.example/de/9", "http://www.reading.example/en/6", "https://planets.example/orbit",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        chosen = F.when(fits, F.lit(value(rule))).otherwise(chosen)
    return chosen


def with_features(df: DataFrame) -> DataFrame:
    """Add ``_features``: counts of hashed character n-grams of ``host`` and ``path``.

    Digits are folded to one sign, because page numbers say nothing about a site.
    """
    def grams(text: Column, size: int, tag: str) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.when(F.length(text) >= size, F.transform(
            starts, lambda i: F.concat(F.lit(tag), F.substring(text, i, F.lit(size))))).otherwise(F.array().cast("array<string>"))

    folded = df.withColumn("_host", F.concat(F.lit("."), F.col("host"), F.lit("."))) \
               .withColumn("_path", F.regexp_replace("path", "[0-9]+", "0"))
    return (HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES)
            .transform(folded.withColumn("_grams", F.concat(
                *[grams(F.col("_host"), n, "h:") for n in NGRAMS], *[grams(F.col("_path"), n, "p:") for n in NGRAMS])))
            .drop("_host", "_path", "_grams"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = [(u, 1.0) for u in BLOCKED_URLS] + [(u, 0.0) for u in ALLOWED_URLS]
    return spark.createDataFrame(rows, "url string, label double")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the model on rows (``url``, ``label`` 1 to block, 0 to allow); null labels are left out."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.where(F.col("label").isNotNull()).select("label", host.alias("host"), path.alias("path"))
    return LogisticRegression(featuresCol="_features", regParam=0.01, maxIter=50).fit(with_features(rows))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel,
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``.

    The longest fitting rule decides; where none fits, the model blocks from a
    score of one half. A null or malformed ``url`` has empty host and path and is
    judged by the model as such. Columns of these names in the input are replaced.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.withColumn("host", host).withColumn("path", path)
    scored = model.transform(with_features(parsed.drop("rawPrediction", "probability", "prediction"))) \
                  .withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    host, path = F.col("host"), F.col("path")
    return (scored.withColumn("rule", longest_rule(host, path, rules, lambda r: r[1] + r[2]))
            .withColumn("verdict", F.coalesce(longest_rule(host, path, rules, lambda r: r[0]), learned))
            .drop("_features", "rawPrediction", "probability", "prediction"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = judge_urls(pages, train(labelled_urls(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")
