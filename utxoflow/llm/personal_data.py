"""Find and mask personal data in documents.

Fixed patterns with checks (``PATTERNS``) name four kinds of span for certain.
Looser patterns propose more. Three labelers vote on every span: its shape, a
gazetteer of given names and mail domains, and the words in front of it.
Expectation-maximisation estimates how far each labeler can be trusted; the
resulting probabilities train a logistic regression, which decides on the
proposed spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoflow.llm.tables import bound, read_table, row_keys, saved

KEYS = ["_key1", "_key2"]
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
CONTEXT = 40

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# Kind: a piece of text that every match contains, the pattern, and the check of a match.
# The patterns never step back into what they have read, so long runs take linear time;
# the look-behinds leave out starts inside a run that has failed from its beginning.
PATTERNS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              lambda v: F.lit(True)),
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    "card": ("", r"[0-9](?:[ -]?+[0-9])++",
             lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v))),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
}
# Proposed spans: phone numbers without a country code, spelled-out mail addresses, names after a title.
PROPOSED = {
    "local_phone": ("-", r"(?<![0-9+.)-])(?<![0-9] )\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}-[0-9]{4}(?![0-9-])"),
    "spelled_email": (" at ", r"\b[a-z0-9._]{2,40} at [a-z0-9-]{2,40} dot (?:com|org|net)\b"),
    "name": (". ", r"\b(?:Mr|Mrs|Ms|Dr|Prof)\. [A-Z][a-z]{1,20}(?: [A-Z][a-z]{1,20})?\b"),
}
KINDS = [*PATTERNS, *PROPOSED]
GAZETTEER = ("james john robert michael david william mary patricia jennifer linda elizabeth maria anna peter paul "
             "thomas gmail yahoo outlook hotmail example").split()
CONTEXT_WORDS = "call phone tel mobile contact reach mail email write address name signed from dear".split()
OTHER_WORDS = "version isbn order invoice chapter figure page total serial part model section".split()


def _located(text: Column, kind: str, needle: str, pattern: str) -> Column:
    """Every match with its place in code points (``end`` exclusive) and the text before it."""
    def place(found: Column) -> Column:
        step = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

        def add(state: Column, pair: Column) -> Column:
            start = state["at"] + F.char_length(pair["gap"])
            end = start + F.char_length(pair["value"])
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                            F.lower(F.right(pair["gap"], F.lit(CONTEXT))).alias("before"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span).cast(SPANS)).alias("spans"))

        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
        return F.when(F.size(found) > 0, F.aggregate(pairs, step, add, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    located = bound(matches, place)
    return F.when(F.contains(text, F.lit(needle)), located).otherwise(F.array().cast(SPANS)) if needle else located


def certain_spans(text: Column) -> Column:
    """The checked spans of the four fixed kinds, by kind and start. Null text has none."""
    text = F.coalesce(text, F.lit(""))

    def checked(kind: str) -> Column:
        needle, pattern, passes = PATTERNS[kind]
        return F.filter(_located(text, kind, needle, pattern), lambda s: passes(s["value"]))

    return F.concat(*map(checked, PATTERNS))


def _votes(span: Column) -> list[Column]:
    """1 for personal data, -1 against, 0 for no opinion: by shape, gazetteer and context."""
    value, before = F.lower(span["value"]), span["before"]
    shape = F.when(span["kind"].isin("email", "ip", "phone", "spelled_email"), 1).when(
        span["kind"].isin("card", "local_phone") & ~_digits(value).rlike(r"^(\d)\1+$"), 1).when(span["kind"] == "name", 0).otherwise(-1)
    known = F.when(value.rlike(r"\b(?:" + "|".join(GAZETTEER) + r")"), 1).otherwise(0)
    context = F.when(before.rlike(r"\b(?:" + "|".join(OTHER_WORDS) + r")\b"), -1).when(
        before.rlike(r"\b(?:" + "|".join(CONTEXT_WORDS) + r")\b"), 1).otherwise(0)
    return [shape, known, context]


def estimate_labelers(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each pattern of votes.

    ``patterns`` lists each pattern with its count, at most three to the power of
    the labelers. Expectation-maximisation alternates between these
    probabilities and each labeler's rate of every vote in both classes.
    """
    total = sum(n for _, n in patterns)
    chance = {v: 1 / (1 + math.exp(-1.5 * sum(v))) for v, _ in patterns}
    for _ in range(rounds):
        prior = (sum(n * chance[v] for v, n in patterns) + 1) / (total + 2)
        rates = {}
        for labeler in range(len(patterns[0][0]) if patterns else 0):
            for vote in (-1, 0, 1):
                yes = sum(n * chance[v] for v, n in patterns if v[labeler] == vote)
                no = sum(n * (1 - chance[v]) for v, n in patterns if v[labeler] == vote)
                rates[labeler, vote] = (yes + 1 + (vote > 0)) / (total * prior + 4), (no + 1 + (vote < 0)) / (total * (1 - prior) + 4)
        for v, _ in patterns:
            odds = math.log(prior / (1 - prior)) + sum(math.log(rates[k, x][0] / rates[k, x][1]) for k, x in enumerate(v))
            chance[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def _accepted(spans: DataFrame) -> DataFrame:
    """The proposed spans that the trained classifier takes for personal data."""
    names = ["shape", "known", "context"]
    voted = spans.select("*", *[v.cast("int").alias(n) for v, n in zip(_votes(F.col("span")), names, strict=True)])
    features = ["known", "context", "digits", "words", *[f"is_{k}" for k in KINDS]]
    value = F.col("span.value")
    described = voted.withColumn("digits", F.least(F.length(_digits(value)), F.lit(20)) / 20.0) \
                     .withColumn("words", F.least(F.size(F.split(value, " ")), F.lit(5)) / 5.0) \
                     .withColumns({f"is_{k}": (F.col("span.kind") == k).cast("double") for k in KINDS})
    # Votes and features take few values, so their counts say all there is to learn.
    counts = described.groupBy(*dict.fromkeys([*names, *features])).count()
    patterns = [(tuple(r[:3]), r[3]) for r in counts.groupBy(*names).agg(F.sum("count")).collect()]
    proposed = described.where(F.col("span.kind").isin(*PROPOSED))
    if not patterns or proposed.isEmpty():
        return proposed.where("false").select(*KEYS, "span")
    chance = spans.sparkSession.createDataFrame([(*v, p) for v, p in estimate_labelers(patterns).items()],
                                                "shape int, known int, context int, chance double")
    examples = counts.join(F.broadcast(chance), names).select("*", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("count") * F.col("chance")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("count") * (1 - F.col("chance"))).alias("weight")))).alias("e")) \
        .select(*features, "e.*")
    gather = VectorAssembler(inputCols=features, outputCol="features")
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(gather.transform(examples))
    return model.transform(gather.transform(proposed)).where(vector_to_array("probability")[1] >= 0.5).select(*KEYS, "span")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: ``doc_id``, ``base`` (certain spans), ``spans`` (all).

    A span has kind, start, end (code points, exclusive), value and the text before
    it. Accepted proposals never overlap a certain span. A null or empty text
    has no spans; repeated rows get equal results; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = saved(docs.select(
        *row_keys("doc_id", "text"), "doc_id", certain_spans(text).alias("base"),
        F.concat(*[_located(text, k, needle, p) for k, (needle, p) in PROPOSED.items()]).alias("proposed")), "personal-data")
    free = F.filter("proposed", lambda p: ~F.exists("base", lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"])))
    spans = found.dropDuplicates(KEYS).select(*KEYS, F.explode(F.concat("base", free)).alias("span"))
    more = _accepted(spans).groupBy(*KEYS).agg(F.sort_array(F.collect_list("span")).alias("more"))
    return found.join(more, KEYS, "left").select(
        "doc_id", "base", F.concat("base", F.coalesce("more", F.array().cast(SPANS))).alias("spans"), *KEYS)


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, as in ``[email]``; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(ordered, start, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(
            F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("["), s["kind"], F.lit("]")))))
        .otherwise(done["parts"]).alias("parts")),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count, digest and list of the personal data in every document."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = find_personal_data(read_table(spark, folder, "documents"))
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
