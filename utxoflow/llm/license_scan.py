"""Find licence texts in documents by an exact set-similarity join.

A template is the set of a known notice's words. A text block has it where it
holds at least ``SHARE`` of them. Words are ordered by how many documents have
them, rarest first. A block with enough of a template's words then has one of
the first few, so the join meets on these alone; lengths and places in the order
rule out most of the rest before whole sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoflow.llm.decontamination import ascii_lower
from utxoflow.llm.tables import bound, read_table, row_keys, saved

SHARE = 0.8
# A template is looked for in blocks of twice the next larger of these lengths, so that no cut splits it.
LENGTHS = (16, 64, 256)
KEYS = ["_key1", "_key2"]
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence outright, and its label.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]

# Wording of well-known notices. Licences that differ by single words share a label.
TEMPLATES = [
    ("gpl", "This work is licensed under the GNU General Public License, version"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version."),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution International License."),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
              "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
            "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
            "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
            "provided with the distribution."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                 "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                 "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                 "CONDITIONS OF ANY KIND, either express or implied."),
]


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased.

    Splitting is many times faster on long texts than extracting every match.
    """
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def template_words(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> list[tuple[str, int, list[str]]]:
    """Label, length in words and distinct words of every template that has any."""
    rows = spark.createDataFrame(list(templates), "label string, text string").select("label", words(F.col("text")).alias("w"))
    return [(r.label, len(r.w), sorted(set(r.w))) for r in rows.collect() if r.w]


def document_counts(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many documents each word of the templates occurs."""
    held = docs.select(F.explode(F.array_intersect(_strings(vocabulary), words(F.col("text")))).alias("word"))
    return dict(held.groupBy("word").count().collect())


def _phrase_places(w: Column, phrase: str, label: str) -> Column:
    """The label and first word of each place where the phrase's words stand in a row."""
    parts = phrase.split()
    last = F.size(w) - len(parts)
    found = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                     lambda i: reduce(Column.__and__, (F.get(w, i + n) == part for n, part in enumerate(parts))))
    return F.transform(F.when(reduce(Column.__and__, (F.array_contains(w, part) for part in reversed(parts))), found).otherwise(
        F.array().cast("array<int>")), lambda i: F.struct(F.lit(label).alias("label"), i.alias("start")))


def _blocks(w: Column, vocabularies: dict[int, list[str]]) -> Column:
    """Overlapping blocks of every length, each as the template words it holds, rarest first."""
    def of(length: int, vocabulary: list[str]) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - length - 1, F.lit(0)), F.lit(length)),
            lambda start: F.struct(F.lit(length).alias("length"), F.array_intersect(
                _strings(vocabulary), F.slice(w, start + 1, F.lit(2 * length))).alias("held")))

    return F.concat(*[of(*v) for v in vocabularies.items()])


def scan_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  templates: Sequence[tuple[str, str]] = TEMPLATES, share: float = SHARE) -> DataFrame:
    """Licences named or quoted in every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``phrases`` and
    ``templates`` are short lists kept in the plan, at most some thousand words; a template
    has at most 256. Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z lower-cased. Null and empty texts have none. Repeated rows
    get equal results.

    Returns ``doc_id``, ``n_words``, ``places`` (label and first word of every phrase
    found, in no order), ``quoted`` (templates found: label and the largest share
    of its words in one block) and the keys of the row's content.
    """
    known = template_words(docs.sparkSession, templates)
    if any(length > LENGTHS[-1] for _, length, _ in known):
        raise ValueError(f"a template has more than {LENGTHS[-1]} words")
    counts = document_counts(docs, sorted({word for *_, held in known for word in held}))
    index, vocabularies = [], {}
    for number, (label, length, held) in enumerate(known):
        size = next(n for n in LENGTHS if length <= n)
        held = sorted(held, key=lambda word: (counts.get(word, 0), word))
        vocabularies.setdefault(size, set()).update(held)
        least = math.ceil(share * len(held) - 1e-9)
        index += [(size, held[place], number, label, held, place, least) for place in range(len(held) - least + 1)]
    vocabularies = {n: sorted(v, key=lambda word: (counts.get(word, 0), word)) for n, v in vocabularies.items()}
    first_words = sorted({row[1] for row in index})

    def survey(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.concat(F.array().cast("array<struct<label:string,start:int>>"), *[
                _phrase_places(w, phrase, label) for phrase, label in phrases]).alias("places"),
            F.when(F.arrays_overlap(w, _strings(first_words)), _blocks(w, vocabularies)).alias("blocks")
            if index else F.lit(None).cast("array<struct<length:int,held:array<string>>>").alias("blocks"))

    seen = saved(docs.select("doc_id", *row_keys("doc_id", "text"), bound(words(F.col("text")), survey).alias("s"))
                 .select("doc_id", *KEYS, "s.*"), "license-survey")
    prefixes = docs.sparkSession.createDataFrame(
        index, "length int, word string, template int, label string, wanted array<string>, place int, least int")
    blocks = seen.select(*KEYS, F.explode("blocks").alias("b")).select(*KEYS, "b.*")
    met = (blocks.select("*", F.posexplode("held").alias("at", "word"))
           .join(F.broadcast(prefixes), ["length", "word"])
           .where(F.size("held") >= F.col("least"))
           .where(F.least(F.size("wanted") - F.col("place"), F.size("held") - F.col("at")) >= F.col("least"))
           # Only at the first word that both have is that bound exact; this also leaves one row a pair.
           .where(~F.arrays_overlap(F.slice("held", F.lit(1), F.col("at")), F.slice("wanted", F.lit(1), F.col("place"))))
           .withColumn("common", F.size(F.array_intersect("held", "wanted"))).where("common >= least"))
    quoted = met.groupBy(*KEYS, "label").agg(F.max(F.col("common") / F.size("wanted")).alias("share")) \
                .groupBy(*KEYS).agg(F.collect_list(F.struct("label", "share")).alias("quoted"))
    return seen.join(quoted, KEYS, "left").select(
        "doc_id", "n_words", "places",
        F.coalesce("quoted", F.array().cast("array<struct<label:string,share:double>>")).alias("quoted"), *KEYS)


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes, and how surely.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of phrases
    that name a licence. ``labels`` adds the licences whose wording is quoted. ``score`` is
    1 for a phrase, else the best share of a template's words, else 0.
    """
    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts, named = F.col("places.start"), F.col("places.label")
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, F.col("quoted.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("quoted.share"), F.lit(0.0))).alias("score"))
