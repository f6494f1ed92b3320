"""Licence scans against a plain version. All texts are made up for these tests; the notices are the library's own."""

import random
import re

from utxoflow.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def plain(text, share=license_scan.SHARE):
    w, places, quoted = words(text), [], {}
    for phrase, label in license_scan.PHRASES:
        parts = phrase.split()
        places += [(k, label) for k in range(len(w)) if w[k:k + len(parts)] == parts]
    for label, template in license_scan.TEMPLATES:
        t = words(template)
        size = next(n for n in license_scan.LENGTHS if len(t) <= n)
        for start in range(0, max(len(w) - size, 1), size):
            held = len(set(t) & set(w[start:start + 2 * size])) / len(set(t))
            if held >= share:
                quoted[label] = max(held, quoted.get(label, 0))
    starts = [k for k, _ in places]
    base = sorted({label for _, label in places})
    return (len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(base),
            ",".join(sorted({*base, *quoted})), 1.0 if places else round(max(quoted.values(), default=0.0), 9))


def notices():
    pick = random.Random(4)
    filler = ["stone", "river", "the", "of", "Öl", "license", "under", "copy", "software", "2", "version", "any"]
    for label, template in license_scan.TEMPLATES:
        for dropped in (0, 0.1, 0.2, 0.25):
            kept = [w for w in template.split() if pick.random() >= dropped]
            before, after = pick.choices(filler, k=pick.randint(0, 400)), pick.choices(filler, k=pick.randint(0, 300))
            yield " ".join([*before, *kept, *after])
            yield "\n * ".join([*before[:9], *kept]).upper()
    yield from (" ".join(pick.choices(filler, k=900)) for _ in range(20))


ROWS = [*enumerate(notices()), (900, None), (901, ""), (902, " \n.,"), (903, "license"), (None, "Under the MIT License"),
        (905, "cc-by-nc, CC by NC; under the mit license under THE MIT license"), (906, "under the mit licenses"),
        (907, "apache license\nversion 2.0 " * 3), (907, "apache license\nversion 2.0 " * 3), (908, "ſoftware İ K under the mıt license")]


def test_scan_matches_a_plain_version(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in ROWS], "doc_id long, text string, label int, word string, blocks string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted([(r.doc_id or -1, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, round(r.score, 9))
                  for r in license_scan.licenses_of_documents(spark, str(tmp_path)).collect()], key=repr)
    assert got == sorted([(i or -1, *plain(t)) for i, t in ROWS], key=repr)
    assert {"gpl", "bsd", "isc", "mpl-2", "mit", "apache-2", "creative-commons"} <= {label for r in got for label in r[6].split(",")}


def test_no_documents_and_no_templates(spark):
    docs = spark.createDataFrame([(1, "under the mit license")], "doc_id long, text string")
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0
    found = license_scan.scan_licenses(docs, templates=[("none", " .")]).first()
    assert [p.label for p in found.places] == ["mit"] and found.quoted == []
