"""The text-corpus operators against plain versions, on small rows with odd ones among them.

All texts are made up for these tests.
"""

import hashlib
import itertools
import random
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from utxoflow.llm import (decontamination, near_duplicates, personal_data, repeated_passages, sharding,
                          subwords, toxicity, url_filter, vector_search, warc_derivatives)

SCHEMA = "doc_id long, text string, shard string, _extra int"
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (None, "no id here"), (904, "É çà 名前 🙂 ▁x")]


def words(seed, count):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(count)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("count", [1, 5, 100, 997])
def test_shards_are_even_gapless_and_reproducible(spark, count):
    rows = [(i, str(i)) for i in range(count)]
    first, again = (sharding.shuffle_into_shards(frame(spark, r), ["doc_id"], 7).select("doc_id", "shard", "slot").collect()
                    for r in (rows, rows[::-1]))
    assert sorted(first) == sorted(again)
    slots = {}
    for _, shard, slot in first:
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(k, [])) for k in range(7)]
    assert max(sizes) - min(sizes) <= 1


def test_sharding_keeps_repeated_rows_and_nulls(spark):
    rows = [*ODD, *ODD, (903, "one")]
    assert sharding.shuffle_into_shards(frame(spark, rows), ["doc_id", "text"], 3).count() == len(rows)
    assert sharding.shuffle_into_shards(frame(spark, rows).limit(0), ["doc_id"], 3).count() == 0


def shingle_sets(rows):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    return sets


def groups_of_all_pairs(sets):
    group = {i: i for i in sets if i is not None}
    links = [(a, b) for a, b in itertools.combinations(group, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    before = None
    while before != group:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_match_all_pairs(spark):
    base, rows = words(1, 150), list(ODD)
    for k in range(60):
        text = list(base)
        for place in random.Random(k).sample(range(150), k % 6):
            text[place] = f"new{k}x{place}"
        rows.append((k, " ".join(text).upper() if k % 9 == 0 else " ".join(text)))
    rows += [(100 + k, " ".join(words(50 + k, 80))) for k in range(20)] + [(200, rows[-1][1])]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, rows), 3, 85).collect()}
    sets = shingle_sets(rows)
    group = groups_of_all_pairs(sets)
    assert {i: got[i].component_id for i in group} == group
    assert {i: got[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
    assert got[None].component_id is None and got[None].kept


def form_letters(count):
    """Made-up letters on one form; every third takes over half of its own words from the one before."""
    form, rows, last = words(2, 250), [], []
    for k in range(count):
        own = [f"own{k}x{place}" for place in range(50)]
        if k % 3 == 2:
            own[:27] = last[:27]
        rows.append((k * 101 % count, " ".join([*form, *own])))
        last = own
    return rows


def edited_forms(count):
    """Made-up copies of one form that is not among them, each with words replaced at four places of its own."""
    form, rows = words(2, 150), []
    for k in range(count):
        text = list(form)
        for place in random.Random(k).sample(range(0, 150, 5), 4):
            text[place] = f"new{k % 90}x{place}"
        rows.append((k, " ".join(text)))
    return rows


@pytest.mark.parametrize("rows", [form_letters(300), edited_forms(300)], ids=["letters", "edited"])
def test_large_families_without_a_central_text_match_all_pairs(spark, monkeypatch, rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 70)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame(spark, rows), 3, 85).collect()}
    expected = groups_of_all_pairs(shingle_sets(rows))
    assert 10 < len(set(expected.values())) < len(rows)
    assert got == expected


def test_neighbours_have_the_longest_common_prefixes(spark):
    paths = {1: 0x0101, 2: 0x0102, 3: 0x0201, 4: 0x0202, 5: 0x0202}
    rows = [(7, below, i) for i, below in paths.items()] + [(8, 0, 5), (8, 0, 1), (9, 0, 2)]
    near = near_duplicates.deepest_neighbours(
        spark.createDataFrame(rows, "region long, below long, doc_id long").coalesce(1)).collect()
    assert {(1, 2), (3, 4), (4, 5), (1, 5)} <= set(near) <= {(1, 2), (2, 3), (3, 4), (4, 5), (1, 5)}


def test_texts_that_share_an_id_are_judged_each_on_its_own(spark):
    one, two, three, four = (" ".join(words(20 + k, 60)) for k in range(4))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, four), (3, four), (None, one), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, one), (2, two), (3, three), (3, four), (None, None)], key=str)


def test_contamination_matches_every_window(spark):
    item, short = words(3, 25), words(4, 4)
    bench = [(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")]
    rows = [*ODD, (1, " ".join([*words(5, 30), *item[5:16], *words(6, 9)])), (2, "x, " + "; ".join(short).upper() + "!"),
            (3, " ".join([*item[:9], "other", *item[10:19]])), (4, " ".join(item)), (4, " ".join(item))]
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.find_contamination(
        frame(spark, rows), spark.createDataFrame(bench, "item_id long, text string")).collect()}
    assert got[1] == (50, 11, ["1"])
    assert got[2] == (5, 4, ["2"])
    assert got[3] == (19, 0, []) and got[4] == (25, 25, ["1"]) and got[900] == (0, 0, [])


def test_repeated_passages_match_every_window(spark):
    shared = words(8, 70)
    rows = [*ODD, (1, " ".join([*words(9, 20), *shared])), (2, " ".join([*shared[3:60], *words(10, 80)])),
            (3, " ".join(shared[:49])), (4, " ".join([*words(9, 20), *shared])), (5, " ".join(shared + shared))]
    seen, expected = {}, {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        w = (text or "").encode().split()
        own = [tuple(w[k:k + 50]) for k in range(len(w) - 49)]
        gone = {p for k, x in enumerate(own) if seen.get(x, i) < i for p in range(k, k + 50)}
        for x in own:
            seen.setdefault(x, i)
        expected[i] = (len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in
           repeated_passages.remove_repeated_passages(frame(spark, rows)).collect()}
    assert {i: got[i] for i in expected} == expected
    assert got[None][1] == 0


def test_personal_data_is_found_and_masked(spark):
    text = "É mail a.b@c.example.org, ip 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (555) 010-9999"
    rows = [*ODD, (1, text), (1, text), (2, "a" * 50_000), (3, "1" * 50_000), (4, "a@b.c%d@e.f")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, rows)).select(
        "doc_id", "base", F.size("spans").alias("n")).collect()}
    assert [(s.kind, s.value) for s in got[1].base] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(text[s.start:s.end] == s.value for s in got[1].base)
    assert [s.value for s in got[4].base] == ["a@b.c", "%d@e.f"]
    assert got[2].n == got[3].n == got[900].n == 0
    masked = frame(spark, [(1, text)]).select(personal_data.mask(F.col("text"), personal_data.certain_spans(F.col("text")))).first()[0]
    assert masked == "É mail [email], ip 10.0.0.256 or [ip]; card [card] not 4111 1111 1111 1112, [phone]"


def test_labeler_estimates_trust_those_that_agree():
    chance = personal_data.estimate_labelers([((1, 1, 0), 50), ((-1, -1, 0), 50), ((1, 1, 1), 20), ((-1, -1, -1), 20)])
    assert chance[1, 1, 1] > 0.9 and chance[-1, -1, -1] < 0.1


def test_severity_tells_held_out_documents_apart(spark):
    pick, rows = random.Random(2), []
    for i in range(600):
        text = words(i, 40)
        if i % 3 == 0:
            text[pick.randrange(40)] = pick.choice(["vile", "foul", "nasty"])
        rows.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(400)] + [(None, 1, 1), (5000, 1, None)],
                                   "doc_id long, quality int, toxic int")
    docs = frame(spark, rows + ODD)
    severity = dict(toxicity.score_severity(docs, toxicity.fit_from_labels(docs, labels)).select("doc_id", "severity").collect())
    right = np.mean([(severity[i] >= toxicity.REJECT_FROM) == (i % 3 == 0) for i in range(400, 600)])
    assert right > 0.97 and severity[900] == severity[901] == 0
    assert (toxicity.fit([], np.array([], int)).severity(np.array([0.0])) < 0.01).all()


def test_urls_follow_rules_then_the_model(spark):
    urls = ["https://WWW.Example.com/en/1", "http://a.example.com/en/1", "http://x.net/es/2?q", "http://x.com", None, "junk",
            "http://blog.casino-win.example.org/a", "http://library.example.org/books"]
    model = url_filter.train(url_filter.labelled_urls(spark))
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        spark.createDataFrame([(u, "old") for u in urls], "url string, host string"), model).collect()}
    assert got[urls[0]] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[urls[1]][2:] == ("example.com/en/", "block") and got[urls[2]][2:] == ("net/es/", "block")
    assert got[urls[3]][:3] == ("x.com", "", None) and got[None][:3] == got["junk"][:3] == ("", "", None)
    assert got[urls[6]][3] == "block" and got[urls[7]][3] == "allow"


def test_unseen_sites_are_told_apart(spark):
    # Made-up sites; none of their names is among the labelled addresses.
    bad = ["vegas-casino", "casino-palace", "poker-stars-bonus", "pills-discount", "viagra-shop", "quick-loans", "payday-cash",
           "xxx-videos", "adult-chat", "lottery-prize", "jackpot-city", "seo-links", "casino-win", "cheap-pills", "spam-farm"]
    good = ["aquarium", "city-hall", "gallery", "chess-club", "physics", "cooking", "botany", "cinema", "newspaper", "cycling",
            "architecture", "village-school"]
    trained = {part for url in url_filter.BLOCKED_URLS + url_filter.ALLOWED_URLS for part in url.split("/")[2].split(".")}
    assert not trained & {*bad, *good}
    urls = [(f"http://{name}.test/en/{k}", name in bad) for k, name in enumerate(bad + good)]
    judged = url_filter.judge_urls(spark.createDataFrame(urls, "url string, bad boolean"),
                                   url_filter.train(url_filter.labelled_urls(spark)), rules=()).collect()
    wrong = [r.host for r in judged if (r.verdict == "block") != r.bad]
    assert len(wrong) <= len(urls) // 10, wrong


def brute_segmentations(vocabulary, word):
    if not word:
        return [(0.0, [])]
    found = []
    for end in range(1, len(word) + 1):
        known = vocabulary.pieces.get(word[:end])
        if known or end == 1:
            score = known[1] if known else vocabulary.as_bytes
            found += [(score + s, vocabulary._ids(word[:end]) + ids) for s, ids in brute_segmentations(vocabulary, word[end:])]
    return sorted(found, key=lambda x: -x[0])


def test_segmentations_match_all_and_decode(spark):
    vocabulary = subwords.Vocabulary(subwords.default_model())
    vocabulary._merge_order = None  # as of a model that has probabilities
    for word in (" therein", " abc", "名x", " a"):
        every = brute_segmentations(vocabulary, word)
        assert [s for s, _ in vocabulary.search(word, 4)] == [s for s, _ in every[:4]]
        _, best, loss = vocabulary.best(word)
        assert best == every[0][0] and (len(every) == 1 or best - loss == every[1][0])
    _, best, others = vocabulary.encode("the rain, there", 3)
    assert np.allclose([best, *(s for s, _ in others)], [s for s, _ in brute_segmentations(vocabulary, " the rain, there")[:3]])
    docs = frame(spark, [*ODD, (1, "  two  blanks\r\n\x00"), (2, "ab" * 20_000)])
    coded = subwords.encode_documents(docs)
    assert coded.where("not restored").count() == 0
    assert dict(subwords.decode_documents(coded).collect())[904] == ODD[-1][1]


def test_ids_are_those_of_the_original_encoder():
    original = sentencepiece.SentencePieceProcessor(model_file=subwords.default_model())
    vocabulary = subwords.Vocabulary(subwords.default_model())
    pick = random.Random(8)
    parts = ["the", "The", " ", " ", "\n", "ing", "tion", "aaaa", "==", "=", "000", "1", "é", "名前", "🙂", ".", ",", "'s", "sch", "zz", "_", "\t"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(2000)]
    texts += ["a" * n for n in range(1, 70)] + ["ab" * 5000, "=" * 333, " " * 50, "The quick brown fox doesn't jump.", "", None]
    for text in texts:
        assert np.frombuffer(vocabulary.encode(text)[0], np.int32).tolist() == original.encode(text or ""), text


def test_forgotten_words_are_coded_alike(spark):
    docs = frame(spark, [*ODD, *((k, " ".join(words(k, 30))) for k in range(20))])
    kept, forgotten = (subwords.encode_documents(docs, keep_words=keep).toPandas() for keep in (True, False))
    assert kept.astype(str).sort_values(["doc_id", "ids"]).equals(forgotten.astype(str).sort_values(["doc_id", "ids"]))


def test_runners_up_follow_the_merged_segmentation():
    vocabulary = subwords.Vocabulary(subwords.default_model())
    ranked = [(0.0, [])]
    for word in (" therein", " abc"):
        own, score, _ = vocabulary.best(word)
        every = brute_segmentations(vocabulary, word)
        own = np.frombuffer(own, np.int32).tolist()
        options = [(score, own)] + [(score - 1 - every[0][0] + s, ids) for s, ids in every if ids != own]
        ranked = sorted(((a + b, x + y) for a, x in ranked for b, y in options), key=lambda x: -x[0])
    ids, best, others = vocabulary.encode("therein abc", 4)
    ids = np.frombuffer(ids, np.int32).tolist()
    assert ids == ranked[0][1] and np.allclose([best, *(s for s, _ in others)], [s for s, _ in ranked[:4]])
    for _, changes in others:
        changed = list(ids)
        for start, end, other in reversed(changes):
            changed[start:end] = other
        assert vocabulary.decode(changed) == "therein abc" and changed != ids


def test_vector_search_finds_what_brute_force_finds(spark):
    points = np.random.default_rng(1).normal(size=(1500, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000 + k, points[0].tolist()) for k in range(30)]
    odd = [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] * 16), (3150, [None] * 16), (3200, [1.0]), (None, [1.0] * 16)]
    got = vector_search.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found[0] == [2000, 2001, 2002, 2003, 2004] and found[2000] == [0, 2001, 2002, 2003, 2004]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    right = [len(set(found[q]) & set([i for i in np.argsort(-(unit @ unit[q])) if i != q][:5])) for q in range(50, 1500, 50)]
    assert np.mean(right) / 5 >= 0.9 and not {3050, 3100, 3150} & set(found)


def test_a_vector_of_another_length_does_not_displace_the_others(spark):
    points = np.random.default_rng(2).normal(size=(40, 8)).tolist()
    ids = spark.range(40).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    rows = [(i, [1.0, 2.0] if i in ids[:2] else points[i]) for i in ids]
    got = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect()
    near = {i: {r.vec_id for r in got if r.query_id == i} for i in ids}
    assert near[ids[0]] == {ids[1]} and near[ids[1]] == {ids[0]}
    assert all(len(near[i]) == 5 and not near[i] & set(ids[:2]) for i in ids[2:])


def test_derived_records_link_back_and_form_a_warc(spark, tmp_path):
    page = "<html><head><title>t</title></head><body><script>x='</p>'</script><p>Caf&eacute; &amp; tea<p>two</body></html>"
    rows = [("<urn:a>", "http://a/", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\n", page), (None, None, None, None, None)]
    records = warc_derivatives.derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, http_headers string, body string"))
    got = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert got["<urn:a>", "conversion"].content == "Café & tea\ntwo" and got[None, "conversion"].content == ""
    assert "source-http-Server: s\r\n" in got["<urn:a>", "metadata"].content
    assert got["<urn:a>", "metadata"].source_digest == "sha256:" + hashlib.sha256(page.encode()).hexdigest()
    warc_derivatives.write_warc(records.coalesce(1), str(tmp_path / "out"))
    data, seen = next((tmp_path / "out").glob("part-*")).read_bytes(), 0
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert data[size:size + 4] == b"\r\n\r\n"
        data, seen = data[size + 4:], seen + 1
    assert seen == 4


@pytest.mark.parametrize("page, text", [
    ("<HEAD><title>t</title><body>a<p class='x'>b", "a\nb"), ("<header>top</header>x", "top\nx"), ("a<script>b", "a"),
    ("a<!-- b", "a"), ("1 < 2 <b>and</b> 3 > 2", "1 < 2 and 3 > 2"), ("a <a <p>b", "a b"), ("<pre>a</pre><param>b", "a\nb")])
def test_plain_text_of_odd_pages(page, text):
    assert warc_derivatives.plain_text(page) == text


@pytest.mark.parametrize("piece", ["<script ", "<!-- ", "<p ", "</script ", "<head ", "</head ", "<b", "<", "&amp"])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    warc_derivatives.plain_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5


def test_a_stated_digest_is_kept(spark):
    rows = [("<urn:a>", "sha1:MADEUP", "x"), ("<urn:b>", None, "x")]
    responses = spark.createDataFrame(rows, "record_id string, payload_digest string, body string").selectExpr(
        "*", "'http://a/' target_uri", "'2026-01-01T00:00:00Z' date", "'HTTP/1.1 200 OK' http_headers")
    got = {r.refers_to: r for r in warc_derivatives.derive_records(responses).where("record_type = 'metadata'").collect()}
    assert got["<urn:a>"].source_digest == "sha1:MADEUP" and "source-payload-digest: sha1:MADEUP" in got["<urn:a>"].content
    assert got["<urn:b>"].source_digest == "sha256:" + hashlib.sha256(b"x").hexdigest()
