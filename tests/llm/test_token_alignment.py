"""Token alignment against a plain version. All texts are made up for these tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from utxoflow.llm import token_alignment


def plain(rows):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))
    plain_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain_bytes} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain_bytes)))}
    found, count = [], Counter()
    for doc, text in rows:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
        names = [pieces.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names, strict=True)]
        if not (b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()):
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if a_ends[i] - len(a_bytes[i]) < b_ends[j] and b_ends[j] - len(b_bytes[j]) < a_ends[i]]
        start, groups = 0, []
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end)
                                   for ids, ends in ((a, a_ends), (b, b_ends))))
            start = end
        count.update(links)
        found.append((doc, len(a), len(b), groups, links))
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    return sorted([(doc, n_a, n_b, len(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", ";".join(groups))
                   for doc, n_a, n_b, groups, links in found], key=repr)


def made():
    pick = random.Random(5)
    marks = ["the ", "token", "izer", " ", "\n\n", "é", "名前", "🙂", "1234567", "'ll", "Straße", "\t", "<s>", "<|endoftext|>", "é", ".", "_x", "\x00"]
    return [(k, "".join(pick.choices(marks, k=pick.randint(1, 90)))) for k in range(150)]


ODD = [(900, None), (901, ""), (902, " "), (903, "▁ has a mark that stands for a blank"), (None, "no id"), (905, "twice"), (905, "twice"),
       (906, "   two  blanks "), (907, "x" * 3000), (908, " " * 6000 + "far")]


@pytest.mark.parametrize("chunk", [300, token_alignment.CHUNK])
def test_alignment_equals_a_plain_version(spark, monkeypatch, chunk):
    rows = made() + ODD
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, chunk int, pairs string").repartition(3)
    # The value travels to the workers with the function, whose module they load anew.
    monkeypatch.setattr(token_alignment, "CHUNK", chunk)
    assert sorted(map(tuple, token_alignment.align_documents(docs, keep_groups=True).collect()), key=repr) == plain(rows)
    assert token_alignment.align_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 7, 64, 5000])
def test_pieces_give_the_same_merge(piece):
    pick = random.Random(piece)
    a, b = (np.array(sorted({*pick.sample(range(1, 3000), count), 3000}), np.int32) for count in (1500, 700))
    at_a, at_b, closes = token_alignment.merged_ends(a, b, piece)
    i = j = 0
    for got in zip(at_a.tolist(), at_b.tolist(), closes.tolist(), strict=True):
        first = i < len(a) and a[i] <= b[j]
        assert got == (i, j, not first and bool(a[i - 1] == b[j]))
        i, j = i + first, j + (not first)
    assert (i, j) == (len(a), len(b))
