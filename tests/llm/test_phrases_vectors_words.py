"""Repeated byte strings, hard negatives and spelling variants against plain Python. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from jarsight.llm import hard_negatives, phrase_dedup, spelling
from jarsight.llm.jobs import run_remove_repeated_bytes

VECTORS = "vec_id long, embedding array<float>, label int, block long, score string"


def without_repeats(rows, length=50):
    """(doc_id, kept bytes, bytes, removed bytes, removed stretches) of each row, by comparing all strings."""
    owner = {}
    for doc_id, text in rows:
        for at in range(len(text) - length + 1):
            window = text[at : at + length]
            owner[window] = min(owner.get(window, doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if owner[text[at : at + length]] < doc_id:
                gone[at : at + length] = b"\1" * length
        kept = bytes(byte for byte, cut in zip(text, gone) if not cut)
        found.append((doc_id, kept, len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split())))
    return sorted(found)


@pytest.fixture(scope="module")
def repetitive():
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choice(["alpha", "bêta", "gamma", "delta", "中文", "e"]) + str(rng.randrange(40)) for _ in range(n))

    shared, long_ = [prose(12) for _ in range(6)], prose(400)
    texts = [prose(20) + rng.choice(shared) + prose(rng.randrange(15)) + rng.choice(shared) for _ in range(60)]
    texts += [long_, long_, long_[7:300] + "x" + long_[301:], "a" * 700, "a" * 49, "a" * 50, "ab" * 300, "", None, "short"]
    rows = [(doc_id * 3 % 71, text) for doc_id, text in enumerate(texts)]
    return rows + rows[:2]  # two rows come twice


@pytest.mark.parametrize("group_bytes, common", [(phrase_dedup.GROUP_BYTES, phrase_dedup.COMMON_PHRASES), (3000, 4)])
def test_repeated_bytes_match_all_strings(make_docs, repetitive, group_bytes, common):
    """Also with many small groups, and with common phrases dealt out by window."""
    found = phrase_dedup.without_repeated_bytes(make_docs(repetitive), group_bytes=group_bytes, common=common)
    got = sorted((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found.collect())
    assert got == without_repeats([(doc_id, (text or "").encode()) for doc_id, text in repetitive])


def test_repeated_bytes_without_number_and_in_long_texts(make_docs):
    text = "".join(random.Random(2).choices("abcdefgh ", k=2 * phrase_dedup.STEP + 1000))
    docs = make_docs([(None, text), (5, text), (7, "new " + text[-60:]), (None, None)])
    found = phrase_dedup.without_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans")
    assert Counter(map(tuple, found.collect())) == Counter(
        [(None, len(text), 0, 0), (5, len(text), 0, 0), (7, 64, 60, 1), (None, 0, 0, 0)]
    )
    assert phrase_dedup.without_repeated_bytes(make_docs([]).where("doc_id > 0")).collect() == []


def test_repeated_bytes_job(spark, make_docs, repetitive, scratch):
    make_docs(repetitive).write.parquet(f"{scratch}/repetitive/documents.parquet")
    got = sorted(map(tuple, run_remove_repeated_bytes(spark, f"{scratch}/repetitive").collect()))
    want = without_repeats([(doc_id, (text or "").encode()) for doc_id, text in repetitive])
    assert got == [(doc_id, size, cut, runs, hashlib.sha256(kept).hexdigest()) for doc_id, kept, size, cut, runs in want]


def test_exact_scores():
    rng = np.random.default_rng(1)
    for size, most in ((1, 1), (64, 200), (300, 1 << 20)):
        left, right = (rng.integers(-most, most + 1, (9, size)) for _ in range(2))
        primes = hard_negatives.moduli(size, size * most * most)
        got = hard_negatives.exact_scores(hard_negatives.residues(left, primes), hard_negatives.residues(right, primes), primes)
        assert (got == left @ right.T).all()


def negatives_of(rows, every):
    sound = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        sound[vec_id] = min(sound.get(vec_id, whole), whole)
    found = []
    for anchor in (vec_id for vec_id in sound if vec_id % every == 0):
        label, vector = sound[anchor]
        score = {other: sum(a * b for a, b in zip(vector, sound[other][1])) for other in sound}
        ranked = sorted(sound, key=lambda other: (-score[other], other))
        for positive in [other for other in ranked if sound[other][0] == label and other != anchor][:5]:
            limit = score[positive]
            fits = [other for other in ranked if sound[other][0] != label and 30 * limit <= 100 * score[other] <= 90 * limit]
            found += [(anchor, positive, rank, other, limit, score[other]) for rank, other in enumerate(fits[:10], 1)]
    return sorted(found)


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 64)
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0.1, 0.3) for _ in range(6)], rng.randrange(3)) for i in range(300)]
    rows += [(i, rows[20][1], i % 3) for i in range(300, 360)]  # many equal vectors, so many ties
    rows += [(400, None, 1), (401, [1.0, None], 1), (402, [float("nan")] * 6, 1), (403, [float("inf")] * 6, 1), (404, [0.5] * 6, None)]
    rows += [(405, [0.5, -0.25], 1), (406, [], 2), rows[10], (11, [0.3] * 6, 2), (None, [0.1] * 6, 1), (420, [1000.0] * 6, 0)]
    table = spark.createDataFrame([(*row, 0, "x") for row in rows], VECTORS)
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, anchors="vec_id % 20 = 0").collect()))
    assert got == negatives_of(rows, 20) and got
    assert hard_negatives.hard_negatives(table.where("vec_id < 0")).collect() == []


def variants_of(texts):
    counts = Counter()
    for text in texts:
        run = ""
        for letter in (text or "") + " ":
            if letter.isascii() and letter.isalpha():
                run += letter.lower()
            elif "À" <= letter <= "ÿ":
                run += letter
            else:
                counts[run] += len(run) >= 7
                run = ""
    counts = {word: n for word, n in counts.items() if n >= 2}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    found, forms = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[other], other) for other in counts if near(word, other))
        if others and -others[0][0] >= 10 * n:
            forms[word] = others[0][1]
        found[word] = (n, len(others))
    rows = []
    for word, (n, n_near) in found.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.append((word, forms.get(word), root, n, n_near, counts.get(forms.get(word))))
    return sorted(rows, key=lambda row: row[0])


@pytest.mark.parametrize("most", [spelling.MOST_IN_BLOCK, 3])
def test_spelling_variants_match_all_pairs(make_docs, monkeypatch, most):
    """Also when blocks are cut until they hold few words."""
    monkeypatch.setattr(spelling.near_words, "__defaults__", (most,))
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdeé", k=rng.randrange(7, 12))) for _ in range(40)] + ["aaaaaaa", "ÀÉabcde", "z" * 3000]
    texts = [None, "", "short x", "aaaaaaaa aaaaaaaa aaaaaab aaaaaab", ("z" * 2999 + " ") * 300, "×÷×÷×÷× ×÷×÷×÷×"]
    for word in base:
        at = rng.randrange(len(word))
        wrong = [word[:at] + word[at + 1 :], word[:at] + "q" + word[at:], word[:at] + "q" + word[at + 1 :]]
        texts.append(" ".join([word.capitalize()] * rng.choice([2, 30, 300]) + wrong * rng.randrange(1, 4)))
    texts += texts[-2:]
    got = sorted(map(tuple, spelling.spelling_variants(make_docs(texts)).collect()), key=lambda row: row[0])
    assert got == variants_of(texts)
    assert any(row[1] for row in got)
    assert spelling.spelling_variants(make_docs([None, ""])).collect() == []
