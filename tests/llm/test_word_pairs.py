"""Weights of neighbouring words: fitted as stated, joined wherever they are kept, and better with more text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from jarsight.llm import maxent, word_pairs


def test_fitted_weights_are_where_the_gradient_ends(monkeypatch):
    monkeypatch.setattr(word_pairs, "STEPS", 1000)
    rng = np.random.default_rng(41)
    classes = rng.integers(0, 3, 60)
    shares = rng.random(60)
    shares /= np.bincount(classes, shares)[classes]
    counts = Counter()
    for before in range(5):
        for word in rng.choice(60, 12, replace=False):
            times = int(rng.integers(2, 40))
            counts[before << word_pairs.WORD_BITS | int(word)] += times
            counts[before << word_pairs.WORD_BITS | word_pairs.CLASS_KEYS + int(classes[word])] += times + 3
    keys = np.array(sorted(counts))
    times = np.array([counts[key] for key in keys.tolist()])
    weight = dict(zip(keys.tolist(), word_pairs.fitted(keys, times, shares, classes)))
    for before in range(5):
        for kind in range(3):
            total = before << word_pairs.WORD_BITS | word_pairs.CLASS_KEYS + kind
            if total not in counts:
                continue
            chances = 0
            for word in np.flatnonzero(classes == kind).tolist():
                key = before << word_pairs.WORD_BITS | word
                chance = shares[word] * np.exp(weight.get(key, 0.0) + weight[total])
                chances += chance
                if key in counts:
                    assert counts[key] - counts[total] * chance == pytest.approx(word_pairs.PRIOR * weight[key], abs=0.01)
            assert chances == pytest.approx(1)


def phrases(rng, count):
    """Texts in which each word allows only three others to follow."""
    follows = {n: random.Random(n).sample(range(400), 3) for n in range(400)}
    texts = []
    for _ in range(count):
        word, found = rng.randrange(400), []
        for _ in range(40):
            found.append(f"w{word:03}e")
            word = rng.choice(follows[word])
        texts.append(" ".join(found))
    return texts


def test_more_text_teaches_more_context(make_docs):
    docs = make_docs(phrases(random.Random(43), 900) + [None, ""])
    held_out = docs.where("doc_id >= 800")
    few, many = (maxent.model_scores(held_out, docs.where(f"doc_id < {n}")).collect() for n in (100, 800))
    few_score, many_score = (sum(r["score"] for r in rows) for rows in (few, many))
    assert many_score > 0.85 * few_score  # log probabilities are negative
    assert many_score > 0.5 * sum(r["base_score"] for r in many)


def test_scores_do_not_depend_on_where_weights_are_kept(make_docs, monkeypatch):
    docs = make_docs([*phrases(random.Random(47), 200), None, "never seen", "W001e " * 500])
    expected = {r["doc_id"]: r["score"] for r in maxent.model_scores(docs, docs).collect()}
    monkeypatch.setattr(word_pairs, "COMMON_FEATURES", 50)  # all but a few frequent pairs are joined
    monkeypatch.setattr(word_pairs, "PART_BYTES", 10_000)
    found = {r["doc_id"]: r["score"] for r in maxent.model_scores(docs, docs).collect()}
    assert found == {doc_id: pytest.approx(score, abs=1e-3) for doc_id, score in expected.items()}
