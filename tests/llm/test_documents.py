"""Operators on whole documents against plain Python, with nulls, blanks, repeats and empty tables."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pytest

from jarsight.llm import licenses, line_rules, maxent, prefix_bpe, private_data, sentence_runs, shingle_join, slots, tiling, unigram
from jarsight.operators.components import components

ODD = [None, "", " \n\t ", "one", "x " * 3000, "é ß 中 <|endoftext|> İ", "a\x00b"]


def words(rng, n, vocabulary=2000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_components_match_a_search(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for link in links if link[0] != link[1] for n in link}
    assert found == {n: root(n) for n in linked}


def test_similar_documents_match_all_pairs(make_docs):
    rng = random.Random(5)
    base = words(rng, 120)
    texts = [" ".join(base)] * 3
    for _ in range(60):  # one large group of near copies, some of them linked only through others
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 40) + base[:30]) for _ in range(20)] + ["A b c", "a B  c", "a b"] + ODD
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    parent = list(range(len(texts)))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r[0]: (r[1], r[2]) for r in shingle_join.similar_documents(make_docs(texts)).collect()}
    assert found == {i: (len(sets[i]), root(i)) for i in range(len(texts))}
    kept = shingle_join.one_of_each(make_docs(texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({root(i) for i in range(len(texts))})


def test_template_pages_are_not_compared_with_each_other(make_docs, monkeypatch):
    """Pages that share 85 percent of their words are too different to link; nearly equal ones among them still do."""
    rng = random.Random(12)
    template = words(rng, 170, 10_000)
    compared = []
    real = shingle_join._open_pairs
    monkeypatch.setattr(shingle_join, "_open_pairs", lambda *args: compared.append(real(*args)) or compared[-1])
    for pages in (100, 200):
        texts = [" ".join(template + [f"p{page}x{n}" for n in range(30)]) for page in range(pages)]
        texts += [text.replace("x29", "y") for text in texts[:20]]
        found = {r["doc_id"]: r["component_id"] for r in shingle_join.similar_documents(make_docs(texts)).collect()}
        assert found == {i: i % pages if i >= pages else i for i in range(pages + 20)}
    assert [pairs.count() <= 40 for pairs in compared] == [True, True]


def test_one_of_several_equal_rows_stays(make_docs):
    text = "one two three four five six"
    docs = make_docs([(5, text), (5, text), (5, text), (7, text), (8, "other words here"), (8, "other words here"), (9, None), (9, None)])
    kept = sorted((r["doc_id"], r["text"]) for r in shingle_join.one_of_each(docs).where("text is not null").collect())
    assert kept == [(5, text), (8, "other words here")]


def test_encoding_equals_the_library(make_docs, word_tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_tokenizer)
    rng = random.Random(7)
    parts = ["a", "'s", "'LL", "É", "é", "Σ", "ß", "İ", "中", "​", "\x1c", " ", "²", "<|endoftext|>", "<|", "#", "12", "😀", " ", "the"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)]
    rows = prefix_bpe.encode_documents(make_docs(texts), word_tokenizer, decode=True)
    again = {r[0]: r[1] for r in prefix_bpe.decode_documents(rows, word_tokenizer).collect()}
    for row in rows.collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert list(row["ids"]) == ids
        assert row["decoded"] == again[row["doc_id"]] == library.decode(ids, skip_special_tokens=False)


def test_chunks_are_split_once_while_they_are_in_use(word_tokenizer, monkeypatch):
    from pathlib import Path

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_tokenizer)
    encoder = prefix_bpe.WordEncoder(Path(word_tokenizer).read_text(encoding="utf-8"))
    seen = []
    split = encoder.split
    monkeypatch.setattr(encoder, "split", lambda chunk: seen.append(chunk) or split(chunk))
    monkeypatch.setattr(prefix_bpe, "CACHED_CHUNKS", 6)
    monkeypatch.setattr(prefix_bpe, "CACHED_WORDS", 4)
    for text in ("the cat's unbelievable hat", "the hat, the internationalisation", "the internationalisation of 1234 hats", "the hats of É"):
        assert encoder.encode([text.encode(), b""])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert [seen.count(chunk) for chunk in (b"the", b"internationalisation", b"hats", b"of")] == [1, 1, 1, 1]


def test_token_counts_match_every_segmentation(make_docs):
    scores = {"▁": -3.0, "▁a": -1.5, "a": -2.0, "b": -2.0, "ab": -2.5, "▁ab": -4.1, "ba": -3.0, "bab": -3.1}
    unknown = min(scores.values()) - unigram.UNKNOWN_PENALTY

    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[1:])[0] + unknown, -best(word[1:])[1] - len(word[0].encode()))]
        for end in range(1, len(word) + 1):
            if word[:end] in scores:
                score, count = best(word[end:])
                options.append((score + scores[word[:end]], -count - 1))
        score, count = max((round(s, 9), c) for s, c in options)
        return score, -count

    texts = [None, "", "ab ba\nabab", "babab é a", "aaaa bbbb abba"]
    for row in unigram.token_counts(make_docs(texts), scores).collect():
        found = (texts[row["doc_id"]] or "").split()
        assert (row["n_words"], row["n_tokens"]) == (len(found), sum(best("▁" + word)[1] for word in found))


def test_tiles_cover_rearranged_items(make_docs, spark):
    rng = random.Random(11)
    item = words(rng, 40)
    moved = item[25:] + words(rng, 30) + item[:25]
    benchmark = spark.createDataFrame([(7, " ".join(item), 1), (8, "too short", 1), (9, None, 1)], "item_id long, text string, doc_id long")
    texts = [" ".join(words(rng, 50) + item).upper(), ", ".join(moved), " ".join(item[:12] + words(rng, 90)), " ".join(words(rng, 90)), *ODD]
    found = {r["doc_id"]: r for r in tiling.leaked_items(make_docs(texts), benchmark).collect()}
    assert set(found) == {0, 1} and found[1]["covered_words"] == 40 and len(found[1]["tiles"]) == 2
    assert {r["doc_id"] for r in tiling.without_leaks(make_docs(texts), benchmark).collect()} == set(range(2, len(texts)))


def test_repeated_seeds_still_lead_to_tiles(make_docs, spark):
    benchmark = spark.createDataFrame([(1, "la " * 30)], "item_id long, text string")
    assert tiling.leaked_items(make_docs(["la " * 40]), benchmark).count() == 1


def test_repeated_passages_stay_once(make_docs):
    rng = random.Random(13)

    def sentence(n):
        return " ".join(words(rng, n)).capitalize() + ". "

    passage = "".join(sentence(9) for _ in range(7))
    own = ["".join(sentence(8) for _ in range(6)) for _ in range(3)]
    texts = [own[0] + passage, own[1] + passage + own[2], passage + own[0][:0] + sentence(8) + passage, *ODD]
    found = {r["doc_id"]: r["text"] for r in sentence_runs.without_repeats(make_docs(texts)).collect()}
    assert found[0] == texts[0] and found[1] == own[1] + own[2]
    assert passage not in found[2] and len(found[2].split()) == 8
    assert [found[i] for i in range(3, len(texts))][:4] == ODD[:4]
    for text in filter(None, texts):
        assert "".join(sentence_runs.sentences(text)) == text


def test_quality_statistics_and_boilerplate(make_docs):
    rng = random.Random(17)
    menu = "home about contact products news careers press legal help and more of the same here"
    full = [" ".join(words(rng, 60, 10**6)) + "\n" + menu for _ in range(80)]
    thin = [f"{menu}\n{menu.upper()}\n" + " ".join(words(rng, 4, 10**6)) for _ in range(80)]
    copies = [" ".join([*full[0].split()[:-1], f"end{i}"]) + "\n" + " ".join(words(random.Random(1), 50, 10**6)) for i in range(200)]
    texts = full + thin + copies + ["a b c d e f g h " * 6, *ODD]
    found = {r["doc_id"]: r for r in line_rules.quality_verdicts(make_docs(texts)).collect()}
    assert all(found[i]["kept"] for i in range(80)) and not any(found[i]["kept"] for i in range(80, 160))
    assert all(found[i]["kept"] for i in range(160, 360))  # near copies are no boilerplate
    assert found[360]["n_repeat_words"] == 48 and found[360]["base_failed"]
    assert found[361]["n_words"] == 0 and not found[361]["kept"]
    rest = line_rules.without_rejected(make_docs(texts))
    assert {r["doc_id"] for r in rest.collect()} == {i for i, r in found.items() if r["kept"]}


def test_pages_that_are_mostly_template_are_rejected(make_docs):
    rng = random.Random(37)
    template = "\n".join(" ".join(words(rng, 10)) for _ in range(20))
    pages = [f"{template}\n{' '.join(words(rng, rng.randrange(20, 50)))}" for _ in range(400)]
    article = [words(rng, 12) for _ in range(15)]
    copies = []
    for _ in range(400):  # each has one word changed in one of its lines
        lines = [list(line) for line in article]
        lines[rng.randrange(15)][rng.randrange(12)] = f"changed{rng.randrange(10**6)}"
        copies.append("\n".join(map(" ".join, lines)))
    found = {r["doc_id"]: r for r in line_rules.quality_verdicts(make_docs(pages + copies)).collect()}
    assert all(found[i]["removed_words"] == 200 and not found[i]["kept"] for i in range(400) if found[i]["n_words"] < 250)
    assert all(found[i]["kept"] and not found[i]["removed_words"] for i in range(400, 800))


def test_model_beats_word_counts_on_held_out_texts(make_docs):
    rng = random.Random(19)
    languages = [[f"{a}{b}{end}" for a in "bcdfg" for b in "aeiou"] for end in ("tion", "eau", "keit")]
    texts = [" ".join(rng.choices(rng.choice(languages), k=40)) for _ in range(300)] + [None, "never seen"]
    docs = make_docs(texts)
    counts = Counter(word for text in texts[:200] for word in [*text.split(), None])
    total = sum(counts.values()) + len(counts) + 1
    scores = {r["doc_id"]: r for r in maxent.model_scores(docs, docs.where("doc_id < 200")).collect()}
    for i, text in enumerate(texts):
        tokens = [*(text or "").split(), None]
        assert scores[i]["n_tokens"] == len(tokens) and scores[i]["n_known"] == sum(t in counts for t in tokens)
        assert scores[i]["base_score"] == pytest.approx(sum(log10((counts[t] + 1) / total) for t in tokens))
    held_out = [scores[i] for i in range(200, 300)]
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)


def test_private_data_beyond_the_patterns(make_docs):
    rows = [
        "write to jo.do@mail.example.org or +44 20 7946 0958 from 10.0.0.1, card 4111 1111 1111 1111.",
        "please call 020 7946 0321 today",
        "order 4785380592391138 and 999.1.1.1 were 12 of 40 in 2019",
        *ODD,
    ]
    found = {r["doc_id"]: r["spans"] for r in private_data.private_spans(make_docs(rows)).collect()}
    assert [(s["kind"], s["base"]) for s in found[0]] == [(0, True), (3, True), (1, True), (2, True)]
    assert [(rows[1][s["start"] : s["end"]], s["kind"], s["base"]) for s in found[1]] == [("020 7946 0321", 3, False)]
    assert not any(found[i] for i in range(2, len(rows)))
    clean = {r["doc_id"]: r["text"] for r in private_data.redacted(make_docs(rows)).collect()}
    assert clean[0] == "write to <email> or <phone> from <ip>, card <card>." and clean[3] is None
    assert private_data.pattern_spans("9" * 200_000) == [] and private_data.pattern_spans("a" * 200_000 + "@") == []


def test_decoding_finds_the_best_path():
    rng = np.random.default_rng(23)
    weights, links = rng.normal(size=(50, 3)).astype(np.float32), rng.normal(size=(3, 3)).astype(np.float32)
    sequences = [rng.integers(0, 50, (n, 2)) for n in (1, 2, 4, 5, 5)]
    for sequence, labels in zip(sequences, private_data.decode(sequences, weights, links)):
        scores = weights[sequence].sum(axis=1)
        paths = np.array(np.meshgrid(*[range(3)] * len(sequence))).T.reshape(-1, len(sequence))
        values = [sum(scores[i, l] for i, l in enumerate(p)) + sum(links[a, b] for a, b in zip(p, p[1:])) for p in paths]
        assert list(labels) == list(paths[int(np.argmax(values))])


def test_license_notices_are_told_apart(make_docs):
    texts = [
        "text\nReleased under the MIT License.",
        "This project is licensed under the GNU General Public License, version 2.",
        "Licensed under CC BY-SA 4.0.",
        "He studied license law at MIT and held a licence to drive.",
        "Licensed under the Apache License, Version 1.1.",
        "Terms of this license follow.\nReleased under the MIT License.\nCopyright by the authors.",
        "notes\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation"
        "\nfiles (the \"Software\"), to deal in the Software without restriction, and permission\nto do more.\n\nNo license here.",
        *ODD,
    ]
    found = [(r["doc_id"], r["line"], r["license"]) for r in licenses.license_notices(make_docs(texts)).orderBy("doc_id").collect()]
    assert found == [(0, 1, "MIT"), (1, 0, "GPL-2.0-only"), (2, 0, "CC-BY-SA-4.0"), (5, 1, "MIT"), (6, 2, "MIT")]


def test_every_notice_of_a_line_is_found(make_docs):
    both = "Released under the MIT License. Licensed under CC BY 4.0."
    texts = [
        both,
        f"{'some words ' * 200}{both} {'more words ' * 30}Released under BSD 3-Clause License. {'last words ' * 200}",
        "Parts are released under the MIT\nLicense. Others are licensed under CC\nBY 4.0.",
        "Released under BSD 3-Clause. Released under the MIT License. Released under the MIT License.",
    ]
    found = {i: [] for i in range(len(texts))}
    for row in licenses.license_notices(make_docs(texts)).collect():
        found[row["doc_id"]].append(row["license"])
    assert found == {0: ["MIT", "CC-BY-4.0"], 1: ["MIT", "CC-BY-4.0", "BSD-3-Clause"], 2: ["MIT", "CC-BY-4.0"], 3: ["BSD-3-Clause", "MIT", "MIT"]}


def test_compression_chooses_the_notices(make_docs, monkeypatch):
    """Common notices are found, and none is once no notice saves enough."""
    texts = {
        "GPL-2.0-or-later": "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-SA-4.0": "licensed under the Creative Commons Attribution-ShareAlike 4.0 International License",
        "Apache-2.0": "This project is licensed under the Apache License 2.0",
        "MIT": "// SPDX-License-Identifier: MIT",
        "LGPL-2.1-or-later": "# SPDX-License-Identifier: LGPL-2.1-or-later",
    }
    texts["GPL-2.0-or-later"] = "This program is free software; you can redistribute it and/or modify it " + texts["GPL-2.0-or-later"]
    docs = make_docs(list(texts.values()))
    assert [r["license"] for r in licenses.license_notices(docs).orderBy("doc_id").collect()] == list(texts)
    matcher = licenses.NoticeMatcher(licenses.NOTICES)
    assert matcher.matches(texts["MIT"]) and len(matcher.candidates(texts["MIT"])) < len(licenses.NOTICES) / 2
    monkeypatch.setattr(matcher, "trained", [matcher.plain] * len(licenses.NOTICES))
    assert not any(matcher.matches(text) for text in texts.values())


def test_shards_have_near_equal_bytes_and_move_few_slots(spark, make_docs, scratch):
    rng = random.Random(29)
    docs = make_docs([*("x" * rng.randrange(1, 4000) for _ in range(600)), None, "", (None, "no id"), (None, "no id")])
    rows = slots.slotted(docs, 512)
    sizes = slots.slot_sizes(rows)
    path = f"{scratch}/slot-map"
    slots.save_map(slots.rebalanced(slots.first_map(spark, 4, 512), sizes, 4), path)
    before = slots.latest_map(spark, path)
    old = {r["virtual_slot"]: r["shard"] for r in before.collect()}
    found = slots.placed(rows, before).collect()
    loads = Counter()
    for row in found:
        loads[row["shard"]] += row["size"]
    assert len(found) == 604 and max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())
    for shard in range(4):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    for _ in range(2):  # a repeated job saves the same version again
        slots.save_map(slots.rebalanced(before, sizes, 5).where("version = 3"), path)
    after = slots.latest_map(spark, path).collect()
    assert {r["version"] for r in after} == {3} and len(after) == 512
    held = {r["virtual_slot"]: r["bytes"] for r in sizes.collect()}
    moved = sum(held.get(r["virtual_slot"], 0) for r in after if r["shard"] != old[r["virtual_slot"]])
    assert 0.15 * sum(loads.values()) < moved < 0.4 * sum(loads.values())


def test_empty_tables_give_empty_results(spark, make_docs, word_tokenizer):
    empty = make_docs(["x"]).where("doc_id < 0")
    benchmark = spark.createDataFrame([(1, "some words that nobody has")], "item_id long, text string")
    results = [
        shingle_join.similar_documents(empty),
        line_rules.quality_verdicts(empty),
        tiling.leaked_items(empty, benchmark),
        tiling.leaked_items(make_docs(["a b c d e f"]), benchmark.where("item_id < 0")),
        sentence_runs.without_repeats(empty),
        unigram.token_counts(empty, {"a": -1.0}),
        prefix_bpe.encode_documents(empty, word_tokenizer, decode=True),
        private_data.private_spans(empty),
        licenses.license_notices(empty),
        maxent.model_scores(empty, empty),
    ]
    assert [found.count() for found in results] == [0] * len(results)
    assert maxent.model_scores(make_docs(["a b"]), empty).collect()[0]["n_known"] == 0
