"""License scans by conditional compression.

A text that repeats a license notice compresses to almost nothing when the
notice is the compressor's dictionary. Lines that speak of licensing are
compressed with every known notice. Notices that save a good part of what they
take up themselves are candidates, and are confirmed or refused by the exact
differences in wording. A notice may be wrapped over several lines.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices by SPDX identifier: the usual short statements and the operative opening of longer texts.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
]
# The Free Software Foundation's header and Creative Commons' long names, by license.
LATER = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License"}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives"}
NOTICES += [(f"{name}-{number}-or-later", LATER.format(GNU[name], number.removesuffix(".0"))) for name, number in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))]
NOTICES += [(f"CC-{name}-4.0", f"Licensed under a Creative Commons {text} 4.0 International License.") for name, text in CREATIVE_COMMONS.items()]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in NOTICES)]

CUE = re.compile(r"licen[cs]|copyright|redistribut|permission|public domain|\bCC0|\bCC BY", re.IGNORECASE)
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
AROUND = 400
ENOUGH = 0.3
# Words that don't change which license a notice names.
FILLER = frozenset("a an and are as at by file in is it of on project program released software the this to under work code licensed license distributed available".split())


def blocks(line: str) -> list[str]:
    """The line, or for a long one the surroundings of each of its cues."""
    if len(line) <= 2 * AROUND:
        return [line] if CUE.search(line) else []
    spans: list[list[int]] = []
    for cue in CUE.finditer(line):
        if spans and cue.start() - AROUND <= spans[-1][1]:
            spans[-1][1] = cue.end() + AROUND
        else:
            spans.append([max(0, cue.start() - AROUND), cue.end() + AROUND])
    return [line[start:end] for start, end in spans]


def places(notice: list[str], words: list[str]) -> list[tuple[int, int, list[str]]]:
    """Where ``words`` hold the notice, as (start, end, differing words).

    At most a third as many words as the notice has may be missing from it or
    added inside, and only filler words. Places may overlap.
    """
    size, found = len(notice), []
    # By number of notice words passed: differences, start (negative, as later is better), missing and added words.
    reached: dict[int, tuple[int, int, tuple[str, ...], tuple[str, ...]]] = {}

    def offer(states, passed, state):
        if 3 * state[0] <= size and (passed not in states or state < states[passed]):
            states[passed] = state

    for place in range(len(words) + 1):
        offer(reached, 0, (0, -place, (), ()))
        for passed in range(size):
            if passed in reached and notice[passed] in FILLER:
                differences, start, missing, added = reached[passed]
                offer(reached, passed + 1, (differences + 1, start, (*missing, notice[passed]), added))
        if size in reached:
            _, start, missing, added = reached.pop(size)
            found.append((-start, place, [*missing, *added]))
        following: dict[int, tuple[int, int, tuple[str, ...], tuple[str, ...]]] = {}
        for word in words[place : place + 1]:
            for passed, (differences, start, missing, added) in reached.items():
                if notice[passed] == word:
                    offer(following, passed + 1, (differences, start, missing, added))
                if passed and word in FILLER:
                    offer(following, passed, (differences + 1, start, missing, (*added, word)))
        reached = following
    return found


class NoticeMatcher:
    """Finds the notices that a line repeats."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.notices = [(name, WORD.findall(text.lower())) for name, text in notices]
        self.needed = [frozenset(notice) - FILLER for _, notice in self.notices]
        self.plain = zstandard.ZstdCompressor(level=3)
        self.trained, self.weights = [], []
        for _, text in notices:
            self.weights.append(len(self.plain.compress(text.lower().encode())) - len(self.plain.compress(b"")))
            raw = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.trained.append(zstandard.ZstdCompressor(level=3, dict_data=raw))

    def candidates(self, line: str) -> list[tuple[float, int]]:
        """Notices that make the line compress much better, with the share of its size that each saves, largest first.

        A notice must save at least ``ENOUGH`` of its own compressed size, which
        doesn't depend on what else the line holds.
        """
        data = line.lower().encode()
        alone = len(self.plain.compress(data))
        saved = [alone - len(with_notice.compress(data)) for with_notice in self.trained]
        ranked = [(size / alone, i) for i, size in enumerate(saved) if size >= ENOUGH * self.weights[i]]
        return sorted(ranked, key=lambda share: (-share[0], share[1]))

    def matches(self, line: str) -> list[tuple[str, float, list[str]]]:
        """(license, saved share, differing words) of every notice whose wording the line keeps, in order.

        A notice must stand in the line in order. At most a third of its words
        may be missing or added inside, and only filler words; what the line
        says around the notice doesn't matter. Of notices that overlap, the
        best one counts.
        """
        words = WORD.findall(line.lower())
        confirmed = []
        for saved, i in self.candidates(line):
            if self.needed[i].issubset(words):
                name, notice = self.notices[i]
                confirmed += [(len(differing), -saved, name, start, end, differing) for start, end, differing in places(notice, words)]
        chosen: list[tuple[int, int, str, float, list[str]]] = []
        for _, saved, name, start, end, differing in sorted(confirmed):
            if all(end <= other[0] or other[1] <= start for other in chosen):
                chosen.append((start, end, name, -saved, differing))
        return [(name, saved, differing) for _, _, name, saved, differing in sorted(chosen)]


def notices_in(matcher: NoticeMatcher, text: str) -> list[tuple[int, str, float, list[str]]]:
    """Notices in a text as (line, license, saved share, differing words).

    A line that speaks of licensing but repeats no notice by itself is matched
    once more with its neighbours, up to the next blank line or notice.
    """
    lines = text.split("\n") if CUE.search(text) else []
    found = {n: [match for part in parts for match in matcher.matches(part)] for n, line in enumerate(lines) if (parts := blocks(line))}

    def joins(number: int) -> bool:
        return 0 <= number < len(lines) and bool(lines[number].strip()) and not found.get(number)

    wrapped: dict[str, int] = {}
    for number in [n for n, matches in found.items() if not matches and len(lines[n]) <= 2 * AROUND]:
        parts, last = [lines[number - 1][-AROUND:]] if joins(number - 1) else [], number
        parts.append(lines[number])
        while joins(last + 1) and sum(map(len, parts)) + len(lines[last + 1]) <= 3 * AROUND:
            last += 1
            parts.append(lines[last])
        matches = matcher.matches(" ".join(parts)) if len(parts) > 1 else []
        found[number] = [match for match in matches if wrapped.get(match[0], -1) < number]
        wrapped |= {match[0]: last for match in found[number]}
    return [(number, *match) for number, matches in sorted(found.items()) for match in matches]


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """License notices in documents: (doc_id, line, license, saved, differences).

    One row per notice that a line repeats; ``line`` counts from 0. A notice
    wrapped over several lines has the row of the first line that speaks of
    licensing. ``saved`` is the share of the compressed size that the notice
    saves, and ``differences`` lists the filler words in which they differ.
    Null and empty texts have no notices.
    """
    known = NOTICES if notices is None else notices

    def scan(batches):
        matcher = NoticeMatcher(known)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                rows += [(doc, *found) for found in notices_in(matcher, text or "")]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string())]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "license", "saved", "differences"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, "doc_id long, line long, license string, saved double, differences array<string>")
