"""Personal data in texts: fixed patterns and a linear-chain conditional random field.

Patterns find e-mail addresses, IPv4 addresses, payment cards and international
phone numbers. The random field adds what is written in other ways, such as
national phone numbers and cards with unusual separators. It labels words by
their shape and their neighbours, is trained on a small labelled table and
decoded by the Viterbi algorithm over many sequences at once.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]

# The optional groups let a run that leads to no match be skipped as a whole, so long runs take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
NUMBER = re.compile(r"[0-9](?:[ ./_-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Texts made up for training, with the personal data in angle brackets. Numbers that mean something else are left plain.
EXAMPLES = """
call <phone:020 7946 0958> before noon
tel. <phone:(020) 7946 0018> or write
phone: <phone:555-010-4477>
mobile <phone:07700 900123> after six
fax <phone:0161 496 0000> and
telephone <phone:(555) 010-9921>, ask for
ring me on <phone:07700 900 461> please
tel <phone:030 23125 001> büro
téléphone <phone:01 99 00 12 34> le matin
teléfono <phone:910 050 123> por favor
phone <phone:555.010.2213> ext
call <phone:1-555-010-8876> now
card <card:4111.1111.1111.1111> expires
visa <card:4012/8888/8888/1881> on file
card no. <card:5555_5555_5555_4444> was charged
karte <card:4111.1111.1111.1111> gültig
paid 4111 items in 1111 boxes
in 1999 and 2004 the
the years 1914 1918 1939 1945 were
pages 120 - 145 of volume 12
order 020 7946 0958 shipped
invoice 4785380592391138 is due
part 555-010-4477 is out of stock
version 1.2.3 of 2024-01-05
at 10:30 on 12/05/2021
costs 1,299.00 or 1 500 000 in all
isbn 978-3-16-148410-0 was
room 101 floor 3
token 24be64439e3e49cf46b2d7c90f3602a3d0b907ff was
about 3.14159 or 2.71828
scores 12 15 22 31 40 55
@home and @work are tags
r2d2 and c3po
the 7th of 12 in 2020 was
row 1 | 2 | 3 | 4 | 5
see 10.1000/182 and 10.1000/183
call 3 people by 5
phone 4 of 7 tested
card 12 of 52 drawn
"""

FEATURE_ROWS = 1 << 13
LABELS = ["O"] + [f"{begin}-{kind}" for kind in KINDS for begin in "BI"]
MAX_EXAMPLES = 10_000
WORD = re.compile(r"\S+")
TRIGGER = re.compile(r"[0-9@]")
MARK = re.compile(r"<(\w+):([^>]*)>")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and NUMBER.fullmatch(text) is not None and luhn(digits)


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) that the fixed patterns find, in order."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    if TRIGGER.search(text):
        if "." in text:
            found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if m[1] and _is_ip(m[0])]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(m[0])]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _shape(word: str) -> str:
    """Digits as 9, ASCII letters as x and others as X; the rest stands for itself."""
    return re.sub(r"[^\W\d_]", "X", re.sub(r"[a-zA-Z]", "x", re.sub(r"[0-9]", "9", word[:40])))


def word_features(words: list[str], i: int) -> list[int]:
    """Rows of the weight table that speak for the label of word ``i``."""
    shape = _shape(words[i])
    before = words[i - 1].lower().strip(".,:;") if i else "^"
    earlier = words[i - 2].lower().strip(".,:;") if i > 1 else "^"
    after = words[i + 1] if i + 1 < len(words) else "$"
    near = [w if w.isalpha() else _shape(w) for w in (before, earlier)]
    cue = next((w.lower().strip(".,:;") for w in reversed(words[max(0, i - 4) : i]) if w[:1].isalpha()), "^")
    facts = [
        f"shape {shape}",
        f"runs {re.sub(r'(.)\\1+', r'\\1', shape)}",
        f"digits {min(20, shape.count('9'))}",
        f"before {near[0]}",
        f"earlier {near[1]}",
        f"after {_shape(after)[:12]}",
        f"cue {cue}",
        f"cue {cue} digits {shape.count('9') > 1}",
        f"card {_is_card(words[i].strip('.,;:'))}",
    ]
    return [crc32(fact.encode()) % FEATURE_ROWS for fact in facts]


FEATURES = 9


def examples_table(text: str = EXAMPLES) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Labelled rows (text, spans) from lines with marked personal data."""
    rows = []
    for line in text.strip().splitlines():
        plain, spans, at = "", [], 0
        for mark in MARK.finditer(line):
            plain += line[at : mark.start()]
            spans.append((len(plain), KINDS.index(mark[1]), len(plain) + len(mark[2])))
            plain += mark[2]
            at = mark.end()
        rows.append((plain + line[at:], spans))
    return rows


def _forward(scores, links, real):
    """Log sums over all label paths up to each word, for padded sequences (n, length, labels)."""
    sums = np.empty_like(scores)
    sums[:, 0] = scores[:, 0]
    for t in range(1, scores.shape[1]):
        step = np.logaddexp.reduce(sums[:, t - 1, :, None] + links, axis=1) + scores[:, t]
        sums[:, t] = np.where(real[:, t, None], step, sums[:, t - 1])
    return sums


def train_field(rows: list[tuple[str, list[tuple[int, int, int]]]], steps: int = 200, rate: float = 0.3):
    """Weights (features by labels, and label after label) from at most 10,000 labelled rows.

    Maximises the log likelihood with adaptive gradient steps.
    """
    if len(rows) > MAX_EXAMPLES:
        raise ValueError(f"the labelled table has over {MAX_EXAMPLES} rows")
    size, longest = len(LABELS), max(len(WORD.findall(text)) for text, _ in rows)
    facts = np.zeros((len(rows), longest, FEATURES), np.int64)
    gold = np.zeros((len(rows), longest), np.int64)
    real = np.zeros((len(rows), longest), bool)
    for n, (text, spans) in enumerate(rows):
        found = list(WORD.finditer(text))
        words = [m[0] for m in found]
        for i, word in enumerate(found):
            facts[n, i], real[n, i] = word_features(words, i), True
            for start, kind, end in spans:
                if word.start() < end and word.end() > start:
                    gold[n, i] = 1 + 2 * kind + (word.start() > start)
    weights, links = np.zeros((FEATURE_ROWS, size)), np.zeros((size, size))
    squares = np.full_like(weights, 1e-6), np.full_like(links, 1e-6)
    one = np.eye(size)
    both = real[:, 1:] & real[:, :-1]
    for _ in range(steps):
        scores = weights[facts].sum(axis=2)
        ahead = _forward(scores, links, real)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        behind = np.zeros_like(scores)
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(links + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0.0)
        change = (one[gold] - np.exp(ahead + behind - total[:, None, None])) * real[..., None]
        slope = -0.02 * weights
        np.add.at(slope, facts, np.broadcast_to(change[:, :, None, :], (*facts.shape, size)))
        pairs = ahead[:, :-1, :, None] + links + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        seen = one[gold[:, :-1]][..., None] * one[gold[:, 1:]][:, :, None, :]
        link_slope = ((seen - np.exp(np.minimum(pairs, 0))) * both[..., None, None]).sum(axis=(0, 1)) - 0.02 * links
        for values, slopes, past in ((weights, slope, squares[0]), (links, link_slope, squares[1])):
            past += slopes**2
            values += rate * slopes / np.sqrt(past)
    return weights.astype(np.float32), links.astype(np.float32)


def decode(sequences: list[np.ndarray], weights: np.ndarray, links: np.ndarray) -> list[np.ndarray]:
    """The most probable labels of each sequence of feature rows, by Viterbi over padded batches."""
    found: list[np.ndarray] = [np.empty(0, np.int64)] * len(sequences)
    order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
    start = 0
    while start < len(order):
        end = start + 1
        while end < len(order) and (end - start + 1) * len(sequences[order[end]]) <= 50_000:
            end += 1
        group = order[start:end]
        lengths = np.array([len(sequences[i]) for i in group])
        scores = np.zeros((len(group), lengths.max(), len(links)), np.float32)
        for n, i in enumerate(group):
            scores[n, : lengths[n]] = weights[sequences[i]].sum(axis=1)
        back = np.zeros(scores.shape, np.int8)
        best = scores[:, 0]
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + links
            back[:, t] = paths.argmax(axis=1)
            live = (t < lengths)[:, None]
            best = np.where(live, paths.max(axis=1) + scores[:, t], best)
        labels = np.zeros(scores.shape[:2], np.int64)
        rows, last = np.arange(len(group)), best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, -1, -1):
            inside = t < lengths
            labels[inside, t] = last[inside]
            last = np.where(inside, back[rows, t, last], last)
        for n, i in enumerate(group):
            found[i] = labels[n, : lengths[n]]
        start = end
    return found


def _candidates(text: str):
    """Runs of words with digits or @ that no pattern needs: (word matches, feature rows)."""
    at = 0
    for line in text.split("\n"):
        if TRIGGER.search(line):
            found = list(WORD.finditer(text, at, at + len(line)))
            words = [m[0] for m in found]
            run: list[int] = []
            for i in range(len(words) + 1):
                if i < len(words) and TRIGGER.search(words[i]):
                    run.append(i)
                elif run:
                    yield [found[k] for k in run], np.array([word_features(words, k) for k in run])
                    run = []
        at += len(line) + 1


def _plausible(kind: int, text: str) -> bool:
    if kind == 2:
        return _is_card(text)
    if kind == 3:
        return 7 <= len(_digits(text)) <= 15 and not re.search(r"[^0-9 ().+/-]", text)
    return kind == 0 and "@" in text.strip("@")


def added_spans(texts: list[str], taken: list[list[tuple[int, int, int]]], weights, links) -> list[list[tuple[int, int, int]]]:
    """Spans that the random field finds outside the ``taken`` ones of each text."""
    owners, runs, sequences = [], [], []
    for n, text in enumerate(texts):
        for words, facts in _candidates(text) if TRIGGER.search(text) else ():
            owners.append(n)
            runs.append(words)
            sequences.append(facts)
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for n, words, labels in zip(owners, runs, decode(sequences, weights, links)):
        i = 0
        while i < len(words):
            first, kind = i, (labels[i] - 1) // 2
            i += 1
            if not labels[first]:
                continue
            while i < len(words) and labels[i] == 2 * kind + 2:
                i += 1
            start, end = words[first].start(), words[i - 1].end()
            while start < end and not (texts[n][start].isalnum() or texts[n][start] in "+("):
                start += 1
            while end > start and not texts[n][end - 1].isalnum():
                end -= 1
            free = all(end <= a or start >= b for a, _, b in taken[n])
            if free and _plausible(kind, texts[n][start:end]):
                added[n].append((start, int(kind), end))
    return added


def _finder(docs: DataFrame, examples):
    """A function for tasks that finds all spans (start, kind, end, base) of a list of texts."""
    field = docs.sparkSession.sparkContext.broadcast(train_field(examples or examples_table()))

    def find(texts: list[str]) -> list[list[tuple[int, int, int, bool]]]:
        base = [pattern_spans(text) for text in texts]
        added = added_spans(texts, base, *field.value)
        return [sorted([(*s, True) for s in a] + [(*s, False) for s in b]) for a, b in zip(base, added)]

    return find


def private_spans(docs: DataFrame, examples: list[tuple[str, list[tuple[int, int, int]]]] | None = None) -> DataFrame:
    """Personal data in each whole text: (doc_id, spans array<struct<start, kind, end, base>>).

    There is one row per input row. Offsets count code points, with the end
    exclusive; ``kind`` is 0 e-mail, 1 IP address, 2 card, 3 phone; ``base``
    marks what the fixed patterns found. Spans are in order of start and kind.
    Null and empty texts have none.
    """
    finder = _finder(docs, examples)
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])

    def find(batches):
        for batch in batches:
            found = finder([text or "" for text in batch["text"].to_pylist()])
            rows = [[dict(zip(("start", "kind", "end", "base"), span)) for span in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(find, "doc_id long, spans array<struct<start: int, kind: int, end: int, base: boolean>>")


def redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each span, or group of overlapping spans, replaced by its first kind in angle brackets."""
    parts, at = [], 0
    for start, kind, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(docs: DataFrame, examples: list[tuple[str, list[tuple[int, int, int]]]] | None = None) -> DataFrame:
    """The rows of ``docs`` with their columns, and personal data in ``text`` replaced by its kind."""
    finder = _finder(docs, examples)

    def replace(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = finder([text or "" for text in texts])
            clean = [None if text is None else redact(text, spans) for text, spans in zip(texts, found)]
            place = batch.schema.get_field_index("text")
            columns = [pa.array(clean, pa.string()) if i == place else column for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(replace, docs.schema)
