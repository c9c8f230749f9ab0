"""Removal of byte strings that repeat across documents, by prefix-free parsing.

Texts are cut into phrases where a rolling hash triggers: of all seeds (strings
of ``SEED`` bytes) in a window of ``length`` bytes, the one with the least hash
is the window's trigger, and successive windows with the same trigger form a
phrase. As a trigger depends on its window alone, equal windows lie in phrases
with the same trigger wherever they stand. The work is dealt out by trigger:

1. Documents are packed into groups of some megabytes, stored once.
2. Each group reports its triggers. Phrases whose trigger stands in a single
   document can't repeat and go no further.
3. The other phrases meet by trigger. Equal ones become one entry of a
   dictionary that knows its first document, so repetitive text shrinks to its
   differences. The suffixes of the dictionary are sorted, which puts equal
   windows next to each other, and each window's first document follows.
4. Each group gets back where its windows repeat an earlier document.

A phrase carries the bytes that follow it up to the end of its last window, so
suffixes need no second lookup in the order of the parse. Triggers in very many
phrases are dealt out by whole windows instead, so that no task gets them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .tables import bucketed
from .text import MIX, utf8_texts

LENGTH = 50
SEED = 16
GROUP_BYTES = 4 << 20
GROUPS_IN_BUCKET = 16
COMMON_PHRASES = 20_000

STEP = 1 << 19
PLACE = np.uint64((1 << 20) - 1)
LOW = np.uint64(16)
HALF = np.uint64(32)


def seed_hashes(text: np.ndarray, size: int = SEED) -> np.ndarray:
    """Mixed Karp-Rabin hash of every ``size`` consecutive bytes; ``size`` is a power of two."""
    hashes, base, width = text.astype(np.uint64) + np.uint64(1), int(MIX), 1
    while width < size:
        hashes = hashes[:-width] * np.uint64(base) + hashes[width:]
        base, width = base * base % (1 << 64), 2 * width
    hashes ^= hashes >> HALF
    hashes *= MIX
    return hashes ^ (hashes >> HALF)


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def phrases(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of documents that lie one behind the other and end at ``ends``.

    Returns the first window of each, the one after its last, and its
    trigger's hash. Windows lie in one document. Long texts are read in steps,
    which may cut a phrase in two.
    """
    whole = np.ones(len(text), bool)
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
        whole[max(start, end - length + 1) : end] = False
    found = []
    for at in range(0, len(text) - length + 1, STEP):
        hashes = seed_hashes(text[at : at + STEP + length - 1])
        least = least_of((hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), length - SEED + 1)
        fits = whole[at : at + len(least)]
        place = np.where(fits, (least & PLACE).astype(np.int64), -1)
        first = np.flatnonzero(np.diff(place, prepend=-2))
        after = np.append(first[1:], len(place))
        real = place[first] >= 0
        first, after = first[real], after[real]
        found.append((first + at, after + at, hashes[place[first]]))
    empty = np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found))) if found else (empty, empty, empty.astype(np.uint64))


def _packed(group_bytes: int):
    """Documents as rows of (group, ids, ends, text), each with at most ``group_bytes`` or one longer text."""

    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def row():
            ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
            parts = (np.array(ids, np.int64).tobytes(), ends.tobytes(), b"".join(texts))
            columns = [pa.array([number], pa.int64()), *(pa.array([part], pa.binary()) for part in parts)]
            return pa.RecordBatch.from_arrays(columns, ["group", "ids", "ends", "text"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"])):
                if ids and size + len(text) > group_bytes:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if ids:
            yield row()

    return pack


def _opened(batches):
    """Each packed row as (group, ids, ends, text array, the list that was joined to it or None)."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, ends = (np.frombuffer(batch[name][row].as_py(), np.int64) for name in ("ids", "ends"))
            text = np.frombuffer(batch["text"][row].as_buffer(), np.uint8)
            joined = batch["found"][row].as_py() if "found" in batch.schema.names else None
            yield batch["group"][row].as_py(), ids, ends, text, joined


def _triggers(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct triggers of a group by part: their hashes, where each part starts, and how phrases map to them."""
    short = hashes >> LOW
    order = np.lexsort((short, short % np.uint64(parts)))
    new = np.append(True, np.diff(short[order]) != 0) if len(order) else np.empty(0, bool)
    distinct = short[order][new]
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(new) - 1
    part = (distinct % np.uint64(parts)).astype(np.int64)
    return distinct, part, np.flatnonzero(np.diff(part, prepend=-1)), inverse


def _report(length: int, parts: int):
    """Every group's triggers, as 48 bits of hash, 15 of the number of phrases and 1 for 'in several documents'."""

    def report(batches):
        for group, _, ends, text, _ in _opened(batches):
            first, _, hashes = phrases(text, ends, length)
            distinct, part, starts, inverse = _triggers(hashes, parts)
            doc = np.searchsorted(ends, first, side="right")
            low, high = np.full(len(distinct), len(ends)), np.zeros(len(distinct), np.int64)
            np.minimum.at(low, inverse, doc)
            np.maximum.at(high, inverse, doc)
            count = np.minimum(np.bincount(inverse, minlength=len(distinct)), (1 << 15) - 1).astype(np.uint64)
            entries = distinct << LOW | count << np.uint64(1) | (low < high)
            blocks = np.split(entries, starts[1:]) if len(starts) else []
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part[starts], pa.int64()),
                    pa.array(np.full(len(starts), group), pa.int64()),
                    pa.array([block.tobytes() for block in blocks], pa.binary()),
                ],
                ["part", "group", "entries"],
            )

    return report


def _compared(common: int):
    """Answer each group's triggers: whether they stand in several documents, and whether in over ``common`` phrases."""

    def compare(table: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(block.as_buffer(), np.uint64) for block in table["entries"]]
        entries = np.concatenate(blocks)
        _, inverse, groups = np.unique(entries >> LOW, return_inverse=True, return_counts=True)
        several = (groups > 1) | (np.bincount(inverse, (entries & np.uint64(1)).astype(float)) > 0)
        many = np.bincount(inverse, ((entries >> np.uint64(1)) & np.uint64((1 << 15) - 1)).astype(float)) > common
        ends = np.cumsum([len(block) for block in blocks])[:-1]
        answers = [np.split(flags[inverse], ends) for flags in (several, several & many)]
        packed = [[np.packbits(flags).tobytes() for flags in found] for found in answers]
        columns = [table["part"], table["group"], pa.array(packed[0], pa.binary()), pa.array(packed[1], pa.binary())]
        return pa.table(columns, ["part", "group", "several", "common"])

    return compare


def _flags(found: list[dict], part: np.ndarray, starts: np.ndarray, name: str) -> np.ndarray:
    """The answers to a group's triggers, in the order in which they were reported."""
    flags = np.zeros(len(part), bool)
    begins = dict(zip(part[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(part)])))
    for answer in found:
        start, end = begins[answer["part"]]
        flags[start:end] = np.unpackbits(np.frombuffer(answer[name], np.uint8), count=end - start)
    return flags


def _candidates(length: int, parts: int):
    """Phrases that may repeat, by part: their documents, first windows and texts, equal texts once for each group."""

    def candidates(batches):
        for group, ids, ends, text, found in _opened(batches):
            first, after, hashes = phrases(text, ends, length)
            _, part, starts, inverse = _triggers(hashes, parts)
            several, common = (_flags(found or [], part, starts, name)[inverse] for name in ("several", "common"))
            keep = several
            first, after, common, hashes = first[keep], after[keep], common[keep], hashes[keep]
            windows = (after - first)[common]
            single = np.arange(windows.sum()) + np.repeat(first[common] - np.cumsum(windows) + windows, windows)
            target = (hashes[~common] >> LOW) % np.uint64(parts)
            data = text.tobytes()
            by_window = (xxh3_64_intdigest(data[at : at + length]) % parts for at in single.tolist())
            target = np.append(target.astype(np.int64), np.fromiter(by_window, np.int64, len(single)))
            first = np.append(first[~common], single)
            after = np.append(after[~common], single + 1)
            order = np.argsort(target, kind="stable")
            target, first, after = target[order], first[order], after[order]
            docs = ids[np.searchsorted(ends, first, side="right")]
            cuts = np.flatnonzero(np.diff(target, prepend=-1)).tolist()
            rows = []
            for start, end in zip(cuts, [*cuts[1:], len(target)]):
                known: dict[bytes, int] = {}
                numbers = [
                    known.setdefault(data[a : b + length - 1], len(known))
                    for a, b in zip(first[start:end].tolist(), after[start:end].tolist())
                ]
                sizes = np.fromiter(map(len, known), np.uint8, len(known))
                arrays = (np.array(numbers, np.uint32), docs[start:end], first[start:end], sizes)
                rows.append([int(target[start]), group, *(array.tobytes() for array in arrays), b"".join(known)])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 5)],
                    ["part", "group", "numbers", "docs", "places", "sizes", "texts"],
                )

    return candidates


def same_windows(text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Sort the suffixes at ``places`` by their first ``length`` bytes and number them; equal ones share a number.

    Eight bytes are compared at a time, and only suffixes that still equal
    another one are sorted further.
    """
    padded = np.append(text, np.zeros(8, np.uint8))
    numbers = np.zeros(len(places), np.int64)
    open_ = np.arange(len(places))
    for depth in range(0, length, 8):
        at = places[open_] + min(depth, length - 8)
        word = np.zeros(len(at), np.uint64)
        for byte in range(8):
            word = word << np.uint64(8) | padded[at + byte]
        by_word = np.argsort(word, kind="stable") if depth == 0 else np.lexsort((word, numbers[open_]))
        word, group, open_ = word[by_word], numbers[open_][by_word], open_[by_word]
        new = np.append(True, (np.diff(word) != 0) | (np.diff(group) != 0)) if len(word) else np.empty(0, bool)
        # A number is the place of its first suffix in the order so far, so later splits never meet other numbers.
        starts = np.flatnonzero(new)
        block = np.flatnonzero(np.append(True, np.diff(group) != 0)) if len(word) else starts
        offset = starts - block[np.searchsorted(block, starts, side="right") - 1]
        sizes = np.diff(np.append(starts, len(word)))
        numbers[open_] = np.repeat(group[starts] + offset, sizes)
        open_ = open_[np.repeat(sizes > 1, sizes)]
    return numbers


def _repeats(length: int):
    """Tell each group which of its windows start in an earlier document too."""

    def repeats(table: pa.Table) -> pa.Table:
        known: dict[bytes, int] = {}
        numbers, docs = [], []
        for row in range(table.num_rows):
            data, ends = table["texts"][row].as_py(), np.cumsum(np.frombuffer(table["sizes"][row].as_py(), np.uint8), dtype=np.int64)
            ends = ends.tolist()
            own = [known.setdefault(data[a:b], len(known)) for a, b in zip([0, *ends], ends)]
            numbers.append(np.array(own, np.int64)[np.frombuffer(table["numbers"][row].as_py(), np.uint32)])
            docs.append(np.frombuffer(table["docs"][row].as_py(), np.int64))
        phrase, doc = np.concatenate(numbers), np.concatenate(docs)
        owner = np.full(len(known), np.iinfo(np.int64).max)
        np.minimum.at(owner, phrase, doc)

        sizes = np.fromiter(map(len, known), np.int64, len(known))
        windows = sizes - length + 1
        begins = np.cumsum(windows) - windows
        step = np.arange(windows.sum()) - np.repeat(begins, windows)
        text = np.frombuffer(b"".join(known), np.uint8)
        known.clear()
        same = same_windows(text, np.repeat(np.cumsum(sizes) - sizes, windows) + step, length)
        owners = np.repeat(owner, windows)
        least = np.full(len(same), np.iinfo(np.int64).max)
        np.minimum.at(least, same, owners)
        earlier = (least[same] < owners).astype(np.uint64) << step.astype(np.uint64)
        masks = np.bitwise_or.reduceat(earlier, begins) if len(begins) else earlier
        full = (np.uint64(1) << windows.astype(np.uint64)) - np.uint64(1)
        masks = np.where(doc > owner[phrase], full[phrase], masks[phrase])

        groups, places, found, start = [], [], [], 0
        for row, own in enumerate(numbers):
            mask = masks[start : start + len(own)]
            start += len(own)
            hit = mask > 0
            if hit.any():
                groups.append(table["group"][row].as_py())
                places.append(np.frombuffer(table["places"][row].as_py(), np.int64)[hit].tobytes())
                found.append(mask[hit].tobytes())
        kinds = (pa.int64(), pa.binary(), pa.binary())
        return pa.table([pa.array(*column) for column in zip((groups, places, found), kinds)], ["group", "places", "masks"])

    return repeats


def _cut(length: int):
    """Each document's bytes without those that a repeating window covers."""

    def cut(batches):
        for _, ids, ends, text, found in _opened(batches):
            change = np.zeros(len(text) + 1, np.int32)
            for answer in found or []:
                places, masks = np.frombuffer(answer["places"], np.int64), np.frombuffer(answer["masks"], np.uint64)
                for bit in range(length - SEED + 1):
                    at = places[(masks >> np.uint64(bit)) & np.uint64(1) > 0] + bit
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
            gone = np.cumsum(change[:-1], dtype=np.int32) > 0
            for part in range(0, len(ids), 500):
                rows = []
                for doc_id, start, end in zip(
                    ids[part : part + 500].tolist(), np.append(0, ends)[part : part + 500].tolist(), ends[part : part + 500].tolist()
                ):
                    covered = gone[start:end]
                    runs = int(np.count_nonzero(covered[1:] & ~covered[:-1])) + bool(len(covered) and covered[0])
                    rows.append([doc_id, text[start:end][~covered].tobytes(), end - start, int(covered.sum()), runs])
                kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return cut


def without_repeated_bytes(
    docs: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES, common: int = COMMON_PHRASES
) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string which also starts in an earlier document.

    Reads ``doc_id`` and ``text``, as UTF-8; a document is earlier if its
    doc_id is smaller. Strings are judged on the input and may overlap, so the
    order of removal doesn't matter. Returns one row per input row: doc_id,
    kept (the remaining bytes; a cut may fall within a character), n_bytes,
    n_removed and n_spans, the number of separate stretches removed. A null
    text is empty. Rows that repeat a doc_id count as one document, so neither
    is cut for the other. A row without doc_id stays whole, and others aren't
    cut for it. ``length`` is from 24 to 79.
    """
    if not SEED + 8 <= length <= SEED + 63:
        raise ValueError(f"length must be from {SEED + 8} to {SEED + 63}")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // group_bytes + 1
    packed = rows.where("doc_id is not null").mapInArrow(_packed(group_bytes), "group long, ids binary, ends binary, text binary")
    texts = bucketed(packed, "group", "packed-texts", least=parts // GROUPS_IN_BUCKET)

    reports = texts.mapInArrow(_report(length, parts), "part long, group long, entries binary")
    answers = reports.groupBy("part").applyInArrow(_compared(common), "part long, group long, several binary, common binary")
    answers = answers.groupBy("group").agg(F.collect_list(F.struct("part", "several", "common")).alias("found"))
    phrase_schema = "part long, group long, numbers binary, docs binary, places binary, sizes binary, texts binary"
    open_phrases = texts.join(answers, "group").mapInArrow(_candidates(length, parts), phrase_schema)
    repeats = open_phrases.groupBy("part").applyInArrow(_repeats(length), "group long, places binary, masks binary")
    repeats = repeats.groupBy("group").agg(F.collect_list(F.struct("places", "masks")).alias("found"))
    kept = texts.join(repeats, "group", "left").mapInArrow(_cut(length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    none = F.lit(0).cast("long")
    loose = rows.where("doc_id is null").select(
        "doc_id", text.alias("kept"), F.octet_length(text).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans")
    )
    return kept.union(loose)
