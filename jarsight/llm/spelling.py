"""Groups of words that differ by one letter, with the likely right spelling of each.

Two words one edit apart agree before and behind the edit. So the shorter one's
length is cut in half, and words meet in a block if they agree in one half and
in all that the other half doesn't cover. Blocks with very many words are cut
again until each is small, or until only one place is left to differ.

Within a task, the words of many blocks form one sorted list. It is searched
for all words at once: a row of the edit matrix is worked out once for each
prefix that neighbours in the list share, only the cells near the diagonal are
kept, and a range of the list is skipped as soon as its shared prefix is more
than one edit away from the word.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .text import text_groups, utf8_texts

LETTERS = 7
OCCURRENCES = 2
RATIO = 10
MOST_IN_BLOCK = 1000
TASK_ROWS = 50_000
WORDS_AT_ONCE = 5000
KEPT_WORDS = 300_000
KEPT_BYTES = 1 << 26


def _counted(letters: int):
    """Words of texts and how often they occur, summed up within a task as far as memory allows."""
    long_word = re.compile(f"[a-zÀ-ÿ]{{{letters},}}")

    def rows(counts):
        words = list(counts)
        for start in range(0, len(words), 10_000):
            part = words[start : start + 10_000]
            columns = [pa.array(part, pa.string()), pa.array([counts[word] for word in part], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    def counted(batches):
        counts, size = Counter(), 0
        for batch in batches:
            texts = utf8_texts(batch["text"])
            for part in text_groups(texts):
                text = b"\n".join(texts[part]).lower()  # on bytes, this changes A to Z only
                counts.update(long_word.findall(text.decode()))
                size += len(text)
                if size > KEPT_BYTES or len(counts) > KEPT_WORDS:
                    yield from rows(counts)
                    counts, size = Counter(), 0
        yield from rows(counts)

    return counted


def word_counts(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """Words of at least ``letters`` letters that occur at least ``occurrences`` times in all texts: (word, n).

    A word is a longest run of Latin letters (A to Z and U+00C0 to U+00FF), of
    which A to Z are lower-cased. Null texts have none.
    """
    words = docs.select("text").mapInArrow(_counted(letters), "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def _search(codes: np.ndarray, begins: np.ndarray, sizes: np.ndarray, shared: np.ndarray, blocks: np.ndarray, asked: np.ndarray):
    """Pairs (word asked for, word of its block exactly one edit away) in a sorted list of words.

    ``shared`` is the number of letters that each word has in common with the
    one before it, or -1 if that is in another block. The list is searched
    letter by letter. A state is a word that is asked for, a range of the list
    with a common prefix, and the edits between that prefix and the word's
    prefixes that are one letter shorter, equally long and one letter longer.
    """
    count, far = len(sizes), 2
    first = np.searchsorted(blocks, blocks[asked], side="left")
    after = np.searchsorted(blocks, blocks[asked], side="right")
    state = (asked, first, after, np.full(len(asked), far), np.zeros(len(asked), np.int64), np.ones(len(asked), np.int64))
    found, depth = [], 0
    splits = np.flatnonzero(shared <= 0)
    while len(state[0]):
        word, low, high, shorter, equal, longer = state
        # Words that end here come first in their range.
        ends = sizes[low] == depth
        over = sizes[word] - depth
        edits = np.select([over == -1, over == 0, over == 1], [shorter, equal, longer], far)
        hit = np.flatnonzero(ends & (edits == 1))
        if len(hit):
            found.append((word[hit], low[hit]))
        low = low + ends
        # Each range splits where neighbours share no more than the letters so far.
        begin, end = np.searchsorted(splits, low, side="right"), np.searchsorted(splits, high, side="left")
        parts = np.where(low < high, end - begin + 1, 0)
        source = np.repeat(np.arange(len(word)), parts)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        cut = np.append(splits, count)
        start = np.where(number == 0, low[source], cut[np.minimum(begin[source] + number - 1, len(splits))])
        stop = np.where(number == parts[source] - 1, high[source], cut[np.minimum(begin[source] + number, len(splits))])
        word = word[source]
        letter = codes[begins[start] + depth]

        def differs(at, word=word, letter=letter):
            inside = (at >= 0) & (at < sizes[word])
            return np.where(inside, codes[begins[word] + np.where(inside, at, 0)] != letter, far)

        shorter, equal, longer = shorter[source], equal[source], longer[source]
        new_shorter = np.minimum(shorter + differs(depth - 1), equal + 1)
        new_equal = np.minimum(np.minimum(equal + differs(depth), longer + 1), new_shorter + 1)
        new_longer = np.minimum(longer + differs(depth + 1), new_equal + 1)
        keep = np.minimum(np.minimum(new_shorter, new_equal), new_longer) < far
        state = tuple(column[keep] for column in (word, start, stop, new_shorter, new_equal, new_longer))
        depth += 1
        splits = np.flatnonzero(shared <= depth)
    return found


def _neighbours(table: pa.Table) -> pa.Table:
    """All pairs of words one edit apart that meet in a block, as (word, n, near, near_n)."""
    order = table.select(["block", "middle"]).append_column("row", pa.array(range(table.num_rows), pa.int64()))
    order = order.sort_by([("block", "ascending"), ("middle", "ascending")])
    middles, row = order["middle"].to_pylist(), order["row"].to_numpy()
    blocks = order["block"].to_numpy()
    sizes = np.fromiter(map(len, middles), np.int64, len(middles))
    begins = np.cumsum(sizes) - sizes
    codes = np.append(np.frombuffer("".join(middles).encode("utf-32-le"), np.uint32), np.uint32(0))
    shared = np.zeros(len(sizes), np.int64)
    alike = np.append(False, blocks[1:] == blocks[:-1])
    depth = 0
    while alike.any():
        at = np.flatnonzero(alike)
        fits = (sizes[at] > depth) & (sizes[at - 1] > depth)
        at = at[fits]
        at = at[codes[begins[at] + depth] == codes[begins[at - 1] + depth]]
        shared[at] += 1
        alike = np.zeros(len(sizes), bool)
        alike[at] = True
        depth += 1
    shared[np.append(True, blocks[1:] != blocks[:-1])] = -1
    asked = np.flatnonzero(table["asks"].to_numpy()[row])
    pairs = []
    for start in range(0, len(asked), WORDS_AT_ONCE):
        pairs += _search(codes, begins, sizes, shared, blocks, asked[start : start + WORDS_AT_ONCE])
    left, right = (row[np.concatenate([pair[side] for pair in pairs] or [np.empty(0, np.int64)])] for side in (0, 1))
    words, counts = table["word"], table["n"]
    columns = [words.take(pa.array(left)), counts.take(pa.array(left)), words.take(pa.array(right)), counts.take(pa.array(right))]
    return pa.table(columns, ["word", "n", "near", "near_n"])


def _blocks(words: DataFrame) -> DataFrame:
    """The words by block: what they share is in the block's key, and ``middle`` is where they may differ.

    ``short`` is the length of the shorter word of a pair, and ``low`` and
    ``high`` bound the part of it that an edit may touch.
    """
    before = F.substring("word", F.lit(1), F.col("low"))
    behind = F.substring("word", F.col("low") + F.length("middle") + 1, F.length("word"))
    middle = F.substring("word", F.col("low") + 1, F.length("word") - F.col("short") + F.col("high") - F.col("low"))
    rows = words.withColumn("middle", middle)
    return rows.withColumn("block", F.xxhash64("short", "low", "high", before, F.lit("\n"), behind))


def _halved(words: DataFrame) -> DataFrame:
    """Each row twice, for an edit in the first and in the second half of what may differ."""
    half = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    parts = F.array(F.struct(F.col("low"), half.alias("high")), F.struct(half.alias("low"), F.col("high")))
    return words.select("word", "n", "short", F.inline(parts))


def near_words(words: DataFrame, most: int = MOST_IN_BLOCK) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter: (word, n, near, near_n), both ways round."""
    length = F.length("word")
    open_ = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short"))
    open_ = _halved(open_.select("word", "n", "short", F.lit(0).alias("low"), F.col("short").alias("high")))
    found = None
    while True:
        rows = _blocks(open_)
        sizes = rows.groupBy("block").agg(
            F.count("*").alias("size"), F.bool_or(F.length("word") == F.col("short")).alias("asked"), F.max(F.col("high") - F.col("low")).alias("open")
        )
        sizes = stored(sizes.where("size > 1 and asked"), "word-blocks")
        crowded = (F.col("size") > most) & (F.col("open") > 1)
        ready = rows.join(sizes.where(~crowded).select("block"), "block")
        found = ready if found is None else found.unionByName(ready)
        sizes = sizes.where(crowded)
        if sizes.isEmpty():
            break
        open_ = stored(_halved(rows.join(sizes.select("block"), "block").select("word", "n", "short", "low", "high")), "crowded-blocks")
    found = stored(found.select("block", "middle", "word", "n", (F.length("word") == F.col("short")).alias("asks")), "open-blocks")
    tasks = found.count() // TASK_ROWS + 1
    found = found.withColumn("task", F.pmod("block", F.lit(tasks)))
    pairs = found.groupBy("task").applyInArrow(_neighbours, "word string, n long, near string, near_n long")
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.union(back).distinct().where(F.levenshtein("word", "near", 1) == 1)


def spelling_variants(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES, ratio: int = RATIO) -> DataFrame:
    """Every word of the texts with the much more common spelling that it is probably a variant of.

    ``word_counts`` says what counts as a word. Two words are near if they
    differ by one inserted, deleted or replaced letter. A word's form is its
    most frequent near word, or the first of several in order of code points,
    if that occurs at least ``ratio`` times as often; otherwise it has none.
    Returns word, form, root (the end of the chain of forms, or the word
    itself), n (occurrences), n_near (near words) and form_n (the form's
    occurrences). Repeated texts count each time.
    """
    words = stored(word_counts(docs, letters, occurrences), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = stored(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "near-words")
    form_n = -F.col("best.less")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form_n >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n"))).alias("chosen"),
    )
    found = stored(found.select("word", "n", "n_near", "chosen.form", "chosen.form_n"), "word-forms")

    # Occurrences grow tenfold with each form, so chains are short, and each round doubles the way covered.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    found = found.join(roots.select("word", "root"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
