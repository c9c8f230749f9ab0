"""Token counts under a unigram model, sharing work between words with common prefixes.

The best segmentation of a word follows from those of its prefixes: for every
end, the best piece that stops there plus the best score where it starts.
Distinct words are visited in sorted order, the depth-first order of their
trie, with the scores of the current branch on a stack, so the prefix that
several words share is scored once. Only the count at each word's end is kept.
"""

from __future__ import annotations

import math
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .text import text_groups, utf8_texts

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 300_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of the pieces in a sentencepiece vocabulary file.

    The file orders pieces by how early they were merged. Zipf's law turns the
    place in that order into a probability.
    """
    pieces = SentencePieceProcessor(model_file=model_file)
    plain = [
        pieces.id_to_piece(i)
        for i in range(pieces.get_piece_size())
        if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(plain, 1)}


class TokenCounter:
    """Counts the tokens of words; remembers the counts of words it has seen."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.counts: dict[bytes, int] = {}

    def step(self, word: str, end: int, scores: list[float], counts: list[int]) -> None:
        """Add the best score of ``word[:end]`` and its number of tokens to the stacks.

        A character that no piece covers takes one token per UTF-8 byte. Of
        equal scores, the one with fewer tokens wins.
        """
        size = len(word[end - 1].encode())
        best, count = scores[end - 1] + self.unknown, counts[end - 1] + size
        known = self.scores
        for start in range(max(0, end - self.longest), end):
            score = known.get(word[start:end])
            if score is not None:
                score += scores[start]
                if score > best or (score == best and counts[start] + 1 < count):
                    best, count = score, counts[start] + 1
        scores.append(best)
        counts.append(count)

    def learn(self, words: set[bytes]) -> None:
        """Count the tokens of the words that are not known yet."""
        if len(self.counts) > CACHED_WORDS:
            self.counts.clear()
        branch, scores, counts = "", [0.0], [0]
        for raw in sorted(word for word in words if word not in self.counts):
            word = WORD_START + raw.decode()
            shared = 0
            for a, b in zip(branch, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                self.step(word, end, scores, counts)
            branch = word
            self.counts[raw] = counts[-1]

    def count(self, texts: list[bytes]):
        """Yield the word and token count of each text; texts are handled in groups of a few megabytes."""
        for part in text_groups(texts):
            group = [text.split() for text in texts[part]]
            self.learn(set(chain.from_iterable(group)))
            for words in group:
                yield len(words), sum(map(self.counts.__getitem__, words))


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Words and tokens of each whole text: (doc_id, n_words, n_tokens), one row per input row.

    Each word is segmented with a mark for the white space before it. A null,
    empty or blank text has neither words nor tokens.
    """
    # A worker process keeps a broadcast value between its tasks, and so the words it has counted.
    shared = docs.sparkSession.sparkContext.broadcast({"scores": scores})

    def count(batches):
        if "counter" not in shared.value:
            shared.value["counter"] = TokenCounter(shared.value["scores"])
        for batch in batches:
            found = list(shared.value["counter"].count(utf8_texts(batch["text"])))
            columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(2)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
