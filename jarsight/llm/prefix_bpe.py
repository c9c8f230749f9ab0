"""Byte-pair encoding of distinct words along their shared prefixes, and decoding.

The encoding of a word is fixed by its last token and the encoding of what
stands before it: two neighbouring tokens are right exactly if encoding just
their characters gives the same two tokens. So each prefix needs only its last
token. Distinct words are visited in sorted order, which is the depth-first
order of their trie, and a stack holds the last tokens of the current branch:
a prefix that several words share is encoded once.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .text import text_groups, utf8_texts

WORD_END = "</w>"
CACHED_WORDS = 300_000
CACHED_CHUNKS = 500_000

# Tokens are looked up by this many last letters; shorter ones may stand anywhere.
ENDING = 4
SHORT_SIZES = tuple(range(ENDING - 1, 0, -1))

# How the tokenizer splits lower-case ASCII text into words.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)

# The same for text that also has the accented letters of Latin-1, and how bytes are spelled.
LATIN_TEXT = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*")
LATIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[!-/:-@\\[-`{-~]+")


class WordEncoder:
    """Encodes white-space-free chunks of text with a word-end BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.ids = spec["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.names = {number: token for token, number in self.ids.items()}
        self.names |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self.sizes = self.sizes_by_ending()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        library = Tokenizer.from_str(tokenizer_json)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        self.whole: dict[str, bool] = {}
        self.outer: dict[str, tuple] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.packed = {number: np.int32(number).tobytes() for number in self.names}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.latin = {code: self.spelled(chr(code)) for code in range(0xDF, 0x100)}

    def sizes_by_ending(self) -> dict[str, list[int]]:
        """The letter counts, largest first, that tokens with the same last letters (and word end) have."""
        found: dict[str, set[int]] = {}
        for token in self.ids:
            letters = token.removesuffix(WORD_END)
            if len(letters) >= ENDING:
                found.setdefault(letters[-ENDING:] + token[len(letters) :], {*SHORT_SIZES}).add(len(letters))
        return {ending: sorted(sizes, reverse=True) for ending, sizes in found.items()}

    def spelled(self, text: str) -> str:
        """``text`` in the letters that stand for its bytes."""
        return "".join(word for word, _ in self.pre_tokenizer.pre_tokenize_str(text))

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair encoding: join the pair with the lowest rank, leftmost first, until none is left."""
        while len(symbols) > 1:
            ranked = [(self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:]))]
            rank, at = min(ranked)
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    @staticmethod
    def symbols(token: str) -> list[str]:
        if token.endswith(WORD_END) and len(token) > len(WORD_END):
            body = token[: -len(WORD_END)]
            return [*body[:-1], body[-1] + WORD_END]
        return list(token)

    def edges(self, token: str, side: int) -> tuple[tuple[str, int], ...]:
        """The tokens that stand at one end (0 left, 1 right) of ``token`` as it is built up.

        Each comes with the rank of the merge that ends it.
        """
        found, ends = [], len(self.ranks)
        while token in self.halves:
            found.append((token, ends))
            ends, token = self.ranks[self.halves[token]], self.halves[token][side]
        return (token, ends), *reversed(found)

    def adjacent(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` (or start a word, if that is empty) in an encoding.

        It can if both come out whole on their own and, while they are built
        up, no merge across their border is ever due first.
        """
        if right not in self.whole:
            self.whole[right] = self.merged(self.symbols(right)) == [right]
            self.outer[right] = self.edges(right, 0), self.edges(right, 1)
        if not left or not self.whole[right]:
            return self.whole[right]
        lefts, rights = self.outer[left][1], self.outer[right][0]
        i = j = 0
        while i < len(lefts) and j < len(rights):
            (a, left_due), (b, right_due) = lefts[i], rights[j]
            across = self.ranks.get((a, b), len(self.ranks))
            if across < left_due and across <= right_due and across < len(self.ranks):
                return False
            if left_due <= right_due:
                i += 1
            else:
                j += 1
        return True

    def encode_words(self, words) -> None:
        """Learn the token ids of distinct words, given in the tokenizer's byte letters."""
        ids, packed, neighbours, sizes = self.ids, self.packed, self.neighbours, self.sizes
        branch, last = "", [""]
        for word in sorted(words):
            shared, length = 0, len(word)
            for a, b in zip(branch, word[:-1]):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, length + 1):
                suffix = WORD_END if end == length else ""
                for size in sizes.get(word[max(0, end - ENDING) : end] + suffix, SHORT_SIZES):
                    if size > end:
                        continue
                    token = word[end - size : end] + suffix
                    if token in ids:
                        pair = last[end - size], token
                        fits = neighbours.get(pair)
                        if fits is None:
                            fits = neighbours[pair] = self.adjacent(*pair)
                        if fits:
                            break
                else:
                    raise ValueError(f"the vocabulary lacks a letter of {word!r}")
                last.append(token)
            branch = word[:-1]
            token = last.pop()
            end, found = length - len(token) + len(WORD_END), packed[ids[token]]
            while end:
                token = last[end]
                end, found = end - len(token), packed[ids[token]] + found
            self.words[word] = found

    def split(self, chunk: bytes) -> list[str | int]:
        """The words of a chunk in byte letters, and ids of special tokens."""
        if chunk.isalpha():
            return [chunk.lower().decode()]
        text = chunk.decode()
        parts = self.special_split.split(text) if "<|" in text else [text]
        found: list[str | int] = []
        for part in parts:
            if part in self.special:
                found.append(self.special[part])
            elif part.isascii() and part.isprintable():
                found += ASCII_WORDS.findall(part.lower())
            elif LATIN_TEXT.fullmatch(part):
                found += [word.translate(self.latin) for word in LATIN_WORDS.findall(part.lower())]
            elif part:
                found += [word for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part))]
        return found

    def encode_chunks(self, chunks: set[bytes]) -> dict[bytes, bytes]:
        """Token ids, as the bytes of 32-bit integers, of at least these distinct chunks.

        Chunks and the words in them are remembered. Once there are too many,
        only the chunks that are in use stay.
        """
        words, known = self.words, self.chunks
        new = chunks.difference(known)
        if len(known) + len(new) > CACHED_CHUNKS:
            known = self.chunks = {chunk: known[chunk] for chunk in chunks.difference(new)}
        if len(words) > CACHED_WORDS:
            words.clear()
        if len(self.neighbours) > CACHED_WORDS:
            self.neighbours.clear()
        split = {chunk: self.split(chunk) for chunk in new}
        self.encode_words({word for word in chain.from_iterable(split.values()) if word not in words and isinstance(word, str)})
        for chunk, found in split.items():
            encoded = [words[word] if isinstance(word, str) else self.packed[word] for word in found]
            known[chunk] = encoded[0] if len(encoded) == 1 else b"".join(encoded)
        return known

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [text.split() for text in texts]
        encoded = self.encode_chunks(set(chain.from_iterable(split)))
        return [np.frombuffer(b"".join(map(encoded.__getitem__, chunks)), np.int32) for chunks in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the file spells them, with spaces between."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def _content(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encoder(spark: SparkSession, tokenizer_file: str):
    """A function for tasks that returns the worker's encoder.

    A worker process keeps a broadcast value between its tasks, and so the
    words it has learnt.
    """
    shared = spark.sparkContext.broadcast({"tokenizer": _content(tokenizer_file)})

    def encoder() -> WordEncoder:
        if "encoder" not in shared.value:
            shared.value["encoder"] = WordEncoder(shared.value["tokenizer"])
        return shared.value["encoder"]

    return encoder


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """Token ids of each whole text: (doc_id, ids array<int>), one row per input row.

    ``tokenizer_file`` is a JSON tokenizer with word ends, read where the job
    is started. No special tokens are added; their strings in a text become
    their ids. A null text is encoded like an empty one, to no ids. With
    ``decode``, the column ``decoded`` holds the text that the ids stand for.
    """
    encoder = _encoder(docs.sparkSession, tokenizer_file)

    def encode(batches):
        for batch in batches:
            texts = utf8_texts(batch["text"])
            for part in text_groups(texts):
                ids = encoder().encode(texts[part])
                offsets = pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32))
                columns = {
                    "doc_id": batch["doc_id"].slice(part.start, part.stop - part.start),
                    "ids": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                }
                if decode:
                    columns["decoded"] = pa.array([encoder().decode(found) for found in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids array<int>" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The text of stored token ids: (doc_id, decoded). Null ids stand for an empty text."""
    encoder = _encoder(encoded.sparkSession, tokenizer_file)

    def decode(batches):
        for batch in batches:
            texts = [encoder().decode(np.array(ids.as_py() or (), np.int32)) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, decoded string")
