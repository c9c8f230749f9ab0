"""Hard negatives for contrastive training, by exact integer scores.

Every anchor is scored against every vector. Scores are inner products of
whole-number components and have to be exact, since ties and limits decide who
is chosen. They are computed in a residue number system: the components modulo
a few small primes are multiplied as float32 matrices, in which every sum stays
below 2**24 and so is exact, and the signed score follows from its residues by
the Chinese remainder theorem.

Vectors are dealt into blocks of bounded size and anchors are sent to every
block. A block returns only its best few for each anchor, and a window over
those chooses the final ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

POSITIVES = 5
NEGATIVES = 10
LEAST_PERCENT = 30
MOST_PERCENT = 90
SCALE = 256

BLOCK_ROWS = 1024
ANCHORS_AT_ONCE = 512
EXACT = 1 << 24
MOST_SCORE = 1 << 49
LAST = np.iinfo(np.int64).max


def moduli(size: int, most: int) -> list[int]:
    """Primes for exact inner products of ``size`` components whose absolute value is at most ``most``.

    Residues lie around zero, so the sum of ``size`` products of two of them
    stays below 2**24. The product of the primes exceeds twice ``most``.
    """
    found, reach, prime = [], 1, 2 * int(((EXACT - 1) // max(size, 1)) ** 0.5) + 1
    while reach <= 2 * most + 1:
        if prime < 3:
            raise ValueError(f"vectors of {size} components are too long for exact scores")
        if all(prime % divisor for divisor in range(2, int(prime**0.5) + 1)):
            found.append(prime)
            reach *= prime
        prime -= 1
    return found


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The vectors modulo each prime, as float32 around zero."""
    return [((vectors + prime // 2) % prime - prime // 2).astype(np.float32) for prime in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices, given as residues."""
    score, reach = 0, 1
    for prime, a, b in zip(primes, left, right):
        rest = (a @ b.T).astype(np.int64) % prime
        score = score + reach * ((rest - score) * pow(reach, -1, prime) % prime)
        reach *= prime
    return np.where(score > reach // 2, score - reach, score)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Pairs of a whole block and some anchors; a block's own rows come before its anchors."""
    block, parts = None, []
    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch["block"].to_numpy() * 2 + batch["anchor"].to_numpy(), prepend=-1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], batch.num_rows]):
            run = batch.slice(start, end - start)
            if run["block"][0].as_py() != block:
                block, parts = run["block"][0].as_py(), []
            if not run["anchor"][0].as_py():
                parts.append(run)
                continue
            if len(parts) > 1:
                parts = pa.Table.from_batches(parts).combine_chunks().to_batches()
            for at in range(0, run.num_rows if parts else 0, ANCHORS_AT_ONCE):
                yield parts[0], run.slice(at, ANCHORS_AT_ONCE)


def _scored(batches: Iterator[pa.RecordBatch], primes: list[int]):
    """For each pair of a block and some anchors: both, their scores, and whether the labels are equal."""
    last, right = None, []
    for block, anchors in _by_block(batches):
        if block is not last:
            last, right = block, residues(_matrix(block), primes)
        scores = exact_scores(residues(_matrix(anchors), primes), right, primes)
        yield block, anchors, scores, anchors["label"].to_numpy()[:, None] == block["label"].to_numpy()[None]


def _ranked(scores: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's columns with the fitting ones first, by falling score and then in order, and how many fit."""
    return np.argsort(np.where(fits, -scores, LAST), axis=1, kind="stable"), fits.sum(axis=1)


def _positives(primes: list[int], most: int):
    def positives(batches):
        for block, anchors, scores, alike in _scored(batches, primes):
            ids, own = block["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
            order, count = _ranked(scores, alike & (own[:, None] != ids[None]))
            row, rank = np.nonzero(np.arange(min(most, len(ids)))[None] < count[:, None])
            column = order[row, rank]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[row]), pa.array(ids[column]), pa.array(scores[row, column])], ["anchor_id", "vec_id", "score"]
            )

    return positives


def _negatives(primes: list[int], most: int, low: int, high: int):
    def negatives(batches):
        for block, anchors, scores, alike in _scored(batches, primes):
            ids, own = block["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
            order, count = _ranked(scores, ~alike)
            ranked = np.take_along_axis(scores, order, axis=1)
            fits = np.arange(len(ids))[None] < count[:, None]
            lists = anchors["positives"]
            owner = np.repeat(np.arange(len(own)), lists.value_lengths().to_numpy())
            positives = lists.flatten()
            positive_ids, limits = (positives.field(name).to_numpy() for name in ("vec_id", "score"))
            for start in range(0, len(owner), ANCHORS_AT_ONCE):
                part = slice(start, start + ANCHORS_AT_ONCE)
                limit, near = limits[part, None], ranked[owner[part]] * 100
                inside = fits[owner[part]] & (low * limit <= near) & (near <= high * limit)
                inside &= np.cumsum(inside, axis=1) <= most
                row, rank = np.nonzero(inside)
                anchor = owner[part][row]
                column = order[anchor, rank]
                columns = [own[anchor], positive_ids[part][row], ids[column], limits[part][row], scores[anchor, column]]
                names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)

    return negatives


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Usable rows of ``vectors`` (vec_id, embedding, label) with components floor(scale * x).

    Rows with a null vec_id, label or vector, or with a null or non-finite
    component, are left out, and so are those whose length squared exceeds
    2**49, whose scores couldn't be held exactly. Of rows that repeat a vec_id
    one is kept, the least by label and components.
    """
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < 2.0**25))
    rows = vectors.where("vec_id is not null and label is not null").where(sound)
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("int").alias("label"), parts.alias("vector")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    return rows.withColumn("length", length).where(F.col("length") <= MOST_SCORE)


def hard_negatives(
    vectors: DataFrame,
    anchors: str = "vec_id % 100 = 0",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    Reads vec_id, embedding and label; ``whole_vectors`` says which rows count.
    ``anchors`` is a condition on vec_id. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each of
    them, the ``negatives`` highest-scoring rows of other labels are returned
    whose score is from ``least_percent`` to ``most_percent`` of the
    positive's. Ties go to the smaller vec_id. Shorter vectors count as filled
    up with zeros.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    rows = stored(whole_vectors(vectors), "whole-vectors")
    known = rows.agg(F.count("*"), F.max(F.size("vector")), F.max("length")).first()
    count, size, most = known[0], known[1] or 1, known[2] or 0
    primes, blocks = moduli(size, most), count // BLOCK_ROWS + 1

    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))).alias("vector")
    rows = rows.select("vec_id", "label", filled)
    chosen = rows.where(anchors)
    own_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    kind = "array<struct<vec_id: long, score: long>>"

    def meetings(sent: DataFrame) -> DataFrame:
        """Each block's rows in order of vec_id, followed by the anchors in ``sent``."""
        here = rows.select(own_block, F.lit(0).alias("anchor"), "vec_id", "label", "vector", F.lit(None).cast(kind).alias("positives"))
        there = sent.select("vec_id", "label", "vector", "positives", every_block).select(
            "block", F.lit(1).alias("anchor"), "vec_id", "label", "vector", "positives"
        )
        return here.union(there).repartition("block").sortWithinPartitions("block", "anchor", "vec_id")

    near = meetings(chosen.withColumn("positives", F.lit(None).cast(kind))).mapInArrow(
        _positives(primes, positives), "anchor_id long, vec_id long, score long"
    )
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    sent = stored(chosen.join(near, chosen.vec_id == near.anchor_id).drop("anchor_id"), "anchors")

    found = meetings(sent).mapInArrow(
        _negatives(primes, negatives, least_percent, most_percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
