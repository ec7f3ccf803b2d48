"""Mine hard negatives: rows of another label that score nearly as high as the best of the same label.

Scores are exact inner products of whole numbers.  Components are made
non-negative by a common bias, so the scores of several candidates fit side by
side in one wide number: one multiplication per anchor component serves them all,
and shifts and masks take the scores apart again.  The wide numbers stay below
2**53, which doubles hold exactly, so a block of products is one matrix product.

Anchors are searched in blocks of bounded size, each against all rows where they
lie.  A first search finds an anchor's positives; their scores set the range in
which a second one looks for negatives.  Time grows with rows times anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmforge.llm.storage import written

# Anchors sent to the tasks at once, and the part of a score table that a task holds.
BLOCK_ANCHORS = 8192
ANCHOR_ROWS, CANDIDATE_ROWS = 1024, 2048
EXACT_BITS = 53
NEVER = np.iinfo(np.int64).min


@dataclass
class Packing:
    """How many scores of how many bits share a wide number; ``low`` is the least component."""

    dimensions: int
    low: int
    bits: int

    @classmethod
    def of(cls, dimensions: int, low: int, high: int) -> Packing:
        bits = max(1, (dimensions * (high - low) ** 2).bit_length())
        if bits > 62:
            raise ValueError("scores of vectors this large don't fit 64 bits; use a smaller scale")
        return cls(dimensions, low, bits)

    @property
    def fields(self) -> int:
        return max(1, EXACT_BITS // self.bits)

    def biased(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.low).astype(np.float64 if self.bits <= EXACT_BITS else np.int64)

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """Wide numbers: row j holds vectors j, j + g, j + 2g and so on of g rows in all."""
        rows = -(-len(vectors) // self.fields)
        padded = np.zeros((rows * self.fields, self.dimensions), dtype=np.float64 if self.bits <= EXACT_BITS else np.int64)
        padded[:len(vectors)] = self.biased(vectors)
        return sum(part * (1 << self.bits * f) for f, part in enumerate(np.split(padded, self.fields)))

    def scores(self, anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Exact inner products, a row for each anchor."""
        wide = (self.biased(anchors) @ self.pack(vectors).T).astype(np.int64)
        mask = (1 << self.bits) - 1
        fields = np.concatenate([(wide >> self.bits * f) & mask for f in range(self.fields)], axis=1)[:, :len(vectors)]
        return fields + self.low * (anchors.sum(axis=1)[:, None] + vectors.sum(axis=1) - self.dimensions * self.low)


@dataclass
class Search:
    """Anchors and, per anchor and slot, the scores that are looked for among rows of the same or of another label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    keep: int


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    values, sizes = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    if (sizes == dimensions).all():
        return values.reshape(len(sizes), dimensions)
    out = np.zeros((len(sizes), dimensions), dtype=np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = values
    return out


def best_of(scores: np.ndarray, least: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells that can be among the first ``keep`` of their row, at or above ``least``; of equal cells the leftmost count."""
    bar = least
    if scores.shape[1] > keep:
        bar = np.maximum(bar, np.partition(scores, -keep, axis=1)[:, -keep])
    level = scores == bar[:, None]
    return np.nonzero(((scores > bar[:, None]) | (level & (np.cumsum(level, axis=1, dtype=np.int32) <= keep))) & (scores > NEVER))


def _nearest(shared, packing: Packing):
    """The best rows of a partition for each anchor and slot of a search."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        slots, anchors = search.least.shape
        held = np.zeros((4, 0), dtype=np.int64)  # anchor, slot, score, id
        floor = search.least.copy()
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy())
            ids, labels = batch.column(0).to_numpy()[order], batch.column(1).to_numpy()[order]
            vectors = _matrix(batch.column(2), packing.dimensions)[order]
            for c in range(0, len(ids), CANDIDATE_ROWS):
                these = slice(c, c + CANDIDATE_ROWS)
                found = [held]
                for a in range(0, anchors, ANCHOR_ROWS):
                    those = slice(a, a + ANCHOR_ROWS)
                    scores = packing.scores(search.vectors[those], vectors[these])
                    fits = (search.labels[those, None] == labels[these]) == search.same_label
                    fits &= search.ids[those, None] != ids[these]
                    scores = np.where(fits, scores, NEVER)
                    for s in range(slots):
                        row, column = best_of(np.where(scores <= search.most[s, those, None], scores, NEVER), floor[s, those], search.keep)
                        found.append(np.stack([row + a, np.full(len(row), s), scores[row, column], ids[these][column]]))
                held = np.concatenate(found, axis=1)
                held = held[:, np.lexsort((held[3], -held[2], held[1], held[0]))]
                cell = held[0] * slots + held[1]
                place = np.arange(len(cell)) - np.searchsorted(cell, cell)
                last = held[:, place == search.keep - 1]
                floor[last[1], last[0]] = last[2]
                held = held[:, place < search.keep]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["anchor", "slot", "score", "id"])

    return searched


def _best(rows: DataFrame, search: Search, packing: Packing) -> DataFrame:
    """``anchor`` and ``slot`` (numbers), ``place`` (from 0), ``id`` and ``score`` of the best rows of the whole table."""
    found = rows.select("id", "label", "vector").mapInArrow(
        _nearest(rows.sparkSession.sparkContext.broadcast(search), packing), "anchor long, slot long, score long, id long")
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")) - 1
    return found.withColumn("place", place).where(F.col("place") < search.keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                        scale: int = 256, vector: str = "embedding", label: str = "label", key: str = "vec_id") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within ``percent`` of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Components count as
    ``floor(scale * x)``; equal scores go by ascending id.  Rows with a null id,
    label or vector, or with a component that is null or not finite, take no part.
    Shorter vectors count as if zeros followed.  A row is never its own partner: rows
    with the anchor's id are left out.  Other repeated rows each count.  An anchor id
    that repeats is searched once, with its least label and vector.  An anchor
    without positives, or a positive without negatives, gives no row.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite
    clean = written(rows.where(kept).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "vectors")
    dimensions, low, high, n_anchors = clean.select(
        F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.count_if("anchor")).first()
    packing = Packing.of(dimensions or 0, min(0, low or 0), max(0, high or 0))
    blocks = -(-n_anchors // BLOCK_ANCHORS)
    anchors = clean.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select(
        "id", "a.*", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).alias("block"))
    found = [clean.select(*(F.lit(0).cast("long").alias(c) for c in ("anchor_id", "positive_id")), F.lit(0).alias("rank"),
                          *(F.lit(0).cast("long").alias(c) for c in ("negative_id", "positive_score", "negative_score"))).limit(0)]
    for block in range(blocks):
        own = anchors.where(F.col("block") == block).toArrow().combine_chunks()
        if not len(own):
            continue
        ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
        vectors = _matrix(own["vector"].chunk(0), packing.dimensions)
        everything = np.full((1, len(ids)), NEVER)
        close = _best(clean, Search(ids, labels, vectors, everything, ~everything, True, positives), packing).toArrow()
        anchor, place, score = (close[c].to_numpy() for c in ("anchor", "place", "score"))
        least, most = np.zeros((positives, len(ids)), dtype=np.int64), np.full((positives, len(ids)), NEVER)
        least[place, anchor], most[place, anchor] = -(-percent[0] * score // 100), percent[1] * score // 100
        far = _best(clean, Search(ids, labels, vectors, least, most, False, negatives), packing)
        known = rows.sparkSession.createDataFrame(pa.table({
            "anchor": anchor, "slot": place.astype(np.int64), "anchor_id": ids[anchor], "positive_id": close["id"], "positive_score": score}))
        found.append(written(far.join(known, ["anchor", "slot"]).select(
            "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return reduce(DataFrame.unionByName, found)
