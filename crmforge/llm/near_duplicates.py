"""Group documents that share most of their word sequences.

Each text becomes its set of distinct five-word shingles.  Texts with equal sets
form a class, and one member stands for it.  Minima of many universal hashes, cut
into bands, put alike representatives into common buckets.  Links are confirmed
on the full sets in two steps:

1. every member is compared with the smallest id it shares a bucket with, which
   settles a group of copies in linear time however large it is;
2. buckets that still hold several components are compared throughout, in
   blocks of bounded size spread over tasks; a block returns no more links than
   it needs to join its members.

So a link between two texts is lost only where no band agrees: with 24 bands of
4 minima, 3 in a million at a similarity of 0.8 and 2 in 100 million at 0.85.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.llm.arrow_groups import consecutive_groups
from crmforge.llm.components import connected_components
from crmforge.llm.storage import written
from crmforge.llm.words import free_name, lower_ascii, mix, split_words, text_blocks, window_hashes

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 4
# Shingles that one side of a comparison block holds, over all its texts.
BLOCK_SHINGLES = 400_000

_rng = np.random.default_rng(7919)
_SCALE = _rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text in a block.

    A text with fewer words than a shingle has one, its whole sequence; a text
    without words has none.
    """
    words = split_words(lower_ascii(data), offsets)
    windows = window_hashes(words.hash, size)
    out = []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if hi - lo >= size:
            own = np.sort(windows[lo:hi - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            out.append(window_hashes(words.hash[lo:hi], hi - lo) if hi > lo else windows[:0])
    return out


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over a set of shingles."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_SCALE), np.iinfo(np.uint32).max, dtype=np.uint32)
    for lo in range(0, len(x), 4096):
        np.minimum(least, (x[lo:lo + 4096] * _SCALE + _SHIFT).min(axis=1), out=least)
    return least


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of minima."""
    least = minima(shingles).astype(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, k])
    return keys.astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys = [], [], []
        for _, _, data, offsets in text_blocks(batch.column(1)):
            for own in shingle_sets(data, offsets):
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                keys.append(band_keys(own) if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["id", "n_shingles", "class", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in text_blocks(batch.column(1)):
            sets = [s.tobytes() for s in shingle_sets(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _alike(common: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size_a + size_b - common)


def _confirm_pairs(percent: int):
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(bool(_alike(common, len(a), len(b), percent)))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return confirmed


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share.

    Most shingles of a bucket occur in one text only and can't be shared; what
    is left makes a narrow 0/1 matrix whose product with itself has the counts.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    owner, column = owner[column >= 0], column[column >= 0]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = slice(*np.searchsorted(column, [lo, lo + 2048]))
        held = np.zeros((len(sets), 2048), dtype=np.float32)
        held[owner[part], column[part] - lo] = 1
        out += held @ held.T
    return out.astype(np.int64)


def _link_blocks(percent: int):
    """Links that join the components met in each block, at most one fewer than its members."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in consecutive_groups(batches, "block"):
            ids, roots = group.column("id").to_pylist(), group.column("component").to_pylist()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")]
            common, size = common_counts(sets), np.array([len(s) for s in sets])
            at = np.argwhere(np.triu(_alike(common, size[:, None], size, percent), 1))
            parent = {r: r for r in roots}
            found: list[tuple] = []
            for i, j in at.tolist():
                a, b = roots[i], roots[j]
                while parent[a] != a:
                    a = parent[a]
                while parent[b] != b:
                    b = parent[b]
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    found.append((ids[i], ids[j]))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], group.schema.field("id").type) for k in (0, 1)],
                                             names=["a", "b"])

    return linked


def near_duplicate_groups(docs: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` (the smallest id reachable) of every row.

    Two texts link where they share at least ``percent`` of their united
    shingles.  Null, empty and blank texts have no shingles and no links.  Rows
    that share an id count as one document; rows with a null id stay alone, with
    a null component.  Columns other than ``text`` and ``key`` play no part.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = written(texts.mapInArrow(_sketch, f"id {kind}, n_shingles long, class binary, bands array<long>"), "sketches")
    usable = sketches.where(F.col("id").isNotNull() & F.col("class").isNotNull())
    classes = usable.groupBy("class").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.sum("n_shingles").alias("w"),
                                          F.count(F.lit(1)).alias("copies"))
    copies = usable.join(classes.where("copies > 1").select("class", F.col("id").alias("first")), "class").select("id", "first")
    members = classes.select("id", (F.col("w") / F.col("copies")).alias("size"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(members.join(shared, "bucket").select("bucket", "id", "size", "first"), "buckets")

    needed = members.select("id").distinct()
    sets = written(texts.join(needed, "id", "left_semi").mapInArrow(_sets, f"id {kind}, shingles binary"), "shingles")
    stars = members.groupBy("id").agg(F.min("first").alias("first")).where("id != first")
    confirmed = (stars.join(sets, "id").join(sets.toDF("first", "of_first"), "first")
                 .select("id", "first", "shingles", "of_first")
                 .mapInArrow(_confirm_pairs(percent), f"id {kind}, first {kind}"))
    confirmed = written(confirmed, "links")
    near = connected_components(confirmed)

    labelled = members.join(near, F.col("id") == F.col("node"), "left").select(
        "bucket", "id", "size", F.coalesce("component", "id").alias("component"))
    # Buckets with the same members need one comparison.
    mixed = (labelled.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum("size").alias("total"), F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
        .where("low != high").groupBy("who", "n").agg(F.min("bucket").alias("bucket"), F.max("total").alias("total")))
    parts = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("id", "bucket"), F.col("parts")).cast("int")
    blocks = (labelled.join(mixed.select("bucket", parts.alias("parts")), "bucket")
              .select("id", "component", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .select("id", "component", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block")))
    rest = (blocks.join(sets, "id").repartition("block").sortWithinPartitions("block")
            .mapInArrow(_link_blocks(percent), f"a {kind}, b {kind}"))
    links = confirmed.toDF("a", "b").union(rest).union(copies.toDF("a", "b"))
    found = connected_components(links)
    return sketches.join(found, F.col("id") == F.col("node"), "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that a smaller id of their group stands for."""
    groups = near_duplicate_groups(docs, percent, text, key)
    name = free_name(docs.columns, "dropped_id")
    dropped = groups.where("id != component").select(F.col("id").alias(name)).distinct()
    return docs.join(dropped, docs[key] == dropped[name], "left_anti")
