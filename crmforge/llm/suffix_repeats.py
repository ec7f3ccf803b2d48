"""Remove byte strings that an earlier document already holds, by sorting suffixes.

Suffixes with equal beginnings must meet in one task.  Every 50-byte window
names an anchor, the 20-byte string inside it with the least hash, so equal
windows name the same one.  Consecutive windows with a common anchor travel as one
run of text.  Anchors found in one document only can't belong to a repeat and are
filtered out first.

Each task then sorts the suffixes of its runs with the difference-cover method:
it sorts the sampled triples, recurses on their names, merges the remaining
suffixes, and compares the prefixes of neighbours.  The recursion stops once
names cover a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.llm.arrow_groups import group_blocks
from crmforge.llm.storage import written
from crmforge.llm.words import BYTE_CODE, base_powers, free_name, mix, text_blocks

WINDOW, ANCHOR = 50, 20
# The filter of shared anchors: rows of 4096 bytes, 32 MB at any size of the data.
FILTER_ROWS = 1 << 13
FILTER_BITS = FILTER_ROWS << 15
# Blocks of text to hash and to sort, so small that their arrays fit a core's cache.
HASH_BYTES, SORT_BYTES = 1 << 16, 1 << 17


def _names(s: np.ndarray, at: np.ndarray, base: int) -> tuple[np.ndarray, int]:
    """Order-preserving names, from 0, of the triples that start at ``at``, and how many differ."""
    if base**3 <= 1 << 22:
        key = (s[at] * base + s[at + 1]) * base + s[at + 2]
        held = np.zeros(base**3, dtype=bool)
        held[key] = True
        name = np.cumsum(held)
        return name[key] - 1, int(name[-1])
    pair = s[at] * base + s[at + 1]
    if base >= 2_000_000:
        pair = np.unique(pair, return_inverse=True)[1]
    triples, names = np.unique(pair * base + s[at + 2], return_inverse=True)
    return names, len(triples)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` (positive integers) sorted by the ``depth`` symbols that follow at least.

    Positions that agree that far are neighbours, in any order.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    base = int(s.max()) + 1
    # With n = 1 modulo 3 an empty sample ends the first half, so that no triple runs into the second.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names, distinct = _names(s, sample, base)
    rank = np.zeros(n + 3, dtype=np.int64)
    if distinct < len(sample) and depth > 3:
        order = sample[suffix_order(names + 1, -(-depth // 3))]
        rank[order] = np.arange(1, len(sample) + 1)
    else:
        rank[sample] = names + 1
        order = sample[np.argsort(names, kind="stable")]
    order = order[order < n]
    big = n + 3
    zero = np.arange(0, n, 3)
    by_one = s[zero] * big + rank[zero + 1]
    sort = np.argsort(by_one, kind="stable")
    zero, by_one = zero[sort], by_one[sort]
    first, second = order[order % 3 == 1], order[order % 3 == 2]
    place = np.arange(len(zero)) + np.searchsorted(np.maximum.accumulate(s[first] * big + rank[first + 1]), by_one)
    # Against the other half the rank two symbols on decides.
    both = np.concatenate([second, zero])
    pair = s[both] * base + s[both + 1]
    if base * base * big >= 1 << 62:
        pair = np.unique(pair, return_inverse=True)[1]
    key = pair * big + rank[both + 2]
    place += np.searchsorted(np.maximum.accumulate(key[:len(second)]), key[len(second):])
    place = np.maximum.accumulate(place - np.arange(len(zero))) + np.arange(len(zero))
    out = np.full(n, -1, dtype=np.int64)
    out[place] = zero
    out[out < 0] = order
    return out


def least_owner(texts: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each window of each text, the least owner of any text that holds the same window."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(WINDOW), dtype=np.uint8)
    n = len(data) - WINDOW
    begin = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(texts)), sizes)
    code = np.cumsum(np.bincount(data, minlength=256) > 0)
    order = suffix_order(code[data[:n]], WINDOW)
    order = order[order + WINDOW <= (begin + sizes)[text_of[order]]]
    eight = np.lib.stride_tricks.as_strided(data, (n + WINDOW - 7, 8), (1, 1)).copy().view(np.uint64).ravel()
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for at in (0, 8, 16, 24, 32, 40, WINDOW - 8):
        word = eight[order + at]
        new[1:] |= word[1:] != word[:-1]
    starts = np.flatnonzero(new)
    least = np.minimum.reduceat(owners[text_of[order]], starts)
    found = np.zeros(n, dtype=owners.dtype)
    found[order] = np.repeat(least, np.diff(np.append(starts, len(order))))
    return [found[b:b + size - WINDOW + 1] for b, size in zip(begin, sizes, strict=True)]


@dataclass
class Runs:
    """Runs of windows with a common anchor: first byte, windows, anchor, text and digest of each."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    digest: np.ndarray


def _runs(data: np.ndarray, offsets: np.ndarray, bits: np.ndarray | None = None) -> Runs:
    """The runs of a block, or only those whose anchor is in the filter ``bits``."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none.view(np.uint64), none, none.view(np.uint64))
    powers, inverse = base_powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODE[data] * powers[:len(data)], out=total[1:])
    least = mix((total[ANCHOR:] - total[:-ANCHOR]) * inverse[:len(data) - ANCHOR + 1])
    width, target = 1, WINDOW - ANCHOR + 1
    while 2 * width <= target:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < target:
        least = np.minimum(least[:width - target], least[target - width:])
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + WINDOW <= offsets[text_of + 1]
    cut = np.ones(n, dtype=bool)
    cut[1:] = (least[1:] != least[:-1]) | (text_of[1:] != text_of[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(cut)
    count = np.diff(np.append(start, n))
    good = inside[start]
    if bits is not None:
        bit = (least[start] % np.uint64(FILTER_BITS)).astype(np.int64)
        good &= (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
    start, count = start[good], count[good]
    digest = mix((total[start + count + WINDOW - 1] - total[start]) * inverse[start] + count.astype(np.uint64))
    return Runs(start, count, least[start], text_of[start], digest)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct anchors of each batch; ``texts`` is 2 where several of its texts have one, else 1."""
    for batch in batches:
        anchors, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for lo, _, data, offsets in text_blocks(batch.column(0), HASH_BYTES):
            runs = _runs(data, offsets)
            anchors.append(runs.anchor)
            texts.append(runs.text + lo)
        anchor, text = np.concatenate(anchors), np.concatenate(texts)
        order = np.argsort(anchor)
        anchor, text = anchor[order], text[order]
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(anchor) else order
        several = np.maximum.reduceat(text, start) > np.minimum.reduceat(text, start) if len(start) else start > 0
        yield pa.RecordBatch.from_arrays([pa.array((anchor[start] % np.uint64(FILTER_BITS << 20)).astype(np.int64)),
                                          pa.array(1 + several.astype(np.int32))], names=["anchor", "texts"])


def _run_texts(shared):
    """Distinct runs of each batch whose anchor passes the filter, with the range of their holders.

    A passage that every document has so leaves a task once for each batch.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts: list[tuple] = []
            for lo, _, data, offsets in text_blocks(batch.column(1), HASH_BYTES):
                runs = _runs(data, offsets, shared.value)
                size = runs.count + WINDOW - 1
                ends = np.concatenate([[0], np.cumsum(size)])
                copied = data[np.arange(ends[-1]) + np.repeat(runs.start - ends[:-1], size)]
                held = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(copied)])
                parts.append((runs.anchor, runs.digest, ids[runs.text + lo], held))
            if not parts:
                continue
            anchor, digest, owner = (np.concatenate([p[k] for p in parts]) for k in range(3))
            order = np.argsort(digest)
            start = _first_of_equal(digest[order])
            low, high = (f.reduceat(owner[order], start) if len(start) else owner for f in (np.minimum, np.maximum))
            one = order[start]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[one].view(np.int64)), pa.array(digest[one].view(np.int64)), pa.array(low), pa.array(high),
                 pa.chunked_array([p[3] for p in parts]).take(pa.array(one)).combine_chunks()], names=["anchor", "digest", "low", "high", "run"])

    return found


def _first_of_equal(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _run_places(shared):
    """Where each run whose anchor passes the filter lies."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(2), HASH_BYTES):
                runs = _runs(data, offsets, shared.value)
                rows = pa.array(runs.text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.digest.view(np.int64)), *(batch.column(k).slice(lo, hi - lo).take(rows) for k in (0, 1)),
                     pa.array((runs.start - offsets[runs.text]).astype(np.int32)), pa.array(runs.count.astype(np.int32))],
                    names=["digest", "id", "row", "at", "n"])

    return found


def _sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that several documents hold or that have windows of earlier documents than their first holder.

    ``earlier`` marks such windows with a 1 byte each; it is null where there are none.
    """
    for group in group_blocks(batches, "anchor", SORT_BYTES):
        digest, low, high = (group.column(c).to_numpy() for c in ("digest", "low", "high"))
        order = np.argsort(digest, kind="stable")
        start = _first_of_equal(digest[order])
        owner, last = np.minimum.reduceat(low[order], start), np.maximum.reduceat(high[order], start)
        # Equal windows have one anchor, so a run that is alone with its anchor has no others to be sorted with.
        _, of, variants = np.unique(group.column("anchor").to_numpy()[order[start]], return_inverse=True, return_counts=True)
        marks: list[bytes | None] = [None] * len(start)
        if len(rivals := np.flatnonzero(variants[of] > 1)):
            least = least_owner(group.column("run").take(pa.array(order[start[rivals]])).to_pylist(), owner[rivals])
            for k, found in zip(rivals.tolist(), least, strict=True):
                if (earlier := found < owner[k]).any():
                    marks[k] = earlier.astype(np.uint8).tobytes()
        marks = pa.array(marks, pa.binary())
        kept = pa.array((owner != last) | marks.is_valid().to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array(digest[order[start]]), pa.array(owner), marks], names=["digest", "owner", "earlier"]).filter(kept)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            edge = np.zeros(len(data) + 1, dtype=np.int64)
            for run in spans.as_py() or ():
                if run["earlier"] is None:
                    edge[run["at"]] += 1
                    edge[run["at"] + run["n"] - 1 + WINDOW] -= 1
                else:
                    windows = run["at"] + np.flatnonzero(np.frombuffer(run["earlier"], np.uint8))
                    np.add.at(edge, windows, 1)
                    np.add.at(edge, windows + WINDOW, -1)
            gone = np.cumsum(edge[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([o[k] for o in out], t) for k, t in enumerate(
            (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``row`` and ``runs``, the windows of each text that documents with a smaller id hold.

    A run starts at byte ``at`` and has ``n`` windows, of which ``earlier`` marks those
    found (null: all).  ``row`` is ``xxhash64(key, text)``.  Ids must be integers; rows without an id
    take no part.  Rows that share an id don't count as earlier than each other.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    anchors = rows.select("text").mapInArrow(_anchors, "anchor long, texts int").groupBy("anchor").agg(F.sum("texts").alias("texts")).where("texts > 1")
    bit = F.col("anchor") % FILTER_BITS
    filled = anchors.groupBy(F.floor(bit / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, held in filled:
        bits[part * 4096:part * 4096 + len(held)] = np.frombuffer(bytes(held), np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    judged = written(rows.select("id", "text").mapInArrow(_run_texts(shared), "anchor long, digest long, low long, high long, run binary")
                     .repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(_sorted_blocks, "digest long, owner long, earlier binary"), "sorted-runs")
    places = rows.mapInArrow(_run_places(shared), "digest long, id long, row long, at int, n int")
    first = F.col("id") == F.col("owner")
    # A later holder loses the whole run, the first one only what is earlier still.
    touched = places.join(judged, "digest").where(~first | F.col("earlier").isNotNull())
    return touched.groupBy("row").agg(F.collect_set(F.struct("at", "n", F.when(first, F.col("earlier")).alias("earlier"))).alias("runs"))


def drop_repeated_bytes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) of every row.

    A byte goes if a 50-byte string over it also starts in a document with a smaller
    id.  Strings are judged on the input and never cross documents.  Null texts count
    as empty; texts under 50 bytes stay whole; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    spans = repeated_runs(docs, text, key).withColumnRenamed("row", "of_row")
    kind = docs.schema[key].dataType.simpleString()
    return rows.join(spans, F.col("row") == F.col("of_row"), "left").select("id", "text", "runs").mapInArrow(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
