"""Find benchmark passages in training documents with a positional inverted index.

The index is split by document: each task indexes the documents it reads, a
block at a time, and answers all benchmark windows from it, so no posting ever
crosses the network.  Postings are kept for the words that the benchmark uses.
A window starts from the posting list of its rarest word; the lists of its other
words, shifted by their place in the window, are intersected with it from rare
to common.  With ``slack`` above 0 each word may stand that many places off,
which finds passages with a word added or dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmforge.llm.words import ALPHANUMERIC, free_name, lower_ascii, split_words, text_blocks

WINDOW_WORDS = 10
# Bytes of benchmark text sent to the tasks at once; a larger benchmark is
# searched in several blocks of items, one after the other.
BENCHMARK_BLOCK_BYTES = 16 << 20


@dataclass
class Windows:
    """Benchmark windows as word numbers: a row each, padded with -1, with its item."""

    vocabulary: np.ndarray
    words: np.ndarray
    length: np.ndarray
    item: np.ndarray
    item_ids: list[str]


def benchmark_windows(items: list[tuple[str, str]], size: int = WINDOW_WORDS) -> Windows:
    """The distinct windows of each item: ``size`` consecutive words, or a shorter item whole."""
    texts = pa.array([text or "" for _, text in items], pa.large_string())
    rows, of = [np.zeros((0, size), np.uint64)], [np.zeros(0, np.int64)]
    lengths = [np.zeros(0, np.int64)]
    for lo, hi, data, offsets in text_blocks(texts):
        words = split_words(lower_ascii(data), offsets, ALPHANUMERIC)
        for i in range(lo, hi):
            own = words.hash[words.first[i - lo]:words.first[i - lo + 1]]
            if len(own) == 0:
                continue
            n = max(1, len(own) - size + 1)
            row = np.zeros((n, size), dtype=np.uint64)
            for k in range(min(size, len(own))):
                row[:, k] = own[k:k + n]
            rows.append(row)
            lengths.append(np.full(n, min(size, len(own))))
            of.append(np.full(n, i))
    hashes, length, item = np.concatenate(rows), np.concatenate(lengths), np.concatenate(of)
    filled = np.arange(size) < length[:, None]
    vocabulary = np.unique(hashes[filled])
    numbers = np.where(filled, np.searchsorted(vocabulary, hashes), -1) if len(vocabulary) else np.full(hashes.shape, -1)
    if len(numbers):
        both = np.unique(np.column_stack([item, length, numbers]), axis=0)
        item, length, numbers = both[:, 0], both[:, 1], both[:, 2:]
    return Windows(vocabulary, numbers, length, item, [str(i) for i, _ in items])


def find_windows(hashes: np.ndarray, text_of: np.ndarray, windows: Windows, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of the windows among the words of a block: (first word, window).

    ``text_of`` numbers the text of each word; an occurrence lies within one text.
    """
    none = np.zeros(0, dtype=np.int64)
    n, v = len(hashes), len(windows.vocabulary)
    if n == 0 or v == 0:
        return none, none
    term = np.minimum(np.searchsorted(windows.vocabulary, hashes), v - 1)
    at = np.flatnonzero(windows.vocabulary[term] == hashes)
    term = term[at]
    # Postings sorted by word, then place: one list for each word.
    order = np.argsort(term, kind="stable")
    place = at[order]
    posting = term[order].astype(np.int64) * (2 * n) + place
    begin = np.searchsorted(term[order], np.arange(v + 1))
    count = np.diff(begin)
    held = windows.words >= 0
    frequency = np.where(held, count[windows.words], np.iinfo(np.int64).max)
    possible = np.flatnonzero((frequency > 0).all(axis=1))
    if len(possible) == 0:
        return none, none
    by_rarity = np.argsort(frequency[possible], axis=1, kind="stable")
    rarest = by_rarity[:, 0]
    seed = windows.words[possible, rarest]
    sizes = count[seed]
    which = np.repeat(np.arange(len(possible)), sizes)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = place[begin[seed][which] + nth] - rarest[which]
    length = windows.length[possible]
    inside = (first >= 0) & (first + length[which] <= n)
    which, first = which[inside], first[inside]
    for k in range(1, windows.words.shape[1]):
        if len(which) == 0:
            break
        column = by_rarity[which, k]
        word = windows.words[possible[which], column]
        wanted = word.astype(np.int64) * (2 * n) + np.maximum(first + column - slack, 0)
        found = np.searchsorted(posting, wanted)
        near = posting[np.minimum(found, len(posting) - 1)] - wanted
        ok = (word < 0) | ((found < len(posting)) & (near >= 0) & (near <= 2 * slack))
        which, first = which[ok], first[ok]
    last = first + length[which] - 1
    one_text = text_of[first] == text_of[last]
    return first[one_text], possible[which[one_text]]


def _search(docs: DataFrame, windows: Windows, names: dict[str, str], text: str, slack: int) -> DataFrame:
    """Add, or extend from an earlier block of items, the columns of ``mark_benchmark_text``."""
    merge = names["hits"] in docs.columns
    kept = [f for f in docs.schema.fields if f.name not in names.values()]
    schema = T.StructType([*kept, T.StructField(names["n_words"], T.LongType()),
                           T.StructField(names["hits"], T.ArrayType(T.IntegerType())),
                           T.StructField(names["items"], T.ArrayType(T.StringType())),
                           T.StructField(names["near_items"], T.ArrayType(T.StringType()))])
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        win = shared.value
        for batch in batches:
            table = dict(zip(batch.schema.names, batch.columns, strict=False))
            n_words, hits, items, near = [], [], [], []
            for _, _, data, offsets in text_blocks(batch.column(batch.schema.get_field_index(text))):
                words = split_words(lower_ascii(data), offsets, ALPHANUMERIC)
                sizes = np.diff(words.first)
                text_of = np.repeat(np.arange(len(sizes)), sizes)
                first, window = find_windows(words.hash, text_of, win)
                found = {}
                for i, f, w in zip(text_of[first].tolist(), (first - words.first[text_of[first]]).tolist(), window.tolist(), strict=True):
                    places, names_ = found.setdefault(i, (set(), set()))
                    places.update(range(f, f + int(win.length[w])))
                    names_.add(win.item_ids[win.item[w]])
                close: dict[int, set[str]] = {}
                if slack:
                    first, window = find_windows(words.hash, text_of, win, slack)
                    for i, w in zip(text_of[first].tolist(), window.tolist(), strict=True):
                        close.setdefault(i, set()).add(win.item_ids[win.item[w]])
                n_words += sizes.tolist()
                for i in range(len(sizes)):
                    places, names_ = found.get(i, ((), ()))
                    hits.append(sorted(places))
                    items.append(sorted(names_))
                    near.append(sorted(close.get(i, ())))
            if merge:
                hits, items, near = ([sorted({*a, *b}) for a, b in zip(new, table[names[k]].to_pylist(), strict=True)]
                                     for new, k in ((hits, "hits"), (items, "items"), (near, "near_items")))
            yield pa.RecordBatch.from_arrays(
                [*(table[f.name] for f in kept), pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string())), pa.array(near, pa.list_(pa.string()))],
                names=schema.names)

    return docs.mapInArrow(searched, schema)


def _item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks of bounded size, fetched one at a time."""
    block, held = [], 0
    items = benchmark.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(text).isNotNull())
    for name, content in items.toLocalIterator():
        block.append((name if name is not None else "", content))
        held += len(content.encode())
        if held >= BENCHMARK_BLOCK_BYTES:
            yield block
            block, held = [], 0
    yield block


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", size: int = WINDOW_WORDS, slack: int = 0) -> tuple[DataFrame, dict[str, str]]:
    """Every document with the benchmark passages it holds, and the names of the new columns.

    ``n_words``: words of the document; ``hits``: places of the words inside any
    exact occurrence; ``items``: items with an exact occurrence; ``near_items``:
    items with a window whose words all stand within ``slack`` places.

    Null and empty texts have no words and no hits.  Items without words are
    skipped; a null item id reads as an empty string.  Repeated items and rows
    each count.  A name that the table already uses gets underscores.
    """
    names: dict[str, str] = {}
    for c in ("n_words", "hits", "items", "near_items"):
        names[c] = free_name([*docs.columns, *names.values()], c)
    for block in _item_blocks(benchmark, item_id, item_text):
        docs = _search(docs, benchmark_windows(block, size), names, text, slack)
    return docs, names


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark passage, with the same columns."""
    marked, names = mark_benchmark_text(docs, benchmark, **settings)
    return marked.where(F.size(names["hits"]) == 0).select(*docs.columns)
