"""Rank documents for text queries by reading posting lists from the best entry down.

The index is split by document.  Each of its parts holds, for every query term,
the list of documents with that term, sorted by how much the term adds to their
score.  A query reads its lists in step.  What a document has shown so far is the
lower end of its score; adding the next entry of each list that hasn't shown it
yet gives the upper end.  Reading goes on until every document that could still
reach the result, or tie with its last place, has both ends equal.  The best of
each part then compete for the result, so no posting crosses the network.

A term weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))`` with N documents and df
of them holding it.  Its share in a document grows with its occurrences and falls
with the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmforge.llm.storage import written
from crmforge.llm.words import ALPHANUMERIC, lower_ascii, split_words, text_blocks

# Queries are answered in blocks of so many; a block also ends at so many terms.
BLOCK_QUERIES, BLOCK_TERMS = 4096, 1 << 18
# Documents and postings that a task ranks at once.
PART_DOCUMENTS, PART_POSTINGS = 1 << 15, 1 << 21
# Lists for which seen documents are noted; further ones count as unseen until read to the end.
NOTED_LISTS = 256
IMPACT_BITS = 20
FIRST_READ = 128


@dataclass
class Queries:
    """A block of queries: their ids, and the distinct terms of query i at ``terms[first[i]:first[i + 1]]``."""

    ids: pa.Array
    first: np.ndarray
    terms: np.ndarray
    vocabulary: np.ndarray


def _query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """The queries in blocks of bounded size, fetched one at a time; an empty table gives one empty block."""
    kind = pa.Table.from_batches([], queries.select(key).limit(0).toArrow().schema).schema.field(0).type
    ids, terms, held = [], [], 0

    def block() -> Queries:
        hashes = np.concatenate([np.zeros(0, np.uint64), *terms])
        vocabulary = np.unique(hashes)
        return Queries(pa.array(ids, kind), np.cumsum([0, *map(len, terms)]), np.searchsorted(vocabulary, hashes), vocabulary)

    for name, content in queries.select(key, text).toLocalIterator():
        for _, _, data, offsets in text_blocks(pa.array([content], pa.large_string())):
            terms.append(np.unique(split_words(lower_ascii(data), offsets, ALPHANUMERIC).hash))
        ids.append(name)
        held += len(terms[-1])
        if len(ids) == BLOCK_QUERIES or held >= BLOCK_TERMS:
            yield block()
            ids, terms, held = [], [], 0
    yield block()


def _index(vocabulary):
    """A row of postings for each block of texts, with the ids and lengths of its documents."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(1)):
                words = split_words(lower_ascii(data), offsets, ALPHANUMERIC)
                length = np.diff(words.first)
                document = np.repeat(np.arange(hi - lo), length)
                term = np.minimum(np.searchsorted(known, words.hash), max(len(known) - 1, 0))
                asked = known[term] == words.hash if len(known) else np.zeros(len(term), dtype=bool)
                posting, times = np.unique(term[asked] * (hi - lo) + document[asked], return_counts=True)
                terms, holding = np.unique(posting // (hi - lo), return_counts=True)
                ids = pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), batch.column(0).slice(lo, hi - lo))
                yield pa.RecordBatch.from_arrays(
                    [ids, one(length, pa.int64()), one(terms, pa.int32()), one(holding, pa.int64()), one(posting % (hi - lo), pa.int32()), one(times, pa.int64())],
                    names=["ids", "length", "terms", "holding", "document", "times"])

    return indexed


def rank_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_documents: int, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents that reach the best ``k`` scores of at least ``least``, ties with the last included, and their scores.

    Each list holds distinct document numbers and what its term adds to them, highest first.
    """
    lists = sorted(lists, key=lambda x: -x[1][0] * len(x[1]))
    lower = np.zeros(n_documents, dtype=np.int64)
    seen = np.zeros((min(len(lists), NOTED_LISTS), n_documents), dtype=bool)
    alive, read, step = np.arange(n_documents), 0, FIRST_READ
    while True:
        ahead = np.zeros(len(lists), dtype=np.int64)
        for i, (document, gain) in enumerate(lists):
            now = document[read:read + step]
            lower[now] += gain[read:read + step]
            if i < NOTED_LISTS:
                seen[i, now] = True
            if len(gain) > read + step:
                ahead[i] = gain[read + step]
        read, step = read + step, step * 2
        if len(alive) >= k:
            least = max(least, int(np.partition(lower[alive], len(alive) - k)[len(alive) - k]))
        upper = lower[alive] + ahead.sum()
        for i in np.flatnonzero(ahead[:NOTED_LISTS]):
            upper -= ahead[i] * seen[i, alive]
        alive = alive[upper >= least]
        if not (upper[upper >= least] > lower[alive]).any():
            return alive, lower[alive]


def _impacts(times: np.ndarray, length: np.ndarray, documents: int, words: int) -> np.ndarray:
    """A term's share in documents: rises with its occurrences, falls with the length against the mean."""
    sizes, at = np.unique(length, return_inverse=True)
    # Python's whole numbers, since the products outgrow 64 bits on very large collections.
    norm = np.array([10 + 90 * int(n) * documents // max(words, 1) for n in sizes], dtype=np.int64)[at]
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


def _rank(shared, k: int):
    """The best documents of a partition of the index for every query."""

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight, documents, words = shared.value
        best, floor = None, np.ones(len(queries.ids), dtype=np.int64)
        for part in _parts(batches):
            ids, length, terms, holding, document, times = (pa.concat_arrays([row.column(c).flatten() for row in part]) for c in range(6))
            starts = np.cumsum([0, *(len(row.column(0).flatten()) for row in part)])
            document = document.to_numpy() + np.repeat(starts[:-1], [len(row.column(4).flatten()) for row in part])
            term = np.repeat(terms.to_numpy(), holding.to_numpy()).astype(np.int64)
            impact = _impacts(times.to_numpy(), length.to_numpy()[document], documents, words)
            order = np.argsort((term << IMPACT_BITS) + ((1 << IMPACT_BITS) - 1 - impact))
            document, impact = document[order], impact[order]
            begin = np.searchsorted(term[order], np.arange(len(weight) + 1))
            found = []
            for q in range(len(queries.ids)):
                own = [t for t in queries.terms[queries.first[q]:queries.first[q + 1]] if begin[t] < begin[t + 1] and weight[t]]
                if own:
                    at, score = rank_lists([(document[begin[t]:begin[t + 1]], weight[t] * impact[begin[t]:begin[t + 1]]) for t in own], len(ids), k, floor[q])
                    found.append((np.full(len(at), q), at, score))
            if not found:
                continue
            query, at, score = (np.concatenate(x) for x in zip(*found, strict=True))
            new = pa.table({"query": query, "id": ids.take(pa.array(at)), "score": score})
            both = new if best is None else pa.concat_tables([best, new])
            both = both.sort_by([("query", "ascending"), ("score", "descending"), ("id", "ascending")])
            query = both["query"].to_numpy()
            place = np.arange(len(query)) - np.searchsorted(query, query)
            last = np.flatnonzero(place == k - 1)
            floor[query[last]] = both["score"].to_numpy()[last]
            best = both.filter(pa.array(place < k))
        if best is not None:
            item = queries.ids.take(best["query"].combine_chunks())
            yield from pa.table({"query": best["query"], "item": item, "id": best["id"], "score": best["score"]}).combine_chunks().to_batches()

    return ranked


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Rows of the index, gathered up to the documents and postings that are ranked at once."""
    part, documents, postings = [], 0, 0
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            part.append(row)
            documents, postings = documents + len(row.column(0).flatten()), postings + len(row.column(4).flatten())
            if documents >= PART_DOCUMENTS or postings >= PART_POSTINGS:
                yield part
                part, documents, postings = [], 0, 0
    if part:
        yield part


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
                     query_text: str = "text", query_key: str = "item_id") -> DataFrame:
    """The ``k`` best documents for each query: ``item``, ``rank`` (from 1), ``id`` and ``score``.

    Terms are runs of ASCII letters, digits and all other non-ASCII characters, with
    A-Z in lower case.  Equal scores go by ascending id, a null id last.  Only scores
    above 0 count, so a query can have fewer rows, or none.  Null and empty texts hold
    no terms and don't count as documents.  Repeated documents are ranked one by one,
    repeated queries are answered one by one, and other columns play no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind, item = docs.schema["id"].dataType.simpleString(), queries.schema[query_key].dataType.simpleString()
    found = []
    for number, block in enumerate(_query_blocks(queries, query_key, query_text)):
        if number and not len(block.ids):
            break
        index = written(docs.mapInArrow(_index(spark.sparkContext.broadcast(block.vocabulary)), (
            f"ids array<{kind}>, length array<long>, terms array<int>, holding array<long>, document array<int>, times array<long>")), "postings")
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        documents, words = index.select(total(F.size(F.filter("length", lambda n: n > 0))),
                                        total(F.aggregate("length", F.lit(0).cast("long"), lambda a, n: a + n))).first()
        holding = np.zeros(len(block.vocabulary))
        for term, n in index.select(F.inline(F.arrays_zip("terms", "holding"))).groupBy("terms").agg(F.sum("holding")).collect():
            holding[term] = n
        weight = np.floor(1000 * np.log((2.0 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        best = index.mapInArrow(_rank(spark.sparkContext.broadcast((block, weight, documents, words)), k),
                                f"query long, item {item}, id {kind}, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        found.append(best.withColumn("rank", place).where(F.col("rank") <= k).select("item", "rank", "id", "score"))
    return reduce(DataFrame.unionByName, found)
