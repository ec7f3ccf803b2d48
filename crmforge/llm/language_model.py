"""Score texts with a hierarchical Pitman-Yor model of words.

Every word, and the start of a text, is a context with a restaurant of its own.
Its customers are the words seen after it, its tables send a customer each to the
common parent restaurant, and so all contexts share what any of them learns.  The
parent's own base measure is diffuse: a word seen there has one table, and a new
word is simply new.

Seats are sampled by Gibbs: per context and word, the number of tables is drawn
given all other tables.  All pairs are drawn side by side and the totals of
contexts and words are brought up to date after every pass.  Random numbers depend
on pair and pass alone, so a pair's tables follow from its count and the totals.
Predictive probabilities are averaged over the last samples.

Texts are kept as blocks of word ids.  Each block asks for the counts of its
distinct pairs, which are summed up in buckets and sent back, so a pair travels once
per block however often it occurs.  Only the totals of the commonest words, a table of
fixed size, go to every task; those of other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmforge.llm.arrow_groups import consecutive_groups
from crmforge.llm.storage import written
from crmforge.llm.words import lower_ascii, mix, split_words, text_blocks

COMMON_WORDS = 1 << 20
BLOCK_TEXT = 4 << 20
BUCKET_TOKENS = 1 << 20
PASSES, SAMPLES = 2, 4
EXACT_CUSTOMERS = 64
# Ids: 0 is the start of a text, common words follow it, and all other words have their negative hash.
START = 0
_HASHED = np.uint64(1 << 63)
END = int(np.array([0x454E44], dtype=np.uint64).__or__(_HASHED).view(np.int64)[0])


def _pack(values: np.ndarray) -> bytes:
    """Integers, compressed byte place by byte place, since most are small."""
    places = np.ascontiguousarray(values, dtype=np.int64).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(places.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    places = np.frombuffer(pa.decompress(packed[8:], n * 8, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(places.reshape(8, n).T).view(np.int64).ravel()


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, each text closed by END, and the number of tokens of each text."""
    words = split_words(lower_ascii(data), offsets)
    return np.insert((words.hash | _HASHED).view(np.int64), words.first[1:], END), np.diff(words.first) + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_tokens(data, offsets)[0] for _, _, data, offsets in text_blocks(batch.column(0))]
        words, times = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(times.astype(np.int64))], names=["word", "n"])


def _cut_blocks(common):
    """Blocks of texts as word ids, with the distinct words that aren't common."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids = common.value
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, hi, data, offsets in text_blocks(batch.column(2), BLOCK_TEXT):
                tokens, sizes = _tokens(data, offsets)
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, tokens), len(hashes) - 1)
                    tokens = np.where(hashes[at] == tokens, ids[at], tokens)
                texts = pa.StructArray.from_arrays([batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo), pa.array(sizes)],
                                                   ["id", "held_out", "size"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), texts), pa.array([_pack(tokens)]),
                     pa.array([np.unique(tokens[tokens < 0])], pa.list_(pa.int64()))], names=["block", "texts", "tokens", "others"])
                block += 1

    return cut


def _keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number per pair: exact and in order of context for common words, else a hash."""
    both = (context.view(np.uint64) << np.uint64(21)) | word.view(np.uint64)
    other = mix(mix(context.view(np.uint64)) + word.view(np.uint64)) | _HASHED
    return np.where((context >= 0) & (word >= 0), both, other)


def _block_pairs(tokens: np.ndarray, sizes: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    """Distinct (context, word) pairs of a block in order of their bucket, the buckets, and each token's pair."""
    context = np.empty_like(tokens)
    context[1:] = tokens[:-1]
    context[np.cumsum(sizes) - sizes] = START
    keys, at, pair = np.unique(_keys(context, tokens), return_index=True, return_inverse=True)
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return context[at[order]], tokens[at[order]], bucket[order], place[pair]


def _ask(buckets: int):
    """The distinct pairs of each block with their training counts there, a row per bucket."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts = batch.column(1)[row].values
                sizes = texts.field("size").to_numpy()
                context, word, bucket, pair = _block_pairs(_unpack(batch.column(2)[row].as_py()), sizes, buckets)
                train = np.repeat(~texts.field("held_out").to_numpy(zero_copy_only=False), sizes)
                n = np.bincount(pair, train, len(word)).astype(np.int64)
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
                spans = [slice(lo, hi) for lo, hi in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[cuts[:-1]]), pa.array([batch.column(0)[row].as_py()] * len(spans), pa.int64()),
                     *(pa.array([_pack(v[s]) for s in spans], pa.binary()) for v in (context, word, n))], names=["bucket", "block", "context", "word", "n"])

    return asked


_PAIR = pa.struct([("context", pa.int64()), ("word", pa.int64()), ("n", pa.int64())])
_TOTAL = pa.struct([("id", pa.int64()), ("customers", pa.int64()), ("tables", pa.int64()), ("shared", pa.int64())])


def _listed(kind: pa.StructType, *columns: np.ndarray) -> pa.ListArray:
    rows = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of the pairs that each block asked for; per bucket, its repeated pairs and its part of the totals."""
    names = ["bucket", "block", "seen", "repeated", "totals"]
    for asked in consecutive_groups(batches, "bucket"):
        context, word, n = ([_unpack(v.as_py()) for v in asked[name]] for name in ("context", "word", "n"))
        ends = np.cumsum([len(v) for v in n])
        context, word, n = (np.concatenate(v) for v in (context, word, n))
        _, at, pair = np.unique(_keys(context, word), return_index=True, return_inverse=True)
        total = np.bincount(pair, n, len(at)).astype(np.int64)
        rows = len(ends)
        yield pa.RecordBatch.from_arrays(
            [asked["bucket"].combine_chunks(), asked["block"].combine_chunks(), pa.array([_pack(v) for v in np.split(total[pair], ends[:-1])], pa.binary()),
             pa.nulls(rows, pa.list_(_PAIR)), pa.nulls(rows, pa.list_(_TOTAL))], names=names)
        at, total = at[total > 0], total[total > 0]
        contexts, of_context = np.unique(context[at], return_inverse=True)
        words, shared = np.unique(word[at], return_counts=True)
        none = np.zeros(len(words))
        totals = _listed(_TOTAL, np.concatenate([contexts, words]), np.concatenate([np.bincount(of_context, total, len(contexts)), none]),
                         np.concatenate([np.bincount(of_context, minlength=len(contexts)), none]), np.concatenate([np.zeros(len(contexts)), shared]))
        again = total > 1
        yield pa.RecordBatch.from_arrays([asked["bucket"].combine_chunks().slice(0, 1), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                          _listed(_PAIR, context[at[again]], word[at[again]], total[again]), totals], names=names)


def _log_seatings(discount: float) -> np.ndarray:
    """Logarithm of the generalised Stirling numbers: ways to seat c customers at t tables."""
    out = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
    out[0, 0] = 0
    for c in range(EXACT_CUSTOMERS):
        t = np.arange(1, c + 2)
        stay = np.log(np.maximum(c - t * discount, 1e-300)) + out[c, 1:c + 2]
        out[c + 1, 1:c + 2] = np.logaddexp(out[c, :c + 1], np.where(t <= c, stay, -np.inf))
    return out


def _uniform(seed: np.ndarray, draw: int) -> np.ndarray:
    """Random numbers that depend on the pair and the draw alone, so a repeated task samples alike."""
    return ((mix(seed + np.uint64(draw * 0x9E3779B9 + 1)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


@dataclass
class Restaurants:
    """Discounts, distinct words, and the parent's customers before each pass and after the last."""

    words: int
    discount: float
    parent_discount: float
    parent: list[float] = field(default_factory=list)
    strength: float = 1.0

    def by_parent(self, shared: np.ndarray) -> np.ndarray:
        """Probability at the parent of words with so many customers there; without any, of all new words."""
        new = self.strength + self.parent_discount * self.words
        return np.where(shared > 0, np.maximum(shared - self.parent_discount, 0.05), new) / (self.strength + self.parent[-1])


def _draw(seed: np.ndarray, customers: np.ndarray, others: np.ndarray, shared: np.ndarray, parent: float,
          totals: Restaurants, ways: np.ndarray, draws: range) -> np.ndarray:
    """Tables of pairs with two or more customers, given the other tables of context and word; the mean of some draws."""
    tables = np.zeros(len(customers))
    for least, most in ((2, 4), (5, 16), (17, EXACT_CUSTOMERS)):
        few = np.flatnonzero((customers >= least) & (customers <= most))
        t = np.arange(most)
        for lo in range(0, len(few), 500_000 // most):
            at = few[lo:lo + 500_000 // most]
            # Opening the (k+1)th table: the context's chance, times the parent's for this word.
            opens = np.log((totals.strength + totals.discount * (others[at, None] + t)) * np.maximum(shared[at, None] + t - totals.parent_discount, 0.05)
                           / (totals.strength + parent + t))
            weight = np.cumsum(opens, axis=1) + ways[customers[at], 1:most + 1]
            weight = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            for draw in draws:
                tables[at] += 1 + (weight < _uniform(seed[at], draw)[:, None] * weight[:, -1:]).sum(axis=1)
    # With more customers they are seated in turn, straight to the next one who opens a table.
    many = np.flatnonzero(customers > EXACT_CUSTOMERS)
    pull = (totals.strength + totals.discount * others[many]) * np.maximum(shared[many], 1) / (totals.strength + parent)
    for draw in draws:
        seated, opened = np.ones(len(many)), np.ones(len(many))
        going, step = np.arange(len(many)), 0  # an overflow below means: no further table
        while len(going):
            step += 1
            taken = totals.discount * opened[going]
            with np.errstate(over="ignore"):
                seated[going] = taken + (seated[going] - taken + 1) * _uniform(seed[many[going]], draw * 100_003 + step) ** (-1 / pull[going])
            going = going[seated[going] <= customers[many[going]]]
            opened[going] += 1
        tables[many] += opened
    return tables / len(draws)


def sample_tables(context: np.ndarray, word: np.ndarray, customers: np.ndarray, of_context: np.ndarray, of_word: np.ndarray,
                  totals: Restaurants, passes: int) -> np.ndarray:
    """Tables of each pair after so many passes; the one after ``PASSES`` averages ``SAMPLES`` draws.

    ``of_context`` has the tables of the pair's context and ``of_word`` the parent's
    customers for its word, with a column for the state before each pass.
    """
    tables = np.ones(len(customers))
    again = np.flatnonzero(customers > 1)
    seed, ways = mix(_keys(context[again], word[again])), _log_seatings(totals.discount)
    for k in range(passes):
        draws = range(k, k + 1) if k < PASSES else range(k, k + SAMPLES)
        own = tables[again]
        tables[again] = _draw(seed, customers[again], np.maximum(of_context[again, k] - own, 0), np.maximum(of_word[again, k] - own, 0),
                              totals.parent[k], totals, ways, draws)
    return tables


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _seat(state, totals: Restaurants, passes: int):
    """Tables beyond the first, summed up by context and by word."""

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, shared = state.value
        for batch in batches:
            context, word, n = (batch.column(k).to_numpy() for k in range(3))
            sides = []
            for ids, common, column in ((context, tables, 3), (word, shared, 4)):
                side = common[np.maximum(ids, 0)].astype(np.float64)
                side[ids < 0] = _matrix(batch.column(column), passes)
                sides.append(side)
            more = sample_tables(context, word, n, *sides, totals, passes) - 1
            for ids, names in ((context, (1, 0)), (word, (0, 1))):
                distinct, at = np.unique(ids[more > 0], return_inverse=True)
                sums = np.bincount(at, more[more > 0], len(distinct)).astype(np.float64)  # without rows it gives integers
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(sums * names[0]), pa.array(sums * names[1])], names=["id", "tables", "shared"])

    return seated


@dataclass
class Model:
    """What is known of words: arrays by id for common ones and the start, a table for all others."""

    counts: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    shared: np.ndarray
    others: DataFrame
    totals: Restaurants
    train_tokens: int


def _fit(pairs: DataFrame, counts: np.ndarray, others: DataFrame, train_tokens: int, words: int) -> Model:
    """Sample the tables of all pairs, pass by pass."""
    spark = pairs.sparkSession
    start = written(pairs.select(F.inline("totals")).groupBy("id").agg(*(F.sum(c).alias(c) for c in ("customers", "tables", "shared"))), "totals")
    repeated = pairs.select(F.inline("repeated"))
    seen = start.agg(F.sum("tables").alias("tables"), F.count_if(F.col("shared") == 1).alias("once"), F.count_if(F.col("shared") == 2).alias("twice")).first()
    often = repeated.agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("n") == 2).alias("twice")).first()
    discount = lambda once, twice: min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
    first = float(seen["tables"] or 0)
    totals = Restaurants(words, discount(first - often["pairs"], often["twice"]), discount(seen["once"], seen["twice"]), [first])

    def by_id(df: DataFrame, *names: str) -> list[np.ndarray]:
        got, out = df.where(F.col("id") >= 0).toArrow(), []
        for name in names:
            out.append(np.zeros(len(counts)))
            out[-1][got["id"].to_numpy()] = got[name].to_numpy()
        return out

    customers, tables, shared = by_id(start, "customers", "tables", "shared")
    tables, shared = tables[:, None].astype(np.float32), shared[:, None].astype(np.float32)
    others = written(others.join(start.where(F.col("id") < 0), "id").select(
        "id", "n", "customers", *(F.array(F.col(c).cast("double")).alias(c) for c in ("tables", "shared"))), "others")
    for k in range(PASSES + 1):
        state = spark.sparkContext.broadcast((tables, shared))
        of_context = others.select(F.col("id").alias("c"), F.col("tables").alias("of_context"))
        of_word = others.select(F.col("id").alias("w"), F.col("shared").alias("of_word"))
        none = F.lit(None).cast("array<double>")
        common = (F.col("context") >= 0) & (F.col("word") >= 0)
        rows = repeated.where(common).select("*", none.alias("of_context"), none.alias("of_word")).unionByName(
            repeated.where(~common).join(of_context, F.col("context") == F.col("c"), "left").join(of_word, F.col("word") == F.col("w"), "left").drop("c", "w"))
        more = written(rows.mapInArrow(_seat(state, totals, k + 1), "id long, tables double, shared double")
                       .groupBy("id").agg(F.sum("tables").alias("more_tables"), F.sum("shared").alias("more_shared")), "seats")
        more_tables, more_shared = by_id(more, "more_tables", "more_shared")
        tables = np.column_stack([tables, tables[:, 0] + more_tables]).astype(np.float32)
        shared = np.column_stack([shared, shared[:, 0] + more_shared]).astype(np.float32)
        grown = lambda c: F.concat(c, F.array(F.get(c, F.lit(0)) + F.coalesce(f"more_{c}", F.lit(0.0)))).alias(c)
        others = written(others.join(more.where(F.col("id") < 0), "id", "left").select("id", "n", "customers", grown("tables"), grown("shared")), "others")
        totals.parent.append(first + float(more.agg(F.sum("more_tables")).first()[0] or 0))
    return Model(counts, customers, tables, shared, others, totals, train_tokens)


def _score(model: Model, buckets: int, shared_arrays):
    """Scores of the texts of each block, from the counts of its pairs and what is known of its words."""
    totals, train_tokens, width = model.totals, model.train_tokens, PASSES + 2

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared_arrays.value
        for batch in batches:
            for row in range(batch.num_rows):
                texts = batch.column(0)[row].values
                sizes = texts.field("size").to_numpy()
                tokens = _unpack(batch.column(1)[row].as_py())
                context, word, _, pair = _block_pairs(tokens, sizes, buckets)
                n = np.concatenate([_unpack(v["seen"].as_py()) for v in sorted(batch.column(2)[row], key=lambda v: v["bucket"].as_py())])
                found = batch.column(3)[row].values
                ids = found.field("id").to_numpy() if found is not None else np.zeros(0, np.int64)
                order = np.argsort(ids)
                # The last row stands for words that training never saw.
                other = [np.concatenate([(_matrix(found.field(c), width) if k > 1 else found.field(c).to_numpy())[order], np.zeros((1, width) if k > 1 else 1)])
                         if len(ids) else np.zeros((1, width) if k > 1 else 1) for k, c in enumerate(("n", "customers", "tables", "shared"))]

                def of(which: int, wanted: np.ndarray, ids=ids[order], other=other) -> np.ndarray:
                    out = known[which][np.maximum(wanted, 0)].astype(np.float64)
                    rest = wanted < 0
                    at = np.searchsorted(ids, wanted[rest])
                    hit = np.append(ids, 0)[at] == wanted[rest]
                    out[rest] = other[which][np.where(hit, at, len(ids))]
                    return out

                count, customers, tables, at_parent = of(0, word), of(1, context), of(2, context), of(3, word)
                seats = sample_tables(context, word, n, tables, at_parent, totals, PASSES + 1)
                chance = (np.where(n > 0, np.maximum(n - totals.discount * seats, 0), 0)
                          + (totals.strength + totals.discount * tables[:, -1]) * totals.by_parent(at_parent[:, -1])) / (totals.strength + customers)
                base = np.log10((count + 0.5) / (train_tokens + 0.5 * (totals.words + 1)))
                first = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(v[pair], first) for v in ((count > 0).astype(np.int64), base, np.log10(chance))]
                yield pa.RecordBatch.from_arrays([texts.field("id"), texts.field("held_out"), pa.array(sizes), *map(pa.array, sums)],
                                                 names=["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return scored


def score_documents(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Learn from the rows that aren't ``held_out`` and score all rows.

    Per row: ``id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (add-a-half word
    frequencies) and ``score``, both the log10 probability of the whole text.  An
    unseen word scores as the event that any new word comes.  A null text counts as
    empty; rows whose ``held_out`` is null are trained on; repeated rows score alike.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(key).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    counts = written(rows.where(~F.col("held_out")).select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    # Few counts differ, so this histogram is small; it sums up the vocabulary and finds the common words.
    histogram = sorted(((r["n"], r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    words, train_tokens = sum(c for _, c in histogram), sum(n * c for n, c in histogram)
    held, least_common = 0, (histogram[0][0] + 1 if histogram else 1)
    for n, c in histogram:
        if held + c > COMMON_WORDS:
            break
        held, least_common = held + c, n
    common = counts.where(F.col("n") >= least_common).toArrow()
    hashes, n = common["word"].to_numpy(), common["n"].to_numpy()
    order = np.lexsort((hashes, -n))
    by_id = np.zeros(COMMON_WORDS + 1, dtype=np.int64)
    by_id[1:len(order) + 1] = n[order]
    ranks = np.argsort(hashes[order])

    kind = docs.schema[key].dataType.simpleString()
    blocks = written(rows.mapInArrow(_cut_blocks(context.broadcast((hashes[order][ranks], ranks + 1))), (
        f"block long, texts array<struct<id:{kind},held_out:boolean,size:bigint>>, tokens binary, others array<bigint>")), "blocks")
    buckets = 1 + train_tokens // BUCKET_TOKENS
    asked = blocks.select("block", "texts", "tokens").mapInArrow(_ask(buckets), "bucket long, block long, context binary, word binary, n binary")
    pairs = written(asked.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_answer, (
        "bucket long, block long, seen binary, repeated array<struct<context:bigint,word:bigint,n:bigint>>, "
        "totals array<struct<id:bigint,customers:bigint,tables:bigint,shared:bigint>>")), "pairs")
    model = _fit(pairs, by_id, counts.where(F.col("n") < least_common).withColumnRenamed("word", "id"), train_tokens, words)

    seen = pairs.where(F.col("block").isNotNull()).groupBy("block").agg(F.collect_list(F.struct("bucket", "seen")).alias("seen"))
    others = blocks.select("block", F.explode("others").alias("id")).join(model.others, "id").groupBy("block").agg(
        F.collect_list(F.struct("id", "n", "customers", "tables", "shared")).alias("found"))
    arrays = context.broadcast((model.counts, model.customers, model.tables, model.shared))
    # Packed blocks are small but take long, so they need more tasks than their size suggests.
    return blocks.repartition(buckets, "block").join(seen, "block").join(others, "block", "left").select("texts", "tokens", "seen", "found").mapInArrow(_score(model, buckets, arrays), (
        f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")).select(
        "id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
