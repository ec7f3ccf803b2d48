"""Quality rules whose thresholds follow the data.

Fixed cut-offs fit one language or crawl and misjudge the next.  Here each
measure of a text gets its limits from quantile sketches per language and
source: sketches are small, merge in any order, and so cost one aggregation
over all rows however many documents a source holds.  Documents outside their
group's limits go.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmforge.llm.words import free_name, split_words, text_blocks, window_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

# Measures with an upper and a lower limit.  The number is how far a text may lie from
# the median where the quartiles (nearly) coincide and so say nothing about the spread,
# as for symbols, which most texts have none of.
MEASURES = {"mean_word_length": 1.5, "symbol_share": 0.05, "repeat_share": 0.35, "dup_line_share": 0.25}
SPREAD = 6.0


def _repeated_lines(text: bytes) -> int:
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line.strip(b" \t\n\x0b\x0c\r"):
            repeated += line in seen
            seen.add(line)
    return repeated


def count_block(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The counts named in COUNTS, a row for each text of a block."""
    words = split_words(data, offsets)
    n = len(offsets) - 1
    out = np.zeros((n, len(COUNTS)), dtype=np.int64)
    out[:, 0] = np.diff(words.first)
    # Every byte but UTF-8 continuation bytes begins a character.
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    per_word = np.concatenate([[0], np.cumsum(chars[words.end] - chars[words.start])])
    out[:, 1] = np.diff(per_word[words.first])
    out[:, 2] = np.diff(np.concatenate([[0], np.cumsum(_SYMBOLS[data])])[offsets])
    windows = window_hashes(words.hash, 3)
    raw = data.tobytes()
    for i in range(n):
        lo, hi = words.first[i], words.first[i + 1]
        text = raw[offsets[i]:offsets[i + 1]]
        if b"\n" in text:
            out[i, 3] = _repeated_lines(text)
        if hi - lo > 3:
            own = windows[lo:hi - 2]
            order = np.argsort(own, kind="stable")
            equal = own[order[1:]] == own[order[:-1]]
            if equal.any():
                again = np.zeros(len(own) + 2, dtype=bool)
                at = np.concatenate([order[1:][equal], order[:-1][equal]])
                again[at] = again[at + 1] = again[at + 2] = True
                out[i, 4] = again.sum()
    return out


def count_text(docs: DataFrame, names: dict[str, str], text: str = "text") -> DataFrame:
    """Add the counts of COUNTS to each row, as columns named by ``names``.

    Counts cover the whole text; a null or blank text has zeros.
    """
    schema = T.StructType([*docs.schema.fields, *(T.StructField(names[c], T.LongType()) for c in COUNTS)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            parts = [count_block(data, offsets) for _, _, data, offsets in text_blocks(column)]
            counts = np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(counts[:, k]) for k in range(len(COUNTS)))],
                names=[*batch.schema.names, *(names[c] for c in COUNTS)])

    return docs.mapInArrow(counted, schema)


def fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def _measures(names: dict[str, str]) -> dict[str, Column]:
    words = F.greatest(F.col(names["n_words"]), F.lit(1))
    chars = F.greatest(F.col(names["word_chars"]), F.lit(1))
    return {"mean_word_length": chars / words, "symbol_share": F.col(names["n_symbols"]) / chars,
            "repeat_share": F.col(names["n_repeat_words"]) / words,
            "dup_line_share": F.col(names["n_dup_lines"]) / words * 10}


def group_limits(counted: DataFrame, names: dict[str, str], lang: str = "lang", source: str = "source",
                 spread: float = SPREAD, least_rows: int = 200) -> DataFrame:
    """Limits of every measure per language and source, from mergeable quantile sketches.

    A limit lies ``spread`` interquartile ranges beyond the quartile.  Only where that
    is less than half the distance in MEASURES, that distance counts instead.  A source
    with fewer than ``least_rows`` documents in a language takes the limits of the
    language: its sketches merge into that language's.  Texts that fail the base
    rules don't shape the limits.
    """
    measured = counted.where(~fails_base_rules(F.col(names["n_words"]), F.col(names["n_repeat_words"])))
    measures = _measures(names)
    groups = measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.kll_sketch_agg_double(m.cast("double")).alias(k) for k, m in measures.items()))
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(k).alias(f"all_{k}") for k in measures))
    both = groups.join(languages.withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang")))

    def quantile(name: str, q: float) -> Column:
        return F.when(F.col("rows") >= least_rows, F.kll_sketch_get_quantile_double(name, F.lit(q))).otherwise(
            F.kll_sketch_get_quantile_double(f"all_{name}", F.lit(q)))

    limits = []
    for name, least in MEASURES.items():
        low, mid, high = (quantile(name, q) for q in (0.25, 0.5, 0.75))
        reach = spread * (high - low)
        limits += [F.when(reach < least / 2, mid - least).otherwise(low - reach).alias(f"{name}_low"),
                   F.when(reach < least / 2, mid + least).otherwise(high + reach).alias(f"{name}_high")]
    return both.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *limits)


def judge_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                    spread: float = SPREAD, least_rows: int = 200) -> tuple[DataFrame, dict[str, str]]:
    """Every row with its counts, ``base_failed`` and ``kept``, and the names these columns got.

    A name that the table already uses gets underscores.  Null languages and
    sources form groups of their own; repeated rows are judged alike; an empty
    table gives an empty result.  A text without words fails the base rules.
    """
    names: dict[str, str] = {}
    for c in (*COUNTS, "base_failed", "kept"):
        names[c] = free_name([*docs.columns, *names.values()], c)
    counted = count_text(docs, names, text)
    # The limits need three columns only, so the first pass moves no texts back from the tasks.
    needed = docs.select(*dict.fromkeys([text, lang, source]))
    slim = count_text(needed, names, text).drop(text) if text not in (lang, source) else count_text(needed, names, text)
    limits = group_limits(slim, names, lang, source, spread, least_rows)
    joined = counted.join(limits, counted[lang].eqNullSafe(limits["limit_lang"])
                          & counted[source].eqNullSafe(limits["limit_source"]), "left")
    inside = reduce(lambda a, b: a & b, (
        F.coalesce(m.between(limits[f"{k}_low"], limits[f"{k}_high"]), F.lit(False)) for k, m in _measures(names).items()))
    failed = fails_base_rules(counted[names["n_words"]], counted[names["n_repeat_words"]])
    return joined.select(*(counted[c] for c in counted.columns), failed.alias(names["base_failed"]),
                         (~failed & inside).alias(names["kept"])), names


def keep_good_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that pass, with the same columns."""
    judged, names = judge_documents(docs, **settings)
    return judged.where(F.col(names["kept"])).select(*docs.columns)
