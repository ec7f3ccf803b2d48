"""Map the exports of an unknown CRM to known ones, judging columns by their values alone."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from crmforge.functions.headers import quoted
from crmforge.sources.exports import value_columns
from crmforge.spec import ExportSpec, Field, SourceSpec

# What is compared of a value, and how much it counts.
TRAITS = {"value": 3.0, "start": 2.0, "shape": 2.0, "end": 1.0}
LEAST_SCORE = 0.1


def _columns(exports: dict[str, DataFrame]) -> list[tuple[str, str]]:
    return [(table, c) for table, df in exports.items() for c in value_columns(df)]


def _filled_cells(exports: dict[str, DataFrame]) -> tuple[list[int], list[float]]:
    """Each column's filled cells, and their share of its cells."""
    counts = [df.agg(F.array(F.count(F.lit(1)), *(F.count(quoted(c)) for c in value_columns(df))).alias("n")).select(F.lit(i).alias("i"), "n")
              for i, df in enumerate(exports.values())]
    found = [(n, n / max(r["n"][0], 1)) for r in sorted(reduce(DataFrame.union, counts).collect()) for n in r["n"][1:]]
    return [n for n, _ in found], [share for _, share in found]


def column_traits(exports: dict[str, DataFrame]) -> DataFrame:
    """Per column and trait: the share of its filled cells that have it, and its share of filled cells.

    Traits are the value itself without case and outer spaces, its first and last four
    characters, and its shape: each digit as 9 and each run of letters as a.  Columns
    are numbered in the order of the exports.
    """
    cells, at = [], 0
    for df in exports.values():
        numbered = [F.struct(F.lit(at + i).alias("column"), F.lower(F.trim(quoted(c))).alias("trait")) for i, c in enumerate(value_columns(df))]
        cells.append(df.select(F.inline(F.array(*numbered))))
        at += len(numbered)
    # Equal values are counted before anything is derived from them.
    values = reduce(DataFrame.union, cells).filter("trait IS NOT NULL").groupBy("column", "trait").agg(F.count(F.lit(1)).alias("n"))
    derived = {"start": F.left("trait", F.lit(4)), "end": F.right("trait", F.lit(4)),
               "shape": F.translate(F.regexp_replace("trait", r"\p{L}+", "a"), "012345678", "999999999")}
    parts = F.array(*(F.struct(F.lit(k).alias("kind"), v.alias("part")) for k, v in derived.items()))
    counted = values.select("column", "n", F.inline(parts)).groupBy("column", "kind", "part").agg(F.sum("n").alias("n"))
    filled, share = (F.get(F.array(*map(F.lit, numbers)), F.col("column")) for numbers in _filled_cells(exports))
    return values.select("column", F.lit("value").alias("kind"), "trait", "n").union(counted).select(
        "column", "kind", "trait", (F.col("n") / filled).alias("share"), share.alias("filled"))


def column_likeness(known: DataFrame, new: DataFrame) -> DataFrame:
    """``header``, ``column`` and ``score`` from 0 to 1 for a new and a known column that share a trait.

    Two columns are as alike as their traits overlap, less the difference in how often they are filled.
    """
    new = new.select(F.col("column").alias("header"), "kind", "trait", F.col("share").alias("new_share"), F.col("filled").alias("new_filled"))
    weight = F.create_map(*(F.lit(x) for k, w in TRAITS.items() for x in (k, w / sum(TRAITS.values()))))
    # Each column has a trait once, so a trait joins at most all columns with each other, not their rows.
    overlap = F.sum(F.least("share", "new_share") * F.element_at(weight, F.col("kind")))
    filled = 1 - F.abs(F.first("filled") - F.first("new_filled"))
    return known.join(new, ["kind", "trait"]).groupBy("header", "column").agg(F.least(F.lit(1.0), overlap * filled).alias("score"))


def _one_to_one(pairs: list[tuple[float, str, str]]) -> dict[str, tuple[str, float]]:
    """The best pair first, then the best of the headers and columns that are left."""
    out, taken = {}, set()
    for score, header, column in sorted(pairs, key=lambda p: (-p[0], p[1], p[2])):
        if header not in out and column not in taken:
            out[header] = (column, score)
            taken.add(column)
    return out


def map_new_crm(known: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """For each header of the new files, the known table and column that it seems to be.

    All suggestions for a file name one table, the one whose columns fit best in sum,
    and no column twice.  A header that nothing fits has null for both and a score of 0.
    """
    pairs = defaultdict(lambda: defaultdict(list))
    headers, columns = _columns(new), _columns(known)
    for r in column_likeness(column_traits(known), column_traits(new)).filter(F.col("score") >= LEAST_SCORE).collect():
        (file, header), (table, column) = headers[r["header"]], columns[r["column"]]
        pairs[file][table].append((r["score"], header, column))
    rows = []
    for file, df in new.items():
        fits = {table: _one_to_one(found) for table, found in sorted(pairs[file].items())}
        table = max(fits, key=lambda t: sum(score for _, score in fits[t].values()), default=None)
        for header in value_columns(df):
            column, score = fits[table].get(header, (None, 0.0)) if table else (None, 0.0)
            rows.append((file, header, table if column else None, column, score))
    return next(iter(new.values())).sparkSession.createDataFrame(rows, "file string, header string, table string, column string, score double")


def as_export_specs(suggested: Iterable[Row], spec: SourceSpec) -> tuple[ExportSpec, ...]:
    """The suggestions as specs that read the new files into the canonical fields of ``spec``.

    Columns that ``spec`` doesn't map are left out.
    """
    targets = {(t, h): (e, f.target) for e in spec.exports for t in e.tables for f in e.fields for h in f.headers}
    fields, exports = defaultdict(list), {}
    for r in suggested:
        if (r["table"], r["column"]) in targets:
            exports[r["file"]], target = targets[r["table"], r["column"]]
            fields[r["file"]].append(Field(target, (r["header"],)))
    return tuple(ExportSpec(e.name, (file,), tuple(fields[file]), e.kind, e.rules) for file, e in exports.items())
