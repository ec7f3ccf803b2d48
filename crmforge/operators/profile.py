"""Profiling of raw exports: per-column shares, inferred types and samples.

Every table is unpivoted to (table, column, line_no, value) and all tables
are profiled together.  Values are first reduced to one row per distinct
value per column (a map-side combined aggregate), so both the exact distinct
counts and the per-value type tests run on distinct values only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmforge.functions import cleanse as C
from crmforge.functions.headers import quoted
from crmforge.sources.exports import ORDER, value_columns

INT_TEXT = r"^\s*[+-]?\d+\s*$"
SAMPLE_WIDTH = 100
SAMPLE_COUNT = 3
# Where samples are looked for first.
OPENING_LINES = 1000


def long_values(exports: dict[str, DataFrame], order: str = ORDER) -> DataFrame:
    """All cells of all tables as (table, column, line_no, value)."""
    parts = []
    for table, df in exports.items():
        cols = value_columns(df, order)
        if not cols:
            continue
        stacked = df.select(F.col(order).alias("line_no"),
                            F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                                         F.col(quoted(c)).cast("string").alias("value"))
                                                for c in cols])).alias("_cell"))
        parts.append(stacked.select(F.lit(table).alias("table"), "_cell.column", "line_no", "_cell.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_catalog(exports: dict[str, DataFrame], order: str = ORDER) -> DataFrame:
    """Every (table, column) with its position, from schema metadata."""
    spark = next(iter(exports.values())).sparkSession
    rows = [(t, c, i + 1) for t, df in exports.items() for i, c in enumerate(value_columns(df, order))]
    return spark.createDataFrame(rows, "table string, column string, position bigint")


def table_rows(exports: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
             for t, df in exports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pct(part, whole):
    return F.when(whole > 0, F.round(F.lit(100.0) * part / whole, 2)).otherwise(F.lit(0.0))


def column_statistics(exports: dict[str, DataFrame], order: str = ORDER) -> DataFrame:
    """Per (table, column): rows, distinct count, distinct and null percentages, inferred type."""
    per_value = long_values(exports, order).groupBy("table", "column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    stats = per_value.groupBy("table", "column").agg(
        F.count(v).alias("distinct_count"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.bool_and(F.when(v.isNotNull(), v.rlike(INT_TEXT))).alias("all_int"),
        F.bool_and(F.when(v.isNotNull(), C.is_number_text("value"))).alias("all_number"),
        F.bool_and(F.when(v.isNotNull(), F.lower(v).isin("true", "false"))).alias("all_bool"),
        F.bool_or(F.when(v.isNotNull() & C.may_be_timestamp("value"),
                         C.clean_timestamp("value").isNotNull())).alias("any_date"))
    cat = column_catalog(exports, order).join(table_rows(exports), "table")
    s = cat.join(stats, ["table", "column"], "left")
    rows = F.col("rows")
    distinct = F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long")
    nulls = F.coalesce(F.col("nulls"), F.lit(0))
    has_null = nulls > 0
    all_null = distinct == 0
    inferred = (F.when(all_null, F.lit("float64"))
                .when(F.col("all_int") & ~has_null, F.lit("int64"))
                .when(F.col("all_number"), F.lit("float64"))
                .when(F.col("all_bool") & ~has_null, F.lit("bool"))
                .when(F.coalesce(F.col("any_date"), F.lit(False)), F.lit("datetime"))
                .otherwise(F.lit("object")))
    return s.select("table", "column", "position", rows.alias("rows"),
                    distinct.alias("distinct_count"),
                    _pct(distinct, rows).alias("distinct_pct"),
                    _pct(nulls, rows).alias("null_pct"),
                    inferred.alias("inferred_type"))


def _cut(v):
    return F.when(F.length(v) > SAMPLE_WIDTH,
                  F.concat(F.substring(v, 1, SAMPLE_WIDTH), F.lit("..."))).otherwise(v)


def _first_values(exports: dict[str, DataFrame], order: str, n: int) -> DataFrame:
    vals = long_values(exports, order).filter(F.col("value").isNotNull())
    w = Window.partitionBy("table", "column").orderBy("line_no")
    ranked = vals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("table", "column", F.col("rank").cast("long").alias("rank"),
                         _cut(F.col("value")).alias("value"))


def column_samples(exports: dict[str, DataFrame], order: str = ORDER,
                   n: int = SAMPLE_COUNT) -> DataFrame:
    """Per (table, column): the first ``n`` non-null values in export order, cut to 100 characters.

    Most columns have them within the first ``OPENING_LINES`` lines, and only those are
    read for them.  Only columns with fewer values there are searched whole.
    """
    starts = reduce(DataFrame.union, (df.agg(F.min(order).cast("long").alias("line")).select(F.lit(t).alias("t"), "line") for t, df in exports.items()))
    first = {r["t"]: r["line"] for r in starts.collect()}
    heads = {t: df.filter(F.col(order) < first[t] + OPENING_LINES) for t, df in exports.items() if first[t] is not None}
    if not any(value_columns(df, order) for df in heads.values()):
        return _first_values({t: df.limit(0) for t, df in exports.items()}, order, n)
    opening = _first_values(heads, order, n)
    found = opening.collect()
    enough = {(r["table"], r["column"]) for r in found if r["rank"] == n}
    sparse = {t: [c for c in value_columns(exports[t], order) if (t, c) not in enough] for t in heads}
    out = next(iter(exports.values())).sparkSession.createDataFrame([r for r in found if (r["table"], r["column"]) in enough], opening.schema)
    if any(sparse.values()):
        out = out.union(_first_values({t: exports[t].select(order, *map(quoted, columns)) for t, columns in sparse.items() if columns}, order, n))
    return out


def first_rows(df: DataFrame, n: int = 5, order: str = ORDER) -> DataFrame:
    """The table's first ``n`` rows in export order.

    The cut-off is found from the order column alone (a top-n over one
    column), then only rows up to it are read in full.  As a literal, the
    cut-off reaches the file scan, so Parquet skips every row group past it
    instead of reading whole tables for a few rows.
    """
    cut = df.select(order).orderBy(order).limit(n).agg(F.max(order)).first()[0]
    if cut is None:
        return df.limit(0)
    return df.filter(F.col(order) <= F.lit(cut)).orderBy(order).limit(n)


def profile_exports(exports: dict[str, DataFrame], order: str = ORDER) -> DataFrame:
    """Per (table, column): shares, inferred type and the first sample values."""
    stats = column_statistics(exports, order)
    samples = (column_samples(exports, order)
               .groupBy("table", "column")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("_s"))
               .select("table", "column", F.transform("_s", lambda x: x["value"]).alias("samples")))
    out = stats.join(samples, ["table", "column"], "left")
    return out.select("table", "column", "position", "rows", "distinct_count", "distinct_pct",
                      "null_pct", "inferred_type",
                      F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"))
