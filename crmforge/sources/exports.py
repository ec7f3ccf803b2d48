"""Reading raw CRM exports.

Exports arrive either as Parquet tables that carry their own ``line_no``
order column, or as CSV files with a header.  Every value is read as text,
null tokens become SQL NULL and each row keeps its position in the export,
because "first" and "last" duplicates are defined by export order.
"""

from __future__ import annotations

import logging
import os
from typing import Iterable, Optional

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from crmforge.functions.cleanse import sql_text
from crmforge.functions.headers import quoted

log = logging.getLogger(__name__)

ORDER = "line_no"

# Cell texts read as missing values, matched exactly (case and spaces count).
NULL_TOKENS = ["", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL",
               "null", "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND",
               "1.#QNAN", "-1.#QNAN"]

EXPORT_TABLES = ["locations", "client_records", "staff_records", "service_records",
                 "package_sales", "appointment_services", "payment_records",
                 "product_sale_totals", "campaign_results", "client_sale_totals",
                 "line_item_details"]


class NoExportsLoaded(RuntimeError):
    """Raised when none of the requested exports could be read."""


def value_columns(df: DataFrame, order: str = ORDER) -> list[str]:
    return [c for c in df.columns if c != order]


def as_text_with_nulls(df: DataFrame, order: str = ORDER) -> DataFrame:
    """Cast every non-order column to string and turn null tokens into NULL."""
    tokens = ", ".join(sql_text(t) for t in NULL_TOKENS)
    exprs = [quoted(order)]
    for c in value_columns(df, order):
        v = f"CAST({quoted(c)} AS STRING)"
        exprs.append(f"CASE WHEN {v} IN ({tokens}) THEN NULL ELSE {v} END AS {quoted(c)}")
    return df.selectExpr(*exprs)


def _with_csv_line_numbers(raw: DataFrame, order: str = ORDER) -> DataFrame:
    """Number CSV rows 1..n in file order without a single-partition step.

    A row's position inside its split is its monotonically increasing id
    minus the split's smallest id; splits are ordered by file path, then by
    byte offset.  Only the per-split counts (one row per split) are gathered
    and broadcast to compute each split's starting line.
    """
    tagged = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_split"),
                        F.monotonically_increasing_id().alias("_mono"))
    splits = (tagged.groupBy("_file", "_split")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
              .withColumn("_start", F.coalesce(
                  F.sum("_n").over(Window.orderBy("_file", "_split")
                                   .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    numbered = tagged.join(F.broadcast(splits.select("_file", "_split", "_first", "_start")),
                           ["_file", "_split"])
    return numbered.select(
        (F.col("_start") + F.col("_mono") - F.col("_first") + 1).alias(order),
        *[F.col(quoted(c)) for c in raw.columns])


def has_long_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> bool:
    """Whether a record of a CSV file may span lines: then a line has an odd number of quotes.

    Lone carriage returns and blank lines with spaces count too, since they only stay as
    they are when the file is read in one piece, and so does an encoding unlike ASCII.
    """
    if encoding.upper() not in ("UTF-8", "US-ASCII", "ISO-8859-1", "WINDOWS-1252"):
        return True
    line = F.regexp_replace("value", "\r$", "")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    odd = (quotes % 2 == 1) | F.contains(line, F.lit("\r")) | ((line != "") & (F.trim(line) == ""))
    return not spark.read.option("lineSep", "\n").text(path).filter(odd).isEmpty()


def read_csv_export(spark: SparkSession, path: str, sep: str = ",",
                    multi_line: Optional[bool] = None, encoding: str = "UTF-8",
                    order: str = ORDER) -> DataFrame:
    """Read one CSV export as text with a 1-based ``line_no`` in file order.

    Doubled quotes escape quotes and quoted fields may span lines, as CRM
    exports do.  ``multi_line`` makes a file one split.  Unless it is given, only
    files with a record that may span lines are read so, and others in parallel.
    """
    if multi_line is None:
        multi_line = has_long_records(spark, path, encoding)
    raw = (spark.read.option("header", True).option("sep", sep).option("escape", '"')
           .option("multiLine", multi_line).option("encoding", encoding)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "PERMISSIVE").csv(path))
    if not raw.columns:
        raise ValueError(f"{path} is empty: it has no header row")
    return as_text_with_nulls(_with_csv_line_numbers(raw, order), order)


def read_parquet_export(spark: SparkSession, path: str, order: str = ORDER) -> DataFrame:
    """Read one Parquet export that carries its own order column."""
    df = spark.read.parquet(path)
    if order not in df.columns:
        raise ValueError(f"{path} has no order column {order!r}")
    return as_text_with_nulls(df, order)


def export_path(folder: str, table: str, fmt: str) -> str:
    return os.path.join(folder, f"{table}.{fmt}")


def scan_exports(spark: SparkSession, folder: str,
                 tables: Optional[Iterable[str]] = None, fmt: str = "parquet",
                 file_names: Optional[dict[str, Iterable[str]]] = None, **csv_options) -> dict[str, DataFrame]:
    """Read each export under ``folder`` as text, keeping export order.

    ``file_names`` lists the names a table's file may have, as the CRM gives them
    (``SourceSpec.file_names``); without it the file is named like the table.
    A missing or unreadable export is skipped with a warning; if none loads
    the run fails with ``NoExportsLoaded``.
    """
    tables = list(tables or file_names or EXPORT_TABLES)
    loaded: dict[str, DataFrame] = {}
    for table in tables:
        for name in (file_names or {}).get(table, (table,)):
            path = export_path(folder, name, fmt)
            try:
                if fmt == "parquet":
                    loaded[table] = read_parquet_export(spark, path)
                else:
                    loaded[table] = read_csv_export(spark, path, **csv_options)
                break
            except (AnalysisException, ValueError, Py4JJavaError, PySparkException) as exc:
                # Missing, unreadable or corrupt: skip this file and keep the others.
                log.warning("skipping export %s: %s", name, exc)
    if not loaded:
        raise NoExportsLoaded(f"no export could be read from {folder}")
    return loaded


def scan_summary(exports: dict[str, DataFrame], order: str = ORDER) -> DataFrame:
    """One row per table: all rows, and null cells outside the order column."""
    parts = []
    for table, df in exports.items():
        nulls = [F.col(quoted(c)).isNull().cast("long") for c in value_columns(df, order)]
        cell_nulls = sum(nulls[1:], nulls[0]) if nulls else F.lit(0).cast("long")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.coalesce(F.sum(cell_nulls), F.lit(0)).cast("long").alias("null_cells"))
                     .select(F.lit(table).alias("table"), "rows", "null_cells"))
    return _union_all(parts)


def keep_exports(exports: dict[str, DataFrame], folder: str, order: str = ORDER) -> DataFrame:
    """Write each export to ``<folder>/<table>.parquet``, null tokens as nulls; return rows and null cells per table.

    The cells are counted while they are written.
    """
    counts = []
    for table, df in exports.items():
        seen = Observation()
        nulls = [F.count_if(F.col(quoted(c)).isNull()).alias(f"n{i}") for i, c in enumerate(value_columns(df, order))]
        df.observe(seen, F.count(F.lit(1)).alias("rows"), *nulls).write.mode("overwrite").parquet(export_path(folder, table, "parquet"))
        got = dict(seen.get)
        counts.append((table, got.pop("rows"), sum(got.values())))
    spark = next(iter(exports.values())).sparkSession
    return spark.createDataFrame(counts, "table string, rows bigint, null_cells bigint")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
