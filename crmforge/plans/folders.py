"""Folders of CSV files: loading the CRM's own exports, and profiling files of any kind."""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crmforge.functions.headers import quoted
from crmforge.operators.mapping import drop_summary_row, map_fields
from crmforge.operators.profile import profile_exports
from crmforge.sinks.writers import CONCURRENT_WRITES, keep_table
from crmforge.sources.exports import NoExportsLoaded, read_csv_export, value_columns
from crmforge.sources.inventory import detect_delimiters
from crmforge.spec import ExportSpec, SourceSpec

log = logging.getLogger(__name__)

READ_ERRORS = (PySparkException, Py4JJavaError, ValueError)


def load_crm_folder(spark: SparkSession, folder: str, spec: SourceSpec, out: str, **csv_options) -> DataFrame:
    """Find every export of ``spec`` by its CRM file name and keep it as a Parquet table in ``out``.

    Kept tables have the canonical field names and ``line_no``, and the values as they
    were.  The opening totals row is left out.  Returns, per file, the table, the file
    name, the rows, the null cells and the kept table's path.  A missing or unreadable file
    is skipped with a warning; the load fails if no file can be read.
    """

    def load(export: ExportSpec):
        table, name = export.tables[0], f"{export.tables[-1]}.csv"
        try:
            body = drop_summary_row(keep_table(read_csv_export(spark, os.path.join(folder, name), **csv_options), table))
            seen = Observation()
            nulls = [F.count_if(F.col(quoted(c)).isNull()) for c in value_columns(body)]
            path = os.path.join(out, table)
            map_fields(body.observe(seen, F.count(F.lit(1)).alias("rows"), sum(nulls[1:], nulls[0]).alias("nulls")), export).write.parquet(path)
            return table, name, seen.get["rows"], seen.get["nulls"], path
        except READ_ERRORS as exc:
            log.warning("skipping %s: %s", name, exc)

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        loaded = [row for row in pool.map(load, spec.exports) if row]
    if not loaded:
        raise NoExportsLoaded(f"no export could be read from {folder}")
    return spark.createDataFrame(loaded, "table string, file_name string, rows bigint, null_cells bigint, path string")


def profile_csv_folder(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Profile every CSV file of a folder, each with its own separator.

    One row per file and column: size, separator, rows, distinct and null shares, inferred
    type and first values.  A file that can't be read gives one row with the error.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    sizes = {os.path.basename(r.path): r.length for r in found.select("path", "length").collect()}
    # Spark lists empty files but gives no row for them.
    paths = {os.path.basename(path): path for path in map(unquote, found.inputFiles())}
    separators = {} if not sizes else {os.path.basename(unquote(r.path)): r.delimiter
                                       for r in detect_delimiters(spark, [paths[name] for name in sizes]).collect()}

    def read(name):
        try:
            return name, keep_table(read_csv_export(spark, paths[name], sep=separators.get(name, ","), encoding=encoding), "csv"), None
        except READ_ERRORS as exc:
            return name, None, str(exc)

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        read_files = list(pool.map(read, paths))
    listing = spark.createDataFrame([(name, sizes.get(name, 0), None if error else separators.get(name, ","), error) for name, _, error in read_files],
                                    "file string, size_bytes bigint, delimiter string, error string")
    tables = {name: df for name, df, error in read_files if not error}
    if not tables:
        profile = spark.createDataFrame([], "file string, column string, rows bigint, distinct_count bigint, distinct_pct double, "
                                            "null_pct double, inferred_type string, samples array<string>")
    else:
        profile = profile_exports(tables).withColumnRenamed("table", "file").drop("position")
    return listing.join(profile, "file", "left").select(
        "file", "column", "size_bytes", "delimiter", "rows", "distinct_count", "distinct_pct", "null_pct", "inferred_type", "samples", "error")
