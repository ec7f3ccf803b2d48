"""The profiling run: what is in a folder of exports, written as datasets.

Writes, under one output folder:
- ``tables``: every export file with its column names, column count, row count
  and any read error (a file that fails is listed and the run goes on);
- ``columns``: per table and column, distinct and null shares, inferred type
  and the first three sample values;
- ``first_rows/<table>``: each readable table's first rows in export order.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from crmforge.operators.profile import first_rows, profile_exports
from crmforge.sinks import writers as W
from crmforge.sources.exports import EXPORT_TABLES, scan_exports
from crmforge.sources.inventory import inventory

FIRST_ROWS = 5


def write_first_rows(exports: dict[str, DataFrame], out: str, n: int = FIRST_ROWS,
                     fmt: str = "json") -> dict[str, str]:
    """Write each table's first ``n`` rows in export order; returns the path per table."""
    paths = {t: os.path.join(out, "first_rows", t) for t in exports}

    def write(table):
        W.write_table(first_rows(exports[table], n), paths[table], fmt)

    with ThreadPoolExecutor(max_workers=W.CONCURRENT_WRITES) as pool:
        list(pool.map(write, exports))
    return paths


def write_profile(spark: SparkSession, folder: str, out: str, tables: list[str] = EXPORT_TABLES,
                  fmt: str = "json", file_format: str = "parquet") -> DataFrame:
    """Profile every export in ``folder`` into ``out``; returns the written column profile."""
    W.write_table(inventory(spark, folder, list(tables), file_format), os.path.join(out, "tables"), fmt)
    exports = scan_exports(spark, folder, tables, file_format)
    profile = profile_exports(exports)
    columns = os.path.join(out, "columns")
    W.write_table(profile, columns, fmt)
    write_first_rows(exports, out, fmt=fmt)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in profile.schema.fields)
    return W.read_written(spark, columns, schema, fmt)
