"""Writing canonical entities, issues and run reports.

Every write uses overwrite mode into a folder owned by the run, so a rerun
after a failure replaces partial output instead of adding rows twice.
"""

from __future__ import annotations

import json
import os
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import Optional

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crmforge.session import shared_folder

SUPPORTED_FORMATS = ("json", "parquet")
# Canonical ids are hexadecimal text without repeats, which zstd halves and snappy, the default, doesn't.
PARQUET_COMPRESSION = "zstd"


def safe_name(name: str) -> str:
    """Every character that is not an ASCII letter or digit becomes '_'."""
    return re.sub(r"[^A-Za-z0-9]", "_", name)


def run_folder(root: str, business_name: str, run_at: datetime) -> str:
    """Output folder named after the business and the run time."""
    return os.path.join(root, f"{safe_name(business_name)}_{run_at:%Y%m%d_%H%M%S}")


def _json_ready(df: DataFrame) -> DataFrame:
    """Timestamps as ISO 8601 text; maps and arrays stay JSON objects and lists."""
    cols = []
    for name, dtype in df.dtypes:
        if dtype.startswith("timestamp"):
            cols.append(F.date_format(F.col(name), "yyyy-MM-dd'T'HH:mm:ss").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "json",
                partition_by: Optional[list[str]] = None, json_compression: str = "none") -> None:
    """Write one dataset, replacing what a previous run left there.  Unknown formats fall back to JSON.

    JSON repeats every field name in every row; ``json_compression="gzip"`` makes large
    datasets several times smaller, and Spark reads them as before.
    """
    fmt = fmt if fmt in SUPPORTED_FORMATS else "json"
    writer = (_json_ready(df) if fmt == "json" else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "json":
        writer.option("ignoreNullFields", "false").option("compression", json_compression).json(path)
    else:
        writer.option("compression", PARQUET_COMPRESSION).parquet(path)


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that no later step repeats its work."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counted(df: DataFrame, path: str, fmt: str = "json",
                  partition_by: Optional[list[str]] = None, json_compression: str = "none", **metrics) -> dict:
    """Write a dataset and return its row count (and extra metrics) observed during the write.

    The counts come from the write job itself, so no second pass over the data is needed.
    """
    obs = Observation()
    exprs = [F.count(F.lit(1)).alias("rows")] + [m.alias(k) for k, m in metrics.items()]
    write_table(df.observe(obs, *exprs), path, fmt, partition_by, json_compression)
    return dict(obs.get)


# Independent writes submitted at once.  Each is its own Spark job; running a
# few side by side keeps the cluster busy while small entities finish, and
# Spark shares cached parents between them.
CONCURRENT_WRITES = 4


def entity_path(folder: str, name: str) -> str:
    return os.path.join(folder, "entities", name)


def write_entities(entities: dict[str, DataFrame], folder: str, fmt: str = "json",
                   concurrency: int = CONCURRENT_WRITES, json_compression: str = "none") -> dict[str, int]:
    """Write one dataset per entity, a few at a time; return the rows written per entity."""
    def write(item):
        name, df = item
        return name, int(write_counted(df, entity_path(folder, name), fmt, json_compression=json_compression)["rows"])

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        written = dict(pool.map(write, entities.items()))
    return {name: written[name] for name in entities}


def read_written(spark: SparkSession, path: str, schema: str, fmt: str = "json") -> DataFrame:
    """Read back columns of a dataset this run wrote, parsing only the named fields."""
    fmt = fmt if fmt in SUPPORTED_FORMATS else "json"
    reader = spark.read.schema(schema)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def write_issues(issues: DataFrame, folder: str, fmt: str = "json") -> dict:
    """All issues, partitioned by severity; returns error and warning counts."""
    got = write_counted(issues, os.path.join(folder, "issues"), fmt, ["severity"],
                        errors=F.count_if(F.col("severity") == "error"),
                        warnings=F.count_if(F.col("severity") == "warning"))
    return {"errors": int(got["errors"]), "warnings": int(got["warnings"])}


def write_manifest(spark: SparkSession, folder: str, manifest: dict) -> str:
    """A one-row JSON dataset describing the run."""
    path = os.path.join(folder, "manifest")
    line = json.dumps(manifest, default=str, sort_keys=True)
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path
