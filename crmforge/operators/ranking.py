"""Scores by rank over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Whole numbers that share a range when lower rows are counted.
RANGE_WIDTH = 10_000


def _sum_before(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def with_share_scores(df: DataFrame, values: dict[str, Column], parts: int = 5) -> DataFrame:
    """Add a column per entry: 1 plus the whole part of ``parts`` * (rows with a lower value) / (all rows).

    Values are whole numbers without nulls.  Rows are first counted per value.
    Lower rows are then summed over ranges of values, and inside each range over its
    values, so no task sorts more than one row per range or per value of a range.
    ``df`` is read once per score, so pass a stored table.
    """
    out = df
    for name, value in values.items():
        counts = (df.groupBy(value.cast("long").alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("_range", F.floor(F.col("_value") / RANGE_WIDTH)))
        ranges = counts.groupBy("_range").agg(F.sum("_n").alias("_rows"))
        ranges = ranges.select("_range", _sum_before("_rows", Window.orderBy("_range")).alias("_below"),
                               F.sum("_rows").over(Window.partitionBy()).alias("_all"))
        inside = _sum_before("_n", Window.partitionBy("_range").orderBy("_value"))
        scores = (counts.withColumn("_inside", inside).join(ranges, "_range")
                  .select("_value", (F.expr(f"{parts} * (_below + _inside) div _all") + 1).cast("int").alias(name)))
        out = out.withColumn("_value", value.cast("long")).join(scores, "_value").drop("_value")
    return out
