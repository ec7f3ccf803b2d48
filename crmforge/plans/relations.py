"""Find which export columns refer to each other, from their values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.functions.headers import quoted
from crmforge.sources.exports import value_columns

MASK_BITS = 62


def find_related_columns(exports: dict[str, DataFrame], least_share: float = 0.9) -> DataFrame:
    """Ordered pairs of columns from two tables where most distinct values of the first occur in the second.

    Every distinct value is looked up once: a bit per column marks where it occurs.
    Few combinations of columns differ, so counting values per combination leaves a
    small table, and all pairs of columns are read off that.
    """
    columns = [(t, c) for t, df in exports.items() for c in value_columns(df)]
    masks = [f"m{i}" for i in range(len(columns) // MASK_BITS + 1)]
    cells, number = [], 0
    for df in exports.values():
        marked = []
        for c in value_columns(df):
            bits = [F.lit(1 << number % MASK_BITS if i == number // MASK_BITS else 0).cast("long").alias(m) for i, m in enumerate(masks)]
            marked.append(F.struct(F.col(quoted(c)).alias("value"), *bits))
            number += 1
        cells.append(df.select(F.inline(F.array(*marked))).filter(F.col("value").isNotNull()))
    found = reduce(DataFrame.union, cells).groupBy("value").agg(*(F.bit_or(m).alias(m) for m in masks))
    held = F.array_compact(F.array(*(
        F.when(F.col(masks[i // MASK_BITS]).bitwiseAND(F.lit(1 << i % MASK_BITS)) != 0, F.lit(i)) for i in range(len(columns)))))
    sets = found.groupBy(*masks).agg(F.count(F.lit(1)).alias("values")).select("values", held.alias("held"))
    # No list is empty.  A plain explode would test for that, and Spark would build the list of every value for the test.
    pairs = (sets.select("values", "held", F.explode_outer("held").alias("a")).select("values", "a", F.explode_outer("held").alias("b"))
             .groupBy("a", "b").agg(F.sum("values").alias("shared")))
    whole = pairs.filter(F.col("a") == F.col("b")).select("a", F.col("shared").alias("distinct_count"))
    names = F.array(*(F.struct(F.lit(t).alias("t"), F.lit(c).alias("c")) for t, c in columns))
    share = F.col("shared") / F.col("distinct_count")
    named = pairs.join(whole, "a").select(F.get(names, F.col("a")).alias("one"), F.get(names, F.col("b")).alias("two"), "distinct_count", "shared", share.alias("share"))
    return named.filter((F.col("one.t") != F.col("two.t")) & (F.col("share") >= least_share)).select(
        F.col("one.t").alias("table"), F.col("one.c").alias("column"), F.col("two.t").alias("other_table"), F.col("two.c").alias("other_column"),
        "distinct_count", "shared", "share")
