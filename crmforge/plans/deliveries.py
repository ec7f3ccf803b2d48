"""Compare deliveries of the exports through small stored summaries.

A summary has one row per column: row and null counts, a sketch of its distinct
values and one of how its numbers and times are spread.  Sketches have a fixed size
and can be merged, so no delivery is ever read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmforge.functions import cleanse as C
from crmforge.functions.headers import quoted
from crmforge.sources.exports import value_columns

# Distinct counts are off by about 0.8 %, shares of values by about 0.3 %.
DISTINCT_BITS, SPREAD_SIZE = 14, 1000
# Equal parts that a spread is cut into when two are compared.
PARTS = 200


def summarize_delivery(exports: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, from a single pass over each table."""
    time = F.when(C.may_be_timestamp("value"), F.unix_seconds(C.clean_timestamp("value").cast("timestamp"))).cast("double")
    spread = lambda v: F.struct(F.count(v).alias("n"), F.kll_sketch_agg_double(v, SPREAD_SIZE).alias("sketch"))
    parts = []
    for table, df in exports.items():
        cells = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(quoted(c)).alias("value")) for c in value_columns(df)))))
        parts.append(cells.select("column", "value", C.clean_number("value").alias("number"), time.alias("time")).groupBy("column").agg(
            F.count(F.lit(1)).alias("rows"), F.count("value").alias("filled"), F.theta_sketch_agg("value", DISTINCT_BITS).alias("distinct"),
            spread("number").alias("numbers"), spread("time").alias("times")).select(F.lit(table).alias("table"), "*"))
    return reduce(DataFrame.union, parts)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """The summary of several deliveries together."""
    spread = lambda c: F.struct(F.sum(f"{c}.n").alias("n"), F.kll_merge_agg_double(f"{c}.sketch", SPREAD_SIZE).alias("sketch")).alias(c)
    return reduce(DataFrame.union, summaries).groupBy("table", "column").agg(
        F.sum("rows").alias("rows"), F.sum("filled").alias("filled"), F.theta_union_agg("distinct", DISTINCT_BITS).alias("distinct"), spread("numbers"), spread("times"))


def _cut(spread: str) -> Column:
    """The values in the middle of each part of a spread; null where it has none."""
    return F.when(F.col(f"{spread}.n") > 0, F.kll_sketch_get_quantile_double(f"{spread}.sketch", F.array(*(F.lit((i + 0.5) / PARTS) for i in range(PARTS)))))


def _largest_gap(old: Column, new: Column) -> Column:
    """The largest difference between the shares of two cut spreads at or below a value."""
    below = lambda values, v: F.size(F.filter(values, lambda x: x <= v))
    return F.array_max(F.transform(F.array_distinct(F.concat(old, new)), lambda v: F.abs(below(old, v) - below(new, v)))) / PARTS


def compare_deliveries(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed per column between two summaries.

    ``unseen_pct`` is the share of the new distinct values that the old delivery
    lacks.  ``shift`` is the largest difference between the shares of old and of new
    values at or below any one value: of numbers if the column has any, else of times.
    Both are null where a delivery has no such values.
    """
    both = old.select("table", "column", *(F.col(c).alias(f"{c}_old") for c in old.columns[2:])).join(
        new.select("table", "column", *(F.col(c).alias(f"{c}_new") for c in new.columns[2:])), ["table", "column"])
    nulls = lambda side: F.when(F.col(f"rows_{side}") == 0, F.lit(0.0)).otherwise(
        F.round(100 * (F.col(f"rows_{side}") - F.col(f"filled_{side}")) / F.col(f"rows_{side}"), 2)).alias(f"null_pct_{side}")
    count = lambda side: F.theta_sketch_estimate(f"distinct_{side}").cast("long").alias(f"distinct_{side}")
    unseen = F.when((F.col("filled_old") > 0) & (F.col("filled_new") > 0),
                    100 * F.theta_sketch_estimate(F.theta_difference("distinct_new", "distinct_old")) / F.theta_sketch_estimate("distinct_new"))
    kind = F.when(F.col("numbers_old.n") + F.col("numbers_new.n") > 0, "numbers").otherwise("times")
    both = both.withColumns({f"cut_{side}": F.when(kind == "numbers", _cut(f"numbers_{side}")).otherwise(_cut(f"times_{side}")) for side in ("old", "new")})
    shift = F.when(F.col("cut_old").isNotNull() & F.col("cut_new").isNotNull(), _largest_gap(F.col("cut_old"), F.col("cut_new")))
    return both.select("table", "column", "rows_old", "rows_new", nulls("old"), nulls("new"), count("old"), count("new"), unseen.alias("unseen_pct"), shift.alias("shift"))
