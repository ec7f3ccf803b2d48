"""Sequences of services that many clients go through."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.plans.visits import attended
from crmforge.sinks.writers import keep_table


def find_visit_patterns(appointments: DataFrame, services: DataFrame, least_clients: int = 3, least_share: float = 0.001) -> DataFrame:
    """Every sequence of two or more services that enough clients followed, each step on a later day.

    Sequences grow by one service at a time, and only those with enough clients grow
    on.  Per client and sequence the earliest day on which it can end is all that the
    next step needs, so each has one row however often it was followed.
    ``follow_share`` is the share of those who followed all but the last step.
    """
    known = services.select(F.col("source_id").alias("service_id"))
    came = attended(appointments).filter("client_resolved").join(known, "service_id", "left_semi")
    visits = keep_table(came.select(F.col("client_source_id").alias("client"), F.to_date("scheduled_at").alias("day"), F.col("service_id").alias("next")).distinct(), "visit-days")
    least = max(least_clients, visits.select("client").distinct().count() * least_share)

    def frequent(ends: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Sequences with enough clients, and the rows of those."""
        ends = keep_table(ends, name)
        counts = keep_table(ends.groupBy("pattern").agg(F.count(F.lit(1)).alias("clients")).filter(F.col("clients") >= least), f"{name}-counts")
        return counts, ends.join(counts.select("pattern"), "pattern", "left_semi")

    counts, ends = frequent(visits.groupBy("client", F.col("next").alias("pattern")).agg(F.min("day").alias("end")), "patterns")
    visits = visits.join(counts.select(F.col("pattern").alias("next")), "next", "left_semi")
    levels, length = [], 1
    while not counts.isEmpty():
        length += 1
        grown = ends.join(visits, "client").filter(F.col("day") > F.col("end")).groupBy("client", F.col("pattern").alias("before"), "next").agg(F.min("day").alias("end"))
        before = counts.select(F.col("pattern").alias("before"), F.col("clients").alias("started"))
        counts, ends = frequent(grown.select("client", F.concat_ws(" > ", "before", "next").alias("pattern"), "end"), "patterns")
        shorter = F.expr("left(pattern, length(pattern) - length(substring_index(pattern, ' > ', -1)) - 3)")
        levels.append(counts.withColumn("before", shorter).join(before, "before").select(
            "pattern", F.lit(length).alias("length"), "clients", (F.col("clients") / F.col("started")).alias("follow_share")))
    none = visits.limit(0).select(F.col("next").alias("pattern"), F.lit(0).alias("length"), F.lit(0).cast("long").alias("clients"), F.lit(0.0).alias("follow_share"))
    return reduce(DataFrame.union, levels, none)
