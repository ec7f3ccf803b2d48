"""How much of their scheduled time staff members are booked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def _second(c: str) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def covered_seconds(spans: DataFrame, out: str) -> DataFrame:
    """Per ``staff_id`` and month, the seconds that at least one span from ``start`` to ``end`` covers.

    Spans are split at midnight, so the sort that merges overlaps sees one day
    of one person at a time.  Spans with a null, or that don't end after they start, are skipped.
    """
    whole = spans.filter(F.col("staff_id").isNotNull() & (F.col("end") > F.col("start")))
    first, last = F.to_date("start"), F.to_date("end")
    days = whole.select("staff_id", "start", "end", F.explode(F.sequence(first, last)).alias("day"))
    parts = days.select("staff_id", "day", F.when(F.col("day") == first, _second("start")).otherwise(0).alias("a"),
                        F.when(F.col("day") == last, _second("end")).otherwise(DAY).alias("b")).distinct()
    w = Window.partitionBy("staff_id", "day").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("b") - F.greatest("a", F.coalesce(F.max("b").over(w), F.lit(0))))
    return (parts.filter("b > a").select("staff_id", F.trunc("day", "month").alias("month"), new.alias("new"))
            .groupBy("staff_id", "month").agg(F.sum("new").alias(out)))


def staff_utilization(shifts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per staff member and month: hours scheduled, hours booked and the booked share in percent.

    Both tables have ``staff_id``, ``start`` and ``end``.  Overlapping or repeated
    spans count once.  The share is null in a month without shifts, and over 100
    where bookings lie outside the shifts.
    """
    both = covered_seconds(shifts, "scheduled").join(covered_seconds(bookings, "booked"), ["staff_id", "month"], "full")
    scheduled, booked = (F.coalesce(c, F.lit(0)) for c in ("scheduled", "booked"))
    return both.select("staff_id", "month", (scheduled / 3600).alias("hours_scheduled"), (booked / 3600).alias("hours_booked"),
                       F.when(scheduled > 0, 100 * booked / scheduled).alias("utilization_pct"))
