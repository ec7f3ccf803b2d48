"""Which purchase or payment belongs to which visit, who is likely to return, and when it is busiest.

Purchases, payments and visits of a client are matched in order of time.  Instead of
walking through them one by one, running totals over the ordered events tell which
of them meet, so all clients are handled at once by window functions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmforge.plans.engagement import ATTENDED_STATES
from crmforge.sinks.writers import keep_table

MATCH_DAYS = 30


def attended(appointments: DataFrame) -> DataFrame:
    """Appointments with a time at which the client showed up."""
    return appointments.filter(F.col("scheduled_at").isNotNull() & F.lower(F.trim("status")).isin(ATTENDED_STATES))


def track_package_balance(purchases: DataFrame, components: DataFrame, appointments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What is used and left of each sold package; also per purchase and service, and the visits that used one.

    ``purchases`` has ``line_no``, ``client_source_id``, ``package_source_id`` and
    ``purchased_on``.  A purchase holds each service of its package as often as
    ``components`` says.  In order of time, each attended visit uses its service from
    the client's oldest purchase that still holds it and was made that day or
    earlier.  Purchases without a date are never used.

    Of a client's visits for one service, the n-th can at most be the n-th use, and
    never more than was bought by then.  The running minimum of bought less visited
    gives the uses so far; a visit that raises them takes the unit of that number.
    """
    held = purchases.join(components.select("package_source_id", F.col("service_source_id").alias("service_id"), "quantity"), "package_source_id")
    none = lambda kind: F.lit(None).cast(kind)
    bought = held.filter(F.col("purchased_on").isNotNull()).select(
        "client_source_id", "service_id", F.col("purchased_on").alias("day"), F.lit(0).alias("visit"), none("timestamp_ntz").alias("at"),
        none("string").alias("source_id"), "line_no", "quantity")
    visits = attended(appointments).join(bought.select("client_source_id", "service_id").distinct(), ["client_source_id", "service_id"], "left_semi").select(
        "client_source_id", "service_id", F.to_date("scheduled_at").alias("day"), F.lit(1).alias("visit"), F.col("scheduled_at").alias("at"),
        "source_id", none("long").alias("line_no"), F.lit(0).cast("long").alias("quantity"))
    in_time = Window.partitionBy("client_source_id", "service_id").orderBy("day", "visit", "at", "line_no", "source_id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    events = bought.union(visits).withColumns({"units": F.sum("quantity").over(so_far), "visits": F.sum("visit").over(so_far)})
    spare = F.min(F.when(F.col("visit") == 1, F.col("units") - F.col("visits"))).over(so_far)
    events = events.withColumn("used", F.col("visits") + F.least(F.lit(0), F.coalesce(spare, F.lit(0))))
    events = keep_table(events.withColumn("used_before", F.lag("used", 1, 0).over(in_time)), "package-events")

    unit = ["client_source_id", "service_id", "unit"]
    units = events.filter((F.col("visit") == 0) & (F.col("quantity") > 0)).select(
        "client_source_id", "service_id", "line_no", F.explode(F.sequence(F.col("units") - F.col("quantity") + 1, F.col("units"))).alias("unit"))
    uses = events.filter((F.col("visit") == 1) & (F.col("used") > F.col("used_before"))).withColumn("unit", F.col("used")).select(*unit, "source_id")
    uses = keep_table(uses.join(units, unit).select(F.col("source_id").alias("appointment_source_id"), "line_no", "client_source_id", "service_id"), "package-uses")

    count = uses.groupBy("line_no", "service_id").agg(F.count(F.lit(1)).alias("used"))
    left = held.select("line_no", "service_id", "quantity").join(count, ["line_no", "service_id"], "left").select(
        "line_no", "service_id", "quantity", F.coalesce("used", F.lit(0)).alias("used")).withColumn("remaining", F.col("quantity") - F.col("used"))
    total = left.groupBy("line_no").agg(F.sum("quantity").alias("services"), F.sum("used").alias("used"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    balance = purchases.select("line_no", "client_source_id", "package_source_id", "purchased_on").join(total, "line_no", "left").select(
        "line_no", "client_source_id", "package_source_id", "purchased_on", zero("services"), zero("used"))
    remaining = F.col("services") - F.col("used")
    status = F.when((F.col("services") > 0) & (remaining == 0), "used").otherwise("active")
    return balance.select("*", remaining.alias("remaining"), status.alias("status")), left, uses


def match_payments_to_visits(payments: DataFrame, appointments: DataFrame, days: int = MATCH_DAYS) -> tuple[DataFrame, DataFrame]:
    """All payments with the visit each paid for, and the visits that no payment was found for.

    A visit is a day on which a client attended a booking.  In order of time, each
    payment above 0 takes the client's latest free visit of the last ``days`` days.
    Visits and payments thus pair up like brackets: a payment closes the visit that
    was opened last.  Those further apart than ``days`` count as unpaired, which
    changes no other pair, as every visit below is older still.

    A payment can only reach ``days`` + 1 visits, so of one client's payments of a
    day no more than that many are ever paired.  This keeps shared clients small.
    """
    visits = attended(appointments).filter(F.col("client_source_id").isNotNull()).select(
        "client_source_id", F.to_date("scheduled_at").alias("day")).distinct()
    able = payments.filter(F.col("client_source_id").isNotNull() & F.col("paid_at").isNotNull() & (F.col("amount") > 0)).select(
        "client_source_id", F.to_date("paid_at").alias("day"), "paid_at", "source_id")
    place = F.row_number().over(Window.partitionBy("client_source_id", "day").orderBy("paid_at", "source_id"))
    able = able.withColumn("place", place).filter(F.col("place") <= days + 1).drop("place")

    none = lambda kind: F.lit(None).cast(kind)
    events = visits.select("*", none("timestamp_ntz").alias("paid_at"), none("string").alias("source_id"), F.lit(1).alias("step")).union(
        able.select("*", F.lit(-1)))
    order = [F.col("day"), F.desc("step"), F.col("paid_at"), F.col("source_id")]
    in_time = Window.partitionBy("client_source_id").orderBy(*order)
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("sum", F.sum("step").over(so_far))
    events = events.withColumn("open", F.col("sum") - F.least(F.lit(0), F.min("sum").over(so_far)))
    level = F.when(F.col("step") == 1, F.col("open")).otherwise(F.lag("open", 1, 0).over(in_time))
    opened = F.lag("day").over(Window.partitionBy("client_source_id", "level").orderBy(*order))
    pairs = events.withColumn("level", level).filter(F.col("level") > 0).withColumn("visit_on", opened).filter(
        (F.col("step") == -1) & (F.datediff("day", "visit_on") <= days)).select("source_id", "client_source_id", "visit_on")
    pairs = keep_table(pairs, "paid-visits")
    matched = payments.select("source_id", "client_source_id", "amount", "paid_at").join(pairs.drop("client_source_id"), "source_id", "left").select(
        "source_id", "client_source_id", "amount", "visit_on", F.datediff(F.to_date("paid_at"), "visit_on").alias("days_after"))
    unpaid = visits.withColumnRenamed("day", "visit_on").join(pairs, ["client_source_id", "visit_on"], "left_anti")
    return matched, unpaid


def predict_return(appointments: DataFrame, services: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Per client and service category, the chance of another visit within the next ``days`` days.

    The time between visits follows a survival curve per category.  A client's last
    visit counts as still open for as long as they have been away, so those who
    haven't returned yet aren't left out.
    """
    known = services.filter(F.col("category_id").isNotNull()).select(F.col("source_id").alias("service_id"), "category_id")
    came = attended(appointments).filter(F.col("client_resolved") & (F.col("scheduled_at") < F.lit(as_of).cast("timestamp_ntz")))
    visits = came.join(known, "service_id").select("client_source_id", "category_id", F.to_date("scheduled_at").alias("day")).distinct()
    later = F.lead("day").over(Window.partitionBy("client_source_id", "category_id").orderBy("day"))
    today = F.lit(as_of).cast("timestamp_ntz").cast("date")
    visits = keep_table(visits.withColumn("next", later).withColumn("d", F.datediff(F.coalesce("next", today), "day")), "visit-gaps")

    # One row per category and number of days from here on.
    ends = visits.groupBy("category_id", "d").agg(F.count("next").alias("returned"), F.count(F.lit(1)).alias("ended"))
    still_open = F.sum("ended").over(Window.partitionBy("category_id").orderBy(F.desc("d")))
    stay = ends.withColumn("open", still_open).filter(F.col("returned") > 0).select(
        "category_id", F.col("d").alias("gap"), (1 - F.col("returned") / F.col("open")).alias("stay"))
    last = visits.filter(F.col("next").isNull()).select("client_source_id", "category_id", F.col("day").alias("last_visit"), F.col("d").alias("days_away"))
    away = last.select("category_id", "days_away").distinct()
    chance = away.join(stay, "category_id").filter((F.col("gap") > F.col("days_away")) & (F.col("gap") <= F.col("days_away") + days)).groupBy(
        "category_id", "days_away").agg((1 - F.product("stay")).alias("return_chance"))
    return last.join(chance, ["category_id", "days_away"], "left").select(
        "client_source_id", "category_id", "last_visit", "days_away", F.coalesce("return_chance", F.lit(0.0)).alias("return_chance"))


def peak_bookings(booked: DataFrame, place: str = "location_id") -> DataFrame:
    """Per location and day, the most bookings in progress at once and when that is first reached.

    ``booked`` has the location, ``start`` and ``end``; the end doesn't count.  A booking
    past midnight counts on each day it touches.  Starts and ends are summed per moment
    before they are added up, so a day never holds more rows than seconds.
    """
    second = F.expr("INTERVAL 1 SECOND")
    days = F.sequence(F.to_date("start"), F.to_date(F.col("end") - second))
    pieces = booked.filter(F.col(place).isNotNull() & (F.col("end") > F.col("start"))).select(place, "start", "end", F.explode(days).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    moments = F.array(F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    steps = pieces.select(place, "day", F.inline(moments)).groupBy(place, "day", "at").agg(F.sum("step").alias("step"))
    running: Column = F.sum("step").over(Window.partitionBy(place, "day").orderBy("at"))
    return steps.withColumn("now", running).groupBy(place, "day").agg(
        F.max("now").alias("peak"), F.min_by("at", F.struct(-F.col("now"), "at")).alias("peak_from"))
