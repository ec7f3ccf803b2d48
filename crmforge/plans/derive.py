"""Derived entities built from mapped, cleaned exports.

Line items, bookings and catalog tables are turned into package purchases,
booking lines, package components and product sale lines.  Each derivation
is a chain of filters, per-key reductions and equi-joins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.functions import cleanse as C
from crmforge.operators.links import (first_nonempty, lookup_first_match, match_by_containment,
                                      impute_default_components)
from crmforge.operators.mapping import conform_column, drop_blank_keys, filter_line_items
from crmforge.sources.exports import ORDER


def _text(df: DataFrame, name: str) -> str:
    """SQL text of a column, or a typed null when the export lacks it."""
    return f"`{name}`" if name in df.columns else "CAST(NULL AS STRING)"


def package_lines(line_items: DataFrame) -> DataFrame:
    """Package line items with a client and a package name."""
    return (filter_line_items(line_items, "package")
            .filter(F.col("client_name").isNotNull() & F.col("package_name").isNotNull()))


def first_package_purchase(line_items: DataFrame, order: str = ORDER) -> DataFrame:
    """Per (client_name, package_name): date and net amount of the first package line in export order."""
    lines = package_lines(line_items).select(
        order, "client_name", "package_name",
        conform_column(line_items, "sale_date", "timestamp").alias("sale_date"),
        F.expr(_text(line_items, "net_sales")).alias("net_sales"))
    first = lines.groupBy("client_name", "package_name").agg(
        F.min(order).alias("first_line_no"),
        F.min_by(F.struct("sale_date", "net_sales"), F.col(order)).alias("_f"))
    return first.select("client_name", "package_name", "first_line_no",
                        F.col("_f.sale_date").alias("purchase_date"),
                        C.clean_number_or_zero("_f.net_sales").alias("paid_price"))


def distinct_clients(line_items: DataFrame, order: str = ORDER) -> DataFrame:
    """Distinct non-null client names with their first position and line count."""
    return (line_items.filter(F.col("client_name").isNotNull())
            .groupBy("client_name")
            .agg(F.min(order).alias("first_line_no"), F.count(F.lit(1)).alias("lines")))


def derive_client_packages(line_items: DataFrame, packages: DataFrame) -> DataFrame:
    """Each client's first purchase of a package name, joined to that package and marked active."""
    return price_purchases(first_package_purchase(line_items), packages)


def price_purchases(first: DataFrame, packages: DataFrame) -> DataFrame:
    """First purchases of known packages, with the package's list price."""
    pk = packages.select(F.col("source_id").alias("package_source_id"),
                         F.col("list_price").alias("original_price"))
    return (first.join(pk, first["package_name"] == pk["package_source_id"], "inner")
            .select("client_name", "package_name", "package_source_id", "purchase_date",
                    "paid_price", "original_price", F.lit("active").alias("status"),
                    "first_line_no"))


def client_package_sources(line_items: DataFrame, client_sales: DataFrame,
                           clients: DataFrame):
    """The candidate client lists for package purchases, in priority order."""
    return [
        ("line_item_details", filter_line_items(line_items, "package")
         .filter(F.col("client_name").isNotNull()).select("client_name")),
        ("client_sale_totals", client_sales.filter(F.col("source_id").isNotNull())
         .select(F.col("source_id").alias("client_name"))),
        ("client_records", clients.select(
            F.concat_ws(" ", "first_name", "last_name").alias("client_name"))),
    ]


def service_sale_prices(line_items: DataFrame, order: str = ORDER) -> DataFrame:
    """Net sales of the first service line of each sale id."""
    lines = filter_line_items(line_items, "service").filter(F.col("source_id").isNotNull())
    return (lines.groupBy("source_id").agg(F.min_by(F.col("net_sales"), F.col(order)).alias("_net"))
            .select(F.col("source_id").alias("_sale_id"), C.clean_number("_net").alias("price")))


def derive_booking_lines(appointments: DataFrame, line_items: DataFrame,
                         order: str = ORDER) -> DataFrame:
    """One service line per booking row with a key and a service, priced from its sale line."""
    return with_sale_prices(booked_services(appointments, order), service_sale_prices(line_items, order))


def booked_services(appointments: DataFrame, order: str = ORDER) -> DataFrame:
    """One service line per booking row with a key and a service, without a price."""
    keyed = drop_blank_keys(appointments, "source_id", ("appointment_id",), out="appointment_key")
    keyed = keyed.filter(C.blank_to_null(F.col("service_id")).isNotNull())
    return keyed.select(
        order, "appointment_key", "service_id", "staff_id",
        conform_column(keyed, "start_time", "timestamp").alias("start_time"),
        conform_column(keyed, "end_time", "timestamp").alias("end_time"),
        F.coalesce(F.col("state"), F.lit("completed")).alias("status"))


def with_sale_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Booking lines with the price of the sale of the same key."""
    return (lines.join(prices, lines["appointment_key"] == prices["_sale_id"], "left")
            .drop("_sale_id"))


def made_up_service_id(name):
    """'service_' plus the lower-cased name with each space as '_'."""
    return F.concat(F.lit("service_"), F.replace(F.lower(name), F.lit(" "), F.lit("_")))


def derive_booking_lines_from_sales(line_items: DataFrame, services: DataFrame,
                                    order: str = ORDER) -> DataFrame:
    """Booking lines from service sale lines: service id by name, else made from the name."""
    lines = (filter_line_items(line_items, "service")
             .filter(F.col("source_id").isNotNull() & F.col("service_name").isNotNull()))
    looked = lookup_first_match(lines, "service_name", services, "name", "source_id",
                                "service_source_id", order)
    return looked.select(
        order, F.col("source_id").alias("appointment_key"),
        F.coalesce(F.col("service_source_id"), made_up_service_id(F.col("service_name"))).alias("service_id"),
        F.col("staff_name").alias("staff"),
        C.clean_number("net_sales").alias("price"),
        F.lit("completed").alias("status"))


def booking_lines(appointments: DataFrame, line_items: DataFrame, services: DataFrame,
                  order: str = ORDER) -> DataFrame:
    """Booking lines from bookings, or from service sales when bookings give none.

    Which it is gets settled here by looking for one booking.  A union of both would
    lose how the join has dealt out the lines, and later steps would shuffle them again.
    """
    if not booked_services(appointments, order).isEmpty():
        return derive_booking_lines(appointments, line_items, order).select(
            order, "appointment_key", "service_id", "staff_id", "start_time", "end_time",
            "status", "price")
    return derive_booking_lines_from_sales(line_items, services, order).select(
        order, "appointment_key", "service_id", F.col("staff").alias("staff_id"),
        F.lit(None).cast("timestamp_ntz").alias("start_time"),
        F.lit(None).cast("timestamp_ntz").alias("end_time"), "status", "price")


def derive_package_components(packages: DataFrame, services: DataFrame,
                              impute: bool = False) -> DataFrame:
    """One row per matched package-service pair, quantity 1, priced at the service's default."""
    pairs = match_by_containment(packages, services)
    if impute:
        extra = impute_default_components(packages, services, pairs)
        pairs = pairs.withColumn("imputed", F.lit(False)).unionByName(extra)
    else:
        pairs = pairs.withColumn("imputed", F.lit(False))
    prices = services.select(F.col("source_id").alias("_svc"), F.col("base_price").alias("unit_price"))
    return (pairs.join(prices, pairs["service_source_id"] == prices["_svc"], "left")
            .select("package_source_id", "service_source_id", F.lit(1).cast("long").alias("quantity"),
                    "unit_price", "imputed"))


def derive_product_lines(line_items: DataFrame, product_sales: DataFrame,
                         order: str = ORDER) -> DataFrame:
    """Product or retail line items with a product name: quantity 1, price and total equal to net."""
    lines = (filter_line_items(line_items, "product")
             .filter(F.col("retail_product_name").isNotNull()))
    looked = lookup_first_match(lines, "retail_product_name", product_sales, "product_name",
                                "brand_name", "brand", order)
    net = C.clean_number("net_sales")
    return looked.select(order, F.col("retail_product_name").alias("product_name"),
                         F.lit(1.0).alias("quantity"), net.alias("unit_price"),
                         net.alias("total_price"), C.clean_number("sales_tax").alias("tax"),
                         "brand")


def derive_product_lines_from_totals(product_sales: DataFrame, order: str = ORDER) -> DataFrame:
    """Product lines from per-product totals; unit price is net over a positive quantity, else 1."""
    rows = product_sales.filter(F.col("product_name").isNotNull())
    q = C.clean_number(_text(rows, "quantity_sold"))
    quantity = F.when(q.isNull() | (q <= 0), F.lit(1.0)).otherwise(q)
    net = F.coalesce(conform_column(rows, "net_sales", "double"), F.lit(0.0))
    tax = C.clean_number_or_zero(_text(rows, "sales_tax"))
    return rows.select(order, "product_name", quantity.alias("quantity"),
                       (net / quantity).alias("unit_price"), net.alias("total_price"),
                       tax.alias("tax"), F.expr(_text(rows, "brand_name")).alias("brand"))


def product_lines(line_items: DataFrame, product_sales: DataFrame, order: str = ORDER) -> DataFrame:
    """Product lines from line items, or from product totals when there are none."""
    cols = [order, "product_name", "quantity", "unit_price", "total_price", "tax", "brand"]
    chosen, _ = first_nonempty([
        ("line_items", derive_product_lines(line_items, product_sales, order).select(*cols)),
        ("totals", derive_product_lines_from_totals(product_sales, order).select(*cols))])
    return chosen


def fill_line_amounts(lines: DataFrame) -> DataFrame:
    """Fill gaps in order: quantity 1, unit price 0, total as their product."""
    q = F.coalesce(F.col("quantity"), F.lit(1.0))
    u = F.coalesce(F.col("unit_price"), F.lit(0.0))
    return lines.withColumns({"quantity": q, "unit_price": u,
                              "total_price": F.coalesce(F.col("total_price"), q * u)})


def fill_sale_totals(product_sales: DataFrame, as_of: datetime) -> DataFrame:
    """Fill product sale gaps: date from the run date, subtotal from net, total from net plus tax."""
    net = F.coalesce(conform_column(product_sales, "net_sales", "double"), F.lit(0.0))
    tax = C.clean_number(_text(product_sales, "sales_tax"))
    given = lambda name, kind: F.col(name).cast(kind) if name in product_sales.columns else F.lit(None).cast(kind)
    return product_sales.withColumns({
        "transaction_date": F.coalesce(given("transaction_date", "timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz")),
        "subtotal": F.coalesce(given("subtotal", "double"), net),
        "tax_amount": tax,
        "total": F.coalesce(given("total", "double"), net + F.coalesce(tax, F.lit(0.0))),
    })
