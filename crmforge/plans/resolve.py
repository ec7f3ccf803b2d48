"""Entity resolution: one record per natural key, canonical ids and links.

Every resolver drops blank keys, keeps the last row per key (the first row
fixes the record's position) and mints a deterministic id.  Parents are
resolved before children, which link to them by equi-joins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.functions import cleanse as C
from crmforge.operators.keys import assign_surrogate_ids, attach_business, composite_key, upsert_latest
from crmforge.operators.links import link_by_name, link_optional_key, link_or_placeholder
from crmforge.operators.mapping import conform_column, drop_blank_keys, full_name
from crmforge.plans.derive import fill_line_amounts, fill_sale_totals
from crmforge.sources.exports import ORDER

DEFAULT_BUSINESS_NAME = "Default Business"


def _keyed(df: DataFrame, key: str = "source_id") -> DataFrame:
    return df.filter(C.blank_to_null(F.col(key)).isNotNull())


def _col(df: DataFrame, name: str, kind: str = "string"):
    return conform_column(df, name, kind).alias(name)


def resolve_businesses(business: DataFrame, namespace: str) -> DataFrame:
    """One business per location id; with none left, a single default business."""
    latest = upsert_latest(_keyed(business), "source_id")
    resolved = latest.select("source_id", _col(latest, "external_id"), _col(latest, "name"),
                             _col(latest, "city"), _col(latest, "state"),
                             "first_line_no", "last_line_no")
    spark = business.sparkSession
    any_row = resolved.select(F.lit(1)).limit(1).agg(F.count(F.lit(1))).scalar()
    default = spark.createDataFrame(
        [("default", None, DEFAULT_BUSINESS_NAME, None, None, None, None)],
        "source_id string, external_id string, name string, city string, state string, "
        "first_line_no bigint, last_line_no bigint").filter(any_row == 0)
    return assign_surrogate_ids(resolved.unionByName(default), namespace, "business")


def with_business(df: DataFrame, businesses: DataFrame) -> DataFrame:
    out = attach_business(df, businesses, "source_id", "business_source_id")
    return attach_business(out, businesses, "id", "business_id")


def resolve_clients(client: DataFrame, businesses: DataFrame, namespace: str) -> DataFrame:
    """One client per client id, the latest row winning; equal emails or names never merge."""
    latest = upsert_latest(_keyed(client), "source_id")
    first, last = conform_column(latest, "first_name", "string"), conform_column(latest, "last_name", "string")
    resolved = latest.select(
        "source_id", _col(latest, "external_id"), first.alias("first_name"), last.alias("last_name"),
        full_name(first, last).alias("full_name"), _col(latest, "email"),
        _col(latest, "mobile_phone", "phone"), _col(latest, "home_phone", "phone"),
        _col(latest, "work_phone", "phone"), _col(latest, "date_of_birth", "timestamp"),
        _col(latest, "city"), _col(latest, "state"), _col(latest, "zip"),
        _col(latest, "address_line1"), _col(latest, "address_line2"),
        _col(latest, "referral_source"),
        F.coalesce(conform_column(latest, "sms_marketing_enabled", "boolean"), F.lit(False))
        .alias("sms_marketing_enabled"),
        F.coalesce(conform_column(latest, "email_marketing_enabled", "boolean"), F.lit(False))
        .alias("email_marketing_enabled"),
        _col(latest, "created_at", "timestamp"), "first_line_no", "last_line_no")
    return with_business(assign_surrogate_ids(resolved, namespace, "client"), businesses)


def resolve_professionals(staff: DataFrame, businesses: DataFrame, namespace: str) -> DataFrame:
    """One professional per staff id, the latest row winning."""
    latest = upsert_latest(_keyed(staff), "source_id")
    first, last = conform_column(latest, "first_name", "string"), conform_column(latest, "last_name", "string")
    resolved = latest.select(
        "source_id", _col(latest, "external_id"), first.alias("first_name"), last.alias("last_name"),
        full_name(first, last).alias("full_name"), _col(latest, "email"),
        _col(latest, "mobile_phone", "phone"), _col(latest, "role_id"), _col(latest, "role_name"),
        "first_line_no", "last_line_no")
    return with_business(assign_surrogate_ids(resolved, namespace, "professional"), businesses)


def resolve_services(service: DataFrame, businesses: DataFrame, namespace: str) -> DataFrame:
    """One service per service id with its price and active flag."""
    latest = upsert_latest(_keyed(service), "source_id")
    resolved = latest.select(
        "source_id", _col(latest, "external_id"), _col(latest, "name"), _col(latest, "category_id"),
        _col(latest, "category_name"),
        conform_column(latest, "default_price", "double").alias("base_price"),
        _col(latest, "is_active", "boolean"), "first_line_no", "last_line_no")
    return with_business(assign_surrogate_ids(resolved, namespace, "service"), businesses)


def resolve_packages(package: DataFrame, businesses: DataFrame, namespace: str) -> DataFrame:
    """One package per exact name; rows from several locations overwrite, never sum."""
    latest = upsert_latest(_keyed(package), "source_id")
    resolved = latest.select(
        "source_id", _col(latest, "name"), _col(latest, "location_name"),
        conform_column(latest, "gross_price", "double").alias("list_price"),
        conform_column(latest, "net_price", "double").alias("net_price"),
        conform_column(latest, "tax", "double").alias("tax"), "first_line_no", "last_line_no")
    return with_business(assign_surrogate_ids(resolved, namespace, "package"), businesses)


def latest_bookings(appointment: DataFrame) -> DataFrame:
    """The last row of each booked service, keyed by record id (else appointment id)."""
    keyed = drop_blank_keys(appointment, "source_id", ("appointment_id",), out="_key")
    return upsert_latest(keyed.drop("source_id").withColumnRenamed("_key", "source_id"), "source_id")


def booked_times(appointment: DataFrame, of: str = "staff_id") -> DataFrame:
    """``start`` and ``end`` of every booking that wasn't cancelled, with the staff member or another column."""
    latest = latest_bookings(appointment)
    state = F.lower(F.trim(conform_column(latest, "state", "string")))
    return latest.filter(~F.coalesce(state == "cancelled", F.lit(False))).select(
        _col(latest, of), conform_column(latest, "start_time", "timestamp").alias("start"),
        conform_column(latest, "end_time", "timestamp").alias("end"))


def resolve_appointments(appointment: DataFrame, clients: DataFrame, professionals: DataFrame,
                         businesses: DataFrame, namespace: str) -> DataFrame:
    """One appointment per booked-service record id (else appointment id), linking client and staff."""
    latest = latest_bookings(appointment)
    base = latest.select(
        "source_id", _col(latest, "appointment_id"), _col(latest, "client_id"),
        _col(latest, "staff_id"), _col(latest, "service_id"), _col(latest, "location_id"),
        F.col("state").alias("status") if "state" in latest.columns else F.lit(None).cast("string").alias("status"),
        F.coalesce(conform_column(latest, "start_time", "timestamp"),
                   conform_column(latest, "start_date", "timestamp")).alias("scheduled_at"),
        conform_column(latest, "end_time", "timestamp").alias("end_at"),
        _col(latest, "cancelled_at", "timestamp"), _col(latest, "cancellation_reason"),
        "first_line_no", "last_line_no")
    linked = link_optional_key(base, "client_id", clients, "client")
    linked = link_optional_key(linked, "staff_id", professionals, "professional").drop("staff_id")
    return with_business(assign_surrogate_ids(linked, namespace, "appointment"), businesses)


def resolve_payments(payment: DataFrame, clients: DataFrame, businesses: DataFrame,
                     namespace: str) -> DataFrame:
    """One payment per transaction, the client linked by exact full name."""
    latest = upsert_latest(_keyed(payment), "source_id")
    base = latest.select(
        "source_id", conform_column(latest, "amount", "double").alias("amount"),
        conform_column(latest, "created_on", "timestamp").alias("paid_at"),
        _col(latest, "payment_method").alias("method"), _col(latest, "order_number"),
        _col(latest, "note").alias("notes"), _col(latest, "client_name"),
        _col(latest, "location_name"), F.lit(False).alias("is_refund"),
        "first_line_no", "last_line_no")
    linked = link_by_name(base, "client_name", clients, "client")
    return with_business(assign_surrogate_ids(linked, namespace, "payment"), businesses)


def resolve_outreach(outreach: DataFrame, businesses: DataFrame, namespace: str) -> DataFrame:
    """One outreach row per campaign type; the type is stored as the key."""
    keyed = outreach.withColumn("source_id", F.col("campaign_type"))
    latest = upsert_latest(_keyed(keyed), "source_id")
    resolved = latest.select(
        "source_id", F.col("campaign_type").alias("campaign_name"),
        _col(latest, "appointments_booked"), _col(latest, "appointments_completed"),
        _col(latest, "appointment_sales"), "first_line_no", "last_line_no")
    return with_business(assign_surrogate_ids(resolved, namespace, "outreach_message"), businesses)


def resolve_product_sales(product_sale: DataFrame, businesses: DataFrame, namespace: str,
                          as_of: datetime) -> DataFrame:
    """One product sale per product name, with date and totals filled."""
    latest = fill_sale_totals(upsert_latest(_keyed(product_sale), "source_id"), as_of)
    resolved = latest.select(
        "source_id", _col(latest, "product_name"), _col(latest, "brand_name"), "transaction_date",
        "subtotal", F.col("tax_amount").alias("tax"), "total", F.lit("completed").alias("status"),
        "first_line_no", "last_line_no")
    return with_business(assign_surrogate_ids(resolved, namespace, "product_sale"), businesses)


def _semi(df: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    t = targets.select(F.col("source_id").alias("_semi_key"))
    return df.join(t, df[column] == t["_semi_key"], "left_semi")


def _ids(targets: DataFrame, prefix: str) -> DataFrame:
    return targets.select(F.col("source_id").alias(f"_{prefix}_src"), F.col("id").alias(f"{prefix}_id"))


def resolve_package_components(components: DataFrame, packages: DataFrame, services: DataFrame,
                               namespace: str) -> DataFrame:
    """Pairs whose package and service are both known, one row per pair."""
    kept = _semi(_semi(components, "package_source_id", packages), "service_source_id", services)
    one = kept.groupBy("package_source_id", "service_source_id").agg(
        F.max("quantity").alias("quantity"), F.max("unit_price").alias("unit_price"),
        F.bool_or("imputed").alias("imputed"))
    pk, sv = _ids(packages, "package"), _ids(services, "service")
    linked = (one.join(pk, one["package_source_id"] == pk["_package_src"])
              .join(sv, F.col("service_source_id") == sv["_service_src"])
              .drop("_package_src", "_service_src"))
    out = linked.withColumn("source_id", composite_key(F.col("package_source_id"),
                                                       F.col("service_source_id")))
    return assign_surrogate_ids(out, namespace, "package_component",
                                ["package_source_id", "service_source_id"])


def resolve_appointment_lines(lines: DataFrame, appointments: DataFrame, services: DataFrame,
                              professionals: DataFrame, namespace: str,
                              order: str = ORDER) -> DataFrame:
    """Booking lines with a known appointment and service, one row per pair (latest wins)."""
    latest = upsert_latest(lines.withColumnRenamed("appointment_key", "appointment_source_id")
                           .withColumnRenamed("service_id", "service_source_id"),
                           ["appointment_source_id", "service_source_id"], order)
    # A pair stays or goes as a whole, so these joins both filter and fetch the ids.
    ap, sv = _ids(appointments, "appointment"), _ids(services, "service")
    linked = (latest.join(ap, latest["appointment_source_id"] == ap["_appointment_src"])
              .join(sv, F.col("service_source_id") == sv["_service_src"])
              .drop("_appointment_src", "_service_src"))
    linked = link_optional_key(linked, "staff_id", professionals, "professional").drop("staff_id")
    out = linked.withColumn("source_id", composite_key(F.col("appointment_source_id"),
                                                       F.col("service_source_id")))
    return assign_surrogate_ids(out, namespace, "appointment_line",
                                ["appointment_source_id", "service_source_id"])


def link_client_packages(purchases: DataFrame, clients: DataFrame, packages: DataFrame) -> DataFrame:
    """Purchases with both links looked up: client by exact full name, package by name."""
    named = link_by_name(purchases, "client_name", clients, "client")
    pk = packages.select(F.col("source_id").alias("_pkg_src"), F.col("id").alias("package_id"))
    return (named.join(pk, named["package_source_id"] == pk["_pkg_src"], "left")
            .withColumn("package_resolved", F.col("_pkg_src").isNotNull()).drop("_pkg_src"))


def resolve_client_packages(purchases: DataFrame, clients: DataFrame, packages: DataFrame,
                            namespace: str) -> DataFrame:
    """Purchases with a known client and package; repeats collapse into one row per pair."""
    linked = link_client_packages(purchases, clients, packages).filter(
        F.col("client_resolved") & F.col("package_resolved"))
    latest = upsert_latest(linked.select("client_source_id", "package_source_id", "client_id",
                                         "package_id", "purchase_date", "original_price",
                                         "paid_price", "status", F.col("first_line_no").alias("_o")),
                           ["client_source_id", "package_source_id"], "_o")
    out = latest.drop("first_line_no", "last_line_no").withColumn(
        "source_id", composite_key(F.col("client_source_id"), F.col("package_source_id")))
    return assign_surrogate_ids(out, namespace, "client_package",
                                ["client_source_id", "package_source_id"])


def resolve_product_sale_lines(lines: DataFrame, product_sales: DataFrame, namespace: str,
                               order: str = ORDER) -> DataFrame:
    """Product lines with their parent sale (else a placeholder) and filled amounts.

    Repeats of a product under one known sale overwrite; unmatched lines stay one each.
    """
    parented = fill_line_amounts(link_or_placeholder(lines, product_sales, "product_name", order))
    keyed = parented.withColumn("source_id", composite_key(F.col("parent"), F.col("product_name")))
    latest = upsert_latest(keyed, "source_id", order)
    ps = product_sales.select(F.col("source_id").alias("_ps_src"), F.col("id").alias("product_sale_id"))
    linked = latest.join(ps, latest["parent"] == ps["_ps_src"], "left").drop("_ps_src")
    return assign_surrogate_ids(linked, namespace, "product_sale_line")
