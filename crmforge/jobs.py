"""Ready-to-run jobs over a folder of med-spa CRM exports.

Each job takes a Spark session and the folder holding the export tables
(``<folder>/<table>.parquet``), reads the whole tables it needs and returns a
DataFrame.  They are the entry points a data team schedules or inspects; the
building blocks live in ``crmforge.operators`` and ``crmforge.plans``.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmforge.functions import cleanse as C
from crmforge.functions.headers import normalize_headers
from crmforge.operators import links as L
from crmforge.operators import profile as P
from crmforge.operators import quality as Q
from crmforge.operators import suggest
from crmforge.operators.keys import composite_key, crosswalk, upsert_latest
from crmforge.operators.mapping import (cast_columns, coerce_by_rule, drop_blank_keys, drop_summary_row,
                                        drop_line, line_item_classes, map_and_clean, map_fields, summary_row_line,
                                        summary_row_lines)
from crmforge.operators.model import CLIENT_MODEL, conform_to_model as conform, declared_fields
from crmforge.plans import canonical as K
from crmforge.plans import derive as D
from crmforge.plans import engagement as G
from crmforge.plans import outreach as O
from crmforge.plans import patterns as N
from crmforge.plans import relations as T
from crmforge.plans import staffing as S
from crmforge.plans import visits as V
from crmforge.plans.reconcile import SALES_REPORTS, reconcile_reports as compare_reports
from crmforge.plans.profiling import write_first_rows, write_profile
from crmforge.plans import resolve as R
from crmforge.session import shared_folder
from crmforge.sinks import writers as W
from crmforge.sources.exports import EXPORT_TABLES, ORDER, keep_exports, scan_exports as read_exports, value_columns
from crmforge.spec import MED_SPA_SPEC as SPEC, Rule

BUSINESS_NAME = "Med Spa Group"
AS_OF = datetime(2025, 1, 1)
OUTREACH_DATE = datetime(2024, 7, 1)

# Reports that one table delivers together.
BUNDLED_REPORTS = ["membership_summaries", "campaign_performance", "discount_offers", "location_retention", "staff_retention",
                   "staff_performance", "sales_breakdown", "referral_sources", "discount_sales", "voucher_redemptions"]

# Every table of exports and reports.
ALL_TABLES = [*EXPORT_TABLES, "service_sales", "membership_sales", "other_reports", "schedule_records"]

# Entity exports, the table each reads and the entities checked by rule jobs.
ENTITY_TABLES = {
    "business": "locations", "client": "client_records", "professional": "staff_records",
    "service": "service_records", "package": "package_sales", "appointment": "appointment_services",
    "payment": "payment_records", "product_sale": "product_sale_totals",
    "outreach_message": "campaign_results", "client_sale": "client_sale_totals",
    "detailed_line_item": "line_item_details",
}
REQUIRED_CHECK_ENTITIES = ["business", "client", "professional", "service", "appointment",
                           "payment", "product_sale"]


def _read(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    return read_exports(spark, folder, tables)


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _read(spark, folder, table)[table]


def _mapped(spark: SparkSession, folder: str, entity: str, clean: bool = True) -> DataFrame:
    """An entity export after drop_summary_row, map_fields and (optionally) coerce_by_rule."""
    raw = _raw(spark, folder, ENTITY_TABLES[entity])
    spec = SPEC.export(entity)
    if clean:
        return map_and_clean(raw, spec)
    return map_fields(drop_summary_row(raw), spec)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- sources

def scan_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Keep every export as a table of text with its export order; rows and null cells per table."""
    return keep_exports(_read(spark, folder, *EXPORT_TABLES), shared_folder(spark, "exports"))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: its column names, column count, row count and any read error."""
    from crmforge.sources.inventory import inventory
    return inventory(spark, folder, EXPORT_TABLES)


def drop_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows before and after dropping the opening 'All' totals row."""
    parts = []
    for table, df in _read(spark, folder, *EXPORT_TABLES).items():
        line = summary_row_line(df)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_in"),
                            F.count_if(F.col(ORDER).eqNullSafe(line)).alias("_d"))
                     .select(F.lit(table).alias("table"), "rows_in",
                             (F.col("rows_in") - F.col("_d")).alias("rows_out"),
                             (F.col("_d") > 0).alias("dropped")))
    return _union(parts)


def normalize_export_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per (table, column) in file order: the normalised column name."""
    rows = []
    for table, df in _read(spark, folder, *EXPORT_TABLES).items():
        names = df.columns
        for i, (c, n) in enumerate(zip(names, normalize_headers(names))):
            rows.append((table, c, i + 1, n))
    return spark.createDataFrame(rows, "table string, column string, position bigint, normalized string")


# ---------------------------------------------------------------- mapping and cleaning

def map_client_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Client records renamed to canonical client fields, values unchanged."""
    return _mapped(spark, folder, "client", clean=False)


def coerce_appointment_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Booked services mapped and cleaned by rule: dates, phones, numbers, booleans, else text."""
    df = _mapped(spark, folder, "appointment")
    return df.select("line_no", "source_id", "appointment_id", "client_id", "staff_id", "service_id",
                     "location_id", "staff_requested", "start_date", "start_time", "end_time",
                     "cancellation_reason", "cancelled_at", "state")


def cast_service_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Service records cast by a column-to-type map; bad values become null."""
    df = _raw(spark, folder, "service_records")
    return cast_columns(df, {"default_price": "float", "external_id": "int", "is_active": "bool",
                             "category_id": "string", "duration": "int"})


def conform_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped client rows given the declared client model, types, defaults and full name."""
    return conform(_mapped(spark, folder, "client"), CLIENT_MODEL, AS_OF)


def booking_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Booked-service rows with a usable key (record id, else appointment id)."""
    df = _raw(spark, folder, "appointment_services")
    return drop_blank_keys(df, "appointment_service_record_id", ("appointment_id",)).select(ORDER, "key")


def classify_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale line: whether it is a package, a service and/or a product."""
    df = drop_summary_row(_raw(spark, folder, "line_item_details"))
    flags = line_item_classes(F.col("line_item_type"))
    return df.select(ORDER, *[c.alias(n) for n, c in flags.items()])


def clean_sale_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Sale dates as given and as timestamps."""
    df = _raw(spark, folder, "line_item_details")
    return df.select(ORDER, "sale_date", C.clean_timestamp("sale_date").alias("sale_at"))


def clean_client_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Client phones standardised to '+<digits>'."""
    df = _raw(spark, folder, "client_records")
    return df.select(ORDER, *[C.clean_phone(c).alias(c)
                              for c in ("mobile_phone", "home_phone", "work_phone")])


def clean_payment_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Payment amounts as double, truncated integer and zero-filled double."""
    df = _raw(spark, folder, "payment_records")
    a = "transaction_amount"
    return df.select(ORDER, C.clean_number(a).alias("amount"), C.clean_integer(a).alias("amount_int"),
                     C.clean_number_or_zero(a).alias("amount_or_zero"))


def clean_service_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Service active flags as given and as booleans."""
    df = _raw(spark, folder, "service_records")
    return df.select(ORDER, F.col("is_active").alias("is_active_text"),
                     C.clean_boolean("is_active").alias("is_active"))


def fill_product_sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Product totals with date, subtotal, tax and total filled."""
    df = D.fill_sale_totals(_mapped(spark, folder, "product_sale"), AS_OF)
    return df.select(ORDER, "product_name", "transaction_date", "subtotal", "tax_amount", "total")


def fill_product_line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Product sale lines with quantity, unit price and total filled."""
    lines = D.derive_product_lines(_mapped(spark, folder, "detailed_line_item"),
                                   _mapped(spark, folder, "product_sale"))
    return D.fill_line_amounts(lines).select(ORDER, "quantity", "unit_price", "total_price")


def booking_line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Composite '<appointment>_<service>' keys of booked services."""
    df = _raw(spark, folder, "appointment_services")
    return df.select(ORDER, composite_key(F.col("appointment_id"), F.col("service_id")).alias("line_key"))


# ---------------------------------------------------------------- checks

def missing_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required fields absent from mapped exports: one table issue plus one per row."""
    return _union([Q.check_required_columns(_mapped(spark, folder, e, clean=False), e,
                                            SPEC.rules_for(e)) for e in REQUIRED_CHECK_ENTITIES])


def missing_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Null values in required fields of mapped, cleaned exports."""
    return _union([Q.check_required_values(_mapped(spark, folder, e), e, SPEC.rules_for(e))
                   for e in REQUIRED_CHECK_ENTITIES])


def invalid_typed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields whose text does not parse as their type."""
    return _union([Q.check_types(_mapped(spark, folder, e, clean=False), e, SPEC.rules_for(e))
                   for e in ("service", "appointment", "payment", "product_sale")])


def invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Client and staff emails that fail the email shape."""
    parts = []
    for table in ("client_records", "staff_records"):
        df = _raw(spark, folder, table)
        e = F.col("email_address")
        parts.append(df.filter(e.isNotNull() & ~Q.email_ok(e))
                     .select(F.lit(table).alias("table"), ORDER, e.alias("email")))
    return _union(parts)


def invalid_mobile_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned client mobile phones that fail the phone shape."""
    df = _raw(spark, folder, "client_records").select(ORDER, C.clean_phone("mobile_phone").alias("p"))
    return df.filter(F.col("p").isNotNull() & ~Q.phone_ok(F.col("p"))).select(
        ORDER, F.col("p").alias("mobile_phone"))


def invalid_appointment_states(spark: SparkSession, folder: str) -> DataFrame:
    """Booking states outside the allowed list (compared exactly)."""
    from crmforge.spec import APPOINTMENT_STATES
    df = _raw(spark, folder, "appointment_services")
    s = F.col("appointment_state")
    return df.filter(s.isNotNull() & ~Q.allowed_ok(s, APPOINTMENT_STATES)).select(ORDER, s.alias("state"))


def zip_pattern_failures(spark: SparkSession, folder: str, pattern: str = "[0-9]{5}") -> DataFrame:
    """Client zips that do not start with the pattern."""
    df = _raw(spark, folder, "client_records")
    z = F.col("address_zip")
    return df.filter(z.isNotNull() & ~Q.pattern_ok(z, pattern)).select(ORDER, z.alias("zip"))


def payment_amounts_out_of_range(spark: SparkSession, folder: str, low: float = 0.0,
                                 high: float = 10000.0) -> DataFrame:
    """Payment amounts outside inclusive bounds; unparseable amounts are skipped."""
    df = _raw(spark, folder, "payment_records").select(
        ORDER, C.clean_number("transaction_amount").alias("amount"))
    return df.filter(F.col("amount").isNotNull() & ((F.col("amount") < low) | (F.col("amount") > high)))


def validate_clients(spark: SparkSession, folder: str) -> DataFrame:
    """All client rules in one lenient pass, one row per issue."""
    issues = Q.validate_table(_mapped(spark, folder, "client"), "client", SPEC.rules_for("client"))
    return issues.filter(F.col("scope") == "row").select(*Q.ISSUE_COLUMNS)


def _model(spark: SparkSession, folder: str) -> K.CanonicalModel:
    return K.build_canonical_model(_read(spark, folder, *EXPORT_TABLES), SPEC, BUSINESS_NAME, AS_OF)


def validate_all_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every shipped rule over every mapped, cleaned export, one row per issue."""
    mapped = K.mapped_exports(_read(spark, folder, *EXPORT_TABLES), SPEC)
    packages = R.resolve_packages(mapped["package"], R.resolve_businesses(mapped["business"], BUSINESS_NAME),
                                  BUSINESS_NAME)
    purchases = D.derive_client_packages(mapped["detailed_line_item"], packages)
    return K.validate_exports(mapped, purchases, SPEC).filter(F.col("scope") == "row") \
        .select(*Q.ISSUE_COLUMNS)


# ---------------------------------------------------------------- joins and links

def payments_with_client_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Payments left-joined to client sale totals on client name (null matches null)."""
    t = _read(spark, folder, "payment_records", "client_sale_totals")
    merged = L.merge_tables(t["payment_records"], t["client_sale_totals"], "client_name", "left")
    return merged.select("line_no_x", "line_no_y", "client_name")


class _Parents:
    """Resolved parent entities shared by the link and resolve jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._cache: dict[str, DataFrame] = {}

    def mapped(self, entity: str) -> DataFrame:
        key = "m:" + entity
        if key not in self._cache:
            self._cache[key] = _mapped(self.spark, self.folder, entity)
        return self._cache[key]

    @property
    def businesses(self):
        return self._get("business", lambda: R.resolve_businesses(self.mapped("business"), BUSINESS_NAME))

    @property
    def clients(self):
        return self._get("client", lambda: R.resolve_clients(self.mapped("client"), self.businesses,
                                                             BUSINESS_NAME))

    @property
    def professionals(self):
        return self._get("professional", lambda: R.resolve_professionals(
            self.mapped("professional"), self.businesses, BUSINESS_NAME))

    @property
    def services(self):
        return self._get("service", lambda: R.resolve_services(self.mapped("service"), self.businesses,
                                                               BUSINESS_NAME))

    @property
    def packages(self):
        return self._get("package", lambda: R.resolve_packages(self.mapped("package"), self.businesses,
                                                               BUSINESS_NAME))

    @property
    def appointments(self):
        return self._get("appointment", lambda: R.resolve_appointments(
            self.mapped("appointment"), self.clients, self.professionals, self.businesses, BUSINESS_NAME))

    @property
    def product_sales(self):
        return self._get("product_sale", lambda: R.resolve_product_sales(
            self.mapped("product_sale"), self.businesses, BUSINESS_NAME, AS_OF))

    @property
    def purchases(self):
        return self._get("purchases", lambda: D.derive_client_packages(
            self.mapped("detailed_line_item"), self.packages))

    def _get(self, key, make):
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]


def stamp_professionals_with_business(spark: SparkSession, folder: str) -> DataFrame:
    """Every resolved professional with the first resolved business."""
    return _Parents(spark, folder).professionals.select("source_id", "business_source_id")


def link_booking_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolved appointment's client key, swapped for the canonical id when known."""
    return _Parents(spark, folder).appointments.select("source_id", "client_source_id",
                                                      "client_resolved", "client_id")


def _linked_first_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """First purchases per client and package name, known or not, with both links looked up."""
    p = _Parents(spark, folder)
    first = D.first_package_purchase(p.mapped("detailed_line_item"))
    return R.link_client_packages(first.withColumn("package_source_id", F.col("package_name")), p.clients, p.packages)


def link_purchase_keys(spark: SparkSession, folder: str) -> DataFrame:
    """First package purchases whose client and package both resolve, with canonical ids."""
    return _linked_first_purchases(spark, folder).filter(F.col("client_resolved") & F.col("package_resolved")).select(
        "client_name", "package_name", "client_id", "package_id")


def purchase_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """First package purchases dropped for an unresolved client or package, with which failed."""
    return _linked_first_purchases(spark, folder).filter(~F.col("client_resolved") | ~F.col("package_resolved")).select(
        "client_name", "package_name", (~F.col("client_resolved")).alias("client_missing"),
        (~F.col("package_resolved")).alias("package_missing"))


def link_payment_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolved payment with the first client of the same exact full name."""
    p = _Parents(spark, folder)
    pays = R.resolve_payments(p.mapped("payment"), p.clients, p.businesses, BUSINESS_NAME)
    return pays.select("source_id", "client_name", "client_source_id", "client_resolved")


def lookup_service_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Service sale lines with the service id of the first catalog row of that name."""
    lines = D.filter_line_items(_mapped(spark, folder, "detailed_line_item"), "service").filter(
        F.col("service_name").isNotNull())
    services = _mapped(spark, folder, "service")
    looked = L.lookup_first_match(lines, "service_name", services, "name", "source_id", "service_source_id")
    return looked.select(ORDER, "service_name", "service_source_id")


def product_line_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Product lines with their product sale parent, else a per-line placeholder."""
    p = _Parents(spark, folder)
    lines = D.derive_product_lines(p.mapped("detailed_line_item"), p.mapped("product_sale"))
    return L.link_or_placeholder(lines, p.product_sales).select(ORDER, "product_name", "parent",
                                                               "parent_resolved")


def package_service_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Package-service pairs whose names contain each other."""
    p = _Parents(spark, folder)
    return L.match_by_containment(p.packages, p.services)


def impute_booking_services(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings without a service given a guessed service by key hash (opt-in guess)."""
    p = _Parents(spark, folder)
    keyed = drop_blank_keys(p.mapped("appointment"), "source_id", ("appointment_id",), out="key")
    filled = L.impute_key_by_hash(keyed, "service_id", "key", p.services, "service_source_id")
    return filled.select(ORDER, "key", "service_id", "service_source_id", "service_source_id_imputed")


def default_package_components(spark: SparkSession, folder: str) -> DataFrame:
    """Packages that match no service, each given the first three services (opt-in)."""
    p = _Parents(spark, folder)
    pairs = L.match_by_containment(p.packages, p.services)
    return L.impute_default_components(p.packages, p.services, pairs)


# ---------------------------------------------------------------- aggregations

def latest_client_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per client id with the last row's email and phone and the key's first and last lines."""
    df = _mapped(spark, folder, "client", clean=False)
    df = df.filter(C.blank_to_null(F.col("source_id")).isNotNull())
    return upsert_latest(df, "source_id").select("source_id", "first_line_no", "last_line_no",
                                                  "email", "mobile_phone")


def first_package_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and package name: date and amount of the first package line in export order."""
    return D.first_package_purchase(_mapped(spark, folder, "detailed_line_item"))


def line_item_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client names of the line items, with first position and line count."""
    return D.distinct_clients(drop_summary_row(_raw(spark, folder, "line_item_details")))


def package_client_source(spark: SparkSession, folder: str) -> DataFrame:
    """Which candidate table supplies the package-purchase clients, and its row count."""
    m = {e: _mapped(spark, folder, e) for e in ("detailed_line_item", "client_sale", "client")}
    cands = D.client_package_sources(m["detailed_line_item"], m["client_sale"], m["client"])
    counted = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(i).alias("priority"),
                                                               F.lit(name).alias("source"), "rows")
               for i, (name, df) in enumerate(cands)]
    u = _union(counted).filter(F.col("rows") > 0)
    return u.agg(F.min_by(F.struct("source", "rows"), F.col("priority")).alias("c")).select(
        F.lit("client_package").alias("derivation"), F.col("c.source").alias("source"),
        F.col("c.rows").alias("rows"))


def profile_export_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per export column: exact distinct count and distinct and null percentages."""
    s = P.column_statistics(_read(spark, folder, *EXPORT_TABLES))
    return s.select("table", "column", "rows", "distinct_count", "distinct_pct", "null_pct")


def infer_export_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per export column: its inferred type."""
    return P.column_statistics(_read(spark, folder, *EXPORT_TABLES)).select("table", "column",
                                                                             "inferred_type")


def sample_export_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per export column: the first three non-null values, cut to 100 characters.

    Each table's first five rows are written alongside, to a fresh shared folder.
    """
    exports = _read(spark, folder, *EXPORT_TABLES)
    write_first_rows(exports, shared_folder(spark, "first-rows"))
    return P.column_samples(exports)


def profile_all_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The whole profiling run, written to a fresh shared folder; returns the column profile.

    The folder also lists every table with its rows and columns (an unreadable
    one as an error row) and holds each table's first rows.
    """
    profile = write_profile(spark, folder, shared_folder(spark, "profile"))
    return profile.orderBy("table", "position").drop("position")


# ---------------------------------------------------------------- derivations

def derive_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Client package purchases: first purchase per client and package, priced and active."""
    return _Parents(spark, folder).purchases.drop("first_line_no")


def derive_lines_from_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booking lines from booked services with a key and a service."""
    return D.derive_booking_lines(_mapped(spark, folder, "appointment"),
                                  _mapped(spark, folder, "detailed_line_item"))


def derive_lines_from_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Booking lines from service sale lines (the fallback when bookings give none)."""
    return D.derive_booking_lines_from_sales(_mapped(spark, folder, "detailed_line_item"),
                                             _mapped(spark, folder, "service"))


def derive_components(spark: SparkSession, folder: str) -> DataFrame:
    """Package components from name containment, priced at the service default."""
    p = _Parents(spark, folder)
    return D.derive_package_components(p.packages, p.services).drop("imputed")


def derive_item_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Product sale lines from product and retail line items."""
    return D.derive_product_lines(_mapped(spark, folder, "detailed_line_item"),
                                  _mapped(spark, folder, "product_sale"))


def derive_total_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Product lines from per-product totals (the fallback when no item lines exist)."""
    return D.derive_product_lines_from_totals(_mapped(spark, folder, "product_sale")).drop("brand")


# ---------------------------------------------------------------- resolution

def resolve_business_records(spark: SparkSession, folder: str) -> DataFrame:
    return _Parents(spark, folder).businesses.select("source_id", "name", "city", "state", "first_line_no")


def resolve_client_records(spark: SparkSession, folder: str) -> DataFrame:
    return _Parents(spark, folder).clients.select("source_id", "first_name", "last_name", "full_name",
                                                  "email", "mobile_phone", "created_at",
                                                  "business_source_id")


def resolved_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Every resolved client with all its columns."""
    return _Parents(spark, folder).clients


def client_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Source client id to canonical id."""
    return crosswalk(_Parents(spark, folder).clients, "client")


def resolve_staff_records(spark: SparkSession, folder: str) -> DataFrame:
    return _Parents(spark, folder).professionals.select("source_id", "first_name", "last_name", "email",
                                                        "mobile_phone", "role_id", "role_name",
                                                        "business_source_id")


def resolve_service_records(spark: SparkSession, folder: str) -> DataFrame:
    return _Parents(spark, folder).services.select("source_id", "name", "category_id", "category_name",
                                                   "base_price", "is_active", "business_source_id")


def resolve_package_records(spark: SparkSession, folder: str) -> DataFrame:
    return _Parents(spark, folder).packages.select("source_id", "name", "list_price", "net_price", "tax",
                                                   "business_source_id")


def resolve_component_records(spark: SparkSession, folder: str) -> DataFrame:
    p = _Parents(spark, folder)
    comps = D.derive_package_components(p.packages, p.services)
    return R.resolve_package_components(comps, p.packages, p.services, BUSINESS_NAME).select(
        "source_id", "package_source_id", "service_source_id", "quantity", "unit_price")


def resolve_appointment_records(spark: SparkSession, folder: str) -> DataFrame:
    return _Parents(spark, folder).appointments.select(
        "source_id", "client_source_id", "client_resolved", "professional_source_id",
        "professional_resolved", "service_id", "location_id", "status", "scheduled_at", "end_at",
        "cancelled_at", "cancellation_reason", "business_source_id")


def resolve_booking_line_records(spark: SparkSession, folder: str) -> DataFrame:
    p = _Parents(spark, folder)
    lines = D.booking_lines(p.mapped("appointment"), p.mapped("detailed_line_item"), p.mapped("service"))
    out = R.resolve_appointment_lines(lines, p.appointments, p.services, p.professionals, BUSINESS_NAME)
    return out.select("source_id", "appointment_source_id", "service_source_id",
                      "professional_source_id", "professional_resolved", "status", "price",
                      "start_time", "end_time")


def resolve_payment_records(spark: SparkSession, folder: str) -> DataFrame:
    p = _Parents(spark, folder)
    return R.resolve_payments(p.mapped("payment"), p.clients, p.businesses, BUSINESS_NAME).select(
        "source_id", "amount", "paid_at", "method", "order_number", "notes", "client_name",
        "client_source_id", "client_resolved", "is_refund", "business_source_id")


def resolve_purchase_records(spark: SparkSession, folder: str) -> DataFrame:
    p = _Parents(spark, folder)
    return R.resolve_client_packages(p.purchases, p.clients, p.packages, BUSINESS_NAME).select(
        "source_id", "client_source_id", "package_source_id", "purchase_date", "original_price",
        "paid_price", "status")


def resolve_outreach_records(spark: SparkSession, folder: str) -> DataFrame:
    p = _Parents(spark, folder)
    return R.resolve_outreach(p.mapped("outreach_message"), p.businesses, BUSINESS_NAME).select(
        "source_id", "campaign_name", "appointments_booked", "appointments_completed",
        "appointment_sales", "business_source_id")


def resolve_product_sale_records(spark: SparkSession, folder: str) -> DataFrame:
    return _Parents(spark, folder).product_sales.select(
        "source_id", "product_name", "brand_name", "transaction_date", "subtotal", "tax", "total",
        "status", "business_source_id")


def resolve_product_line_records(spark: SparkSession, folder: str) -> DataFrame:
    p = _Parents(spark, folder)
    lines = D.product_lines(p.mapped("detailed_line_item"), p.mapped("product_sale"))
    return R.resolve_product_sale_lines(lines, p.product_sales, BUSINESS_NAME).select(
        "source_id", "parent", "parent_resolved", "product_name", "brand", "quantity", "unit_price",
        "total_price", "tax")


def client_visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: bookings by outcome, first and last attended visit, payments and days since the last visit."""
    p = _Parents(spark, folder)
    payments = R.resolve_payments(p.mapped("payment"), p.clients, p.businesses, BUSINESS_NAME)
    return G.client_visit_summary(p.clients, p.appointments, payments, AS_OF)


def lapsed_clients(spark: SparkSession, folder: str, min_days: int = 180) -> DataFrame:
    """Clients with two or more attended visits and none in the last ``min_days`` days."""
    p = _Parents(spark, folder)
    return G.lapsed_clients(p.clients, p.appointments, AS_OF, min_days)


def client_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first visit, the share of clients who came again within 30, 90 and 180 days."""
    return G.client_retention_by_cohort(_Parents(spark, folder).appointments)


def build_outreach_list(spark: SparkSession, folder: str, as_of: datetime = OUTREACH_DATE) -> DataFrame:
    """Lapsed clients who may be contacted, one row per phone or email address."""
    p = _Parents(spark, folder)
    return O.build_outreach_list(p.clients, p.appointments, as_of)


def segment_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients scored by last visit, number of visits and spend."""
    p = _Parents(spark, folder)
    return O.segment_clients(p.appointments, R.resolve_payments(p.mapped("payment"), p.clients, p.businesses, BUSINESS_NAME))


def track_package_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Services used and left per sold package; what remains per service and the visits' purchases are written."""
    p = _Parents(spark, folder)
    lines = D.package_lines(drop_summary_row(_raw(spark, folder, "line_item_details")))
    sold = lines.filter(~F.coalesce(F.lower("sale_type") == "refund", F.lit(False)))
    sold = sold.groupBy(*value_columns(sold)).agg(F.min(ORDER).alias(ORDER)).select(
        ORDER, "client_name", F.col("package_name").alias("package_source_id"), C.clean_timestamp("sale_date").cast("date").alias("purchased_on"))
    known = R.link_client_packages(sold, p.clients, p.packages).filter(F.col("client_resolved") & F.col("package_resolved"))
    components = R.resolve_package_components(D.derive_package_components(p.packages, p.services), p.packages, p.services, BUSINESS_NAME)
    balance, left, uses = V.track_package_balance(W.keep_table(known, "purchases"), W.keep_table(components, "components"), p.appointments)
    output = shared_folder(spark, "package-balance")
    W.write_table(left, f"{output}/services_remaining", "parquet")
    W.write_table(uses, f"{output}/visits", "parquet")
    return balance


def match_payments_to_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment with the visit it paid for; visits without a payment are written."""
    p = _Parents(spark, folder)
    payments = R.resolve_payments(p.mapped("payment"), p.clients, p.businesses, BUSINESS_NAME)
    matched, unpaid = V.match_payments_to_visits(payments, p.appointments)
    W.write_table(unpaid, f"{shared_folder(spark, 'unpaid-visits')}/visits", "parquet")
    return matched


def predict_return(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a client comes back for a kind of treatment within 90 days."""
    p = _Parents(spark, folder)
    return V.predict_return(p.appointments, p.services, AS_OF)


def find_visit_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of services that many clients go through."""
    p = _Parents(spark, folder)
    return N.find_visit_patterns(p.appointments, p.services)


def find_related_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Export columns whose values nearly all occur in a column of another table."""
    return T.find_related_columns(_read(spark, folder, *ALL_TABLES))


def peak_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The most bookings in progress at once, per location and day."""
    return V.peak_bookings(R.booked_times(_mapped(spark, folder, "appointment"), "location_id"))


def staff_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Hours scheduled and booked per staff member and month."""
    shifts = _raw(spark, folder, "schedule_records").select(
        "staff_id", C.clean_timestamp("start_at").alias("start"), C.clean_timestamp("end_at").alias("end"))
    return S.staff_utilization(shifts, R.booked_times(_mapped(spark, folder, "appointment")))


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reported sales per service, product, package, membership and client against the sale lines."""
    tables = _read(spark, folder, "line_item_details", *[table for table, _, _ in SALES_REPORTS.values()])
    lines = summary_row_lines(tables)
    body = {t: drop_line(df, lines.get(t)) for t, df in tables.items()}
    return compare_reports(body["line_item_details"], body)


# ---------------------------------------------------------------- whole run and sinks

def build_and_write(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run over every export, written as Parquet to a fresh shared folder; rows per entity."""
    model = _model(spark, folder)
    out = K.write_canonical_model(model, shared_folder(spark, "canonical"), BUSINESS_NAME,
                                  SPEC.source_system, AS_OF, "parquet")
    model.release()
    return K.counts_frame(spark, out["counts"])


def write_entities_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write every entity as gzipped JSON and a manifest of the run, in a folder named by business and run time.

    Returns the rows written per entity, counted during the write.
    """
    model = _model(spark, folder)
    output = W.run_folder(shared_folder(spark, "entities"), BUSINESS_NAME, AS_OF)
    counts = W.write_entities(model.entities, output, "json", json_compression="gzip")
    W.write_manifest(spark, output, {"run_date": AS_OF.isoformat(), "source_system": SPEC.source_system,
                                     "business_name": BUSINESS_NAME, "inputs": model.inputs, "counts": counts})
    model.release()
    return K.counts_frame(spark, counts)


def write_conformed_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Write every entity with its declared fields; return how many rows fill each field."""
    model = _model(spark, folder)
    output = shared_folder(spark, "conformed")

    def write(item):
        entity, df = item
        fields = declared_fields(entity)
        got = W.write_counted(df, W.entity_path(output, entity), "parquet", **{f"filled_{n}": F.count(n) for n in fields})
        return [(entity, name, kind, got["rows"], got[f"filled_{name}"]) for name, kind in fields.items()]

    with ThreadPoolExecutor(max_workers=W.CONCURRENT_WRITES) as pool:
        rows = [row for part in pool.map(write, model.entities.items()) for row in part]
    model.release()
    return spark.createDataFrame(rows, "entity string, field string, type string, rows bigint, filled bigint")


def write_issue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all issues by severity; return error and warning counts and the error flag."""
    issues = validate_all_exports(spark, folder)
    got = W.write_issues(issues, shared_folder(spark, "issues"))
    return spark.createDataFrame([(got["errors"], got["warnings"], got["errors"] > 0)],
                                 "errors bigint, warnings bigint, has_errors boolean")


def summarize_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run summary: total canonical rows, inputs loaded, errors, warnings, critical flag.

    The summary is also written as JSON, there with the elapsed time.
    """
    started = time.monotonic()
    model = _model(spark, folder)
    model.release()  # counting needs few columns, a cache would hold them all
    summary = model.summary()
    rows = summary.collect()
    out = spark.createDataFrame(rows, summary.schema)
    elapsed = F.lit(round(time.monotonic() - started, 3)).alias("elapsed_seconds")
    W.write_table(out.select("*", elapsed), shared_folder(spark, "summary"), "json")
    return out


def suggest_check_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that hold for all rows of five exports: required fields, short value lists and dependencies.

    The first two kinds are also written as JSON with the fields of ``spec.Rule``, which ``validate_table`` takes.
    """
    exports = _read(spark, folder, "staff_records", "service_records", "appointment_services", "payment_records", "schedule_records")
    suggested = suggest.suggest_check_rules(exports)
    rules = [(table, r.field, r.required, r.allowed_values) for table, found in suggest.as_check_rules(suggested.collect()).items() for r in found]
    W.write_table(spark.createDataFrame(rules, "table string, field string, required boolean, allowed_values array<string>"),
                  shared_folder(spark, "rules"), "json")
    return suggested


def staged_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every report export of the folder, mapped and kept; rows, columns and path per table.

    Reports delivered together in ``other_reports`` are taken apart by their ``report`` column.
    """
    own = [t for e in SPEC.report_exports for t in e.tables[:1] if t not in BUNDLED_REPORTS]
    exports = _read(spark, folder, *own, "other_reports")
    bundle = exports.pop("other_reports", None)
    if bundle is not None:
        exports |= {t: bundle.filter(F.col("report") == t).drop("report") for t in BUNDLED_REPORTS}
    root = shared_folder(spark, "reports")
    # A bundled report's opening row names 'All' in its own first column, not in the bundle's.
    staged = {}
    for e in SPEC.report_exports:
        if e.tables[0] in exports:
            raw = exports[e.tables[0]]
            first = next(h for f in e.fields[:1] for h in f.headers if h in raw.columns)
            staged[e.name] = map_and_clean(raw.select(ORDER, first, *[c for c in raw.columns if c not in (ORDER, first)]), e)
    rows = [(name, W.write_counted(df, f"{root}/{name}", "parquet")["rows"], len(df.columns) - 1, f"{root}/{name}")
            for name, df in staged.items()]
    return spark.createDataFrame(rows, "table string, rows bigint, columns bigint, path string")
