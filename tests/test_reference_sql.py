"""Each job against its DuckDB reference SQL, on whole test table sets.

The SQL states the query's result independently of the Spark plan; rows are
compared without regard to order, doubles to six places.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from crmforge import jobs
from crmforge import reference_sql as R

PAIRS = {
    "table sizes": (jobs.scan_exports, R.SCANNED_TABLE_SIZES),
    "summary rows": (jobs.drop_summary_rows, R.SUMMARY_ROW_DROPS),
    "client fields": (jobs.map_client_fields, R.MAPPED_CLIENT_FIELDS),
    "coerced bookings": (jobs.coerce_appointment_fields, R.COERCED_BOOKINGS),
    "service casts": (jobs.cast_service_columns, R.SERVICE_COLUMNS_CAST),
    "client model": (jobs.conform_clients, R.CLIENTS_IN_MODEL),
    "booking keys": (jobs.booking_keys, R.BOOKING_KEYS),
    "line classes": (jobs.classify_line_items, R.LINE_ITEM_CLASSES),
    "sale timestamps": (jobs.clean_sale_timestamps, R.SALE_TIMESTAMPS),
    "client phones": (jobs.clean_client_phones, R.CLEANED_CLIENT_PHONES),
    "payment amounts": (jobs.clean_payment_amounts, R.PAYMENT_AMOUNTS),
    "service flags": (jobs.clean_service_flags, R.SERVICE_FLAGS),
    "sale totals": (jobs.fill_product_sale_totals, R.FILLED_SALE_TOTALS),
    "line amounts": (jobs.fill_product_line_amounts, R.FILLED_LINE_AMOUNTS),
    "booking line keys": (jobs.booking_line_keys, R.BOOKING_LINE_KEYS),
    "required values": (jobs.missing_required_values, R.MISSING_REQUIRED_VALUES),
    "typed values": (jobs.invalid_typed_values, R.INVALID_TYPED_VALUES),
    "emails": (jobs.invalid_emails, R.INVALID_EMAILS),
    "mobile phones": (jobs.invalid_mobile_phones, R.INVALID_MOBILE_PHONES),
    "appointment states": (jobs.invalid_appointment_states, R.INVALID_APPOINTMENT_STATES),
    "zip prefixes": (jobs.zip_pattern_failures, R.ZIP_PREFIX_FAILURES),
    "amount ranges": (jobs.payment_amounts_out_of_range, R.PAYMENT_AMOUNTS_OUT_OF_RANGE),
    "client issues": (jobs.validate_clients, R.CLIENT_ISSUES),
    "export issues": (jobs.validate_all_exports, R.EXPORT_ISSUES),
    "payment merge": (jobs.payments_with_client_totals, R.PAYMENTS_WITH_CLIENT_TOTALS),
    "business stamp": (jobs.stamp_professionals_with_business, R.PROFESSIONALS_WITH_BUSINESS),
    "purchase orphans": (jobs.purchase_orphans, R.PURCHASE_ORPHANS),
    "payment clients": (jobs.link_payment_clients, R.PAYMENT_CLIENT_LINKS),
    "service lookup": (jobs.lookup_service_ids, R.SERVICE_IDS_BY_NAME),
    "containment": (jobs.package_service_matches, R.PACKAGE_SERVICE_MATCHES),
    "default components": (jobs.default_package_components, R.DEFAULT_PACKAGE_COMPONENTS),
    "latest clients": (jobs.latest_client_rows, R.LATEST_CLIENT_ROWS),
    "first purchases": (jobs.first_package_purchases, R.FIRST_PACKAGE_PURCHASES),
    "line item clients": (jobs.line_item_clients, R.LINE_ITEM_CLIENTS),
    "client source": (jobs.package_client_source, R.PACKAGE_CLIENT_SOURCE),
    "column profiles": (jobs.profile_export_columns, R.COLUMN_PROFILES),
    "column types": (jobs.infer_export_types, R.INFERRED_COLUMN_TYPES),
    "column samples": (jobs.sample_export_values, R.COLUMN_SAMPLES),
    "client packages": (jobs.derive_purchases, R.DERIVED_CLIENT_PACKAGES),
    "booking lines": (jobs.derive_lines_from_bookings, R.DERIVED_BOOKING_LINES),
    "sale booking lines": (jobs.derive_lines_from_sales, R.DERIVED_LINES_FROM_SALES),
    "package components": (jobs.derive_components, R.DERIVED_PACKAGE_COMPONENTS),
    "product lines": (jobs.derive_item_product_lines, R.DERIVED_PRODUCT_LINES),
    "total product lines": (jobs.derive_total_product_lines, R.PRODUCT_LINES_FROM_TOTALS),
    "businesses": (jobs.resolve_business_records, R.RESOLVED_BUSINESSES),
    "clients": (jobs.resolve_client_records, R.RESOLVED_CLIENTS),
    "professionals": (jobs.resolve_staff_records, R.RESOLVED_PROFESSIONALS),
    "services": (jobs.resolve_service_records, R.RESOLVED_SERVICES),
    "packages": (jobs.resolve_package_records, R.RESOLVED_PACKAGES),
    "resolved components": (jobs.resolve_component_records, R.RESOLVED_PACKAGE_COMPONENTS),
    "appointments": (jobs.resolve_appointment_records, R.RESOLVED_APPOINTMENTS),
    "appointment lines": (jobs.resolve_booking_line_records, R.RESOLVED_APPOINTMENT_LINES),
    "payments": (jobs.resolve_payment_records, R.RESOLVED_PAYMENTS),
    "resolved client packages": (jobs.resolve_purchase_records, R.RESOLVED_CLIENT_PACKAGES),
    "outreach": (jobs.resolve_outreach_records, R.RESOLVED_OUTREACH),
    "product sales": (jobs.resolve_product_sale_records, R.RESOLVED_PRODUCT_SALES),
    "entity counts": (jobs.build_and_write, R.CANONICAL_ENTITY_COUNTS),
    "export profiles": (jobs.profile_all_exports, R.EXPORT_PROFILES),
    "rows written": (jobs.write_entities_as_json, R.ENTITY_ROWS_WRITTEN),
    "validation report": (jobs.write_issue_report, R.VALIDATION_REPORT_COUNTS),
    "run summary": (jobs.summarize_run, R.RUN_SUMMARY),
    "normalized headers": (jobs.normalize_export_headers, R.NORMALIZED_HEADERS),
    "file inventory": (jobs.file_inventory, R.FILE_INVENTORY),
    "visit summary": (jobs.client_visit_summary, R.CLIENT_VISIT_SUMMARY),
    "lapsed clients": (jobs.lapsed_clients, R.LAPSED_CLIENTS),
}

TABLE_SETS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


@pytest.fixture(scope="module", params=TABLE_SETS)
def table_set(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in R.TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", list(PAIRS))
def test_job_matches_reference_sql(spark, table_set, name):
    folder, con = table_set
    job, sql = PAIRS[name]
    df = job(spark, folder)
    got = _sorted(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    rel = con.sql(sql)
    assert rel.columns == df.columns
    want = _sorted(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert len(got) == len(want)
    assert got == want
