"""Bring a canonical model up to date with newly delivered export rows.

A model is a folder of Parquet tables: the 13 entities as they were resolved, and
what later deliveries need beside them, such as booking lines whose appointment
hasn't arrived and the first purchase per client and package.  A refresh reads the
new rows and works out which stored records they touch: the records with new rows,
those that waited for a parent which now arrives, and those linked by a client name
that now belongs to someone else.  Only these are resolved again.  All other records
are copied as they are, so the result equals a full build over all rows.

The old folder is never changed, and the new one counts only once its manifest is
written.  A run that was stopped is simply repeated.
"""

from __future__ import annotations

import json
from datetime import datetime
from functools import reduce
from typing import Optional

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmforge.operators.keys import upsert_latest
from crmforge.operators.links import first_match_table, link_optional_key, names_to_first_record
from crmforge.operators.mapping import summary_row_lines, with_absent_fields
from crmforge.operators.model import conform_entity
from crmforge.plans import derive as D
from crmforge.plans import resolve as R
from crmforge.plans.canonical import ENTITIES, mapped_exports
from crmforge.sinks.writers import write_manifest, write_table
from crmforge.sources.exports import ORDER
from crmforge.spec import SourceSpec

# What identifies a record; all others go by source_id.
KEYS = {"package_component": ["package_source_id", "service_source_id"], "client_package": ["client_source_id", "package_source_id"],
        "appointment_line": ["appointment_source_id", "service_source_id"]}
POSITIONS = ("first_line_no", "last_line_no")
# A record counts as changed when one of these fields differs.
COMPARED = {
    "business": "name city state",
    "client": "first_name last_name full_name email mobile_phone created_at business_source_id",
    "professional": "first_name last_name email mobile_phone role_id role_name business_source_id",
    "service": "name category_id category_name base_price is_active business_source_id",
    "package": "name list_price net_price tax business_source_id",
    "package_component": "source_id quantity unit_price",
    "appointment": "client_source_id client_resolved professional_source_id professional_resolved service_id location_id status "
                   "scheduled_at end_at cancelled_at cancellation_reason business_source_id",
    "appointment_line": "source_id professional_source_id professional_resolved status price start_time end_time",
    "payment": "amount paid_at method order_number notes client_name client_source_id client_resolved is_refund business_source_id",
    "client_package": "source_id purchase_date original_price paid_price status",
    "outreach_message": "campaign_name appointments_booked appointments_completed appointment_sales business_source_id",
    "product_sale": "product_name brand_name transaction_date subtotal tax total status business_source_id",
    "product_sale_line": "parent parent_resolved product_name brand quantity unit_price total_price tax",
}


class RebuildNeeded(RuntimeError):
    """The new rows change which exports the model is derived from, so it must be built anew."""


def key_of(entity: str) -> list[str]:
    return KEYS.get(entity, ["source_id"])


def _missing_from(df: DataFrame, other: DataFrame, key: list[str]) -> DataFrame:
    return df.join(other.select(*key), key, "left_anti").select(*df.columns)


def touching(df: DataFrame, *reasons: tuple[list[str], DataFrame]) -> DataFrame:
    """Rows whose columns equal a row of any of the key tables, each row once; key tables match by position."""
    hits = []
    for i, (columns, keys) in enumerate(reasons):
        names = [f"_{i}_{c}" for c in columns]
        known = keys.toDF(*names).distinct().withColumn(f"_hit{i}", F.lit(True))
        df = df.join(known, reduce(lambda a, b: a & b, [F.col(c) == F.col(n) for c, n in zip(columns, names, strict=True)]), "left").drop(*names)
        hits.append(f"_hit{i}")
    return df.filter(F.coalesce(*hits)).drop(*hits)


class _Versions:
    """The stored tables before and after, and how many records of each entity differ."""

    def __init__(self, spark: SparkSession, before: Optional[str], after: str):
        self.spark, self.before, self.after = spark, before, after
        self.counts: dict[str, tuple[int, int, int, int]] = {}
        self.restamp = None

    def old(self, name: str, like: DataFrame) -> DataFrame:
        return like.limit(0) if self.before is None else self.spark.read.parquet(f"{self.before}/{name}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{self.after}/{name}", "parquet")
        return self.spark.read.parquet(f"{self.after}/{name}")

    def newest(self, name: str, fresh: DataFrame, key: list[str]) -> DataFrame:
        """Fresh records that aren't older than the stored ones; the first position stays."""
        stored = self.old(name, fresh).select(*(F.col(c).alias(f"_{c}") for c in (*key, *POSITIONS)))
        same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") for c in key])
        return fresh.join(stored, same, "left").filter(
            F.col("_last_line_no").isNull() | (F.col("_last_line_no") <= F.col("last_line_no"))).withColumn(
            "first_line_no", F.least("first_line_no", "_first_line_no")).select(*fresh.columns)

    def update(self, entity: str, fresh: DataFrame, gone: Optional[DataFrame] = None) -> tuple[DataFrame, DataFrame]:
        """Replace the stored records of the fresh keys and drop those of ``gone``; returns all records and the fresh ones."""
        key, old = key_of(entity), self.old(entity, fresh)
        if self.restamp is not None and "business_id" in old.columns:
            # The business that all records belong to is another one now.
            fresh = R.with_business(fresh.unionByName(_missing_from(old, fresh, key)), self.restamp)
        fresh = self.save(f"changes/{entity}", fresh)
        kept = old if gone is None else _missing_from(old, gone, key)
        table = self.save(entity, _missing_from(kept, fresh, key).unionByName(fresh))
        values = F.struct(*COMPARED[entity].split())
        both = fresh.select(*key, values.alias("now")).join(old.select(*key, values.alias("was")), key, "left")
        added, changed = both.agg(F.count_if(F.col("was").isNull()), F.count_if(F.col("was").isNotNull() & ~F.col("was").eqNullSafe(F.col("now")))).first()
        removed = 0 if gone is None else _missing_from(old.select(*key).join(gone.select(*key).distinct(), key, "left_semi"), fresh, key).count()
        self.counts[entity] = (table.count(), added, changed, removed)
        return table, fresh

    def added(self, entity: str, fresh: DataFrame) -> DataFrame:
        """Keys of the fresh records that the old model lacks."""
        return _missing_from(fresh.select("source_id"), self.old(entity, fresh), ["source_id"])


def _opening_rows(spark: SparkSession, folder: Optional[str]) -> dict[str, Optional[int]]:
    """The line of the totals row, if any, of every table that a finished model has seen."""
    if folder is None:
        return {}
    try:
        return json.loads(spark.read.text(f"{folder}/manifest").first()[0])["opening_rows"]
    except AnalysisException as exc:
        raise ValueError(f"{folder} holds no finished model") from exc


def refresh_canonical_model(exports: dict[str, DataFrame], spec: SourceSpec, business_name: str, as_of: datetime,
                            after: str, before: Optional[str] = None) -> DataFrame:
    """Apply newly delivered export rows to the model in ``before`` and write the result to ``after``.

    Without ``before`` this builds a first model.  Returns per entity the number of
    records now, and how many were added, changed and removed; the records
    themselves are in ``<after>/changes``.  Applying a delivery again changes nothing.
    Only the first row that ever came for a table can be its totals row.

    Booking lines and product lines come from another export when their own has
    none.  Where that would be so, ``RebuildNeeded`` is raised.
    """
    spark = next(iter(exports.values())).sparkSession
    opening = _opening_rows(spark, before)
    opening |= summary_row_lines({t: df for t, df in exports.items() if t not in opening})
    mapped = {name: with_absent_fields(df, spec.export(name)) for name, df in mapped_exports(exports, spec, opening).items()}
    model, ns, items = _Versions(spark, before, after), business_name, mapped["detailed_line_item"]

    businesses = _refresh_businesses(model, mapped["business"], ns)
    own = lambda entity, resolved: model.update(entity, model.newest(entity, resolved, ["source_id"]))
    clients, new_clients = own("client", R.resolve_clients(mapped["client"], businesses, ns))
    staff, new_staff = own("professional", R.resolve_professionals(mapped["professional"], businesses, ns))
    services, new_services = own("service", R.resolve_services(mapped["service"], businesses, ns))
    packages, new_packages = own("package", R.resolve_packages(mapped["package"], businesses, ns))
    sales, new_sales = own("product_sale", R.resolve_product_sales(mapped["product_sale"], businesses, ns, as_of))
    own("outreach_message", R.resolve_outreach(mapped["outreach_message"], businesses, ns))
    # Catalogs stay small, so their pairs are simply matched again.
    pairs = R.resolve_package_components(D.derive_package_components(packages, services), packages, services, ns)
    model.update("package_component", pairs, gone=model.old("package_component", pairs))

    more_clients, more_staff = model.added("client", new_clients), model.added("professional", new_staff)
    booked = model.newest("appointment", R.resolve_appointments(mapped["appointment"], clients, staff, businesses, ns), ["source_id"])
    stored = _missing_from(model.old("appointment", booked), booked, ["source_id"])
    waited = touching(stored.filter(~F.col("client_resolved") | ~F.col("professional_resolved")),
                      (["client_source_id"], more_clients), (["professional_source_id"], more_staff))
    linked = link_optional_key(waited.withColumn("client_id", F.col("client_source_id")), "client_id", clients, "client")
    linked = link_optional_key(linked.withColumn("staff_id", F.col("professional_source_id")), "staff_id", staff, "professional").drop("staff_id")
    appointments, new_appointments = model.update("appointment", booked.unionByName(linked))
    _refresh_booking_lines(model, mapped["appointment"], items, appointments, services, staff, ns,
                           model.added("appointment", new_appointments), model.added("service", new_services), more_staff)

    names = _moved_names(model, clients, new_clients)
    paid = model.newest("payment", R.resolve_payments(mapped["payment"], clients, businesses, ns), ["source_id"])
    stored = _missing_from(model.old("payment", paid), paid, ["source_id"])
    renamed = stored.join(names, stored["client_name"] == names["name"]).withColumns({
        "client_source_id": F.col("now"), "client_id": F.col("now_id"), "client_resolved": F.col("now").isNotNull()}).select(*stored.columns)
    model.update("payment", paid.unionByName(renamed))
    _refresh_client_packages(model, items, clients, packages, ns, names, new_packages)
    _refresh_product_lines(model, mapped["product_sale"], items, sales, ns, model.added("product_sale", new_sales))

    write_manifest(spark, after, {"run_date": as_of.isoformat(), "source_system": spec.source_system, "business_name": business_name,
                                  "inputs": sorted(opening), "opening_rows": opening, "counts": {e: model.counts[e][0] for e in ENTITIES}})
    return spark.createDataFrame([(e, *model.counts[e]) for e in ENTITIES], "entity string, rows bigint, added bigint, changed bigint, removed bigint")


def _refresh_businesses(model: _Versions, locations: DataFrame, ns: str) -> DataFrame:
    """The businesses, or the default one while no location is known."""
    resolved = R.resolve_businesses(locations, ns)
    real = lambda df: df.filter(F.col("last_line_no").isNotNull())
    old = model.old("business", resolved)
    fresh = model.newest("business", real(resolved), ["source_id"])
    if real(old).isEmpty() and fresh.isEmpty():
        fresh = resolved
    gone = old.filter(F.col("last_line_no").isNull())
    businesses, _ = model.update("business", fresh, gone)
    first = lambda df: df.agg(F.min_by("source_id", F.coalesce("first_line_no", F.lit(0)))).first()[0]
    if model.before is not None and first(old) != first(businesses):
        model.restamp = businesses
    return businesses


def _moved_names(model: _Versions, clients: DataFrame, fresh: DataFrame) -> DataFrame:
    """Client names whose first client is another one than before: ``name``, ``was``, ``now`` and ``now_id``."""
    old = model.old("client", fresh)
    names = fresh.select("full_name").union(old.join(fresh.select("source_id"), "source_id", "left_semi").select("full_name"))
    first = lambda df: names_to_first_record(touching(df, (["full_name"], names)))
    was, now = first(old).toDF("name", "was", "was_id"), first(clients).toDF("name", "now", "now_id")
    return model.save("changes/client_names", was.join(now, "name", "full").filter(~F.col("was").eqNullSafe(F.col("now"))))


def _refresh_booking_lines(model: _Versions, bookings: DataFrame, items: DataFrame, appointments: DataFrame, services: DataFrame, staff: DataFrame,
                           ns: str, more_appointments: DataFrame, more_services: DataFrame, more_staff: DataFrame) -> None:
    """Booking lines with new rows, a new parent or a new price."""
    pair = ["appointment_key", "service_id"]
    prices = D.service_sale_prices(items)
    new_prices = model.save("changes/sale_prices", _missing_from(prices, model.old("sale_prices", prices), ["_sale_id"]))
    prices = model.save("sale_prices", model.old("sale_prices", prices).unionByName(new_prices))
    lines = model.newest("booked_services", upsert_latest(D.booked_services(bookings), pair), pair)
    lines = model.save("changes/booked_services", lines)
    every = model.save("booked_services", _missing_from(model.old("booked_services", lines), lines, pair).unionByName(lines))
    if every.isEmpty() and not prices.isEmpty():
        raise RebuildNeeded("no booking names a service, so booking lines come from the sale lines")
    touched = touching(every, (pair, lines.select(*pair)), (["appointment_key"], more_appointments), (["appointment_key"], new_prices.select("_sale_id")),
                       (["service_id"], more_services), (["staff_id"], more_staff))
    touched = touched.withColumn(ORDER, F.col("last_line_no")).drop(*POSITIONS)
    model.update("appointment_line", R.resolve_appointment_lines(D.with_sale_prices(touched, prices), appointments, services, staff, ns))


def _refresh_client_packages(model: _Versions, items: DataFrame, clients: DataFrame, packages: DataFrame, ns: str, names: DataFrame,
                             new_packages: DataFrame) -> None:
    """Purchases that are new, or whose client name or package changed."""
    pair = ["client_name", "package_name"]
    first = D.first_package_purchase(items)
    first = model.save("changes/purchases", _missing_from(first, model.old("purchases", first), pair))
    every = model.save("purchases", model.old("purchases", first).unionByName(first))
    touched = touching(every, (pair, first.select(*pair)), (["client_name"], names.select("name")), (["package_name"], new_packages.select("source_id")))
    bought = R.resolve_client_packages(D.price_purchases(touched, packages), clients, packages, ns)
    model.update("client_package", bought, gone=touching(model.old("client_package", bought), (["client_source_id"], names.select("was"))))


def _refresh_product_lines(model: _Versions, totals: DataFrame, items: DataFrame, sales: DataFrame, ns: str, more_sales: DataFrame) -> None:
    """New sale lines, and those that had a placeholder and now find their product sale."""
    brands = first_match_table(totals, "product_name", "brand_name").toDF("product_name", "brand_name")
    old_brands = model.old("brands", brands)
    brands = model.save("brands", old_brands.unionByName(_missing_from(brands, old_brands, ["product_name"]))).withColumn(ORDER, F.lit(0))
    lines = D.derive_product_lines(items, brands)
    shape = R.resolve_product_sale_lines(lines, sales, ns)
    waited = touching(model.old("product_sale_line", shape).filter(~F.col("parent_resolved")), (["product_name"], more_sales))
    again = waited.withColumn(ORDER, F.col("last_line_no")).drop("brand").join(
        brands.select("product_name", F.col("brand_name").alias("brand")), "product_name", "left").select(*lines.columns)
    fresh = model.newest("product_sale_line", R.resolve_product_sale_lines(lines.unionByName(again), sales, ns), ["source_id"])
    every, _ = model.update("product_sale_line", fresh, gone=waited)
    if every.isEmpty() and not sales.isEmpty():
        raise RebuildNeeded("no sale line names a product, so product lines come from the product totals")


def read_model(spark: SparkSession, folder: str, as_of: datetime) -> dict[str, DataFrame]:
    """The 13 entities of a finished model with all their declared fields."""
    _opening_rows(spark, folder)
    return {e: conform_entity(spark.read.parquet(f"{folder}/{e}"), e, as_of) for e in ENTITIES}
