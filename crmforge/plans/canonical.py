"""The whole run: raw exports in; 13 canonical entities, issues, crosswalk and a summary out."""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from typing import Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmforge.operators.keys import crosswalk
from crmforge.operators.mapping import map_and_clean, summary_row_lines, with_absent_fields
from crmforge.operators.model import conform_entity
from crmforge.operators.quality import validate_table, validation_report
from crmforge.plans import derive as D
from crmforge.plans import resolve as R
from crmforge.sinks import writers as W
from crmforge.spec import SourceSpec

log = logging.getLogger(__name__)

ENTITIES = ["business", "client", "professional", "service", "package", "package_component",
            "appointment", "appointment_line", "payment", "client_package", "outreach_message",
            "product_sale", "product_sale_line"]

# Entities with an export of their own, in the order they are checked.
CHECKED_EXPORTS = ["business", "client", "professional", "service", "appointment", "payment",
                   "product_sale", "outreach_message"]


def _empty_like(spark: SparkSession, export_spec) -> DataFrame:
    cols = ", ".join(["line_no bigint"] + [f"`{fl.target}` string" for fl in export_spec.fields])
    return spark.createDataFrame([], cols)


def mapped_exports(exports: dict[str, DataFrame], spec: SourceSpec,
                   lines: Optional[dict] = None) -> dict[str, DataFrame]:
    """Every spec export mapped and cleaned; an export that did not load gives an empty table.

    Entity and derivation exports are always present so the derivations can
    run; report exports appear only when their table was loaded.
    """
    spark = next(iter(exports.values())).sparkSession
    lines = summary_row_lines(exports) if lines is None else lines
    out: dict[str, DataFrame] = {}
    for e in spec.exports:
        table = next((t for t in e.tables if t in exports), None)
        if table is not None:
            out[e.name] = map_and_clean(exports[table], e, summary_line=lines.get(table))
        elif e.kind != "report":
            out[e.name] = _empty_like(spark, e)
    return out


def stage_report_tables(exports: dict[str, DataFrame], spec: SourceSpec,
                        lines: Optional[dict] = None) -> dict[str, DataFrame]:
    """The non-entity exports mapped and cleaned, kept as output tables (figures are imported as is)."""
    found = {e.name: next((t for t in e.tables if t in exports), None) for e in spec.report_exports}
    if lines is None:
        lines = summary_row_lines({t: exports[t] for t in found.values() if t is not None})
    return {e.name: map_and_clean(exports[found[e.name]], e, summary_line=lines.get(found[e.name]))
            for e in spec.report_exports if found[e.name] is not None}


def client_package_check_rows(purchases: DataFrame) -> DataFrame:
    """Derived purchases shaped for the client_package rules."""
    return purchases.select(
        F.col("first_line_no").alias("line_no"),
        F.col("client_name").alias("client_id"), F.col("package_source_id").alias("package_id"),
        "purchase_date")


def validate_exports(mapped: dict[str, DataFrame], purchases: DataFrame, spec: SourceSpec,
                     strict: bool = False) -> DataFrame:
    """Every shipped rule over every mapped, cleaned entity export, plus derived purchases."""
    parts = [validate_table(mapped[name], name, spec.rules_for(name), strict)
             for name in CHECKED_EXPORTS if name in mapped]
    parts.append(validate_table(client_package_check_rows(purchases), "client_package",
                                spec.rules_for("client_package"), strict))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class CanonicalModel:
    entities: dict[str, DataFrame]
    issues: DataFrame
    crosswalk: DataFrame
    reports: dict[str, DataFrame]
    inputs: list[str]
    _cached: list = field(default_factory=list)

    def counts(self) -> DataFrame:
        """One row per entity, all 13 even when empty: entity and rows."""
        parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("entity"), "rows")
                 for name, df in self.entities.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def summary(self, critical: bool = False) -> DataFrame:
        """One row: total canonical rows, inputs loaded, errors, warnings and the critical flag."""
        totals = self.counts().agg(F.sum("rows").cast("long").alias("entities_total"))
        report = validation_report(self.issues)
        return (totals.crossJoin(report)
                .select("entities_total", F.lit(len(self.inputs)).cast("long").alias("files_processed"),
                        "errors", "warnings", F.lit(critical).alias("critical")))

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


def build_canonical_model(exports: dict[str, DataFrame], spec: SourceSpec, business_name: str,
                          as_of: datetime, strict: bool = False,
                          impute: bool = False) -> CanonicalModel:
    """Map, clean, check, derive and resolve the 13 canonical entities (lazily).

    Parents that feed several children are persisted so the plan does not
    recompute them; lost blocks are recomputed from deterministic lineage.
    """
    cached: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(df)
        return df

    ns = business_name
    opening_rows = summary_row_lines(exports)
    checked = mapped_exports(exports, spec, opening_rows)
    mapped = {name: with_absent_fields(df, spec.export(name)) for name, df in checked.items()}
    line_items = keep(mapped["detailed_line_item"])
    businesses = keep(R.resolve_businesses(mapped["business"], ns))
    clients = keep(R.resolve_clients(mapped["client"], businesses, ns))
    professionals = keep(R.resolve_professionals(mapped["professional"], businesses, ns))
    services = keep(R.resolve_services(mapped["service"], businesses, ns))
    packages = keep(R.resolve_packages(mapped["package"], businesses, ns))
    components = D.derive_package_components(packages, services, impute)
    package_components = R.resolve_package_components(components, packages, services, ns)
    appointments = keep(R.resolve_appointments(mapped["appointment"], clients, professionals,
                                               businesses, ns))
    lines = D.booking_lines(mapped["appointment"], line_items, mapped["service"])
    appointment_lines = R.resolve_appointment_lines(lines, appointments, services, professionals, ns)
    payments = R.resolve_payments(mapped["payment"], clients, businesses, ns)
    purchases = keep(D.derive_client_packages(line_items, packages))
    client_packages = R.resolve_client_packages(purchases, clients, packages, ns)
    outreach = R.resolve_outreach(mapped["outreach_message"], businesses, ns)
    product_sales = keep(R.resolve_product_sales(mapped["product_sale"], businesses, ns, as_of))
    sale_lines = R.resolve_product_sale_lines(
        D.product_lines(line_items, mapped["product_sale"]), product_sales, ns)

    entities = {
        "business": businesses, "client": clients, "professional": professionals,
        "service": services, "package": packages, "package_component": package_components,
        "appointment": appointments, "appointment_line": appointment_lines, "payment": payments,
        "client_package": client_packages, "outreach_message": outreach,
        "product_sale": product_sales, "product_sale_line": sale_lines,
    }
    entities = {name: conform_entity(df, name, as_of) for name, df in entities.items()}
    xwalk = None
    for name, df in entities.items():
        part = crosswalk(df, name)
        xwalk = part if xwalk is None else xwalk.unionByName(part)
    issues = validate_exports(checked, purchases, spec, strict)
    reports = stage_report_tables(exports, spec, opening_rows)
    return CanonicalModel(entities, issues, xwalk, reports, sorted(exports), cached)


def _write_issues_and_reports(model: CanonicalModel, folder: str, fmt: str) -> dict:
    counts = W.write_issues(model.issues, folder, fmt)
    for name, df in model.reports.items():
        W.write_table(df, f"{folder}/reports/{name}", fmt)
    return counts


def write_canonical_model(model: CanonicalModel, output_root: str, business_name: str,
                          source_system: str, run_at: datetime, fmt: str = "json") -> dict:
    """Write entities, issues by severity, the crosswalk, staged reports, a summary and a manifest.

    The folder is named from the business and the run time, and every write
    replaces what an earlier (possibly interrupted) run left there.  Row and
    issue counts are observed while writing.  Returns the folder, the rows
    written per entity and the summary.
    """
    spark = model.issues.sparkSession
    started = time.monotonic()
    folder = W.run_folder(output_root, business_name, run_at)
    with ThreadPoolExecutor(max_workers=2) as pool:
        # Issues and staged reports do not depend on the entities; write them alongside.
        side = pool.submit(_write_issues_and_reports, model, folder, fmt)
        counts = W.write_entities(model.entities, folder, fmt)
        issue_counts = side.result()
    # The crosswalk is read back from the written entities instead of being recomputed.
    xwalk = None
    for name in model.entities:
        part = (W.read_written(spark, W.entity_path(folder, name), "source_id string, id string", fmt)
                .select(F.lit(name).alias("entity"), "source_id", "id"))
        xwalk = part if xwalk is None else xwalk.unionByName(part)
    W.write_table(xwalk, f"{folder}/crosswalk", fmt)
    summary = {"entities_total": sum(counts.values()), "files_processed": len(model.inputs),
               "errors": issue_counts["errors"], "warnings": issue_counts["warnings"],
               "critical": False, "elapsed_seconds": round(time.monotonic() - started, 3)}
    W.write_table(spark.createDataFrame([summary]), f"{folder}/summary", "json")
    manifest = {"run_date": run_at.isoformat(), "source_system": source_system,
                "business_name": business_name, "inputs": model.inputs, "counts": counts}
    W.write_manifest(spark, folder, manifest)
    return {"folder": folder, "counts": counts, "summary": summary}


def counts_frame(spark: SparkSession, counts: dict) -> DataFrame:
    """Rows per entity as a small DataFrame, all 13 entities listed."""
    return spark.createDataFrame([(e, int(counts.get(e, 0))) for e in ENTITIES],
                                 "entity string, rows bigint")
