"""Declared fields, types and defaults of written entities."""

from __future__ import annotations

from datetime import datetime
from crmforge.plans.canonical import ENTITIES, build_canonical_model
from crmforge.sources.exports import scan_exports
from crmforge.spec import MED_SPA_SPEC

AS_OF = datetime(2025, 1, 1)


def test_whole_model_survives_exports_without_most_columns(spark, data_dir):
    exports = scan_exports(spark, f"{data_dir}/sf0.001")
    keys = {"line_no", *[e.fields[0].headers[0] for e in MED_SPA_SPEC.exports], "line_item_type"}
    bare = {t: df.select(*[c for c in df.columns if c in keys]) for t, df in exports.items()}
    model = build_canonical_model(bare, MED_SPA_SPEC, "Glow", AS_OF)
    counts = {r.entity: r["rows"] for r in model.counts().collect()}
    missing = {r.field for r in model.issues.filter("scope = 'table' AND entity = 'client'").collect()}
    model.release()
    assert counts["client"] == exports["client_records"].filter("client_record_id IS NOT NULL").select("client_record_id").distinct().count()
    assert counts["appointment_line"] == counts["client_package"] == 0
    assert {"first_name", "last_name"} <= missing
