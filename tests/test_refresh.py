"""An updated model equals one built from all rows, record by record."""

from __future__ import annotations

import os

import pytest

from crmforge import jobs
from crmforge.plans import canonical, refresh
from crmforge.session import shared_folder
from crmforge.sources.exports import scan_exports
from crmforge.spec import MED_SPA_SPEC as SPEC

NOT_COMPARED = ("metadata", "first_line_no", "last_line_no")


def records(df, entity):
    columns = sorted(set(df.columns) - set(NOT_COMPARED))
    return {tuple(r[k] for k in refresh.key_of(entity)): tuple(r[c] for c in columns) for r in df.select(*columns).collect()}


def test_two_deliveries_equal_one_build(spark, data_dir):
    exports = scan_exports(spark, os.path.join(data_dir, "sf0.001"))
    # The first delivery lacks a third of each table, all locations and the package sales.
    cut = {t: df.agg({"line_no": "max"}).first()[0] * 2 // 3 for t, df in exports.items()} | {"locations": -1}
    first = {t: df.filter(df["line_no"] <= cut[t]) for t, df in exports.items() if t != "package_sales"}
    second = {t: df.filter(df["line_no"] > cut[t]) for t, df in exports.items() if t != "package_sales"} | {"package_sales": exports["package_sales"]}
    folders = [shared_folder(spark, "model") for _ in range(3)]
    apply = lambda part, after, before=None: {r["entity"]: tuple(r)[1:] for r in refresh.refresh_canonical_model(
        part, SPEC, "Glow", jobs.AS_OF, after, before).collect()}
    start, counts, again = apply(first, folders[0]), apply(second, folders[1], folders[0]), apply(second, folders[2], folders[1])
    whole = canonical.build_canonical_model(exports, SPEC, "Glow", jobs.AS_OF).entities
    before, now = (refresh.read_model(spark, f, jobs.AS_OF) for f in folders[:2])
    for entity in canonical.ENTITIES:
        want, old, got = (records(model[entity], entity) for model in (whole, before, now))
        assert got == want, entity
        rows, added, _, removed = counts[entity]
        assert (rows, added, removed) == (len(want), len(want.keys() - old.keys()), len(old.keys() - want.keys())), entity
        assert start[entity] == (len(old), len(old), 0, 0) and again[entity] == (len(want), 0, 0, 0), entity


def test_an_unfinished_model_is_refused(spark, data_dir):
    exports = scan_exports(spark, os.path.join(data_dir, "sf0.001"), ["locations"])
    with pytest.raises(ValueError, match="no finished model"):
        refresh.refresh_canonical_model(exports, SPEC, "Glow", jobs.AS_OF, shared_folder(spark, "model"), shared_folder(spark, "model"))


def test_stored_tables_are_compressed_well(spark):
    folder = shared_folder(spark, "model")
    refresh._Versions(spark, None, folder).save("client", spark.range(3))
    files = [name for name in os.listdir(f"{folder}/client") if name.startswith("part-")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
