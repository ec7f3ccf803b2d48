"""Deduplication, ids, links and derivations on small hand-built tables."""

from __future__ import annotations

import os

import pytest

from crmforge import jobs
from crmforge.operators.keys import assign_surrogate_ids, upsert_latest
from crmforge.operators import links
from crmforge.operators.links import match_by_containment, merge_tables
from crmforge.operators.profile import column_statistics
from crmforge.plans.derive import booking_lines, derive_product_lines_from_totals


def test_upsert_latest_takes_nulls_from_last_row(spark):
    df = spark.createDataFrame(
        [(1, "c1", "a@x.io", "555"), (2, "c2", "b@x.io", None), (3, "c1", None, "777"),
         (4, "c1", None, "777"), (5, None, "z@x.io", None)],
        "line_no bigint, source_id string, email string, phone string")
    got = upsert_latest(df, "source_id").orderBy("source_id").collect()
    assert [(r.source_id, r.email, r.phone, r.first_line_no, r.last_line_no) for r in got] == [
        ("c1", None, "777", 1, 4), ("c2", "b@x.io", None, 2, 2)]


def test_ids_ignore_row_order_and_other_records(spark):
    a = spark.createDataFrame([("c1",), ("c2",)], "source_id string")
    b = spark.createDataFrame([("c3",), ("c2",), ("c1",)], "source_id string")
    ida = {r.source_id: r.id for r in assign_surrogate_ids(a, "Biz", "client").collect()}
    idb = {r.source_id: r.id for r in assign_surrogate_ids(b, "Biz", "client").collect()}
    assert ida["c1"] == idb["c1"] and ida["c2"] == idb["c2"]
    assert len(set(idb.values())) == 3
    other = {r.source_id: r.id for r in assign_surrogate_ids(a, "Biz", "professional").collect()}
    assert other["c1"] != ida["c1"]


def test_supplied_id_is_kept(spark):
    df = spark.createDataFrame([("c1", "given-1"), ("c2", None), ("c3", "")], "source_id string, id string")
    got = {r.source_id: r.id for r in assign_surrogate_ids(df, "Biz", "client").collect()}
    assert got["c1"] == "given-1"
    assert got["c2"] and got["c3"] and got["c2"] != got["c3"]


def test_containment_examples(spark, rows_of):
    packages = spark.createDataFrame([("p1", "Peeling Duo"), ("p2", "Glow"), ("p3", None), ("p4", "Fa")],
                                     "source_id string, name string")
    services = spark.createDataFrame(
        [("s1", "Deep Peel"), ("s2", "Duo Wax"), ("s3", "Glow Facial"), ("s4", None), ("s5", "GLOW")],
        "source_id string, name string")
    got = rows_of(match_by_containment(packages, services), ["package_source_id", "service_source_id"])
    assert got == [("p1", "s1"), ("p2", "s3"), ("p2", "s5"), ("p4", "s3")]


def test_product_lines_from_totals_quantities(spark, rows_of):
    df = spark.createDataFrame(
        [(1, "A", "90", "3", "1"), (2, "B", "90", "0", "x"), (3, "C", "90", "x", None),
         (4, "D", "abc", "2", "1.5"), (5, None, "10", "1", "0")],
        "line_no bigint, product_name string, net_sales string, quantity_sold string, sales_tax string")
    got = rows_of(derive_product_lines_from_totals(df), ["line_no", "quantity", "unit_price", "total_price", "tax"])
    assert got == [(1, 3.0, 30.0, 90.0, 1.0), (2, 1.0, 90.0, 90.0, 0.0), (3, 1.0, 90.0, 90.0, 0.0),
                   (4, 2.0, 0.0, 0.0, 1.5)]


def test_profile_percentages(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "line_no bigint, v string")
    empty = spark.createDataFrame([], "line_no bigint, w string")
    got = {r.table: r for r in column_statistics({"t": df, "e": empty}).collect()}
    assert (got["t"].distinct_count, got["t"].distinct_pct, got["t"].null_pct) == (2, 50.0, 25.0)
    assert (got["e"].rows, got["e"].distinct_count, got["e"].distinct_pct, got["e"].null_pct) == (0, 0, 0.0, 0.0)


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_merge_tables_deals_out_frequent_keys(spark, rows_of, monkeypatch, how):
    monkeypatch.setattr(links, "ROWS_PER_KEY", 3)
    left = [(i, None if i < 20 else f"k{i % 5}") for i in range(40)] + [(40, "left only"), (40, "left only")]
    right = [(i, None if i < 11 else f"k{i % 7}") for i in range(30)] + [(30, "right only")]
    merged = links.merge_tables(*(spark.createDataFrame(rows, "line_no long, name string") for rows in (left, right)), "name", how)
    pairs = [(a, b, m) for a, m in left for b, n in right if m == n]
    pairs += [(a, None, m) for a, m in left if how in ("left", "outer") and m not in {n for _, n in right}]
    pairs += [(None, b, n) for b, n in right if how in ("right", "outer") and n not in {m for _, m in left}]
    assert rows_of(merged, ["line_no_x", "line_no_y", "name"]) == rows_of(spark.createDataFrame(pairs, "a long, b long, name string"))


def test_merge_tables_null_keys_and_missing_key(spark, rows_of):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "line_no bigint, name string")
    right = spark.createDataFrame([(10, "a"), (11, None), (12, "a")], "line_no bigint, name string")
    got = rows_of(merge_tables(left, right, "name", "left"), ["line_no_x", "line_no_y", "name"])
    assert got == [(1, 10, "a"), (1, 12, "a"), (2, 11, None), (3, None, "z")]
    with pytest.raises(KeyError):
        merge_tables(left, right.withColumnRenamed("name", "other"), "name")


def test_results_do_not_depend_on_partitioning(spark, data_dir, rows_of):
    folder = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(jobs.resolve_client_records(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows_of(jobs.resolve_client_records(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_client_ids_are_stable_and_unique(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    first = jobs.client_id_crosswalk(spark, folder)
    second = jobs.client_id_crosswalk(spark, folder)
    a = {r.source_id: r.id for r in first.collect()}
    b = {r.source_id: r.id for r in second.collect()}
    assert a == b
    assert len(set(a.values())) == len(a)
    assert all(a.values())


def test_product_line_parents_are_unique_per_unmatched_line(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    lines = jobs.product_line_parents(spark, folder)
    unmatched = lines.filter("NOT parent_resolved")
    assert unmatched.select("parent").distinct().count() == unmatched.count()
    assert lines.filter("parent_resolved AND parent <> product_name").count() == 0


def test_rows_are_kept_resolved_or_dropped(spark, data_dir):
    """Every first package purchase is either linked or listed as an orphan, unknown packages included."""
    folder = os.path.join(data_dir, "odd")
    pairs = lambda df: sorted((r["client_name"], r["package_name"]) for r in df.collect())
    orphans = jobs.purchase_orphans(spark, folder)
    assert pairs(jobs.first_package_purchases(spark, folder)) == sorted(pairs(jobs.link_purchase_keys(spark, folder)) + pairs(orphans))
    assert orphans.filter("package_missing").count() > 0 and orphans.filter("NOT package_missing AND NOT client_missing").count() == 0


def test_booking_lines_come_from_one_export(spark):
    bookings = spark.createDataFrame([(1, "A1", "A1", "S1", "P1", None, None, None)],
                                     "line_no long, source_id string, appointment_id string, service_id string, staff_id string, "
                                     "start_time timestamp_ntz, end_time timestamp_ntz, state string")
    sales = spark.createDataFrame([(1, "A1", "Service", "Facial", "Ana", "50"), (2, "A2", "Service", "Peel", "Bo", "70")],
                                  "line_no long, source_id string, line_item_type string, service_name string, staff_name string, net_sales string")
    services = spark.createDataFrame([(1, "S1", "Facial")], "line_no long, source_id string, name string")
    found = {}
    for name, given in (("bookings", bookings), ("sales", bookings.limit(0))):
        lines = booking_lines(given, sales, services)
        assert "Union" not in lines._jdf.queryExecution().optimizedPlan().toString()
        found[name] = sorted((r.appointment_key, r.service_id, r.price) for r in lines.collect())
    assert found == {"bookings": [("A1", "S1", 50.0)], "sales": [("A1", "S1", 50.0), ("A2", "service_peel", 70.0)]}
