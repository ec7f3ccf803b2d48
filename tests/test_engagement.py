"""Outreach, segments, repeated clients, staff hours and report checks, on small tables worked out by hand."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from crmforge.operators.people import find_duplicate_clients, group_by_shared
from crmforge.plans.reconcile import SALES_REPORTS, reconcile_reports
from crmforge.plans.staffing import staff_utilization

CLIENT = ("source_id string, full_name string, first_name string, mobile_phone string, home_phone string, work_phone string, "
          "email string, sms_marketing_enabled boolean, email_marketing_enabled boolean")
BOOKING = "client_source_id string, client_resolved boolean, status string, scheduled_at timestamp_ntz"


def _client(key, phone=None, email=None, sms=True, mail=True, first="Ann", home=None):
    return (key, f"{first} {key}", first, phone, home, None, email, sms, mail)


def test_repeated_clients_match_by_name_and_any_contact(spark):
    # Invented people, numbers and addresses.
    clients = spark.createDataFrame([
        _client("1", "+15550000001", " A@x.test "), _client("2", None, "a@x.test", first=" ann"), _client("3", "+15550000009", home="+15550000001"),
        _client("4", "+15550000001", first="Bob"), _client("5", "+15550000001", first=" "), _client("6", "+15550000001", first=None),
        _client("7", "+1"), _client("8", "+1")], CLIENT)
    got = find_duplicate_clients(clients).collect()
    assert {tuple(r) for r in got} == {("1", "1", 3), ("2", "1", 3), ("3", "1", 3)}


def test_groups_equal_a_plain_search(spark):
    rng = random.Random(5)
    chain = [f"{i:03}" for i in range(120)]
    rng.shuffle(chain)
    edges = [(c, f"k{i}") for i, pair in enumerate(zip(chain[:80], chain[1:81])) for c in pair]
    edges += [(c, f"m{rng.randrange(20)}") for c in chain[81:]]
    expected = {c: c for c, _ in edges}
    changed = True
    while changed:
        changed = False
        for key in {k for _, k in edges}:
            held = [c for c, k in edges if k == key]
            low = min(expected[c] for c in held)
            for c in held:
                changed, expected[c] = changed or expected[c] != low, low
    got = group_by_shared(spark.createDataFrame(edges, "client string, contact string"))
    assert {r["client"]: r["group"] for r in got.collect()} == expected


def test_staff_hours_merge_overlaps_and_split_months(spark):
    schema = "staff_id string, start timestamp_ntz, end timestamp_ntz"
    at = datetime
    shifts = spark.createDataFrame([
        ("s", at(2024, 1, 31, 22), at(2024, 2, 1, 2)), ("s", at(2024, 1, 31, 22), at(2024, 2, 1, 2)), ("s", at(2024, 1, 31, 21), at(2024, 1, 31, 23)),
        ("s", at(2024, 1, 5, 9), at(2024, 1, 5, 8)), ("s", None, at(2024, 1, 5)), (None, at(2024, 1, 5), at(2024, 1, 6))], schema)
    bookings = spark.createDataFrame([("s", at(2024, 1, 31, 21), at(2024, 1, 31, 22, 30)), ("t", at(2024, 3, 1), at(2024, 3, 1, 1))], schema)
    got = {(r.staff_id, r.month.month): tuple(r)[2:] for r in staff_utilization(shifts, bookings).collect()}
    assert got == {("s", 1): (3.0, 1.5, 50.0), ("s", 2): (2.0, 0.0, 0.0), ("t", 3): (0.0, 1.0, None)}


def test_reports_against_sale_lines(spark):
    names = [name for _, _, name in SALES_REPORTS.values()]
    lines = [(1, "Peel", None, None, None, "Ann", "10.10"), (2, "Peel", None, None, None, "Ann", "10.10"),
             (3, "Peel", "Balm", None, None, "Ann", "5"), (4, None, "Balm", None, None, None, "abc")]
    line_items = spark.createDataFrame(lines, f"line_no long, {', '.join(f'{n} string' for n in names)}, net_sales string")
    reports = {table: spark.createDataFrame([(1, "Peel", "20"), (2, "Peel", "20"), (3, "Peel", None)] if report == "service" else [],
                                            f"line_no long, {name} string, {figure} string")
               for report, (table, figure, name) in SALES_REPORTS.items()}
    got = {(r.report, r.name): tuple(r)[2:] for r in reconcile_reports(line_items, reports).collect()}
    assert got[("service", "Peel")] == (20.0, pytest.approx(15.1), pytest.approx(4.9))
    assert got[("product", "Balm")] == (None, 5.0, -5.0)
    assert got[("client", "Ann")] == (None, 15.1, -15.1)
    assert len(got) == 3
