"""Related columns, erased clients, visit patterns and compared deliveries against plain restatements."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from crmforge.plans.deliveries import compare_deliveries, merge_summaries, summarize_delivery
from crmforge.plans.erasure import erase_clients
from crmforge.plans.patterns import find_visit_patterns
from crmforge.plans.relations import find_related_columns
from crmforge.session import shared_folder
from crmforge.sources.exports import scan_exports


def test_related_columns_equal_comparing_all_values(spark):
    rng = random.Random(3)
    tables = {t: [(i, *(rng.choice([None, *map(str, range(hi))]) for hi in highs)) for i in range(50)] for t, highs in
              {"a": [5, 9, 30], "b": [7, 30] + [3] * 70, "c": [200]}.items()}
    exports = {t: spark.createDataFrame(rows, ", ".join(["line_no long", *(f"c{k} string" for k in range(len(rows[0]) - 1))])) for t, rows in tables.items()}
    exports["c"] = exports["c"].selectExpr("*", "CAST(NULL AS STRING) AS empty")
    values = {(t, f"c{k}"): {r[k + 1] for r in rows} - {None} for t, rows in tables.items() for k in range(len(rows[0]) - 1)}
    want = {(*a, *b, len(x), len(x & y)) for (a, x), (b, y) in itertools.permutations(values.items(), 2) if a[0] != b[0] and len(x & y) >= 0.9 * len(x)}
    got = find_related_columns(exports).collect()
    assert want and {tuple(r)[:6] for r in got} == want and len(got) == len(want) and all(r["share"] == r["shared"] / r["distinct_count"] for r in got)


def test_related_columns_are_listed_per_combination_not_per_value(spark):
    exports = {t: spark.createDataFrame([(1, "x"), (2, "y")], "line_no long, c string") for t in ("a", "b")}
    plan = find_related_columns(exports)._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" in plan and not [line for line in plan.splitlines() if "Filter" in line and "CASE WHEN" in line]


def test_erased_clients_leave_no_trace(spark):
    # Invented people.
    clients = [(1, "c1", "Ann", "Lee"), (2, "c2", "Bo", "Chen"), (3, "c3", "ANN", "Lee "), (4, "c4", None, None), (5, "c2", "Bob", "Chen"), (6, None, "Di", "Fox")]
    exports = {
        "client_records": spark.createDataFrame(clients, "line_no long, client_record_id string, first_name string, last_name string"),
        "appointment_services": spark.createDataFrame([(1, "c2"), (2, "c1"), (3, None), (4, "x9")], "line_no long, client_id string"),
        "payment_records": spark.createDataFrame([(3, " BO CHEN", "n", "5"), (1, "Ann Lee", "n", "6"), (2, None, "n", "7")],
                                                 "line_no long, client_name string, note string, transaction_amount string")}
    requests = spark.createDataFrame([("c1",), ("c2",), ("c2",), ("c4",), ("x9",), (None,)], "id string")
    folder, again = shared_folder(spark, "erased"), shared_folder(spark, "erased")
    counts = {tuple(r) for r in erase_clients(exports, requests, folder).collect()}
    assert counts == {("client_records", 6, 4, 0), ("appointment_services", 4, 0, 2), ("payment_records", 3, 0, 1)}
    kept = scan_exports(spark, folder, list(exports))
    assert [tuple(r) for r in kept["payment_records"].collect()] == [(1, "Ann Lee", "n", "6"), (2, None, "n", "7"), (3, None, None, "5")]
    assert [r[1] for r in kept["appointment_services"].collect()] == [None, None, None, "x9"]
    assert {tuple(r)[2:] for r in erase_clients(kept, requests, again).collect()} == {(0, 0)}


def test_visit_patterns_equal_trying_all_sequences(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abcdefgh"), True, rng.choice("xyz"), "final", datetime(2024, 1, 1) + timedelta(days=rng.randint(0, 9))) for _ in range(45)]
    rows += [("a", False, "x", "final", datetime(2024, 1, 1)), ("b", True, "unknown", "final", datetime(2024, 1, 1)), ("b", True, "x", None, datetime(2023, 1, 1))]
    days = defaultdict(lambda: defaultdict(set))
    for client, known, service, status, at in rows:
        if known and status and service != "unknown":
            days[client][at.date()].add(service)
    followed = defaultdict(set)
    for client, held in days.items():
        for n in range(1, len(held) + 1):
            for chosen in itertools.combinations(sorted(held), n):
                for pattern in itertools.product(*(held[d] for d in chosen)):
                    followed[pattern].add(client)
    want = {" > ".join(p): (len(p), len(c), len(c) / len(followed[p[:-1]])) for p, c in followed.items() if len(p) > 1 and len(c) >= 3}
    got = find_visit_patterns(spark.createDataFrame(rows, "client_source_id string, client_resolved boolean, service_id string, status string, scheduled_at timestamp_ntz"),
                              spark.createDataFrame([("x",), ("y",), ("z",)], "source_id string")).collect()
    assert max(n for n, _, _ in want.values()) > 2 and {r["pattern"]: tuple(r)[1:] for r in got} == want


def test_compared_deliveries(spark):
    rng = random.Random(4)
    day = lambda i: f"2024-{i % 12 + 1:02}-{i % 28 + 1:02}"
    old = [(i, str(rng.gauss(50, 10)), day(i), f"k{i}", None) for i in range(4000)]
    new = [(i, str(rng.gauss(60, 10)) if i % 4 else None, day(i), f"k{i + 2000}", None) for i in range(4000)]
    table = lambda rows: {"t": spark.createDataFrame(rows, "line_no long, moved string, at string, id string, empty string")}
    first, second = summarize_delivery(table(old)), summarize_delivery(table(new))
    got = {r["column"]: r for r in compare_deliveries(first, second).collect()}
    # Two normal curves one deviation apart differ by 38 % at their middle.
    assert got["moved"]["shift"] == pytest.approx(0.383, abs=0.04) and got["moved"]["null_pct_new"] == 25.0 and got["moved"]["rows_old"] == 4000
    assert got["id"]["unseen_pct"] == pytest.approx(50, abs=5) and got["id"]["distinct_new"] == pytest.approx(4000, rel=0.05) and got["id"]["shift"] is None
    assert got["at"]["shift"] <= 0.02 and got["at"]["unseen_pct"] == 0 and got["empty"]["unseen_pct"] is None
    both = {r["column"]: r for r in compare_deliveries(merge_summaries(first, second), second).collect()}
    assert both["id"]["distinct_old"] == pytest.approx(6000, rel=0.05) and both["id"]["unseen_pct"] == 0 and both["moved"]["rows_old"] == 8000
