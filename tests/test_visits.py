"""Package balances, paid visits, returns and peaks against step-by-step restatements on invented rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from crmforge.plans import visits as V

START = datetime(2024, 1, 1)
BOOKING = "source_id string, client_source_id string, client_resolved boolean, service_id string, status string, scheduled_at timestamp_ntz"


@pytest.fixture(scope="module")
def bookings():
    rng = random.Random(6)
    rows = [(f"v{i:04}", rng.choice("aaabcd"), True, rng.choice("xyz"), rng.choice(["final", " Arrived", "no_show"]),
             START + timedelta(days=rng.randint(0, 60), hours=rng.randint(8, 11))) for i in range(300)]
    return rows + [("n1", None, False, "x", "final", START), ("n2", "a", True, None, None, START), ("n3", "a", True, "x", "final", None)]


def came(rows):
    return [r for r in rows if r[5] and (r[4] or "").strip().lower() in ("final", "arrived")]


def test_each_visit_uses_the_oldest_purchase(spark, bookings):
    rng = random.Random(7)
    holds = {"p": {"x": 1, "y": 2}, "q": {"y": 1}, "r": {}}
    bought = [(i, rng.choice("aabcde"), rng.choice("pqr"), START.date() + timedelta(days=rng.randint(0, 60)) if i % 9 else None) for i in range(40)]
    left = {line: dict(holds[package]) for line, _, package, _ in bought}
    uses = set()
    for key, client, _, service, _, at in sorted(came(bookings), key=lambda r: (r[5], r[0])):
        for line, _, _, day in sorted((b for b in bought if b[1] == client and b[3] and b[3] <= at.date()), key=lambda b: (b[3], b[0])):
            if left[line].get(service):
                left[line][service] -= 1
                uses.add((key, line))
                break
    balance, remaining, used = V.track_package_balance(
        spark.createDataFrame(bought, "line_no long, client_source_id string, package_source_id string, purchased_on date"),
        spark.createDataFrame([(p, s, n) for p, held in holds.items() for s, n in held.items()], "package_source_id string, service_source_id string, quantity long"),
        spark.createDataFrame(bookings, BOOKING))
    assert len(uses) > 15 and {(r["appointment_source_id"], r["line_no"]) for r in used.collect()} == uses
    assert {(r["line_no"], r["service_id"]): r["remaining"] for r in remaining.collect()} == {(i, s): n for i, held in left.items() for s, n in held.items()}
    for r in balance.collect():
        whole, rest = sum(holds[r["package_source_id"]].values()), sum(left[r["line_no"]].values())
        assert (r["services"], r["used"], r["remaining"], r["status"]) == (whole, whole - rest, rest, "used" if whole and not rest else "active")


def test_payments_take_the_latest_free_visit(spark, bookings):
    rng = random.Random(9)
    rows = bookings[::5]
    paid = [(f"t{i:03}", rng.choice("aaaabcde"), rng.choice([10.0, 20.0, -5.0]), START + timedelta(days=rng.randint(0, 120), hours=rng.randint(0, 2))) for i in range(150)]
    paid += [("u1", None, 5.0, START), ("u2", "a", 5.0, None), ("u3", "a", None, START)]
    free = defaultdict(set)
    for r in came(rows):
        free[r[1]].add(r[5].date())
    want = {}
    for key, client, amount, at in sorted((p for p in paid if p[1] and p[3] and (p[2] or 0) > 0), key=lambda p: (p[3], p[0])):
        day = max((d for d in free[client] if 0 <= (at.date() - d).days <= 30), default=None)
        if day:
            free[client].remove(day)
            want[key] = (day, (at.date() - day).days)
    matched, unpaid = V.match_payments_to_visits(
        spark.createDataFrame(paid, "source_id string, client_source_id string, amount double, paid_at timestamp_ntz"), spark.createDataFrame(rows, BOOKING))
    assert len(want) > 15 and {r["source_id"]: (r["visit_on"], r["days_after"]) for r in matched.collect()} == {p[0]: want.get(p[0], (None, None)) for p in paid}
    assert {tuple(r) for r in unpaid.collect()} == {(c, d) for c, days in free.items() if c for d in days}


def test_return_chance_is_a_survival_curve(spark, bookings):
    kinds, as_of = {"x": "k1", "y": "k1", "z": "k2"}, START + timedelta(days=50)
    days = defaultdict(set)
    for r in came(bookings):
        if r[2] and r[5] < as_of and r[3] in kinds:
            days[r[1], kinds[r[3]]].add(r[5].date())
    gaps, waits = defaultdict(Counter), defaultdict(Counter)
    for (_, kind), held in days.items():
        held = sorted(held)
        gaps[kind].update((b - a).days for a, b in zip(held, held[1:], strict=False))
        waits[kind][(as_of.date() - held[-1]).days] += 1
    got = V.predict_return(spark.createDataFrame(bookings, BOOKING),
                           spark.createDataFrame([*kinds.items(), ("w", None)], "source_id string, category_id string"), as_of, 5).collect()
    assert {(r["client_source_id"], r["category_id"]): r["last_visit"] for r in got} == {k: max(v) for k, v in days.items()}
    for r in got:
        stay, kind = 1.0, r["category_id"]
        for d in range(r["days_away"] + 1, r["days_away"] + 6):
            if gaps[kind][d]:
                stay *= 1 - gaps[kind][d] / sum(n for both in (gaps, waits) for g, n in both[kind].items() if g >= d)
        assert r["return_chance"] == pytest.approx(1 - stay)


def test_peaks_equal_counting_every_minute(spark):
    rng = random.Random(2)
    rows = [(rng.choice("mn"), s := START + timedelta(minutes=rng.randint(0, 2800)), s + timedelta(minutes=rng.choice([0, -5, 30, 60, 1500]))) for _ in range(60)]
    rows += [(None, START, START + timedelta(hours=1)), ("m", None, START), ("m", START, None), ("late", datetime(2024, 2, 1, 23), datetime(2024, 2, 2))]
    open_at = Counter()
    for place, start, end in rows:
        if place and start and end:
            open_at.update((place, start + timedelta(minutes=i)) for i in range(int((end - start).total_seconds() // 60)))
    want = {}
    for (place, at), n in sorted(open_at.items(), key=lambda x: (-x[1], x[0])):
        want.setdefault((place, at.date()), (n, at))
    got = V.peak_bookings(spark.createDataFrame(rows, "location_id string, start timestamp_ntz, end timestamp_ntz")).collect()
    assert {(r["location_id"], r["day"]): (r["peak"], r["peak_from"]) for r in got} == want and want["late", date(2024, 2, 1)][0] == 1
