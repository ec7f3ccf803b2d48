"""Suggested check rules against brute force; misspelt clients and renamed columns planted among invented rows."""

from __future__ import annotations

import random
from itertools import combinations

from crmforge.operators import suggest
from crmforge.operators.misspelt import FIELDS, match_misspelt_clients
from crmforge.operators.mapping import map_fields
from crmforge.plans.adoption import as_export_specs, column_traits, map_new_crm
from crmforge.spec import MED_SPA_SPEC

CLIENTS = "source_id string, " + ", ".join(f"{c} string" for c in FIELDS)


def rules_by_trial(rows, names):
    """Every rule, found by trying all sets of fields on all rows."""
    out = set()
    for i, field in enumerate(names):
        values = {r[i] for r in rows} - {None}
        if all(r[i] is not None for r in rows):
            out.add((field, "required", ()))
        if 1 <= len(values) <= suggest.MOST_VALUES:
            out.add((field, "allowed_values", tuple(sorted(values))))
        found = []
        for size in range(len(names)):
            for causes in combinations([k for k in range(len(names)) if k != i], size):
                if any(set(f) <= set(causes) for f in found):
                    continue
                if len({tuple(r[k] for k in causes) for r in rows}) == len({(r[i], *(r[k] for k in causes)) for r in rows}):
                    found.append(causes)
        out |= {(field, "depends_on", tuple(sorted(names[k] for k in f))) for f in found}
    return out


def test_dependencies_hold_across_tasks_and_for_frequent_values(spark, monkeypatch):
    monkeypatch.setattr(suggest, "TASK_ROWS", 40)
    monkeypatch.setattr(suggest, "MOST_FREQUENT_SHARE", 0.5)
    frame = type(spark.range(0))
    dealt, deal = [], frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, *how: dealt.append(how) or deal(df, *how))
    rng = random.Random(5)
    names = ["often", "code", "group", "part", "pair"]
    rows = [("usual" if i % 3 == 0 else str(i // 2), str(i % 97), str(i % 97 % 5), rng.choice("ab"), str(i // 4)) for i in range(400)]
    # Only two rows far apart speak against a dependency on the code, one of them with the frequent value.
    rows[3], rows[391] = ("usual", "lone", "x", "a", "0"), ("usual", "lone", "y", "a", "0")
    table = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).repartition(5)
    dealt.clear()
    got = [(field, rule, tuple(detail)) for field, rule, detail in suggest.dependency_rules(table)]
    assert len(got) == len(set(got)) and set(got) == {r for r in rules_by_trial(rows, names) if r[1] == "depends_on"}
    # Rows are dealt out once per field at most, not once per set of fields.
    assert 0 < len(dealt) <= len(names)


def invented_clients(number, seed=1):
    """Made-up people; every third field is missing."""
    rng = random.Random(seed)
    name = lambda: "".join(rng.choice("bdfgklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(2, 4))).title()
    some = lambda v: v if rng.random() < 0.67 else None
    return [(f"c{i:05}", name(), name(), some(f"{rng.randint(1950, 2005)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"), some(str(i)),
             some(f"{rng.randint(1, 9999)} {name()} St"), some(str(rng.randint(10000, 99999))), some(rng.choice("ABCDE"))) for i in range(number)]


def test_misspelt_clients_are_found(spark):
    people = invented_clients(900)
    slips = [("m" + p[0], p[1][:-1], p[2][0] + p[2][2] + p[2][1] + p[2][3:], *p[3:]) for p in people[::3]]
    # Namesakes who share one more thing at most aren't one person.
    namesakes = [(f"n{i:03}", "Ana", "Silva", f"19{50 + i % 50}-01-{1 + i // 50:02}", None, None, str(10000 + i), "A") for i in range(100)]
    odd = [("o1", None, None, None, None, None, None, None), ("o2", "", " ", None, None, None, None, None), (None, "Ana", "Silva", None, None, None, None, None)]
    table = spark.createDataFrame(people + slips + namesakes + odd, CLIENTS)
    got = match_misspelt_clients(table).collect()
    pairs = {(r["client_source_id"], r["other_source_id"]) for r in got}
    right = {(p[0], "m" + p[0]) for p in people[::3]}
    assert len(pairs) == len(got) and all(0.5 < r["probability"] <= 1 for r in got)
    assert len(pairs & right) >= 0.95 * len(right) and len(pairs & right) >= 0.95 * len(pairs)
    assert match_misspelt_clients(table.limit(0)).count() == 0


def test_column_traits_count_values_without_case_and_spaces(spark):
    exports = {"a": spark.createDataFrame([(1, " Ab12x ", None), (2, "ab12X", "7"), (3, "Zb3", None), (4, None, None)], "line_no long, c string, d string"),
               "b": spark.createDataFrame([(1, None)], "line_no long, e string")}
    got = {(r["column"], r["kind"], r["trait"]): (round(r["share"], 6), r["filled"]) for r in column_traits(exports).collect()}
    two, one = (round(2 / 3, 6), 0.75), (round(1 / 3, 6), 0.75)
    assert got == {(0, "value", "ab12x"): two, (0, "value", "zb3"): one, (0, "start", "ab12"): two, (0, "start", "zb3"): one,
                   (0, "end", "b12x"): two, (0, "end", "zb3"): one, (0, "shape", "a99a"): two, (0, "shape", "a9"): one,
                   **{(1, kind, "9" if kind == "shape" else "7"): (1.0, 0.25) for kind in ("value", "start", "end", "shape")}}


def test_columns_of_an_unknown_crm_are_recognised(spark):
    people = [p[:3] + (p[6],) for p in invented_clients(200)]
    clients = "client_record_id string, first_name string, last_name string, address_zip string"
    payments = [(f"txn_{i}", f"{i % 90}.50", ["Cash", "Check", "Card"][i % 3]) for i in range(200)]
    known = {"client_records": spark.createDataFrame([(i, *p) for i, p in enumerate(people[:100])], f"line_no long, {clients}"),
             "payment_records": spark.createDataFrame([(i, *p) for i, p in enumerate(payments[:100])],
                                                      "line_no long, transaction_id string, transaction_amount string, payment_method string")}
    new = {"f1": spark.createDataFrame([(p[3], None, p[0]) for p in people[100:]], "`Post Code` string, nothing string, who string"),
           "f2": spark.createDataFrame([p[::-1] for p in payments[100:]], "how string, paid string, number string")}
    got = map_new_crm(known, new).collect()
    assert {(r["file"], r["header"]): (r["table"], r["column"]) for r in got} == {
        ("f1", "Post Code"): ("client_records", "address_zip"), ("f1", "nothing"): (None, None), ("f1", "who"): ("client_records", "client_record_id"),
        ("f2", "how"): ("payment_records", "payment_method"), ("f2", "paid"): ("payment_records", "transaction_amount"),
        ("f2", "number"): ("payment_records", "transaction_id")}
    assert all(0 <= r["score"] <= 1 for r in got)
    specs = {e.tables[0]: e for e in as_export_specs(got, MED_SPA_SPEC)}
    mapped = map_fields(new["f1"].selectExpr("monotonically_increasing_id() AS line_no", "*"), specs["f1"])
    assert {r["source_id"] for r in mapped.collect()} == {p[0] for p in people[100:]}
