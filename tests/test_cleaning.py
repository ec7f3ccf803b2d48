"""Cleaning rules on small hand-built columns, odd values included."""

from __future__ import annotations

from datetime import datetime

import pytest

from crmforge.functions import cleanse as C
from crmforge.functions.headers import normalize_headers
from crmforge.operators.mapping import cast_columns, drop_blank_keys, drop_summary_row, line_item_classes
from crmforge.sources.exports import as_text_with_nulls


def one_column(spark, values, name="v"):
    rows = [(i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"line_no bigint, {name} string")


def cleaned(spark, values, expr):
    df = one_column(spark, values).select("line_no", expr.alias("out")).orderBy("line_no")
    return [r["out"] for r in df.collect()]


TIMESTAMPS = [
    ("2024-03-04 10:15:00", datetime(2024, 3, 4, 10, 15)),
    ("2024-03-04T10:15:00", datetime(2024, 3, 4, 10, 15)),
    ("2024-03-04", datetime(2024, 3, 4)),
    ("03/04/2024 10:15 AM", datetime(2024, 3, 4, 10, 15)),
    ("03/04/2024 12:05 AM", datetime(2024, 3, 4, 0, 5)),
    ("03/04/2024 01:30 PM", datetime(2024, 3, 4, 13, 30)),
    ("03-04-2024 10:15", datetime(2024, 3, 4, 10, 15)),
    ("04 Mar 2024 10:15", datetime(2024, 3, 4, 10, 15)),
    ("Mar 04, 2024", datetime(2024, 3, 4)),
    ("2024/03/04", datetime(2024, 3, 4)),
    ("13/04/2024", datetime(2024, 4, 13)),
    ("3/4/2024", datetime(2024, 3, 4)),
    ("  2024-03-04  ", datetime(2024, 3, 4)),
    ("2/30/2024", None),
    ("13/13/2023", None),
    ("0000-00-00", None),
    ("TBD", None),
    ("yesterday", None),
    ("10:30:00", None),
    ("2024-03-04 25:00:00", None),
    ("20240304", datetime(2024, 3, 4)),
    ("20240304 09:05", datetime(2024, 3, 4, 9, 5)),
    ("20241304", None),
    ("March 04, 2024", datetime(2024, 3, 4)),
    ("4 SEPTEMBER 2024 1:05 pm", datetime(2024, 9, 4, 13, 5)),
    ("Marsh 04, 2024", None),
    ("2024-03-04 10:15 PM", datetime(2024, 3, 4, 22, 15)),
    ("2024/03/04 12:15 am", datetime(2024, 3, 4, 0, 15)),
    ("2024-03-04T10:15:00Z", datetime(2024, 3, 4, 10, 15)),
    ("2024-03-04T10:15:00+02:00", datetime(2024, 3, 4, 8, 15)),
    ("2024-03-04 22:15-05:30", datetime(2024, 3, 5, 3, 45)),
    (None, None),
]


def test_plain_timestamps_are_cast(spark):
    texts = ["2024-03-04 10:15:09", " 2024-03-04T10:15:09 ", "2024-03-04", "2024-02-30 10:00:00", "0000-01-01 00:00:00", "2024-03-04 24:00:00", "2024-03-04 10:00:60"]
    df = one_column(spark, texts).select("line_no", C.clean_timestamp("v").alias("out"))
    assert "as timestamp_ntz" in df._jdf.queryExecution().analyzed().toString().lower()
    time = datetime(2024, 3, 4, 10, 15, 9)
    assert [r["out"] for r in df.orderBy("line_no").collect()] == [time, time, datetime(2024, 3, 4), None, None, None, None]


def test_clean_timestamps(spark):
    got = cleaned(spark, [t for t, _ in TIMESTAMPS], C.clean_timestamp("v"))
    assert got == [w for _, w in TIMESTAMPS]


def test_clean_phones(spark):
    values = ["1-212-555-0142", "(212) 555-0142", "555-0142", "+44 20 7946 0958", "unknown", None, ""]
    assert cleaned(spark, values, C.clean_phone("v")) == [
        "+12125550142", "+12125550142", "+5550142", "+442079460958", None, None, None]


def test_clean_numbers(spark):
    values = ["120.00", "-45.10", " 7 ", "1e3", "$12.00", "1,200", "12%", "abc", "-3.9", ".5", "NaN", None]
    assert cleaned(spark, values, C.clean_number("v")) == [
        120.0, -45.1, 7.0, 1000.0, None, None, None, None, -3.9, 0.5, None, None]
    assert cleaned(spark, ["-3.9", "3.9", "abc"], C.clean_integer("v")) == [-3, 3, None]
    assert cleaned(spark, ["2.5", "abc", None], C.clean_number_or_zero("v")) == [2.5, 0.0, 0.0]


def test_clean_booleans(spark):
    values = ["true", "TRUE", "True", "False", "yes", "1", "0", "2.5", "0.0", None]
    assert cleaned(spark, values, C.clean_boolean("v")) == [
        True, True, True, False, False, True, False, True, False, None]


def test_null_tokens_are_exact(spark):
    values = ["", "N/A", " N/A", "null", "NULL", "Null", "None", "NaN", "-nan", "#N/A N/A", "ok"]
    df = as_text_with_nulls(one_column(spark, values)).orderBy("line_no")
    assert [r["v"] for r in df.collect()] == [
        None, None, " N/A", None, None, "Null", None, None, None, None, "ok"]


def test_drop_summary_row_only_first(spark):
    df = spark.createDataFrame([(1, "All", "9"), (2, "a", "1"), (3, "All", "2")],
                               "line_no bigint, name string, n string")
    assert [r["line_no"] for r in drop_summary_row(df).orderBy("line_no").collect()] == [2, 3]
    kept = spark.createDataFrame([(1, " All", "9"), (2, "All", "1")], "line_no bigint, name string, n string")
    assert drop_summary_row(kept).count() == 2
    lower = spark.createDataFrame([(1, "all", "9")], "line_no bigint, name string, n string")
    assert drop_summary_row(lower).count() == 1


def test_drop_blank_keys_uses_fallback(spark):
    df = spark.createDataFrame(
        [(1, "r1", "a1"), (2, None, "a2"), (3, "", "a3"), (4, None, None), (5, " ", "a5"), (6, "0", None)],
        "line_no bigint, rec string, appt string")
    got = drop_blank_keys(df, "rec", ("appt",)).orderBy("line_no").collect()
    assert [(r["line_no"], r["key"]) for r in got] == [(1, "r1"), (2, "a2"), (3, "a3"), (5, " "), (6, "0")]


def test_line_item_classes_overlap(spark):
    values = ["Service Package", "SERVICE", "Retail Product", "retail", "Membership", None]
    df = one_column(spark, values)
    flags = line_item_classes(df["v"])
    got = df.select("line_no", *[c.alias(k) for k, c in flags.items()]).orderBy("line_no").collect()
    assert [(r.is_package, r.is_service, r.is_product) for r in got] == [
        (True, True, False), (False, True, False), (False, False, True), (False, False, True),
        (False, False, False), (False, False, False)]


def test_cast_columns(spark):
    df = spark.createDataFrame([(1, "1e3", "12", "True"), (2, "$95", "1.5", "true"), (3, "120,00", "-7", "False")],
                               "line_no bigint, price string, n string, flag string")
    out = cast_columns(df, {"price": "float", "n": "int", "flag": "bool", "absent": "int"})
    assert dict(out.dtypes)["price"] == "double"
    got = out.orderBy("line_no").collect()
    assert [(r.price, r.n, r.flag) for r in got] == [(1000.0, 12, True), (None, None, None), (None, -7, False)]


def test_normalize_headers():
    names = ["Order #", "Created At (Utc)", "Client Name", "client_name", "Ünit"]
    out = normalize_headers(names)
    assert out == ["order_", "created_at_utc", "client_name", "client_name_2", "nit"]
    assert normalize_headers(out) == out
