"""Small worked examples for rows that the test tables don't hold."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from crmforge.functions.cleanse import clean_timestamp
from crmforge.operators.links import placeholder_parent, sequential_index
from crmforge.plans.canonical import stage_report_tables
from crmforge.plans.derive import fill_sale_totals
from crmforge.sources.exports import scan_exports
from crmforge.spec import MED_SPA_SPEC


def test_rows_are_numbered_once_each(spark):
    n = 350_000
    df = spark.range(n).select((F.col("id") * 3 + 7).alias("line"), F.col("id").alias("expected")).repartition(7)
    got = sequential_index(df, "line")
    assert got.count() == n
    assert got.where("_index != expected").count() == 0


def test_placeholders_use_the_whole_hash(spark):
    key = spark.range(1).select(placeholder_parent(F.lit("Serum"), F.lit(5))).first()[0]
    assert len(key) == len("placeholder_") + 32


def test_given_sale_totals_stay(spark):
    sale = spark.createDataFrame([("10", "1", 7.0, None), ("10", "1", None, 20.0)], "net_sales string, sales_tax string, subtotal double, total double")
    got = fill_sale_totals(sale, datetime(2025, 1, 1)).select("subtotal", "total").collect()
    assert [tuple(r) for r in got] == [(7.0, 11.0), (10.0, 20.0)]


def test_year_first_dates_take_a_meridiem(spark):
    got = spark.createDataFrame([("2024/03/04 10:15 PM",)], "t string").select(clean_timestamp("t")).first()[0]
    assert got == datetime(2024, 3, 4, 22, 15)


def test_folder_with_the_crms_own_file_names(spark, tmp_path):
    (tmp_path / "Client Records.csv").write_text('ClientRecord id,External Id\nc1,x1\n')
    (tmp_path / "Service Sales.csv").write_text('Service name,Service category_name\nPeel,Skin\n')
    exports = scan_exports(spark, str(tmp_path), fmt="csv", file_names=MED_SPA_SPEC.file_names)
    assert len(exports) == 2
    staged = stage_report_tables(exports, MED_SPA_SPEC)
    assert [r["source_id"] for r in staged["service_sale"].collect()] == ["Peel"]
