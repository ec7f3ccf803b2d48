"""Reading exports and writing the canonical model, through fresh temporary folders."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from datetime import datetime

import pytest

from pyspark.sql import functions as F

from crmforge import jobs
from crmforge.plans.canonical import CanonicalModel, build_canonical_model, write_canonical_model
from crmforge.sinks.writers import run_folder, safe_name
from crmforge.sources.exports import NoExportsLoaded, read_csv_export, scan_exports
from crmforge.spec import MED_SPA_SPEC

# Made-up export text for the test: a quoted newline, a doubled quote, null tokens.
CSV_TEXT = (
    'Client Name,Note,Amount\n'
    'All,,300\n'
    '"Ana Lima","line one\nline two",100\n'
    '"Bo ""The Brow"" Chen",N/A,NA\n'
    'Cy Dove, N/A,02134\n'
)


def test_csv_export_keeps_order_quotes_and_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="crmforge-csv-")
    path = os.path.join(folder, "payments.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    got = read_csv_export(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in got] == [1, 2, 3, 4]
    assert got[1]["Note"] == "line one\nline two"
    assert got[2]["Client Name"] == 'Bo "The Brow" Chen'
    assert got[2]["Note"] is None and got[2]["Amount"] is None
    assert got[3]["Note"] == " N/A" and got[3]["Amount"] == "02134"


def test_missing_export_is_skipped_and_none_loaded_fails(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    loaded = scan_exports(spark, folder, ["locations", "no_such_export"])
    assert list(loaded) == ["locations"]
    with pytest.raises(NoExportsLoaded):
        scan_exports(spark, tempfile.mkdtemp(prefix="crmforge-empty-"), ["locations"])


def test_output_folder_name():
    assert safe_name("Glow & Co. Spa") == "Glow___Co__Spa"
    assert run_folder("/out", "Glow & Co.", datetime(2025, 1, 2, 3, 4, 5)).endswith("Glow___Co__20250102_030405")


def test_whole_run_writes_every_entity_and_rerun_replaces(spark, data_dir):
    exports = scan_exports(spark, os.path.join(data_dir, "sf0.001"))
    model = build_canonical_model(exports, MED_SPA_SPEC, "Test Spa", datetime(2025, 1, 1))
    root = tempfile.mkdtemp(prefix="crmforge-out-")
    first = write_canonical_model(model, root, "Test Spa", "med_spa", datetime(2025, 1, 1))
    second = write_canonical_model(model, root, "Test Spa", "med_spa", datetime(2025, 1, 1))
    model.release()
    assert first["counts"] == second["counts"]
    assert len(first["counts"]) == 13
    folder = first["folder"]
    for entity, n in first["counts"].items():
        assert spark.read.json(os.path.join(folder, "entities", entity)).count() == n if n else True
    clients = spark.read.json(os.path.join(folder, "entities", "client"))
    assert clients.count() == first["counts"]["client"]
    assert clients.select("source_id").distinct().count() == clients.count()
    severities = {os.path.basename(p) for p in glob.glob(os.path.join(folder, "issues", "severity=*"))}
    assert severities == {"severity=warning"}
    xwalk = spark.read.json(os.path.join(folder, "crosswalk"))
    assert xwalk.count() == sum(first["counts"].values())
    manifest = json.loads(spark.read.text(os.path.join(folder, "manifest")).first().value)
    assert manifest["counts"] == first["counts"] and manifest["business_name"] == "Test Spa"


def test_timestamps_are_written_as_iso_text(spark, data_dir):
    exports = scan_exports(spark, os.path.join(data_dir, "sf0.001"), ["locations", "client_records"])
    model = build_canonical_model(exports, MED_SPA_SPEC, "Test Spa", datetime(2025, 1, 1))
    root = tempfile.mkdtemp(prefix="crmforge-out-")
    out = write_canonical_model(model, root, "Test Spa", "med_spa", datetime(2025, 1, 1))
    model.release()
    line = next(iter(glob.glob(os.path.join(out["folder"], "entities", "client", "part-*.json"))))
    record = json.loads(open(line).readline())
    assert "created_at" in record
    if record["created_at"] is not None:
        assert datetime.fromisoformat(record["created_at"])


@pytest.fixture(scope="module")
def client_exports(spark):
    """Exports of 2,000 made-up clients at one location; the other tables are missing."""
    folder = tempfile.mkdtemp(prefix="crmforge-clients-")
    spark.createDataFrame([(1, "L1", "Glow", "Lyon")], "line_no bigint, location_record_id string, location_name string, address_city string").write.parquet(
        f"{folder}/locations.parquet")
    spark.range(1, 2001).select(F.col("id").alias("line_no"), F.concat(F.lit("C"), "id").alias("client_record_id")).write.parquet(f"{folder}/client_records.parquet")
    return folder


def written_by(spark, job, folder, name):
    """The folder that a job over ``folder`` wrote, and its bytes per client."""
    kept = spark.conf.get("spark.checkpoint.dir")
    before = set(glob.glob(f"{kept}/{name}-*"))
    assert {r.entity: r["rows"] for r in job(spark, folder).collect()}["client"] == 2000
    (output,) = set(glob.glob(f"{kept}/{name}-*")) - before
    files = glob.glob(f"{output}/**/part-*", recursive=True)
    return glob.glob(f"{output}/*")[0], sum(map(os.path.getsize, files)) / 2000


def test_stored_model_takes_little_disk(spark, client_exports):
    output, size = written_by(spark, jobs.build_and_write, client_exports, "canonical")
    assert spark.read.parquet(f"{output}/entities/client").count() == 2000
    assert spark.read.parquet(f"{output}/crosswalk").filter("entity = 'client' AND id IS NOT NULL").count() == 2000
    assert size < 200


def test_json_entities_take_little_disk(spark, client_exports):
    output, size = written_by(spark, jobs.write_entities_as_json, client_exports, "entities")
    assert spark.read.json(f"{output}/entities/client").filter("source_id IS NOT NULL").count() == 2000
    assert size < 200


def test_a_summary_keeps_no_records_in_the_cache(spark, client_exports, monkeypatch):
    cached, summary = [], CanonicalModel.summary
    monkeypatch.setattr(CanonicalModel, "summary", lambda model: cached.append(len(model._cached)) or summary(model))
    assert jobs.summarize_run(spark, client_exports).first().entities_total == 2001
    assert cached == [0]


def test_validation_report_counts(spark, data_dir):
    report = jobs.write_issue_report(spark, os.path.join(data_dir, "odd")).first()
    assert report.errors == 0 and report.warnings > 0 and report.has_errors is False


def test_csv_numbering_across_part_files(spark):
    folder = tempfile.mkdtemp(prefix="crmforge-parts-")
    for name, rows in [("part-0.csv", ["a1", "a2", "a3"]), ("part-1.csv", ["b1", "b2"])]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("v\n" + "\n".join(rows) + "\n")
    got = read_csv_export(spark, folder, multi_line=False).orderBy("line_no").collect()
    assert [(r.line_no, r.v) for r in got] == [(1, "a1"), (2, "a2"), (3, "a3"), (4, "b1"), (5, "b2")]


def test_csv_exports_with_crm_headers_give_the_same_model(spark, data_dir):
    """The test tables written as CSV under the CRM's own header names resolve the same entities."""
    from crmforge.sources.exports import EXPORT_TABLES, read_parquet_export

    source = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="crmforge-crm-csv-")
    for table in EXPORT_TABLES:
        spec = next(e for e in MED_SPA_SPEC.exports if e.tables[0] == table)
        crm_names = {}
        for fld in spec.fields:
            if fld.headers[0] not in crm_names:
                crm_names[fld.headers[0]] = fld.headers[-1]
        df = read_parquet_export(spark, os.path.join(source, f"{table}.parquet")).orderBy("line_no")
        renamed = df.drop("line_no").toDF(*[crm_names.get(c, c) for c in df.columns if c != "line_no"])
        (renamed.write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(folder, f"{table}.csv")))
    as_of = datetime(2025, 1, 1)
    from_parquet = build_canonical_model(scan_exports(spark, source), MED_SPA_SPEC, "Test Spa", as_of)
    from_csv = build_canonical_model(scan_exports(spark, folder, fmt="csv"), MED_SPA_SPEC, "Test Spa", as_of)

    def keys(model):
        from collections import Counter
        from pyspark.sql import functions as F
        parts = []
        for entity, df in model.entities.items():
            # Placeholder parents are built from the line number, which CSV counts from 1.
            resolved = F.col("parent_resolved") if "parent_resolved" in df.columns else F.lit(True)
            parts.append(df.select(F.lit(entity).alias("entity"),
                                   F.when(resolved, F.col("source_id")).alias("source_id"),
                                   F.when(resolved, F.col("id")).alias("id")))
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return Counter(tuple(r) for r in union.collect())

    assert keys(from_csv) == keys(from_parquet)
    from_parquet.release()
    from_csv.release()


def test_profile_run_lists_a_broken_file_and_goes_on(spark, data_dir):
    from crmforge.plans.profiling import write_profile

    folder = tempfile.mkdtemp(prefix="crmforge-profile-in-")
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "locations.parquet")) \
        .write.parquet(os.path.join(folder, "locations.parquet"))
    # Made-up corrupt file for the test: text that is not Parquet.
    with open(os.path.join(folder, "broken.parquet"), "w") as fh:
        fh.write("this is not a parquet file\n")
    out = tempfile.mkdtemp(prefix="crmforge-profile-out-")
    columns = write_profile(spark, folder, out, ["locations", "broken"])
    assert {r.table for r in columns.collect()} == {"locations"}
    listing = {r.table: r for r in spark.read.json(os.path.join(out, "tables")).collect()}
    assert listing["broken"].error and listing["broken"].rows is None
    assert listing["locations"].error is None and listing["locations"].columns == 6
    first = spark.read.json(os.path.join(out, "first_rows", "locations")).orderBy("line_no").collect()
    lines = spark.read.parquet(os.path.join(folder, "locations.parquet")).orderBy("line_no").limit(5).collect()
    assert [r.line_no for r in first] == [r.line_no for r in lines]


def test_csv_without_line_breaks_in_values_is_read_in_parallel(spark, tmp_path):
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    lines = [f'"item ""{i}"", small",{i}\n' for i in range(5000)]
    plain.write_text("name,number\n" + "".join(lines))
    broken.write_text("name,number\n" + "".join(lines) + '"two\nlines",5000\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for path, parallel in ((plain, True), (broken, False)):
            df = read_csv_export(spark, str(path))
            rows = sorted(df.collect())
            assert (df.select(F.spark_partition_id()).distinct().count() > 1) == parallel
            assert [tuple(r) for r in rows[:5000]] == [(i + 1, f'item "{i}", small', str(i)) for i in range(5000)]
            assert [tuple(r) for r in rows[5000:]] == ([] if parallel else [(5001, "two\nlines", "5000")])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
