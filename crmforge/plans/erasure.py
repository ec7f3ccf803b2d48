"""Remove clients who asked to be forgotten from every export, and keep the business's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crmforge.operators.mapping import full_name
from crmforge.sources.exports import ORDER, export_path

# Tables that name clients only by id, and by name; all named columns lose their value.
BY_ID = {"appointment_services": ("client_id", ["client_id"])}
BY_NAME = {t: ("client_name", ["client_name", "client_mobile", "note"])
           for t in ("payment_records", "line_item_details", "client_sale_totals", "other_reports")}


def _plain(name):
    return F.lower(F.trim(name))


def erase_clients(exports: dict[str, DataFrame], requests: DataFrame, folder: str) -> DataFrame:
    """Write all tables without the clients in ``requests`` (one column of ids), in export order.

    Client records with such an id are deleted.  Elsewhere every row stays, but loses
    the id, or the name, phone and note, of a deleted client, so all sums stay.  A
    name that a remaining client shares isn't erased.  Names match without regard to
    case and outer spaces.  A repeated run gives the same tables, and applying the
    requests to the result changes nothing.

    Returns per table its rows before, and how many were deleted and masked.
    """
    ids = requests.toDF("_key").filter(F.col("_key").isNotNull()).distinct()
    clients = exports["client_records"].join(ids, F.col("client_record_id") == F.col("_key"), "left")
    names = clients.groupBy(_plain(full_name(F.col("first_name"), F.col("last_name"))).alias("_name")).agg(F.bool_and(F.col("_key").isNotNull()).alias("gone"))
    erased = names.filter(F.col("gone") & F.col("_name").isNotNull()).select(F.col("_name").alias("_key"))
    known = clients.select("_key").filter(F.col("_key").isNotNull()).distinct()
    counts = []
    for table, df in exports.items():
        if table == "client_records":
            hit, masked = clients, []
        else:
            column, masked = (BY_ID | BY_NAME)[table]
            hit = df.join(known, df[column] == known["_key"], "left") if table in BY_ID else df.join(erased, _plain(df[column]) == erased["_key"], "left")
        seen, found = Observation(), F.col("_key").isNotNull()
        hit = hit.sort(ORDER).observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(found).alias("hits"))
        kept = hit.filter(~found) if table == "client_records" else hit.withColumns({c: F.when(~found, F.col(c)) for c in masked if c in df.columns})
        kept.select(*df.columns).write.mode("overwrite").parquet(export_path(folder, table, "parquet"))
        rows, hits = seen.get["rows"], seen.get["hits"]
        counts.append((table, rows, hits, 0) if table == "client_records" else (table, rows, 0, hits))
    return requests.sparkSession.createDataFrame(counts, "table string, rows bigint, deleted bigint, masked bigint")
