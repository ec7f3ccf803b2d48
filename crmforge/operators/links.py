"""Joins that link records: by key, by name, by first match and by name containment.

Every lookup side is reduced to one row per key before it is joined, so a
lookup never multiplies rows.  Joins are plain equi-joins; Spark's adaptive
execution picks broadcast or sort-merge from the runtime sizes and splits a
skewed key (such as a shared walk-in client) across tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmforge.functions.headers import quoted
from crmforge.sources.exports import ORDER


# Rows of one key on either side that one task joins; more of them are dealt out to several tasks.
ROWS_PER_KEY = 2000


def _dealt(side: DataFrame, key: str, own: str, other: str, large: DataFrame) -> DataFrame:
    """Rows of a large key go to one of their side's parts, and with it to every part of the other side."""
    sized = side.join(F.broadcast(large), F.col(key).eqNullSafe(F.col("_merge_key")), "left")
    part = F.coalesce(F.pmod(F.xxhash64(*(F.col(quoted(c)) for c in side.columns)), F.col(own)), F.lit(0))
    return sized.select(*(F.col(quoted(c)) for c in side.columns), part.alias(f"{key}{own}"), F.col("_merge_key_rows").isNotNull().alias(f"{key}_large"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(other), F.lit(1).cast("long")) - 1)).alias(f"{key}{other}"))


def merge_tables(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Equi-join on one column where null keys match null keys.

    Other shared column names get '_x' (left) and '_y' (right).  A key
    missing from either side is an error.
    """
    if on not in left.columns or on not in right.columns:
        raise KeyError(f"join column {on!r} is missing from one side")
    if how not in ("inner", "left", "right", "outer", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    shared = (set(left.columns) & set(right.columns)) - {on}
    lcols = [F.col(quoted(c)).alias(c + "_x" if c in shared else c) for c in left.columns]
    rcols = [F.col(quoted(c)).alias(c + "_y" if c in shared else c) for c in right.columns if c != on]
    lkey, rkey = "_merge_lkey", "_merge_rkey"
    lt = left.select(*lcols, F.col(quoted(on)).alias(lkey)).drop(on)
    rt = right.select(*rcols, F.col(quoted(on)).alias(rkey))
    # A key that is frequent on both sides, often null, gives most pairs; its rows meet in many tasks.
    lsize = lt.groupBy(F.col(lkey).alias("_merge_key")).agg(F.count(F.lit(1)).alias("_merge_key_rows"))
    rsize = rt.groupBy(F.col(rkey).alias("_merge_other")).agg(F.count(F.lit(1)).alias("_merge_other_rows"))
    large = (lsize.join(rsize, F.col("_merge_key").eqNullSafe(F.col("_merge_other")))
             .filter(F.col("_merge_key_rows") * F.col("_merge_other_rows") > ROWS_PER_KEY ** 2)
             .select("_merge_key", "_merge_key_rows", F.ceil(F.col("_merge_key_rows") / ROWS_PER_KEY).alias("_lpart"),
                     F.ceil(F.col("_merge_other_rows") / ROWS_PER_KEY).alias("_rpart")))
    lt, rt = _dealt(lt, lkey, "_lpart", "_rpart", large), _dealt(rt, rkey, "_rpart", "_lpart", large)
    joined = lt.join(rt, F.col(lkey).eqNullSafe(F.col(rkey)) & (F.col(f"{lkey}_lpart") == F.col(f"{rkey}_lpart"))
                     & (F.col(f"{lkey}_rpart") == F.col(f"{rkey}_rpart")), how)
    # Large keys have rows on both sides, so a row without a partner only met an empty part.
    alone = F.col(f"{lkey}_large").isNull() | F.col(f"{rkey}_large").isNull()
    joined = joined.filter(~(alone & F.coalesce(f"{lkey}_large", f"{rkey}_large")))
    if how == "right":
        key = F.col(rkey)
    elif how in ("outer", "full"):
        key = F.coalesce(F.col(lkey), F.col(rkey))
    else:
        key = F.col(lkey)
    ordered = [c + "_x" if c in shared else c for c in left.columns if c != on] + \
              [c + "_y" if c in shared else c for c in right.columns if c != on]
    return joined.select(key.alias(on), *[F.col(quoted(c)) for c in ordered])


def link_optional_key(df: DataFrame, key: str, targets: DataFrame, prefix: str,
                      target_key: str = "source_id", target_id: str = "id") -> DataFrame:
    """Swap a source key for the canonical id when it resolves; keep the row either way.

    Adds ``<prefix>_source_id`` (the key as given), ``<prefix>_resolved`` and
    ``<prefix>_id`` (the canonical id, else the source key).  ``targets`` must
    hold each key once.
    """
    t = targets.select(F.col(target_key).alias("_lk_src"), F.col(target_id).alias("_lk_id"))
    j = df.join(t, df[key] == t["_lk_src"], "left")
    return (j.withColumn(f"{prefix}_source_id", F.col(key))
             .withColumn(f"{prefix}_resolved", F.col("_lk_src").isNotNull())
             .withColumn(f"{prefix}_id", F.coalesce(F.col("_lk_id"), F.col(key)))
             .drop("_lk_src", "_lk_id"))


def names_to_first_record(records: DataFrame, name_col: str = "full_name",
                          key: str = "source_id", id_col: str = "id") -> DataFrame:
    """One row per exact name: the record whose key first appears earliest."""
    return (records.filter(F.col(name_col).isNotNull())
            .groupBy(name_col)
            .agg(F.min_by(F.struct(F.col(key).alias("src"), F.col(id_col).alias("cid")),
                          F.col("first_line_no")).alias("_m"))
            .select(F.col(name_col).alias("_name"), F.col("_m.src").alias("_name_src"),
                    F.col("_m.cid").alias("_name_id")))


def link_by_name(df: DataFrame, name_col: str, records: DataFrame, prefix: str = "client",
                 record_name: str = "full_name") -> DataFrame:
    """Give each row the first record whose name equals its name exactly.

    Adds ``<prefix>_source_id``, ``<prefix>_id`` (null when none) and ``<prefix>_resolved``.
    """
    names = names_to_first_record(records, record_name)
    j = df.join(names, df[name_col] == names["_name"], "left")
    return (j.withColumn(f"{prefix}_source_id", F.col("_name_src"))
             .withColumn(f"{prefix}_id", F.col("_name_id"))
             .withColumn(f"{prefix}_resolved", F.col("_name_src").isNotNull())
             .drop("_name", "_name_src", "_name_id"))


def first_match_table(lookup: DataFrame, key: str, value: str, order: str = ORDER) -> DataFrame:
    """The lookup reduced to one row per key: the value of its first row in export order."""
    return (lookup.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.min_by(F.col(value), F.col(order)).alias("_fm_value"))
            .withColumnRenamed(key, "_fm_key"))


def lookup_first_match(df: DataFrame, on: str, lookup: DataFrame, key: str, value: str,
                       out: str, order: str = ORDER) -> DataFrame:
    """Copy ``value`` from the first lookup row whose ``key`` equals ``on``, adding no rows."""
    first = first_match_table(lookup, key, value, order)
    return (df.join(first, df[on] == first["_fm_key"], "left")
              .withColumnRenamed("_fm_value", out).drop("_fm_key"))


def placeholder_parent(product_name: Column, line: Column) -> Column:
    """A parent key unique to the line, for sale lines whose sale is unknown."""
    return F.concat(F.lit("placeholder_"), F.md5(F.concat_ws("\u001f", product_name, line.cast("string"))))


def link_or_placeholder(lines: DataFrame, sales: DataFrame, name_col: str = "product_name",
                        order: str = ORDER) -> DataFrame:
    """Give each line the product sale of the same name, else a placeholder unique to the line."""
    s = sales.select(F.col("source_id").alias("_ps_src"))
    j = lines.join(s, lines[name_col] == s["_ps_src"], "left")
    return (j.withColumn("parent_resolved", F.col("_ps_src").isNotNull())
             .withColumn("parent", F.coalesce(F.col("_ps_src"),
                                              placeholder_parent(F.col(name_col), F.col(order))))
             .drop("_ps_src"))


# Name containment is matched through equal short substrings ("grams"):
# a string that contains another also contains each of its grams.
GRAM = 4


def _grams(text: Column, n) -> Column:
    """Distinct substrings of length ``n`` (a column or int); empty when the text is shorter."""
    n = F.lit(n) if isinstance(n, int) else n
    length = F.length(text)
    starts = F.when(length >= n, F.sequence(F.lit(1), length - n + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, n)))


def match_by_containment(packages: DataFrame, services: DataFrame) -> DataFrame:
    """Pair packages with services by lower-cased name containment.

    A pair matches when the service name contains the package name, or a word
    of the service name (split on single spaces) of four or more characters
    occurs in the package name.  The test is exact, but it is planned as
    equi-joins on short substrings followed by a recheck, so neither side is
    compared with every row of the other.
    """
    p = (packages.filter(F.col("name").isNotNull())
         .select(F.col("source_id").alias("package_source_id"), F.lower("name").alias("p")))
    s = (services.filter(F.col("name").isNotNull())
         .select(F.col("source_id").alias("service_source_id"), F.lower("name").alias("s")))

    # Package inside service.  Long package names block on their first gram
    # and are rechecked; a short one (1-3 characters) is inside a service
    # exactly when it equals one of the service's substrings of its length.
    long_p = p.filter(F.length("p") >= GRAM).withColumn("g", F.substring("p", 1, GRAM))
    s_grams = s.select("*", F.explode(_grams(F.col("s"), GRAM)).alias("g"))
    inside_long = (long_p.join(s_grams, "g")
                   .filter(F.instr(F.col("s"), F.col("p")) > 0)
                   .select("package_source_id", "service_source_id"))
    short_p = p.filter(F.length("p") < GRAM).withColumn("n", F.length("p"))
    short_lengths = F.array(*[F.lit(k) for k in range(1, GRAM)])
    s_short = (s.select("*", F.explode(short_lengths).alias("n"))
               .select("service_source_id", "n", F.explode(_grams(F.col("s"), F.col("n"))).alias("p")))
    inside_short = short_p.join(s_short, ["n", "p"]).select("package_source_id", "service_source_id")
    inside = inside_long.unionByName(inside_short)

    # A long service word inside the package name: block on the word's first gram.
    words = (s.select("service_source_id", F.explode(F.array_distinct(F.split("s", " ", -1))).alias("w"))
             .filter(F.length("w") >= GRAM)
             .withColumn("g", F.substring("w", 1, GRAM)))
    p_grams = p.select("*", F.explode(_grams(F.col("p"), GRAM)).alias("g"))
    word_in = (words.join(p_grams, "g")
               .filter(F.instr(F.col("p"), F.col("w")) > 0)
               .select("package_source_id", "service_source_id"))
    return inside.unionByName(word_in).distinct()


def impute_default_components(packages: DataFrame, services: DataFrame, pairs: DataFrame,
                              n: int = 3) -> DataFrame:
    """Give each package with no matched service the first ``n`` services (opt-in guess).

    The first services are a bounded top-``n`` computed once as a scalar
    subquery, then attached to the unmatched packages without a join.
    """
    first = (services.orderBy("first_line_no").limit(n)
             .agg(F.array_sort(F.collect_list(F.struct("first_line_no", "source_id"))).alias("a"))
             .scalar())
    unmatched = packages.select(F.col("source_id").alias("package_source_id")).join(
        pairs.select("package_source_id").distinct(), "package_source_id", "left_anti")
    return (unmatched.select("package_source_id", F.explode(first).alias("_s"))
            .select("package_source_id", F.col("_s.source_id").alias("service_source_id"),
                    F.lit(True).alias("imputed")))


# Rows that share a numbering task; order values are whole numbers.
INDEX_RANGE = 100_000


def sequential_index(df: DataFrame, order_by: str, out: str = "_index") -> DataFrame:
    """Number rows 0..n-1 in the order of the whole-number column ``order_by``.

    Rows are numbered within fixed ranges of ``order_by`` and shifted by the row
    count of the ranges before.  Only those counts, one for each range, are
    ordered in one place, and no number depends on how Spark splits the data.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order_by) / INDEX_RANGE))
    starts = ranged.groupBy(F.col("_range").alias("_of")).count().select(
        "_of", (F.sum("count").over(Window.orderBy("_of")) - F.col("count")).alias("_start"))
    numbered = ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_range").orderBy(order_by)) - 1)
    return (numbered.join(starts, F.col("_range").eqNullSafe(F.col("_of")))
            .withColumn(out, (F.col("_start") + F.col("_n")).cast("long")).drop("_range", "_of", "_start", "_n"))


def key_hash_slot(key: Column, n: Column) -> Column:
    """A stable slot in [0, n) from the key's md5."""
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), n)


def impute_key_by_hash(df: DataFrame, missing: str, hash_key: str, dimension: DataFrame,
                       out: str) -> DataFrame:
    """Fill a missing link with the dimension row at hash(key) mod its row count (opt-in guess).

    Adds ``out`` (the given value, else the guessed dimension key) and
    ``<out>_imputed``.  Dimension rows are numbered by first appearance.
    """
    indexed = sequential_index(dimension.select("source_id", "first_line_no"), "first_line_no")
    n = dimension.agg(F.count(F.lit(1))).scalar()
    slot = F.when(F.col(missing).isNull() & (n > 0), key_hash_slot(F.col(hash_key), n))
    with_slot = df.withColumn("_slot", slot)
    d = indexed.select(F.col("_index").alias("_slot_idx"), F.col("source_id").alias("_guess"))
    j = with_slot.join(d, with_slot["_slot"] == d["_slot_idx"], "left")
    return (j.withColumn(out, F.coalesce(F.col(missing), F.col("_guess")))
             .withColumn(f"{out}_imputed", F.col(missing).isNull() & F.col("_guess").isNotNull())
             .drop("_slot", "_slot_idx", "_guess"))


def first_nonempty(candidates: Sequence[tuple[str, DataFrame]]) -> tuple[DataFrame, Column]:
    """Rows of the first candidate that has any; the choice is per table, never per row.

    Returns the chosen rows (all candidates must share a schema) and a
    scalar column holding the chosen candidate's name.
    """
    flags = [df.select(F.lit(1)).limit(1).agg(F.count(F.lit(1))).scalar() for _, df in candidates]
    chosen_name = F.coalesce(*[F.when(flag > 0, F.lit(name))
                               for (name, _), flag in zip(candidates, flags)])
    out = None
    for i, (name, df) in enumerate(candidates):
        earlier_empty = F.lit(True)
        for flag in flags[:i]:
            earlier_empty = earlier_empty & (flag == 0)
        part = df.filter(earlier_empty) if i else df
        out = part if out is None else out.unionByName(part)
    return out, chosen_name
