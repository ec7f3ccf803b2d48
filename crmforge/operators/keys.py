"""Deduplication, canonical ids and business stamping."""

from __future__ import annotations

from typing import Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmforge.functions.cleanse import blank_to_null
from crmforge.functions.headers import quoted
from crmforge.sources.exports import ORDER

# Separator between the parts of a hashed key; it cannot occur in export text.
KEY_SEPARATOR = "\u001f"


def upsert_latest(df: DataFrame, key: Union[str, Sequence[str]], order: str = ORDER) -> DataFrame:
    """Keep one row per key; the last row (highest order) supplies every value, nulls included.

    Adds ``first_line_no`` (the key's first position, which fixes the
    record's place) and ``last_line_no``.  Rows with a null key part are
    dropped.  The aggregate combines map-side, so a key holding a large share
    of the rows is reduced before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys and c != order]
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    agg = kept.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(quoted(c)) for c in values]), F.col(order)).alias("_last"),
        F.min(order).alias("first_line_no"),
        F.max(order).alias("last_line_no"))
    return agg.select(*keys, *[F.col("_last")[c].alias(c) for c in values],
                      "first_line_no", "last_line_no")


def canonical_id(namespace: str, entity: str, *parts: Column) -> Column:
    """Deterministic UUID-shaped id from the business, the entity and the key parts.

    The same key always gets the same id, whatever the row order or the other
    records in the run.
    """
    h = F.md5(F.concat_ws(KEY_SEPARATOR, F.lit(namespace), F.lit(entity), *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def assign_surrogate_ids(resolved: DataFrame, namespace: str, entity: str,
                         key: Union[str, Sequence[str]] = "source_id") -> DataFrame:
    """Keep a supplied ``id`` or mint one from the key parts."""
    keys = [key] if isinstance(key, str) else list(key)
    minted = canonical_id(namespace, entity, *[F.col(k) for k in keys])
    if "id" in resolved.columns:
        return resolved.withColumn("id", F.coalesce(blank_to_null(F.col("id")), minted))
    return resolved.withColumn("id", minted)


def crosswalk(resolved: DataFrame, entity: str) -> DataFrame:
    """Source id to canonical id rows for one entity."""
    return resolved.select(F.lit(entity).alias("entity"), "source_id", "id")


def composite_key(a: Column, b: Column) -> Column:
    """'<a>_<b>' when both parts are non-blank, else null."""
    return F.when(blank_to_null(a).isNotNull() & blank_to_null(b).isNotNull(),
                  F.concat(a, F.lit("_"), b))


def first_business(businesses: DataFrame, column: str = "source_id") -> Column:
    """Scalar subquery: the column of the business whose key appears first."""
    return businesses.agg(F.min_by(F.col(column),
                                   F.coalesce(F.col("first_line_no"), F.lit(0)))).scalar()


def attach_business(df: DataFrame, businesses: DataFrame, column: str = "source_id",
                    out: str = "business_source_id") -> DataFrame:
    """Stamp every row with the first resolved business, even if it names another location.

    The business is a single value computed once as a scalar subquery, so no
    join or shuffle of ``df`` is needed.
    """
    return df.withColumn(out, first_business(businesses, column))
