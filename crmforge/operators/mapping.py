"""Row filters and column mapping from raw exports to canonical fields."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, TimestampNTZType

from crmforge.functions import cleanse as C
from crmforge.functions.headers import match_header, quoted
from crmforge.sources.exports import ORDER, value_columns
from crmforge.spec import ExportSpec, Rule

SUMMARY_CELL = "All"


def summary_row_line(df: DataFrame, order: str = ORDER) -> Column:
    """The first row's order value when its first cell is 'All', else null, as a literal.

    Two small reads instead of a scan of whole columns: the smallest order
    value (one column), then the first cell of that one row, whose literal
    filter reaches the file scan so Parquet reads a single row group.
    """
    first_col = value_columns(df, order)[0]
    first = df.agg(F.min(order)).first()[0]
    if first is not None:
        row = df.filter(F.col(order) == F.lit(first)).select(quoted(first_col)).first()
        if row is not None and row[0] == SUMMARY_CELL:
            return F.lit(first).cast(dict(df.dtypes)[order])
    return F.lit(None).cast(dict(df.dtypes)[order])


def summary_row_lines(tables: dict[str, DataFrame], order: str = ORDER) -> dict[str, Optional[int]]:
    """``summary_row_line`` for many tables in two small jobs: their first lines, then their first cells."""
    tables = {t: df for t, df in tables.items() if value_columns(df, order)}
    if not tables:
        return {}
    firsts = None
    for t, df in tables.items():
        part = df.agg(F.min(order).cast("long").alias("line")).select(F.lit(t).alias("t"), "line")
        firsts = part if firsts is None else firsts.unionByName(part)
    first = {r.t: r.line for r in firsts.collect()}
    cells = None
    for t, df in tables.items():
        if first.get(t) is None:
            continue
        part = (df.filter(F.col(order) == F.lit(first[t]))
                .select(F.lit(t).alias("t"), F.col(quoted(value_columns(df, order)[0])).cast("string").alias("c")))
        cells = part if cells is None else cells.unionByName(part)
    opening = {r.t for r in cells.collect() if r.c == SUMMARY_CELL} if cells is not None else set()
    return {t: (first[t] if t in opening else None) for t in tables}


def drop_line(df: DataFrame, line: Optional[int], order: str = ORDER) -> DataFrame:
    """The table without the row at ``line`` (unchanged when ``line`` is None)."""
    return df if line is None else df.filter(F.col(order) != F.lit(line))


def drop_summary_row(df: DataFrame, order: str = ORDER) -> DataFrame:
    """Drop the export's opening totals row.

    Only the first row (lowest order value) can go, and only when its first
    cell is exactly 'All'; later 'All' rows stay.
    """
    if not value_columns(df, order):
        return df
    line = summary_row_line(df, order)
    return df.filter(~F.col(order).eqNullSafe(line))


def map_fields(df: DataFrame, export: Optional[ExportSpec], order: str = ORDER) -> DataFrame:
    """Select and rename the export's columns to canonical names by the spec.

    Each field takes the first of its headers that matches a column (exact,
    else ignoring case, else ignoring case and spaces).  A field with no match
    gives no column; unmapped columns go.  An unknown export gives an empty table.
    """
    if export is None:
        return df.select(order).where(F.lit(False))
    columns = value_columns(df, order)
    selected = [F.col(order)]
    for fld in export.fields:
        for header in fld.headers:
            src = match_header(columns, header)
            if src is not None:
                selected.append(F.col(quoted(src)).alias(fld.target))
                break
    return df.select(*selected)


def with_absent_fields(df: DataFrame, export: ExportSpec) -> DataFrame:
    """Add the export's fields that it came without, as nulls, so that later steps can name them.

    The line item type stays absent: without it, lines count as every class but packages.
    """
    absent = [fld.target for fld in export.fields if fld.target not in df.columns and fld.target != "line_item_type"]
    return df.withColumns({name: clean_as("CAST(NULL AS STRING)", coercion_for(name, export.rules)) for name in dict.fromkeys(absent)}) if absent else df


def coercion_for(field: str, rules: tuple[Rule, ...]) -> str:
    """Pick a field's cleaner; the first hit wins.

    Rule date/datetime or a name ending '_at'/'_date' gives 'timestamp'; rule
    phone or '_phone' gives 'phone'; rule number 'double'; integer 'long';
    rule boolean or a name starting 'is_' gives 'boolean'; else 'string'.
    """
    rule_type = next((r.type for r in rules if r.field == field and r.type), None)
    if rule_type in ("date", "datetime") or field.endswith("_at") or field.endswith("_date"):
        return "timestamp"
    if rule_type == "phone" or field.endswith("_phone"):
        return "phone"
    if rule_type in ("number", "float"):
        return "double"
    if rule_type in ("integer", "int"):
        return "long"
    if rule_type == "boolean" or field.startswith("is_"):
        return "boolean"
    return "string"


def clean_as(c: str, kind: str) -> Column:
    """The cleaner of ``kind`` over the column name or SQL text ``c``."""
    if kind == "timestamp":
        return C.clean_timestamp(c)
    if kind == "phone":
        return C.clean_phone(c)
    if kind == "double":
        return C.clean_number(c)
    if kind == "long":
        return C.clean_integer(c)
    if kind == "boolean":
        return C.clean_boolean(c)
    return F.expr(c)


def coerce_by_rule(df: DataFrame, rules: tuple[Rule, ...], order: str = ORDER) -> DataFrame:
    """Clean every mapped field by its rule or name; null stays null."""
    changes = {}
    for c in value_columns(df, order):
        if dict(df.dtypes)[c] != "string":
            continue
        kind = coercion_for(c, rules)
        if kind != "string":
            changes[c] = clean_as(quoted(c), kind)
    return df.withColumns(changes) if changes else df


def map_and_clean(df: DataFrame, export: ExportSpec, order: str = ORDER,
                  summary_line: Optional[int] = -1) -> DataFrame:
    """drop_summary_row, map_fields and coerce_by_rule in one chain.

    ``summary_line`` passes an opening totals row found beforehand (None when
    there is none); by default it is looked up here.
    """
    body = drop_summary_row(df, order) if summary_line == -1 else drop_line(df, summary_line, order)
    return coerce_by_rule(map_fields(body, export, order), export.rules, order)


# Casts by a column-to-type map: text that does not convert becomes null.
_INT_TEXT = r"^\s*[+-]?\d+\s*$"


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns by name; absent columns are ignored.

    'float' takes full decimal or exponent text, 'int' a sign and digits,
    'bool' exactly 'True' or 'False', 'datetime' the clean_timestamp layouts;
    anything else stays text.  Bad values become null.
    """
    changes = {}
    for name, kind in types.items():
        if name not in df.columns:
            continue
        text = f"CAST({quoted(name)} AS STRING)"
        c = F.expr(text)
        if kind == "float":
            changes[name] = C.clean_number(text)
        elif kind == "int":
            changes[name] = F.when(c.rlike(_INT_TEXT), F.trim(c).try_cast("long"))
        elif kind == "bool":
            changes[name] = (F.when(c == "True", F.lit(True))
                             .when(c == "False", F.lit(False))
                             .otherwise(F.lit(None).cast("boolean")))
        elif kind == "datetime":
            changes[name] = C.clean_timestamp(text)
        else:
            changes[name] = c
    return df.withColumns(changes) if changes else df


def drop_blank_keys(df: DataFrame, key: str, fallbacks: tuple[str, ...] = (),
                    out: str = "key") -> DataFrame:
    """Keep rows whose key, or the first non-blank fallback, is non-blank.

    The value used is stored in ``out``.  Whitespace and '0' are valid keys.
    """
    value = F.coalesce(C.blank_to_null(F.col(key)),
                       *[C.blank_to_null(F.col(k)) for k in fallbacks])
    return df.withColumn(out, value).filter(F.col(out).isNotNull())


def line_item_classes(type_col: Column) -> dict[str, Column]:
    """Package, service and product flags from free-text line item types."""
    t = F.lower(type_col)
    return {
        "is_package": F.coalesce(t.contains("package"), F.lit(False)),
        "is_service": F.coalesce(t.contains("service"), F.lit(False)),
        "is_product": F.coalesce(t.contains("product") | t.contains("retail"), F.lit(False)),
    }


def filter_line_items(df: DataFrame, kind: str, type_col: str = "line_item_type") -> DataFrame:
    """Keep the line items of one class: 'package', 'service' or 'product'.

    With no type column the package filter keeps nothing and the others keep everything.
    """
    if type_col not in df.columns:
        return df.where(F.lit(kind != "package"))
    return df.filter(line_item_classes(F.col(type_col))[f"is_{kind}"])


_TYPES = {"string": StringType(), "phone": StringType(), "timestamp": TimestampNTZType(),
          "boolean": BooleanType(), "double": DoubleType(), "long": LongType()}


def conform_column(df: DataFrame, name: str, kind: str) -> Column:
    """A column of the declared type, cleaning text where the export left it as text."""
    if name not in df.columns:
        return F.lit(None).cast(_TYPES[kind])
    current = dict(df.dtypes)[name]
    c = F.col(quoted(name))
    if current == "string" and kind != "string":
        return clean_as(quoted(name), kind).cast(_TYPES[kind])
    return c.cast(_TYPES[kind])


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; a null part is left out with its space."""
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat_ws(" ", first, last))
