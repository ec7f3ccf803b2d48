"""Suggest check rules for exports that have none yet, from what holds for all their rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from crmforge.functions.headers import quoted
from crmforge.sources.exports import value_columns
from crmforge.spec import Rule

MOST_VALUES = 20
# Rows that one task compares in memory, and the share of rows with frequent values up to which a field deals them out.
TASK_ROWS = 200_000
MOST_FREQUENT_SHARE = 0.05
COLUMNS = "table string, field string, rule string, detail array<string>"


def value_rules(rows: DataFrame) -> list[tuple[str, str, list[str]]]:
    """Fields that are never null, and the values of fields that have few."""
    names = rows.columns
    held = rows.agg(*(F.count_if(F.col(quoted(c)).isNull()).alias(f"null{i}") for i, c in enumerate(names)),
                    *(F.approx_count_distinct(quoted(c)).alias(f"about{i}") for i, c in enumerate(names))).first()
    found = [(c, "required", []) for i, c in enumerate(names) if not held[f"null{i}"]]
    # The estimate is never twice as high for so few values, so only clearly longer lists are passed over.
    few = [c for i, c in enumerate(names) if 1 <= held[f"about{i}"] <= 2 * MOST_VALUES]
    if few:
        cells = F.inline(F.array(*(F.struct(F.lit(c).alias("field"), F.col(quoted(c)).alias("value")) for c in few)))
        listed = rows.select(cells).filter("value IS NOT NULL").distinct().groupBy("field").agg(F.sort_array(F.collect_list("value")).alias("listed"))
        found += [(r["field"], "allowed_values", r["listed"]) for r in listed.filter(F.size("listed") <= MOST_VALUES).collect()]
    return found


def least_causes(field: int, shared: Iterable[int], fields: int, causes: Iterable[int] = (0,)) -> set[int]:
    """Smallest sets of fields that may determine ``field``.

    Sets are bit masks.  Each of ``shared`` is a set of fields in which a group of rows
    agrees, while every other field differs somewhere in the group.  So no part of the
    set determines a field outside it.  ``causes`` are those found from earlier groups.
    """
    causes = set(causes)
    for agreed in sorted(shared, key=int.bit_count, reverse=True):
        if agreed >> field & 1:
            continue
        refuted = {c for c in causes if c & ~agreed == 0}
        causes -= refuted
        wider = {c | 1 << b for c in refuted for b in range(fields) if b != field and not agreed >> b & 1}
        causes |= {w for w in wider if not any(c & ~w == 0 for c in causes) and not any(v != w and v & ~w == 0 for v in wider)}
    return causes


def _narrowed(causes: list[set[int]], shared: Iterable[int]) -> list[set[int]]:
    return [least_causes(f, shared, len(causes), found) for f, found in enumerate(causes)]


def _agreements(codes: DataFrame, sets: Iterable[int]) -> set[int]:
    """For rows that agree in one of the ``sets``: the fields in which all of them agree."""
    member = lambda i: F.col("set").bitwiseAND(F.lit(1 << i)) != 0
    tagged = codes.withColumn("set", F.explode(F.array(*(F.lit(s).cast("long") for s in sorted(sets)))))
    key = F.array(*(F.when(member(i), F.col(c)) for i, c in enumerate(codes.columns)))
    same = [F.when(F.min(c) == F.max(c), 1 << i).otherwise(0).cast("long") for i, c in enumerate(codes.columns)]
    groups = tagged.groupBy("set", key.alias("key")).agg(sum(same[1:], same[0]).alias("agreed"))
    return {r["agreed"] for r in groups.select("agreed").distinct().collect()}


def neighbours_agree(codes: list[np.ndarray], sets: Iterable[int]) -> set[int]:
    """Rows sorted by each of the ``sets``: the fields in which neighbours with equal values there agree."""
    found = set()
    for fields in sets:
        key = np.zeros(len(codes[0]), np.uint64)
        for i, code in enumerate(codes):
            if fields >> i & 1:
                key = key * np.uint64(0x9E3779B97F4A7C15) + code
        order = np.argsort(key)
        at = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        one, two = order[at], order[at + 1]
        agreed = np.zeros(len(at), np.int64)
        for i, code in enumerate(codes):
            agreed |= (code[one] == code[two]).astype(np.int64) << i
        found.update(np.unique(agreed).tolist())
    return found


def _search(causes: list[set[int]], settled: int, together: int):
    """Look for neighbours that speak against ``causes``, until all that is left holds in a task's rows.

    Rows that agree in the field ``together`` are all in one task, so each set is tried with
    it; 0 stands for rows in any order.  Sets with a ``settled`` field hold already.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, seen, held, rows = causes, set(), [], 0

        def look():
            nonlocal left
            codes = [np.concatenate(parts) for parts in zip(*held)]
            tried = set()
            while True:
                sets = set()
                for found in left:
                    wide = {c | together for c in found if not c & settled}
                    sets |= {w for w in wide if not any(v != w and v & ~w == 0 for v in wide)}
                if not sets - tried:
                    return
                new = neighbours_agree(codes, sets - tried) - seen
                tried |= sets
                seen.update(new)
                left = _narrowed(left, new)

        for batch in batches:
            held.append([c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns])
            rows += batch.num_rows
            if not together and rows >= TASK_ROWS:
                look()
                held, rows = [], 0
        if rows:
            look()
        yield pa.RecordBatch.from_arrays([pa.array(sorted(seen), pa.int64())], names=["agreed"])

    return searched


def _frequent_values(codes: DataFrame, rows: int) -> tuple[dict[str, list[int]], dict[str, float]]:
    """Per field the values that too many rows share for one task, and the share of rows that have one."""
    if rows <= TASK_ROWS:
        return {c: [] for c in codes.columns}, dict.fromkeys(codes.columns, 0.0)
    items = codes.freqItems(codes.columns, max(1e-4, TASK_ROWS / 2 / rows)).first()
    frequent = {c: list(items[f"{c}_freqItems"]) for c in codes.columns}
    # Rare values can be among them, so the frequent ones are counted.
    cells = F.inline(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in codes.columns)))
    listed = codes.sparkSession.createDataFrame([(c, v) for c, found in frequent.items() for v in found], "field string, value long")
    counted = codes.select(cells).join(F.broadcast(listed), ["field", "value"]).groupBy("field", "value").count().filter(F.col("count") > TASK_ROWS / 2).collect()
    return ({c: [r["value"] for r in counted if r["field"] == c] for c in codes.columns},
            {c: sum(r["count"] for r in counted if r["field"] == c) / rows for c in codes.columns})


def dependency_rules(rows: DataFrame) -> list[tuple[str, str, list[str]]]:
    """Each field with every smallest set of other fields that determines it.

    Rows that agree in a field meet in one task, which settles all sets with that field at
    once.  So the rows are dealt out once per such field, however many sets there are.
    Values that very many rows share are left out there; their rows, and sets of fields
    that have few values, are grouped by each set that nothing seen so far speaks against.
    """
    names = rows.columns
    codes = rows.select(*(F.xxhash64(quoted(c)).alias(f"c{i}") for i, c in enumerate(names)))
    count = codes.count()
    frequent, share = _frequent_values(codes, count)
    spread = {i for i, c in enumerate(codes.columns) if share[c] <= MOST_FREQUENT_SHARE}
    search = lambda df, *how: {r["agreed"] for r in df.mapInArrow(_search(causes, *how), "agreed long").distinct().collect()}
    causes: list[set[int]] = [{0} for _ in names]
    causes = _narrowed(causes, search(codes, 0, 0))
    settled, tried = [], set()
    while True:
        sets = set().union(*causes)
        unsettled = [s for s in sets if not any(s >> i & 1 for i in settled)]
        held = {i: sum(s >> i & 1 for s in unsettled) for i in spread.difference(settled)}
        field = max(held, key=lambda i: (held[i], -i), default=None)
        if field is not None and held[field]:
            dealt = codes.filter(~F.col(f"c{field}").isin(frequent[f"c{field}"])).repartition(count // TASK_ROWS + 1, f"c{field}")
            found = search(dealt, sum(1 << i for i in settled), 1 << field)
            settled.append(field)
        elif sets - tried:
            found, by_field = set(), defaultdict(set)
            for s in sets - tried:
                by_field[next((i for i in settled if s >> i & 1), None)].add(s)
            for i, some in by_field.items():
                if i is None:
                    found |= _agreements(codes, some)
                elif frequent[f"c{i}"]:
                    found |= _agreements(codes.filter(F.col(f"c{i}").isin(frequent[f"c{i}"])), some)
            tried |= sets
        else:
            break
        causes = _narrowed(causes, found)
    return [(names[f], "depends_on", sorted(n for i, n in enumerate(names) if c >> i & 1)) for f, found in enumerate(causes) for c in found]


def suggest_check_rules(exports: dict[str, DataFrame]) -> DataFrame:
    """Every required field, short value list and dependency that holds for all rows of its table.

    Null equals null in dependencies.  An empty table gives no rules.
    """
    def found(item: tuple[str, DataFrame]) -> list[tuple]:
        table, df = item
        rows = df.select(*(quoted(c) for c in value_columns(df)))
        if rows.isEmpty():
            return []
        return [(table, *rule) for rule in value_rules(rows) + dependency_rules(rows)]

    with ThreadPoolExecutor(max_workers=4) as pool:
        rules = [rule for part in pool.map(found, exports.items()) for rule in part]
    return next(iter(exports.values())).sparkSession.createDataFrame(rules, COLUMNS)


def as_check_rules(suggested: Iterable[Row]) -> dict[str, tuple[Rule, ...]]:
    """The suggestions as rules for ``validate_table``, by table; it has no kind for dependencies."""
    required, allowed = {}, {}
    for r in suggested:
        if r["rule"] == "required":
            required[r["table"], r["field"]] = True
        elif r["rule"] == "allowed_values":
            allowed[r["table"], r["field"]] = tuple(r["detail"])
    out: dict[str, tuple[Rule, ...]] = {}
    for table, field in sorted({*required, *allowed}):
        rule = Rule(field, required=(table, field) in required, allowed_values=allowed.get((table, field)))
        out[table] = (*out.get(table, ()), rule)
    return out
