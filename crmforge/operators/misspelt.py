"""Find client records of one person when the name is misspelt and no contact agrees.

Pairs of clients are compared field by field.  How much each outcome counts is
learned from the data: how often it occurs by chance comes from random pairs, how
often it occurs between records of one person from expectation-maximisation over
the candidate pairs.  Both only need the number of pairs per combination of
outcomes, a table whose size doesn't depend on the number of clients.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmforge.sinks.writers import keep_table

NAMES = ["first_name", "last_name"]
DETAILS = ["date_of_birth", "external_id", "address_line1", "zip", "city"]
FIELDS = [*NAMES, *DETAILS]
# Outcomes of a name: different, two slips, one slip, equal.  Of a detail: different, equal.
LEVELS = {**dict.fromkeys(NAMES, 4), **dict.fromkeys(DETAILS, 2)}
MISSING = -1
# A key that more clients share says too little, so their pairs must agree in a detail too.
SHARED_BY = 30
RANDOM_PARTNERS = 8
STEPS = 50


def _comparable(clients: DataFrame) -> DataFrame:
    """Names and details as they are compared: in lower case, without outer spaces, blanks as null."""
    plain = lambda c: F.nullif(F.lower(F.trim(F.col(c).cast("string"))), F.lit(""))
    return clients.select(F.col("source_id").alias("id"), *(plain(c).alias(c) for c in FIELDS)).filter("id IS NOT NULL").distinct()


def _letters(name: str) -> Column:
    """A name's letters in order, which swapped letters don't change."""
    return F.array_join(F.array_sort(F.split(name, "")), "")


def _outcome(field: str, one: Column, two: Column) -> Column:
    if field in NAMES:
        swapped = F.array_sort(F.split(one, "")) == F.array_sort(F.split(two, ""))
        slips = F.levenshtein(one, two, 2)
        level = F.when(one == two, 3).when((slips == 1) | swapped, 2).when(slips == 2, 1).otherwise(0)
    else:
        level = (one == two).cast("int")
    return F.when(one.isNull() | two.isNull(), MISSING).otherwise(level).alias(field)


def _compared(pairs: DataFrame) -> DataFrame:
    return pairs.select("one.id", F.col("two.id").alias("other"), *(_outcome(c, F.col(f"one.{c}"), F.col(f"two.{c}")) for c in FIELDS))


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Pairs that share a key: most of one name and all letters of the other, or one name's start and a detail.

    Where more than ``SHARED_BY`` clients share a key, only those of them meet who also
    share a detail, so common names don't give a pair for every two of their holders.
    """
    start = lambda c: F.substring(c, 1, 2)
    keys = [F.array(start("first_name"), _letters("last_name")), F.array(start("last_name"), _letters("first_name")),
            *(F.array(start(name), F.col(c)) for c in ("date_of_birth", "address_line1") for name in NAMES)]
    tagged = F.array(*(F.when(~F.exists(k, lambda v: v.isNull()), F.concat(F.array(F.lit(str(i))), k)) for i, k in enumerate(keys)))
    held = keep_table(people.select(F.struct("*").alias("who"), F.explode(F.array_compact(tagged)).alias("key")), "name_keys")
    sizes = held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    sized = held.join(sizes, "key")
    details = F.array_compact(F.array(*(F.when(F.col(f"who.{c}").isNotNull(), F.array(F.lit(c), F.col(f"who.{c}"))) for c in DETAILS if c != "city")))
    met = sized.filter(F.col("n") <= SHARED_BY).select("key", "who").unionByName(
        sized.filter(F.col("n") > SHARED_BY).select("who", "key", F.explode(details).alias("detail")).select(F.concat("key", "detail").alias("key"), "who"))
    one, two = met.withColumnRenamed("who", "one"), met.withColumnRenamed("who", "two")
    return _compared(one.join(two, "key").filter("one.id < two.id")).distinct()


def random_pairs(people: DataFrame, clients: int) -> DataFrame:
    """Each client with up to ``RANDOM_PARTNERS`` others that a hash puts into the same small group."""
    group = F.pmod(F.xxhash64("id"), F.lit(max(1, clients // (4 * RANDOM_PARTNERS))))
    near = Window.partitionBy("group").orderBy(F.xxhash64(F.lit("order"), "id"), "id").rowsBetween(1, RANDOM_PARTNERS)
    drawn = people.select(F.struct("*").alias("one"), group.alias("group"), "id").withColumn("others", F.collect_list("one").over(near))
    return _compared(drawn.select("one", F.explode("others").alias("two")))


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of outcomes and their numbers of pairs."""
    rows = pairs.groupBy(*FIELDS).count().orderBy(*FIELDS).collect()
    return np.array([r[:-1] for r in rows], dtype=int).reshape(-1, len(FIELDS)), np.array([r[-1] for r in rows], dtype=float)


def _shares(outcomes: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Per field, the share of each outcome among the pairs where both sides have a value."""
    out = []
    for k, field in enumerate(FIELDS):
        seen = outcomes[:, k] != MISSING
        n = np.bincount(outcomes[seen, k], weight[seen], LEVELS[field]) + 0.5
        out.append(n / n.sum())
    return out


def learn_weights(outcomes: np.ndarray, pairs: np.ndarray, by_chance: list[np.ndarray], all_pairs: float) -> tuple[list[np.ndarray], float]:
    """Log weight of each outcome, and the log odds that any two clients are one person."""
    same = [np.linspace(0.05, 1, LEVELS[f]) / np.linspace(0.05, 1, LEVELS[f]).sum() for f in FIELDS]
    matches = max(1.0, pairs.sum() / 2)
    for _ in range(STEPS):
        weights = [np.log(s / c) for s, c in zip(same, by_chance, strict=True)]
        odds = np.log(matches / max(1.0, all_pairs - matches))
        total = odds + sum(np.where(outcomes[:, k] == MISSING, 0, w[outcomes[:, k]]) for k, w in enumerate(weights))
        belief = pairs / (1 + np.exp(-total))
        same, matches = _shares(outcomes, belief), max(belief.sum(), 0.5)
    return weights, float(odds)


def match_misspelt_clients(clients: DataFrame) -> DataFrame:
    """Pairs of clients judged to be one person, each pair once, with a probability above 0.5.

    ``clients`` are resolved clients.  Emails and phones aren't compared: clients who
    share one are found by ``people.find_duplicate_clients``.  A missing value counts
    neither for nor against a pair.
    """
    people = keep_table(_comparable(clients), "people")
    number = people.count()
    pairs = keep_table(candidate_pairs(people), "pairs")
    outcomes, counts = _patterns(pairs)
    weights, odds = learn_weights(outcomes, counts, _shares(*_patterns(random_pairs(people, number))), number * (number - 1) / 2)
    total = F.lit(odds)
    for field, weight in zip(FIELDS, weights, strict=True):
        total += F.coalesce(F.get(F.array(*(F.lit(float(w)) for w in weight)), F.col(field)), F.lit(0.0))
    return pairs.select(F.col("id").alias("client_source_id"), F.col("other").alias("other_source_id"),
                        (1 / (1 + F.exp(-total))).alias("probability")).filter("probability > 0.5")
