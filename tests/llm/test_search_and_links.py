"""Ranked search, hard negatives and URL filters against plain restatements, on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmforge.llm import hard_negatives, ranked_search, url_filters

TERM = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_ranking(docs, query, k):
    """Scores of all documents, the slow way."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, words = len(counts), sum(x[2] for x in counts)
    scores = []
    for i, c, length in counts:
        norm, score = 10 + 90 * length * n // words, 0
        for t in set(TERM.findall((query or "").translate(LOWER))) & set(c):
            holding = sum(t in other for _, other, _ in counts)
            score += math.floor(1000 * math.log((2 * n + 2) / (2 * holding + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
        if score > 0:
            scores.append((-score, i is None, i))
    return [(rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]


def test_ranked_search_equals_scoring_everything(spark, monkeypatch):
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices("abcdefghijklmnop", [2**-k for k in range(16)], k=rng.randint(1, 40)))) for i in range(300)]
    docs += [(400 + i, "same text É o") for i in range(40)] + [(900, None), (901, ""), (902, "  !?"), (None, "o p É"), (5, "o p"), (950, "p " * 30000)]
    asked = [("a", "A o n"), ("b", "É? same"), ("c", None), ("d", "unknown"), (None, "p-p k"), ("a", "A o n"), ("e", "a b c d e f g h")]
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    for known_queries in (4096, 3):
        monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", known_queries)
        # Further columns have the names that the operator uses itself.
        table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).withColumn("ID", F.lit(1)).repartition(3)
        got = ranked_search.search_documents(table, spark.createDataFrame(asked, "item_id string, text string"), k=7).collect()
        want = Counter((item, *row) for item, query in asked for row in plain_ranking(docs, query, 7))
        assert Counter(tuple(r) for r in got) == want
    nothing = table.limit(0)
    assert ranked_search.search_documents(nothing, spark.createDataFrame(asked, "item_id string, text string")).count() == 0
    assert ranked_search.search_documents(table, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_lists_are_read_only_as_far_as_needed():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = int(rng.integers(1, 60))
        lists = []
        for _ in range(int(rng.integers(1, 6))):
            held = rng.permutation(n)[:int(rng.integers(1, n + 1))]
            lists.append((held, np.sort(rng.integers(1, 9, len(held)))[::-1]))
        scores = np.zeros(n, dtype=np.int64)
        for held, gain in lists:
            scores[held] += gain
        bar = max(1, np.sort(scores)[-3]) if n >= 3 else 1
        at, score = ranked_search.rank_lists(lists, n, 3)
        assert sorted(zip(at.tolist(), score.tolist(), strict=True)) == [(i, s) for i, s in enumerate(scores.tolist()) if s >= bar]


def plain_negatives(rows, anchors, positives=5, negatives=3):
    whole = [(i, lab, [math.floor(256 * x) for x in v]) for i, lab, v in rows
             if i is not None and lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out = []
    for i, lab, v in whole:
        if i in anchors:
            scored = sorted((-dot(v, w), j, other) for j, other, w in whole if j != i)
            for p, pos, _ in [x for x in scored if x[2] == lab][:positives]:
                fit = [(j, -s) for s, j, other in scored if other != lab and 50 * -p <= 100 * -s <= 95 * -p][:negatives]
                out += [(i, pos, rank + 1, j, -p, s) for rank, (j, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("size", [0.5, 1e5])
def test_hard_negatives_equal_all_products(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 16)
    rng = random.Random(8)
    rows = [(i, rng.randint(0, 2), [rng.gauss(0.2, 0.5) * size for _ in range(6)]) for i in range(90)]
    rows += [(100 + i, i % 2, rows[0][2]) for i in range(30)]  # one vector many times
    rows += [(200, None, rows[0][2]), (201, 1, None), (202, 1, [0.1, None]), (203, 1, [float("nan")]), (204, 0, [float("inf")]),
             (None, 0, rows[0][2]), (205, 1, []), (206, 2, rows[1][2][:3]), (7, 1, rows[3][2])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x")).withColumn("Anchor", F.lit(0)).repartition(3)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, set(range(0, 210, 10)))
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_scores_share_wide_numbers():
    rng = np.random.default_rng(2)
    for low, high, fields in ((-3, 3, 5), (-300, 200, 2), (-10**8, 10**8, 1)):
        packing = hard_negatives.Packing.of(8, low, high)
        assert packing.fields >= fields
        a, b = rng.integers(low, high + 1, (5, 8)), rng.integers(low, high + 1, (17, 8))
        assert (packing.scores(a, b) == a @ b.T).all()
    with pytest.raises(ValueError, match="64 bits"):
        hard_negatives.Packing.of(8, -10**10, 0)


# Made-up hosts.
RULES = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("WWW.shop.com", "/en/", "allow"), ("org", "/x", "block"), (None, "/", "block")]


def test_longest_rule_wins_and_links_decide_the_rest(spark):
    urls = ["http://a.com/", "http://a.com", "https://m.Shop.com/en/1?q", "http://www.shop.com/en/#t", "http://bad.org/x1", "http://bad.org/y",
            "http://friend.net/y", "http://quiet.net/", "http://good.net/p", "no url", None, "http://xcom/", "http:///p", "http://bad.org/y"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string").withColumn("Host", F.lit("kept"))
    # friend.net links to the blocked host; the trusted one links to good.net.
    links = spark.createDataFrame([("friend.net", "bad.org", 3), ("a.com", "good.net", 1), ("good.net", "bad.org", 1), (None, "bad.org", 1)],
                                  "source string, target string, links long")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    judged, names = url_filters.judge_urls(pages, links, rules)
    got = {r["page_id"]: tuple(r[n] for n in names.values()) for r in judged.collect()}
    assert names["host"] == "host_" and len(got) == len(urls) and judged.columns[:4] == pages.columns
    assert [got[i][2:] for i in range(6)] == [("com/", "allow"), (None, "allow"), ("shop.com/en/", "block"), ("www.shop.com/en/", "allow"),
                                              ("org/x", "block"), (None, "block")]
    assert [got[i][3] for i in range(6, 13)] == ["block", "allow", "allow", "allow", "allow", "allow", "allow"]
    assert got[9][:2] == got[10][:2] == ("", "") and got[12][:2] == ("", "/p") and got[2][:2] == ("m.shop.com", "/en/1")
    assert url_filters.judge_urls(pages.limit(0), links.limit(0), rules.limit(0))[0].count() == 0


def test_ranks_equal_repeated_multiplication(spark):
    rng = random.Random(4)
    links = {(rng.choice("abcdefg"), rng.choice("abcdefg")): rng.randint(1, 5) for _ in range(20)}
    links = {k: n for k, n in links.items() if k[0] != k[1]}
    seeds = {"a": (1.0, 0.0), "b": (0.0, 0.4), "c": (0.0, 0.6)}
    flow = np.zeros((2, 7, 7))
    for (s, t), n in links.items():
        flow[0, ord(s) - 97, ord(t) - 97] = flow[1, ord(t) - 97, ord(s) - 97] = n
    flow /= np.maximum(flow.sum(axis=2, keepdims=True), 1)
    start = np.array([[seeds.get(h, (0, 0))[k] for h in "abcdefg"] for k in (0, 1)], dtype=float)
    want = start.copy()
    for _ in range(20):
        want = 0.15 * start + 0.85 * np.einsum("ki,kij->kj", want, flow)
    got = url_filters.propagate(spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, links long"),
                                spark.createDataFrame([(h, *v) for h, v in seeds.items()], "host string, trust double, distrust double")).collect()
    for r in got:
        assert np.allclose([r["trust"], r["distrust"]], want[:, ord(r["host"]) - 97])


def test_links_of_pages(spark):
    html = """<A class=x href="https://Other.example/p">a</A> <a href='//third.example'>b</a> <a href=/own>c</a>
              <a href="https://other.example/q">d</a> <a href="http://own.example/">e</a> <img src="https://img.example/x">"""
    pages = spark.createDataFrame([("http://own.example/", html), (None, html), ("http://own.example/", None)], "url string, html string")
    assert sorted(map(tuple, url_filters.page_links(pages).collect())) == [("own.example", "other.example", 2), ("own.example", "third.example", 1)]
