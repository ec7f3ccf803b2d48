"""Judge URLs by allow and block rules, and by link-graph trust where no rule fits.

Rules name a host and the start of a path, and hold for all subdomains.  Hosts
whose pages the rules allow are trusted seeds, hosts whose pages they block are
distrusted seeds.  Trust flows along links, as in a PageRank that restarts at the
trusted seeds.  Distrust flows against them: who links to blocked hosts becomes
suspect.  A host's own threshold decides: it is blocked once its share of all
distrust exceeds both its share of all trust and an even share among the hosts.

Everything is DataFrame expressions.  Links are summed per pair of hosts before
they meet the ranks, and ranks have one row per host, so a host with very many
pages or links only makes its side of a join longer, which Spark can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmforge.llm.storage import written
from crmforge.llm.words import free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# The host of a link in a page, with or without the scheme before it.
LINKED_HOST = r"""(?is)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'>\s]+)"""
DAMPING = 0.85
# Steps between writes, and the share of a seed's mass that may still be on its way at the end.
STEPS, LEFT_OVER = 4, 0.05


def url_host(url: str | Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without a ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source``, ``target`` and ``links`` for each pair of different hosts that the pages' links connect."""
    linked = F.array_distinct(F.regexp_extract_all(html, F.lit(LINKED_HOST), 1))
    links = pages.select(url_host(url).alias("source"), F.explode(linked).alias("to"))
    return count_links(links.select("source", F.translate("to", UPPER, LOWER).alias("target"), F.lit(1).cast("long").alias("links")))


def count_links(links: DataFrame) -> DataFrame:
    """One row per pair of different, known hosts."""
    known = (F.col("source") != "") & (F.col("target") != "") & (F.col("source") != F.col("target"))
    return links.where(known).groupBy("source", "target").agg(F.sum("links").alias("links"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``host`` and ``path`` of ``urls`` with ``rule`` and ``action`` of the longest rule that fits.

    Each host is looked up under itself and the domains above it, each path under
    the lengths that rules of those domains have.  So the match is an equality join,
    however many rules there are.  Of rules equally long the one with the longer
    host wins, and a block before an allow.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "action").where(
        F.col("rule_host").isNotNull() & F.col("rule_path").isNotNull() & F.col("action").isin("allow", "block"))
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    labels = rules.agg(F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(1))).first()[0]

    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.greatest(F.lit(1), F.size(parts) - labels + 1), F.size(parts)),
                        lambda i: F.concat_ws(".", F.slice(parts, i, F.size(parts))))
    urls = urls.select("host", "path").distinct()
    hosts = urls.select("host").distinct().select("host", F.explode(above).alias("rule_host")).join(lengths, "rule_host").select(
        "host", "rule_host", F.explode("lengths").alias("length"))
    fits = urls.join(hosts, "host").where(F.length("path") >= F.col("length")).select(
        "host", "path", "rule_host", F.expr("left(path, length)").alias("rule_path")).join(rules, ["rule_host", "rule_path"])
    rule = F.concat("rule_host", "rule_path")
    best = fits.groupBy("host", "path").agg(F.max_by(
        F.struct(rule.alias("rule"), "action"), F.struct(F.length(rule), F.length("rule_host"), F.col("action") == "block")).alias("best"))
    return urls.join(best, ["host", "path"], "left").select("host", "path", "best.rule", "best.action")


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after both have spread over the links.

    ``seeds`` holds the same columns: where each of the two starts and restarts.
    Mass at a host without a way on ends there.
    """
    ways = links.select("source", "target", "links", F.lit(True).alias("trusting")).union(
        links.select("target", "source", "links", F.lit(False)))
    total = ways.groupBy("source", "trusting").agg(F.sum("links").alias("total"))
    ways = written(ways.join(total, ["source", "trusting"]).select("source", "target", "trusting", (F.col("links") / F.col("total")).alias("share")), "ways")
    ranks = written(seeds, "ranks")
    start, left = ranks, 1.0
    while left > LEFT_OVER and not ways.isEmpty():
        for _ in range(STEPS):
            moved = ways.join(ranks.withColumnRenamed("host", "source"), "source").groupBy(F.col("target").alias("host")).agg(
                F.sum(F.when(F.col("trusting"), F.col("trust") * F.col("share")).otherwise(0.0) * damping).alias("trust"),
                F.sum(F.when(~F.col("trusting"), F.col("distrust") * F.col("share")).otherwise(0.0) * damping).alias("distrust"))
            ranks = moved.union(start.select("host", F.col("trust") * (1 - damping), F.col("distrust") * (1 - damping))).groupBy("host").agg(
                F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
            left *= damping
        ranks = written(ranks, "ranks")
    return ranks


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, url: str = "url") -> tuple[DataFrame, dict[str, str]]:
    """All rows of ``pages`` with the verdict on their URL, and the names of the new columns.

    ``host`` and ``path`` are parts of the URL, ``rule`` is the longest rule that fits
    (null if none does) and ``verdict`` is ``allow`` or ``block``: the rule's, else the
    host's.  A null URL, or one without ``://``, has an empty host and path and is
    allowed, as is a host that neither trust nor distrust reaches.  Repeated rows and
    other columns are kept; a name that the table already uses gets underscores.

    ``links`` has ``source``, ``target`` and ``links`` (see ``page_links``), ``rules``
    has ``host``, ``path`` and ``action`` (``allow`` or ``block``); rules with a null are skipped.
    """
    names: dict[str, str] = {}
    for c in ("host", "path", "rule", "verdict"):
        names[c] = free_name([*pages.columns, *names.values()], c)
    urls = pages.select(url_host(url).alias("host"), url_path(url).alias("path"))
    matched = written(match_rules(urls, rules), "matched")

    share = lambda action: F.sum(F.when(F.col("action") == action, 1.0).otherwise(0.0)) / F.count(F.lit(1))
    seeds = matched.where(F.col("host") != "").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    trust, distrust, hosts = seeds.agg(F.sum("trust"), F.sum("distrust"), F.count(F.lit(1))).first()
    seeds = seeds.select("host", F.col("trust") / (trust or 1.0), F.col("distrust") / (distrust or 1.0)).toDF("host", "trust", "distrust")
    ranks = propagate(count_links(links), seeds)
    trust, distrust = ranks.agg(F.sum("trust"), F.sum("distrust")).first()
    threshold = F.greatest(F.col("trust") / (trust or 1.0), F.lit(1 / max(1, hosts)))
    blocked = ranks.where(F.col("distrust") / (distrust or 1.0) > threshold).select("host", F.lit("block").alias("by_host"))
    judged = matched.join(blocked, "host", "left").select("host", "path", "rule", F.coalesce("action", "by_host", F.lit("allow")))
    split = pages.withColumns({names["host"]: url_host(url), names["path"]: url_path(url)})
    return split.join(judged.toDF(*names.values()), [names["host"], names["path"]], "left").select(*pages.columns, *names.values()), names
