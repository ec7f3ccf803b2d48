"""Drop boilerplate lines: templates that recur across documents.

Lines go down a tree of fixed depth: first by their number of tokens, then by
their leading tokens, where a token with a digit counts as variable.  A leaf
holds any number of templates.  Each line is one itself; further ones keep the
tokens that are common at their place in the leaf, at rising degrees of common,
and make the others variable fields.  Lines only share such a template if they
agree in at least half of the tokens after the leading ones.  Lines that fit a
template seen in enough documents are dropped: two for a passage of 45 words, ten
for a line of four, and far more for a single word, which recurs by chance.

Lines of copied documents recur too, but aren't boilerplate.  So only documents
with some text of their own count as evidence for a template, and where fewer than
ten documents are to suffice, only those that are mostly their own.

Everything is DataFrame code.  Whole lines are only handled for leaves that many
documents share; the rest is decided on hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmforge.llm.storage import written
from crmforge.llm.words import free_name

VARIABLE = "<*>"
# Two texts with less than this share of their own have 80 % in common: near duplicates.
LEAST_OWN = 1 / 9
FEW_DOCUMENTS = 10


def _count(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character), F.lit("")))


def _masked(line: Column) -> Column:
    # A match starts where a token does, so long tokens are read once.
    return F.regexp_replace(line, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", VARIABLE)


def _needed(line: Column) -> Column:
    """How many documents make a line boilerplate; falls with its length in words.

    Twelve bytes count as a word at least, for scripts that put no spaces.
    """
    margins = F.octet_length(line) - F.octet_length(F.trim(line))
    words = F.greatest(_count(line, " ") - margins + 1, F.octet_length(line) / 12)
    return F.greatest(F.ceil(160 / (words * words)), F.floor(20 / F.sqrt(words)), F.lit(2)).cast("int")


def _generalised(lines: DataFrame, depth: int) -> DataFrame:
    """``leaf``, ``own`` and ``template`` of the templates with variable fields that each line fits."""
    variants = lines.groupBy("leaf", "own").agg(F.any_value("masked").alias("masked"), F.count(F.lit(1)).alias("n"))
    tokens = variants.select("leaf", "own", "n", F.posexplode(F.split("masked", " ")).alias("at", "token")).where(F.col("at") >= depth)
    times = tokens.groupBy("leaf", "at", "token").agg(F.floor(F.log2(F.sum("n"))).alias("common"))
    places = tokens.join(times, ["leaf", "at", "token"]).groupBy("leaf", "own").agg(
        F.array_sort(F.collect_list(F.struct("at", "token", "common"))).alias("places"))
    degrees = places.select("leaf", "own", "places", F.explode(F.array_distinct("places.common")).alias("degree"))
    fixed = F.filter("places", lambda p: p["common"] >= F.col("degree"))
    return (degrees.where((2 * F.size(fixed) >= F.size("places")) & (F.size(fixed) < F.size("places")))
            .select("leaf", "own", F.xxhash64("leaf", F.transform(fixed, lambda p: F.struct(p["at"], p["token"]))).alias("template")))


def line_templates(lines: DataFrame, depth: int = 3) -> DataFrame:
    """``doc`` and ``place`` of each line that fits a template of many documents.

    ``lines`` has ``doc``, ``place``, ``line`` and ``length``, the characters of all
    lines of the document.  Blank lines fit none.
    """
    # Tokens are what single spaces part.  Counting spaces spares splitting every line.
    spaces = _count(F.col("line"), " ")
    path = F.xxhash64(spaces, _masked(F.substring_index("line", " ", depth)))
    pathed = lines.where(F.trim("line") != "").withColumn("leaf", path)
    leaves = (pathed.select("leaf", "doc", F.xxhash64("line").alias("hash"), _needed(F.col("line")).alias("needed"))
              .groupBy("leaf", "doc").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.min("needed").alias("needed"))
              .groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), (F.min("low") != F.max("high")).alias("mixed"), F.min("needed").alias("needed"))
              .where(F.col("n") >= F.col("needed")).select("leaf", "mixed"))
    # Only lines of shared leaves are masked as a whole.
    masked = _masked(F.col("line"))
    shared = written(pathed.join(leaves, "leaf").select(
        "doc", "place", F.length("line").alias("size"), "length", _needed(F.col("line")).alias("needed"), "leaf", "mixed",
        masked.alias("masked"), F.xxhash64(masked).alias("own")), "lines")

    line = ["doc", "place", "size", "length"]
    general = shared.where("mixed").select(*line, "needed", "leaf", "own").join(_generalised(shared.where("mixed"), depth), ["leaf", "own"])
    fitting = written(shared.select(*line, "needed", F.col("own").alias("template")).union(general.select(*line, "needed", "template")), "fitting")
    holders = fitting.groupBy("template", "doc").agg(F.max("needed").alias("needed"))
    recurring = (holders.groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed"))
                 .where(F.col("n") >= F.col("needed")).select("template"))
    found = written(fitting.join(recurring, "template"), "recurring")
    own = 1 - F.sum("size") / F.any_value("length")
    evidence = found.select(*line).distinct().groupBy("doc").agg(own.alias("own")).where(F.col("own") > LEAST_OWN)
    proven = (found.groupBy("template", "doc").agg(F.max("needed").alias("needed")).join(evidence, "doc").groupBy("template")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("own") >= 0.5).alias("n_differing"), F.max("needed").alias("needed"))
              .where((F.col("n_differing") >= F.col("needed")) | (F.col("n") >= F.greatest("needed", F.lit(FEW_DOCUMENTS)))).select("template"))
    return found.join(proven, "template").select("doc", "place").distinct()


def drop_recurring_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", **settings) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with boilerplate lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A document of which nothing would be left has no text that boilerplate could
    surround; it stays whole, for document deduplication to judge.  All others lose
    every such line, however little is left.  No row is dropped.  Null texts stay
    null and empty ones empty, with no lines; repeated rows are treated alike.  The
    second result maps the two new columns to their names, which get underscores if
    taken.
    """
    names = {}
    for c in ("n_lines", "n_dropped"):
        names[c] = free_name([*docs.columns, *names.values()], c)
    mark, places, of = (free_name(docs.columns, c) for c in ("row_mark", "places", "of_doc"))
    # The same id may come with several texts, and places belong to a text.
    marked = docs.withColumn(mark, F.xxhash64(F.col(key), F.col(text)))
    # The length is taken before the lines are spread out, once a document.
    whole = marked.select(F.col(mark).alias("doc"), (F.length(F.col(text)) - _count(F.col(text), "\n")).alias("length"), F.col(text).alias("text"))
    lines = whole.select("doc", "length", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    found = line_templates(lines, **settings).groupBy(F.col("doc").alias(of)).agg(F.collect_set("place").alias(places))
    joined = marked.join(found, F.col(mark) == F.col(of), "left")
    rows = F.split(F.col(text), "\n")
    left = F.array_join(F.filter(rows, lambda line, at: ~F.array_contains(places, at)), "\n")
    short = F.when(F.col(places).isNotNull(), left)
    kept_name = free_name([*docs.columns, mark, places], "left_text")
    joined = joined.withColumn(kept_name, short)
    drops = F.col(kept_name).isNotNull() & (F.trim(F.replace(F.col(kept_name), F.lit("\n"), F.lit(" "))) != "")
    shown = [F.when(drops, F.col(kept_name)).otherwise(F.col(text)).alias(c) if c == text else F.col(c) for c in docs.columns]
    n_lines = F.when(F.length(F.col(text)) > 0, _count(F.col(text), "\n") + 1).otherwise(0).cast("long")
    n_dropped = F.when(drops, F.size(places)).otherwise(0).cast("long")
    return joined.select(*shown, n_lines.alias(names["n_lines"]), n_dropped.alias(names["n_dropped"])), names
