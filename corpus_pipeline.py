"""From raw documents to token ids in five stages.

Each stage reads what the one before it wrote, so a lost executor or a failed
stage never repeats earlier work:

1. drop documents that fail the quality rules of their language and source;
2. remove boilerplate lines that recur across documents;
3. keep one document of each group of near duplicates;
4. drop documents that hold benchmark passages;
5. encode the texts as byte-pair token ids.

Stages 1 to 4 return the columns of the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmforge.llm import bpe, decontaminate, line_templates, near_duplicates, quality_rules
from crmforge.llm.queries import default_ranks
from crmforge.llm.storage import written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the limits of their language and source."""
    return quality_rules.keep_good_documents(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without recurring lines; ``n_chars`` follows the new text."""
    cleaned, names = line_templates.drop_recurring_lines(docs)
    n_chars = F.when(F.col(names["n_dropped"]) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word sequences."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the token ids of each text."""
    return bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), default_ranks()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last stage's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
