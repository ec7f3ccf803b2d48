"""Jobs of ``(spark, folder)`` that apply the operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmforge.llm import bpe, chat, decontaminate, language_model, line_templates, near_duplicates, quality_rules, ranked_search, shards, suffix_repeats, warc

RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_ranks() -> bytes:
    """Byte-pair ranks from the tokenizer folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format turns, read them back, and digest what each conversation says and what is under the loss."""
    return chat.digest_conversations(chat.format_turns(turns))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = default_ranks()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, ranks).drop("text").select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"))
    return bpe.decode_tokens(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and whether it stands for the group."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that recur across documents."""
    cleaned, names = line_templates.drop_recurring_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", names["n_lines"], names["n_dropped"], "text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    kept = suffix_repeats.drop_repeated_bytes(_table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    dealt = shards.shard_documents(_table(spark, folder, "documents").select("doc_id", "text"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read every capture back through the index."""
    pages = _table(spark, folder, "pages")
    archives = warc.write_archives(pages, date="2024-01-01T00:00:00Z")
    return warc.read_captures(archives, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    marked, names = decontaminate.mark_benchmark_text(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"), slack=1)
    return marked.select("doc_id", names["n_words"], F.size(names["hits"]).cast("long").alias("n_hit"), F.size(names["items"]).cast("long").alias("n_items"),
                         F.sha2(F.array_join(names["items"], ",").cast("binary"), 256).alias("items_sha256"),
                         (F.size(names["hits"]) > 0).alias("contaminated"), F.size(names["near_items"]).cast("long").alias("n_near_items"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model trained on four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = language_model.score_documents(_table(spark, folder, "documents"), held_out)
    return scored.withColumnRenamed("id", "doc_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules and the verdict on every document."""
    judged, names = quality_rules.judge_documents(_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *(names[c] for c in (*quality_rules.COUNTS, "base_failed", "kept")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = ranked_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
