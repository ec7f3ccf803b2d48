"""Deal documents into shards of near-equal size, keeping equal texts together.

Groups go by size, largest first, to the shard with the least so far.  Only a
bounded number of groups can exceed a small share of a shard; these are placed
one by one.  The rest, however many, are first pooled by hash into a fixed
number of bundles, which then take their turn like groups.  The heap so sees
the same bounded list at any size of the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmforge.llm.words import free_name

# A group of more than 1/FINENESS of a shard is placed on its own.
FINENESS = 500
ROWS_A_BLOCK = 200_000


def place_groups(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Shard of each group: longest first, each to the least-loaded shard; ties by name and shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes, key=lambda g: (-g[1], g[0])):
        load, shard = heapq.heappop(heap)
        placed[name] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 16, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` and ``slot`` to every row, without the text.

    ``size`` is the UTF-8 length of the text plus 1, so empty texts weigh
    something.  ``slot`` counts the rows of a shard from 0 without gaps, in an
    order fixed by the data.  Equal texts share a shard; null and empty texts are
    equal.  A group larger than a fair shard still stays whole.  Repeated rows get
    slots of their own.  An empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    others = [c for c in docs.columns if c != text]
    taken = list(others)
    name = {}
    for c in ("size", "text_crc32", "shard", "slot", "group", "unit", "block", "before", "alone", "alone_shard", "pooled", "pooled_shard", "of_shard", "of_block"):
        name[c] = free_name(taken, c)
        taken.append(name[c])
    size, group, unit, block, before, shard, slot = (name[c] for c in ("size", "group", "unit", "block", "before", "shard", "slot"))
    # The digest stands for the text from here on: no text is shuffled.
    sized = docs.select(*others, (F.octet_length(content) + 1).cast("long").alias(size),
                        F.crc32(content.cast("binary")).alias(name["text_crc32"]), F.md5(content.cast("binary")).alias(group))
    groups = sized.groupBy(group).agg(F.sum(size).alias(size), F.count(F.lit(1)).alias("n"))
    total = sized.agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    bundles = shards * FINENESS
    limit = max(1, (total["bytes"] or 0) // bundles)
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64(group), F.lit(bundles)).cast("string"))
    units = groups.groupBy(F.when(F.col(size) > limit, F.col(group)).otherwise(bundle).alias(unit)).agg(F.sum(size).alias(size))
    # At most 2 * bundles rows: no more groups than that can exceed the limit.
    placed = place_groups([(r[unit], r[size]) for r in units.collect()], shards)
    spark = docs.sparkSession
    where = F.broadcast(spark.createDataFrame(list(placed.items()) or [("", 0)], f"`{unit}` string, `{shard}` int"))
    helpers = [name[c] for c in ("alone", "alone_shard", "pooled", "pooled_shard")]
    alone, alone_shard, pooled, pooled_shard = helpers
    dealt = (sized.join(where.toDF(alone, alone_shard), F.col(group) == F.col(alone), "left")
             .join(where.toDF(pooled, pooled_shard), bundle == F.col(pooled), "left")
             .withColumn(shard, F.coalesce(alone_shard, pooled_shard)).drop(*helpers))
    # Number the rows in blocks of bounded size, then shift each block by the rows before it.
    blocks = max(1, -(-(total["rows"] or 0) // ROWS_A_BLOCK))
    spread = F.pmod(F.xxhash64(F.col(order)), F.lit(blocks)).cast("int")
    dealt = dealt.withColumn(block, spread)
    starts = (dealt.groupBy(F.col(shard).alias(name["of_shard"]), F.col(block).alias(name["of_block"])).count()
              .withColumn(before, F.sum("count").over(Window.partitionBy(name["of_shard"]).orderBy(name["of_block"])) - F.col("count")).drop("count"))
    numbered = dealt.withColumn(slot, F.row_number().over(
        Window.partitionBy(shard, block).orderBy(F.col(order), F.col(group))) - 1)
    return (numbered.join(starts, (F.col(shard) == F.col(name["of_shard"])) & (F.col(block) == F.col(name["of_block"])))
            .select(*others, size, name["text_crc32"], shard, (F.col(slot) + F.col(before)).cast("long").alias(slot)))
