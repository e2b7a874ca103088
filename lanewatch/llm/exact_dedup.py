"""Exact copies of documents by distributed most-significant-first radix partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.scratch import Scratch

FIRST_DIGIT = 64
DIGIT_GROWTH = 64


def exact_copies(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """`doc_id, keep_id, group_size, kept, text_sha256` for every row of `docs` (doc_id, text).

    Documents are split by length, then by successive stretches of bytes
    (64, 4,096, 262,144, ...), until a document is alone in its group or its
    group has no bytes left; the members of such a group are equal byte for
    byte, without comparing digests.  A null text counts as empty.  The largest
    doc_id of a group stays.  A repeated row counts each time and is marked like
    its twin; a null doc_id is never the one that stays unless the whole
    group has none, and then its rows are kept.  Other columns are ignored.

    Only one row per distinct stretch and input partition is shuffled to form
    the groups, however many copies there are; the texts cross the network once.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                       F.octet_length(text).cast("long").alias("group"), text.cast("binary").alias("rest"))
    width, settled = FIRST_DIGIT, []
    while True:
        keyed = rows.withColumn("digit", F.substring("rest", 1, width))
        groups = scratch.keep(keyed.groupBy("group", "digit").agg(
            F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")).where("group_size > 1")
            .withColumn("next_group", F.monotonically_increasing_id()))
        alone, ended = F.col("group_size").isNull(), F.octet_length("rest") <= width
        # A sort-merge join at any size: adaptive execution splits its hot groups.
        split = scratch.keep(keyed.join(groups.hint("merge"), ["group", "digit"], "left").select(
            "doc_id", "text_sha256", F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("next_group").alias("group"),
            F.when(~(alone | ended), F.substring("rest", width + 1, 2**31 - 1)).alias("rest")))
        settled.append(split.where("rest is null"))
        rows = split.where("rest is not null").select("doc_id", "text_sha256", "group", "rest")
        if rows.isEmpty():
            break
        width *= DIGIT_GROWTH
    result = settled[0]
    for part in settled[1:]:
        result = result.union(part)
    return result.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
