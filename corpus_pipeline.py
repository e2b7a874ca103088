"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns they came with; the last returns their tokens.  `run` writes
every stage's result to the shared folder and reads it back for the next.

Files are not read back in the order they were written, so the mix gives every
document its `mix_positions`, which its tokens keep: one row for each position,
sorted by it, is the mix.  Small sources come several times, so that the weights
hold to the end, but their documents are stored and encoded once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewatch.llm.byte_bpe import decode_documents, encode_documents
from lanewatch.llm.line_dedup import drop_repeated_lines
from lanewatch.llm.mixing import BLOCK_CHARS, mix_sources
from lanewatch.llm.near_dedup import near_duplicates
from lanewatch.llm.quality import fit_quality, select_quality
from lanewatch.llm.scratch import Scratch
from lanewatch.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is not likely to be of low quality."""
    return select_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each without the lines an earlier one holds; n_chars follows the text."""
    shorter = drop_repeated_lines(docs, Scratch(spark, "pipeline_lines"))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of texts that share 80% of their five-word shingles."""
    groups = near_duplicates(docs, Scratch(spark, "pipeline_near_copies"), threshold_percent=80)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their `mix_positions`, in whose order the sources hold their target weights throughout.

    Every row has positions of its own, also without a doc_id or beside an equal row.
    """
    names = [name for name in docs.columns if name != "mix_positions"]
    rows = docs.select(F.struct(*names).alias("row"), F.xxhash64(*names).alias("key"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("row.doc_id")))
    placed = mix_sources(docs.select("doc_id", "text", "source", F.xxhash64(*names).alias("key")),
                         Scratch(spark, "pipeline_mix"), repeat=True, carry=["key"])
    position = F.col("slot") * BLOCK_CHARS + F.col("place")
    in_pass = Window.partitionBy("key", "pass").orderBy(position)
    places = placed.withColumn("copy", F.row_number().over(in_pass)).groupBy("key", "copy").agg(
        F.sort_array(F.collect_list(position)).alias("mix_positions"))
    first = F.get("mix_positions", F.lit(0))
    return rows.join(places, ["key", "copy"], "left").repartitionByRange(first).sortWithinPartitions(first).select(
        *[F.col("row")[name].alias(name) for name in names], "mix_positions")


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """`doc_id, ids, n_tokens, mix_positions` and digests of the ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    carry = ["mix_positions"]
    # Kept in between, so that a task holds one tokenizer at a time.
    encoded = Scratch(spark, "pipeline_tokens").keep(encode_documents(docs, path, carry))
    return decode_documents(encoded, path, carry).drop("decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents under `tables_dir` through all stages."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir))
    return docs
