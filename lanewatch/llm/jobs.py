"""Corpus jobs over the stored tables, each a function (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.byte_bpe import decode_documents, encode_documents
from lanewatch.llm.exact_dedup import exact_copies
from lanewatch.llm.line_dedup import without_repeated_lines
from lanewatch.llm.mixing import mix_sources
from lanewatch.llm.near_dedup import near_duplicates
from lanewatch.llm.packing import pack_documents
from lanewatch.llm.quality import MIN_TAIL, fit_quality, score_quality
from lanewatch.llm.ranked_search import rank_documents
from lanewatch.llm.scratch import Scratch
from lanewatch.llm.token_files import read_token_files, write_token_files
from lanewatch.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from lanewatch.llm.vector_search import nearest_vectors
from lanewatch.sources.tables import read_table


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of its group of equal texts."""
    return exact_copies(read_table(spark, tables_dir, "documents"), Scratch(spark, "exact_duplicates"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that share 85% of their five-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), Scratch(spark, "near_duplicates"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document already holds."""
    kept = without_repeated_lines(read_table(spark, tables_dir, "documents"), Scratch(spark, "repeated_lines"))
    return kept.drop("kept_text")


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place and checksum in the files of token ids, read back from them."""
    scratch = Scratch(spark, "token_files")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_table(spark, tables_dir, "documents"), path, f"{scratch.folder}/tokens", scratch)
    return read_token_files(files)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's slots in a mix of the sources that lifts the small ones from start to end."""
    return mix_sources(read_table(spark, tables_dir, "documents"), Scratch(spark, "source_mix"), repeat=True)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's byte-level BPE ids and the text decoded from them, as digests."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return decode_documents(encode_documents(read_table(spark, tables_dir, "documents"), path), path).drop("ids", "decoded")


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, and whether selection by quality keeps it."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).withColumn("kept", F.col("tail_probability") >= MIN_TAIL)


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), Scratch(spark, "nearest_neighbours"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the labels is held out from learning."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def ranked_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                          Scratch(spark, "ranked_matches"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens, and a checksum of their ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), path, Scratch(spark, "packed_sequences"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
