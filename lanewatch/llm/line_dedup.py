"""Removing lines that other documents already hold, against levelled sorted runs.

Documents arrive in batches of ascending doc_id.  Each batch's line hashes are
merged against the runs written so far: hashes found there belong to an earlier
document, the others form a new sorted run.  As soon as a level holds
`RUNS_PER_LEVEL` runs they are compacted into one run of the next level, so a
batch meets a number of runs that grows with the logarithm of the batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.scratch import Scratch, small_batches

MIN_LINE_CHARS = 10
BATCHES = 4
RUNS_PER_LEVEL = 3
_SPACE = b" \t\n\r\x0b\x0c"
_KEPT = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_text string, kept_sha256 string"


def line_hash(line: bytes) -> bytes | None:
    """128-bit hash of a line's key, or None for a key too short to count.

    The key is the line without white space at its ends, A-Z lower-cased.
    """
    key = line.strip(_SPACE).lower()
    if len(key) < MIN_LINE_CHARS or len(key) < 4 * MIN_LINE_CHARS and len(key.decode()) < MIN_LINE_CHARS:
        return None
    return xxhash.xxh3_128_digest(key)


def _document_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids, hashes = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            found = {line_hash(line) for line in text.encode().split(b"\n")} - {None}
            ids.extend([doc_id] * len(found))
            hashes.extend(found)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())],
                                         names=["doc_id", "line"])


class LineRuns:
    """Sorted runs of (line, owner): every line hash seen and the first document holding it."""

    def __init__(self, scratch: Scratch):
        self.scratch = scratch
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, run: DataFrame) -> DataFrame:
        return self.scratch.keep(run.repartition("line").sortWithinPartitions("line"))

    def merge(self, lines: DataFrame) -> DataFrame:
        """Take in the next batch (doc_id, line); return its repeated lines with their owners."""
        batch = lines.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        runs = [run for level in self.levels for run in level]
        if runs:
            seen = reduce(DataFrame.union, runs)
            batch = batch.join(seen, "line", "left")
        else:
            batch = batch.withColumn("owner", F.lit(None).cast("long"))
        batch = self.scratch.keep(batch)
        self._add(batch.where("owner is null").select("line", F.col("first").alias("owner")))
        return batch.select("line", F.coalesce("owner", "first").alias("owner"), "last").where("owner < last") \
            .select("line", "owner")

    def _add(self, run: DataFrame) -> None:
        self.levels[0].append(self._write(run))
        for depth, level in enumerate(self.levels):
            if len(level) < RUNS_PER_LEVEL:
                break
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._write(reduce(DataFrame.union, level)))
            level.clear()


def repeated_lines(docs: DataFrame, scratch: Scratch, batches: int = BATCHES) -> DataFrame:
    """`doc_id, drops`: hashes of the lines that each document loses to an earlier one."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    lines = scratch.keep(texts.where("doc_id is not null").mapInArrow(_document_hashes, "doc_id bigint, line binary"))
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    runs, drops = LineRuns(scratch), []
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        drops.append(batch.join(runs.merge(batch), "line").where("doc_id != owner").select("doc_id", "line"))
    return scratch.keep(reduce(DataFrame.union, drops).groupBy("doc_id").agg(F.collect_set("line").alias("drops")))


def _kept_lines(text: str | None, drops: list[bytes] | None) -> tuple[list[bytes], int]:
    """The lines that stay, and how many there were."""
    lines = (text or "").encode().split(b"\n")
    if drops is None or not len(drops):
        return lines, len(lines)
    gone = set(drops)
    return [line for line in lines if line_hash(line) not in gone], len(lines)


def without_repeated_lines(docs: DataFrame, scratch: Scratch, batches: int = BATCHES) -> DataFrame:
    """`doc_id, n_lines, n_dropped, kept_text, kept_sha256` for every row of `docs` (doc_id, text).

    A line whose key has ten characters or more and occurs in several documents
    stays only in the document with the smallest doc_id.  Lines repeated inside
    one document share its fate.  Null and empty texts are one empty line.
    Rows repeating a doc_id are one document; rows without one keep all their
    lines and take none from others.  Other columns are ignored.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, n_lines, n_kept = [], [], []
            for text, drops in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist()):
                kept, n = _kept_lines(text, drops)
                texts.append(b"\n".join(kept))
                n_lines.append(n)
                n_kept.append(len(kept))
            lines = pa.array(n_lines, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lines, pc.subtract(lines, pa.array(n_kept, pa.int64())),
                 pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept_text", "kept_sha256"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(repeated_lines(docs, scratch, batches), "doc_id", "left").mapInArrow(report, _KEPT)


def drop_repeated_lines(docs: DataFrame, scratch: Scratch, batches: int = BATCHES) -> DataFrame:
    """All rows and columns of `docs`, with the repeated lines gone from `text`."""
    names = docs.columns

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at = batch.schema.get_field_index("text")
            texts = [text if drops is None else b"\n".join(_kept_lines(text, drops)[0]).decode() for text, drops in
                     zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    drops = repeated_lines(docs, scratch, batches).select(F.col("doc_id").alias("_id"), F.col("drops").alias("_drops"))
    return docs.join(drops, docs["doc_id"] == drops["_id"], "left").select(
        *[docs[name] for name in names], drops["_drops"]).mapInArrow(shorten, docs.schema)
