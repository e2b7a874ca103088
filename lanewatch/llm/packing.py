"""Packing documents into training sequences of a fixed number of tokens.

Every task packs the documents it reads as they come: a document goes to the
open sequence that it fills best.  A bitset keyed by free space finds it in one
step.  A fixed number of sequences stays open; to open another, the fullest is
closed.  The pieces of sequences left with room are then packed again by the same
rule, the longest first, so that many small tasks waste no more than a few large
ones.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.scratch import Scratch, small_batches
from lanewatch.llm.token_files import load_tokenizer
from lanewatch.operators.lookups import broadcast_if_small

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1024
END_ID = 1
# Sequences with more than this share of their room left (one in ...) are taken apart and packed again.
ROOM_SHARE = 64
# Pieces of them that one task packs.
REPACKED_TOGETHER = 100_000
_PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint")
_MOVES = "sequence_id bigint, offset bigint, to_sequence bigint, to_offset bigint"


class OpenSequences:
    """Online best fit over at most `most_open` sequences of `capacity` tokens."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.capacity, self.most_open, self.n_open = capacity, most_open, 0
        self.spaces = 0  # bit s is set while an open sequence has s tokens free
        self.with_space: defaultdict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        names = self.with_space[space]
        name = names.pop()
        if not names:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return name

    def place(self, length: int, name: int) -> tuple[int, int]:
        """The sequence and the offset for a piece of `length`; a sequence opened for it is called `name`."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            name = self._take(space)
        else:
            space = self.capacity
            if self.n_open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        left = space - length
        if left:
            self.with_space[left].append(name)
            self.spaces |= 1 << left
            self.n_open += 1
        return name, self.capacity - space


def pack_documents(docs: DataFrame, tokenizer_path: str, scratch: Scratch, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Encode `docs` (doc_id, text) and give every piece of a document its place in a sequence.

    Returns `doc_id, piece, start, length, ids, sequence_id, offset`.  `ids` are
    little-endian unsigned 32-bit integers, ended by `end_id`, so null and empty
    texts have one.  Only documents longer than `capacity` have several pieces.
    Repeated rows are packed each time, rows without a doc_id as they are; other
    columns are ignored.  The offsets within a sequence leave no gap.
    """
    end = struct.pack("<I", end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sequences = load_tokenizer(tokenizer_path), OpenSequences(capacity)
        name = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches):
            rows = []
            encoded = tokenizer.encode([text or "" for text in batch.column("text").to_pylist()])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part, *sequences.place(len(part) // 4, name)))
                    name += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    pieces = scratch.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, _PIECES))
    moves = broadcast_if_small(_repack_unfilled(pieces, scratch, capacity))
    return pieces.join(moves, ["sequence_id", "offset"], "left").select(
        "doc_id", "piece", "start", "length", "ids", F.coalesce("to_sequence", "sequence_id").alias("sequence_id"),
        F.coalesce("to_offset", "offset").alias("offset"))


def _repack_unfilled(pieces: DataFrame, scratch: Scratch, capacity: int) -> DataFrame:
    """`sequence_id, offset, to_sequence, to_offset`: new places for all pieces of sequences with room left."""
    place = F.struct("length", "sequence_id", "offset")
    unfilled = scratch.keep(pieces.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.collect_list(place).alias("pieces"))
                            .where(F.col("filled") < capacity - capacity // ROOM_SHARE).select(F.inline("pieces")))

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, name = OpenSequences(capacity, REPACKED_TOGETHER), -1 - (TaskContext.get().partitionId() << 40)
        for batch in batches:
            if batch.num_rows:
                placed = [sequences.place(length, name - i) for i, length in enumerate(batch.column("length").to_pylist())]
                name -= len(placed)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("sequence_id"), batch.column("offset"), *(pa.array(c, pa.int64()) for c in zip(*placed))],
                    names=["sequence_id", "offset", "to_sequence", "to_offset"])

    tasks = 1 + unfilled.count() // REPACKED_TOGETHER
    return scratch.keep(unfilled.coalesce(tasks).sortWithinPartitions(F.desc("length"), "sequence_id", "offset")
                        .mapInArrow(repack, _MOVES))
