"""Token ids in seekable binary files.

A file is a run of independent zstandard frames, each holding up to 65,536 ids
as little-endian unsigned 32-bit integers, followed by two skippable frames:

- the document index: doc_ids (int64), then token counts (int64), compressed;
- the seek table of the public zstandard seekable format: for each frame its
  compressed size, its size and the low 32 bits of the XXH64 checksum of its
  content, then the number of frames, a descriptor byte and a magic number.

A reader finds the frames that hold a document from the end of the file and
decompresses only those.  Plain zstandard tools read the whole id stream.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from lanewatch.llm.scratch import Scratch, small_batches

END_ID = 2
FRAME_BYTES = 4 * 65_536
REMEMBERED_WORDS = 500_000
_SKIPPABLE, _INDEX, _SEEKABLE = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
_NO_ID = -2**63
_FILES = "path string, first_doc_id bigint, n_tokens bigint"
_DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


class WordTokenizer:
    """A tokenizers model that splits at white space and between letters and signs.

    Such a model encodes the stretches between white space apart, so each
    different one is encoded once and remembered.  It lower-cases itself, so
    lower-casing A-Z first changes nothing.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}

    def _letters(self, word: bytes) -> bytes:
        """Ids of a word of a-z only: the model's own merges, without normalising and splitting."""
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = _packed([token.id for token in self.model.tokenize(word.decode())])
        return ids

    def _learn(self, new: set[bytes]) -> None:
        others = []
        for word in new:
            if word.isalpha():
                self._letters(word)
            elif word[-1:] in (b".", b",") and word[:-1].isalpha():
                self.words[word] = self._letters(word[:-1]) + self._letters(word[-1:])
            else:
                others.append(word)
        encoded = self.tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False)
        self.words.update((word, _packed(ids.ids)) for word, ids in zip(others, encoded))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        split = [text.encode().lower().split() for text in texts]
        new = set().union(*split).difference(self.words)
        self._learn(new)
        ids = [b"".join(map(self.words.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > 100:
                del self.words[word]
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a model file, kept for the life of a Python worker."""
    return WordTokenizer(path)


class TokenFileWriter:
    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path, compression=None)
        self.pending, self.frames, self.doc_ids, self.counts = bytearray(), [], [], []
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(_NO_ID if doc_id is None else doc_id)
        self.counts.append(len(ids) // 4)
        self.pending += ids
        while len(self.pending) >= FRAME_BYTES:
            self._frame(bytes(self.pending[:FRAME_BYTES]))
            del self.pending[:FRAME_BYTES]

    def _frame(self, content: bytes) -> None:
        packed = self.packer.compress(content)
        self.out.write(packed)
        self.frames.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.pending:
            self._frame(bytes(self.pending))
        index = self.packer.compress(np.array([self.doc_ids, self.counts], "<i8").tobytes())
        self.out.write(struct.pack("<II", _INDEX, len(index)) + index)
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        self.frames.append((len(index) + 8, 0, 0))
        table += struct.pack("<III", *self.frames[-1]) + struct.pack("<IBI", len(self.frames), 0x80, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        n_frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"no seek table at the end of {uri}")
        table = np.frombuffer(self.file.read_at(12 * n_frames, size - 9 - 12 * n_frames), "<u4").reshape(-1, 3)
        self.checksums = table[:-1, 2]
        self.packed_at = np.concatenate(([0], np.cumsum(table[:, 0], dtype=np.int64)))
        self.content_at = np.concatenate(([0], np.cumsum(table[:-1, 1], dtype=np.int64)))
        index = self.file.read_at(int(table[-1, 0]) - 8, int(self.packed_at[-2]) + 8)
        self.doc_ids, self.counts = np.frombuffer(_unpack(index), "<i8").reshape(2, -1)
        self.starts = np.concatenate(([0], np.cumsum(self.counts)))
        self._last = (-1, b"")

    def _frame(self, i: int) -> bytes:
        if self._last[0] != i:
            start, end = self.packed_at[i:i + 2].tolist()
            content = _unpack(self.file.read_at(end - start, start))
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.checksums[i]:
                raise ValueError(f"frame {i} is damaged")
            self._last = (i, content)
        return self._last[1]

    def ids(self, position: int) -> bytes:
        """The ids of the document at `position`, from the frames that hold them."""
        start, end = (4 * self.starts[position:position + 2]).tolist()
        first, last = np.searchsorted(self.content_at, [start, end - 1], side="right") - 1
        parts = [self._frame(i)[max(0, start - int(self.content_at[i])):end - int(self.content_at[i])]
                 for i in range(first, last + 1)]
        return b"".join(parts)


def _unpack(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, scratch: Scratch,
                      end_id: int = END_ID) -> DataFrame:
    """Encode `docs` (doc_id, text) into files of ascending doc_ids; return `path, first_doc_id, n_tokens`.

    `end_id` follows every document, so null and empty texts have one id.
    Repeated rows are written each time.  Rows without a doc_id come first and
    read back without one.  Other columns are ignored.  A task that is run again
    writes a new file; only files of the returned list count.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, uri, writer = load_tokenizer(tokenizer_path), f"{folder}/{uuid.uuid4().hex}.tokens.zst", None
        for batch in small_batches(batches):
            writer = writer or TokenFileWriter(uri)
            encoded = tokenizer.encode([text or "" for text in batch.column("text").to_pylist()])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                writer.add(doc_id, ids + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([uri]), pa.array([writer.doc_ids[0]], pa.int64()), pa.array([sum(writer.counts)], pa.int64())],
                names=["path", "first_doc_id", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return scratch.keep(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, _FILES))


def read_token_files(files: DataFrame) -> DataFrame:
    """`doc_id, start, n_tokens, ids_crc32` for every document of the listed files, read back.

    `start` counts the ids of all documents before it, over all files in order.
    """
    earlier = Window.orderBy("first_doc_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path)
                crcs = [zlib.crc32(file.ids(i)) for i in range(len(file.doc_ids))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, mask=file.doc_ids == _NO_ID), pa.array(file.starts[:-1] + offset),
                     pa.array(file.counts), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # The list of files is small, so without a number Spark would read them all in one task.
    return files.repartition(max(1, files.count()), "path").mapInArrow(read, _DOCUMENTS)
