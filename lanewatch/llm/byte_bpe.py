"""Byte-level BPE encoding and decoding by a table of merge ranks.

Within one match of the split pattern, a segment tree over the byte positions
keeps the leftmost pair of lowest rank at its root.  A merge changes the pairs
of the live neighbours only: three leaves and the nodes above them.  Encoding
n bytes takes n log n steps, also for a match of a million bytes.

Short matches, which are nearly all, are merged many at once: their trees are the
rows of one array, and each step makes the next merge of every row.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.scratch import small_batches

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Most encoded words a Python worker remembers; more are encoded afresh.
REMEMBERED_WORDS = 300_000
# Matches of up to so many bytes are merged together, at most so many at once.
SHORT_BYTES, MERGED_TOGETHER = 64, 8192
_NO_PAIR = 1 << 62

_ENCODED = "doc_id bigint, ids binary, n_tokens bigint"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and numbers."""
    ranks = {}
    with open(path, "rb") as lines:
        for line in lines:
            if line.strip():
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
    return ranks


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match: merge the leftmost pair of lowest rank until none is left."""
    n = len(piece)
    if n == 1:
        return [ranks[piece]]
    find = ranks.get
    size = 1 << (n - 2).bit_length()
    end = list(range(1, n + 2))  # where the part starting at a position ends
    before = list(range(-1, n))  # start of the part before it
    # A leaf holds rank * size + position, so the smallest is the leftmost of lowest rank.
    tree = [_NO_PAIR] * (2 * size)
    for i in range(n - 1):
        rank = find(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while (low := tree[1]) != _NO_PAIR:
        start = low & (size - 1)
        gone = end[start]
        stop = end[start] = end[gone]
        before[stop] = start
        for position in (gone, start, before[start]):
            if position < 0 or position >= size:
                continue
            value = _NO_PAIR
            if position != gone and (middle := end[position]) < n:
                rank = find(piece[position:end[middle]])
                if rank is not None:
                    value = rank * size + position
            node = size + position
            if tree[node] == value:
                continue
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class MergeTable:
    """Ranks of all pairs of tokens that make up a token, for looking up many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.n_tokens = 1 + max(ranks.values())
        self.byte_ids = np.array([ranks.get(bytes([b]), 0) for b in range(256)])
        pairs = sorted((left * self.n_tokens + right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                       if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None)
        self.keys, self.ranks = np.array([*pairs, (_NO_PAIR, _NO_PAIR)], np.int64).T.copy()

    def leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, size: int) -> np.ndarray:
        """Leaf values (rank * size + position) of pairs of token ids; an id below 0 makes no pair."""
        keys = left * self.n_tokens + right
        at = np.searchsorted(self.keys, keys)
        return np.where((self.keys[at] == keys) & (right >= 0), self.ranks[at] * size + position, _NO_PAIR)

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Packed token ids of every piece (two bytes or more): merge_bytes for all of them at once."""
        size = 1 << (max(map(len, pieces)) - 1).bit_length()
        lengths = np.array([len(piece) for piece in pieces])
        n, columns = len(pieces), np.arange(size)
        letters = np.frombuffer(b"".join(piece.ljust(size, b"\0") for piece in pieces), np.uint8).reshape(n, size)
        # One more column stands for what lies behind the end and before the start.
        ids = np.full((n, size + 1), -1)
        ids[:, :size] = np.where(columns < lengths[:, None], self.byte_ids[letters], -1)
        end = np.tile(np.minimum(np.arange(1, size + 2), size), (n, 1))
        before = np.tile(np.arange(-1, size), (n, 1))
        before[:, 0] = size
        tree = np.full((n, 2 * size), _NO_PAIR)
        tree[:, size:] = self.leaves(ids[:, :size], ids[:, 1:], columns, size)
        tree[:, size:][ids[:, :size] < 0] = _NO_PAIR
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
        while len(rows):
            low = tree[rows, 1]
            start = low & (size - 1)
            gone = end[rows, start]
            stop = end[rows, gone]
            earlier = before[rows, start]
            end[rows, start], before[rows, stop] = stop, start
            ids[rows, start], ids[rows, gone] = low // size, -1
            first, merged, last = ids[rows, earlier], ids[rows, start], ids[rows, stop]
            tree[rows, size + gone] = _NO_PAIR
            tree[rows, size + start] = self.leaves(merged, last, start, size)
            changed = [gone, start]
            some = np.flatnonzero(earlier < size)
            tree[rows[some], size + earlier[some]] = self.leaves(first[some], merged[some], earlier[some], size)
            changed.append(np.where(earlier < size, earlier, start))
            for position in changed:
                node = size + position
                while node[0] > 1:
                    node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] != _NO_PAIR]

        left = ids[:, :size] >= 0
        packed, cuts = ids[:, :size][left].astype("<u4").tobytes(), [0, *(4 * np.cumsum(left.sum(axis=1))).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.table = ranks, MergeTable(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.matches: dict[str, bytes] = {}
        self.long_matches: set[str] = set()  # forgotten after each batch
        # Of a word behind a single space; None if its match may hold more than the word.
        self.words: dict[str, bytes | None] = {}

    def _learn_matches(self, matches: Iterable[str]) -> None:
        # Pieces of like length together: the longest sets the width of their trees.
        short = defaultdict(list)
        for match in set(matches).difference(self.matches):
            piece = match.encode()
            whole = self.ranks.get(piece)
            if whole is None and len(piece) <= SHORT_BYTES:
                short[(len(piece) - 1).bit_length()].append((match, piece))
            else:
                ids = merge_bytes(piece, self.ranks) if whole is None else [whole]
                self.matches[match] = struct.pack(f"<{len(ids)}I", *ids)
                if len(match) > 100:
                    self.long_matches.add(match)
        for group in short.values():
            for part in batched(group, MERGED_TOGETHER):
                names, pieces = zip(*part)
                self.matches.update(zip(names, self.table.merge(pieces)))

    def _split_word(self, word: str) -> Sequence[str] | None:
        """The matches of a word behind a space, or None if they may reach beyond it."""
        if word.isalpha():
            return (" " + word,)
        if word[-1:] in (",", ".") and word[:-1].isalpha():
            return " " + word[:-1], word[-1]
        return self.split(" " + word) if word and not word[0].isspace() and not word[-1].isspace() else None

    def _learn_words(self, words: set[str]) -> None:
        split = [(word, self._split_word(word)) for word in words]
        self._learn_matches(chain.from_iterable(matches for _, matches in split if matches))
        known = self.matches
        for word, matches in split:
            self.words[word] = matches and (known[matches[0]] if len(matches) == 1 else b"".join([known[m] for m in matches]))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers.

        A single space between two other characters always begins a match, so
        the words behind such spaces are encoded apart and remembered.
        """
        for known in (self.matches, self.words):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
        split = [text.split(" ") for text in texts]
        new = set().union(*(words[1:] for words in split)).difference(self.words)
        self._learn_words(new)
        begins, rests = [], []
        for text, (first, *words) in zip(texts, split):
            ids = list(map(self.words.__getitem__, words))
            apart = first and not first[-1].isspace() and None not in ids
            begins.append(self.split(first if apart else text))
            rests.append(b"".join(ids) if apart else b"")
        self._learn_matches(chain.from_iterable(begins))
        encoded = [b"".join(map(self.matches.__getitem__, begin)) + rest for begin, rest in zip(begins, rests)]
        for word in new:
            if len(word) > 100:
                del self.words[word]
        for match in self.long_matches:
            del self.matches[match]
        self.long_matches.clear()
        return encoded

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(ranks_path: str) -> ByteBpe:
    """The encoder of a rank file, kept for the life of a Python worker."""
    return ByteBpe(read_ranks(ranks_path))


def _carried(docs: DataFrame, carry: Sequence[str]) -> str:
    return "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in carry)


def encode_documents(docs: DataFrame, ranks_path: str, carry: Sequence[str] = ()) -> DataFrame:
    """`doc_id, ids, n_tokens` and the columns `carry` for every row of `docs` (doc_id, text).

    `ids` are little-endian unsigned 32-bit integers.  Null and empty texts have
    no ids.  Repeated rows and null doc_ids are encoded as they are.  Other
    columns are ignored.  `ranks_path` must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in small_batches(batches):
            ids = bpe.encode_all([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 *[batch.column(name) for name in carry]], names=["doc_id", "ids", "n_tokens", *carry])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carry).mapInArrow(
        encode, _ENCODED + _carried(docs, carry))


def decode_documents(encoded: DataFrame, ranks_path: str, carry: Sequence[str] = ()) -> DataFrame:
    """The rows of `encoded` (doc_id, ids, n_tokens, `carry`) with also `ids_sha256`, `decoded` and `decoded_sha256`.

    `decoded` are bytes: exactly those that were encoded.
    """
    names = ["doc_id", "ids", "n_tokens", "ids_sha256", "decoded", "decoded_sha256", *carry]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in small_batches(batches):
            ids = batch.column("ids").to_pylist()
            texts = [bpe.decode(i) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), batch.column("n_tokens"),
                 pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()), pa.array(texts, pa.binary()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                 *[batch.column(name) for name in carry]], names=names)

    return encoded.mapInArrow(
        decode, "doc_id bigint, ids binary, n_tokens bigint, ids_sha256 string, decoded binary, decoded_sha256 string"
        + _carried(encoded, carry))
