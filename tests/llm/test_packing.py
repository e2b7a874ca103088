"""Packing into sequences: exact ids, no gaps, few sequences."""

import os
import random
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from lanewatch.llm.packing import OpenSequences, pack_documents

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_a_piece_goes_where_it_leaves_least_room():
    sequences = OpenSequences(capacity=10, most_open=2)
    assert sequences.place(6, 1) == (1, 0)
    assert sequences.place(7, 2) == (2, 0)
    assert sequences.place(3, 3) == (2, 7)  # fills the second exactly
    assert sequences.place(5, 4) == (4, 0)
    assert sequences.place(9, 5) == (5, 0)  # closes the first, which is the fullest
    assert sequences.place(4, 6) == (4, 5)
    assert sequences.place(1, 7) == (4, 9)  # both fit it exactly
    assert sequences.place(10, 8) == (8, 0)


def test_random_pieces_waste_little():
    draw = random.Random(3)
    lengths = [draw.randint(1, 4096) if draw.random() < 0.2 else draw.randint(1, 900) for _ in range(30_000)]
    sequences = OpenSequences()
    used = {sequences.place(length, name)[0] for name, length in enumerate(lengths)}
    assert len(used) <= 1.01 * sum(lengths) / 4096


def packed(result, capacity):
    """The ids of each document put together from its pieces, after a look at every sequence."""
    rows, by_sequence, by_document = result.collect(), defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.length == len(row.ids) // 4 and row.start == row.piece * capacity
        by_sequence[row.sequence_id].append((row.offset, row.length))
        by_document[row.doc_id].append((row.piece, row.ids))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return {doc_id: b"".join(ids for _, ids in sorted(pieces)) for doc_id, pieces in by_document.items()}, len(by_sequence)


@needs_tokenizers
def test_documents_come_back_whole_from_gapless_sequences(documents, scratch):
    path, draw = os.path.join(FOLDER, "word_bpe_49k.json"), random.Random(4)
    rows = [(i, "word " * draw.randint(0, 120)) for i in range(600)]
    rows += [(700, None), (701, ""), (702, "Some MORE words, <|endoftext|> here. " * 300), (703, "é" * 3000), (None, "no id")]
    docs = documents(rows).repartition(16)  # many small tasks leave many sequences with room
    found, n_sequences = packed(pack_documents(docs, path, scratch, capacity=256), 256)
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    for doc_id, text in rows:
        ids = model.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[doc_id] == struct.pack(f"<{len(ids)}I", *ids), doc_id
    assert n_sequences <= 1.03 * sum(map(len, found.values())) / 4 / 256 + 1


@needs_tokenizers
def test_repeated_documents_are_packed_each_time(documents, scratch):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    assert pack_documents(documents([(1, "a b"), (1, "a b"), (1, None)]), path, scratch).count() == 3
    assert pack_documents(documents([]), path, scratch).count() == 0
