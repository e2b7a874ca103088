"""Byte-level BPE, token files and source mixing: exact round trips and bounded deviation."""

import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewatch.llm import byte_bpe
from lanewatch.llm.mixing import cycle_shares, fair_cycle, mix_sources
from lanewatch.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
ODD = ["", " ", "  ", "a ", " a", "a  b", " \n a", "x" * 3000, "ab" * 1500, "it's  we'll don't", "é" * 50, "日本語 テキスト",
       "　x y", "\x1c a \x1d b", "a \x85b", "🙂🙂 🙂", "12 345\t6\r\n", "<|endoftext|> a"]


@pytest.fixture(scope="module")
def coders():
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    return byte_bpe.load(path), tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                                  special_tokens={})


@needs_tokenizers
def test_byte_bpe_equals_the_public_encoder(coders):
    own, public = coders

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.characters(exclude_categories=["Cs"])))
    def same(text):
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)
        assert own.decode(ids) == text.encode()

    for text in ODD:
        same.hypothesis.inner_test(text)
    same()


@needs_tokenizers
def test_a_batch_encodes_as_its_texts_alone(coders):
    own, public = coders
    texts = [*ODD, " ".join(ODD), *("wxyz"[:i % 5] * i + "né, don't." for i in range(90)), ODD[3] * 500]
    expected = [public.encode_ordinary(text) for text in texts]
    for _ in range(2):  # with and without remembered words
        assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode_all(texts)] == expected


def test_short_matches_merge_together_as_alone():
    draw = np.random.default_rng(1)
    ranks = {bytes([i]): i for i in range(256)}
    while len(ranks) < 700:  # made-up merges of known tokens
        left, right = draw.choice(list(ranks)[97:102] + list(ranks)[256:], 2)
        if 0 < len(left + right) < 9:
            ranks.setdefault(bytes(left + right), len(ranks))
    pieces = [bytes(draw.integers(97, 102, n).astype(np.uint8)) for n in range(2, 65) for _ in range(20)]
    together = byte_bpe.MergeTable(ranks).merge(pieces)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in together] == [byte_bpe.merge_bytes(p, ranks) for p in pieces]


def test_merges_take_the_leftmost_pair_of_lowest_rank():
    ranks = {bytes([i]): i for i in range(256)} | {b"aa": 256, b"ab": 257, b"aaa": 258}
    assert byte_bpe.merge_bytes(b"aaab", ranks) == [256, 257]
    assert byte_bpe.merge_bytes(b"aaa", ranks) == [258]
    assert byte_bpe.merge_bytes(b"z", ranks) == [ord("z")]


@needs_tokenizers
def test_documents_round_trip_through_ids(documents, coders):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    rows = [*enumerate(ODD), (100, None), (None, "a b")]
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(rows), path), path).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in found} == {i: t or "" for i, t in rows}


@needs_tokenizers
def test_token_files_hold_every_document_in_order(documents, scratch):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    rows = [*enumerate(ODD), (50, None), (40, "Some more Words here. " * 9000)]
    files = write_token_files(documents(rows), path, f"{scratch.folder}/tokens", scratch)
    model, start = Tokenizer.from_file(path), 0
    model.encode_special_tokens = True
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(files).collect()}
    for doc_id, text in sorted(rows):
        ids = model.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[doc_id] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))), doc_id
        start += len(ids)
    assert write_token_files(documents([]), path, f"{scratch.folder}/none", scratch).count() == 0


def test_token_file_reads_one_document_and_notices_damage(tmp_path):
    path = str(tmp_path / "one.tokens.zst")
    writer = TokenFileWriter(path)
    texts = [np.arange(n, dtype="<u4").tobytes() for n in (5, 0, 200_000, 70_000, 1)]
    for i, ids in enumerate(texts):
        writer.add(i * 3, ids)
    writer.close()
    file = TokenFile(path)
    assert file.doc_ids.tolist() == [0, 3, 6, 9, 12]
    assert [file.ids(i) for i in (3, 0, 2, 4, 1)] == [texts[i] for i in (3, 0, 2, 4, 1)]
    file.checksums = file.checksums + 1
    file._last = (-1, b"")
    with pytest.raises(ValueError, match="damaged"):
        file.ids(0)


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 2}, {str(i): (i + 1) ** 1.7 for i in range(23)},
                                     {None: 3, "x": 1e-9, "y": 1}])
def test_no_source_is_a_block_away_from_its_share(weights):
    shares = cycle_shares(weights)
    cycle, seen = fair_cycle(shares), Counter()
    for slot, source in enumerate(cycle, 1):
        seen[source] += 1
        assert all(abs(seen[s] - slot * shares[s] / len(cycle)) < 1 for s in shares)
    assert dict(seen) == shares


def test_mix_places_every_document_once_near_its_target(spark, scratch):
    rows = [(i, "x" * 99, "big" if i % 10 else "small") for i in range(4000)] + [(9000, None, None), (9001, "", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 as slot", "2 as block")
    mixed = sorted(mix_sources(docs, scratch, {"big": 3, "small": 1}, block_chars=1000).collect(),
                   key=lambda r: (r.slot, r.place))
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    seen = Counter()
    for n, row in enumerate(mixed[:1200], 1):  # the small source lasts for 400 of 1600 documents
        seen[row.source] += 1
        assert abs(seen["small"] - n / 4) < 25
    assert mix_sources(docs.limit(0), scratch).count() == 0


def test_repeated_passes_hold_the_weights_to_the_end(spark, scratch):
    rows = [(i, "x" * 99, "big" if i % 10 else "small") for i in range(4000)] + [(9000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(docs, scratch, {"big": 3, "small": 1}, block_chars=1000, repeat=True).collect()
    mixed.sort(key=lambda r: (r.slot, r.place))
    assert sorted(r.doc_id for r in mixed if r["pass"] == 0) == sorted(r[0] for r in rows)
    assert len({(r.doc_id, r["pass"]) for r in mixed}) == len(mixed)
    assert [r["pass"] for r in mixed if r.doc_id == 0] == [0, 1, 2]
    texts = [r.source for r in mixed if r.source]
    for end in range(100, len(texts), 100):
        # The source without text takes part of the weights, but no room.
        assert abs(texts[:end].count("small") - end / 4) < 25
