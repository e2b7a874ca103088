"""Exact copies, near copies and repeated lines against brute force on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from lanewatch.llm import near_dedup
from lanewatch.llm.components import connected_components
from lanewatch.llm.exact_dedup import exact_copies
from lanewatch.llm.line_dedup import drop_repeated_lines, without_repeated_lines
from lanewatch.llm.near_dedup import near_duplicates
from lanewatch.llm.shingles import shingle_sets


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(n)]


def test_exact_copies_split_by_later_bytes(documents, scratch):
    long = "a" * 70_000
    texts = {1: long + "x", 2: long + "y", 3: long + "x", 4: "", 5: None, 6: "é", 7: "é", 8: "b" * 64,
             9: "b" * 64, 10: "b" * 65}
    found = {r.doc_id: r for r in exact_copies(documents(texts.items()), scratch).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        1: (3, 2, False), 3: (3, 2, True), 2: (2, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True),
        7: (7, 1, True), 8: (9, 2, False), 9: (9, 2, True), 10: (10, 1, True)}
    assert all(r.text_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest() for i, r in found.items())


def test_exact_copies_of_repeated_and_nameless_rows(documents, scratch):
    rows = exact_copies(documents([(1, "a"), (1, "a"), (None, "a"), (None, "b")]), scratch).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]


def test_empty_tables(documents, scratch):
    none = documents([])
    assert exact_copies(none, scratch).count() == 0
    assert near_duplicates(none, scratch).count() == 0
    assert without_repeated_lines(none, scratch).count() == 0


def test_shingles_are_five_words_between_ascii_white_space():
    sets = shingle_sets([b"", b" \t\n", b"A b c", b"a  B\x0bc", b"a b c d e f", b"A B C D E", "a b c d e".encode()])
    assert [len(s) for s in sets] == [0, 0, 1, 1, 2, 1, 1]
    assert sets[2] == sets[3] and sets[5][0] in sets[4] and sets[6] != sets[5]


def similarity(a, b):
    sets = []
    for text in (a, b):
        w = text.lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    union = len(sets[0] | sets[1])
    return 100 * len(sets[0] & sets[1]) >= 85 * union and union > 0


def brute_groups(texts):
    """Smallest id reachable over links between all pairs."""
    label = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and similarity(texts[a] or "", texts[b] or "")]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def near_versions():
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "One  TWO", 5: "one two three"}
    for family in range(12):
        base = words(family, 150)
        for version in range(6):
            text, rng = list(base), random.Random(100 * family + version)
            for _ in range(version):  # some versions fall below the threshold
                text[rng.randrange(len(text))] = "changed"
            texts[10 + 10 * family + version] = " ".join(text)
    return texts


def test_near_duplicates_equal_brute_force(documents, scratch):
    texts = near_versions()
    found = near_duplicates(documents(texts.items()), scratch).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id < 10} == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1}


def test_families_larger_than_a_cell_lose_no_link(documents, scratch, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 4)
    monkeypatch.setattr(near_dedup, "MAX_DEPTH", 2)
    base, texts = words(1, 120), {}
    for i in range(40):  # each version is close to its neighbours, the ends are far apart
        text = list(base)
        text[:i] = words(2, 40)[:i]
        texts[i] = " ".join(text)
    found = near_duplicates(documents(texts.items()), scratch).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_groups(texts)


@pytest.mark.parametrize("similarity", [0.85, 0.8])
def test_nodes_that_stay_large_lose_no_alike_pair(spark, scratch, monkeypatch, similarity):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 2)
    monkeypatch.setattr(near_dedup, "MAX_DEPTH", 1)
    marks = np.random.default_rng(8).integers(0, 256, (20, near_dedup.SKETCH_SIZE), dtype=np.uint8)
    rows = [(i, [7], bytearray(marks[i % 20].tobytes())) for i in range(40)]  # one root token for all, twenty pairs
    heads = spark.createDataFrame(rows, "doc_id bigint, roots array<int>, marks binary")
    links = near_dedup._candidate_links(heads, similarity, scratch).collect()
    assert {(max(r), min(r)) for r in links} == {(i + 20, i) for i in range(20)}


@pytest.mark.parametrize("pairs", [15, 40])
def test_large_nodes_lose_no_pair_that_is_barely_alike(spark, scratch, monkeypatch, pairs):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 2)
    rng = np.random.default_rng(9)
    marks = rng.integers(0, 256, (pairs, near_dedup.SKETCH_SIZE), dtype=np.uint8)
    others = marks.copy()
    for other in others:  # 37 of 128 marks differ; 39 may
        other[rng.choice(near_dedup.SKETCH_SIZE, 37, replace=False)] += 1
    rows = [(i, [7], bytearray(m.tobytes())) for i, m in enumerate([*marks, *others])]
    heads = spark.createDataFrame(rows, "doc_id bigint, roots array<int>, marks binary")
    links = near_dedup._candidate_links(heads, 0.85, scratch).collect()
    assert {(max(r), min(r)) for r in links} == {(i + pairs, i) for i in range(pairs)}


def test_comparisons_of_crowded_nodes_grow_with_their_documents(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 4)
    compared, map_groups = [], near_dedup.map_groups

    def counted(rows, *args):
        compared.append(rows.count())
        return map_groups(rows, *args)

    monkeypatch.setattr(near_dedup, "map_groups", counted)
    marks = np.random.default_rng(10).integers(0, 256, (76, near_dedup.SKETCH_SIZE), dtype=np.uint8)
    marks[75] = marks[40]
    # Ten tokens that all documents share but one each.
    rows = [(i, [-i if i == root else 7 for root in range(10)], bytearray(m.tobytes())) for i, m in enumerate(marks)]
    heads = spark.createDataFrame(rows, "doc_id bigint, roots array<int>, marks binary")
    links = near_dedup._candidate_links(heads, 0.85, scratch).collect()
    assert {(max(r), min(r)) for r in links} == {(75, 40)}
    assert sum(compared) < 2 * 10 * len(rows)


def test_components_of_a_path_a_star_and_loops(spark, scratch):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    random.Random(3).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), scratch).collect()
    assert {r.node: r.component for r in found} == {**{i: 1 for i in range(2, 31)}, **{i: 100 for i in range(101, 140)}}


def test_sketch_estimates_similarity():
    base = words(5, 600)
    other = base[:520] + words(6, 80)
    a, b = shingle_sets([" ".join(w).encode() for w in (base, other)])
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    high = [((s >> np.uint64(32)).astype(np.uint32)) for s in (a, b)]
    tokens = [[((h ^ flip) * factor).min() for flip, factor in zip(near_dedup._FLIPS, near_dedup._FACTORS)] for h in high]
    assert abs(np.mean(np.equal(*tokens)) - true) < 0.15


def test_repeated_lines_stay_in_the_first_document(documents, scratch):
    rows = [(3, "A shared line here\nown line of three"), (1, "  a SHARED line here\t\nshort\nshort"),
            (2, "short\na shared line here\na shared line here\nown line of two\n"), (4, None), (5, ""),
            (None, "a shared line here"), (6, "own line of two")]
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in
             without_repeated_lines(documents(rows), scratch, batches=3).collect()}
    assert found == {
        1: (3, 0, "  a SHARED line here\t\nshort\nshort"), 2: (5, 2, "short\nown line of two\n"),
        3: (2, 1, "own line of three"), 4: (1, 0, ""), 5: (1, 0, ""), None: (1, 0, "a shared line here"), 6: (1, 1, "")}


def test_runs_are_compacted_and_give_the_same_lines(documents, scratch):
    rng = random.Random(4)
    lines = [f"line number {i:04d}" for i in range(60)]
    rows = [(i, "\n".join(rng.sample(lines, 5))) for i in range(200)]
    results = [{r.doc_id: r.kept_sha256 for r in without_repeated_lines(documents(rows), scratch, batches=n).collect()}
               for n in (1, 11)]
    assert results[0] == results[1]


def test_dropping_lines_keeps_rows_and_columns(documents, scratch):
    docs = documents([(1, "a shared line here"), (2, "a shared line here\nown line of two"), (3, None)])
    found = drop_repeated_lines(docs, scratch)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == {1: "a shared line here", 2: "own line of two", 3: None}
