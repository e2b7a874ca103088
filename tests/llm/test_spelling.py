"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from lanewatch.llm import spelling
from lanewatch.llm.spelling import PositionIndex, document_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    rows = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (best if best and counts[best] >= 5 * n else None, n, len(near))

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return {w: (form, root(w), n, n_near, counts[form] if form else None) for w, (form, n, n_near) in rows.items()}


def found(result):
    rows = result.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("index_words", [8192, 7])
def test_variants_equal_a_comparison_of_all_pairs(spark, scratch, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    draw, counts = random.Random(6), Counter()
    stems = ["".join(draw.choices("abç", k=draw.randint(6, 11))) for _ in range(40)] + ["aaaaaa", "ababab", "banana"]
    for stem in stems:
        counts[stem] += draw.choice([5, 30, 200, 1000])
        for _ in range(4):  # made-up misspellings, also of misspellings
            at, kind = draw.randrange(len(stem)), draw.randrange(3)
            stem = stem[:at] + draw.choice("abç") * (kind > 0) + stem[at + (kind < 2):]
            counts[stem] += draw.choice([1, 4, 5, 6, 25, 40])
    words = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1)] * 9
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    result = found(spelling_variants(spark.createDataFrame(words, "word string, n int"), scratch))
    assert result == expected(kept)
    assert any(form and root != form for form, root, *_ in result.values())


def test_index_tells_the_three_edits_apart():
    index = PositionIndex(["stone", "stony", "tone", "stones", "store", "atone", "stonne"])
    replaced, less, more, same_start = index.one_edit_away("stone", 2)
    assert (replaced, less, more) == (0b0110010, 0b0000100, 0b1001000)
    assert same_start == 0b1011011


def test_words_are_runs_of_latin_letters(documents):
    docs = documents([(1, "Été D'OR naïve2x ÷×"), (2, None), (3, ""), (4, "日本 a"), (None, "b")])
    assert sorted((r.doc_id or 0, r.word) for r in document_words(docs).collect()) == sorted(
        [(1, "Été"), (1, "d"), (1, "or"), (1, "naïve"), (1, "x"), (1, "÷×"), (4, "a"), (0, "b")])


def test_no_words_and_rare_words_give_no_rows(spark, scratch):
    assert spelling_variants(spark.createDataFrame([], "word string"), scratch).count() == 0
    assert spelling_variants(spark.createDataFrame([("seldom",)] * 4, "word string"), scratch).count() == 0
