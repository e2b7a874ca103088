"""Ranked lexical search against scores worked out item by item."""

import math
import random
import re
from collections import Counter

import pytest

from lanewatch.llm import ranked_search
from lanewatch.llm.ranked_search import rank_documents, term_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(docs, items, top):
    docs = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, total = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    best = {}
    for item in {item for item, _ in items}:
        wanted = set().union(*(terms(text) for i, text in items if i == item))
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                   for t in wanted if (df := sum(t in c for _, c in docs))}
        scored = [(sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * c.total() * n_docs // total)))
                       for t, w in weights.items() if t in c), doc_id) for doc_id, c in docs]
        ranked = sorted((-score, -2**63 if doc_id is None else doc_id) for score, doc_id in scored if score > 0)[:top]
        if ranked:
            best[item] = [(None if i == -2**63 else i, -s) for s, i in ranked]
    return best


def found(result):
    best = {}
    for row in sorted(result.collect(), key=lambda r: r.rank):
        best.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row.rank == len(best[row.item_id])
    return best


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame([(*row, 1, "x") for row in rows],
                                              "item_id bigint, text string, doc_id int, term string")


@pytest.mark.parametrize("listed", [200_000, 0])
def test_ranks_equal_scores_worked_out_one_by_one(documents, items, scratch, monkeypatch, listed):
    monkeypatch.setattr(ranked_search, "LISTED_TERMS", listed)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 3)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 50)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(80)] + ["Ünder", "naïve", "日本語", "İx", "7", "a_b", "x\u0085y", "x y"]
    text = lambda n: " ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(draw.randint(0, 60)).replace(" ", draw.choice(" \n-"))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "..."), (None, "w3 w50 W50"), (5, docs[5][1]), (1003, "w70 " * 30_000),
             (1004, docs[7][1]), (1005, docs[7][1])]
    asked = [(i, text(12)) for i in range(9)] + [(20, None), (21, "--"), (22, "unheard"), (23, "w60"), (23, "W61"), (24, "日本語 İX")]
    assert found(rank_documents(documents(docs), items(asked), scratch, top=7)) == expected(docs, asked, 7)


def test_no_documents_or_no_items_give_no_rows(documents, items, scratch):
    assert rank_documents(documents([]), items([(1, "a b")]), scratch).count() == 0
    assert rank_documents(documents([(1, None)]), items([(1, "a b")]), scratch).count() == 0
    assert rank_documents(documents([(1, "a b")]), items([]), scratch).count() == 0


def test_terms_of_a_long_text_are_counted_across_stretches():
    text = "Ab-c " * 500_000
    assert term_counts(text) == {b"ab": 500_000, b"c": 500_000}
