"""Corpus jobs on whole tables against plain loops over the same rows."""

import hashlib
import os
from collections import defaultdict

import pytest

from lanewatch.llm import jobs

SPACES = " \t\n\v\f\r"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(request, spark, data_dir):
    tables = os.path.join(data_dir, request.param)
    return tables, {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(spark, corpus):
    tables, documents = corpus
    groups = defaultdict(list)
    for doc_id, text in documents.items():
        groups[text].append(doc_id)
    expected = {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), sha256(t)) for i, t in documents.items()}
    found = jobs.exact_duplicates(spark, tables).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected


def test_repeated_lines(spark, corpus):
    tables, documents = corpus
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    key = lambda line: line.strip(SPACES).translate(lower)
    holders = defaultdict(set)
    for doc_id, text in documents.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    stays = lambda i, line: len(key(line)) < 10 or min(holders[key(line)]) == i
    expected = {}
    for doc_id, text in documents.items():
        lines = text.split("\n")
        kept = [line for line in lines if stays(doc_id, line)]
        expected[doc_id] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    found = jobs.repeated_lines(spark, tables).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in found} == expected
