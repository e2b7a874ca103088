"""Text quality by ordinal regression on graded ratings.

A cumulative-link model shares one vector of weights between all grades: with
score s = w.x, P(grade <= k) = sigmoid(threshold_k - s), and the thresholds are
ordered.  It yields an expected grade and the tail probability P(grade >= k)
that selection uses.  The features are hashed byte trigrams, so any language and
script works and a document of any length has the same number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 4_096
# Rated documents the model is fitted on, at most; chosen by a hash of the doc_id.
FIT_ROWS = 8_000
# Selection drops a document only when good quality is unlikely.
MIN_TAIL = 0.3
_RATED = "doc_id bigint, quality int, features binary"
_SCORED = "doc_id bigint, expected_grade double, tail_probability double"


def text_features(text: str) -> np.ndarray:
    """Square roots of the shares of the text's byte trigrams in each hash bucket."""
    raw = np.frombuffer(b"\n" + text.encode() + b"\n", np.uint8).astype(np.uint32)
    codes = (raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]) if len(raw) > 2 else raw[:0]
    buckets = (codes * np.uint32(2_654_435_761)) >> np.uint32(32 - 12)
    counts = np.bincount(buckets, minlength=FEATURES).astype(np.float32)
    return np.sqrt(counts / max(1, len(codes)))


@dataclass
class OrdinalModel:
    """Shared weights and ordered thresholds between the grades 0..len(thresholds)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1.. of each row."""
        margin = (features @ self.weights)[:, None] - self.thresholds[None, :]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.2,
                shrink: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood by Adam; grades are 0..K, every one of which should occur."""
    cuts = max(1, int(grades.max(initial=0)))
    weights = np.zeros(features.shape[1])
    shares = np.array([(grades >= k).mean() if len(grades) else 0.5 for k in range(1, cuts + 1)]).clip(0.01, 0.99)
    first = np.log(1 / shares - 1)
    # Thresholds are the first plus positive steps, so they stay ordered.
    free = np.concatenate((first[:1], np.log(np.maximum(np.diff(first), 0.1))))
    state = [np.zeros(len(weights) + cuts) for _ in range(2)]
    for step in range(1, steps + 1 if len(grades) else 1):
        thresholds = np.cumsum(np.concatenate((free[:1], np.exp(free[1:]))))
        score = (features @ weights.astype(features.dtype)).astype(float)
        # P(grade) is the difference of the cumulative probabilities on both sides.
        edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
        with np.errstate(over="ignore"):
            above = 1 / (1 + np.exp(score - edges[grades + 1]))
            below = 1 / (1 + np.exp(score - edges[grades]))
        chance = np.maximum(above - below, 1e-12)
        slope_above, slope_below = above * (1 - above) / chance, below * (1 - below) / chance
        by_score = (slope_above - slope_below) / len(grades)
        by_cut = np.array([(slope_below[grades == k].sum() - slope_above[grades == k - 1].sum()) / len(grades)
                           for k in range(1, cuts + 1)])
        by_free = np.cumsum(by_cut[::-1])[::-1].copy()
        by_free[1:] *= np.exp(free[1:])
        slope = np.concatenate((features.T @ by_score.astype(features.dtype) + shrink * weights, by_free))
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.999 * state[1] + 0.001 * slope**2
        move = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.999**step)) + 1e-8)
        weights -= move[:len(weights)]
        free -= move[len(weights):]
    return OrdinalModel(weights, np.cumsum(np.concatenate((free[:1], np.exp(free[1:])))))


def fit_quality(docs: DataFrame, ratings: DataFrame, fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on up to `fit_rows` rated documents: `docs` (doc_id, text), `ratings` (doc_id, quality).

    Grades are whole numbers from 0.  Null grades and null texts are left out.
    """
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(text).astype(np.float16).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"),
                                              pa.array(features, pa.binary())], names=["doc_id", "quality", "features"])

    chosen = ratings.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")) \
        .where("quality >= 0 and doc_id is not null").orderBy(F.xxhash64(F.lit("fit"), "doc_id"), "doc_id", "quality") \
        .limit(fit_rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    # At most fit_rows rows of two numbers each.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text") \
        .mapInArrow(featurise, _RATED).toArrow()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float16).reshape(-1, FEATURES)
    return fit_ordinal(features[order].astype(np.float32), rows["quality"].to_numpy()[order])


def score_quality(docs: DataFrame, model: OrdinalModel, least_grade: int = 1) -> DataFrame:
    """`doc_id, expected_grade, tail_probability` for every row of `docs` (doc_id, text).

    `tail_probability` is that of `least_grade` or better.  A null text counts
    as empty.  Repeated rows and null doc_ids are scored as they are.  Other
    columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                tails = model.tails(np.stack([text_features(text or "") for text in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, least_grade - 1])],
                    names=["doc_id", "expected_grade", "tail_probability"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, _SCORED)


def select_quality(docs: DataFrame, model: OrdinalModel, min_tail: float = MIN_TAIL) -> DataFrame:
    """The rows of `docs`, all columns, whose text is of grade 1 or better with probability `min_tail`."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                tails = model.tails(np.stack([text_features(text or "") for text in part.column(at).to_pylist()]))
                yield part.filter(pa.array(tails[:, 0] >= min_tail))

    return docs.mapInArrow(choose, docs.schema)
