"""Toxicity of documents from a lexicon that also catches misspelled terms.

1. The lexicon is learned from labelled documents: words, and stems with many
   different endings, that occur almost only in toxic ones.
2. Terms form a trie.  A word walks it together with a Levenshtein automaton,
   whose states are the distances to every prefix of the word still within one
   edit, so one walk finds an exact or misspelled term among all terms.
3. Every hit is judged in its context window: quotation marks, words of
   reporting and words of address nearby.  A logistic model on the counts of
   hits of each kind tells abuse from quotation.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.scratch import small_batches

# Labelled documents that lexicon and weights are learned from, at most.
FIT_ROWS = 8_000
# A term is so many times as common in toxic documents as in clean ones, by
# evidence that chance brings forth in no more than this share of lexicons.
MIN_RATIO = 30
CHANCE = 0.01
MIN_ENDINGS = 6
STEM_LETTERS = range(4, 25)
MIN_FUZZY_LENGTH = 5
WINDOW = 6
THRESHOLD = 0.7
REMEMBERED_WORDS = 200_000
# Words that report speech, and words that address someone.
REPORTING = frozenset("said says wrote called quote quoted term word slur insult dit écrit sagte schrieb dijo".split())
ADDRESS = frozenset("you your you're u ur tu toi vous du dich ihr tú usted".split())
_QUOTES = "\"'“”„«»‘’`"
_EDGES = _QUOTES + ".,;:!?()[]{}<>*&%$#|_-~"
# Signs that join words; those that stand for letters or mark a shortened word do not.
_JOINTS = re.compile(r"[^\w*@$'’]+|_+")
_EXACT, _MISSPELLED, _STEM = 1, 2, 3
_SCORED = "doc_id bigint, score double"
_END, _WILD = "", "*"


def _words(token: str) -> list[str]:
    """The words of a stretch between white space, without the signs around and between them."""
    return [word for word in _JOINTS.split(token.strip(_EDGES)) if word]


@dataclass
class Lexicon:
    """Words and stems in a trie, with the kinds of the words seen so far."""

    words: list[str]
    stems: list[str]
    trie: dict = field(default_factory=dict)
    kinds: dict = field(default_factory=dict)

    def __post_init__(self):
        for terms, mark in ((self.words, _END), (self.stems, _WILD)):
            for term in terms:
                node = self.trie
                for letter in term:
                    node = node.setdefault(letter, {})
                # For a stem: whether misspellings of it count.
                node[mark] = mark == _END or len(term) >= MIN_FUZZY_LENGTH

    def __getstate__(self):
        return {"words": self.words, "stems": self.stems, "trie": self.trie, "kinds": {}}

    def kind(self, token: str) -> int:
        """0 for a token without a term, or how the term occurs in it."""
        kind = self.kinds.get(token)
        if kind is None:
            bare = token.strip(_EDGES)
            words = [bare] if bare.isalpha() else [bare, *_words(token)]
            kind = min(filter(None, map(self._find, words)), default=0)
            if len(self.kinds) >= REMEMBERED_WORDS:
                self.kinds.clear()
            if len(token) < 60:
                self.kinds[token] = kind
        return kind

    def _find(self, word: str) -> int:
        node = self.trie
        for letter in word:
            if _WILD in node:
                return _STEM
            node = node.get(letter)
            if node is None:
                break
        else:
            if _END in node:
                return _EXACT
            if _WILD in node:
                return _STEM
        if len(word) < MIN_FUZZY_LENGTH:
            return 0
        return _MISSPELLED if self._within_one(word) else 0

    def _within_one(self, word: str) -> bool:
        """Whether a word of the lexicon, or a stem that the word begins with, is one edit away.

        A swap of neighbours counts as one edit.  Stems shorter than
        MIN_FUZZY_LENGTH are near too many harmless words.
        """
        # A state: trie node, position in the word, whether the edit is spent.
        states = [(self.trie, 0, False)]
        n = len(word)
        while states:
            node, at, spent = states.pop()
            if at == n and _END in node or not spent and at == n - 1 and _END in node or node.get(_WILD):
                return True
            if at < n and word[at] in node:
                states.append((node[word[at]], at + 1, spent))
            if not spent:
                if at < n:
                    states.append((node, at + 1, True))
                    if at + 1 < n and word[at + 1] in node and word[at] in (swap := node[word[at + 1]]):
                        states.append((swap[word[at]], at + 2, True))
                # With the edit spent, only a child that goes on with the word's next letter, or ends, can match.
                here, following = word[at] if at < n else _END, word[at + 1] if at + 1 < n else _END
                for letter, child in node.items():
                    if letter and letter != _WILD:
                        if here in child or _WILD in child:
                            states.append((child, at, True))
                        if at < n and letter != here and (following in child or _WILD in child):
                            states.append((child, at + 1, True))
        return False


def hit_features(text: str, lexicon: Lexicon) -> list[float]:
    """Counts of hits by kind and context, and their share of the text."""
    tokens = text.lower().split()
    known = lexicon.kinds
    kinds = bytes([known[t] if t in known else lexicon.kind(t) for t in tokens])
    counts = [0.0] * 6
    hits = np.flatnonzero(np.frombuffer(kinds, np.uint8)).tolist()
    for at in hits:
        token = tokens[at]
        near = {t.strip(_EDGES) for t in tokens[max(0, at - WINDOW):at + WINDOW + 1]}
        quoted = token[0] in _QUOTES or token[-1] in _QUOTES or bool(near & REPORTING)
        counts[3 if quoted else kinds[at] - 1 if kinds[at] != _STEM else 2] += 1
        counts[4] += bool(near & ADDRESS)
    counts[5] = 100 * len(hits) / max(1, len(tokens))
    return np.log1p(counts).tolist() + [float(any(counts[:3]))]


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray  # one for each feature, then the intercept

    def scores(self, texts: list[str]) -> np.ndarray:
        features = np.array([hit_features(text, self.lexicon) + [1.0] for text in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Newton steps with a small ridge."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, features.T @ (labels - chance) - 0.1 * weights)
    return weights


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms with the numbers of toxic and of clean documents that hold them.

    `on_stem` is 0 for whole words.  Stems count twice: with the documents in
    which at least one word begins with them, and at least two.  Chance brings a
    stem's letters into a harmless text once, but seldom twice.
    """
    for batch in small_batches(batches):
        held = [Counter(), Counter()]
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {word for token in set(text.lower().split()) for word in _words(token)}
            stems = Counter(word[:n] for word in words for n in STEM_LETTERS if n <= len(word))
            held[toxic].update((word, 0) for word in words)
            held[toxic].update((stem, least) for stem, n_words in stems.items() for least in (1, 2) if n_words >= least)
        terms = list(held[0].keys() | held[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array([term for term, _ in terms], pa.string()), pa.array([least for _, least in terms], pa.int32()),
             pa.array([held[1][t] for t in terms], pa.int64()), pa.array([held[0][t] for t in terms], pa.int64())],
            names=["term", "on_stem", "toxic", "clean"])


def _marks(n_toxic: int, n_clean: int, tried: int) -> Column:
    """Whether a term's documents (toxic, clean) tell it from a chance find among `tried` terms.

    The evidence is the logarithm of how unlikely such a split of the documents
    is for a harmless term, so a rare term counts if it is one-sided enough.
    """
    toxic, clean, share = F.col("toxic"), F.col("clean"), n_toxic / (n_toxic + n_clean)
    part = lambda found, usual: F.when(found > 0, found * F.log(found / ((toxic + clean) * usual))).otherwise(0.0)
    evidence = part(toxic, share) + part(clean, 1 - share)
    return (toxic * n_clean > MIN_RATIO * clean * n_toxic) & (evidence >= math.log(max(1, tried) / CHANCE))


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Words and stems that mark toxic texts among `rows` (text, toxic)."""
    sizes = {row.toxic: row["count"] for row in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon([], [])
    terms = rows.mapInArrow(_terms_of, "term string, on_stem int, toxic bigint, clean bigint").groupBy("term", "on_stem") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic + clean > 1").persist()
    chosen = terms.where(_marks(sizes[1], sizes[0], terms.where("on_stem = 0").count()))
    # Words on a stem and longer stems stay: misspellings are looked for among them.
    whole = sorted(row.term for row in chosen.where("on_stem = 0").select("term").collect())
    stems = chosen.where("on_stem > 0").select("term").distinct()
    endings = terms.where("on_stem = 0").select(F.explode(F.transform(
        F.sequence(F.lit(STEM_LETTERS[0]), F.greatest(F.length("term"), F.lit(STEM_LETTERS[0]))),
        lambda n: F.substring("term", F.lit(1), n))).alias("term"))
    found = sorted(row.term for row in endings.join(F.broadcast(stems), "term").groupBy("term").count()
                   .where(F.col("count") >= MIN_ENDINGS).collect())
    terms.unpersist()
    return Lexicon(whole, found)


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from up to `fit_rows` labelled documents: `docs` (doc_id, text), `labels` (doc_id, toxic).

    Half of them are toxic where there are enough.  Null labels and texts are
    left out.  Without both toxic and clean texts the lexicon is empty; without
    any, every score is 0.5.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")) \
        .where("toxic in (0, 1) and doc_id is not null")
    order = (F.xxhash64(F.lit("fit"), "doc_id"), "doc_id")
    chosen = known.where("toxic = 1").orderBy(*order).limit(fit_rows // 2).union(
        known.where("toxic = 0").orderBy(*order).limit(fit_rows // 2))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null") \
        .join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).persist()
    lexicon = learn_lexicon(rows)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [hit_features(text, lexicon) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(features, pa.list_(pa.float64()))],
                names=["doc_id", "toxic", "features"])

    table = rows.select("doc_id", "toxic", "text").mapInArrow(
        featurise, "doc_id bigint, toxic int, features array<double>").toPandas().sort_values("doc_id")
    rows.unpersist()
    features = np.array(table["features"].tolist(), float).reshape(len(table), len(hit_features("", lexicon)))
    return ToxicityModel(lexicon, _fit_logistic(np.hstack((features, np.ones((len(table), 1)))),
                                                table["toxic"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id, score` (0 to 1) for every row of `docs` (doc_id, text).

    A null text counts as empty.  Repeated rows and null doc_ids are scored as
    they are.  Other columns are ignored.
    """
    key = hashlib.sha256(repr((model.lexicon.words, model.lexicon.stems, model.weights.tolist())).encode()).hexdigest()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps the words it has looked up from one task to the next.
        own = _models.setdefault(key, model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                scores = own.scores([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, _SCORED)


_models: dict[str, ToxicityModel] = {}
