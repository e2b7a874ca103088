"""Spelling variants: words one inserted, deleted or replaced letter apart.

A word and its neighbour share one half, since the one edit lies in the other:
either the first half of the shorter word or the rest of it is the same at that
end of both.  So words meet by half, and only there are they compared.

Within a meeting, a bit-sliced index holds for every position and letter the set
of words with that letter there, as the bits of one integer.  One walk over a
word's letters keeps the sets of all words that match so far with no error, and
with one error of each kind, for the whole meeting at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.scratch import Columns, Scratch, map_groups

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
# Words in one index; a larger meeting is searched index by index.
INDEX_WORDS = 8192


class PositionIndex:
    """For every (position, letter), the words that hold the letter there; bit i stands for word i."""

    def __init__(self, words: Sequence[str]):
        self.all = (1 << len(words)) - 1
        self.holding: defaultdict[tuple[int, str], int] = defaultdict(int)
        self.of_length: defaultdict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            self.of_length[len(word)] |= 1 << i
            for place in enumerate(word):
                self.holding[place] |= 1 << i

    def one_edit_away(self, word: str, start: int = 0) -> tuple[int, int, int, int]:
        """Words with a letter replaced, a letter less and a letter more than `word`, and those
        that begin with its first `start` letters."""
        holding = self.holding.get
        exact, replaced, less, more = self.all, 0, 0, 0
        same_start = exact
        for i, letter in enumerate(word):
            here = holding((i, letter), 0)
            more = (more | exact) & holding((i + 1, letter), 0)
            less = less & holding((i - 1, letter), 0) | exact
            replaced = replaced & here | exact & ~here
            exact &= here
            if i + 1 == start:
                same_start = exact
        length = self.of_length.get
        n = len(word)
        return replaced & length(n, 0), less & length(n - 1, 0), (more | exact) & length(n + 1, 0), same_start


def _near_words(group: Columns) -> tuple[np.ndarray, ...]:
    """For every word of a meeting its neighbours there: how many, and the most frequent one."""
    shorter, by_end = int(group["shorter"][0]), bool(group["by_end"][0])
    ranked = sorted(zip((-group["n"]).tolist(), group["word"]))
    words = [word for _, word in ranked]
    count, best = [0] * len(words), [-1] * len(words)
    for first in range(0, len(words), INDEX_WORDS):
        index = PositionIndex(words[first:first + INDEX_WORDS])
        for i, word in enumerate(words):
            replaced, less, more, same_start = index.one_edit_away(word, shorter // 2)
            near = replaced | more if len(word) == shorter else less
            if by_end:  # those that begin alike as well meet by their first half
                near &= ~same_start
            if near:
                count[i] += near.bit_count()
                if best[i] < 0:
                    best[i] = first + (near & -near).bit_length() - 1
    found = [i for i, n in enumerate(count) if n]
    return (np.array([words[i] for i in found], object), np.array([count[i] for i in found], np.int64),
            np.array([words[best[i]] for i in found], object), np.array([-ranked[best[i]][0] for i in found], np.int64))


def _meetings(counts: DataFrame, min_length: int) -> DataFrame:
    """Every word at its meetings: by first and by last half, as the shorter or the longer of a pair."""
    length, word = F.length("word"), F.col("word")

    def places() -> Iterator[F.Column]:
        for shorter in (length, length - 1):
            half = F.floor(shorter / 2).cast("int")
            for by_end, part in ((False, F.substring(word, F.lit(1), half)),
                                 (True, F.substring(word, length - shorter + half + 1, shorter - half))):
                yield F.struct(shorter.alias("shorter"), F.lit(by_end).alias("by_end"),
                               F.concat_ws(" ", shorter, F.lit(">" if by_end else "<"), part).alias("meeting"))

    return counts.select("word", "n", F.inline(F.array(*places()))).where(F.col("shorter") >= min_length)


def document_words(docs: DataFrame) -> DataFrame:
    """`doc_id, word` for every run of Latin letters in `docs` (doc_id, text), A-Z lower-cased.

    Null and empty texts have no words; repeated rows have theirs each time.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUN), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def spelling_variants(words: DataFrame, scratch: Scratch, min_length: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Group the spellings among `words` (word, one row for each occurrence).

    Words of at least `min_length` letters and `min_count` occurrences count.  A
    word's form is its most frequent neighbour (ties: the first in code-point
    order), if that is `ratio` times as frequent; its root is what following the
    forms leads to, or the word itself.  Returns `word, form, root, n, n_near,
    form_n`; form and form_n are null where a word has no form.  Nulls among the
    words are left out, other columns are ignored, and no words give no rows.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or they could lead in a circle")
    counts = scratch.keep(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                          .where(F.col("n") >= min_count))
    near = map_groups(_meetings(counts, min_length), "meeting", _near_words,
                      "word string, n_near bigint, form string, form_n bigint")
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("form_n")).alias("rank"), "form", "form_n")).alias("best"))
    frequent = F.col("best.form_n") >= ratio * F.col("n")
    formed = scratch.keep(counts.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("best.form_n")).alias("form_n")))
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")), scratch)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow every link to its end, twice as far in each step."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = scratch.keep(links.select("word", "root").join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")
