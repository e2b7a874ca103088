"""Near-duplicate documents by a similarity join on minwise sketches.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles reaches a threshold; groups are the connected components of
the links.  The join works on one document per distinct shingle set:

1. Every document gets a sketch of minwise tokens (the smallest shingle code
   under each of 128 orders).
2. Documents that share a token meet in a node, in which all are compared.  A
   pair at the threshold shares none of the tokens used with a probability of
   one in a hundred million.
3. Sketches that look alike join documents into families, generously; the
   full shingle sets then decide every link inside a family.

Only the tokens that make nodes are kept whole.  One byte of each token, its
mark, is enough to compare sketches, so only marks travel to the nodes.

A family or node too large for one task is cut into cells of bounded size, and
its first document visits every cell.  What that leaves apart then visits every
cell too, in blocks of bounded size, so that every two documents of it are
compared or linked to the first.  Where a node leaves more than a few cells of
documents apart, as a passage does that many texts hold, its documents meet again
in branches, one for each run of marks, and only those that agree in a whole run
are compared.  There are so many runs that alike sketches always agree in one, and
in several but for a probability of one in a hundred million.  So only documents
with several large branches, mostly made of common passages, are compared there.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.components import connected_components
from lanewatch.llm.scratch import Columns, Scratch, map_groups
from lanewatch.llm.shingles import shingle_codes, shingle_sets

SKETCH_SIZE = 128
# A pair at the threshold shares no node with this probability.
MISSED = 1e-8
NODE_SIZE = 400
# A node is branched if it leaves more documents apart than this many cells hold, so that visits grow with its size
# alone.  If most are apart, fewer will do: these seldom agree in a run, so branches cost them less than visits.
CROWDED_CELLS, CROWDED_APART_CELLS = 5, 2
# Nodes and their branches.  Alike sketches may agree in a single run, so branches do not branch again.
MAX_DEPTH = 2
# A sketch estimates similarity with a standard deviation of 0.03 to 0.04 near
# the threshold; five of them below it, practically no true link is passed over.
SKETCH_DEVIATIONS = 5
CELL_SHINGLES = 2_000_000

_rng = np.random.default_rng(715)
_FLIPS = _rng.integers(0, 2**32, SKETCH_SIZE, dtype=np.uint32)
_FACTORS = _rng.integers(0, 2**31, SKETCH_SIZE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SKETCHES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                       ("roots", pa.list_(pa.int32())), ("marks", pa.binary())])


def root_count(similarity: float) -> int:
    """Tokens of which pairs of `similarity` share at least one: 10 for 0.85, 12 for 0.8."""
    return math.ceil(math.log(MISSED) / math.log1p(-min(similarity, 0.99)))


def sketch_threshold(similarity: float) -> float:
    """The share of equal marks from which two sketches may belong to texts of `similarity`.

    Of the tokens that differ, one in 256 has the same mark by chance.
    """
    equal = similarity + (1 - similarity) / 256
    return equal - SKETCH_DEVIATIONS * math.sqrt(equal * (1 - equal) / SKETCH_SIZE)


def mark_runs(similarity: float) -> list[tuple[int, int]]:
    """Start and length of runs of marks: one more than the marks in which alike sketches may differ."""
    runs = SKETCH_SIZE - math.ceil(sketch_threshold(similarity) * SKETCH_SIZE) + 1
    edges = [i * SKETCH_SIZE // runs for i in range(runs + 1)]
    return [(start, end - start) for start, end in zip(edges, edges[1:])]


def shared_runs(similarity: float) -> int:
    """Runs in which pairs of `similarity` agree at least, but for a probability of MISSED; 1 or more."""
    runs = mark_runs(similarity)
    agree = min(similarity, 0.99) ** max(length for _, length in runs)
    fewer, shared = 0.0, 0
    while fewer <= MISSED:
        fewer += math.comb(len(runs), shared) * agree ** shared * (1 - agree) ** (len(runs) - shared)
        shared += 1
    return max(shared - 1, 1)


def _sketches_for(n_roots: int):
    roots = np.arange(n_roots) * SKETCH_SIZE // n_roots

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                texts = [(t or "").encode() for t in part.column("text").to_pylist()]
                codes, counts = shingle_codes(texts)
                ends = np.cumsum(counts)
                sets = [np.unique(codes[e - n:e]) for e, n in zip(ends, counts)]
                sketches = np.zeros((len(texts), SKETCH_SIZE), np.uint32)
                some = counts > 0
                if some.any():
                    high, firsts = (codes >> np.uint64(32)).astype(np.uint32), (ends - counts)[some]
                    for i, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
                        sketches[some, i] = np.minimum.reduceat((high ^ flip) * factor, firsts)
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_roots
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(sketches[:, roots].view(np.int32).ravel())),
                    pa.array([marks.tobytes() for marks in sketches.astype(np.uint8)], pa.binary()),
                ], schema=_SKETCHES)
    return sketch_batches


class _Forest:
    """Union-find over positions 0..n-1, the smaller root winning."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up

    def join(self, i: int, others: np.ndarray) -> None:
        roots = self.roots()
        touched = np.unique(roots[np.append(others, i)])
        self.parent[touched] = touched[0]


def _alike_in_node(threshold: float):
    def compare(node: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Links to the first member of every group of alike sketches in one node: visitors first, then by doc_id.

        Visitors are compared with all others, which are not compared with each other.
        """
        visitor = node["visitor"].astype(bool)
        order = np.lexsort((node["doc_id"], ~visitor))
        sketches = np.frombuffer(b"".join(node["marks"][order]), np.uint8).reshape(-1, SKETCH_SIZE)
        forest = _Forest(len(order))
        for i in range(min(visitor.sum(), len(order) - 1)):
            roots = forest.roots()
            apart = i + 1 + np.flatnonzero(roots[i + 1:] != roots[i])
            alike = apart[(sketches[apart] == sketches[i]).mean(axis=1) >= threshold]
            if len(alike):
                forest.join(i, alike)
        return _links(node["doc_id"][order], forest.roots())
    return compare


def _links(ids: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hung = ids != ids[roots]  # a visitor may meet itself
    return ids[hung], ids[roots[hung]]


def _confirm_in_cell(threshold_percent: int, residents_too: bool):
    def confirm(cell: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Links by full shingle sets; pairs already in one component need no comparison.

        Visitors of the cell are compared with everything in it, residents
        with each other only where `residents_too` says so.
        """
        order = np.argsort(cell["doc_id"])
        sets = shingle_sets([text.encode() for text in cell["text"][order]])
        visitor = cell["visitor"][order]
        sizes = np.array([len(s) for s in sets])
        codes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        by_code = np.argsort(codes, kind="stable")
        codes, owner = codes[by_code], owner[by_code]
        forest = _Forest(len(sets))
        _, first, member = np.unique(cell["component"][order], return_index=True, return_inverse=True)
        forest.parent = first[member]
        for i, own in enumerate(sets):
            roots = forest.roots()
            if not (residents_too or visitor[i]) or (roots == roots[i]).all():
                continue
            low, high = np.searchsorted(codes, own), np.searchsorted(codes, own, side="right")
            width = high - low
            at = np.repeat(low - np.concatenate(([0], np.cumsum(width)[:-1])), width) + np.arange(width.sum())
            shared = np.bincount(owner[at], minlength=len(sets))
            linked = 100 * shared >= threshold_percent * (sizes + sizes[i] - shared)
            if (linked & (roots != roots[i])).any():
                forest.join(i, np.flatnonzero(linked))
        return _links(cell["doc_id"][order], forest.roots())
    return confirm


def _visits(members: DataFrame, apart: DataFrame, group: str) -> DataFrame:
    """Cells `doc_id, component, visitor, cell` where each row of `apart` meets the members of its group's other cells.

    Both have `doc_id, component, cell, cells` and the column `group`.  Visitors
    come in blocks no larger than a cell, each of which has the cell for itself.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("size"))
    blocks = apart.groupBy(group, "cells").agg(F.count("*").alias("apart")).join(sizes, group).select(
        group, F.ceil(F.col("cells") * F.col("apart") / F.col("size")).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks"))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    visitors = apart.withColumnRenamed("cell", "home").join(blocks, group).select(
        "doc_id", "component", group, "home", block.alias("block"), each("cells").alias("cell")).where("cell != home")
    residents = members.join(blocks, group).select("doc_id", "component", group, "cell", each("blocks").alias("block"))
    return visitors.drop("home").withColumn("visitor", F.lit(True)) \
        .unionByName(residents.withColumn("visitor", F.lit(False))) \
        .select("doc_id", "component", "visitor", F.xxhash64(group, "cell", "block").alias("cell"))


def _candidate_links(heads: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Links `a, b` that connect all documents of a node whose sketches look alike."""
    marks = heads.select("doc_id", "marks")
    runs = F.array(*[F.xxhash64(F.lit(start), F.substring("marks", start + 1, length))
                     for start, length in mark_runs(similarity)])

    def alike(placed: DataFrame) -> DataFrame:
        return scratch.keep(map_groups(placed.join(marks, "doc_id"), "cell",
                                       _alike_in_node(sketch_threshold(similarity)), "a bigint, b bigint"))

    members = heads.select("doc_id", F.posexplode("roots").alias("root", "token")) \
        .select("doc_id", F.col("doc_id").alias("linked"), F.xxhash64("root", "token").alias("node"))
    found = None
    for depth in range(MAX_DEPTH):
        members = scratch.keep(members)
        # Nodes of the same set of documents need one comparison, and those of documents linked already none.
        nodes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members"),
            F.min("doc_id").alias("first"), F.min("linked").alias("low"), F.max("linked").alias("high")) \
            .where("low < high").groupBy("members", "size", "first") \
            .agg(F.min("node").alias("node"), F.count("*").alias("nodes"))
        cells = F.ceil(F.col("size") / NODE_SIZE)
        placed = scratch.keep(members.join(nodes, "node").select(
            "doc_id", "node", "nodes", F.col("first").alias("component"), cells.alias("cells"),
            F.pmod(F.xxhash64("doc_id"), cells).alias("cell")))
        cell = F.when(F.col("doc_id") == F.col("component"), F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)) \
            .otherwise(F.array("cell"))
        links = alike(placed.select("doc_id", "node", F.explode(cell).alias("cell")).select(
            "doc_id", F.lit(True).alias("visitor"), F.xxhash64("node", "cell").alias("cell")))
        found = links if found is None else found.union(links)
        divided = placed.where("cells > 1")
        if depth:
            # Alike documents share several branches.  With fewer large ones than that, they have met in a small one.
            often = divided.groupBy("doc_id").agg(F.sum("nodes").alias("large")).where(F.col("large") >= shared_runs(similarity))
            divided = scratch.keep(divided.join(often, "doc_id", "leftsemi"))
        if divided.isEmpty():
            return found
        # Links of all nodes count, so that a group of near copies found in one is apart in no other.
        linked = divided.select("doc_id", "node").join(connected_components(found, scratch).select(
            F.col("node").alias("doc_id"), F.col("component").alias("linked")), "doc_id", "left")
        linked = scratch.keep(linked.withColumn("linked", F.coalesce("linked", "doc_id")))
        largest = linked.groupBy("node", "linked").agg(F.count("*").alias("size")) \
            .groupBy("node").agg(F.max_by("linked", F.struct("size", "linked")).alias("core"))
        # Nodes around the same linked documents hold nearly the same others too: they are one from here on.
        merged = scratch.keep(linked.join(largest, "node").select("doc_id", "linked", F.col("core").alias("node")).distinct())
        sizes = merged.groupBy("node").agg(F.count("*").alias("size"), F.count_if(F.col("linked") != F.col("node")).alias("apart"))
        most = F.least(F.lit(CROWDED_CELLS * NODE_SIZE), F.greatest(F.lit(CROWDED_APART_CELLS * NODE_SIZE), F.col("size") / 2))
        crowded = F.col("apart") > most if depth < MAX_DEPTH - 1 else F.lit(False)
        cells = F.ceil(F.col("size") / NODE_SIZE)
        merged = scratch.keep(merged.join(sizes.where("apart > 0"), "node").select(
            "doc_id", "linked", "node", crowded.alias("crowded"), cells.alias("cells"),
            F.pmod(F.xxhash64("doc_id"), cells).alias("cell")))
        few = merged.where("not crowded").withColumn("component", F.col("linked"))
        # These cells are new, so documents apart visit their own too.
        apart = few.where("linked != node").withColumn("cell", F.lit(-1).cast("long"))
        found = found.union(alike(_visits(few, apart, "node").drop("component")))
        # A document of many crowded nodes is branched once.
        branched = merged.where("crowded").select("doc_id", "linked").distinct()
        if branched.isEmpty():
            return found
        members = branched.join(marks, "doc_id").select("doc_id", "linked", F.explode(runs).alias("node"))
    return found


def _confirmed(families: DataFrame, texts: DataFrame, threshold_percent: int, scratch: Scratch) -> DataFrame:
    """Components of the links that full shingle sets confirm inside each family."""
    sizes = families.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / NODE_SIZE, F.sum("n_shingles") / CELL_SHINGLES)).alias("cells"))
    placed = scratch.keep(families.join(sizes, "family").select(
        "doc_id", "family", "cells", F.pmod(F.xxhash64("doc_id"), F.col("cells")).alias("cell")))
    every_cell = F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("cell")
    texts = scratch.keep(texts.join(placed.select("doc_id"), "doc_id", "leftsemi")
                         .groupBy("doc_id").agg(F.min("text").alias("text")))

    def links(rows: DataFrame, first_pass: bool) -> DataFrame:
        return scratch.keep(map_groups(rows.join(texts, "doc_id"), "cell",
                                       _confirm_in_cell(threshold_percent, first_pass), "a bigint, b bigint"))

    placed = placed.withColumn("component", F.col("doc_id"))
    columns = ["doc_id", "family", "cell", "component"]
    heads = placed.where("cells > 1 and doc_id = family").select("doc_id", "family", "component", "cell", "cells") \
        .withColumnRenamed("cell", "home").select("doc_id", "family", "component", "home", every_cell) \
        .where("cell != home").drop("home")
    first = placed.select(columns).withColumn("visitor", F.lit(False)).unionByName(heads.withColumn("visitor", F.lit(True)))
    confirmed = links(first.select("doc_id", "component", "visitor", F.xxhash64("family", "cell").alias("cell")), True)
    components = connected_components(confirmed, scratch)
    large = placed.where("cells > 1")
    if large.isEmpty():
        return components
    large = scratch.keep(large.drop("component").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                         .withColumn("component", F.coalesce("component", "doc_id")))
    apart = large.where("component != family")
    if apart.isEmpty():
        return components
    more = links(_visits(large, apart, "family"), False)
    return connected_components(confirmed.union(more), scratch)


def near_duplicates(docs: DataFrame, scratch: Scratch, threshold_percent: int = 85) -> DataFrame:
    """`doc_id, n_shingles, component_id, kept` for every row of `docs` (doc_id, text).

    `component_id` is the smallest doc_id reachable over links of similarity
    `threshold_percent` or more, and the document holding it is kept.  A null,
    empty or wordless text has no shingles and links with nothing; texts of one
    to four words have one shingle, their whole sequence.  Rows repeating a
    doc_id are one document.  Rows without a doc_id are kept and link with
    nothing.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    similarity = threshold_percent / 100
    sketches = scratch.keep(texts.mapInArrow(_sketches_for(root_count(similarity)),
                                             "doc_id bigint, n_shingles bigint, digest binary, roots array<int>, marks binary"))
    some = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = scratch.keep(some.groupBy("digest").agg(F.min("doc_id").alias("head"), F.count("*").alias("copies")))
    heads = scratch.keep(some.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "leftsemi")
                         .select("doc_id", "n_shingles", "roots", "marks").dropDuplicates(["doc_id"]))
    alike = connected_components(_candidate_links(heads.select("doc_id", "roots", "marks"), similarity, scratch), scratch)
    family = F.col("component").alias("family")
    families = alike.select(F.col("node").alias("doc_id"), family).union(
        alike.select(F.col("component").alias("doc_id"), family).distinct())
    families = families.join(heads.select("doc_id", "n_shingles"), "doc_id")
    components = _confirmed(families, texts, threshold_percent, scratch)
    # Only classes of several documents, or linked to others, need looking up.
    named = scratch.keep(classes.join(components.withColumnRenamed("node", "head"), "head", "left")
                         .where("copies > 1 or component is not null")
                         .select("digest", F.coalesce("component", "head").alias("component")))
    lone = F.col("n_shingles") == 0
    return sketches.select("doc_id", "n_shingles", F.when(~lone, F.col("digest")).alias("digest")) \
        .join(named, "digest", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
