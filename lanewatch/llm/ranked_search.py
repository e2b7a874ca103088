"""Ranked lexical search: every item's best documents among all of them.

The index is dealt out by term: each owner holds the postings of the terms whose
document frequency lies in its range, the rarest first.  A bundle of items goes
from owner to owner for every block of documents and carries the scores it has
so far.  An owner adds what its terms contribute, in whole numbers, so no order
of adding changes a score.  Rare terms touch few documents, so the carried
scores stay sparse; those of the frequent terms never leave the last owner.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from lanewatch.llm.scratch import Scratch, small_batches
from lanewatch.operators.lookups import broadcast_if_small

# Greatest share of the documents that may hold a term of each owner.
OWNERS = (1 / 512, 1 / 32, 1.0)
BUNDLE_ITEMS = 256
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 16_384, 4_000_000
# Up to this many different terms of items, the index leaves out all others.
LISTED_TERMS, LISTED_BYTES = 200_000, 8 << 20
_NO_ID = -2**63

# Digits, letters and everything beyond ASCII make up terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

_POSTINGS = "block bigint, term binary, n_docs bigint, total bigint, places binary, counts binary"
_CARRIED = ("bundle int, block bigint, items array<bigint>, doc_ids binary, lengths binary, "
            "rows binary, places binary, scores binary")
_BEST = "item_id bigint, doc_id bigint, score bigint"


def term_counts(text: str | None) -> Counter[bytes]:
    """Each term of `text` in UTF-8 with its number of occurrences; long texts are split in stretches."""
    counts: Counter[bytes] = Counter()
    data, start = (text or "").encode().translate(_TERM_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + (1 << 20))
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


def item_terms(items: DataFrame) -> DataFrame:
    """`item_id, term`, once each, for `items` (item_id, text)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            terms = [list(term_counts(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))],
                                             names=["item_id", "terms"])

    split_items = items.select(F.coalesce(F.col("item_id").cast("long"), F.lit(_NO_ID)).alias("item_id"), "text") \
        .mapInArrow(split, "item_id bigint, terms array<binary>")
    return split_items.select("item_id", F.explode("terms").alias("term")).distinct()


def _listed(terms: DataFrame) -> frozenset[bytes] | None:
    """The different terms, if they are within the limits."""
    few = terms.select("term").distinct().limit(LISTED_TERMS + 1)
    n, size = few.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("term")), F.lit(0))).first()
    return frozenset(bytes(row.term) for row in few.collect()) if n <= LISTED_TERMS and size <= LISTED_BYTES else None


def index_documents(docs: DataFrame, listed: frozenset[bytes] | None) -> DataFrame:
    """Postings of `docs` (doc_id, text) by block and term.

    `places` are the documents' numbers in their block (16 bits) and `counts`
    the term's occurrences (32 bits).  The row without a term holds the block's
    doc_ids and numbers of terms instead (64 bits each).
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        doc_ids, lengths, n_postings = array("q"), array("q"), 0
        postings: defaultdict[bytes, tuple[array, array]] = defaultdict(lambda: (array("H"), array("I")))

        def rows() -> Iterator[pa.RecordBatch]:
            whole = [(block, None, len(lengths) - lengths.count(0), sum(lengths), doc_ids.tobytes(), lengths.tobytes())]
            terms = [(block, term, len(places), 0, places.tobytes(), counts.tobytes())
                     for term, (places, counts) in postings.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*whole, *terms), (
                    pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                names=["block", "term", "n_docs", "total", "places", "counts"])

        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = term_counts(text)
                place = len(doc_ids)
                doc_ids.append(doc_id)
                lengths.append(found.total())
                wanted = found if listed is None else listed.intersection(found)
                for term in wanted:
                    places, counts = postings[term]
                    places.append(place)
                    counts.append(found[term])
                n_postings += len(wanted)
                if len(doc_ids) == BLOCK_DOCUMENTS or n_postings > BLOCK_POSTINGS:
                    yield from rows()
                    block, doc_ids, lengths, n_postings = block + 1, array("q"), array("q"), 0
                    postings.clear()
        if doc_ids:
            yield from rows()

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text") \
        .mapInArrow(index, _POSTINGS)


def _scores(carried: pa.Table, owned: pa.Table, n_docs: int, total: int) -> tuple[dict, np.ndarray]:
    """A bundle's state in one block, and its scores (items by documents) with the owner's terms added."""
    state = carried.to_pylist()[0]
    row_of = {item: row for row, item in enumerate(state["items"])}
    lengths = np.frombuffer(state["lengths"], np.int64)
    norms = 50 + 50 * lengths * n_docs // total
    scores = np.zeros((len(row_of), len(lengths)), np.int64)
    scores[np.frombuffer(state["rows"], np.uint16), np.frombuffer(state["places"], np.uint16)] = \
        np.frombuffer(state["scores"], np.int64)
    for batch in owned.select(["items", "weight", "places", "counts"]).to_batches():
        for items, weight, places, counts in zip(*(column.to_pylist() for column in batch)):
            places, counts = np.frombuffer(places, np.uint16), np.frombuffer(counts, np.uint32).astype(np.int64)
            part = weight * (1_000_000_000 * counts // (1000 * counts + 20 * norms[places]))
            for item in items:
                scores[row_of[item], places] += part
    return state, scores


def _pass_on(n_docs: int, total: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that adds an owner's terms and returns the bundle's state for the next owner."""
    schema = to_arrow_schema(StructType.fromDDL(_CARRIED))

    def add(carried: pa.Table, owned: pa.Table) -> pa.Table:
        state, scores = _scores(carried, owned, n_docs, total)
        rows, places = np.nonzero(scores)
        state |= {"rows": rows.astype(np.uint16).tobytes(), "places": places.astype(np.uint16).tobytes(),
                  "scores": scores[rows, places].tobytes()}
        return pa.Table.from_pylist([state], schema)
    return add


def _select_best(n_docs: int, total: int, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that adds the last owner's terms and returns every item's best documents of the block."""
    def select(carried: pa.Table, owned: pa.Table) -> pa.Table:
        state, scores = _scores(carried, owned, n_docs, total)
        doc_ids, found = np.frombuffer(state["doc_ids"], np.int64), []
        for item, row in zip(state["items"], scores):
            places = np.flatnonzero(row)
            if len(places) > top:
                places = places[row[places] >= np.partition(row[places], -top)[-top]]
            places = places[np.lexsort((doc_ids[places], -row[places]))[:top]]
            found.append((np.full(len(places), item, np.int64), doc_ids[places], row[places]))
        return pa.table(dict(zip(("item_id", "doc_id", "score"), map(np.concatenate, zip(*found)))))
    return select


def rank_documents(docs: DataFrame, items: DataFrame, scratch: Scratch, top: int = 50) -> DataFrame:
    """`item_id, rank, doc_id, score`: the `top` documents of every item, highest score first.

    A term's weight falls with the number of documents that hold it; within a
    document its occurrences count less the more there are and the longer the
    document is.  Documents that share no term of weight with an item are not
    listed; equal scores are ordered by doc_id.  Null and empty texts have no
    terms.  Rows of `items` with one item_id are one item.  Repeated documents
    are ranked each for itself; rows without an id rank under a null id.  Other
    columns are ignored.
    """
    terms = scratch.keep(item_terms(items))
    index = scratch.keep(index_documents(docs, _listed(terms)))
    whole = index.where("term is null")
    n_docs, total = whole.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    n_bundles = 1 + terms.select("item_id").distinct().count() // BUNDLE_ITEMS
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(n_bundles)).cast("int")
    bundles = terms.select("item_id", bundle.alias("bundle")).groupBy("bundle").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"))
    held = index.where("term is not null").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    asked = scratch.keep(terms.join(held, "term").groupBy("term", "df", bundle.alias("bundle")).agg(
        F.collect_list("item_id").alias("items")).withColumn("weight", weight).where("weight > 0"))

    # Each bundle visits every block of documents; both are few, and a block is one row.
    none = F.lit(b"")
    carried = whole.select(F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1))).alias("bundle"),
                           F.col("block").alias("block"), F.col("places").alias("doc_ids"), F.col("counts").alias("lengths"))
    carried = carried.join(broadcast_if_small(bundles), "bundle").select(
        "bundle", "block", "items", "doc_ids", "lengths", none.alias("rows"), none.alias("places"), none.alias("scores"))
    above = 0.0
    for share in OWNERS:
        here = (F.col("df") > above * n_docs) & (F.col("df") <= share * n_docs)
        postings = index.where("term is not null").select("block", "term", "places", "counts").join(
            broadcast_if_small(asked.where(here).select("term", "bundle", "items", "weight")), "term")
        meeting = carried.groupBy("bundle", "block").cogroup(postings.drop("term").groupBy("bundle", "block"))
        if share < OWNERS[-1]:
            carried, above = meeting.applyInArrow(_pass_on(n_docs, total), _CARRIED), share
    best = meeting.applyInArrow(_select_best(n_docs, total, top), _BEST)

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.nullif("item_id", F.lit(_NO_ID)).alias("item_id"), "rank",
                         F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
