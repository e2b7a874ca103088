"""Interleaving sources so that every stretch of the mix holds them at target weights.

Each source is cut into blocks of equal text.  With weight w, its block i may
run from slot floor(i/w) and must have run by slot ceil((i+1)/w); in every slot
the released block with the earliest deadline runs.  This is proportionate fair
(Pfair) scheduling: after any number of slots a source is less than one block
away from its share.

Weights are whole parts of a cycle, so the schedule repeats: one cycle is worked
out once, and block i of any source then has its slot by arithmetic alone.
Nothing runs through the corpus in order.

Sources run out at different times.  With `repeat`, one that has run out starts
again in a further pass, so the weights hold until every document has had its
place; without it they hold until the first source runs out.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lanewatch.llm.scratch import Scratch

BLOCK_CHARS = 100_000
CYCLE = 1_000
BUCKET_ROWS = 5_000
# How often a source comes at most, so that a tiny one beside a large corpus does not repeat without end.
MOST_PASSES = 100


def cycle_shares(weights: Mapping[str, float], cycle: int = CYCLE) -> dict[str, int]:
    """Whole slots of a cycle for each source, at least one each, nearest to the weights.

    The cycle is lengthened to twenty slots a source where there are many sources.
    """
    cycle = max(cycle, 20 * len(weights))
    total = sum(weights.values())
    exact = {source: max(1.0, cycle * weight / total) for source, weight in weights.items()}
    shares = {source: int(share) for source, share in exact.items()}
    # Largest remainders take what is left; minimum shares may have taken too much.
    order = sorted(exact, key=lambda s: (shares[s] - exact[s], str(s)))
    while (left := cycle - sum(shares.values())) != 0:
        for source in order if left > 0 else sorted(order, key=lambda s: -shares[s]):
            if left and (left > 0 or shares[source] > 1):
                shares[source] += 1 if left > 0 else -1
                left += -1 if left > 0 else 1
    return shares


def fair_cycle(shares: Mapping[str, int]) -> list[str]:
    """The source that runs in each slot of one cycle, by earliest deadline first."""
    cycle = sum(shares.values())
    # Of equal deadlines, a block whose window overlaps its successor's runs
    # first, then the source of larger share.
    def window(source: str, i: int) -> tuple[int, tuple]:
        share = shares[source]
        deadline = -(-(i + 1) * cycle // share)
        overlaps = (i + 1) * cycle % share != 0
        return i * cycle // share, (deadline, not overlaps, -share, str(source), i, source)

    waiting, ready, slots = [], [], []
    for source in shares:
        release, block = window(source, 0)
        heapq.heappush(waiting, (release, block))
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1])
        *_, i, source = heapq.heappop(ready)
        slots.append(source)
        if i + 1 < shares[source]:
            heapq.heappush(waiting, window(source, i + 1))
    return slots


def mix_sources(docs: DataFrame, scratch: Scratch, weights: Mapping[str, float] | None = None,
                block_chars: int = BLOCK_CHARS, repeat: bool = False, most_passes: int = MOST_PASSES,
                carry: Sequence[str] = ()) -> DataFrame:
    """`doc_id, source, block, slot, place, pass` and the columns `carry` for every row of `docs` (doc_id, text, source).

    Sorting by (slot, place) gives the mix.  `weights` are target shares of the
    text by source; by default they are the square roots of the sources' sizes,
    which lifts small sources.  A source without a weight gets the smallest
    given one.  Pass 0 places every document once.  When a source has run out,
    its slots fall away and the others keep their proportions; with `repeat` its
    documents come again in passes 1, 2, ... until the slowest source has ended
    pass 0, but no more than `most_passes` times in all: a source too small for
    its weight holds it until then.  A source without any text has nothing to
    repeat.

    Documents are taken in a fixed random order within their source.  A document
    belongs to the block in which it begins; one longer than a block fills the
    blocks after it.  Null sources are one source of their own; null texts take
    no room.  Rows repeating a doc_id follow each other.  Other columns are
    ignored.
    """
    order = F.xxhash64(F.lit("mix"), "doc_id")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("chars"), *carry)
    rows = scratch.keep(rows.withColumn("order", F.shiftrightunsigned(order, 1)))
    # Buckets of the random order bound every running sum, also of a source
    # that holds most rows.
    buckets = max(1, rows.count() // BUCKET_ROWS)
    rows = rows.withColumn("bucket", F.floor(F.col("order") / (2.0**63 / buckets)))
    sizes = scratch.keep(rows.groupBy("source", "bucket").agg(F.sum("chars").alias("chars"), F.count("*").alias("docs")))
    sums = sizes.groupBy("source").agg(F.sum("chars").alias("chars"), F.sum("docs").alias("docs")).collect()
    totals = {row.source: row.chars for row in sums}
    blank = {row.source for row in sums if row.chars == row.docs}
    if weights is None:
        weights = {source: chars**0.5 for source, chars in totals.items()}
    least = min((w for w in weights.values() if w > 0), default=1.0)
    shares = cycle_shares({source: weights.get(source) or least for source in totals}) if totals else {}

    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("source", "bucket", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("bucket_start"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "chars") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("chars").over(within), F.lit(0)))
    same = F.col("rows.source").eqNullSafe(F.col("starts.source")) & (F.col("rows.bucket") == F.col("starts.bucket"))
    placed = rows.alias("rows").join(starts.alias("starts"), same).select(
        "doc_id", *carry, "rows.source", (F.col("bucket_start") + F.col("before")).alias("start"))

    # One row per source: its share and the slots of its blocks in a cycle.
    cycle = fair_cycle(shares)
    slots: dict = {source: [] for source in shares}
    for slot, source in enumerate(cycle):
        slots[source].append(slot)
    last = {source: (chars - 1) // block_chars for source, chars in totals.items()}
    end = max((last[s] // len(at) * len(cycle) + at[last[s] % len(at)] + 1 for s, at in slots.items()), default=0)
    # The text that a source needs to fill its slots before the end.
    room = {s: min((end // len(cycle) * len(at) + bisect_left(at, end % len(cycle))) * block_chars, most_passes * totals[s])
            if repeat and s not in blank else totals[s] for s, at in slots.items()}
    plan = scratch.spark.createDataFrame([(s, at, totals[s], room[s]) for s, at in slots.items()],
                                         "name string, slots array<int>, chars bigint, room bigint")
    share = F.size("slots")
    passes = F.sequence(F.lit(0).cast("long"), F.expr("(room - 1 - start) div chars"))
    placed = placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))) \
        .select("doc_id", *carry, "source", "start", "slots", "chars", F.explode(passes).alias("pass")) \
        .withColumn("start", F.col("start") + F.col("pass") * F.col("chars")) \
        .withColumn("block", F.floor(F.col("start") / block_chars))
    return placed.select(
        "doc_id", "source", "block",
        (F.floor(F.col("block") / share) * len(cycle) + F.get("slots", (F.col("block") % share).cast("int")))
        .cast("long").alias("slot"),
        (F.col("start") % block_chars).alias("place"), "pass", *carry)
