"""Reports kept as stored summaries, so that new data is folded in without reading history again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions import coerce_int, hour_of_day, utc_date
from lanewatch.operators.filters import filter_null_or_range
from lanewatch.operators.timeline import CROSSING, timed_readings

PROFILE_KEYS = ["port_name", "crossing_name", "lane_type", "lane_subtype", "date", "hour_mdt"]
_SUMS = ("delay_minutes", "lanes_open")
_PARTS = ("rows", *[f"{kind}_{c}" for c in _SUMS for kind in ("sum", "count")])


def profile_parts(observations: DataFrame, copies: str | None = None) -> DataFrame:
    """The all-crossings profile in parts that add up: rows, sums and counts of numbers by cell.

    `copies` names a column that says how often each row counts, less than 0 for
    removed rows.  Takes normalised observations.
    """
    times = F.col(copies) if copies else F.lit(1).cast("bigint")
    numbers = {c: coerce_int(c) for c in _SUMS}
    parts = [F.sum(times).alias("rows")]
    for c, number in numbers.items():
        parts += [F.coalesce(F.sum(number * times), F.lit(0)).alias(f"sum_{c}"),
                  F.coalesce(F.sum(F.when(number.isNotNull(), times)), F.lit(0)).alias(f"count_{c}")]
    return filter_null_or_range(observations).withColumn("hour_mdt", hour_of_day("time_mdt")) \
        .groupBy(*PROFILE_KEYS).agg(*parts)


def add_parts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored profile parts with `changes` added; cells without rows are gone."""
    added = stored.select(*PROFILE_KEYS, *_PARTS).unionByName(changes.select(*PROFILE_KEYS, *_PARTS))
    return added.groupBy(*PROFILE_KEYS).agg(*[F.sum(c).alias(c) for c in _PARTS]).where("rows > 0")


def profile_from_parts(parts: DataFrame) -> DataFrame:
    """The profile as the dashboard shows it: a sum is null where no row had a number."""
    return parts.select(*PROFILE_KEYS, *[F.when(F.col(f"count_{c}") > 0, F.col(f"sum_{c}")).alias(c) for c in _SUMS])


def changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells of the profile `new` that `old` lacks or shows with another sum; both sums are given."""
    sides = [df.select(*PROFILE_KEYS, F.lit(side).alias("side"), F.struct(*_SUMS).alias("shown"))
             for side, df in (("old", old), ("new", new))]
    shown = lambda side: F.max(F.when(F.col("side") == side, F.col("shown"))).alias(side)
    cells = sides[0].unionByName(sides[1]).groupBy(*PROFILE_KEYS).agg(shown("old"), shown("new"))
    return cells.where("new is not null and not (old <=> new)").select(
        *PROFILE_KEYS, F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
        *[F.col(f"old.{c}").alias(f"old_{c}") for c in _SUMS], *[F.col(f"new.{c}").alias(c) for c in _SUMS])


def daily_reading_sketches(observations: DataFrame, log2_buckets: int = 12) -> DataFrame:
    """One summary for each crossing and UTC date of pulls: a sketch of the distinct readings they carried.

    A reading is a lane's report at its true instant.  Sketches of any dates can
    be united, and a reading that several of them hold counts once.  A sketch
    takes at most a few kilobytes.
    """
    reading = F.xxhash64("lane_type", "lane_subtype", "reading_ts")
    return timed_readings(observations).groupBy(*CROSSING, utc_date("snapshot_ts").alias("pull_date")).agg(
        F.hll_sketch_agg(reading, F.lit(log2_buckets)).alias("readings"))


def monthly_readings(sketches: DataFrame) -> DataFrame:
    """Dates with readings and about how many distinct readings each crossing had by month, from its daily summaries."""
    return sketches.groupBy(*CROSSING, F.date_format("pull_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("days"), F.hll_sketch_estimate(F.hll_union_agg("readings")).alias("readings"))
