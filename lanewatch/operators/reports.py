"""Dashboard and analytics reports over lane observations.

Every report is a grouping with partial (map-side) aggregation, so a hot port
or crossing costs one partial row per task before the shuffle.  Filters are
plain column predicates that Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions import (
    coerce_int,
    feed_date,
    has_text,
    hour_of_day,
    normalize_key,
    strip_ws,
)
from lanewatch.functions.clock import mountain_time_of_day
from lanewatch.operators.filters import filter_members, filter_null_or_range

PROFILE_COLUMNS = ["date", "hour_mdt", "delay_minutes", "lanes_open"]

# Lane dimensions the dashboard filters on, and their saved lane choice.
SAVED_LANE = {"lane_type": "passenger", "lane_subtype": "standard"}


def name_key(c: str = "crossing_name") -> Column:
    return normalize_key(c).alias("name_key")


def lane_identity(port: str = "port_number") -> list[Column]:
    """A lane: (port, name_key, lane_type, lane_subtype)."""
    return [F.col(port), name_key(), F.col("lane_type"), F.col("lane_subtype")]


def delay_sums(df: DataFrame, keys: Sequence) -> DataFrame:
    """Sums of delay_minutes and lanes_open read as whole numbers; null if a group has none."""
    return df.groupBy(*keys).agg(
        F.sum(coerce_int("delay_minutes")).alias("delay_minutes"),
        F.sum(coerce_int("lanes_open")).alias("lanes_open"))


def saved_filters(port_name: str, crossing_name: str, lane_type: str = "passenger",
                  lane_subtype: str = "standard") -> dict[str, list[str]]:
    return {"port_name": [port_name], "crossing_name": [crossing_name],
            "lane_type": [lane_type], "lane_subtype": [lane_subtype]}


def hourly_delay_profile(observations: DataFrame) -> DataFrame:
    """Summed delay and open lanes by feed date and Mountain hour.

    Takes normalised observations that already passed the dashboard's filters;
    a null hour is its own group and a reading repeated in several pulls counts
    each time.
    """
    return delay_sums(observations.withColumn("hour_mdt", hour_of_day("time_mdt")),
                      ["date", "hour_mdt"]).select(*PROFILE_COLUMNS)


def dashboard_rows(lanes: DataFrame, filters: dict[str, list[str]]) -> DataFrame:
    """Raw lane rows passing the member filters and the port-number range.

    The member values are non-empty, so testing them before normalisation
    (where '' becomes null) gives the same rows and lets the scan skip data.
    """
    return filter_null_or_range(filter_members(lanes, filters))


def delay_visual_totals(profile: DataFrame) -> DataFrame:
    """Average of the displayed delay sums, per date and (null date) overall."""
    per_date = profile.groupBy("date").agg(F.avg("delay_minutes").alias("avg_delay"))
    overall = profile.agg(F.avg("delay_minutes").alias("avg_delay")).select(
        F.lit(None).cast("string").alias("date"), "avg_delay")
    return per_date.unionByName(overall)


def filter_domains(lanes: DataFrame, filters: dict[str, list[str]]) -> DataFrame:
    """Distinct choices of each dashboard filter, null included once.

    Lane type, subtype and port list all values; crossing lists those left by
    the other three filters.
    """
    def domain(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.lit(column).alias("filter_name"),
                         F.col(column).alias("value")).distinct()

    others = {k: v for k, v in filters.items() if k != "crossing_name"}
    return (domain(lanes, "lane_type")
            .unionByName(domain(lanes, "lane_subtype"))
            .unionByName(domain(lanes, "port_name"))
            .unionByName(domain(filter_members(lanes, others), "crossing_name")))


def ordered_profile(profile: DataFrame) -> DataFrame:
    """Profile rows numbered by calendar date, then hour (null hour first).

    Dates that do not parse as M/d/yyyy come last, by text.  The numbering is
    one global sort; the profile has one row per date and hour, so its size is
    bounded by the calendar, not by the data.
    """
    parsed = feed_date("date")
    order = Window.orderBy(parsed.asc_nulls_last(), F.col("date").asc_nulls_last(),
                           F.col("hour_mdt").asc_nulls_first())
    return profile.select(F.row_number().over(order).alias("row_order"), *PROFILE_COLUMNS)


def delay_profile_all_crossings(observations: DataFrame) -> DataFrame:
    """Summed delay and open lanes by crossing, lane, feed date and Mountain hour."""
    keys = ["port_name", "crossing_name", "lane_type", "lane_subtype", "date", "hour_mdt"]
    return delay_sums(filter_null_or_range(observations)
                      .withColumn("hour_mdt", hour_of_day("time_mdt")), keys)


def reading_staleness(observations: DataFrame) -> DataFrame:
    """How far reported Mountain clocks lag the pull, per lane.

    lag is the pull's Mountain wall clock minus time_mdt in whole minutes
    (rounded down), folded into -720..719; positive means an older reading.
    """
    pulled_seconds = mountain_time_of_day("snapshot_ts")
    reading_seconds = (F.substring("time_mdt", 1, 2).cast("int") * 3600
                       + F.substring("time_mdt", 4, 2).cast("int") * 60
                       + F.substring("time_mdt", 7, 2).cast("int"))
    minutes = F.floor((pulled_seconds - reading_seconds) / F.lit(60))
    lag = (F.pmod(minutes + F.lit(720), F.lit(1440)) - F.lit(720)).cast("int")
    return (observations.where(F.col("time_mdt").isNotNull())
            .select(*lane_identity(), lag.alias("lag"))
            .groupBy("port_number", "name_key", "lane_type", "lane_subtype")
            .agg(F.count("*").alias("readings"), F.avg("lag").alias("mean_lag"),
                 F.max("lag").alias("max_lag"), F.min("lag").alias("min_lag")))


def open_lane_utilization(observations: DataFrame) -> DataFrame:
    """Share of maximum lanes open on standard lanes, by crossing, type, date and hour."""
    open_n, max_n = coerce_int("lanes_open"), coerce_int("max_lanes")
    rows = (observations.where(F.col("lane_subtype") == F.lit("standard"))
            .select("port_number", name_key(), "lane_type", "date",
                    hour_of_day("time_mdt").alias("hour_mdt"),
                    open_n.alias("_open"), max_n.alias("_max"))
            .where(F.col("_open").isNotNull() & (F.col("_max") > 0)))
    return (rows.groupBy("port_number", "name_key", "lane_type", "date", "hour_mdt")
            .agg((F.sum("_open") / F.sum("_max")).alias("utilization"),
                 F.count("*").alias("readings")))


def daily_top_delays(lanes: DataFrame, k: int = 3) -> DataFrame:
    """The k lanes with the longest reported delay on each feed date.

    Per lane and date the largest whole-number delay; lanes without one are
    skipped.  Ranked per date by delay descending, then lane ascending.  The
    ranking window holds one row per lane and date, after the aggregation.
    """
    per_lane = (lanes.select("date", strip_ws("port_name").alias("port_name"), name_key(),
                             "lane_type", "lane_subtype", coerce_int("delay_minutes").alias("_d"))
                .groupBy("date", "port_name", "name_key", "lane_type", "lane_subtype")
                .agg(F.max("_d").alias("max_delay"))
                .where(F.col("max_delay").isNotNull()))
    order = Window.partitionBy("date").orderBy(
        F.col("max_delay").desc(), F.col("port_name").asc_nulls_first(),
        F.col("name_key").asc_nulls_first(), F.col("lane_type").asc_nulls_first(),
        F.col("lane_subtype").asc_nulls_first())
    return (per_lane.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("date", "rank", "port_name", "name_key", "lane_type", "lane_subtype",
                    "max_delay"))


def weekday_hour_delay(observations: DataFrame) -> DataFrame:
    """Mean whole-number delay per lane, weekday of the feed date and Mountain hour."""
    rows = (observations.select(
        *lane_identity(),
        F.date_format(feed_date("date"), "EEEE").alias("weekday"),
        hour_of_day("time_mdt").alias("hour_mdt"),
        coerce_int("delay_minutes").alias("_d"))
        .where(F.col("weekday").isNotNull() & F.col("hour_mdt").isNotNull()
               & F.col("_d").isNotNull()))
    return (rows.groupBy("port_number", "name_key", "lane_type", "lane_subtype", "weekday",
                         "hour_mdt")
            .agg(F.avg("_d").alias("mean_delay"), F.count("*").alias("readings")))


def border_daily_totals(lanes: DataFrame) -> DataFrame:
    """Readings, summed delay and open lanes per stripped border and feed date."""
    delay, open_n = coerce_int("delay_minutes"), coerce_int("lanes_open")
    return (lanes.select(strip_ws("border").alias("border"), "date",
                         delay.alias("_d"), open_n.alias("_o"))
            .groupBy("border", "date")
            .agg(F.count("_d").alias("readings"), F.sum("_d").alias("delay_minutes"),
                 F.sum("_o").alias("lanes_open")))


def lane_status_mix(lanes: DataFrame) -> DataFrame:
    """Row counts per crossing, date and exact lane status ('' counted as null)."""
    return (lanes.select("port_number", name_key(), "date",
                         F.nullif(F.col("operational_status"), F.lit("")).alias("operational_status"))
            .groupBy("port_number", "name_key", "date", "operational_status")
            .agg(F.count("*").alias("rows")))


def special_lane_savings(lanes: DataFrame) -> DataFrame:
    """Minutes each special lane saves against the standard lane beside it, by Mountain hour of the pull.

    Lanes are compared within one port record of one pull, where both report a
    whole-number delay; records appended twice count once.
    """
    record = ["snapshot_ts", "port_ordinal", "port_number", "name_key", "lane_type"]
    delays = (lanes.select("snapshot_ts", "port_ordinal", *lane_identity(), coerce_int("delay_minutes").alias("_d"))
              .where(F.col("_d").isNotNull())
              .groupBy(*record, "lane_subtype").agg(F.max("_d").alias("_d")))
    standard = F.max(F.when(F.col("lane_subtype") == F.lit("standard"), F.col("_d"))).over(Window.partitionBy(*record))
    pairs = (delays.withColumn("_saved", standard - F.col("_d"))
             .where((F.col("lane_subtype") != F.lit("standard")) & F.col("_saved").isNotNull())
             .withColumn("hour_mdt", F.floor(mountain_time_of_day("snapshot_ts") / 3600).cast("int")))
    return (pairs.groupBy("port_number", "name_key", "lane_type", "lane_subtype", "hour_mdt")
            .agg(F.count("*").alias("pairs"), F.avg("_saved").alias("mean_saved"),
                 F.count_if(F.col("_saved") > 0).alias("faster")))


def approx_delay_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of whole-number delay per lane and hour.

    percentile_approx keeps a mergeable sketch per group, so the aggregation
    is partial on the map side; its rank error is at most readings/accuracy.
    """
    rows = (observations.select(strip_ws("port_name").alias("port_name"), name_key(),
                                "lane_type", "lane_subtype",
                                hour_of_day("time_mdt").alias("hour_mdt"),
                                coerce_int("delay_minutes").alias("_d"))
            .where(F.col("hour_mdt").isNotNull() & F.col("_d").isNotNull()))
    q = F.percentile_approx("_d", [0.5, 0.9], accuracy)
    return (rows.groupBy("port_name", "name_key", "lane_type", "lane_subtype", "hour_mdt")
            .agg(F.count("*").alias("readings"), q.alias("_q"))
            .select("port_name", "name_key", "lane_type", "lane_subtype", "hour_mdt", "readings",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def approx_active_lanes(lanes: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct lanes with a timed reading per feed date (HyperLogLog++)."""
    lane_hash = F.xxhash64(F.col("port_number"), normalize_key("crossing_name"),
                           F.col("lane_type"), F.col("lane_subtype"))
    return (lanes.where(has_text("update_time"))
            .groupBy("date")
            .agg(F.approx_count_distinct(lane_hash, rsd).alias("lanes")))


def preview_limit(observations: DataFrame, n: int = 5) -> DataFrame:
    """The first n observations by pull time, slot, then record position."""
    return (observations.orderBy("snapshot_ts", "slot", "port_ordinal")
            .limit(n).drop("slot"))
