"""Jobs that apply one column function to every lane history row.

Each returns the input column(s) next to the result, so the function can be
checked row by row over the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch import functions as lw
from lanewatch.operators import reshape
from lanewatch.operators.filters import filter_named_crossings as keep_named
from lanewatch.operators.filters import filter_null_or_range as keep_in_range
from lanewatch.operators.filters import filter_members as keep_members
from lanewatch.operators.lookups import attach_port_ids as add_port_ids
from lanewatch.sources.tables import read_table
from lanewatch.plans import sqltext as sql
from lanewatch.schemas import LANE_COLUMNS, UPDATE_TIME_PATTERN


def read_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lane_history")


def _clock(update_time):
    return lw.extract_clock(lw.noon_alias(update_time))


def _zone(update_time):
    return lw.extract_zone(lw.noon_alias(update_time))


def _time(update_time):
    return lw.parse_clock(lw.repair_zero_hour(_clock(update_time)))


def noon_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lanes(spark, tables_dir).select(
        "update_time", lw.noon_alias("update_time").alias("result"))


def extract_clock_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lanes(spark, tables_dir).select(
        "update_time", _clock("update_time").alias("clock"), _zone("update_time").alias("time_zone"))


def repair_zero_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    clock = _clock("update_time")
    return read_lanes(spark, tables_dir).select(
        "update_time", clock.alias("clock"), lw.repair_zero_hour(clock).alias("result"))


def parse_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    clock = lw.repair_zero_hour(_clock("update_time"))
    return read_lanes(spark, tables_dir).select(
        "update_time", clock.alias("clock"), lw.parse_clock(clock).alias("time"))


def zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    zone = _zone("update_time")
    return read_lanes(spark, tables_dir).select(
        zone.alias("time_zone"), lw.zone_region(zone).alias("region"))


def _with_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    lanes = read_lanes(spark, tables_dir)
    return reshape.with_observation_times(lanes, snapshot_ts=F.col("snapshot_ts"))


def to_mountain_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_times(spark, tables_dir).select("date", "snapshot_ts", "time", "time_zone",
                                                 "time_mdt")


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_times(spark, tables_dir).select(
        "time_mdt", lw.hour_of_day("time_mdt").alias("hour_mdt"))


def normalize_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lanes(spark, tables_dir).select(
        "crossing_name", lw.normalize_key("crossing_name").alias("key"))


def coerce_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lanes(spark, tables_dir).select(
        "delay_minutes", "lanes_open",
        lw.coerce_int("delay_minutes").alias("delay_int"),
        lw.coerce_int("lanes_open").alias("lanes_open_int"))


def non_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lanes(spark, tables_dir).select(
        "crossing_name", "hours",
        lw.non_blank("crossing_name").alias("crossing_name_nb"),
        lw.non_blank("hours").alias("hours_nb"))


def empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.empty_to_null(read_lanes(spark, tables_dir))


def normalize_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.normalize_lanes(read_lanes(spark, tables_dir))


def align_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = read_table(spark, tables_dir, "lane_state").schema
    return reshape.align_schema(read_lanes(spark, tables_dir), target)


def lane_merge_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    ports = read_table(spark, tables_dir, "border_ports")
    rows = add_port_ids(read_lanes(spark, tables_dir), ports)
    return rows.select("crossing_name", "port_id", "lane_type", "lane_subtype",
                       lw.lane_merge_key().alias("merge_key"))


def filter_named_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_named(read_lanes(spark, tables_dir)).select("snapshot_ts", "port_ordinal",
                                                            *LANE_COLUMNS)


def filter_null_or_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_in_range(read_lanes(spark, tables_dir)).select("snapshot_ts", "port_ordinal",
                                                               *LANE_COLUMNS)


def filter_members(spark: SparkSession, tables_dir: str, port_name: str | None = None,
                   crossing_name: str | None = None) -> DataFrame:
    from lanewatch.plans.dashboard import SAVED_CROSSING, SAVED_PORT, saved_filters
    chosen = saved_filters(port_name or SAVED_PORT, crossing_name or SAVED_CROSSING)
    return keep_members(read_lanes(spark, tables_dir), chosen).select(
        "snapshot_ts", "port_ordinal", *LANE_COLUMNS)


def first_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull, port number and crossing key: the first non-blank hours in document order."""
    return (read_lanes(spark, tables_dir)
            .groupBy("snapshot_ts", "port_number", lw.normalize_key("crossing_name").alias("name_key"))
            .agg(lw.first_non_blank("hours", "port_ordinal").alias("hours")))


__all__ = [
    "align_schema", "coerce_int", "empty_to_null", "extract_clock_zone", "filter_members",
    "filter_named_crossings", "filter_null_or_range", "first_non_empty", "hour_of_day",
    "lane_merge_key", "non_blank", "noon_alias", "normalize_key", "normalize_lanes",
    "parse_clock", "repair_zero_hour", "to_mountain_time", "zone_lookup",
]


# ---------------------------------------------------------------- reference SQL (DuckDB)

_P = sql.quote(UPDATE_TIME_PATTERN)
_UT = "regexp_replace(update_time, 'At Noon', 'At 12:00 pm', 'g')"
_CLOCK = f"nullif(regexp_extract({_UT}, {_P}, 1), '')"
_REPAIRED = f"regexp_replace({_CLOCK}, '^0:', '12:')"

NOON_ALIAS_SQL = f"SELECT update_time, {_UT} AS result FROM lane_history"

EXTRACT_CLOCK_ZONE_SQL = (f"SELECT update_time, {_CLOCK} AS clock, "
                          f"nullif(regexp_extract({_UT}, {_P}, 2), '') AS time_zone FROM lane_history")

REPAIR_ZERO_HOUR_SQL = f"SELECT update_time, {_CLOCK} AS clock, {_REPAIRED} AS result FROM lane_history"

PARSE_CLOCK_SQL = f"""
SELECT update_time, clock, CASE WHEN h BETWEEN 1 AND 12 AND mi BETWEEN 0 AND 59
  THEN printf('%02d:%02d:00', h % 12 + CASE WHEN clock LIKE '% pm' THEN 12 ELSE 0 END, mi) END AS "time"
FROM (SELECT *, TRY_CAST(split_part(clock, ':', 1) AS INTEGER) AS h,
             TRY_CAST(substr(split_part(clock, ':', 2), 1, 2) AS INTEGER) AS mi
      FROM (SELECT update_time, {_REPAIRED} AS clock FROM lane_history))"""

ZONE_LOOKUP_SQL = f"""
SELECT time_zone, {sql.zone_region('time_zone')} AS region
FROM (SELECT nullif(regexp_extract({_UT}, {_P}, 2), '') AS time_zone FROM lane_history)"""

NORMALIZE_LANES_SQL = sql.normalized_lanes()

TO_MOUNTAIN_TIME_SQL = f"""
SELECT date_raw AS "date", snapshot_ts, "time", time_zone, time_mdt
FROM ({sql.normalized_lanes(extra='"date" AS date_raw')})"""

HOUR_OF_DAY_SQL = f"""
SELECT time_mdt, CAST(substr(time_mdt, 1, 2) AS INTEGER) AS hour_mdt FROM ({NORMALIZE_LANES_SQL})"""

NORMALIZE_KEY_SQL = f"SELECT crossing_name, {sql.normalize_key('crossing_name')} AS key FROM lane_history"

COERCE_INT_SQL = f"""
SELECT delay_minutes, lanes_open, {sql.coerce_int('delay_minutes')} AS delay_int,
       {sql.coerce_int('lanes_open')} AS lanes_open_int FROM lane_history"""

NON_BLANK_SQL = f"""
SELECT crossing_name, hours, {sql.non_blank('crossing_name')} AS crossing_name_nb,
       {sql.non_blank('hours')} AS hours_nb FROM lane_history"""

EMPTY_TO_NULL_SQL = "SELECT " + ", ".join(
    ["snapshot_ts", "port_ordinal"] + [f"nullif({c}, '') AS {c}" for c in
                                       ["port_number", "border", "port_name", "crossing_name", "hours",
                                        '"date"', "port_status", "construction_notice", "lane_type",
                                        "automation_type", "max_lanes", "update_time", "lane_subtype",
                                        "lanes_open", "operational_status", "delay_minutes"]]
) + " FROM lane_history"

FILTER_NAMED_CROSSINGS_SQL = (f"SELECT * FROM lane_history "
                              f"WHERE {sql.normalize_key('crossing_name')} <> ''")

FILTER_NULL_OR_RANGE_SQL = f"SELECT * FROM lane_history WHERE {sql.port_in_range()}"

FIRST_NON_EMPTY_SQL = f"""
SELECT snapshot_ts, port_number, {sql.normalize_key('crossing_name')} AS name_key,
       arg_min(hours, port_ordinal) FILTER (WHERE {sql.has_text('hours')}) AS hours
FROM lane_history GROUP BY ALL"""
