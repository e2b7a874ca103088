"""The delay dashboard and the analytics reports over lane history.

The dashboard's saved choice is one crossing and the passenger standard lane;
SAVED_PORT and SAVED_CROSSING are its defaults and every job takes others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions import feed_date
from lanewatch.operators import intervals, reports, series, timeline
from lanewatch.operators.crossings import fastest_crossing as fastest_by_hour
from lanewatch.operators.forecast import delay_reports, forecast_delays, forecast_next_hours
from lanewatch.operators.reshape import normalize_lanes
from lanewatch.session import checkpoint_root
from lanewatch.sources.rss import rss_archive_lanes
from lanewatch.plans import sqltext as sql
from lanewatch.sources.tables import read_table

SAVED_PORT = "Harrow Bend"
SAVED_CROSSING = "Lower Ferry Road"
SAVED_LANE_TYPE = "passenger"
SAVED_LANE_SUBTYPE = "standard"


def saved_filters(port_name: str = SAVED_PORT, crossing_name: str = SAVED_CROSSING,
                  lane_type: str = SAVED_LANE_TYPE,
                  lane_subtype: str = SAVED_LANE_SUBTYPE) -> dict[str, list[str]]:
    return reports.saved_filters(port_name, crossing_name, lane_type, lane_subtype)


def read_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lane_history")


def dashboard_observations(spark: SparkSession, tables_dir: str, filters=None,
                           midnight: bool = False) -> DataFrame:
    """Normalised history rows the dashboard shows; filters reach the Parquet scan."""
    rows = reports.dashboard_rows(read_lanes(spark, tables_dir), filters or saved_filters())
    return normalize_lanes(rows, midnight=midnight)


def hourly_delay_profile(spark: SparkSession, tables_dir: str, port_name: str = SAVED_PORT,
                         crossing_name: str = SAVED_CROSSING, lane_type: str = SAVED_LANE_TYPE,
                         lane_subtype: str = SAVED_LANE_SUBTYPE) -> DataFrame:
    """Summed delay and open lanes by feed date and Mountain hour for one crossing lane."""
    filters = saved_filters(port_name, crossing_name, lane_type, lane_subtype)
    return reports.hourly_delay_profile(dashboard_observations(spark, tables_dir, filters))


def midnight_delay_profile(spark: SparkSession, tables_dir: str, port_name: str = SAVED_PORT,
                           crossing_name: str = SAVED_CROSSING) -> DataFrame:
    """The dashboard profile with 'At Midnight' read as 00:00 local time."""
    filters = saved_filters(port_name, crossing_name)
    return reports.hourly_delay_profile(
        dashboard_observations(spark, tables_dir, filters, midnight=True))


def delay_visual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average of the displayed hourly delay sums, per date and overall."""
    return reports.delay_visual_totals(hourly_delay_profile(spark, tables_dir))


def ordered_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard profile numbered by calendar date, then hour."""
    return reports.ordered_profile(hourly_delay_profile(spark, tables_dir))


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choices offered by each dashboard filter."""
    return reports.filter_domains(read_lanes(spark, tables_dir), saved_filters())


def archive_delay_profile(spark: SparkSession, tables_dir: str, port_name: str = SAVED_PORT,
                          crossing_name: str = SAVED_CROSSING) -> DataFrame:
    """The dashboard profile over the archived RSS pulls."""
    lanes = rss_archive_lanes(read_table(spark, tables_dir, "rss_archive"))
    rows = reports.dashboard_rows(lanes, saved_filters(port_name, crossing_name))
    return reports.hourly_delay_profile(rows)


def delay_profile_all_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_profile_all_crossings(normalize_lanes(read_lanes(spark, tables_dir)))


def reading_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reading_staleness(normalize_lanes(read_lanes(spark, tables_dir)))


def open_lane_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_lanes(spark, tables_dir).where(F.col("lane_subtype") == "standard")
    return reports.open_lane_utilization(normalize_lanes(rows))


def daily_top_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_top_delays(read_lanes(spark, tables_dir))


def weekday_hour_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_hour_delay(normalize_lanes(read_lanes(spark, tables_dir)))


def border_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.border_daily_totals(read_lanes(spark, tables_dir))


def lane_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lane_status_mix(read_lanes(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_delay_quantiles(normalize_lanes(read_lanes(spark, tables_dir)))


def approx_active_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_active_lanes(read_lanes(spark, tables_dir))


def lane_closure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.lane_closure_episodes(read_lanes(spark, tables_dir))


def lane_state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.lane_state_as_of(read_lanes(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str, max_gap_minutes: int = 120) -> DataFrame:
    return timeline.reading_gaps(read_lanes(spark, tables_dir), max_gap_minutes)


def notice_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.notice_timeline(read_lanes(spark, tables_dir))


def reading_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lane's readings as a time series of true instants."""
    return _readings(spark, tables_dir)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.reading_series(normalize_lanes(read_lanes(spark, tables_dir)))


def time_weighted_delay(spark: SparkSession, tables_dir: str, max_hold_minutes: int = 120) -> DataFrame:
    """Mean delay of each lane by hour, weighted by how long each reading held."""
    return intervals.time_weighted_delay(_readings(spark, tables_dir), max_hold_minutes)


def concurrent_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most lanes of each crossing closed at once, when that first happened and for how long in all."""
    lanes = read_lanes(spark, tables_dir).withColumn("name_key", reports.name_key())
    return intervals.concurrent_closures(lanes, timeline.lane_closure_episodes(lanes))


def delay_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which a lane's usual delay shifted, with the level before and after."""
    return series.delay_change_points(_readings(spark, tables_dir))


def delay_spillover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crossing's delays follow those of another crossing of its port, and how many hours later."""
    return series.delay_spillover(_readings(spark, tables_dir))


def special_lane_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes saved by each special lane, by crossing and hour of day."""
    return reports.special_lane_savings(read_lanes(spark, tables_dir))


def delay_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date | None = None,
                   holdout_days: int = 14) -> DataFrame:
    """Forecast each lane-hour of the days from `cutoff` on, learnt from the days before.

    Without a cutoff, the last `holdout_days` feed dates are held out.
    """
    obs = normalize_lanes(read_lanes(spark, tables_dir))
    if cutoff is None:
        last = obs.agg(F.max(feed_date("date"))).first()[0]
        if last is None:
            cutoff = dt.date(1970, 1, 1)
        else:
            cutoff = last - dt.timedelta(days=holdout_days - 1)
    return forecast_delays(obs, cutoff)


def next_hours_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None,
                        holdout_days: int = 7) -> DataFrame:
    """Forecast each lane's delay one to three hours ahead, for every hour from two after `cutoff` (UTC) on.

    Without a cutoff, the last `holdout_days` before the latest reading are forecast.
    """
    checkpoint_root(spark)  # the reports are read several times, the history once
    reports = delay_reports(normalize_lanes(read_lanes(spark, tables_dir))).checkpoint()
    if cutoff is None:
        last = reports.agg(F.unix_seconds(F.max("reading_ts"))).first()[0] or 0
        cutoff = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=last) - dt.timedelta(days=holdout_days)
    return forecast_next_hours(reports, cutoff)


def fastest_crossing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each crossing was its port's fastest by hour of day, and the minutes lost by choosing it."""
    return fastest_by_hour(read_lanes(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _profile_sql(port_name: str = SAVED_PORT, crossing_name: str = SAVED_CROSSING,
                 midnight: bool = False) -> str:
    where = (f"port_name = {sql.quote(port_name)} AND crossing_name = {sql.quote(crossing_name)} "
             f"AND lane_type = {sql.quote(SAVED_LANE_TYPE)} AND lane_subtype = {sql.quote(SAVED_LANE_SUBTYPE)} "
             f"AND {sql.port_in_range()}")
    return f"""
SELECT "date", CAST(substr(time_mdt, 1, 2) AS INTEGER) AS hour_mdt,
       CAST(sum({sql.coerce_int('delay_minutes')}) AS BIGINT) AS delay_minutes,
       CAST(sum({sql.coerce_int('lanes_open')}) AS BIGINT) AS lanes_open
FROM ({sql.normalized_lanes(midnight=midnight)}) WHERE {where}
GROUP BY ALL"""


HOURLY_DELAY_PROFILE_SQL = _profile_sql()

MIDNIGHT_DELAY_PROFILE_SQL = _profile_sql(midnight=True)

DELAY_VISUAL_TOTALS_SQL = f"""
SELECT "date", avg(delay_minutes) AS avg_delay FROM ({HOURLY_DELAY_PROFILE_SQL}) GROUP BY "date"
UNION ALL
SELECT NULL, avg(delay_minutes) FROM ({HOURLY_DELAY_PROFILE_SQL})"""

ORDERED_PROFILE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY try_strptime("date", '%m/%d/%Y') NULLS LAST, "date" NULLS LAST,
                               hour_mdt NULLS FIRST) AS INTEGER) AS row_order, *
FROM ({HOURLY_DELAY_PROFILE_SQL})"""

DELAY_PROFILE_ALL_CROSSINGS_SQL = f"""
SELECT port_name, crossing_name, lane_type, lane_subtype, "date",
       CAST(substr(time_mdt, 1, 2) AS INTEGER) AS hour_mdt,
       CAST(sum({sql.coerce_int('delay_minutes')}) AS BIGINT) AS delay_minutes,
       CAST(sum({sql.coerce_int('lanes_open')}) AS BIGINT) AS lanes_open
FROM ({sql.normalized_lanes()}) WHERE {sql.port_in_range()}
GROUP BY ALL"""

FILTER_DOMAINS_SQL = f"""
SELECT DISTINCT 'lane_type' AS filter_name, lane_type AS value FROM lane_history
UNION ALL SELECT DISTINCT 'lane_subtype', lane_subtype FROM lane_history
UNION ALL SELECT DISTINCT 'port_name', port_name FROM lane_history
UNION ALL SELECT DISTINCT 'crossing_name', crossing_name FROM lane_history
  WHERE port_name = {sql.quote(SAVED_PORT)} AND lane_type = {sql.quote(SAVED_LANE_TYPE)}
    AND lane_subtype = {sql.quote(SAVED_LANE_SUBTYPE)}"""

_NAME_KEY = sql.normalize_key("crossing_name")

BORDER_DAILY_TOTALS_SQL = f"""
SELECT {sql.strip('border')} AS border, "date",
       count({sql.coerce_int('delay_minutes')}) AS readings,
       CAST(sum({sql.coerce_int('delay_minutes')}) AS BIGINT) AS delay_minutes,
       CAST(sum({sql.coerce_int('lanes_open')}) AS BIGINT) AS lanes_open
FROM lane_history GROUP BY ALL"""

LANE_STATUS_MIX_SQL = f"""
SELECT port_number, {_NAME_KEY} AS name_key, "date", nullif(operational_status, '') AS operational_status,
       count(*) AS "rows"
FROM lane_history GROUP BY ALL"""

DAILY_TOP_DELAYS_SQL = f"""
SELECT "date", CAST(rank AS INTEGER) AS rank, port_name, name_key, lane_type, lane_subtype, max_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY "date" ORDER BY max_delay DESC, port_name NULLS FIRST,
         name_key NULLS FIRST, lane_type NULLS FIRST, lane_subtype NULLS FIRST) AS rank
  FROM (SELECT "date", {sql.strip('port_name')} AS port_name, {_NAME_KEY} AS name_key, lane_type,
               lane_subtype, max({sql.coerce_int('delay_minutes')}) AS max_delay
        FROM lane_history GROUP BY ALL HAVING max_delay IS NOT NULL))
WHERE rank <= 3"""

WEEKDAY_HOUR_DELAY_SQL = f"""
SELECT port_number, {_NAME_KEY} AS name_key, lane_type, lane_subtype,
       dayname(try_strptime("date", '%m/%d/%Y')) AS weekday,
       CAST(substr(time_mdt, 1, 2) AS INTEGER) AS hour_mdt,
       avg({sql.coerce_int('delay_minutes')}) AS mean_delay, count(*) AS readings
FROM ({sql.normalized_lanes()})
WHERE try_strptime("date", '%m/%d/%Y') IS NOT NULL AND time_mdt IS NOT NULL
  AND {sql.coerce_int('delay_minutes')} IS NOT NULL
GROUP BY ALL"""

OPEN_LANE_UTILIZATION_SQL = f"""
SELECT port_number, {_NAME_KEY} AS name_key, lane_type, "date",
       CAST(substr(time_mdt, 1, 2) AS INTEGER) AS hour_mdt,
       sum(o) / sum(m) AS utilization, count(*) AS readings
FROM (SELECT *, {sql.coerce_int('lanes_open')} AS o, {sql.coerce_int('max_lanes')} AS m
      FROM ({sql.normalized_lanes()}) WHERE lane_subtype = 'standard')
WHERE o IS NOT NULL AND m > 0
GROUP BY ALL"""

READING_STALENESS_SQL = f"""
SELECT port_number, name_key, lane_type, lane_subtype, count(*) AS readings, avg(lag) AS mean_lag,
       CAST(max(lag) AS INTEGER) AS max_lag, CAST(min(lag) AS INTEGER) AS min_lag
FROM (SELECT port_number, {_NAME_KEY} AS name_key, lane_type, lane_subtype,
             ((floor((epoch(CAST(timezone('America/Denver', snapshot_ts) AS TIME))
                      - epoch(CAST(time_mdt AS TIME))) / 60) + 720) % 1440 + 1440) % 1440 - 720 AS lag
      FROM ({sql.normalized_lanes()}) WHERE time_mdt IS NOT NULL)
GROUP BY ALL"""

_LANE = f"port_number, {_NAME_KEY} AS name_key, lane_type, lane_subtype"
_LANE_COLS = "port_number, name_key, lane_type, lane_subtype"
# Ties on port_ordinal are broken by the values themselves, nulls lowest, as Spark orders structs.
_ROW_KEY = ("{'o': port_ordinal, 'dn': delay_minutes IS NOT NULL, 'd': delay_minutes, "
            "'un': update_time IS NOT NULL, 'u': update_time}")

LANE_CLOSURE_EPISODES_SQL = f"""
WITH per_pull AS (
  SELECT {_LANE}, snapshot_ts,
         arg_max_null(operational_status, {{'o': port_ordinal, 'n': operational_status IS NOT NULL,
                                       's': operational_status}}) AS status
  FROM lane_history GROUP BY ALL),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY {_LANE_COLS} ORDER BY snapshot_ts)
          - row_number() OVER (PARTITION BY {_LANE_COLS}, coalesce(status = 'Lanes Closed', false)
                               ORDER BY snapshot_ts) AS run
  FROM per_pull)
SELECT {_LANE_COLS}, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts, count(*) AS pulls
FROM runs WHERE status = 'Lanes Closed' GROUP BY {_LANE_COLS}, run"""

LANE_STATE_AS_OF_SQL = f"""
WITH per_pull AS (
  SELECT {_LANE}, snapshot_ts, arg_max_null(delay_minutes, {_ROW_KEY}) AS delay_minutes,
         arg_max_null(update_time, {_ROW_KEY}) AS update_time
  FROM lane_history GROUP BY ALL)
SELECT {_LANE_COLS}, snapshot_ts,
  last_value(CASE WHEN {sql.has_text('delay_minutes')} THEN delay_minutes END IGNORE NULLS)
    OVER (PARTITION BY {_LANE_COLS} ORDER BY snapshot_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS delay_minutes,
  last_value(CASE WHEN {sql.has_text('update_time')} THEN update_time END IGNORE NULLS)
    OVER (PARTITION BY {_LANE_COLS} ORDER BY snapshot_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS update_time
FROM per_pull"""

READING_GAPS_SQL = f"""
SELECT {_LANE_COLS}, gap_start, snapshot_ts AS gap_end,
       CAST(floor((epoch_us(snapshot_ts) - epoch_us(gap_start)) / 60000000) AS BIGINT) AS gap_minutes
FROM (SELECT *, lag(snapshot_ts) OVER (PARTITION BY {_LANE_COLS} ORDER BY snapshot_ts) AS gap_start
      FROM (SELECT DISTINCT {_LANE}, snapshot_ts FROM lane_history WHERE {sql.has_text('update_time')}))
WHERE gap_start IS NOT NULL AND epoch_us(snapshot_ts) - epoch_us(gap_start) > 7200000000"""

NOTICE_TIMELINE_SQL = f"""
WITH per_pull AS (
  SELECT port_number, {_NAME_KEY} AS name_key, snapshot_ts,
         nullif(arg_min_null(construction_notice, {{'o': port_ordinal, 'n': construction_notice IS NOT NULL,
                                               'c': construction_notice}}), '') AS notice
  FROM lane_history GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(snapshot_ts) OVER w IS NULL OR notice IS DISTINCT FROM lag(notice) OVER w
                 THEN 1 ELSE 0 END AS change
  FROM per_pull WINDOW w AS (PARTITION BY port_number, name_key ORDER BY snapshot_ts)),
periods AS (
  SELECT *, sum(change) OVER (PARTITION BY port_number, name_key ORDER BY snapshot_ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM marked)
SELECT port_number, name_key, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts,
       first(notice) AS notice, count(*) AS pulls
FROM periods GROUP BY port_number, name_key, period"""
