"""SQL text for the reference queries that state what a job returns.

The reference queries are written for DuckDB over the stored tables (views
under the table names) and test the Spark jobs independently.  These helpers
spell the shared column rules once.
"""

from __future__ import annotations

from lanewatch.functions.text import WHITESPACE
from lanewatch.schemas import UPDATE_TIME_PATTERN, ZONE_REGIONS


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip(expr: str) -> str:
    """Remove surrounding white space of any kind."""
    return f"trim({expr}, {quote(WHITESPACE)})"


def has_text(expr: str) -> str:
    return f"coalesce({strip(expr)} <> '', false)"


def non_blank(expr: str) -> str:
    return f"CASE WHEN {strip(expr)} <> '' THEN {expr} END"


def normalize_key(expr: str) -> str:
    return "lower(" + strip(f"coalesce({expr}, '')") + ")"


def lane_key_part(expr: str) -> str:
    return f"coalesce(lower({strip(f'CAST({expr} AS VARCHAR)')}), 'none')"


def coerce_int(expr: str) -> str:
    s = strip(f"CAST({expr} AS VARCHAR)")
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


def integer_text(expr: str) -> str:
    s = strip(expr)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def port_in_range(expr: str = "port_number", low: int = 10401, high: int = 535504) -> str:
    n = integer_text(expr)
    return f"({n} IS NULL OR {n} BETWEEN {low} AND {high})"


def zone_region(expr: str) -> str:
    cases = " ".join(f"WHEN {quote(k)} THEN {quote(v)}" for k, v in ZONE_REGIONS.items())
    return f"CASE {expr} {cases} END"


def mountain_clock(date_expr: str, ts_expr: str, time_expr: str, zone_expr: str) -> str:
    anchor = (f"coalesce(CAST(try_strptime({date_expr}, '%m/%d/%Y') AS DATE), "
              f"CAST(timezone('UTC', {ts_expr}) AS DATE))")
    local = f"({anchor}) + CAST({time_expr} AS TIME)"
    region = zone_region(zone_expr)
    return (f"CASE WHEN {time_expr} IS NOT NULL AND {region} IS NOT NULL THEN "
            f"strftime(timezone('America/Denver', timezone({region}, {local})), '%H:%M:%S') END")


def normalized_lanes(table: str = "lane_history", midnight: bool = False,
                     extra: str = "") -> str:
    """SELECT of normalised lane rows: lineage, the 19 observation columns, `extra` columns."""
    pattern = quote(UPDATE_TIME_PATTERN)
    parse_from = ("regexp_replace(ut, 'At Midnight', 'At 12:00 am', 'g')" if midnight else "ut")
    text_cols = ["port_number", "border", "port_name", "crossing_name", "hours", '"date"',
                 "port_status", "construction_notice", "lane_type", "automation_type", "max_lanes"]
    after = ["lane_subtype", "lanes_open", "operational_status", "delay_minutes"]
    extra_sql = f", {extra}" if extra else ""
    return f"""
SELECT snapshot_ts, port_ordinal,
  {', '.join(f"nullif({c}, '') AS {c}" for c in text_cols)},
  nullif(ut, '') AS update_time,
  {', '.join(f"nullif({c}, '') AS {c}" for c in after)},
  t AS "time", z AS time_zone,
  {mountain_clock('"date"', 'snapshot_ts', 't', 'z')} AS time_mdt{extra_sql}
FROM (
  SELECT *, CASE WHEN h BETWEEN 1 AND 12 AND mi BETWEEN 0 AND 59
              THEN printf('%02d:%02d:00', h % 12 + CASE WHEN clk LIKE '% pm' THEN 12 ELSE 0 END, mi) END AS t
  FROM (
    SELECT *, TRY_CAST(split_part(clk, ':', 1) AS INTEGER) AS h,
              TRY_CAST(substr(split_part(clk, ':', 2), 1, 2) AS INTEGER) AS mi
    FROM (
      SELECT *, regexp_replace(nullif(regexp_extract(pf, {pattern}, 1), ''), '^0:', '12:') AS clk,
                nullif(regexp_extract(pf, {pattern}, 2), '') AS z
      FROM (SELECT *, {parse_from} AS pf
            FROM (SELECT *, regexp_replace(update_time, 'At Noon', 'At 12:00 pm', 'g') AS ut
                  FROM {table}))
    )
  )
)"""


def with_port_ids(table: str = "lane_history") -> str:
    """Rows of `table` with stripped port_name and border and the matching port_id."""
    return f"""
SELECT l.* REPLACE ({strip('l.port_name')} AS port_name, {strip('l.border')} AS border), p.id AS port_id
FROM {table} l LEFT JOIN border_ports p
  ON {strip('l.port_name')} IS NOT DISTINCT FROM {strip('p.port_name')}
 AND {strip('l.border')} IS NOT DISTINCT FROM {strip('p.border')}"""
