"""Update-time parsing and the conversion to the Mountain-time clock.

The feed reports each reading as free text such as 'At 2:00 pm MDT'.  These
expressions pull out the clock and zone, turn the clock into a 24-hour time of
day and move it to the Mountain clock on the feed's own date.  All of it runs
as native expressions on TIMESTAMP_NTZ values, so the session time zone never
changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.functions._cols import as_col
from lanewatch.schemas import MOUNTAIN_REGION, UPDATE_TIME_PATTERN, ZONE_REGIONS

_MICROS_PER_DAY = 86_400_000_000


def noon_alias(c) -> Column:
    """'At Noon' becomes 'At 12:00 pm' (case-sensitive; 'At Midnight' is left alone)."""
    return F.regexp_replace(as_col(c), F.lit("At Noon"), F.lit("At 12:00 pm"))


def midnight_alias(c) -> Column:
    """'At Midnight' becomes 'At 12:00 am', for reports that read it as 00:00."""
    return F.regexp_replace(as_col(c), F.lit("At Midnight"), F.lit("At 12:00 am"))


def _first_group(c, group: int) -> Column:
    """Group `group` of the first update-time match, or null (the input is referenced once)."""
    matches = F.regexp_extract_all(as_col(c), F.lit(UPDATE_TIME_PATTERN), F.lit(group))
    return F.try_element_at(matches, F.lit(1))


def extract_clock(c) -> Column:
    """The 12-hour clock of the first update-time match, such as '2:00 pm'; else null."""
    return _first_group(c, 1)


def extract_zone(c) -> Column:
    """The three-character zone of the first update-time match ('AKDT' gives 'AKD'); else null."""
    return _first_group(c, 2)


def repair_zero_hour(c) -> Column:
    """A clock starting '0:' starts '12:' instead ('0:02 am' is '12:02 am')."""
    return F.regexp_replace(as_col(c), F.lit("^0:"), F.lit("12:"))


def _clock_parts(c) -> tuple[Column, Column, Column]:
    """(valid, 24-hour hour, minute) of a 12-hour clock text such as '2:05 pm'."""
    c = as_col(c)
    shaped = c.rlike(r"^[0-9]{1,2}:[0-9]{2} [ap]m$")
    hour = F.substring_index(c, ":", 1).try_cast("int")
    minute = F.substring(c, -5, 2).try_cast("int")
    valid = shaped & hour.between(1, 12) & minute.between(0, 59)
    hour24 = F.pmod(hour, F.lit(12)) + F.when(c.endswith(" pm"), F.lit(12)).otherwise(F.lit(0))
    return valid, hour24, minute


def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def clock_text(hour, minute, second=None) -> Column:
    """'HH:mm:ss' from whole-number parts."""
    second = F.lit(0) if second is None else as_col(second)
    return F.concat(_two_digits(as_col(hour)), F.lit(":"), _two_digits(as_col(minute)), F.lit(":"),
                    _two_digits(second))


def parse_clock(c) -> Column:
    """A 12-hour clock such as '2:05 pm' as 'HH:mm:ss' (24-hour); null when invalid.

    An hour outside 1-12, a minute above 59 or a null clock gives null.
    """
    valid, hour24, minute = _clock_parts(c)
    return F.when(valid, clock_text(hour24, minute))


def zone_region(c) -> Column:
    """Region of a US zone abbreviation (EDT/EST give 'America/New_York', ...); others null."""
    lookup = F.create_map(*[F.lit(x) for pair in ZONE_REGIONS.items() for x in pair])
    return F.try_element_at(lookup, as_col(c))


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP value, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(as_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def feed_date(c) -> Column:
    """The feed's local date text ('3/27/2025', M/d/yyyy) as a DATE; null if it does not parse."""
    return F.call_function("try_to_date", as_col(c), F.lit("M/d/yyyy"))


def local_wall(date_text, snapshot_ts, hour24, minute) -> Column:
    """The reported local clock on its anchor date, as a TIMESTAMP whose UTC wall clock it is.

    The anchor date is the row's feed date (M/d/yyyy), else the UTC date of
    the pull.  Built from epoch arithmetic, so the session zone plays no part.
    """
    anchor = F.coalesce(feed_date(date_text), utc_date(snapshot_ts))
    micros = (F.unix_date(anchor).cast("bigint") * F.lit(_MICROS_PER_DAY)
              + as_col(hour24).cast("bigint") * F.lit(3_600_000_000)
              + as_col(minute).cast("bigint") * F.lit(60_000_000))
    return F.timestamp_micros(micros)


def _region_to_utc(local, region: str) -> Column:
    # The zone rules resolve an overlap to the earlier (daylight) instant and
    # a gap with the offset before the change, which is the standard one; an
    # overlap is detected by the later instant showing the same clock.
    first = F.to_utc_timestamp(local, region)
    later = first + F.expr("INTERVAL 1 HOUR")
    return F.when(F.from_utc_timestamp(later, region) == local, later).otherwise(first)


def local_to_utc(local, zone) -> Column:
    """The instant at which the zone's region shows the local wall clock `local`.

    `zone` is the feed's abbreviation; it picks the region, whose rules pick
    the offset.  A clock shown twice (autumn) is read as standard time, one
    skipped in spring with the standard offset.  Unknown zones give null.
    Each region is a literal, so Spark resolves its rules once per task.
    """
    local, zone = as_col(local), as_col(zone)
    regions: dict[str, list[str]] = {}
    for abbreviation, region in ZONE_REGIONS.items():
        regions.setdefault(region, []).append(abbreviation)
    expr = None
    for region, abbreviations in regions.items():
        branch = _region_to_utc(local, region)
        cond = zone.isin(abbreviations)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr


def by_region(zone, value) -> Column:
    """`value(region)` for the region of the feed's zone abbreviation; unknown zones give null."""
    expr = F.when(F.lit(False), F.lit(None).cast("timestamp"))
    for region in dict.fromkeys(ZONE_REGIONS.values()):
        expr = expr.when(as_col(zone).isin([z for z, r in ZONE_REGIONS.items() if r == region]), value(region))
    return expr


def mountain_seconds(instant) -> Column:
    """Seconds since local midnight of an instant on the Mountain-time clock."""
    wall = F.from_utc_timestamp(as_col(instant), MOUNTAIN_REGION)
    return F.pmod(F.unix_seconds(wall), F.lit(86_400))


def mountain_date(instant) -> Column:
    """The date of an instant on the Mountain-time calendar."""
    wall = F.from_utc_timestamp(as_col(instant), MOUNTAIN_REGION)
    return F.date_from_unix_date(F.floor(F.unix_seconds(wall) / 86_400).cast("int"))


def seconds_clock(seconds) -> Column:
    """'HH:mm:ss' of a number of seconds since midnight."""
    seconds = as_col(seconds)
    return clock_text(F.floor(seconds / 3600).cast("int"), F.floor(F.pmod(seconds, F.lit(3600)) / 60)
                      .cast("int"), F.pmod(seconds, F.lit(60)).cast("int"))


def to_mountain_time(date_text, snapshot_ts, time_text, zone) -> Column:
    """Mountain wall clock ('HH:mm:ss') of a local reported clock ('HH:mm:ss').

    The zone abbreviation picks the region; the region's rules on the anchor
    date (see local_wall) pick the offset.  Null on any missing part.  For
    whole tables, reshape.with_observation_times evaluates each stage once.
    """
    time_text = as_col(time_text)
    hour = F.substring(time_text, 1, 2).try_cast("int")
    minute = F.substring(time_text, 4, 2).try_cast("int")
    instant = local_to_utc(local_wall(date_text, snapshot_ts, hour, minute), zone)
    return seconds_clock(mountain_seconds(instant))


def hour_of_day(c) -> Column:
    """Hour (0-23) of an 'HH:mm:ss' clock; null stays null."""
    return F.substring(as_col(c), 1, 2).try_cast("int")


def mountain_time_of_day(ts) -> Column:
    """Seconds since Mountain-time midnight of a TIMESTAMP instant."""
    return mountain_seconds(ts)
