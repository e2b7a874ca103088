"""Update-time parsing and the Mountain-time conversion, case by case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lanewatch.operators.reshape import with_observation_times

UTC = dt.timezone.utc

# (update_time, feed date, expected time, time_zone, time_mdt)
CASES = [
    ("At 2:00 pm MDT", "3/27/2025", "14:00:00", "MDT", "14:00:00"),
    ("At Noon EDT", "3/27/2025", "12:00:00", "EDT", "10:00:00"),
    ("At 0:02 am CDT", "3/27/2025", "00:02:00", "CDT", "23:02:00"),
    ("At 11:30 pm PDT", "3/27/2025", "23:30:00", "PDT", "00:30:00"),
    ("At Midnight MDT", "3/27/2025", None, None, None),
    ("At 3:00 pm AKDT", "3/27/2025", "15:00:00", "AKD", None),
    ("At 2:00 PM MDT", "3/27/2025", None, None, None),
    ("At 13:00 pm MDT", "3/27/2025", None, "MDT", None),
    ("At 00:02 am MDT", "3/27/2025", None, "MDT", None),
    ("At 2:00 pm MST", "7/1/2025", "14:00:00", "MST", "14:00:00"),
    # An hour shown twice in autumn is read as standard time.
    ("At 1:30 am EDT", "11/2/2025", "01:30:00", "EDT", "00:30:00"),
    # An hour skipped in spring is read with the standard offset.
    ("At 2:30 am EST", "3/9/2025", "02:30:00", "EST", "00:30:00"),
    ("", "3/27/2025", None, None, None),
    (None, "3/27/2025", None, None, None),
    ("At 12:00 am MST", "3/27/2025", "00:00:00", "MST", "00:00:00"),
    ("At 12:59 pm PST", "1/15/2026", "12:59:00", "PST", "13:59:00"),
    ("Reported At 9:05 am CST today", "1/15/2026", "09:05:00", "CST", "08:05:00"),
    ("At 9:60 am CST", "1/15/2026", None, "CST", None),
]


def _run(spark, rows, midnight=False):
    df = spark.createDataFrame(rows, "update_time string, date string, snapshot_ts timestamp")
    out = with_observation_times(df, snapshot_ts=F.col("snapshot_ts"), midnight=midnight)
    return out.select("update_time", "time", "time_zone", "time_mdt").collect()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_cases(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = dt.datetime(2025, 3, 27, 20, 0, tzinfo=UTC)
        got = _run(spark, [(u, d, ts) for u, d, *_ in CASES])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for (update_time, _date, time, zone_abbr, mdt), row in zip(CASES, got):
        assert (row.time, row.time_zone, row.time_mdt) == (time, zone_abbr, mdt), update_time


def test_noon_alias_kept_in_output(spark):
    ts = dt.datetime(2025, 3, 27, 20, 0, tzinfo=UTC)
    got = _run(spark, [("At Noon EDT", "3/27/2025", ts), ("At noon EDT", "3/27/2025", ts)])
    assert got[0].update_time == "At 12:00 pm EDT"
    assert got[1].update_time == "At noon EDT"


def test_anchor_falls_back_to_snapshot_date(spark):
    # No parsable feed date: the UTC date of the pull anchors the clock (summer here).
    ts = dt.datetime(2025, 7, 1, 3, 0, tzinfo=UTC)
    got = _run(spark, [("At 2:00 pm EDT", "", ts), ("At 2:00 pm EDT", "13/45/2025", ts)])
    assert [r.time_mdt for r in got] == ["12:00:00", "12:00:00"]


def test_midnight_option(spark):
    ts = dt.datetime(2025, 3, 27, 20, 0, tzinfo=UTC)
    got = _run(spark, [("At Midnight MDT", "3/27/2025", ts), ("At Midnight EDT", "3/27/2025", ts)],
               midnight=True)
    assert [r.time for r in got] == ["00:00:00", "00:00:00"]
    assert [r.time_mdt for r in got] == ["00:00:00", "22:00:00"]
    assert got[0].update_time == "At Midnight MDT"
