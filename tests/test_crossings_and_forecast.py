"""The fastest crossing, dated crossing versions, the archive backfill and the short forecast, by plain loops and laws."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lanewatch.functions import coerce_int, normalize_key
from lanewatch.operators import forecast, lookups
from lanewatch.operators.reshape import normalize_lanes, with_observation_times
from lanewatch.plans import dashboard, state
from lanewatch.sources.tables import read_table

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_set(request, data_dir):
    return os.path.join(data_dir, request.param)


def mean(values):
    return sum(values) / len(values)


def test_fastest_crossing_equals_a_loop_over_the_pulls(spark, table_set):
    hour = F.hour(F.from_utc_timestamp("snapshot_ts", "America/Denver"))
    history = read_table(spark, table_set, "lane_history").select(
        "port_number", normalize_key("crossing_name"), "lane_type", "lane_subtype", "snapshot_ts", hour, coerce_int("delay_minutes"))
    pulls = defaultdict(dict)
    for number, name, kind, subtype, ts, hour, delay in history.collect():
        if (number or "").strip() and delay is not None:
            port = pulls[number[:4], kind, subtype, ts, hour]
            port[number, name] = max(delay, port.get((number, name), delay))
    extra = defaultdict(list)
    for (_, kind, subtype, _, hour), port in pulls.items():
        if len(port) > 1:
            for crossing, delay in port.items():
                extra[(*crossing, kind, subtype, hour)].append(delay - min(port.values()))
    found = {r[:5]: r[5:] for r in dashboard.fastest_crossing(spark, table_set).collect()}
    assert found and found == {k: (len(v), v.count(0), pytest.approx(mean(v))) for k, v in extra.items()}


def test_crossing_versions_equal_a_loop_over_the_pulls(spark, table_set):
    rows = lookups.attach_port_ids(read_table(spark, table_set, "lane_history"), read_table(spark, table_set, "border_ports"))
    columns = ["hours", "construction_notice", "port_status"]
    pulls = defaultdict(lambda: defaultdict(list))
    for port, name, ts, ordinal, *values in rows.select(
            "port_id", normalize_key("crossing_name"), "snapshot_ts", "port_ordinal", *columns).collect():
        if port is not None and name:
            pulls[port, name][ts].append((ordinal, values))
    expected = set()
    for group, by_time in pulls.items():
        valid, versions = [None] * 3, []
        for ts, records in sorted(by_time.items()):
            for i in range(3):
                given = [(-ordinal, values[i]) for ordinal, values in records if (values[i] or "").strip()]
                valid[i] = max(given)[1] if given else valid[i]
            if not versions or versions[-1][1:] != valid:
                versions.append([ts, *valid])
        ends = [v[0] for v in versions[1:]] + [None]
        expected |= {(*group, v[0], end, *v[1:]) for v, end in zip(versions, ends)}
    found = state.crossing_versions(spark, table_set).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    groups = state.build_crossing_groups(spark, table_set).drop("crossing_name").collect()
    assert {(*r[:2], *r[4:]) for r in found if r.valid_to is None} == set(map(tuple, groups))


def test_short_forecast_is_no_worse_than_the_latest_or_the_usual_delay(spark, tables):
    history = normalize_lanes(read_table(spark, tables, "lane_history"))
    reports = forecast.delay_reports(history).collect()
    cutoff = (max(r.reading_ts for r in reports if r.reading_ts) - dt.timedelta(days=7)).replace(minute=0, second=0, microsecond=0)
    known, levels = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in reports:
        if r.delay is not None:
            known[r[:4]].append((r.snapshot_ts, r.port_ordinal, r.delay))
    for r in dashboard.reading_series(spark, tables).where("delay_minutes is not null").collect():
        levels[r[:4]][r.reading_ts.replace(minute=0, second=0, microsecond=0)].append(r.delay_minutes)
    levels = {lane: {hour: mean(v) for hour, v in hours.items()} for lane, hours in levels.items()}
    before = {lane: {h: v for h, v in hours.items() if h < cutoff} for lane, hours in levels.items()}
    overall = mean([v for hours in before.values() for v in hours.values()])

    found = dashboard.next_hours_forecast(spark, tables).collect()
    wanted = {(*lane, hour, lead) for lane, hours in levels.items() for hour in hours if hour >= cutoff + 2 * HOUR for lead in (1, 2, 3)}
    assert wanted and len(found) == len(wanted) and {(*r[:5], r.lead_hours) for r in found} == wanted
    errors = defaultdict(list)
    for r in found:
        lane, actual = r[:4], levels[r[:4]][r.target_hour]
        assert r.predicted_delay >= 0 and r.actual_delay == pytest.approx(actual)
        fallback = mean(before[lane].values()) if before[lane] else overall
        made = r.target_hour - (r.lead_hours - 1) * HOUR
        latest = max((k for k in known[lane] if k[0] < made), default=(0, 0, fallback))[2]
        same_hour = [v for h, v in before[lane].items() if h.hour == r.target_hour.hour]
        usual = mean(same_hour) if same_hour else fallback
        errors[r.lead_hours].append([abs(guess - actual) for guess in (r.predicted_delay, latest, usual)])
    for lead in (1, 2, 3):
        own, latest, usual = map(mean, map(list, zip(*errors[lead])))
        assert own <= 1.02 * min(latest, usual), (lead, own, latest, usual)


def test_short_forecast_ignores_later_pulls(spark, small_tables):
    reports = forecast.delay_reports(normalize_lanes(read_table(spark, small_tables, "lane_history"))).checkpoint()
    first, last = reports.agg(F.min("snapshot_ts"), F.max("snapshot_ts")).first()
    cutoff, now = (t.replace(minute=0, second=0, microsecond=0) for t in (first + (last - first) / 3, first + (last - first) * 2 / 3))
    changed = reports.withColumn("delay", F.when(F.col("snapshot_ts") < F.lit(now), F.col("delay")).otherwise(F.col("delay") + 500))
    made = F.col("target_hour") - F.make_interval(hours=F.col("lead_hours") - 1)
    results = [sorted(map(repr, forecast.forecast_next_hours(df, cutoff).where(made <= F.lit(now)).drop("actual_delay").collect()))
               for df in (reports, changed)]
    assert results[0] and results[0] == results[1]


def test_placing_reported_clocks_compiles(spark):
    row = ("1", "Made Up Bridge", "passenger", "standard", dt.datetime(2025, 6, 2, 17, 5), 0, "At 11:00 am MDT", "6/2/2025", "12")
    lanes = spark.createDataFrame([row] * 3, "port_number string, crossing_name string, lane_type string, lane_subtype string, "
                                  "snapshot_ts timestamp, port_ordinal int, update_time string, date string, delay_minutes string")
    reports = forecast.delay_reports(with_observation_times(lanes, snapshot_ts=F.col("snapshot_ts")))
    spark.conf.set("spark.sql.codegen.fallback", "false")  # code that is too large fails instead of being interpreted
    try:
        assert {(r.reading_ts, r.delay) for r in reports.collect()} == {(dt.datetime(2025, 6, 2, 17), 12)}
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
