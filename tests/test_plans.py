"""Physical plans: native expressions only, no shuffle in the reshape, pushdown."""

from lanewatch.operators import lookups
from lanewatch.plans import columns, dashboard, feed, state
from lanewatch.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_plan(spark, small_tables):
    for job in (feed.feed_to_observations, columns.normalize_lanes, dashboard.hourly_delay_profile,
                dashboard.delay_profile_all_crossings, state.merge_lanes, state.build_crossing_groups,
                dashboard.lane_closure_episodes, dashboard.weekday_hour_delay):
        text = plan(job(spark, small_tables))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_feed_to_observations_has_no_exchange(spark, small_tables):
    text = plan(feed.feed_to_observations(spark, small_tables))
    assert "Exchange" not in text
    assert "Generate" in text


def test_dashboard_filters_reach_the_scan(spark, small_tables):
    text = plan(dashboard.hourly_delay_profile(spark, small_tables))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan
    for column in ("port_name", "crossing_name", "lane_type", "lane_subtype"):
        assert column in scan.split("PushedFilters")[1]
    read_schema = scan.split("ReadSchema:")[1]
    assert "construction_notice" not in read_schema and "automation_type" not in read_schema


def test_port_lookup_is_broadcast_when_small(spark, small_tables):
    rows = read_table(spark, small_tables, "lane_history")
    ports = read_table(spark, small_tables, "border_ports")
    assert "BroadcastHashJoin" in plan(lookups.attach_port_ids(rows, ports))
    hinted = lookups.broadcast_if_small(ports, max_rows=1000)
    unhinted = lookups.broadcast_if_small(ports, max_rows=5)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in unhinted._jdf.queryExecution().logical().toString().lower()
