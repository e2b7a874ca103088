"""Reading series, special-lane savings, missing lanes and freshness, on made-up readings and by their laws."""

import datetime as dt

import pytest
from lanewatch.operators.reports import special_lane_savings
from lanewatch.plans import files, state

LANE = ("240201", "North Bridge ", "passenger")


def at(*parts):
    return dt.datetime(2026, *parts, tzinfo=dt.timezone.utc)


def test_special_lanes_are_compared_within_a_record(spark):
    rows = [(at(3, 2, 1, 0), ordinal, *LANE, subtype, delay) for ordinal, subtype, delay in [
        (0, "standard", "30"), (0, "FAST lanes", "10.0"), (0, "FAST lanes", "10.0"), (0, "ready_lanes", "N/A"),
        (1, "standard", "5"), (1, "FAST lanes", "9"), (2, "FAST lanes", "1")]]
    df = spark.createDataFrame(rows + rows, "snapshot_ts timestamp, port_ordinal int, port_number string, "
                                            "crossing_name string, lane_type string, lane_subtype string, delay_minutes string")
    assert [tuple(r) for r in special_lane_savings(df).collect()] == [
        ("240201", "north bridge", "passenger", "FAST lanes", 18, 2, 8.0, 1)]


def test_freshness_agrees_with_the_merge(spark, small_tables):
    found = state.lane_state_freshness(spark, small_tables).cache()
    columns = ["port_id", "crossing_name", "lane_type", "lane_subtype", "delay_minutes"]
    merged = state.merge_lanes(spark, small_tables).select(columns)
    assert found.count() == merged.count()
    assert found.select(columns).exceptAll(merged).isEmpty()
    assert found.where("last_delay_ts > last_seen_ts or (pulls_since = 0) != (last_delay_ts <=> last_seen_ts)").isEmpty()
    assert not found.where("pulls_since > 0").isEmpty()


@pytest.mark.parametrize("table, stored", [("lanes", "lane_state"), ("crossing_groups", "crossing_groups")])
def test_a_run_outside_production_lists_changed_state_rows(spark, small_tables, table, stored):
    changed = state.refresh_cycle_dev(spark, small_tables).where(f"table_name = '{table}'")
    before = spark.read.parquet(f"{small_tables}/{stored}.parquet")
    assert not changed.isEmpty()
    assert changed.select(before.columns).intersect(before).isEmpty()
    assert changed.where("action = 'update'").count() <= before.count()


def test_a_second_backfill_finds_nothing_new(spark, small_tables, tmp_path):
    pulls = spark.read.parquet(f"{small_tables}/feed_snapshots.parquet")
    none = pulls.select("snapshot_ts").limit(0)
    assert files.backfill_history(pulls, f"{tmp_path}/history", none) is not None
    assert files.backfill_history(pulls, f"{tmp_path}/history", none) is None
