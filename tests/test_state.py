"""Crossing groups, the lane merge and notice clearing on a worked example."""

import datetime as dt
import tempfile

import pytest

from feedxml import lane, port, report
from lanewatch.operators import groups as group_ops
from lanewatch.operators import lookups
from lanewatch.plans.feed import pull_observations
from lanewatch.plans.state import StateSeed, refresh_state
from lanewatch.sinks.versioned import VersionedTables

TS = dt.datetime(2025, 3, 27, 20, 0, tzinfo=dt.timezone.utc)
GROUP_DDL = ("id bigint, port_id bigint, crossing_name string, hours string, "
             "construction_notice string, operational_status string")
LANE_DDL = ("port_id bigint, crossing_name string, lane_type string, lane_subtype string, "
            "lanes_open bigint, delay_minutes bigint, max_lanes bigint, time string, time_zone string, "
            "update_time string, operational_status string, hours string, crossing_group_id bigint, "
            "construction_notice string")


def stored_lane(lane_type, subtype, delay, notice):
    return (1, "north bridge", lane_type, subtype, 1, delay, 3, "10:00:00", "MDT", "At 10:00 am MDT",
            "delay", "6 am-10 pm", None, notice)


@pytest.fixture()
def example(spark):
    ports = spark.createDataFrame([(1, "Alder Gate", "Mexican Border")], "id bigint, port_name string, border string")
    groups = spark.createDataFrame([(10, 1, "north bridge", "6 am-10 pm", "Road work", "Open")], GROUP_DDL)
    lanes = spark.createDataFrame([
        stored_lane("passenger", "standard", 30, "ROAD WORK "),
        stored_lane("passenger", "ready_lanes", 20, "Other"),
        stored_lane("commercial", "fast lanes", 10, "Road work\n"),
        stored_lane("pedestrian", "standard", 5, None),
    ], LANE_DDL)
    north = port(crossing_name="North Bridge", hours="24 hrs/day", notice="", port_status="",
                 commercial=[lane("At 2:00 pm MDT", "delay", "12", "2"),
                             lane("At 2:00 pm MDT", "delay", "N/A", "1", tag="FAST_lanes")],
                 passenger=[lane("At 2:05 pm MDT", "delay", "45", "3"),
                            lane(tag="NEXUS_SENTRI_lanes"), lane(tag="ready_lanes")],
                 pedestrian=[lane("At 1:55 pm MDT", "delay", "0", "1"), lane(tag="ready_lanes")])
    south = port(crossing_name="South Bridge", hours="", notice="Paving", port_status="Open")
    east = port(port_name="Unknown Port", crossing_name="East Bridge", notice="", port_status="Open")
    pulls = spark.createDataFrame([(1, TS, report(north, south, east))],
                                  "snapshot_id bigint, snapshot_ts timestamp, payload string")
    return StateSeed(ports, groups, lanes), pull_observations(pulls)


def test_worked_example(spark, example):
    seed, observations = example
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="state-"))
    counts = refresh_state(store, observations, seed)
    assert (counts.crossing_groups, counts.lanes) == (2, 4)
    groups = {r.id: tuple(r) for r in store.read("crossing_groups").collect()}
    assert groups == {10: (10, 1, "North Bridge", "24 hrs/day", "Road work", "Open"),
                      11: (11, 1, "South Bridge", None, "Paving", "Open")}
    lanes = {(r.lane_type, r.lane_subtype): r for r in store.read("lanes").collect()}
    assert set(lanes) == {("passenger", "standard"), ("passenger", "ready_lanes"),
                          ("commercial", "fast lanes"), ("pedestrian", "standard")}
    expected = {("passenger", "standard"): (45, None), ("passenger", "ready_lanes"): (20, "Other"),
                ("commercial", "fast lanes"): (None, "Road work\n"), ("pedestrian", "standard"): (0, None)}
    for key, (delay, notice) in expected.items():
        assert (lanes[key].delay_minutes, lanes[key].construction_notice) == (delay, notice), key
        assert lanes[key].crossing_group_id == 10
        assert lanes[key].hours == "24 hrs/day"
        assert lanes[key].crossing_name == "north bridge"


def test_replayed_version_is_not_redone(spark, example):
    seed, observations = example
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="state-"))
    refresh_state(store, observations, seed, version=1)
    first = sorted(map(tuple, store.read("lanes").collect()), key=repr)
    refresh_state(store, observations, seed, version=1)
    assert store.versions() == [1]
    assert sorted(map(tuple, store.read("lanes").collect()), key=repr) == first


def test_upsert_numbers_new_groups_by_first_pull(spark):
    stored = spark.createDataFrame([(5, 1, "b", None, "old", None)], GROUP_DDL)
    early = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    source = spark.createDataFrame([
        (2, "z", "Z", None, None, None, early), (1, "y", "Y", None, None, None, late),
        (1, "b", "B", "24h", None, "Open", late), (1, "a", "A", None, None, None, early)],
        "port_id bigint, name_key string, crossing_name string, hours string, "
        "construction_notice string, operational_status string, first_ts timestamp")
    out = {r.id: (r.port_id, r.crossing_name, r.hours, r.construction_notice)
           for r in group_ops.upsert_crossing_groups(stored, source).collect()}
    assert out == {5: (1, "B", "24h", "old"), 6: (1, "A", None, None), 7: (2, "Z", None, None),
                   8: (1, "Y", None, None)}


def test_port_lookup_is_null_safe_and_stripped(spark):
    ports = spark.createDataFrame([(1, " Alder Gate", "Mexican Border "), (2, None, "Canadian Border"),
                                   (3, "Alder Gate", "Mexican Border")],
                                  "id bigint, port_name string, border string")
    rows = spark.createDataFrame([("Alder Gate ", " Mexican Border"), (None, "Canadian Border"),
                                  ("alder gate", "Mexican Border")], "port_name string, border string")
    got = sorted((r.port_name, r.port_id) for r in lookups.attach_port_ids(rows, ports).collect()
                 if r.port_name is not None)
    assert got == [("Alder Gate", 1), ("Alder Gate", 3), ("alder gate", None)]
    nulls = [r.port_id for r in lookups.attach_port_ids(rows, ports).collect() if r.port_name is None]
    assert nulls == [2]


def test_non_prod_refresh_skips_history_but_writes_state(spark, small_tables):
    from lanewatch.plans.state import refresh_cycle
    prod = {r.table_name: r.rows_written for r in refresh_cycle(spark, small_tables, env="prod").collect()}
    dev = {r.table_name: r.rows_written for r in refresh_cycle(spark, small_tables, env="dev").collect()}
    assert prod["history"] > 0 and dev["history"] == 0
    assert dev["crossing_groups"] == prod["crossing_groups"] > 0
    assert dev["lanes"] == prod["lanes"] > 0
