"""Well-formedness of pulls, single parses, linear replay and other plan properties, on made-up input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lanewatch.operators import groups as group_ops
from lanewatch.operators import lookups, replay, reshape
from lanewatch.plans import feed
from lanewatch.plans.audits import classify_pulls, first_received
from lanewatch.plans.state import LANES, read_seed, run_refresh
from lanewatch.sinks.versioned import VersionedTables
from lanewatch.sources.feed import name_time, port_records, read_pull_files

PORT = "<port><port_number>240201</port_number><crossing_name>Lower Ferry Road</crossing_name></port>"
REPORT = f"<wait_report>{PORT}</wait_report>"


def plan_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("payload, reason", [
    (REPORT, None),
    (REPORT + REPORT, "malformed"),
    (REPORT + " junk " + REPORT, "malformed"),
    (REPORT + "<!-- a --> junk <!-- b -->", "malformed"),
    (REPORT + "<?audit done?>\n", None),
    (REPORT + " <!-- end --> ", None),
    ("﻿" + REPORT, None),
    ("<?xml version='1.0'?><?style none?>" + REPORT, None),
    ("<wait_report/>", "no_ports"),
    ("<wait_report/>" + REPORT, "malformed"),
    (REPORT[:-5], "malformed"),
    (" \n", "empty"),
    (None, "empty"),
])
def test_a_pull_is_one_well_formed_document(spark, payload, reason):
    pulls = spark.createDataFrame([(1, payload)], "snapshot_id bigint, payload string")
    assert classify_pulls(pulls).first().reason == reason
    assert port_records(pulls, keep=["snapshot_id"]).count() == (1 if reason is None else 0)


def test_a_pull_is_parsed_once(spark, small_tables):
    assert plan_text(feed.feed_to_observations(spark, small_tables)).lower().count("from_xml") == 1


def test_history_is_aggregated_once_by_the_group_upsert(spark):
    stored = spark.createDataFrame(
        [(5, 1, "Bridge ", "9-5", "old", None), (7, 2, "none", None, None, None)],
        "id bigint, port_id bigint, crossing_name string, hours string, construction_notice string, operational_status string")
    when = dt.datetime(2026, 3, 1)
    rows = spark.createDataFrame(
        [(when, 0, 1, "Bridge", None, "new", "Open"), (when, 1, 3, "Ferry", "24 hrs", None, None)],
        "snapshot_ts timestamp, port_ordinal int, port_id bigint, crossing_name string, hours string, "
        "construction_notice string, port_status string").withColumn("mark", F.lit(1))
    upserted = group_ops.upsert_crossing_groups(stored, group_ops.build_crossing_groups(rows))
    assert {tuple(r) for r in upserted.collect()} == {
        (5, 1, "Bridge", "9-5", "new", "Open"), (7, 2, "none", None, None, None), (8, 3, "Ferry", "24 hrs", None, None)}
    assert upserted._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_a_value_that_only_repeats_opens_no_interval(spark):
    events = spark.createDataFrame([("a", pull, "same" if pull < 300 else "other") for pull in range(400)],
                                   "k string, _pull int, notice string")
    spans = replay._intervals(events, ["k"], "notice", F.lit(0), None)
    assert sorted(tuple(r) for r in spans.collect()) == [("a", "other", 300, None), ("a", "same", 0, 300)]


def test_only_repeated_pulls_are_reduced(spark):
    at = lambda minute: dt.datetime(2026, 3, 1, 0, minute)
    rows = [(1, at(0), at(5), "c", "late"), (1, at(0), at(1), "c", "first"), (2, at(0), at(1), "c", "only")]
    pulls = spark.createDataFrame(
        rows, "snapshot_id bigint, snapshot_ts timestamp, received_ts timestamp, collector string, payload string")
    assert sorted((r.snapshot_id, r.payload) for r in first_received(pulls).collect()) == [(1, "first"), (2, "only")]


def test_few_but_huge_rows_are_not_broadcast(spark):
    rows = spark.range(10).withColumn("notice", F.repeat(F.lit("x"), 1000))
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(lookups.broadcast_if_small(rows))
    assert not hinted(lookups.broadcast_if_small(rows, max_bytes=5000))


def test_a_folder_of_pull_files_runs_like_the_stored_pulls(spark, small_tables, tmp_path):
    folder = tmp_path / "pulls"
    (folder / "again").mkdir(parents=True)
    stored = feed.read_pulls(spark, small_tables).orderBy("snapshot_ts").limit(4)
    for number, pull in enumerate(stored.withColumn("micros", F.unix_micros("snapshot_ts")).collect()):
        taken = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=pull.micros)
        name = f"pull-{taken:%Y%m%dT%H%M%S.%f}Z-{number}.xml"
        (folder / name).write_text(pull.payload or "", encoding="utf-8")
    (folder / "again" / name).write_text(pull.payload or "", encoding="utf-8")  # a second copy changes nothing
    pulls = read_pull_files(spark, str(folder))
    assert pulls.columns == feed.PULL_COLUMNS
    lanes = []
    for number, source in enumerate((pulls, stored)):
        store = VersionedTables(spark, str(tmp_path / f"state-{number}"))
        run_refresh(spark, source, read_seed(spark, small_tables), str(tmp_path / f"history-{number}"), store)
        lanes.append(store.read(LANES))
    assert lanes[0].exceptAll(lanes[1]).isEmpty() and lanes[1].exceptAll(lanes[0]).isEmpty()


def test_pull_time_comes_from_the_file_name(spark):
    names = ["pull-20250327T204359Z.xml", "x-20250327T204359.25Z-7.xml", "pull.xml", "20251327T204359Z.xml"]
    files = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in files.select(F.unix_micros(name_time("name"))).collect()] == [
        1743108239000000, 1743108239250000, None, None]


def test_versions_are_found_from_the_newest_down(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "store"))
    assert store.latest() is None
    for version in (1, 2):
        store.publish(version, {"t": spark.range(version)})
    store.begin(3).write("t", spark.range(3))  # never committed
    assert (store.latest(), store.latest(before=2), store.versions()) == (2, 1, [1, 2])
    assert store.read("t").count() == 2 and not store.is_committed(3)


def test_whole_numbers_written_as_decimals_align_to_integers(spark):
    rows = spark.createDataFrame([("12.0",), ("12.5",), ("x",), ("7",)], "delay_minutes string")
    target = spark.createDataFrame([], "delay_minutes bigint, hours string").schema
    aligned = reshape.align_schema(rows, target)
    assert [r.delay_minutes for r in aligned.collect()] == [12, None, None, 7]
