"""What jobs return for small made-up tables, compared with rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedxml import lane, port, report
from lanewatch.plans import audits, feed, files
from lanewatch.schemas import TIME_COLUMNS

T0 = dt.datetime(2025, 3, 27, 20)
PULL_DDL = "snapshot_id bigint, snapshot_ts timestamp, received_ts timestamp, collector string, payload string"


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Two pulls of one and two ports, and a truncated one; the first is in history already."""
    folder = tmp_path_factory.mktemp("made-up")
    second = port(port_number="020202", crossing_name="East Gate", passenger=[
        lane("At 3:00 pm MDT", "no delay", "0", "1"), lane(tag="NEXUS_SENTRI_lanes"), lane(tag="ready_lanes")])
    payloads = [report(port()), report(port(), second), report(port())[:-9]]
    rows = [(n, T0 + dt.timedelta(hours=n), T0 + dt.timedelta(hours=n, minutes=1), "c", p) for n, p in enumerate(payloads)]
    spark.createDataFrame(rows, PULL_DDL).write.parquet(f"{folder}/feed_snapshots.parquet")
    pulls = feed.read_pulls(spark, str(folder))
    feed.pull_observations(pulls.where("snapshot_id = 0")).drop(*TIME_COLUMNS).write.parquet(f"{folder}/lane_history.parquet")
    return str(folder)


def test_passenger_summary_has_one_reading_per_record(spark, made_up):
    rows = [r.asDict() for r in feed.passenger_summary(spark, made_up).collect()]
    found = sorted((r["snapshot_id"], r["crossing_name"], r["passenger_delay"], r["passenger_lanes_open"]) for r in rows)
    assert found == [(0, "North Bridge", "30", "3"), (1, "East Gate", "0", "1"), (1, "North Bridge", "30", "3")]


def test_preview_holds_the_first_rows_in_order(spark, made_up):
    rows = feed.preview_limit(spark, made_up).collect()
    assert [(r.snapshot_ts, r.port_ordinal, r.lane_type, r.lane_subtype) for r in rows][:1] == [(T0, 0, "commercial", "standard")]
    assert len(rows) == 5 and {r.snapshot_ts for r in rows} == {T0}


def test_backfill_loads_only_pulls_that_history_lacks(spark, made_up):
    rows = files.history_backfill(spark, made_up)
    assert {tuple(r) for r in rows.groupBy("snapshot_ts", "port_ordinal").count().collect()} == {
        (T0 + dt.timedelta(hours=1), 0, 7), (T0 + dt.timedelta(hours=1), 1, 7)}


def test_report_extract_reads_back_typed(spark, made_up):
    row = files.report_extract(spark, made_up).where("lane_type = 'passenger' and lane_subtype = 'standard'").collect()
    assert [(r.port_number, r.delay_minutes, r.lanes_open, r.time_mdt) for r in row] == [(10401, 30, 3, "14:05:00")]


def test_drift_names_unknown_elements_and_leaves_that_stopped(spark, tmp_path):
    plain = port(notice="Works")
    changed = port(notice=None).replace("</port>", "<camera>on</camera></port>")
    rows = [(n, T0 + dt.timedelta(hours=n), T0, "c", report(p)) for n, p in enumerate([plain, changed])]
    spark.createDataFrame(rows, PULL_DDL).write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    found = {r.element: (r.status, r.pulls) for r in audits.feed_schema_drift(spark, str(tmp_path)).collect()}
    assert found["camera"] == ("not_in_schema", 1)
    assert found["construction_notice"] == ("stopped", 1) and found["port_number"] == ("present", 2)


def test_port_records_are_found_in_files_at_any_depth(spark, tmp_path):
    (tmp_path / "a.xml").write_text(report(port(), port(crossing_name="East Gate")))
    (tmp_path / "b.xml").write_text(f"<x><y>{report(port(crossing_name='')).split('?>')[1]}</y></x>")
    (tmp_path / "c.xml").write_text("")
    rows = feed.port_file_scan(spark, str(tmp_path)).select("source_file", "crossing_name", F.col(
        "`passenger_vehicle_lanes.standard_lanes.delay_minutes`").alias("delay")).collect()
    assert sorted(map(tuple, rows)) == [("a.xml", "East Gate", "30"), ("a.xml", "North Bridge", "30"), ("b.xml", "", "30")]
