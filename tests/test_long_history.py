"""Work over long histories stays in small pieces: files, shuffled rows and the memory of a task."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lanewatch.operators import crossings, lookups
from lanewatch.plans import audits
from lanewatch.plans.feed import pull_observations

START = dt.datetime(2025, 3, 1)


@pytest.fixture
def history(spark):
    """Six pulls of two lanes; the third pull came twice."""
    rows = [(START + dt.timedelta(hours=h), o, f"2501{o:02d}", f"Gate {o}", "passenger", "standard", None, status, str(h * o))
            for h in (0, 1, 2, 2, 3, 4, 5) for o, status in ((1, "Lanes Closed" if h > 1 else None), (2, "no delay"))]
    return spark.createDataFrame(rows, "snapshot_ts timestamp, port_ordinal int, port_number string, crossing_name string, "
                                       "lane_type string, lane_subtype string, hours string, operational_status string, "
                                       "delay_minutes string")


def reduced_by_pull(df):
    """Whether nothing is aggregated or sorted before the rows of a pull are together."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    together = plan.rfind("Exchange hashpartitioning(snapshot_ts")
    return together > max(plan.rfind("Aggregate("), plan.rfind("Sort ["))


def test_only_pulls_with_equal_rows_are_searched_for_copies(history):
    found = lookups.in_pulls_with_copies(history).collect()
    assert [r.snapshot_ts for r in found] == [START + dt.timedelta(hours=2)] * 4
    assert len(set(found)) == 2


def test_copies_are_found_in_pulls_without_a_time_and_with_nulls(history):
    untimed = history.withColumn("snapshot_ts", F.lit(None).cast("timestamp"))
    assert lookups.in_pulls_with_copies(untimed).count() == history.count()
    assert lookups.in_pulls_with_copies(history.distinct()).isEmpty()


def test_fastest_crossing_compares_pull_by_pull(history):
    found = crossings.fastest_crossing(history)
    assert reduced_by_pull(found)
    assert {(r.name_key, r.pulls, r.fastest) for r in found.collect()} == {("gate 1", 1, 1), ("gate 2", 1, 0), ("gate 2", 1, 1)}


def test_schema_leaves_are_counted_without_a_set_of_their_pulls(spark, tmp_path):
    payload = "<r><port><port_number>250101</port_number><new_tag>1</new_tag></port></r>"  # made up for this test
    rows = [(h, START + dt.timedelta(hours=h), payload) for h in (0, 1, 1)]
    spark.createDataFrame(rows, "snapshot_id bigint, snapshot_ts timestamp, payload string") \
        .write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    drift = audits.feed_schema_drift(spark, str(tmp_path))
    assert drift._jdf.queryExecution().optimizedPlan().toString().count("count(distinct") == 1  # for unknown tags
    assert {(r.element, r.status, r.pulls) for r in drift.collect()} == {
        ("port_number", "present", 2), ("new_tag", "not_in_schema", 2)}


def test_observations_are_computed_by_methods_that_the_jvm_compiles(spark, capsys):
    pulls = spark.createDataFrame([], "snapshot_ts timestamp, payload string")
    pull_observations(pulls).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
