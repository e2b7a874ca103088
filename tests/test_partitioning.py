"""Results do not depend on how the input is partitioned, ordered or shuffled.

The ordered picks (latest or first non-blank value) and the per-lane windows
take their order from snapshot_ts and port_ordinal, never from row position,
so any layout of the same rows must give the same result.  The odd tables
(nulls, repeated rows, repeated keys) make ties likely.
"""

import os

import pytest
from pyspark.sql import functions as F
from lanewatch.operators.filters import filter_resolved_ports
from lanewatch.operators.reshape import normalize_lanes
from lanewatch.sources.tables import read_table

LAYOUTS = {
    "one_partition": lambda df: df.coalesce(1),
    "round_robin": lambda df: df.repartition(7),
    "by_port": lambda df: df.repartition(5, "port_name"),
    "newest_first": lambda df: df.orderBy(F.desc("snapshot_ts"), F.desc("port_ordinal")),
}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return {"history": read_table(spark, path, "lane_history"),
            "ports": read_table(spark, path, "border_ports"),
            "groups": read_table(spark, path, "crossing_groups"),
            "lanes": read_table(spark, path, "lane_state")}


def test_redelivered_pulls_reduce_the_same_way_under_any_layout(spark, data_dir):
    from lanewatch.plans.audits import first_received
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    pulls = read_table(spark, path, "feed_snapshots")
    expected = rows(first_received(pulls))
    assert len(expected) == pulls.select("snapshot_id").distinct().count()
    for name, layout in {"one_partition": lambda df: df.coalesce(1),
                         "round_robin": lambda df: df.repartition(7),
                         "latest_first": lambda df: df.orderBy(F.desc("received_ts"))}.items():
        assert rows(first_received(layout(pulls))) == expected, name
