"""Parsing pulls and reshaping port records into seven lane rows."""

import datetime as dt

from pyspark.sql import functions as F

from feedxml import lane, port, report
from lanewatch.plans.audits import classify_pulls
from lanewatch.plans.feed import pull_observations
from lanewatch.operators import reshape
from lanewatch.schemas import LANE_SLOTS
from lanewatch.sources.feed import port_records

TS = dt.datetime(2025, 3, 27, 20, 0, tzinfo=dt.timezone.utc)
PULL_DDL = "snapshot_id bigint, snapshot_ts timestamp, payload string"


def pulls(spark, *payloads):
    return spark.createDataFrame([(i + 1, TS, p) for i, p in enumerate(payloads)], PULL_DDL)


def test_seven_rows_per_record_in_slot_order(spark):
    doc = report(port(), port(crossing_name="South Bridge", port_number="010401"))
    rows = pull_observations(pulls(spark, doc)).orderBy("port_ordinal").collect()
    assert len(rows) == 14
    labels = [(r.lane_type, r.lane_subtype) for r in rows[:7]]
    assert labels == [(s.lane_type, s.lane_subtype) for s in LANE_SLOTS]
    assert [r.port_ordinal for r in rows] == [0] * 7 + [1] * 7
    first = rows[0]
    assert (first.port_number, first.automation_type, first.max_lanes) == ("010401", "Manual", "4")
    assert rows[3].automation_type is None and rows[3].max_lanes is None


def test_missing_elements_and_empty_leaves(spark):
    # The passenger group has no NEXUS SENTRI element at all, and an empty notice.
    doc = report(port(passenger=[lane("At 2:05 pm MDT", "delay", "30", "3"), lane(tag="ready_lanes")],
                      notice=""))
    records = port_records(pulls(spark, doc), keep=["snapshot_id"])
    lanes = reshape.lane_rows(records, keep=["snapshot_id", "port_ordinal"]).collect()
    sentri = [r for r in lanes if r.lane_subtype == "NEXUS SENTRI lane"][0]
    assert sentri.update_time is None and sentri.delay_minutes is None
    ready = [r for r in lanes if r.lane_subtype == "ready_lanes" and r.lane_type == "passenger"][0]
    assert ready.update_time == ""
    assert lanes[0].construction_notice == ""
    normalized = pull_observations(pulls(spark, doc)).collect()
    assert all(r.construction_notice is None for r in normalized)


def test_text_kept_as_sent(spark):
    # Made-up names with surrounding spaces, an accent, an escaped ampersand and CDATA.
    doc = report(port(port_name=" Río & Sons ", crossing_name="  Upper Span ").replace(
        "<construction_notice></construction_notice>",
        "<construction_notice><![CDATA[Lane 2 closed\nuntil May ]]></construction_notice>"))
    row = pull_observations(pulls(spark, doc)).first()
    assert row.port_name == " Río & Sons "
    assert row.crossing_name == "  Upper Span "
    assert row.construction_notice == "Lane 2 closed\nuntil May "


def test_bad_pulls_yield_no_records(spark):
    good = report(port())
    truncated = good[: len(good) // 2]
    two_roots = report(port()) + "<other/>"
    error_page = "<html><body><h1>503 Service Unavailable</h1></body></html>"
    df = pulls(spark, good, truncated, "", "   ", None, error_page, two_roots, "not xml")
    obs = pull_observations(df.select("snapshot_id", "snapshot_ts", "payload"),
                            keep=("snapshot_id", "snapshot_ts"))
    assert {r.snapshot_id for r in obs.select("snapshot_id").distinct().collect()} == {1}
    reasons = {r.snapshot_id: r.reason for r in classify_pulls(df).collect()}
    assert reasons == {1: None, 2: "malformed", 3: "empty", 4: "empty", 5: "empty",
                       6: "no_ports", 7: "malformed", 8: "malformed"}


def test_every_single_document_is_read(spark):
    # Made-up pulls: well-formed ones with the root's closing tag in odd places, then ones with more than one root.
    good, name = report(port()), "wait_report"
    with_notice = lambda text: good.replace("<construction_notice></construction_notice>",
                                            f"<construction_notice>{text}</construction_notice>")
    body = good.split("?>\n", 1)[1]
    single = [
        good, with_notice(f"<!-- </{name}> -->x"), with_notice(f"<![CDATA[ends with </{name}> ]]>"),
        f"<!DOCTYPE {name} [<!ENTITY a \"]>\"> <!-- it's ]> --> <!ELEMENT b ANY>]>\n" + body,
        good + f"\n<!-- </{name}> <{name}> -->\n<?done?> ", "\ufeff" + good, good.replace(f"</{name}>", f"</{name} \n>"),
        good.replace("<port>", f"<{name}/><{name} a='/>'></{name}><port>"), good.replace(name, "réponse"),
        good.replace("<last_updated>", f"<{name}_note></{name}_note><last_updated>"),
    ]
    several = [good + body, good + f"<{name}>", good + f"</{name}>", good + f"<{name}/>", good + "x", good + "<x/>",
               good + f"<{name}><{name}></{name}>", good + f"<![CDATA[</{name}>]]>", "x" + body]
    df = pulls(spark, *single, *several)
    reasons = [r.reason for r in classify_pulls(df).orderBy("snapshot_id").collect()]
    assert reasons == [None] * len(single) + ["malformed"] * len(several)
    found = {r.snapshot_id for r in port_records(df, keep=["snapshot_id"]).collect()}
    assert found == set(range(1, len(single) + 1))


def test_redelivered_copies_each_count(spark):
    doc = report(port(), port())
    df = spark.createDataFrame([(1, TS, doc), (1, TS, doc)], PULL_DDL)
    assert pull_observations(df).count() == 28


def test_standard_lanes_equal_metric_joins(spark):
    # Records sharing a port number must not multiply in the join form.
    doc = report(port(), port(crossing_name="South Bridge"), port(crossing_name="East Gate"))
    records = port_records(pulls(spark, doc, doc), keep=["snapshot_id"])
    standard = reshape.standard_lanes(records)
    joined = reshape.join_lane_metrics(records)
    assert standard.count() == 18
    assert sorted(map(tuple, standard.collect()), key=repr) == sorted(map(tuple, joined.collect()), key=repr)


def test_union_matches_fused_reshape(spark):
    records = port_records(pulls(spark, report(port(), port(crossing_name=None))), keep=["snapshot_id"])
    union = reshape.union_lanes(reshape.standard_lanes(records), reshape.special_lanes(records))
    fused = reshape.lane_rows(records, keep=["snapshot_id", "port_ordinal"])
    assert sorted(map(tuple, union.collect()), key=repr) == sorted(map(tuple, fused.collect()), key=repr)


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([(1, "5", None, "")], "id int, a string, b string, c string")
    out = reshape.unpivot_mapped(df, ["id"], {"a": "commercial", "b": "passenger", "c": "pedestrian"},
                                 "lane_type", "delay_minutes").collect()
    assert [(r.lane_type, r.delay_minutes) for r in out] == [
        ("commercial", "5"), ("passenger", None), ("pedestrian", "")]


def test_flatten_nested_names_leaves_by_path(spark):
    records = port_records(pulls(spark, report(port())), keep=["snapshot_id"])
    flat = reshape.flatten_nested(records, column="port")
    assert "commercial_vehicle_lanes.standard_lanes.delay_minutes" in flat.columns
    assert flat.select(F.col("`commercial_vehicle_lanes.standard_lanes.delay_minutes`")).first()[0] == "10"


def test_align_schema_to_target(spark):
    target = spark.createDataFrame([], "port_id bigint, crossing_name string, lanes_open bigint")
    df = spark.createDataFrame([("A", "3.0", "x"), ("B", "N/A", "y")],
                               "crossing_name string, lanes_open string, extra string")
    out = reshape.align_schema(df, target.schema)
    assert out.columns == ["port_id", "crossing_name", "lanes_open"]
    assert [tuple(r) for r in out.collect()] == [(None, "A", 3), (None, "B", None)]
