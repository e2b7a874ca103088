"""Crossings compared with their neighbours, and what was valid at each of them over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions import coerce_int, has_text, last_non_blank, normalize_key
from lanewatch.functions.clock import mountain_seconds
from lanewatch.operators.filters import filter_named_crossings, filter_resolved_ports
from lanewatch.operators.timeline import LANE

VERSIONED_COLUMNS = {"hours": "hours", "construction_notice": "construction_notice", "port_status": "operational_status"}


def fastest_crossing(lanes: DataFrame) -> DataFrame:
    """How often each crossing was its port's fastest at an hour of the Mountain-time day, and what choosing it cost.

    Crossings whose port numbers begin with the same four characters form a
    port.  They are compared lane by lane in every pull that gives a delay for
    two or more of them; of several records of one crossing the longest delay
    counts.  `pulls` counts the comparisons, `fastest` those that no other
    crossing won, and `mean_extra` is the mean number of minutes lost.
    """
    # The rows of a pull are brought together once, for its lanes and for their comparison.
    per_pull = lanes.where(has_text("port_number")).repartition("snapshot_ts") \
        .withColumn("name_key", normalize_key("crossing_name")) \
        .groupBy(*LANE, "snapshot_ts").agg(F.max(coerce_int("delay_minutes")).alias("delay")).where("delay is not null")
    rivals = Window.partitionBy(F.substring("port_number", 1, 4), "lane_type", "lane_subtype", "snapshot_ts")
    compared = per_pull.withColumns({"rivals": F.count("*").over(rivals), "best": F.min("delay").over(rivals)}).where("rivals > 1")
    hour = F.floor(mountain_seconds("snapshot_ts") / 3600).cast("int")
    return compared.groupBy(*LANE, hour.alias("hour_mdt")).agg(
        F.count("*").alias("pulls"), F.count_if(F.col("delay") == F.col("best")).alias("fastest"),
        F.avg(F.col("delay") - F.col("best")).alias("mean_extra"))


def crossing_versions(rows: DataFrame) -> DataFrame:
    """Dated versions of each crossing group's hours, notice and status, from rows that carry a port_id.

    A pull gives the value at the lowest port_ordinal that is not blank; one
    without such a value keeps the one before.  A version lasts from `valid_from`
    until `valid_to`, the start of the next, which is null for the last.
    """
    group = ["port_id", "name_key"]
    named = filter_named_crossings(filter_resolved_ports(rows)).withColumn("name_key", normalize_key("crossing_name"))
    per_pull = named.groupBy(*group, "snapshot_ts").agg(
        *[last_non_blank(c, -F.col("port_ordinal")).alias(name) for c, name in VERSIONED_COLUMNS.items()])
    order = Window.partitionBy(*group).orderBy("snapshot_ts")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = list(VERSIONED_COLUMNS.values())
    known = per_pull.select(*group, "snapshot_ts", F.struct(
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in values]).alias("valid"))
    # The first pull has none before it, which differs from a pull whose values are all null.
    starts = known.withColumn("before", F.lag("valid").over(order)).where("not (valid <=> before)")
    return starts.select(*group, F.col("snapshot_ts").alias("valid_from"),
                         F.lead("snapshot_ts").over(order).alias("valid_to"), *[F.col("valid")[c].alias(c) for c in values])
