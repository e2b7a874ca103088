"""Crossing groups: built from lane observations, upserted into the stored table.

A crossing group is one row per port and normalised crossing name.  Its
columns take the first non-blank value of each pull (document order), then
the latest pull that has one.  The upsert updates matched groups where new
values exist, inserts new ones and never deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions import last_non_blank, normalize_key
from lanewatch.operators.filters import filter_named_crossings, filter_resolved_ports

GROUP_VALUE_COLUMNS = ("crossing_name", "hours", "construction_notice", "port_status")


def build_crossing_groups(rows: DataFrame, snapshot_ts: str = "snapshot_ts",
                          port_ordinal: str = "port_ordinal") -> DataFrame:
    """One group per (port_id, name_key) of rows carrying a port_id.

    For each of crossing_name, hours, construction_notice and port_status: the
    value at the lowest port_ordinal that is not blank within a pull, taken
    from the latest pull that has one (untrimmed); else null.  port_status is
    output as operational_status.  first_ts is the group's earliest pull.
    Rows without a port or with a blank crossing name are skipped.

    One aggregation; its max-over-struct picks combine on the map side, so a
    hot crossing costs one partial row per task.
    """
    resolved = filter_named_crossings(filter_resolved_ports(rows))
    order = (F.col(snapshot_ts), -F.col(port_ordinal))
    picks = [last_non_blank(c, *order).alias("operational_status" if c == "port_status" else c)
             for c in GROUP_VALUE_COLUMNS]
    return (resolved
            .groupBy("port_id", normalize_key("crossing_name").alias("name_key"))
            .agg(*picks, F.min(snapshot_ts).alias("first_ts")))


def upsert_crossing_groups(stored: DataFrame, source: DataFrame) -> DataFrame:
    """The new crossing group table after upserting `source` groups.

    Every stored row is kept.  A stored row whose (port_id, normalised name)
    matches a source group takes the source's crossing_name spelling, and its
    hours, construction_notice and operational_status where the source has a
    value (a stored notice is never cleared).  Unmatched source groups are
    inserted with ids max(stored id) + 1, + 2, ... in order of first_ts, then
    port_id, then name_key.  Extra stored columns pass through (null on inserts).

    Only the inserted groups are numbered together: these are distinct crossing
    keys, bounded by the port dimension, not by the data.  Each stored row is a
    window partition of its own, so the stored table stays spread over the tasks.
    """
    src = source.select(
        F.col("port_id").alias("_s_port_id"), F.col("name_key").alias("_s_key"),
        F.col("crossing_name").alias("_s_crossing_name"), F.col("hours").alias("_s_hours"),
        F.col("construction_notice").alias("_s_construction_notice"),
        F.col("operational_status").alias("_s_operational_status"),
        F.col("first_ts").alias("_s_first_ts"))
    keyed = stored.withColumns({"_key": normalize_key("crossing_name"), "_stored": F.lit(True)})
    cond = (keyed["port_id"] == src["_s_port_id"]) & (keyed["_key"] == src["_s_key"])
    new, matched = F.col("_stored").isNull(), F.col("_s_port_id").isNotNull()
    max_id = stored.agg(F.max("id")).first()[0] or 0
    order = Window.partitionBy(new, "id").orderBy("_s_first_ts", "_s_port_id", "_s_key")
    inserts = {
        "id": F.lit(max_id) + F.row_number().over(order),
        "port_id": F.col("_s_port_id"),
        "crossing_name": F.col("_s_crossing_name"),
        "hours": F.col("_s_hours"),
        "construction_notice": F.col("_s_construction_notice"),
        "operational_status": F.col("_s_operational_status"),
    }
    updates = {
        "crossing_name": F.when(matched, F.col("_s_crossing_name")).otherwise(F.col("crossing_name")),
        "hours": F.coalesce(F.col("_s_hours"), F.col("hours")),
        "construction_notice": F.coalesce(F.col("_s_construction_notice"), F.col("construction_notice")),
        "operational_status": F.coalesce(F.col("_s_operational_status"), F.col("operational_status")),
    }
    # One full outer join gives updates and inserts, so the source is computed once.
    return keyed.join(src, cond, "full_outer").select(*[
        F.when(new, inserts.get(c, F.lit(None))).otherwise(updates.get(c, F.col(c)))
        .cast(stored.schema[c].dataType).alias(c) for c in stored.columns])
