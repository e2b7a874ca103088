"""Replaying pulls one at a time, computed for all pulls at once.

The hourly job applies each pull in turn: group upsert, lane merge, notice
clearing.  Run pull by pull that is one Spark job per pull; here the same end
state is derived with joins and per-key windows over all pulls together:

- Group values and lane readings are 'last non-blank in pull order', which a
  single ordered aggregation gives; new group ids follow first appearance.
- Notice clearing is the only step whose result depends on intermediate
  states: a lane's notice is cleared if, after some pull, its group id and
  that group's notice (both step functions over the pull sequence) match.
  Each step function becomes a set of intervals of pulls, and the test is an
  equi-join on (group id, notice) with an interval-overlap condition.

Per-key windows hold one row per pull in which the key changed, bounded by
the number of pulls, never by the number of records or copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions import first_non_blank, normalize_key, trim_spaces
from lanewatch.operators import groups as group_ops
from lanewatch.operators import lanes as lane_ops
from lanewatch.operators import lookups
from lanewatch.operators.filters import filter_named_crossings, filter_resolved_ports
from lanewatch.schemas import LANE_MERGE_COLUMNS

PULL = "_pull"
_KEY = ["_k_crossing_name", "_k_port_id", "_k_lane_type", "_k_lane_subtype"]


def _norm_notice(c) -> Column:
    return F.lower(trim_spaces(c))


def _intervals(events: DataFrame, keys: list[str], value: str, start: Column,
               initial: DataFrame | None) -> DataFrame:
    """Step function -> intervals: keys, value, from_pull, to_pull (null: open end).

    `events` holds (keys, _pull, value) change points; `initial` holds the
    (keys, value) in force from `start` until the first change point.
    """
    order = Window.partitionBy(*keys).orderBy(PULL)
    # A value that a pull only repeats opens no interval of its own.
    changes = (events.withColumns({"_nth": F.row_number().over(order), "_before": F.lag(value).over(order)})
               .where((F.col("_nth") == 1) | ~F.col(value).eqNullSafe(F.col("_before"))))
    changes = changes.select(*keys, F.col(value), F.col(PULL).alias("from_pull"),
                            F.lead(PULL).over(order).alias("to_pull"))
    if initial is None:
        return changes
    first = events.groupBy(*keys).agg(F.min(PULL).alias("_first_change"))
    before = (initial.join(first, keys, "left")
              .select(*keys, F.col(value), start.alias("from_pull"),
                      F.col("_first_change").alias("to_pull"))
              .where(F.col("to_pull").isNull() | (F.col("from_pull") < F.col("to_pull"))))
    return changes.unionByName(before)


def replay_pulls(observations: DataFrame, ports: DataFrame, stored_groups: DataFrame,
                 stored_lanes: DataFrame, first_pull: Column,
                 merge_columns=LANE_MERGE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(groups, lanes) after applying pulls one at a time in `_pull` order.

    `observations` are normalised lane rows carrying `_pull` (a comparable
    pull order such as struct(snapshot_ts, snapshot_id)) and port_ordinal;
    `first_pull` is the first pull's order value (a literal column).
    """
    with_ports = lookups.attach_port_ids(observations, ports)
    resolved = filter_resolved_ports(with_ports)
    source = group_ops.build_crossing_groups(resolved, snapshot_ts=PULL)
    # Read four times below: written once, to the shared checkpoint folder.
    groups = group_ops.upsert_crossing_groups(stored_groups, source).checkpoint()
    incoming = lookups.attach_crossing_group_ids(resolved, groups)

    # The lane's group id over the pulls: stored id, then the latest non-blank incoming id.
    gid_events = (incoming.where(F.col("crossing_group_id").isNotNull())
                  .groupBy(*lookups.lane_key_columns("_k_"), F.col(PULL))
                  .agg(F.max(F.struct("port_ordinal", "crossing_group_id"))["crossing_group_id"]
                       .alias("gid")))
    lanes_keyed = (stored_lanes.where(F.col("construction_notice").isNotNull())
                   .select(*lookups.lane_key_columns("_k_"),
                           F.col("crossing_group_id").alias("_stored_gid"),
                           _norm_notice("construction_notice").alias("_notice"))
                   .distinct())
    lane_gid = (lanes_keyed.join(gid_events, _KEY, "inner")
                .select(*_KEY, "_stored_gid", "_notice", PULL, "gid"))
    lane_initial = lanes_keyed.withColumn("gid", F.col("_stored_gid"))
    lane_spans = _intervals(lane_gid, _KEY + ["_stored_gid", "_notice"], "gid", first_pull,
                            lane_initial)

    # Each group's notice over the pulls: stored notice, then the latest non-null new one.
    named = filter_named_crossings(resolved)
    notice_events = (named.groupBy("port_id", normalize_key("crossing_name").alias("name_key"),
                                   F.col(PULL))
                     .agg(first_non_blank("construction_notice", "port_ordinal").alias("notice"))
                     .where(F.col("notice").isNotNull()))
    group_keys = groups.select("id", "port_id", normalize_key("crossing_name").alias("name_key"))
    group_events = (notice_events.join(group_keys, ["port_id", "name_key"])
                    .select("id", PULL, "notice"))
    group_initial = stored_groups.select("id", F.col("construction_notice").alias("notice"))
    group_spans = (_intervals(group_events, ["id"], "notice", first_pull, group_initial)
                   .where(F.col("notice").isNotNull())
                   .select(F.col("id").alias("gid"), _norm_notice("notice").alias("_notice"),
                           F.col("from_pull").alias("_g_from"), F.col("to_pull").alias("_g_to")))

    # Cleared when some pull lies in both a lane span and a group span of equal notice.
    start = F.greatest(F.col("from_pull"), F.col("_g_from"))
    end_ok = ((F.col("to_pull").isNull() | (start < F.col("to_pull")))
              & (F.col("_g_to").isNull() | (start < F.col("_g_to"))))
    cleared = (lane_spans.where(F.col("gid").isNotNull())
               .join(group_spans, ["gid", "_notice"])
               .where(end_ok)
               .select(*_KEY, "_stored_gid", "_notice").distinct()
               .withColumn("_cleared", F.lit(True)))
    keyed = stored_lanes.select("*", *lookups.lane_key_columns("_k_"),
                                F.col("crossing_group_id").alias("_stored_gid"),
                                _norm_notice("construction_notice").alias("_notice"))
    match = [keyed[c].eqNullSafe(cleared[c]) for c in _KEY + ["_stored_gid", "_notice"]]
    cond = match[0]
    for m in match[1:]:
        cond = cond & m
    notice = F.when(F.col("_cleared"), F.lit(None).cast("string")).otherwise(F.col("construction_notice"))
    lanes_cleared = (keyed.join(cleared, cond, "left")
                     .select(*[notice.alias(c) if c == "construction_notice" else keyed[c]
                               for c in stored_lanes.columns]))
    lanes = lane_ops.merge_lanes(lanes_cleared, incoming, merge_columns, order=(PULL, "port_ordinal"))
    return groups, lanes
