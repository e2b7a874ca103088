"""The scheduled refresh and the state-table jobs: groups, lanes, notices.

A refresh turns pulls into observations, appends them to history (in
production only), upserts crossing groups, merges lane readings into lane
state and clears redundant lane notices.  Groups and lanes are published
together as one version of the state store; a failed run publishes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators import groups as group_ops
from lanewatch.operators import lanes as lane_ops
from lanewatch.operators import lookups
from lanewatch.operators.crossings import crossing_versions as dated_versions
from lanewatch.operators.filters import filter_resolved_ports as keep_resolved
from lanewatch.operators.reshape import normalize_lanes
from lanewatch.plans.feed import pull_observations, read_pulls
from lanewatch.schemas import LANE_MERGE_COLUMNS, LEGACY_MERGE_COLUMNS
from lanewatch.session import run_folder
from lanewatch.sinks.history import append_history
from lanewatch.sinks.versioned import VersionedTables
from lanewatch.plans import sqltext as sql
from lanewatch.sources.tables import read_table

GROUPS = "crossing_groups"
LANES = "lanes"


@dataclass
class StateSeed:
    """The stored tables a state store starts from before its first version."""

    ports: DataFrame
    groups: DataFrame
    lanes: DataFrame


def read_seed(spark: SparkSession, tables_dir: str, lanes_table: str = "lane_state") -> StateSeed:
    return StateSeed(ports=read_table(spark, tables_dir, "border_ports"),
                     groups=read_table(spark, tables_dir, "crossing_groups"),
                     lanes=read_table(spark, tables_dir, lanes_table))


def current_state(store: VersionedTables, seed: StateSeed, before: int | None = None):
    """(groups, lanes) of the latest committed version before `before`, else the seed."""
    version = store.latest(before=before)
    if version is None:
        return seed.groups, seed.lanes
    return store.read(GROUPS, version), store.read(LANES, version)


@dataclass
class RefreshCounts:
    version: int
    crossing_groups: int
    lanes: int


def refresh_state(store: VersionedTables, observations: DataFrame, seed: StateSeed,
                  version: int | None = None,
                  merge_columns=LANE_MERGE_COLUMNS) -> RefreshCounts:
    """Fold observations into the state store as `version` (default: the next one).

    Groups are upserted and written first, so the lane merge looks up the
    newly numbered ids from what was written; notices are then cleared
    against the new groups, and both tables are committed together.  A
    version already committed is left as it is, so a replay is idempotent.
    """
    version = store.next_version() if version is None else version
    if store.is_committed(version):
        return RefreshCounts(version, store.read(GROUPS, version).count(),
                             store.read(LANES, version).count())
    groups, lanes = current_state(store, seed, before=version)
    with_ports = lookups.attach_port_ids(observations, seed.ports)
    new_groups = group_ops.upsert_crossing_groups(
        groups, group_ops.build_crossing_groups(with_ports))
    attempt = store.begin(version)
    groups_written = attempt.write(GROUPS, new_groups)
    incoming = lookups.attach_crossing_group_ids(keep_resolved(with_ports), groups_written)
    merged = lane_ops.merge_lanes(lanes, incoming, merge_columns)
    lanes_written = attempt.write(LANES, lane_ops.clear_redundant_notices(merged, groups_written))
    attempt.commit()
    return RefreshCounts(version, groups_written.count(), lanes_written.count())


def run_refresh(spark: SparkSession, pulls: DataFrame, seed: StateSeed, history_path: str,
                store: VersionedTables, env: str = "prod") -> DataFrame:
    """One scheduled run over `pulls`; returns rows written per table."""
    observations = pull_observations(pulls).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_id = append_history(observations, history_path, env)
        # Counted from the persisted observations: reading the append back
        # would list and scan the whole (ever-growing) history table.
        history_rows = 0 if append_id is None else observations.count()
        if append_id is None:
            observations.show(5)  # outside production, a preview takes the place of the append
        counts = refresh_state(store, observations, seed)
    finally:
        observations.unpersist()
    return spark.createDataFrame(
        [("history", history_rows), ("crossing_groups", counts.crossing_groups),
         ("lanes", counts.lanes)],
        "table_name string, rows_written bigint")


def refresh_cycle(spark: SparkSession, tables_dir: str, env: str = "prod") -> DataFrame:
    """One scheduled run over all pulls, into a fresh history and state store."""
    root = run_folder(spark, "refresh_cycle")
    return run_refresh(spark, read_pulls(spark, tables_dir), read_seed(spark, tables_dir),
                       f"{root}/history", VersionedTables(spark, f"{root}/state"), env)


def refresh_cycle_dev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run outside production: history stays as it is; returns the state rows that change.

    A refresh applied to its own result changes nothing, so the changed rows
    are those of the new tables left over when the stored ones are taken away,
    copies counted.
    """
    root, seed = run_folder(spark, "refresh_cycle_dev"), read_seed(spark, tables_dir)
    store = VersionedTables(spark, f"{root}/state")
    run_refresh(spark, read_pulls(spark, tables_dir), seed, f"{root}/history", store, env="dev")
    known = seed.groups.select("id", F.lit("update").alias("action")).distinct()
    groups = store.read(GROUPS).select(*seed.groups.columns).exceptAll(seed.groups).join(known, "id", "left") \
        .withColumns({"table_name": F.lit(GROUPS), "action": F.coalesce("action", F.lit("insert"))})
    lanes = store.read(LANES).select(*seed.lanes.columns).exceptAll(seed.lanes) \
        .withColumns({"table_name": F.lit(LANES), "action": F.lit("update")})
    return groups.unionByName(lanes, allowMissingColumns=True).select(
        "table_name", "action", "id", "port_id", "crossing_name", "lane_type", "lane_subtype", "lanes_open",
        "delay_minutes", "max_lanes", "time", "time_zone", "update_time", "operational_status", "hours",
        "crossing_group_id", "construction_notice")


# ------------------------------------------------------------------ lookups

def _lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lane_history")


def _ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "border_ports")


def attach_port_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = lookups.attach_port_ids(_lanes(spark, tables_dir), _ports(spark, tables_dir))
    return rows.select("snapshot_ts", "port_ordinal", "port_name", "border", "lane_type",
                       "lane_subtype", "port_id")


def filter_resolved_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_resolved(attach_port_ids(spark, tables_dir))


def attach_crossing_group_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = lookups.attach_port_ids(_lanes(spark, tables_dir), _ports(spark, tables_dir))
    groups = read_table(spark, tables_dir, "crossing_groups")
    return (lookups.attach_crossing_group_ids(rows, groups)
            .select("snapshot_ts", "port_ordinal", "port_id", "crossing_name", "lane_type",
                    "lane_subtype", "crossing_group_id"))


def _incoming_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = lookups.attach_port_ids(_lanes(spark, tables_dir), _ports(spark, tables_dir))
    return group_ops.build_crossing_groups(rows)


def build_crossing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _incoming_groups(spark, tables_dir).drop("first_ts")


def match_crossing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.match_crossing_groups(_incoming_groups(spark, tables_dir),
                                         read_table(spark, tables_dir, "crossing_groups"))


def crossing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of dated crossing versions, written anew from all history."""
    rows = lookups.attach_port_ids(_lanes(spark, tables_dir), _ports(spark, tables_dir))
    return _publish_one(spark, "crossing_versions", "crossing_versions", dated_versions(rows))


def match_lane_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = lookups.attach_port_ids(_lanes(spark, tables_dir), _ports(spark, tables_dir))
    return lookups.match_lane_keys(read_table(spark, tables_dir, "lane_state"), rows)


# ------------------------------------------------------------------ state writes

def _publish_one(spark: SparkSession, job: str, name: str, df: DataFrame) -> DataFrame:
    store = VersionedTables(spark, f"{run_folder(spark, job)}/state")
    attempt = store.begin(store.next_version())
    written = attempt.write(name, df)
    attempt.commit()
    return written


def upsert_crossing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crossing group table after upserting the groups of all history."""
    new = group_ops.upsert_crossing_groups(read_table(spark, tables_dir, "crossing_groups"),
                                           _incoming_groups(spark, tables_dir))
    return _publish_one(spark, "upsert_crossing_groups", GROUPS, new)


def groups_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crossing group table rebuilt from the whole history, starting empty."""
    schema = read_table(spark, tables_dir, "crossing_groups").schema
    empty = spark.createDataFrame([], schema)
    new = group_ops.upsert_crossing_groups(empty, _incoming_groups(spark, tables_dir))
    return _publish_one(spark, "groups_from_history", GROUPS, new)


def _history_source(spark: SparkSession, tables_dir: str, groups: DataFrame | None) -> DataFrame:
    observations = normalize_lanes(_lanes(spark, tables_dir))
    rows = keep_resolved(lookups.attach_port_ids(observations, _ports(spark, tables_dir)))
    return rows if groups is None else lookups.attach_crossing_group_ids(rows, groups)


def merge_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lane state after merging all history readings (group ids from the stored groups)."""
    groups = read_table(spark, tables_dir, "crossing_groups")
    merged = lane_ops.merge_lanes(read_table(spark, tables_dir, "lane_state"),
                                  _history_source(spark, tables_dir, groups))
    return _publish_one(spark, "merge_lanes", LANES, merged)


def lane_merge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lane-state cells that merging all history readings changes, and the pull behind each.

    One row per stored lane and changed merge column, with the old and new
    value; read-only, so it can run before merge_lanes to review a refresh.
    """
    groups = read_table(spark, tables_dir, "crossing_groups")
    return lane_ops.merge_changes(read_table(spark, tables_dir, "lane_state"),
                                  _history_source(spark, tables_dir, groups))


def seed_missing_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the lanes that history reports but lane state lacks; returns the added rows.

    The new version of the lanes holds the stored rows as they are, and these.
    """
    stored = read_table(spark, tables_dir, "lane_state")
    incoming = _history_source(spark, tables_dir, read_table(spark, tables_dir, "crossing_groups"))
    attempt = VersionedTables(spark, f"{run_folder(spark, 'seed_missing_lanes')}/state").begin(1)
    added = attempt.write("added_lanes", lane_ops.missing_lanes(stored, incoming))
    attempt.write(LANES, stored.unionByName(added))
    attempt.commit()
    return added


def lane_state_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old the delay shown for each stored lane is after merging all history readings."""
    return lane_ops.lane_freshness(read_table(spark, tables_dir, "lane_state"), _history_source(spark, tables_dir, None))


def merge_lanes_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy lane table after merging all history readings."""
    merged = lane_ops.merge_lanes(read_table(spark, tables_dir, "legacy_lanes"),
                                  _history_source(spark, tables_dir, None), LEGACY_MERGE_COLUMNS)
    return _publish_one(spark, "merge_lanes_legacy", "legacy_lanes", merged)


def clear_redundant_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lane state with notices that repeat their group's notice cleared."""
    cleared = lane_ops.clear_redundant_notices(read_table(spark, tables_dir, "lane_state"),
                                               read_table(spark, tables_dir, "crossing_groups"))
    return _publish_one(spark, "clear_redundant_notices", LANES, cleared)


def table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace lane state by merge_lanes' output as a new committed version.

    The store first holds the current table as version 1; the merged rows
    become version 2 only when completely written, and readers of the store
    see version 1 whole until then.
    """
    store = VersionedTables(spark, f"{run_folder(spark, 'table_replace')}/state")
    current = read_table(spark, tables_dir, "lane_state")
    store.publish(1, {LANES: current})
    groups = read_table(spark, tables_dir, "crossing_groups")
    merged = lane_ops.merge_lanes(store.read(LANES), _history_source(spark, tables_dir, groups))
    store.publish(2, {LANES: merged.select(*current.columns)})
    return store.read(LANES)


__all__ = [
    "attach_crossing_group_ids", "attach_port_ids", "build_crossing_groups",
    "clear_redundant_notices", "filter_resolved_ports", "groups_from_history", "match_crossing_groups",
    "lane_merge_audit", "match_lane_keys", "merge_lanes", "merge_lanes_legacy", "refresh_cycle",
    "refresh_state", "replay_state_by_pull", "run_refresh", "table_replace", "upsert_crossing_groups",
]


def pull_order(snapshot_ts="snapshot_ts", snapshot_id="snapshot_id"):
    """A comparable pull order: snapshot time (as epoch microseconds), then snapshot id."""
    return F.struct(F.unix_micros(snapshot_ts).alias("ts"), F.col(snapshot_id).alias("id"))


def replay_state_by_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lane state rebuilt as if each pull had been applied alone, in snapshot order.

    One copy per snapshot_id, ordered by (snapshot_ts, snapshot_id), starting
    from the stored groups and lanes.  Computed for all pulls at once (see
    operators.replay); the final groups and lanes are published together.
    """
    from lanewatch.operators.replay import PULL, replay_pulls
    from lanewatch.plans.audits import first_received
    seed = read_seed(spark, tables_dir)
    pulls = first_received(read_pulls(spark, tables_dir))
    first = pulls.agg(F.min(pull_order())).first()[0]
    if first is None:
        return seed.lanes
    folder = run_folder(spark, "replay_state_by_pull")
    # The replay reads the observations in about ten branches (group events,
    # lane events, notice intervals, ...); a reliable checkpoint parses the
    # XML once instead of once per branch.
    observations = (pull_observations(pulls, keep=("snapshot_ts", "snapshot_id"))
                    .withColumn(PULL, pull_order())).checkpoint()
    first_pull = F.struct(F.lit(first["ts"]).cast("bigint").alias("ts"),
                          F.lit(first["id"]).cast("bigint").alias("id"))
    groups, lanes = replay_pulls(observations, seed.ports, seed.groups, seed.lanes, first_pull)
    store = VersionedTables(spark, f"{folder}/state")
    attempt = store.begin(1)
    attempt.write(GROUPS, groups.drop("first_ts") if "first_ts" in groups.columns else groups)
    written = attempt.write(LANES, lanes)
    attempt.commit()
    return written


# ---------------------------------------------------------------- reference SQL (DuckDB)

_WITH_PORTS = sql.with_port_ids()
_NORMALIZED_WITH_PORTS = sql.with_port_ids(f"({sql.normalized_lanes()})")


def _key_match(left: str, right: str) -> str:
    parts = [f"{sql.lane_key_part(f'{left}.crossing_name')} = {sql.lane_key_part(f'{right}.crossing_name')}",
             f"{left}.port_id = {right}.port_id"]
    parts += [f"{sql.lane_key_part(f'{left}.{c}')} = {sql.lane_key_part(f'{right}.{c}')}"
              for c in ("lane_type", "lane_subtype")]
    return " AND ".join(parts)


ATTACH_PORT_IDS_SQL = f"""
SELECT snapshot_ts, port_ordinal, port_name, border, lane_type, lane_subtype, port_id FROM ({_WITH_PORTS})"""

FILTER_RESOLVED_PORTS_SQL = f"SELECT * FROM ({ATTACH_PORT_IDS_SQL}) WHERE port_id IS NOT NULL"

ATTACH_CROSSING_GROUP_IDS_SQL = f"""
SELECT r.snapshot_ts, r.port_ordinal, r.port_id, r.crossing_name, r.lane_type, r.lane_subtype,
       g.id AS crossing_group_id
FROM ({_WITH_PORTS}) r LEFT JOIN crossing_groups g
  ON r.port_id = g.port_id AND {sql.normalize_key('r.crossing_name')} = {sql.normalize_key('g.crossing_name')}"""

LANE_MERGE_KEY_SQL = f"""
SELECT crossing_name, port_id, lane_type, lane_subtype,
       concat_ws('|', {sql.lane_key_part('crossing_name')}, {sql.lane_key_part('port_id')},
                 {sql.lane_key_part('lane_type')}, {sql.lane_key_part('lane_subtype')}) AS merge_key
FROM ({_WITH_PORTS})"""

MATCH_LANE_KEYS_SQL = f"""
SELECT * FROM lane_state l
WHERE EXISTS (SELECT 1 FROM ({_WITH_PORTS}) r WHERE r.port_id IS NOT NULL AND {_key_match('r', 'l')})"""


def _latest(column: str, order: str = "{'t': snapshot_ts, 'o': -port_ordinal}") -> str:
    return f"arg_max({column}, {order}) FILTER (WHERE {sql.has_text(column)}) AS {column}"


_INCOMING_GROUPS = f"""
SELECT port_id, name_key, {_latest('crossing_name')}, {_latest('hours')},
       {_latest('construction_notice')}, {_latest('port_status').replace('AS port_status', 'AS operational_status')},
       min(snapshot_ts) AS first_ts
FROM (SELECT *, {sql.normalize_key('crossing_name')} AS name_key FROM ({_WITH_PORTS}))
WHERE port_id IS NOT NULL AND name_key <> ''
GROUP BY port_id, name_key"""

BUILD_CROSSING_GROUPS_SQL = f"SELECT * EXCLUDE (first_ts) FROM ({_INCOMING_GROUPS})"

MATCH_CROSSING_GROUPS_SQL = f"""
SELECT s.port_id, s.name_key, CASE WHEN g.id IS NULL THEN 'insert' ELSE 'update' END AS action, g.id
FROM ({_INCOMING_GROUPS}) s LEFT JOIN crossing_groups g
  ON s.port_id = g.port_id AND s.name_key = {sql.normalize_key('g.crossing_name')}"""


def _upsert_sql(stored: str) -> str:
    return f"""
WITH src AS ({_INCOMING_GROUPS}),
stored AS (SELECT *, {sql.normalize_key('crossing_name')} AS k FROM {stored})
SELECT s.id, s.port_id,
       CASE WHEN src.port_id IS NOT NULL THEN src.crossing_name ELSE s.crossing_name END AS crossing_name,
       coalesce(src.hours, s.hours) AS hours,
       coalesce(src.construction_notice, s.construction_notice) AS construction_notice,
       coalesce(src.operational_status, s.operational_status) AS operational_status
FROM stored s LEFT JOIN src ON s.port_id = src.port_id AND s.k = src.name_key
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored) + row_number() OVER (ORDER BY first_ts, port_id, name_key),
       port_id, crossing_name, hours, construction_notice, operational_status
FROM src WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.port_id = src.port_id AND s.k = src.name_key)"""


UPSERT_CROSSING_GROUPS_SQL = _upsert_sql("crossing_groups")

GROUPS_FROM_HISTORY_SQL = _upsert_sql("(SELECT * FROM crossing_groups WHERE false)")


def _merge_sql(target: str, columns, with_groups: bool) -> str:
    order = "{'t': snapshot_ts, 'o': port_ordinal}"
    source = (f"""SELECT n.*, g.id AS crossing_group_id FROM ({_NORMALIZED_WITH_PORTS}) n
LEFT JOIN crossing_groups g ON n.port_id = g.port_id
  AND {sql.normalize_key('n.crossing_name')} = {sql.normalize_key('g.crossing_name')}
WHERE n.port_id IS NOT NULL""" if with_groups else
              f"SELECT * FROM ({_NORMALIZED_WITH_PORTS}) WHERE port_id IS NOT NULL")
    picks = []
    for c in columns:
        if c == "crossing_group_id":
            picks.append(f"arg_max(crossing_group_id, {{'t': snapshot_ts, 'o': port_ordinal, "
                         f"'g': crossing_group_id}}) FILTER (WHERE crossing_group_id IS NOT NULL) "
                         f"AS crossing_group_id")
        else:
            picks.append(_latest(c, order))
    keys = ", ".join([f"{sql.lane_key_part('crossing_name')} AS kc", "port_id AS kp",
                      f"{sql.lane_key_part('lane_type')} AS kt", f"{sql.lane_key_part('lane_subtype')} AS ks"])
    counts = {"lanes_open", "delay_minutes", "max_lanes"}
    out = []
    for c in columns:
        if c in counts:
            out.append(f"{sql.coerce_int(f'coalesce(n.{c}, CAST(l.{c} AS VARCHAR))')} AS {c}")
        else:
            out.append(f"coalesce(n.{c}, l.{c}) AS {c}")
    match = (f"{sql.lane_key_part('l.crossing_name')} = n.kc AND l.port_id = n.kp "
             f"AND {sql.lane_key_part('l.lane_type')} = n.kt AND {sql.lane_key_part('l.lane_subtype')} = n.ks")
    return f"""
WITH n AS (SELECT {keys}, {', '.join(picks)} FROM ({source}) GROUP BY ALL)
SELECT l.* REPLACE ({', '.join(out)}) FROM {target} l LEFT JOIN n ON {match}"""


MERGE_LANES_SQL = _merge_sql("lane_state", LANE_MERGE_COLUMNS, with_groups=True)


def _merge_audit_sql(target: str, columns) -> str:
    source = f"""SELECT n.*, g.id AS crossing_group_id FROM ({_NORMALIZED_WITH_PORTS}) n
LEFT JOIN crossing_groups g ON n.port_id = g.port_id
  AND {sql.normalize_key('n.crossing_name')} = {sql.normalize_key('g.crossing_name')}
WHERE n.port_id IS NOT NULL"""
    order = "{'t': snapshot_ts, 'o': port_ordinal}"
    picks = []
    for c in columns:
        present = f"{c} IS NOT NULL" if c == "crossing_group_id" else sql.has_text(c)
        picks.append(f"arg_max({{'t': snapshot_ts, 'o': port_ordinal, 'v': {c}}}, {order}) "
                     f"FILTER (WHERE {present}) AS {c}")
    keys = ", ".join([f"{sql.lane_key_part('crossing_name')} AS kc", "port_id AS kp",
                      f"{sql.lane_key_part('lane_type')} AS kt", f"{sql.lane_key_part('lane_subtype')} AS ks"])
    counts = {"lanes_open", "delay_minutes", "max_lanes"}
    cells = []
    for c in columns:
        if c in counts:
            merged = sql.coerce_int(f"coalesce(n.{c}.v, CAST(l.{c} AS VARCHAR))")
        elif c == "crossing_group_id":
            merged = f"coalesce(TRY_CAST(n.{c}.v AS BIGINT), l.{c})"
        else:
            merged = f"coalesce(n.{c}.v, l.{c})"
        cells.append(f"{{'column_name': '{c}', 'old_value': CAST(l.{c} AS VARCHAR), "
                     f"'new_value': CAST({merged} AS VARCHAR), 't': n.{c}.t, 'o': n.{c}.o}}")
    match = (f"{sql.lane_key_part('l.crossing_name')} = n.kc AND l.port_id = n.kp "
             f"AND {sql.lane_key_part('l.lane_type')} = n.kt AND {sql.lane_key_part('l.lane_subtype')} = n.ks")
    return f"""
WITH n AS (SELECT {keys}, {', '.join(picks)} FROM ({source}) GROUP BY ALL),
m AS (SELECT l.port_id, l.crossing_name, l.lane_type, l.lane_subtype,
             unnest([{', '.join(cells)}]) AS c
      FROM {target} l LEFT JOIN n ON {match})
SELECT port_id, crossing_name, lane_type, lane_subtype, c.column_name, c.old_value, c.new_value,
       c.t AS from_snapshot_ts, c.o AS from_port_ordinal
FROM m WHERE c.old_value IS DISTINCT FROM c.new_value"""


LANE_MERGE_AUDIT_SQL = _merge_audit_sql("lane_state", LANE_MERGE_COLUMNS)

MERGE_LANES_LEGACY_SQL = _merge_sql("legacy_lanes", LEGACY_MERGE_COLUMNS, with_groups=False)

CLEAR_REDUNDANT_NOTICES_SQL = """
SELECT l.* REPLACE (CASE WHEN EXISTS (
    SELECT 1 FROM crossing_groups g WHERE g.id = l.crossing_group_id
      AND lower(trim(g.construction_notice, ' ')) = lower(trim(l.construction_notice, ' ')))
  THEN NULL ELSE l.construction_notice END AS construction_notice)
FROM lane_state l"""
