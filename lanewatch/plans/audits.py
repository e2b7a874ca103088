"""Data-quality audits of pulls, history and the port dimension.

Each audit is a grouping or a filter that Spark runs in parallel; lists of
values per group (ids, spellings) are collected only after the data has been
reduced to distinct values, so they stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions import has_text, normalize_key, strip_ws
from lanewatch.operators.reshape import normalize_lanes
from lanewatch.schemas import (
    PORT_DDL,
    STATUS_CLOSED,
    STATUS_NOT_APPLICABLE,
    STATUS_PENDING,
    UPDATE_TIME_PATTERN,
)
from lanewatch.operators.lookups import broadcast_if_small, in_pulls_with_copies, suggest_ports
from lanewatch.session import run_folder
from lanewatch.sources.feed import port_records, with_pull_status
from lanewatch.plans import sqltext as sql
from lanewatch.sources.tables import read_table
from lanewatch.functions.clock import extract_clock, noon_alias, parse_clock, repair_zero_hour


def _pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_snapshots")


def _lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lane_history")


# ------------------------------------------------------------------ pulls

def classify_pulls(pulls: DataFrame) -> DataFrame:
    """Pulls with `reason`: 'empty', 'malformed', 'no_ports', or null for usable pulls."""
    return with_pull_status(pulls)


def split_pulls(pulls: DataFrame, path: str) -> None:
    """Write all pulls with their reason, the usable ones and the others in partitions of their own.

    One write, so every pull is parsed once.
    """
    (classify_pulls(pulls).withColumn("usable", F.col("reason").isNull())
     .write.mode("errorifexists").partitionBy("usable").parquet(path))


def malformed_pull_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pulls that yield no port record, set aside with the reason; the rest pass on."""
    path = f"{run_folder(spark, 'malformed_pull_quarantine')}/pulls"
    split_pulls(_pulls(spark, tables_dir), path)
    return (spark.read.parquet(path).where(~F.col("usable"))
            .select("snapshot_id", "received_ts", "reason"))


def first_received(pulls: DataFrame) -> DataFrame:
    """One copy per snapshot_id: the one received first (equal times are interchangeable).

    Repeated ids are found without their payloads; only the pulls that have
    them are then shuffled.
    """
    repeated = broadcast_if_small(
        pulls.groupBy(F.col("snapshot_id").alias("_id")).agg(F.count("*").alias("_n"))
        .where("_n > 1").select("_id"))
    same = F.col("snapshot_id").eqNullSafe(F.col("_id"))
    others = [c for c in pulls.columns if c not in ("snapshot_id", "received_ts")]
    pick = F.min(F.struct(F.col("received_ts"), *[F.col(c) for c in others])).alias("_p")
    reduced = (pulls.join(repeated, same, "left_semi").groupBy("snapshot_id").agg(pick)
               .select("snapshot_id", *[F.col("_p")[c].alias(c) for c in pulls.columns
                                        if c != "snapshot_id"]))
    return pulls.join(repeated, same, "left_anti").unionByName(reduced)


def redelivered_pull_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_received(_pulls(spark, tables_dir))


def late_pulls(pulls: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Pulls received more than max_lag_seconds after they were taken, with the whole-second lag.

    A row-by-row filter, so it runs the same on a table and on a stream.
    """
    micros = F.unix_micros("received_ts") - F.unix_micros("snapshot_ts")
    return (pulls.where(micros > F.lit(max_lag_seconds * 1_000_000))
            .select("snapshot_id", "snapshot_ts", "received_ts",
                    F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")))


def late_pull_report(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Pulls received more than max_lag_seconds after they were taken."""
    return late_pulls(_pulls(spark, tables_dir), max_lag_seconds)


def _leaf_paths(ddl: str = PORT_DDL) -> list[str]:
    from pyspark.sql.types import StructType, _parse_datatype_string
    schema = _parse_datatype_string(ddl)

    def walk(dtype, prefix):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                yield from walk(f.dataType, prefix + [f.name])
        else:
            yield ".".join(prefix)

    return list(walk(schema, []))


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element names in pulls that the feed schema lacks, and schema leaves that stopped.

    One row per element: status 'not_in_schema' (a tag inside a port record
    that the fixed schema does not name), 'stopped' (a schema leaf last seen
    before the latest pull) or 'present'; with pulls seen, first and last seen.
    """
    pulls = _pulls(spark, tables_dir).select("snapshot_id", "snapshot_ts", "payload")
    known = set()
    for path in _leaf_paths():
        known.update(path.split("."))
    known.update({"port"})
    tags = (pulls.select("snapshot_ts", F.explode(F.regexp_extract_all(
        F.regexp_extract("payload", r"(?s)(<port[\s>].*</port>)", 1),
        F.lit(r"<([A-Za-z_][A-Za-z0-9_.:-]*)[\s/>]"), F.lit(1))).alias("element"))
        .where(~F.col("element").isin(sorted(known))))
    unknown = (tags.groupBy("element")
               .agg(F.countDistinct("snapshot_ts").alias("pulls"),
                    F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"))
               .withColumn("status", F.lit("not_in_schema")))
    records = port_records(pulls, keep=["snapshot_ts"])
    latest = pulls.agg(F.max("snapshot_ts").alias("_latest"))
    leaves = _leaf_paths()
    # One row per pull says which leaves it holds, however many records it has.
    per_pull = records.groupBy("snapshot_ts").agg(*[
        F.max(F.col(f"port.{p}").isNotNull()).alias(f"_{i}") for i, p in enumerate(leaves)])
    seen = per_pull.select("snapshot_ts", F.explode(F.array_compact(F.array(*[
        F.when(F.col(f"_{i}"), F.lit(p)) for i, p in enumerate(leaves)]))).alias("element"))
    present = (seen.groupBy("element")
               .agg(F.count("snapshot_ts").alias("pulls"),
                    F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"))
               .join(F.broadcast(latest), how="inner")
               .withColumn("status", F.when(F.col("last_seen") < F.col("_latest"), F.lit("stopped"))
                           .otherwise(F.lit("present")))
               .drop("_latest"))
    columns = ["element", "status", "pulls", "first_seen", "last_seen"]
    return unknown.select(*columns).unionByName(present.select(*columns))


# ------------------------------------------------------------------ history

def history_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pulls whose history rows include exact duplicates: row and distinct-row counts."""
    lanes = in_pulls_with_copies(_lanes(spark, tables_dir))
    per_row = lanes.groupBy(*lanes.columns).agg(F.count("*").alias("_copies"))
    return (per_row.groupBy("snapshot_ts")
            .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
            .where(F.col("row_count") > F.col("distinct_rows")))


def unmatched_ports_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped (port_name, border) pairs of history that the port dimension lacks."""
    counts = (_lanes(spark, tables_dir)
              .groupBy(strip_ws("port_name").alias("port_name"), strip_ws("border").alias("border"))
              .agg(F.count("*").alias("rows")))
    ports = (read_table(spark, tables_dir, "border_ports")
             .select(strip_ws("port_name").alias("_name"), strip_ws("border").alias("_border"))
             .distinct())
    cond = counts["port_name"].eqNullSafe(ports["_name"]) & counts["border"].eqNullSafe(ports["_border"])
    return counts.join(ports, cond, "left_anti")


def fuzzy_port_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each port that the dimension lacks, with the known ports that its name most likely means."""
    return suggest_ports(unmatched_ports_report(spark, tables_dir), read_table(spark, tables_dir, "border_ports"))


def port_dimension_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped (port_name, border) pairs held by two or more port rows, with their ids."""
    ports = read_table(spark, tables_dir, "border_ports")
    return (ports.groupBy(strip_ws("port_name").alias("port_name"), strip_ws("border").alias("border"))
            .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count("*").alias("_n"))
            .where(F.col("_n") >= 2).drop("_n"))


def crossing_name_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crossings (port_number, name_key) whose name arrives in two or more spellings."""
    per_spelling = (_lanes(spark, tables_dir)
                    .groupBy("port_number", normalize_key("crossing_name").alias("name_key"),
                             "crossing_name")
                    .agg(F.count("*").alias("_rows"))
                    .where(F.col("name_key") != F.lit("")))
    return (per_spelling.groupBy("port_number", "name_key")
            .agg(F.sort_array(F.collect_list("crossing_name")).alias("spellings"),
                 F.sum("_rows").alias("rows"))
            .where(F.size("spellings") >= 2))


def unparsed_update_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update-time texts that give no Mountain time, with the reason and row count."""
    observations = normalize_lanes(_lanes(spark, tables_dir).withColumn("_raw", F.col("update_time")),
                                   lineage=("snapshot_ts", "port_ordinal", "_raw"))
    clock = extract_clock(noon_alias("_raw"))
    reason = (F.when(clock.isNull(), F.lit("no_match"))
              .when(parse_clock(repair_zero_hour(clock)).isNull(), F.lit("bad_clock"))
              .otherwise(F.lit("unknown_zone")))
    return (observations.where(has_text("_raw") & F.col("time_mdt").isNull())
            .groupBy(F.col("_raw").alias("update_time"))
            .agg(F.first(reason).alias("reason"), F.count("*").alias("rows")))


def snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull in history: records, lane rows, timed readings and idle-lane statuses."""
    status = F.col("operational_status")
    return (_lanes(spark, tables_dir).groupBy("snapshot_ts").agg(
        F.countDistinct("port_ordinal").alias("records"),
        F.count("*").alias("lane_rows"),
        F.count(F.when(has_text("update_time"), 1)).alias("readings"),
        F.count(F.when(status == STATUS_CLOSED, 1)).alias("closed"),
        F.count(F.when(status == STATUS_NOT_APPLICABLE, 1)).alias("not_applicable"),
        F.count(F.when(status == STATUS_PENDING, 1)).alias("pending")))


__all__ = [
    "classify_pulls", "crossing_name_spellings", "feed_schema_drift",
    "first_received", "history_duplicate_audit", "late_pull_report", "late_pulls",
    "malformed_pull_quarantine",
    "port_dimension_duplicates", "redelivered_pull_dedup", "snapshot_completeness",
    "split_pulls", "unmatched_ports_report", "unparsed_update_times",
]


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATE_PULL_REPORT_SQL = """
SELECT snapshot_id, snapshot_ts, received_ts,
       CAST(floor((epoch_us(received_ts) - epoch_us(snapshot_ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM feed_snapshots WHERE epoch_us(received_ts) - epoch_us(snapshot_ts) > 3600000000"""

REDELIVERED_PULL_DEDUP_SQL = """
SELECT snapshot_id, snapshot_ts, received_ts, collector, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY received_ts, snapshot_ts, collector, payload) AS r
  FROM feed_snapshots) WHERE r = 1"""

HISTORY_DUPLICATE_AUDIT_SQL = """
SELECT snapshot_ts, sum(copies) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM lane_history GROUP BY ALL)
GROUP BY snapshot_ts HAVING sum(copies) > count(*)"""

UNMATCHED_PORTS_REPORT_SQL = f"""
SELECT port_name, border, count(*) AS "rows"
FROM (SELECT {sql.strip('port_name')} AS port_name, {sql.strip('border')} AS border FROM lane_history) l
WHERE NOT EXISTS (SELECT 1 FROM border_ports p
                  WHERE {sql.strip('p.port_name')} IS NOT DISTINCT FROM l.port_name
                    AND {sql.strip('p.border')} IS NOT DISTINCT FROM l.border)
GROUP BY ALL"""

PORT_DIMENSION_DUPLICATES_SQL = f"""
SELECT {sql.strip('port_name')} AS port_name, {sql.strip('border')} AS border, list_sort(list(id)) AS ids
FROM border_ports GROUP BY ALL HAVING count(*) >= 2"""

CROSSING_NAME_SPELLINGS_SQL = f"""
SELECT port_number, name_key, list_sort(list(DISTINCT crossing_name)) AS spellings, count(*) AS "rows"
FROM (SELECT port_number, {sql.normalize_key('crossing_name')} AS name_key, crossing_name FROM lane_history)
WHERE name_key <> '' GROUP BY ALL HAVING count(DISTINCT crossing_name) >= 2"""

SNAPSHOT_COMPLETENESS_SQL = f"""
SELECT snapshot_ts, count(DISTINCT port_ordinal) AS records, count(*) AS lane_rows,
       count(*) FILTER (WHERE {sql.has_text('update_time')}) AS readings,
       count(*) FILTER (WHERE operational_status = 'Lanes Closed') AS closed,
       count(*) FILTER (WHERE operational_status = 'N/A') AS not_applicable,
       count(*) FILTER (WHERE operational_status = 'Update Pending') AS pending
FROM lane_history GROUP BY snapshot_ts"""

UNPARSED_UPDATE_TIMES_SQL = f"""
SELECT raw AS update_time,
       CASE WHEN nullif(regexp_extract(regexp_replace(raw, 'At Noon', 'At 12:00 pm', 'g'),
                                       {sql.quote(UPDATE_TIME_PATTERN)}, 1), '') IS NULL THEN 'no_match'
            WHEN "time" IS NULL THEN 'bad_clock' ELSE 'unknown_zone' END AS reason,
       count(*) AS "rows"
FROM ({sql.normalized_lanes(extra='update_time AS raw')})
WHERE {sql.has_text('raw')} AND time_mdt IS NULL
GROUP BY ALL"""
