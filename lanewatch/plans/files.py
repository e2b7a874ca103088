"""Jobs that write and read files: history, CSV extracts, the raw archive.

Each writes under a fresh run folder in the shared checkpoint folder and
returns what it wrote, read back, so a round trip is checked by the result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch.operators import lanes as lane_ops
from lanewatch.operators import lookups, summaries
from lanewatch.operators.filters import filter_resolved_ports
from lanewatch.operators.lookups import add_port_details
from lanewatch.operators.reshape import normalize_lanes
from lanewatch.plans.feed import pull_observations, read_pulls
from lanewatch.schemas import LEGACY_MERGE_COLUMNS, LINEAGE_COLUMNS, OBSERVATION_COLUMNS
from lanewatch.session import run_folder
from lanewatch.sinks import csv_export as csv_sink
from lanewatch.sinks.history import PARTITION_COLUMN, append_history, read_history
from lanewatch.sinks.versioned import VersionedTables
from lanewatch.sources import extracts
from lanewatch.sources.archive import append_raw_archive
from lanewatch.sources.rss import archive_cell_counts as cell_counts
from lanewatch.sources.rss import file_snapshot_ts
from lanewatch.sources.rss import rss_archive_lanes as archive_lanes
from lanewatch.sources.tables import read_table

HISTORY_COLUMNS = LINEAGE_COLUMNS + OBSERVATION_COLUMNS


def _lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lane_history")


# ------------------------------------------------------------------ history

def history_append(spark: SparkSession, tables_dir: str, env: str = "prod") -> DataFrame:
    """Append the observations of all pulls to a history table (only when env is 'prod').

    Returns the appended rows read back from the table; nothing otherwise.
    """
    path = f"{run_folder(spark, 'history_append')}/history"
    observations = pull_observations(read_pulls(spark, tables_dir))
    append_id = append_history(observations, path, env)
    if append_id is None:
        return spark.createDataFrame([], observations.schema)
    return read_history(spark, path, append_id).select(*HISTORY_COLUMNS)


def pulls_to_load(pulls: DataFrame, known_snapshots: DataFrame) -> DataFrame:
    """One copy per snapshot_id of the pulls whose snapshot_ts is not among the known ones."""
    from lanewatch.plans.audits import first_received
    return first_received(pulls).join(known_snapshots.select("snapshot_ts").distinct(), "snapshot_ts", "left_anti")


def backfill_history(pulls: DataFrame, history_path: str, known_snapshots: DataFrame) -> str | None:
    """Append pulls (one copy per snapshot_id) whose snapshot_ts history does not hold yet.

    `known_snapshots` lists the snapshot_ts values already loaded elsewhere;
    the history at `history_path` is consulted too, so a rerun adds nothing.
    Returns the append id, or None when nothing was new.
    """
    known = _with_appended(known_snapshots, history_path)
    observations = pull_observations(pulls_to_load(pulls, known))
    if observations.isEmpty():
        return None
    return append_history(observations, history_path)


def _with_appended(known_snapshots: DataFrame, history_path: str) -> DataFrame:
    """The known snapshot_ts values with those of the history at `history_path`, if there is one yet."""
    known = known_snapshots.select("snapshot_ts")
    try:
        return known.unionByName(read_history(known.sparkSession, history_path).select("snapshot_ts"))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return known


def backfill_archive(archive: DataFrame, history_path: str, lanes: DataFrame) -> str | None:
    """Append archived pulls that neither the stored history `lanes` nor that at `history_path` holds.

    Of several files of one time the one with the lowest archive_id counts.
    History keeps fractions of a second, file names don't.  The archive has no
    port number or border: they come from the latest history rows of the same
    crossing.  Returns the append id, or None when nothing was new.
    """
    files = archive.select("archive_id", file_snapshot_ts("file_name").alias("snapshot_ts")).where("snapshot_ts is not null")
    known = _with_appended(lanes, history_path).select(F.date_trunc("second", "snapshot_ts").alias("snapshot_ts")).distinct()
    chosen = files.groupBy("snapshot_ts").agg(F.min("archive_id").alias("archive_id")).join(known, "snapshot_ts", "left_anti")
    rows = archive_lanes(archive.join(chosen, "archive_id", "left_semi"))
    observations = add_port_details(rows, lanes).select(*HISTORY_COLUMNS)
    if observations.isEmpty():
        return None
    return append_history(observations, history_path)


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archived pulls that history lacks; returns the appended rows."""
    path = f"{run_folder(spark, 'archive_backfill')}/history"
    archive = read_table(spark, tables_dir, "rss_archive")
    append_id = backfill_archive(archive, path, _lanes(spark, tables_dir))
    if append_id is None:
        return archive_lanes(archive).select(*HISTORY_COLUMNS).limit(0)
    return read_history(spark, path, append_id).select(*HISTORY_COLUMNS)


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load pulls that history does not hold yet, once each; returns the appended rows."""
    path = f"{run_folder(spark, 'history_backfill')}/history"
    pulls = read_pulls(spark, tables_dir)
    known = _lanes(spark, tables_dir).select("snapshot_ts")
    append_id = backfill_history(pulls, path, known)
    columns = ["snapshot_ts", "port_ordinal", "port_number", "lane_type", "lane_subtype",
               "update_time", "delay_minutes", "lanes_open", "time_mdt"]
    if append_id is None:
        return pull_observations(pulls).select(*columns).limit(0)
    return read_history(spark, path, append_id).select(*columns)


def incremental_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the stored all-crossings profile current while history changes; returns the cells that change.

    History loses its surplus copies of equal rows and gains the pulls it lacks.
    Only those rows are read to bring the stored profile up to date, as a new version.
    """
    lanes = _lanes(spark, tables_dir)
    store = VersionedTables(spark, f"{run_folder(spark, 'incremental_profile')}/profile")
    store.publish(1, {"profile": summaries.profile_parts(normalize_lanes(lanes))})
    surplus = lookups.in_pulls_with_copies(lanes).groupBy(*lanes.columns).agg((1 - F.count("*")).alias("copies")).where("copies < 0")
    removed = summaries.profile_parts(normalize_lanes(surplus, ("snapshot_ts", "copies")), "copies")
    added = summaries.profile_parts(pull_observations(pulls_to_load(read_pulls(spark, tables_dir), lanes)))
    store.publish(2, {"profile": summaries.add_parts(store.read("profile", 1), removed.unionByName(added))})
    return summaries.changed_cells(*[summaries.profile_from_parts(store.read("profile", v)) for v in (1, 2)])


def delay_sketch_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many distinct readings each crossing sent by month, from stored daily summaries alone."""
    path = f"{run_folder(spark, 'delay_sketch_rollup')}/summaries"
    summaries.daily_reading_sketches(normalize_lanes(_lanes(spark, tables_dir))).write.parquet(path)
    return summaries.monthly_readings(spark.read.parquet(path))


def history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rewritten without exact duplicate rows, partitioned by UTC snapshot date.

    Rows are range-partitioned on (snapshot date, snapshot_ts, port_ordinal):
    exact duplicates share those values, so the de-duplication needs no second
    shuffle, each task writes a contiguous run of dates (files grow with
    dates plus tasks, not dates times tasks), and a date holding a large
    share of the rows is split over several tasks by its timestamps.

    The rewrite is a new committed version; the old one stays readable until then.
    """
    from lanewatch.sinks.history import with_snapshot_date
    lanes = _lanes(spark, tables_dir)
    distinct = (with_snapshot_date(lanes)
                .repartitionByRange(PARTITION_COLUMN, "snapshot_ts", "port_ordinal")
                .distinct())
    store = VersionedTables(spark, f"{run_folder(spark, 'history_dedup')}/history")
    store.publish(1, {"history": distinct}, partition_by={"history": [PARTITION_COLUMN]})
    return store.read("history").select(*lanes.columns)


# ------------------------------------------------------------------ CSV

def csv_export(spark: SparkSession, tables_dir: str, variant: str = "null_marker") -> DataFrame:
    """Write lane history as CSV in one extract variant; returns the file read back."""
    lanes = _lanes(spark, tables_dir)
    path = f"{run_folder(spark, 'csv_export')}/{variant}"
    csv_sink.write_csv(lanes, path, variant)
    return csv_sink.read_csv(spark, path, lanes.schema, variant)


def report_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised history as the dashboard's CSV extract; returns it read back, typed."""
    observations = normalize_lanes(_lanes(spark, tables_dir)).select(*OBSERVATION_COLUMNS)
    path = f"{run_folder(spark, 'report_extract')}/extract"
    csv_sink.write_csv(observations, path, "header")
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in OBSERVATION_COLUMNS])
    back = csv_sink.read_csv(spark, path, text_schema, "header")
    return extracts.typed_extract_rows(back)


def csv_scan_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV extract decoded (UTF-8, else Latin-1) and read as text fields."""
    return extracts.scan_extracts(read_table(spark, tables_dir, "extract_files"))


def history_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed read of the extracts that have the observation header."""
    rows = extracts.scan_extracts(read_table(spark, tables_dir, "extract_files"), header_only=True)
    return extracts.typed_extract_rows(rows.drop("encoding"))


def local_file_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File run: pulls to an observation CSV, ports looked up, legacy lanes merged to CSV.

    Returns the merged legacy table read back from the CSV it wrote.
    """
    root = run_folder(spark, "local_file_run")
    # Both writes read the observations: keep the parsed pulls instead of parsing twice.
    observations = pull_observations(read_pulls(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        csv_sink.write_csv(observations.select(*OBSERVATION_COLUMNS), f"{root}/observations", "header")
        legacy = read_table(spark, tables_dir, "legacy_lanes")
        ports = read_table(spark, tables_dir, "border_ports")
        incoming = filter_resolved_ports(lookups.attach_port_ids(observations, ports))
        merged = lane_ops.merge_lanes(legacy, incoming, LEGACY_MERGE_COLUMNS)
        csv_sink.write_csv(merged, f"{root}/legacy_lanes", "header_null_marker")
    finally:
        observations.unpersist()
    return csv_sink.read_csv(spark, f"{root}/legacy_lanes", legacy.schema, "header_null_marker")


# ------------------------------------------------------------------ archive

def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived pulls appended to a raw archive table partitioned by snapshot_date."""
    path = f"{run_folder(spark, 'raw_archive')}/archive"
    append_raw_archive(read_table(spark, tables_dir, "rss_archive"), path)
    return (spark.read.parquet(path)
            .select("archive_id", "file_name", "snapshot_ts", "snapshot_date", "body"))


def rss_archive_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived RSS items as lane observation rows."""
    return archive_lanes(read_table(spark, tables_dir, "rss_archive"))


def archive_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived file: items, lane cells and cells by kind."""
    return cell_counts(read_table(spark, tables_dir, "rss_archive"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

HISTORY_DEDUP_SQL = "SELECT DISTINCT * FROM lane_history"


__all__ = [
    "archive_cell_counts", "backfill_history", "csv_export", "csv_scan_fallback",
    "history_append", "history_backfill", "history_csv_scan", "history_dedup", "local_file_run",
    "raw_archive", "report_extract", "rss_archive_lanes", "HISTORY_DEDUP_SQL",
]
