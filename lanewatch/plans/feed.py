"""Jobs over the raw pulls of the feed: parse, reshape, normalise.

Every job reads the pulls table under `tables_dir` and returns a DataFrame;
the pipeline from payload to observation is one narrow stage (XML parse,
seven-slot `inline`, expression-only normalisation) with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators import reshape
from lanewatch.session import checkpoint_root
from lanewatch.sources.feed import port_records, read_port_files
from lanewatch.sources.tables import read_table
from lanewatch.schemas import LANE_COLUMNS, STANDARD_SLOTS

PULL_COLUMNS = ["snapshot_id", "snapshot_ts", "received_ts", "collector", "payload"]


def read_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_snapshots")


def pull_observations(pulls: DataFrame, keep: Sequence[str] = ("snapshot_ts",),
                      with_slot: bool = False, midnight: bool = False) -> DataFrame:
    """Pulls to normalised lane observations: `keep` columns, port_ordinal, 19 columns.

    One row per pull row, port record and lane slot, in slot order; every
    pull row counts, redelivered copies included.
    """
    keep = list(keep)
    records = port_records(pulls.select(*keep, "payload"), keep=keep)
    lanes = reshape.lane_rows(records, keep=keep + ["port_ordinal"], with_slot=with_slot)
    lineage = keep + ["port_ordinal"] + (["slot"] if with_slot else [])
    ts = "snapshot_ts" if "snapshot_ts" in keep else None
    return reshape.normalize_lanes(lanes, lineage=lineage, snapshot_ts=ts, midnight=midnight)


def feed_to_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pulls to lane observations with lineage (snapshot_ts, port_ordinal)."""
    return pull_observations(read_pulls(spark, tables_dir))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    pulls = read_pulls(spark, tables_dir).select("snapshot_id", "payload")
    return port_records(pulls, keep=["snapshot_id"])


def passenger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pull and port record with its passenger standard-lane reading."""
    return reshape.passenger_summary(_records(spark, tables_dir))


def unpivot_mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three standard-lane delay leaves of each record as rows labelled by lane type."""
    records = _records(spark, tables_dir)
    wide = records.select(
        "snapshot_id", "port_ordinal", F.col("port.port_number").alias("port_number"),
        *[F.col(f"port.{s.group}.{s.element}.delay_minutes").alias(f"{s.group}.delay")
          for s in STANDARD_SLOTS])
    mapping = {f"`{s.group}.delay`": s.lane_type for s in STANDARD_SLOTS}
    return reshape.unpivot_mapped(wide, ["snapshot_id", "port_ordinal", "port_number"],
                                  mapping, "lane_type", "delay_minutes")


def standard_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three standard lane rows per record, text as given."""
    return reshape.standard_lanes(_records(spark, tables_dir))


def special_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four special lane rows per record, text as given."""
    return reshape.special_lanes(_records(spark, tables_dir))


def union_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard plus special lane rows by column name: seven per record."""
    records = _records(spark, tables_dir)
    return reshape.union_lanes(reshape.standard_lanes(records), reshape.special_lanes(records))


def join_lane_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard lanes assembled from six unpivoted metrics by left joins.

    Redelivered copies share a snapshot_id, so the join key also carries the
    pull row's identity in its file (stable when a task is recomputed).
    """
    pulls = read_pulls(spark, tables_dir).select(
        "snapshot_id", "payload", F.col("_metadata.file_path").alias("_pull_file"),
        F.col("_metadata.row_index").alias("_pull_row"))
    # Parsed once and checkpointed: the six metric branches and the context
    # branch read the records instead of parsing every payload seven times.
    checkpoint_root(spark)
    records = port_records(pulls, keep=["snapshot_id", "_pull_file", "_pull_row"]).checkpoint()
    keys = ["snapshot_id", "_pull_file", "_pull_row", "port_ordinal"]
    return (reshape.join_lane_metrics(records, keys=keys)
            .drop("_pull_file", "_pull_row"))


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five observations by pull time, slot and record position."""
    from lanewatch.operators.reports import preview_limit as first_rows
    obs = pull_observations(read_pulls(spark, tables_dir), with_slot=True)
    return first_rows(obs)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The port dimension whole, exactly as stored."""
    return read_table(spark, tables_dir, "border_ports", ["id", "port_name", "border"])


__all__ = [
    "LANE_COLUMNS", "feed_to_observations", "join_lane_metrics", "passenger_summary",
    "preview_limit", "pull_observations", "read_pulls", "special_lanes", "standard_lanes",
    "table_scan", "union_lanes", "unpivot_mapped",
]


def xml_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port records of every pull, in document order, as nested rows with lineage."""
    pulls = read_pulls(spark, tables_dir).select("snapshot_id", "snapshot_ts", "payload")
    return port_records(pulls, keep=["snapshot_id", "snapshot_ts"])


def flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port records flattened to one text column per leaf, named by dotted path."""
    return reshape.flatten_nested(xml_payload_parse(spark, tables_dir), column="port")


def port_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Port records of the XML files under `folder`, at any depth, flattened; `source_file` names the pull."""
    return reshape.flatten_nested(read_port_files(spark, folder))


TABLE_SCAN_SQL = "SELECT id, port_name, border FROM border_ports"
