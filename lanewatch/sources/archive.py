"""The raw archive: each pull's document kept under the time in its file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions.clock import utc_date
from lanewatch.sources.rss import file_snapshot_ts


def raw_archive_rows(archive: DataFrame) -> DataFrame:
    """archive_id, file_name, snapshot_ts (UTC, from the name), snapshot_date, body as is."""
    ts = file_snapshot_ts("file_name")
    return archive.select("archive_id", "file_name", ts.alias("snapshot_ts"),
                          utc_date(ts).alias("snapshot_date"), "body")


def append_raw_archive(archive: DataFrame, path: str) -> None:
    """Append archived pulls to the archive table at `path`, partitioned by snapshot_date."""
    raw_archive_rows(archive).write.mode("append").partitionBy("snapshot_date").parquet(path)


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Archived pull files from a folder as archive rows: file_name and whole body."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("body")))
