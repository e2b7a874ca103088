"""Feed pulls to port records.

A pull is one XML document whose root element holds <port> records.  Pulls
arrive as rows of a table (payload text plus lineage) or as files in a landing
directory.  Parsing is Spark's native XML reader with the fixed all-text
schema, so a task parses its own pulls and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import _parse_datatype_string

from lanewatch.schemas import PORT_DDL, REPORT_DDL, XML_OPTIONS

# Parts of a document that are not elements.  Atomic groups: what one alternative has taken is never given back.
_COMMENT, _INSTRUCTION, _CDATA = r"<!--.*?-->", r"<\?.*?\?>", r"<!\[CDATA\[.*?\]\](>)"
_QUOTED = r"""\"[^\"]*\"|'[^']*'"""
_SUBSET = rf"\[(?>{_COMMENT}|{_INSTRUCTION}|{_QUOTED}|[^\]\"'])*\]\s*"
_DOCTYPE = rf"<!DOCTYPE(?>{_QUOTED}|[^\[>\"'])*(?:{_SUBSET})?>"
_NOT_ELEMENTS = rf"(?s)(?>{_COMMENT}|{_CDATA}|{_INSTRUCTION}|{_DOCTYPE})"
_PROLOG = rf"(?s)^(?>\s+|{_COMMENT}|{_INSTRUCTION}|{_DOCTYPE})*"
_ROOT_NAME = _PROLOG + r"<([^\s/>!?][^\s/>]*+)"
# A root with content: its first tag does not close it.
_ROOT_OPENED = rf"""{_ROOT_NAME}(?>{_QUOTED}|[^>\"'])*(?<!/)>"""
# Characters in which a pull usually opens its root.
_HEAD = 1000


def _text(payload) -> Column:
    """The payload without a leading byte-order mark."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.ltrim(payload, F.lit("\ufeff"))


def parse_report(payload) -> Column:
    """The pull parsed with the feed schema: struct<port: array, _corrupt_record>."""
    return F.from_xml(_text(payload), REPORT_DDL, XML_OPTIONS)


def _is_one_document(payload) -> Column:
    """Whether a text whose first element is well-formed ends with that element.

    Most pulls open their root near their start and name it in one closing tag, at their
    end, and are judged by that alone.  Others are judged by all tags of the root's name
    outside comments and CDATA: these must close for the first time with the last one.
    """
    text = _text(payload)
    opened = F.regexp_extract(F.left(text, F.lit(_HEAD)), _ROOT_OPENED, 1)
    closing = F.concat(F.lit("</"), opened)
    behind = F.substring(text, F.instr(text, closing) + F.length(closing), F.length(text))
    root = F.regexp_extract(text, _ROOT_NAME, 1)
    return F.when(
        (opened != F.lit("")) & F.contains(text, closing) & F.regexp_like(behind, F.lit(r"^\s*>\s*\z")), F.lit(True)
    ).otherwise((root != F.lit("")) & _ends_with_root(F.regexp_replace(text, F.lit(_NOT_ELEMENTS), F.lit("$1")), root))


def _ends_with_root(elements: Column, root: Column) -> Column:
    """Whether the first element, named `root`, ends `elements`: a text without comments, and with > for each CDATA part."""
    tag = F.concat(F.lit(r"</?\Q"), root, F.lit(rf"\E(?=[\s/>])(?>{_QUOTED}|[^>\"'])*>"))
    tags = F.regexp_extract_all(elements, tag, F.lit(0))

    def follow(state: Column, tag: Column) -> Column:
        step = F.when(F.startswith(tag, F.lit("</")), -1).when(F.endswith(tag, F.lit("/>")), 0).otherwise(1)
        depth = state["depth"] + step
        return F.struct(depth.alias("depth"), (state["closed"] + (depth == 0).cast("int")).alias("closed"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed"))
    end = F.aggregate(tags, start, follow)
    last = F.endswith(F.rtrim(elements, F.lit(" \t\r\n")), F.element_at(tags, -1))
    return (F.size(tags) > 0) & (end["depth"] == 0) & (end["closed"] == 1) & last


def with_pull_status(pulls: DataFrame, payload: str = "payload") -> DataFrame:
    """`pulls` with `reason`: why a pull yields no port record, or null when it yields at least one.

    'empty': null, '' or white space only; 'malformed': not one well-formed
    XML document (truncated, garbage, content after the root); 'no_ports':
    the root has no <port> child.
    """
    report = F.col("_report")
    blank = F.col(payload).isNull() | (F.btrim(_text(payload), F.lit(" \t\r\n")) == F.lit(""))
    malformed = report.isNull() | report["_corrupt_record"].isNotNull() | ~_is_one_document(payload)
    no_ports = F.coalesce(F.size(report["port"]) <= 0, F.lit(True))
    reason = (F.when(blank, F.lit("empty")).when(malformed, F.lit("malformed"))
              .when(no_ports, F.lit("no_ports")))
    return (pulls.withColumn("_report", parse_report(payload))
            .withColumn("reason", reason).drop("_report"))


def port_records(pulls: DataFrame, keep: Sequence[str] = ("snapshot_id", "snapshot_ts"),
                 payload: str = "payload") -> DataFrame:
    """One row per <port> child of each pull's root: `keep` columns, port_ordinal, port.

    port_ordinal numbers the records of a pull from 0 in document order.  An
    empty or not well-formed payload yields no rows.  Every pull row counts,
    redelivered copies included.  The report has a column of its own, so that
    its two uses share one parse.
    """
    parsed = pulls.select(*keep, _is_one_document(payload).alias("_one"),
                          parse_report(payload).alias("_report"))
    well_formed = F.col("_report._corrupt_record").isNull() & F.col("_one")
    ports = F.when(well_formed, F.col("_report.port"))
    return parsed.select(*keep, F.posexplode(ports).alias("port_ordinal", "port"))


def read_port_files(spark: SparkSession, path: str, row_tag: str = "port") -> DataFrame:
    """Port records from XML files at any depth, one row per <port> element.

    A missing leaf is null and an empty one ''; `source_file` names the pull.
    Document order is not exposed by this reader, so the state path reads
    pulls as payload rows instead (see port_records).
    """
    schema = T.StructType(_parse_datatype_string(PORT_DDL).fields)
    return (spark.read.format("xml")
            .options(rowTag=row_tag, **XML_OPTIONS)
            .schema(schema)
            .load(path)
            .withColumn("source_file", F.col("_metadata.file_name")))


# When a pull was taken, in UTC, within its file's name: 20250327T204359Z, with a fraction or without.
_NAME_TIME = r"(\d{8}T\d{6}(?:\.\d{1,6})?)Z"


def name_time(file_name) -> Column:
    """The UTC time in a pull file's name, or null where it has none."""
    stamp = F.regexp_extract(file_name, _NAME_TIME, 1)
    whole, fraction = F.substring_index(stamp, ".", 1), F.regexp_extract(stamp, r"\.(\d+)$", 1)
    seconds = F.unix_seconds(F.try_to_timestamp(F.concat(whole, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmssX")))
    return F.timestamp_micros(seconds * 1_000_000 + F.rpad(fraction, 6, "0").cast("bigint"))


def read_pull_files(spark: SparkSession, path: str, collector: str = "files") -> DataFrame:
    """Whole XML documents from files as pull rows, ready for a refresh.

    The file's name says when the pull was taken (see name_time), so neither
    copying nor touching a file changes its place among the others; a pull
    without a time counts as older than all.  Its id is a hash of the name.
    """
    name = F.col("_metadata.file_name")
    return (spark.read.text(path, wholetext=True, recursiveFileLookup=True)
            .select(F.xxhash64(name).alias("snapshot_id"), name_time(name).alias("snapshot_ts"),
                    F.col("_metadata.file_modification_time").alias("received_ts"),
                    F.lit(collector).alias("collector"), F.col("value").alias("payload")))
