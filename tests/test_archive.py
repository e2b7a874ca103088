"""Archived RSS pulls: items to lane cells, counts, and the raw archive."""

from lanewatch.sources.archive import raw_archive_rows

HEADER = "Hours\tDate\tLane type\tMax lanes\tStandard Lanes\tSpecial Lanes\tNotice"


def block(kind, max_lanes, *cells, hours="24 hrs/day", date="3/27/2025"):
    head = f"{hours}\t\t{date}\t\t"
    if kind is None:
        return head
    return head + f" {kind}\t{max_lanes}\t" + "".join(c + " \t" for c in cells)


def item(title, blocks, notice=None, sep="\r"):
    parts = [HEADER, *blocks] + ([notice] if notice is not None else [])
    return (f"<item><title>{title}</title><description><![CDATA[{sep.join(parts)}]]></description>"
            "<link>https://example.invalid/x</link><pubDate>Thu, 27 Mar 2025 16:43:59 EST</pubDate>"
            "<guid>g1</guid></item>")


def rss(*items):
    return ("<?xml version='1.0' encoding='UTF-8'?><rss version='2.0'><channel><title>t</title>"
            + "".join(items) + "</channel></rss>")


def archive(spark, body, name="rss-2025-03-27_20-43-59.xml"):
    return spark.createDataFrame([(1, name, body)], "archive_id bigint, file_name string, body string")


def test_raw_archive_keeps_body_and_reads_name_as_utc(spark):
    rows = raw_archive_rows(spark.createDataFrame(
        [(1, "rss-2025-03-27_23-43-59.xml", "<rss>é</rss>"), (2, "other.xml", "x")],
        "archive_id bigint, file_name string, body string")).orderBy("archive_id").collect()
    assert str(rows[0].snapshot_date) == "2025-03-27"
    assert rows[0].body == "<rss>é</rss>"
    assert rows[1].snapshot_ts is None and rows[1].snapshot_date is None
