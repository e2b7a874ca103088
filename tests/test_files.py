"""CSV extracts, the versioned state store and the history sink."""

import tempfile

import pytest
from lanewatch.sinks.versioned import VersionedTables

# Made-up rows with awkward text: separators, quotes, line breaks, spaces, accents.
ROWS = [
    ("a", None, " x ", "line\nbreak, comma"),
    ("", "q\"uote", "tab\there", "Río"),
    (None, "", "  ", "é"),
]
DDL = "a string, b string, c string, d string"


def test_versions_publish_together(spark):
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="versions-"))
    assert store.latest() is None
    store.publish(1, {"t": spark.range(3), "u": spark.range(1)})
    attempt = store.begin(2)
    attempt.write("t", spark.range(10))
    # Not committed yet: readers still see version 1 whole.
    assert store.latest() == 1 and store.read("t").count() == 3
    attempt.write("u", spark.range(5))
    attempt.commit()
    assert store.latest() == 2 and store.read("t").count() == 10 and store.read("u").count() == 5
    store.publish(2, {"t": spark.range(99)})
    assert store.read("t").count() == 10
    assert store.latest(before=2) == 1
