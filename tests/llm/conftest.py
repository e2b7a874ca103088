import os
import sys

import pytest

from lanewatch.llm.scratch import Scratch

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library, so they need its folder from the start.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)
if REPO not in sys.path:
    sys.path.insert(0, REPO)


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "tests")


@pytest.fixture
def documents(spark):
    """Makes a documents table with extra columns whose names the operators use inside."""
    def make(rows):
        return spark.createDataFrame(
            [(i, text, "x", 1, "y") for i, text in rows],
            "doc_id bigint, text string, digest string, `group` int, component string")
    return make
