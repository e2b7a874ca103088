"""The incremental profile, daily sketches, port suggestions and closure sessions, by their laws and by plain loops."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from feedxml import port
from lanewatch.operators import summaries
from lanewatch.operators.lookups import suggest_ports
from lanewatch.operators.reports import delay_profile_all_crossings
from lanewatch.operators.reshape import normalize_lanes
from lanewatch.plans import files
from lanewatch.plans.feed import pull_observations, read_pulls
from lanewatch.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_changed_cells_lead_from_the_old_profile_to_the_new(spark, data_dir, tables):
    tables = os.path.join(data_dir, tables)
    lanes = read_table(spark, tables, "lane_history")
    old = delay_profile_all_crossings(normalize_lanes(lanes))
    loaded = pull_observations(files.pulls_to_load(read_pulls(spark, tables), lanes))
    kept = normalize_lanes(lanes.distinct())
    new = delay_profile_all_crossings(kept.unionByName(loaded.select(kept.columns)))
    cells = {r[:6]: r[6:] for r in rows(old)}
    changes = files.incremental_profile(spark, tables).collect()
    for r in changes:
        assert (r.change == "added") == (r[:6] not in cells)
        assert cells.get(r[:6], (None, None)) == r[7:9] != (r[9:] if r.change == "changed" else None)
        cells[r[:6]] = r[9:]
    assert changes and cells == {r[:6]: r[6:] for r in rows(new)}


def test_portions_in_any_order_give_one_profile(spark, small_tables):
    lanes = normalize_lanes(read_table(spark, small_tables, "lane_history")).withColumn("n", F.lit(1).cast("bigint"))
    half = F.coalesce(F.crc32("crossing_name") % 2 == 0, F.lit(True))
    first, second = (summaries.profile_parts(lanes.where(c), "n") for c in (half, ~half))
    gone = summaries.profile_parts(lanes.where(half).withColumn("n", -F.col("n")), "n")
    whole = summaries.add_parts(summaries.add_parts(first, second), gone)
    assert rows(whole.select(second.columns)) == rows(second.where("rows > 0"))


def test_ports_are_suggested_as_by_comparing_all_names(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]
    draw = random.Random(5)
    known = [(i, "".join(draw.choices("abé ", k=draw.randint(1, 12))), draw.choice(["North", "south ", None])) for i in range(60)]
    known += [(60, "Alder Gate", "North"), (61, " alder gate", None), (62, " ", "North"), (63, None, None), (64, "q", "North")]
    asked = {("ALDER GATE", "North"), ("Aldr Gatee", "north"), ("Alder", "North"), ("", "North"), (None, None), ("q", None), ("r", None)}
    for _, name, border in known[:60]:  # made-up misspellings
        at = draw.randrange(len(name))
        asked.add(((name[:at] + draw.choice(["", "b", "é "]) + name[at + 1:]).strip(), border and border.strip()))
    clean = lambda text: (text or "").strip().lower()
    expected = {}
    for name, border in asked:
        near = [(d, i) for i, other, side in known if clean(name) and clean(other) and ("" in (clean(side), clean(border)) or clean(side) == clean(border))
                and 5 * (d := distance(clean(name), clean(other))) <= max(len(clean(name)), len(clean(other)))]
        least = min(near, default=(None,))[0]
        expected[name, border] = (sorted(i for d, i in near if d == least) or None, least)
    found = suggest_ports(spark.createDataFrame([(*a, 1) for a in asked], "port_name string, border string, rows bigint"),
                          spark.createDataFrame(known, "id bigint, port_name string, border string"))
    assert {(r.port_name, r.border): (r.port_ids, r.distance) for r in found.collect()} == expected
    assert sum(ids is not None for ids, _ in expected.values()) > 10
