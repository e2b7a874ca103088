"""Keyed lookups against the port dimension, crossing groups and stored lanes.

The port dimension and the crossing groups are small tables: they are
broadcast after a bounded row count proves it, otherwise the join is left to a
shuffle, where adaptive execution splits a hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions import lane_key_part, last_non_blank, normalize_key, strip_ws

# Largest table broadcast to every task, by rows and by the bytes of its text.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """`df` hinted for broadcast when it is within both limits, else unchanged.

    The check reads at most max_rows + 1 rows, so it stays cheap on a large input.
    """
    text = [F.coalesce(F.octet_length(F.col(name)), F.lit(0)).cast("long")
            for name, kind in df.dtypes if kind in ("string", "binary")]
    rows, size = df.limit(max_rows + 1).agg(
        F.count("*"), F.coalesce(F.sum(sum(text, F.lit(0).cast("long"))), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def in_pulls_with_copies(lanes: DataFrame) -> DataFrame:
    """The rows of the pulls that hold some row more than once, each pull in one partition.

    Such pulls are found by a hash of each row, so that rows of other pulls are
    never shuffled whole.  Equal rows have equal hashes; a pull in which
    different rows share one may come along.
    """
    hashes = lanes.select("snapshot_ts", F.xxhash64(*lanes.columns).alias("hash")).repartition("snapshot_ts")
    pulls = hashes.groupBy("snapshot_ts").agg(F.count("*").alias("rows"), F.count_distinct("hash").alias("distinct")) \
        .where(F.col("rows") > F.col("distinct")).select(F.col("snapshot_ts").alias("_copied"))
    # One timestamp for each of these pulls.
    return lanes.join(F.broadcast(pulls), F.col("snapshot_ts").eqNullSafe(F.col("_copied")), "left_semi") \
        .repartition("snapshot_ts")


def attach_port_ids(rows: DataFrame, ports: DataFrame, port_name: str = "port_name",
                    border: str = "border", broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add port_id by stripped, case-sensitive (port_name, border); null matches null.

    Output port_name and border are the stripped values.  A key held by several
    ids gives one row per id; no match gives a null port_id; if either key
    column is absent, port_id is null.
    """
    if port_name not in rows.columns or border not in rows.columns:
        return rows.withColumn("port_id", F.lit(None).cast("bigint"))
    stripped = rows.withColumns({port_name: strip_ws(port_name), border: strip_ws(border)})
    dim = ports.select(F.col("id").alias("_port_id"),
                       strip_ws("port_name").alias("_port_name"),
                       strip_ws("border").alias("_border"))
    dim = broadcast_if_small(dim, broadcast_limit)
    cond = (F.col(port_name).eqNullSafe(dim["_port_name"])
            & F.col(border).eqNullSafe(dim["_border"]))
    return (stripped.join(dim, cond, "left")
            .drop("_port_name", "_border")
            .withColumnRenamed("_port_id", "port_id"))


def attach_crossing_group_ids(rows: DataFrame, groups: DataFrame, port_id: str = "port_id",
                              crossing_name: str = "crossing_name",
                              broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add crossing_group_id by (port_id, normalised crossing name).

    Several matching groups give several rows; none, or a null port_id, gives null.
    """
    dim = groups.select(F.col("id").alias("crossing_group_id"),
                        F.col("port_id").alias("_g_port_id"),
                        normalize_key("crossing_name").alias("_g_key"))
    dim = broadcast_if_small(dim, broadcast_limit)
    keyed = rows.withColumn("_name_key", normalize_key(crossing_name))
    cond = (keyed[port_id] == dim["_g_port_id"]) & (keyed["_name_key"] == dim["_g_key"])
    return keyed.join(dim, cond, "left").drop("_g_port_id", "_g_key", "_name_key")


def match_crossing_groups(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming groups (port_id, name_key) split into updates and inserts.

    One row per incoming group and matched stored id with action 'update';
    an unmatched group gives one 'insert' row with a null id.
    """
    dim = stored.select(F.col("id"), F.col("port_id").alias("_s_port_id"),
                        normalize_key("crossing_name").alias("_s_key"))
    cond = (incoming["port_id"] == dim["_s_port_id"]) & (incoming["name_key"] == dim["_s_key"])
    return (incoming.select("port_id", "name_key").join(dim, cond, "left")
            .select("port_id", "name_key",
                    F.when(F.col("id").isNotNull(), F.lit("update"))
                    .otherwise(F.lit("insert")).alias("action"),
                    "id"))


LANE_KEY_PARTS = ("crossing_name", "port_id", "lane_type", "lane_subtype")


def lane_key_columns(prefix: str = "_k_") -> list:
    """The four lane-key parts as columns: stripped, lower-cased, null as 'none'.

    port_id stays numeric for the join; the other parts are text.
    """
    return [
        lane_key_part("crossing_name").alias(f"{prefix}crossing_name"),
        F.col("port_id").alias(f"{prefix}port_id"),
        lane_key_part("lane_type").alias(f"{prefix}lane_type"),
        lane_key_part("lane_subtype").alias(f"{prefix}lane_subtype"),
    ]


def match_lane_keys(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored lanes whose four-part key occurs among incoming rows with a port id.

    Each stored row at most once and unchanged; duplicate stored keys all kept.
    """
    keys = (incoming.where(F.col("port_id").isNotNull())
            .select(*lane_key_columns("_i_")).distinct())
    keyed = stored.select("*", *lane_key_columns("_s_"))
    cond = None
    for part in LANE_KEY_PARTS:
        c = keyed[f"_s_{part}"] == keys[f"_i_{part}"]
        cond = c if cond is None else cond & c
    return keyed.join(keys, cond, "left_semi").select(*stored.columns)


def suggest_ports(unmatched: DataFrame, ports: DataFrame) -> DataFrame:
    """`unmatched` (port_name, border, one row each) with the ids of the known ports it most likely means.

    Candidates have the same border, or either border is blank.  `distance` is
    the number of characters to insert, delete or replace between the names,
    stripped and lower-cased; up to a fifth of the longer name's length is
    near enough.  `port_ids` are all ports at the smallest distance.

    So few edits always leave a pair of neighbouring characters in common, so
    names are compared only where they share one.
    """
    def name_pairs(name: str) -> Column:
        framed = F.concat(F.lit("\n"), F.col(name), F.lit("\n"))
        starts = F.sequence(F.lit(1), F.length(name) + 1)
        return F.explode_outer(F.when(F.col(name) != "", F.array_distinct(
            F.transform(starts, lambda at: F.substring(framed, at, F.lit(2))))))

    names = unmatched.withColumns({"_name": normalize_key("port_name"), "_border": normalize_key("border")})
    known = ports.select(F.col("id").alias("_id"), normalize_key("port_name").alias("_known"),
                         normalize_key("border").alias("_known_border"))
    known = known.where(F.col("_known") != "").withColumn("_pair", name_pairs("_known"))
    borders = (F.col("_border") == F.col("_known_border")) | (F.col("_border") == "") | (F.col("_known_border") == "")
    names = names.withColumn("_pair", name_pairs("_name"))
    met = names.join(broadcast_if_small(known), (names["_pair"] == known["_pair"]) & borders, "left")
    distance = F.levenshtein("_name", "_known")
    near = F.when(5 * distance <= F.greatest(F.length("_name"), F.length("_known")),
                  F.struct(distance.alias("distance"), F.col("_id").alias("id")))
    found = met.groupBy(*unmatched.columns).agg(F.sort_array(F.collect_set(near)).alias("_near"))
    least = F.get("_near", F.lit(0))["distance"]
    ids = F.transform(F.filter("_near", lambda c: c["distance"] == least), lambda c: c["id"])
    return found.select(*unmatched.columns, F.when(F.size("_near") > 0, ids).alias("port_ids"), least.alias("distance"))


def add_port_details(rows: DataFrame, history: DataFrame) -> DataFrame:
    """`rows` with the port_number and border that `history` last gave for the same port and crossing name.

    Each is the latest value that is not blank, as stored, and null if there is
    none.  Names match regardless of case and surrounding white space.
    """
    details = ["port_number", "border"]
    names = {"_port": normalize_key("port_name"), "_crossing": normalize_key("crossing_name")}
    latest = history.withColumns(names).groupBy(*names).agg(*[last_non_blank(c, "snapshot_ts").alias(c) for c in details])
    return rows.drop(*details).withColumns(names).join(latest, list(names), "left").drop(*names)
