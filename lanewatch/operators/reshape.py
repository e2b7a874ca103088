"""Reshaping port records into lane rows, and lane rows into observations.

A port record carries seven lane slots.  The reshape emits one row per slot
with a single `inline` over an array of seven structs: one narrow stage, no
join and no shuffle, so k records sharing a port number still give 7k rows.
The general operators (flatten, unpivot, align, metric joins) take column
names as arguments; the border feed is one configuration of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch.functions import clock, text
from lanewatch.schemas import (
    CONTEXT_COLUMNS,
    LANE_COLUMNS,
    LANE_SLOTS,
    OBSERVATION_COLUMNS,
    SPECIAL_SLOTS,
    STANDARD_SLOTS,
    LaneSlot,
)



# ---------------------------------------------------------------- flattening

def flatten_nested(df: DataFrame, column: str | None = None, sep: str = ".") -> DataFrame:
    """Flatten nested structs into one column per leaf, named by dotted path.

    With `column`, only that struct column is flattened (its leaves are named
    from below it) and the other columns are kept.  The walk is over the schema
    on the driver; the data is touched by one `select`.
    """
    def leaves(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from leaves(field.dataType, path + [field.name])
        else:
            yield path

    def ref(path: list[str]) -> Column:
        return F.col(".".join(f"`{p}`" for p in path))

    if column is None:
        return df.select(*[ref(p).alias(sep.join(p)) for p in leaves(df.schema, [])])
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    nested = [ref([column] + p).alias(sep.join(p))
              for p in leaves(df.schema[column].dataType, [])]
    return df.select(*others, *nested)


# ---------------------------------------------------------------- lane slots

def _slot_struct(slot: LaneSlot, port: str = "port") -> Column:
    lane = f"{port}.{slot.group}.{slot.element}"
    null_text = F.lit(None).cast("string")
    automation = F.col(f"{port}.{slot.automation_leaf}") if slot.is_standard else null_text
    max_lanes = F.col(f"{port}.{slot.group}.maximum_lanes") if slot.is_standard else null_text
    return F.struct(
        F.lit(slot.index).alias("slot"),
        F.lit(slot.lane_type).alias("lane_type"),
        automation.alias("automation_type"),
        max_lanes.alias("max_lanes"),
        F.col(f"{lane}.update_time").alias("update_time"),
        F.lit(slot.lane_subtype).alias("lane_subtype"),
        F.col(f"{lane}.lanes_open").alias("lanes_open"),
        F.col(f"{lane}.operational_status").alias("operational_status"),
        F.col(f"{lane}.delay_minutes").alias("delay_minutes"),
    )


def lane_rows(records: DataFrame, slots: Sequence[LaneSlot] = LANE_SLOTS,
              keep: Sequence[str] = ("snapshot_ts", "port_ordinal"),
              port: str = "port", with_slot: bool = False) -> DataFrame:
    """Port records to lane rows: one row per record and slot, in slot order.

    Context columns come from the record; the four readings from the slot's
    lane element (null when absent); automation_type and max_lanes from the
    lane group on standard slots, null on special ones.
    """
    context = [F.col(f"{port}.{c}").alias(c) for c in CONTEXT_COLUMNS]
    exploded = records.select(*keep, *context,
                              F.inline(F.array(*[_slot_struct(s, port) for s in slots])))
    return exploded.select(*keep, *LANE_COLUMNS, *(["slot"] if with_slot else []))


def standard_lanes(records: DataFrame, keep: Sequence[str] = ("snapshot_id", "port_ordinal"),
                   port: str = "port") -> DataFrame:
    """The three standard lanes of each record (commercial, passenger, pedestrian)."""
    return lane_rows(records, STANDARD_SLOTS, keep, port)


def special_lanes(records: DataFrame, keep: Sequence[str] = ("snapshot_id", "port_ordinal"),
                  port: str = "port") -> DataFrame:
    """The four special lanes of each record: FAST, NEXUS SENTRI and both ready lanes."""
    return lane_rows(records, SPECIAL_SLOTS, keep, port)


def union_lanes(*parts: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing on one side is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def passenger_summary(records: DataFrame, keep: Sequence[str] = ("snapshot_id", "port_ordinal"),
                      port: str = "port") -> DataFrame:
    """One row per record with its passenger standard-lane reading; '' and missing are null."""
    lane = f"{port}.passenger_vehicle_lanes.standard_lanes"
    fields = {
        "port_number": f"{port}.port_number",
        "port_name": f"{port}.port_name",
        "crossing_name": f"{port}.crossing_name",
        "hours": f"{port}.hours",
        "date": f"{port}.date",
        "port_status": f"{port}.port_status",
        "passenger_status": f"{lane}.operational_status",
        "passenger_delay": f"{lane}.delay_minutes",
        "passenger_lanes_open": f"{lane}.lanes_open",
    }
    return records.select(*keep, *[text.empty_to_null(F.col(p)).alias(name)
                                   for name, p in fields.items()])


# ---------------------------------------------------------------- unpivot and joins

def unpivot_mapped(df: DataFrame, ids: Sequence[str], mapping: Mapping[str, str],
                   name: str, value: str) -> DataFrame:
    """Wide to long: each source column of `mapping` becomes a row labelled by its value.

    Null values are kept, so every input row gives len(mapping) rows.
    """
    return df.unpivot(list(ids), [F.col(src).alias(label) for src, label in mapping.items()],
                      name, value)


def standard_metric(records: DataFrame, metric: str, keep: Sequence[str],
                    port: str = "port") -> DataFrame:
    """One standard-lane metric of each record unpivoted by lane type.

    `metric` is 'automation_type', 'max_lanes' or one of the four readings.
    """
    def source(slot: LaneSlot) -> str:
        if metric == "automation_type":
            return f"{port}.{slot.automation_leaf}"
        if metric == "max_lanes":
            return f"{port}.{slot.group}.maximum_lanes"
        return f"{port}.{slot.group}.{slot.element}.{metric}"

    wide = records.select(*keep, *[F.col(source(s)).alias(s.lane_type) for s in STANDARD_SLOTS])
    return unpivot_mapped(wide, keep, {s.lane_type: s.lane_type for s in STANDARD_SLOTS},
                          "lane_type", metric)


def join_lane_metrics(records: DataFrame, keys: Sequence[str] = ("snapshot_id", "port_ordinal"),
                      port: str = "port") -> DataFrame:
    """Standard lanes assembled from six separately unpivoted metrics by left joins.

    The join key includes the record's lineage, so records sharing a port
    number never multiply.  Equals standard_lanes row for row.
    """
    keys = list(keys)
    context = records.select(*keys, *[F.col(f"{port}.{c}").alias(c) for c in CONTEXT_COLUMNS])
    metrics = ["automation_type", "max_lanes", "update_time", "lanes_open",
               "operational_status", "delay_minutes"]
    parts = [standard_metric(records, m, keys, port) for m in metrics]
    joined = reduce(lambda a, b: a.join(b, keys + ["lane_type"], "left"), parts)
    out = (joined.join(context, keys, "left")
           .withColumn("lane_subtype", F.lit("standard")))
    return out.select(*keys, *LANE_COLUMNS)


# ---------------------------------------------------------------- schema and nulls

def align_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Shape rows to a target schema: its columns, order and types.

    Missing columns become typed nulls, extra ones are dropped.  Text read into
    an integral column keeps whole numbers only (see coerce_int).
    """
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source_type = df.schema[field.name].dataType
        c = F.col(field.name)
        if source_type == field.dataType:
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, T.IntegralType) and isinstance(source_type, T.StringType):
            cols.append(text.coerce_int(c).cast(field.dataType).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Every exact '' becomes null in every text column; other values are unchanged."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[text.empty_to_null(F.col(f"`{c}`")).alias(c) if c in text_cols
                       else F.col(f"`{c}`") for c in df.columns])


# ---------------------------------------------------------------- normalisation

def with_observation_times(df: DataFrame, update_time: str = "update_time", date: str = "date",
                           snapshot_ts: Column | None = None, midnight: bool = False) -> DataFrame:
    """Add time, time_zone and time_mdt, and apply the noon alias to update_time.

    Computed in stages (clock and zone, the clock's parts, the local wall
    clock, the instant, the Mountain clock), each a column of its own, so
    every regex and zone rule runs once per row.  The three results leave
    through a one-row `inline`, which keeps a later filter on them above the
    computation instead of re-evaluating it inside the filter.  The text enters
    through another: Spark then compiles the stages apart from what made the rows.
    As one method they are too large for the JVM to compile, and are interpreted.
    """
    ts = snapshot_ts if snapshot_ts is not None else F.lit(None).cast("timestamp")
    ut = F.col(update_time)
    texts = F.struct(clock.noon_alias(ut).alias(update_time))
    staged = (df.select(*[F.col(f"`{c}`") for c in df.columns if c != update_time], F.inline(F.array(texts)))
              .withColumn("_parse_from", clock.midnight_alias(ut) if midnight else ut)
              .withColumns({"_clock": clock.repair_zero_hour(clock.extract_clock("_parse_from")),
                            "_zone": clock.extract_zone("_parse_from")}))
    valid, hour24, minute = clock._clock_parts(F.col("_clock"))
    staged = (staged.withColumns({"_valid": valid, "_hour": hour24, "_minute": minute})
              .withColumn("_time", F.when(F.col("_valid"), clock.clock_text("_hour", "_minute")))
              .withColumn("_local", F.when(F.col("_valid"), clock.local_wall(date, ts, "_hour", "_minute")))
              .withColumn("_utc", clock.local_to_utc("_local", "_zone"))
              .withColumn("_mdt", clock.seconds_clock(clock.mountain_seconds("_utc"))))
    times = F.struct(F.col("_time").alias("time"), F.col("_zone").alias("time_zone"),
                     F.col("_mdt").alias("time_mdt"))
    return staged.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array(times)))


def with_nearest_instant(df: DataFrame, name: str, time: str = "time", zone: str = "time_zone",
                         snapshot_ts: str = "snapshot_ts") -> DataFrame:
    """Add `name`: the instant nearest to `snapshot_ts` at which the zone's region shows the clock 'HH:mm:ss'.

    Of two equally near, the earlier.  A clock shown twice (autumn) counts
    both times, one skipped in spring is read with the standard offset.
    Unknown zones and missing parts give null.  Computed in stages, as in
    with_observation_times: as one expression it is too large for Spark to compile.
    """
    ts, day_length, hour = F.unix_micros(snapshot_ts), 86_400_000_000, F.expr("INTERVAL 1 HOUR")
    seconds = sum(F.substring(time, at, 2).try_cast("bigint") * unit for at, unit in ((1, 3600), (4, 60), (7, 1)))
    midnight = F.floor(ts / F.lit(day_length)) * day_length
    days = range(3)  # US clocks within half a day of the pull lie on the day before, its day or the day after
    staged = df.withColumn("_shown", (midnight + seconds * 1_000_000).cast("bigint")) \
        .withColumns({f"_local{i}": F.timestamp_micros(F.col("_shown") + (i - 1) * day_length) for i in days}) \
        .withColumns({f"_first{i}": clock.by_region(zone, lambda region, i=i: F.to_utc_timestamp(f"_local{i}", region))
                      for i in days}) \
        .withColumns({f"_again{i}": clock.by_region(zone, lambda region, i=i: F.from_utc_timestamp(
            F.col(f"_first{i}") + hour, region)) == F.col(f"_local{i}") for i in days}) \
        .withColumns({f"_later{i}": F.when(F.col(f"_again{i}"), F.col(f"_first{i}") + hour) for i in days})
    near = F.array_min(F.array(*[
        F.when(F.col(at).isNotNull(), F.struct(F.abs(F.unix_micros(at) - ts).alias("gap"), F.col(at).alias("at")))
        for i in days for at in (f"_first{i}", f"_later{i}")]))
    return staged.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array(F.struct(near["at"].alias(name)))))


def normalize_lanes(lanes: DataFrame, lineage: Sequence[str] = ("snapshot_ts", "port_ordinal"),
                    snapshot_ts: str | None = "snapshot_ts", midnight: bool = False) -> DataFrame:
    """Lane rows to the 19 observation columns.

    In order: 'At Noon' becomes 'At 12:00 pm' in update_time; the first
    update-time match gives the clock and a three-character zone; a '0:' hour
    becomes '12:'; the clock becomes time (HH:mm:ss); the Mountain clock on the
    feed's date becomes time_mdt; last, every '' becomes null.  With
    `midnight`, 'At Midnight' is read as 12:00 am (update_time keeps its text).
    """
    ts = F.col(snapshot_ts) if snapshot_ts else None
    out = with_observation_times(lanes, snapshot_ts=ts, midnight=midnight)
    return empty_to_null(out.select(*lineage, *OBSERVATION_COLUMNS))
