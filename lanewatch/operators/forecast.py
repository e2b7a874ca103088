"""Delay forecast per crossing lane, weekday and Mountain hour.

A lane's delay at an hour is its mean there, shrunk towards what the lane's
overall level and the hour's usual share of it suggest; a few readings of an
hour thus count for little, many for themselves.  Weekday-hour means, shrunk
towards that forecast in turn, are used where they clearly did better on the
last weeks of the training period.

Readings are first reduced to one row per lane, date and hour.  All else works
on those rows: training sums are windows over a lane, so lanes with null keys
are lanes like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions import coerce_int, feed_date, hour_of_day, normalize_key
from lanewatch.operators.reshape import with_nearest_instant
from lanewatch.session import checkpoint_root

LANE = ["port_number", "name_key", "lane_type", "lane_subtype"]

# Readings an hour, and a weekday's hour, need before their own mean outweighs the rest.
HOUR_PRIOR = 3.0
WEEKDAY_PRIOR = 8.0
VALIDATION_DAYS = 14
# Weekdays are used only if they lower the validation error to this share.
WEEKDAY_GAIN = 0.98


def forecast_rows(observations: DataFrame) -> DataFrame:
    """Observations with a feed date, Mountain hour and whole-number delay."""
    return (observations.select(
        "port_number", normalize_key("crossing_name").alias("name_key"), "lane_type",
        "lane_subtype", "date", feed_date("date").alias("day"),
        hour_of_day("time_mdt").alias("hour_mdt"),
        coerce_int("delay_minutes").cast("double").alias("delay"))
        .where(F.col("day").isNotNull() & F.col("hour_mdt").isNotNull()
               & F.col("delay").isNotNull())
        .withColumn("weekday", F.dayofweek("day")))


def daily_delays(rows: DataFrame) -> DataFrame:
    """Sum and number of delays per lane, date and hour."""
    return (rows.groupBy(*LANE, "date", "day", "weekday", "hour_mdt")
            .agg(F.sum("delay").alias("total"), F.count("*").alias("n")))


def predict(daily: DataFrame, known: Column) -> DataFrame:
    """The rows of `daily` that are not `known`, forecast from those that are.

    Adds `by_hour`, the forecast that ignores the weekday, and `by_weekday`.
    """
    def learnt(*keys: str) -> tuple[Column, Column]:
        span = Window.partitionBy(*LANE, *keys)
        return (F.coalesce(F.sum(F.when(known, F.col("total"))).over(span), F.lit(0.0)),
                F.coalesce(F.sum(F.when(known, F.col("n"))).over(span), F.lit(0)))

    lane_total, lane_n = learnt()
    hour_total, hour_n = learnt("hour_mdt")
    cell_total, cell_n = learnt("weekday", "hour_mdt")
    rows = daily.withColumns({
        "level": F.when(lane_n > 0, lane_total / lane_n), "hour_total": hour_total, "hour_n": hour_n,
        "cell_total": cell_total, "cell_n": cell_n})
    overall = daily.where(known).agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    # At most 24 rows: how the hour's delays compare with the levels of the lanes that report them.
    shares = (rows.where(known).groupBy(F.col("hour_mdt").alias("_hour"))
              .agg(F.try_divide(F.sum("total"), F.sum(F.col("level") * F.col("n"))).alias("share")))
    usual = F.coalesce("level", F.lit(overall)) * F.coalesce("share", F.lit(1.0))
    by_hour = (F.col("hour_total") + usual * HOUR_PRIOR) / (F.col("hour_n") + HOUR_PRIOR)
    by_weekday = (F.col("cell_total") + F.col("by_hour") * WEEKDAY_PRIOR) / (F.col("cell_n") + WEEKDAY_PRIOR)
    return (rows.where(~known).join(F.broadcast(shares), F.col("hour_mdt") == F.col("_hour"), "left")
            .withColumn("by_hour", F.greatest(by_hour, F.lit(0.0)))
            .withColumn("by_weekday", F.greatest(by_weekday, F.lit(0.0)))
            .withColumn("actual_delay", F.col("total") / F.col("n")))


def weekdays_help(train: DataFrame, validation_days: int = VALIDATION_DAYS) -> bool:
    """Whether weekdays clearly lower the absolute error on the last days of `train`."""
    last = train.agg(F.max("day")).first()[0]
    if last is None:
        return False
    known = F.col("day") < F.lit(last - dt.timedelta(days=validation_days - 1))
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual_delay")))
    by_hour, by_weekday = predict(train, known).agg(error("by_hour"), error("by_weekday")).first()
    return by_hour is not None and by_weekday < WEEKDAY_GAIN * by_hour


def forecast_delays(observations: DataFrame, cutoff: dt.date) -> DataFrame:
    """Learn from rows dated before `cutoff`; forecast every lane-hour on or after it.

    One row per (lane, date, hour_mdt) on or after the cutoff with readings:
    predicted_delay and actual_delay, the mean of its delays.
    """
    # Checkpointed to the shared folder: the validation and the forecast read
    # the daily rows several times, the history once.
    checkpoint_root(observations.sparkSession)
    daily = daily_delays(forecast_rows(observations)).checkpoint()
    known = F.col("day") < F.lit(cutoff)
    chosen = "by_weekday" if weekdays_help(daily.where(known)) else "by_hour"
    return predict(daily, known).select(
        *LANE, "date", "hour_mdt", F.col(chosen).alias("predicted_delay"), "actual_delay")


def forecast_next_hours(reports: DataFrame, cutoff: dt.datetime, leads: int = 3) -> DataFrame:
    """Forecast each lane's mean delay in the hours from two after `cutoff` on, one to `leads` hours ahead.

    Takes LANE, snapshot_ts, port_ordinal, reading_ts and delay of every report
    (see delay_reports); `cutoff` is a whole UTC hour.  A forecast weighs the
    lane's latest delay known when it is made against its usual delay at that
    hour of day.  The weight of each lead is the one with the least absolute
    error over the hours before the cutoff, each judged without its own delay.
    """
    hour_of = lambda ts: F.floor(F.unix_seconds(ts) / 3600)
    start = int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    in_time = hour_of("snapshot_ts") < start

    def latest(rows: Column) -> Column:
        return F.max(F.when(rows & F.col("delay").isNotNull(), F.struct("snapshot_ts", "port_ordinal", "delay")))["delay"]

    readings = reports.where("reading_ts is not null").groupBy(*LANE, "reading_ts").agg(
        latest(F.lit(True)).alias("delay"), latest(in_time).alias("early"))
    levels = readings.groupBy(*LANE, hour_of("reading_ts").alias("hour")).agg(
        F.avg("delay").alias("level"), F.avg("early").alias("early")).where("level is not null")
    # What was known before the cutoff; a later hour has no part in it, whatever a pull claimed.
    early = F.when(F.col("hour") < start, F.col("early"))
    lane = Window.partitionBy(*LANE)
    sums = levels.withColumn("early", early).withColumns({
        "lane_sum": F.sum("early").over(lane), "lane_n": F.count("early").over(lane)})
    daily = Window.partitionBy(*LANE, F.col("hour") % 24)
    sums = sums.withColumns({"hour_sum": F.sum("early").over(daily), "hour_n": F.count("early").over(daily)})
    own, one = F.coalesce("early", F.lit(0.0)), F.col("early").isNotNull().cast("int")
    others = lambda of: F.try_divide(F.col(f"{of}_sum") - own, F.col(f"{of}_n") - one)
    overall = levels.where(F.col("hour") < start).agg(F.avg("early")).first()[0] or 0.0
    wanted = sums.where(F.col("early").isNotNull() | (F.col("hour") >= start + 2)).select(
        *LANE, "hour", "level", "early", F.coalesce(others("hour"), others("lane"), F.lit(overall)).alias("usual"),
        F.explode(F.sequence(F.lit(1), F.lit(leads))).alias("lead_hours")) \
        .withColumn("made", F.col("hour") - F.col("lead_hours") + 1)

    # A pull is known to forecasts made from the next whole hour on.
    known = reports.where("delay is not null").groupBy(*LANE, (hour_of("snapshot_ts") + 1).alias("made")).agg(
        latest(F.lit(True)).alias("known"))
    upto = lane.orderBy("made").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = wanted.unionByName(known, allowMissingColumns=True).withColumn("known", F.last("known", ignorenulls=True).over(upto)) \
        .where("hour is not null").withColumn("known", F.coalesce("known", "usual")).checkpoint()

    blend = lambda weight: F.greatest(weight * F.col("known") + (1 - weight) * F.col("usual"), F.lit(0.0))
    weights = [i / 10 for i in range(11)]
    errors = rows.where("early is not null").groupBy("lead_hours").agg(
        *[F.avg(F.abs(blend(F.lit(w)) - F.col("early"))) for w in weights]).collect()
    best = {row[0]: min(zip(row[1:], weights))[1] for row in errors}
    # Without anything to learn from, the latest delay is all there is.
    weight = F.element_at(F.array(*[F.lit(best.get(lead, 1.0)) for lead in range(1, leads + 1)]), F.col("lead_hours"))
    return rows.where(F.col("hour") >= start + 2).select(
        *LANE, F.timestamp_seconds(F.col("hour") * 3600).alias("target_hour"), "lead_hours",
        blend(weight).alias("predicted_delay"), F.col("level").alias("actual_delay"))


def delay_reports(observations: DataFrame) -> DataFrame:
    """Each report's lane, pull, true instant and whole-number delay, from normalised observations.

    Reports with neither a readable clock nor a delay are left out.
    """
    told = observations.where("time is not null or delay_minutes is not null")
    return with_nearest_instant(told, "reading_ts").select(
        "port_number", normalize_key("crossing_name").alias("name_key"), "lane_type", "lane_subtype", "snapshot_ts",
        "port_ordinal", "reading_ts",
        coerce_int("delay_minutes").alias("delay"))
