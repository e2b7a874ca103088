"""Delays as time series: lasting shifts of a lane's usual delay, and delays that follow another crossing's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions import has_text
from lanewatch.functions.clock import mountain_date
from lanewatch.operators.timeline import CROSSING, LANE

# Differences below this are rounding, not change.
TOLERANCE = 1e-9


def delay_change_points(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """The days on which a lane's mean daily delay shifted, with the mean before and after.

    A lane's days with a delay are cut into segments of at least `min_days` so
    that the squared distances from each segment's mean, plus a penalty for
    every cut (twice the days' variance times the log of their number), are
    least; of equal cuts the fewest win.  `change_date` begins the later segment.

    The best cut of the first j days extends the best cut of some first i days,
    so one pass over a lane's days finds it; sums up to each day give the cost of
    any segment at once.  A lane is one row that holds its days.
    """
    by_day = readings.where("delay_minutes is not null").groupBy(*LANE, mountain_date("reading_ts").alias("day")).agg(
        F.avg("delay_minutes").alias("value"))
    lane = Window.partitionBy(*LANE)
    upto = lane.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    centred = by_day.withColumns({"mean": F.avg("value").over(lane)}).withColumn("x", F.col("value") - F.col("mean"))
    sums = centred.withColumns({"s": F.sum("x").over(upto), "q": F.sum(F.col("x") * F.col("x")).over(upto)})
    whole = sums.groupBy(*LANE).agg(
        F.first("mean").alias("mean"), F.count("*").cast("int").alias("n"),
        (2 * F.var_pop("x") * F.log(F.count("*"))).alias("penalty"),
        F.sort_array(F.collect_list(F.struct("day", "s", "q"))).alias("days")
    ).where((F.col("n") >= 2 * min_days) & (F.col("penalty") > TOLERANCE))

    nothing = F.struct(F.lit(None).cast("date").alias("day"), F.lit(0.0).alias("s"), F.lit(0.0).alias("q"))
    whole = whole.withColumn("upto", F.concat(F.array(nothing), F.col("days")))
    state = "total double, segments int, start int"

    def cut(total: Column, segments: Column, start: Column) -> Column:
        return F.struct(total.alias("total"), segments.alias("segments"), start.alias("start")).cast(f"struct<{state}>")

    def extend(best: Column, end: Column) -> Column:
        """`best` for the first 0 to end - 1 days, with the best cut of the first `end` days added."""
        def from_start(before: Column, start: Column) -> Column:
            first, last = F.get("upto", start), F.get("upto", end)
            cost = last["q"] - first["q"] - F.pow(last["s"] - first["s"], 2) / (end - start)
            total = F.round(before["total"] + cost + F.col("penalty"), 9)
            return F.when(before.isNotNull(), cut(total, before["segments"] + 1, start))
        starts = F.slice(best, F.lit(1), F.greatest(end - min_days + 1, F.lit(0)))
        return F.concat(best, F.array(F.array_min(F.transform(starts, from_start))))

    # The condition always holds; it tells Spark that later elements may be null (too few days for a cut).
    none = F.array(F.when(F.col("n") > 0, cut(-F.col("penalty"), F.lit(0), F.lit(0))))
    best = F.aggregate(F.sequence(F.lit(1), F.col("n")), none, extend)
    step_back = lambda path, _: F.when(path[0] > 0, F.concat(F.array(F.get("best", path[0])["start"]), path)).otherwise(path)
    borders = F.aggregate(F.sequence(F.lit(0), F.col("n")), F.array(F.col("n")), step_back)
    cuts = whole.withColumn("best", best).withColumn("borders", borders)

    def level(start: Column, end: Column) -> Column:
        return F.col("mean") + (F.get("upto", end)["s"] - F.get("upto", start)["s"]) / (end - start)

    at = lambda i: F.get("borders", F.col("i") + i)
    return cuts.where(F.size("borders") > 2).withColumn("i", F.explode(F.sequence(F.lit(1), F.size("borders") - 2))).select(
        *LANE, F.get("days", at(0))["day"].alias("change_date"),
        level(at(-1), at(0)).alias("mean_before"), level(at(0), at(1)).alias("mean_after"))


def delay_spillover(readings: DataFrame, max_lag_hours: int = 6, min_hours: int = 12) -> DataFrame:
    """How closely the delays of each crossing follow those of another crossing of its port, and how much later.

    A lane's value in a UTC hour is how far its mean delay lies from what it
    usually is at that hour of day.  Lanes of one kind at crossings whose port
    numbers begin with the same four characters are compared at every lag up to
    `max_lag_hours`; the lag with the highest correlation over at least
    `min_hours` common hours is kept.  Only values of one port, kind and hour
    meet, so the work grows with the hours, not with their square.
    """
    hour = F.floor(F.unix_seconds("reading_ts") / 3600)
    levels = readings.where(F.col("delay_minutes").isNotNull() & has_text("port_number")).groupBy(
        *LANE, hour.alias("hour")).agg(F.avg("delay_minutes").alias("level"))
    usual = F.avg("level").over(Window.partitionBy(*LANE, F.col("hour") % 24))
    values = levels.select(*LANE, F.substring("port_number", 1, 4).alias("port"), "hour",
                           (F.col("level") - usual).alias("value"))

    kind = ["port", "lane_type", "lane_subtype"]
    leaders = values.select(*kind, *[F.col(c).alias(f"leader_{c}") for c in CROSSING], F.col("value").alias("x"),
                            F.explode(F.sequence(F.lit(1), F.lit(max_lag_hours))).alias("lag_hours"), "hour") \
        .withColumn("hour", F.col("hour") + F.col("lag_hours"))
    followers = values.select(*kind, *[F.col(c).alias(f"follower_{c}") for c in CROSSING], F.col("value").alias("y"), "hour")
    other = (F.col("leader_port_number") != F.col("follower_port_number")) \
        | (F.col("leader_name_key") != F.col("follower_name_key"))
    pair = ["lane_type", "lane_subtype", *[f"{side}_{c}" for side in ("leader", "follower") for c in CROSSING]]
    varies = lambda c: F.max(c) - F.min(c) > TOLERANCE
    lags = leaders.join(followers, [*kind, "hour"]).where(other).groupBy(*pair, "lag_hours").agg(
        F.count("*").alias("hours"), (varies("x") & varies("y")).alias("vary"), F.covar_pop("x", "y").alias("both"),
        (F.stddev_pop("x") * F.stddev_pop("y")).alias("each"))
    lags = lags.where(F.col("vary") & (F.col("hours") >= min_hours)).withColumn("correlation", F.col("both") / F.col("each"))
    best = F.max(F.struct("correlation", (-F.col("lag_hours")).alias("sooner"), "lag_hours", "hours"))
    return lags.groupBy(*pair).agg(best.alias("_best")).select(*pair, "_best.lag_hours", "_best.correlation", "_best.hours")
