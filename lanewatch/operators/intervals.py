"""Reports over spans of time: closures that overlap, and readings weighted by how long they held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.operators.timeline import CROSSING, LANE

_HOUR, _MINUTE = 3_600_000_000, 60_000_000


def concurrent_closures(lanes: DataFrame, closures: DataFrame) -> DataFrame:
    """The most lanes of each crossing that were closed at one instant.

    `lanes` names every lane (repeats do no harm) and `closures` holds their
    closed spans, ends included.  A sweep over the instants at which a crossing's
    closures begin or end keeps the number closed at the instant and right after
    it.  `peak_ts` is the first instant with the highest number, `peak_minutes`
    the total time at it in whole minutes; a crossing that never closed a lane
    has peak 0.
    """
    edges = closures.select(*CROSSING, F.inline(F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
        F.struct(F.col("end_ts").alias("ts"), F.lit(0).alias("opened"), F.lit(1).alias("ended")))))
    instants = edges.groupBy(*CROSSING, "ts").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    order = Window.partitionBy(*CROSSING).orderBy("ts")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum(F.col("opened") - F.col("ended")).over(so_far)
    length = F.unix_micros(F.lead("ts").over(order)) - F.unix_micros("ts")
    swept = instants.select(*CROSSING, "ts", "ended", after.alias("after"), length.alias("length"))
    levels = swept.select(*CROSSING, F.inline(F.array(
        F.struct((F.col("after") + F.col("ended")).alias("level"), F.col("ts"), F.lit(0).cast("bigint").alias("length")),
        F.struct(F.col("after").alias("level"), F.col("ts"), F.col("length")))))
    held = levels.groupBy(*CROSSING, "level").agg(F.min("ts").alias("ts"), F.sum("length").alias("length"))

    named = lanes.select(*LANE).distinct().groupBy(*CROSSING).agg(F.count("*").alias("lanes"))
    rows = named.unionByName(held, allowMissingColumns=True)
    peak = F.max(F.when(F.col("level") > 0, F.struct("level", "ts", "length")))
    return rows.groupBy(*CROSSING).agg(F.max("lanes").alias("lanes"), peak.alias("_peak")).select(
        *CROSSING, "lanes", F.coalesce("_peak.level", F.lit(0)).cast("bigint").alias("peak"),
        F.col("_peak.ts").alias("peak_ts"),
        F.coalesce(F.floor(F.col("_peak.length") / _MINUTE), F.lit(0)).cast("bigint").alias("peak_minutes"))


def time_weighted_delay(readings: DataFrame, max_hold_minutes: int = 120) -> DataFrame:
    """Each lane's mean delay by UTC hour, weighted by the time its readings held.

    A reading (see reading_series) holds until the lane's next one, for at most
    `max_hold_minutes`.  One without a delay ends the one before and adds no
    time.  `minutes` is the time covered in the hour.
    """
    order = Window.partitionBy(*LANE).orderBy("reading_ts")
    start = F.unix_micros("reading_ts")
    longest = start + F.lit(max_hold_minutes * _MINUTE)
    spans = readings.select(*LANE, "delay_minutes", start.alias("start"),
                            F.least(longest, F.lead(start).over(order)).alias("end"))
    hour = lambda micros: F.floor(micros / F.lit(_HOUR))
    hours = spans.where("delay_minutes is not null").withColumn(
        "hour", F.explode(F.sequence(hour(F.col("start")), hour(F.col("end") - 1))))
    begin = F.col("hour") * _HOUR
    held = hours.withColumn("held", F.least("end", begin + _HOUR) - F.greatest("start", begin))
    return held.groupBy(*LANE, F.timestamp_micros(begin).alias("hour_start")).agg(
        F.floor(F.sum("held") / _MINUTE).alias("minutes"),
        (F.sum(F.col("delay_minutes") * F.col("held")) / F.sum("held")).alias("mean_delay"))
