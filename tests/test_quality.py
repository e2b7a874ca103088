"""Jobs whose results are approximate or learnt, checked against exact values."""

import datetime as dt

from pyspark.sql import functions as F

from lanewatch.functions import has_text, normalize_key
from lanewatch.operators import forecast
from lanewatch.operators.reshape import normalize_lanes
from lanewatch.plans import dashboard


def test_forecast_beats_hour_mean_baseline(spark, tables):
    result = dashboard.delay_forecast(spark, tables).cache()
    assert result.where(F.col("predicted_delay") < 0).count() == 0
    rows = forecast.forecast_rows(normalize_lanes(dashboard.read_lanes(spark, tables)))
    last = rows.agg(F.max("day")).first()[0]
    cutoff = last - dt.timedelta(days=13)
    baseline = (rows.where(F.col("day") < F.lit(cutoff))
                .groupBy(*forecast.LANE, "hour_mdt").agg(F.avg("delay").alias("b")))
    joined = result.join(baseline, forecast.LANE + ["hour_mdt"]).agg(
        F.avg(F.abs(F.col("predicted_delay") - F.col("actual_delay"))).alias("model"),
        F.avg(F.abs(F.col("b") - F.col("actual_delay"))).alias("base")).first()
    assert joined.model < joined.base


def test_forecast_learns_weekdays_only_where_they_matter(spark):
    """Made-up delays of one lane: 60 minutes on Sundays and 10 otherwise, or 10 every day."""
    def forecast_for(sunday):
        start = dt.date(2025, 1, 5)  # a Sunday
        days = [start + dt.timedelta(days=n) for n in range(70)]
        rows = [(None, "Bridge", "passenger", "standard", f"{d.month}/{d.day}/{d.year}", "14:00:00",
                 str(sunday if d.weekday() == 6 else 10)) for d in days]
        observations = spark.createDataFrame(rows, "port_number string, crossing_name string, lane_type string, "
                                             "lane_subtype string, date string, time_mdt string, delay_minutes string")
        found = forecast.forecast_delays(observations, days[-7]).collect()
        assert len(found) == 7
        return {r.date: r.predicted_delay for r in found}

    by_day = forecast_for(60)
    assert by_day["3/9/2025"] > 35 and by_day["3/10/2025"] < 15
    assert all(abs(delay - 10) < 1e-9 for delay in forecast_for(10).values())


def test_approx_active_lanes_within_two_percent(spark, tables):
    lanes = dashboard.read_lanes(spark, tables)
    exact = (lanes.where(has_text("update_time"))
             .select("date", "port_number", normalize_key("crossing_name"), "lane_type", "lane_subtype")
             .distinct().groupBy("date").count())
    approx = dashboard.approx_active_lanes(spark, tables)
    worst = approx.join(exact, "date").select(
        F.max(F.abs(F.col("lanes") - F.col("count")) / F.col("count"))).first()[0]
    assert approx.count() == exact.count()
    assert worst <= 0.02


def test_approx_quantiles_rank_within_one_percent(spark, tables):
    result = dashboard.approx_delay_quantiles(spark, tables)
    obs = forecast.forecast_rows(normalize_lanes(dashboard.read_lanes(spark, tables)))
    keys = ["port_name", "name_key", "lane_type", "lane_subtype", "hour_mdt"]
    from lanewatch.functions import strip_ws
    values = (normalize_lanes(dashboard.read_lanes(spark, tables))
              .select(strip_ws("port_name").alias("port_name"),
                      normalize_key("crossing_name").alias("name_key"), "lane_type", "lane_subtype",
                      F.substring("time_mdt", 1, 2).cast("int").alias("hour_mdt"),
                      forecast.coerce_int("delay_minutes").alias("d"))
              .where(F.col("hour_mdt").isNotNull() & F.col("d").isNotNull())
              .groupBy(*keys).agg(F.sort_array(F.collect_list("d")).alias("sorted")))
    del obs
    checked = result.join(values, keys).collect()
    assert checked
    for row in checked:
        n = row.readings
        assert n == len(row.sorted)
        tolerance = max(1, int(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            exact_rank = -(-int(q * n * 1000) // 1000) if q * n != int(q * n) else int(q * n)
            exact_rank = max(exact_rank, 1)
            ranks = [i + 1 for i, v in enumerate(row.sorted) if v == value]
            assert ranks, (row, q)
            assert min(abs(r - exact_rank) for r in ranks) <= tolerance, (row, q)
