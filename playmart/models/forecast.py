"""Forecast daily plays per listener location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.plans import star
from playmart.plans.measures import play_count
from playmart.session import materialize_and_measure

HALF_LIFE_WEEKS = 4


def forecast_locations(
    events: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Return ``forecast`` and ``actual`` plays per known ``location`` and ``play_date``, starting at the cutoff.

    The forecast is the location's level times the global day-of-week seasonality, both estimated from data before
    the cutoff with exponential decay by week. Individual locations are too noisy to estimate their own seasonality.
    """
    cutoff_day = times.date_to_millis(cutoff) // times.DAY_MS
    plays = star.plays(events, "ts", "location").withColumn(
        "offset", times.to_epoch_day("ts") - cutoff_day
    )
    weighted_sql = f"if(offset < 0, plays * pow(0.5, ((-1 - offset) div 7) / {HALF_LIFE_WEEKS}), NULL) AS weighted"
    by_weekday = F.array(
        *(
            F.expr(f"sum(if(pmod(offset, 7) = {day}, weighted, NULL))")
            for day in range(7)
        )
    )
    daily_plays, global_stats = materialize_and_measure(
        plays.groupBy("location", "offset")
        .agg(play_count())
        .selectExpr("*", weighted_sql),
        earliest=F.min("offset"),
        by_weekday=by_weekday,
    )

    totals = [total or 0.0 for total in global_stats["by_weekday"]]
    exposure = [0.0] * 7
    for offset in range(global_stats["earliest"] or 0, 0):
        exposure[offset % 7] += 0.5 ** ((-1 - offset) // 7 / HALF_LIFE_WEEKS)
    # Expected plays on each weekday per weighted historical play. Weekdays with no history use the average rate.
    average_rate = 1 / (sum(exposure) or 1)
    shares = [total / (sum(totals) or 1) for total in totals]
    rates = [
        share / days if days else average_rate
        for share, days in zip(shares, exposure, strict=True)
    ]

    levels = (
        daily_plays.filter("offset < 0")
        .groupBy("location")
        .agg(F.sum("weighted").alias("level"))
    )
    forecast_grid = levels.selectExpr(
        "*", f"explode(sequence(0, {horizon_days - 1})) AS offset"
    )
    return forecast_grid.join(
        daily_plays.filter("offset >= 0"), ["location", "offset"], "left"
    ).select(
        "location",
        F.expr(f"date_from_unix_date({cutoff_day} + offset) AS play_date"),
        F.expr("coalesce(plays, 0) AS actual"),
        (F.col("level") * F.get(F.lit(rates), F.col("offset") % 7)).alias("forecast"),
    )
