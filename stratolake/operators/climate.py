"""Climate summaries over Silver and the daily summary.

Silver holds at most one row per location and hour, so groups keyed by
location and a calendar unit stay bounded however much raw data was landed;
every aggregate is a hash aggregate with a partial (map-side) phase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.numeric import (
    count_where,
    finite_avg,
    finite_max,
    finite_min,
    finite_or_null,
    finite_sum_or_zero,
    is_finite_value,
)
from stratolake.functions.time import date_key, day_name, hour_of_day, iso_weekday

TOP_WET_DAYS = 3


def located(silver: DataFrame) -> DataFrame:
    """Silver rows with a location and a date."""
    return silver.where(F.col("location").isNotNull() & F.col("date").isNotNull())


def _rainy(precipitation) -> F.Column:
    return is_finite_value(precipitation) & (precipitation > 0)


def monthly_location_summary(silver: DataFrame) -> DataFrame:
    t, p = F.col("temperature_2m"), F.col("precipitation")
    return (
        located(silver)
        .groupBy("location", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            finite_avg(t).alias("avg_temperature"),
            finite_max(t).alias("max_temperature"),
            finite_min(t).alias("min_temperature"),
            finite_sum_or_zero(p).alias("total_precipitation"),
            count_where(_rainy(p)).alias("rainy_hours"),
        )
    )


def quarterly_precipitation_totals(silver: DataFrame) -> DataFrame:
    p = F.col("precipitation")
    return (
        located(silver)
        .groupBy("location", F.year("date").alias("year"), F.quarter("date").alias("quarter"))
        .agg(
            finite_sum_or_zero(p).alias("total_precipitation"),
            count_where(_rainy(p)).alias("rainy_hours"),
            finite_max(p).alias("max_hourly_precipitation"),
            F.count(F.lit(1)).alias("hours"),
        )
    )


def hourly_climatology(silver: DataFrame) -> DataFrame:
    return (
        located(silver)
        .groupBy("location", hour_of_day(F.col("date")).alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            finite_avg(F.col("temperature_2m")).alias("avg_temperature"),
            finite_avg(F.col("relative_humidity_2m")).alias("avg_humidity"),
        )
    )


def weekday_temperature_profile(silver: DataFrame) -> DataFrame:
    """Mean temperature per location and ISO weekday over the hourly fact's rows."""
    d = F.col("date")
    return (
        located(silver)
        .groupBy(
            F.col("location").alias("location_name"),
            iso_weekday(d).alias("day_of_week"),
            day_name(d).alias("day_name"),
        )
        .agg(
            F.count(F.lit(1)).alias("hours"),
            finite_avg(F.col("temperature_2m")).alias("avg_temperature"),
        )
    )


def rain_hours_per_day(silver: DataFrame) -> DataFrame:
    p = F.col("precipitation")
    return (
        located(silver)
        .groupBy("location", F.to_date("date").alias("day"))
        .agg(
            count_where(_rainy(p)).alias("rain_hours"),
            count_where(is_finite_value(p) & (p == 0)).alias("dry_hours"),
            count_where(~is_finite_value(p)).alias("unknown_hours"),
        )
    )


def weather_code_frequency(silver: DataFrame) -> DataFrame:
    """Hours per weather code and each code's share of its location-month."""
    counts = (
        located(silver)
        .groupBy("location", F.year("date").alias("year"), F.month("date").alias("month"), "weather_code")
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    month = Window.partitionBy("location", "year", "month")
    return counts.withColumn("share", F.col("hours") / F.sum("hours").over(month))


def registered_names(locations: DataFrame) -> DataFrame:
    """One row per registered name; a repeated name takes the row with the smallest location_id."""
    return locations.groupBy("location_name").agg(
        F.min_by("country_code", "location_id").alias("country_code")
    )


def country_daily_summary(silver: DataFrame, locations: DataFrame) -> DataFrame:
    names = registered_names(locations)
    rows = silver.where(F.col("date").isNotNull()).join(
        names, F.col("location") == F.col("location_name"), "inner"
    )
    t = F.col("temperature_2m")
    return rows.groupBy("country_code", date_key(F.col("date")).alias("date_key")).agg(
        F.countDistinct("location").alias("locations"),
        F.count(F.lit(1)).alias("hours"),
        finite_avg(t).alias("avg_temperature"),
        finite_max(t).alias("max_temperature"),
        finite_sum_or_zero(F.col("precipitation")).alias("total_precipitation"),
    )


# ---------------------------------------------------------------------------
# Reports over the daily summary keyed by location name.


def daily_temperature_range(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("date_key").isNotNull()).select(
        "date_key",
        "location_name",
        (F.col("max_temperature").cast("double") - F.col("min_temperature").cast("double")).alias(
            "temperature_range"
        ),
    )


def wettest_days(summary: DataFrame, k: int = TOP_WET_DAYS) -> DataFrame:
    """The k wettest days per location (a top-k report; each location has one row per day)."""
    days = summary.where(F.col("date_key").isNotNull() & is_finite_value(F.col("total_precipitation")))
    order = Window.partitionBy("location_name").orderBy(F.col("total_precipitation").desc(), F.col("date_key").asc())
    return (
        days.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("location_name", F.col("rank").cast("int"), "date_key", "total_precipitation")
    )


def hottest_location_per_day(summary: DataFrame) -> DataFrame:
    """Per day the location with the highest maximum, ties to the smallest name.

    Two aggregations with partial phases (the day's best value, then the
    smallest name holding it), so a day's rows never gather in one task.
    """
    days = summary.where(F.col("date_key").isNotNull() & is_finite_value(F.col("max_temperature")))
    best = days.groupBy("date_key").agg(
        F.max("max_temperature").alias("_best"), F.count(F.lit(1)).alias("locations_compared")
    )
    winners = (
        days.join(best, "date_key")
        .where(F.col("max_temperature") == F.col("_best"))
        .groupBy("date_key", "locations_compared")
        .agg(F.min("location_name").alias("location_name"), F.max("max_temperature").alias("max_temperature"))
    )
    return winners.select("date_key", "location_name", "max_temperature", "locations_compared")


def precip_probability_consistency(silver: DataFrame) -> DataFrame:
    p, q = F.col("precipitation"), F.col("precipitation_probability")
    rows = silver.where(is_finite_value(p) & is_finite_value(q) & (q >= 0) & (q <= 100))
    bucket = F.least(F.floor(q.cast("double") / 10), F.lit(9)).cast("int")
    return (
        rows.groupBy(bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            (F.avg(q.cast("double")) / 100).alias("mean_probability"),
            F.avg(F.when(p > 0, 1.0).otherwise(0.0)).alias("wet_share"),
        )
        .withColumn("gap", F.col("wet_share") - F.col("mean_probability"))
    )


def finite_value(column: str) -> F.Column:
    return finite_or_null(F.col(column))
