"""Gold star schema: location and date dimensions, hourly fact, daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.numeric import max_skipping_nan, min_skipping_nan, round_half_even, sum_or_zero
from stratolake.functions.time import date_key, day_name, iso_weekday, month_name
from stratolake.operators.keys import assign_sequential_keys
from stratolake.schemas import MEASURES


def dim_location(silver: DataFrame) -> DataFrame:
    """One dense key per distinct Silver location, null included, by name (UTF-8 bytes), null last."""
    names = silver.select(F.col("location").alias("location_name")).distinct()
    return assign_sequential_keys(names, "location_name", "location_key")


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per UTC day present in Silver; the day's earliest timestamp is kept in ``date``.

    Rows are reduced to one per day (partial aggregation before the shuffle)
    before the calendar attributes are derived. A null date gives one row of nulls.
    """
    days = silver.groupBy(date_key(F.col("date")).alias("date_key")).agg(F.min("date").alias("date"))
    d = F.col("date")
    return days.select(
        "date",
        "date_key",
        F.to_date(d).alias("full_date"),
        iso_weekday(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.month(d).cast("int").alias("month_actual"),
        month_name(d).alias("month_name"),
        F.year(d).cast("int").alias("year_actual"),
        F.quarter(d).cast("int").alias("quarter_actual"),
    )


def fact_hourly(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver rows keyed by date key and location key; null locations match nothing.

    Silver is unique on (location, date) and names map one-to-one to keys, so
    the fact grain holds without another shuffle. Spark broadcasts the
    dimension if it is small in bytes, and splits skewed locations if not.
    """
    return silver.join(locations, F.col("location") == F.col("location_name")).select(
        date_key(F.col("date")).alias("date_key"),
        "location_key",
        F.col("date").alias("timestamp_utc"),
        *MEASURES,
        "weather_code",
    )


def daily_aggregates(hourly: DataFrame, group_cols: list[str]) -> DataFrame:
    """The daily summary measures over an hourly frame with the Silver measure columns."""
    t = F.col("temperature_2m")
    return hourly.groupBy(*group_cols).agg(
        max_skipping_nan(t).cast("float").alias("max_temperature"),
        min_skipping_nan(t).cast("float").alias("min_temperature"),
        round_half_even(F.avg(t.cast("double")), 2).cast("float").alias("avg_temperature"),
        round_half_even(sum_or_zero(F.col("precipitation").cast("double")), 2)
        .cast("float")
        .alias("total_precipitation"),
        max_skipping_nan(F.col("precipitation_probability"))
        .cast("float")
        .alias("max_precipitation_probability"),
    )


def daily_summary(fact: DataFrame) -> DataFrame:
    """Per (date_key, location_key): extremes skipping NaN, mean and total rounded half-even."""
    return daily_aggregates(fact, ["date_key", "location_key"])


def sort_daily_summary(summary: DataFrame) -> DataFrame:
    """Publication order: date_key then location_key, nulls first."""
    return summary.orderBy(F.col("date_key").asc_nulls_first(), F.col(summary.columns[1]).asc_nulls_first())


def daily_summary_by_name(silver: DataFrame) -> DataFrame:
    """The daily summary keyed by location name instead of a surrogate key.

    Equal to the keyed summary joined back to the dimension, without building
    the dimension; null locations are left out as in the hourly fact.
    """
    hourly = silver.where(F.col("location").isNotNull()).select(
        date_key(F.col("date")).alias("date_key"),
        F.col("location").alias("location_name"),
        *MEASURES,
    )
    return daily_aggregates(hourly, ["date_key", "location_name"])
