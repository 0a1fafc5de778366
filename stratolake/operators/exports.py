"""Silver in the forms that others read: packed forecasts, and figures per local day, month and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.numeric import count_where, finite_or_null
from stratolake.functions.time import ntz_micros
from stratolake.schemas import FORECAST_VARIABLES

HOUR_SECONDS = 3600
AREAS = ("location", "country", "all")
PERIODS = ("day", "month", "year")


def packed_series(silver: DataFrame) -> DataFrame:
    """One packed forecast per unbroken run of hours of a location, in the form in which payloads land.

    Rows without a location or with a date that isn't in whole seconds are left
    out. Silver has one row per location and hour, so a location's rows are as
    many as its hours.
    """
    micros = ntz_micros(F.col("date"))
    rows = silver.where(F.col("location").isNotNull() & (micros % 1_000_000 == 0)).select(
        "location", F.floor(micros / 1_000_000).alias("epoch"), *[F.col(c).cast("double").alias(c) for c in FORECAST_VARIABLES]
    )
    in_order = Window.partitionBy("location").orderBy("epoch")
    follows = F.coalesce(F.col("epoch") - F.lag("epoch").over(in_order) == HOUR_SECONDS, F.lit(False))
    runs = rows.withColumn("opens", (~follows).cast("int")).withColumn("run", F.sum("opens").over(in_order))
    packed = runs.groupBy("location", "run").agg(F.array_sort(F.collect_list(F.struct("epoch", *FORECAST_VARIABLES))).alias("hours"))
    return packed.select(
        "location",
        F.col("hours")[0]["epoch"].alias("start_epoch"),
        (F.element_at("hours", -1)["epoch"] + HOUR_SECONDS).alias("end_epoch"),
        F.lit(HOUR_SECONDS).cast("long").alias("interval_s"),
        F.array(*[F.col(f"hours.{c}") for c in FORECAST_VARIABLES]).alias("series"),
    )


def known_zone(zone: Column) -> Column:
    """The time zone, or UTC if it is null, blank or unknown."""
    readable = F.concat(F.lit("2000-01-01 00:00:00 "), zone).try_cast("timestamp").isNotNull() & (F.trim(zone) != "")
    return F.when(readable, F.trim(zone)).otherwise("UTC")


def local_weather(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """Weather per local day, month and year, for each location, each country and all locations together.

    Silver rows count if their location is a registered name; of several
    locations with one name, the one with the smallest id. Hours are first
    reduced to one row per location and local day. All areas and periods add
    up those sums and counts, so no mean is one of means.
    """
    place = F.struct(known_zone(F.col("timezone")).alias("zone"), "country_code")
    places = locations.where("location_name is not null").groupBy("location_name").agg(F.min_by(place, "location_id").alias("place"))
    known = silver.where("date is not null").join(places, F.col("location") == F.col("location_name"))
    local_day = F.to_date(F.convert_timezone(F.lit("UTC"), F.col("place.zone"), F.col("date")))
    temperature = finite_or_null(F.col("temperature_2m")).cast("double")
    days = known.groupBy("location_name", F.col("place.country_code").alias("country_code"), local_day.alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum(temperature).alias("total"),
        F.count(temperature).alias("measured"),
        F.min(temperature).alias("coldest"),
        F.max(temperature).alias("warmest"),
        count_where(finite_or_null(F.col("precipitation")) > 0).alias("rainy"),
    )
    names = {"location": F.col("location_name"), "country": F.col("country_code"), "all": F.lit(None).cast("string")}
    starts = {"day": F.col("day"), "month": F.trunc("day", "month"), "year": F.trunc("day", "year")}
    groups = F.array(*[
        F.struct(F.lit(a).alias("area_type"), names[a].alias("area"), F.lit(p).alias("period_type"), starts[p].alias("period_start"))
        for a in AREAS
        for p in PERIODS
    ])
    return days.select("*", F.inline(groups)).groupBy("area_type", "area", "period_type", "period_start").agg(
        F.sum("hours").alias("hours"),
        F.countDistinct("location_name").alias("locations"),
        (F.sum("total") / F.nullif(F.sum("measured"), F.lit(0))).alias("avg_temperature"),
        F.min("coldest").alias("min_temperature"),
        F.max("warmest").alias("max_temperature"),
        F.sum("rainy").alias("rainy_hours"),
    )
