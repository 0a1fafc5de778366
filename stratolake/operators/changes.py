"""What changed between two states of the daily summary, and which payloads a state came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.numeric import finite_or_null
from stratolake.functions.time import date_key

SUMMARY_KEYS = ("date_key", "location_name")
FIGURES = ("max_temperature", "min_temperature", "avg_temperature", "total_precipitation", "max_precipitation_probability")


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days of locations that were ``added``, ``removed`` or ``revised``, with the figures they have now.

    Both frames have one row per day and location name. Null and NaN equal
    themselves, in the figures as in the keys. Applying the changes to
    ``before`` gives ``after``.
    """
    figures = F.struct(*FIGURES)
    sides = before.select(*SUMMARY_KEYS, figures.alias("row"), F.lit(True).alias("old")).unionByName(
        after.select(*SUMMARY_KEYS, figures.alias("row"), F.lit(False).alias("old"))
    )
    pairs = sides.groupBy(*SUMMARY_KEYS).agg(
        F.max(F.when(F.col("old"), F.col("row"))).alias("was"), F.max(F.when(~F.col("old"), F.col("row"))).alias("now")
    )
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("revised")
    changed = pairs.where(~F.col("was").eqNullSafe(F.col("now")))
    return changed.select(*SUMMARY_KEYS, change.alias("change"), *[F.col(f"now.{c}").alias(c) for c in FIGURES])


def summary_lineage(silver: DataFrame, requests: DataFrame) -> DataFrame:
    """The payloads behind each day of a location: how many hours each gave, and whether one of them was the warmest.

    ``silver`` also holds ``payload_id``, ``fetched_at`` and ``request_id`` of
    the payload that each hour came from. Hours are counted per payload before
    the payloads of a day are compared, so groups stay small.
    """
    hours = silver.where("location is not null").withColumns({"date_key": date_key(F.col("date")), "location_name": F.col("location")})
    given = hours.groupBy(*SUMMARY_KEYS, "payload_id").agg(
        F.max(F.struct("fetched_at", "request_id")).alias("payload"),
        F.count(F.lit(1)).alias("silver_rows"),
        F.max(finite_or_null(F.col("temperature_2m"))).alias("warmest"),
    )
    of_day = F.max("warmest").over(Window.partitionBy(*SUMMARY_KEYS))
    rows = given.select("*", "payload.*", F.coalesce(F.col("warmest") == of_day, F.lit(False)).alias("gives_maximum"))
    asked = requests.groupBy("request_id").agg(F.min("requested_at").alias("requested_at"))
    return rows.join(asked, "request_id", "left").select(
        *SUMMARY_KEYS, "payload_id", "fetched_at", "request_id", "requested_at", "silver_rows", "gives_maximum"
    )
