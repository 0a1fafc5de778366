"""Forecast requests: the request table, freshness of landed responses, and lineage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.schemas import FORECAST_VARIABLES

# A landed response is reused for this many seconds before a request is fetched again.
FRESHNESS_SECONDS = 3600

ORPHAN_NO_REQUEST = "no_request"
ORPHAN_UNKNOWN_REQUEST = "unknown_request"
ORPHAN_LOCATION_MISMATCH = "location_mismatch"


def forecast_request_table(locations: DataFrame) -> DataFrame:
    """One request per registered location with its coordinates and the five
    variables in binding order; no time zone, range or forecast length."""
    variables = F.array(*[F.lit(v) for v in FORECAST_VARIABLES])
    return locations.select("location_id", "location_name", "latitude", "longitude", variables.alias("variables"))


def stale_requests(
    requests: DataFrame, payloads: DataFrame, as_of: str, window_seconds: int = FRESHNESS_SECONDS
) -> DataFrame:
    """Requests with no payload fetched in ``[as_of - window, as_of]``, with their last fetch.

    Payloads are reduced to one row per request (latest fetch at or before
    ``as_of``) before the join, so repeated landings count once.
    """
    t = F.lit(as_of).cast("timestamp")
    last = (
        payloads.where(F.col("request_id").isNotNull() & (F.col("fetched_at") <= t))
        .groupBy("request_id")
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    fresh_since = t - F.make_interval(secs=F.lit(window_seconds))
    return (
        requests.join(last, "request_id", "left")
        .where(F.col("last_fetched_at").isNull() | (F.col("last_fetched_at") < fresh_since))
        .select("request_id", "location_id", "last_fetched_at")
    )


def request_fetch_latency(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per location, how long requests waited for their first landed payload (seconds)."""
    first = (
        payloads.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.min("fetched_at").alias("first_fetched_at"))
    )
    latency = (F.unix_micros("first_fetched_at") - F.unix_micros("requested_at")) / 1e6
    return (
        requests.join(first, "request_id", "left")
        .withColumn("_latency", F.when(F.col("first_fetched_at").isNotNull(), latency))
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("first_fetched_at").alias("fetched"),
            F.max("_latency").alias("max_latency_s"),
            F.avg("_latency").alias("avg_latency_s"),
        )
    )


def payload_orphans(payloads: DataFrame, requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Payloads that cannot be traced to their request, with the first failing reason.

    A repeated location_id or request_id in the lookups takes its smallest row
    (by name), so each payload meets at most one expected name.
    """
    names = locations.groupBy("location_id").agg(F.min("location_name").alias("_expected"))
    expected = (
        requests.groupBy("request_id")
        .agg(F.min("location_id").alias("_location_id"))
        .join(names, F.col("_location_id") == names["location_id"], "left")
        .select(F.col("request_id").alias("_request_id"), F.lit(True).alias("_known"), "_expected")
    )
    distinct = payloads.select("payload_id", "request_id", "location").distinct()
    joined = distinct.join(expected, distinct["request_id"] == expected["_request_id"], "left")
    reason = (
        F.when(F.col("request_id").isNull(), F.lit(ORPHAN_NO_REQUEST))
        .when(F.col("_known").isNull(), F.lit(ORPHAN_UNKNOWN_REQUEST))
        .when(
            F.col("location").isNull() | F.col("_expected").isNull() | (F.col("location") != F.col("_expected")),
            F.lit(ORPHAN_LOCATION_MISMATCH),
        )
    )
    return (
        joined.select("payload_id", "request_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )
