"""Jobs from forecast calls to Gold: what each call gets, what it lands, and the refresh that follows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.operators.calls import FAILED, call_outcomes
from stratolake.plans import medallion
from stratolake.session import checkpoint_root, configure
from stratolake.sources.fetch import fetch_forecasts, no_wait, replay
from stratolake.sources.lake import Lake
from stratolake.sources.tables import read_table

OUTCOMES = ("bronze", "call_outcomes")
RESPONSES = ("bronze", "forecast_responses")
FAILED_CALLS = ("quarantine", "failed_calls")
RESPONSE_FIELDS = ("start_epoch", "end_epoch", "interval_s", "series")


def forecast_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every call whether it reused a fresh response or asked the service, with how many tries."""
    configure(spark)
    checkpoint_root(spark)
    return call_outcomes(read_table(spark, data_dir, "service_calls"))


def land_responses(lake: Lake, calls: DataFrame, locations: DataFrame) -> DataFrame:
    """Store what every call got, before anything is expanded, and return the stored payloads.

    A call that reuses a response lands it again under its own id and time.
    Calls without a response are stored apart, with the number of tries.
    """
    lake.write(call_outcomes(calls), *OUTCOMES)
    outcomes = lake.read(*OUTCOMES)
    asked = calls.select("call_id", "location_id", "called_at")
    failed = outcomes.where(F.col("outcome") == FAILED).join(asked, "call_id")
    lake.write(failed.select("call_id", "location_id", "called_at", "tries"), *FAILED_CALLS)
    names = locations.groupBy("location_id").agg(F.min("location_name").alias("location"))
    responses = calls.select(F.col("call_id").alias("response_call_id"), *RESPONSE_FIELDS)
    payloads = (
        outcomes.where("response_call_id is not null").join(asked, "call_id").join(names, "location_id", "left")
        .join(responses, "response_call_id")
        .select(F.col("call_id").alias("payload_id"), "response_call_id", "location", *RESPONSE_FIELDS, F.col("called_at").alias("fetched_at"))
    )
    lake.write(payloads, *RESPONSES)
    return lake.read(*RESPONSES)


def refresh_from_calls(
    lake: Lake, calls: DataFrame, locations: DataFrame, extracted_at: datetime | str | None = None
) -> DataFrame:
    """Calls -> stored responses -> Bronze -> Silver -> Gold; returns the published daily summary."""
    return medallion.refresh_from_payloads(lake, land_responses(lake, calls, locations), extracted_at)


def forecast_calls_to_gold(
    spark: SparkSession, data_dir: str, extracted_at: datetime | str | None = None, lake_base: str | None = None
) -> DataFrame:
    """Run the whole flow over the recorded forecast calls and return the daily summary."""
    lake = medallion._lake(spark, lake_base, "calls_to_gold")
    tables = (read_table(spark, data_dir, name) for name in ("service_calls", "locations"))
    return refresh_from_calls(lake, *tables, extracted_at)


def forecast_fetch(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Ask the service for the forecast of every recorded call and land the first answer to each.

    The recorded answers stand in for the service: the same errors come back
    on the same tries, and are retried as those of a live service would be.
    """
    lake = medallion._lake(spark, lake_base, "fetch")
    calls = read_table(spark, data_dir, "service_calls").withColumnRenamed("call_id", "request_id")
    names = read_table(spark, data_dir, "locations").groupBy("location_id").agg(F.min("location_name").alias("location_name"))
    lake.write(fetch_forecasts(calls.join(names, "location_id", "left"), replay, sleep=no_wait), *RESPONSES)
    return lake.read(*RESPONSES)
