"""A lake that takes payloads in any order of arrival and knows where each hour came from.

Bronze and Silver keep the payload and step of every hour. These decide which
forecast of an hour is the last, so payloads that arrive late take the place
they would have had in time, and nothing that was stored before is numbered anew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.functions.time import utc_clock_time
from stratolake.operators import changes, conform, star
from stratolake.operators.landing import MOST_STEPS
from stratolake.operators.payloads import expand_with_quarantine
from stratolake.plans import medallion
from stratolake.schemas import SILVER
from stratolake.sources.lake import SILVER_TABLE, Lake
from stratolake.sources.tables import read_table

HOURS = ("bronze", "hours_by_payload")
REJECTED = ("quarantine", "payloads")
PAYLOAD = ("fetched_at", "payload_id")
LANDED = (*PAYLOAD, "step")


def _matching(rows: DataFrame, payloads: DataFrame, how: str) -> DataFrame:
    """Rows whose payload is (``left_semi``) or isn't (``left_anti``) among the given ones; null equals null."""
    keys = payloads.select(*[F.col(c).alias(f"_{c}") for c in PAYLOAD]).distinct()
    return rows.join(keys, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAYLOAD], how)


def add_to_bronze(lake: Lake, payloads: DataFrame, extracted_at: datetime | str | None = None) -> None:
    """Append the hours of payloads that the lake doesn't have yet, quarantine malformed ones, and record both counts."""
    for table in (HOURS, REJECTED):
        if lake.exists(*table):
            payloads = _matching(payloads, lake.read(*table), "left_anti")
    hours, rejected = expand_with_quarantine(payloads, ["fetched_at", "request_id"], MOST_STEPS)
    stamped = hours.withColumn("extracted_at", medallion.load_time(extracted_at))
    quarantined = lake.write_counted(rejected, *REJECTED, mode="append")
    medallion.record_load(lake, lake.write_counted(stamped, *HOURS, mode="append"), quarantined)


def load_payloads(lake: Lake, payloads: DataFrame, extracted_at: datetime | str | None = None) -> None:
    """Carry payloads through Bronze, Silver and Gold, whenever they arrive.

    Silver is merged with the hours of these payloads alone. They are taken
    from Bronze, so a load that was stopped after Bronze can be run again.
    """
    add_to_bronze(lake, payloads, extracted_at)
    rows = conform.conform_schema(_matching(lake.read(*HOURS), payloads, "left_semi"))
    if lake.exists(*SILVER_TABLE):
        rows = lake.read(*SILVER_TABLE).unionByName(rows)
    last = conform.keep_last(rows.withColumn("_landed", F.struct(*LANDED)), conform.SILVER_KEYS, "_landed")
    lake.replace(last.select(*SILVER.fieldNames(), "request_id", *LANDED), *SILVER_TABLE)
    medallion.refresh_gold(lake)


def late_payload_catch_up(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Load the payloads fetched in the afternoon (12:00 to 18:00 UTC) after all others.

    Lists the days of locations that they add to the daily summary or revise there.
    """
    lake = medallion._lake(spark, lake_base, "late_payloads")
    payloads = read_table(spark, data_dir, "forecast_payloads")
    late = F.coalesce(F.hour(utc_clock_time(F.col("fetched_at"))).between(12, 17), F.lit(False))
    load_payloads(lake, payloads.where(~late))
    before = star.daily_summary_by_name(medallion.read_silver(lake)).checkpoint()
    load_payloads(lake, payloads.where(late))
    return changes.summary_changes(before, star.daily_summary_by_name(medallion.read_silver(lake)))


def daily_summary_lineage(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Load all payloads, then trace each row of the daily summary to the payloads and requests behind its hours."""
    lake = medallion._lake(spark, lake_base, "lineage")
    load_payloads(lake, read_table(spark, data_dir, "forecast_payloads"))
    return changes.summary_lineage(lake.read(*SILVER_TABLE), read_table(spark, data_dir, "forecast_requests"))
