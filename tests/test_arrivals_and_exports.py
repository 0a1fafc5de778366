"""Payloads that arrive late, what each summary row came from, and tables for outside readers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratolake.operators import conform, exports as packing, star
from stratolake.plans import arrivals, exports, medallion
from stratolake.schemas import FORECAST_VARIABLES
from stratolake.sources.lake import Lake
from stratolake.sources.tables import read_table
from tests.oracle import assert_same_rows

VALUES = [*conform.SILVER_KEYS, *FORECAST_VARIABLES]


def rows_of(frame) -> list[str]:
    return sorted(map(str, frame.collect()))


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_late_payloads_leave_the_lake_as_if_they_had_been_in_time(spark, request, lake_dir, folder):
    data_dir = request.getfixturevalue(folder)
    payloads = read_table(spark, data_dir, "forecast_payloads")
    changed = arrivals.late_payload_catch_up(spark, data_dir, lake_base=lake_dir).collect()
    lake, in_time = Lake(spark, lake_dir), Lake(spark, f"{lake_dir}_in_time")
    medallion.refresh_from_payloads(in_time, payloads)
    assert rows_of(medallion.read_silver(lake).select(*VALUES)) == rows_of(medallion.read_silver(in_time).select(*VALUES))
    for table in ("fact_weather_daily_summary", "dim_location", "dim_date", "fact_weather_hourly"):
        assert rows_of(lake.read("gold", table)) == rows_of(in_time.read("gold", table))

    late = F.coalesce(F.hour("fetched_at").between(12, 17), F.lit(False))
    early = Lake(spark, f"{lake_dir}_early")
    medallion.refresh_from_payloads(early, payloads.where(~late))
    by_day = lambda lake: {(r[0], r[1]): str(r[2:]) for r in star.daily_summary_by_name(medallion.read_silver(lake)).collect()}
    before, after = by_day(early), by_day(in_time)
    expected = {(*k, "revised" if k in before else "added", v) for k, v in after.items() if before.get(k) != v}
    assert {(r[0], r[1], r[2], str(r[3:])) for r in changed} == expected and len(changed) == len(expected) > 0

    landed = lake.read(*arrivals.HOURS).count()
    arrivals.load_payloads(lake, payloads.where(late))
    assert lake.read(*arrivals.HOURS).count() == landed
    assert by_day(lake) == after


def test_local_weather_equals_its_sql(spark, odd_dir, small_dir):
    keys = ["area_type", "area", "period_type", "period_start"]
    for data_dir in (odd_dir, small_dir):
        assert_same_rows(exports.local_time_dashboard(spark, data_dir), exports.LOCAL_TIME_DASHBOARD_SQL, data_dir, keys)


def test_unreadable_time_zones_mean_utc(spark):
    zones = spark.createDataFrame([("Europe/Paris",), ("Mars/Base",), ("",), (" ",), (None,), ("+05:30",), ("UTC",)], "zone string")
    found = zones.select("zone", F.convert_timezone(F.lit("UTC"), packing.known_zone(F.col("zone")), F.expr("timestamp_ntz'2024-07-01 00:00:00'")).alias("t"))
    hours = {r.zone: r.t.hour for r in found.collect()}
    assert hours == {"Europe/Paris": 2, "Mars/Base": 0, "": 0, " ": 0, None: 0, "+05:30": 5, "UTC": 0}
