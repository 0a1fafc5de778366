"""The medallion flow on small hand-built frames, including edge cases."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from stratolake.operators import conform, star
from stratolake.schemas import RAW_WEATHER
from stratolake.plans import medallion
from stratolake.sources.lake import Lake, LayerMissingError


def _raw(spark, rows):
    stamp = datetime(2026, 7, 10, 9, 0)
    full = [(seq, loc, date, t, h, p, q, c, stamp) for seq, loc, date, t, h, p, q, c in rows]
    return spark.createDataFrame(full, RAW_WEATHER)


def _ts(text):
    return datetime.fromisoformat(text)


@pytest.fixture()
def one_duplicate(spark):
    return _raw(spark, [
        (1, "Jakarta", _ts("2026-07-10 10:00"), 32.5, 60.5, 0.0, 10.0, 2.0),
        (2, "Jakarta", _ts("2026-07-10 11:00"), 33.0, 58.0, 0.0, 20.0, 3.0),
        (3, "Jakarta", _ts("2026-07-10 12:00"), 34.2, 55.2, 2.5, 80.0, 61.0),
        (4, "Jakarta", _ts("2026-07-10 12:00"), 34.2, 55.2, 2.5, 80.0, 61.0),
    ])


def test_layers_on_one_duplicate(spark, one_duplicate, lake_dir):
    lake = Lake(spark, lake_dir)
    medallion.refresh_silver(lake, one_duplicate)
    silver = medallion.read_silver(lake)
    assert silver.count() == 3
    types = dict(silver.dtypes)
    assert types["weather_code"] == "int" and types["temperature_2m"] == "float"
    humidity = [r.relative_humidity_2m for r in silver.collect()]
    assert all(0 <= h <= 100 for h in humidity)
    counts = {r.table_name: r.row_count for r in medallion.refresh_gold(lake).collect()}
    assert counts == {"dim_location": 1, "dim_date": 1, "fact_weather_hourly": 3, "fact_weather_daily_summary": 1}
    day = lake.read("gold", "dim_date").first()
    assert (day.date_key, day.day_of_week, day.day_name, day.month_name, day.quarter_actual) == (
        20260710, 5, "Friday", "July", 3)
    summary = medallion.read_daily_summary(lake).first()
    assert math.isclose(summary.max_temperature, 34.2, rel_tol=1e-6)
    assert math.isclose(summary.min_temperature, 32.5, rel_tol=1e-6)
    assert math.isclose(summary.avg_temperature, 33.23, rel_tol=1e-6)
    assert math.isclose(summary.total_precipitation, 2.5, rel_tol=1e-6)


def test_edge_cases(spark):
    nan = float("nan")
    raw = _raw(spark, [
        (1, "A", _ts("2023-12-31 23:00"), 10.0, 50.0, 1.0, 10.0, 1.0),
        (2, "A", _ts("2023-12-31 23:00"), 20.0, 50.0, None, 20.0, 61.9),
        (3, "A", _ts("2024-01-01 00:00"), 0.125, 101.0, 0.375, 0.0, 0.0),
        (4, "B", _ts("2024-02-29 00:00"), nan, 50.0, 0.0, 5.0, 0.0),
        (5, "B", _ts("2024-02-29 01:00"), 5.0, 50.0, 0.0, None, 0.0),
        (6, None, _ts("2024-03-01 00:00"), 1.0, 50.0, 0.0, 0.0, 0.0),
        (7, "B", None, 2.0, 50.0, 0.0, 0.0, 0.0),
    ])
    silver = conform.silver(raw)
    assert silver.count() == 6
    row2 = silver.where("location = 'A' AND temperature_2m = 20").first()
    assert row2.weather_code == 61 and row2.precipitation is None
    keys = {r.location_name: r.location_key for r in star.dim_location(silver).collect()}
    assert keys == {"A": 1, "B": 2, None: 3}
    assert star.dim_date(silver).count() == 5
    locations = star.dim_location(silver)
    fact = star.fact_hourly(silver, locations)
    assert fact.count() == 5
    got = {(r.date_key, r.location_key): r for r in star.daily_summary(fact).collect()}
    assert sorted(got, key=lambda k: (k[0] is not None, k)) == [(None, 2), (20231231, 1), (20240101, 1), (20240229, 2)]
    assert got[(20231231, 1)].max_temperature == 20 and got[(20231231, 1)].total_precipitation == 0
    assert math.isclose(got[(20240101, 1)].avg_temperature, 0.12, rel_tol=1e-6)
    assert math.isclose(got[(20240101, 1)].total_precipitation, 0.38, rel_tol=1e-6)
    leap = got[(20240229, 2)]
    assert leap.max_temperature == 5 and leap.min_temperature == 5 and math.isnan(leap.avg_temperature)
    assert leap.max_precipitation_probability == 5


def test_nan_weather_code_fails_the_cast(spark):
    raw = _raw(spark, [(1, "A", _ts("2024-01-01 00:00"), 1.0, 1.0, 1.0, 1.0, float("nan"))])
    with pytest.raises(Exception):
        conform.silver(raw).collect()


def test_missing_layers_fail_before_writes(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    with pytest.raises(LayerMissingError, match="Bronze"):
        medallion.refresh_silver(lake)
    with pytest.raises(LayerMissingError, match="Silver"):
        medallion.refresh_gold(lake)
    assert not lake.exists("gold", "dim_location")


def test_keys_survive_repartitioning(spark, small_dir):
    silver = medallion.silver_view(spark, small_dir)
    a = {r.location_name: r.location_key for r in star.dim_location(silver).collect()}
    b = {r.location_name: r.location_key for r in star.dim_location(silver.repartition(3)).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))
