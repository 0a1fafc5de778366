"""Tables written for readers outside the lake: packed forecasts, and figures for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratolake.operators import exports
from stratolake.plans import medallion
from stratolake.plans.medallion import SILVER_CTE_SQL
from stratolake.sources.tables import read_table

PACKED = ("gold", "forecast_export")
DASHBOARD = ("gold", "local_weather")


def merged_forecast_export(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Write Silver as packed forecasts, one for each unbroken run of hours of a location."""
    lake = medallion._lake(spark, lake_base, "forecast_export")
    lake.write(exports.packed_series(medallion.silver_view(spark, data_dir)), *PACKED)
    return lake.read(*PACKED)


def local_time_dashboard(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Write weather per local day, month and year for locations, countries and all together."""
    lake = medallion._lake(spark, lake_base, "dashboard")
    lake.write(exports.local_weather(medallion.silver_view(spark, data_dir), read_table(spark, data_dir, "locations")), *DASHBOARD)
    return lake.read(*DASHBOARD)


LOCAL_TIME_DASHBOARD_SQL = f"""WITH {SILVER_CTE_SQL},
places AS (
    SELECT location_name, country_code,
           CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone ELSE 'UTC' END AS zone
    FROM locations QUALIFY row_number() OVER (PARTITION BY location_name ORDER BY location_id) = 1),
hours AS (
    SELECT location_name, country_code, CAST(timezone(zone, timezone('UTC', date)) AS DATE) AS day,
           CASE WHEN NOT isnan(temperature_2m) THEN CAST(temperature_2m AS DOUBLE) END AS t, precipitation
    FROM silver JOIN places ON location = location_name WHERE date IS NOT NULL)
SELECT area_type, CASE area_type WHEN 'location' THEN location_name WHEN 'country' THEN country_code END AS area,
       period_type, CAST(date_trunc(period_type, day) AS DATE) AS period_start,
       count(*) AS hours, count(DISTINCT location_name) AS locations,
       avg(t) AS avg_temperature, min(t) AS min_temperature, max(t) AS max_temperature,
       count(*) FILTER (WHERE precipitation > 0 AND NOT isnan(precipitation)) AS rainy_hours
FROM hours, (VALUES ('location'), ('country'), ('all')) a(area_type), (VALUES ('day'), ('month'), ('year')) p(period_type)
GROUP BY ALL"""
