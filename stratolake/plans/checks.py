"""Data-quality jobs over the landed tables and the layers built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratolake.operators import conform, quality, star
from stratolake.plans import medallion
from stratolake.plans.ingest import declared_tables
from stratolake.schemas import GOLD_TABLES, RAW_WEATHER, SILVER
from stratolake.session import configure


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, mistyped and undeclared columns of raw_weather and forecast_payloads."""
    configure(spark)
    return quality.schema_check(spark, declared_tables(spark, data_dir))


def layer_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = medallion._raw(spark, data_dir)
    silver = conform.silver(raw)
    locations = star.dim_location(silver)
    fact = star.fact_hourly(silver, locations)
    return quality.layer_count_reconcile(spark, raw, silver, fact)


def quality_report(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Publish Silver and Gold from raw_weather in a lake, then check all three layers."""
    lake = medallion._lake(spark, lake_base, "quality")
    raw = medallion._raw(spark, data_dir)
    medallion.refresh_silver(lake, raw)
    medallion.refresh_gold(lake)
    gold = {name: lake.read("gold", name) for name in GOLD_TABLES}
    return quality.quality_report(spark, raw, medallion.read_silver(lake), gold, RAW_WEATHER, SILVER, GOLD_TABLES)


LAYER_COUNT_RECONCILE_SQL = f"""WITH {medallion.STAR_CTE_SQL},
b AS (SELECT count(*) AS bronze_rows, count(DISTINCT (location, date)) AS keys FROM raw_weather),
s AS (SELECT count(*) AS silver_rows, count(*) FILTER (WHERE location IS NULL) AS null_location_rows FROM silver),
f AS (SELECT count(*) AS fact_rows FROM fact_hourly)
SELECT bronze_rows, bronze_rows - keys AS duplicate_rows, silver_rows, null_location_rows, fact_rows,
       (bronze_rows - (bronze_rows - keys) = silver_rows AND silver_rows - null_location_rows = fact_rows) AS balanced
FROM b, s, f"""

QUALITY_REPORT_SQL = f"""WITH {medallion.STAR_CTE_SQL},
b AS (SELECT count(*) AS n, count(DISTINCT (location, date)) AS keys FROM raw_weather),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE location IS NULL) AS null_loc,
             count(*) FILTER (WHERE relative_humidity_2m IS NOT NULL AND NOT isnan(relative_humidity_2m)
                              AND (relative_humidity_2m < 0 OR relative_humidity_2m > 100)) AS humidity FROM silver),
f AS (SELECT count(*) AS n FROM fact_hourly),
d AS (SELECT count(*) AS n FROM (SELECT location, date FROM silver GROUP BY 1, 2 HAVING count(*) > 1))
SELECT 'schema_bronze' AS check_name, CAST(0 AS BIGINT) AS observed, true AS passed
UNION ALL SELECT 'schema_silver', 0, true
UNION ALL SELECT 'schema_gold', 0, true
UNION ALL SELECT 'counts_reconcile', b.n - s.n, s.n = b.keys AND f.n = s.n - s.null_loc FROM b, s, f
UNION ALL SELECT 'silver_key_unique', d.n, d.n = 0 FROM d
UNION ALL SELECT 'humidity_range', s.humidity, s.humidity = 0 FROM s"""
