"""The medallion flow: land Bronze, refresh Silver, publish Gold.

Each layer job reads its input layer with a guarded read (a missing layer
fails before anything is written), writes a full snapshot, and downstream
layers read the written table back instead of recomputing it. Table folders
passed in by callers are never deleted or overwritten; only lake paths are.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.functions.time import utc_clock_time
from stratolake.operators import conform, star
from stratolake.operators.landing import MOST_STEPS, ingest_sequence, payload_slots
from stratolake.operators.payloads import expand_with_quarantine
from stratolake.schemas import FORECAST_VARIABLES, GOLD_TABLES, SILVER
from stratolake.session import checkpoint_root, configure, scratch_path
from stratolake.sources.lake import BRONZE_TABLE, SILVER_TABLE, Lake, guarded_read
from stratolake.sources.tables import read_table, table_path

BRONZE_COLUMNS = ("_ingest_seq", "date", *FORECAST_VARIABLES, "location", "extracted_at")
PAYLOAD_ORDER = ["fetched_at", "payload_id"]
LOAD_COUNTS = ("bronze", "load_counts")


@dataclass
class LoadReport:
    """What one Bronze load wrote."""

    path: str
    rows: int
    quarantined: int


def load_time(extracted_at: datetime | str | None):
    """One extraction stamp per load: the given UTC clock time, or the run's current UTC time."""
    if extracted_at is None:
        return utc_clock_time(F.current_timestamp())
    return F.lit(str(extracted_at)).cast("timestamp_ntz")


def bronze_rows(
    payloads: DataFrame,
    order_cols: list[str] | None = None,
    extracted_at: datetime | str | None = None,
    id_col: str = "payload_id",
    carry: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Expanded payload rows in Bronze form, and the quarantined payload rows.

    ``_ingest_seq`` follows ``order_cols`` then the step; malformed payloads
    are quarantined whole and contribute no rows. With ``carry``, those payload
    columns and the payload id and step are kept in front of the Bronze columns.
    """
    order_cols = list(order_cols or PAYLOAD_ORDER)
    source = payloads if id_col == "payload_id" else payloads.withColumnRenamed(id_col, "payload_id")
    order = ["payload_id" if c == id_col else c for c in order_cols]
    slotted = payload_slots(source, order)
    carried = list(carry or [])
    rows, rejected = expand_with_quarantine(slotted, ["_slot", *carried], MOST_STEPS)
    leading = [*carried, "payload_id", "step"] if carry is not None else []
    bronze = rows.select(
        *leading,
        ingest_sequence().alias("_ingest_seq"),
        "date",
        *FORECAST_VARIABLES,
        "location",
        load_time(extracted_at).alias("extracted_at"),
    )
    rejected = rejected.drop("_slot")
    if id_col != "payload_id":
        rejected = rejected.withColumnRenamed("payload_id", id_col)
    return bronze, rejected


def record_load(lake: Lake, rows: int, quarantined: int) -> None:
    """Add the counts of a load to ``bronze/load_counts``."""
    counts = lake.spark.range(1).select(
        load_time(None).alias("loaded_at"),
        F.lit(rows).cast("long").alias("row_count"),
        F.lit(quarantined).cast("long").alias("rejected_payloads"),
    )
    lake.write(counts, *LOAD_COUNTS, mode="append")


def land_bronze(
    lake: Lake,
    payloads: DataFrame,
    extracted_at: datetime | str | None = None,
    order_cols: list[str] | None = None,
    id_col: str = "payload_id",
) -> LoadReport:
    """Bronze load: replace the Bronze snapshot with the expanded payload rows.

    Rejected payloads go to ``quarantine/payloads``. The writes observe how many
    rows were landed and rejected, which adds a row to ``bronze/load_counts``.
    """
    bronze, rejected = bronze_rows(payloads, order_cols, extracted_at, id_col)
    quarantined = lake.write_counted(rejected, "quarantine", "payloads")
    rows = lake.write_counted(bronze, *BRONZE_TABLE)
    record_load(lake, rows, quarantined)
    return LoadReport(lake.path(*BRONZE_TABLE), rows, quarantined)


def refresh_silver(lake: Lake, bronze: DataFrame | None = None) -> str:
    """Silver refresh: conform and keep-last over Bronze, replacing the Silver snapshot.

    The winner's ``_ingest_seq`` is stored alongside the Silver columns so
    incremental merges can compare later landings; :func:`read_silver`
    returns the Silver columns only.
    """
    source = bronze if bronze is not None else lake.read(*BRONZE_TABLE)
    return lake.write(conform.silver(source, keep_sequence=True, by_day=True), *SILVER_TABLE)


def read_silver(lake: Lake) -> DataFrame:
    return lake.read(*SILVER_TABLE).select(*SILVER.fieldNames())


def refresh_gold(lake: Lake) -> DataFrame:
    """Gold refresh: write the four star-schema tables from one Silver snapshot.

    The location dimension is written first and read back, so fact keys refer
    to the dimension of this run. Returns (table_name, row_count) read back
    from each written table.
    """
    silver = read_silver(lake)
    spark = lake.spark
    lake.write(star.dim_location(silver), "gold", "dim_location")
    locations = lake.read("gold", "dim_location")
    lake.write(star.dim_date(silver), "gold", "dim_date")
    lake.write(star.fact_hourly(silver, locations), "gold", "fact_weather_hourly")
    hourly = lake.read("gold", "fact_weather_hourly")
    summary = star.sort_daily_summary(star.daily_summary(hourly))
    lake.write(summary, "gold", "fact_weather_daily_summary")
    counts = [(name, lake.read("gold", name).count()) for name in GOLD_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_daily_summary(lake: Lake) -> DataFrame:
    return lake.read("gold", "fact_weather_daily_summary", GOLD_TABLES["fact_weather_daily_summary"])


def read_named_summary(lake: Lake) -> DataFrame:
    """The published daily summary with location names in place of their keys."""
    names = lake.read("gold", "dim_location")
    return read_daily_summary(lake).join(names, "location_key").drop("location_key")


def refresh_from_payloads(
    lake: Lake, payloads: DataFrame, extracted_at: datetime | str | None = None
) -> DataFrame:
    """The whole flow from landed payloads; returns the published daily summary."""
    land_bronze(lake, payloads, extracted_at)
    refresh_silver(lake)
    refresh_gold(lake)
    return read_daily_summary(lake)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables. Layer jobs write to a fresh lake under
# the session's shared checkpoint folder unless a lake base is given.


def _lake(spark: SparkSession, base: str | None, purpose: str) -> Lake:
    configure(spark)
    checkpoint_root(spark)  # merges checkpoint what they rewrite
    return Lake(spark, base or scratch_path(spark, purpose))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "raw_weather")


def silver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over the landed Bronze table, as a lazy plan."""
    return conform.silver(_raw(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows cast to Silver types in place."""
    return conform.conform_schema(_raw(spark, data_dir))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-landed raw row per (location, date), uncast."""
    return conform.dedup_keep_last(_raw(spark, data_dir))


def bronze_load(
    spark: SparkSession,
    data_dir: str,
    extracted_at: datetime | str | None = None,
    lake_base: str | None = None,
) -> DataFrame:
    """Land the forecast payloads as a Bronze snapshot and return the landed rows."""
    lake = _lake(spark, lake_base, "bronze_load")
    land_bronze(lake, read_table(spark, data_dir, "forecast_payloads"), extracted_at)
    return lake.read(*BRONZE_TABLE)


def silver_refresh(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Refresh Silver from the landed Bronze table and return the written snapshot."""
    lake = _lake(spark, lake_base, "silver_refresh")
    refresh_silver(lake, guarded_read(spark, "bronze", table_path(data_dir, "raw_weather")))
    return read_silver(lake)


def _published(lake: Lake, frame: DataFrame, name: str) -> DataFrame:
    """The frame, written as a Gold table and read back."""
    lake.write(frame, "gold", name)
    return lake.read("gold", name)


def dim_location_build(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Publish the location dimension. Silver keeps every location of Bronze, so Bronze is enough."""
    rows = conform.conform_schema(_raw(spark, data_dir))
    return _published(_lake(spark, lake_base, "dim_location"), star.dim_location(rows), "dim_location")


def dim_date_build(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Publish the date dimension. Silver keeps every hour of Bronze, so Bronze is enough."""
    rows = conform.conform_schema(_raw(spark, data_dir))
    return _published(_lake(spark, lake_base, "dim_date"), star.dim_date(rows), "dim_date")


def _fact_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_view(spark, data_dir)
    return star.fact_hourly(silver, star.dim_location(silver))


def fact_hourly_build(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Publish the hourly fact over Silver and its location dimension."""
    return _published(_lake(spark, lake_base, "fact_hourly"), _fact_hourly(spark, data_dir), "fact_weather_hourly")


def fact_daily_summary(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Publish the daily summary over the hourly fact; returned in publication order."""
    summary = star.sort_daily_summary(star.daily_summary(_fact_hourly(spark, data_dir)))
    lake = _lake(spark, lake_base, "fact_daily_summary")
    return star.sort_daily_summary(_published(lake, summary, "fact_weather_daily_summary"))


def gold_refresh(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Write Silver from the landed Bronze table, publish Gold, and report row counts."""
    lake = _lake(spark, lake_base, "gold_refresh")
    refresh_silver(lake, _raw(spark, data_dir))
    return refresh_gold(lake)


def end_to_end_refresh(
    spark: SparkSession,
    data_dir: str,
    extracted_at: datetime | str | None = None,
    lake_base: str | None = None,
) -> DataFrame:
    """Run payloads -> Bronze -> Silver -> Gold and return the daily summary."""
    lake = _lake(spark, lake_base, "end_to_end")
    return refresh_from_payloads(lake, read_table(spark, data_dir, "forecast_payloads"), extracted_at)


# ---------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the landed tables (registered as
# views under their table names); tests compare the jobs with them.

CONFORMED_CTE_SQL = """conformed AS (
    SELECT _ingest_seq,
           CAST(location AS VARCHAR) AS location,
           timezone('UTC', date) AS date,
           CAST(temperature_2m AS FLOAT) AS temperature_2m,
           CAST(relative_humidity_2m AS FLOAT) AS relative_humidity_2m,
           CAST(precipitation AS FLOAT) AS precipitation,
           CAST(precipitation_probability AS FLOAT) AS precipitation_probability,
           CAST(trunc(weather_code) AS INTEGER) AS weather_code,
           extracted_at
    FROM raw_weather)"""

SILVER_CTE_SQL = CONFORMED_CTE_SQL + """,
silver AS (
    SELECT location, date, temperature_2m, relative_humidity_2m, precipitation,
           precipitation_probability, weather_code, extracted_at
    FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingest_seq DESC) AS rn
          FROM conformed)
    WHERE rn = 1)"""

STAR_CTE_SQL = SILVER_CTE_SQL + """,
dim_location AS (
    SELECT CAST(row_number() OVER (ORDER BY location_name ASC NULLS LAST) AS BIGINT) AS location_key,
           location_name
    FROM (SELECT DISTINCT location AS location_name FROM silver)),
fact_hourly AS (
    SELECT CAST(year(s.date) * 10000 + month(s.date) * 100 + day(s.date) AS INTEGER) AS date_key,
           d.location_key, s.date AS timestamp_utc, s.temperature_2m, s.relative_humidity_2m,
           s.precipitation, s.precipitation_probability, s.weather_code
    FROM silver s JOIN dim_location d ON s.location = d.location_name),
daily_summary AS (
    SELECT date_key, location_key,
           CAST(coalesce(max(CASE WHEN NOT isnan(temperature_2m) THEN temperature_2m END),
                         max(temperature_2m)) AS FLOAT) AS max_temperature,
           CAST(min(temperature_2m) AS FLOAT) AS min_temperature,
           CAST(round_even(avg(CAST(temperature_2m AS DOUBLE)), 2) AS FLOAT) AS avg_temperature,
           CAST(round_even(coalesce(sum(CAST(precipitation AS DOUBLE)), 0), 2) AS FLOAT) AS total_precipitation,
           CAST(coalesce(max(CASE WHEN NOT isnan(precipitation_probability) THEN precipitation_probability END),
                         max(precipitation_probability)) AS FLOAT) AS max_precipitation_probability
    FROM fact_hourly
    GROUP BY date_key, location_key)"""

CONFORM_SCHEMA_SQL = f"WITH {CONFORMED_CTE_SQL} SELECT * FROM conformed"

DEDUP_KEEP_LAST_SQL = """SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY _ingest_seq DESC) AS rn
    FROM raw_weather) WHERE rn = 1"""

SILVER_SQL = f"WITH {SILVER_CTE_SQL} SELECT * FROM silver"

DIM_LOCATION_SQL = f"WITH {STAR_CTE_SQL} SELECT * FROM dim_location"

DIM_DATE_SQL = f"""WITH {SILVER_CTE_SQL},
days AS (
    SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, min(date) AS date
    FROM silver GROUP BY 1)
SELECT date, date_key, CAST(date AS DATE) AS full_date,
       CAST(isodow(date) AS INTEGER) AS day_of_week, dayname(date) AS day_name,
       CAST(month(date) AS INTEGER) AS month_actual, monthname(date) AS month_name,
       CAST(year(date) AS INTEGER) AS year_actual, CAST(quarter(date) AS INTEGER) AS quarter_actual
FROM days"""

FACT_HOURLY_SQL = f"WITH {STAR_CTE_SQL} SELECT * FROM fact_hourly"

FACT_DAILY_SUMMARY_SQL = f"WITH {STAR_CTE_SQL} SELECT * FROM daily_summary"

GOLD_ROW_COUNTS_SQL = f"""WITH {STAR_CTE_SQL}
SELECT 'dim_location' AS table_name, count(*) AS row_count FROM dim_location
UNION ALL SELECT 'dim_date', count(DISTINCT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER))
    + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) FROM silver
UNION ALL SELECT 'fact_weather_hourly', count(*) FROM fact_hourly
UNION ALL SELECT 'fact_weather_daily_summary', count(*) FROM daily_summary"""
