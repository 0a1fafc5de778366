"""Declared schemas of the lake's tables, as Spark types."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The five hourly variables of a forecast request, in binding order: position i
# of a payload's series holds variable i.
FORECAST_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "precipitation_probability",
    "weather_code",
)

MEASURES = FORECAST_VARIABLES[:4]


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _struct(
    ("location_id", LongType()),
    ("location_name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("elevation_m", DoubleType()),
    ("timezone", StringType()),
    ("country_code", StringType()),
    ("created_at", TimestampType()),
)

FORECAST_REQUESTS = _struct(
    ("request_id", LongType()),
    ("location_id", LongType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("variables", ArrayType(StringType())),
    ("forecast_hours", IntegerType()),
    ("requested_at", TimestampType()),
)

FORECAST_PAYLOADS = _struct(
    ("payload_id", LongType()),
    ("request_id", LongType()),
    ("location", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("start_epoch", LongType()),
    ("end_epoch", LongType()),
    ("interval_s", LongType()),
    ("series", ArrayType(ArrayType(DoubleType()))),
    ("fetched_at", TimestampType()),
)

PAYLOAD_BODIES = _struct(
    ("body_id", LongType()),
    ("received_at", TimestampType()),
    ("source_uri", StringType()),
    ("body", StringType()),
)

# Parsed body: the packed payload as it appears inside a raw JSON response.
PARSED_BODY = _struct(
    ("body_id", LongType()),
    ("received_at", TimestampType()),
    ("location", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("start_epoch", LongType()),
    ("end_epoch", LongType()),
    ("interval_s", LongType()),
    ("series", ArrayType(ArrayType(DoubleType()))),
)

HOURLY_ROWS = _struct(
    ("payload_id", LongType()),
    ("step", IntegerType()),
    ("location", StringType()),
    ("date", TimestampType()),
    ("temperature_2m", DoubleType()),
    ("relative_humidity_2m", DoubleType()),
    ("precipitation", DoubleType()),
    ("precipitation_probability", DoubleType()),
    ("weather_code", DoubleType()),
)

RAW_WEATHER = _struct(
    ("_ingest_seq", LongType()),
    ("location", StringType()),
    ("date", TimestampType()),
    ("temperature_2m", DoubleType()),
    ("relative_humidity_2m", DoubleType()),
    ("precipitation", DoubleType()),
    ("precipitation_probability", DoubleType()),
    ("weather_code", DoubleType()),
    ("extracted_at", TimestampNTZType()),
)

BRONZE = _struct(
    ("_ingest_seq", LongType()),
    ("date", TimestampType()),
    ("temperature_2m", DoubleType()),
    ("relative_humidity_2m", DoubleType()),
    ("precipitation", DoubleType()),
    ("precipitation_probability", DoubleType()),
    ("weather_code", DoubleType()),
    ("location", StringType()),
    ("extracted_at", TimestampNTZType()),
)

SILVER = _struct(
    ("location", StringType()),
    ("date", TimestampNTZType()),
    ("temperature_2m", FloatType()),
    ("relative_humidity_2m", FloatType()),
    ("precipitation", FloatType()),
    ("precipitation_probability", FloatType()),
    ("weather_code", IntegerType()),
    ("extracted_at", TimestampNTZType()),
)

DIM_LOCATION = _struct(
    ("location_key", LongType()),
    ("location_name", StringType()),
)

DIM_DATE = _struct(
    ("date", TimestampNTZType()),
    ("date_key", IntegerType()),
    ("full_date", DateType()),
    ("day_of_week", IntegerType()),
    ("day_name", StringType()),
    ("month_actual", IntegerType()),
    ("month_name", StringType()),
    ("year_actual", IntegerType()),
    ("quarter_actual", IntegerType()),
)

FACT_HOURLY = _struct(
    ("date_key", IntegerType()),
    ("location_key", LongType()),
    ("timestamp_utc", TimestampNTZType()),
    ("temperature_2m", FloatType()),
    ("relative_humidity_2m", FloatType()),
    ("precipitation", FloatType()),
    ("precipitation_probability", FloatType()),
    ("weather_code", IntegerType()),
)

DAILY_SUMMARY = _struct(
    ("date_key", IntegerType()),
    ("location_key", LongType()),
    ("max_temperature", FloatType()),
    ("min_temperature", FloatType()),
    ("avg_temperature", FloatType()),
    ("total_precipitation", FloatType()),
    ("max_precipitation_probability", FloatType()),
)

GOLD_TABLES = {
    "dim_location": DIM_LOCATION,
    "dim_date": DIM_DATE,
    "fact_weather_hourly": FACT_HOURLY,
    "fact_weather_daily_summary": DAILY_SUMMARY,
}

QUARANTINE = _struct(
    ("payload_id", LongType()),
    ("reason", StringType()),
)

CHECK_RESULT = _struct(
    ("check_name", StringType()),
    ("observed", LongType()),
    ("passed", BooleanType()),
)
