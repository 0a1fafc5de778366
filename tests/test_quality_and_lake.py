"""Quality checks, lake snapshots, guarded reads and partitioned publication."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratolake.operators import quality
from stratolake.plans import checks, medallion
from stratolake.schemas import RAW_WEATHER
from stratolake.sources.lake import Lake
from stratolake.sources.tables import read_table
from tests.oracle import assert_same_rows


def test_quality_report(spark, small_dir, lake_dir):
    assert_same_rows(checks.quality_report(spark, small_dir, lake_base=lake_dir), checks.QUALITY_REPORT_SQL,
                     small_dir, ["check_name"])


def test_layer_count_reconcile(spark, odd_dir):
    assert_same_rows(checks.layer_count_reconcile(spark, odd_dir), checks.LAYER_COUNT_RECONCILE_SQL, odd_dir)


def test_schema_check_finds_renamed_and_retyped_columns(spark, small_dir):
    assert checks.schema_check(spark, small_dir).count() == 0
    raw = read_table(spark, small_dir, "raw_weather")
    changed = raw.withColumnRenamed("location", "Location").withColumn("weather_code", F.col("weather_code").cast("int"))
    issues = {(r.column_name, r.issue) for r in quality.schema_check(spark, {"raw_weather": (changed, RAW_WEATHER)}).collect()}
    assert issues == {("location", "missing"), ("Location", "extra"), ("weather_code", "type")}


def test_bronze_load_sequence_follows_landing_order(spark, small_dir, lake_dir):
    bronze = medallion.bronze_load(spark, small_dir, extracted_at="2026-01-01 00:00:00", lake_base=lake_dir)
    rows = bronze.select("_ingest_seq", "extracted_at").collect()
    assert len({r._ingest_seq for r in rows}) == len(rows)
    assert {str(r.extracted_at) for r in rows} == {"2026-01-01 00:00:00"}
    lake = Lake(spark, lake_dir)
    assert lake.read("quarantine", "payloads").count() > 0
