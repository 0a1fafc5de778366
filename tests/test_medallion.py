"""Silver and Gold jobs compared with the same results stated in SQL."""

from __future__ import annotations

import pytest

from stratolake.plans import medallion as m
from stratolake.plans import reports
from stratolake.sources.lake import Lake, LayerMissingError
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_silver_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(m.silver_view(spark, data_dir), m.SILVER_SQL, data_dir, ["location", "date"])


def test_conform_schema_keeps_rows_and_order(spark, small_dir):
    df = m.conform_schema(spark, small_dir)
    assert df.columns[0] == "_ingest_seq" and df.columns[-1] == "extracted_at"
    assert_same_rows(df, m.CONFORM_SCHEMA_SQL, small_dir, ["_ingest_seq"])


def test_dedup_keep_last(spark, odd_dir):
    assert_same_rows(m.dedup_keep_last(spark, odd_dir), m.DEDUP_KEEP_LAST_SQL, odd_dir, ["location", "date"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_dimensions_and_facts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(m.dim_location_build(spark, data_dir), m.DIM_LOCATION_SQL, data_dir, ["location_name"])
    assert_same_rows(m.dim_date_build(spark, data_dir), m.DIM_DATE_SQL, data_dir, ["date_key"])
    assert_same_rows(m.fact_hourly_build(spark, data_dir), m.FACT_HOURLY_SQL, data_dir, ["location_key", "timestamp_utc"])
    assert_same_rows(m.fact_daily_summary(spark, data_dir), m.FACT_DAILY_SUMMARY_SQL, data_dir, ["date_key", "location_key"])


def test_gold_refresh_reports_counts(spark, small_dir, lake_dir):
    counts = m.gold_refresh(spark, small_dir, lake_base=lake_dir)
    assert_same_rows(counts, m.GOLD_ROW_COUNTS_SQL, small_dir, ["table_name"])
    again = {r.table_name: r.row_count for r in m.gold_refresh(spark, small_dir, lake_base=lake_dir).collect()}
    assert again == {r.table_name: r.row_count for r in counts.collect()}


def test_summary_written_in_order(spark, small_dir, lake_dir):
    m.gold_refresh(spark, small_dir, lake_base=lake_dir)
    lake = m.Lake(spark, lake_dir)
    keys = [(r.date_key, r.location_key) for r in m.read_daily_summary(lake).select("date_key", "location_key").collect()]
    as_sortable = [((k is not None, k or 0), loc) for k, loc in keys]
    assert as_sortable == sorted(as_sortable)


def test_dimensions_and_facts_are_published(spark, small_dir, lake_dir):
    lake = Lake(spark, lake_dir)
    jobs = {
        "dim_location": m.dim_location_build,
        "dim_date": m.dim_date_build,
        "fact_weather_hourly": m.fact_hourly_build,
        "fact_weather_daily_summary": m.fact_daily_summary,
    }
    for name, job in jobs.items():
        assert job(spark, small_dir, lake_base=lake_dir).count() == lake.read("gold", name).count() > 0


def test_loads_are_counted_and_a_missing_input_names_its_layer(spark, small_dir, lake_dir, tmp_path):
    rows = m.bronze_load(spark, small_dir, lake_base=lake_dir).count()
    assert [r.row_count for r in Lake(spark, lake_dir).read(*m.LOAD_COUNTS).collect()] == [rows]
    with pytest.raises(LayerMissingError, match="Bronze"):
        m.silver_refresh(spark, str(tmp_path), lake_base=lake_dir)


def test_rows_of_unregistered_locations_are_quarantined(spark, small_dir, lake_dir):
    unknown = reports.unregistered_locations(spark, small_dir, lake_base=lake_dir)
    quarantined = Lake(spark, lake_dir).read("quarantine", "unregistered_rows").count()
    assert sum(r.row_count for r in unknown.collect()) == quarantined > 0
