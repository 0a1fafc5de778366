"""Physical plans stay on the JVM, prune columns and push filters into the scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratolake.operators import conform, star
from stratolake.plans import medallion, reports
from stratolake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.monthly_location_summary,
        reports.hour_over_hour_change,
        reports.linear_gap_fill,
        reports.forecast_revision_spread,
        reports.country_daily_summary,
        reports.diurnal_cycle_fit,
        medallion.silver_view,
    ],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_monthly_summary_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.monthly_location_summary(spark, small_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(scan)
    assert "relative_humidity_2m" not in text and "precipitation_probability" not in text


def test_range_filter_reaches_the_scan(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_weather")
    bounded = raw.where((F.col("date") >= F.lit("2024-03-01T00:00:00Z").cast("timestamp")))
    plan = _plan(star.daily_summary_by_name(conform.silver(bounded)))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan


def test_keep_last_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(medallion.silver_view(spark, small_dir))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits) and any("Final" in line for line in limits)
