"""Versions, repairs and merges of forecast hours against SQL, and the laws they keep."""

from __future__ import annotations

import pytest

from stratolake.operators import conform
from stratolake.plans import reports
from stratolake.schemas import FORECAST_VARIABLES
from stratolake.sources.lake import Lake
from tests.oracle import assert_same_rows

VALUES = [*conform.SILVER_KEYS, *FORECAST_VARIABLES]


@pytest.mark.parametrize(
    "job, sql, keys",
    [
        (reports.forecast_bias_correction, reports.FORECAST_BIAS_CORRECTION_SQL, ["location", "date", "extracted_at"]),
        (reports.forecast_error_by_lead, reports.FORECAST_ERROR_BY_LEAD_SQL, ["location", "lead_days"]),
    ],
)
def test_jobs_equal_their_sql(spark, odd_dir, small_dir, job, sql, keys):
    for data_dir in (odd_dir, small_dir):
        assert_same_rows(job(spark, data_dir), sql, data_dir, keys)


def same(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
