"""Every report compared with the same result stated in SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from stratolake.plans import reports as r
from tests.oracle import assert_same_rows

CASES = [
    (r.monthly_location_summary, r.MONTHLY_LOCATION_SUMMARY_SQL, ["location", "year", "month"]),
    (r.quarterly_precipitation_totals, r.QUARTERLY_PRECIPITATION_TOTALS_SQL, ["location", "year", "quarter"]),
    (r.hourly_climatology, r.HOURLY_CLIMATOLOGY_SQL, ["location", "hour_of_day"]),
    (r.weekday_temperature_profile, r.WEEKDAY_TEMPERATURE_PROFILE_SQL, ["location_name", "day_of_week"]),
    (r.rain_hours_per_day, r.RAIN_HOURS_PER_DAY_SQL, ["location", "day"]),
    (r.weather_code_frequency, r.WEATHER_CODE_FREQUENCY_SQL, ["location", "year", "month", "weather_code"]),
    (r.country_daily_summary, r.COUNTRY_DAILY_SUMMARY_SQL, ["country_code", "date_key"]),
    (r.precip_probability_consistency, r.PRECIP_PROBABILITY_CONSISTENCY_SQL, ["bucket"]),
    (r.daily_temperature_range, r.DAILY_TEMPERATURE_RANGE_SQL, ["date_key", "location_name"]),
    (r.wettest_days_top_k, r.WETTEST_DAYS_TOP_K_SQL, ["location_name", "rank"]),
    (r.hottest_location_per_day, r.HOTTEST_LOCATION_PER_DAY_SQL, ["date_key"]),
    (r.dry_spell_longest, r.DRY_SPELL_LONGEST_SQL, ["location_name"]),
    (r.heat_wave_runs, r.HEAT_WAVE_RUNS_SQL, ["location_name", "start_date_key"]),
    (r.temperature_trend_slope, r.TEMPERATURE_TREND_SLOPE_SQL, ["location_name"]),
    (r.hour_over_hour_change, r.HOUR_OVER_HOUR_CHANGE_SQL, ["location", "date"]),
    (r.rolling_24h_precipitation, r.ROLLING_24H_PRECIPITATION_SQL, ["location", "date"]),
    (r.forward_fill_measures, r.FORWARD_FILL_MEASURES_SQL, ["location", "date"]),
    (r.linear_gap_fill, r.LINEAR_GAP_FILL_SQL, ["location", "date"]),
    (r.hourly_coverage_gaps, r.HOURLY_COVERAGE_GAPS_SQL, ["location", "day"]),
    (r.weather_code_transitions, r.WEATHER_CODE_TRANSITIONS_SQL, ["location", "from_code", "to_code"]),
    (r.temperature_anomaly_zscore, r.TEMPERATURE_ANOMALY_ZSCORE_SQL, ["location", "date"]),
    (r.forecast_revision_count, r.FORECAST_REVISION_COUNT_SQL, ["location", "date"]),
    (r.forecast_revision_spread, r.FORECAST_REVISION_SPREAD_SQL, ["location", "date"]),
    (r.replayed_batch_report, r.REPLAYED_BATCH_REPORT_SQL, ["first_seq"]),
    (r.late_batch_report, r.LATE_BATCH_REPORT_SQL, ["extracted_at"]),
    (r.key_uniqueness_check, r.KEY_UNIQUENESS_CHECK_SQL, ["location", "date"]),
    (r.location_freshness, r.LOCATION_FRESHNESS_SQL, ["location"]),
    (r.location_name_variants, r.LOCATION_NAME_VARIANTS_SQL, ["normalized_name"]),
    (r.unregistered_locations, r.UNREGISTERED_LOCATIONS_SQL, ["location"]),
    (r.forecast_as_of, r.FORECAST_AS_OF_SQL, ["location", "date"]),
    (r.null_nan_profile, r.NULL_NAN_PROFILE_SQL, ["column_name"]),
    (r.value_range_check, r.VALUE_RANGE_CHECK_SQL, ["rule_name"]),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, keys)
