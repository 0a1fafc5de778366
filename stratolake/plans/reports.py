"""Reports over the landed tables: climate summaries, series, revisions, profiles and models.

Each job takes a Spark session and the folder of landed tables, builds Silver
(or the daily summary) as a lazy plan where it needs one, and returns the
report. The SQL constants state the same results for DuckDB over the landed
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratolake.operators import climate, conform, lateness, models, revisions, series, star
from stratolake.plans.medallion import SILVER_CTE_SQL, _lake, _raw, silver_view
from stratolake.session import checkpoint_root
from stratolake.sources.tables import read_table

# Cutoff used by the as-of reconstruction when none is given: a UTC clock time
# inside the landed period.
DEFAULT_CUTOFF = "2025-01-01 00:00:00"


def _summary_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.daily_summary_by_name(silver_view(spark, data_dir))


def monthly_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.monthly_location_summary(silver_view(spark, data_dir))


def weekday_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.weekday_temperature_profile(silver_view(spark, data_dir))


def quarterly_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.quarterly_precipitation_totals(silver_view(spark, data_dir))


def hourly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.hourly_climatology(silver_view(spark, data_dir))


def rain_hours_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.rain_hours_per_day(silver_view(spark, data_dir))


def weather_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.weather_code_frequency(silver_view(spark, data_dir))


def country_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.country_daily_summary(silver_view(spark, data_dir), read_table(spark, data_dir, "locations"))


def precip_probability_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.precip_probability_consistency(silver_view(spark, data_dir))


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.daily_temperature_range(_summary_by_name(spark, data_dir))


def wettest_days_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.wettest_days(_summary_by_name(spark, data_dir))


def hottest_location_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.hottest_location_per_day(_summary_by_name(spark, data_dir))


def dry_spell_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.dry_spell_longest(_summary_by_name(spark, data_dir))


def heat_wave_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.heat_wave_runs(_summary_by_name(spark, data_dir))


def temperature_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.temperature_trend_slope(_summary_by_name(spark, data_dir))


def hour_over_hour_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hour_over_hour_change(silver_view(spark, data_dir))


def rolling_24h_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_24h_precipitation(silver_view(spark, data_dir))


def forward_fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.forward_fill_measures(conform.silver(_raw(spark, data_dir), by_day=True))


def linear_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.linear_gap_fill(silver_view(spark, data_dir))


def hourly_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_coverage_gaps(silver_view(spark, data_dir))


def weather_code_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.weather_code_transitions(silver_view(spark, data_dir))


def temperature_anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.temperature_anomaly_zscore(silver_view(spark, data_dir))


def diurnal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.diurnal_cycle_fit(silver_view(spark, data_dir))


def approx_distinct_locations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.approx_distinct_locations_daily(_raw(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.approx_temperature_quantiles(silver_view(spark, data_dir))


def rain_occurrence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the rain classifier and return its train and held-out evaluation."""
    checkpoint_root(spark)
    return models.rain_occurrence_model(silver_view(spark, data_dir))[1]


def location_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return models.location_climate_clusters(silver_view(spark, data_dir))


def forecast_revision_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.forecast_revision_count(_raw(spark, data_dir))


def forecast_revision_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.forecast_revision_spread(_raw(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.forecast_error_by_lead(_raw(spark, data_dir))


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.forecast_bias_correction(_raw(spark, data_dir))


def replayed_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.replayed_batch_report(_raw(spark, data_dir))


def late_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.late_batch_report(_raw(spark, data_dir))


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.key_uniqueness_check(_raw(spark, data_dir))


def location_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.location_freshness(_raw(spark, data_dir))


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.location_name_variants(_raw(spark, data_dir))


def unregistered_locations(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    """Location texts that no registered name equals; their rows go to ``quarantine/unregistered_rows``."""
    raw, locations = _raw(spark, data_dir), read_table(spark, data_dir, "locations")
    lake = _lake(spark, lake_base, "unregistered")
    lake.write(revisions.unregistered_rows(raw, locations), "quarantine", "unregistered_rows")
    return revisions.unregistered_locations(lake.read("quarantine", "unregistered_rows"), locations)


def forecast_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return revisions.forecast_as_of(_raw(spark, data_dir), cutoff)


def null_nan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.null_nan_profile(_raw(spark, data_dir))


def value_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.value_range_check(_raw(spark, data_dir))


# ---------------------------------------------------------------------------
# The same reports stated in DuckDB SQL.

_LOCATED = "location IS NOT NULL AND date IS NOT NULL"
_FIN = "(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END)"


def _fin(column: str) -> str:
    return _FIN.format(c=column)


_RAINY = "(precipitation > 0 AND NOT isnan(precipitation))"

SUMMARY_BY_NAME_CTE_SQL = SILVER_CTE_SQL + f""",
summary AS (
    SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key,
           location AS location_name,
           CAST(coalesce(max({_fin('temperature_2m')}), max(temperature_2m)) AS FLOAT) AS max_temperature,
           CAST(min(temperature_2m) AS FLOAT) AS min_temperature,
           CAST(round_even(avg(CAST(temperature_2m AS DOUBLE)), 2) AS FLOAT) AS avg_temperature,
           CAST(round_even(coalesce(sum(CAST(precipitation AS DOUBLE)), 0), 2) AS FLOAT) AS total_precipitation,
           CAST(coalesce(max({_fin('precipitation_probability')}), max(precipitation_probability)) AS FLOAT)
               AS max_precipitation_probability
    FROM silver WHERE location IS NOT NULL
    GROUP BY 1, 2)"""

MONTHLY_LOCATION_SUMMARY_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT location, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS hours, avg({_fin('temperature_2m')}) AS avg_temperature,
       max({_fin('temperature_2m')}) AS max_temperature, min({_fin('temperature_2m')}) AS min_temperature,
       coalesce(sum({_fin('precipitation')}), 0) AS total_precipitation,
       count(*) FILTER (WHERE {_RAINY}) AS rainy_hours
FROM silver WHERE {_LOCATED} GROUP BY 1, 2, 3"""

QUARTERLY_PRECIPITATION_TOTALS_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT location, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       coalesce(sum({_fin('precipitation')}), 0) AS total_precipitation,
       count(*) FILTER (WHERE {_RAINY}) AS rainy_hours,
       max({_fin('precipitation')}) AS max_hourly_precipitation, count(*) AS hours
FROM silver WHERE {_LOCATED} GROUP BY 1, 2, 3"""

HOURLY_CLIMATOLOGY_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT location, CAST(hour(date) AS INTEGER) AS hour_of_day, count(*) AS hours,
       avg({_fin('temperature_2m')}) AS avg_temperature, avg({_fin('relative_humidity_2m')}) AS avg_humidity
FROM silver WHERE {_LOCATED} GROUP BY 1, 2"""

WEEKDAY_TEMPERATURE_PROFILE_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT location AS location_name, CAST(isodow(date) AS INTEGER) AS day_of_week, dayname(date) AS day_name,
       count(*) AS hours, avg({_fin('temperature_2m')}) AS avg_temperature
FROM silver WHERE {_LOCATED} GROUP BY 1, 2, 3"""

RAIN_HOURS_PER_DAY_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT location, CAST(date AS DATE) AS day,
       count(*) FILTER (WHERE {_RAINY}) AS rain_hours,
       count(*) FILTER (WHERE precipitation = 0) AS dry_hours,
       count(*) FILTER (WHERE precipitation IS NULL OR isnan(precipitation)) AS unknown_hours
FROM silver WHERE {_LOCATED} GROUP BY 1, 2"""

WEATHER_CODE_FREQUENCY_SQL = f"""WITH {SILVER_CTE_SQL},
counts AS (
    SELECT location, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           weather_code, count(*) AS hours
    FROM silver WHERE {_LOCATED} GROUP BY 1, 2, 3, 4)
SELECT *, hours / sum(hours) OVER (PARTITION BY location, year, month) AS share FROM counts"""

COUNTRY_DAILY_SUMMARY_SQL = f"""WITH {SILVER_CTE_SQL},
names AS (SELECT location_name, arg_min(country_code, location_id) AS country_code
          FROM locations GROUP BY location_name)
SELECT n.country_code, CAST(year(s.date) * 10000 + month(s.date) * 100 + day(s.date) AS INTEGER) AS date_key,
       count(DISTINCT s.location) AS locations, count(*) AS hours,
       avg({_fin('s.temperature_2m')}) AS avg_temperature, max({_fin('s.temperature_2m')}) AS max_temperature,
       coalesce(sum({_fin('s.precipitation')}), 0) AS total_precipitation
FROM silver s JOIN names n ON s.location = n.location_name
WHERE s.date IS NOT NULL GROUP BY 1, 2"""

PRECIP_PROBABILITY_CONSISTENCY_SQL = f"""WITH {SILVER_CTE_SQL},
rows AS (SELECT * FROM silver
         WHERE precipitation IS NOT NULL AND NOT isnan(precipitation)
           AND precipitation_probability IS NOT NULL AND NOT isnan(precipitation_probability)
           AND precipitation_probability BETWEEN 0 AND 100),
buckets AS (
    SELECT CAST(least(floor(CAST(precipitation_probability AS DOUBLE) / 10), 9) AS INTEGER) AS bucket,
           count(*) AS hours, avg(CAST(precipitation_probability AS DOUBLE)) / 100 AS mean_probability,
           avg(CASE WHEN precipitation > 0 THEN 1.0 ELSE 0.0 END) AS wet_share
    FROM rows GROUP BY 1)
SELECT *, wet_share - mean_probability AS gap FROM buckets"""

DAILY_TEMPERATURE_RANGE_SQL = f"""WITH {SUMMARY_BY_NAME_CTE_SQL}
SELECT date_key, location_name,
       CAST(max_temperature AS DOUBLE) - CAST(min_temperature AS DOUBLE) AS temperature_range
FROM summary WHERE date_key IS NOT NULL"""

WETTEST_DAYS_TOP_K_SQL = f"""WITH {SUMMARY_BY_NAME_CTE_SQL},
ranked AS (
    SELECT location_name, CAST(row_number() OVER (PARTITION BY location_name
               ORDER BY total_precipitation DESC, date_key ASC) AS INTEGER) AS rank,
           date_key, total_precipitation
    FROM summary
    WHERE date_key IS NOT NULL AND total_precipitation IS NOT NULL AND NOT isnan(total_precipitation))
SELECT * FROM ranked WHERE rank <= 3"""

HOTTEST_LOCATION_PER_DAY_SQL = f"""WITH {SUMMARY_BY_NAME_CTE_SQL},
days AS (SELECT * FROM summary
         WHERE date_key IS NOT NULL AND max_temperature IS NOT NULL AND NOT isnan(max_temperature)),
ranked AS (
    SELECT date_key, location_name, max_temperature,
           row_number() OVER (PARTITION BY date_key ORDER BY max_temperature DESC, location_name ASC) AS rn,
           count(*) OVER (PARTITION BY date_key) AS locations_compared
    FROM days)
SELECT date_key, location_name, max_temperature, locations_compared FROM ranked WHERE rn = 1"""

DRY_SPELL_LONGEST_SQL = f"""WITH {SUMMARY_BY_NAME_CTE_SQL},
days AS (SELECT * FROM summary WHERE date_key IS NOT NULL),
dry AS (
    SELECT location_name, date_key,
           CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) - DATE '1970-01-01'
             - row_number() OVER (PARTITION BY location_name ORDER BY date_key) AS grp
    FROM days WHERE total_precipitation = 0),
runs AS (SELECT location_name, grp, count(*) AS len, min(date_key) AS start FROM dry GROUP BY 1, 2),
best AS (
    SELECT location_name, max(len) AS longest, arg_min(start, (-len, start)) AS start_key, sum(len) AS total
    FROM runs GROUP BY 1)
SELECT n.location_name, CAST(coalesce(b.longest, 0) AS INTEGER) AS longest_dry_days,
       CAST(b.start_key AS INTEGER) AS start_date_key, CAST(coalesce(b.total, 0) AS BIGINT) AS dry_days_total
FROM (SELECT DISTINCT location_name FROM days) n LEFT JOIN best b USING (location_name)"""

HEAT_WAVE_RUNS_SQL = f"""WITH {SUMMARY_BY_NAME_CTE_SQL},
days AS (SELECT * FROM summary
         WHERE date_key IS NOT NULL AND max_temperature IS NOT NULL AND NOT isnan(max_temperature)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY max_temperature) AS rk,
           count(*) OVER (PARTITION BY location_name) AS n
    FROM days),
thresholds AS (
    SELECT location_name, min(max_temperature) AS threshold FROM ranked
    WHERE rk >= floor((n * 9 + 9) / 10) GROUP BY 1),
hot AS (
    SELECT d.location_name, d.date_key, d.max_temperature, t.threshold,
           CAST(strptime(CAST(d.date_key AS VARCHAR), '%Y%m%d') AS DATE) - DATE '1970-01-01'
             - row_number() OVER (PARTITION BY d.location_name ORDER BY d.date_key) AS grp
    FROM days d JOIN thresholds t USING (location_name)
    WHERE d.max_temperature > t.threshold)
SELECT location_name, min(date_key) AS start_date_key, max(date_key) AS end_date_key,
       CAST(count(*) AS INTEGER) AS days, max(max_temperature) AS peak_temperature, min(threshold) AS threshold
FROM hot GROUP BY location_name, grp HAVING count(*) >= 3"""

TEMPERATURE_TREND_SLOPE_SQL = f"""WITH {SUMMARY_BY_NAME_CTE_SQL},
days AS (
    SELECT location_name,
           CAST(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) - DATE '1970-01-01' AS DOUBLE) AS x,
           CAST(avg_temperature AS DOUBLE) AS y
    FROM summary WHERE date_key IS NOT NULL AND avg_temperature IS NOT NULL AND NOT isnan(avg_temperature))
SELECT location_name, count(*) AS n_days,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) * 365.25 END AS slope_per_year,
       avg(y) AS mean_temperature
FROM days GROUP BY 1"""

HOUR_OVER_HOUR_CHANGE_SQL = f"""WITH {SILVER_CTE_SQL},
rows AS (
    SELECT location, date, temperature_2m,
           lag(date) OVER (PARTITION BY location ORDER BY date) AS prev_date,
           lag(temperature_2m) OVER (PARTITION BY location ORDER BY date) AS prev_temp
    FROM silver WHERE {_LOCATED})
SELECT location, date, prev_date,
       CASE WHEN date - prev_date = INTERVAL 1 HOUR
            THEN CAST(temperature_2m AS DOUBLE) - CAST(prev_temp AS DOUBLE) END AS temperature_change
FROM rows"""

ROLLING_24H_PRECIPITATION_SQL = f"""WITH {SILVER_CTE_SQL}
SELECT location, date,
       coalesce(sum({_fin('precipitation')}) OVER w, 0) AS precip_24h,
       count({_fin('precipitation')}) OVER w AS hours_in_window
FROM silver WHERE {_LOCATED}
WINDOW w AS (PARTITION BY location ORDER BY date
             RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)"""

_GRID_CTE = f"""rows AS (
    SELECT location, date, {_fin('temperature_2m')} AS v FROM silver
    WHERE {_LOCATED} AND date = date_trunc('hour', date)),
bounds AS (SELECT location, min(date) AS lo, max(date) AS hi FROM rows GROUP BY 1),
grid AS (
    SELECT b.location, g.date, r.v
    FROM bounds b, LATERAL (SELECT unnest(range(b.lo, b.hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS date) g
    LEFT JOIN rows r ON r.location = b.location AND r.date = g.date)"""

FORWARD_FILL_MEASURES_SQL = f"""WITH {SILVER_CTE_SQL}, {_GRID_CTE}
SELECT location, date,
       last_value(v IGNORE NULLS) OVER (PARTITION BY location ORDER BY date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_2m,
       v IS NULL AS filled
FROM grid"""

LINEAR_GAP_FILL_SQL = f"""WITH {SILVER_CTE_SQL}, {_GRID_CTE},
marked AS (
    SELECT location, date, v,
           last_value(CASE WHEN v IS NOT NULL THEN date END IGNORE NULLS) OVER before AS t0,
           last_value(v IGNORE NULLS) OVER before AS v0,
           first_value(CASE WHEN v IS NOT NULL THEN date END IGNORE NULLS) OVER after AS t1,
           first_value(v IGNORE NULLS) OVER after AS v1
    FROM grid
    WINDOW before AS (PARTITION BY location ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           after AS (PARTITION BY location ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT location, date,
       CASE WHEN v IS NOT NULL THEN v
            WHEN t0 IS NOT NULL AND t1 IS NOT NULL
            THEN v0 + (v1 - v0) * epoch(date - t0) / epoch(t1 - t0) END AS temperature_2m,
       v IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL AS interpolated
FROM marked"""

HOURLY_COVERAGE_GAPS_SQL = f"""WITH {SILVER_CTE_SQL},
days AS (
    SELECT location, CAST(date AS DATE) AS day, list(DISTINCT hour(date)) AS hours
    FROM silver WHERE {_LOCATED} AND date = date_trunc('hour', date) GROUP BY 1, 2)
SELECT location, day, CAST(len(hours) AS INTEGER) AS hours_present,
       CAST(24 - len(hours) AS INTEGER) AS missing_hours,
       CAST(list_min(list_filter(range(24), lambda h: NOT list_contains(hours, h))) AS INTEGER) AS first_missing_hour
FROM days WHERE len(hours) < 24"""

WEATHER_CODE_TRANSITIONS_SQL = f"""WITH {SILVER_CTE_SQL},
pairs AS (
    SELECT location, weather_code AS from_code,
           lead(weather_code) OVER (PARTITION BY location ORDER BY date) AS to_code,
           lead(date) OVER (PARTITION BY location ORDER BY date) - date AS gap
    FROM silver WHERE {_LOCATED}),
counts AS (
    SELECT location, from_code, to_code, count(*) AS transitions FROM pairs
    WHERE gap = INTERVAL 1 HOUR AND from_code IS NOT NULL AND to_code IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY location, from_code) AS probability FROM counts"""

TEMPERATURE_ANOMALY_ZSCORE_SQL = f"""WITH {SILVER_CTE_SQL},
rows AS (
    SELECT location, date, CAST(temperature_2m AS DOUBLE) AS t FROM silver
    WHERE {_LOCATED} AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)),
scored AS (
    SELECT location, date, t AS temperature_2m,
           avg(t) OVER c AS clim_mean, stddev_pop(t) OVER c AS clim_std
    FROM rows WINDOW c AS (PARTITION BY location, month(date), hour(date)))
SELECT *, CASE WHEN clim_std <> 0 THEN (temperature_2m - clim_mean) / clim_std END AS z FROM scored"""

FORECAST_REVISION_COUNT_SQL = f"""SELECT location, date, count(DISTINCT extracted_at) AS runs, count(*) AS row_count,
       count(DISTINCT temperature_2m) AS distinct_temperatures,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM raw_weather WHERE {_LOCATED} GROUP BY 1, 2"""

FORECAST_REVISION_SPREAD_SQL = f"""WITH stats AS (
    SELECT location, date, count(DISTINCT extracted_at) AS runs,
           max(temperature_2m) - min(temperature_2m) AS spread,
           arg_min(temperature_2m, (extracted_at, -_ingest_seq)) AS first_value,
           arg_max(temperature_2m, (extracted_at, _ingest_seq)) AS last_value
    FROM raw_weather
    WHERE {_LOCATED} AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)
    GROUP BY 1, 2)
SELECT *, last_value - first_value AS drift FROM stats WHERE runs >= 2"""

REPLAYED_BATCH_REPORT_SQL = """SELECT min(_ingest_seq) AS first_seq, location, date, extracted_at,
       count(*) AS copies, max(_ingest_seq) AS last_seq
FROM raw_weather
GROUP BY location, date, temperature_2m, relative_humidity_2m, precipitation,
         precipitation_probability, weather_code, extracted_at
HAVING count(*) >= 2"""

LATE_BATCH_REPORT_SQL = """WITH batches AS (
    SELECT extracted_at, count(*) AS row_count, min(_ingest_seq) AS first_seq, max(_ingest_seq) AS last_seq
    FROM raw_weather GROUP BY extracted_at
)
SELECT late.extracted_at, late.row_count, late.first_seq, count(*) AS overtaken_by
FROM batches late
JOIN batches newer ON newer.extracted_at > late.extracted_at AND newer.last_seq < late.first_seq
GROUP BY late.extracted_at, late.row_count, late.first_seq"""

KEY_UNIQUENESS_CHECK_SQL = """SELECT location, date, count(*) AS row_count,
       count(DISTINCT (temperature_2m, relative_humidity_2m, precipitation,
                       precipitation_probability, weather_code)) AS distinct_versions
FROM raw_weather GROUP BY 1, 2 HAVING count(*) >= 2"""

LOCATION_FRESHNESS_SQL = """SELECT location, max(extracted_at) AS last_extracted_at, min(date) AS first_hour,
       max(date) AS last_hour, count(*) AS row_count, count(DISTINCT extracted_at) AS batch_count
FROM raw_weather WHERE location IS NOT NULL GROUP BY 1"""

_NORMALIZED = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

LOCATION_NAME_VARIANTS_SQL = f"""WITH texts AS (
    SELECT location, count(*) AS n, {_NORMALIZED.format(c='location')} AS normalized_name
    FROM raw_weather WHERE location IS NOT NULL GROUP BY location)
SELECT normalized_name, count(*) AS variant_count, list_sort(list(location)) AS variants, sum(n) AS row_count
FROM texts GROUP BY 1 HAVING count(*) >= 2"""

UNREGISTERED_LOCATIONS_SQL = f"""WITH texts AS (SELECT location, count(*) AS row_count FROM raw_weather GROUP BY 1),
unknown AS (SELECT * FROM texts t WHERE NOT EXISTS (
    SELECT 1 FROM locations l WHERE l.location_name = t.location)),
suggestions AS (
    SELECT {_NORMALIZED.format(c='location_name')} AS norm, min(location_name) AS suggested_name
    FROM locations GROUP BY 1)
SELECT u.location, u.row_count, s.suggested_name
FROM unknown u LEFT JOIN suggestions s ON {_NORMALIZED.format(c='u.location')} = s.norm"""

FORECAST_AS_OF_SQL = f"""WITH {SILVER_CTE_SQL.replace(
    'FROM raw_weather)', "FROM raw_weather WHERE extracted_at <= TIMESTAMP '" + DEFAULT_CUTOFF + "')", 1)}
SELECT * FROM silver"""

NULL_NAN_PROFILE_SQL = """SELECT column_name, null_count, nan_count, total_rows FROM (
    SELECT unnest([
        {'column_name': '_ingest_seq', 'null_count': count(*) - count(_ingest_seq), 'nan_count': 0},
        {'column_name': 'location', 'null_count': count(*) - count(location), 'nan_count': 0},
        {'column_name': 'date', 'null_count': count(*) - count(date), 'nan_count': 0},
        {'column_name': 'temperature_2m', 'null_count': count(*) - count(temperature_2m),
         'nan_count': count(*) FILTER (WHERE isnan(temperature_2m))},
        {'column_name': 'relative_humidity_2m', 'null_count': count(*) - count(relative_humidity_2m),
         'nan_count': count(*) FILTER (WHERE isnan(relative_humidity_2m))},
        {'column_name': 'precipitation', 'null_count': count(*) - count(precipitation),
         'nan_count': count(*) FILTER (WHERE isnan(precipitation))},
        {'column_name': 'precipitation_probability', 'null_count': count(*) - count(precipitation_probability),
         'nan_count': count(*) FILTER (WHERE isnan(precipitation_probability))},
        {'column_name': 'weather_code', 'null_count': count(*) - count(weather_code),
         'nan_count': count(*) FILTER (WHERE isnan(weather_code))},
        {'column_name': 'extracted_at', 'null_count': count(*) - count(extracted_at), 'nan_count': 0}
    ], recursive := true), count(*) AS total_rows
    FROM raw_weather)"""


def _range_rule_sql(rule: str, column: str, outside: str) -> str:
    ok = f"{column} IS NOT NULL AND NOT isnan({column})"
    return f"""SELECT '{rule}' AS rule_name, count(*) FILTER (WHERE {ok}) AS checked,
       count(*) FILTER (WHERE {ok} AND ({outside})) AS violations,
       min({column}) FILTER (WHERE {ok}) AS min_value, max({column}) FILTER (WHERE {ok}) AS max_value,
       count(*) FILTER (WHERE {ok} AND ({outside})) = 0 AS passed
FROM raw_weather"""


VALUE_RANGE_CHECK_SQL = "\nUNION ALL\n".join(
    [
        _range_rule_sql("humidity_0_100", "relative_humidity_2m", "relative_humidity_2m < 0 OR relative_humidity_2m > 100"),
        _range_rule_sql(
            "probability_0_100", "precipitation_probability",
            "precipitation_probability < 0 OR precipitation_probability > 100",
        ),
        _range_rule_sql("precipitation_nonnegative", "precipitation", "precipitation < 0"),
    ]
)

FORECAST_BIAS_CORRECTION_SQL = """WITH known AS (
    SELECT location, timezone('UTC', date) AS date, extracted_at, temperature_2m
    FROM raw_weather
    WHERE location IS NOT NULL AND date IS NOT NULL AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)
    QUALIFY row_number() OVER (PARTITION BY location, date, extracted_at ORDER BY _ingest_seq DESC) = 1),
seen AS (
    SELECT location, date, min(extracted_at) AS seen_at, arg_min(temperature_2m, extracted_at) AS truth
    FROM known WHERE extracted_at >= date GROUP BY ALL),
forecasts AS (
    SELECT k.*, CAST(floor((epoch_us(k.date) - epoch_us(extracted_at)) / 86400000000) AS INTEGER) AS lead_days,
           seen_at, temperature_2m - truth AS error
    FROM known k LEFT JOIN seen s ON k.location = s.location AND k.date = s.date WHERE extracted_at < k.date)
SELECT f.location, f.date, f.extracted_at, f.lead_days, f.temperature_2m, count(e.error) AS past_errors,
       round(f.temperature_2m - coalesce(avg(e.error), 0), 9) AS corrected_temperature
FROM forecasts f LEFT JOIN forecasts e
  ON f.location = e.location AND f.lead_days = e.lead_days AND e.seen_at < f.extracted_at
GROUP BY f.location, f.date, f.extracted_at, f.lead_days, f.temperature_2m"""

FORECAST_ERROR_BY_LEAD_SQL = """WITH known AS (
    SELECT location, timezone('UTC', date) AS date, extracted_at, temperature_2m
    FROM raw_weather
    WHERE location IS NOT NULL AND date IS NOT NULL AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)
    QUALIFY row_number() OVER (PARTITION BY location, date, extracted_at ORDER BY _ingest_seq DESC) = 1),
judged AS (
    SELECT location, CAST(floor((epoch_us(date) - epoch_us(extracted_at)) / 86400000000) AS INTEGER) AS lead_days,
           extracted_at = max(extracted_at) OVER w AS is_last,
           temperature_2m - arg_max(temperature_2m, extracted_at) OVER w AS error
    FROM known WINDOW w AS (PARTITION BY location, date))
SELECT location, lead_days, count(*) AS forecasts, round(avg(error), 9) AS mean_error,
       round(avg(abs(error)), 9) AS mean_absolute_error, round(sqrt(avg(error * error)), 9) AS root_mean_square_error
FROM judged WHERE NOT is_last GROUP BY ALL"""
