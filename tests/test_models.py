"""Sketches and fitted models checked against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from stratolake.plans import reports
from stratolake.plans.medallion import silver_view


def test_approx_distinct_within_five_percent(spark, small_dir):
    import duckdb

    from tests.oracle import duckdb_over

    exact = dict(duckdb_over(small_dir).execute(
        "SELECT CAST(timezone('UTC', date) AS DATE), count(DISTINCT location) FROM raw_weather "
        "WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY 1").fetchall())
    got = reports.approx_distinct_locations_daily(spark, small_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        assert abs(row.approx_locations - exact[row.day]) <= 0.05 * exact[row.day]
    assert isinstance(duckdb.__version__, str)


def test_quantiles_within_rank_error(spark, small_dir):
    silver = silver_view(spark, small_dir).where("location IS NOT NULL AND date IS NOT NULL").toPandas()
    silver = silver[silver.temperature_2m.notna() & ~np.isnan(silver.temperature_2m.astype(float))]
    silver["year"], silver["month"] = silver.date.dt.year, silver.date.dt.month
    groups = {k: g.temperature_2m.astype(float).to_numpy() for k, g in silver.groupby(["location", "year", "month"])}
    for row in reports.approx_temperature_quantiles(spark, small_dir).collect():
        values = groups[(row.location, row.year, row.month)]
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert (values <= v + 1e-9).sum() >= (q - 0.01) * n
            assert (values < v - 1e-9).sum() <= (q + 0.01) * n


def test_diurnal_fit_matches_least_squares(spark, small_dir):
    silver = silver_view(spark, small_dir).where("location IS NOT NULL AND date IS NOT NULL").toPandas()
    silver = silver[silver.temperature_2m.notna() & ~np.isnan(silver.temperature_2m.astype(float))]
    fits = {r.location: r for r in reports.diurnal_cycle_fit(spark, small_dir).collect()}
    for location, g in list(silver.groupby("location"))[:10]:
        h = g.date.dt.hour + g.date.dt.minute / 60.0
        x = np.column_stack([np.ones(len(g)), np.sin(2 * np.pi * h / 24), np.cos(2 * np.pi * h / 24)])
        a, b, c = np.linalg.lstsq(x, g.temperature_2m.astype(float).to_numpy(), rcond=None)[0]
        fit = fits[location]
        assert fit.n == len(g)
        if h.nunique() < 3:
            assert fit.level is None and fit.amplitude is None and fit.peak_hour is None
            continue
        assert math.isclose(fit.level, a, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(fit.amplitude, math.hypot(b, c), rel_tol=1e-6, abs_tol=1e-6)


def test_rain_model_beats_majority_on_held_out_rows(spark, small_dir):
    # An observed write earlier in the session must not break scoring.
    from pyspark.sql import Observation

    observed = Observation("rows_before_training")
    spark.range(10).observe(observed, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert observed.get["n"] == 10
    rows = {r.split: r for r in reports.rain_occurrence_model(spark, small_dir).collect()}
    held = rows["held_out"]
    assert held.rows > 0 and held.accuracy >= held.majority_accuracy - 0.01 and held.auc > 0.5


def test_clusters_cover_every_location(spark, small_dir):
    clusters = reports.location_climate_clusters(spark, small_dir).collect()
    names = silver_view(spark, small_dir).where("location IS NOT NULL AND date IS NOT NULL").select("location").distinct().count()
    assert len(clusters) == names and {r.cluster for r in clusters} <= set(range(4))
