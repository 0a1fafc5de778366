"""Forecast calls: what is fetched, reused or fails, and what that lands in the lake."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from stratolake.operators.calls import call_outcomes
from stratolake.plans import calls, medallion
from stratolake.sources.lake import Lake
from stratolake.sources.tables import read_table

START = datetime(2024, 5, 1, tzinfo=timezone.utc)
CALLS = (
    "call_id long, location_id long, latitude double, longitude double, variables array<string>, forecast_hours int, "
    "called_at timestamp, statuses array<int>"
)


def outcomes_one_by_one(rows) -> dict:
    """The decisions of a plain loop over the calls in order."""
    fetched, found = {}, {}
    for r in sorted(rows, key=lambda r: (r.called_at, r.call_id)):
        forecast = (r.location_id, r.latitude, r.longitude, tuple(r.variables or ()), r.forecast_hours)
        at, call_id = fetched.get(forecast, (None, None))
        if at is not None and r.called_at - at <= timedelta(hours=1):
            found[r.call_id] = ("reused", 0, call_id)
            continue
        tried = r.statuses[:6]
        if 200 in tried:
            found[r.call_id] = ("fetched", tried.index(200) + 1, r.call_id)
            fetched[forecast] = (r.called_at, r.call_id)
        else:
            found[r.call_id] = ("failed", len(tried), None)
    return found


def made_up_calls(spark, count: int, hot: float):
    """Calls in bursts, most of them for one forecast; many are exactly one or two hours apart."""
    draw, rows = random.Random(count), []
    for i in range(count):
        place = None if draw.random() < hot else draw.randint(1, 9)
        at = START + timedelta(minutes=draw.choice([30, 60]) * draw.randint(0, 200), seconds=draw.choice([0, 0, 0, 1, 59]))
        statuses = [None, 500, 503][: draw.randint(0, 3)] * draw.randint(1, 3) + [200] * draw.randint(0, 1)
        rows.append((i, place, 1.5, 2.5, ["temperature_2m"], None if i % 2 else 24, at, statuses))
    return spark.createDataFrame(rows, CALLS)


@pytest.mark.parametrize("hot", [0.1, 0.9])
def test_outcomes_equal_a_loop_over_the_calls(spark, hot):
    table = made_up_calls(spark, 600, hot)
    found = {r.call_id: (r.outcome, r.tries, r.response_call_id) for r in call_outcomes(table.repartition(5)).collect()}
    assert found == outcomes_one_by_one(table.collect())


def test_outcomes_of_the_landed_calls(spark, odd_dir):
    found = {r.call_id: tuple(r)[1:] for r in calls.forecast_call_outcomes(spark, odd_dir).collect()}
    assert found == outcomes_one_by_one(read_table(spark, odd_dir, "service_calls").collect())


def test_calls_are_stored_expanded_and_published(spark, odd_dir, lake_dir):
    summary = calls.forecast_calls_to_gold(spark, odd_dir, lake_base=lake_dir).collect()
    lake, table = Lake(spark, lake_dir), read_table(spark, odd_dir, "service_calls").collect()
    rows = {r.call_id: r for r in table}
    names = {r.location_id: r.location_name for r in read_table(spark, odd_dir, "locations").collect()}
    silver, failed = {}, 0
    for r in sorted(table, key=lambda r: (r.called_at, r.call_id)):
        response = rows.get(outcomes_one_by_one(table)[r.call_id][2])
        failed += response is None
        if response is None or None in (response.start_epoch, response.end_epoch, response.interval_s, response.series):
            continue
        steps = max(0, -(-(response.end_epoch - response.start_epoch) // response.interval_s))
        if [len(a) if a is not None else -1 for a in response.series] != [steps] * 5:
            continue
        for k in range(steps):
            silver[names.get(r.location_id), response.start_epoch + k * response.interval_s] = response.series[0][k]
    stored = medallion.read_silver(lake).select("location", F.unix_seconds(F.col("date").cast("timestamp")), "temperature_2m").collect()
    assert {(r[0], r[1]) for r in stored} == set(silver) and len(stored) == len(silver) > 0
    assert all(r[2] is None or r[2] != r[2] or r[2] == pytest.approx(silver[r[0], r[1]], rel=1e-6) for r in stored)
    assert lake.read(*calls.FAILED_CALLS).count() == failed
    assert len(summary) == len({(place, at // 86400) for place, at in silver if place is not None})
    again = calls.forecast_calls_to_gold(spark, odd_dir, lake_base=lake_dir).collect()
    assert sorted(map(str, again)) == sorted(map(str, summary))


def test_the_fetch_lands_first_answers_and_invents_none(spark, odd_dir):
    landed = {r.request_id: r for r in calls.forecast_fetch(spark, odd_dir).collect()}
    table = read_table(spark, odd_dir, "service_calls").collect()
    assert len(landed) == len(table)
    for r in table:
        answer, tried = landed[r.call_id], r.statuses[:6]
        assert (answer.error is None) == (200 in tried)
        assert answer.tries == (tried.index(200) + 1 if 200 in tried else 6)
        assert answer.start_epoch == (r.start_epoch if 200 in tried else None)
