"""JSON body parsing, the request table, freshness and lineage checks."""

from __future__ import annotations

from datetime import datetime, timezone
from stratolake.schemas import PAYLOAD_BODIES
from stratolake.sources import bodies
from stratolake.sources.fetch import backoff_delays, call_with_retries

RECEIVED = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Made-up forecast service responses for the parser test.
GOOD = ('  {"location": "S\\u00e3o Vicente do Norte", "latitude": 1.5, "longitude": 2, "start_epoch": 0, '
        '"end_epoch": 7200, "interval_s": 3600, "variables": ["temperature_2m"], '
        '"series": [[1, null], [2, 3], [0, 0], [5, 5], [1, 2]], "extra": {"x": 1}}\n')
QUOTED = '{"location": "A", "start_epoch": "0", "end_epoch": 7200, "interval_s": 3600, "series": [[1]]}'
TRUNCATED = '{"location": "A", "start_epoch": 0, "end_epoch": 7200, "interval_s": 3600, "series": [[1'
NO_SERIES = '{"location": "A", "start_epoch": 0, "end_epoch": 7200, "interval_s": 3600}'
FLOAT_EPOCH = '{"location": "A", "start_epoch": 0.5, "end_epoch": 7200, "interval_s": 3600, "series": []}'


def test_body_scan_accepts_and_rejects(spark):
    rows = [(i, RECEIVED, "made-up", b) for i, b in enumerate([GOOD, QUOTED, TRUNCATED, NO_SERIES, None, FLOAT_EPOCH])]
    good, rejected = bodies.scan_bodies(spark.createDataFrame(rows, PAYLOAD_BODIES))
    parsed = good.collect()
    assert [r.body_id for r in parsed] == [0]
    assert parsed[0].location == "São Vicente do Norte" and parsed[0].series[0] == [1.0, None]
    assert parsed[0].longitude == 2.0
    reasons = {r.body_id: r.reason for r in rejected.collect()}
    assert reasons[4] == bodies.NULL_BODY and reasons[2] == bodies.MALFORMED
    assert set(reasons) == {1, 2, 3, 4, 5}


def test_bodies_with_other_types_or_more_text_are_rejected(spark):
    # Made-up bodies, each with one fault.
    body = '{"location": %s, "start_epoch": 0, "end_epoch": 7200, "interval_s": 3600, "series": %s}'
    plain = body % ('"A"', "[[1, 2.5], [null], []]")
    wrong = [body % (location, "[[1]]") for location in ("5", "true", '{"a": 1}', "null", '["A"]')]
    wrong += [body % ('"A"', series) for series in ("[[1], null]", '[["NaN"]]', "[[NaN]]", "[1]", "[[[1]]]", "{}", '[[1], "x"]', "[[true]]")]
    wrong += [plain + end for end in (" x", plain, "]", "}", ",", "," + plain, "] x", "} x")]
    wrong += [plain.replace('"', "'"), "[" + plain + "]", "7", "", "{}"]
    rows = [(i, RECEIVED, "made-up", b) for i, b in enumerate([plain, plain.replace('"A"', '"A", "latitude": "1"'), *wrong])]
    good, rejected = bodies.scan_bodies(spark.createDataFrame(rows, PAYLOAD_BODIES))
    parsed = sorted(good.collect())
    assert [r.body_id for r in parsed] == [0, 1] and parsed[1].latitude is None
    assert parsed[0].series == [[1.0, 2.5], [None], []]
    assert rejected.count() == len(wrong)


def test_retries_back_off_then_succeed():
    calls = []
    slept = []

    def flaky(request):
        calls.append(request)
        if len(calls) < 3:
            raise ConnectionError("made-up outage")
        return {"ok": True}

    assert call_with_retries(flaky, {}, 5, 0.2, sleep=slept.append) == {"ok": True}
    assert slept == [0.2, 0.4]
    assert backoff_delays() == [0.2, 0.4, 0.8, 1.6, 3.2]
