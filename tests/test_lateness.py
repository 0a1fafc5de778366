"""Late batch counting: the in-task merge count and the strip decomposition against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from stratolake.functions.dominance import count_dominating
from stratolake.operators.lateness import late_batch_report
from stratolake.schemas import RAW_WEATHER


def brute_dominating(px, py, qx, qy):
    return np.array([sum(1 for a, b in zip(px, py) if a > x and b < y) for x, y in zip(qx, qy)], dtype=np.int64)


@pytest.mark.parametrize("seed", range(8))
def test_count_dominating_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n_points, n_queries = rng.integers(0, 60), rng.integers(0, 60)
    # Small value ranges force many ties on both axes.
    px, py = rng.integers(0, 9, n_points), rng.integers(0, 9, n_points)
    qx, qy = rng.integers(0, 9, n_queries), rng.integers(0, 9, n_queries)
    assert count_dominating(px, py, qx, qy).tolist() == brute_dominating(px, py, qx, qy).tolist()


def _made_up_raw(spark, seed):
    """Raw rows of made-up batches: shuffled landing order, replays, null times and sequences."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 5, 1)
    rows, seq = [], 0
    times = [base + dt.timedelta(hours=h) for h in range(40)]
    landing = times + rnd.sample(times, 8) + [None, None]
    rnd.shuffle(landing)
    for extracted in landing:
        for _ in range(rnd.randint(1, 4)):
            seq += rnd.randint(1, 3)
            rows.append((seq, "loc-a", base, 10.0, 50.0, 0.0, 5.0, 1.0, extracted))
    # A batch whose only row has no sequence, and a row without a sequence in a normal batch.
    rows.append((None, "loc-b", base, 1.0, 50.0, 0.0, 5.0, 1.0, base + dt.timedelta(hours=99)))
    rows.append((None, "loc-b", base, 1.0, 50.0, 0.0, 5.0, 1.0, times[3]))
    return spark.createDataFrame(rows, RAW_WEATHER)


def _brute_late(raw):
    batches = {}
    for r in raw.collect():
        b = batches.setdefault(r["extracted_at"], [0, None, None])
        b[0] += 1
        s = r["_ingest_seq"]
        if s is not None:
            b[1] = s if b[1] is None else min(b[1], s)
            b[2] = s if b[2] is None else max(b[2], s)
    out = set()
    for e, (count, first, _) in batches.items():
        if e is None or first is None:
            continue
        later = sum(
            1 for e2, (_, _, last2) in batches.items() if e2 is not None and last2 is not None and e2 > e and last2 < first
        )
        if later:
            out.add((e, count, first, later))
    return out


@pytest.mark.parametrize("strips", [None, 1, 3, 7])
@pytest.mark.parametrize("seed", [1, 2])
def test_late_batch_report_matches_brute_force(spark, seed, strips):
    raw = _made_up_raw(spark, seed)
    got = {tuple(r) for r in late_batch_report(raw, strips=strips).collect()}
    assert got == _brute_late(raw)
    assert got, "the made-up landing order must produce late batches"
