"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratolake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, wave int, rank string, anchor int"


def made_up_vectors(seed: int, count: int) -> list[tuple]:
    """Unit vectors around a few centres, many exact copies, a hot label, and rows that can't take part."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 20))
    rows = []
    for i in range(count):
        v = centres[draw.integers(6)] + 0.4 * draw.normal(size=20)
        v = v / np.linalg.norm(v) if i % 3 else centres[0] / np.linalg.norm(centres[0])
        rows.append((i, [float(np.float32(x)) for x in v], int(draw.integers(3)) * int(i % 2), 1, "x", None))
    rows[4] = (4, None, 1, None, None, None)
    rows[5] = (5, rows[5][1], None, None, None, None)
    rows[7] = (7, [math.nan] * 20, 1, None, None, None)
    rows[8] = (8, [math.inf] * 20, 1, None, None, None)
    rows[9] = (9, [None] * 20, 1, None, None, None)
    rows[10] = (10, [], 1, None, None, None)
    rows[11] = (None, rows[11][1], 1, None, None, None)
    return rows


def by_brute_force(rows: list[tuple]) -> set[tuple]:
    whole = [
        (r[0], r[2], np.array([math.floor(256 * x) for x in r[1]] + [0] * (20 - len(r[1]))))
        for r in rows
        if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])
    ]
    found = set()
    for key, label, vector in (r for r in whole if r[0] % 10 == 0):
        ranked = sorted(((-int(v @ vector), k, other) for k, other, v in whole if k != key))
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            inside = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            found |= {(key, positive, rank, r[1], -score, -r[0]) for rank, r in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("first_wave", [1_000_000, 40])
def test_windows_are_filled_as_brute_force_fills_them(spark, monkeypatch, first_wave):
    monkeypatch.setattr(hard_negatives, "FIRST_WAVE", first_wave)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 30)
    rows = made_up_vectors(first_wave, 400)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == by_brute_force(rows)


def test_no_anchors_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
    assert hard_negatives.mine(spark.createDataFrame(made_up_vectors(1, 12), SCHEMA), F.lit(None).cast("boolean")).count() == 0


def test_dimensions_outside_the_index_are_bounded(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(50, 64)) * np.geomspace(400, 0.5, 64)).astype(np.int64)
    one = np.zeros((8, 1), np.int64)
    anchors = hard_negatives.Anchors(np.arange(8), np.zeros(8), vectors[:8], one, one, True, 3)
    index = hard_negatives.Index(vectors, anchors, 100_000.0)
    assert index.lengths[-1] < 50
    exact = vectors[:8] @ vectors[index.order].T
    assert (np.abs(index.sums(slice(0, 8)) - exact) <= index.slack).all()
