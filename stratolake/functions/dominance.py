"""Counting dominating points inside one task, for blocks that Spark has already cut small."""

from __future__ import annotations

import numpy as np


def count_dominating(px: np.ndarray, py: np.ndarray, qx: np.ndarray, qy: np.ndarray) -> np.ndarray:
    """For each query ``i``: how many points have ``px > qx[i]`` and ``py < qy[i]``.

    Points and queries are laid out in one sequence ordered by x descending,
    queries before points where x is equal, so that "a point lies before the
    query" means "the point's x is strictly larger". Each pass of a bottom-up
    merge then counts, in every pair of neighbouring segments, the points of
    the left segment whose y is below a query of the right segment. All passes
    are vectorised; the cost is O(n log^2 n).
    """
    n_points, n_queries = len(px), len(qx)
    counts = np.zeros(n_queries, dtype=np.int64)
    if n_points == 0 or n_queries == 0:
        return counts

    x = np.concatenate([np.asarray(px, dtype=np.int64), np.asarray(qx, dtype=np.int64)])
    y = np.concatenate([np.asarray(py, dtype=np.int64), np.asarray(qy, dtype=np.int64)])
    is_query = np.concatenate([np.zeros(n_points, dtype=bool), np.ones(n_queries, dtype=bool)])
    query_index = np.concatenate([np.full(n_points, -1), np.arange(n_queries)])

    order = np.lexsort((~is_query, -x))
    y, is_query, query_index = y[order], is_query[order], query_index[order]

    # Dense ranks of y keep the combined (segment, y) keys inside int64.
    _, y_rank = np.unique(y, return_inverse=True)
    span = np.int64(y_rank.max() + 2)
    position = np.arange(len(y_rank), dtype=np.int64)

    width = 1
    while width < len(y_rank):
        segment = position // (2 * width)
        in_left = (position % (2 * width)) < width
        left_points = in_left & ~is_query
        right_queries = ~in_left & is_query
        if left_points.any() and right_queries.any():
            point_keys = np.sort(segment[left_points] * span + y_rank[left_points])
            q_segment = segment[right_queries]
            q_keys = q_segment * span + y_rank[right_queries]
            below = np.searchsorted(point_keys, q_keys, side="left") - np.searchsorted(
                point_keys, q_segment * span, side="left"
            )
            np.add.at(counts, query_index[right_queries], below)
        width *= 2
    return counts
