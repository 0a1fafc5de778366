"""Hard negatives for contrastive training, by threshold joins of integer vectors.

An anchor's positives are its nearest rows of the same label. Its hard
negatives for a positive are the nearest rows of other labels whose score lies
in a window below the positive's: close enough to teach something, not so close
that they are likely to be mislabelled positives. Both are windows of scores to
be filled with the highest rows in them.

A task joins its rows with a block of anchors. Its index holds the dimensions
of a row from the heaviest on and leaves out the rest once their norm bounds
what they can add. Partial scores are summed over the index; a row stays a
candidate while its sum and that bound can reach the window. Candidates are
scored exactly from the highest bound down: the threshold drops until the
window is full. Full windows raise the bar for the rows that follow, also for
those of later waves, so few rows leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.llm.frames import unit_hash
from stratolake.session import scratch_path

#: Anchors that are joined with all rows at once; their vectors and windows are broadcast.
ANCHORS = 8_192
#: Rows of the first wave. Every later wave has 15 times the rows before it.
FIRST_WAVE = 1_000_000
GROWTH = 16
#: Rows and anchors that one matrix product covers, and dimensions added at a time.
TILE, GROUP, STEP = 50_000, 64, 16
#: Share of the lowest threshold that dimensions outside the index may add to a score.
LEFT_OUT = 0.1
#: Components beyond this count as this, so that scores fit in 64 bits.
LARGEST = 1 << 26
NONE = -(1 << 62)


@dataclass(frozen=True)
class Anchors:
    """A block of anchors, each with windows of scores from low to high to be filled with ``size`` rows."""

    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    size: int


class Index:
    """Rows by dimension: heaviest dimensions first, and rows with the most indexed dimensions first."""

    def __init__(self, vectors: np.ndarray, anchors: Anchors, least: float):
        energy = (vectors.astype(np.float64) ** 2).sum(0)
        self.dimensions = np.argsort(-energy, kind="stable")
        rows, others = vectors[:, self.dimensions].astype(np.float64), anchors.vectors[:, self.dimensions].astype(np.float64)
        # What the dimensions from each one on can add to a score, by Cauchy-Schwarz.
        left = self._tails(rows)[:, ::STEP] * self._tails(others).max(0)[::STEP]
        left = np.column_stack([left, np.zeros(len(rows))])
        steps = (left > LEFT_OUT * max(least, 0.0)).sum(1)
        self.order = np.argsort(-steps, kind="stable")
        self.lengths = [int((steps > k).sum()) for k in range(left.shape[1] - 1)]
        # Rounding of the sums in single precision is far below this share of the norms' product.
        self.slack = (left[np.arange(len(rows)), steps] + 1e-5 * left[:, 0] + 1)[self.order].astype(np.float32)
        self.rows = rows[self.order].astype(np.float32)
        self.others = others.astype(np.float32)

    @staticmethod
    def _tails(vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1])

    def sums(self, group: slice) -> np.ndarray:
        """Partial scores of a group of anchors with all rows."""
        total = np.zeros((len(self.others[group]), len(self.rows)), np.float32)
        for k, length in enumerate(self.lengths):
            part = slice(k * STEP, (k + 1) * STEP)
            total[:, :length] += self.others[group, part] @ self.rows[:length, part].T
        return total


class Windows:
    """The best rows found so far for every window of a block of anchors."""

    def __init__(self, anchors: Anchors):
        self.anchors = anchors
        shape = (*anchors.low.shape, anchors.size)
        self.scores, self.keys = np.full(shape, NONE), np.zeros(shape, np.int64)

    def thresholds(self) -> np.ndarray:
        return np.maximum(self.anchors.low, self.scores[:, :, -1])

    def add(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        open_windows = self.anchors.low <= self.anchors.high
        if not len(keys) or not open_windows.any():
            return
        index = Index(vectors, self.anchors, float(self.thresholds()[open_windows].min()))
        keys, labels, vectors = keys[index.order], labels[index.order], vectors[index.order].astype(np.int64)
        for start in range(0, len(self.anchors.keys), GROUP):
            sums = index.sums(slice(start, start + GROUP))
            for a, partial in enumerate(sums, start):
                alike = labels == self.anchors.labels[a]
                wanted = (alike & (keys != self.anchors.keys[a])) if self.anchors.same_label else ~alike
                upper, lower = partial + index.slack, partial - index.slack
                for w in np.flatnonzero(open_windows[a]):
                    self._fill(a, w, keys, vectors, wanted, upper, lower)

    def _fill(self, a: int, w: int, keys, vectors, wanted, upper, lower) -> None:
        """Scores candidates exactly, lowering the threshold until the window is full."""
        size, high = self.anchors.size, self.anchors.high[a, w]
        low = max(self.anchors.low[a, w], self.scores[a, w, -1])
        candidates = np.flatnonzero(wanted & (upper >= low) & (lower <= high))
        taken = 4 * size
        while len(candidates):
            some, threshold = candidates, -math.inf
            if taken < len(candidates):
                ranked = np.argpartition(-upper[candidates], taken)
                some, threshold = candidates[ranked[:taken]], upper[candidates[ranked[taken]]]
            exact = vectors[some] @ self.anchors.vectors[a].astype(np.int64)
            inside = (exact >= low) & (exact <= high)
            found = exact[inside]
            if threshold == -math.inf or (len(found) >= size and np.partition(found, -size)[-size] > threshold):
                scores = np.append(self.scores[a, w], found)
                ids = np.append(self.keys[a, w], keys[some[inside]])
                best = np.lexsort((ids, -scores))[:size]
                self.scores[a, w], self.keys[a, w] = scores[best], ids[best]
                return
            taken *= 8

    def rows(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores > NONE)
        found = (self.keys[anchor, window, place], self.scores[anchor, window, place])
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (anchor, window, *found)], ["anchor", "window", "key", "score"])


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _search(rows: DataFrame, anchors: Anchors) -> list[tuple]:
    """The best rows for every window of the block, as (anchor, window, key, score, rank)."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, waiting = Windows(shared.value), []

        def add() -> None:
            table = pa.Table.from_batches(waiting)
            columns = [table.column(c).to_numpy() for c in ("key", "label")]
            windows.add(*columns, _matrix(table.column("vector"), len(table)))
            waiting.clear()

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= TILE:
                add()
        if waiting:
            add()
        yield windows.rows()

    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "key")
    found = rows.select("key", "label", "vector").mapInArrow(joined, "anchor long, window long, key long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= anchors.size)


def _fill(waves: list[DataFrame], anchors: Anchors) -> DataFrame:
    """The best rows of all waves; what one wave finds raises the thresholds of the next."""
    results, sought = [], anchors
    for number, wave in enumerate(waves, 1):
        results.append(_search(wave, sought))
        if number < len(waves):
            results[-1] = results[-1].checkpoint()
            low = sought.low.copy()
            for r in results[-1].where(F.col("rank") == anchors.size).select("anchor", "window", "score").toLocalIterator():
                low[r.anchor, r.window] = max(low[r.anchor, r.window], r.score)
            sought = replace(sought, low=low)
    if len(results) == 1:
        return results[0]
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "key")
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= anchors.size)


def mine(
    vectors: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row where ``anchor`` holds.

    Components are scaled by 256 and rounded down; scores are inner products of
    these integers. Higher scores come first, of equal ones the smaller key.
    Negatives score between the two percentages of the positive's score.

    Rows with a null key, label or vector, or with a component that is null,
    NaN or infinite, take no part. Rows with the anchor's own key are not its
    positives. Shorter vectors are padded with zeros. Of
    rows that repeat a vector and label only the first by key can be returned,
    so no more than can fill a window are searched. Empty tables give no rows;
    other columns don't matter.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    whole = lambda x: F.greatest(F.least(F.floor(x * 256.0), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    scaled = lambda x: whole(F.greatest(F.least(x, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    rows = (
        vectors.select(
            F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
            F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
        )
        .where(F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
        .withColumn("vector", F.transform("vector", scaled))
    )
    copies = Window.partitionBy("label", F.xxhash64("vector"), "vector").orderBy("key")
    total, length, sought = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if("is_anchor")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not sought or not length:
        return spark.createDataFrame([], schema)
    count = max(1, math.ceil(math.log(total / FIRST_WAVE, GROWTH)) + 1) if total > FIRST_WAVE else 1
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(length) - F.size("vector"))))

    path = scratch_path(spark, "hard-negatives")
    blocks = math.ceil(sought / ANCHORS)
    rows.where("is_anchor").withColumn("block", F.floor(unit_hash(F.col("key")) * blocks)).write.partitionBy("block").parquet(f"{path}/anchors")
    depth = F.floor(-F.log(F.greatest(unit_hash(F.col("key"), F.lit(1)), F.lit(1e-300))) / math.log(GROWTH))
    few = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives + 1, negatives))
    few.select("key", "label", "vector", F.greatest(count - 1 - depth, F.lit(0)).alias("wave")).write.partitionBy("wave").parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    waves = [stored.where(F.col("wave") == w) for w in range(count)]

    for block in range(blocks):
        table = spark.read.parquet(f"{path}/anchors").where(F.col("block") == block).select("key", "label", "vector").toArrow()
        if not len(table):
            continue
        keys, labels = (table.column(c).to_numpy() for c in ("key", "label"))
        one = np.full((len(keys), 1), NONE + 1)
        anchors = Anchors(keys, labels, _matrix(table.column("vector"), len(table)), one, -one, True, positives)
        partners, scores = np.zeros((2, len(keys), positives), np.int64)
        low, high = np.ones((len(keys), positives), np.int64), np.zeros((len(keys), positives), np.int64)
        for r in _fill(waves, anchors).collect():
            partners[r.anchor, r.rank - 1], scores[r.anchor, r.rank - 1] = r.key, r.score
            low[r.anchor, r.rank - 1], high[r.anchor, r.rank - 1] = -(-percent[0] * r.score // 100), percent[1] * r.score // 100
        found = _fill(waves, replace(anchors, low=low, high=high, same_label=False, size=negatives))
        anchor_no, window = np.nonzero(low <= high)
        windows = pa.table({
            "anchor": anchor_no, "window": window, "anchor_id": keys[anchor_no],
            "positive_id": partners[anchor_no, window], "positive_score": scores[anchor_no, window],
        })
        named = found.join(F.broadcast(spark.createDataFrame(windows)), ["anchor", "window"])
        named.select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("key").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.parquet(f"{path}/found/block={block}")
    return spark.read.schema(schema).parquet(f"{path}/found").select(*[c.split(" ")[0] for c in schema.split(", ")])
