"""Near-duplicate detection by Order MinHash.

A sketch of a text takes the few word shingles with the smallest hashes,
repeated shingles told apart by occurrence, and keeps them in text order. Two
texts share a sketch when they have the same shingles in the same order, so
the chance follows their edit similarity and not just their common content.
Each of several sketches puts a text into a bucket.

Within a bucket each text is compared with the hub, the text that most others
share buckets with. That joins most copies. Then the texts of each bucket that
are not in its largest group meet all texts of other groups there, block by
block, so every two texts that share a bucket end in one group or have been
compared. Only pairs that are already in one group are left out.

Candidates are verified by aligning their shingles in order, within a band
that no pair above the threshold can leave.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from stratolake.llm.components import components
from stratolake.llm.shingles import joined_words, mixed, shingles, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, texts miss each other in all sketches once in 40,000 times.
SKETCHES = 20
SHINGLES_IN_SKETCH = 4
#: Texts of one block; a task compares two blocks at a time.
BLOCK = 256

_FACTORS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def sketches(hashes: np.ndarray) -> np.ndarray:
    """For each sketch a hash of the smallest shingles in text order."""
    size = min(SHINGLES_IN_SKETCH, len(hashes))
    if not size:
        return np.zeros(0, np.int64)
    drawn = hashes * _FACTORS[:, None]
    least = np.argpartition(drawn, size - 1, axis=1)[:, :size] if size < len(hashes) else np.tile(np.arange(size), (SKETCHES, 1))
    chosen, out = hashes[np.sort(least, axis=1)], _FACTORS.copy()
    for i in range(size):
        out = mixed(out * np.uint64(0xD6E8FEB86659FD93) + chosen[:, i])
    return out.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Shingles that two texts have in the same order, as a part of all they have; 0 if below the threshold."""
    least = threshold / (1 + threshold) * (len(a) + len(b))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = len(a) + len(b) - 2 * least
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    if len(places) < least - 1e-9:
        return 0.0
    if np.any(places[1:] < places[:-1]):
        ends: list[int] = []  # the smallest last place of an ascending run of each length
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        places = ends
    similarity = len(places) / max(1, len(a) + len(b) - len(places))
    return similarity if similarity >= threshold - 1e-9 else 0.0


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes, found = [], [], []
        for text in batch.column(1):
            text = joined_words(text.as_py())
            hashes = shingles(word_hashes(text), SHINGLE)
            nodes.append(hashlib.md5(text).digest())
            sizes.append(len(hashes))
            found.append(sketches(hashes))
        offsets = pa.array(np.cumsum([0, *map(len, found)], dtype=np.int32))
        columns = [pa.array(nodes, pa.binary()), pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "node", "size", "buckets"])


def _tokenised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [joined_words(t.as_py()) for t in batch.column(0)]
        nodes = pa.array([hashlib.md5(t).digest() for t in texts], pa.binary())
        tokens = pa.array([word_hashes(t).astype(np.uint32).tobytes() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([nodes, tokens], ["node", "tokens"])


def _verified(threshold: float):
    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = lambda tokens: shingles(mixed(np.frombuffer(tokens.as_buffer(), np.uint32).astype(np.uint64)), SHINGLE)
        for batch in batches:
            alike = [aligned_similarity(of(a), of(b), threshold) for a, b in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alike)], ["a", "b", "similarity"])

    return verified


def _linked(nodes: list[bytes], groups: list[bytes], right: np.ndarray, texts: list[np.ndarray], threshold: float) -> Iterator[tuple[bytes, bytes, float]]:
    """Links between texts of different groups: of the left block with the right one, or among themselves without one."""
    sizes = np.array([len(t) for t in texts])
    _, group = np.unique(np.array([g.hex() for g in groups]), return_inverse=True)
    distinct, ids = np.unique(np.concatenate(texts), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    has = np.zeros(len(distinct), bool)
    for i in np.flatnonzero(~right):
        first = int(np.argmax(right)) if right.any() else i + 1
        if first == len(texts) or np.all(group[first:] == group[i]):
            continue
        own = ids[starts[i] : starts[i + 1]]
        has[own] = True
        common = np.add.reduceat(has[ids[starts[first] :]], starts[first:-1] - starts[first], dtype=np.int64)
        has[own] = False
        enough = common >= threshold / (1 + threshold) * (sizes[i] + sizes[first:]) - 1e-9
        for j in first + np.flatnonzero(enough):
            if group[i] != group[j] and (similarity := aligned_similarity(texts[i], texts[j], threshold)):
                group[group == group[j]] = group[i]
                yield nodes[i], nodes[j], similarity


def _compared(threshold: float):
    """Compares the texts of each cell; rows come sorted by cell, left blocks first."""

    def links(rows: list[tuple]) -> pa.RecordBatch:
        _, right, nodes, groups, tokens = zip(*rows)
        texts = [shingles(mixed(np.frombuffer(t, np.uint32).astype(np.uint64)), SHINGLE) for t in tokens]
        found = list(_linked(nodes, groups, np.array(right), texts, threshold))
        columns = zip(*found) if found else ([], [], [])
        types = (pa.binary(), pa.binary(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "similarity"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, cell in groupby(rows, itemgetter(0)):
            yield links(list(cell))

    return compared


def near_links(sketched: DataFrame, texts: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(a, b, similarity): verified links that join the near copies among distinct texts.

    ``sketched`` has (key, node, size, buckets), ``texts`` has (key, text).
    """
    nodes = sketched.groupBy("node").agg(F.min("key").alias("key"), F.first("size").alias("size"), F.first("buckets").alias("buckets"))
    placed = nodes.select("node", "key", "size", F.explode("buckets").alias("bucket"))
    crowded = placed.groupBy("bucket").agg(F.count("*").alias("others")).where("others > 1")
    placed = placed.join(crowded, "bucket").checkpoint()
    fame = placed.groupBy("node").agg(F.sum("others").alias("fame"), F.first("key").alias("key"))
    tokens = (
        texts.join(fame.select("key"), "key").select("text").mapInArrow(_tokenised, "node binary, tokens binary")
        .join(fame.select("node"), "node").dropDuplicates(["node"]).checkpoint()
    )
    placed = placed.join(fame.select("node", "fame"), "node")
    hubs = placed.groupBy("bucket").agg(F.max(F.struct("fame", "node", "size")).alias("hub"))
    placed = placed.join(hubs, "bucket").select("bucket", "node", "size", "others", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size"))
    placed = placed.where("node <> hub").checkpoint()
    side = lambda name: tokens.select(F.col("node").alias(name), F.col("tokens").alias(f"{name}_tokens"))

    within = F.least("size", "hub_size") >= threshold * F.greatest("size", "hub_size") - 1e-9
    pairs = placed.where(within).select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_tokens", "b_tokens")
    links = pairs.mapInArrow(_verified(threshold), "a binary, b binary, similarity double").where("similarity > 0").checkpoint()
    cells = _cells(placed.where("others > 2").select("bucket", "node"), components(links))
    cells = cells.join(tokens, "node").select("cell", "right", "node", "component", "tokens")
    compared = cells.repartition("cell").sortWithinPartitions("cell", "right").mapInArrow(_compared(threshold), links.schema)
    return links.unionByName(compared.checkpoint())


def _cells(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """(cell, right, node, component): pairs of blocks in which all texts of a bucket meet those of other groups.

    The largest group of a bucket has blocks of its own, which do not meet each other.
    """
    members = members.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    groups = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixture = groups.groupBy("bucket").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("largest")).where("all > largest.n")
    small = F.col("all") <= BLOCK
    outer = F.when(small, 1).otherwise(F.ceil((F.col("all") - F.col("largest.n")) / BLOCK))
    inner = F.when(small, 0).otherwise(F.ceil(F.col("largest.n") / BLOCK))
    mixture = mixture.select("bucket", F.col("largest.component").alias("largest"), outer.alias("outer"), inner.alias("inner"))
    inside = (F.col("component") == F.col("largest")) & (F.col("inner") > 0)
    draw = F.xxhash64("node")
    block = F.when(inside, F.col("outer") + F.pmod(draw, F.col("inner"))).otherwise(F.pmod(draw, F.col("outer")))
    met = F.sequence(F.lit(0).cast("long"), F.col("outer") + F.when(inside, 0).otherwise(F.col("inner")) - 1)
    return (
        members.join(mixture, "bucket")
        .select("bucket", "node", "component", block.alias("block"), F.explode(met).alias("other"))
        .select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), (F.col("block") > F.col("other")).alias("right"), "node", "component")
    )


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """(key, group_id, group_size, kept) for every row: its group of near copies and whether it stays.

    ``group_id`` is the smallest key of the group, whose row is kept; of
    repeated rows one. Texts with the same words are copies. Texts without
    words are copies of each other. An empty frame gives an empty frame.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType().add(texts.schema["key"]).add("node", BinaryType()).add("size", IntegerType()).add("buckets", ArrayType(LongType()))
    sketched = texts.mapInArrow(_sketched, schema).checkpoint()
    grouped = components(near_links(sketched, texts, threshold))
    members = sketched.groupBy("key", "node").agg(F.count("*").alias("repeats"))
    members = members.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node")).drop("node")
    groups = members.groupBy("component").agg(F.min("key").alias("group_id"), F.sum("repeats").alias("group_size"))
    return (
        members.join(groups, "component")
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
        .select(
            F.col("key").alias(key),
            "group_id",
            "group_size",
            (F.col("key").eqNullSafe(F.col("group_id")) & (F.col("repeat") == 1)).alias("kept"),
        )
    )


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """The documents that ``near_groups`` keeps, with all their columns.

    Keys should be unique: rows that repeat a key go or stay together.
    """
    groups = near_groups(docs, key, text, threshold)
    dropped = groups.where(~F.col("kept") & ~F.col(key).eqNullSafe(F.col("group_id"))).select(key).distinct()
    return docs.join(dropped, key, "left_anti").select(*docs.columns)
