"""Ranked search of texts for the documents that hold an item's words.

A document is a vector of impacts, one for each word that an item asks for: the
more often it has the word for its length, the higher. An item is a vector of
word weights, and a score is their inner product.

Vectors are ordered by length, so that those of a bucket are about as long. By
Cauchy-Schwarz no vector of a bucket can score above the product of its longest
and the item's length, which rules out whole buckets. Inside a bucket, the
highest impact of each word bounds what that word can add: the words that
together can't lift a vector into the best results are only summed for vectors
that other words brought close. What is left is scored exactly in integers.
The longest vectors are searched first and set the bar for the others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.llm.frames import unit_hash
from stratolake.session import scratch_path

#: Text of the items that are searched for at once; their words are broadcast.
ITEM_BYTES = 4_000_000
#: Vectors searched first: those longer than this share of all.
SHORTER = 0.95
#: A text is split into words in parts of about this many bytes.
PART = 4_000_000

#: Letters, digits and all bytes beyond ASCII belong to words; capitals A to Z count as small ones.
_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
    for b in range(256)
)


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size unless a word is longer."""
    start = 0
    while start < len(text):
        end = start + PART
        while end < len(text) and _BYTES[text[end]] != 32:
            end += 1
        yield text[start:end].translate(_BYTES).split()
        start = end


def _lists(values: list[np.ndarray], kind: np.dtype) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.zeros(0, kind)]).astype(kind)))


def _flat(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Items:
    """Words asked for by a block of items (``terms``, ``counts``, in slices of ``starts``), and the weight of every word."""

    terms: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    weights: np.ndarray
    least: np.ndarray
    size: int


def _count_words(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(key, n_terms, terms, counts): all words of a text, and which of the numbered ones it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            totals, terms, counts = [], [], []
            for text in batch.column("text"):
                found: Counter = Counter()
                for part in words(text.as_py() or b""):
                    found.update(part)
                known = found.keys() & numbers.keys()
                totals.append(found.total())
                terms.append(np.array([numbers[t] for t in known], np.int32))
                counts.append(np.array([found[t] for t in known], np.int64))
            columns = [batch.column("key"), pa.array(totals, pa.int64()), _lists(terms, np.int32), _lists(counts, np.int64)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_terms", "terms", "counts"])

    return docs.mapInArrow(counted, "key long, n_terms long, terms array<int>, counts array<long>")


def _documents_with(vectors: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that have each word."""

    def tallied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column(0)), minlength=terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "documents"])

    tally = np.zeros(terms, np.int64)
    found = vectors.select("terms").mapInArrow(tallied, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    for term, documents in found.toLocalIterator():
        tally[term] = documents
    return tally


def _impacts(vectors: DataFrame, weights: np.ndarray, documents: int, all_terms: int) -> DataFrame:
    """(key, terms, impacts, length) of the documents that can score. Both sides share the weights, half and half, in the length."""
    shared = vectors.sparkSession.sparkContext.broadcast(weights)

    def scaled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            terms, counts = _flat(batch.column("terms")), _flat(batch.column("counts"))
            # In Python's integers, since the product may exceed 64 bits.
            norm = np.array([75 + 25 * n * documents // all_terms for n in batch.column("n_terms").to_pylist()], np.int64)
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norm, sizes))
            owner = np.repeat(np.arange(len(batch)), sizes)
            length = np.sqrt(np.bincount(owner, weights[terms] * impacts.astype(np.float64) ** 2, len(batch)))
            lists = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(v)) for v in (terms, impacts)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *lists, pa.array(length)], ["key", "terms", "impacts", "length"])

    return vectors.where("size(terms) > 0").mapInArrow(scaled, "key long, terms array<int>, impacts array<long>, length double").where("length > 0")


class Bucket:
    """Vectors of similar length, by document and by word."""

    def __init__(self, batch: pa.RecordBatch):
        self.keys = batch.column("key").to_numpy(zero_copy_only=False)
        self.length = float(np.max(batch.column("length").to_numpy()))
        sizes = np.diff(batch.column("terms").offsets.to_numpy())
        self.starts = np.append(0, np.cumsum(sizes))
        self.terms, self.impacts = _flat(batch.column("terms")), _flat(batch.column("impacts"))
        order = np.argsort(self.terms, kind="stable")
        self.by_term, self.owners, self.values = self.terms[order], np.repeat(np.arange(len(sizes)), sizes)[order], self.impacts[order]
        self.present, first = np.unique(self.by_term, return_index=True)
        self.first, self.highest = np.append(first, len(order)), np.maximum.reduceat(self.values, first)

    def exact(self, rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Integer scores of some vectors for an item, given as a weight for every word."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[rows] - (ends - sizes), sizes)
        return np.add.reduceat(weight[self.terms[at]] * self.impacts[at], ends - sizes)

    def best(self, terms: np.ndarray, weights: np.ndarray, weight: np.ndarray, least: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(keys, scores) with all vectors that score at least ``least`` and are among the best ``size``."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.present, terms), len(self.present) - 1)
        here = self.present[at] == terms
        at, weights = at[here], weights[here]
        bounds = weights * self.highest[at]
        order = np.argsort(-bounds, kind="stable")
        at, weights = at[order], weights[order]
        # What the words from each one on can add together. Those from ``needed`` on can't do it alone.
        left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        needed = int((left >= least).sum()) if least > 0 else len(at)
        needed = min(needed, len(at))
        if not needed:
            return nothing
        upper = np.zeros(len(self.keys))
        for place, w in zip(at[:needed], weights[:needed]):
            some = slice(self.first[place], self.first[place + 1])
            upper[self.owners[some]] += w * self.values[some]
        candidates = np.flatnonzero((upper > 0) & (upper + left[needed] >= least))
        taken = 4 * size
        while len(candidates):
            some, threshold = candidates, -1.0
            if taken < len(candidates):
                ranked = np.argpartition(-upper[candidates], taken)
                some, threshold = candidates[ranked[:taken]], upper[candidates[ranked[taken]]] + left[needed]
            scores = self.exact(some, weight)
            if threshold < 0 or np.partition(scores, -size)[-size] > threshold:
                return self.keys[some], scores
            taken *= 8
        return nothing


def _search(vectors: DataFrame, items: Items) -> DataFrame:
    """The best documents for every item of the block, as (item, key, score, rank)."""
    shared = vectors.sparkSession.sparkContext.broadcast(items)

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        count = len(items.starts) - 1
        keys, scores = [np.zeros(0, np.int64)] * count, [np.zeros(0, np.int64)] * count
        least, weight = items.least.copy(), np.zeros(len(items.weights), np.int64)
        slices = [slice(*items.starts[i : i + 2]) for i in range(count)]
        lengths = [math.sqrt(float((items.counts[s].astype(float) ** 2 * items.weights[items.terms[s]]).sum())) for s in slices]
        for batch in batches:
            if not len(batch):
                continue
            bucket = Bucket(batch)
            for i, (some, length) in enumerate(zip(slices, lengths)):
                if length * bucket.length * (1 + 1e-9) < least[i]:
                    continue
                terms = items.terms[some]
                weight[terms] = items.counts[some] * items.weights[terms]
                more = bucket.best(terms, weight[terms], weight, least[i], items.size)
                weight[terms] = 0
                ids, found = np.append(keys[i], more[0]), np.append(scores[i], more[1])
                best = np.lexsort((ids, -found))
                best = best[found[best] >= least[i]][: items.size]
                keys[i], scores[i] = ids[best], found[best]
                if len(best) == items.size:
                    least[i] = max(least[i], scores[i][-1])
        item = np.repeat(np.arange(count), [len(k) for k in keys])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (item, np.concatenate(keys), np.concatenate(scores))], ["item", "key", "score"])

    best = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    found = vectors.select("key", "terms", "impacts", "length").mapInArrow(searched, "item long, key long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= items.size)


def _item_block(texts: list[bytes]) -> tuple[dict[bytes, int], np.ndarray, np.ndarray, np.ndarray]:
    """Numbers for the words of the items, and each item's words with their counts."""
    numbers: dict[bytes, int] = {}
    terms, counts, starts = [], [], [0]
    for text in texts:
        asked = Counter(w for part in words(text) for w in part)
        terms += [numbers.setdefault(w, len(numbers)) for w in asked]
        counts += asked.values()
        starts.append(len(terms))
    return numbers, np.array(terms, np.int64), np.array(counts, np.int64), np.array(starts)


def search(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text", best: int = 20
) -> DataFrame:
    """(item, rank, key, score): the ``best`` documents for every item that share a word of some weight with it.

    Words are runs of letters, digits and characters beyond ASCII; only A to Z
    are lower-cased. Equal scores come in order of the key, which must be a
    whole number. Every row counts: repeated items each get their results,
    repeated documents compete with each other. Null and empty texts have no
    words, rows with a null key count in no statistic, and empty tables give no
    rows. Other columns don't matter.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "ranked-search")
    result = items.select(F.col(item).alias(item)).schema.add("rank", "integer").add(key if key != item else f"{key}_", "long").add("score", "long")
    asked = items.select(F.col(item).alias("item_key"), F.coalesce(F.col(query), F.lit("")).cast("binary").alias("text"))
    asked = asked.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    blocks = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES)
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text")).where("key is not null")
    found = None
    for block in range(blocks):
        rows = asked.where(F.floor(unit_hash(F.col("place")) * blocks) == block).select("place", "text").toArrow()
        numbers, terms, counts, starts = _item_block(rows.column("text").to_pylist())
        if not numbers:
            continue
        _count_words(docs, numbers).write.parquet(f"{path}/words-{block}")
        vectors = spark.read.parquet(f"{path}/words-{block}")
        documents, all_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        if not documents:
            continue
        having = _documents_with(vectors, len(numbers))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in having], np.int64)
        by_length = _impacts(vectors, weights, documents, all_terms).repartitionByRange(F.desc("length"), F.xxhash64("key"))
        by_length.sortWithinPartitions(F.desc("length")).write.parquet(f"{path}/vectors-{block}")
        vectors = spark.read.parquet(f"{path}/vectors-{block}")
        long = vectors.agg(F.percentile_approx("length", F.lit(SHORTER), F.lit(1000))).first()[0]
        if long is None:
            continue
        sought = Items(terms, counts, starts, weights, np.ones(len(rows), np.int64), best)
        first = _search(vectors.where(F.col("length") >= long), sought).checkpoint()
        for r in first.where(F.col("rank") == best).select("item", "score").collect():
            sought.least[r.item] = r.score
        every = first.unionByName(_search(vectors.where(F.col("length") < long), sought))
        order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
        places = spark.createDataFrame(pa.table({"item": np.arange(len(rows)), "place": rows.column("place")}))
        ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(places, "item").join(asked, "place")
        ranked = ranked.select("item_key", "rank", "key", "score")
        found = ranked if found is None else found.unionByName(ranked)
    return spark.createDataFrame([], result) if found is None else found.toDF(*result.names)
