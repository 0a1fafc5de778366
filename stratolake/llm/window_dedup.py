"""Removal of repeated passages by super-k-mer partitioning.

A window is a run of consecutive words. Every window has a minimiser, the
smallest hash among the shorter word runs in it; equal windows have equal
minimisers, and neighbouring windows mostly share theirs. So consecutive
windows with one minimiser travel as one packed string to the minimiser's
bucket, where sorting the windows counts them exactly.

Two things keep this cheap and even:

- Minimisers that occur in one document only cannot belong to a repeated
  window. A first, narrow pass finds the others, and only their strings travel.
- A bucket of a very common passage is split by document. Each part then
  settles all but its own first occurrence of a window, and these first
  occurrences, one per part and window, are compared by a digest of the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.llm.shingles import joined_words, run_hashes, word_hashes

WINDOW = 50
#: Strings of a bucket before it is split by document.
BUCKET_STRINGS = 500
#: Bytes of strings after which the buckets read so far are settled, and bytes that are split into words at a time.
TOGETHER, SLICE = 2_000_000, 1_000_000


def runs_of_windows(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run of windows that share a minimiser."""
    words = word_hashes(text)
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3
    part = max(1, window // 3)
    least, width, size = run_hashes(words, part), 1, window - part + 1
    while width < size:  # minima of twice as many neighbours each time
        step = min(width, size - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    return least[first].view(np.int64), first, np.diff(np.append(first, len(least)))


def _minimisers(window: int):
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.columns
            runs = [runs_of_windows(joined_words(t.as_py()), window) for t in texts]
            rows = pa.array(np.repeat(np.arange(len(runs)), [len(m) for m, _, _ in runs]))
            minimisers = np.concatenate([m for m, _, _ in runs])
            yield pa.RecordBatch.from_arrays([keys.take(rows), pa.array(minimisers)], ["key", "minimiser"])

    return found


def _packed(window: int):
    """Packs each run of windows whose minimiser several documents have."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, prints, texts, shared = batch.columns
            for row, (text, common) in enumerate(zip(texts, shared)):
                parts = dict(zip(common.values.field("minimiser").to_pylist(), common.values.field("parts").to_pylist()))
                text = joined_words(text.as_py())
                starts = np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1)
                ends = np.append(starts[1:] - 1, len(text))
                runs = [(m, f, n) for m, f, n in zip(*(x.tolist() for x in runs_of_windows(text, window))) if m in parts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([m for m, _, _ in runs], pa.int64()),
                        pa.array([parts[m] for m, _, _ in runs], pa.int32()),
                        pa.array([keys[row].as_py()] * len(runs), pa.int64()),
                        pa.array([prints[row].as_py()] * len(runs), pa.int64()),
                        pa.array([f for _, f, _ in runs], pa.int32()),
                        pa.array([text[starts[f] : ends[f + n + window - 2]] for _, f, n in runs], pa.binary()),
                    ],
                    ["minimiser", "parts", "key", "print", "first", "words"],
                )

    return packed


def number_windows(strings: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for every window, equal for equal windows only; and which string it is from, at which word.

    Words are numbered, then pairs of neighbouring numbers, which stand for runs
    twice as long, until the runs are windows. So windows are compared exactly
    without ever being cut out as strings.
    """
    known: dict[bytes, int] = {}
    parts, sizes = [], []
    for text in strings:
        size, start = 0, 0
        while start <= len(text):
            end = text.find(b" ", start + SLICE)
            words = text[start : end if end >= 0 else len(text)].split(b" ")
            parts.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
            size, start = size + len(words), (end if end >= 0 else len(text)) + 1
        sizes.append(size)
    numbers, length = np.concatenate(parts), 1
    while length < window:
        step = min(length, window - length)
        pairs = numbers[:-step] * (numbers.max() + 1) + numbers[step:]
        numbers, length = np.unique(pairs, return_inverse=True)[1], length + step
    counts = np.array(sizes) - window + 1
    owners = np.repeat(np.arange(len(strings)), counts)
    places = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    return numbers[np.repeat(np.cumsum(sizes) - sizes, counts) + places], owners, places


def _stretches(*changing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every stretch in which none of the arrays changes."""
    changes = np.zeros(len(changing[0]) - 1, bool)
    for values in changing:
        changes |= values[1:] != values[:-1]
    starts = np.append(0, np.flatnonzero(changes) + 1)
    return starts, np.diff(np.append(starts, len(changing[0])))


def settle(strings: list[tuple], window: int) -> Iterator[tuple]:
    """Runs of windows (key, print, first, windows, digest) that an earlier document has, of some whole buckets.

    Strings are (minimiser, parts, key, print, first, words, part). Where other
    parts of a bucket may hold an earlier document, the first occurrences come
    too, with a digest of the window.
    """
    strings.sort(key=lambda s: (s[0], s[6], s[5], s[2]))
    left = []
    for _, same in groupby(strings, lambda s: (s[0], s[6], s[5])):
        first = next(same)
        left.append(first)
        for s in same:
            if s[2] > first[2]:
                yield (*s[2:5], s[5].count(b" ") + 2 - window, None)
            else:  # the same document may hold the string more than once
                left.append(s)
    buckets = np.cumsum([0, *(a[0] != b[0] or a[6] != b[6] for a, b in zip(left[1:], left))])
    numbers, owners, places = number_windows([s[5] for s in left], window)
    keys = np.array([s[2] for s in left])[owners]
    order = np.lexsort((keys, numbers, buckets[owners]))
    groups, sizes = _stretches(buckets[owners][order], numbers[order])
    later = np.empty(len(keys), bool)
    later[order] = keys[order] > np.repeat(keys[order][groups], sizes)
    split = np.array([s[1] > 1 for s in left])[owners]
    # Later windows are joined into runs; first occurrences only where a window repeats itself.
    starts, lengths = _stretches(owners, later, np.where(later | ~split, -1, numbers))
    ends: tuple[int, np.ndarray] = (-1, np.zeros(0, np.int64))
    for start, length in zip(starts.tolist(), lengths.tolist()):
        owner, place = int(owners[start]), int(places[start])
        _, _, key, mark, first, text, _ = left[owner]
        if later[start]:
            yield key, mark, first + place, length, None
        elif split[start]:
            if ends[0] != owner:
                ends = owner, np.append(np.flatnonzero(np.frombuffer(text, np.uint8) == 32), len(text))
            begin = int(ends[1][place - 1]) + 1 if place else 0
            yield key, mark, first + place, length, hashlib.md5(text[begin : ends[1][place + window - 1]]).digest()


def _settled(window: int):
    """Settles sorted buckets, several at a time if they are small."""

    def settled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["key", "print", "first", "windows", "digest"], [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]

        def batch_of(strings: list[tuple]) -> pa.RecordBatch:
            rows = list(settle(strings, window))
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

        waiting: list[tuple] = []
        size = 0
        for row in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            if size > TOGETHER and (row[0], row[6]) != (waiting[-1][0], waiting[-1][6]):
                yield batch_of(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[5])
        if waiting:
            yield batch_of(waiting)

    return settled


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(key, print, first, windows): runs of windows that a document with a smaller key has too.

    ``print`` is a hash of the text, which tells rows with the same key apart.
    Rows with a null key neither lose windows nor make others lose them.
    """
    texts = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("print"), F.col(text).alias("text")
    )
    found = texts.select("key", "text").mapInArrow(_minimisers(window), "key long, minimiser long")
    shared = (
        found.groupBy("minimiser")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("strings"))
        .where("low < high")
        .select("minimiser", F.ceil(F.col("strings") / BUCKET_STRINGS).cast("int").alias("parts"))
    )
    wanted = found.join(shared, "minimiser").groupBy("key").agg(F.collect_set(F.struct("minimiser", "parts")).alias("shared"))
    packed = (
        texts.join(wanted, "key")
        .select("key", "print", "text", "shared")
        .mapInArrow(_packed(window), "minimiser long, parts int, key long, print long, first int, words binary")
        .withColumn("part", F.pmod(F.hash("key"), "parts"))
    )
    settled = (
        packed.repartition("minimiser", "part")
        .sortWithinPartitions("minimiser", "part")
        .mapInArrow(_settled(window), "key long, print long, first int, windows int, digest binary")
        .checkpoint()
    )
    earliest = F.min("key").over(Window.partitionBy("digest"))
    firsts = settled.where("digest is not null").withColumn("earliest", earliest).where("key > earliest")
    return settled.where("digest is null").unionByName(firsts.drop("earliest")).drop("digest")


def _without(window: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                words = joined_words(text.as_py()).split()
                sizes.append(len(words))
                edges = np.zeros(len(words) + 1, np.int64)
                if runs.as_py():
                    first, n = (runs.values.field(f).to_numpy() for f in ("first", "windows"))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + n + window - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["row", "n_words", "n_removed", "kept_text"])

    return cut


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(key, n_words, n_removed, kept_text): each document without the words that repeated windows cover.

    Windows are judged on the texts as given. Words are runs of characters
    other than spaces and tab to carriage return; those kept are joined by one
    space. Null and empty texts have no words, texts shorter than a window stay
    whole, and empty tables give no rows. Rows that repeat a key are judged each by its own text.
    """
    runs = repeated_windows(docs, key, text, window)
    runs = runs.groupBy("key", "print").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    texts = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    return (
        texts.join(runs, ["key", "print"], "left")
        .select("key", "text", "runs")
        .mapInArrow(_without(window), "row long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("row", key)
    )
