"""Exact deduplication by Grace hash partitioning.

Records are partitioned by a digest of their content until a bucket fits an
open-addressing table that compares complete content. The first partitioning
is a Spark shuffle; a task whose bucket is still too large partitions it again
into spill files of its own, which vanish as they are closed. Before the
shuffle each task merges the copies it holds, so a text that makes up a third
of all rows crosses the network once per task, not once per row.

Texts are equal when they are identical after every run of spaces and control
characters from tab to carriage return has become one space.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from stratolake.llm.frames import unused_names

#: Arrow bytes that a table may hold before its bucket is partitioned again.
TABLE_BYTES = 32 << 20
SPILL_FILES = 16
ROWS_OUT = 1_000


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 with each run of spaces as one space; null counts as empty."""
    raw = (text or "").encode()
    body = b" ".join(raw.split())
    if not body:
        return b" " if raw else b""
    return b" " * raw[:1].isspace() + body + b" " * raw[-1:].isspace()


class Buckets:
    """Merges rows of equal content. ``names``: the key, text, digest and copies columns."""

    def __init__(self, names: list[str]):
        self.key, self.text, self.digest, self.copies = names

    def table(self, batches: list[pa.RecordBatch]) -> pa.Table:
        """One row for each content: that of the smallest key, with all copies counted.

        A dict is an open-addressing table; it compares complete content
        wherever hashes agree.
        """
        rows = pa.Table.from_batches(batches)
        slots: dict[bytes, int] = {}
        first, copies, digests = [], [], []
        columns = (rows.column(c) for c in (self.text, self.key, self.copies))
        keys = rows.column(self.key).to_pylist()
        for i, (text, key, n) in enumerate(zip(*(chain.from_iterable(c.to_pylist() for c in x.chunks) for x in columns))):
            slot = slots.setdefault(content := normalised(text), len(slots))
            if slot == len(first):
                first.append(i)
                copies.append(n)
                digests.append(hashlib.sha256(content).digest())
                continue
            copies[slot] += n
            kept = keys[first[slot]]
            if key is not None and (kept is None or key < kept):
                first[slot] = i
        merged = rows.take(pa.array(first, pa.int64()))
        for name, values, kind in ((self.copies, copies, pa.int64()), (self.digest, digests, pa.binary())):
            merged = merged.set_column(merged.schema.get_field_index(name), name, pa.array(values, kind))
        return merged

    def merge_passing(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merges the copies that arrive close to each other, in bounded memory."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > TABLE_BYTES:
                yield from self.table(held).to_batches(ROWS_OUT)
                held, size = [], 0
        if held:
            yield from self.table(held).to_batches(ROWS_OUT)

    def merge_all(self, batches: Iterable[pa.RecordBatch], depth: int = 0) -> Iterator[pa.RecordBatch]:
        """Merges all copies, partitioning by the digest for as long as a bucket doesn't fit its table."""
        held, size, batches = [], 0, iter(batches)
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > TABLE_BYTES:
                merged = self.table(held).combine_chunks()
                held, size = merged.to_batches(ROWS_OUT), merged.nbytes
                if size > TABLE_BYTES // 2 and len(merged) > 1:
                    for file in self.spilled(chain(held, batches), batch.schema, depth):
                        with file, pa.ipc.open_stream(file) as bucket:
                            yield from self.merge_all(bucket, depth + 1)
                    return
        if held:
            yield from self.table(held).to_batches(ROWS_OUT)

    def spilled(self, batches: Iterable[pa.RecordBatch], schema: pa.Schema, depth: int) -> list:
        """Unnamed files, each with the rows of one bucket."""
        files = [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
        writers = [pa.ipc.new_stream(file, schema) for file in files]
        for batch in batches:
            buckets = [d[depth % 32] % SPILL_FILES for d in batch.column(self.digest).to_pylist()]
            for bucket in set(buckets):
                rows = pa.array([i for i, b in enumerate(buckets) if b == bucket], pa.int64())
                writers[bucket].write_batch(pa.RecordBatch.from_arrays(batch.take(rows).columns, schema=schema))
        for writer, file in zip(writers, files):
            writer.close()
            file.seek(0)
        return files


def unique_rows(docs: DataFrame, key: str = "doc_id", text: str = "text", digest: str = "digest", copies: str = "copies") -> DataFrame:
    """Of rows with equal texts the one with the smallest key, its digest and the number of copies.

    Null keys come last; which of several rows with the same key and text stays
    is left open, but only one does. All columns are kept, except that
    ``digest`` and ``copies`` replace those of the same name. An empty frame
    gives an empty frame.
    """
    docs = docs.drop(digest, copies)
    rows = docs.withColumns({digest: F.lit(None).cast("binary"), copies: F.lit(1).cast("long")})
    buckets = Buckets([key, text, digest, copies])
    return (
        rows.mapInArrow(buckets.merge_passing, rows.schema)
        .repartition(F.col(digest))
        .mapInArrow(buckets.merge_all, rows.schema)
    )


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, keep_key, group_size, kept, digest) for every row, dropped ones too.

    Of repeated rows with the same key and text one is kept at most.
    """
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType().add(narrow.schema["key"]).add("digest", BinaryType())

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [hashlib.sha256(normalised(t.as_py())).digest() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(values, pa.binary())], ["key", "digest"])

    members = narrow.mapInArrow(digests, schema).groupBy("key", "digest").agg(F.count("*").alias("repeats"))
    groups = unique_rows(narrow, "key").where("copies > 1").select("digest", F.col("key").alias("keep_key"), "copies")
    alone = F.col("copies").isNull()
    return (
        members.join(groups, "digest", "left")
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
        .select(
            "key",
            F.when(alone, F.col("key")).otherwise(F.col("keep_key")).alias("keep_key"),
            F.coalesce("copies", F.lit(1)).alias("group_size"),
            (alone | (F.col("key").eqNullSafe(F.col("keep_key")) & (F.col("repeat") == 1))).alias("kept"),
            "digest",
        )
    )
