"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

Within a piece of text the pair with the lowest rank is merged first, the
leftmost of equals. The queue keeps a bucket of positions for each rank and two
levels of bitmaps over the buckets; finding the lowest set bit in each gives
the next rank, however many pairs wait. Positions refer to a linked list of
tokens, and those whose pair has changed since are skipped. The time for a
piece grows almost in proportion to its length, so a piece of a megabyte
(digits, dashes, one endless word) is no special case.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

#: Splits text into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BITS = 256
#: Pieces whose ids a worker remembers.
REMEMBERED_PIECES = 500_000
#: Longer pieces rarely come again.
REMEMBERED_CHARACTERS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with a base64 token and its rank in each line.

    The file is opened on the driver; its size, a few MB at most, bounds what is sent to the tasks.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Encoder(dict):
    """Maps a piece of text to its ids as packed 32-bit integers; remembers those of short pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.ranks = ranks
        self.of_two = [ranks.get(bytes((i >> 8, i & 255))) for i in range(1 << 16)]
        self.leaves = [0] * (max(ranks.values(), default=0) // LEAF_BITS + 1)

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            ids = np.array([whole] if whole is not None else self.merged(raw), np.int32).tobytes()
        if len(piece) <= REMEMBERED_CHARACTERS:
            if len(self) >= REMEMBERED_PIECES // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def merged(self, raw: bytes) -> list[int]:
        ranks, leaves, top, size = self.ranks.get, self.leaves, 0, len(raw)
        buckets: dict[int, list[int]] = {}  # by rank, the positions where a pair of that rank starts
        after = list(range(1, size + 1))  # where the token that starts here ends and the next one starts
        before = list(range(-1, size))
        of_two = self.of_two
        pair = [of_two[a << 8 | b] for a, b in zip(raw, raw[1:])]
        pair.append(None)
        fresh = [(rank, i) for i, rank in enumerate(pair) if rank is not None]
        while fresh or top:
            for rank, i in fresh:
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    leaves[rank // LEAF_BITS] |= 1 << rank % LEAF_BITS
                    top |= 1 << rank // LEAF_BITS
            # The lowest set bit of the top level names a leaf; the lowest in the leaf, the rank.
            leaf = (top & -top).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf * LEAF_BITS + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            fresh = []
            if pair[i] != rank:  # one of its tokens has been merged meanwhile
                continue
            middle = after[i]
            end = after[i] = after[middle]
            pair[middle] = None
            before[end] = i
            if end < size:
                pair[i] = rank = ranks(raw[i : after[end]])
                if rank is not None:
                    fresh.append((rank, i))
            else:
                pair[i] = None
            if i:
                left = before[i]
                pair[left] = rank = ranks(raw[left:end])
                if rank is not None:
                    fresh.append((rank, left))
        ids, i = [], 0
        while i < size:
            ids.append(ranks(raw[i : after[i]]))
            i = after[i]
        return ids


def _arrow_map(frame: DataFrame, column: str, out: str, kind, convert) -> DataFrame:
    """Adds ``out``, made from the values of a column a batch at a time; it replaces a column of that name."""
    rest = [c for c in frame.columns if c != out]
    schema = StructType([frame.schema[c] for c in rest]).add(out, kind)

    def mapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = convert()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), turn(part.column(column))], [*rest, out])

    return frame.mapInArrow(mapped, schema)


def encode(frame: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """Adds the token ids of each text; null and empty texts have none.

    Special tokens in a text are ordinary text. Every single byte must be in
    the vocabulary, so every text can be encoded.
    """
    table, name = frame.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def convert():
        pieces, encoder = regex.compile(pattern).findall, _remembered(name, table)

        def ids_of(texts: pa.Array) -> pa.Array:
            found = [b"".join(map(encoder.__getitem__, pieces(t.as_py() or ""))) for t in texts]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))

        return ids_of

    return _arrow_map(frame, text, ids, ArrayType(IntegerType()), convert)


#: The last encoder of this worker process by the name of its vocabulary, kept from task to task.
_ENCODERS: dict[str, Encoder] = {}


def _remembered(name: str, table) -> Encoder:
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(table.value)
    return _ENCODERS[name]


def decode(frame: DataFrame, ranks: dict[bytes, int], ids: str = "ids", raw: str = "decoded") -> DataFrame:
    """Adds the bytes that each list of ids stands for; a null list has none."""
    table = frame.sparkSession.sparkContext.broadcast(ranks)

    def convert():
        tokens = {i: token for token, i in table.value.items()}

        def bytes_of(lists: pa.Array) -> pa.Array:
            return pa.array([b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist() if x.is_valid else ())) for x in lists], pa.binary())

        return bytes_of

    return _arrow_map(frame, ids, raw, BinaryType(), convert)
