"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word separators: space and the control characters tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"

#: A side with at most this many short rows may be broadcast (a few MB).
BROADCAST_ROWS = 20_000


def unused_names(frame: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores appended until no column of the frame has it."""
    taken, free = {c.lower() for c in frame.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free


def words(text: Column) -> Column:
    """The words of a text in order; none for null and blank texts."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def small_side(frame: DataFrame) -> DataFrame:
    """The checkpointed frame, marked for broadcast when it has few rows."""
    frame = frame.checkpoint()
    return F.broadcast(frame) if frame.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else frame


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that looks random and depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))
