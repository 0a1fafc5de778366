"""Time and calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first (ISO weekday 1 to 7).
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_clock_time(instant: Column) -> Column:
    """An instant (``timestamp``) as ``timestamp_ntz`` holding its UTC clock time.

    Computed by adding the instant's microseconds since the epoch to the naive
    epoch, so the result is the same in every session time zone.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def epoch_seconds_to_instant(seconds: Column) -> Column:
    """Epoch seconds as a UTC instant (``timestamp``)."""
    return F.timestamp_seconds(seconds)


def date_key(wall_clock: Column) -> Column:
    """``YYYYMMDD`` as an int, from a naive UTC clock time or a date."""
    return (F.year(wall_clock) * 10000 + F.month(wall_clock) * 100 + F.dayofmonth(wall_clock)).cast("int")


def date_key_to_date(key: Column) -> Column:
    """The calendar date of a ``YYYYMMDD`` int key."""
    return F.make_date(
        (key / 10000).cast("int"), ((key / 100) % 100).cast("int"), (key % 100).cast("int")
    )


def iso_weekday(wall_clock: Column) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return (F.weekday(wall_clock) + 1).cast("int")


def day_name(wall_clock: Column) -> Column:
    """Full English day name."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(wall_clock.isNotNull(), F.element_at(names, iso_weekday(wall_clock)))


def month_name(wall_clock: Column) -> Column:
    """Full English month name."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(wall_clock.isNotNull(), F.element_at(names, F.month(wall_clock)))


def hour_of_day(wall_clock: Column) -> Column:
    return F.hour(wall_clock).cast("int")


def ntz_micros(wall_clock: Column) -> Column:
    """Microseconds from the naive epoch to a naive timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), wall_clock)


def ntz_from_micros(micros: Column) -> Column:
    """Inverse of :func:`ntz_micros`."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


HOUR_MICROS = 3_600_000_000


def is_whole_hour(wall_clock: Column) -> Column:
    """True when minutes, seconds and fractions are all zero."""
    return ntz_micros(wall_clock) % F.lit(HOUR_MICROS) == 0


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from one naive timestamp to another."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(float(HOUR_MICROS))
