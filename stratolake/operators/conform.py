"""Silver conformance: fixed types and keep-last deduplication.

Casts run in ANSI mode, so a value that cannot be represented (a NaN or
out-of-range weather code) fails the job instead of becoming null. The
survivor of each key is chosen by landing order (``_ingest_seq``), never by
row position, so the result is deterministic on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from stratolake.functions.time import utc_clock_time
from stratolake.schemas import MEASURES

SILVER_KEYS = ("location", "date")
SILVER_COLUMNS = (
    "location",
    "date",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "precipitation_probability",
    "weather_code",
    "extracted_at",
)


def _as_utc_clock(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, TimestampType):
        return utc_clock_time(F.col(name))
    return F.col(name).cast("timestamp_ntz")


def conform_columns(df: DataFrame) -> dict[str, Column]:
    """The Silver casts for whichever of the seven conformed columns are present."""
    casts: dict[str, Column] = {}
    names = set(df.columns)
    if "location" in names:
        casts["location"] = F.col("location").cast("string")
    if "date" in names:
        casts["date"] = _as_utc_clock(df, "date")
    for measure in MEASURES:
        if measure in names:
            casts[measure] = F.col(measure).cast("float")
    if "weather_code" in names:
        casts["weather_code"] = F.col("weather_code").cast("int")
    return casts


def conform_schema(bronze: DataFrame) -> DataFrame:
    """Cast Bronze rows to Silver types in place; every row, column and the order are kept.

    ``date`` becomes ``timestamp_ntz`` holding its UTC clock time; measures
    become 32-bit floats (NaN kept); ``weather_code`` is truncated toward zero.
    """
    return bronze.withColumns(conform_columns(bronze))


def keep_last(df: DataFrame, keys: list[str] | tuple[str, ...], order_by: str = "_ingest_seq") -> DataFrame:
    """The whole row with the largest ``order_by`` per key; null keys count as values.

    Planned as a window with a group limit, so each task keeps only its local
    winners before the shuffle (a map-side reduction), then the final winner
    is chosen after hash partitioning on the keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order_by).desc()))
    return df.withColumn("_keep_rank", rank).where(F.col("_keep_rank") == 1).drop("_keep_rank")


def keep_last_hours(rows: DataFrame) -> DataFrame:
    """The last-landed whole row per (location, date), after one shuffle by location and day.

    Rows are sorted once they are shuffled, not in the task that scans them, so
    its memory does not follow the number of rows in a stored file. The hours
    of a day stay together, so they compress better.
    """
    # As a key too, the day changes no group, but lets the window take the rows as they are dealt.
    dealt = rows.withColumn("_date", F.to_date("date")).repartition("location", "_date")
    return keep_last(dealt, [*SILVER_KEYS, "_date"]).drop("_date")


def dedup_keep_last(raw: DataFrame) -> DataFrame:
    """Keep-last per (location, date) over stored values, without casting."""
    return keep_last_hours(raw)


def silver(bronze: DataFrame, keep_sequence: bool = False, by_day: bool = False) -> DataFrame:
    """Silver: conform types, then keep the last-landed row per (location, date).

    With ``keep_sequence`` the winner's ``_ingest_seq`` is kept as the first
    column, which incremental merges need to compare later landings. With
    ``by_day`` all rows are shuffled once by location and day, so that a day's
    hours stay together: they compress better, and a daily summary of the
    result is reduced before it is shuffled.
    """
    rows = conform_schema(bronze)
    winners = keep_last_hours(rows) if by_day else keep_last(rows, SILVER_KEYS)
    columns = (["_ingest_seq"] if keep_sequence else []) + list(SILVER_COLUMNS)
    return winners.select(*columns)
