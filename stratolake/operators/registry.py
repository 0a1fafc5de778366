"""Which registered location a location text means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.operators import conform
from stratolake.operators.revisions import normalized_name
from stratolake.schemas import FORECAST_VARIABLES

# The rows of one text are joined in so many parts, since a single location may hold a tenth of all rows.
PARTS_OF_A_TEXT = 64
MERGED_COLUMNS = ("location_id", "location_name", "date", *FORECAST_VARIABLES, "extracted_at")


def meanings(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """(text, location_id, location_name) for every text that means a registered location.

    A text means the location named exactly so, else the one whose name is
    equal but for case and surrounding white space. Of several the smallest
    name counts, in the order of its UTF-8 bytes, then the smallest id.
    """
    names = locations.groupBy("location_name").agg(F.min("location_id").alias("location_id"))
    place = F.struct("location_name", "location_id")
    alike = names.groupBy(normalized_name(F.col("location_name")).alias("normal")).agg(F.min(place).alias("alike"))
    exact = names.select(F.col("location_name").alias("text"), place.alias("exact"))
    found = texts.withColumn("normal", normalized_name(F.col("text"))).join(exact, "text", "left").join(alike, "normal", "left")
    return found.select("text", F.coalesce("exact", "alike").alias("place")).where("place is not null").select("text", "place.*")


def resolve(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """The raw rows with ``location_id`` and ``location_name`` of the location that their text means; null if none.

    Only the different texts are resolved, not every row.
    """
    known = meanings(raw.select(F.col("location").alias("text")).where("text is not null").distinct(), locations)
    known = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS_OF_A_TEXT - 1))).alias("_known_part"))
    rows = raw.withColumn("_part", F.pmod("_ingest_seq", F.lit(PARTS_OF_A_TEXT)).cast("int"))
    same = (rows["location"] == known["text"]) & (rows["_part"] == known["_known_part"])
    return rows.join(known, same, "left").drop("text", "_part", "_known_part")


def merge_by_location(resolved: DataFrame) -> DataFrame:
    """The last-landed row per registered location and hour, whatever the spelling it was filed under."""
    rows = conform.conform_schema(resolved.where("location_id is not null"))
    return conform.keep_last(rows, ["location_id", "date"]).select(*MERGED_COLUMNS)
