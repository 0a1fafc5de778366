"""Raw JSON forecast bodies parsed against a fixed payload schema.

The types are declared, never inferred. A body is accepted when it is exactly
one JSON object whose required fields are present with the declared types: a
quoted number is no number, and text after the object is an error. Rejected
bodies keep their id and a reason, so accepted plus rejected rows account for
every body. A number that is missing or mistyped in an optional field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"(BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))"
#: Each field's type in the result, and a pattern of the types that its JSON value may have.
FIELDS = {
    "location": ("string", "STRING"),
    "latitude": ("double", _NUMBER),
    "longitude": ("double", _NUMBER),
    "start_epoch": ("bigint", "BIGINT"),
    "end_epoch": ("bigint", "BIGINT"),
    "interval_s": ("bigint", "BIGINT"),
    "series": ("array<array<double>>", rf"ARRAY<(VOID|ARRAY<(VOID|{_NUMBER})>)>"),
}
OPTIONAL_FIELDS = ("latitude", "longitude")

NULL_BODY = "null_body"
MALFORMED = "malformed"
MISSING_FIELD = "missing_or_mistyped_field"

PARSED_COLUMNS = (
    "body_id", "received_at", "location", "latitude", "longitude",
    "start_epoch", "end_epoch", "interval_s", "series",
)


def _single_value(body: Column) -> Column:
    """The body as a variant; null unless it is exactly one JSON value.

    The parser stops at the end of the first value. Only a single value can be
    followed by both the end of an array and the end of an object.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.body", "variant"))


def _field(name: str) -> Column:
    kind, pattern = FIELDS[name]
    value = F.try_variant_get("_json", f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value).rlike(f"^{pattern}$"), F.try_variant_get("_json", f"$.{name}", kind))


def _parse(bodies: DataFrame) -> DataFrame:
    parsed = bodies.select("body_id", "received_at", "body", _single_value(F.col("body")).alias("_json"))
    return parsed.select("*", *[_field(name).alias(name) for name in FIELDS])


def _reason() -> Column:
    missing = F.exists("series", lambda values: values.isNull())
    for name in FIELDS:
        if name not in OPTIONAL_FIELDS:
            missing = missing | F.col(name).isNull()
    return (
        F.when(F.col("body").isNull(), F.lit(NULL_BODY))
        .when(F.col("_json").isNull() | ~F.col("body").rlike(r"^\s*\{"), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
    )


def tag_bodies(bodies: DataFrame) -> DataFrame:
    """Every body parsed, with a ``reason`` if it is rejected."""
    return _parse(bodies).withColumn("reason", _reason()).select(*PARSED_COLUMNS, "reason")


def split_bodies(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed payload rows, rejected bodies with ``body_id`` and ``reason``) of stored tagged bodies."""
    return tagged.where("reason is null").select(*PARSED_COLUMNS), tagged.where("reason is not null").select("body_id", "reason")


def scan_bodies(bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two results of :func:`split_bodies`, parsed again for each."""
    return split_bodies(tag_bodies(bodies))
