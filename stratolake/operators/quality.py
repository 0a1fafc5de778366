"""Data-quality checks over the lake's layers; checks read data and change none.

Schema checks compare metadata; count and uniqueness checks are aggregates
whose single-row results are combined on the driver (a handful of numbers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA_ISSUE_SCHEMA = "table_name string, column_name string, issue string, expected_type string, actual_type string"


def schema_issues(table_name: str, actual: StructType, declared: StructType) -> list[tuple]:
    """Declared-but-missing, mistyped and undeclared columns (names compared exactly)."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    issues = []
    for name, dtype in want.items():
        if name not in have:
            issues.append((table_name, name, "missing", dtype.simpleString(), None))
        elif have[name] != dtype:
            issues.append((table_name, name, "type", dtype.simpleString(), have[name].simpleString()))
    for name, dtype in have.items():
        if name not in want:
            issues.append((table_name, name, "extra", None, dtype.simpleString()))
    return issues


def schema_check(spark: SparkSession, tables: dict[str, tuple[DataFrame, StructType]]) -> DataFrame:
    rows = []
    for name, (df, declared) in tables.items():
        rows.extend(schema_issues(name, df.schema, declared))
    return spark.createDataFrame(rows, SCHEMA_ISSUE_SCHEMA)


def schema_mismatch_count(actual: StructType, declared: StructType) -> int:
    """Declared columns that are missing or of another type."""
    return sum(1 for issue in schema_issues("", actual, declared) if issue[2] in ("missing", "type"))


def layer_counts(bronze: DataFrame, silver: DataFrame, fact: DataFrame) -> dict[str, int]:
    """Row counts of the layers and the components that explain their differences."""
    b = bronze.agg(F.count(F.lit(1)).alias("rows")).first()["rows"]
    keys = bronze.select("location", "date").distinct().count()
    s = silver.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("location").isNull(), 1)).alias("null_location")
    ).first()
    f = fact.count()
    return {
        "bronze_rows": b,
        "distinct_keys": keys,
        "silver_rows": s["rows"],
        "null_location_rows": s["null_location"],
        "fact_rows": f,
    }


LAYER_RECONCILE_SCHEMA = (
    "bronze_rows bigint, duplicate_rows bigint, silver_rows bigint, null_location_rows bigint, "
    "fact_rows bigint, balanced boolean"
)


def layer_count_reconcile(spark: SparkSession, bronze: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    c = layer_counts(bronze, silver, fact)
    duplicates = c["bronze_rows"] - c["distinct_keys"]
    balanced = (
        c["bronze_rows"] - duplicates == c["silver_rows"]
        and c["silver_rows"] - c["null_location_rows"] == c["fact_rows"]
    )
    row = (c["bronze_rows"], duplicates, c["silver_rows"], c["null_location_rows"], c["fact_rows"], balanced)
    return spark.createDataFrame([row], LAYER_RECONCILE_SCHEMA)


def duplicate_key_count(silver: DataFrame) -> int:
    return silver.groupBy("location", "date").count().where(F.col("count") > 1).count()


def humidity_out_of_range(silver: DataFrame) -> int:
    h = F.col("relative_humidity_2m")
    return silver.where(h.isNotNull() & ~F.isnan(h) & ((h < 0) | (h > 100))).count()


CHECK_SCHEMA = "check_name string, observed bigint, passed boolean"


def quality_report(
    spark: SparkSession,
    bronze: DataFrame,
    silver: DataFrame,
    gold: dict[str, DataFrame],
    declared_bronze: StructType,
    declared_silver: StructType,
    declared_gold: dict[str, StructType],
) -> DataFrame:
    """One row per check: schemas of the three layers, count reconciliation,
    Silver key uniqueness and the humidity range."""
    gold_mismatches = sum(
        schema_mismatch_count(gold[name].schema, declared) for name, declared in declared_gold.items()
    )
    bronze_mismatches = schema_mismatch_count(bronze.schema, declared_bronze)
    silver_mismatches = schema_mismatch_count(silver.schema, declared_silver)
    counts = layer_counts(bronze, silver, gold["fact_weather_hourly"])
    reconciled = (
        counts["silver_rows"] == counts["distinct_keys"]
        and counts["fact_rows"] == counts["silver_rows"] - counts["null_location_rows"]
    )
    duplicates = duplicate_key_count(silver)
    humidity = humidity_out_of_range(silver)
    rows = [
        ("schema_bronze", bronze_mismatches, bronze_mismatches == 0),
        ("schema_silver", silver_mismatches, silver_mismatches == 0),
        ("schema_gold", gold_mismatches, gold_mismatches == 0),
        ("counts_reconcile", counts["bronze_rows"] - counts["silver_rows"], reconciled),
        ("silver_key_unique", duplicates, duplicates == 0),
        ("humidity_range", humidity, humidity == 0),
    ]
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def broken_rules() -> Column:
    """Names of the rules that a Bronze row breaks, in the order in which they stand here.

    A missing measure breaks none; NaN is no humidity, probability or
    precipitation out of range, but is no weather code either.
    """
    def outside(name: str, low: float, high: float) -> Column:
        value = F.col(name)
        return ~F.isnan(value) & ((value < low) | (value > high))

    code = F.col("weather_code")
    rules = {
        "location": F.col("location").isNull(),
        "date": F.col("date").isNull(),
        "humidity": outside("relative_humidity_2m", 0, 100),
        "probability": outside("precipitation_probability", 0, 100),
        "precipitation": outside("precipitation", 0, float("inf")),
        "weather_code": F.isnan(code) | (code >= 2.0**31) | (code <= -(2.0**31) - 1),
    }
    return F.array_compact(F.array(*[F.when(broken, name) for name, broken in rules.items()]))
