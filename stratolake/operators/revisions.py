"""Landing history over Bronze: forecast revisions, replays, freshness and name variants.

These read raw rows, where one location may hold a third of all rows, so
every grouping is keyed at least by (location, hour) or is an aggregate with a
partial phase, never a window over a location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.numeric import is_finite_value
from stratolake.functions.time import HOUR_MICROS, ntz_micros
from stratolake.operators import conform

FORECAST_COLUMNS = ("temperature_2m", "relative_humidity_2m", "precipitation", "precipitation_probability", "weather_code")


def normalized_name(text: Column) -> Column:
    """Leading and trailing white space removed, then lower-cased; accents kept."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _keyed(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("location").isNotNull() & F.col("date").isNotNull())


def forecast_revision_count(raw: DataFrame) -> DataFrame:
    """Runs, rows and different temperatures per location and hour.

    A value counts where it differs from the one before it in sorted order, so
    every row is shuffled once, not once for each kind of value.
    """
    hour = Window.partitionBy("location", "date")
    opens = lambda name: F.col(name).isNotNull() & ~F.col(name).eqNullSafe(F.lag(name).over(hour.orderBy(name)))
    rows = _keyed(raw).select(
        "location", "date", "extracted_at",
        opens("extracted_at").alias("_new_run"), opens("temperature_2m").alias("_new_temperature"),
    )
    return rows.groupBy("location", "date").agg(
        F.count_if("_new_run").alias("runs"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("_new_temperature").alias("distinct_temperatures"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def forecast_revision_spread(raw: DataFrame) -> DataFrame:
    rows = _keyed(raw).where(is_finite_value(F.col("temperature_2m")))
    t = F.col("temperature_2m")
    stats = rows.groupBy("location", "date").agg(
        F.countDistinct("extracted_at").alias("runs"),
        (F.max(t) - F.min(t)).alias("spread"),
        F.min_by(t, F.struct(F.col("extracted_at"), -F.col("_ingest_seq"))).alias("first_value"),
        F.max_by(t, F.struct(F.col("extracted_at"), F.col("_ingest_seq"))).alias("last_value"),
    )
    return stats.where(F.col("runs") >= 2).withColumn("drift", F.col("last_value") - F.col("first_value"))


def replayed_batch_report(raw: DataFrame) -> DataFrame:
    """Sets of rows equal in every column but ``_ingest_seq`` (null = null, NaN = NaN)."""
    others = [c for c in raw.columns if c != "_ingest_seq"]
    # Nearly all rows differ, so they are dealt as they are, each day of a location to one task, and only then grouped.
    dealt = raw.withColumn("_date", F.to_date("date")).repartition("location", "_date")
    copies = dealt.groupBy(*others, "_date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("_ingest_seq").alias("first_seq"),
        F.max("_ingest_seq").alias("last_seq"),
    )
    return copies.where(F.col("copies") >= 2).select(
        "first_seq", "location", "date", "extracted_at", "copies", "last_seq"
    )


def key_uniqueness_check(raw: DataFrame) -> DataFrame:
    """(location, date) keys held by two or more raw rows, with their distinct value versions."""
    version = F.struct(*[F.col(c) for c in FORECAST_COLUMNS])
    return (
        raw.groupBy("location", "date")
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(version).alias("distinct_versions"))
        .where(F.col("row_count") >= 2)
    )


def location_freshness(raw: DataFrame) -> DataFrame:
    return (
        raw.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.max("extracted_at").alias("last_extracted_at"),
            F.min("date").alias("first_hour"),
            F.max("date").alias("last_hour"),
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("extracted_at").alias("batch_count"),
        )
    )


def batch_row_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("row_count"))


def location_name_variants(raw: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct raw texts.

    Texts are first reduced to one row each (with their row counts), so only
    the distinct variants of a name meet in the final group.
    """
    texts = (
        raw.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("normalized_name", normalized_name(F.col("location")))
    )
    return (
        texts.groupBy("normalized_name")
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.array_sort(F.collect_list("location")).alias("variants"),
            F.sum("_rows").alias("row_count"),
        )
        .where(F.col("variant_count") >= 2)
    )


def unregistered_locations(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Raw location texts with no exact registered name, and the name they most likely mean."""
    names = locations.select("location_name").distinct()
    texts = raw.groupBy("location").agg(F.count(F.lit(1)).alias("row_count"))
    unknown = texts.join(names, texts["location"] == names["location_name"], "left_anti")
    suggestions = names.groupBy(normalized_name(F.col("location_name")).alias("_norm")).agg(
        F.min("location_name").alias("suggested_name")
    )
    return (
        unknown.withColumn("_norm", normalized_name(F.col("location")))
        .join(suggestions, "_norm", "left")
        .select("location", "row_count", "suggested_name")
    )


def unregistered_rows(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """The raw rows whose location text is not a registered name (null included)."""
    names = locations.select("location_name").distinct()
    return raw.join(names, raw["location"] == names["location_name"], "left_anti")


def forecast_as_of(raw: DataFrame, cutoff: str) -> DataFrame:
    """Silver as it stood when only rows extracted up to ``cutoff`` existed."""
    seen = raw.where(F.col("extracted_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    return conform.silver(seen, by_day=True)


def null_nan_profile(raw: DataFrame) -> DataFrame:
    """Per column, null and NaN counts, in one scan of the table."""
    fractional = {f.name for f in raw.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggregates = [F.count(F.lit(1)).alias("_total")]
    for name in raw.columns:
        aggregates.append(F.count(F.when(F.col(name).isNull(), 1)).alias(f"_null_{name}"))
        nan = F.count(F.when(F.isnan(F.col(name)), 1)) if name in fractional else F.lit(0).cast("long")
        aggregates.append(nan.alias(f"_nan_{name}"))
    one_row = raw.agg(*aggregates)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"_null_{name}").alias("null_count"),
                F.col(f"_nan_{name}").alias("nan_count"),
            )
            for name in raw.columns
        ]
    )
    return one_row.select(F.inline(entries), F.col("_total").alias("total_rows"))


# Physical ranges: (rule name, column, lower bound, upper bound or None), inclusive.
RANGE_RULES = (
    ("humidity_0_100", "relative_humidity_2m", 0.0, 100.0),
    ("probability_0_100", "precipitation_probability", 0.0, 100.0),
    ("precipitation_nonnegative", "precipitation", 0.0, None),
)


def value_range_check(raw: DataFrame) -> DataFrame:
    aggregates = []
    for rule, column, low, high in RANGE_RULES:
        value = F.col(column)
        checked = is_finite_value(value)
        outside = (value < low) if high is None else ((value < low) | (value > high))
        aggregates += [
            F.count(F.when(checked, 1)).alias(f"_checked_{rule}"),
            F.count(F.when(checked & outside, 1)).alias(f"_violations_{rule}"),
            F.min(F.when(checked, value)).alias(f"_min_{rule}"),
            F.max(F.when(checked, value)).alias(f"_max_{rule}"),
        ]
    entries = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule_name"),
                F.col(f"_checked_{rule}").alias("checked"),
                F.col(f"_violations_{rule}").alias("violations"),
                F.col(f"_min_{rule}").cast("double").alias("min_value"),
                F.col(f"_max_{rule}").cast("double").alias("max_value"),
            )
            for rule, _, _, _ in RANGE_RULES
        ]
    )
    return (
        raw.agg(*aggregates)
        .select(F.inline(entries))
        .withColumn("passed", F.col("violations") == 0)
    )


def forecast_error_by_lead(raw: DataFrame) -> DataFrame:
    """Errors of temperature forecasts per location and days ahead, judged by the last forecast for each hour.

    Replays count once. Ranking and judging share one shuffle on the hour, so a
    location with many rows is spread over its hours.
    """
    newest = Window.partitionBy("location", "date").orderBy(F.desc("extracted_at"), F.desc("_ingest_seq"))
    known = raw.where(F.col("location").isNotNull() & F.col("date").isNotNull() & is_finite_value(F.col("temperature_2m")))
    judged = known.select(
        "location", "date", "extracted_at", "temperature_2m",
        F.lag("extracted_at").over(newest).alias("_newer"),
        F.first("temperature_2m").over(newest).alias("_truth"),
    ).where(F.col("_newer") > F.col("extracted_at"))
    ahead = F.unix_micros("date") - ntz_micros(F.col("extracted_at"))
    error = F.col("temperature_2m") - F.col("_truth")
    errors = judged.select("location", F.floor(ahead / F.lit(24.0 * HOUR_MICROS)).cast("int").alias("lead_days"), error.alias("_error"))
    rounded = lambda value, name: F.round(value, 9).alias(name)
    return errors.groupBy("location", "lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"),
        rounded(F.avg("_error"), "mean_error"),
        rounded(F.avg(F.abs("_error")), "mean_absolute_error"),
        rounded(F.sqrt(F.avg(F.col("_error") * F.col("_error"))), "root_mean_square_error"),
    )


def forecast_bias_correction(raw: DataFrame) -> DataFrame:
    """Temperature forecasts, less the mean error known for their location and lead time when they were made.

    The observation of an hour is the first row extracted at or after it. Of
    replays the last landed counts. Errors are summed per location, lead time
    and extraction time first, so that the running totals pass over times, not
    over rows; rows extracted later never change a correction. The errors and
    the corrected rows come from one shuffle on the hour.
    """
    known = raw.where(F.col("location").isNotNull() & F.col("date").isNotNull() & is_finite_value(F.col("temperature_2m")))
    known = known.select("location", "date", "extracted_at", "_ingest_seq", "temperature_2m").repartition("location", "date")
    hour = Window.partitionBy("location", "date")
    newest = hour.orderBy(F.desc("extracted_at"), F.desc("_ingest_seq"))
    ahead = F.unix_micros("date") - ntz_micros(F.col("extracted_at"))
    seen = F.when(ahead <= 0, F.struct("extracted_at", -F.col("_ingest_seq"), "temperature_2m"))
    judged = known.select(
        "location", "date", "extracted_at", "temperature_2m",
        F.lag("extracted_at").over(newest).alias("_newer"),
        F.min(seen).over(hour).alias("_seen"),
        F.floor(ahead / F.lit(24.0 * HOUR_MICROS)).cast("int").alias("lead_days"),
        (ahead > 0).alias("_forecast"),
    )
    forecasts = judged.where(F.col("_forecast") & ~F.col("extracted_at").eqNullSafe(F.col("_newer")))
    group = ["location", "lead_days"]
    # A forecast asks for the errors known at its extraction; its own error is known from its observation on.
    asked = F.struct("extracted_at", F.lit(None).cast("double").alias("error"))
    known_error = F.struct(F.col("_seen.extracted_at").alias("extracted_at"), (F.col("temperature_2m") - F.col("_seen.temperature_2m")).alias("error"))
    moments = forecasts.select(*group, F.inline(F.array(asked, known_error))).where("extracted_at is not null")
    times = moments.groupBy(*group, "extracted_at").agg(F.sum("error").alias("total"), F.count("error").alias("errors"))
    earlier = Window.partitionBy(*group).orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, -1)
    past = times.select(
        *group, "extracted_at", F.sum("total").over(earlier).alias("_total"), F.coalesce(F.sum("errors").over(earlier), F.lit(0)).alias("past_errors")
    )
    bias = F.when(F.col("past_errors") > 0, F.col("_total") / F.col("past_errors")).otherwise(0.0)
    return forecasts.join(past, [*group, "extracted_at"]).select(
        "location", "date", "extracted_at", "lead_days", "temperature_2m", "past_errors",
        F.round(F.col("temperature_2m") - bias, 9).alias("corrected_temperature"),
    )
