"""Streaming ingest, keyed upserts, stateful aggregates and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratolake.functions.numeric import is_finite_value
from stratolake.functions.time import date_key, utc_clock_time
from stratolake.operators import conform
from stratolake.operators import payloads as payload_ops
from stratolake.plans import incremental, medallion
from stratolake.schemas import FORECAST_PAYLOADS, PAYLOAD_BODIES, RAW_WEATHER
from stratolake.sources import bodies
from stratolake.sources.lake import Lake

REVISION_ALERT_THRESHOLD = 5.0
# A micro-batch takes files up to this size in all, so many small files make few of them.
BYTES_PER_TRIGGER = 8 << 30


def file_stream(
    spark: SparkSession, folder: str, pattern: str, schema, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Files of ``folder`` whose names match ``pattern``, as a stream with a declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("pathGlobFilter", pattern)
        .parquet(folder)
    )


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """The table ``<name>.parquet`` as a stream, whether it is one file or a folder of part files."""
    path = f"{data_dir}/{name}.parquet"
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return file_stream(spark, path, "*.parquet", schema, bytes_per_trigger)
    return file_stream(spark, data_dir, f"{name}.parquet", schema, bytes_per_trigger)


def run_to_completion(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(lake: Lake, layer: str, name: str, fn):
    """foreachBatch sink whose output for batch ``i`` lives in ``batch_id=i`` (overwritten on replay).

    The frames are written in the order given, so a reader of the last one sees
    a batch only once the others hold it too.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        for (sink_layer, sink_name), frame in fn(batch).items():
            frame.write.mode("overwrite").parquet(lake.path(sink_layer, f"{sink_name}/batch_id={batch_id}"))

    return write


def _read_batches(lake: Lake, layer: str, name: str, schema) -> DataFrame:
    path = lake.path(layer, name)
    if not lake.exists(layer, name):
        return lake.spark.createDataFrame([], schema)
    return lake.spark.read.parquet(path).drop("batch_id")


# ---------------------------------------------------------------------------
# Ingest streams.


def stream_payload_ingest(lake: Lake, source: DataFrame) -> None:
    def split(batch: DataFrame) -> dict:
        rows, rejected = payload_ops.expand_with_quarantine(batch)
        return {("quarantine", "payloads"): rejected, ("bronze", "hourly_rows"): rows}

    writer = source.writeStream.foreachBatch(_batch_writer(lake, "bronze", "hourly_rows", split))
    run_to_completion(writer, lake.path("_checkpoints", "payload_ingest"))


def streaming_payload_ingest(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    lake = medallion._lake(spark, lake_base, "stream_payloads")
    stream_payload_ingest(lake, table_stream(spark, data_dir, "forecast_payloads", FORECAST_PAYLOADS))
    return lake.read("bronze", "hourly_rows").select(*payload_ops.HOURLY_COLUMNS)


def stream_body_ingest(lake: Lake, source: DataFrame) -> None:
    def split(batch: DataFrame) -> dict:
        good, rejected = bodies.scan_bodies(batch)
        return {("quarantine", "bodies"): rejected, ("bronze", "parsed_bodies"): good}

    writer = source.writeStream.foreachBatch(_batch_writer(lake, "bronze", "parsed_bodies", split))
    run_to_completion(writer, lake.path("_checkpoints", "body_ingest"))


def streaming_body_ingest(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    lake = medallion._lake(spark, lake_base, "stream_bodies")
    stream_body_ingest(lake, table_stream(spark, data_dir, "payload_bodies", PAYLOAD_BODIES))
    return lake.read("bronze", "parsed_bodies").select(*bodies.PARSED_COLUMNS)


# ---------------------------------------------------------------------------
# Keyed upserts: Silver and the daily summary.


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    medallion.configure(spark)
    return table_stream(spark, data_dir, "raw_weather", RAW_WEATHER)


def stream_silver_upsert(lake: Lake, source: DataFrame, refresh_summary: bool = False) -> None:
    """Merge each micro-batch into the day-partitioned Silver (and optionally
    recompute the summary days it touched)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if not lake.exists(*incremental.SILVER_BY_DAY):
            incremental.write_silver_by_day(lake, batch)
            days = batch.select(date_key(utc_clock_time(F.col("date"))).alias("_day")).distinct()
        else:
            days = incremental.merge_into_silver(lake, batch)
        if refresh_summary:
            if lake.exists(*incremental.SUMMARY_BY_DAY):
                incremental.refresh_summary_days(lake, days)
            else:
                incremental.publish_summary_by_day(lake, incremental.read_silver_by_day(lake))

    writer = source.writeStream.foreachBatch(upsert)
    name = "summary_upsert" if refresh_summary else "silver_upsert"
    run_to_completion(writer, lake.path("_checkpoints", name))


def streaming_silver_upsert(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    lake = medallion._lake(spark, lake_base, "stream_silver")
    stream_silver_upsert(lake, _raw_stream(spark, data_dir))
    return incremental.read_silver_by_day(lake)


def streaming_daily_summary(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    lake = medallion._lake(spark, lake_base, "stream_summary")
    stream_silver_upsert(lake, _raw_stream(spark, data_dir), refresh_summary=True)
    return incremental.read_summary_by_day(lake)


# ---------------------------------------------------------------------------
# Stateful aggregates.


def _keep_changes(lake: Lake, name: str, state: DataFrame) -> None:
    """Write, for each micro-batch, the keys that it changed with their new values.

    The state store holds all keys; a micro-batch writes no other key than its
    own. A replayed one replaces what it wrote.
    """
    changes = _batch_writer(lake, "gold", name, lambda batch: {("gold", name): batch})
    run_to_completion(state.writeStream.outputMode("update").foreachBatch(changes), lake.path("_checkpoints", name))


def _latest(lake: Lake, name: str, keys: list[str]) -> DataFrame:
    """The last value written for every key."""
    return conform.keep_last(lake.read("gold", name), keys, "batch_id").drop("batch_id")


def stream_location_batches(lake: Lake, source: DataFrame) -> None:
    """State per (location, batch): its hour range and volume; a location's
    batch count is the number of its states."""
    state = (
        source.where(F.col("location").isNotNull())
        .groupBy("location", "extracted_at")
        .agg(F.min("date").alias("first_hour"), F.max("date").alias("last_hour"), F.count(F.lit(1)).alias("row_count"))
    )
    _keep_changes(lake, "location_batches", state)


def streaming_location_freshness(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    lake = medallion._lake(spark, lake_base, "stream_freshness")
    stream_location_batches(lake, _raw_stream(spark, data_dir))
    return (
        _latest(lake, "location_batches", ["location", "extracted_at"])
        .groupBy("location")
        .agg(
            F.max("extracted_at").alias("last_extracted_at"),
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.sum("row_count").alias("row_count"),
            F.count(F.lit(1)).alias("batch_count"),
        )
    )


def quality_counts(source: DataFrame) -> DataFrame:
    h = F.col("relative_humidity_2m")
    return source.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(~is_finite_value(F.col("temperature_2m")), 1)).alias("null_temperature"),
        F.count(F.when(is_finite_value(h) & ((h < 0) | (h > 100)), 1)).alias("humidity_out_of_range"),
        F.count(F.when(F.col("location").isNull(), 1)).alias("null_location"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("null_date"),
    )


def streaming_quality_counts(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    lake = medallion._lake(spark, lake_base, "stream_quality")
    _keep_changes(lake, "quality_counts", quality_counts(_raw_stream(spark, data_dir)))
    return _latest(lake, "quality_counts", ["extracted_at"])


def late_row_daily_summary(source: DataFrame, watermark: str = "2 days") -> DataFrame:
    """Daily summaries per location by event time, over the last-landed row of each hour.

    The state holds one entry per day and location, with the values landed for
    it, until the watermark has passed the day. Rows that arrive after that
    are dropped. Revised hours are told apart only once, when the day is final.
    """
    rows = source.where(F.col("location").isNotNull() & F.col("date").isNotNull()).withWatermark("date", watermark)
    value = F.struct(F.unix_micros("date").alias("hour"), "_ingest_seq", "temperature_2m", "precipitation")
    days = rows.groupBy(F.window("date", "1 day").alias("day"), "location").agg(F.sort_array(F.collect_list(value)).alias("landed"))
    # In order of hour and landing, an hour's last row is the one before another hour.
    following = F.expr("transform(landed, (row, i) -> get(landed, i + 1).hour)")
    last = F.filter(F.arrays_zip("landed", following.alias("next")), lambda r: ~r["landed"]["hour"].eqNullSafe(r["next"]))
    hours = days.select("day", "location", F.transform(last, lambda r: r["landed"]).alias("hours"))
    temperatures = F.col("hours.temperature_2m")
    rain = F.filter("hours.precipitation", lambda p: p.isNotNull())
    return hours.select(
        F.to_date(utc_clock_time(F.col("day.start"))).alias("day"),
        "location",
        F.size("hours").cast("long").alias("hours"),
        F.coalesce(F.array_max(F.filter(temperatures, lambda t: ~F.isnan(t))), F.array_max(temperatures)).alias("max_temperature"),
        F.array_min(temperatures).alias("min_temperature"),
        F.when(F.size(rain) > 0, F.aggregate(rain, F.lit(0.0), lambda total, p: total + p)).alias("total_precipitation"),
    )


def streaming_late_row_drop(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    lake = medallion._lake(spark, lake_base, "stream_late_rows")
    summary = late_row_daily_summary(_raw_stream(spark, data_dir))
    writer = summary.writeStream.outputMode("append").foreachBatch(
        _batch_writer(lake, "gold", "finalised_days", lambda b: {("gold", "finalised_days"): b})
    )
    run_to_completion(writer, lake.path("_checkpoints", "late_rows"))
    return lake.read("gold", "finalised_days").drop("batch_id") if lake.exists("gold", "finalised_days") else (
        spark.createDataFrame([], "day date, location string, hours bigint, max_temperature double, "
                              "min_temperature double, total_precipitation double")
    )


# ---------------------------------------------------------------------------
# Revision alerts over the values landed so far, kept by day.

REVISIONS_BY_DAY = ("gold", "temperature_revisions_by_day")


def merge_revisions(lake: Lake, batch: DataFrame) -> None:
    """Add a batch of Bronze rows to the stored temperatures, each with the value landed before it.

    The days of the batch are rewritten, so rows may arrive in any order, and a
    replayed batch changes nothing.
    """
    values = batch.where(
        F.col("location").isNotNull() & F.col("date").isNotNull() & is_finite_value(F.col("temperature_2m"))
    ).select("_ingest_seq", "location", "date", F.col("temperature_2m").alias("new_value"), "extracted_at")
    values = values.withColumn("_day", date_key(utc_clock_time(F.col("date"))))
    if lake.exists(*REVISIONS_BY_DAY):
        stored = incremental.of_days(lake.read(*REVISIONS_BY_DAY), values)
        values = stored.drop("previous_value").unionByName(values)
    # Both steps below work within an hour of a location, so one shuffle serves them.
    values = values.repartition("location", "date").dropDuplicates(["location", "date", "_ingest_seq"])
    landed = Window.partitionBy("location", "date").orderBy("_ingest_seq")
    values = values.withColumn("previous_value", F.lag("new_value").over(landed))
    lake.replace(values, *REVISIONS_BY_DAY, partition_by=["_day"], only_written_partitions=True)


def revision_alerts(lake: Lake) -> DataFrame:
    """Stored temperatures that differ by more than the threshold from the value landed before."""
    schema = (
        "_ingest_seq bigint, location string, date timestamp, previous_value double, new_value double, "
        "extracted_at timestamp_ntz"
    )
    if not lake.exists(*REVISIONS_BY_DAY):
        return lake.spark.createDataFrame([], schema)
    moved = F.abs(F.col("new_value") - F.col("previous_value")) > REVISION_ALERT_THRESHOLD
    return lake.read(*REVISIONS_BY_DAY).where(moved).select(
        "_ingest_seq", "location", "date", "previous_value", "new_value", "extracted_at"
    )


def stream_revisions(lake: Lake, source: DataFrame) -> None:
    writer = source.writeStream.foreachBatch(lambda batch, _: merge_revisions(lake, batch))
    run_to_completion(writer, lake.path("_checkpoints", "revision_alerts"))


def streaming_revision_alerts(spark: SparkSession, data_dir: str, lake_base: str | None = None) -> DataFrame:
    lake = medallion._lake(spark, lake_base, "stream_alerts")
    stream_revisions(lake, _raw_stream(spark, data_dir))
    return revision_alerts(lake)
