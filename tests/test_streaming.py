"""Streaming jobs end with the batch results, and a rerun on the same checkpoint adds nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratolake.operators import conform
from stratolake.plans import medallion, reports
from stratolake.sources.lake import Lake
from stratolake.sources.tables import read_table
from stratolake.streaming import jobs
from tests.oracle import assert_same_rows

QUALITY_COUNTS_SQL = """SELECT extracted_at, count(*) AS row_count,
       count(*) FILTER (WHERE temperature_2m IS NULL OR isnan(temperature_2m)) AS null_temperature,
       count(*) FILTER (WHERE relative_humidity_2m IS NOT NULL AND NOT isnan(relative_humidity_2m)
                        AND (relative_humidity_2m < 0 OR relative_humidity_2m > 100)) AS humidity_out_of_range,
       count(*) FILTER (WHERE location IS NULL) AS null_location,
       count(*) FILTER (WHERE date IS NULL) AS null_date
FROM raw_weather GROUP BY 1"""


def test_streaming_silver_and_restart(spark, odd_dir, lake_dir):
    first = jobs.streaming_silver_upsert(spark, odd_dir, lake_base=lake_dir)
    assert_same_rows(first, medallion.SILVER_SQL, odd_dir, ["location", "date"])
    again = jobs.streaming_silver_upsert(spark, odd_dir, lake_base=lake_dir)
    assert again.count() == first.count()


def test_streaming_quality_counts(spark, small_dir, lake_dir):
    assert_same_rows(jobs.streaming_quality_counts(spark, small_dir, lake_base=lake_dir), QUALITY_COUNTS_SQL,
                     small_dir, ["extracted_at"])


def test_streaming_freshness_equals_batch(spark, small_dir, lake_dir):
    assert_same_rows(jobs.streaming_location_freshness(spark, small_dir, lake_base=lake_dir),
                     reports.LOCATION_FRESHNESS_SQL, small_dir, ["location"])


def test_a_micro_batch_writes_only_the_keys_it_changed(spark, odd_dir, lake_dir, tmp_path):
    raw, lake = spark.read.parquet(f"{odd_dir}/raw_weather.parquet"), Lake(spark, lake_dir)
    first = raw.where("extracted_at < '2024-06-01'")
    parts = str(tmp_path / "parts")
    for rows in (first, raw.where("extracted_at >= '2025-06-01'"), first.limit(50)):
        rows.coalesce(1).write.mode("append").parquet(parts)
        jobs._keep_changes(lake, "quality_counts", jobs.quality_counts(jobs.file_stream(spark, parts, "*.parquet", raw.schema)))
    written = lake.read("gold", "quality_counts")
    touched = [rows.select("extracted_at").distinct().count() for rows in (first, raw.where("extracted_at >= '2025-06-01'"), first.limit(50))]
    assert [written.where(F.col("batch_id") == i).count() for i in range(3)] == touched
    latest = jobs._latest(lake, "quality_counts", ["extracted_at"])
    assert latest.agg(F.sum("row_count")).first()[0] == spark.read.parquet(parts).count()


def test_revision_alerts_against_brute_force(spark, small_dir, lake_dir):

    raw = read_table(spark, small_dir, "raw_weather").toPandas()
    raw = raw[raw.location.notna() & raw.date.notna() & raw.temperature_2m.notna()].sort_values("_ingest_seq")
    expected = set()
    for _, group in raw.groupby(["location", "date"]):
        values = group.temperature_2m.tolist()
        seqs = group._ingest_seq.tolist()
        for i in range(1, len(values)):
            if abs(values[i] - values[i - 1]) > jobs.REVISION_ALERT_THRESHOLD:
                expected.add(int(seqs[i]))
    got = {r._ingest_seq for r in jobs.streaming_revision_alerts(spark, small_dir, lake_base=lake_dir).collect()}
    assert got == expected


def test_later_rows_that_arrive_first_correct_the_alerts(spark, lake_dir):
    from datetime import datetime


    hour, lake = datetime(2024, 5, 1, 12), Lake(spark, lake_dir)
    landed = lambda *rows: spark.createDataFrame(
        [(seq, "A", hour, value, hour) for seq, value in rows],
        "_ingest_seq long, location string, date timestamp, temperature_2m double, extracted_at timestamp_ntz",
    )
    alerts = lambda: [(r._ingest_seq, r.previous_value) for r in jobs.revision_alerts(lake).orderBy("_ingest_seq").collect()]
    assert alerts() == []
    jobs.merge_revisions(lake, landed((4, 20.0), (1, 10.0)))
    assert alerts() == [(4, 10.0)]
    jobs.merge_revisions(lake, landed((3, 18.0), (2, None)))
    jobs.merge_revisions(lake, landed((3, 18.0)))
    assert alerts() == [(3, 10.0)]


def test_streaming_daily_summary_equals_batch(spark, small_dir, lake_dir):
    sql = f"WITH {reports.SUMMARY_BY_NAME_CTE_SQL} SELECT * FROM summary"
    assert_same_rows(jobs.streaming_daily_summary(spark, small_dir, lake_base=lake_dir), sql, small_dir,
                     ["date_key", "location_name"])



def test_a_table_of_part_files_streams_like_one_file(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/raw_weather.parquet").limit(600)
    rows.repartition(3).write.parquet(f"{tmp_path}/parts/raw_weather.parquet")
    streamed = jobs.table_stream(spark, f"{tmp_path}/parts", "raw_weather", rows.schema)
    writer = streamed.writeStream.format("parquet").option("path", f"{tmp_path}/out")
    jobs.run_to_completion(writer, f"{tmp_path}/checkpoint")
    jobs.run_to_completion(writer, f"{tmp_path}/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 600


def test_finalised_days_count_each_hour_once_and_drop_later_rows(spark, small_dir, lake_dir, tmp_path):
    raw = read_table(spark, small_dir, "raw_weather").where("location is not null and date is not null")
    landing = str(tmp_path / "landing")
    raw.coalesce(1).write.parquet(landing)
    run = lambda lake: jobs.run_to_completion(
        jobs.late_row_daily_summary(spark.readStream.schema(raw.schema).parquet(landing)).writeStream.outputMode("append")
        .format("parquet").option("path", lake.path("gold", "days")), lake.path("_checkpoints", "days")
    )
    lake = Lake(spark, lake_dir)
    run(lake)
    stored = lambda: {(r.day, r.location): r.hours for r in lake.read("gold", "days").collect()}
    first = stored()
    hours = conform.silver(raw).groupBy(F.to_date("date").alias("day"), "location").count()
    everything = {(r.day, r.location): r["count"] for r in hours.collect()}
    last_day = max(day for day, _ in first)
    assert first == {k: n for k, n in everything.items() if k[0] <= last_day} and len(first) > 0.9 * len(everything)
    late = raw.where("date < '2025-01-01'").limit(50).withColumn("location", F.lit("made up for this test"))
    late.coalesce(1).write.mode("append").parquet(landing)
    run(lake)
    assert "made up for this test" not in {place for _, place in stored()}
