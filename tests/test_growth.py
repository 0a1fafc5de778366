"""What keeps jobs small as the tables grow: how large parts get, what is shuffled, and what a stream remembers."""

from __future__ import annotations

import glob
import os

import pytest

from pyspark.sql import functions as F

from stratolake.operators import conform, registry, revisions
from stratolake.plans import reports
from stratolake.session import configure
from stratolake.sources.lake import Lake
from stratolake.sources.tables import read_table
from stratolake.streaming import jobs


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_a_scan_deals_many_files_to_many_tasks(spark, tmp_path):
    path = str(tmp_path / "files")
    spark.range(0, 200, 1, 200).write.parquet(path)
    configure(spark)
    assert spark.read.parquet(path).rdd.getNumPartitions() >= 40


def test_the_rows_of_one_location_are_joined_in_many_parts(spark):
    raw = spark.range(640).select(F.col("id").alias("_ingest_seq"), F.lit("Made Up ").alias("location"))  # a name for this test
    names = spark.createDataFrame([(7, "made up")], "location_id long, location_name string")
    resolved = registry.resolve(raw, names)
    assert resolved.where("location_id = 7").count() == 640 and resolved.columns == ["_ingest_seq", "location", "location_name", "location_id"]
    assert "_part" in plan_of(resolved)


def test_revisions_are_counted_without_copies_of_the_rows(spark, small_dir):
    plan = plan_of(revisions.forecast_revision_count(read_table(spark, small_dir, "raw_weather")))
    assert "Expand" not in plan and plan.count("Exchange") == 1


def test_a_bias_and_what_it_corrects_share_one_shuffle_of_the_rows(spark, small_dir):
    corrected = revisions.forecast_bias_correction(read_table(spark, small_dir, "raw_weather"))
    corrected.collect()
    final = plan_of(corrected).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_stored_silver_keeps_the_hours_of_a_day_together(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_weather")
    silver = conform.silver(raw, keep_sequence=True, by_day=True)
    assert plan_of(silver).count("Exchange") == 1
    parts = silver.where("date is not null").select("location", F.to_date("date").alias("day"), F.spark_partition_id().alias("part"))
    assert parts.groupBy("location", "day").agg(F.countDistinct("part").alias("parts")).where("parts > 1").isEmpty()
    assert sorted(map(str, silver.collect())) == sorted(map(str, conform.silver(raw, keep_sequence=True).collect()))


def sorts_only_after_one_shuffle(frame) -> bool:
    plan = plan_of(frame)  # its last step comes first
    return plan.count("Exchange") == 1 and plan.rindex("Sort") < plan.index("Exchange")


def test_the_last_rows_are_not_sorted_before_they_are_shuffled(spark, small_dir):
    assert sorts_only_after_one_shuffle(conform.dedup_keep_last(read_table(spark, small_dir, "raw_weather")))


def test_a_filled_series_sorts_no_row_in_the_task_that_scans_it(spark, small_dir):
    plan = plan_of(reports.forward_fill_measures(spark, small_dir))
    assert plan.rindex("Sort") < plan.rindex("Exchange")


def test_replayed_rows_are_grouped_after_the_shuffle(spark, small_dir):
    plan = plan_of(revisions.replayed_batch_report(read_table(spark, small_dir, "raw_weather")))
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_rows_for_two_partitions_are_written_without_a_sort(spark, tmp_path):
    configure(spark)
    spark.sql(f"CREATE TABLE halves (id BIGINT, part BIGINT) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}/halves'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO halves SELECT id, id % 2 FROM range(10)").first()[0]
    finally:
        spark.sql("DROP TABLE halves")
    assert "Insert" in plan and "Sort" not in plan


def test_a_past_state_is_not_sorted_before_it_is_shuffled(spark, small_dir):
    assert sorts_only_after_one_shuffle(revisions.forecast_as_of(read_table(spark, small_dir, "raw_weather"), "2025-01-01"))


class KeptFrames(Lake):
    """Keeps the frame that it is asked to write instead of writing it."""

    def write(self, df, *table, **kwargs):
        self.frame = df

    replace = write


def test_a_table_is_replaced_from_itself_without_a_checkpoint(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    lake.write(spark.range(100), "bronze", "numbers")
    checkpoints = lambda: set(glob.glob(spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/rdd-*"))
    before = checkpoints()
    lake.replace(lake.read("bronze", "numbers").where("id < 10"), "bronze", "numbers")
    assert lake.read("bronze", "numbers").count() == 10 and checkpoints() == before


def test_the_stream_remembers_days_not_hours(spark, small_dir, lake_dir):
    source = jobs.table_stream(spark, small_dir, "raw_weather", read_table(spark, small_dir, "raw_weather").schema)
    lake = Lake(spark, lake_dir)
    writer = jobs.late_row_daily_summary(source).writeStream.outputMode("append").format("parquet")
    query = writer.option("checkpointLocation", os.path.join(lake_dir, "log")).trigger(availableNow=True).start(lake.path("gold", "days"))
    query.awaitTermination()
    held = max(sum(state["numRowsTotal"] for state in p["stateOperators"]) for p in query.recentProgress)
    rows = read_table(spark, small_dir, "raw_weather").where("location is not null and date is not null")
    assert held == rows.selectExpr("location", "to_date(date)").distinct().count()
