"""Late extraction batches: batches that land after batches extracted later.

Under keep-last by landing order, a batch that lands after a newer extraction
overwrites the newer values with older ones. For every batch ``b`` the report
counts the batches ``c`` with ``c.extracted_at > b.extracted_at`` and
``c.last_seq < b.first_seq``. That is a two-dimensional dominance count over
all batches, computed exactly and without pairing batches:

* Both axes are cut into ``K`` strips at approximate quantiles (extraction
  time; landing sequence over first and last sequences together). A batch as
  an overtaking candidate sits in cell ``(i, jp)`` by ``(extracted_at,
  last_seq)``; as a possibly late batch it sits in ``(i, jq)`` by
  ``(extracted_at, first_seq)``. A value's strip is the number of cuts at or
  below it, so a higher strip always means a strictly larger value.
* Candidates in strips ``i' > i`` and ``jp' < jq`` count in full: a K x K table
  of cell counts turned into suffix/prefix sums by two window passes.
* Candidates in the batch's own time strip, and those in higher time strips
  but its own sequence strip, are counted exactly per strip with a vectorised
  merge count inside ``applyInPandas``; every batch visits one group of each
  kind, so each group holds about ``n / K`` batches.
* Candidates in higher time strips and higher sequence strips never count.

``K`` grows with the cores and with the number of batches, so that all cores
count and a strip holds about a million batches at most.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratolake.functions.dominance import count_dominating

# Batches per strip that one task counts comfortably, and the least strips for each core.
TARGET_BATCHES_PER_STRIP = 1_000_000
STRIPS_PER_CORE = 2

_STRIP_COUNT_SCHEMA = T.StructType(
    [T.StructField("batch", T.LongType()), T.StructField("overtakers", T.LongType())]
)


def batch_spans(raw: DataFrame) -> DataFrame:
    """One row per extraction batch: row count and smallest / largest landing sequence."""
    return raw.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("_ingest_seq").alias("first_seq"),
        F.max("_ingest_seq").alias("last_seq"),
    )


def _strip_of(cuts: list[int]):
    """A vectorised column function: the number of cuts at or below each value."""
    sorted_cuts = np.asarray(sorted(cuts), dtype=np.int64)

    @F.pandas_udf(T.IntegerType())
    def strip(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(sorted_cuts, values.to_numpy(dtype=np.int64), side="right"), dtype="int32")

    return strip


def _cuts(df: DataFrame, column: str, strips: int) -> list[int]:
    if strips <= 1:
        return []
    probabilities = [k / strips for k in range(1, strips)]
    values = df.approxQuantile(column, probabilities, 1.0 / (10 * strips))
    return sorted({int(math.floor(v)) for v in values})


def _count_in_groups(df: DataFrame) -> DataFrame:
    """Per group: for each query row, the candidate rows with larger x and smaller y."""

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        points = pdf[~pdf["is_query"]]
        queries = pdf[pdf["is_query"]]
        found = count_dominating(
            points["x"].to_numpy(), points["y"].to_numpy(), queries["x"].to_numpy(), queries["y"].to_numpy()
        )
        return pd.DataFrame({"batch": queries["batch"].to_numpy(dtype=np.int64), "overtakers": found})

    return df.groupBy("g").applyInPandas(count, schema=_STRIP_COUNT_SCHEMA)


def late_batch_report(raw: DataFrame, strips: int | None = None) -> DataFrame:
    """Late batches with the number of newer batches that landed wholly before them."""
    spark = raw.sparkSession
    spans = batch_spans(raw)
    # Batch key as exact microseconds since the epoch (no time zone involved).
    # Batches without a time or without any sequence can be neither late nor
    # overtaking, so they leave here.
    comparable = (
        spans.where(F.col("extracted_at").isNotNull() & F.col("first_seq").isNotNull())
        .withColumn(
            "batch",
            F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', extracted_at)"),
        )
        .checkpoint(eager=True)
    )

    if strips is None:
        n = comparable.count()
        strips = max(STRIPS_PER_CORE * spark.sparkContext.defaultParallelism, math.ceil(n / TARGET_BATCHES_PER_STRIP))

    time_strip = _strip_of(_cuts(comparable, "batch", strips))
    seq_values = comparable.select(F.col("first_seq").alias("v")).unionByName(
        comparable.select(F.col("last_seq").alias("v"))
    )
    seq_strip = _strip_of(_cuts(seq_values, "v", strips))

    placed = comparable.select(
        "batch",
        "first_seq",
        "last_seq",
        time_strip("batch").alias("i"),
        seq_strip("last_seq").alias("jp"),
        seq_strip("first_seq").alias("jq"),
    ).checkpoint(eager=True)

    # Whole cells: candidates with i' > i and jp' < jq.
    k = max(strips, 1)
    cells = placed.groupBy("i", "jp").agg(F.count(F.lit(1)).alias("cell"))
    grid = (
        spark.range(k * k)
        .select((F.col("id") / k).cast("int").alias("i"), (F.col("id") % k).cast("int").alias("jp"))
        .join(cells, ["i", "jp"], "left")
        .fillna(0, ["cell"])
    )
    lower_seq = grid.withColumn(
        "below",
        F.coalesce(
            F.sum("cell").over(Window.partitionBy("i").orderBy("jp").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    table = lower_seq.select(
        F.col("i"),
        F.col("jp").alias("jq"),
        F.coalesce(
            F.sum("below").over(
                Window.partitionBy("jp").orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("whole_cells"),
    )
    # The table has k*k rows: few enough to broadcast for most lakes, which Spark finds out by its size.
    whole = placed.select("batch", "i", "jq").join(table, ["i", "jq"]).select("batch", "whole_cells")

    # Own time strip: compare extraction time and sequence exactly.
    same_time = _count_in_groups(
        placed.select(
            F.col("i").alias("g"), F.lit(False).alias("is_query"), F.col("batch").alias("x"),
            F.col("last_seq").alias("y"), F.col("batch"),
        ).unionByName(
            placed.select(
                F.col("i").alias("g"), F.lit(True).alias("is_query"), F.col("batch").alias("x"),
                F.col("first_seq").alias("y"), F.col("batch"),
            )
        )
    ).withColumnRenamed("overtakers", "same_time_strip")

    # Own sequence strip, higher time strips: any larger strip index is a later extraction.
    same_seq = _count_in_groups(
        placed.select(
            F.col("jp").alias("g"), F.lit(False).alias("is_query"), F.col("i").cast("long").alias("x"),
            F.col("last_seq").alias("y"), F.col("batch"),
        ).unionByName(
            placed.select(
                F.col("jq").alias("g"), F.lit(True).alias("is_query"), F.col("i").cast("long").alias("x"),
                F.col("first_seq").alias("y"), F.col("batch"),
            )
        )
    ).withColumnRenamed("overtakers", "same_seq_strip")

    counted = (
        whole.join(same_time, "batch")
        .join(same_seq, "batch")
        .select(
            "batch",
            (F.col("whole_cells") + F.col("same_time_strip") + F.col("same_seq_strip")).alias("overtaken_by"),
        )
        .where(F.col("overtaken_by") > 0)
    )
    return comparable.join(counted, "batch").select(
        "extracted_at", "row_count", "first_seq", F.col("overtaken_by").cast("long").alias("overtaken_by")
    )
