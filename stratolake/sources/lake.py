"""The layered lake: tables at ``<base>/<layer>/<name>`` as Parquet snapshots.

Writes replace the previous snapshot. Reads of a missing table fail with an
error that names the layer, at read time, so a job stops before it writes
anything downstream. A table is never overwritten from a plan that still
reads it: callers materialize first (see :meth:`Lake.replace`).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stratolake.session import scratch_path

LAYERS = ("bronze", "silver", "gold", "quarantine")

BRONZE_TABLE = ("bronze", "raw_weather")
SILVER_TABLE = ("silver", "cleaned_weather")


class LayerMissingError(FileNotFoundError):
    """A layer's table was read before it was written."""

    def __init__(self, layer: str, path: str):
        super().__init__(f"{layer.capitalize()} layer table missing at {path}; aborting before any write")
        self.layer = layer
        self.path = path


def guarded_read(spark: SparkSession, layer: str, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The table at ``path``; if it is absent, an error that names the layer."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            raise LayerMissingError(layer, path) from error
        raise


class Lake:
    """Paths, snapshot writes and guarded reads under one base URI."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.base}/{layer}/{name}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        mode: str = "overwrite",
        only_written_partitions: bool = False,
    ) -> str:
        """Write a snapshot (default) or append; returns the path written.

        A snapshot replaces the whole table, or with ``only_written_partitions``
        just the partitions that the frame has rows for.
        """
        path = self.path(layer, name)
        if partition_by and mode == "overwrite":
            # Rows of a partition meet in few tasks, so that it gets few files; large ones are split.
            df = df.hint("rebalance", *partition_by)
        replaced = "dynamic" if only_written_partitions else "static"
        writer = df.write.mode(mode).option("partitionOverwriteMode", replaced)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_counted(self, df: DataFrame, layer: str, name: str, **kwargs) -> int:
        """Write and return the number of rows written, observed by the write itself."""
        observation = Observation(f"{layer}_{name}_rows")
        self.write(df.observe(observation, F.count(F.lit(1)).alias("rows")), layer, name, **kwargs)
        return int(observation.get["rows"])

    def write_counted_by(self, df: DataFrame, layer: str, name: str, key: str) -> DataFrame:
        """Write a snapshot and return (key, row_count), counted by the tasks that write the rows.

        Every task adds its counts, one row per key, to the same output. They
        are committed with its rows or not at all, so nothing is read again, a
        retried task counts once, and no counts pass through the driver. Rows
        are in the folder ``part=rows`` of the table, counts in ``part=counts``.
        """
        names = df.columns

        def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter = Counter()
            schema = None
            for batch in batches:
                schema = batch.schema
                for found in pc.value_counts(batch.column(key)):
                    counts[found["values"]] += found["counts"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.nulls(len(batch), pa.int64()), pa.repeat("rows", len(batch))], [*names, "row_count", "part"]
                )
            if schema is not None:
                keys = pa.array([k.as_py() for k in counts], schema.field(key).type)
                columns = [keys if n == key else pa.nulls(len(keys), schema.field(n).type) for n in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(counts.values(), pa.int64()), pa.repeat("counts", len(keys))], [*names, "row_count", "part"]
                )

        schema = StructType([StructField(f.name, f.dataType) for f in df.schema]).add("row_count", "long").add("part", "string")
        df.mapInArrow(counted, schema).write.mode("overwrite").partitionBy("part").parquet(self.path(layer, name))
        counts = self.read(layer, f"{name}/part=counts", StructType([schema[key], schema["row_count"]]))
        return counts.groupBy(key).agg(F.sum("row_count").alias("row_count"))

    def exists(self, layer: str, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(layer, name))
            return True
        except AnalysisException:
            return False

    def read(self, layer: str, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table, raising :class:`LayerMissingError` naming the layer if absent."""
        return guarded_read(self.spark, layer, self.path(layer, name), schema)

    def stage(self, df: DataFrame) -> DataFrame:
        """The frame, written once under the shared checkpoint folder and read back.

        It no longer depends on the tables it came from. Parquet takes a small
        part of the space of a checkpoint of the same rows.
        """
        path = scratch_path(self.spark, "stage")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame, layer: str, name: str, **kwargs) -> str:
        """Overwrite a table with a frame that may depend on that same table.

        The frame is staged first, which cuts its lineage to the old files
        before they are deleted.
        """
        return self.write(self.stage(df), layer, name, **kwargs)
