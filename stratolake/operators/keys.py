"""Dense sequential surrogate keys, assigned without a single-partition window.

The distinct values are range-partitioned and sorted within partitions, then
materialized with a reliable checkpoint so the partition layout cannot change
on recomputation. Each partition's size gives its key offset (a table with
one row per partition, so its size is bounded by the partition count), and a
row's key is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.session import checkpoint_root

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's position within its partition in the low 33 bits.
_ROW_BITS = 33


def assign_sequential_keys(
    rows: DataFrame,
    order_cols: str | list[str],
    key_name: str,
    first_key: int = 1,
    partitions: int | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Number rows ``first_key, first_key + 1, ...`` in ascending ``order_cols``
    (binary string order, nulls last); rows that tie get distinct, adjacent
    keys. Returns ``key_name`` first.

    With ``weight_col``, each row reserves that many consecutive keys and gets
    the first of them (a running sum of the weights before it).
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if isinstance(order_cols, str):
        order_cols = [order_cols]
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    tagged = (
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftrightunsigned(F.col("_row_id"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    if weight_col is None:
        tagged = tagged.withColumn("_weight", F.lit(1).cast("long")).withColumn(
            "_position", F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
        )
    else:
        tagged = tagged.withColumn("_weight", F.col(weight_col).cast("long")).withColumn(
            "_position",
            F.coalesce(
                F.sum("_weight").over(
                    Window.partitionBy("_part")
                    .orderBy("_row_id")
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0).cast("long"),
            ),
        )
    sizes = tagged.groupBy("_part").agg(F.sum("_weight").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    keyed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        key_name, (F.col("_offset") + F.col("_position") + F.lit(first_key)).cast("long")
    )
    others = [c for c in rows.columns if c != key_name]
    return keyed.select(key_name, *others)
