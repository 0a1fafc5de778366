"""Sharding by proportional stratified interleaving.

Rows of each source are shuffled by a seeded hash and ranked. The rank divided
by the size of the source spreads every source evenly over [0, 1), so cutting
the rows, sorted by this fractional rank, into equal runs gives shards that all
hold the mixture of the whole.

Ranks come from blocks, not from one sort for each source: rows fall into
hash blocks of bounded size, blocks are counted, and a row's rank is the count
of the blocks before its own plus its place in the block. A source that holds
most rows is thus spread over as many tasks as its share asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.llm.frames import unit_hash, unused_names

#: Rows of one block; a task sorts a few blocks.
BLOCK_ROWS = 20_000


def _placed(rows: DataFrame, group: list[str], block: str, order: list[Column], place: str, total: str) -> DataFrame:
    """Adds each row's place in its group, from 0, and the group's size."""
    before, count = unused_names(rows, "rows_before", "rows_in_block")
    counts = rows.groupBy(*group, block).agg(F.count("*").alias(count))
    in_order = Window.partitionBy(*group).orderBy(block)
    counts = counts.select(
        *group,
        block,
        (F.sum(count).over(in_order) - F.col(count)).alias(before),
        F.sum(count).over(Window.partitionBy(*group)).alias(total),
    )
    in_block = Window.partitionBy(*group, block).orderBy(*order)
    return (
        rows.withColumn(place, F.row_number().over(in_block) - 1)
        .join(counts, [*group, block])
        .withColumn(place, F.col(place) + F.col(before))
        .drop(before)
    )


def interleave(rows: DataFrame, source: str = "source", shards: int = 8, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps in a shard).

    Shards differ by one row at most, in total and in each source by two at
    most. A null source is a source of its own. Input columns named ``shard``
    or ``slot`` are replaced. Equal rows are told apart only by their slots.
    An empty frame gives an empty frame. All columns take part in the seeded
    order and travel through two shuffles: pass keys and sizes, not texts.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(*columns)
    stratum, draw, block, rank, size, at, place, total = unused_names(
        rows, "stratum", "draw", "block", "rank", "stratum_rows", "fraction", "place", "all_rows"
    )
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    rows = rows.withColumns(
        {
            stratum: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null")),
            draw: unit_hash(F.lit(seed), *(F.col(c) for c in columns)),
        }
    ).withColumn(block, F.floor(F.col(draw) * blocks))
    ranked = _placed(rows, [stratum], block, [F.col(draw)], rank, size).withColumn(
        at, (F.col(rank) + 0.5) / F.col(size)
    )
    everything = unused_names(ranked, "everything")[0]
    ranked = ranked.withColumns({everything: F.lit(0), block: F.floor(F.col(at) * blocks)})
    order = [F.col(at), F.xxhash64(stratum, F.lit(seed)), F.col(stratum)]
    placed = _placed(ranked, [everything], block, order, place, total)
    shard = F.expr(f"int(`{place}` * {shards} div `{total}`)")
    first = F.expr(f"(shard * `{total}` + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col(place) - first).select(*columns, "shard", "slot")
