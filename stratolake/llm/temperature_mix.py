"""Mixing sources by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (shares as they are) and normalised. The exponent is
found by bisection: the smallest that keeps every source within a repetition
limit, or that comes down to a target entropy. The weights are then realised
as epochs: a source is repeated whole as often as its weight asks for, and the
last, partial epoch takes the first blocks of the source's seeded permutation
up to the token budget, cutting only one block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.llm.frames import small_side, unit_hash, unused_names

#: Rows of one block of a permutation; a task sorts a few blocks.
BLOCK_ROWS = 20_000
#: Exponents measured in one job, and jobs; together they narrow the range to under 1e-6.
TRIES = 32
ROUNDS = 4


def source_weights(
    sources: DataFrame, max_epochs: float = 4.0, target_entropy: float | None = None, budget: float | None = None
) -> DataFrame:
    """Adds ``weight`` and ``epochs`` to a frame with one row and a number of ``tokens`` per source.

    ``target_entropy`` is in nats and takes the place of the repetition limit.
    Without a ``budget`` of tokens the most reduced source gets one whole
    epoch, so that no document is lost. Sources without tokens get weight 0
    and one epoch. Where no exponent up to 1 meets the limit, 1 is used.
    """
    known = sources.where("tokens > 0")
    total, least, most = known.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not total:
        return sources.withColumns({"weight": F.lit(0.0), "epochs": F.lit(1.0)})
    log_share = F.log(F.col("tokens") / float(total))

    def scale(exponent: float, powers: float) -> float:
        """Log of what share ** (exponent - 1) is multiplied by to give epochs."""
        return math.log(budget / total / powers) if budget else (1 - exponent) * math.log(most / total)

    def meets(exponent: float, powers: float, logs: float) -> bool:
        if target_entropy is not None:
            return math.log(powers) - exponent * logs / powers <= target_entropy
        return (exponent - 1) * math.log(least / total) + scale(exponent, powers) <= math.log(max_epochs) + 1e-9

    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / (TRIES - 1) for i in range(TRIES)]
        sums = known.agg(*(f(F.exp(a * log_share)) for a in tried for f in (F.sum, lambda p: F.sum(p * log_share)))).first()
        first = next((i for i, a in enumerate(tried) if meets(a, sums[2 * i], sums[2 * i + 1])), TRIES - 1)
        low, high, powers = tried[max(0, first - 1)], tried[first], sums[2 * first]
    epochs = F.exp((high - 1) * log_share + scale(high, powers))
    # Logarithms differ in their last bit between libraries; a whole number of epochs must stay whole.
    whole = F.greatest(F.rint(epochs), F.lit(1.0))
    epochs = F.when(F.abs(epochs - whole) < 1e-9, whole).otherwise(epochs)
    return sources.withColumns(
        {
            "weight": F.when(F.col("tokens") > 0, F.exp(high * log_share) / powers).otherwise(0.0),
            "epochs": F.when(F.col("tokens") > 0, epochs).otherwise(1.0),
        }
    )


def mix(
    docs: DataFrame,
    tokens,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
    max_epochs: float = 4.0,
    target_entropy: float | None = None,
    budget: float | None = None,
) -> DataFrame:
    """The documents, each as often as the weight of its source asks for, with ``epoch`` and ``mix_order``.

    ``tokens`` is the column expression that counts a document's tokens.
    ``mix_order`` lies in [0, 1): sorted by it, every stretch of the result has
    the mixture's weights. A null source is a source of its own, and documents
    without tokens come along with their source. Rows with equal key and source
    are repeated alike. Input columns named ``epoch`` or ``mix_order`` are
    replaced; an empty frame gives an empty frame. Texts are never shuffled
    unless there are too many sources to broadcast their weights.
    """
    docs = docs.drop("epoch", "mix_order")
    stratum, draw, cut, epochs = unused_names(docs, "stratum", "draw", "cut", "epochs")
    keyed = {
        stratum: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null")),
        draw: unit_hash(F.lit(seed), F.col(source), F.col(key)),
    }
    counted = docs.select(
        keyed[stratum].alias("stratum"), keyed[draw].alias("draw"), tokens.cast("long").alias("tokens")
    ).checkpoint()
    blocks = max(1, -(-counted.count() // BLOCK_ROWS))
    counted = counted.withColumn("block", F.floor(F.col("draw") * blocks))
    sums = counted.groupBy("stratum", "block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    weights = source_weights(
        sums.groupBy("stratum").agg(F.sum("tokens").alias("tokens")), max_epochs, target_entropy, budget
    )
    # The partial epoch ends in the block where the running sum of tokens passes its budget.
    asked = weights.select("stratum", "epochs", (F.col("tokens") * (F.col("epochs") % 1)).alias("asked"))
    earlier = Window.partitionBy("stratum").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        sums.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .join(asked, "stratum")
        .where("before < asked and asked <= before + tokens")
        .select("stratum", "block", "before", "asked")
    )
    so_far = Window.partitionBy("stratum", "block").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (
        counted.join(F.broadcast(reached) if sums.count() <= BLOCK_ROWS else reached, ["stratum", "block"])
        .withColumn("so_far", F.col("before") + F.sum("tokens").over(so_far))
        .where("so_far <= asked")
        .groupBy("stratum", "block")
        .agg(F.max("draw").alias("last"))
    )
    # Whole blocks before the reached one are taken even where that block gives no row.
    ends = (
        reached.join(cuts, ["stratum", "block"], "left")
        .groupBy("stratum")
        .agg(F.max(F.coalesce("last", F.col("block") / F.lit(float(blocks)) - 1e-12)).alias("cut"))
    )
    plan = small_side(
        asked.join(ends, "stratum", "left").select(
            F.col("stratum").alias(stratum), F.col("epochs").alias(epochs), F.coalesce("cut", F.lit(-1.0)).alias(cut)
        )
    )
    copies = F.floor(epochs) + F.when(F.col(draw) <= F.col(cut), 1).otherwise(0)
    within = unit_hash(F.lit(seed), F.col("epoch"), F.col(source), F.col(key))
    last = F.when(F.col("epoch") > F.floor(epochs), F.col(epochs) % 1).otherwise(1.0)
    return (
        docs.withColumns(keyed)
        .join(plan, stratum)
        .withColumn("epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int")))))
        .withColumn("mix_order", (F.col("epoch") - 1 + within * last) / F.col(epochs))
        .drop(stratum, draw, cut, epochs)
    )
