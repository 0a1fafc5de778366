"""Which forecast calls ask the service and which reuse a response that is still fresh.

Calls for the same forecast form a chain: whether a call asks the service
depends on the last call before it that got an answer, which depended on the
one before, and so on. The chain is not walked call by call. Fetches of one
forecast lie more than the freshness span apart, so each span-wide slot of time
holds at most one. That allows three steps without a task that sees all calls
of a forecast: link every answerable call to the one that would be fetched
next, follow the links from the calls that surely are fetched by doubling, and
look up each call's response in its own slot and the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.sources.fetch import FETCH_RETRIES
from stratolake.sources.requests import FRESHNESS_SECONDS

FETCHED, REUSED, FAILED = "fetched", "reused", "failed"
ANSWER = 200
#: Calls that agree in these ask for the same forecast; null equals null.
FORECAST = ("location_id", "latitude", "longitude", "variables", "forecast_hours")


def _tries(statuses: Column, most: int) -> tuple[Column, Column]:
    """Number of tries until the first answer, and whether there is one, within ``most`` tries."""
    tried = F.slice(F.coalesce(statuses, F.array().cast("array<int>")), 1, most)
    first = F.array_position(tried, ANSWER)
    return F.when(first > 0, first).otherwise(F.size(tried)).cast("int"), first > 0


def _links(answerable: DataFrame, span: int) -> tuple[DataFrame, DataFrame]:
    """(first calls of each burst, links from a call to the one fetched next if it is fetched).

    A burst starts where no answerable call lies within the span before. The
    next fetch is the first answerable call more than a span later: in the
    following slot, or the first one of the next slot that has any.
    """
    order = F.struct("micros", "call_id")
    slots = answerable.groupBy("forecast", "slot").agg(F.min(order).alias("first"), F.max("micros").alias("last_micros"))
    in_time = Window.partitionBy("forecast").orderBy("slot")
    # A window over slots: at most one row per forecast and span of time, however many calls there are.
    slots = slots.select(
        "forecast", "slot", "first",
        F.lag("last_micros").over(in_time).alias("before"),
        F.lead("slot").over(in_time).alias("next_slot"),
        F.lead("first").over(in_time).alias("next_first"),
        F.lead("first", 2).over(in_time).alias("second_first"),
    )
    heads = slots.where(F.col("before").isNull() | (F.col("first.micros") - F.col("before") > span)).select(F.col("first.call_id").alias("call_id"))

    # Each call looks for its successor in the following slot: it is placed there, behind those more than a span later.
    own = answerable.select("forecast", "slot", "micros", F.lit(0).alias("looks"), "call_id")
    looking = answerable.select("forecast", (F.col("slot") + 1).alias("slot"), (F.col("micros") + span).alias("micros"), F.lit(1).alias("looks"), "call_id")
    latest_first = [F.desc(c) for c in ("micros", "looks", "call_id")]
    later = Window.partitionBy("forecast", "slot").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, 0)
    found = own.unionByName(looking).withColumn("same_slot", F.last(F.when(F.col("looks") == 0, F.col("call_id")), True).over(later))
    beyond = slots.select(
        "forecast", (F.col("slot") + 1).alias("slot"),
        F.when(F.col("next_slot") == F.col("slot") + 1, F.col("second_first.call_id")).otherwise(F.col("next_first.call_id")).alias("beyond"),
    )
    links = (
        found.where("looks = 1").join(beyond, ["forecast", "slot"])
        .select("call_id", F.coalesce("same_slot", "beyond").alias("next_id")).where("next_id is not null")
    )
    return heads, links.join(heads.select(F.col("call_id").alias("next_id")), "next_id", "left_anti")


def _reached(heads: DataFrame, links: DataFrame) -> DataFrame:
    """All calls on the chains that start at the heads. Every round doubles how far they are followed."""
    reached, jumps = heads.checkpoint(), links.checkpoint()
    while True:
        ahead = reached.join(jumps, "call_id").select(F.col("next_id").alias("call_id"))
        more = ahead.join(reached, "call_id", "left_anti").distinct().checkpoint()
        if more.isEmpty():
            return reached
        reached = reached.unionByName(more).checkpoint()
        onward = jumps.select(F.col("call_id").alias("next_id"), F.col("next_id").alias("after_id"))
        jumps = jumps.join(onward, "next_id").select("call_id", F.col("after_id").alias("next_id")).checkpoint()


def call_outcomes(calls: DataFrame, freshness_s: int = FRESHNESS_SECONDS, retries: int = FETCH_RETRIES) -> DataFrame:
    """(call_id, outcome, tries, response_call_id) for every call, in order of ``called_at``, then ``call_id``.

    ``statuses`` holds what the service answers to each try. A call reuses the
    response that an earlier call for the same forecast fetched at most
    ``freshness_s`` before; reuse does not renew its age, and failed calls
    leave nothing to reuse.
    """
    span = freshness_s * 1_000_000
    tries, answered = _tries(F.col("statuses"), retries + 1)
    micros = F.unix_micros("called_at")
    told = calls.select(
        "call_id", F.struct(*FORECAST).alias("forecast"), micros.alias("micros"),
        ((micros - F.pmod(micros, F.lit(span))) / span).cast("long").alias("slot"), tries.alias("asked"), answered.alias("answered"),
    ).checkpoint()
    heads, links = _links(told.where("answered"), span)
    fetched = told.join(_reached(heads, links), "call_id", "left_semi")
    fetched = fetched.select("forecast", "slot", F.col("micros").alias("at"), F.col("call_id").alias("id"))
    before = fetched.select("forecast", (F.col("slot") + 1).alias("slot"), F.col("at").alias("at_before"), F.col("id").alias("id_before"))
    near = told.join(fetched, ["forecast", "slot"], "left").join(before, ["forecast", "slot"], "left")
    is_later = F.struct("micros", "call_id") > F.struct("at", "id")
    response = F.when(F.col("call_id") == F.col("id"), F.col("id")).when(is_later, F.col("id"))
    response = F.coalesce(response, F.when(F.col("micros") - F.col("at_before") <= span, F.col("id_before")))
    outcome = F.when(F.col("response_call_id") == F.col("call_id"), FETCHED).when(F.col("response_call_id").isNotNull(), REUSED)
    return near.withColumn("response_call_id", response).select(
        "call_id",
        F.coalesce(outcome, F.lit(FAILED)).alias("outcome"),
        F.when(outcome == REUSED, 0).otherwise(F.col("asked")).cast("int").alias("tries"),
        "response_call_id",
    )
