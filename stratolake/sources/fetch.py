"""Fetching forecasts for a table of requests from an external service.

Requests are spread over ``partitions`` tasks, which bounds the number of
concurrent calls; each task calls the caller-supplied transport once per
request, retrying failures with exponential backoff, and keeps the first
response. A request that still fails after the retries keeps its row, without
a forecast, so one location cannot stop the others. Spark may re-run a task,
so responses should be landed (written) before use.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame

from stratolake.schemas import FORECAST_VARIABLES

FETCH_RETRIES = 5
BACKOFF_FACTOR = 0.2

FETCHED_SCHEMA = (
    "request_id bigint, location string, latitude double, longitude double, "
    "start_epoch bigint, end_epoch bigint, interval_s bigint, series array<array<double>>, "
    "fetched_at timestamp, tries int, error string"
)

Transport = Callable[[dict], dict]


def backoff_delays(retries: int = FETCH_RETRIES, factor: float = BACKOFF_FACTOR) -> list[float]:
    """Sleep before retry k (1-based): ``factor * 2 ** (k - 1)`` seconds."""
    return [factor * (2 ** (k - 1)) for k in range(1, retries + 1)]


def call_with_retries(transport: Transport, request: dict, retries: int, factor: float, sleep=time.sleep) -> dict:
    """The first response. The request's ``attempt`` counts the tries, from 1."""
    delays = backoff_delays(retries, factor)
    for attempt in range(retries + 1):
        request["attempt"] = attempt + 1
        try:
            return transport(request)
        except Exception:
            if attempt == retries:
                raise
            sleep(delays[attempt])
    raise AssertionError("unreachable")


def replay(request: dict) -> dict:
    """Answers a recorded call as the service did: ``statuses`` holds its answer to each try."""
    statuses = list(request["statuses"])
    status = statuses[request["attempt"] - 1] if request["attempt"] <= len(statuses) else None
    if status != 200:
        raise ConnectionError(f"status {status}")
    return {name: request[name] for name in ("start_epoch", "end_epoch", "interval_s", "series")}


def no_wait(seconds: float) -> None:
    """For recorded answers, which are the same whenever they are asked for."""


def fetch_forecasts(
    requests: DataFrame,
    transport: Transport,
    retries: int = FETCH_RETRIES,
    backoff: float = BACKOFF_FACTOR,
    partitions: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """One row per request; columns as in :data:`FETCHED_SCHEMA`.

    The transport receives the request as a dict (request_id, location_name,
    latitude, longitude, variables, plus any other request columns, and the
    number of the ``attempt``) and returns a dict with the payload fields
    (start_epoch, end_epoch, interval_s and series in the requested variable
    order). They land as answered, gaps included. Where every try failed they are
    null and ``error`` says why.
    """
    source = requests.repartition(partitions) if partitions else requests
    names = [f.split(" ")[0] for f in FETCHED_SCHEMA.split(", ")]

    def landed(request: dict) -> dict:
        wanted = request.get("variables")
        variables = list(FORECAST_VARIABLES) if wanted is None else [str(v) for v in wanted]
        request["variables"] = variables
        row = {name: request.get(name) for name in ("request_id", "latitude", "longitude")}
        row["location"] = request.get("location_name")
        try:
            response = call_with_retries(transport, request, retries, backoff, sleep)
        except Exception as error:
            row["error"] = str(error)
        else:
            row |= {name: response[name] for name in ("location", "latitude", "longitude") if name in response}
            row |= {name: response[name] for name in ("start_epoch", "end_epoch", "interval_s")}
            series = response["series"]
            row["series"] = None if series is None else [series[variables.index(v)] for v in FORECAST_VARIABLES]
        return row | {"tries": request["attempt"], "fetched_at": datetime.now(timezone.utc)}

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [landed(request) for request in batch.to_pylist()]
            columns = [pa.array([row.get(name) for row in rows], kind) for name, kind in zip(names, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    double, long = pa.float64(), pa.int64()
    kinds = [long, pa.string(), double, double, long, long, long, pa.list_(pa.list_(double)), pa.timestamp("us", "UTC"), pa.int32(), pa.string()]
    return source.mapInArrow(fetch, FETCHED_SCHEMA)
