"""Send a DataFrame of GET requests from the executors and return a DataFrame of responses."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    posexplode,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratehouse.functions.text import build_request_url
from ratehouse.functions.times import EPOCH, micros_between, wall_clock
from ratehouse.operators.selection import latest_per_key
from ratehouse.schemas import REQUESTS, RESPONSES

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED = f"{RESPONSES}, url string"

_ATTEMPT_BITS = 10

# A larger body counts as a failed request, so that no host can exhaust a worker's memory.
_MAX_BODY_BYTES = 32 * 1024 * 1024

# Maximum number of responses that a task buffers before yielding them to Spark.
_REPLIES_PER_BATCH = 512


class HttpResponse(NamedTuple):
    """The result of a single HTTP request."""

    http_status: int | None
    error_text: str | None
    payload: str | None


# A transport takes a request row as a dict, including its ``url``, and a timeout in seconds.
Transport = Callable[[dict, float], HttpResponse]


def http_get(request: dict, timeout: float) -> HttpResponse:
    """Send a GET request over the network. HTTP errors are returned as regular responses."""
    url = request["url"]
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP address: {url}")
    headers = {"Accept": "application/json", "User-Agent": "ratehouse"}
    try:
        response = urllib.request.urlopen(
            urllib.request.Request(url, None, headers), timeout=timeout
        )
    except urllib.error.HTTPError as exc:
        response = exc
    with response:
        content = response.read(_MAX_BODY_BYTES + 1)
        if len(content) > _MAX_BODY_BYTES:
            return HttpResponse(
                response.status, f"body exceeds {_MAX_BODY_BYTES} bytes", None
            )
        body = content.decode(response.headers.get_content_charset("utf-8"), "replace")
        return HttpResponse(
            response.status, None, body.removeprefix("\N{BYTE ORDER MARK}")
        )


def play_back(request: dict, timeout: float) -> HttpResponse:
    """Replay the response attached by ``with_recorded_responses`` instead of using the network."""
    if request["recorded"] is None:
        raise TimeoutError("no response")
    return HttpResponse(**request["recorded"])


def with_recorded_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each request to its latest logged response, for use by ``play_back``."""
    order_cols = ["attempt", "response_id"]
    recorded = responses.select(
        "request_id", *order_cols, struct(*HttpResponse._fields).alias("recorded")
    )
    latest = latest_per_key(recorded, ["request_id"], order_cols).drop(*order_cols)
    return requests.join(latest, "request_id", "left")


def build_run_requests(
    runs: DataFrame, base_url: str, endpoints: Mapping[str, str]
) -> DataFrame:
    """Build one request per run and feed. IDs increment from ``run_at`` in epoch microseconds."""
    paths = map_from_arrays(lit(list(endpoints)), lit(list(endpoints.values())))
    return runs.select(
        "run_at", posexplode(paths).alias("number", "feed", "endpoint")
    ).select(
        (micros_between(wall_clock(EPOCH), "run_at") + col("number")).alias(
            "request_id"
        ),
        "run_at",
        "feed",
        lit(base_url).alias("base_url"),
        "endpoint",
        lit(None).cast(StructType.fromDDL(REQUESTS)["params"].dataType).alias("params"),
    )


def fetch(
    requests: DataFrame,
    transport: Transport = http_get,
    *,
    timeout: float = 30.0,
    tasks: int | None = None,
    threads: int = 8,
) -> DataFrame:
    """Send every request and return one row for each, recording failures in ``error_text``.

    Requests are small but slow, so they are split into ``tasks`` partitions, one per core by
    default. At most ``tasks * threads`` are in flight; lower that to respect the hosts' limits.

    Every Spark action resends the requests, so write the result to storage before using it.
    Retried requests include their previous ``attempts`` count, so they get new response IDs.
    """
    schema = StructType.fromDDL(FETCHED)
    arrow_schema = to_arrow_schema(schema)

    def send_request(request: dict) -> dict:
        start_time = time.monotonic()
        try:
            response = transport(request, timeout)
        except Exception as exc:
            response = HttpResponse(None, str(exc) or type(exc).__name__, None)
        return {
            **request,
            **response._asdict(),
            "elapsed_ms": round((time.monotonic() - start_time) * 1000),
            "received_at": datetime.now(UTC).replace(tzinfo=None),
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _REPLIES_PER_BATCH):
                    responses = pool.map(
                        send_request,
                        batch.slice(offset, _REPLIES_PER_BATCH).to_pylist(),
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

    previous_attempts = col("attempts") if "attempts" in requests.columns else lit(0)
    attempt = (zeroifnull(previous_attempts) + 1).cast("int")
    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    prepared_requests = requests.repartition(tasks, "request_id").withColumns(
        {
            "url": build_request_url("base_url", "endpoint", "params"),
            "attempt": attempt,
            "response_id": _response_id(col("request_id"), attempt),
        }
    )
    return prepared_requests.drop("base_url", "endpoint", "params").mapInArrow(
        fetch_partition, schema
    )


def _response_id(request_id: Column, attempt: Column) -> Column:
    """Bit-pack both values into an order-preserving ID, or use a negative hash if out of range."""
    request_id = request_id.cast("bigint")
    in_range = request_id.between(0, 2 ** (63 - _ATTEMPT_BITS) - 1) & (
        attempt < 2**_ATTEMPT_BITS
    )
    packed = shiftleft(request_id, _ATTEMPT_BITS).bitwiseOR(attempt)
    return when(in_range, packed).otherwise(
        xxhash64(request_id, attempt).bitwiseOR(-(2**63))
    )
