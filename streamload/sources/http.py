"""Issuing HTTP GET requests from a table of requests, in parallel on executors.

Each partition sends its requests (``concurrency`` at a time) through a
transport function and returns one row per request with status, body and
error.  The number of partitions bounds the load on the API.  The transport is
a parameter so that callers can add authentication, retries or a recorded
replay; the default uses the standard library with a timeout.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RESPONSE_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
]

Transport = Callable[[dict, float], tuple]


def urllib_transport(request: dict, timeout: float) -> tuple:
    """GET ``request['url']``; returns (status, body, error)."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(request["url"], timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", "replace") if err.fp else None
        return err.code, body, f"HTTP {err.code}"
    except Exception as err:  # no response: timeouts, refused connections, DNS
        return None, None, str(err) or type(err).__name__


def fetch(requests: DataFrame, transport: Transport = urllib_transport, timeout: float = 20.0,
          concurrency: int = 4) -> DataFrame:
    """One response row per request row: the request's columns plus status, body, error and latency."""
    import pyarrow as pa

    schema = T.StructType(list(requests.schema.fields) + RESPONSE_FIELDS)
    arrow_schema = None

    def call(row: dict) -> dict:
        started = time.monotonic()
        status, body, error = transport(row, timeout)
        elapsed = int((time.monotonic() - started) * 1000)
        return {**row, "http_status": status, "body": body, "error": error, "elapsed_ms": elapsed}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                rows = list(pool.map(call, batch.to_pylist()))
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema or _arrow(schema))

    return requests.mapInArrow(run, schema)


def _arrow(schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
