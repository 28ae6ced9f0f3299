"""Download feeds on the executors."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from newsloom.schemas import PAYLOADS
from newsloom.sources.decoding import decode_body

WEB_SCHEMES = ("http", "https")
TIME_LIMIT_SECONDS = 30.0
DOWNLOADS_PER_TASK = 8
BATCH_BYTES = 4 * 2**20

_RESPONSE_SCHEMA = pa.schema(
    {
        "poll_id": pa.int64(),
        "source_url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "body": pa.string(),
        "error": pa.string(),
    }
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def download(url: str, timeout: float, schemes: Collection[str] = WEB_SCHEMES) -> str:
    """Download and decode a full response. The timeout covers both stalled and slow transfers."""
    parts = urlsplit(url)
    if parts.scheme not in schemes:
        raise ValueError(f"scheme '{parts.scheme}' is not allowed")
    host = parts.netloc.encode("idna").decode()
    encoded_url = quote(
        parts._replace(netloc=host).geturl(), safe="%/:=&?~#+!$,;'@()*[]"
    )
    deadline = time.monotonic() + timeout
    content = bytearray()
    with urlopen(
        Request(encoded_url, headers={"User-Agent": "newsloom"}), timeout=timeout
    ) as response:
        while chunk := response.read1(2**16):
            content += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"not finished after {timeout} seconds")
        if getattr(response, "length", None):
            raise ConnectionError(f"closed with {response.length} bytes still to come")
        return decode_body(bytes(content), response.headers.get_content_charset()).body


def fetch_as_completed(
    fetch_feed: Callable[[dict], dict], feeds: Iterator[dict]
) -> Iterator[dict]:
    """Yield responses in completion order so that a slow server does not block the others.

    Applies backpressure: once the pool is full, a download starts only when a response is consumed.
    """
    with ThreadPoolExecutor(DOWNLOADS_PER_TASK) as pool:
        in_flight = {
            pool.submit(fetch_feed, feed) for feed in islice(feeds, DOWNLOADS_PER_TASK)
        }
        while in_flight:
            completed = wait(in_flight, return_when=FIRST_COMPLETED).done.pop()
            in_flight.remove(completed)
            yield completed.result()
            in_flight.update(pool.submit(fetch_feed, feed) for feed in islice(feeds, 1))


def batch_responses(
    responses: Iterable[dict], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches of at most ``max_bytes``. An oversized response gets its own batch."""
    buffer, buffered_bytes = [], 0
    for response in responses:
        row = pa.RecordBatch.from_pylist([response], _RESPONSE_SCHEMA)
        if buffer and buffered_bytes + row.nbytes > max_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(row)
        buffered_bytes += row.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def feed_fetch(
    feeds: DataFrame,
    timeout: float = TIME_LIMIT_SECONDS,
    schemes: Collection[str] = WEB_SCHEMES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Fetch each ``poll_id`` and ``source_url`` as a payload row, recording failures in ``error``.

    An optional ``address`` column, such as a mirror URL, overrides ``source_url``. Every action on
    the result repeats the downloads, so write it once and use the stored copy downstream.

    Each task buffers its in-flight downloads and one ``batch_bytes`` batch. No body is truncated.
    """

    def fetch_feed(feed: dict) -> dict:
        try:
            result = {"body": download(feed["address"], timeout, schemes)}
        except Exception as exc:
            result = {"error": f"{type(exc).__name__}: {exc}"}
        return {
            **feed,
            **result,
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feed_records = (feed for batch in batches for feed in batch.to_pylist())
        return batch_responses(
            fetch_as_completed(fetch_feed, feed_records), batch_bytes
        )

    address_expr = "address" if "address" in feeds.columns else "source_url AS address"
    num_partitions = feeds.sparkSession.sparkContext.defaultParallelism
    return (
        feeds.selectExpr("poll_id", "source_url", address_expr)
        .repartition(num_partitions, "poll_id", "source_url")
        .mapInArrow(fetch_partition, PAYLOADS.ddl)
    )
