"""Download URLs on the executors.

The number of tasks is set by the provider's limit on concurrent requests, not by the number of cores. Every
action on a result repeats the downloads, so materialise it once.
"""

from __future__ import annotations

import hashlib
import http.client
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally import storage
from roadtally.settings import Settings

# Takes a URL and a timeout in seconds, and returns the response body in chunks or raises OSError.
Fetcher = Callable[[str, float], Iterable[bytes]]


def http_get(url: str, timeout_s: float) -> Iterator[bytes]:
    """Stream the response body from ``url``. Raise ``OSError`` if it is shorter than its Content-Length."""
    with urllib.request.urlopen(url, timeout=timeout_s) as response:
        remaining_bytes = int(response.headers.get("Content-Length", 0))
        while chunk := response.read(storage.CHUNK_BYTES):
            remaining_bytes -= len(chunk)
            yield chunk
        if remaining_bytes > 0:
            raise OSError(f"the last {remaining_bytes} bytes did not arrive")


def _map_with_retries(
    requests: DataFrame,
    settings: Settings,
    result_ddl: str,
    handler: Callable[[dict], dict],
) -> DataFrame:
    """Call ``handler`` on each row with retries, adding the columns it returns or the last attempt's ``error``."""
    schema = StructType(
        [*requests.schema, *StructType.fromDDL(f"{result_ddl}, error string")]
    )
    arrow_schema = to_arrow_schema(schema)

    def call_with_retries(request: dict) -> dict:
        error = None
        for attempt in range(settings.attempts):
            time.sleep(settings.retry_delay_s if attempt else 0)
            try:
                return handler(request)
            except (OSError, http.client.HTTPException) as exc:
                error = repr(exc)
        return {"error": error}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [request | call_with_retries(request)], arrow_schema
                )

    return requests.repartition(settings.max_parallel_requests, "url").mapInArrow(
        process_batches, schema
    )


def download(
    requests: DataFrame, settings: Settings, fetch: Fetcher = http_get
) -> DataFrame:
    """Fetch each row's ``url`` and add the response ``body`` or an ``error``. Intended for small responses."""

    def fetch_body(request: dict) -> dict:
        return {"body": b"".join(fetch(request["url"], settings.timeout_s))}

    return _map_with_retries(requests, settings, "body binary", fetch_body)


def download_files(
    requests: DataFrame,
    root: str,
    partition_by: Sequence[str],
    settings: Settings,
    fetch: Fetcher = http_get,
) -> DataFrame:
    """Stream each row's ``url`` to a file with the same base name; add ``n_bytes`` and ``sha256``, or an ``error``.

    Files are written atomically, and an empty body is an error. An existing file is downloaded again only if
    the row's ``again`` flag is set.
    """

    def download_file(request: dict) -> dict:
        folder = storage.get_partition_path(
            root, partition_by, [request[column] for column in partition_by]
        )
        path = f"{folder}/{request['url'].rpartition('/')[2]}"
        if request.get("again") or not storage.get_file_size(path):
            with storage.create_file(path) as stream:
                stream.writelines(fetch(request["url"], settings.timeout_s))
                if not stream.tell():
                    raise OSError("the body is empty")
        digest = hashlib.sha256()
        for chunk in storage.read_chunks(path):
            digest.update(chunk)
        return {"n_bytes": storage.get_file_size(path), "sha256": digest.hexdigest()}

    return _map_with_retries(
        requests, settings, "n_bytes bigint, sha256 string", download_file
    )
