"""Download URLs on executors with bounded concurrency. Per-URL errors are returned, not raised."""

import time
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.session import register_module_by_value
from forecast_lake.sources.files import chunk_by_size

register_module_by_value(__name__)

NOT_FOUND = "not found"

_NOT_FOUND_STATUSES = (404, 410)
_RETRYABLE_STATUSES = (408, 429)
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class DownloadLimits:
    """Concurrency, timeout and retry limits for requests to a service.

    ``connections`` caps concurrent requests across the cluster. A request times out when the
    service has been unresponsive, or the transfer has run, for ``timeout_seconds``. Transient
    failures get ``attempts`` tries in total, with exponential backoff from ``pause_seconds``.
    """

    connections: int = 8
    timeout_seconds: float = 60
    attempts: int = 3
    pause_seconds: float = 1


def download(requests: DataFrame, limits: DownloadLimits) -> DataFrame:
    """Download each ``url`` and add its ``content``, or an ``error`` if the request failed.

    Every evaluation of the result repeats the requests, so materialize it before reusing it.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = (get(url, limits) for url in batch["url"].to_pylist())
            for offset, chunk in chunk_by_size(
                responses, lambda response: len(response[0] or b"")
            ):
                contents, errors = zip(*chunk, strict=True)
                yield (
                    batch.slice(offset, len(chunk))
                    .append_column("content", pa.array(contents, pa.binary()))
                    .append_column("error", pa.array(errors, pa.string()))
                )

    response_columns = {
        "content": F.lit(None).cast("binary"),
        "error": F.lit(None).cast("string"),
    }
    schema = requests.withColumns(response_columns).schema
    return requests.repartition(limits.connections, "url").mapInArrow(
        fetch_batches, schema
    )


def get(url: str, limits: DownloadLimits) -> tuple[bytes | None, str | None]:
    """Fetch a URL with retries and return ``(content, error)``. HTTP error bodies are discarded."""
    error = None
    for attempt in range(limits.attempts):
        if attempt:
            time.sleep(limits.pause_seconds * 2 ** (attempt - 1))
        try:
            return _fetch_url(url, limits.timeout_seconds), None
        except HTTPError as exc:
            error = NOT_FOUND if exc.code in _NOT_FOUND_STATUSES else f"HTTP {exc.code}"
            if exc.code < 500 and exc.code not in _RETRYABLE_STATUSES:
                break
        except (OSError, HTTPException) as exc:
            cause = getattr(exc, "reason", exc)
            if isinstance(cause, FileNotFoundError):
                return None, NOT_FOUND
            error = f"{type(exc).__name__}: {cause}"
        except ValueError as exc:
            return None, f"bad address: {exc}"
    return None, error


def _fetch_url(url: str, timeout: float) -> bytes:
    parts = urlsplit(url)
    if parts.scheme == "file":
        # A local mirror has the service's directory layout but does not support query strings.
        url = parts._replace(query="").geturl()
    deadline = time.monotonic() + timeout
    chunks = []
    with urllib.request.urlopen(url, timeout=timeout) as response:
        while chunk := response.read1(_CHUNK_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError("the response took too long")
            chunks.append(chunk)
        content_length = response.headers.get("Content-Length", "")
    content = b"".join(chunks)
    if content_length.isdigit() and len(content) < int(content_length):
        raise ConnectionError(f"cut off after {len(content)} of {content_length} bytes")
    return content
