"""Download from a JSON API that uses limit/offset pagination.

Executors fetch offset ranges in parallel and land every raw response with the schema of the
``api_pages`` table. The total record count is unknown, so ranges are scheduled in batches (waves)
until one returns an empty page. A restart skips completed waves.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count

import pyarrow as pa
import requests
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.session import ship_package
from blotter.sources.files import SharedPath
from blotter.sources.pages import OK, TOO_MANY_REQUESTS
from blotter.sources.tables import SCHEMAS
from blotter.workspace import store

_LANDING_SCHEMA = f"{SCHEMAS['api_pages']}, n_records int"


class SourceUnavailable(RuntimeError):
    """Raised when retries are exhausted, so a truncated snapshot is not mistaken for a complete one."""


def http_get(
    url: str, parameters: Mapping[str, object], timeout_s: float
) -> tuple[int | None, str | None]:
    """Return the status code and body of a GET request, or ``(None, None)`` if there was no response."""
    try:
        response = requests.get(url, parameters, timeout=timeout_s)
    except requests.RequestException:
        return None, None
    return response.status_code, response.content.decode("utf-8", "replace")


@dataclass(frozen=True)
class PagedSource:
    """Configuration for a paginated API. ``order`` must be a total ordering to keep offsets stable across requests.

    ``connections`` caps concurrent requests, which limits the load on the source.
    ``max_records`` limits the fetch to the first records in ``order``. Pass a custom ``get`` to authenticate.
    """

    url: str
    order: str = "id ASC"
    page_size: int = 5000
    max_records: int | None = None
    timeout_s: float = 30
    throttle_wait_s: float = 30
    pause_s: float = 0.1
    max_attempts: int = 10
    connections: int = 8
    pages_per_wave: int = 256
    get: Callable[[str, Mapping[str, object], float], tuple[int | None, str | None]] = (
        http_get
    )


def download(
    spark: SparkSession, source: PagedSource, landing_dir: str, fetch_id: int = 1
) -> DataFrame:
    """Fetch the pages missing from ``landing_dir`` and return all landed responses."""
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(_LANDING_SCHEMA))
    wave_size = source.page_size * source.pages_per_wave
    wave_paths = []
    for start in count(0, wave_size):
        end = (
            start + wave_size
            if source.max_records is None
            else min(start + wave_size, source.max_records)
        )
        wave_paths.append(f"{landing_dir}/offsets_{start}_{end}")
        if not SharedPath(spark, f"{wave_paths[-1]}/_SUCCESS").exists():
            task_ids = spark.range(source.connections, numPartitions=source.connections)
            fetch = _make_fetch_task(
                source, fetch_id, range(start, end, source.page_size), schema
            )
            store(task_ids.mapInArrow(fetch, _LANDING_SCHEMA), wave_paths[-1])
        has_empty_page = (
            not spark.read.schema(_LANDING_SCHEMA)
            .parquet(wave_paths[-1])
            .where("n_records = 0")
            .isEmpty()
        )
        if has_empty_page or end == source.max_records:
            return spark.read.schema(SCHEMAS["api_pages"]).parquet(*wave_paths)


def _make_fetch_task(
    source: PagedSource, fetch_id: int, page_offsets: range, schema: pa.Schema
):
    """Build the ``mapInArrow`` function. Each task fetches every n-th page of a wave, stopping at an empty page."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            for start in page_offsets[task_id :: source.connections]:
                for response in fetch_range(
                    source, start, min(start + source.page_size, page_offsets.stop)
                ):
                    yield pa.RecordBatch.from_pylist(
                        [{**response, "fetch_id": fetch_id}], schema=schema
                    )
                    if response["n_records"] == 0:
                        return

    return fetch


def fetch_range(source: PagedSource, offset: int, end: int) -> Iterator[dict]:
    """Yield every response for the range ``[offset, end)``. Continue after a partial page and stop at an empty one."""
    attempt = 0
    while offset < end:
        limit = end - offset
        parameters = {"$limit": limit, "$offset": offset, "$order": source.order}
        status, body = source.get(source.url, parameters, source.timeout_s)
        n_records = _count_records(body) if status == OK else None
        yield {
            "response_id": offset * source.max_attempts + attempt,
            "page_offset": offset,
            "page_limit": limit,
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "status": status,
            "body": body,
            "n_records": n_records,
        }
        if n_records == 0:
            return
        offset, attempt = (
            (offset + n_records, 0) if n_records else (offset, attempt + 1)
        )
        if attempt == source.max_attempts:
            raise SourceUnavailable(
                f"No page at offset {offset} in {attempt} attempts; the last status was {status}"
            )
        time.sleep(
            source.throttle_wait_s
            if status == TOO_MANY_REQUESTS
            else source.pause_s * 2**attempt
        )


def _count_records(body: str | None) -> int | None:
    try:
        page = json.loads(
            body or "", parse_constant=int
        )  # int() rejects NaN and Infinity, which are invalid JSON.
    except ValueError:
        return None
    return (
        len(page)
        if isinstance(page, list) and all(isinstance(record, dict) for record in page)
        else None
    )
