"""Fetching slices from the paginated upstream on executors.

Each request row (one slice) is fetched by one task: page 0 with the
request's parameters, then each next page with ``pagination_key`` set to the
previous page's cursor, until a page has no cursor. A rate-limited page
(429) is tried again; any other failure ends the slice. Every attempt is
emitted as a fetch-log row, so the result is exactly the log the other
operators read. Requests are spread over ``lanes`` tasks; pages of a slice
stay in order within its task.

The network is behind a ``transport`` callable, so a job can use a real HTTP
client, and tests a recorded one. A transport is called as
``transport(request, params, page_no, attempt)`` with the request row as a
dict and returns ``(status, body, error, elapsed_ms)``; status is None when
no response came.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.sources.tables import PAGE_LOG_SCHEMA

Transport = Callable[[dict, str, int, int], tuple]


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def next_cursor(body: str | None) -> tuple[bool, str | None]:
    """``(well_formed, cursor)`` of a response body, following the log's rules."""
    try:
        doc = json.loads(body, parse_constant=_not_json) if body is not None else None
    except ValueError:
        return False, None
    if not isinstance(doc, dict):
        return False, None
    if "data" in doc and not isinstance(doc["data"], list):
        return False, None
    cur = doc.get("pagination_key")
    return True, cur if isinstance(cur, str) and cur != "" else None


def page_params(base: str, cursor: str | None) -> str:
    if cursor is None:
        return base
    key = "pagination_key=" + urllib.parse.quote(cursor, safe="")
    return f"{base}&{key}" if base else key


def attempt_id(run_id: int, dataset: str, slice_date, page_no: int, attempt: int) -> int:
    """A stable 64-bit id for an attempt, from its coordinates."""
    text = f"{run_id}|{dataset}|{slice_date}|{page_no}|{attempt}".encode()
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big", signed=True)


def fetch_slice(request: dict, transport: Transport, max_pages: int | None, max_attempts: int | None,
                retry_wait_s: float, page_pause_s: float, now=None) -> Iterator[dict]:
    """All attempts of one slice, in order."""
    now = now or (lambda: dt.datetime.now(dt.timezone.utc))
    cursor, seen = None, set()
    for page_no in itertools.count() if max_pages is None else range(max_pages):
        params = page_params(request.get("params") or "", cursor)
        for attempt in itertools.count(1) if max_attempts is None else range(1, max_attempts + 1):
            requested_at = now()
            status, body, error, elapsed_ms = transport(request, params, page_no, attempt)
            yield {
                "attempt_id": attempt_id(request["run_id"], request["dataset"], request["slice_date"], page_no, attempt),
                "run_id": request["run_id"], "dataset": request["dataset"], "slice_date": request["slice_date"],
                "endpoint": request.get("endpoint"), "params": params, "page_no": page_no, "attempt": attempt,
                "requested_at": requested_at, "elapsed_ms": elapsed_ms, "status": status, "body": body,
                "error": error, "logged_at": now(),
            }
            if status != 429:
                break
            if retry_wait_s:
                time.sleep(retry_wait_s)
        else:
            return
        if status != 200:
            return
        ok, cursor = next_cursor(body)
        if not ok or cursor is None or cursor in seen:
            return
        seen.add(cursor)
        if page_pause_s:
            time.sleep(page_pause_s)


def _ship_by_value(transport: Transport) -> None:
    """Send this module and the transport's code to Python workers by value,
    so executors need neither package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    module = sys.modules.get(getattr(transport, "__module__", "") or "")
    if module is not None and module.__name__ not in ("builtins", "__main__"):
        cloudpickle.register_pickle_by_value(module)


def scan_paged_feed(requests: DataFrame, transport: Transport, lanes: int | None = None,
                    max_pages: int | None = None, max_attempts: int | None = None, retry_wait_s: float = 10.0,
                    page_pause_s: float = 1.0) -> DataFrame:
    """Fetch every requested slice and return the fetch log of all attempts.

    ``requests`` needs ``run_id, dataset, slice_date, endpoint, params``;
    other columns are passed to the transport. A slice ends with a page
    without a cursor, a failed page or a repeated cursor; a 429 answer is tried
    again. ``max_pages`` and ``max_attempts`` set limits where a caller wants them. With ``lanes`` concurrent tasks and an upstream
    limit of R requests a minute, pause each lane at least ``lanes * 60 / R``
    seconds between requests.
    """
    _ship_by_value(transport)
    if lanes:
        requests = requests.repartition(lanes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                for row in fetch_slice(request, transport, max_pages, max_attempts, retry_wait_s, page_pause_s):
                    yield pd.DataFrame([row], columns=PAGE_LOG_SCHEMA.fieldNames())

    return requests.mapInPandas(run, PAGE_LOG_SCHEMA)


def scan_snapshot_feed(requests: DataFrame, transport: Transport, **options) -> DataFrame:
    """Snapshot datasets: fetch each (run, dataset) once without a date and file it under every requested day."""
    once = requests.dropDuplicates(["run_id", "dataset"])
    log = scan_paged_feed(once, transport, **options)
    days = requests.select("run_id", "dataset", F.col("slice_date").alias("_day"))
    filed = log.join(days.distinct(), ["run_id", "dataset"]).withColumn("slice_date", F.col("_day")).drop("_day")
    # Every day's copy of an attempt is an attempt of its own.
    return filed.withColumn("attempt_id", F.xxhash64("attempt_id", "slice_date")).select(PAGE_LOG_SCHEMA.fieldNames())


def scan_range_feed(requests: DataFrame, transport: Transport, **options) -> DataFrame:
    """Range datasets: each slice is a month, requested as one paginated ``from``/``to`` range.

    The range runs from the slice's month start to its last day; a request
    that already carries parameters keeps them.
    """
    month = F.trunc("slice_date", "month")
    bounds = F.concat(
        F.lit("from="), F.date_format(month, "yyyyMMdd"),
        F.lit("&to="), F.date_format(F.last_day(month), "yyyyMMdd"),
    )
    ranged = requests.withColumn("slice_date", month).withColumn(
        "params", F.when(F.coalesce(F.col("params"), F.lit("")) != "", F.col("params")).otherwise(bounds)
    ).dropDuplicates(["run_id", "dataset", "slice_date"])
    return scan_paged_feed(ranged, transport, **options)


def scan_first_page_only(requests: DataFrame, transport: Transport, **options) -> DataFrame:
    """Recovery read: one page per slice, one attempt, cursor not followed."""
    options.update(max_pages=1, max_attempts=1)
    return scan_paged_feed(requests, transport, **options)


class HttpTransport:
    """A transport over HTTPS: ``GET <base_url><endpoint>?<params>`` with an API key header."""

    def __init__(self, base_url: str, api_key: str, header: str = "x-api-key", timeout_s: float = 30.0):
        self.base_url, self.api_key, self.header, self.timeout_s = base_url.rstrip("/"), api_key, header, timeout_s

    def __call__(self, request: dict, params: str, page_no: int, attempt: int) -> tuple:
        url = f"{self.base_url}{request.get('endpoint') or ''}" + (f"?{params}" if params else "")
        req = urllib.request.Request(url, headers={self.header: self.api_key})
        start = time.monotonic()
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return resp.status, body, None, int((time.monotonic() - start) * 1000)
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace")
            return err.code, body, None, int((time.monotonic() - start) * 1000)
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return None, None, f"{type(err).__name__}: {err}", None
