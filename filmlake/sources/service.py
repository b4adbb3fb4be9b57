"""Response sources for the movie web service: live requests, or a replay of recorded responses."""

import http.client
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, printf, try_element_at

from filmlake.operators.joins import join_skewed
from filmlake.operators.ranking import first_per_key, number_rows
from filmlake.operators.sizing import fits_broadcast
from filmlake.schema import RESPONSE_ORDER
from filmlake.sources.payloads import deduplicate_responses

# The endpoint path for each kind of request, and the number of entries to request per page.
REQUEST_PATHS = {
    "year": "/movie/byYear/%s/",
    "movie": "/movie/id/%s/",
    "cast": "/movie/id/%s/cast/",
    "awards": "/movie/id/%s/awards/",
    "person": "/actor/id/%s/",
}
PAGE_SIZE = 50

MOVIE_KINDS = ("movie", "cast", "awards")
NEXT_PAGE_PATTERN = "page=([0-9]+)"

Transport = Callable[[str, int], str | None]
"""Takes a request path and a page number. Returns the body, or None if there is none. May raise any exception."""

_RESPONSE_DDL = "seq bigint, page int, request_key string, fetched_at timestamp_ntz, body string, failure string"
_RESPONSE_ARROW_TYPES = (
    pa.int64(),
    pa.int32(),
    pa.string(),
    pa.timestamp("us"),
    pa.string(),
    pa.string(),
)
_RESPONSE_COLUMNS = ("seq", "page", "request_key", "fetched_at", "body", "failure")
_RESPONSES_PER_BATCH = 256
_MAX_PAGE = 2**31 - 1


class RequestFailed(Exception):
    """A request was rejected or exhausted its retries. The message contains no credentials and is safe to log."""


def build_request_path(kind: Column, key: Column) -> Column:
    """Build the endpoint path for ``kind`` and ``key``."""
    templates = create_map(
        *(lit(text) for entry in REQUEST_PATHS.items() for text in entry)
    )
    return printf(try_element_at(templates, kind), key)


class Source(Protocol):
    """Interface for fetching the responses to a DataFrame of requests."""

    def answer(self, kind: str, keys: DataFrame, all_pages: bool) -> DataFrame:
        """Return the responses for the distinct ``request_key`` values: the first page of each, or all pages.

        A failed request produces either no row, or a row with the cause in an extra ``failure`` column.
        """


class ReplaySource:
    """Replays recorded responses using a join, for backfills and offline dry runs."""

    def __init__(self, recorded: DataFrame):
        self._recorded = recorded

    def answer(self, kind: str, keys: DataFrame, all_pages: bool) -> DataFrame:
        """Return all recorded responses for the keys, or only the earliest first page of each."""
        recorded = self._recorded.filter(col("kind") == kind)
        if not all_pages:
            earliest = first_per_key(
                recorded.filter(col("page") == 0), ["request_key"], ["seq"]
            )
            return earliest.join(keys, "request_key", "left_semi")
        if fits_broadcast(keys):
            return recorded.join(keys, "request_key", "left_semi")
        # Join the keys without the bodies, so that bodies are shuffled only once and without duplicates.
        response_keys = recorded.select("request_key", *RESPONSE_ORDER).distinct()
        matched_keys = join_skewed(
            response_keys, keys, "request_key", RESPONSE_ORDER, "left_semi"
        )
        return deduplicate_responses(recorded).join(
            matched_keys, list(RESPONSE_ORDER), "left_semi"
        )


class LiveSource:
    """Sends the requests from the executors, at most ``max_concurrent_requests`` at a time.

    Each evaluation of the result sends its requests, so write it to the landing zone once and read it from there.
    The transport is pickled for the executors, where this package must be importable.
    """

    def __init__(self, transport: Transport, max_concurrent_requests: int = 8):
        if max_concurrent_requests < 1:
            raise ValueError("max_concurrent_requests must be at least 1")
        self._transport = transport
        self._tasks = max_concurrent_requests

    def answer(self, kind: str, keys: DataFrame, all_pages: bool) -> DataFrame:
        """Send one request per key. With ``all_pages``, follow the pagination links until they end or form a cycle."""
        transport = self._transport

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            response_rows = (
                (
                    request["seq"],
                    page,
                    request["request_key"],
                    _utc_now(),
                    body,
                    failure,
                )
                for batch in batches
                for request in batch.to_pylist()
                for page, body, failure in _fetch_pages(
                    transport, request["path"], all_pages
                )
            )
            while rows := list(islice(response_rows, _RESPONSES_PER_BATCH)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows), _RESPONSE_ARROW_TYPES)),
                    names=_RESPONSE_COLUMNS,
                )

        # Starting from the current time in nanoseconds keeps seq unique and increasing across calls and crawls.
        numbered = number_rows(
            keys.select("request_key"),
            ["request_key"],
            name="seq",
            start=time.time_ns(),
        )
        requests = numbered.withColumn(
            "path", build_request_path(lit(kind), col("request_key"))
        )
        # Each task sends one request at a time, so the number of tasks limits concurrency.
        responses = requests.repartition(self._tasks, "seq").mapInArrow(
            fetch_partition, _RESPONSE_DDL
        )
        return responses.withColumn("kind", lit(kind))


@dataclass(frozen=True)
class HttpTransport:
    """HTTP GET with retries and exponential backoff. The caller supplies the base URL, and any credentials as headers.

    Page URLs are built from ``base_url`` and headers are not forwarded on redirects, so a response
    cannot cause credentials to leak to another host.
    """

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0
    attempts: int = 4
    first_pause_seconds: float = 1.0

    def __call__(self, path: str, page: int) -> str:
        query = (
            f"page_size={PAGE_SIZE}&page={page}" if page else f"page_size={PAGE_SIZE}"
        )
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}{urllib.parse.quote(path)}?{query}"
        )
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        cause = "not attempted"
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return response.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as error:
                cause = f"HTTP {error.code}"
                if error.code < 500 and error.code != http.HTTPStatus.TOO_MANY_REQUESTS:
                    break
            except (OSError, http.client.HTTPException) as error:
                cause = type(error).__name__
        raise RequestFailed(cause)


def _fetch_pages(
    transport: Transport, path: str, all_pages: bool
) -> Iterator[tuple[int, str | None, str | None]]:
    """Yield ``(page, body, failure)`` for each page.

    Errors other than :class:`RequestFailed` are reported by type only, as their messages may contain secrets.
    """
    page, seen = 0, set()
    while page is not None and page not in seen:
        seen.add(page)
        try:
            body = transport(path, page)
            if body is None:
                return
            body = body.encode(errors="replace").decode()
        except Exception as error:
            yield page, None, (
                str(error) if isinstance(error, RequestFailed) else type(error).__name__
            )
            return
        yield page, body, None
        page = _parse_next_page(body) if all_pages else None


def _parse_next_page(body: str) -> int | None:
    try:
        page = int(re.search(rf"{NEXT_PAGE_PATTERN}\Z", json.loads(body)["next"])[1])
    except (ValueError, TypeError, KeyError, RecursionError):
        return None
    return page if page <= _MAX_PAGE else None


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
