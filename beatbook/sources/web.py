"""Fetch a file from a web server in chunks (byte ranges or pages of records), one per task."""

import math
import re
import time
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException, HTTPResponse
from typing import TypeVar
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from beatbook.sources.pieces import CHUNK_STRIDE

RANGE_BYTES = 128 * 1024 * 1024
PAGE_LIMIT = 300_000
TIMEOUT_SECONDS = 300
RETRY_SECONDS = (0.5, 2, 8)
_MAX_PAGES = 2**22
_HTTP_PARTIAL_CONTENT = 206
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
_QUOTED_FIELD_PATTERN = re.compile(rb'(?:^|,)"[^"]*(?:""[^"]*)*("?)')

_Answer = TypeVar("_Answer")


def _is_retryable(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in _RETRYABLE_STATUSES
    return not isinstance(getattr(error, "reason", error), FileNotFoundError)


def _call_with_retries(send_request: Callable[[], _Answer]) -> _Answer:
    for delay in RETRY_SECONDS:
        try:
            return send_request()
        except (OSError, HTTPException) as error:
            if not _is_retryable(error):
                raise
            time.sleep(delay)
    return send_request()


def _open(url: str, method: str = "GET", **headers: str) -> HTTPResponse:
    request = Request(url, headers=headers, method=method)
    return _call_with_retries(partial(urlopen, request, timeout=TIMEOUT_SECONDS))


@dataclass(frozen=True)
class WebFile:
    """A file on a web server.

    `size` and `edition` (the ETag or Last-Modified value) are set only if range requests can be used.
    """

    url: str
    size: int | None = None
    edition: str | None = None
    range_bytes: int = RANGE_BYTES

    @property
    def pieces(self) -> int:
        return max(1, math.ceil((self.size or 0) / self.range_bytes))

    def _open(self, offset: int) -> HTTPResponse:
        if self.pieces == 1:
            return _open(self.url)
        headers = {"Range": f"bytes={offset}-", "If-Range": self.edition}
        response = _open(self.url, **headers)
        if response.status != _HTTP_PARTIAL_CONTENT:
            response.close()
            raise OSError(f"{self.url} changed while it was being fetched")
        return response

    def lines(self, chunk_index: int) -> Iterator[tuple[int, bytes]]:
        """Yield (offset, bytes) for each line starting in a range, even if it ends beyond it."""
        start = chunk_index * self.range_bytes
        end = start + self.range_bytes if chunk_index + 1 < self.pieces else math.inf
        first_byte = offset = max(start - 1, 0)
        with self._open(first_byte) as response:
            for line in response:
                if offset >= end:
                    return
                if offset >= start:
                    yield offset, line.removesuffix(b"\n")
                offset += len(line)
            content_length = response.headers.get("Content-Length")
            if content_length is not None and offset - first_byte < int(content_length):
                raise OSError(f"the transfer of {self.url} ended early")


def probe_web_file(url: str, range_bytes: int = RANGE_BYTES) -> WebFile:
    """Send a HEAD request to check whether the server supports conditional range requests."""
    try:
        with _open(url, "HEAD") as response:
            headers = response.headers
    except HTTPError:
        return WebFile(url)
    etag = headers.get("ETag")
    validator = (
        etag if etag and not etag.startswith("W/") else headers.get("Last-Modified")
    )
    content_length = headers.get("Content-Length")
    if headers.get("Accept-Ranges") == "bytes" and content_length and validator:
        return WebFile(url, int(content_length), validator, range_bytes)
    return WebFile(url)


def is_paginated(url: str) -> bool:
    return "{offset}" in url


def _read_page(url: str, offset: int, limit: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield (record number, position, bytes) for each line in a page. The header is record 0."""
    page = WebFile(url.replace("{offset}", str(offset)).replace("{limit}", str(limit)))
    record_no, in_quotes = -1, False
    for position, line in page.lines(0):
        record_no += not in_quotes and line not in (b"", b"\r")
        yield record_no, position, line
        if b'"' in line:
            in_quotes = b"" in _QUOTED_FIELD_PATTERN.findall(b'"' * in_quotes + line)


def _count_records(url: str, offset: int, limit: int) -> int:
    return _call_with_retries(
        lambda: max(
            [0, *(record_no for record_no, _, _ in _read_page(url, offset, limit))]
        )
    )


@dataclass(frozen=True)
class PaginatedFile:
    """A CSV file served by a paginated API that repeats the header on every page.

    `url` has `{offset}` and `{limit}` placeholders for a page's first record and size. It must
    request a stable sort order, or pages may overlap. `limit` is the requested page size and
    `page_records` is the size the API actually returns.
    """

    url: str
    limit: int
    page_records: int
    records: int

    @property
    def pieces(self) -> int:
        return math.ceil(self.records / self.page_records) if self.records else 1

    def lines(self, chunk_index: int) -> Iterator[tuple[int, bytes]]:
        """Yield (position, bytes) for each line in a page. Only the first page keeps its header."""
        offset = chunk_index * self.page_records
        record_no = 0
        for record_no, position, line in _read_page(self.url, offset, self.limit):
            if record_no > 0 or chunk_index == 0:
                yield chunk_index * CHUNK_STRIDE + position, line
        if max(record_no, 0) != (
            expected_count := min(self.page_records, self.records - offset)
        ):
            raise OSError(
                f"{self.url} gave {record_no} records at {offset} instead of {expected_count}"
            )


def probe_paginated_file(url: str, limit: int = PAGE_LIMIT) -> PaginatedFile:
    """Detect the actual page size from the first page and find the last page by binary search."""
    page_size = _count_records(url, 0, limit)
    if not page_size:
        return PaginatedFile(url, limit, 0, 0)

    def is_page_empty(page_index: int) -> bool:
        return not _count_records(url, page_index * page_size, 1)

    upper_bound = 1
    while not is_page_empty(upper_bound):
        upper_bound *= 2
        if upper_bound > _MAX_PAGES:
            raise OSError(f"{url} has records at every offset")
    last_page = (
        bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_page_empty
        )
        - 1
    )
    total_records = last_page * page_size + (
        _count_records(url, last_page * page_size, limit) if last_page else page_size
    )
    if _count_records(url, total_records, 1) or not is_page_empty(last_page + 2):
        raise OSError(f"{url} gave a short page before its last")
    return PaginatedFile(url, limit, page_size, total_records)
