"""HTTP client for the price service, with pagination and retries.

This module is serialized with tasks and runs on executors, so it must not import the rest of the
library.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from time import sleep
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

ACCESS_KEY_VARIABLE = "CLOSEBELL_ACCESS_KEY"

# Takes query parameters and returns (status, body). The status is None if there was no response.
Transport = Callable[[Mapping[str, object]], tuple[int | None, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends GET requests to ``<base_url>/eod``.

    The access key is read from the calling process's environment, so it is never serialized into
    a query plan or task. It is also redacted from every response in case the service echoes it.
    """

    base_url: str
    key_variable: str = ACCESS_KEY_VARIABLE
    timeout_seconds: float = 30.0

    def __post_init__(self):
        if not re.fullmatch(r"https?://[!-~]+", self.base_url):
            raise ValueError(f"{self.base_url!r} is not an HTTP address")

    def __call__(self, params: Mapping[str, object]) -> tuple[int | None, str | None]:
        access_key = os.environ.get(self.key_variable)
        if not access_key:
            raise RuntimeError(
                f"Set {self.key_variable} in the environment of the executors"
            )
        query = urlencode({"access_key": access_key, **params})
        try:
            status, body = self._get(f"{self.base_url.rstrip('/')}/eod?{query}")
        except (OSError, HTTPException):
            # Discard the error message: it may contain the URL, including the access key.
            return None, None
        return status, body.replace(access_key, "***").replace(
            quote_plus(access_key), "***"
        )

    def _get(self, url: str) -> tuple[int, str]:
        try:
            response = urlopen(url, timeout=self.timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")


class FetchAttempt(NamedTuple):
    """The result of a single attempt to fetch a page."""

    page_offset: int
    fetched_at: datetime
    status: int | None
    body: str | None


@dataclass(frozen=True)
class Pager:
    """Paginates a request until a page is not full or cannot be fetched.

    The service may cap the requested page size, which it reports in ``pagination.limit``.
    Rate limiting, server errors, missing responses and malformed bodies are retried with
    exponential backoff. If ``all_pages`` is false, only the page at the request's offset is fetched.
    """

    transport: Transport
    attempts_per_page: int = 4
    first_pause_seconds: float = 1.0
    all_pages: bool = True

    def fetch(self, request: Mapping[str, object]) -> Iterator[FetchAttempt]:
        """Yield every fetch attempt for a request, including failed ones."""
        limit = request["page_limit"]
        offset = request["page_offset"]
        base_params = {
            name: str(request[name]) for name in ("symbols", "date_from", "date_to")
        }
        while True:
            page = yield from self._page(
                {**base_params, "sort": "ASC", "limit": limit, "offset": offset}
            )
            if not self.all_pages or page is None:
                return
            page_size = _granted_limit(page, limit)
            if not 1 <= page_size <= len(page["data"]):
                return
            offset += page_size

    def _page(self, params: Mapping[str, object]):
        for attempt in range(self.attempts_per_page):
            if attempt:
                sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            status, body = self.transport(params)
            yield FetchAttempt(params["offset"], datetime.now(UTC), status, body)
            page = _parse_page(body) if status == 200 else None
            if page is not None or not _is_retryable(status):
                return page
        return None


def _parse_page(body: str | None) -> dict | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    return (
        page if isinstance(page, dict) and isinstance(page.get("data"), list) else None
    )


def _granted_limit(page: dict, requested: int) -> int:
    pagination = page.get("pagination")
    reported = str(pagination.get("limit")) if isinstance(pagination, dict) else ""
    return (
        int(reported)
        if reported.isdecimal() and 0 < int(reported) < requested
        else requested
    )


def _is_retryable(status: int | None) -> bool:
    return status in (None, 200, 408, 429) or status >= 500
