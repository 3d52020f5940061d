"""Client for the source dataset's paginated HTTP API. Requests run on the executors.

The time range is split into slices, and each slice is one pull that a task paginates through. Each
request attempt becomes a row, so live and recorded responses share the same downstream validation.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tripledger.schemas import API_RESPONSE, START, to_ddl

# API limits and retry backoff settings.
PAGE_SIZE = 5000
TIMEOUT_SECONDS = 60
MAX_ATTEMPTS = 7
FIRST_WAIT_SECONDS = 1
LONGEST_WAIT_SECONDS = 60
FIRST_ERROR_STATUS = 400
TOKEN_HEADER = "X-App-Token"

RESPONSES_PER_PULL = 2**32

HttpResponse = tuple[int | None, str | None]
Transport = Callable[[str, Mapping[str, str], Mapping[str, str], float], HttpResponse]


def http_get(
    url: str, query: Mapping[str, str], headers: Mapping[str, str], timeout: float
) -> HttpResponse:
    """Send a GET request and return its status and body, both None if there is no response."""
    request = Request(f"{url}?{urlencode(query)}", headers=dict(headers))
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class PaginatedApi:
    """Paginated API client. `connections` caps concurrent requests to respect rate limits."""

    url: str
    token: str | None = field(default=None, repr=False)
    page_size: int = PAGE_SIZE
    slice_length: timedelta = timedelta(hours=1)
    connections: int = 8
    transport: Transport = http_get
    wait: Callable[[float], None] = time.sleep

    def responses(
        self, spark: SparkSession, since: datetime, now: datetime
    ) -> DataFrame:
        """Return one row per request attempt for trips that start at or after `since`.

        The last slice is open-ended, so future-dated trips are included. Each evaluation of the
        DataFrame calls the API again.
        """
        num_pulls = max(-((since - now) // self.slice_length), 1)

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pull_id in (int(value) for batch in batches for value in batch["id"]):
                start = since + pull_id * self.slice_length
                end = start + self.slice_length if pull_id < num_pulls - 1 else None
                for response_id, response in enumerate(
                    self.pull(start, end), pull_id * RESPONSES_PER_PULL
                ):
                    yield pd.DataFrame(
                        [(response_id, pull_id, *response)], columns=list(API_RESPONSE)
                    )

        return (
            spark.range(num_pulls)
            .repartition(min(num_pulls, self.connections))
            .mapInPandas(fetch_partition, to_ddl(API_RESPONSE))
        )

    def pull(
        self, start: datetime, end: datetime | None
    ) -> Iterator[tuple[int, int | None, str | None]]:
        """Paginate through one time slice, yielding each attempt's page number, status and body."""
        bounds = [(">=", start), ("<", end)]
        query = {
            "$where": " AND ".join(
                f"{START} {op} '{bound:%Y-%m-%dT%H:%M:%S}'"
                for op, bound in bounds
                if bound
            ),
            # Start times often tie; without a tiebreaker, pagination would skip and repeat rows.
            "$order": f"{START} ASC, trip_id ASC",
            "$limit": str(self.page_size),
        }
        for page_no in count():
            payload = yield from self._attempts(
                page_no, query | {"$offset": str(page_no * self.page_size)}
            )
            if not (isinstance(payload, list) and payload):
                return

    def _attempts(self, page_no: int, query: Mapping[str, str]):
        """Fetch a page with retries, yielding each attempt. Return the parsed body, or None."""
        headers = {TOKEN_HEADER: self.token} if self.token else {}
        for attempt in range(MAX_ATTEMPTS):
            if attempt:
                self.wait(
                    min(FIRST_WAIT_SECONDS * 2 ** (attempt - 1), LONGEST_WAIT_SECONDS)
                )
            status, body = self.transport(self.url, query, headers, TIMEOUT_SECONDS)
            yield page_no, status, body
            if status is not None and status < FIRST_ERROR_STATUS:
                try:
                    return json.loads(body or "")
                except ValueError:
                    continue
        return None
