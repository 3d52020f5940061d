import gzip
import json
import re
from datetime import date, timedelta
from io import BytesIO
from urllib.error import HTTPError

import pytest

from tests.support import NOW, parse_utc
from tripledger.schemas import START
from tripledger.sources import api
from tripledger.sources.api import PaginatedApi
from tripledger.sources.snapshot import read_table
from tripledger.sources.state import IngestState, WatermarkPolicy

NOON = parse_utc("2024-03-10T12:00")
SAVED_STATE = IngestState(4, NOON, NOON, 9)
URL = "https://example.invalid/trips.json"


def get_ingested_ids(lake):
    return [row.record_id for row in lake.raw.read().orderBy("ingest_seq").collect()]


def test_watermark_policy():
    policy = WatermarkPolicy()
    morning = parse_utc("2024-03-10T09:00")
    assert (
        policy.bound(None, NOW)
        == policy.advance(None, NOW, None)
        == NOW - timedelta(days=60)
    )
    assert policy.bound(parse_utc("2024-03-10T12:00:00.9"), NOW) == parse_utc(
        "2024-03-10T06:00"
    )
    assert policy.advance(NOON, NOW, None) == NOON
    assert policy.advance(NOON, NOW, morning) == morning
    assert WatermarkPolicy(monotonic=True).advance(NOON, NOW, morning) == NOON


def make_scripted_api(*responses):
    """Return an API client that replays `responses`, plus its recorded requests and retry delays."""
    response_iter = iter(responses)
    requests = []
    delays = []

    def transport(*request):
        requests.append(request)
        return next(response_iter)

    # Dummy token for testing only.
    return (
        PaginatedApi(URL, "made-up-token", transport=transport, wait=delays.append),
        requests,
        delays,
    )


def test_pull_retries_until_each_page_is_valid():
    client, requests, delays = make_scripted_api(
        (429, "{}"), (None, None), (200, "[{"), (200, "[{}]"), (200, "[]")
    )
    assert [page for page, _, _ in client.pull(NOON, None)] == [0, 0, 0, 0, 1]
    assert delays == [1, 2, 4]
    assert requests[-1] == (
        URL,
        {
            "$where": f"{START} >= '2024-03-10T12:00:00'",
            "$order": f"{START} ASC, trip_id ASC",
            "$limit": "5000",
            "$offset": "5000",
        },
        {"X-App-Token": "made-up-token"},
        60,
    )
    assert "made-up-token" not in repr(client)


def test_pull_stops_after_seven_attempts():
    client, _, delays = make_scripted_api(*[(503, "")] * 8)
    assert len(list(client.pull(NOON, NOW))) == 7
    assert delays == [1, 2, 4, 8, 16, 32]


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (None, (200, "[]")),
        (HTTPError(URL, 429, "", {}, None), (429, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_without_raising(monkeypatch, error, answer):
    class FakeResponse(BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (f"{URL}?%24limit=5", 60)
        if error:
            raise error
        return FakeResponse(b"[]")

    monkeypatch.setattr(api, "urlopen", fake_urlopen)
    assert api.http_get(URL, {"$limit": "5"}, {}, 60) == answer


def make_fake_api(records, fail_from="9999"):
    """Return an API client serving `records` that fails for slices starting at or after `fail_from`."""

    def transport(url, params, headers, timeout):
        start, end, *_ = *re.findall("'(.*?)'", params["$where"]), "9999"
        if start >= fail_from:
            return None, None
        matches = [record for record in records if start <= record[START] < end]
        return 200, json.dumps(
            matches[int(params["$offset"]) :][: int(params["$limit"])]
        )

    return PaginatedApi(
        URL, page_size=2, slice_length=timedelta(hours=5), transport=transport, wait=abs
    )
