"""Tests for the fetch job. The URL and all responses are fake, so no network requests are made."""

import io
import json
import urllib.error
from datetime import date
from urllib.parse import parse_qsl, urlsplit

from skyledger.plans.landing import land_responses
from skyledger.sources.inputs import read_responses
from skyledger.sources.responses import HOURLY_API_FIELDS
from skyledger.sources.service import WeatherService, http_get, window_requests
from tests.support import values

SERVICE_URL = "https://weather.invalid/hourly"


def test_responses_and_failures_are_landed_with_unique_ids(spark, cities, tmp_path):
    def fake_get(url: str, _timeout_seconds: float) -> tuple[int, str]:
        query_params = dict(parse_qsl(urlsplit(url).query))
        if float(query_params["latitude"]) < 0:
            raise TimeoutError
        return 200, json.dumps(query_params)

    service = WeatherService(SERVICE_URL, connections=2, pause_seconds=0, get=fake_get)
    requests_df = window_requests(cities, date(2025, 3, 1))
    land_responses(requests_df, service, str(tmp_path))

    alba, brem = sorted(
        land_responses(requests_df, service, str(tmp_path)).collect(),
        key=lambda row: row.city,
    )

    assert json.loads(alba.payload) == {
        "latitude": "1.000000",
        "longitude": "30.000000",
        "start_date": "2025-01-30",
        "end_date": "2025-03-01",
        "hourly": ",".join(HOURLY_API_FIELDS.values()),
        "timezone": "Africa/Nairobi",
    }
    assert (alba.http_status, alba.start_date, alba.end_date) == (
        200,
        date(2025, 1, 30),
        date(2025, 3, 1),
    )
    assert (brem.http_status, brem.payload) == (None, None)
    assert len(set(values(read_responses(spark, str(tmp_path)), "response_id"))) == 4


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_rate_limit_error(url: str, timeout: float):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_rate_limit_error)
    assert http_get(SERVICE_URL, 1.0) == (429, "slow down")
