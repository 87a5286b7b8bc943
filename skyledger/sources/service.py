"""Requesting hourly readings from the weather service, from the executors."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import OBSERVATION_ZONE, fetch_window_start
from skyledger.session import register_pickle_by_value
from skyledger.sources.responses import HOURLY_API_FIELDS

register_pickle_by_value(__name__)

_FETCH_RESULT_SCHEMA = "city string, start_date date, end_date date, fetched_at timestamp_ntz, http_status int, payload string"
_FETCH_RESULTS_PER_BATCH = 100


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """The status and body of an answer, error statuses included."""
    try:
        answer = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as refusal:
        answer = refusal
    with answer:
        return answer.status, answer.read().decode(errors="replace")


@dataclass(frozen=True)
class WeatherService:
    """Where the service is and how hard it may be driven: ``connections`` tasks, each pausing after a request."""

    url: str
    connections: int = 8
    pause_seconds: float = 1.0
    timeout_seconds: float = 30.0
    get: Callable[[str, float], tuple[int, str]] = http_get

    def ask(self, url: str) -> tuple[datetime, int | None, str | None]:
        """The UTC time, status and body of one request; a timeout or broken connection leaves the last two None."""
        try:
            status, body = self.get(url, self.timeout_seconds)
        except (OSError, http.client.HTTPException):
            status, body = None, None
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        time.sleep(self.pause_seconds)
        return fetched_at, status, body


def window_requests(
    cities: DataFrame, end_date: date, start_date: date | None = None
) -> DataFrame:
    """One request per listed city, by default for ``end_date`` and the 30 dates before it."""
    dates = {
        "start_date": F.lit(start_date or fetch_window_start(end_date)),
        "end_date": F.lit(end_date),
    }
    return cities.select("city", "lat", "lon").withColumns(dates)


def fetch(requests: DataFrame, service: WeatherService) -> DataFrame:
    """One answer or failure per request, so that no city can hold up another. Every action asks again."""
    fixed = urlencode(
        {"hourly": ",".join(HOURLY_API_FIELDS.values()), "timezone": OBSERVATION_ZONE}
    )
    separator = "&" if "?" in service.url else "?"
    url = F.concat(
        F.lit(f"{service.url}{separator}{fixed}"),
        F.format_string(
            "&latitude=%.6f&longitude=%.6f&start_date=%s&end_date=%s",
            "lat",
            "lon",
            F.col("start_date").cast("string"),
            F.col("end_date").cast("string"),
        ),
    )

    def ask_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _FETCH_RESULTS_PER_BATCH):
                asked = batch.slice(offset, _FETCH_RESULTS_PER_BATCH)
                times, statuses, bodies = zip(
                    *map(service.ask, asked["url"].to_pylist())
                )
                yield (
                    asked.drop_columns("url")
                    .append_column("fetched_at", pa.array(times, pa.timestamp("us")))
                    .append_column("http_status", pa.array(statuses, pa.int32()))
                    .append_column("payload", pa.array(bodies, pa.string()))
                )

    addressed = requests.select("city", "start_date", "end_date", url.alias("url"))
    return addressed.repartition(service.connections, "url").mapInArrow(
        ask_each, _FETCH_RESULT_SCHEMA
    )
