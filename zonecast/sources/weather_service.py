"""Fetch weather service responses for each zone on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import percent_encode
from zonecast.session import shuffle_width

# Called as client(url, timeout in seconds, headers). Returns the response body or raises on failure.
Client = Callable[[str, float, Mapping[str, str]], bytes]


def http_client(url: str, timeout: float, headers: Mapping[str, str]) -> bytes:
    """Send a GET request and return the response body. Raises on HTTP error statuses."""
    with urlopen(Request(url, headers=dict(headers)), timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class WeatherService:
    """Weather service client settings. At most `tasks * calls_per_task` requests run concurrently."""

    client: Client = http_client
    base_url: str = "http://weather.example/"
    query: str = "?format=j1"
    user_agent: str = "Mozilla/5.0"
    timeout_seconds: float = 10
    tasks: int | None = None
    calls_per_task: int = 8

    def ask(self, url: str | None) -> dict[str, str | None]:
        """Fetch `url` without retrying and return the `body` or `error`. Skips the request if `url` is None."""
        if url is None:
            return {"body": None, "error": None}
        try:
            body = self.client(
                url, self.timeout_seconds, {"User-Agent": self.user_agent}
            )
            return {"body": body.decode("utf-8"), "error": None}
        except Exception as error:
            return {"body": None, "error": str(error) or type(error).__name__}


def request_urls(zones: DataFrame, service: WeatherService) -> DataFrame:
    """Build each zone's request `url`. Zones without a city get a null URL and `error_kind` set to `missing_city`."""
    url = F.concat(
        F.lit(service.base_url), percent_encode("city"), F.lit(service.query)
    )
    error_kind = F.when(F.isnull("city"), "missing_city")
    return zones.select(
        "zone_id", "city", url.alias("url"), error_kind.alias("error_kind")
    )


def fetch_responses(requests: DataFrame, service: WeatherService) -> DataFrame:
    """Execute each request and return its `body` or `error`. A failure affects only its own row.

    Every action on the result calls the service again, so write it once and read it back.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Fetch in small chunks to limit memory use, since a response can be much larger than its request.
        chunk_size = service.calls_per_task * 32
        with ThreadPoolExecutor(service.calls_per_task) as pool:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    responses = list(pool.map(service.ask, chunk["url"].to_pylist()))
                    for name in ("body", "error"):
                        chunk = chunk.append_column(
                            name,
                            pa.array([resp[name] for resp in responses], pa.string()),
                        )
                    yield chunk

    error_kind = F.when(F.isnull("url"), "missing_city").when(
        F.isnotnull("error"), "transport"
    )
    return (
        requests.select("zone_id", "url")
        .repartition(service.tasks or shuffle_width(requests.sparkSession), "zone_id")
        .mapInArrow(
            fetch_partition, "zone_id bigint, url string, body string, error string"
        )
        .withColumn("error_kind", error_kind)
    )
