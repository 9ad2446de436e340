"""The live message feed as a distributed Spark source.

Each request of a run is one input partition, so requests are fetched by the
executors in parallel and nothing passes through the driver. A request is
retried on timeouts, connection errors, 429 and 5xx with exponential backoff,
up to a bounded number of attempts; the last outcome is kept as a row either
way, so failures reach the quarantine instead of failing the job. When a page
is a JSON object carrying a cursor, the next page is requested with it, until
a page has no cursor or a cursor repeats.

Register once per session with ``spark.dataSource.register(FeedSource)`` and
read with ``spark.read.format("strata_feed").option("requests", json).load()``,
where ``requests`` is a JSON list of ``{"url": ..., "params": {...}}``.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass, field

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

FETCH_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("page", IntegerType()),
        StructField("url", StringType()),
        StructField("status_code", IntegerType()),
        StructField("content_type", StringType()),
        StructField("body", StringType()),
        StructField("attempts", IntegerType()),
        StructField("error", StringType()),
    ]
)
RETRY_STATUS = {429, 500, 502, 503, 504}


@dataclass
class Outcome:
    """What one HTTP exchange returned; status is None when no response came back.

    ``response_id`` is the feed's own number of the response, where it gives one.
    """

    status: int | None
    content_type: str | None = None
    body: str | None = None
    error: str | None = None
    response_id: int | None = None


@dataclass
class RequestPartition(InputPartition):
    request_id: int
    url: str
    params: dict = field(default_factory=dict)


def full_url(url: str, params: dict) -> str:
    if not params or not url.startswith(("http://", "https://")):
        return url
    sep = "&" if "?" in url else "?"
    return url + sep + urllib.parse.urlencode(params)


def http_get(url: str, params: dict, timeout: float) -> Outcome:
    """One GET with a timeout; HTTP errors come back as outcomes, not exceptions."""
    url = full_url(url, params)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            raw = resp.read()
            charset = resp.headers.get_content_charset() or "utf-8"
            status = getattr(resp, "status", None) or 200
            return Outcome(status, resp.headers.get("Content-Type"), raw.decode(charset, "replace"))
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", "replace") if exc.fp else None
        return Outcome(exc.code, exc.headers.get("Content-Type") if exc.headers else None, body)
    except (urllib.error.URLError, TimeoutError, OSError) as exc:
        return Outcome(None, error=f"{type(exc).__name__}: {exc}")


def next_cursor(body: str | None, cursor_field: str) -> str | None:
    """The cursor of a page wrapped in a JSON object, if it has one."""
    if not body:
        return None
    try:
        page = json.loads(body)
    except ValueError:
        return None
    if isinstance(page, dict):
        c = page.get(cursor_field)
        return c if isinstance(c, str) and c else None
    return None


class FeedReader(DataSourceReader):
    def __init__(self, options: dict, fetch):
        self.requests = json.loads(options.get("requests", "[]"))
        self.timeout = float(options.get("timeout", "10"))
        self.attempts = int(options.get("attempts", "4"))
        self.backoff = float(options.get("backoff", "0.5"))
        self.cursor_param = options.get("cursorParam", "cursor")
        self.cursor_field = options.get("cursorField", "cursor")
        self.fetch = fetch

    def partitions(self):
        return [
            RequestPartition(i, r["url"], dict(r.get("params") or {}))
            for i, r in enumerate(self.requests)
        ]

    def _attempt(self, url: str, params: dict) -> tuple[Outcome, int]:
        out = Outcome(None, error="not attempted")
        for n in range(1, self.attempts + 1):
            out = self.fetch(url, params, self.timeout)
            if out.status is not None and out.status not in RETRY_STATUS:
                return out, n
            if n < self.attempts:
                time.sleep(self.backoff * (2 ** (n - 1)))
        return out, self.attempts

    def read(self, partition: RequestPartition):
        params = dict(partition.params)
        seen: set[str] = set()
        page = 0
        while True:
            out, tries = self._attempt(partition.url, params)
            url = full_url(partition.url, params)
            yield (partition.request_id, page, url, out.status, out.content_type, out.body, tries, out.error)
            ok = out.status is not None and 200 <= out.status <= 299
            cursor = next_cursor(out.body, self.cursor_field) if ok else None
            if cursor is None or cursor in seen:
                return
            seen.add(cursor)
            params[self.cursor_param] = cursor
            page += 1


class FeedSource(DataSource):
    """``strata_feed``: fetch feed pages over HTTP, one request per partition."""

    @classmethod
    def name(cls) -> str:
        return "strata_feed"

    def schema(self):
        return FETCH_SCHEMA

    def transport(self):
        return http_get

    def reader(self, schema: StructType) -> DataSourceReader:
        return FeedReader(self.options, self.transport())


def page_id():
    """One number for each request and page: the request in the high half, the page in the low one."""
    from pyspark.sql import functions as F

    return F.shiftleft(F.col("request_id").cast("long"), 32).bitwiseOR(F.col("page").cast("long"))


def as_responses(fetched):
    """Fetched pages shaped like the recorded feed-response table, for the same parsing."""
    from pyspark.sql import functions as F

    return fetched.select(
        page_id().alias("response_id"),
        F.current_timestamp().alias("requested_at"),
        F.col("url").alias("endpoint"),
        F.lit("").alias("query"),
        F.coalesce(F.col("status_code"), F.lit(0)).alias("status_code"),
        "content_type",
        "body",
    )
