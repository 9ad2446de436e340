"""The message feed as a stream of pages that remembers its place by cursor.

The feed lists its pages in order, each an endpoint and a cursor. The stream's
offset is the number of pages read and the cursor of the last one, so a query
that restarts from its checkpoint goes on behind it and asks for no committed
page again. Executors fetch the pages, a few per task. A page is asked for until
a response is usable, that is a successful one with a whole JSON array.

``FeedPages`` reads a live feed over HTTP: the option ``index`` is the URL of the
list, a JSON array of ``[endpoint, cursor]``, to which the feed appends. A feed
that lists or serves its pages in another way is a subclass with its own
``listed`` and ``ask``.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from strata.functions.json import split_array_text
from strata.sources.http import Outcome, http_get

# One row per page: its usable response cut into records, or else the last response as it came.
PAGE_SCHEMA = StructType(
    [
        StructField("endpoint", StringType()),
        StructField("cursor", StringType()),
        StructField("response_id", LongType()),
        StructField("status_code", IntegerType()),
        StructField("tries", IntegerType()),
        StructField("verdict", StringType()),
        StructField("records", ArrayType(StringType())),
        StructField("body", StringType()),
    ]
)
USABLE = ("ok", "empty")


def judged(out: Outcome) -> tuple[str, list[str]]:
    """A response's verdict and the texts of its records."""
    if out.status is None:
        return "no_response", []
    if not 200 <= out.status <= 299:
        return "http_error", []
    if out.body is None:
        return "no_body", []
    kind, records = split_array_text(out.body)
    return kind, records or []


@dataclass
class PageSpan(InputPartition):
    """Pages that one task fetches, in the feed's order."""

    pages: list[tuple[str, str]]


class PageReader(DataSourceStreamReader):
    def __init__(self, feed: FeedPages):
        self.feed = feed
        self.attempts = int(feed.options.get("attempts", "8"))
        self.backoff = float(feed.options.get("backoff", "0.5"))
        self.per_task = int(feed.options.get("pagesPerTask", "8"))

    def initialOffset(self) -> dict:
        return {"pages": 0, "cursor": ""}

    def latestOffset(self) -> dict:
        pages = self.feed.listed()
        return {"pages": len(pages), "cursor": pages[-1][1]} if pages else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[PageSpan]:
        pages = self.feed.listed()
        for place in (start, end):
            if place["pages"] and (place["pages"] > len(pages) or pages[place["pages"] - 1][1] != place["cursor"]):
                raise ValueError(f"page {place['pages']} of the feed no longer has the cursor {place['cursor']!r}")
        new = pages[start["pages"] : end["pages"]]
        return [PageSpan(new[i : i + self.per_task]) for i in range(0, len(new), self.per_task)]

    def read(self, partition: PageSpan):
        for endpoint, cursor in partition.pages:
            yield self._page(endpoint, cursor)

    def _page(self, endpoint: str, cursor: str) -> tuple:
        last, verdict, records, tries = Outcome(None), "no_response", [], 0
        while tries < self.attempts and verdict not in USABLE:
            if tries:
                time.sleep(self.backoff * 2 ** min(tries - 1, 6))
            out = self.feed.ask(endpoint, cursor, tries)
            if out is None:
                break
            last, tries = out, tries + 1
            verdict, records = judged(out)
        body = None if verdict in USABLE else last.body
        return endpoint, cursor, last.response_id, last.status, tries, verdict, records, body


class FeedPages(DataSource):
    """``strata_feed_pages``: the pages that a feed lists, each fetched once."""

    @classmethod
    def name(cls) -> str:
        return "strata_feed_pages"

    def schema(self) -> StructType:
        return PAGE_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return PageReader(self)

    def listed(self) -> list[tuple[str, str]]:
        """Endpoint and cursor of every page so far, in the feed's order."""
        out = http_get(self.options["index"], {}, self._timeout())
        if out.status != 200:
            raise ConnectionError(f"the feed's list of pages gave {out.status or out.error}")
        return [(endpoint, cursor) for endpoint, cursor in json.loads(out.body)]

    def ask(self, endpoint: str, cursor: str, earlier: int) -> Outcome | None:
        """The feed's answer to a request for a page after ``earlier`` ones; None if it has no further one."""
        return http_get(endpoint, {"cursor": cursor} if cursor else {}, self._timeout())

    def _timeout(self) -> float:
        return float(self.options.get("timeout", "10"))
