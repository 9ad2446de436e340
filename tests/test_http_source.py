"""The live feed source with an in-process transport (no network, no server)."""

from __future__ import annotations

import json

from strata.sources import feed as S
from strata.sources.http import FeedSource, Outcome, as_responses

# Made-up pages for the test: page 1 points at page 2 through a cursor, the
# flaky URL fails twice with 503 before answering, and one URL always fails.
PAGES = {
    "feed://a?cursor=c1": Outcome(200, "application/json", json.dumps({"data": [{"vin": "V1"}], "cursor": "c2"})),
    "feed://a?cursor=c2": Outcome(200, "application/json", json.dumps({"data": [{"vin": "V2"}]})),
    "feed://b": Outcome(200, "application/json", json.dumps([{"vin": "V3"}, {"vin": "V4"}])),
}
CALLS: dict = {}


def fake_get(url, params, timeout):
    url = url + ("?" + "&".join(f"{k}={v}" for k, v in params.items()) if params else "")
    CALLS[url] = CALLS.get(url, 0) + 1
    if url == "feed://flaky" and CALLS[url] < 3:
        return Outcome(503, "text/html", "busy")
    if url == "feed://flaky":
        return Outcome(200, "application/json", "[]")
    if url == "feed://down":
        return Outcome(None, error="URLError: unreachable")
    return PAGES[url]


class FakeFeed(FeedSource):
    @classmethod
    def name(cls):
        return "strata_feed_test"

    def transport(self):
        return fake_get


def test_fetch_pages_retries_and_failures(spark):
    spark.dataSource.register(FakeFeed)
    requests = [
        {"url": "feed://a", "params": {"cursor": "c1"}},
        {"url": "feed://b"},
        {"url": "feed://flaky"},
        {"url": "feed://down"},
    ]
    df = (
        spark.read.format("strata_feed_test")
        .option("requests", json.dumps(requests))
        .option("backoff", "0")
        .option("attempts", "3")
        .load()
    )
    rows = {(r.request_id, r.page): r for r in df.collect()}
    assert set(rows) == {(0, 0), (0, 1), (1, 0), (2, 0), (3, 0)}
    assert rows[(2, 0)].attempts == 3 and rows[(2, 0)].status_code == 200
    assert rows[(3, 0)].status_code is None and rows[(3, 0)].attempts == 3
    verdicts = {r.response_id: r.verdict for r in S.response_verdicts(as_responses(df)).collect()}
    assert sorted(verdicts.values()) == ["empty", "http_error", "not_array", "not_array", "ok"]


def test_api_to_bronze_lands_fetched_records(spark, tmp_path):
    from strata.plans.ingest import api_to_bronze

    stored = api_to_bronze(
        spark,
        [{"url": "feed://a", "params": {"cursor": "c1"}}, {"url": "feed://b"}],
        str(tmp_path / "lake"), "car", str(tmp_path / "staging"),
        source=FakeFeed, backoff="0",
    )
    assert stored.path.endswith("/bronze/car_bronze")
    assert sorted(r.vin for r in stored.table.collect()) == ["V3", "V4"]


def test_fetched_page_report_classifies_each_page(spark, tmp_path):
    from strata.plans.ingest import fetched_page_report

    report = fetched_page_report(
        spark,
        [{"url": "feed://a", "params": {"cursor": "c1"}}, {"url": "feed://b"}, {"url": "feed://down"}],
        str(tmp_path / "staging"),
        source=FakeFeed, backoff="0", attempts="2",
    )
    rows = {(r.request_id, r.page): (r.status_code, r.verdict, r.records) for r in report.collect()}
    assert rows == {
        (0, 0): (200, "not_array", 0),
        (0, 1): (200, "not_array", 0),
        (1, 0): (200, "ok", 2),
        (2, 0): (None, "http_error", 0),
    }


def test_real_transport_reads_file_urls(spark, tmp_path):
    from strata.plans.ingest import fetched_page_report

    # Made-up pages for the test, served from local files; one URL has no file.
    (tmp_path / "p1.json").write_text(json.dumps([{"vin": "V1"}, {"vin": "V2"}]) + "\n")
    (tmp_path / "p2.json").write_text(json.dumps({"data": [], "cursor": ""}))
    urls = [f"file://{tmp_path}/p1.json", f"file://{tmp_path}/p2.json", f"file://{tmp_path}/none.json"]
    report = fetched_page_report(
        spark, [{"url": u} for u in urls], str(tmp_path / "staging"), backoff="0", attempts="2"
    )
    rows = {r.request_id: (r.page, r.status_code, r.attempts, r.verdict, r.records) for r in report.collect()}
    assert rows == {
        0: (0, 200, 1, "ok", 2),
        1: (0, 200, 1, "not_array", 0),
        2: (0, None, 2, "http_error", 0),
    }
