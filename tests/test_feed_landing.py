"""Following a feed page by page: retries, stops and restarts, and what reaches bronze."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from strata.sources.feed_pages import FeedPages
from strata.sources.http import Outcome
from strata.streaming.feed_landing import follow_feed, page_quarantine, page_report
from strata.workspace import new_run_folder


class FolderFeed(FeedPages):
    """A feed made up for the test: answers lie in one file, and every request is noted in another."""

    @classmethod
    def name(cls):
        return "strata_folder_feed"

    def listed(self):
        with open(f"{self.options['folder']}/pages.json") as f:
            return [(endpoint, cursor) for endpoint, cursor, _ in json.load(f)]

    def ask(self, endpoint, cursor, earlier):
        with open(f"{self.options['folder']}/asked", "a") as f:
            f.write(f"{cursor}\n")
        if os.path.exists(f"{self.options['folder']}/down-{cursor}"):
            raise RuntimeError("stopped for the test")
        with open(f"{self.options['folder']}/pages.json") as f:
            answers = next(a for e, c, a in json.load(f) if (e, c) == (endpoint, cursor))
        return Outcome(*answers[earlier][1:], response_id=answers[earlier][0]) if earlier < len(answers) else None


def vins(*names):
    return json.dumps([{"vin": n, "timestamp": 1_709_600_000_000} for n in names])


# Endpoint, cursor and the answers, each a number, a status, a content type and a body.
PAGES = [
    ["feed://a", "c1", [[1, 200, None, vins("A", "B", "B")]]],
    ["feed://a", "c2", [[2, 500, "text/html", "<p>"], [3, 200, None, '[{"vin": "cut'], [4, 200, None, vins("C")], [5, 200, None, vins("never")]]],
    ["feed://a", "", [[6, 200, None, " [ ] "]]],
    ["feed://b", "c1", [[7, 503, None, None], [8, 200, None, '{"data": []}']]],
    ["feed://b", "c9", [[9, 200, None, vins("D", None)]]],
]
REPORT = {("feed://a", "c1", 1, 1, 3), ("feed://a", "c2", 4, 3, 1), ("feed://a", "", 6, 1, 0), ("feed://b", "c1", None, 2, 0), ("feed://b", "c9", 9, 1, 2)}


@pytest.mark.parametrize("cuts", [[5], [0, 2, 2, 5]])
def test_pages_land_once(spark, tmp_path, cuts):
    """However the pages are cut into micro-batches, and with a stop in the last one."""
    lake, options = new_run_folder(spark, "feed_landing"), {"folder": str(tmp_path), "backoff": "0", "pagesPerTask": "2"}

    def follow(pages):
        (tmp_path / "pages.json").write_text(json.dumps(pages))
        follow_feed(spark, lake, FolderFeed, **options)

    for cut in cuts[:-1]:
        follow(PAGES[:cut])
    (tmp_path / "down-c9").touch()
    with pytest.raises(Exception, match="stopped for the test"):
        follow(PAGES)
    committed = {cursor for _, cursor, _ in PAGES[: ([0, *cuts])[-2]]}
    os.rename(tmp_path / "down-c9", tmp_path / "up")
    os.rename(tmp_path / "asked", tmp_path / "asked-before")
    follow(PAGES)
    asked = (tmp_path / "asked").read_text().split("\n")[:-1]
    assert "c9" in asked and "c2" not in asked if "c2" in committed else "c2" in asked
    follow(PAGES)
    assert (tmp_path / "asked").read_text().split("\n")[:-1] == asked
    report = [tuple(r) for r in page_report(spark, lake).collect()]
    assert set(report) == REPORT and len(report) == len(REPORT)
    bronze = spark.read.parquet(f"{lake}/bronze/car_bronze")
    assert Counter(r.vin for r in bronze.collect()) == Counter(["A", "B", "B", "C", "D", None])
    assert {(str(r.date), int(r.hour)) for r in bronze.collect()} == {("2024-03-05", 0)}
    lost = spark.read.parquet(page_quarantine(lake)).collect()
    assert [(r.endpoint, r.cursor, r.response_id, r.verdict, r.body) for r in lost] == [("feed://b", "c1", 8, "not_array", '{"data": []}')]


def test_changed_list_is_an_error(spark, tmp_path):
    feed = FolderFeed({"folder": str(tmp_path)})
    (tmp_path / "pages.json").write_text(json.dumps(PAGES[1:]))
    with pytest.raises(ValueError, match="no longer"):
        feed.streamReader(feed.schema()).partitions({"pages": 1, "cursor": "c1"}, {"pages": 4, "cursor": "c9"})


def test_live_list_of_pages(tmp_path):
    (tmp_path / "index.json").write_text('[["feed://a", "c1"], ["feed://a", ""]]')
    reader = FeedPages({"index": f"file://{tmp_path}/index.json"}).streamReader(None)
    assert reader.latestOffset() == {"pages": 2, "cursor": ""}
    with pytest.raises(ConnectionError):
        FeedPages({"index": f"file://{tmp_path}/none.json"}).listed()
