"""What each vehicle is by most of its messages, and daily use by maker and model."""

from __future__ import annotations

import pytest
from strata.operators.consensus import most_frequent
from tests.compare import assert_same_rows

AUDIT = "gold_ingestion_time"


def test_values_in_dispute(spark):
    rows = [("a", "x", 10), ("a", "y", 9), ("a", None, 9), ("a", None, 10), ("a", None, None), ("", None, None), (None, "z", 1), (None, "Z", None)]
    found = most_frequent(spark.createDataFrame(rows, "k string, text string, number int"), "k", ["text", "number"])
    assert {tuple(r) for r in found.collect()} == {("a", "x", 9, 5), ("", None, None, 1), (None, "Z", 1, 2)}
    assert found.limit(0).isEmpty() and most_frequent(found.limit(0), "k", ["text"]).isEmpty()
