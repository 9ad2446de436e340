"""Connected components of links between ids, and spanning forests inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging, name: str = "components") -> DataFrame:
    """(id, component) of every id in links (a, b); a component is named by its smallest id.

    Alternates two steps until nothing changes: every id links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Both
    keep components whole and turn each into a star around its smallest id in a
    number of rounds that grows with the logarithm of its size.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, step = staging.keep(ordered, f"{name}_0"), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        step += 1
        edges = staging.keep(smaller.where("a <> b").distinct(), f"{name}_{step}")
        staging.drop(f"{name}_{step - 1}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def spanning_forest(count: int, a: np.ndarray, b: np.ndarray, rank: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """Indexes of links a-b that join all they can without a circle, lower ranks first.

    ``rank`` has no ties. ``label`` names groups of nodes that are joined already.
    """
    label = np.arange(count) if label is None else label.copy()
    chosen = []
    left = np.arange(len(a))
    while True:
        left = left[label[a[left]] != label[b[left]]]
        if not len(left):
            return np.concatenate(chosen) if chosen else left
        # Every group takes its best link; the groups that these join become one.
        best = np.full(count, np.iinfo(np.int64).max)
        np.minimum.at(best, label[a[left]], rank[left])
        np.minimum.at(best, label[b[left]], rank[left])
        take = left[(best[label[a[left]]] == rank[left]) | (best[label[b[left]]] == rank[left])]
        chosen.append(take)
        while True:
            x, y = label[a[take]], label[b[take]]
            low = np.arange(count)
            np.minimum.at(low, x, y)
            np.minimum.at(low, y, x)
            if (low == np.arange(count)).all():
                break
            label = low[label]
