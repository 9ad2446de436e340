"""Main text of web pages by a tree-structured graphical model.

Every block of a page is a variable, content or not, with a potential from its
own features and one with its parent. Sum-product messages passed up and down
the page tree give each text the probability of being content, in the light of
everything around it. The potentials are fitted on pages that mark their article
themselves; those marks are hidden in half of the examples, so that the model
also reads pages without them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.llm.columns import carried
from strata.llm.html_tree import Page

BESIDE = {"nav", "menu", "footer", "aside", "form", "button", "select", "dialog", "header", "fieldset", "textarea"}
MARKED = {"article", "main"}
PROSE = {"p", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption", "td", "th", "dd", "dt"}
BESIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|foot\w*|header|masthead|side\w*|cookie\w*|consent"
    r"|notice|alert|popup|modal|comment\w*|respond|repl(?:y|ies)|discussion|disqus|share|sharing|social|subscri\w*|newsletter|signup|login"
    r"|search|related|recommend\w*|breadcrumb\w*|pagination|pager|widget\w*|toolbar|copyright|complementary|contentinfo)(?:$|[\s_-])"
)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|text|body)(?:$|[\s_-])")
# A class that says what a page has besides, not what the element is.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:with|without|has|no)[_-]\S+")

FEATURES = ["is_text", "beside", "marked", "prose", "list_item", "beside_name", "content_name", "link_share", "length", "sentence", "in_content", "apart"]
# What each feature is taken to say before any page is seen: log odds for content.
BELIEFS = np.array([0.0, -6.0, 3.0, 0.5, -0.5, -6.0, 1.0, -3.0, 0.3, 0.7, 1.0, -5.0])
STRENGTH = 0.002  # pull towards the beliefs, per example


def text_held(page: Page) -> tuple[list[int], list[int]]:
    """How many characters of text stand in each node, and how many of them in links."""
    held, linked = [0] * len(page.tags), [0] * len(page.tags)
    for k, (text, in_links) in page.texts.items():
        held[k], linked[k] = len(text), min(in_links, len(text))
    for k in range(len(held) - 1, 0, -1):
        held[page.parent[k]] += held[k]
        linked[page.parent[k]] += linked[k]
    return held, linked


def features(page: Page, marks: bool = True) -> np.ndarray:
    """One row of features per node, without those that depend on the parent's label.

    What stands beside or marks an article also counts for everything inside it.
    A header belongs to the article that it stands in. A form that holds most of a
    page's plain text is the page, and a list of nothing but links that comes before
    any paragraph is a menu.
    """
    rows, paragraph = [], False
    held, in_links = text_held(page)
    plain = held[0] - in_links[0]
    for k, (tag, names, parent) in enumerate(zip(page.tags, page.names, page.parent)):
        above = rows[parent] if k else [0.0] * len(FEATURES)
        row = [0.0, above[1], above[2], 0.0, 0.0, above[5], above[6], 0.0, 0.0, 0.0, 0.0, 0.0]
        if tag == "#text":
            text, linked = page.texts[k]
            row[0], row[7], row[8] = 1.0, min(1.0, linked / len(text)), min(3.0, math.log10(len(text) + 1))
            row[9] = float(text[-1] in ".!?…。")
        else:
            paragraph = paragraph or tag == "p"
            whole = tag == "form" and 2 * (held[k] - in_links[k]) > plain
            menu = tag in ("ul", "ol") and not paragraph and 10 * in_links[k] >= 9 * held[k] > 0 and not _within(page, k, MARKED)
            if menu or (tag in BESIDE and not whole and not (tag == "header" and _within(page, k, MARKED))):
                row[1] = 1.0
            elif tag in MARKED and marks:
                row[2] = 1.0
            row[3], row[4] = float(tag in PROSE), float(tag == "li")
            names = LAYOUT.sub("", names) if "-" in names or "_" in names else names
            if names and tag not in ("html", "body") and not whole:
                if BESIDE_NAMES.search(names):
                    row[5] = 1.0
                elif marks and CONTENT_NAMES.search(names):
                    row[6] = 1.0
        rows.append(row)
    return np.array(rows)


def _within(page: Page, node: int, tags: set[str]) -> bool:
    while node > 0:
        node = page.parent[node]
        if page.tags[node] in tags:
            return True
    return False


def marked_labels(page: Page) -> np.ndarray | None:
    """Content or not for every node of a page that marks its article, else None.

    Content is what the mark holds, except what stands beside the article there.
    """
    if not any(t in MARKED for t in page.tags):
        return None
    seen = features(page)
    return (seen[:, 2] > 0) & (seen[:, 1] == 0) & (seen[:, 5] == 0)


def fit(pages: list[str]) -> np.ndarray:
    """Weights of ``FEATURES`` by logistic regression on each node given its parent's label."""
    rows, labels = [], []
    for source in pages:
        page = Page(source)
        label = marked_labels(page)
        if label is None or not label.any():
            continue
        above = label[np.array(page.parent[1:])]
        for marks in (True, False):
            x = features(page, marks)[1:]
            x[:, 10], x[:, 11] = above, ~above
            rows.append(x)
            labels.append(label[1:])
    if not rows:
        return BELIEFS
    x, y, weights = np.concatenate(rows), np.concatenate(labels), BELIEFS.copy()
    strength = STRENGTH * len(y)
    step = 1 / (np.linalg.norm(x.T @ x, 2) / 4 + strength)
    for _ in range(500):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights = weights + step * (x.T @ (y - p) - strength * (weights - BELIEFS))
    return weights


def content_marginals(page: Page, weights: np.ndarray) -> list[float]:
    """Probability of every node to be content, by messages from the leaves up and back down."""
    own = np.exp(np.clip(features(page) @ weights, -30, 30)).tolist()  # potential of content; 1 for other
    under, apart = math.exp(weights[10]), math.exp(weights[11])  # of a content node, by its parent's label
    n, parent = len(own), page.parent
    odds, message = own[:], [1.0] * n
    for k in range(n - 1, 0, -1):
        # What node k tells its parent: how likely its part of the page is under either label.
        message[k] = (1 + odds[k] * under) / (1 + odds[k] * apart)
        odds[parent[k]] = min(1e30, max(1e-30, odds[parent[k]] * message[k]))
    for k in range(1, n):
        # The parent's odds without what this node told it.
        above = odds[parent[k]] / message[k]
        odds[k] = min(1e30, max(1e-30, odds[k] * (above * under + apart) / (above + 1)))
    return [x / (1 + x) for x in odds]


def main_text(source: str, weights: np.ndarray) -> str:
    """The texts that are likely content, in page order, one per line."""
    page = Page(source)
    likely = content_marginals(page, weights)
    return "\n".join(text for k, (text, _) in page.texts.items() if likely[k] > 0.5)


def extract_text(
    pages: DataFrame, html_column: str = "html", carry: list[str] | None = None, sample: int = 400
) -> DataFrame:
    """The ``carry`` columns (all but the html by default) as struct ``row``, text and n_chars of each page.

    Character references are decoded, white space in a block becomes one space,
    blocks are joined by a line break; nothing is cut. Null and empty pages, and
    those without content, give an empty text. The model is fitted on ``sample``
    pages with an article or main element, picked by hash; without any, prior
    beliefs decide alone. Each row is read by itself, so repeated rows agree.
    """
    source = F.col(html_column)
    marked = pages.where(source.rlike("(?i)<(article|main)[ >]")).select(source.alias("html"), F.xxhash64(source).alias("pick"))
    # Only hashes are compared across the table; the driver gets the picked pages alone.
    last = marked.select("pick").distinct().orderBy("pick").limit(sample).agg(F.max("pick")).first()[0]
    picked = marked.where(F.col("pick") <= last).dropDuplicates(["pick"]).orderBy("pick") if last is not None else None
    weights = fit([r.html for r in picked.collect()] if picked is not None else [])
    row = carried(pages, [c for c in pages.columns if c != html_column] if carry is None else carry)
    rows = pages.select(row, source.alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x, weights) if x else "" for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["row", "text", "n_chars"]
            )

    return rows.mapInArrow(read, StructType([rows.schema["row"], StructField("text", StringType()), StructField("n_chars", LongType())]))
