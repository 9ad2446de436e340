"""Predict the language of texts from averaged embeddings of their subwords.

A subword is a run of two to four bytes inside a word, with the word's edges as
spaces. Subwords are hashed into a fixed table of embeddings; a text is the mean
of its subwords' embeddings, and a linear softmax turns that into probabilities.
Both are trained by stochastic gradient descent on a bounded sample of labelled
passages. A part of the sample is kept back: it sets the temperature that makes
probabilities honest and the confidence below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import carried
from strata.llm.text import ranges, text_bytes

TABLE = 1 << 15  # subword embeddings
WIDTH = 16
LENGTHS = (2, 3, 4)
SPACE = np.uint8(0x20)
PASSAGE = 400  # characters of a document that one training passage holds
SLICE = 1 << 20  # text bytes handled at a time
UNKNOWN = "und"
# A-Z in lower case, everything else in ASCII is a space.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the subwords that begin at each byte, by length, and where each text begins.

    A place of ``TABLE`` means that no subword of that length begins there. Each
    text has a space before it, which is also the edge of the text before.
    """
    data, offsets = text_bytes(texts)
    first = offsets[:-1] + np.arange(len(texts))
    spaced = np.full(len(data) + len(texts) + max(LENGTHS), SPACE)
    inside = np.ones(len(data) + len(texts), bool)
    inside[first] = False
    spaced[: len(inside)][inside] = LETTERS[data]
    size = len(inside)
    places = np.empty((len(LENGTHS), size), np.int32)
    letter = spaced != SPACE
    for row, n in enumerate(LENGTHS):
        code = np.zeros(size, np.uint32)
        for k in range(n):
            code |= spaced[k : k + size].astype(np.uint32) << np.uint32(8 * k)
        whole = letter[:size] | letter[n - 1 : n - 1 + size]
        for k in range(1, n - 1):
            whole = letter[k : k + size] if k == 1 else whole & letter[k : k + size]
        mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(n)
        places[row] = np.where(whole, ((mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x85EBCA6B)) >> np.uint32(17), TABLE)
    return places, first


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class Model:
    """Languages, embeddings, output weights, and what was learned about their confidence."""

    labels: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """One row of unscaled log probabilities per text."""
        # The mean of products is the product of means, so the narrower side is summed.
        narrow = len(self.labels) <= WIDTH
        table = self.embeddings @ self.weights if narrow else self.embeddings
        table = np.vstack([table, np.zeros(table.shape[1])])
        mean = np.zeros((len(texts), table.shape[1]))
        sizes = np.diff(text_bytes(texts)[1])
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE)) + 1), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            places, first = subwords(texts.slice(a, b - a))
            count = np.maximum(np.add.reduceat((places < TABLE).sum(axis=0), first), 1)
            for k in range(table.shape[1]):
                column = np.ascontiguousarray(table[:, k])
                mean[a:b, k] = sum(np.add.reduceat(column[row], first) for row in places) / count
        return mean if narrow else mean @ self.weights

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the likeliest language of each text, and its calibrated probability."""
        chance = softmax(self.logits(texts) / self.temperature)
        best = chance.argmax(axis=1)
        return best, chance[np.arange(len(best)), best]


def fit(passages: list[str], languages: list[str], error: float = 0.01, epochs: int = 5, rate: float = 4.0, seed: int = 7) -> Model:
    """A model of labelled passages; every fifth one only sets the temperature and the threshold.

    A prediction as sure as the threshold is wrong in at most a share of ``error``
    of the passages kept back.
    """
    labels = sorted(set(languages))
    random = np.random.default_rng(seed)
    answer = np.searchsorted(np.array(labels, object), np.array(languages, object)).astype(int)
    model = Model(labels, np.zeros((TABLE, WIDTH)), random.normal(size=(WIDTH, len(labels))) / WIDTH**0.5)
    places, first = subwords(pa.array(passages, pa.string()))
    length = np.diff(np.r_[first, places.shape[1]])
    order = random.permutation(len(passages))
    kept_back, learned = order[::5], order[np.arange(len(order)) % 5 > 0] if len(order) > 4 else order
    steps, step = epochs * -(-len(learned) // 64), 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(learned), -(-len(learned) // 64)):
            _learn(model, places[:, ranges(first[batch], length[batch])], length[batch], answer[batch], rate * (1 - step / steps))
            step += 1
    logits = model.logits(pa.array([passages[k] for k in kept_back], pa.string()))
    _calibrate(model, logits, answer[kept_back], error)
    return model


def _learn(model: Model, places: np.ndarray, length: np.ndarray, answer: np.ndarray, rate: float) -> None:
    """One step of gradient descent on a batch of texts, given their subwords end to end."""
    text = np.broadcast_to(np.repeat(np.arange(len(length)), length), places.shape)
    real = places < TABLE
    used, column = np.unique(places[real], return_inverse=True)
    share = np.bincount(text[real] * len(used) + column, minlength=len(length) * len(used)).reshape(len(length), len(used)).astype(float)
    share /= np.maximum(share.sum(axis=1, keepdims=True), 1)
    mean = share @ model.embeddings[used]
    slope = softmax(mean @ model.weights)
    slope[np.arange(len(answer)), answer] -= 1
    change = share.T @ (slope @ model.weights.T)
    model.weights -= rate / len(length) * (mean.T @ slope)
    model.embeddings[used] -= rate * change


def _calibrate(model: Model, logits: np.ndarray, answer: np.ndarray, error: float) -> None:
    """Set the temperature of least surprise and the threshold that keeps to the allowed error."""
    each = np.arange(len(answer))

    def surprise(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[each, answer] + 1e-12).mean()

    model.temperature = min(2.0 ** np.arange(-6, 4, 0.5), key=surprise)
    chance = softmax(logits / model.temperature)
    score, right = chance.max(axis=1), chance.argmax(axis=1) == answer
    order = np.argsort(-score, kind="stable")
    wrong = np.cumsum(~right[order]) / (each + 1)
    fine = np.flatnonzero(wrong <= error)
    model.least = float(score[order][fine[-1]]) if len(fine) else 1.0


def sample_passages(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` different passages (language, passage) of each language, picked by hash.

    ``labelled`` has ``text`` and ``language``. A text gives one passage of up to
    ``PASSAGE`` characters at a place that its hash names. Equal passages count
    once, so a group of copies doesn't fill the sample.
    """
    counts = {r.language: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not counts:
        return labelled.select("language", F.col("text").alias("passage")).limit(0)
    # Twice what is wanted passes the hash, and the ranking takes the exact number.
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 2 * per_language / n))])
    pick = F.xxhash64("text")
    start = F.pmod(F.shiftright(pick, 7), F.greatest(F.length("text") - PASSAGE + 1, F.lit(1))) + 1
    picked = (
        labelled.withColumn("pick", pick)
        .where(F.col("pick").bitwiseAND((1 << 52) - 1) < F.element_at(share, F.col("language")) * float(1 << 52))
        .select("language", F.substring("text", start, F.lit(PASSAGE)).alias("passage"))
        .distinct()
    )
    order = Window.partitionBy("language").orderBy(F.xxhash64("passage"), "passage")
    return picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("place")


def predict_language(
    docs: DataFrame,
    learn: Column,
    text_column: str = "text",
    language_column: str = "lang",
    per_language: int = 1500,
    error: float = 0.01,
    carry: list[str] | None = None,
) -> DataFrame:
    """Each row's lang_pred, score and sure, learned from the rows where ``learn`` is true.

    The score is the calibrated probability of the prediction; ``sure`` is false
    where it is too low for the allowed ``error``. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if no row with a letter has
    a language to learn from. Texts are read whole; training takes at most
    ``per_language`` passages of each language. Returns the ``carry`` columns (all by
    default) as struct ``row``. Equal texts get equal predictions, whatever else
    their rows hold.
    """
    text = F.col(text_column)
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    known = docs.where(learn & lettered & F.col(language_column).isNotNull())
    known = known.select(text.alias("text"), F.col(language_column).cast("string").alias("language"))
    sample = sorted((r.language, r.passage) for r in sample_passages(known, per_language).collect())
    rows = docs.select(carried(docs, docs.columns if carry is None else carry), text.alias("text"), lettered.alias("lettered"))
    if not sample:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("sure"))
    model = fit([passage for _, passage in sample], [language for language, _ in sample], error)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = model.predict(texts)
        names = pa.array(model.labels, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    found = rows.select("row", "lettered", predict("text").alias("found"))
    return found.select(
        "row",
        F.when(F.col("lettered"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
        (F.col("lettered") & (F.col("found.score") >= model.least)).alias("sure"),
    )
