"""A quality classifier whose score is a sum of looked-up numbers.

A generalised additive model with pairwise interactions: each measure of a
text, and some pairs of measures, have a table that gives what they add to
the log-odds.  The tables grow by boosting with shallow trees that each see
one measure (or one pair), taken in turn round after round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwx.llm.arrow import slices, texts

# The most labelled texts that a model is fitted on; more would not change tables of this size.
SAMPLE = 20_000
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 120, 40, 6
RATE, SMOOTHING = 0.15, 5.0

MEASURES = ("words", "word_length", "symbols", "capitals", "digits", "punctuation", "distinct_words", "repeated_neighbours",
            "distinct_lines", "words_per_line", "short_words")
NOT_SYMBOL = bytes(b for b in range(256) if b not in b"#*$%&|<>{}[]=_~^@\\/+")
NOT_PUNCTUATION = bytes(b for b in range(256) if b not in b".,;:!?'\"()-")
NOT_DIGIT = bytes(b for b in range(256) if not 48 <= b <= 57)
NOT_CAPITAL = bytes(b for b in range(256) if not 65 <= b <= 90)
NOT_SMALL = bytes(b for b in range(256) if not (97 <= b <= 122 or b >= 128))


def measures(text: str) -> tuple[float, ...]:
    """The measures of one whole text, all finite, 0 for what an empty text lacks."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, size = max(len(words), 1), max(len(data), 1)
    left = lambda others: len(data.translate(None, others))
    capitals = left(NOT_CAPITAL)
    return (np.log1p(len(words)), (len(data) - len(words)) / n, left(NOT_SYMBOL) / size, capitals / max(capitals + left(NOT_SMALL), 1),
            left(NOT_DIGIT) / size, left(NOT_PUNCTUATION) / size, len(set(words)) / n ** 0.85,
            sum(map(bytes.__eq__, words, words[1:])) / n, len(set(lines)) / max(len(lines), 1), len(words) / max(len(lines), 1),
            sum(map((4).__gt__, map(len, words))) / n)


@dataclass
class Model:
    """Cut points of each measure, and what each bin, and each pair of coarser bins, adds to the log-odds."""

    base: float
    cuts: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for rows of measures."""
        bins = binned(x, self.cuts)
        total = self.base + self.tables[np.arange(x.shape[1]), bins].sum(1)
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, column, "right") for c, column in zip(cuts, x.T, strict=True)], axis=1)


def stump(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best split of ordered bins in two leaves: what each bin gets, and the gain."""
    s, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    rest_s, rest_w = slope.sum() - s, weight.sum() - w
    gain = s ** 2 / (w + SMOOTHING) + rest_s ** 2 / (rest_w + SMOOTHING)
    at = int(gain.argmax())
    low, high = s[at] / (w[at] + SMOOTHING), rest_s[at] / (rest_w[at] + SMOOTHING)
    return np.where(np.arange(len(slope)) <= at, low, high), float(gain[at])


def tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree of depth two over a grid: one split of the rows, and one of the columns on either side of it."""
    best, most = np.zeros_like(slope), 0.0
    for at in range(1, len(slope)):
        (low, a), (high, b) = (stump(slope[part].sum(0), weight[part].sum(0)) for part in (slice(at), slice(at, None)))
        if a + b > most:
            best, most = np.vstack([np.tile(low, (at, 1)), np.tile(high, (len(slope) - at, 1))]), a + b
    return best, most


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Fit the tables.  Without rows the score is 0.5 everywhere."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for column in x.T]
    rate = (y.sum() + 1) / (len(y) + 2)
    model = Model(float(np.log(rate / (1 - rate))), cuts, np.zeros((x.shape[1], BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if not len(x):
        return model
    bins = binned(x, cuts)
    total = np.full(len(x), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(x.shape[1]):
            slope, weight = (np.bincount(bins[:, f], v, BINS) for v in slopes())
            step = RATE * stump(slope, weight)[0]
            model.tables[f] += step
            total += step[bins[:, f]]
    coarse = bins * PAIR_BINS // BINS

    def grid(i: int, j: int) -> tuple[np.ndarray, float]:
        place = coarse[:, i] * PAIR_BINS + coarse[:, j]
        return tree(*(np.bincount(place, v, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for v in slopes()))

    # Interactions are sought in what the single measures leave unexplained.
    model.pairs = sorted(combinations(range(x.shape[1]), 2), key=lambda pair: -grid(*pair)[1])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, (i, j) in enumerate(model.pairs):
            step = RATE * grid(i, j)[0]
            model.pair_tables[k] += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def measured(docs: DataFrame, model: Model | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and each whole text's ``measures``, or with a model its ``score``."""
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = np.array([measures(t) for t in texts(batch.column(1))])
            values = pa.array(shared.value.score(x)) if shared.value else pa.array(x.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["key", "value"])

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"key {kind}, value {'double' if model else 'array<double>'}").toDF(key, "score" if model else "measures")


def held_out(key: Column, part: int = 0, parts: int = 5) -> Column:
    """Whether a row is kept from learning: one in five, by a checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE, key: str = "doc_id", text: str = "text") -> Model:
    """Fit a model on at most ``sample`` labelled texts, chosen by a hash of their key.

    Rows held out, without key or without label are not learned from; labels without a text neither.
    """
    known = labels.select(labels[key].alias("key"), labels[label].cast("double").alias("label")).dropna().where(~held_out(F.col("key")))
    chosen = known.orderBy(F.xxhash64("key"), "key", "label").limit(sample)
    # The sample has a bounded number of rows, each a key and a label.
    chosen_docs = docs.select(docs[key].alias("key"), docs[text].alias("text")).join(F.broadcast(chosen), "key")
    rows = measured(chosen_docs.select(F.struct("key", "label").alias("key"), "text"), key="key").select("key.label", "measures").collect()
    return fit(np.array([r.measures for r in rows]).reshape(-1, len(MEASURES)), np.array([r.label for r in rows]))
