"""Importance resampling: draw documents so that their words are spread as in a target collection.

Words and runs of words are counted in hashed buckets, for all documents and
for the target.  A bucket that is more frequent in the target than in the
documents gains weight; a document's weight is the sum over its features.
Adding Gumbel noise to the weights and taking the highest draws without
replacement, in proportion to the weights.

Features of many texts are found at once: the texts are joined with a sentinel
between them, one pass finds all words, and runs of words that cross a
sentinel are masked before counting.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.llm.arrow import slices, texts
from stationwx.sources.sinks import materialize

SENTINEL = b"\0"
WORD = re.compile(rb"\0|[0-9a-z\x80-\xff]+")
# A-Z in lower case, and the sentinel's byte as any other that is in no word.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b or 32 for b in range(256))
CACHED_WORDS = 500_000
PLACE_BITS = 33  # of a row's number within its partition, in monotonically_increasing_id


class Hashes(dict):
    """CRC32 of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = crc32(word)
        return found


@dataclass
class FeatureFinder:
    """Finds the hashed features of texts: all runs of one to ``longest`` words, joined by spaces."""

    longest: int
    buckets: int

    def __post_init__(self) -> None:
        self.known = Hashes({SENTINEL: -1})

    def features(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text and the bucket of each feature, and each text's number of words."""
        words = WORD.findall(SENTINEL.join(text.encode().translate(PLAIN) for text in batch))
        hashes = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        offsets = np.flatnonzero(hashes < 0)
        owner = np.searchsorted(offsets, np.arange(len(words)), "right")
        single = np.flatnonzero(hashes >= 0)
        owners, found, runs = [owner[single]], [hashes[single]], hashes
        for length in range(2, self.longest + 1):
            runs = np.fromiter((crc32(b" " + word, start) if start >= 0 else -1 for start, word in zip(runs[:-1].tolist(), words[length - 1:], strict=True)),
                               np.int64, max(0, len(words) - length + 1))
            whole = np.flatnonzero((runs >= 0) & (owner[:len(runs)] == owner[length - 1:]))
            owners.append(owner[whole])
            found.append(runs[whole])
        if len(self.known) > CACHED_WORDS:
            self.__post_init__()
        return np.concatenate(owners), np.concatenate(found) % self.buckets, np.bincount(owner[single], minlength=len(batch))


def bucket_counts(docs: DataFrame, finder: FeatureFinder, text: str = "text") -> np.ndarray:
    """How many features of all whole texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(finder.buckets, np.int64)
        for batch in slices(batches):
            counts += np.bincount(finder.features(texts(batch.column(0)))[1], minlength=finder.buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    counts = np.zeros(finder.buckets, np.int64)
    # One row for each bucket at most, whatever the number of documents.
    for row in docs.select(docs[text].alias("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: 1000 times the log of how much more frequent it is in the target, rounded down."""
    all_source, all_target = (float(counts.sum() + len(counts)) for counts in (source, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, buckets: int = 10_000, min_words: int = 20,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, by how their words are spread in ``target``.

    Returns, for each row of ``docs``: the key, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight and noise) and ``rank``, from 1 for the
    highest score; null if not drawn.  Equal scores rank by key, null keys
    last.  The noise depends on ``seed`` and key alone, so rows that repeat a
    key have the same.  A null text has no words and weight 0, as has an empty
    one.  Without any target text all weights come from the documents alone.
    Other columns are not returned; an empty table gives an empty result.
    """
    finder = FeatureFinder(longest, buckets)
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, finder, text), bucket_counts(target, finder, text)))
    kind = docs.schema[key].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, bucket, n_words = finder.features(texts(batch.column(1)))
            n_features = np.bincount(owner, minlength=batch.num_rows)
            weight = np.bincount(owner, gain.value[bucket], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n_features, weight))], ["key", "n_words", "n_features", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    weighed = docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
    scored = materialize(weighed.select("*", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("eligible"),
                                        F.monotonically_increasing_id().alias("row")), "resampling-scores")
    drawn = scored.where("eligible").count() * percent // 100
    return ranked(scored, drawn).select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", "rank")


def ranked(scored: DataFrame, drawn: int) -> DataFrame:
    """``scored`` with the ``rank`` of the ``drawn`` first rows, sorted over all tasks: a rank is the place in a partition and the sizes of those before."""
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("key"), F.asc("row")]
    placed = materialize(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "resampling-order")
    part = F.shiftright("place", PLACE_BITS)
    # One row a partition.
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = list(zip([row.part for row in sizes], accumulate([row["count"] for row in sizes], initial=1)))
    offsets = placed.sparkSession.createDataFrame(starts, "part long, start long")
    rank = F.col("start") + F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("rank", F.when(rank <= drawn, rank))
