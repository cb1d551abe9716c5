"""Near-duplicate passages shared by documents, found from the least hashes that they share.

Two passages have the same least hash with a probability that is their similarity.
All passages of a text, of every place and length, are therefore grouped into compact windows
by two least hashes together, and for several pairs of hash functions.  Windows with
equal hashes meet across documents if the ranges around them leave room for a
passage.  Where documents met, they are compared shingle by shingle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwx.llm.arrow import slices, texts
from stationwx.llm.compact_windows import MIX, compact_windows
from stationwx.llm.joins import sent_if_small
from stationwx.llm.shingles import shingle_hashes, words_of
from stationwx.sources.sinks import materialize

SHINGLE, SIMILARITY, MIN_WORDS = 5, 0.8, 50
# Pairs of hash functions: 0.6 % of passages with just the similarity wanted have no pair of least hashes in common.
PAIRS = 5
# How many places an edit may move the words of one passage against the other, and the gap from which a passage's end must outweigh it.
SHIFT, GAP = 16, 12
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def all_windows(docs: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """The compact windows of every whole text that is long enough.

    ``spot`` tells where a window lies and how far it reaches before and after that place, up to ``width`` shingles.
    """
    width = min_words - SHINGLE + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles = [shingle_hashes(words, SHINGLE) if len(words) >= min_words else np.zeros(0, np.uint64) for words in map(words_of, texts(batch.column(1)))]
            ends = np.cumsum([len(s) for s in shingles])
            hashes, places, starts, after = compact_windows(np.concatenate(shingles), np.r_[0, ends[:-1]], ends, width, PAIRS)
            row = np.searchsorted(ends, places, "right")
            # One number, beside the hash: what changes from row to row lies together, and the rest shrinks to almost nothing when shuffled.
            spots = ((places - np.r_[0, ends][row]) * (width + 1) + np.minimum(places - starts, width)) * (width + 1) + np.minimum(after - places, width)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(spots), batch.column(0).take(pa.array(row))], ["hash", "spot", "doc"])

    return docs.select(docs[key].cast("bigint").alias("doc"), docs[text].alias("text")).where("doc is not null").mapInArrow(
        run, "hash bigint, spot bigint, doc bigint")


def meetings(found: DataFrame, width: int) -> DataFrame:
    """Windows with the same hashes, each with one or two of earlier documents.

    The windows are dealt out by hash as they are found, and pass through a task in
    order of hash and document, which holds only a few at once however many share
    a hash.  Each window meets the last one of the document before it, and the first of
    all with those hashes, if both reach far enough to hold a passage of ``width``.
    """
    base = width + 1

    def paired(rows: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
        spots, other_spots = rows[1], others[1]
        room = np.minimum(spots // base % base, other_spots // base % base) + np.minimum(spots % base, other_spots % base) >= SIMILARITY * width
        columns = [rows[2], spots // base ** 2, others[2], other_spots // base ** 2]
        return pa.RecordBatch.from_arrays([pa.array(c[room]) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = np.zeros((3, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])
            rows = np.hstack([carried, new])
            at = np.arange(rows.shape[1])
            other_hash = np.r_[True, rows[0, 1:] != rows[0, :-1]]
            other_doc = other_hash | np.r_[True, rows[2, 1:] != rows[2, :-1]]
            first = np.maximum.accumulate(np.where(other_hash, at, 0))
            before = np.maximum.accumulate(np.where(other_doc, at, 0)) - 1
            met = (at >= carried.shape[1]) & (before >= first)
            yield paired(rows[:, met], rows[:, before[met]])
            met &= rows[2, before] != rows[2, first]
            yield paired(rows[:, met], rows[:, first[met]])
            # What the next rows may meet: the first with these hashes, the last of the document before, and the last.
            carried = rows[:, sorted({int(first[-1]), max(int(first[-1]), int(before[-1])), len(at) - 1})]

    names = ["doc", "place", "other_doc", "other_place"]
    return found.repartition("hash").sortWithinPartitions("hash", "doc", "spot").mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def regions(met: DataFrame, width: int) -> DataFrame:
    """Where two documents met, and what lies around: shingle ranges of both, ends included."""
    blocks = met.groupBy("doc", "other_doc", F.floor(F.col("place") / width)).agg(
        F.min("place").alias("start"), F.max("place").alias("end"), F.min("other_place").alias("other_start"), F.max("other_place").alias("other_end"))
    pair, around = Window.partitionBy("doc", "other_doc").orderBy("start"), 2 * width
    apart = blocks.withColumn("apart", F.coalesce((F.col("start") - F.lag("end").over(pair) > 2 * around).cast("int"), F.lit(0)))
    joined = apart.withColumn("region", F.sum("apart").over(pair.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("doc", "other_doc", "region").agg(
        *[F.greatest(F.min(c) - around, F.lit(0)).alias(c) for c in ("start", "other_start")],
        *[(F.max(c) + width + around).alias(c) for c in ("end", "other_end")]).drop("region")


def numbered(shingles: np.ndarray) -> np.ndarray:
    """Shingles told apart by how often each occurred before, so that repeated ones match in order."""
    order = np.argsort(shingles, kind="stable")
    at = np.arange(len(order))
    first = np.maximum.accumulate(np.where(np.r_[True, np.diff(shingles[order]) != 0], at, 0))
    found = shingles.astype(np.int64).view(np.uint64)
    found[order] += (at - first).astype(np.uint64) * MIX
    return found


def passage(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[int, int, int, int, float]:
    """The ranges of ``a`` and ``b`` that shared shingles at ``i`` and ``j`` span, ends excluded, and their similarity."""
    near = j[np.abs(j - i - np.median(j - i)) <= SHIFT]
    if not len(near):
        return 0, 0, 0, 0, 0.0
    start, end, other_start, other_end = int(i[0]), int(i[-1]) + 1, int(near.min()), int(near.max()) + 1
    own, others = np.unique(a[start:end]), np.unique(b[other_start:other_end])
    both = len(np.intersect1d(own, others, assume_unique=True))
    return start, end, other_start, other_end, both / (len(own) + len(others) - both)


def alike(a: np.ndarray, b: np.ndarray, width: int) -> list[tuple[int, int, int, int, float]]:
    """The passages of shingles ``a`` and ``b`` that are near duplicates: ranges in both, ends excluded, and their similarity."""
    found, left = [], [(0, len(a))]
    while left:
        start, end = left.pop()
        new = alike_in_order(a[start:end], b, width)
        found += [(start + s, start + e, *rest) for s, e, *rest in new]
        # What is left of ``a`` may repeat the same part of ``b`` once more.
        ends = zip([0, *[f[1] for f in new]], [*[f[0] for f in new], end - start], strict=True) if new else ()
        left += [(start + s, start + e) for s, e in ends if e - s >= width]
    return sorted(found)


def alike_in_order(a: np.ndarray, b: np.ndarray, width: int) -> list[tuple[int, int, int, int, float]]:
    """The same, each part of ``b`` once."""
    x, y = numbered(a), numbered(b)
    order = np.argsort(y)
    at = np.minimum(np.searchsorted(y[order], x), len(b) - 1)
    shared = np.flatnonzero(y[order][at] == x)
    other = order[at[shared]]
    found, open_ = [], [(0, len(shared))]
    while open_:
        low, high = open_.pop()
        if high - low < SIMILARITY * width:
            continue
        i, j = shared[low:high], other[low:high]
        gaps = np.maximum(np.diff(i), np.abs(np.diff(j)))
        start, end, other_start, other_end, similarity = passage(a, b, i, j)
        if similarity >= SIMILARITY:
            # A small end behind a wide gap is left out, unless the passage is too short without it.
            wide = np.flatnonzero(gaps > GAP) + 1
            heads = [c for c in wide if c < gaps[c - 1] and i[-1] - i[c] + 1 >= width]
            tails = [c for c in wide if len(i) - c < gaps[c - 1] and i[c - 1] - i[0] + 1 >= width]
            if heads or tails:
                open_.append((low + int(heads[-1]), high) if heads else (low, low + int(tails[0])))
            elif end - start >= width:
                found.append((start, end, other_start, other_end, similarity))
            continue
        if high - low > 1:
            cut = low + 1 + int(gaps.argmax())
            open_ += [(low, cut), (cut, high)]
    return sorted(found)


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find passages of at least ``min_words`` words that nearly repeat one of an earlier document.

    Passages are near duplicates if the Jaccard similarity of their five-word
    shingles (lower case) is 0.8 or more.  Returns a row for each repeated
    passage and an earlier place of it: the key, ``start`` and ``end`` (words,
    end excluded), ``other_id``, ``other_start``, ``other_end`` and
    ``similarity``.  Of many documents that share a passage, each is
    given with some earlier ones, not with all.  Earlier means a
    smaller key, an integer; rows that repeat a key count as one document, rows
    without key and texts that are too short have no passages, and neither has an empty table.
    """
    width = min_words - SHINGLE + 1
    met = materialize(meetings(all_windows(docs, key, text, min_words), width), "meetings")
    wanted = sent_if_small(materialize(met.select("doc").union(met.select("other_doc")).distinct(), "wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            # Half of each hash is enough to tell the shingles of two passages apart.
            shingles = [(shingle_hashes(words_of(t), SHINGLE) >> np.uint64(32)).astype(np.uint32).view(np.int32) for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shingles, pa.list_(pa.int32()))], ["doc", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "start", "end", "other_id", "other_start", "other_end", "similarity"]
        for batch in slices(batches):
            rows = []
            doc, other, start, other_start = (batch.column(i).to_pylist() for i in range(4))
            for k in range(batch.num_rows):
                a, b = (np.asarray(batch.column(i)[k].values) for i in (4, 5))
                for s, e, t, f, similarity in alike(a, b, width) if len(a) and len(b) else ():
                    rows.append((doc[k], start[k] + s, start[k] + e + SHINGLE - 1, other[k], other_start[k] + t, other_start[k] + f + SHINGLE - 1, similarity))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    source = docs.select(docs[key].cast("bigint").alias("doc"), docs[text].alias("text")).join(wanted, "doc", "left_semi")
    shingles = materialize(source.mapInArrow(cut, "doc bigint, shingles array<int>"), "shingles")
    places = materialize(regions(met, width), "regions")
    part = lambda start, end: F.slice("shingles", F.greatest(F.col(start), F.lit(0)).cast("int") + 1, (F.col(end) - F.greatest(F.col(start), F.lit(0)) + 1).cast("int"))
    others = places.join(shingles.withColumnRenamed("doc", "other_doc"), "other_doc").withColumn("b", part("other_start", "other_end")).drop("shingles")
    both = others.join(shingles, "doc").withColumn("a", part("start", "end")).select("doc", "other_doc", "start", "other_start", "a", "b")
    return both.mapInArrow(compare, "doc bigint, start bigint, end bigint, other_id bigint, other_start bigint, other_end bigint, similarity double"
                           ).withColumnRenamed("doc", key)


def without_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all given passages cut out of the texts; all columns stay, and rows without passages stay as they are."""
    spans = passages.groupBy(F.col(key).alias("_doc")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([remaining(t, [(s["start"], s["end"]) for s in found]) for t, found in zip(texts, spans, strict=True)])

    spans = sent_if_small(materialize(spans, "spans"))
    joined = docs.join(spans, docs[key] == F.col("_doc"), "left")
    changed = joined.where("_spans is not null").withColumn(text, cut(text, "_spans"))
    return joined.where("_spans is null").union(changed).select(*docs.columns)


def remaining(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without the words of some spans, and without the white space after each."""
    data = text.encode()
    starts = [m.start() for m in WORD.finditer(data)] + [len(data)]
    parts, done = [], 0
    for start, end in sorted(spans):
        parts.append(data[done:max(done, starts[start])])
        done = max(done, starts[end])
    return b"".join([*parts, data[done:]]).decode()
