"""Near duplicates by SimHash fingerprints, found through a Golay code.

Two 64-bit fingerprints link when they differ in at most 4 bits.  They are
cut into three segments.  By the pigeonhole principle either a segment is
the same in both, or two of the segments differ in one bit each.  Equal
segments meet under their value.  For the others, each segment is decoded to
codewords of the perfect binary Golay code (23 bits, 12 of them data):
segments one bit apart have the nearest codeword of each among the
codewords within distance 4 of the other.  So every pair to be found shares a
key, and the bit distance of those that share one is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.llm.arrow import slices, texts
from stationwx.llm.components import components
from stationwx.llm.shingles import shingle_hashes, words_of
from stationwx.sources.sinks import materialize

MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
# The most fingerprints of one key that a group holds; larger keys are dealt out as pairs of blocks.
BLOCK = 4096
# Rows of sorted keys compared at once.
ROWS = 200_000


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that more than half of the hashes have set; 0 without hashes."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """SimHash of every whole text: the key and ``bits`` (bigint), one row for each row of ``docs``.

    A text of fewer than ``shingle`` words counts as one shingle; one without words, or null, gives 0.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = [fingerprint(shingle_hashes(words_of(t), shingle)) for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["key", "bits"])

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"key {kind}, bits bigint").withColumnRenamed("key", key)


@lru_cache
def syndrome_errors() -> np.ndarray:
    """For each remainder by the generator: the errors of up to 4 bits that leave it, nearest first.

    The code is perfect, so each remainder has one error of up to 3 bits; if
    that has 3 bits, there are five of 4 bits besides.  Rows are filled up with the first.
    """
    remainders = []
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= GENERATOR << (high - 11)
        remainders.append(value)
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            left = 0
            for bit in bits:
                left ^= remainders[bit]
            if weight < 4 or found[left][0].bit_count() == 3:
                found[left].append(sum(1 << bit for bit in bits))
    return np.array([errors + errors[:1] * (6 - len(errors)) for errors in found], np.int64)


def codewords(segment: np.ndarray) -> np.ndarray:
    """For segments of up to 23 bits: the data bits of the nearest codeword, then of those within distance 4."""
    left = segment.copy()
    for high in range(22, 10, -1):
        left ^= np.where(left >> high & 1, GENERATOR << (high - 11), 0)
    return (segment[:, None] ^ syndrome_errors()[left]) >> 11


def search_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints at most 4 bits apart meet, and the row that each belongs to."""
    parts = [(bits.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1) for first, width in SEGMENTS]
    keys = [(part | i << 24)[:, None] for i, part in enumerate(parts)]
    near = [codewords(part) for part in parts]
    for i, (a, b) in enumerate(combinations(near, 2), start=3):
        keys += [(a[:, :1] << 12 | b) | i << 24, (a << 12 | b[:, :1]) | i << 24]
    table = np.sort(np.hstack(keys), axis=1)
    new = np.hstack([np.ones((len(bits), 1), bool), table[:, 1:] != table[:, :-1]])
    return table[new], np.nonzero(new)[0]


def spanning_links(key: np.ndarray, bits: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows of a key that are joined by distances of at most 4 bits, no more than needed.

    ``key`` is sorted.  Each row is compared with the next of its key, then with
    the one after, and so on; of the near ones those not yet joined are linked.
    """
    group, found = np.arange(len(key)), []
    at, step = np.arange(len(key)), 1

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = int(group[i])
        return i

    while len(at):
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        near = at[np.bitwise_count((bits[at] ^ bits[at + step]).view(np.uint64)) <= MAX_BITS]
        near = near[group[near] != group[near + step]]
        if len(near):
            for i in near.tolist():
                a, b = top(i), top(i + step)
                if a != b:
                    group[max(a, b)] = min(a, b)
                    found.append((i, i + step))
            while (group != group[group]).any():
                group = group[group]
        step += 1
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return node[a], node[b]


def links(classes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join the nodes whose fingerprints are joined by steps of at most 4 bits.

    ``classes`` has ``bits`` (each once) and ``node``, both bigint.  A key
    that many fingerprints share is dealt out in pairs of blocks, so each
    task holds a bounded part of it and no pair is left out.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8192):
            bits, node = (np.array(column) for column in batch.columns)
            found, row = search_keys(bits)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, bits[row], node[row])], ["key", "bits", "node"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def compared(part: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in spanning_links(*part)], ["a", "b"])

        for batch in batches:
            new = [np.array(column) for column in batch.columns]
            kept = [np.concatenate(x) for x in zip(kept, new, strict=True)] if kept else new
            # The last key may go on in the next batch.
            if len(kept[0]) > ROWS and (whole := int(np.searchsorted(kept[0], kept[0][-1]))):
                yield compared([x[:whole] for x in kept])
                kept = [x[whole:] for x in kept]
        if kept:
            yield compared(kept)

    keyed = classes.select("bits", "node").mapInArrow(keys, "key bigint, bits bigint, node bigint")
    large = (keyed.groupBy("key").count().where(F.col("count") > BLOCK)
             .select("key", F.ceil(F.col("count") * 2 / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    dealt = (keyed.join(large, "key", "left")
             .withColumn("other", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
             .select(F.when(F.col("blocks").isNull(), F.col("key")).otherwise(
                 F.xxhash64("key", F.least(block, "other"), F.greatest(block, "other"))).alias("key"), "bits", "node"))
    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose fingerprints are joined by steps of at most 4 differing bits.

    Returns, for each row of ``docs``: the key, ``bits`` (bigint) and
    ``component_id``, the smallest key of the group.  Texts without words have
    fingerprint 0 and group like any others.  Rows with a null key are
    compared like the rest, and get the smallest key of their group, or null
    if it has none.  The key is an integer; other columns are not returned.
    """
    marked = materialize(fingerprints(docs, shingle, key, text).withColumnRenamed(key, "key"), "fingerprints")
    # One row for each distinct fingerprint, so copies don't meet again and again.
    classes = materialize(marked.groupBy("bits").agg(F.min("key").cast("bigint").alias("least"))
                          .withColumn("node", F.coalesce("least", F.lit(2**62) + F.pmod(F.xxhash64("bits"), F.lit(2**61)))), "classes")
    roots = components(links(classes))
    grouped = classes.join(roots, "node", "left").select(
        "bits", F.coalesce("root", "node").alias("component_id"))
    return (marked.join(grouped, "bits").select(F.col("key").alias(key), "bits",
            F.when(F.col("component_id") < 2**62, F.col("component_id")).alias("component_id")))
