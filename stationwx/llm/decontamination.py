"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words.

The patterns are all runs of 13 words of the benchmark texts.  A table tells
for each block of neighbouring words how far it can lie from the end of a
pattern, so the search skips the places between; where a block can end a
pattern, the patterns with that ending are compared word by word.  The search
runs from many places of a batch of documents at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stationwx.llm.arrow import slices, texts
from stationwx.sources.sinks import materialize

WINDOW = 13
# Benchmark text (bytes) searched for in one pass; a larger benchmark takes more passes.  Its patterns take some 70 times as much memory to build.
PASS_BYTES = 4 << 20
TABLE_BITS = 18
# A-Z in lower case; other ASCII characters that are neither letters nor digits separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
BORDER = b"\0"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Patterns:
    """The patterns of one length, with the tables to search for them."""

    def __init__(self, words: np.ndarray, items: list[list[str]]) -> None:
        self.length = words.shape[1]
        self.block = min(3, self.length)
        self.skip = self.length - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, self.skip, np.int16)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shift, self.hashed(words, end), self.length - end)
        ending = self.hashed(words, self.length)
        order = np.argsort(ending, kind="stable")
        self.ending, self.words, self.items = ending[order], words[order], [items[i] for i in order]

    def hashed(self, words: np.ndarray, end: int) -> np.ndarray:
        """The table places of the blocks of words that end before column ``end``."""
        value = np.zeros(len(words), np.int64)
        for column in range(end - self.block, end):
            value = (value + words[:, column] + 1) * 0x2545F491 & 0xFFFFFFFF
        return value >> (32 - TABLE_BITS)

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences in a sequence of words, and which pattern each is."""
        # Each search starts somewhere and ends where the next began.
        at = np.arange(self.length, len(text) + 1, self.skip)
        until = np.minimum(at + self.skip, len(text) + 1)
        ends = []
        blocks = np.lib.stride_tricks.sliding_window_view(text, self.block) if len(text) >= self.block else np.zeros((0, self.block), text.dtype)
        while len(at):
            shift = self.shift[self.hashed(blocks[at - self.block], self.block)]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, until = at[at < until], until[at < until]
        end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        ending = self.hashed(blocks[end - self.block], self.block)
        first, last = np.searchsorted(self.ending, ending), np.searchsorted(self.ending, ending, "right")
        sizes = last - first
        start = np.repeat(end - self.length, sizes)
        pattern = np.repeat(first, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        for column in range(self.length):
            same = text[start + column] == self.words[pattern, column]
            start, pattern = start[same], pattern[same]
        return start, pattern


class Benchmark:
    """The distinct patterns of benchmark items by length, and the number of each of their words."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.numbers: dict[bytes, int] = {BORDER: 0}
        patterns: dict[int, dict[tuple[int, ...], list[str]]] = defaultdict(dict)
        for item, text in items:
            numbers = [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]
            size = min(window, len(numbers))
            for start in range(len(numbers) - size + 1) if size else ():
                owners = patterns[size].setdefault(tuple(numbers[start:start + size]), [])
                if item not in owners[-1:]:
                    owners.append(item)
        self.patterns = [Patterns(np.array(list(p), np.int32), list(p.values())) for p in patterns.values()]

    def search(self, batch: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
        """For each text: the number of words, the spans of words that occur in patterns, and the items with those patterns."""
        data = b" \0 ".join([t.encode().translate(WORD_BYTES) for t in batch]) + b" \0"
        words = data.split()
        text = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))
        borders = np.flatnonzero(text == 0)
        starts = np.r_[0, borders[:-1] + 1]
        spans: list[list[tuple[int, int]]] = [[] for _ in batch]
        items: list[set[str]] = [set() for _ in batch]
        for p in self.patterns:
            start, pattern = p.occurrences(text)
            doc = np.searchsorted(borders, start)
            for d, s in zip(doc.tolist(), (start - starts[doc]).tolist(), strict=True):
                spans[d].append((s, s + p.length))
            for d, i in set(zip(doc.tolist(), pattern.tolist(), strict=True)):
                items[d].update(p.items[i])
        return borders - starts, [merged(s) for s in spans], items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap, in order."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text",
                   item: str = "item_id") -> DataFrame:
    """Search every whole text for passages of benchmark items.

    A passage is a run of ``window`` words of an item; an item of fewer words
    is one passage.  Words are runs of ASCII letters (in lower case), digits
    and all non-ASCII characters.  Returns, for each row of ``docs``: the key,
    ``n_words``, ``spans`` (the word ranges, end exclusive, inside
    occurrences, merged) and ``items`` (the sorted ids, as strings, of items
    that occur).  Null or empty texts have no words; items without words or
    without id match nothing; repeated items count once.  Other columns are not returned.

    The benchmark is sent to the tasks in parts of bounded size, in a pass each.
    """
    sized = benchmark.select(benchmark[item].cast("string").alias("item"), benchmark[text].alias("text")).dropna()
    passes = -(-(sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) or 1
    schema = StructType([StructField("key", docs.schema[key].dataType), *StructType.fromDDL(
        "text string, n_words long, spans array<struct<start: long, end: long>>, items array<string>").fields])
    found = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for number in range(passes):
        part = sized.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).distinct()
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(sorted(map(tuple, part.collect())), window))
        found = found.mapInArrow(_search(shared, last=number == passes - 1), schema)
        if number < passes - 1:
            # Written between passes, so that a task holds one part at a time.
            found = materialize(found, "benchmark-search")
            shared.unpersist()
    return found.select(F.col("key").alias(key), "n_words", "spans", "items")


def _search(shared, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, spans, items = shared.value.search(texts(batch.column(1)))
            before = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
            spans, items = zip(*[
                ([{"start": a, "end": b} for a, b in merged([(x["start"], x["end"]) for x in old] + new)], sorted(names.union(known)))
                for (old, known), new, names in zip(before, spans, items, strict=True)], strict=True)
            text = pa.nulls(batch.num_rows, pa.string()) if last else batch.column(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), text, pa.array(n_words, pa.int64()), pa.array(spans, SPANS),
                                              pa.array(items, pa.list_(pa.string()))], ["key", "text", "n_words", "spans", "items"])
    return run


def words_hit(spans):
    """The number of words inside a ``spans`` column."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])


def contaminated(n_words, n_hit):
    """Whether a text counts as contaminated: at least one word in twenty lies in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
