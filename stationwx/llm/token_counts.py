"""Exact token counts at every prefix of a text, without encoding any prefix.

The tokens of a prefix are those of a shorter prefix and one more.  So the
last token of each prefix of a word, and with it the count, follows from the
prefixes before it: it is the one token ending there that stays apart from
the last token of what it leaves.  The counts answer how many tokens a cut
text has and where to cut it for a budget.  They are kept as the steps from each
count to the next, which are mostly 0 or 1 and take a few bits in a written table.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwx.llm.arrow import slices, texts
from stationwx.llm.bpe import CACHED_BYTES, CACHED_WORDS, NEVER, WORD_PATTERN, Vocabulary

CACHED_PAIRS = 1_000_000
GAPS = regex.compile(r"\p{White_Space}{2,}(?=\P{White_Space})")


class PrefixCounter:
    """Counts the tokens of every prefix of texts, remembering words and pairs of tokens it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.words = vocabulary, regex.compile(WORD_PATTERN)
        self.left, self.right, self.born = (x.tolist() for x in (vocabulary.left, vocabulary.right, vocabulary.born))
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def apart(self, a: int, b: int) -> bool:
        """Whether merging the bytes of two neighbouring tokens gives just these two again.

        The same walk back through the merges as ``Vocabulary.stay_apart``, for one pair.
        """
        merges, born, until = self.vocabulary.merges, self.born, NEVER
        while True:
            if (merge := merges.get((a, b))) and merge[0] < until:
                return False
            if born[a] > born[b]:
                until, a = born[a], self.right[a]
            elif born[b] >= 0:
                until, b = born[b] + 1, self.left[b]
            else:
                return True

    def word(self, word: str) -> list[int]:
        """The token counts of a word's prefixes of 0, 1, 2, ... characters."""
        data, ids, tails, pairs = word.encode(), self.vocabulary.ids, self.vocabulary.tails, self.pairs
        last, counts = [-1], [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - tails.get(data[max(0, end - 3):end], 2)), end):
                if (token := ids.get(data[start:end])) is None:
                    continue
                if start:
                    pair = last[start], token
                    if (apart := pairs.get(pair)) is None:
                        apart = pairs[pair] = self.apart(*pair)
                    if not apart:
                        continue
                last.append(token)
                counts.append(counts[start] + 1)
                break
        if len(data) > len(word):
            counts = [n for n, byte in zip(counts, data + b" ", strict=True) if byte & 0xC0 != 0x80]
        if word in ("'re", "'ve", "'ll"):  # cut short, these are a quote and a letter: two words
            counts[2] = 2
        return counts

    def plain(self, text: str) -> np.ndarray:
        """The counts of the prefixes of a text without special tokens, from the empty one on."""
        words, known = self.words.findall(text), self.known
        new = set(words).difference(known)
        for w in new:
            counts = self.word(w)
            known[w] = array("h", map(sub, counts[1:], counts)).tobytes()
        steps = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int16)
        for w in new:
            if len(w) > CACHED_BYTES:
                del known[w]
        if len(known) > CACHED_WORDS:
            known.clear()
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        counts = np.concatenate([[0], np.cumsum(steps, dtype=np.int32)])
        # White space before a word is split in two; a text that ends there ends in one stretch of it.
        for gap in GAPS.finditer(text):
            counts[gap.end()] = counts[gap.start()] + self.word(gap[0])[-1]
        return counts

    def text(self, text: str) -> np.ndarray:
        """The token counts of all prefixes of a text, by characters, from the empty one on."""
        parts, total = [], 0
        names = {i: t for t, i in self.vocabulary.special.items()}
        for part, mark in self.vocabulary.sections(text):
            # Only the whole string of a special token is that token; cut short it's plain text.
            counts = self.plain(part + names[mark][:-1] if mark is not None else part) + total
            parts.append(counts)
            total = int(counts[len(part)]) + 1
        return np.concatenate(parts)


def prefix_counts(docs: DataFrame, vocabulary_path: str, budget: int | None = None, keep_steps: bool = True,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count tokens at every prefix of every whole text.

    Returns, for each row of ``docs``: the key, ``n_bytes`` (UTF-8),
    ``n_tokens`` of the whole text, ``steps`` where ``keep_steps`` is set (array of
    int; the first ``i`` add up to the token count of the first ``i`` characters,
    see ``tokens_in_first``), and ``fitting_chars``, the most characters from the start that
    take at most ``budget`` tokens (null without a budget).  A null text counts as
    empty: 0 tokens and no steps.  Other columns are not returned.
    """
    # A worker keeps the counter, and the words it has met, for all tasks that it runs.
    shared = docs.sparkSession.sparkContext.broadcast(PrefixCounter(Vocabulary.read(vocabulary_path)))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in slices(batches):
            found = texts(batch.column(1))
            counts = [counter.text(t) for t in found]
            fitting = [int(np.flatnonzero(c <= budget)[-1]) for c in counts] if budget is not None else [None] * len(found)
            columns = [batch.column(0), pa.array([len(t.encode()) for t in found], pa.int64()),
                       pa.array([int(c[-1]) for c in counts], pa.int64()), pa.array(fitting, pa.int64())]
            if keep_steps:
                steps = [np.diff(c).astype(np.int32) for c in counts]
                ends = np.cumsum([0, *map(len, steps)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(steps))))
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_bytes", "n_tokens", "fitting_chars", "steps"][:len(columns)])

    schema = f"key {kind}, n_bytes long, n_tokens long, fitting_chars long" + ", steps array<int>" * keep_steps
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def tokens_in_first(steps: Column, n_chars: int) -> Column:
    """How many tokens the first ``n_chars`` characters take, from a ``steps`` column (all of them if the text is shorter)."""
    return F.aggregate(F.slice(steps, 1, n_chars), F.lit(0), lambda total, step: total + step)
