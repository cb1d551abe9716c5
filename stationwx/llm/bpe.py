"""Byte-level BPE: encoding and decoding whole texts by a published vocabulary.

Encoding speculates and verifies.  A word is first cut greedily into the
longest tokens; that is the true encoding exactly when every two neighbouring
tokens would also end up side by side if only their own bytes were merged.
That test is made for all neighbours of a batch at once, and only the words
that fail it go through the merges one by one.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stationwx.llm.arrow import slices, texts

# How byte-level BPE splits a text into words before merging.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NEVER = np.iinfo(np.int64).max
# Words kept with their encoding by each Python worker, and the longest one worth keeping.
CACHED_WORDS = 600_000
CACHED_BYTES = 64
SHORT_LENGTHS = (3, 2, 1)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for
    themselves, the others for the letters from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Tokens as bytes by id, and what the merges make.

    ``born[t]`` is the place in the merge order at which token ``t`` is made
    (-1 for single bytes), of the tokens ``left[t]`` and ``right[t]``.
    """

    tokens: list[bytes]
    ids: dict[bytes, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    left: np.ndarray
    right: np.ndarray
    born: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE vocabulary in the JSON layout of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        ids = {spell(t): i for t, i in content["model"]["vocab"].items() if t not in special}
        size = max([*ids.values(), *special.values()]) + 1
        tokens = [b""] * size
        for token, i in ids.items():
            tokens[i] = token
        for token, i in special.items():
            tokens[i] = token.encode()
        left, right, born = (np.full(size, -1, np.int64) for _ in range(3))
        merges = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            a, b = (spell(t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            made = ids[a + b]
            merges[ids[a], ids[b]] = (rank, made)
            left[made], right[made], born[made] = ids[a], ids[b], rank
        keys = np.array([a * size + b for a, b in merges], np.int64)
        order = np.argsort(keys)
        ranks = np.array([rank for rank, _ in merges.values()], np.int64)
        return cls(tokens, ids, merges, left, right, born, keys[order], ranks[order], special)

    def __post_init__(self) -> None:
        # The lengths, longest first, that tokens beginning with each four bytes have; and of the longest that ends with each three.
        lengths: dict[bytes, dict[int, None]] = {}
        self.tails: dict[bytes, int] = {}
        for token in sorted(self.ids, key=len):
            self.tails[token[-3:]] = len(token)
            if len(token) >= 4:
                lengths.setdefault(token[:4], {})[len(token)] = None
        self.heads = {head: (*reversed(found), *SHORT_LENGTHS) for head, found in lengths.items()}
        self.made = np.array([made for _, made in self.merges.values()], np.int64)
        self.splitter = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def sections(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Stretches of plain text, each with the special token that follows it, if any."""
        start = 0
        for found in self.splitter.finditer(text) if self.splitter else ():
            yield text[start:found.start()], self.special[found[0]]
            start = found.end()
        yield text[start:], None

    def merged(self, word: bytes) -> list[int]:
        """The encoding of one word by the merges: lowest in merge order first, leftmost among equals."""
        ids = [self.ids[word[i:i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(ids):
                pair = ids[at], ids[after[at]]
                if pair in self.merges:
                    heapq.heappush(waiting, (self.merges[pair][0], at, *pair))

        for i in range(len(ids)):
            offer(i)
        while waiting:
            _, at, a, b = heapq.heappop(waiting)
            gone = after[at]
            if ids[at] != a or gone >= len(ids) or ids[gone] != b:
                continue
            ids[at], ids[gone] = self.merges[a, b][1], -1
            after[at] = after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i >= 0]

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For tokens side by side: whether merging their bytes gives just these two again.

        Walks back in the merge order from both whole tokens, taking apart
        whichever was made last.  The two touching parts at a moment merge
        across the border if their merge comes before that moment.
        """
        apart = np.ones(len(a), bool)
        at, until = np.arange(len(a)), np.full(len(a), NEVER)
        while len(at):
            keys = a * len(self.tokens) + b
            found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            crossing = (self.pairs[found] == keys) & (self.pair_ranks[found] < until)
            apart[at[crossing]] = False
            made_a, made_b = self.born[a], self.born[b]
            go_on = ~crossing & (np.maximum(made_a, made_b) >= 0)
            at, a, b, made_a, made_b = (x[go_on] for x in (at, a, b, made_a, made_b))
            # Of equal merges the left one comes first, so it's the right token that is made last.
            split_a = made_a > made_b
            until = np.where(split_a, made_a, made_b + 1)
            a, b = np.where(split_a, self.right[a], a), np.where(split_a, b, self.left[b])
        return apart

    def longest_tokens(self, word: bytes) -> list[int]:
        """A word cut greedily into the longest tokens."""
        found, start, ids, heads = [], 0, self.ids, self.heads
        while start < len(word):
            for size in heads.get(word[start:start + 4], SHORT_LENGTHS):
                if (token := ids.get(word[start:start + size])) is not None:
                    break
            found.append(token)
            start += size
        return found

    def merged_together(self, words: list[bytes]) -> list[list[int]]:
        """The encodings of many short words by the merges, one merge of each word at a time."""
        single = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        ids = single[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), list(map(len, words)))
        found: list[list[int]] = [[]] * len(words)
        while len(ids):
            keys = ids[:-1] * len(self.tokens) + ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            ranks = np.where((self.pairs[at] == keys) & (owner[1:] == owner[:-1]), self.pair_ranks[at], NEVER)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            first = np.minimum.reduceat(np.r_[ranks, NEVER], starts)
            done = first == NEVER
            for start, size, word in zip(starts[done].tolist(), sizes[done].tolist(), owner[starts[done]].tolist(), strict=True):
                found[word] = ids[start:start + size].tolist()
            merge = (ranks == np.repeat(first, sizes)[:-1]) & (ranks < NEVER)
            places = np.flatnonzero(merge)
            # Of overlapping places, as in "aaa", every other one merges, from the left.
            runs = np.flatnonzero(np.r_[True, np.diff(places) != 1])
            offset = np.arange(len(places)) - np.repeat(runs, np.diff(np.r_[runs, len(places)]))
            places = places[offset % 2 == 0] if len(places) else places
            ids[places] = self.made[ranks[places]]
            keep = np.repeat(~done, sizes)
            keep[places + 1] = False
            ids, owner = ids[keep], owner[keep]
        return found

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The exact encodings of words."""
        guesses = [self.longest_tokens(w) for w in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = np.unique(owner[inner[~self.stay_apart(flat[inner], flat[inner + 1])]]).tolist()
        short = [i for i in failed if len(words[i]) <= CACHED_BYTES]
        for i, ids in zip(short, self.merged_together([words[i] for i in short]), strict=True):
            guesses[i] = ids
        for i in set(failed) - set(short):
            guesses[i] = self.merged(words[i])
        return guesses

    @cached_property
    def encoder(self) -> Encoder:
        """One encoder for all tasks that a Python worker runs with this vocabulary."""
        return Encoder(self)


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.words = vocabulary, regex.compile(WORD_PATTERN)
        self.known: dict[str, bytes] = {}

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """The token ids of each text; strings of special tokens become those tokens."""
        vocabulary, known = self.vocabulary, self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        cut = [[(self.words.findall(part), mark) for part, mark in vocabulary.sections(text)] for text in batch]
        new = list({w for parts in cut for words, _ in parts for w in words}.difference(known))
        if new:
            encoded = vocabulary.encode_words([w.encode() for w in new])
            known.update((w, np.array(ids, np.int32).tobytes()) for w, ids in zip(new, encoded, strict=True))
        found = []
        for parts in cut:
            ids = b"".join(b"".join(map(known.__getitem__, words)) + (np.int32(mark).tobytes() if mark is not None else b"")
                           for words, mark in parts)
            found.append(np.frombuffer(ids, np.int32))
        for w in new:
            if len(w) > CACHED_BYTES:
                del known[w]
        return found


def encode(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: returns the key and ``ids`` (array of int), one row for each row of ``docs``.

    The vocabulary (a few MB, of fixed size) is read once by the caller and
    sent to the tasks.  A null or empty text has no tokens; repeated rows and
    null keys are kept; other columns are not returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_path))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in slices(batches):
            found = encoder.encode(texts(batch.column(1)))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["key", "ids"])

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, vocabulary_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Decode token ids: returns the key, ``ids`` and ``text``, one row for each row of ``encoded``.

    Special tokens appear as their strings.  Bytes that are not UTF-8, as a
    cut sequence may have, become replacement characters; null ids give an
    empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_path).tokens)
    kind = encoded.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in slices(batches):
            decoded = [b"".join(map(token, row or ())).decode("utf-8", "replace") for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], ["key", "ids", "text"])

    return encoded.select(encoded[key].alias("key"), encoded[ids].alias("ids")).mapInArrow(
        run, f"key {kind}, ids array<int>, text string").withColumnRenamed("key", key)
