"""How the tokens of two tokenizers correspond, document by document and over the whole corpus.

Each text is encoded twice.  Where tokens of both sides overlap in the text
they are linked, and how many documents hold a link between two ids tells
which ids correspond.

Those pair-document records outnumber the words of the corpus, so they are
counted outside memory.  Tasks collect records up to a bound, sort them by
pair and write them as a compressed run.  From each run only its pairs
go on, each once with its number of documents.  They are dealt out by pair,
sorted with spilling and merged into one count a pair.  In the order of the
first side's ids, each id's most frequent partners follow.  The counts then go
back to the runs that hold the pair, where each document adds up its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationwx.llm.arrow import slices, texts
from stationwx.llm.bpe import Vocabulary
from stationwx.sources.sinks import materialize

# How byte-level BPE splits a text into words, for a library without the \p{White_Space} class.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Links that a run holds, unless a single document has more.
RUN_LINKS = 1_000_000
# A run is a row of several MB, and Spark reads thousands of rows of a file at once.
RUNS_PER_FILE = 4
# A pair of ids as one number: the first side's id in the upper bits.
ID_BITS = 24
SPACE_MARK = "▁"
# Pieces hold spaces at their start only, so what lies between is encoded alike wherever it stands.
SPACED_WORD = re.compile(" +[^ ]*")
CACHED_WORDS, CACHED_CHARS = 300_000, 64


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    """The text that a piece stands for; <0xHH> is a single byte."""
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace(SPACE_MARK, " ").encode()


class Tokenizers:
    """Both tokenizers and their tokens' bytes, loaded in each Python worker from the contents of their files."""

    def __init__(self, tokens: dict[bytes, int], model: bytes) -> None:
        self.tokens, self.model = tokens, model
        self.first = tiktoken.Encoding("first", pat_str=WORD_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        first = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            first[i] = token
        size = self.second.get_piece_size()
        self.bytes = first, [piece_bytes(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(size)]
        self.known: dict[str, bytes | None] = {}
        self.sizes = tuple(np.array([len(token) for token in side], np.int64) for side in self.bytes)
        # Each id as text before another of its side, and at the end of a group.
        self.spelled = [f"{i}{mark}" for side, end in zip(self.bytes, "|;", strict=True) for i in range(len(side)) for mark in (",", end)]

    def __reduce__(self) -> tuple:
        return Tokenizers, (self.tokens, self.model)

    def learn(self, words: set[str]) -> None:
        """Remember the second side's ids of words that begin with a space; None if their pieces don't spell them."""
        new = list(words.difference(self.known))
        # The model puts a space before each text, but not before an empty one.
        for word, ids in zip(new, self.second.encode([word[1:] for word in new], num_threads=1), strict=True):
            ids = ids if word != " " else [self.second.piece_to_id(SPACE_MARK)]
            self.known[word] = np.array(ids, np.int32).tobytes() if b"".join(map(self.bytes[1].__getitem__, ids)) == word.encode() else None

    def encode(self, batch: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text on both sides; none where the pieces don't spell the text with a space before it, as byte tokens always do."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = [SPACED_WORD.findall(f" {text}") if text else [] for text in batch]
        self.learn({word for found in words for word in found})
        sides: tuple[list[np.ndarray], list[np.ndarray]] = [], []
        for text, found in zip(batch, words, strict=True):
            ids = list(map(self.known.__getitem__, found))
            spelled = bool(ids) and None not in ids
            sides[0].append(self.first.encode_to_numpy(f" {text}", disallowed_special=()) if spelled else np.zeros(0, np.uint32))
            sides[1].append(np.frombuffer(b"".join(ids), np.int32) if spelled else np.zeros(0, np.int32))
        for word in {word for found in words for word in found if len(word) > CACHED_CHARS}:
            del self.known[word]
        return sides


@dataclass
class Aligned:
    """The alignment of some texts: a row of ``links`` for each two tokens that overlap (text, pair of ids)."""

    n_first: np.ndarray
    n_second: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    links: tuple[np.ndarray, np.ndarray]


def align(tokenizers: Tokenizers, batch: list[str]) -> Aligned:
    """Align the tokens of some texts, laid end to end.

    Where one side's token ends, a new link begins, so the links are the
    stretches between the ends of either side.  Where both end, so does a group.
    """
    encoded = tokenizers.encode(batch)
    counts = [np.fromiter(map(len, side), np.int64, len(batch)) for side in encoded]
    ids = [np.concatenate(side).astype(np.int64) for side in encoded]
    ends = [np.cumsum(tokenizers.sizes[side][ids[side]]) for side in (0, 1)]
    cuts = np.sort(np.concatenate(ends), kind="stable")
    cuts = cuts[np.diff(cuts, prepend=-1) > 0]
    a, b = (np.searchsorted(side, cuts) for side in ends)
    owner = np.repeat(np.arange(len(batch)), counts[0])
    both = (ends[0][a] == cuts) & (ends[1][b] == cuts)
    # Each token's place when every group lists its first side, then its second.
    group = [np.searchsorted(cuts[both], side) for side in ends]
    places = [np.arange(len(ids[0])) + np.searchsorted(group[1], group[0]), np.arange(len(ids[1])) + np.searchsorted(group[0], group[1], "right")]
    written = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    for side in (0, 1):
        last = np.r_[group[side][1:] != group[side][:-1], True][:len(ids[side])]
        written[places[side]] = 2 * (ids[side] + side * len(tokenizers.bytes[0])) + last
    edges = np.cumsum([0, *(counts[0] + counts[1])]).tolist()
    groups = ["".join(map(tokenizers.spelled.__getitem__, written[start:end].tolist()))[:-1] for start, end in zip(edges, edges[1:], strict=False)]
    return Aligned(*counts, np.bincount(owner[a[both]], minlength=len(batch)), groups, (owner[a], ids[0][a] << ID_BITS | ids[1][b]))


def run_of(keys: list[pa.Array], parts: list[Aligned], keep_groups: bool) -> pa.RecordBatch:
    """One run: its documents' figures, and its records in order of pair, then document."""
    sizes = [len(part.groups) for part in parts]
    docs = np.concatenate([part.links[0] + start for part, start in zip(parts, np.cumsum([0, *sizes[:-1]]), strict=True)])
    pairs = np.concatenate([part.links[1] for part in parts])
    order = np.lexsort((docs, pairs))
    docs, pairs = docs[order], pairs[order]
    new_pair = np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)]
    records = np.flatnonzero(new_pair | np.r_[True, docs[1:] != docs[:-1]][:len(pairs)])
    firsts = np.searchsorted(records, np.flatnonzero(new_pair))
    groups = [text if keep_groups else sha256(text.encode()).hexdigest() if text else "" for part in parts for text in part.groups]
    columns = {
        "keys": pa.concat_arrays(keys), "n_a": np.concatenate([p.n_first for p in parts]), "n_b": np.concatenate([p.n_second for p in parts]),
        "n_groups": np.concatenate([p.n_groups for p in parts]), "groups": groups, "pairs": pairs[new_pair],
        "holders": np.diff(np.r_[firsts, len(records)]), "docs": docs[records].astype(np.int32), "links": np.diff(np.r_[records, len(pairs)]).astype(np.int32)}
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns.values()], list(columns))


def alignment_runs(docs: DataFrame, byte_vocabulary: str, piece_model: str, keep_groups: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and align all whole texts, and write their pair-document records as compressed runs.

    A run is one row: arrays with an entry for each document (``keys``,
    ``n_a``, ``n_b``, ``n_groups``, ``groups``), for each pair (``pairs``, ``holders``: how many of
    its documents have it) and for each record in the order of the pairs (``docs``: which
    document, ``links``: how often).
    """
    tokens = Vocabulary.read(byte_vocabulary).ids
    with open(piece_model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(Tokenizers(tokens, file.read()))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, parts, size = [], [], 0
        for batch in slices(batches, 64):
            keys.append(batch.column(0))
            parts.append(align(shared.value, texts(batch.column(1))))
            size += len(parts[-1].links[0])
            if size >= RUN_LINKS:
                yield run_of(keys, parts, keep_groups)
                keys, parts, size = [], [], 0
        if parts:
            yield run_of(keys, parts, keep_groups)

    schema = f"keys array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, groups array<string>, pairs array<long>, holders array<long>, docs array<int>, links array<int>"
    runs = docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, schema)
    return materialize(runs.withColumn("run", F.monotonically_increasing_id()), "alignment-runs", rows_per_file=RUNS_PER_FILE)


def corresponding_tokens(runs: DataFrame) -> DataFrame:
    """Each pair of linked ids: ``a``, ``b``, ``n_docs`` (documents that hold it linked) and ``best`` (no partner of ``a`` has more).

    An id has no more partners than the other vocabulary has tokens, which bounds what is sorted for one id.
    """
    held = runs.select(F.explode(F.arrays_zip("pairs", "holders")).alias("held")).select("held.*")
    counts = held.groupBy("pairs").agg(F.sum("holders").alias("n_docs")).select(
        F.shiftright("pairs", ID_BITS).alias("a"), F.col("pairs").bitwiseAND((1 << ID_BITS) - 1).alias("b"), "n_docs")
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def document_alignments(runs: DataFrame, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each document's figures, with the corpus-wide counts of its links.

    Returns the key, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links to a best partner), ``count_sum`` (documents that hold each link's
    pair, summed) and ``groups``: ``a1,a2|b1;a3|b2,b3``, or its SHA-256.
    """
    kind = runs.schema["keys"].dataType.elementType.simpleString()
    pair = (F.shiftleft("a", ID_BITS).bitwiseOR(F.col("b"))).alias("pair")
    held = runs.select("run", F.posexplode("pairs").alias("place", "pair"))
    back = held.join(counts.select(pair, "n_docs", "best"), "pair").select(F.col("run").alias("held_by"), "place", "n_docs", "best")

    def add_up(run: pa.Table, counted: pa.Table) -> pa.Table:
        own = {name: run.column(name)[0].values for name in run.column_names if name != "run"}
        size, docs, links = len(own["keys"]), np.asarray(own["docs"]), np.asarray(own["links"]).astype(np.int64)
        order = np.argsort(counted.column("place").to_numpy())
        n_docs, best = (np.repeat(counted.column(name).to_numpy()[order].astype(np.int64), np.asarray(own["holders"])) for name in ("n_docs", "best"))
        sums = [np.bincount(docs, weights, size).astype(np.int64) for weights in (links, links * best, links * n_docs)]
        return pa.Table.from_arrays([*[own[n] for n in ("keys", "n_a", "n_b", "n_groups")], *map(pa.array, sums), own["groups"]],
                                    ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    schema = f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    # Run by run, so that a task holds one at a time with the counts of its pairs.
    each = runs.select("run", "keys", "n_a", "n_b", "n_groups", "groups", "holders", "docs", "links").groupBy("run")
    return each.cogroup(back.groupBy("held_by")).applyInArrow(add_up, schema).withColumnRenamed("key", key)


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, keep_groups: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE and a piece model in every whole text, and count the pairs over the corpus.

    Returns the columns of ``document_alignments``, one row for each row of
    ``docs``.  Special tokens' strings are plain text.  A null or empty text, or one that
    a tokenizer changes, has no tokens: zeros and empty ``groups``.  Repeated rows
    count as documents of their own; other columns are not returned; an empty table gives an empty result.
    """
    runs = alignment_runs(docs, byte_vocabulary, piece_model, keep_groups, key, text)
    return document_alignments(runs, corresponding_tokens(runs), key)
