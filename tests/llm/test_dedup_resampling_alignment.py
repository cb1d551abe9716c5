"""Exact duplicates, importance resampling and token alignment against plain restatements, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationwx.llm import alignment, exact_duplicates, resampling
from stationwx.llm.bpe import byte_letters
from stationwx.llm.queries import vocabulary

rnd = random.Random(7)
WORDS = ["".join(rnd.choice("aeioubcdst") for _ in range(rnd.randint(2, 8))) for _ in range(60)]
PROSE = lambda n: " ".join(rnd.choice(WORDS) for _ in range(n))
COPY = PROSE(30)
# Made-up texts: empty ones, odd spacing, control strings, equal texts under spacing, very long words and texts.
TEXTS = [None, "", " ", "\n\t ", "a", "a ", COPY, COPY.replace(" ", "\n", 3), COPY.replace(" ", "  "), COPY + " ", "<|endoftext|> </s> <0x0A>", "\x00 \x1f b\x00c",
         "Héé 中文 😀   x  ", "ÄÖ " * 25, "x" * 3000, "▁ ▁a", PROSE(4000), *[PROSE(rnd.randint(15, 60)) for _ in range(40)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "n") for i, t in enumerate(TEXTS)] + [(6, COPY, 0, ""), (None, COPY, None, None), (None, "none", 1, None), (None, "none", 2, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, high string").repartition(5)


def collapsed(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


@pytest.mark.parametrize("few_hashes", [False, True])
def test_exact_duplicates_keep_the_smallest_id(docs, few_hashes):
    weak = lambda text: (F.length(text) % 3, F.lit(0).cast("long"))  # different texts share these hashes
    found = exact_duplicates.exact_duplicates(docs, **{"content_hash": weak} if few_hashes else {}).collect()
    groups = defaultdict(list)
    for row in docs.collect():
        groups[collapsed(row.text)].append(row.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        order = sorted(ids, key=lambda i: (i is None, i))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, order[0], len(ids), n == 0, digest) for n, i in enumerate(order))
    assert Counter(tuple(row) for row in found) == expected


def test_resampling_equals_its_definition(spark, docs):
    target = spark.createDataFrame([(PROSE(50),), (None,), ("ÄÖ b",)], "text string")
    for longest, buckets in ((1, 10_000), (3, 97)):
        def features(text):
            words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
            return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

        rows = [(row.doc_id, *features(row.text)) for row in docs.collect()]
        source, wanted = (Counter(b for found in texts for b in found) for texts in ([r[2] for r in rows], [features(r.text)[1] for r in target.collect()]))
        gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (wanted.total() + buckets))))
        scored = []
        for doc, n_words, found in rows:
            draw = int(hashlib.sha256(f"9:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
            weight = sum(map(gain, found))
            scored.append((doc, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + .5) / 2**32)))))
        eligible = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
        drawn = eligible[:len(eligible) * 30 // 100]
        expected = Counter((*r, n) for n, r in enumerate(drawn, 1)) + Counter((*r, None) for r in scored)
        expected -= Counter((*r, None) for r in drawn)
        found = resampling.resample(docs, target, 30, 9, longest, buckets)
        assert Counter(tuple(row) for row in found.collect()) == expected


def aligned(rows):
    """The alignment by looking at every pair of tokens of every text."""
    first, second = Tokenizer.from_file(vocabulary()), sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    letters = {letter: bytes([b]) for letter, b in byte_letters().items()}
    docs, holders = [], Counter()
    for doc, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[b"".join(letters[c] for c in first.id_to_token(i)) for i in a],
                   [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]]
        if not text or any(b"".join(side) != f" {text}".encode() for side in spelled):
            docs.append((doc, [], [], [], ""))
            continue
        spans = [[(sum(map(len, side[:i])), sum(map(len, side[:i + 1]))) for i in range(len(side))] for side in spelled]
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, side, strict=True) if start <= s and e <= end) for ids, side in zip((a, b), spans, strict=True)))
            start = end
        docs.append((doc, a, b, links, ";".join(groups)))
        holders.update(set(links))
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    return Counter((doc, len(a), len(b), groups.count(";") + bool(groups), len(links), sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links), groups)
                   for doc, a, b, links, groups in docs)


@pytest.mark.parametrize("run_links", [1, 1_000_000])
def test_alignment_equals_comparing_all_tokens(docs, monkeypatch, run_links):
    monkeypatch.setattr(alignment, "RUN_LINKS", run_links)
    short = docs.where("text is null or length(text) < 5000")
    found = alignment.aligned_tokens(short, vocabulary(), vocabulary("piece_bpe_32k.model"), keep_groups=True)
    assert Counter(tuple(row) for row in found.collect()) == aligned([(row.doc_id, row.text) for row in short.collect()])
    whole = alignment.aligned_tokens(docs, vocabulary(), vocabulary("piece_bpe_32k.model"))
    assert whole.count() == docs.count()


def test_a_file_holds_few_runs(docs, monkeypatch):
    monkeypatch.setattr(alignment, "RUN_LINKS", 1)
    many = docs.crossJoin(docs.sparkSession.range(8)).coalesce(1)
    runs = alignment.alignment_runs(many, vocabulary(), vocabulary("piece_bpe_32k.model"))
    assert runs.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= alignment.RUNS_PER_FILE < runs.count()


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    assert exact_duplicates.exact_duplicates(none).count() == 0
    assert resampling.resample(none, none.select("text"), 10, 1).count() == 0
    assert alignment.aligned_tokens(none, vocabulary(), vocabulary("piece_bpe_32k.model")).count() == 0
