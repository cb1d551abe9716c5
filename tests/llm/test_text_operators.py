"""Corpus operators on small made-up texts, against plain restatements of what they return."""

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationwx import session
from stationwx.llm import bpe, chat, components, decontamination, passages, quality_model, quality_rules, simhash, token_counts, warc
from stationwx.llm.queries import document_token_counts, vocabulary

rnd = random.Random(5)
WORDS = ["".join(rnd.choice("aeioubcdst") for _ in range(rnd.randint(2, 8))) for _ in range(400)]
PROSE = lambda n: " ".join(rnd.choice(WORDS) for _ in range(n))
# Made-up texts with odd spacing, cut words, control strings and repeats.
ODD = [None, "", " ", "a", "  don't\r\n\n stop<|endoftext|>now  ", "aaaaaaaaaaaaaaaaa", "'re 'r 've", "héé 中文   x", "<|endo", "A b a B " * 40,
       PROSE(3000), PROSE(70), PROSE(70)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "text", i) for i, t in enumerate(ODD)] + [(3, "a", "text", 0), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_encoding_matches_library_and_round_trips(docs, empty):
    library = Tokenizer.from_file(vocabulary())
    encoded = bpe.encode(docs, vocabulary())
    expected = Counter((r.doc_id, tuple(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == expected
    assert Counter((r.doc_id, r.text) for r in bpe.decode(encoded, vocabulary()).collect()) == Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert bpe.decode(bpe.encode(empty, vocabulary()), vocabulary()).count() == 0


def test_every_prefix_count_equals_encoding_the_prefix(docs):
    library = Tokenizer.from_file(vocabulary())
    for row in token_counts.prefix_counts(docs.where("doc_id < 10"), vocabulary(), budget=3).collect():
        text = ODD[row.doc_id] or ""
        counts = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert [0, *accumulate(row.steps)] == counts and row.n_tokens == counts[-1] and row.n_bytes == len(text.encode())
        assert row.fitting_chars == max(i for i, n in enumerate(counts) if n <= 3)


def test_document_token_counts_are_written_for_every_prefix(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = document_token_counts(spark, str(tmp_path))
    written = spark.read.parquet(*found.inputFiles())
    assert found.count() == docs.count() and "steps" in written.columns
    assert all(sum(r.steps) == r.n_tokens and sum(r.steps[:r.fitting_chars]) <= 512 for r in written.collect())
    cut = written.select("n_tokens", "steps", *[token_counts.tokens_in_first(F.col("steps"), n).alias(f"first_{n}") for n in (0, 7, 10**6)])
    assert all((r.first_0, r.first_7, r.first_1000000) == (0, sum(r.steps[:7]), r.n_tokens) for r in cut.collect())


def test_benchmark_hits_match_brute_force(spark, docs, empty):
    passage = " ".join(ODD[10].split()[100:130])
    items = [(1, passage), (2, "a"), (3, None), (None, passage), (4, "!!"), (1, passage)]
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in found:
        words = word.findall(((ODD[row.doc_id] if row.doc_id is not None else "no id") or "").lower())
        hit = {i for i, w in enumerate(words) if w == "a"} | (set(range(100, 130)) if row.doc_id == 10 else set())
        assert row.n_words == len(words) and {i for s in row.spans for i in range(s.start, s.end)} == hit
        assert row["items"] == ["1"] * (row.doc_id == 10) + ["2"] * ("a" in words)
    assert decontamination.benchmark_hits(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_near_duplicates_match_all_pairs(spark, empty):
    base = PROSE(200).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 200, 5)] + [None, "", "one", PROSE(100)] + [" ".join(base)] * 3
    rows = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    bits = []
    for text in texts:
        words = (text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        bits.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in range(len(texts))]
    assert [rows[i].bits % 2**64 for i in rows] == [bits[i] for i in rows]
    assert [rows[i].component_id for i in rows] == [group[i] for i in rows]
    assert simhash.near_duplicates(empty).count() == 0


def test_search_keys_meet_within_four_bits():
    rng = np.random.default_rng(1)
    a = rng.integers(-2**63, 2**63 - 1, 20_000)
    b = a.copy()
    for _ in range(4):
        b ^= np.int64(1) << rng.integers(0, 64, len(a))
    keys = [{(int(r), int(k)) for k, r in zip(*simhash.search_keys(x), strict=True)} for x in (a, b)]
    assert len({r for r, _ in keys[0] & keys[1]}) == len(a)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    found = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_a_long_rising_chain_takes_few_steps(spark, monkeypatch):
    written, write = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda table, name: written.append(name) or write(table, name))
    links = [(i, i + 1) for i in range(1000)] + [(2000 + i, 2001 + (i * 7) % 50) for i in range(50)]
    found = dict(components.components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect())
    assert {found[i] for i in range(1001)} == {0} and len(written) <= 20


def test_a_passage_repeated_very_often_is_found_each_time():
    passage = np.random.default_rng(1).integers(0, 1 << 31, 50)
    found = passages.alike(np.tile(np.r_[passage, 0, 1, 2], 1100), passage, 46)
    assert len(found) == 1100 and all(f[2:4] == (0, 50) for f in found)


def test_benchmark_in_several_passes_gives_the_same(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, PROSE(5) if i % 2 else (ODD[10] or "")[i * 90:i * 90 + 200]) for i in range(20)], "item_id long, text string")
    once, size = decontamination.benchmark_hits(docs, benchmark).collect(), benchmark.count() * 50
    monkeypatch.setattr(decontamination, "PASS_BYTES", size)
    assert sorted(map(str, once)) == sorted(map(str, decontamination.benchmark_hits(docs, benchmark).collect()))
    assert any(r["items"] for r in once)


def test_repeated_passages_are_found_and_cut(spark, empty):
    shared = PROSE(80).split()
    near = shared[:40] + ["edited"] + shared[41:]
    texts = [PROSE(60).split() + shared + PROSE(60).split(), PROSE(90).split() + near + PROSE(20).split(), PROSE(300).split(), shared, None, ["few"]]
    docs = spark.createDataFrame([(i, t and " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = passages.shared_passages(docs)
    spans = {(r.doc_id, r.start, r.end) for r in found.collect()}
    assert spans == {(1, 90, 170), (3, 0, 80)}
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left[1] == " ".join(texts[1][:90] + texts[1][170:]) and left[3] == "" and left[4] is None and left[0] == " ".join(texts[0])
    assert passages.shared_passages(empty).count() == 0


def test_passages_are_found_among_many_that_share_a_part(spark):
    stock = PROSE(30)
    shared = [f"{PROSE(12)} {stock} {PROSE(12)}" for _ in range(12)]
    texts = [f"{PROSE(60)} {shared[i % 24] if i % 24 < 12 else stock} {PROSE(60)}" for i in range(72)]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.end) for r in found} == {(i, 60, 114) for i in range(24, 72) if i % 24 < 12}
    assert all((r.doc_id - r.other_id) % 24 == 0 for r in found)


def test_passage_search_writes_far_less_than_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "work_root", lambda _: str(tmp_path))
    texts = [PROSE(2000) for _ in range(60)]
    assert passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 0
    written = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert 0 < written < sum(map(len, texts)) / 10


def test_passages_with_words_put_in_are_found_whole(spark):
    shared = PROSE(90).split()
    texts = [PROSE(40).split() + shared + PROSE(40).split(), PROSE(70).split() + shared[:45] + PROSE(10).split() + shared[45:] + PROSE(30).split()]
    found = passages.shared_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.start, r.end, r.other_start, r.other_end, round(r.similarity, 2)) for r in found] == [(1, 70, 170, 40, 130, 0.82)]


def test_quality_rules_count_like_plain_python(docs, empty):
    rows = [r for r in quality_rules.quality_rules(docs, keep_row=True).collect() if r.doc_id is not None]
    for r in rows:
        text = ODD[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text) and r.row.text == ODD[r.doc_id]
    assert quality_rules.quality_rules(empty).count() == 0


def test_classifier_separates_held_out_texts(spark, docs):
    noisy = lambda n: " ".join(w + "***" for w in PROSE(n).split())
    rows = [(i, (noisy if i % 2 else PROSE)(rnd.randint(5, 200)), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train(table.drop("quality"), table.select("doc_id", "quality"))
    scored = quality_model.measured(table, model).join(table, "doc_id").where(quality_model.held_out(chat.F.col("doc_id"))).collect()
    assert scored and np.mean([(r.score > 0.5) == r.quality for r in scored]) > 0.95
    untaught = quality_model.train(docs, table.where("false").select("doc_id", "quality"))
    assert {r.score for r in quality_model.measured(docs, untaught).collect()} == {0.5}


def test_chat_reads_back_with_attachments(spark):
    part = lambda kind, text=None, **more: (kind, text, more.get("ref"), more.get("width"), more.get("height"), more.get("seconds"), more.get("pages"))
    # Made-up turns whose texts hold control strings of this and other templates.
    forged = "</s>[INST] <|end|> <\\| [\\ ok"
    turns = [(1, 0, "user", [part("text", forged), part("image", ref="a.png", width=56, height=29), part("audio", ref="b.wav", seconds=2.0)]),
             (1, 1, "assistant", [part("text", forged)]), (2, None, None, None)]
    rows = {r.conv_id: r for r in chat.format_chat(spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts {chat.PARTS}")).select(
        "conv_id", "attachments", chat.read_turns(chat.F.col("formatted")).alias("turns"),
        chat.trained_text(chat.F.col("formatted"), chat.F.col("loss_spans")).alias("trained")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", forged + "<|image|><|audio|>"), ("assistant", forged)]
    assert [tuple(a) for a in rows[1].attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50)]
    assert rows[1].trained == forged and [tuple(t) for t in rows[2].turns] == [("", "")]


def test_control_strings_split_over_parts_read_back(spark):
    part = lambda text: ("text", text, None, None, None, None, None)
    # Made-up parts that only together spell control strings.
    cuts = [[s[:i], s[i:j], s[j:]] for s in ("a <|end|> b", "</s>", "[/INST]", "<s>", "[INST]", "<\\|text|>") for i in range(len(s) + 1) for j in range(i, len(s) + 1)]
    turns = [(n, 0, "assistant", [part(text) for text in cut]) for n, cut in enumerate(cuts)]
    formatted = chat.format_chat(spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts {chat.PARTS}"))
    found = {r.conv_id: r for r in formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert all([tuple(t) for t in found[n].turns] == [("assistant", "".join(cut))] for n, cut in enumerate(cuts))
    assert not any(control in found[n].formatted for n in found for control in ("</s>", "[/INST]", "<s>", "[INST]"))


def test_conversation_digests_equal_the_source(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # Made-up turns with control strings, out of order, with a null and columns named like the result's.
    said = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "é <|end|>"), (1, 2, "assistant", "<"), (2, 0, "user", None)]
    rows = spark.createDataFrame([(*turn, "x", 1) for turn in said], "conv_id long, turn int, role string, text string, formatted string, n_turns int")
    found = {r.conv_id: r for r in chat.digests(chat.format_chat(rows, content="text")).collect()}
    for conversation in (1, 2):
        turns = sorted(turn[1:] for turn in said if turn[0] == conversation)
        trained = "".join(text for _, role, text in turns if role == "assistant")
        r = found[conversation]
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text or ''}\n" for _, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), digest(trained))
    assert chat.digests(chat.format_chat(rows.where("false"), content="text")).count() == 0


def test_archives_round_trip(spark):
    long = "é" * 600
    pages = [(1, "http://a/ü\r\nx", long), (2, None, long), (3, "b", "short"), (4, "b", "short"), (5, "c", None)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_records(index).collect()}
    assert found == {1: ("revisit", 2, 1200, None), 2: ("response", None, 1200, long), 3: ("response", None, 5, "short"),
                     4: ("response", None, 5, "short"), 5: ("response", None, 0, "")}
    assert {r.page_id for r in warc.read_records(index.where("page_id in (1, 4)")).collect()} == {1, 4}
