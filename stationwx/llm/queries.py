"""The corpus jobs over a folder of tables ``<table>.parquet``, each returning one row per document, page or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.llm import alignment, bpe, decontamination, exact_duplicates, passages, quality_model, quality_rules, resampling, simhash, token_counts, warc
from stationwx.sources.sinks import materialize

TOKEN_LIMIT = 512
SIMHASH_SHINGLE = 4
ACCEPTED_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and bytes of each document, whether they exceed the limit, and how many characters fit it."""
    # Written with the counts of all prefixes, from which the tokens of any cut can be read later.
    counted = materialize(token_counts.prefix_counts(table(spark, folder, "documents"), vocabulary(), TOKEN_LIMIT), "token-counts")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fitting_chars")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, of which items, and whether it counts as contaminated."""
    hits = decontamination.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.withColumn("n_hit", decontamination.words_hit(F.col("spans"))).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"), "spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the smallest id of its group of near duplicates."""
    grouped = simhash.near_duplicates(table(spark, folder, "documents"), SIMHASH_SHINGLE)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids and the text decoded from them, as digests."""
    encoded = bpe.encode(table(spark, folder, "documents"), vocabulary())
    return bpe.decode(encoded, vocabulary()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetition in each document, and whether the quality rules keep it."""
    return quality_rules.quality_rules(table(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by a model fitted on the labelled ones that aren't held out."""
    docs = table(spark, folder, "documents")
    model = quality_model.train(docs, table(spark, folder, "labels"))
    return quality_model.measured(docs, model).select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as read back from web archives written of all pages."""
    return warc.read_records(warc.write_archives(table(spark, folder, "pages"))).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that nearly repeat one of an earlier document, and where."""
    return passages.shared_passages(table(spark, folder, "documents"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in each document, with corpus-wide counts."""
    aligned = alignment.aligned_tokens(table(spark, folder, "documents"), vocabulary(), vocabulary("piece_bpe_32k.model"))
    return aligned.withColumnRenamed("groups", "groups_sha256")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates.exact_duplicates(table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn to resemble the benchmark's choice of words, by rank."""
    drawn = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
