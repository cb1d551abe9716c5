"""Exact duplicates: rows grouped by a 128-bit hash of their text, with the bytes compared within each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwx.sources.sinks import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
HASH = ["high", "low"]


def normalised(text: Column) -> Column:
    """A text with each stretch of ASCII white space turned into one space; a null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def hash_128(text: Column) -> tuple[Column, Column]:
    """128 bits of a text: XXH64 with two different seeds."""
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     content_hash: Callable[[Column], tuple[Column, Column]] = hash_128) -> DataFrame:
    """Tell for every row whether it stays when each text is kept once.

    Texts are equal if only their white space differs.  Of equal texts the row
    with the smallest key stays; rows that repeat that key count as copies, and
    one without key stays only if all are without.  Returns, for each row of
    ``docs``: the key, ``keep_id`` (the key that stays), ``group_size``,
    ``kept`` and ``text_sha256``.  A null text is an empty one.  Other columns
    are not returned; an empty table gives an empty result.

    Texts are only sent on to be compared, each once for a task that has it.
    All else happens on hashes, so a text that very many rows share costs no more than others.
    """
    high, low = content_hash(F.col("text"))
    hashed = docs.select(docs[key].alias("key"), normalised(docs[text]).alias("text")).select("key", "text", high.alias("high"), low.alias("low"))
    rows = materialize(hashed.select("key", *HASH, F.unhex(F.sha2("text", 256)).alias("digest"), F.monotonically_increasing_id().alias("row")),
                       "content-hashes")
    # Different texts under one hash; those are grouped by their longer digest too.
    collided = materialize(hashed.select(*HASH, "text").distinct().groupBy(HASH).count().where("count > 1").select(*HASH), "hash-collisions")
    if collided.isEmpty():
        grouped = rows.withColumn("part", F.lit(None).cast("binary"))
    else:
        apart = rows.join(collided.withColumn("collided", F.lit(True)), HASH, "left")
        grouped = apart.withColumn("part", F.when(F.col("collided"), F.col("digest"))).drop("collided")
    group = [*HASH, F.coalesce("part", F.lit(b"")).alias("part")]
    groups = grouped.groupBy(*group).agg(F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first"), F.count("*").alias("size")).where("size > 1")
    found = grouped.withColumn("part", group[-1]).join(groups, [*HASH, "part"], "left")
    return found.select(
        F.col("key").alias(key), F.when(F.col("size").isNull(), F.col("key")).otherwise(F.col("first.key")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
