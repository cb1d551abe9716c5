"""Conversations as training text: typed content parts, markers that texts cannot forge, and a loss mask.

A formatted conversation is, for each turn, ``<|turn|>`` role ``<|text|>``
content ``<|end|>``.  Content parts keep their order: text is escaped, and
each image, audio or document part becomes a placeholder such as
``<|image|>``; the n-th placeholder of a conversation belongs to the n-th of
its ``attachments``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What an attachment takes in a model's context: a token for each image tile, a part of a second of sound, or a share of a page.
TILE_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 256
# Strings that chat templates use as control strings, here or elsewhere, begin with one of these.  One that
# a text ends in the middle of counts too, as the next part may go on with it.
CONTROL = r"([<\[])(?=[\\|]|/?s>|/?INST\]|/?(s|I|IN|INS|INST)?\z)"


def escape(text: Column) -> Column:
    """Put a backslash inside every control string, and after ``<`` or ``[`` wherever one already follows."""
    return F.regexp_replace(text, CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\", "$1")


def text_part(text: Column) -> Column:
    """A content of one text part."""
    empty = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            *[F.lit(None).cast(kind).alias(name) for name, kind in empty.items()]))


def placeholder(part: Column) -> Column:
    """What a content part becomes in the formatted text."""
    return (F.when(part["kind"].isin("image", "audio", "document"), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
            .otherwise(escape(F.coalesce(part["text"], F.lit("")))))


def expanded_tokens(part: Column) -> Column:
    """How many tokens an attachment takes once a model's encoder has replaced its placeholder; at least 1."""
    tiles = F.ceil(part["width"] / TILE_PIXELS) * F.ceil(part["height"] / TILE_PIXELS)
    return F.greatest(F.lit(1).cast("long"), F.when(part["kind"] == "image", tiles)
                      .when(part["kind"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
                      .otherwise(part["pages"].cast("long") * TOKENS_PER_PAGE))


def format_chat(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", content: str = "parts",
                trained_role: str = "assistant") -> DataFrame:
    """Format conversations, one row each.

    ``turns`` has a row for each turn, its ``content`` of type ``PARTS`` or a
    plain string.  Returns the key, ``formatted``, ``attachments`` (kind, ref
    and expanded token count, in the order of their placeholders) and
    ``loss_spans`` (start and length in characters of the trained role's
    contents).  Turns are ordered by number, then role and content; nulls
    come first, repeated rows stay.  Null roles, contents and texts count as
    empty, parts of unknown kinds as text.  Other columns are not returned.
    """
    parts = text_part(turns[content]) if turns.schema[content].dataType.simpleString() == "string" else turns[content]
    rows = turns.select(turns[key].alias("key"), turns[turn].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"), parts.alias("parts"))
    rows = rows.select(
        "key", "turn", "role",
        F.coalesce(F.array_join(F.transform("parts", placeholder), ""), F.lit("")).alias("body"),
        F.coalesce(F.transform(F.filter("parts", lambda p: p["kind"].isin("image", "audio", "document")), lambda p: F.struct(
            p["kind"].alias("kind"), p["ref"].alias("ref"), expanded_tokens(p).alias("n_tokens"))), F.array()).alias("attachments"))
    rows = rows.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("key").orderBy("turn", "role", "body", "attachments").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(size.cast("long")).over(before), F.lit(0)))
    whole = rows.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "role", "head", "body", "attachments"))).alias("turns"))
    return whole.select(
        F.col("key").alias(key),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
        F.transform(F.filter("turns", lambda t: t["role"] == trained_role), lambda t: F.struct(
            (t["start"] + F.length(t["head"])).alias("start"), F.length(t["body"]).cast("long").alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, unescaped; placeholders stay as they are."""
    whole = F.split(formatted, r"<\|end\|>")
    pair = lambda t: F.split(t, r"<\|text\|>")
    return F.transform(F.slice(whole, 1, F.size(whole) - 1), lambda t: F.struct(
        unescape(F.substring(pair(t)[0], len(TURN) + 1, 2**31 - 1)).alias("role"), unescape(pair(t)[1]).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests to compare with the source."""
    read = formatted.withColumns({"turns": read_turns(F.col("formatted")), "trained": trained_text(F.col("formatted"), F.col("loss_spans"))})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
