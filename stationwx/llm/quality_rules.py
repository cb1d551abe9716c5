"""Quality rules that compare a text's histograms with those of natural languages.

Two histograms are held against references by the Jensen-Shannon distance:
classes of characters, and a language's commonest words.  Prose lies near
one language in both; tables, symbol noise, shouting and word lists don't.
Everything is made of Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
# Texts of fewer words have too few common words to compare.
MIN_COMPARED_WORDS = 50
# A text is rejected if it lies this far from prose by both histograms.
MAX_CHARACTER_DISTANCE = 0.14
MAX_WORD_DISTANCE = 0.225
# Shares of small letters, capitals, digits, white space and other characters in running prose.
CHARACTER_SHARES = (0.785, 0.03, 0.005, 0.155, 0.025)
# Shares of the commonest words in running prose, by language.
WORD_SHARES = {
    "en": {"the": 0.06, "of": 0.03, "and": 0.027, "to": 0.026, "a": 0.022, "in": 0.021, "is": 0.011, "that": 0.011, "for": 0.009, "with": 0.007},
    "de": {"der": 0.034, "die": 0.033, "und": 0.028, "in": 0.02, "den": 0.013, "von": 0.011, "zu": 0.011, "das": 0.01, "mit": 0.009, "ist": 0.009},
    "fr": {"de": 0.05, "la": 0.03, "le": 0.024, "et": 0.024, "les": 0.021, "des": 0.019, "en": 0.015, "un": 0.012, "que": 0.01, "une": 0.01},
    "es": {"de": 0.06, "la": 0.038, "que": 0.03, "el": 0.028, "en": 0.026, "y": 0.026, "a": 0.02, "los": 0.017, "se": 0.014, "las": 0.011},
}


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)))


def literal(shares: list[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in shares])


def repeated_window_words(words: str) -> tuple[dict[str, Column], ...]:
    """Steps that count the words lying in three-word windows found more than once; the last makes ``n_repeat_words``.

    Each window's hash is packed with its place into one number, and numbers
    are cheap to sort.  Windows whose hashes meet are then compared as text.
    """
    w = F.col(words)
    place = F.expr(f"shiftleft(1L, length(bin(size({words})))) - 1")
    packed = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda word, i: F.xxhash64(
        word, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(F.bitwise_not(F.col("_place"))).bitwiseOR(i.cast("long")))
    met = lambda x, y: F.coalesce(x.bitwiseXOR(y) <= F.col("_place"), F.lit(False)) & F.coalesce(x.bitwiseXOR(y) >= 0, F.lit(False))
    sorted_, same, places = F.col("_sorted"), F.col("_same"), F.col("_places")
    text = lambda x: F.concat_ws(" ", F.slice(w, x.bitwiseAND(F.col("_place")).cast("int") + 1, 3))
    equal = lambda x, y: F.coalesce(x["text"] == y["text"], F.lit(False))
    return (
        {"_place": place},
        {"_sorted": F.sort_array(packed)},
        {"_same": F.sort_array(F.transform(F.filter(sorted_, lambda x, i: met(x, F.get(sorted_, i - 1)) | met(x, F.get(sorted_, i + 1))),
                                           lambda x: F.struct(text(x).alias("text"), x.bitwiseAND(F.col("_place")).alias("at"))))},
        {"_places": F.sort_array(F.transform(F.filter(same, lambda x, i: equal(x, F.get(same, i - 1)) | equal(x, F.get(same, i + 1))), lambda x: x["at"]))},
        {"n_repeat_words": F.aggregate(F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3)))),
                                       F.lit(0).cast("long"), lambda a, b: a + b)},
    )


def quality_rules(docs: DataFrame, keep_row: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every whole text by length, repetition and its distance from natural languages.

    Returns, for each row of ``docs``: the key; ``n_words`` (runs of
    characters other than ASCII white space), ``word_chars`` (characters in
    them), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in three-word windows found more
    than once); ``base_failed`` (fewer than 50 words, or more than half of
    them repeated); ``character_distance`` and ``word_distance``, that of the
    nearest language (null under 50 words); and ``kept``.  Null and empty
    texts have no words and fail.  Other columns are returned only with
    ``keep_row``, which adds the whole row as ``row``.
    """
    t = F.col("_text")
    out = docs.select(docs[key].alias("_key"), *[F.struct("*").alias("row")] * keep_row, F.coalesce(docs[text], F.lit("")).alias("_text"))
    cut = lambda column, pattern: F.length(column) - F.length(F.regexp_replace(column, pattern, ""))
    lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    common = sorted({w for shares in WORD_SHARES.values() for w in shares})
    written = [form for w in common for form in dict.fromkeys((w, w.capitalize(), w.upper()))]
    steps = [
        {"_words": F.filter(F.split(t, SPACE), lambda w: w != ""), "_rest": F.regexp_replace(t, r"\p{L}+", ""), "_lines": lines,
         "_capitals": cut(t, r"\p{Lu}+")},
        *repeated_window_words("_words"),
        {"n_words": F.size("_words").cast("long"), "_spaces": cut(F.col("_rest"), SPACE), "n_symbols": cut(F.col("_rest"), SYMBOLS).cast("long"),
         "_digits": cut(F.col("_rest"), r"\p{Nd}+"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
         "_common": F.concat(F.lit(" "), F.lower(F.array_join(F.filter("_words", lambda w: w.isin(written)), "  ")), F.lit(" "))},
        {"word_chars": (F.length(t) - F.col("_spaces")).cast("long"),
         "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
         "_counts": F.create_map(*[x for w in common for x in (F.lit(w), (
             F.length("_common") - F.length(F.replace(F.col("_common"), F.lit(f" {w} "), F.lit("")))) / (len(w) + 2) / F.greatest("n_words", F.lit(1)))])},
    ]
    for step in steps:
        out = out.withColumns(step)
    size = F.length(t)
    letters = size - F.length("_rest")
    classes = F.array(*[x / F.greatest(size, F.lit(1)) for x in (letters - F.col("_capitals"), F.col("_capitals"), F.col("_digits"), F.col("_spaces"),
                                           F.length("_rest") - F.col("_digits") - F.col("_spaces"))])

    def from_language(shares: dict[str, float]) -> Column:
        found = [F.col("_counts")[w] for w in shares]
        return js_distance(F.array(*found, 1 - reduce(lambda a, b: a + b, found)), literal([*shares.values(), 1 - sum(shares.values())]))

    compared = F.col("n_words") >= MIN_COMPARED_WORDS
    out = out.withColumns({
        "character_distance": F.when(compared, js_distance(classes, literal(CHARACTER_SHARES))),
        "word_distance": F.when(compared, F.least(*[from_language(shares) for shares in WORD_SHARES.values()]))})
    near = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) | (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return out.select(F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      "character_distance", "word_distance", (~F.col("base_failed") & F.coalesce(near, F.lit(True))).alias("kept"),
                      *["row"] * keep_row)
