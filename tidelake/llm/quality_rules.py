"""Quality rules: repetition and length, and how far a text is from its language.

Two histograms describe a text: what share of its letters and signs falls into each character
class, and how its uses of the words that are common in its language divide among them. The same
histograms over all documents of a language are that language's reference. A text that is long enough and whose
Jensen-Shannon distance from its reference is high is rejected. Everything runs as
expressions inside Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.storage import new_folder, stored

SPACE = r"[\x20\x09-\x0D]+"
#: Signs that hardly stand in prose.
SYMBOLS = "[#*$%&|<>]"
#: Character classes by pattern; what no pattern matches is a class of its own, mostly small letters.
CLASSES = {"capital": r"\p{Lu}", "digit": r"\p{N}", "sentence": r"[.,;:!?'\"()\-]", "symbol": r"[^\p{L}\p{M}\p{N}\s.,;:!?'\"()\-]"}
#: What no pattern of a class matches and no symbol is: most of a text in Latin letters.
PLAIN = r"[a-z\s]+"

#: Texts with fewer words fail, as do those with more than this percentage of words in repeated windows.
#: The number of words in a window is a power of two.
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 20, 30, 8
#: A word is common from this share of its language's words, so a language has at most 200 of them.
LEAST_WORD_SHARE = 0.005
#: Texts with fewer words are not compared with the reference of their language, nor are those in
#: which fewer common words are to be expected.
LEAST_COMPARED_CHARACTERS, LEAST_COMPARED_WORDS, LEAST_EXPECTED = 100, 50, 5
#: Distances from 0 to 1 above which a text is rejected; :func:`_most_word_distance` adds to the second for short texts.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.35, 0.3


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _class_counts(text: Column, n_chars: Column) -> Column:
    """The number of characters of each class in ``text``, the last for all that no pattern matches.

    ``text`` may lack what :data:`PLAIN` matches; ``n_chars`` is the number of all its characters but spaces.
    """
    counts = F.array(*(F.regexp_count(text, F.lit(p)).cast("double") for p in CLASSES.values()))
    # The counts are a lambda's variable so that they are taken once.
    return F.transform(F.array(counts), lambda c: F.concat(c, F.array(n_chars - _sum(c))))[0]


def language_references(docs: DataFrame) -> DataFrame:
    """For each language: the shares of its character classes, its common words and their shares.

    Counts cover every word of ``docs``, and each language's depend on its own documents only.
    Documents without a language form one of their own. The result is stored, so Spark knows its
    size and sends it to all tasks only if it is small.
    """
    folder = new_folder(docs.sparkSession, "language-references")
    # Every text gives a word, if only an empty one, so every language is counted.
    words = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(F.split(F.coalesce("text", F.lit("")), SPACE)).alias("word"))
    counts = stored(words.groupBy("lang", "word").count(), folder, "words")

    # Characters are counted once for each different word, not for each of its uses.
    counted = counts.withColumn("n", _class_counts(F.col("word"), F.length("word")))
    size = len(CLASSES) + 1
    uses = F.when(F.col("word") != "", F.col("count")).otherwise(0)
    sums = counted.groupBy("lang").agg(F.sum(uses).alias("total"), *(F.sum(F.col("count") * F.col("n")[k]).alias(f"n{k}") for k in range(size)))
    total = sum((F.col(f"n{k}") for k in range(1, size)), F.col("n0"))
    shares = F.array(*(F.col(f"n{k}") / F.greatest(total, F.lit(1.0)) for k in range(size)))
    classes = stored(sums.select("lang", "total", shares.alias("class_shares")), folder, "classes")

    common = counts.where(F.col("word").rlike(r"\p{L}")).join(classes.select("lang", "total"), "lang").where(F.col("count") >= LEAST_WORD_SHARE * F.col("total"))
    common = common.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("word", (F.col("count") / F.col("total")).alias("share")))).alias("common"))
    return stored(classes.join(common, "lang", "left").select(
        "lang", "class_shares", F.coalesce(F.col("common.word"), F.array().cast("array<string>")).alias("common_words"),
        F.coalesce(F.col("common.share"), F.array().cast("array<double>")).alias("common_shares")), folder, "references")


def js_distance(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two histograms of shares, from 0 to 1."""

    def part(a, b):
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda x, y: x + y) / 2))


def _sum(shares: Column) -> Column:
    return F.aggregate(shares, F.lit(0.0), lambda x, y: x + y)


def _scaled(shares: Column) -> Column:
    """``shares`` with a sum of 1, or all 0. The sum is a lambda's variable so that it is taken once."""
    return F.transform(F.array(_sum(shares)), lambda total: F.transform(shares, lambda x: x / F.greatest(total, F.lit(1e-12))))[0]


def _word_distance(own: Column, reference: Column) -> Column:
    """The distance between the divisions of two texts' common words, 1 if the first has none.

    The other words are left out: they are most of any text and would hide that the common ones are missing.
    """
    return F.when(_sum(own) > 0, js_distance(_scaled(own), _scaled(reference))).when(own.isNotNull(), 1.0)


def _most_word_distance(expected: Column, n_common: Column) -> Column:
    """The limit for a text in which ``expected`` uses of ``n_common`` common words are to be expected.

    Chance alone gives a sample of n from k words a squared distance of about (k - 1) / (8 n ln 2);
    twice that is allowed on top of :data:`MOST_WORD_DISTANCE`, but never so much that a text without common words passes.
    """
    return F.least(F.sqrt(MOST_WORD_DISTANCE**2 + (n_common - 1) / (4 * math.log(2) * F.greatest(expected, F.lit(1.0)))), F.lit(0.99))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words in windows of :data:`WINDOW` words that the text holds twice or more."""
    hashes, span = docs.withColumn("_h", F.when(F.size("_words") > WINDOW, F.col("_words"))), 1
    while span < WINDOW:  # from one word to two, four and eight
        hashes, span = hashes.withColumn("_h", F.transform("_h", lambda h, i: F.xxhash64(h, F.get("_h", i + span)))), 2 * span
    windows = hashes.withColumn("_w", F.slice("_h", 1, F.size("_words") - WINDOW + 1))
    placed = F.sort_array(F.transform("_w", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Most texts repeat no window; only the others are sorted.
    ordered = windows.withColumn("_s", F.when(F.size(F.array_distinct("_w")) < F.size("_w"), placed))
    again = F.filter("_s", lambda x, k: (x["h"] == F.get("_s", k + 1)["h"]) | ((k > 0) & (x["h"] == F.get("_s", F.greatest(k - 1, F.lit(0)))["h"])))
    starts = F.sort_array(F.transform(again, lambda x: x["i"]))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(starts, zero, lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n")))
    return ordered.withColumn("n_repeat_words", F.coalesce(F.when(F.col("_s").isNotNull(), covered["n"]), F.lit(0)).cast("long")).drop("_h", "_w", "_s")


def with_quality(docs: DataFrame, references: DataFrame) -> DataFrame:
    """``docs`` with counts of words and repetitions, two distances and the verdicts on them.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``character_distance``, ``word_distance`` and ``kept``; columns of these
    names are replaced. A null text counts as empty and fails. The distances are null where a text
    is too short to compare or its language has too few common words, and such a text is kept
    unless ``base_failed``.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_distance", "word_distance", "kept"]
    docs = docs.drop(*added)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("*", text.alias("_text"), F.coalesce("lang", F.lit("")).alias("_lang"), lines.alias("_lines"), F.regexp_replace(text, PLAIN, "").alias("_signs")).withColumn("_words", _words(F.col("_text")))
    # Every word between two spaces of its own.
    spaced = _repeated_words(split).withColumn("_spaced", F.concat(F.lit(" "), F.array_join("_words", "  "), F.lit(" ")))
    counted = spaced.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.length("_spaced") - 2 * F.greatest(F.size("_words"), F.lit(1))).cast("long"),
        "n_symbols": F.regexp_count("_signs", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    few = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    compared = counted.withColumn("base_failed", few).join(references.withColumnRenamed("lang", "_lang"), "_lang", "left")
    compared = compared.withColumn("_expected", F.col("n_words") * _sum(F.col("common_shares")))

    def share(word):
        found = F.octet_length("_spaced") - F.octet_length(F.replace("_spaced", F.concat(F.lit(" "), word, F.lit(" ")), F.lit("")))
        return found / (F.octet_length(word) + 2) / F.col("n_words")

    own_classes = F.transform(_class_counts(F.col("_signs"), F.col("word_chars")), lambda n: n / F.col("word_chars"))
    shares = compared.withColumns({
        "_classes": F.when((F.col("word_chars") >= LEAST_COMPARED_CHARACTERS) & F.col("class_shares").isNotNull(), own_classes),
        "_common": F.when((F.col("n_words") >= LEAST_COMPARED_WORDS) & (F.col("_expected") >= LEAST_EXPECTED), F.transform("common_words", share)),
    })
    measured = shares.withColumns({
        "character_distance": js_distance(F.col("_classes"), F.col("class_shares")),
        "word_distance": _word_distance(F.col("_common"), F.col("common_shares")),
    })
    near = F.coalesce(F.col("character_distance") <= MOST_CHARACTER_DISTANCE, F.lit(True)) & F.coalesce(F.col("word_distance") <= _most_word_distance(F.col("_expected"), F.size("common_words")), F.lit(True))
    return measured.withColumn("kept", ~F.col("base_failed") & near).select(*docs.columns, *added)
