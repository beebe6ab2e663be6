"""Rule-based quality decisions from how far a text strays from ordinary prose.

Two histograms of a text are compared with references for each language: its
characters by class, and its most common words. The Jensen-Shannon distance to
the nearest language decides. Counts of repeated lines and passages come first.
All of it is one narrow pass of column expressions: no shuffle, no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.text_columns import SPACE, characters_in, let, words_of

# shares of the characters outside white space in ordinary prose
CHARACTER_CLASSES = {"lower": r"\p{Ll}", "upper": r"\p{Lu}", "digit": r"\p{Nd}", "mark": r".,;:!?'\"()\-", "other": None}
CHARACTER_SHARES = {
    "en": {"lower": 0.93, "upper": 0.03, "digit": 0.01, "mark": 0.028, "other": 0.002},
    "de": {"lower": 0.90, "upper": 0.06, "digit": 0.01, "mark": 0.028, "other": 0.002},
    "fr": {"lower": 0.92, "upper": 0.03, "digit": 0.01, "mark": 0.038, "other": 0.002},
    "es": {"lower": 0.93, "upper": 0.03, "digit": 0.01, "mark": 0.028, "other": 0.002},
}
# shares of all words that the most common ones have in ordinary prose
WORD_SHARES = {
    "en": {"the": 0.06, "of": 0.03, "and": 0.027, "to": 0.025, "in": 0.02, "a": 0.02, "is": 0.01, "that": 0.01, "for": 0.009, "it": 0.009},
    "de": {"der": 0.034, "die": 0.032, "und": 0.026, "in": 0.017, "den": 0.012, "von": 0.01, "zu": 0.01, "das": 0.01, "mit": 0.009, "ist": 0.008},
    "fr": {"de": 0.05, "la": 0.03, "le": 0.025, "et": 0.022, "les": 0.02, "des": 0.018, "en": 0.013, "un": 0.012, "du": 0.012, "une": 0.011},
    "es": {"de": 0.062, "la": 0.038, "que": 0.03, "el": 0.028, "en": 0.026, "y": 0.026, "a": 0.02, "los": 0.016, "del": 0.012, "las": 0.011},
}


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a run of five words found twice or more in the text,
    from the 64-bit hashes of its words in order."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, i, x: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        twice = let(placed, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: same(s, i - 1, x) | same(s, i + 1, x)), lambda x: x["i"])))
        # each run adds the words up to the next run, five at most
        steps = let(twice, lambda p: F.transform(p, lambda x, i: F.least(F.lit(5), F.coalesce(F.get(p, i + 1) - x, F.lit(5)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    pair = lambda x, y: F.xxhash64(x, y)
    from_place = lambda x, k: F.slice(x, k, F.size(x))
    two = let(hashes, lambda h: F.zip_with(h, from_place(h, 2), pair))
    four = let(two, lambda p: F.zip_with(p, from_place(p, 3), pair))
    five = F.slice(F.zip_with(four, from_place(hashes, 5), pair), 1, F.size(hashes) - 4)
    repeated = let(five, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(hashes) < 6, 0).otherwise(repeated).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def jensen_shannon(shares: Column, reference: list[float]) -> Column:
    """Distance of two distributions, from 0 (equal) to 1 (nothing in common)."""

    def term(p: Column, q: Column) -> Column:
        part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return part(p) + part(q)

    total = F.aggregate(F.zip_with(shares, F.array(*map(F.lit, reference)), term), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(F.lit(0.0), total / 2))


def word_limit(shares: dict[str, float], most: float) -> float:
    """The distance up to which a text's words count as those of a language:
    ``most``, but always less than that of a text with no common word at all."""
    common = sum(shares.values())
    rest = 1 - common
    none = ((common + math.log2(2 / (1 + rest)) + rest * math.log2(2 * rest / (1 + rest))) / 2) ** 0.5
    return min(most, 0.98 * none)


def shares_of(counts: Column, total: Column) -> Column:
    """Counts as shares of ``total``, and last the share of all else."""
    shares = F.transform(counts, lambda n: n / total)
    return let(shares, lambda x: F.array_append(x, F.greatest(F.lit(0.0), F.aggregate(x, F.lit(1.0), lambda rest, share: rest - share))))


def apply_rules(docs: DataFrame, max_character_distance: float = 0.2, max_word_distance: float = 0.3, min_characters: int = 50, min_words: int = 50) -> DataFrame:
    """Add the rules' measures and the verdict ``kept`` to ``docs``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ten words, or over a fifth of
    them in repeated passages), ``character_distance``, ``word_distance`` and
    ``kept``. A distance is null where the text is shorter than ``min_characters``
    or ``min_words``, too short for a histogram to mean anything; a null distance
    rejects nothing. A text with no common word of any language is always too far
    from all of them. A null text counts as empty and fails the base rules. Columns
    of these names in ``docs`` are replaced; all other columns and all rows stay.
    """
    text, words, hashes = F.col("__text"), F.col("__words"), F.col("__hashes")
    out = docs.withColumn("__text", F.coalesce("text", F.lit(""))).withColumn("__words", words_of(text))
    out = out.withColumn("__hashes", F.transform(words, lambda w: F.xxhash64(w)))
    common = sorted({w for shares in WORD_SHARES.values() for w in shares})
    groups = [group for group in CHARACTER_CLASSES.values() if group]
    out = out.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": characters_in(text, "#*$%&|<>"),
            "n_dup_lines": repeated_lines(text),
            "n_repeat_words": repeated_words(hashes),
            "__common": F.filter(hashes, lambda h: h.isin([F.xxhash64(F.lit(w)) for w in common])),
            "__kinds": F.array(*(characters_in(text, group) for group in groups)),
        }
    )

    def word_distance(shares: dict[str, float]) -> Column:
        names = F.array(*(F.xxhash64(F.lit(w)) for w in shares))
        counts = F.transform(names, lambda name: F.size(F.filter("__common", lambda h: h == name)))
        return jensen_shannon(shares_of(counts, F.col("n_words")), [*shares.values(), 1 - sum(shares.values())])

    kinds = shares_of(F.col("__kinds"), F.col("word_chars"))
    by_characters = let(kinds, lambda k: F.least(*(jensen_shannon(k, list(shares.values())) for shares in CHARACTER_SHARES.values())))
    limits = F.array(*(F.lit(word_limit(shares, max_word_distance)) for shares in WORD_SHARES.values()))
    out = out.withColumn("__distances", F.when(F.col("n_words") >= min_words, F.array(*map(word_distance, WORD_SHARES.values()))))
    out = out.withColumns(
        {
            "character_distance": F.when(F.col("word_chars") >= min_characters, by_characters),
            "word_distance": F.array_min("__distances"),
            "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        }
    )
    far = F.coalesce(F.col("character_distance") > max_character_distance, F.lit(False)) | F.coalesce(~F.exists(F.zip_with("__distances", limits, lambda distance, limit: distance <= limit), lambda near: near), F.lit(False))
    return out.withColumn("kept", ~F.col("base_failed") & ~far).drop("__text", "__words", "__hashes", "__common", "__kinds", "__distances")


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for all ``documents``."""
    judged = apply_rules(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")
