"""Quality rules: documents held against reference histograms of their language.

Everything here is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII white space, which separates words.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: Character classes as what is left when all others are removed; blanks and the rest follow from the lengths.
CLASSES = {"upper": r"[^\p{Lu}]+", "digit": r"[^\p{Nd}]+", "mark": r"[\p{L}\p{M}\p{N}\s]+"}
PROFILE = [*CLASSES, "blank", "other"]
#: Common words of each language, and the longest that counts as one.
COMMON_WORDS = 40
COMMON_LENGTH = 5
#: Bins of about equal share that they are put in; those with symbols have one more.
WORD_BINS = 4
#: A language whose common words are a smaller share of all its words can't be judged by them.
MIN_COVERED = 0.1

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest Jensen-Shannon distance (0 to 1) between the character classes of a kept document and a language.
MAX_CHARACTER_DISTANCE = 0.30
#: The same for words, where 1 is the distance of a text without any common word.  Chance moves the shares of short
#: texts further, by the root of their length: ``WORD_CHANCE / sqrt(n_words)`` is added.
MAX_WORD_DISTANCE = 0.30
WORD_CHANCE = 3.0


@dataclass
class References:
    """Per language: shares of the character classes, and of its common words among all words."""

    characters: dict[str, list[float]]
    words: dict[str, dict[str, float]]


def _measured(docs: DataFrame, text: str, lang: str | None = None) -> DataFrame:
    """The rows as ``row``, with their words and the characters of each class."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    content = F.coalesce(F.col(text), F.lit("")).alias("text")
    taken = docs.select(row, content, *([F.col(lang).alias("lang")] if lang else []))
    return taken.select(
        "*",
        F.array_remove(F.split("text", BLANKS), "").alias("words"),
        F.length("text").cast("bigint").alias("chars"),
        *[F.length(F.regexp_replace("text", pattern, "")).cast("bigint").alias(k) for k, pattern in CLASSES.items()],
    )


def references(docs: DataFrame, text: str = "text", lang: str = "lang", common_words: int = COMMON_WORDS) -> References:
    """Histograms of every language over all documents that name one.

    What comes to the driver is a row per language and ``common_words`` rows of
    each.  Common words are counted as they are written, in words of up to
    ``COMMON_LENGTH`` characters.
    """
    known = docs.select(text, lang).where(F.col(lang).isNotNull())
    measured = _measured(known, text, lang)
    blank = F.col("chars") - F.length(F.array_join("words", ""))
    sums = measured.groupBy("lang").agg(
        F.sum("chars").alias("chars"), F.sum(blank).alias("blank"), F.sum(F.size("words")).alias("n_words"), *[F.sum(k).alias(k) for k in CLASSES]
    )
    characters, totals = {}, {}
    for r in sums.collect():
        counts = [r[k] for k in [*CLASSES, "blank"]]
        characters[r["lang"]] = [n / max(1, r["chars"]) for n in [*counts, r["chars"] - sum(counts)]]
        totals[r["lang"]] = max(1, r["n_words"])
    word = known.select(F.col(lang).alias("lang"), F.explode(F.split(text, BLANKS)).alias("word"))
    counted = word.where((F.length("word") <= COMMON_LENGTH) & (F.col("word") != "")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    words: dict[str, dict[str, float]] = {k: {} for k in characters}
    for r in counted.withColumn("rank", rank).where(F.col("rank") <= common_words).collect():
        words[r["lang"]][r["word"]] = r["count"] / totals[r["lang"]]
    return References(characters, words)


def _term(p: Column, q: Column) -> Column:
    """What one bin adds to twice the Jensen-Shannon divergence, in bits."""
    half = lambda a: F.when(a > 0, a * F.log2(2 * a / (p + q))).otherwise(F.lit(0.0))
    return half(p) + half(q)


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence / 2, F.lit(0.0)))


def _character_distance(reference: list[float]) -> Column:
    return _distance(sum((_term(F.col(k) / F.greatest("chars", F.lit(1)), F.lit(q)) for k, q in zip(PROFILE, reference, strict=True)), F.lit(0.0)))


def _word_bins(reference: dict[str, float]) -> list[tuple[list[str], float]]:
    """The common words of a language in bins, each with its share of all words; none if they cover too little."""
    plain = sorted((w for w in reference if re.fullmatch(SYMBOLS, w)), key=lambda w: (-reference[w], w))
    covered, before = sum(reference[w] for w in plain), 0.0
    if covered < MIN_COVERED:
        return []
    bins: list[list[str]] = [[] for _ in range(WORD_BINS)]
    for word in plain:
        bins[int((before + reference[word] / 2) / covered * WORD_BINS)].append(word)
        before += reference[word]
    bins.append([w for w in reference if w not in plain])
    return [(words, sum(reference[w] for w in words)) for words in bins if words]


def _binned(bins: list[tuple[list[str], float]]) -> Column:
    """How many words of the document are in each bin; ``common`` has its counts."""
    own = lambda words: F.filter("common", lambda e: e["word"].isin(words))
    return F.array(*[F.aggregate(own(words), F.lit(0), lambda n, e: n + e["n"]) for words, _ in bins])


def _word_distance(counts: str, bins: list[tuple[list[str], float]]) -> Column:
    """Distance over the bins and all other words, as a part of that of a text without any common word."""
    shares = [share for _, share in bins]
    rest = max(0.0, 1 - sum(shares))
    without = math.sqrt((1 - rest + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest else 0)) / 2)
    size = F.greatest("n_words", F.lit(1))
    own = F.zip_with(counts, F.array(*map(F.lit, shares)), lambda n, q: F.struct((n / size).alias("p"), q.alias("q")))
    zero = F.struct(F.lit(0.0).alias("js"), F.lit(0.0).alias("p"))
    add = lambda s, e: F.struct((s["js"] + _term(e["p"], e["q"])).alias("js"), (s["p"] + e["p"]).alias("p"))
    return _distance(F.aggregate(own, zero, add, lambda s: s["js"] + _term(1 - s["p"], F.lit(rest)))) / without


def _repeated_words() -> Column:
    """Words inside three-word windows that occur twice or more.

    ``windows`` has a hash of each window.  Where two are equal, they are sorted
    with their positions; each position whose neighbour has the same hash covers
    three words, less those that the next such position covers too.
    """
    numbered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, k: F.coalesce(F.get(s, k)["h"] == F.get(s, k + 1)["h"], F.lit(False))
    # A one-element array holds the sorted windows, so that they are computed once.
    found = F.flatten(F.transform(F.array(numbered), lambda s: F.transform(F.filter(s, lambda e, k: same(s, k) | same(s, k - 1)), lambda e: e["i"])))
    covered = F.aggregate(
        F.sort_array(found),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    return F.when(F.size(F.array_distinct("windows")) < F.size("windows"), covered).otherwise(F.lit(0).cast("bigint"))


def profiled(docs: DataFrame, reference: References, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its measures and the verdict.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows found twice or more) are the
    base measures; ``base_failed`` means too few words or too many repeated
    ones.  ``character_distance`` and ``word_distance`` are the Jensen-Shannon
    distances to the nearest language reference, the latter as a part of the
    distance of a text without any common word.  ``word_distance`` is null for a
    text of under ``MIN_WORDS`` words, which fails anyway, and for one whose
    characters are nearest to a language that can't be judged by its common
    words.  ``kept`` is false if any of these fails.  A null text counts as
    empty, which fails for its words.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    bins = {k: found for k, words in reference.words.items() if (found := _word_bins(words))}
    vocabulary = sorted({w for each in bins.values() for words, _ in each for w in words})
    common = F.filter("words", lambda w: w.isin(vocabulary)) if vocabulary else F.array().cast("array<string>")
    measured = _measured(docs, text).select(
        "*",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        common.alias("found"),
        F.transform(
            F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
        ).alias("windows"),
    )
    measured = measured.select(
        "row", "n_words", "word_chars", "n_symbols", "chars", *CLASSES,
        (F.col("chars") - F.col("word_chars")).alias("blank"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words().alias("n_repeat_words"),
        F.transform(F.array_distinct("found"), lambda w: F.struct(w.alias("word"), (F.size("found") - F.size(F.array_remove("found", w))).alias("n"))).alias("common"),
    )
    measured = measured.withColumn("other", F.col("chars") - sum(F.col(k) for k in PROFILE[:-1]))
    nearest = lambda each: F.least(*each) if len(each) > 1 else (each or [F.lit(0.0)])[0]
    by_characters = {k: _character_distance(x) for k, x in reference.characters.items()}
    unjudged = [x for k, x in by_characters.items() if k not in bins]
    by_words = F.col("n_words") >= MIN_WORDS
    if unjudged and bins:
        by_words &= nearest([by_characters[k] for k in bins]) <= nearest(unjudged)
    measured = measured.select("*", *[_binned(each).alias(f"bins_{k}") for k, each in enumerate(bins.values())])
    word_distances = [_word_distance(f"bins_{k}", each) for k, each in enumerate(bins.values())]
    judged = measured.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        nearest(list(by_characters.values())).alias("character_distance"),
        (F.when(by_words, nearest(word_distances)) if bins else F.lit(None).cast("double")).alias("word_distance"),
    )
    fits = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE + WORD_CHANCE / F.sqrt("n_words"), F.lit(True))
    measures = [c for c in judged.columns if c != "row"]
    # inline() keeps a filter on the verdict above the measures; pushed down, it would repeat them all.
    return judged.select("row", F.inline(F.array(F.struct(*measures, (~F.col("base_failed") & fits).alias("kept")))))
