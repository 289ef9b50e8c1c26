"""Quality rules for texts: counts, and how far a text's make-up lies from that of every known language.

A language is described by two histograms over all its documents: of character
classes, and of its common words (the rest counts as one).  A text is compared with
both by Jensen-Shannon distance, 0 for equal shares and 1 for nothing in common.  A
text that is close to no language is set aside.  Few words say little about shares,
so texts need a minimum length, and the limits are wider for short ones.

Everything is a column expression or an aggregation of Spark SQL; texts are never
shuffled.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
# Removed from a text one after the other; what each step takes away is one class, the rest is the last.
CLASSES = [r"\p{Ll}+", r"\s+", r"\p{Lu}+", r"[\p{L}\p{M}]+", r"\p{N}+", r"[.,;:!?'\"()-]+", f"[{SYMBOLS}]+"]
BLANKS = r"[\x20\x09-\x0D]+"
# A text with fewer words fails, and one with more than this percentage of words in repeated runs.
LEAST_WORDS = 50
REPEATED_PERCENT = 50
RUN_WORDS = 3
# A word is common when it makes up this share of a language's words.
COMMON_SHARE = 0.004
# Words tracked by the sketch that finds them; it misses none that is more frequent than about 4 in this many.
TRACKED = 20_000
# Largest distances of a sound text from its language; chance adds a share that falls with the root of the words.
CHARACTER_LIMIT, CHARACTER_CHANCE = 0.12, 1.0
WORD_LIMIT, WORD_CHANCE = 0.08, 2.2


class Languages(NamedTuple):
    """Histograms of all languages.  A common word's place is its checksum modulo the number of places."""

    characters: list[list[float]]  # share of each character class
    places: list[str]              # the word at each place, or ""
    words: list[list[float]]       # share of the word at each place


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _next(items: Column, by: int = 1) -> Column:
    return F.slice(items, by + 1, F.size(items))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return _let(F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != ""),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(words: Column) -> Column:
    """Words inside runs of three that stand in the text twice or more, each word counted once.

    Sorting brings equal runs together; the positions of those with an equal neighbour are then
    walked in order, each adding the words its run does not share with the next.
    """
    def placed(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (RUN_WORDS - 1), F.lit(0)))
        return F.sort_array(F.transform(starts, lambda a, i: F.struct(
            a.alias("a"), F.get(w, i + 1).alias("b"), F.get(w, i + 2).alias("c"), i.alias("at"))))

    def same(x: Column, y: Column) -> Column:
        return (x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"])

    twice = _let(_let(words, placed), lambda s: F.filter(
        s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))))
    return _let(F.sort_array(F.transform(twice, lambda x: x["at"])), lambda p: F.aggregate(
        F.zip_with(p, _next(p), lambda x, y: F.least(F.coalesce(y - x, F.lit(RUN_WORDS)), F.lit(RUN_WORDS))),
        F.lit(0), lambda total, n: total + n))


def character_classes(text: Column) -> Column:
    """Number of characters of each class."""
    def sizes(rest: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.char_length(rest))
        return _let(F.regexp_replace(rest, patterns[0], ""), lambda left: F.concat(
            F.array(F.char_length(rest) - F.char_length(left)), sizes(left, patterns[1:])))

    return sizes(text, CLASSES)


def plain_words(text: Column) -> Column:
    """Lower-case words without marks, as the word histograms count them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), lambda w: w != "")


def _give_places(words: list[str]) -> list[str]:
    """Smallest table in which the checksums of all words fall on different places."""
    sums = [zlib.crc32(w.encode()) for w in words]
    size = max(1, len(words))
    while len({s % size for s in sums}) < len(sums):
        size += 1
    places = [""] * size
    for word, s in zip(words, sums):
        places[s % size] = word
    return places


def _constant(values: list, kind: str) -> Column:
    """An array constant, written as one string so that large ones stay cheap to plan."""
    return F.split(F.lit("\n".join(map(str, values))), "\n").cast(f"array<{kind}>")


def common_places(text: Column, places: list[str]) -> Column:
    """The place of each common word of a text, in ascending order."""
    table = _constant(places, "string")

    def place(word: Column) -> Column:
        at = (F.crc32(word.cast("binary")) % len(places)).cast("int")
        return F.when(F.get(table, at) == word, at)

    return F.sort_array(F.filter(F.transform(plain_words(text), place), lambda p: p.isNotNull()))


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Languages:
    """Histograms of each language, over all documents that name theirs.

    A sketch finds the words that may be common; their exact numbers decide.
    """
    known = docs.filter(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    listed = known.select("lang", F.explode(plain_words(F.col("text"))).alias("word"))
    least = int(1 / COMMON_SHARE)
    found = listed.groupBy("lang").agg(F.expr(f"approx_top_k(word, {2 * least}, {TRACKED})").alias("top"),
                                       F.count(F.lit(1)).alias("n")).collect()
    total = {r.lang: r.n for r in found}
    places = _give_places(sorted({w.item for r in found for w in r.top if w["count"] >= r.n * COMMON_SHARE / 2}))
    words = {lang: [0.0] * len(places) for lang in total}
    counted = (known.select("lang", F.explode(common_places(F.col("text"), places)).alias("place"))
               .groupBy("lang", "place").count().collect())
    for r in counted:
        share = r["count"] / total[r.lang]
        words[r.lang][r.place] = share if share >= COMMON_SHARE else 0.0
    classes = known.select("lang", character_classes(F.col("text")).alias("classes")).groupBy("lang").agg(
        *[F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(len(CLASSES) + 1)]).collect()
    characters = {r.lang: [n / max(1, sum(r[1:])) for n in r[1:]] for r in classes}
    languages = sorted(total)
    return Languages([characters[lang] for lang in languages], places, [words[lang] for lang in languages])


def _divergence(p: Column | float, q: Column) -> Column:
    """What one entry with shares ``p`` and ``q`` adds to the Jensen-Shannon divergence in bits."""
    p = p if isinstance(p, Column) else F.lit(p)

    def half(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)

    return (half(p) + half(q)) / 2


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def character_distances(classes: Column, languages: Languages) -> Column:
    """Distance of a text's character classes to each language."""
    def to_each(own: Column) -> Column:
        return F.array(*[_distance(F.aggregate(F.zip_with(_constant(theirs, "double"), own, _divergence),
                                               F.lit(0.0), lambda a, x: a + x)) for theirs in languages.characters])

    shares = _let(classes, lambda own: _let(F.greatest(F.aggregate(own, F.lit(0), lambda a, n: a + n), F.lit(1)),
                                            lambda total: F.transform(own, lambda n: n / total)))
    return _let(shares, to_each)


def word_distances(places: Column, n_words: Column, languages: Languages) -> Column:
    """Distance of a text's words to each language, from the sorted places of its common words."""
    # An entry ends where the next place differs; its number of words is the distance to the end before.
    ends = _let(places, lambda all_: F.filter(
        F.zip_with(F.transform(all_, lambda p, i: F.struct(p.alias("place"), i.alias("at"))), _next(all_),
                   lambda x, after: F.when(~x["place"].eqNullSafe(after), x)), lambda x: x.isNotNull()))
    counts = _let(F.greatest(n_words, F.lit(1)), lambda n: _let(ends, lambda e: F.transform(e, lambda x, i: F.struct(
        x["place"].alias("place"), ((x["at"] - F.coalesce(F.get(e, i - 1)["at"], F.lit(-1))) / n).alias("share")))))

    def to_language(found: Column, shares: list[float]) -> Column:
        theirs, common = _constant(shares, "double"), sum(shares)
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q"))

        def add(a: Column, x: Column) -> Column:
            p = F.get(theirs, x["place"])
            return F.when(p > 0, F.struct((a["sum"] + _divergence(p, x["share"])).alias("sum"), (a["p"] + p).alias("p"),
                                          (a["q"] + x["share"]).alias("q"))).otherwise(a)

        # Common words that the text lacks add half their share; all other words are one entry.
        return F.aggregate(found, start, add, lambda a: _distance(
            a["sum"] + (common - a["p"]) / 2 + _divergence(1 - common, 1 - a["q"])))

    return _let(counts, lambda found: F.array(*[to_language(found, shares) for shares in languages.words]))


def assess(texts: Column, languages: Languages) -> Column:
    """Counts, distances and verdict of a text, as one struct.

    A NULL text counts as empty.  ``character_distance`` and ``word_distance`` are those to
    the nearest language, NULL where no language is known; such texts are judged by the base
    rules alone.
    """
    def judged(text: Column) -> Column:
        return _let(words_of(text), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
            duplicate_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.array_min(character_distances(character_classes(text), languages)).alias("character_distance"),
            F.array_min(word_distances(common_places(text, languages.places), F.size(words), languages)).alias("word_distance")))

    return _let(F.coalesce(texts.cast("string"), F.lit("")), judged)


def with_verdict(found: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short, or mostly repeated) and ``kept`` to assessed texts."""
    chance = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    far = ((F.col("character_distance") > CHARACTER_LIMIT + CHARACTER_CHANCE * chance)
           | (F.col("word_distance") > WORD_LIMIT + WORD_CHANCE * chance))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.coalesce(far, F.lit(False)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every stored document, compared with the languages they are written in."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", assess(F.col("text"), fit(docs)).alias("found")).select("doc_id", "found.*")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return with_verdict(found).select("doc_id", *counts, "base_failed", "kept", "character_distance", "word_distance")
