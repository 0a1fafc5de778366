"""Quality rules by distribution divergence.

A document is compared with the references of its language: how its characters
divide into classes, and how often it uses each of the language's commonest
words. Text that is shouted, strewn with symbols, cut into cells or generated
by a broken extractor keeps its words but not these distributions. Two base
rules come first: too few words, and too many words in repeated passages.

The reference of a language is the median share of each class over all of its
documents that are long enough, so neither long documents nor large groups of
copies shift it much. Distances are Jensen-Shannon distances to base 2, from 0
to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.llm.frames import SPACES, let, small_side, unused_names, words

#: Twelve very common words of each language; the last list serves all other languages.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "was", "with", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "": ["the", "of", "and", "der", "die", "und", "de", "la", "le", "et", "que", "el"],
}
SYMBOLS = "#*$%&|<>"
#: Characters outside a class are removed in runs; what is left is counted.
CHARACTER_CLASSES = {
    "upper": "[^\\p{Lu}]+",
    "digit": "[^0-9]+",
    "mark": "[^.,;:!?'\"()-]+",
}
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document is rejected above this distance of characters, or above this mean of both distances.
MAX_CHARACTER_DISTANCE = 0.3
MAX_MEAN_DISTANCE = 0.22
#: Shorter documents are not judged by characters, or by common words.
MIN_WORDS_CHARACTERS = 50
MIN_WORDS_COMMON = 100


def symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(found: Column, window: int = WINDOW) -> Column:
    """Words in windows that occur twice or more in the text, the first included."""

    def covered(starts: Column) -> Column:
        """Words under windows that begin at the ascending starts."""
        steps = F.transform(starts, lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(ordered: Column) -> Column:
        """Starts of the windows whose hash a neighbour in hash order shares."""
        same = lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"])
        return F.array_sort(F.transform(F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

    def counted(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.array_sort(pairs), lambda ordered: let(repeats(ordered), covered))
        )

    # Hashes of runs twice as long, until a run spans the window; what hangs over the end is cut off.
    longer = lambda by: lambda runs: F.zip_with(runs, F.slice(runs, by + 1, F.size(runs)), lambda a, b: F.xxhash64(a, b))
    runs = F.transform(found, lambda w: F.xxhash64(w))
    for step in range(window.bit_length() - 1):
        runs = let(runs, longer(1 << step))
    whole = F.slice(runs, 1, F.greatest(F.size(found) - (window - 1), F.lit(0)))
    return F.when(F.size(found) > window, let(whole, counted)).otherwise(0).cast("long")


def shares(counts: Column) -> Column:
    """Counts as parts of their sum; null if that is 0."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return let(F.struct(counts.alias("c"), total.alias("n")), lambda x: F.when(x["n"] > 0, F.transform(x["c"], lambda c: c / x["n"])))


def character_shares(text: Column, word_chars: Column, n_symbols: Column) -> Column:
    """Parts of the characters in words: capitals, digits, marks, symbols and all others."""
    own = [F.length(F.regexp_replace(text, pattern, "")).cast("long") for pattern in CHARACTER_CLASSES.values()]
    rest = lambda c: F.greatest(word_chars - F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))
    return shares(let(F.array(*own, n_symbols), lambda c: F.concat(c, F.array(rest(c)))))


def common_word_shares(found: Column, language: Column) -> Column:
    """Parts of the words: each very common word of the language, as it is or with a capital, and all others."""
    own = F.lit(None)
    for name, common in COMMON_WORDS.items():
        own = F.when(language == name, F.array(*map(F.lit, common))).otherwise(own) if name else own
    own = F.coalesce(own, F.array(*map(F.lit, COMMON_WORDS[""])))
    spelled = sorted({s for common in COMMON_WORDS.values() for w in common for s in (w, w.capitalize())})
    candidates = F.transform(F.filter(found, lambda w: w.isin(spelled)), F.lower)
    counts = lambda x: F.transform(x["own"], lambda w: F.size(F.filter(x["candidates"], lambda c: c == w)))
    others = lambda c: F.concat(c, F.array(F.size(found) - F.aggregate(c, F.lit(0), lambda a, b: a + b)))
    return shares(let(let(F.struct(own.alias("own"), candidates.alias("candidates")), counts), others))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two lists of shares; null if either is null."""
    part = lambda x, mean: F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_shares", "common_word_shares"]


def measure(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Adds the counts and shares that ``judge`` needs; the text is not needed after this.

    A null text has no words, as an empty one. Input columns with the names of
    the results are replaced.
    """
    docs = docs.drop(*(c for c in MEASURES if c not in (text, lang)))
    (found,) = unused_names(docs, "found_words")
    body = F.coalesce(F.col(text), F.lit(""))
    return (
        docs.withColumns({found: words(F.col(text)), "n_symbols": symbols(body), "n_dup_lines": duplicate_lines(body)})
        .withColumns(
            {
                "n_words": F.size(found).cast("long"),
                "word_chars": F.aggregate(found, F.lit(0).cast("long"), lambda n, w: n + F.length(w)),
                "n_repeat_words": repeated_words(F.col(found)),
                "common_word_shares": common_word_shares(F.col(found), F.coalesce(F.col(lang), F.lit(""))),
            }
        )
        .withColumn("character_shares", character_shares(body, F.col("word_chars"), F.col("n_symbols")))
        .drop(found)
    )


def judge(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """Adds ``base_failed``, ``character_distance``, ``word_distance`` and ``kept`` to measured documents.

    Empty texts fail the base rules. Documents of null or unlisted languages
    are compared with those of the same name. A document with too few words
    for a comparison, or without a reference, is kept if it passes the base
    rules. Repeated rows are judged alike; an empty frame gives an empty one.
    """
    measured = measured.drop("base_failed", "character_distance", "word_distance", "kept")
    language, characters, common = unused_names(measured, "language", "usual_characters", "usual_words")
    measured = measured.withColumn(language, F.coalesce(F.concat(F.lit("="), F.col(lang)), F.lit("")))
    median = lambda column, n: shares(F.array(*(F.percentile_approx(F.get(column, F.lit(i)), 0.5, 1000) for i in range(n))))
    references = small_side(
        measured.where(F.col("n_words") >= MIN_WORDS_COMMON)
        .groupBy(language)
        .agg(
            median("character_shares", len(CHARACTER_CLASSES) + 2).alias(characters),
            median("common_word_shares", len(COMMON_WORDS[""]) + 1).alias(common),
        )
    )
    far = lambda distance, most, least: (F.col("n_words") >= least) & F.coalesce(distance > most, F.lit(False))
    mean = (F.col("character_distance") + F.col("word_distance")) / 2
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (
        measured.join(references, language, "left")
        .withColumns(
            {
                "base_failed": (F.col("n_words") < MIN_WORDS) | repeated,
                "character_distance": distance(F.col("character_shares"), F.col(characters)),
                "word_distance": distance(F.col("common_word_shares"), F.col(common)),
            }
        )
        .withColumn(
            "kept",
            ~(
                F.col("base_failed")
                | far(F.col("character_distance"), MAX_CHARACTER_DISTANCE, MIN_WORDS_CHARACTERS)
                | far(mean, MAX_MEAN_DISTANCE, MIN_WORDS_COMMON)
            ),
        )
        .drop(language, characters, common)
    )
