"""Quality rules on whole texts, in DataFrame functions only.

Beside fixed rules on length and repetition, a text's histograms of character classes and
of its language's commonest words are compared with those of all documents in that
language, by Jensen-Shannon divergence (base 2: 0 for equal, 1 for disjoint histograms).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"

#: Commonest words of running text per language
COMMON_WORDS = {
    "en": "the of and to in is that for it was on with are be by at this from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans sur par au il pas".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo".split(),
}

MIN_WORDS = 50
#: Values of lang with a reference of their own; bounds what every task receives to about 100 KB
LANGUAGES = 256
#: Character classes other than letters: spaces, symbols, upper-case letters, digits, marks
_CLASSES = {" ": _SPACE, "#": _SYMBOLS, "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0": "0123456789", ".": ".,;:!?'\"()[]{}-_/\\@+=~^`"}


def _count(text: Column, letter: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(letter), F.lit("")))


def measures(documents: DataFrame) -> DataFrame:
    """``documents`` (text, lang, ...) with their counts and histograms.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, character_shares
    (spaces, symbols, upper case, digits, marks, letters) and word_shares (each common word
    of the language, then all others; null for other languages). Null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # letters go first: translating only the rest is much cheaper
    rest = F.regexp_replace(text, "[^" + "".join(f"\\x{ord(c):02x}" for v in _CLASSES.values() for c in v) + "]+", "")
    classes = F.translate(rest, "".join(_CLASSES.values()), "".join(k * len(v) for k, v in _CLASSES.items()))
    frame = documents.withColumns({"_text": text, "_classes": classes, "_trimmed": F.trim(text, F.lit(_SPACE))})
    frame = frame.withColumns({
        "_words": F.when(F.col("_trimmed") == "", F.array().cast("array<string>")).otherwise(
            F.split("_trimmed", r"[\x20\x09-\x0D]+")),
        "_counts": F.array(*(_count(F.col("_classes"), k) for k in _CLASSES)),
        "_lines": F.filter(F.split("_text", "\n", -1), lambda x: F.trim(x, F.lit(_SPACE)) != ""),
        "_all": F.length("_text"),
    }).drop("_classes", "_trimmed", "_text")
    frame = frame.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.col("_all") - F.col("_counts")[0]).cast("long"),
        "n_symbols": F.col("_counts")[1].cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_runs": F.when(F.size("_words") > 2, F.transform(
            F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))),
        "_common": F.create_map(*(x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))[F.col("lang")],
    })
    # places of runs that occur twice or more, in order; most texts have none
    frame = frame.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda r, i: F.struct(r.alias("run"), i.alias("place"))))))
    same = lambda i, j: F.get("_sorted", i)["run"].eqNullSafe(F.get("_sorted", j)["run"])
    frame = frame.withColumn("_places", F.sort_array(F.transform(
        F.filter("_sorted", lambda s, i: ((i > 0) & same(i, i - 1)) | same(i, i + 1)), lambda s: s["place"])))
    covered = F.aggregate(
        F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    # one look-up per word in the set of all languages' words; other languages' words aren't counted below
    found = F.filter("_words", lambda w: w.isin(sorted({w for v in COMMON_WORDS.values() for w in v})))
    frame = frame.withColumns({"n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"), "_found": found})
    words = F.transform("_common", lambda w: F.size("_found") - F.size(F.array_remove("_found", w)))
    total = lambda counts: F.aggregate(counts, F.lit(0), lambda t, n: t + n)
    whole = F.greatest(F.col("_all"), F.lit(1))
    letters = F.col("_all") - sum((F.col("_counts")[i] for i in range(len(_CLASSES))), F.lit(0))
    return frame.withColumn("_uses", words).withColumns({
        "character_shares": F.transform(F.concat("_counts", F.array(letters)), lambda c: c / whole),
        "word_shares": F.transform(F.concat("_uses", F.array(F.col("n_words").cast("int") - total("_uses"))),
                                   lambda c: c / F.greatest(F.col("n_words"), F.lit(1))),
    }).drop("_words", "_counts", "_lines", "_all", "_runs", "_common", "_sorted", "_places", "_found", "_uses")


def references(documents: DataFrame) -> DataFrame:
    """Median histograms per language (lang, n_texts and two arrays) over all documents long enough to
    be judged, which a minority of junk doesn't move; one row for each value of lang, null included.
    Languages outside ``COMMON_WORDS`` have an empty word histogram."""
    measured = measures(documents.select("text", "lang"))
    widest = max(map(len, COMMON_WORDS.values())) + 1
    sizes = {"character_shares": len(_CLASSES) + 1, "word_shares": widest}
    medians = [F.array_compact(F.array(*(F.percentile_approx(F.get(c, F.lit(i)), 0.5, 1000) for i in range(n)))).alias(c.split("_")[0] + "_reference")
             for c, n in sizes.items()]
    return measured.where(F.col("n_words") >= MIN_WORDS).groupBy("lang").agg(F.count("*").alias("n_texts"), *medians)


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence of two histograms of equal length, in bits."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2


def judge(documents: DataFrame, character_limit: float = 0.03, word_limit: float = 0.05) -> DataFrame:
    """``documents`` (text, lang, ...) with ``measures``, character_divergence,
    word_divergence, base_failed and kept.

    base_failed: fewer than 50 words, or over half of them in repeated runs of three.
    kept: not base_failed, and neither divergence beyond its limit. The limits hold for long
    texts and widen for short ones, whose histograms stray by chance in proportion to
    1 / n_words. Words are compared in the languages of ``COMMON_WORDS`` only. Texts without
    lang, or with one beyond the ``LANGUAGES`` that have most texts, are compared with the nearest
    character histogram of any language. Own columns named like a result, or beginning with an
    underscore, don't come back.
    """
    known = F.col("lang").isNotNull()
    named = F.collect_list(F.when(known, F.col("character_reference")))
    all_references = references(documents).orderBy(known.desc(), F.desc("n_texts"), "lang").limit(LANGUAGES).agg(
        F.map_from_entries(F.collect_list(F.when(known, F.struct("lang", F.struct("character_reference", "word_reference"))))).alias("_by_lang"),
        F.when(F.size(named) > 0, named).otherwise(F.collect_list("character_reference")).alias("_any_lang"))
    frame = measures(documents).crossJoin(F.broadcast(all_references))
    own = F.col("_by_lang")[F.col("lang")]
    known = own.isNotNull()
    nearest = F.array_min(F.transform("_any_lang", lambda reference: divergence(F.col("character_shares"), reference)))
    frame = frame.withColumns({
        "character_divergence": F.when(known, divergence(F.col("character_shares"), own["character_reference"])).otherwise(nearest),
        "word_divergence": divergence(F.col("word_shares"), own["word_reference"]),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })
    near = (F.coalesce("character_divergence", F.lit(0.0)) <= character_limit + 1.5 / F.col("n_words")) & (
        F.coalesce("word_divergence", F.lit(0.0)) <= word_limit + 4 / F.col("n_words"))
    return frame.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(near)).drop(
        "character_shares", "word_shares", "_by_lang", "_any_lang")
