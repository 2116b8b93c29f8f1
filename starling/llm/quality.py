"""Document quality: repetition rules and divergence from a language's norm.

Two kinds of test decide whether a document stays in the corpus.

*Repetition and length* are fixed rules: a document needs 50 words, and at
most half of them may lie in three-word windows that occur again.

*Distribution divergence* compares two histograms of a document with the
reference of its language: how its characters divide into classes (capital
letters, digits, white space, punctuation, other signs, everything else), and
how its words divide into the language's commonest words and the rest.  The
reference of a language is the mean histogram of all its documents that are
long enough to judge.  Either Jensen-Shannon distance (base 2, so 0 to 1)
above its limit fails the document.  Texts under ``MIN_WORDS_TO_COMPARE``
words, and languages without a word list or a reference, are not compared.

Everything is a column expression: per document the work stays in its own
row, and the only shuffle carries one partial sum per task and language.

Nulls: a null text is an empty one (no words, so it fails); a null language is
not compared.  Repeated rows get the same verdict each.  An empty table gives
an empty result.  Input columns that share a name with an added one give way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import name, replace_columns, text_of, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_WORDS_TO_COMPARE = 80
MAX_CHARACTER_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.45
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-"

#: The commonest words of each language that has a reference.
COMMON_WORDS = {
    "en": "the of and to in is that it for with on as are this was be by at from a".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein als auch".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas plus".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
N_COMMON = 20



def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _with_parts(docs: DataFrame, text: str) -> DataFrame:
    """Add the words and, as ``__rest``, all characters that are neither white
    space nor lower-case letters.  The rest is short, so classes of characters
    are counted there and not in the whole text."""
    t = text_of(text)
    return (docs.withColumn("__words", words_of(t))
            .withColumn("__rest", F.regexp_replace(t, r"[\s\p{Ll}]++", "")))


#: Up to this many repeated windows are looked up one by one; more are found by sorting.
FEW_REPEATS = 64


def _repeated_words(windows: Column, repeats: Column) -> Column:
    """Words covered by the windows whose hash is in ``repeats``."""
    def positions_by_lookup() -> Column:
        marked = F.transform(windows, lambda x, i: F.when(F.array_contains(repeats, x), i))
        return F.array_compact(marked)

    def positions_by_sorting() -> Column:
        numbered = F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        # Runs of equal hashes: a window repeats if the one before or after it is equal.
        rows = F.sort_array(numbered)
        before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), rows)
        after = F.concat(F.slice(rows, F.lit(2), F.size(rows)),
                         F.array(F.lit(None).cast("struct<h:bigint,i:int>")))
        near = F.zip_with(before, after, lambda x, y: F.struct(x["h"].alias("x"), y["h"].alias("y")))
        return F.array_compact(F.zip_with(F.slice(near, F.lit(1), F.size(rows)), rows, lambda n, r: F.when(
            (n["x"] == r["h"]) | (n["y"] == r["h"]), r["i"])))

    at = F.when(F.size(repeats) <= FEW_REPEATS, positions_by_lookup()).otherwise(positions_by_sorting())
    return F.size(F.array_distinct(F.flatten(
        F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed``.

    Three-word windows are compared by a 64-bit hash of their words.
    """
    return _signals(_with_parts(docs, text), text).drop("__words", "__rest")


def _signals(parts: DataFrame, text: str) -> DataFrame:
    w, one, h, line = name("__words"), name("__hashes"), name("__windows"), name("__lines")
    in_order = name("__sorted")
    from_next = lambda x, k: F.slice(x, F.lit(k), F.greatest(F.size(w) - 2, F.lit(0)))
    pairs = F.zip_with(from_next(one, 1), from_next(one, 2), lambda x, y: F.xxhash64(x, y))
    equal_next = F.zip_with(in_order, F.slice(in_order, F.lit(2), F.size(in_order)),
                            lambda x, y: F.when(x == y, x))
    step = (parts.withColumn("__hashes", F.transform(w, lambda x: F.xxhash64(x)))
            .withColumn("__windows", F.zip_with(pairs, from_next(one, 3),
                                                lambda x, y: F.xxhash64(x, y)))
            .withColumn("__sorted", F.sort_array(h))
            .withColumn("__repeats", F.array_distinct(F.array_compact(equal_next)))
            .withColumn("__lines", F.filter(F.split(text_of(text), "\n"),
                                            lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != "")))
    repeated = F.when(F.size("__repeats") > 0, _repeated_words(h, name("__repeats")))
    counted = replace_columns(step, {
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": _count_of(name("__rest"), SYMBOLS).cast("long"),
        "n_dup_lines": (F.size(line) - F.size(F.array_distinct(line))).cast("long"),
        "n_repeat_words": F.coalesce(repeated, F.lit(0)).cast("long"),
    }).drop("__hashes", "__windows", "__sorted", "__repeats", "__lines")
    return replace_columns(counted, {"base_failed": (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))})


def _shares(counts: list[Column], total: Column) -> Column:
    """Counts and what they leave of ``total``, as shares of ``total``."""
    rest = reduce(lambda a, b: a - b, counts, total)
    return F.transform(F.array(*counts, rest), lambda x: x / total)


def _histograms(parts: DataFrame, text: str, lang: str) -> DataFrame:
    """Add ``__characters`` and ``__common``: the two histograms as shares, or
    null where a document is not compared."""
    every = sorted({form for words in COMMON_WORDS.values() for x in words
                    for form in (x, x.capitalize())})
    own = reduce(lambda rest, code: F.when(name(lang) == code, F.array(
        *[F.lit(x) for x in COMMON_WORDS[code]])).otherwise(rest), COMMON_WORDS, F.lit(None))
    listed = F.filter("__words", lambda x: x.isin(every))
    # One letter for each listed word: A for the language's first, @ for another language's.
    letters = F.array_join(F.transform(listed, lambda x: F.char(
        64 + F.array_position(name("__own"), F.lower(x)))), "")
    step = (parts.withColumn("__own", own)
            .withColumn("__listed", F.when(
                name("__own").isNotNull() & (F.size("__words") >= MIN_WORDS_TO_COMPARE), letters)))
    code, rest, n_words = F.col("__listed"), F.col("__rest"), F.size("__words")
    common = [F.length(code) - F.length(F.replace(code, F.lit(chr(65 + i)), F.lit("")))
              for i in range(N_COMMON)]
    n_chars = F.length(text_of(text))
    classes = [F.length(F.regexp_replace(rest, r"\P{Lu}++", "")),
               F.length(F.regexp_replace(rest, r"\P{Nd}++", "")),
               _count_of(rest, PUNCTUATION),
               F.length(F.regexp_replace(rest, r"[\p{L}\p{M}\p{N}.,;:!?'\"()-]++", "")),
               n_chars - F.length(F.array_join("__words", ""))]
    return (step.withColumn("__characters", F.when(code.isNotNull(), _shares(classes, n_chars)))
            .withColumn("__common", F.when(code.isNotNull(), _shares(common, n_words)))
            .drop("__own", "__listed"))


def language_references(histograms: DataFrame, lang: str = "lang") -> DataFrame:
    """The mean of both histograms for each language with a word list: at most
    one row for each of :data:`COMMON_WORDS`."""
    n_classes, n_common = 6, N_COMMON + 1
    means = [F.avg(F.get(F.col(c), F.lit(i))) for c, n in
             (("__characters", n_classes), ("__common", n_common)) for i in range(n)]
    return (histograms.groupBy(name(lang).alias("__lang"))
            .agg(F.array(*means[:n_classes]).alias("__characters_of_lang"),
                 F.array(*means[n_classes:]).alias("__common_of_lang")))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    total = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def measure(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Every row of ``docs`` with its signals and the two histograms that
    :func:`judge` compares."""
    return (_histograms(_signals(_with_parts(docs, text), text), text, lang)
            .drop("__words", "__rest"))


def judge(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """Every row of :func:`measure` with ``character_distance``,
    ``word_distance`` (null where not compared) and ``kept``.

    The rows are read twice, for the references and for the verdicts.  Where
    the texts are no longer needed, drop them and checkpoint the measured
    rows first, and the texts are measured once.
    """
    # Other languages drop out here, so this is one row for each word list at most.
    listed = language_references(measured.where(name(lang).isin(*COMMON_WORDS)), lang)
    joined = measured.join(F.broadcast(listed),
                           name(lang) == F.col("__lang"), "left")
    judged = replace_columns(joined, {
        "character_distance": jensen_shannon(F.col("__characters"), F.col("__characters_of_lang")),
        "word_distance": jensen_shannon(F.col("__common"), F.col("__common_of_lang")),
    }).drop("__characters", "__common", "__lang", "__characters_of_lang", "__common_of_lang")
    usual = (F.coalesce(F.col("character_distance"), F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce(F.col("word_distance"), F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return replace_columns(judged, {"kept": ~F.col("base_failed") & usual})
