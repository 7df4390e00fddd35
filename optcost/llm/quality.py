"""Rule-based quality filter: one projection of counts, judged by a table of thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optcost.llm.texts import WORD, let

SYMBOLS = "[#*$%&|<>]"

# Frequent function words by language.
STOP_WORDS = {
    "English": "the of and to in is that for it was with as be by on are or an at from this",
    "German": "der die das und ist nicht ein eine zu den von mit für auf dem sich des im",
    "French": "le la les de des et est un une que qui dans pour du en sur au pas",
    "Spanish": "el los las y es una por con para su del se lo como más",
    "Italian": "il di che e è non per gli della sono più",
    "Portuguese": "o os um uma não do da em com são ao",
    "Dutch": "het een van niet op te dat zijn voor met",
    "Swedish": "och att det som på är av inte till jag",
    "Polish": "i w na z się nie jest że jak po",
    "Russian": "и в не на что с как это по он",
    "Greek": "και το η της να του με δεν την",
    "Turkish": "ve bir bu için ile çok değil olarak",
}
_ALL_STOP_WORDS = sorted({word for words in STOP_WORDS.values() for word in words.split()})

# Letters of scripts that none of these languages is written in.
OTHER_LETTERS = r"[^\P{L}\p{IsLatin}\p{IsGreek}\p{IsCyrillic}]"

# measure, least, most: a text is kept if every measure lies in its range (None: open).
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.25),
    ("stop_word_share", 0.02, None),
    ("dup_line_share", None, 0.3),
]


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice among ``words``."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeats(windows: Column) -> Column:
        same = lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"])
        found = F.filter(windows, lambda w, i: F.coalesce(same(w, i), F.lit(False)))
        return let(F.array_sort(F.transform(found, lambda w: w["place"])), covered)

    def of_hashes(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(windows, repeats)
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(hashes, of_hashes))


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; null counts as empty."""

    def from_words(words: Column) -> Column:
        def from_lines(lines: Column) -> Column:
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                F.regexp_count(text, F.lit(OTHER_LETTERS)).cast("long").alias("n_other_letters"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                repeated_window_words(words).alias("n_repeat_words"),
                F.size(F.filter(words, lambda w: F.lower(w).isin(_ALL_STOP_WORDS))).cast("long").alias("n_stop_words"),
            )

        return let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), from_lines)

    text = F.coalesce(text, F.lit(""))
    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), from_words)


def judge(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """Compile a threshold table into one condition on the measures."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    measures = {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        # Where most of a text is in another script, no list applies.
        "stop_word_share": F.when(2 * F.col("n_other_letters") <= F.col("word_chars"), share("n_stop_words", "n_words")),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "words_per_line": share("n_words", "n_lines"),
    }
    passed = F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            passed &= F.coalesce(measures[name] >= least, F.lit(True))
        if most is not None:
            passed &= F.coalesce(measures[name] <= most, F.lit(True))
    return passed


def rate_quality(docs: DataFrame, thresholds: list[tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """Counts and verdict for each text; one row per row of ``docs``.

    Returns ``doc`` (the row, as a struct), the counts of
    :func:`text_measures`, ``base_failed`` (under 50 words, or more than half
    of them in repeated three-word windows) and ``kept``: not ``base_failed``
    and within ``thresholds`` (:data:`THRESHOLDS` unless given).  The share of
    stop words only counts in the scripts of :data:`STOP_WORDS`.  Null and
    empty texts have zero counts and fail.  Everything is one projection of
    built-in functions, so there is no shuffle and no state.
    """
    measured = docs.select(F.struct("*").alias("doc"), text_measures(F.col("text")).alias("found")).select("doc", "found.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & judge(THRESHOLDS if thresholds is None else thresholds)
    )
