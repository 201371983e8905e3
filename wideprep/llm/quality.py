"""Quality rules whose thresholds follow the corpus.

A few measures of each whole text are compared with thresholds of its language and
source. These come from quantile sketches, which tasks build by themselves and merge,
so no group has to be sorted or gathered: a text fails if a measure lies far above the
middle half of its group. How far is counted in widths of that middle half. Where it is
narrow, as most texts have no repeated line at all, the sketches of the group's language
and of all texts lend theirs, and the least that a typical text can have is one width, too.
So junk can't set its own limit before it makes up a quarter of a group.

A null text has no word and fails. Null languages and sources form groups of their
own. Equal rows are rows like any others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideprep.llm.positions import stored
from wideprep.llm.texts import WORD

SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
#: Repeated words beyond this share fail in any corpus.
MOST_REPEATED = 0.5
#: How many times the middle half's width a measure may lie above it.
REACH = 3.0
#: Size of a sketch; ranks are off by about a thousandth.
SKETCH_SIZE = 3000
#: Each measure with what it is a share of, and how much of that a single case adds: one
#: repeated window covers three words twice.
MEASURES = {"symbol_share": ("word_chars", 1), "duplicate_line_share": ("n_lines", 1), "repeat_share": ("n_words", 6), "mean_word_chars": ("n_words", 1)}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that stand in a three-word window found twice or more in the text.

    Windows are sorted by their hash, so equal ones become neighbours; the places of
    these, sorted again, say how many words each covers that the next doesn't.
    """

    def places(found: Column) -> Column:
        same = F.filter(found, lambda x, i: (x.h == F.get(found, i + 1).h) | (x.h == F.get(found, i - 1).h))
        return F.sort_array(same.i)

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    def hashed(w: Column) -> Column:
        found = F.transform(w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        return F.sort_array(F.slice(found, 1, F.greatest(F.size(w) - 2, F.lit(0))))

    return let(let(let(words, hashed), places), covered)


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines)``; lines without a word don't count."""
    text = F.coalesce("text", F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), of_lines)
    counts = {
        "n_words": F.col("w.n_words"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": F.col("l.n_dup_lines"),
        "n_repeat_words": F.col("w.n_repeat_words"),
        "n_lines": F.col("l.n_lines"),
    }
    words = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words)
    found = docs.select("doc_id", "lang", "source", "text", words.alias("w"), lines.alias("l"))
    return found.select("doc_id", "lang", "source", *[c.cast("long").alias(name) for name, c in counts.items()])


def middle_half(sketch: str | Column) -> Column:
    """Width of the middle half of what a sketch has seen."""
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high - low


def thresholds(rows: DataFrame, reach: float = REACH) -> DataFrame:
    """``(lang, source, max_<measure>)``: the highest value of each measure that passes."""
    columns = [*MEASURES, *{size for size, _ in MEASURES.values()}]
    sketches = rows.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE)).alias(c) for c in columns])
    sketches = stored(sketches)
    widths = [middle_half(F.kll_merge_agg_double(m)).alias(f"_{m}") for m in MEASURES]
    by_language = sketches.groupBy(F.col("lang").alias("_lang")).agg(*widths)
    overall = None if sketches.isEmpty() else sketches.agg(*widths).first()

    def highest(measure: str) -> Column:
        size, case = MEASURES[measure]
        least = case / F.greatest(F.kll_sketch_get_quantile_double(size, F.lit(0.5)), F.lit(1.0))
        width = F.greatest(middle_half(measure), f"_{measure}", F.lit(overall[f"_{measure}"] if overall else 0.0), least)
        return F.kll_sketch_get_quantile_double(measure, F.lit(0.75)) + reach * width

    both = sketches.join(by_language, F.col("lang").eqNullSafe(F.col("_lang")))
    return both.select("lang", "source", *[highest(m).alias(f"max_{m}") for m in MEASURES])


def judged(docs: DataFrame) -> DataFrame:
    """Counts of each text, ``base_failed`` (too short, or mostly repeated) and ``kept``
    (passed that and the thresholds of its language and source)."""
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = {
        "symbol_share": F.col("n_symbols") / chars,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / n,
        "mean_word_chars": F.col("word_chars") / n,
    }
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = stored(measured(docs)).withColumns(shares).withColumn("base_failed", failed)
    limits = thresholds(rows.where("not base_failed")).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    passed = ~F.col("base_failed")
    for m in MEASURES:
        passed &= F.col(m) <= F.coalesce(F.col(f"max_{m}"), F.lit(float("inf")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.join(limits, same, "left").select("doc_id", *counts, "base_failed", passed.alias("kept"), *MEASURES)
