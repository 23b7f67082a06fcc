"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a column expression over the text, so a scan computes all of
them inside Spark without shuffles or user functions. Each rule bounds one
measure; a document is kept if all bounds hold.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import WHITE, known_text
from aerolake.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

# Very common words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in is that for was with der die und den von zu ist mit das des "
              "le la les et de du en est que pour el los las y del una por con").split()

# Bounds of each measure: least and greatest value that is still fine, None for no bound.
RULES: dict[str, tuple[float | None, float | None]] = {
    "n_words": (50, None),
    "mean_word_chars": (2, 15),
    "symbol_ratio": (None, 0.1),       # symbols per word
    "upper_case_ratio": (None, 0.5),   # capitals per character of words
    "marked_word_ratio": (None, 0.3),  # words ending in repeated marks, per word
    "stop_word_ratio": (0.01, None),
    "dup_line_ratio": (None, 0.5),     # repeated lines per line that has a word
    "repeat_word_ratio": (None, 0.5),  # words in repeated windows, per word
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(hashes: Column, window: int = 3) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more in the text.

    ``hashes`` holds one 64-bit hash per word. Sorting the runs by hash brings
    repeats side by side, so the cost follows the text's length.
    """
    def runs(h: Column) -> Column:
        n = F.size(h) - (window - 1)
        shifted = [F.slice(h, F.lit(k + 1), F.greatest(n, F.lit(0))) for k in range(window)]
        return reduce(lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y)), shifted)

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)),
                          lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeats(run: Column) -> Column:
        placed = F.array_sort(F.transform(run, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))

        def starts(p: Column) -> Column:
            pairs = F.zip_with(p, F.slice(p, F.lit(2), F.size(p)),
                               lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])))
            return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda x: x.isNotNull()))))

        return _let(_let(placed, starts), covered)

    # Most texts repeat nothing; they skip the sort.
    return F.when(F.size(hashes) < window, F.lit(0).cast("long")).otherwise(_let(runs(hashes), lambda run: F.when(
        F.size(F.array_distinct(run)) == F.size(run), F.lit(0).cast("long")).otherwise(repeats(run))))


def quality_measures(text: Column) -> Column:
    """A struct of the counts and ratios that rules may bound; a NULL text is measured as empty."""
    stop = F.array(*[F.xxhash64(F.lit(w)) for w in STOP_WORDS])

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def counts(t: Column) -> Column:
        words = F.filter(F.split(F.translate(t, WHITE, " " * len(WHITE)), " +"), lambda w: w != "")
        lines = F.filter(F.split(t, "\n"), lambda line: F.rtrim(F.translate(line, WHITE, " " * len(WHITE))) != "")
        length = F.length(t)
        return F.struct(
            _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.struct(
                F.size(h).cast("long").alias("n_words"), repeated_words(h).alias("n_repeat_words"),
                F.size(F.filter(h, lambda x: F.array_contains(stop, x))).alias("n_stop_words"))).alias("by_word"),
            _let(lines, lambda x: F.struct(
                F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("by_line"),
            F.length(F.translate(t, WHITE, "")).cast("long").alias("word_chars"),
            (length - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.regexp_count(t, F.lit(r"[A-Z]")).alias("n_capitals"),
            F.regexp_count(t, F.lit(r"[!?*#$%&]{2,}(?=\s|$)")).alias("n_marked"))

    def measures(c: Column) -> Column:
        n, chars = c["by_word"]["n_words"], c["word_chars"]
        return F.struct(
            n.alias("n_words"), chars.alias("word_chars"), c["n_symbols"].alias("n_symbols"),
            c["by_line"]["n_dup_lines"].alias("n_dup_lines"), c["by_word"]["n_repeat_words"].alias("n_repeat_words"),
            ratio(chars, n).alias("mean_word_chars"), ratio(c["n_symbols"], n).alias("symbol_ratio"),
            ratio(c["n_capitals"], chars).alias("upper_case_ratio"), ratio(c["n_marked"], n).alias("marked_word_ratio"),
            ratio(c["by_word"]["n_stop_words"], n).alias("stop_word_ratio"),
            ratio(c["by_line"]["n_dup_lines"], c["by_line"]["n_lines"]).alias("dup_line_ratio"),
            ratio(c["by_word"]["n_repeat_words"], n).alias("repeat_word_ratio"))

    return _let(_let(known_text(text), counts), measures)


def passes(measures: Column, rules: Mapping[str, tuple[float | None, float | None]]) -> Column:
    """Whether every rule's bounds hold."""
    bounds = [c for name, (least, most) in rules.items() for c in (
        None if least is None else measures[name] >= least, None if most is None else measures[name] <= most) if c is not None]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def apply_quality_rules(docs: DataFrame, rules: Mapping[str, tuple[float | None, float | None]] = RULES,
                        text: str = "text") -> DataFrame:
    """``docs`` with a column ``measures`` and a column ``kept``, for every row.

    Columns of those names in ``docs`` are replaced. A NULL, empty or blank
    text has no words and fails a least word count.
    """
    measured = docs.withColumn("measures", quality_measures(F.col(text)))
    return measured.withColumn("kept", passes(F.col("measures"), rules))


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for all ``documents``.

    ``base_failed`` marks texts under 50 words or with over half of their
    words in repeated runs.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    judged = apply_quality_rules(docs).select("doc_id", "measures.*", "kept")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))
