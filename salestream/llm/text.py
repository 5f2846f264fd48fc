"""Column expressions over whole texts: words, sizes, and countable properties.

Null texts count as empty everywhere. Positions and lengths are in code points.
Each function returns one Column; put a costly one (``words``) in a column of its
own before using it several times, so that it is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REPEAT_WINDOW = 5


def filled(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column, breaks: str = SPACES) -> Column:
    """The words of a text, which runs of ``breaks`` separate."""
    return F.array_remove(F.split(filled(text), breaks), "")


def count_chars(text: Column, runs: str) -> Column:
    """Characters of a text that belong to runs matching ``runs``."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, runs, ""))


def with_repeated_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Count the words inside word windows that occur twice or more in their own text.

    Windows are compared as 64-bit hashes within one row, so nothing is shuffled.
    Only rows that hold a repeated window sort their windows.
    """
    w, size = F.col(words), F.size(words)
    window = lambda i: F.xxhash64(*[w[i + k] for k in range(REPEAT_WINDOW)])
    df = df.withColumn(
        "_windows",
        F.when(size >= REPEAT_WINDOW, F.transform(F.sequence(F.lit(0), size - REPEAT_WINDOW), window)),
    )
    hashes = F.col("_windows")
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    ordered = F.col("_sorted")
    same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
    repeated = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
    covered = F.flatten(F.transform(repeated, lambda x: F.sequence(x["i"], x["i"] + REPEAT_WINDOW - 1)))
    count = F.coalesce(F.size(F.array_distinct(covered)).cast("long"), F.lit(0).cast("long"))
    return df.withColumn(out, F.when(ordered.isNull(), F.lit(0).cast("long")).otherwise(count)).drop("_windows", "_sorted")


#: What :func:`with_statistics` adds.
STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_lines", "n_upper", "n_stops",
)


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that quality rules and classifiers build on, and drop the text.

    n_words, word_chars (characters in words), n_symbols (characters of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in
    repeated windows), n_distinct_words, n_lines (lines with a word), n_upper (A to Z),
    n_stops (characters of ``.!?``). All are long, and 0 for null and empty texts.
    Columns of ``df`` with these names are replaced.
    """
    raw = F.col("_text")
    df = df.withColumn("_text", filled(F.col(text))).drop(text, *STATISTICS)
    df = df.withColumn("_words", split_words(raw)).withColumn(
        "_lines", F.filter(F.split(raw, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": count_chars(raw, SYMBOLS),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_distinct_words": F.size(F.array_distinct("_words")),
        "n_lines": F.size("_lines"),
        "n_upper": count_chars(raw, "[A-Z]+"),
        "n_stops": count_chars(raw, "[.!?]+"),
    }
    df = df.withColumns({name: value.cast("long") for name, value in counts.items()})
    return with_repeated_words(df, "_words", "n_repeat_words").drop("_text", "_words", "_lines")
