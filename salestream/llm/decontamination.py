"""Benchmark decontamination by winnowing.

Every window of six consecutive five-word grams contributes its smallest hash as a
fingerprint. Two texts that share ten words in a row share such a window, and so they share a
fingerprint at the same place: no span of that length is missed. Fingerprints of documents
are joined with those of benchmark items, and each hit is extended word by word. A hit counts
when the equal words around it reach ten. Items of fewer words are looked up whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.tables import materialize, small
from salestream.llm.text import LOWER, UPPER, filled, split_words

#: ASCII characters that are neither letters nor digits separate words.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM, WINDOW = 5, 6
SPAN = GRAM + WINDOW - 1
#: Fingerprint tables up to this many rows (about 200 bytes each) are broadcast.
BROADCAST_ROWS = 200_000


def hashed_words(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``words``, the 64-bit hashes of its words."""
    raw = filled(F.col(text))
    # Lower-casing ASCII texts whole is fast; elsewhere only words with capitals are translated.
    df = df.withColumn("_ascii", F.octet_length(raw) == F.char_length(raw))
    df = df.withColumn("_words", split_words(F.when(F.col("_ascii"), F.lower(raw)).otherwise(raw), BREAKS))
    small_letters = lambda w: F.when(w.rlike("[A-Z]"), F.translate(w, UPPER, LOWER)).otherwise(w)
    hashes = F.when(F.col("_ascii"), F.transform("_words", lambda w: F.xxhash64(w))).otherwise(
        F.transform("_words", lambda w: F.xxhash64(small_letters(w)))
    )
    return df.withColumn("words", hashes).drop(text, "_ascii", "_words")


def gram_hash(words: Column, start: Column, length: int) -> Column:
    """Mix word hashes by position. Cheap, and as uniform as the hashes are."""
    mix = lambda a, k: a.bitwiseXOR(F.shiftleft(F.get(words, start + k), k))
    return reduce(mix, range(1, length), F.get(words, start))


def grams(df: DataFrame, keep: list[str]) -> DataFrame:
    """The fingerprints of texts of ten or more words: ``keep``, ``gram``, ``at`` (its first word) and ``near``.

    Of six grams in a row the one with the lowest rank is kept, the first such among equals.
    ``near`` holds the words that a span of ten around the gram can cover, and ``before`` how
    many of them precede it.
    """
    words, at, count = F.col("words"), F.col("at"), F.size("words")
    # A rank is the upper half of the gram's hash, with the gram's place below it.
    rank = lambda i: gram_hash(words, i, GRAM).bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long"))
    df = df.where(count >= SPAN).withColumn("_ranks", F.transform(F.sequence(F.lit(0), count - GRAM), rank))
    lowest = lambda i: F.least(*(F.get("_ranks", i + k) for k in range(WINDOW)))
    kept = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("_ranks") - WINDOW), lowest))
    df = df.select(*keep, "words", F.explode(kept).alias("_rank"))
    df = df.withColumn("at", F.col("_rank").bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))
    first = F.greatest(at - (WINDOW - 1), F.lit(0))
    near = F.slice("words", first + 1, at - first + SPAN)
    return df.select(*keep, gram_hash(words, at, GRAM).alias("gram"), "at", (at - first).alias("before"), near.alias("near"))


def equal_run(a: str, b: str) -> tuple[Column, Column]:
    """Equal words before and after the start of a common gram, as far as both sides are known."""
    word = lambda side, k: F.get(F.col(f"{side}.near"), F.col(f"{side}.before") + k)
    def run(steps: list[int]) -> Column:
        length = F.lit(len(steps))
        for n, k in reversed(list(enumerate(steps))):
            same = (F.col(f"{a}.before") + k >= 0) & (F.col(f"{b}.before") + k >= 0) & (word(a, k) == word(b, k))
            length = F.when(F.coalesce(same, F.lit(False)), length).otherwise(n)
        return length
    return run([-k for k in range(1, WINDOW)]), run(list(range(SPAN)))


def long_spans(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Shared spans of ten or more words: (row, start, length, item)."""
    prints = grams(items, ["item"]).groupBy("gram", "before", "near").agg(F.collect_set("item").alias("items"))
    prints = materialize(prints, "fingerprints")
    count = prints.count()
    ours = grams(documents, ["row"]).alias("d")
    hits = ours.join(small(prints, count, BROADCAST_ROWS).alias("b"), F.col("d.gram") == F.col("b.gram"))
    hits = hits.select("row", "at", F.struct("d.before", "d.near").alias("d"), F.struct("b.before", "b.near").alias("b"), "items").repartition("row")
    back, ahead = equal_run("d", "b")
    hits = hits.select("row", "at", back.alias("back"), ahead.alias("ahead"), "items").where(f"back + ahead >= {SPAN}")
    return hits.select("row", (F.col("at") - F.col("back")).alias("start"), (F.col("back") + F.col("ahead")).alias("length"), F.explode("items").alias("item"))


def short_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Where whole items of fewer than ten words occur, in the form of :func:`long_spans`."""
    length = F.size("words")
    brief = items.where((length > 0) & (length < SPAN)).groupBy("words").agg(F.collect_set("item").alias("items"))
    brief = materialize(brief, "short_items")
    lengths = [r[0] for r in brief.select(length).distinct().collect()]  # at most nine numbers
    found = documents.select("row", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("").alias("item")).where("false")
    for n in sorted(lengths):
        # The gram of a short item is found first; its words are then compared.
        wanted = brief.where(length == n).select(gram_hash(F.col("words"), F.lit(0), n).alias("gram"), F.col("words").alias("whole"), "items")
        places = documents.where(length >= n).select("row", "words", F.explode(F.sequence(F.lit(0), length - n)).alias("start"))
        places = places.select("row", "start", gram_hash(F.col("words"), F.col("start"), n).alias("gram"), F.slice("words", F.col("start") + 1, F.lit(n)).alias("part"))
        hits = places.join(small(wanted, wanted.count(), BROADCAST_ROWS), "gram").where("part = whole")
        found = found.unionByName(hits.select("row", "start", F.lit(n).alias("length"), F.explode("items").alias("item")))
    return found


def find_contamination(documents: DataFrame, benchmark: DataFrame, identity: list[str], text: str = "text") -> DataFrame:
    """The documents that share a span with the benchmark: ``identity``, ``n_hit`` and ``items``.

    A span is any ten consecutive words of an item's ``text``, or a whole item of fewer words.
    ``n_hit`` counts the document's words inside shared spans, ``items`` lists the ``item_id``
    of the items involved, as sorted strings. Documents that share nothing have no row. Rows
    equal in ``identity`` and text count once. Null and empty texts share nothing.
    """
    row = F.struct(*[F.col(c) for c in identity])
    # Stored, so that each text is split and hashed once for all that follows.
    documents = materialize(hashed_words(documents.select(row.alias("row"), F.col(text).alias("text"))), "hashed_words")
    items = materialize(hashed_words(benchmark.select(F.col("item_id").cast("string").alias("item"), "text")), "items")
    spans = long_spans(documents, items).unionByName(short_items(documents, items))
    found = spans.groupBy("row").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items")
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return found.select("row.*", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items")
