"""Spelling variants: words one edit away from a word that is far more frequent.

The vocabulary is searched as a sorted list. Neighbours in it share long beginnings, so the rows
of the edit matrix that a common beginning fills are computed once for all words that have it,
and when they already hold more than one edit, the whole range of words is skipped. With one edit
allowed a row has three cells that matter.

For the search to be spread over tasks, words are grouped by what an edit leaves alone. One edit
lies either in the first or in the second half of a word, so two near words share the other half.
Groups that are too large for a task are cut again: into quarters of the word, and so on, down to
single places, where a group can't hold more words than there are letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestream.llm.tables import materialize

LETTERS = "a-zÀ-ÿ"
#: Larger groups are cut.
GROUP_WORDS = 20_000
#: Whole groups are searched together until they hold this many words.
BLOCK_WORDS = 50_000
#: Words that are looked up at once, which bounds the memory of a search.
QUERIES = 4096
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000
NO_LETTER = np.uint32(0xFFFFFFFF)


def count_words(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of all texts with their occurrences: (word, n).

    Words are runs of Latin letters, with A to Z lower-cased, of ``shortest`` characters or more
    that occur ``least`` times or more. Null and empty texts have none; repeated rows count again.
    """
    pattern = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def work(batches):
        counts: Counter[str] = Counter()
        table = lambda: pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})
        for batch in batches:
            for text in batch.column(0):
                # Bytes are lower-cased in A to Z only.
                counts.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield table()
                    counts.clear()
        yield table()

    counts = documents.select("text").mapInArrow(work, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def flat_words(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All code points in a row, and where each word begins and how long it is."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(lengths) - lengths, lengths


def common_prefixes(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """How many characters each word shares with the one before it; -1 where a group begins."""
    shared = np.zeros(len(starts), np.int64)
    shared[:1] = -1
    shared[1:][groups[1:] != groups[:-1]] = -1
    left = np.flatnonzero(shared == 0)
    while len(left):
        at = shared[left]
        left, at = (x[at < np.minimum(lengths[left], lengths[left - 1])] for x in (left, at))
        left = left[points[starts[left] + at] == points[starts[left - 1] + at]]
        shared[left] += 1
    return shared


def search(words: list[str], groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of words of a group that are exactly one edit apart, as (word, near word, first difference).

    ``words`` are sorted within their groups, and each occurs once there. Every pair is found from both sides.
    """
    points, starts, lengths = flat_words(words)
    shared = common_prefixes(points, starts, lengths, groups)
    group_starts = np.flatnonzero(shared < 0)
    group_of = np.cumsum(shared < 0) - 1
    group_ends = np.append(group_starts[1:], len(words))

    def letter(word, at):
        inside = (at >= 0) & (at < lengths[word])
        return np.where(inside, points[np.minimum(starts[word] + np.maximum(at, 0), len(points) - 1)], NO_LETTER)

    for first in range(0, len(words), QUERIES):
        query = np.arange(first, min(first + QUERIES, len(words)))
        low, high = group_starts[group_of[query]], group_ends[group_of[query]]
        # Cells of the matrix row: the query's first depth-1, depth and depth+1 characters.
        before, same, after = np.full(len(query), 2, np.int8), np.zeros(len(query), np.int8), np.ones(len(query), np.int8)
        differs = np.full(len(query), -1)
        depth = 0
        while len(query):
            # Each range of words splits where the next character changes.
            cuts = np.append(np.flatnonzero(shared <= depth), len(words))
            begin, end = np.searchsorted(cuts, low), np.searchsorted(cuts, high)
            parts = end - begin
            origin = np.repeat(np.arange(len(query)), parts)
            cut = np.arange(len(origin)) - np.repeat(np.cumsum(parts) - parts, parts) + begin[origin]
            low, high, query = cuts[cut], cuts[cut + 1], query[origin]
            before, same, after, differs = before[origin], same[origin], after[origin], differs[origin]
            char, left = letter(low, depth), lengths[query] - depth
            differs = np.where((differs < 0) & (char != letter(query, depth)), depth, differs)
            over = char == NO_LETTER
            edits = np.where(left == 0, same, np.where(left == 1, after, np.where(left == -1, before, 2)))
            found = over & (edits == 1)
            if found.any():
                yield query[found], low[found], np.where(differs < 0, depth, differs)[found]
            one = np.minimum(before + (letter(query, depth - 1) != char), same + 1)
            two = np.where(left >= 1, np.minimum(np.minimum(same + (letter(query, depth) != char), after + 1), one + 1), 2)
            three = np.where(left >= 2, np.minimum(after + (letter(query, depth + 1) != char), two + 1), 2)
            going = ~over & (np.minimum(np.minimum(one, two), three) <= 1)
            low, high, query, differs = low[going], high[going], query[going], differs[going]
            before, same, after = (np.minimum(x[going], 2).astype(np.int8) for x in (one, two, three))
            depth += 1


def group_words(words: DataFrame, shortest: int) -> DataFrame:
    """Each word once for each group in which it may have near words: (size, first, last, rest, word, n).

    A group holds words of ``size`` or ``size + 1`` characters that agree outside the places ``first``
    to ``last``; ``rest`` is a hash of what they share.
    """
    size, first, last = F.col("size"), F.col("first"), F.col("last")
    ends = F.greatest(size - last - 1, F.lit(0))
    rest = F.xxhash64(F.substring("word", F.lit(1), first), F.when(ends > 0, F.substring("word", -ends, ends)).otherwise(""))
    length = F.char_length("word")
    todo = words.select("word", "n", F.explode(F.filter(F.array(length, length - 1), lambda s: s >= shortest)).alias("size"))
    done, parts = None, 2
    todo = todo.withColumn("part", F.explode(F.array(F.lit(0), F.lit(1))))
    while True:
        edge = lambda k: F.floor(k * (size + 1) / parts).cast("int")
        placed = todo.withColumn("first", edge(F.col("part"))).withColumn("last", edge(F.col("part") + 1) - 1).where("first <= last")
        placed = materialize(placed.withColumn("rest", rest), "word_groups")
        keys = ["size", "first", "last", "rest"]
        # Of these there are fewer than rows divided by the size of a group.
        large = placed.where("first < last").groupBy(*keys).count().where(F.col("count") > GROUP_WORDS)
        large = materialize(large.select(*keys), "large_groups")
        if large.isEmpty():
            return placed if done is None else done.unionByName(placed)
        fit = placed.join(large, keys, "left_anti")
        done = fit if done is None else done.unionByName(fit)
        halves = F.explode(F.array(F.col("part") * 2, F.col("part") * 2 + 1))
        todo = placed.join(large, keys, "left_semi").select("word", "n", "size", halves.alias("part"))
        parts *= 2


def new_groups(table: pa.Table) -> np.ndarray:
    """Which rows belong to another group than the row before."""
    changes = np.zeros(table.num_rows, bool)
    for key in ("size", "first", "rest"):
        values = table[key].to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return changes


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """Words that have near ones, with their number and the most frequent: (word, n_near, form, form_n)."""

    def best(table: pa.Table) -> pa.RecordBatch:
        names, n = table["word"].to_pylist(), table["n"].to_numpy()
        size, last = table["size"].to_numpy(), table["last"].to_numpy()
        found = list(search(names, np.cumsum(new_groups(table))))
        query, near, differs = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        lengths = np.fromiter(map(len, names), np.int64, len(names))
        # A pair can lie in several groups. It counts in that of its shorter word and first difference.
        own = (np.minimum(lengths[query], lengths[near]) == size[query]) & (differs <= last[query])
        query, near = query[own], near[own]
        order = np.lexsort((near, -n[near], query))
        query, near = query[order], near[order]
        heads = np.flatnonzero(np.diff(query, prepend=-1))
        return pa.RecordBatch.from_pydict({
            "word": pa.array([names[i] for i in query[heads]], pa.string()),
            "n_near": pa.array(np.diff(np.append(heads, len(query))), pa.int64()),
            "form": pa.array([names[i] for i in near[heads]], pa.string()),
            "form_n": pa.array(n[near[heads]], pa.int64()),
        })

    def work(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BLOCK_WORDS:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            edges = np.flatnonzero(new_groups(table))
            if len(edges):
                yield best(table.slice(0, edges[-1]))
                held = table.slice(edges[-1]).to_batches()
        if held:
            yield best(pa.Table.from_batches(held))

    grouped = group_words(words, shortest).select("size", "first", "last", "rest", "word", "n")
    grouped = grouped.repartition("size", "first", "rest").sortWithinPartitions("size", "first", "rest", "word")
    found = grouped.mapInArrow(work, "word string, n_near long, form string, form_n long")
    ranked = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), ranked.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """Where each chain of forms ends: (word, root). ``forms`` has (word, form), without cycles.

    Every step doubles the length of chain that is followed.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(documents: DataFrame, shortest: int = 5, least: int = 3, times: float = 2.0) -> DataFrame:
    """All words of the texts with their near words and the spelling they vary: (word, n, n_near, form, form_n, root).

    Two words are near if one inserted, deleted or replaced character separates them. ``form`` is
    the most frequent near word, the first in the alphabet among equals, if it occurs ``times`` as
    often or more; ``root`` is where following the forms ends, the word itself if it has none.
    See :func:`count_words` for which words count. Only ``text`` is read.
    """
    words = materialize(count_words(documents, shortest, least), "words")
    near = materialize(near_words(words, shortest), "near_words")
    linked = words.join(near, "word", "left").withColumn("_near", F.coalesce("n_near", F.lit(0).cast("long")))
    frequent = F.col("form_n") >= times * F.col("n")
    linked = materialize(
        linked.select("word", "n", F.col("_near").alias("n_near"), *(F.when(frequent, F.col(c)).alias(c) for c in ("form", "form_n"))), "forms"
    )
    roots = follow_forms(linked.where("form is not null"))
    return linked.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
