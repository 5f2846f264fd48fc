"""The similarity join against a comparison of all pairs."""

import random
import re

from salestream.llm import similar
from salestream.llm.similar import join_similar

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, gram):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + gram]) for i in range(max(1, len(words) - gram + 1))} if words else set()


def all_pairs(texts, gram, percent):
    sets = {k: shingle_set(t, gram) for k, t in texts.items()}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    where, links = {}, dict.fromkeys(sets, 0)
    for k, s in sets.items():
        for x in s:
            where.setdefault(x, []).append(k)
    for a in sorted(sets):
        for b in {b for x in sets[a] for b in where[x] if b > a}:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(k, len(sets[k]), find(k), links[k]) for k in sets}


def test_grown_and_odd_texts(spark):
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ONE", 5: "a b c", 6: "A  b\tc", 7: "É b c d", 8: "é b c d", 9: "x " * 30_000}
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([5, 12, 40, 90, 200]))]
        for _ in range(rng.choice([1, 3, 12])):
            changed = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(changed)
    for i in range(150):  # one passage with ever longer endings
        texts[len(texts)] = " ".join(passage + [rng.choice(vocabulary) for _ in range(i // 10)])
    rows = [(k, t, "extra") for k, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(5)
    for gram, percent in ((4, 85), (5, 80)):
        assert {tuple(r) for r in join_similar(documents, gram, percent).collect()} == all_pairs(texts, gram, percent)


def test_links_are_counted_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SETS", 7)
    words = [f"w{i}" for i in range(80)]
    texts = {i: " ".join([*words[: i // 2], f"x{i // 2}", *words[i // 2 + 1 :]][: 80 - i % 3]) for i in range(100)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in join_similar(documents, 4, 85).collect()} == all_pairs(texts, 4, 85)


def test_stored_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert {tuple(r) for r in join_similar(documents, 4, 85).collect()} == all_pairs(texts, 4, 85)


def test_what_is_shared_by_none_is_not_stored(spark, monkeypatch):
    """Of the index only rows of shared entries are written, and no lists of shingles."""
    texts = {i: " ".join(f"w{i}x{k}" for k in range(100)) for i in range(100)}
    texts[100] = texts[7] + " more"
    stored, original = [], similar.materialize

    def recording(rows, name):
        stored.append(original(rows, name))
        return stored[-1]

    monkeypatch.setattr(similar, "materialize", recording)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in join_similar(documents, 4, 85).collect()} == all_pairs(texts, 4, 85)
    assert max(rows.count() for rows in stored) <= len(texts)
    assert not any("tokens" in rows.columns for rows in stored)


def test_no_documents(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
