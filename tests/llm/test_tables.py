"""Mixing, sharding, decontamination and web archives against plain versions of each."""

import gzip
import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salestream.llm import decontamination, mixing, queries, sharding, warc


def plain_targets(sizes, most=3.0):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        level = left / max(sum(weight[s] for s in names if s not in full), 1e-9)
        over = {s for s in names if s not in full and level * weight[s] > most * sizes[s] + 1e-9}
        if not over:
            return {s: most * sizes[s] if s in full else level * weight[s] for s in names}
        full |= over


def test_mix_reaches_targets(spark):
    rows = [(f"{s}-{i}", s, 1 + (i * 37) % 90) for s, n in (("a", 3), ("b", 900), ("é", 40), (None, 300), ("", 5), ("z", 2000)) for i in range(n)]
    rows += [("empty", "none", 0), ("a-0", "a", 1)]
    df = spark.createDataFrame(rows, "id string, source string, words int").withColumn("target", F.lit("old"))
    mixed = lambda d: mixing.mix_sources(d, [1, 2, 3], F.col("words"), F.lit(1.0), ["id", "words"]).collect()
    found, again = mixed(df), mixed(df.repartition(7))
    assert Counter((r.id, r.times) for r in found) == Counter((r.id, r.times) for r in again)
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    targets, taken = plain_targets(sizes), Counter()
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source] and 0 <= r.times <= 3
        taken[r.source] += r.times * r.size
    assert all(abs(taken[s] - targets[s]) <= 90 for s in sizes)
    assert mixed(df.limit(0)) == []


def test_heavier_rows_are_taken_more_often(spark):
    rows = spark.range(20_000).withColumns({"source": F.when(F.col("id") < 10_000, "a").otherwise("b"), "q": F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0)})
    mixed = mixing.mix_sources(rows, [1, 4], F.lit(1), F.col("q"), ["id"]).where("source = 'a'").groupBy("q").agg(F.avg("times")).collect()
    share = dict(map(tuple, mixed))
    assert share[4.0] > 2 * share[1.0]


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 5, 17, 1000])
def test_shards_are_even_and_gapless(spark, rows):
    df = spark.range(rows).withColumn("shard", F.lit("old"))
    places = {r.id: (r.shard, r.slot) for r in sharding.shard_rows(df, ["id"], 4).collect()}
    assert places == {r.id: (r.shard, r.slot) for r in sharding.shard_rows(df.repartition(3), ["id"], 4).collect()}
    slots = defaultdict(list)
    for shard, slot in places.values():
        slots[shard].append(slot)
    assert len(places) == rows and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values()), default=0) - min((len(slots[k]) for k in range(4)), default=0) <= 1
    assert rows < 1000 or sum(places[i + 1][0] == places[i][0] for i in range(rows - 1)) < rows / 2


def test_shards_take_repeated_rows(spark):
    df = spark.createDataFrame([(1, None)] * 50 + [(2, "x")], "id int, text string")
    assert {(r.shard, r.slot) for r in sharding.shard_rows(df, ["id"], 3).collect()} == {(i % 3, i // 3) for i in range(51)}


def overlap(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            window = w[k : k + 10]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("broadcast", [True, False])
def test_every_shared_span_is_found(spark, tmp_path, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    w = [f"w{i % 23}x{i % 7}" for i in range(60)]
    items = [(1, " ".join(w[:30])), (2, "Short ITEM é"), (3, None), (4, ""), (5, "one"), (6, "a a a a a a a a a a a a"), (7, " ".join(w[20:40])), (10, "one")]
    texts = [None, "", "one", "...", "short, item; É short-item é", "a " * 9, "a " * 10, "a " * 300, " ".join(w[3:13]), " ".join(w[3:12]),
             " ".join(["q"] * 9 + w[12:47] + ["q"] + w[:9]), "W3x3 " + " ".join(w[4:20]).upper(), " ".join(w[25:36]) + " one " + "q " * 20_000]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_overlap(spark, str(tmp_path)).collect()}
    assert found == {i: overlap(t, items) for i, t in enumerate(texts)}


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 10
    pages = [(3, "http://a/\r\nX: y", long), (1, None, long), (2, "http://b", long), (5, "u", None), (6, "u", ""), (7, "u", "short"), (8, "u", "short")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r.page_id: tuple(r)[1:] for r in queries.page_archive(spark, str(tmp_path)).collect()}
    digest = lambda t: (len((t or "").encode()), hashlib.sha256((t or "").encode()).hexdigest())
    assert rows == {i: (*digest(t), "revisit" if i in (2, 3) else "response", 1 if i in (2, 3) else None) for i, _, t in pages}


def test_filters_reach_the_archive_reader(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"page {i} " * 30) for i in range(5)], "page_id long, url string, html string")
    warc.archive_pages(pages, f"{tmp_path}/w")
    read = warc.read_warc(spark, f"{tmp_path}/w")
    assert [bytes(r.payload).decode() for r in read.where("uri = 'http://h/3'").collect()] == ["page 3 " * 30]
    assert warc.read_warc(spark, f"{tmp_path}/w", payload=False).where("payload is null").count() == 5
    whole = b"".join(p.read_bytes() for p in sorted((tmp_path / "w").glob("part-*")))
    (tmp_path / "all.warc.gz").write_bytes(gzip.compress(whole))
    assert warc.read_warc(spark, f"{tmp_path}/all.warc.gz").where("record_type = 'response'").count() == 5
