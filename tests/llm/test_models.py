"""Trained operators, by their accuracy on held-out documents and on small made-up tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salestream.llm import likelihood, outliers, queries, rules, toxicity
from salestream.llm.hashing import word_hashes

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (4, "word"), (5, "long " * 40_000)]


def hashes(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


def accuracy(rows, labels, name):
    known = {r.doc_id: r[name] for r in labels.collect()}
    held = [(r.predicted, known[r.doc_id]) for r in rows if r.held_out and known.get(r.doc_id) is not None]
    return sum(a == b for a, b in held) / len(held)


def test_quality_rules_hold_on_unseen_documents(spark, sf001):
    rows = queries.document_quality(spark, sf001).collect()
    assert accuracy(rows, spark.read.parquet(f"{sf001}/labels.parquet"), "quality") > 0.95


def test_toxicity_holds_on_unseen_documents(spark, sf001):
    larger = sf001.replace("sf0.01", "sf0.1")
    rows = queries.document_toxicity(spark, larger).collect()
    assert len(rows) == 10_000 and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, spark.read.parquet(f"{larger}/labels.parquet"), "toxic") > 0.95


def test_classifiers_take_odd_and_empty_tables(spark):
    documents = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("x"))
    for labels in ([], [(4, 1)], [(4, 1), (2, 0), (1, None)]):
        table = spark.createDataFrame(labels, "doc_id long, quality int").withColumn("toxic", F.col("quality"))
        scored = rules.score_quality(documents, rules.train_quality_rules(documents, table)).collect()
        rated = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, table)).collect()
        assert all(len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows) for rows in (scored, rated))


def test_windows_stay_inside_their_text():
    around = likelihood.windows_of(np.array([5, 6, 7, 8]), np.array([0, 3, 3, 4]))
    out = likelihood.OUTSIDE
    assert around.tolist() == [[out, out, 6, 7], [out, 5, 7, out], [5, 6, out, out], [out, out, out, out]]


def test_every_word_is_trained_on_once():
    classes, bounds = np.arange(5_000) % 1_000, np.array([0, 0, 1, 4_990, 5_000])
    passages, offsets = likelihood.passages_of(classes, bounds)
    at = likelihood.targets_of(passages, offsets)
    assert len(offsets) == 6 and passages[at].tolist() == classes.tolist()
    around = np.stack([passages[at + d] for d in likelihood.AROUND], 1)
    assert around.tolist() == likelihood.windows_of(classes, bounds).tolist()


def test_no_word_pair_is_left_out_of_training(spark):
    pairs = [(i, f"a{i} b{i} " * 50) for i in range(20)] * 100
    model = likelihood.train_likelihood(spark.createDataFrame(pairs, "doc_id long, text string"))
    swapped = [(i, f"a{i} b{i}") for i in range(20)] + [(100 + i, f"a{i} b{(i + 7) % 20}") for i in range(20)]
    scored = {r.doc_id: r.log_likelihood for r in likelihood.score_likelihood(spark.createDataFrame(swapped, "doc_id long, text string"), model).collect()}
    assert all(scored[i] > scored[100 + i] + 2 for i in range(20))


@pytest.mark.parametrize("listed", [1_000_000, 500, 0])
def test_rare_and_unknown_words_cost_more_than_common_ones(spark, monkeypatch, listed):
    monkeypatch.setattr(likelihood, "LISTED", listed)
    words = [f"w{i}" for i in range(3_000) for _ in range(1 + 6_000 // (i + 1))]
    random.Random(2).shuffle(words)
    texts = spark.createDataFrame([(i, " ".join(words[i::100])) for i in range(100)], "doc_id long, text string")
    model = likelihood.train_likelihood(texts)
    by_class = {}
    for i in range(800, 3_000):
        by_class.setdefault(int(likelihood.classes_of(hashes(f"w{i}"), *model[:2])[0]), []).append(i)
    several = [v for k, v in by_class.items() if k >= likelihood.OWN_CLASS and 6_000 // (v[0] + 1) > 6_000 // (v[-1] + 1)]
    rows = [(2 * k + j, f"w{v[-j]}") for k, v in enumerate(several) for j in (0, 1)] + [(-1, "w1500 w1500")] * 2
    scored = {r.doc_id: r.log_likelihood for r in likelihood.score_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    for k, v in enumerate(several):
        gap = np.log((1 + 6_000 // (v[0] + 1)) / (1 + 6_000 // (v[-1] + 1)))
        assert scored[2 * k] - scored[2 * k + 1] == pytest.approx(gap)
    unknown = spark.createDataFrame([(1, "never seen before")], "doc_id long, text string")
    assert len(several) > 50 and likelihood.score_likelihood(unknown, model).first().log_likelihood < 3 * -8


def test_likelihood_prefers_the_language_it_learned(spark):
    rng = random.Random(5)
    follow = {f"w{i}": [f"w{(i * 7 + k) % 40}" for k in range(2)] for i in range(40)}

    def chain(n):
        words = ["w1"]
        while len(words) < n:
            words.append(rng.choice(follow[words[-1]]))
        return words

    texts = [(i, " ".join(chain(200))) for i in range(200)]
    mixed = [(1000 + i, " ".join(rng.sample(w := t.split(), len(w)))) for i, t in texts[:20]]
    model = likelihood.train_likelihood(spark.createDataFrame(texts, "doc_id long, text string"), shard_words=5_000)
    scored = {r.doc_id: r for r in likelihood.score_likelihood(spark.createDataFrame(texts[:20] + mixed + ODD, "doc_id long, text string"), model).collect()}
    assert all(scored[i].log_likelihood > scored[1000 + i].log_likelihood + 50 for i in range(6, 20))
    assert scored[3].log_likelihood == 0 and scored[5].n_words == 40_000


def test_outliers_leave_ordinary_documents_alone(spark, sf001):
    rows = queries.outlier_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1 and not r.base_failed]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.3


def test_outliers_on_odd_and_empty_tables(spark):
    documents = spark.createDataFrame([(*r, None, "a", "b") for r in ODD], "doc_id long, text string, lang string, source string, distance string")
    assert not any(r.kept for r in outliers.judge_quality(documents, ["doc_id"], ["lang", "source"]).collect() if r.doc_id != 5)
    assert outliers.judge_quality(documents.limit(0), ["doc_id"], ["lang"]).count() == 0


def test_leftover_rows_are_judged_by_their_whole_language(spark):
    rng = random.Random(4)
    point = lambda middle: [rng.gauss(middle, 1) for _ in range(2)]
    rows = [(i, "en", "big", *point(0)) for i in range(400)] + [(1000 + i, "de", None, *point(9)) for i in range(400)]
    rows += [(1, "en", "rare", 60.0, 60.0), (2, "de", "rare", 60.0, 60.0), (3, "fr", None, 90.0, -90.0), (4, None, "big", 90.0, 90.0)]
    rows += [(5, "en", None, 60.0, -60.0), (6, "en", "rare", 0.2, 0.1), (7, "de", "rare", 9.2, 8.9)]
    table = spark.createDataFrame(rows, "id long, lang string, source string, a double, b double")
    judged = outliers.robust_outliers(table, [F.col("a"), F.col("b")], ["lang", "source"]).where("source = 'rare' or lang is null or lang = 'fr' or source is null and lang = 'en'")
    assert {r.id: r.outlier for r in judged.collect()} == {1: True, 2: True, 3: True, 4: True, 5: True, 6: False, 7: False}
