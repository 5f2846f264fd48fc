"""Toxicity from class-conditional Kneser-Ney models.

One model is counted over toxic texts and one over ordinary texts. A pair of words counts once
for each different word before it, and a word once for each different word before it, so that
copies of a text add nothing. Pairs fall back on words, and words on counts that the classes
share; the weight of both steps is shared too, so a rare expression says nothing for either.
A text's score compares how likely each of its passages is under the two models, per word; a
short insult in a long text still counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestream.llm.hashing import U, mix, slices, word_hashes
from salestream.llm.rules import fit_lasso
from salestream.llm.tables import materialize, pick

#: Taken from every count. High, since a word that a few toxic texts share is mostly chance.
DISCOUNT = 4.0
PASSAGE = 2
FIRST = U(1)


def before(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The word before each word; a fixed mark at the start of a text."""
    previous = np.concatenate([[FIRST], words[:-1]]).astype(U)
    previous[bounds[:-1][bounds[:-1] < bounds[1:]]] = FIRST
    return previous


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes with log-probabilities or shares for (ordinary, toxic) texts."""

    words: np.ndarray
    word_chance: np.ndarray  # chance of a word by class, without context
    other: np.ndarray  # the same for words that are not listed, up to a common factor
    contexts: np.ndarray
    context_rest: np.ndarray  # share of a context's chances left to single words, alike for both
    pairs: np.ndarray
    pair_chance: np.ndarray
    weights: tuple[float, ...] = (0.0, 1.0, 0.0, 0.0)

    def ratios(self, words: np.ndarray, previous: np.ndarray) -> np.ndarray:
        """Log of toxic over ordinary chance, for each word after the one before it."""
        def look(keys, values, wanted, default):
            if not len(keys):
                return np.broadcast_to(default, (len(wanted), 2))
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where((keys[at] == wanted)[:, None], values[at], default)

        single = look(self.words, self.word_chance, words, self.other)
        rest = look(self.contexts, self.context_rest, previous, np.ones(2))
        pair = look(self.pairs, self.pair_chance, mix(previous + mix(words)), np.zeros(2))
        chance = pair + rest * single
        return np.log(chance[:, 1] / chance[:, 0])

    def features(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text: its likeliest toxic passage, its likeliest toxic word, and all words, each per word."""
        out = np.zeros((len(bounds) - 1, 3))
        full = np.flatnonzero(bounds[:-1] < bounds[1:])
        if len(full):
            ratio = self.ratios(words, before(words, bounds))
            starts, sizes = bounds[:-1][full], np.diff(bounds)[full]
            passage = ratio.copy()
            inner = np.ones(len(words), bool)
            inner[starts] = False
            passage[1:] = np.where(inner[1:], (ratio[1:] + ratio[:-1]) / PASSAGE, ratio[1:] / PASSAGE)
            passage[0] = ratio[0] / PASSAGE
            out[full] = np.stack([np.maximum.reduceat(passage, starts), np.maximum.reduceat(ratio, starts), np.add.reduceat(ratio, starts) / sizes], 1)
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + features @ np.array(self.weights[1:]))))


def list_triples(batches):
    """The different runs of three words of each slice, by label."""
    for batch in batches:
        for part, data, offsets in slices(batch, "text"):
            words, bounds = word_hashes(data, offsets)
            if len(words):
                v = before(words, bounds)
                label = np.repeat(part.column(1).to_numpy(), np.diff(bounds))
                _, at = np.unique(mix(mix(before(v, bounds) + mix(v)) + words) * U(2) + label.astype(U), return_index=True)
                columns = [before(v, bounds)[at].view(np.int64), v[at].view(np.int64), words[at].view(np.int64), label[at].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["u", "v", "w", "label"])


def rate(model: ToxicityModel, columns: list[str]):
    """Features of each text, with the batch's other ``columns``."""
    def run(batches):
        for batch in batches:
            for part, data, offsets in slices(batch, "text"):
                found = model.features(*word_hashes(data, offsets))
                kept = [part.column(part.schema.get_field_index(c)) for c in columns]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found.T)], [*columns, "f0", "f1", "f2"])
    return run


def count_models(sample: DataFrame) -> ToxicityModel:
    """Count both models over (text, label) rows. Only counts above the discount reach the driver."""
    triples = sample.select("text", "label").mapInArrow(list_triples, "u long, v long, w long, label int").distinct()
    by_class = [F.sum((F.col("label") == k).cast("double")).alias(f"n{k}") for k in (0, 1)]
    pairs = materialize(triples.groupBy("v", "w").agg(*by_class), "pairs")
    over = lambda k: F.greatest(F.col(f"n{k}") - DISCOUNT, F.lit(0.0))
    follows = lambda k: F.sum((F.col(f"n{k}") > 0).cast("double")).alias(f"n{k}")
    words = materialize(pairs.groupBy("w").agg(follows(0), follows(1)), "words")
    total = words.agg(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in ("n0", "n1", over(0), over(1))]).first()
    size, listed = np.maximum(total[:2], 1.0), np.array(total[2:])
    rest = max(1 - listed.sum() / size.sum(), 1e-3)
    table = words.where(f"greatest(n0, n1) > {DISCOUNT}").toPandas()
    n = table[["n0", "n1"]].to_numpy(float).reshape(-1, 2)
    shared = (n.sum(axis=1, keepdims=True) + 0.5) / size.sum()
    contexts = pairs.groupBy("v").agg(F.sum("n0").alias("t0"), F.sum("n1").alias("t1"), F.sum(over(0)).alias("o0"), F.sum(over(1)).alias("o1")).where("o0 + o1 > 0")
    context = contexts.toPandas()
    totals = np.maximum(context[["t0", "t1"]].to_numpy(float).reshape(-1, 2), 1.0)
    listed = context[["o0", "o1"]].to_numpy(float).reshape(-1, 2)
    left = np.repeat(np.maximum(1 - listed.sum(axis=1, keepdims=True) / totals.sum(axis=1, keepdims=True), 1e-3), 2, axis=1)
    frequent = pairs.where(f"greatest(n0, n1) > {DISCOUNT}").join(contexts, "v").select("v", "w", (over(0) / F.greatest("t0", F.lit(1.0))).alias("p0"), (over(1) / F.greatest("t1", F.lit(1.0))).alias("p1")).toPandas()
    unsigned = lambda column: column.to_numpy(np.int64).view(U)
    def ordered(keys, values):
        order = np.argsort(keys)
        return keys[order], values[order]
    keys = mix(unsigned(frequent["v"]) + mix(unsigned(frequent["w"])))
    return ToxicityModel(
        *ordered(unsigned(table["w"]), np.maximum(n - DISCOUNT, 0) / size + rest * shared), np.full(2, rest * 0.5 / size.sum()),
        *ordered(unsigned(context["v"]), left), *ordered(keys, frequent[["p0", "p1"]].to_numpy(float).reshape(-1, 2)),
    )


def train_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 20_000) -> ToxicityModel:
    """Train on at most ``most`` labelled documents, chosen by a hash of their ``doc_id``.

    Three quarters are counted, the rest turns likelihoods into probabilities. Null labels are
    left out. With one label only, all texts get about that label's probability.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = pick(known, F.col("doc_id"), most)
    rows = materialize(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", F.xxhash64("doc_id", F.lit(1)).alias("part")), "sample")
    model = count_models(rows.where("pmod(part, 4) > 0"))
    rated = rows.where("pmod(part, 4) = 0").select("text", "label").mapInArrow(rate(model, ["label"]), "label int, f0 double, f1 double, f2 double").toPandas()
    x, y = rated[["f0", "f1", "f2"]].to_numpy(float).reshape(-1, 3), rated["label"].to_numpy(float)
    if len(np.unique(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        return ToxicityModel(**{**vars(model), "weights": (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0)})
    middle, width = x.mean(axis=0), x.std(axis=0) + 1e-9
    order = np.lexsort((*x.T, y))
    intercept, w = fit_lasso(((x - middle) / width)[order], y[order], penalty=1e-4, steps=2000)
    w = w / width
    return ToxicityModel(**{**vars(model), "weights": (float(intercept - w @ middle), *map(float, w))})


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): the probability of toxicity of each whole text; null texts are empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in rate(model, ["doc_id"])(batches):
            features = np.stack([batch.column(k).to_numpy() for k in (1, 2, 3)], 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(features))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
