"""Masked pseudo-likelihood: how well a text's words follow from the words around them.

A small network reads two words on either side of a hidden word and predicts it. Summed log
probabilities of all words, each hidden in turn, score a text. Words are coded as two digits of
32 values, so that predicting one of 1,024 classes takes two small softmaxes: frequent words
have a class each, and the rest share classes by hash. Within a shared class, a word's
probability is its share of the class in the corpus, and words that the corpus lacks have the
share of a word seen once. So every word is predicted, however many different ones there are.

Training is distributed and sees every word of every text once. Passages are dealt to shards,
and the shards to a few rounds. In a round each of its shards trains the current network on all
its words, and the results are averaged. More text means more shards, while a shard and the
network keep their size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestream.llm.hashing import U, mix, slices, word_hashes
from salestream.llm.tables import materialize

DIGIT, WIDTH = 32, 16
CLASSES, OWN_CLASS = DIGIT * DIGIT, 768
OUTSIDE = CLASSES  # stands for the words beyond either end of a text
AROUND = (-2, -1, 1, 2)
REACH = max(AROUND)
#: Where the weights of each place around a word begin.
PLACES = np.arange(len(AROUND)) * (CLASSES + 1)
#: So many words are looked up with the network at hand, and rarer ones in a join.
LISTED = 1_000_000
#: Longer texts are dealt to the shards in passages of so many words.
PASSAGE = 2048
SHAPES = {
    "context": (len(AROUND), CLASSES + 1, WIDTH), "bias": (WIDTH,), "high": (WIDTH, DIGIT), "high_bias": (DIGIT,),
    "given": (DIGIT, WIDTH), "low": (WIDTH, DIGIT), "low_bias": (DIGIT,),
}


def new_network(seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {k: rng.normal(0, 0.1, s).astype(np.float32) if "bias" not in k else np.zeros(s, np.float32) for k, s in SHAPES.items()}


def hidden_states(net: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    found = net["context"].reshape(-1, WIDTH).take((windows + PLACES).ravel(), axis=0).reshape(len(windows), len(AROUND), WIDTH)
    return np.tanh(sum((found[:, k] for k in range(len(AROUND))), net["bias"]))


def log_likelihood(net, windows: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-probability of each target's class: that of its first digit, then of its second."""
    hidden, rows = hidden_states(net, windows), np.arange(len(target))
    high = hidden @ net["high"] + net["high_bias"]
    low = hidden @ net["low"] + (net["given"] @ net["low"] + net["low_bias"])[target // DIGIT]
    digit = lambda x, at: x[rows, at].astype(float) - np.log(np.exp(x).sum(axis=1))
    return digit(high, target // DIGIT) + digit(low, target % DIGIT)


def train(net: dict[str, np.ndarray], windows: np.ndarray, target: np.ndarray, rate: float = 0.1, batch: int = 512) -> dict[str, np.ndarray]:
    """One pass of Adagrad over the windows."""
    net = {k: v.copy() for k, v in net.items()}
    seen = {k: np.full(v.shape, 1e-2, np.float32) for k, v in net.items()}
    digits = np.eye(DIGIT, dtype=np.float32)

    def step(name, gradient):
        seen[name] += gradient * gradient
        net[name] -= rate * gradient / np.sqrt(seen[name])

    def step_context(at, gradient):
        """Add up the gradients of each row, as differences of running sums, and move only those rows."""
        order = np.argsort(at.astype(np.int16), kind="stable")
        at = at[order]
        last = np.flatnonzero(np.append(at[1:] != at[:-1], True))
        total = np.cumsum(gradient.take(order * len(gradient) // len(order), axis=0), axis=0, dtype=float)[last]
        total, at = np.diff(total, axis=0, prepend=0).astype(np.float32), at[last]
        squares, weights = seen["context"].reshape(-1, WIDTH), net["context"].reshape(-1, WIDTH)
        squares[at] += total * total
        weights[at] -= rate * total / np.sqrt(squares[at])

    for i in range(0, len(target), batch):
        w, t = windows[i : i + batch], target[i : i + batch]
        rows, n = np.arange(len(t)), np.float32(len(t))
        hidden = hidden_states(net, w)
        second = hidden + net["given"][t // DIGIT]
        d_high, d_low = np.exp(hidden @ net["high"] + net["high_bias"]), np.exp(second @ net["low"] + net["low_bias"])
        d_high /= d_high.sum(axis=1, keepdims=True) * n
        d_low /= d_low.sum(axis=1, keepdims=True) * n
        d_high[rows, t // DIGIT] -= 1 / n
        d_low[rows, t % DIGIT] -= 1 / n
        d_second = d_low @ net["low"].T
        d_total = (d_high @ net["high"].T + d_second) * (1 - hidden * hidden)
        step("high", hidden.T @ d_high)
        step("high_bias", d_high.sum(axis=0))
        step("low", second.T @ d_low)
        step("low_bias", d_low.sum(axis=0))
        step("given", digits[t // DIGIT].T @ d_second)
        step("bias", d_total.sum(axis=0))
        step_context((w + PLACES).ravel(), d_total)
    return net


def shared_class(words: np.ndarray) -> np.ndarray:
    return (mix(words) % U(CLASSES - OWN_CLASS)).astype(np.int64)


def find(words: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word is in a sorted vocabulary, and whether it is there at all."""
    if not len(vocabulary):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return at, vocabulary[at] == words


def classes_of(words: np.ndarray, vocabulary: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    at, known = find(words, vocabulary)
    classes = OWN_CLASS + shared_class(words)
    classes[known] = ranks[at[known]]
    return classes


def windows_of(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The classes around each word; none from another text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.full((len(classes), len(AROUND)), OUTSIDE, np.int64)
    for k, d in enumerate(AROUND):
        here, there = (slice(-d, None), slice(None, d)) if d < 0 else (slice(None, -d), slice(d, None))
        out[here, k] = np.where(text[here] == text[there], classes[there], OUTSIDE)
    return out


def passages_of(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words in passages, each with the words within reach on both sides, and the passages' offsets."""
    pieces = -(-np.diff(bounds) // PASSAGE)
    text = np.repeat(np.arange(len(pieces)), pieces)
    start = bounds[text] + PASSAGE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    sizes = np.minimum(start + PASSAGE, bounds[text + 1]) - start + 2 * REACH
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(start - REACH - offsets[:-1], sizes)
    inside = (at >= np.repeat(bounds[text], sizes)) & (at < np.repeat(bounds[text + 1], sizes))
    return np.where(inside, classes[np.where(inside, at, 0)], OUTSIDE) if len(at) else at, offsets


def targets_of(passages: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the passages' own words are, without those that only surround them."""
    own = np.ones(len(passages), bool)
    for k in range(REACH):
        own[offsets[:-1] + k] = own[offsets[1:] - 1 - k] = False
    return np.flatnonzero(own)


def count_words(batches):
    for batch in batches:
        for _, data, offsets in slices(batch, "text"):
            found, n = np.unique(word_hashes(data, offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


def add_classes(batches):
    for batch in batches:
        total = np.bincount(shared_class(batch.column(0).to_numpy().view(U)), batch.column(1).to_numpy(), CLASSES - OWN_CLASS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(np.int64))], ["class", "n"])


def count_shares(words: DataFrame, vocabulary: np.ndarray):
    """For words that share classes: the most frequent with their counts, the other repeated ones, and class sizes.

    Each class has room for one more word, which stands for all that the corpus lacks.
    """
    own = words.sparkSession.createDataFrame(pa.table({"word": pa.array(vocabulary.view(np.int64))}))
    rest = materialize(words.join(F.broadcast(own), "word", "left_anti"), "shared")
    sizes = np.ones(CLASSES - OWN_CLASS)
    for row in rest.mapInArrow(add_classes, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        sizes[row["class"]] += row.n
    repeated = rest.where("n > 1")
    listed = repeated.orderBy(F.desc("n"), "word").limit(LISTED).toArrow()
    found, counts = listed.column("word").to_numpy().view(U), listed.column("n").to_numpy()
    order = np.argsort(found)
    return found[order], counts[order], sizes, repeated if len(counts) == LISTED else None


def train_likelihood(documents: DataFrame, shard_words: int = 500_000, rounds: int = 3):
    """Vocabulary, ranks, network and the shares of rarer words, from every word of the corpus.

    Reruns on the same files agree up to the order in which sums are taken.
    """
    texts = documents.select("text")
    words = materialize(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    top = words.orderBy(F.desc("n"), "word").limit(OWN_CLASS).toPandas()["word"].to_numpy(np.int64).view(U)
    order = np.argsort(top)
    vocabulary, ranks = top[order], order.astype(np.int64)

    def cut(batches):
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                found, bounds = word_hashes(data, offsets)
                if len(found):
                    passages, ends = passages_of(classes_of(found, vocabulary, ranks), bounds)
                    yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(passages, pa.int16()))], ["classes"])

    total = words.agg(F.sum("n")).first()[0] or 0
    shards = max(1, -(-total // (shard_words * rounds))) * rounds
    dealt = texts.mapInArrow(cut, "classes array<short>").withColumn("pick", F.xxhash64("classes"))
    # Copies of a passage have the same hash; the row's own number spreads them over the shards.
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("pick", F.monotonically_increasing_id()), F.lit(shards)).cast("int"))
    dealt = materialize(dealt, "passages")
    net = new_network()
    for turn in range(rounds):
        shared = documents.sparkSession.sparkContext.broadcast(net)

        def learn(table: pa.Table) -> pa.Table:
            lists = table.sort_by("pick").column("classes").combine_chunks()
            passages, offsets = lists.flatten().to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            at = np.random.default_rng(0).permutation(targets_of(passages, offsets))
            trained = train(shared.value, np.stack([passages[at + d] for d in AROUND], 1), passages[at])
            return pa.table({"name": list(trained), "n": [len(at)] * len(trained), "weights": pa.array([v.ravel() * float(len(at)) for v in trained.values()], pa.list_(pa.float64()))})

        form = "name string, n long, weights array<double>"
        results = dealt.where(F.col("shard") % rounds == turn).repartition(shards // rounds, "shard").groupBy("shard").applyInArrow(learn, form)
        # Sums of sums: no task adds up more than a few dozen networks at a time on its way.
        results = results.withColumn("part", F.spark_partition_id() % 64).groupBy("name", "part").applyInArrow(add_networks, form)
        for row in results.groupBy("name").applyInArrow(add_networks, form).toLocalIterator():
            net = {**net, row.name: (np.array(row.weights) / row.n).reshape(SHAPES[row.name]).astype(np.float32)}
    return vocabulary, ranks, net, count_shares(words, vocabulary)


def add_networks(table: pa.Table) -> pa.Table:
    total, n = 0.0, 0
    for batch in table.to_batches():
        for weights, rows in zip(batch.column("weights"), batch.column("n")):
            total, n = total + weights.values.to_numpy(), n + rows.as_py()
    return pa.table({"name": table.column("name")[:1], "n": [n], "weights": pa.array([total.tolist()], pa.list_(pa.float64()))})


def score_likelihood(documents: DataFrame, model) -> DataFrame:
    """(doc_id, n_words, log_likelihood): the sum over all words of each whole text.

    Null and empty texts have no words and the sum 0. Other columns are ignored.
    """
    vocabulary, ranks, net, (listed, counts, sizes, rarer) = model
    shared, joined = documents.sparkSession.sparkContext.broadcast((vocabulary, ranks, net, listed, np.log(counts), np.log(sizes))), rarer is not None

    def run(batches):
        vocabulary, ranks, net, listed, logs_of, size_logs = shared.value
        for batch in batches:
            for part, data, offsets in slices(batch, "text"):
                found, bounds = word_hashes(data, offsets)
                classes = classes_of(found, vocabulary, ranks)
                around = windows_of(classes, bounds)
                logs = np.zeros(len(found))
                for i in range(0, len(found), 4096):
                    logs[i : i + 4096] = log_likelihood(net, around[i : i + 4096], classes[i : i + 4096])
                rare = np.flatnonzero(classes >= OWN_CLASS)
                at, known = find(found[rare], listed)
                logs[rare] -= size_logs[classes[rare] - OWN_CLASS]
                logs[rare[known]] += logs_of[at[known]]
                total = np.concatenate([[0.0], np.cumsum(logs)])
                left = rare[~known] if joined else rare[:0]
                unlisted = pa.ListArray.from_arrays(pa.array(np.searchsorted(left, bounds), pa.int32()), pa.array(found[left].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(bounds).astype(np.int64)), pa.array(total[bounds[1:]] - total[bounds[:-1]]), unlisted],
                    ["doc_id", "n_words", "log_likelihood", "unlisted"],
                )

    form = "doc_id long, n_words long, log_likelihood double, unlisted array<long>"
    scored = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, form)
    if not joined:
        return scored.drop("unlisted")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    words = scored.select("row", F.explode("unlisted").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    more = words.join(rarer, "word").groupBy("row").agg(F.sum(F.col("times") * F.log("n")).alias("more"))
    whole = F.col("log_likelihood") + F.coalesce("more", F.lit(0.0))
    return scored.join(more, "row", "left").select("doc_id", "n_words", whole.alias("log_likelihood"))
