"""N-gram Jaccard join with token-combination prefixes.

Two sets of word shingles that are similar enough can differ in few shingles only. So the
first few of each set, in one global order from rare to frequent, must have some in common.
Rare shingles are indexed one by one. Frequent ones would put long lists into the index; they
are dealt into classes, the prefix is extended by one shingle for each class, and pairs of
shingles of one class are indexed instead. The argument stays exact: if two similar sets had
no rare shingle and at most one of each class in common, they would differ in too many.

Texts with equal sets count as one. Sets that share an index entry are first compared with one
of them alone, their leader. That is repeated with other leaders for sets in different
components, as long as many of them turn out similar. Only sets that this leaves in different components are
compared with each other. A group of thousands of near copies thus costs a few comparisons per
text, and no link between components is lost.

That leaves out links inside components. To count each text's links, all sets of a component are
compared with each other, in blocks that any task can take; only counts leave a block.

Before any two sets are compared for a component, sketches of fixed size tell how much they differ at least.
That settles most pairs that share no more than a passage, without reading their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.components import components
from salestream.llm.hashing import U, mix, shingles, slices, word_hashes
from salestream.llm.tables import materialize, small

#: Shingles are counted in so many buckets. What matters is that all tasks use the same counts.
BUCKETS, BLOCK = 1 << 20, 1 << 12
BROADCAST_ROWS = 500_000
#: Bits of a set's sketch. Longer sketches settle more pairs; the result does not depend on it.
SKETCH = 1024
#: Index entries by which two sets notice that they have met before.
FIRST_ENTRIES = 24
#: Another round of leaders follows one in which at least one comparison in so many found a link.
WORTHWHILE = 5
#: Blocks of a component hold about so many sets, or so many shingles if that makes smaller blocks.
BLOCK_SETS, BLOCK_SHINGLES = 500, 1_000_000


def sets_of(batches: Iterator[pa.RecordBatch], gram: int) -> Iterator[tuple[object, np.ndarray]]:
    """Each document's id and shingle set."""
    for batch in batches:
        for part, data, offsets in slices(batch, "text"):
            words, bounds = word_hashes(data, offsets)
            for i, key in enumerate(part.column(0).to_pylist()):
                yield key, shingles(words[bounds[i] : bounds[i + 1]], gram)


def set_key(tokens: np.ndarray) -> int:
    return int(mix(np.array([mix(tokens).sum(dtype=U) + U(len(tokens))], U)).view(np.int64)[0])


def sketch(tokens: np.ndarray) -> np.ndarray:
    """For each bit whether an odd number of shingles falls on it.

    Sketches of two sets differ in no more bits than the sets differ in shingles.
    """
    bits = np.bincount((mix(tokens + U(1)) % U(SKETCH)).astype(np.int64), minlength=SKETCH) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def count_tokens(gram: int):
    """For each partition, counts of its shingles by bucket, as blocks."""
    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        pending: list[np.ndarray] = []
        for _, tokens in chain(sets_of(batches, gram), [(None, None)]):
            if tokens is not None:
                pending.append((tokens & U(BUCKETS - 1)).astype(np.int64))
            if pending and (tokens is None or len(pending) == 1000):
                counts += np.bincount(np.concatenate(pending), minlength=BUCKETS)
                pending = []
        blocks = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        for block in used:
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": pa.array([blocks[block].tolist()], pa.list_(pa.int64()))})
    return run


def add_blocks(table: pa.Table) -> pa.Table:
    total = table.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, BLOCK).sum(axis=0)
    return pa.table({"block": table.column("block")[:1], "counts": pa.array([total.tolist()], pa.list_(pa.int64()))})


def bucket_counts(documents: DataFrame, gram: int) -> np.ndarray:
    """How many shingles of all documents fall into each bucket: a table of fixed size."""
    parts = documents.mapInArrow(count_tokens(gram), "block int, counts array<long>")
    # Partial sums first, so that no task adds up more blocks than a few hundred partitions have.
    parts = parts.withColumn("part", F.spark_partition_id() % 64)
    summed = parts.groupBy("block", "part").applyInArrow(add_blocks, "block int, counts array<long>")
    total = np.zeros(BUCKETS, np.int64)
    for row in summed.groupBy("block").applyInArrow(add_blocks, "block int, counts array<long>").toLocalIterator():
        total[row.block * BLOCK : (row.block + 1) * BLOCK] = row.counts
    return total


def entries(tokens: np.ndarray, counts: np.ndarray, frequent: float, percent: int) -> np.ndarray:
    """The index entries of a set, so that any similar set has one of them too."""
    n = len(tokens)
    needed = n - -(-percent * n // 100) + 1
    weight = counts[(tokens & U(BUCKETS - 1)).astype(np.int64)]
    ordered = tokens[np.lexsort((tokens, weight))]
    rare = int((weight <= frequent).sum())
    found = [ordered[: min(rare, needed)]]
    if rare < needed:
        common = ordered[rare:]
        # A pair of sets meets in the classes for the size of its smaller set.
        for level in {int(n).bit_length(), int(-(-percent * n // 100)).bit_length()}:
            classes = max(1, (1 << level) // 8)
            own = (mix(common) % U(classes)).astype(np.int64)
            new = np.zeros(len(own), np.int64)
            new[np.unique(own, return_index=True)[1]] = 1
            spare = np.arange(1, len(own) + 1) - np.cumsum(new)
            end = int(np.searchsorted(spare, needed - rare)) + 1
            order = np.argsort(own[:end], kind="stable")
            token, group = common[:end][order], own[:end][order]
            for gap in range(1, end):
                same = group[gap:] == group[:-gap]
                if not same.any():
                    break
                found.append(mix(mix(token[:-gap][same]) + token[gap:][same] + U(level)))
    return np.unique(np.concatenate(found))


def index_sets(gram: int, percent: int, counts: np.ndarray):
    """The index entries of each partition's different sets."""
    frequent = counts.mean() + 6 * counts.mean() ** 0.5 + 6
    def run(batches):
        keys, found, seen = [], [], set()
        def flush():
            lengths = [len(f) for f in found]
            return pa.RecordBatch.from_pydict({"entry": np.concatenate(found).view(np.int64), "node": np.repeat(np.array(keys, np.int64), lengths)})
        for _, tokens in sets_of(batches, gram):
            if len(tokens) > 1 and (key := set_key(tokens)) not in seen:
                seen.add(key)
                keys.append(key)
                found.append(entries(tokens, counts, frequent, percent))
            if len(keys) == 1000:
                yield flush()
                keys, found = [], []
        if keys:
            yield flush()
    return run


def describe_sets(gram: int):
    def run(batches):
        for batch in batches:
            rows = [(key, len(t), set_key(t) if len(t) else None, sketch(t)) for key, t in sets_of([batch], gram)]
            if rows:
                ids, sizes, nodes, sketches = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "node", "sketch"],
                )
    return run


def list_tokens(gram: int):
    def run(batches):
        for batch in batches:
            for key, tokens in sets_of([batch], gram):
                yield pa.RecordBatch.from_arrays([pa.array([set_key(tokens)], pa.int64()), pa.array([tokens.view(np.int64)], pa.list_(pa.int64()))], ["node", "tokens"])
    return run


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """False where sizes and sketches (``<a>_about``, ``<b>_about``) rule out that two sets are similar."""
    size = lambda side: F.col(f"{side}_about.n_shingles")
    word = lambda side, k: F.get(F.col(f"{side}_about.sketch"), F.lit(k))
    bits = sum((F.bit_count(word(a, k).bitwiseXOR(word(b, k))) for k in range(SKETCH // 64)), F.lit(0))
    return (100 + percent) * F.greatest(bits, F.abs(size(a) - size(b))) <= (100 - percent) * (size(a) + size(b))


def about(nodes: DataFrame, name: str) -> DataFrame:
    return nodes.select(F.col("node").alias(name), F.struct("n_shingles", "sketch").alias(f"{name}_about"))


def tokens_of(wanted: DataFrame, documents: DataFrame, nodes: DataFrame, gram: int) -> DataFrame:
    """The shingles of each wanted set, from one text that has it.

    They come dealt out by ``node``, so joins by it leave them where they are.
    """
    holders = materialize(nodes.join(wanted, "node", "left_semi").select("doc_id"), "holders")
    texts = documents.join(small(holders, holders.count(), BROADCAST_ROWS), "doc_id", "left_semi")
    return texts.mapInArrow(list_tokens(gram), "node long, tokens array<long>").dropDuplicates(["node"])


def similar_pairs(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, gram: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that are similar enough, by their whole sets."""
    pairs = pairs.join(about(nodes, "a"), "a").join(about(nodes, "b"), "b").where(may_be_similar("a", "b", percent))
    pairs = materialize(pairs.select("a", "b"), "likely")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    tokens = tokens_of(wanted, documents, nodes, gram)
    side = lambda name: tokens.select(F.col("node").alias(name), F.col("tokens").alias(f"{name}_tokens"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.withColumn("common", F.size(F.array_intersect("a_tokens", "b_tokens")))
    union = F.size("a_tokens") + F.size("b_tokens") - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select("a", "b")


def shared_rows(index: DataFrame) -> DataFrame:
    """The index entries that several sets have, each set being its own ``root`` so far.

    Most entries belong to one set only. They are dropped where the index arrives, after its only shuffle.
    """
    rows = index.repartition("entry").distinct()
    shared = rows.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("entry")
    return materialize(rows.join(shared, "entry", "left_semi").withColumn("root", F.col("node")), "open")


def open_rows(index: DataFrame, roots: DataFrame) -> DataFrame:
    """The index entries whose sets lie in more than one component, with each set's ``root``."""
    rows = index.select("entry", "node").join(roots, "node", "left").select("entry", "node", F.coalesce("root", "node").alias("root"))
    split = rows.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("entry")
    return materialize(rows.join(split, "entry", "left_semi"), "open")


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def leader_pairs(rows: DataFrame, turn: int) -> DataFrame:
    """Each set with the leader of its entry, unless they are in one component already."""
    leader = F.min(F.struct(F.xxhash64("node", F.lit(turn)), F.col("node").alias("a"), F.col("root").alias("lead")))
    leaders = rows.groupBy("entry").agg(leader.alias("x")).select("entry", "x.a", "x.lead")
    return distinct_pairs(rows.join(leaders, "entry").where("root <> lead").select("a", F.col("node").alias("b")))


def open_pairs(rows: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets in different components that share an entry and may be similar.

    In each entry, sets outside its largest component meet all others. Pairs are judged by
    their sketches as they meet, so that only likely ones leave the join. Two sets can meet in
    many entries. Each carries its first few, and a pair that has one of them in common does not
    leave any later entry.
    """
    first = rows.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("entry")), 1, FIRST_ENTRIES).alias("first"))
    known = about(nodes, "node").join(first, "node")
    parts = rows.groupBy("entry", "root").agg(F.count("*").alias("n"))
    largest = parts.groupBy("entry").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    side = lambda name: rows.join(known, "node").select(
        "entry", F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c.removeprefix('node_')}") for c in ("root", "node_about", "first"))
    )
    others = side("a").join(largest, "entry").where("a_root <> largest").drop("largest")
    met = F.array_min(F.array_intersect("a_first", "b_first")) < F.col("entry")
    new = (F.col("a_root") != F.col("b_root")) & may_be_similar("a", "b", percent) & ~F.coalesce(met, F.lit(False))
    return distinct_pairs(others.join(side("b"), "entry").where(new))


def shared_shingles(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles each two sets share, a few thousand different shingles at a time."""
    values, column = np.unique(tokens, return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for first in range(0, len(values), 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sizes), min(4096, len(values) - first)), np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        common += has @ has.T
    return common.astype(np.int64)


def count_in_blocks(percent: int):
    """The links of each set with the sets of the other block, or of its own if both are the same."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("root")
        root, copies, block = (table.column(c).to_numpy() for c in ("root", "copies", "block"))
        same = table.column("low")[0] == table.column("high")[0]
        lists = table.column("tokens").combine_chunks()
        sizes, tokens = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        edges = np.concatenate([[0], np.flatnonzero(root[1:] != root[:-1]) + 1, [len(root)]])
        found = np.zeros(len(root), np.int64)
        for a, b in zip(edges[:-1], edges[1:]):
            common = shared_shingles(tokens[ends[a] : ends[b]], sizes[a:b])
            linked = 100 * common >= percent * (sizes[a:b, None] + sizes[None, a:b] - common)
            linked &= ~np.eye(b - a, dtype=bool) if same else block[a:b, None] != block[None, a:b]
            found[a:b] = linked @ copies[a:b]
        return pa.table({"node": table.column("node"), "links": found})
    return run


def count_links(roots: DataFrame, documents: DataFrame, nodes: DataFrame, gram: int, percent: int) -> DataFrame:
    """(node, links): how many texts with another set are similar to each set of a component."""
    roots = roots.unionByName(roots.select(F.col("root").alias("node"), "root")).distinct()
    members = materialize(roots.join(nodes.select("node", "copies", "n_shingles"), "node"), "linked")
    needed = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES))
    blocks = members.groupBy("root").agg(needed.cast("long").alias("blocks"))
    # Small components share a task's call; each large one has calls of its own.
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(1 + members.count() // BLOCK_SETS))).otherwise(F.col("root"))
    rows = members.join(blocks, "root").join(tokens_of(members.select("node"), documents, nodes, gram), "node")
    rows = rows.withColumns({"pack": pack, "block": F.pmod(F.xxhash64("node"), F.col("blocks"))})
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select("pack", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "blocks", "root", "node", "copies", "block", "tokens")
    counted = rows.groupBy("pack", "blocks", "low", "high").applyInArrow(count_in_blocks(percent), "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def join_similar(documents: DataFrame, gram: int = 5, percent: int = 80, with_links: bool = True) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` has an integer ``doc_id`` and ``text``; other columns are ignored. Returns
    per row doc_id, n_shingles, component_id, the smallest doc_id that links lead to, and, unless
    ``with_links`` is off, n_links, the number of other rows that are similar enough. Words
    are split at ASCII white space and compared without the case of A to Z. A text of fewer
    than ``gram`` words is one shingle; a text without words, or null, is linked with nothing.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = materialize(documents.mapInArrow(describe_sets(gram), "doc_id long, n_shingles long, node long, sketch array<long>"), "sets")
    nodes = sets.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes, "nodes")
    counts = bucket_counts(documents, gram)
    index = shared_rows(documents.mapInArrow(index_sets(gram, percent, counts), "entry long, node long"))
    links = tried = index.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    turn, useful = 0, True
    while useful:
        pairs = materialize(leader_pairs(index, turn).join(tried, ["a", "b"], "left_anti"), "pairs")
        similar = materialize(similar_pairs(pairs, documents, nodes, gram, percent), "similar")
        useful = WORTHWHILE * similar.count() > pairs.count()
        links, tried, turn = links.unionByName(similar), tried.unionByName(pairs), turn + 1
        index = open_rows(index, components(links))
    rest = materialize(open_pairs(index, nodes, percent).join(tried, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(similar_pairs(rest, documents, nodes, gram, percent))

    roots = components(links)
    rows = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    if with_links:
        rows = rows.join(nodes.select("node", "copies"), "node", "left")
        rows = rows.join(count_links(roots, documents, nodes, gram, percent), "node", "left")
        rows = rows.withColumn("n_links", F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0)))
    counts = ["n_links"] if with_links else []
    rows = materialize(rows.select("doc_id", "n_shingles", "root", *counts), "members")
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), *counts)
