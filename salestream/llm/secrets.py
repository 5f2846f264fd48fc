"""Secret scans: plain patterns, and a comparison of two character models.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Random strings
that stand alone are found by two character Markov models, one of random strings and one of
ordinary identifiers: a token whose letters are much likelier under the first is reported.
Both models are counts of character pairs over labelled samples, so a model is a table of at
most a few thousand log-ratios, which becomes part of the scan expression.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestream.llm.tables import pick
from salestream.llm.text import filled

#: Pattern, group whose length counts, and least length. Matches below it are dropped; where
#: the pattern is one run of characters, asking for the length inside it comes to the same.
BASE = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: The same with the least length inside, to pass over texts without any match quickly.
LIKELY = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)",
    "access": r"AKIA[A-Z0-9]{12}",
    "hex": r"[0-9a-f]{32}",
}
TOKEN, TOKEN_LENGTH = r"[A-Za-z0-9+/_=-]{20,}+", 20
SYMBOLS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"


def match_spans(text: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, kind), end exclusive.

    The pieces between matches and the matches themselves take turns in the text, so their
    lengths give every position.
    """
    pieces = F.transform(F.split(text, pattern, -1), lambda p: F.char_length(p))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    wanted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    both = F.zip_with(found, wanted, lambda a, b: F.struct(F.char_length(a).alias("whole"), F.char_length(b).alias("part")))
    steps = F.zip_with(F.slice(pieces, 1, F.size(found)), both, lambda gap, m: F.struct(gap.alias("gap"), m["whole"].alias("whole"), m["part"].alias("part")))
    span = lambda at, m: F.struct((at + m["gap"]).alias("start"), (at + m["gap"] + m["whole"]).alias("end"), F.lit(kind).alias("kind"), m["part"].alias("part"))
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,part:int>>")
    spans = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda acc, m: F.struct((acc["at"] + m["gap"] + m["whole"]).alias("at"), F.concat(acc["spans"], F.array(span(acc["at"], m))).alias("spans")),
        lambda acc: acc["spans"],
    )
    return F.transform(F.filter(spans, lambda s: s["part"] >= least), lambda s: F.struct(s["start"], s["end"], s["kind"]))


NO_SPANS = "array<struct<start:int,end:int,kind:string>>"


def base_spans(text: Column, kind: str) -> Column:
    pattern, group, least = BASE[kind]
    return F.when(text.rlike(LIKELY[kind]), match_spans(text, pattern, group, least, kind)).otherwise(F.array().cast(NO_SPANS))


def train_pairs(samples: DataFrame, token: str = "token", label: str = "random") -> dict[str, float]:
    """Log-ratios of character pairs, from tokens labelled 1 (random) or 0 (ordinary).

    Pairs are counted by Spark; at most one count per pair of the alphabet and label returns.
    Each character's followers are smoothed by one over the alphabet. Other characters and
    null tokens are left out. Without samples every ratio is 0.
    """
    known = samples.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), F.col(token).alias("token"))
    pairs = known.select("label", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.char_length("token") - 1, F.lit(1))), lambda i: F.substr("token", i, F.lit(2)))).alias("pair"))
    counts: dict[tuple[int, str], int] = {
        (r.label, r.pair): r.n for r in pairs.where(F.col("pair").rlike(f"^[{SYMBOLS}]{{2}}$")).groupBy("label", "pair").agg(F.count("*").alias("n")).collect()
    }
    from_first = {(k, a): sum(counts.get((k, a + b), 0) for b in SYMBOLS) for k in (0, 1) for a in SYMBOLS}
    chance = lambda k, a, b: (counts.get((k, a + b), 0) + 1 / len(SYMBOLS)) / (from_first[k, a] + 1)
    return {a + b: log(chance(1, a, b) / chance(0, a, b)) for a in SYMBOLS for b in SYMBOLS}


def random_ratio(token: Column, ratios: dict[str, float]) -> Column:
    """Mean log-likelihood ratio per character pair; above 0 a token looks random."""
    table = F.split(F.lit(",".join(f"{ratios[a + b]:.4f}" for a in SYMBOLS for b in SYMBOLS)), ",").cast("array<double>")
    place = lambda i: F.position(F.substr(token, i, F.lit(1)), F.lit(SYMBOLS)) - 1
    steps = F.sequence(F.lit(1), F.char_length(token) - 1)
    total = F.aggregate(steps, F.lit(0.0), lambda s, i: s + F.coalesce(F.get(table, place(i) * len(SYMBOLS) + place(i + 1)), F.lit(0.0)))
    return total / (F.char_length(token) - 1)


def scan_secrets(df: DataFrame, ratios: dict[str, float], least_ratio: float = 0.7, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (start, end, kind) in code points, end exclusive.

    Kinds are assign, access, hex and random; spans are ordered by start, then in that order.
    ``random`` holds tokens of 20 or more characters whose mean log-ratio reaches
    ``least_ratio`` and that no other span touches. Null and empty texts have no secrets. An
    existing column ``secrets`` is replaced.
    """
    df = df.drop("secrets").withColumn("_scanned", filled(F.col(text)))
    raw = F.col("_scanned")
    df = df.withColumns({f"_{kind}": base_spans(raw, kind) for kind in BASE})
    df = df.withColumn("_base", F.concat(*[F.col(f"_{kind}") for kind in BASE]))
    tokens = F.when(raw.rlike(TOKEN), match_spans(raw, TOKEN, 0, TOKEN_LENGTH, "random"))
    df = df.withColumn("_tokens", F.coalesce(tokens, F.array().cast(NO_SPANS)))
    apart = lambda t: ~F.exists("_base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    looks = lambda t: random_ratio(F.substr(raw, t["start"] + 1, t["end"] - t["start"]), ratios) >= least_ratio
    found = F.concat("_base", F.filter("_tokens", lambda t: apart(t) & looks(t)))
    rank = lambda kind: F.array_position(F.array(*map(F.lit, [*BASE, "random"])), kind)
    ordered = F.sort_array(F.transform(found, lambda s: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    df = df.withColumn("secrets", F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return df.drop("_scanned", "_base", "_tokens", *[f"_{kind}" for kind in BASE])


def label_tokens(documents: DataFrame, key: str = "doc_id", text: str = "text", most: int = 5_000) -> DataFrame:
    """Labelled samples from texts: values of plain secrets (1), and long words of other texts (0).

    Rests on at most ``most`` texts of either kind, chosen by a hash of their key.
    """
    texts = documents.select(F.col(key).alias("key"), filled(F.col(text)).alias("text"))
    marked = texts.withColumn("label", F.col("text").rlike("|".join(LIKELY.values())).cast("int"))
    chosen = [pick(marked.where(F.col("label") == k).select("key", "label"), F.col("key"), most) for k in (0, 1)]
    rows = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "key")
    secret = F.flatten(F.array(*[F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in BASE.values()]))
    tokens = F.when(F.col("label") == 1, F.filter(secret, lambda t: F.char_length(t) >= 16)).otherwise(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9_-]{8,}+"), F.lit(0)))
    return rows.select(F.explode(tokens).alias("token"), F.col("label").alias("random"))
