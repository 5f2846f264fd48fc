"""Spelling variants against a comparison of all words. The words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from salestream.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_variants(texts):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    forms = {w: v[0] if v and counts[v[0]] >= 2 * counts[w] else None for w, v in near.items()}

    def root(w):
        while forms[w]:
            w = forms[w]
        return w

    return {w: (counts[w], len(near[w]), forms[w], counts.get(forms[w]), root(w)) for w in counts}


def made_up_texts():
    rng = random.Random(3)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 7))) for _ in range(60)] + ["z" * 400, "z" * 401, "Ünder", "ünder"]
    words = [w for i, w in enumerate(stems) for _ in range(rng.randint(1, 4) ** 3)]
    rng.shuffle(words)
    return [None, "", "ab ab ab ab", "É×÷É1 " * 3] + [" ".join(words[i::7]) for i in range(7)] * 2


@pytest.mark.parametrize("group, block, queries", [(20_000, 50_000, 4096), (4, 10, 3)])
def test_equals_comparing_all_words(spark, monkeypatch, group, block, queries):
    for name, value in (("GROUP_WORDS", group), ("BLOCK_WORDS", block), ("QUERIES", queries)):
        monkeypatch.setattr(spelling, name, value)
    texts = made_up_texts()
    found = spelling.group_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()
    expected = plain_variants(texts)
    assert len(found) == len(expected) > 40
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).collect() == []
