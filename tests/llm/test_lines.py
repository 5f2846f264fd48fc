"""Line removal against a plain count of all lines. The texts are made up for the tests."""

import random
import re
from collections import defaultdict

import pytest

from salestream.llm import lines


def plain_removal(documents):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc, text in documents:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc)
    result = []
    for doc, text in documents:
        all_lines = (text or "").split("\n")
        kept = [l for l in all_lines if doc is None or len(holders[key(l)]) < 3 or doc == max(holders[key(l)])]
        result.append((doc, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(result, key=str)


@pytest.mark.parametrize("hot, fan, batches", [(100_000, 4, 8), (1, 2, 5), (100_000, 4, 1)])
def test_equals_counting_all_lines(spark, monkeypatch, hot, fan, batches):
    monkeypatch.setattr(lines, "HOT_KEYS", hot)
    monkeypatch.setattr(lines, "FAN", fan)
    rng = random.Random(4)
    stock = [f"This line is number {i} of the É" for i in range(40)] + ["short", "", "nineteen characters", "twenty characters ok"]
    spell = lambda line: rng.choice([line, line.upper().replace("É", "é") if "É" not in line else line, f" \t{line}\r", f"\xa0{line}"])
    documents = [(i, "\n".join(spell(rng.choice(stock[: 5 + i])) for _ in range(rng.randint(1, 12)))) for i in range(60)]
    documents += [(70, None), (71, ""), (72, "\n"), (73, "\n".join([stock[0]] * 3000)), (None, stock[0]), documents[7], (9, stock[1]), (-5, stock[0])]
    table = spark.createDataFrame(documents, "doc_id int, text string").selectExpr("*", "'x' as key", "7 as n_lines", "8 as docs")
    found = lines.drop_repeated_lines(table, batches=batches)
    assert found.columns == ["doc_id", "text", "key", "docs", "n_lines", "n_dropped"]
    rows = found.collect()
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in rows), key=str) == plain_removal(documents)
    assert {(r.key, r.docs) for r in rows} == {("x", 8)} and sum(r.n_dropped for r in rows) > 100


def test_empty_table(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string"), batches=2).collect() == []
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]
