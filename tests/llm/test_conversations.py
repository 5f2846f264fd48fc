"""Conversation repair against all edits that are possible. All turns here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from salestream.llm import conversations
from salestream.llm.conversations import cheapest_edits, repair

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def every_repair(turns):
    """(cost, edits) of all repairs with at most two new turns in each gap."""
    gaps = ["", "I", "II"]
    for edits in product("KRD", repeat=len(turns)):
        kept = [(e, t) for e, t in zip(edits, turns)]
        if any(e != "D" and t[1] in ("blank", "duplicate") for e, t in kept):
            continue
        for new in product(gaps, repeat=len(turns) + 1):
            audit = new[0] + "".join(e + gap for e, gap in zip(edits, new[1:]))
            for roles in ["".join(r) for r in product(*[{"K": None, "D": [""]}.get(e, "ua") or [t[0]] for e, t in zip_edits(audit, turns)])]:
                if re.fullmatch("(s?(ua)+)?", roles):
                    yield sum(COSTS[e] for e in audit) + sum(e != "D" and t[1] == "truncated" for e, t in kept), audit


def zip_edits(audit, turns):
    rest = iter(turns)
    return [(e, None if e == "I" else next(rest)) for e in audit]


def test_cheapest_first_in_alphabet():
    rng = random.Random(5)
    cases = [[(rng.choice("suuaa x"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)] for n in (0, 1, 1, 2, 2, 3, 3, 3) * 12]
    for turns in cases:
        pieces = list(cheapest_edits(turns))
        assert (pieces[-1][1], "".join(p for p, _ in pieces)) == min(every_repair(turns)), turns


def test_settling_changes_nothing(monkeypatch):
    rng = random.Random(6)
    turns = [(rng.choice("suuuaaa"), rng.choice(["", "", "", "blank", "truncated"])) for _ in range(700)]
    whole = {}
    for every in (1, 3, 128, 10_000):
        monkeypatch.setattr(conversations, "SETTLE_EVERY", every)
        pieces = list(cheapest_edits(turns))
        whole["".join(p for p, _ in pieces), pieces[-1][1]] = every
    assert len(whole) == 1


def test_repaired_turns():
    report = {}
    turns = [("system", "Be kind."), ("assistant", "Hello."), ("user", "Hi?"), ("user", "Hi?"), ("assistant", " \t"), ("user", "and")]
    edits = list(repair(turns, report))
    assert "".join(e for e, _, _ in edits) == "KIKKDDR"
    assert [r for e, r, _ in edits if e != "D"] == ["system", "user", "assistant", "user", "assistant"]
    assert report == {"blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 11}


def test_report_takes_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."), (2, None, None, None), (2, None, "user", "é" * 50_000 + "."), (None, 1, "user", "A."), (4, 1, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").selectExpr("*", "1 as place", "'x' as audit", "2 as cost")
    ids = turns.select("conv_id").unionByName(spark.createDataFrame([(9,)], "conv_id int"))
    found = {r.conv_id: r for r in conversations.report_repairs(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (3, 0, 1, 0, 1, 3, "KKD"), 2: (0, 1, 0, 0, 1, 5, "DKI"), None: (0, 0, 0, 0, 0, 2, "KI"), 4: (0, 1, 0, 0, 0, 3, "D"), 9: (0, 0, 0, 0, 0, 0, ""),
    }
    assert found[1].repaired_sha256 == digest("user:Hi.\nassistant:Yes.") and found[9].repaired_sha256 == digest("")
    edits = conversations.repair_conversations(turns).where("conv_id = 1").orderBy("place").collect()
    assert [(r.edit, r.role) for r in edits] == [("K", "user"), ("K", "assistant"), ("D", "assistant")]
    assert conversations.report_repairs(turns.limit(0), ids.limit(0)).collect() == []
