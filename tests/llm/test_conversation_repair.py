"""Repairs of small conversations made up for the test, compared with trying every edit."""

import hashlib
import random
import re

import pytest

from marketlab.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
TEXTS = ["Hello.", "Why?", "cut off", "", " \n", None, "Yes!", "Right. "]


def edited(turns):
    """All ways to edit the turns with at most one insertion between two: cost, edits, result."""
    ways = [(0, "", ())]
    seen = set()
    for role, text in turns:
        ways += [(c + 3, e + "I", (*out, (r, ""))) for c, e, out in ways for r in ("user", "assistant")]
        if (role, text) == (None, None):
            break
        bare = text.strip(" \t\n\v\f\r")
        bad = not bare or (role, text) in seen
        seen.add((role, text))
        extra = 3 if not bad and bare[-1] not in ".!?" else 0
        longer = [(c + 4, e + "D", out) for c, e, out in ways]
        if not bad:
            longer += [(c + extra, e + "K", (*out, (role, text))) for c, e, out in ways]
            longer += [(c + extra + 3, e + "R", (*out, (r, text))) for c, e, out in ways for r in ("user", "assistant")]
        ways = longer
    return ways


def cheapest(turns):
    turns = [(" " if r is None else r, " " if t is None else t) for r, t in turns]
    ways = [w for w in edited([*turns, (None, None)]) if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in w[2]))]
    return min(ways, key=lambda w: w[:2])


def test_repairs_are_the_cheapest(spark):
    choose = random.Random(3)
    talks = [[(choose.choice(["user", "assistant", "system", "tool", None]), choose.choice(TEXTS))
              for _ in range(choose.randint(1, 4))] for _ in range(60)]
    rows = [(i, None if k == 0 else k * 10, role, text, "x") for i, talk in enumerate(talks) for k, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in range(61)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_reports(turns, ids).collect()}
    told = {}
    for r in repair.repaired_turns(turns).orderBy("conv_id", "place").collect():
        told.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, talk in enumerate(talks):
        cost, edits, out = cheapest(talk)
        assert (found[i].cost, found[i].audit) == (cost, edits)
        assert tuple(told.get(i, ())) == out
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    assert tuple(found[60])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair.repair_reports(turns.limit(0)).count() == 0


def test_faults_are_counted_once(spark):
    rows = [(1, 2, "user", "Hi.", ""), (1, 2, "user", "Hi.", ""), (1, 3, "user", "", ""), (1, 3, "user", "", ""),
            (1, 7, "assistant", "so", ""), (None, None, "user", "x" * 300_000, ""), (None, None, "assistant", "Ok.", "")]
    found = {r.conv_id: r for r in repair.repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tuple(found[1])[1:8] == (3, 2, 1, 1, 3, 15, "KDDDK")
    assert tuple(found[None])[1:8] == (0, 0, 0, 1, 0, 7, "IKD")


@pytest.mark.parametrize("block", [1, 3])
def test_blocks_change_no_repair(monkeypatch, block):
    choose = random.Random(block)
    for _ in range(60):
        talk = [(None, choose.choice(["user", "assistant", "system"]), choose.choice(TEXTS[:5] + [f"Number {k}."]))
                for k in range(choose.randint(0, 30))]
        results = []
        for size in (repair.BLOCK, block):
            monkeypatch.setattr(repair, "BLOCK", size)
            conversation = repair.Conversation(1)
            turns = [t for row in talk for t in conversation.add(*row)] + conversation.finish()
            results.append((turns, conversation.report("")))
        monkeypatch.undo()
        assert results[0] == results[1]
        assert not conversation.blocks
