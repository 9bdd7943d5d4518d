"""Conversation repair against trying all edits. All chat turns are made up."""

import hashlib
import random
import re
from itertools import product

from chanmart.llm import conversation_repair
from chanmart.llm.conversation_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit int, stands string"


def all_repairs(turns):
    """Every result of up to one inserted turn before, between and after edited turns: (cost, audit, turns)."""
    seen, choices = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        bad = not end or (role, text) in seen
        seen.add((role, text))
        extra = 0 if end in list(".!?") else 5
        inserted = [(0, "", [])] + [(5, "I", [(r, "")]) for r in ("user", "assistant")]
        edits = [(2, "D", [])]
        if not bad:
            edits += [(extra, "K", [(role, text)])] + [(1 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        choices += [inserted, edits]
    choices.append([(0, "", []), (5, "I", [("user", "")]), (5, "I", [("assistant", "")])])
    for picked in product(*choices):
        result = [turn for _, _, part in picked for turn in part]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in result)):
            yield sum(p[0] for p in picked), "".join(p[1] for p in picked), result


def test_repairs_agree_with_trying_all_edits(spark):
    pick = random.Random(5)
    talks = {i: [(pick.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), pick.choice(["Yes.", "No!", "Why", " ", "So?\n"])) for _ in range(pick.randint(0, 4))] for i in range(60)}
    rows = [(i, n, role, text, 1, "clash") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = {row.conv_id: row for row in repair_report(turns, ids).collect()}
    assert len(found) == len(talks)
    texts = {}
    for row in repaired_turns(turns).orderBy("conv_id", "position").collect():
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    for i, talk in talks.items():
        cost, audit, result = min(all_repairs(talk), key=lambda r: r[:2])
        assert (found[i].cost, found[i].audit) == (cost, audit), talk
        assert texts.get(i, []) == result
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()


def test_faults_and_odd_rows(spark):
    rows = [(1, 3, "user", "Hi."), (1, 7, "assistant", "Hello"), (1, 7, "assistant", "Hello"), (1, 9, None, None), (2, None, "user", "Hm."), (None, 1, "user", "A."), (None, 2, "assistant", "B.")]
    turns = spark.createDataFrame([(*row, 0, "") for row in rows], SCHEMA)
    found = {r.conv_id: tuple(r)[1:8] for r in repair_report(turns).collect()}
    assert found[1] == (4, 1, 1, 1, 2, 8, "DDDD")
    assert found[2] == (0, 0, 0, 0, 0, 2, "D")
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0


def test_long_conversations_come_in_stretches(monkeypatch):
    """Cutting a conversation into short stretches changes neither its cost nor its edits."""
    pick = random.Random(2)
    for _ in range(200):
        talk = [(n, pick.choice(["system", "user", "assistant", "user", "assistant", "tool"]), pick.choice(["Yes.", "No", ""]) + str(n) * pick.randint(0, 1) + ".") for n in range(pick.randint(0, 20))]
        results = []
        for stretch in (32, 3):
            monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
            repair = conversation_repair.Repair()
            results.append((list(repair.edits(iter(talk))), repair.cost, repair.truncated))
        assert results[0] == results[1]
