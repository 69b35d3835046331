"""Conversation repair against trying out all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from paytrail.llm import turn_repair


def plain_repair(rows):
    """Try every way to edit up to five rows: (cost, edits, transcript) of the cheapest."""
    seen, choices = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        gone, seen = not bare or (role, text) in seen, seen | {(role, text)}
        extra = 0 if bare[-1:] in (".", "!", "?") else 3
        choices.append([("D", 4, None)] if gone else
                       [("D", 4, None), ("K", extra, (role, text)), ("R", 3 + extra, ("user", text)), ("R", 3 + extra, ("assistant", text))])
    inserts = [()] + [tuple(("I", 3, (r, "")) for r in x) for n in (1, 2) for x in itertools.product(("user", "assistant"), repeat=n)]
    best = None
    for plan in itertools.product(*choices):
        for put in itertools.product(inserts, repeat=len(rows) + 1) if len(rows) < 3 else few_inserts(len(rows) + 1, inserts):
            steps = [s for group, step in itertools.zip_longest(put, plan) for s in (*group, *([step] if step else []))]
            said = [s[2] for s in steps if s[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in said)):
                found = (sum(s[1] for s in steps), "".join(s[0] for s in steps), "\n".join(f"{r}:{t}" for r, t in said))
                best = min(best, found) if best else found
    return best


def few_inserts(places, inserts):
    """At most two inserts in all: more would cost as much as deleting and never pay for three or four rows."""
    yield ((),) * places
    for i in range(places):
        for x in inserts[1:]:
            yield tuple(x if k == i else () for k in range(places))
    for i, j in itertools.combinations(range(places), 2):
        for x, y in itertools.product(inserts[1:3], repeat=2):
            yield tuple(x if k == i else y if k == j else () for k in range(places))


def test_edits_match_trying_all():
    rng = random.Random(2)
    for _ in range(150):
        rows = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["a.", "b!", "c?", "cut", " ", "x. \n"]))
                for _ in range(rng.randrange(5))]
        seen, faults = set(), ""
        for role, text in rows:
            bare = text.strip(" \t\n\x0b\x0c\r")
            faults += "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-"
            seen.add((role, text))
        initials = "".join(r[0] if r[:1] in ("s", "u", "a") and r else "x" for r, _ in rows)
        cost, audit, _ = plain_repair(rows)
        assert turn_repair.costs_before(initials, faults, turn_repair.AT_END)[0][0] == cost
        assert turn_repair.trace(initials, faults, turn_repair.AT_END, 0, True)[0] == audit


SCHEMA = "conv_id long, turn long, role string, text string, place string, edit int"


def random_turns(seed, conversations, length):
    rng = random.Random(seed)
    return [(c, turn if rng.random() < 0.95 else None, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             rng.choice([None, "", f"line {turn}.", f"line {turn}", "hello!", " \n"]), "p", 1)
            for c in range(conversations) for turn in range(rng.randrange(length)) if rng.random() < 0.9]


def as_text(value):
    return " " if value is None else value


@pytest.mark.parametrize("bits", [16, 1])
def test_reports_match_plain_repairs(spark, monkeypatch, bits):
    """With stretches of two rows, costs and edits have to cross many borders."""
    monkeypatch.setattr(turn_repair, "STRETCH_BITS", bits)
    rows = random_turns(4, 40, 5)
    rows += rows[:10]
    ids = spark.createDataFrame([(c,) for c in range(42)], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.audit_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()}
    assert len(got) == 42
    for conv_id, r in got.items():
        mine = [x for x in rows if x[0] == conv_id]
        mine.sort(key=lambda x: (x[1] is not None, x[1] or 0, as_text(x[2]), hashlib.md5(as_text(x[3]).encode()).hexdigest()))
        said = [(as_text(x[2]), as_text(x[3])) for x in mine]
        if len(said) > 4:
            continue
        cost, audit, text = plain_repair(said)
        turns = {x[1] for x in mine} - {None}
        roles = [x[0][:1] for x in said]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), said
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert r.blank == sum(not t.strip() for _, t in said)


def test_long_conversation_in_stretches_equals_one_search(spark, monkeypatch):
    rows = random_turns(9, 1, 4000) + random_turns(10, 3, 50)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    whole = turn_repair.audit_conversations(turns).collect()
    monkeypatch.setattr(turn_repair, "STRETCH_BITS", 3)
    assert sorted(turn_repair.audit_conversations(turns).collect()) == sorted(whole)


def test_repaired_turns_take_turns(spark):
    turns = spark.createDataFrame(random_turns(7, 30, 12), SCHEMA)
    said = {}
    for r in turn_repair.repair_turns(turns).orderBy("conv_id", "place", "step").collect():
        said[r.conv_id] = said.get(r.conv_id, "") + r.role[0]
    assert said and all(re.fullmatch("s?(ua)+", x) for x in said.values())
    assert turn_repair.repair_turns(turns.where("false")).count() == 0 == turn_repair.audit_conversations(turns.where("false")).count()
