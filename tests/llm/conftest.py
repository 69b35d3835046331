"""Small made-up documents shared by the operator tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, row string, parts string, anchor string"


def made_up_texts(seed: int = 0, n: int = 60) -> list[str | None]:
    """Random texts with copies, shared passages, repeated lines and odd cases, all made up for the tests."""
    rng = random.Random(seed)
    words = ["ab", "the", "of", "no", "über", "x\x00y", "日本", "end.", "a", "b", "Cc"]
    text = lambda k: " ".join(rng.choice(words) for _ in range(k))
    shared, line = text(90), text(7)
    out: list[str | None] = [None, "", " \t\n", "one", "ab " * 400, ("\n" + line) * 120, shared, shared + " tail"]
    while len(out) < n:
        kind = rng.randrange(6)
        if kind == 0:
            out.append(rng.choice(out))
        elif kind == 1:
            cut = shared.split()[rng.randrange(30):60 + rng.randrange(30)]
            out.append(text(rng.randrange(80)) + " 　 " + "  ".join(cut) + "\n" + text(rng.randrange(80)))
        elif kind == 2:
            base = (rng.choice(out) or "x").split(" ")
            base[rng.randrange(len(base))] = "edit"
            out.append(" ".join(base))
        elif kind == 3:
            out.append(text(40) + ("\n" + line) * rng.randrange(1, 20))
        else:
            out.append(text(rng.randrange(1, 200)))
    return out


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The texts above with extra columns whose names the operators use themselves."""
    rows = [(i * 3, t, None if i % 5 == 0 else f"s{i % 4}", "r", "p", "a") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
