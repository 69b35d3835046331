"""Phrases against plain counting over small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paytrail.llm import phrases


def plain_collocations(docs, least=10, top=2000):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, found in counts.items():
        scored = []
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * f >= 50 * a and (q[:-1] == p or q[1:] == p) for q, f in often.items()):
                continue
            score, k = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def made_up(spark):
    rng = random.Random(5)
    words = ["New", "york", "the", "a", "city", "Übel", "日本", "of", "x\x00", "don't"]
    rows = [("en", None), (None, ""), (None, " . "), ("en", "a" * 50), ("de", "one two " * 300)]
    for _ in range(400):
        text = ""
        for _ in range(rng.randrange(60)):
            text += rng.choice(["new york city", "in the", *words]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ", ", "\r\n", " "])
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    rows += rows[10:40]
    return rows, spark.createDataFrame([(i % 400, t, g, "r", 1) for i, (g, t) in enumerate(rows)],
                                       "doc_id long, text string, lang string, row string, n int").repartition(5)


def test_collocations_match_plain_counting(made_up):
    rows, docs = made_up
    got = sorted(tuple(r) for r in phrases.collocations(docs).collect())
    assert len(got) > 100 and got == plain_collocations(rows)


def test_top_phrases_only(made_up):
    rows, docs = made_up
    assert sorted(tuple(r) for r in phrases.collocations(docs, top=3).collect()) == plain_collocations(rows, top=3)


def test_shared_fingerprints_are_counted_by_text(made_up, monkeypatch):
    """Made-up collisions: a third of the fingerprints also count 20 occurrences of some other phrase."""
    rows, docs = made_up
    plain = phrases.frequent_runs

    def collided(*args):
        hit = "fingerprint % 3 = 0 and checks > 0"
        return plain(*args).selectExpr("fingerprint", f"if({hit}, n + 20, n) n", f"if({hit}, checks + 777, checks) checks", "row", "size")

    monkeypatch.setattr(phrases, "frequent_runs", collided)
    counted = []
    exactly = phrases.count_exactly
    monkeypatch.setattr(phrases, "count_exactly", lambda *args: counted.append(args) or exactly(*args))
    assert sorted(tuple(r) for r in phrases.collocations(docs).collect()) == plain_collocations(rows) and counted


def test_long_text_and_no_text(spark):
    long = ("alpha beta gamma. " * 160_000) + "delta epsilon " * 20_000
    docs = spark.createDataFrame([(1, long, "en")], "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in phrases.collocations(docs).collect()) == plain_collocations([("en", long)])
    assert phrases.collocations(docs.where("false")).count() == 0


def test_filter_of_many_fingerprints_takes_little_memory(spark):
    many = 400_000
    frequent = spark.range(many).select(F.xxhash64("id").alias("fingerprint"))
    tracemalloc.start()
    try:
        known = phrases.frequent_filter(frequent)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    prints = np.array([r.fingerprint for r in frequent.limit(1000).collect()])
    assert phrases.passes(known, prints).all() and np.count_nonzero(known) > many / 2
    assert peak < 3 * known.nbytes
