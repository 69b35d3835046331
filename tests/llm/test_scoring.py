from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import pytest

from paytrail.llm import lattice, toxicity


def test_lattice_sums_over_all_segmentations():
    pieces = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "ab": -2.5, "b": -3.0, "▁ab": -4.0}
    model = lattice.Lattice(pieces, -9.0)
    text, total = "▁abé", 0.0
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        parts, held = [], text[0]
        for c, cut in zip(text[1:], cuts):
            parts, held = (parts + [held], c) if cut else (parts, held + c)
        weights = [pieces.get(p, -18.0 if p == "é" else None) for p in parts + [held]]
        total += 0 if None in weights else math.exp(sum(weights))
    scores = model.score(["b", "abé", "", "abé"])
    assert math.isclose(scores[1], math.log(total)) and scores[3] == scores[1]
    assert math.isclose(scores[0], -4.0) and math.isclose(scores[2], -1.0)
    assert len(model.score([])) == 0
    uses = dict(zip([*pieces, "spelled"], model.expected(["abé", "b"], [2, 0])))
    assert math.isclose(uses["spelled"], 2) and math.isclose(uses["▁"] + uses["▁a"] + uses["▁ab"], 2)


@pytest.mark.parametrize("head", [1 << 17, 3])
def test_base_scores_match_word_counts(spark, odd_docs, monkeypatch, head):
    monkeypatch.setattr(lattice, "HEAD_WORDS", head)
    docs = {r.doc_id: ("".join(c.lower() if c.isascii() else c for c in r.text or "")).encode().split() + [None] for r in odd_docs.collect()}
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in docs}
    counts = Counter(w for d, words in docs.items() if not held[d] for w in words)
    total = sum(counts.values())
    rows = lattice.score_documents(odd_docs).collect()
    assert len(rows) == len(docs)
    for r in rows:
        words = docs[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0


def test_scoring_no_documents(spark, odd_docs):
    assert lattice.score_documents(odd_docs.where("false")).count() == 0


def test_held_out_toxicity(spark):
    """Made-up documents: mild insults from two lists mark the toxic ones, and a tenth of the words are shared noise."""
    rng = random.Random(3)
    plain = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    rude = ["twerp", "numpty", "muppet", "plonker"]
    docs, labels = [(None, None), (-1, ""), (-2, None)], [(None, 1), (-1, None)]
    for i in range(1500):
        toxic = int(i % 8 == 0)
        words = rng.choices(plain, k=60) + (rng.sample(rude, 2) + ["zonk" + rng.choice("abcdef") + rng.choice("abcdef")] if toxic else [])
        rng.shuffle(words)
        docs.append((i, " ".join(words)))
        labels.append((i, toxic))
    truth = dict(labels)
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == 1503 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id >= 0]
    assert 300 < len(held) < 450
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.98
    assert {r.predicted for r in rows if r.doc_id is None or r.doc_id < 0} == {0}
    assert toxicity.score_toxicity(docs.where("false"), labels.where("false")).count() == 0


def test_toxic_words_of_two_languages(spark):
    """Made-up documents: the mild insults of two languages never meet in one text, and one language is rare."""
    rng = random.Random(8)
    plain = {k: ["".join(rng.choice(letters) for _ in range(6)) for _ in range(300)] for k, letters in (("a", "abcdefgh"), ("b", "ijklmnop"))}
    rude = {"a": ["twerp", "numpty", "plonker"], "b": ["tontolin", "bobalicon", "zoquete"]}
    docs, labels = [], []
    for i in range(3000):
        lang, toxic = "b" if i % 5 == 0 else "a", int(i % 7 == 0)
        docs.append((i, " ".join(rng.choices(plain[lang], k=50) + toxic * rng.sample(rude[lang], 2))))
        labels.append((i, toxic))
    rows = toxicity.score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    for language in (0, 1):
        held = [r for r in rows if r.held_out and (r.doc_id % 5 == 0) == bool(language)]
        assert sum(r.predicted for r in held if r.doc_id % 7 == 0) >= 0.95 * sum(r.doc_id % 7 == 0 for r in held)
        assert sum(r.predicted for r in held if r.doc_id % 7) <= 0.01 * len(held)
