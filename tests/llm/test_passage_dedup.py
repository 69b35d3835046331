from __future__ import annotations

import numpy as np
import pytest

from paytrail.llm import anchors, lz_dedup


def expected_by_words(rows, window):
    """Brute force: compare every window with every window of the documents before it."""
    first = {}
    words = {d: (t or "").encode().split() for d, t in rows}
    for d, w in words.items():
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            first[key] = min(first.get(key, d), d)
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone.update(range(i, i + window))
        out[d] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


@pytest.mark.parametrize("window, crowd", [(50, 2000), (12, 2000), (12, 2)])
def test_removed_words_match_brute_force(spark, odd_docs, window, crowd):
    cleaned = lz_dedup.remove_duplicate_spans(odd_docs, window, crowd=crowd)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in cleaned.collect()}
    expected = expected_by_words([(r.doc_id, r.text) for r in odd_docs.collect()], window)
    assert got == expected
    assert sum(v[1] for v in got.values()) > 0


def test_factors_name_an_earlier_copy(spark, odd_docs):
    words = {r.doc_id: (r.text or "").encode().split() for r in odd_docs.collect()}
    texts = anchors.keyed(odd_docs)
    rows = {r.row: r.doc_id for r in texts.select("row", "doc_id").collect()}
    found = lz_dedup.duplicate_factors(texts, 12).collect()
    assert found
    for f in found:
        n = f.windows + 11
        assert f.source_doc_id < rows[f.row]
        assert words[rows[f.row]][f.start:f.start + n] == words[f.source_doc_id][f.source_start:f.source_start + n]


def test_a_factor_runs_over_several_segments(spark):
    # made-up words: document 3 copies 300 words of document 1, then goes on in the middle of document 2
    first, second = ([f"{name}{i * i % 1009}" for i in range(500)] for name in "ab")
    copy = first[100:400] + second[200:450]
    docs = spark.createDataFrame([(i + 1, " ".join(w)) for i, w in enumerate((first, second, copy))], "doc_id long, text string")
    texts = anchors.keyed(docs)
    assert lz_dedup.indexed_matches(texts, 50, lz_dedup.CROWD).count() > 2
    factors = lz_dedup.duplicate_factors(texts).orderBy("start").drop("row").collect()
    assert [tuple(f) for f in factors] == [(0, 251, 1, 100), (300, 201, 2, 200)]


def test_factors_are_followed_back_over_their_border():
    # matches of 4-word windows: words 0-9 and 6-15 overlap, and 7-12 lies inside the second
    columns = [np.array(c) for c in zip((6, 7, 8, 20), (0, 7, 1, 0), (7, 3, 9, 50))]
    factors = zip(*[c.tolist() for c in lz_dedup.parse(*columns, 4)])
    assert list(factors) == [(0, 7, 1, 0), (6, 7, 8, 20)]


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (4, text + " more")], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_removed) for r in lz_dedup.remove_duplicate_spans(docs).collect())
    assert got == [(-1, 60), (4, 0), (4, 0), (4, 0)]
    assert lz_dedup.remove_duplicate_spans(docs.where("false")).count() == 0
