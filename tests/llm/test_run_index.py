from __future__ import annotations

from collections import Counter

import pytest

from paytrail.llm import run_index


def expected_by_bytes(rows, window):
    """Brute force: count every string of ``window`` bytes."""
    data = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(b[i:i + window] for _, b in data for i in range(len(b) - window + 1))
    out = {}
    for d, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - window + 1):
            if seen[b[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[d] = (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))
    return out


@pytest.mark.parametrize("window, crowd", [(400, 1000), (60, 1000), (60, 2), (5, 1000)])
def test_removed_bytes_match_brute_force(spark, odd_docs, window, crowd):
    cleaned = run_index.remove_repeated_bytes(odd_docs, window, crowd=crowd)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cleaned.collect()}
    expected = expected_by_bytes([(r.doc_id, r.text) for r in odd_docs.collect()], window)
    assert got == expected
    assert sum(v[1] for v in got.values()) > 0


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "z" * 20), (4, "abcdefgh" * 60), (4, "abcdefgh" * 60)], "doc_id long, text string")
    assert run_index.remove_repeated_bytes(docs.where("false")).count() == 0
    got = sorted((r.doc_id or -1, r.n_removed) for r in run_index.remove_repeated_bytes(docs).collect())
    assert got == [(-1, 0), (4, 480), (4, 480)]
