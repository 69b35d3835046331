from __future__ import annotations

import re

from paytrail.llm import contamination


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_overlap(docs, items, window):
    out = {}
    for d, text in docs:
        words, hit, found = words_of(text), set(), set()
        for name, item in items:
            item = words_of(item)
            size = min(window, len(item))
            wanted = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if item and tuple(words[i:i + size]) in wanted:
                    hit.update(range(i, i + size))
                    found.add(str(name))
        out[d] = (len(words), len(hit), sorted(found))
    return out


def test_overlap_matches_brute_force(spark, odd_docs, monkeypatch):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    long = next(t for _, t in docs if t and 80 < len(words_of(t)) < 100)
    items = [(1, long.upper()), (22, " ".join(words_of(long)[20:40]) + "!"), (3, "the OF, the"), (4, None), (5, "?!"),
             (6, "never seen in these texts"), (7, long), (8, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = expected_overlap(docs, items, 13)
    for size in (1 << 25, 40):  # one block of benchmark text, then several
        monkeypatch.setattr(contamination, "BENCHMARK_BYTES", size)
        got = {r.doc_id: r for r in contamination.mark_benchmark_overlap(odd_docs, benchmark).collect()}
        assert {d: (r.n_words, r.n_hit, r["items"]) for d, r in got.items()} == expected
    exact = next(d for d, t in docs if t == long)
    assert got[exact].longest_match == len(words_of(long)) and got[exact].longest_start == 0


def test_empty_tables(spark, odd_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in contamination.mark_benchmark_overlap(odd_docs, benchmark).collect()} == {0}
    assert contamination.mark_benchmark_overlap(odd_docs.where("false"), benchmark).count() == 0
    assert contamination.remove_contaminated(odd_docs, benchmark).count() == odd_docs.count()


def test_blocks_store_matches_but_no_texts(spark, odd_docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, f"the of no {i}") for i in range(4)], "item_id long, text string")
    monkeypatch.setattr(contamination, "BENCHMARK_BYTES", 1)
    written = []
    monkeypatch.setattr(contamination, "stored", lambda frame, name, keep=contamination.stored: written.append(keep(frame, name)) or written[-1])
    plan = contamination.mark_benchmark_overlap(odd_docs, benchmark)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInPandas") == 1  # the count of hit words; each block was searched on its own
    assert len(written) == 4 and not any("text" in part.columns for part in written)
    assert written[0].count() == odd_docs.count() and all(part.where("longest_match = 0").count() == 0 for part in written[1:])


def test_repeated_rows_stay_with_several_blocks(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    items = [(i, " ".join(f"w{j}" for j in range(10 * i, 10 * i + 15))) for i in range(4)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(contamination, "BENCHMARK_BYTES", 1)
    got = sorted(tuple(r) for r in contamination.mark_benchmark_overlap(docs, benchmark).fillna(0, "doc_id").collect())
    assert got == [(d, 60, 45, ["0", "1", "2", "3"], 15, 0) for d in (0, 1, 1)] + [(2, 0, 0, [], 0, 0)]
