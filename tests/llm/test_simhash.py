from __future__ import annotations

import random

import pytest
import xxhash

from paytrail.llm import simhash


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, radius):
    """Brute force over all pairs: the smallest index reachable from each fingerprint."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_components_match_brute_force(spark, odd_docs):
    rows = sorted((r.doc_id, r.text) for r in odd_docs.collect())
    values = [plain_fingerprint(t) for _, t in rows]
    expected = {d: (f"{v:016x}", rows[k][0]) for (d, _), v, k in zip(rows, values, roots(values, 3))}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert got == expected
    assert simhash.near_duplicates(odd_docs.where("false")).count() == 0


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_some_mask_avoids_any_differing_bits(radius):
    rng = random.Random(radius)
    masks = simhash.covering_masks(radius)
    for _ in range(3000):
        differing = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not m & differing for m in masks)


def test_crowded_buckets_are_split_without_losing_links(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = {centre}
    while len(values) < 150:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values |= {rng.getrandbits(64) for _ in range(50)}
    values = sorted(values, key=simhash.signed)
    frame = spark.createDataFrame([(simhash.signed(v),) for v in values], "fingerprint long")
    found = {r.node: r.root for r in simhash.components(simhash.near_links(frame, 3, bucket=4)).collect()}
    label = roots(values, 3)
    assert {simhash.signed(v): found.get(simhash.signed(v), simhash.signed(v)) for v in values} == {
        simhash.signed(v): simhash.signed(values[k]) for v, k in zip(values, label)}
