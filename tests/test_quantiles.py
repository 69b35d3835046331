"""Exact quantiles against a brute-force count, for any number of parallel value ranges."""

from __future__ import annotations

import math
import random

import pytest

from paytrail.operators.quantiles import cumulative_counts, discrete_cuts, interpolated_quantiles


def _values():
    rng = random.Random(7)
    hot = [5.0] * 300  # one value holding a third of the rows
    spread = [round(rng.uniform(-50, 50), 2) for _ in range(560)]
    repeats = [1.5, 1.5, 1.5, -0.0, 0.0, 1e9, -1e9]
    return hot + spread + repeats + [None] * 40


def _brute_cuts(values, g):
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    cuts = []
    for j in range(1, g + 1):
        target = j * n
        # smallest value whose cumulative count reaches j*n/g
        for i, v in enumerate(xs, start=1):
            if i * g >= target:
                cuts.append(v)
                break
    return sorted(set(cuts))


def _brute_quantile(values, p):
    xs = sorted(v for v in values if v is not None)
    h = 1 + (len(xs) - 1) * p
    lo, hi = xs[math.floor(h) - 1], xs[math.ceil(h) - 1]
    return lo + (h - math.floor(h)) * (hi - lo)


@pytest.mark.parametrize("n_buckets", [1, 3, 64, 500])
def test_cumulative_counts_match_brute_force(spark, n_buckets):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.x: (r.cnt, r.cum_prev, r.cum, r.n) for r in cumulative_counts(df, "x", n_buckets=n_buckets).collect()}
    xs = sorted(v for v in values if v is not None)
    distinct = sorted(set(xs))
    assert sorted(got) == distinct
    below = 0
    for v in distinct:
        cnt = xs.count(v)
        assert got[v] == (cnt, below, below + cnt, len(xs))
        below += cnt


def test_deciles_and_quartiles_match_brute_force(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    cuts = [r.cut for r in discrete_cuts(df, "x", 10).orderBy("cut_index").collect()]
    assert cuts == _brute_cuts(values, 10)
    q = interpolated_quantiles(df, "x", [0.25, 0.5, 0.75]).first()
    for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
        assert math.isclose(q[name], _brute_quantile(values, p), rel_tol=1e-12, abs_tol=1e-12)


def test_grouped_cuts_keep_groups_apart(spark):
    rows = [("a", float(i)) for i in range(1, 21)] + [("b", 7.0)] * 9 + [("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {}
    for r in discrete_cuts(df, "x", 4, groups=["g"]).collect():
        got.setdefault(r.g, []).append((r.cut_index, r.cut))
    assert sorted(got["a"]) == [(1, 5.0), (2, 10.0), (3, 15.0), (4, 20.0)]
    assert sorted(got["b"]) == [(1, 7.0)]
    assert "c" not in got
