"""Fold exposure, probability cuts, missing-aware totals, train-test shift and CSV loading."""

from __future__ import annotations

import pytest

from paytrail.operators.rollup import COMPANY
from paytrail.plans import fold_exposure, tables


def test_held_out_ownership_rows_change_nobody_else(spark):
    """Made-up payments: physician 3 is held out in fold 2, with and without an ownership payment to company 7."""
    def flagged(owned):
        rows = [(1, 1, 7, False), (2, 1, 7, False), (3, 2, 7, owned), (3, 2, 7, False)]
        frame = spark.createDataFrame(rows, f"physician_id long, own_fold int, {COMPANY} long, ownership_indicator boolean")
        return {(r.fold, r.physician_id) for r in fold_exposure.flagged_rows(frame, COMPANY).collect()}

    assert flagged(False) == set()
    assert flagged(True) == {(fold, physician) for fold in (1, 3, 4, 5) for physician in (1, 2)}
