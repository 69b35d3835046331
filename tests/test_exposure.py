from __future__ import annotations

import pytest

from paytrail.plans import  tables


def test_ingestion_writes_its_table(spark, sf_dir, tmp_path):
    table = tables.ingest_companies(spark, sf_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "companies")).count() == table.count() > 0
