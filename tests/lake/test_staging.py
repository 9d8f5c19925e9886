from __future__ import annotations

import pytest
from lakehaul.errors import IncompleteStaging, SchemaMismatch
from lakehaul.lake.staging import Staging
from tests.support import to_multiset


def test_rejects_batch_with_mismatched_schema(spark, lake):
    with lake.staging("numbers") as staging, pytest.raises(SchemaMismatch):
        staging.add(spark.range(1))
        staging.add(spark.range(1).selectExpr("INT(id) AS id"))


def test_reopen_requires_completed_extract_and_preserves_its_files(spark, lake):
    staging = lake.staging("numbers")
    staging.add(spark.range(3))
    with pytest.raises(IncompleteStaging):
        Staging.reopen(spark, staging.folder)
    staging.keep()
    with Staging.reopen(spark, staging.folder) as reopened:
        assert reopened.size == staging.size
    assert to_multiset(reopened.read()) == to_multiset(spark.range(3))
