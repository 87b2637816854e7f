"""Stored bills after value notices, applied once and again."""

from __future__ import annotations

import pytest

from parceltax.plans.notices import APPLY_VALUE_NOTICES_SQL, UPDATED_BILLS_SQL, apply_notices, apply_value_notices
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stored_bills_follow_the_notices(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(apply_value_notices(spark, path), duck(path), APPLY_VALUE_NOTICES_SQL)
    assert_same(spark.table("propertytax.estimated_tax_bills"), duck(path), UPDATED_BILLS_SQL)
    # as after a run that stopped while it replaced the current bills
    spark.sql("DROP TABLE propertytax.estimated_tax_bills")
    assert_same(apply_notices(spark, path), duck(path), APPLY_VALUE_NOTICES_SQL)
    assert_same(spark.table("propertytax.estimated_tax_bills"), duck(path), UPDATED_BILLS_SQL)
