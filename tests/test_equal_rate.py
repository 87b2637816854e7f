"""The rate at which limited bills keep their total, worked out by hand."""

from __future__ import annotations

import pytest

from parceltax.plans.transition import uniform_rate


@pytest.mark.parametrize("rows,rate", [
    # 80 + 120 from 0.04, where the second bill meets its upper limit, to 0.08: the lowest counts
    ([(100.0, 1000), (100.0, 3000)], 0.04),
    # all bills follow their value: 400 / 4200
    ([(200.0, 2000), (200.0, 2200)], 400 / 4200),
    # the last bill stays at 120, the others follow their value: 180 / 2000
    ([(100.0, 1000), (100.0, 1000), (100.0, 9000)], 0.09),
    ([(50.0, 500)] * 3, 0.1),
    ([], None),
])
def test_uniform_rate(spark, rows, rate):
    found = uniform_rate(spark.createDataFrame(rows, "tax double, value long"), 0.2)
    assert found is None if rate is None else found == pytest.approx(rate, rel=1e-12)
