"""Robust fit of market values: the conditions that hold at its minimum and nowhere else."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from parceltax.plans.valuations import unusual_valuations

PARCELS_SQL = """
WITH latest AS (
  SELECT * FROM assessments WHERE year = 2026 AND period = 3
  QUALIFY row_number() OVER (PARTITION BY parid ORDER BY extracrdt DESC NULLS LAST, curmkttot DESC NULLS LAST,
    condo_number DESC NULLS LAST, curtaxclass DESC NULLS LAST) = 1),
built AS (SELECT bbl, max(unitsres) AS units, max(yearbuilt) AS built FROM lots GROUP BY bbl)
SELECT parid, curmkttot, left(curtaxclass, 1) AS class, left(CAST(parid AS VARCHAR), 1) AS borough,
  ln(units + 1) AS size, (2026 - built) / 100 AS age
FROM latest JOIN built ON bbl = parid
WHERE curmkttot > 0 AND left(curtaxclass, 1) IN ('1', '2', '3', '4') AND units >= 0 AND built BETWEEN 1 AND 2026
"""


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_values_are_explained_by_the_best_fit(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in ("assessments", "lots"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet'")
    parcels = con.sql(PARCELS_SQL).df()
    found = {row["parid"]: row for row in unusual_valuations(spark, path).collect()}
    assert len(parcels) and set(found) == set(parcels["parid"]) and len(found) == len(parcels)
    for _, rows in parcels.groupby("class"):
        fitted = np.log([found[parid]["ExpectedValue"] for parid in rows["parid"]])
        columns = np.column_stack([*[rows["borough"] == one for one in sorted(set(rows["borough"]))], rows["size"], rows["age"]]).astype(float)
        # the explained values are a linear function of the columns ...
        assert np.allclose(columns @ np.linalg.lstsq(columns, fitted, rcond=None)[0], fitted, atol=1e-8)
        # ... at which the sum of sqrt(1 + 4 r^2), a convex function, has no slope
        r = np.log(rows["curmkttot"].to_numpy(float)) - fitted
        assert np.abs(columns.T @ (4 * r / np.sqrt(1 + 4 * r * r))).max() < 1e-7 * len(rows)
    for row in found.values():
        assert row["ValueRatio"] == pytest.approx(row["curmkttot"] / row["ExpectedValue"])
