"""One tax year's release: every stored table, the report columns and the map export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.operators.billing import tax_rates
from parceltax.plans.estimate import ESTIMATED_TAX_BILLS_SQL, estimate_tax_bills
from parceltax.plans.ranking import (
    RATE_BANDS_SQL,
    RATE_PERCENTILE_SQL,
    class_breakpoints,
    with_percentile,
    with_rate_band,
)
from parceltax.plans.refresh import export_bills, refresh_sources
from parceltax.sources.catalog import publish, row_counts, table_location


def yearly_release(spark: SparkSession, data_dir: str, year: int = 2025, period: int = 3,
                   tax_year: int = 2024, rates: Mapping[int, str | float] | None = None,
                   namespace: str = "propertytax_release", folder: str | None = None,
                   ttl_days: int = 56) -> DataFrame:
    """Release one roll and return its stored bills with colour band and percentile.

    Stores the four sources, the bills, the class breakpoints and the row counts of these tables
    in ``namespace``, and exports the bills as dated text under ``folder`` (by default beside the
    tables). The estimate runs once, on the stored sources; everything after it reads the stored
    bills. Each table and the day's export is replaced whole, so a run after a stop part way
    leaves no row twice.
    """
    def stored(name: str) -> DataFrame:
        return spark.table(f"`{namespace}`.`{name}`")

    refresh_sources(spark, data_dir, namespace, year, period, tax_year, ttl_days)
    roll = stored("assessments").withColumns({"year": F.lit(year), "period": F.lit(period)})
    publish(
        estimate_tax_bills(roll, stored("lots"), stored("abatements"), stored("districts"),
                           tax_rates(spark, rates), year, period, tax_year),
        "estimated_tax_bills", namespace, ttl_days,
    )
    publish(class_breakpoints(stored("estimated_tax_bills")), "class_rate_breakpoints", namespace, ttl_days)
    names = ["lots", "abatements", "assessments", "districts", "estimated_tax_bills", "class_rate_breakpoints"]
    publish(row_counts({name: stored(name) for name in names}), "row_counts", namespace, ttl_days)
    export_bills(stored("estimated_tax_bills"), folder or table_location(spark, namespace, "exports"))
    ranked = with_percentile(stored("estimated_tax_bills"), stored("class_rate_breakpoints"))
    return with_rate_band(ranked).select(
        "ComponentPropertyBoroughBlockLots", "BoroughBlockLot", "TaxClass",
        "CurrentMarketTotalValue", "TaxBill", "EffectiveTaxRate", "BandColor", "Percentile",
    )


# ------------------------------------------------------------------ oracle SQL

YEARLY_RELEASE_SQL = (
    f"WITH bill AS ({ESTIMATED_TAX_BILLS_SQL}), band AS ({RATE_BANDS_SQL}), place AS ({RATE_PERCENTILE_SQL})"
    """
SELECT ComponentPropertyBoroughBlockLots, bill.BoroughBlockLot, bill.TaxClass,
  bill.CurrentMarketTotalValue, bill.TaxBill, bill.EffectiveTaxRate, band.BandColor, place.Percentile
FROM bill JOIN band USING (ComponentPropertyBoroughBlockLots)
JOIN place USING (ComponentPropertyBoroughBlockLots)
"""
).replace("year = 2026", "year = 2025").replace("taxyr = 2025", "taxyr = 2024")
