"""Source extracts, refresh, publishing and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parceltax.operators.billing import BILL_COLUMNS
from parceltax.plans.estimate import bills, run_date
from parceltax.session import scratch_dir
from parceltax.sources import tables
from parceltax.sources.catalog import publish, publish_report, row_counts
from parceltax.sources.tables import read_table
from parceltax.sources.text import export_csv, load_csv

# Schema of the exported bills, as a header-row reader needs it.
BILL_SCHEMA = (
    "BoroughBlockLot string, ComponentPropertyBoroughBlockLots string, CondoNumber string, "
    "AssemblyDistrict bigint, CouncilDistrict bigint, CommunityDistrict bigint, "
    "Latitude double, Longitude double, YearBuilt bigint, Address string, OwnerName string, "
    "TaxClass bigint, IsCondoProperty boolean, CurrentMarketTotalValue bigint, "
    "CurrentTaxableValue bigint, CurrentExemptionValue bigint, SumOfAppliedAbatements double, "
    "TaxBill double, EffectiveTaxRate double"
)


def extract_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen lot columns of every lot row."""
    return tables.extract_lots(read_table(spark, data_dir, "lots"))


def extract_abatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every abatement row of tax year 2025."""
    return tables.extract_abatements(read_table(spark, data_dir, "abatements"))


def extract_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final 2026 snapshot, eight columns."""
    return tables.extract_assessments(read_table(spark, data_dir, "assessments"))


def extract_limit(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The final 2026 snapshot capped at ``n`` rows, in no order."""
    return tables.extract_assessments(read_table(spark, data_dir, "assessments"), limit=n)


def snapshot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshots on offer in listing order."""
    return tables.snapshots(read_table(spark, data_dir, "assessments"))


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four source tables."""
    names = ["assessments", "lots", "abatements", "districts"]
    return row_counts({n: read_table(spark, data_dir, n) for n in names})


def publish_table(spark: SparkSession, data_dir: str, namespace: str = "propertytax",
                  table: str = "lots") -> DataFrame:
    """Publish the lot table with a 56-day expiry; report what was stored."""
    publish(read_table(spark, data_dir, "lots"), table, namespace, ttl_days=56)
    return publish_report(spark, namespace, table)


def refresh_sources(spark: SparkSession, data_dir: str, namespace: str = "propertytax",
                    year: int = tables.BILLING_YEAR, period: int = tables.BILLING_PERIOD,
                    tax_year: int = tables.ABATEMENT_TAX_YEAR, ttl_days: int = 56) -> DataFrame:
    """Load the four landed extracts with explicit schemas, keep the needed
    snapshot and columns, replace each stored table with an expiry, and
    return the stored row counts.

    Each table is replaced whole (overwrite), so a rerun after a stop leaves
    the same four tables and never doubles rows.
    """
    extracts = {
        "lots": tables.extract_lots(read_table(spark, data_dir, "lots")),
        "abatements": tables.extract_abatements(read_table(spark, data_dir, "abatements"), tax_year),
        "assessments": tables.extract_assessments(
            read_table(spark, data_dir, "assessments"), year, period),
        "districts": read_table(spark, data_dir, "districts"),
    }
    for name, df in extracts.items():
        publish(df, name, namespace, ttl_days)
    return row_counts({n: spark.table(f"`{namespace}`.`{n}`") for n in extracts})


def export_bills(bills_df: DataFrame, folder: str, prefix: str = "EstimatedTaxBills") -> str:
    """Write the bills as comma-separated text under ``folder`` in a
    sub-folder named with the run date, ``EstimatedTaxBillsYYYYMMDD``."""
    path = f"{folder.rstrip('/')}/{prefix}{run_date()}"
    return export_csv(bills_df.select(*BILL_COLUMNS), path)


def tax_bill_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export the bills and return the written text read back with the
    19-column schema.  Without ``folder`` a new folder under the session's
    checkpoint area is used."""
    folder = folder or scratch_dir(spark, "exports")
    path = export_bills(bills(spark, data_dir), folder)
    return load_csv(spark, path, BILL_SCHEMA)


def load_landed_csv(spark: SparkSession, path: str, name: str, namespace: str = "propertytax",
                    table: str | None = None, multi_line: bool = True) -> DataFrame:
    """Load a landed extract of source table ``name`` from comma-separated
    text with its explicit schema, replace the stored table, and return the
    stored rows.  Without line breaks inside fields, turn ``multi_line`` off:
    several tasks then read one large file."""
    table = table or name
    publish(load_csv(spark, path, tables.SCHEMAS[name], multi_line), table, namespace)
    return spark.table(f"`{namespace}`.`{table}`")


# ------------------------------------------------------------------ oracle SQL

EXTRACT_LOTS_SQL = """
SELECT bbl, latitude, longitude, borough, council, cd, zipcode, address, ownername, yearbuilt,
  unitsres, assesstot, exempttot, condono FROM lots
"""

EXTRACT_ABATEMENTS_SQL = "SELECT parid, taxyr, period, abtcode, appliedabt FROM abatements WHERE taxyr = 2025"

EXTRACT_ASSESSMENTS_SQL = """
SELECT parid, condo_number, curtaxclass, curmkttot, curtxbtot, curtxbextot, bldg_class, owner
FROM assessments WHERE year = 2026 AND period = 3
"""

SNAPSHOT_PERIODS_SQL = """
SELECT year, period, CAST(row_number() OVER (ORDER BY year, period DESC) AS INTEGER) AS snapshot_order
FROM (SELECT DISTINCT year, period FROM assessments)
"""

ROW_COUNT_AUDIT_SQL = """
SELECT 'assessments' AS table_name, count(*) AS row_count FROM assessments
UNION ALL SELECT 'lots', count(*) FROM lots
UNION ALL SELECT 'abatements', count(*) FROM abatements
UNION ALL SELECT 'districts', count(*) FROM districts
"""

SOURCE_REFRESH_SQL = """
SELECT 'lots' AS table_name, count(*) AS row_count FROM lots
UNION ALL SELECT 'abatements', count(*) FROM abatements WHERE taxyr = 2025
UNION ALL SELECT 'assessments', count(*) FROM assessments WHERE year = 2026 AND period = 3
UNION ALL SELECT 'districts', count(*) FROM districts
"""

PUBLISH_TABLE_SQL = """
SELECT 'propertytax' AS namespace, 'lots' AS table_name, count(*) AS row_count,
  56 AS expires_in_days FROM lots
"""
