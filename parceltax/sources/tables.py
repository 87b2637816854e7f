"""Explicit schemas of the source extracts and the snapshot extracts.

Ids are 64-bit integers here; they become text only where a result names them
as text.  Reading with an explicit schema avoids inference, which would read a
BBL written as ``1000010001.00000000`` as a double and strip a zip code's
leading zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONG, INT, STR, DBL = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
TS, BOOL = T.TimestampType(), T.BooleanType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    # valuation roll: one row per parcel and snapshot
    "assessments": _schema(
        ("parid", LONG), ("condo_number", LONG), ("curtaxclass", STR),
        ("curmkttot", LONG), ("curtxbtot", LONG), ("curtxbextot", LONG),
        ("bldg_class", STR), ("owner", STR), ("year", INT), ("period", INT),
        ("extracrdt", TS),
    ),
    # land-use lot file
    "lots": _schema(
        ("bbl", LONG), ("latitude", DBL), ("longitude", DBL), ("borough", STR),
        ("council", LONG), ("cd", LONG), ("zipcode", STR), ("address", STR),
        ("ownername", STR), ("yearbuilt", LONG), ("unitsres", LONG),
        ("assesstot", LONG), ("exempttot", LONG), ("condono", LONG),
    ),
    # applied abatements: parcel x tax year x quarter x program
    "abatements": _schema(
        ("parid", LONG), ("taxyr", INT), ("period", STR), ("abtcode", STR),
        ("appliedabt", MONEY),
    ),
    # assembly district boundaries as WKT, longitude first
    "districts": _schema(("assembly_district", LONG), ("the_geom", STR)),
    # typed address searches
    "address_queries": _schema(
        ("query_id", LONG), ("text", STR), ("focus_lat", DBL), ("focus_lon", DBL),
    ),
    # map interaction events
    "map_requests": _schema(
        ("request_id", LONG), ("session_id", STR), ("kind", STR),
        ("event_time", TS), ("received_at", TS), ("bbl", STR), ("query_text", STR),
        ("zoom", DBL), ("touch", BOOL), ("center_lat", DBL), ("center_lon", DBL),
    ),
    # construction jobs by the lot they were filed on
    "building_permits": _schema(
        ("job_id", LONG), ("bbl", LONG), ("job_type", STR), ("filed_at", TS),
        ("completed_at", TS), ("declared_cost", LONG),
    ),
    # the property whose report a map request led to
    "report_opens": _schema(("request_id", LONG), ("opened_bbl", STR), ("opened_at", TS)),
}

# The fourteen lot columns the estimate reads, in extract order.
LOT_COLUMNS = [
    "bbl", "latitude", "longitude", "borough", "council", "cd", "zipcode",
    "address", "ownername", "yearbuilt", "unitsres", "assesstot", "exempttot",
    "condono",
]

# The eight assessment columns the estimate reads, in extract order.
ASSESSMENT_COLUMNS = [
    "parid", "condo_number", "curtaxclass", "curmkttot", "curtxbtot",
    "curtxbextot", "bldg_class", "owner",
]

# The snapshot the estimate bills from, and the abatement quarter it counts.
BILLING_YEAR, BILLING_PERIOD = 2026, 3
ABATEMENT_TAX_YEAR, ABATEMENT_PERIOD = 2025, "2Q"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def extract_lots(lots: DataFrame, limit: int | None = None) -> DataFrame:
    """Keep the fourteen lot columns, every row."""
    out = lots.select(*LOT_COLUMNS)
    return out.limit(limit) if limit is not None else out


def extract_abatements(abatements: DataFrame, tax_year: int = ABATEMENT_TAX_YEAR,
                       limit: int | None = None) -> DataFrame:
    """Keep every abatement row of one tax year, all columns."""
    out = abatements.where(F.col("taxyr") == F.lit(tax_year))
    return out.limit(limit) if limit is not None else out


def extract_assessments(assessments: DataFrame, year: int = BILLING_YEAR,
                        period: int = BILLING_PERIOD, all_columns: bool = False,
                        limit: int | None = None) -> DataFrame:
    """Keep one snapshot (year, period); the eight estimate columns unless
    ``all_columns``.  ``limit`` caps the extract with no order, as the source
    portal's extracts do."""
    out = assessments.where((F.col("year") == F.lit(year)) & (F.col("period") == F.lit(period)))
    if not all_columns:
        out = out.select(*ASSESSMENT_COLUMNS)
    return out.limit(limit) if limit is not None else out


def snapshots(assessments: DataFrame) -> DataFrame:
    """The (year, period) snapshots on offer, numbered in listing order:
    year ascending, then period descending.

    The distinct pairs are few (a handful per year), so ordering them after the
    partial-then-final distinct costs nothing even on a huge roll.
    """
    pairs = assessments.select("year", "period").distinct()
    listing = Window.orderBy(F.col("year").asc_nulls_first(), F.col("period").desc_nulls_last())
    return pairs.withColumn("snapshot_order", F.row_number().over(listing).cast("int"))
