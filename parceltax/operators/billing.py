"""Parcels, abatements, rates and the condominium roll-up.

Money is exact: rates are ``decimal(7,6)``, abatements ``decimal(18,2)``, and
every bill term is summed and rounded as a decimal (half away from zero) before
it becomes a double.  A double sum would depend on row order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parceltax.functions.ids import (
    as_text,
    citywide_condo_number,
    condo_unit_flag,
    property_group_key,
    tax_class,
)
from parceltax.sources.tables import ABATEMENT_PERIOD, ABATEMENT_TAX_YEAR

RATE_TYPE = T.DecimalType(7, 6)

# Tax rate per tax class, as fractions of taxable value (20.31%, 12.27%,
# 12.76%, 10.65%).  Classes without an entry get no rate and no bill.
CURRENT_RATES: dict[int, str] = {1: "0.2031", 2: "0.1227", 3: "0.1276", 4: "0.1065"}


# ---------------------------------------------------------------- rates

def tax_rates(spark: SparkSession, rates: Mapping[int, str | float] | None = None) -> DataFrame:
    """``(TaxClass bigint, TaxRate decimal(7,6))`` from a class -> rate map."""
    rates = CURRENT_RATES if rates is None else rates
    schema = T.StructType([
        T.StructField("TaxClass", T.LongType(), False),
        T.StructField("TaxRate", T.StringType(), False),
    ])
    rows = [(int(k), str(v)) for k, v in sorted(rates.items())]
    return spark.createDataFrame(rows, schema).select(
        "TaxClass", F.col("TaxRate").cast(RATE_TYPE).alias("TaxRate")
    )


def attach_rates(parcels: DataFrame, rates: DataFrame, rate_col: str = "TaxRate") -> DataFrame:
    """Left join of each parcel to the rate of its ``TaxClass``.  The rate
    table has one row per class, so it is broadcast."""
    r = rates.select("TaxClass", F.col("TaxRate").alias(rate_col))
    return parcels.join(F.broadcast(r), "TaxClass", "left")


# ---------------------------------------------------------------- parcels

def normalize_assessments(snapshot: DataFrame) -> DataFrame:
    """Parcel rows: text ids, class digit, unit flag, renamed values.

    ``parid`` and ``condo_number`` stay as integers for the joins; the text
    columns are what results carry.
    """
    return snapshot.select(
        "parid",
        "condo_number",
        as_text("parid").alias("BoroughBlockLot"),
        as_text("condo_number").alias("CondoNumber"),
        tax_class("curtaxclass").alias("TaxClass"),
        F.col("bldg_class").alias("BuildingClass"),
        condo_unit_flag().alias("IsCondoUnit"),
        F.col("curmkttot").alias("CurrentMarketTotalValue"),
        F.col("curtxbtot").alias("CurrentTaxableValue"),
        F.col("curtxbextot").alias("CurrentExemptionValue"),
        property_group_key().alias("PropertyGroupKey"),
    )


def normalize_lots(lots: DataFrame) -> DataFrame:
    """Located lots: text BBL, renamed attributes, a (lon, lat) point and the
    citywide condo number.  Text is not trimmed; coordinates are not checked."""
    bbl = as_text("bbl")
    return lots.select(
        bbl.alias("BoroughBlockLot"),
        F.col("address").alias("Address"),
        F.col("zipcode").alias("ZipCode"),
        F.col("borough").alias("Borough"),
        F.col("ownername").alias("OwnerName"),
        F.col("council").alias("CouncilDistrict"),
        F.col("cd").alias("CommunityDistrict"),
        F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"),
        F.when(
            F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
            F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")),
        ).alias("Point"),
        F.col("yearbuilt").alias("YearBuilt"),
        F.col("unitsres").alias("ResidentialUnits"),
        citywide_condo_number(bbl, "condono").alias("CondoNumber"),
    )


# ---------------------------------------------------------------- abatements

def for_period(abatements: DataFrame, tax_year: int = ABATEMENT_TAX_YEAR,
               period: str = ABATEMENT_PERIOD) -> DataFrame:
    """Abatement rows of one tax year and billing quarter; text compared
    exactly, NULL year or quarter never kept."""
    return abatements.where(
        (F.col("taxyr") == F.lit(tax_year)) & (F.col("period") == F.lit(period))
    )


def abatement_totals(abatements: DataFrame, tax_year: int = ABATEMENT_TAX_YEAR,
                     period: str = ABATEMENT_PERIOD) -> DataFrame:
    """``(parid, SumOfAppliedAbatements decimal(28,2))`` per parcel for the
    quarter.  Partial sums run before the shuffle, so a parcel with a huge
    number of rows costs one partial row per task."""
    return for_period(abatements, tax_year, period).groupBy("parid").agg(
        F.sum("appliedabt").alias("SumOfAppliedAbatements")
    )


def attach_abatements(parcels: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join of each parcel row to its parcel's abatement total."""
    return parcels.join(totals, "parid", "left")


# ---------------------------------------------------------------- roll-up

def bill_term(rate_col: str = "TaxRate") -> Column:
    """One member row's bill: (taxable - exempt) * rate - abatement.

    A NULL taxable value, exemption or rate makes the whole term NULL, so the
    row's abatement is skipped as well; a NULL abatement counts as 0.
    """
    taxable = F.col("CurrentTaxableValue").cast(T.DecimalType(20, 0))
    exempt = F.col("CurrentExemptionValue").cast(T.DecimalType(20, 0))
    abated = F.coalesce(F.col("SumOfAppliedAbatements"), F.lit(0).cast(T.DecimalType(28, 2)))
    return (taxable - exempt) * F.col(rate_col) - abated


def rounded_bill(bill_sum: Column) -> Column:
    """Bill rounded half away from zero to cents, as a double."""
    return F.round(bill_sum, 2).cast("double")


def effective_rate(bill_sum: Column, market_sum: Column) -> Column:
    """Unrounded bill / market value, rounded half away from zero to 8
    places; NULL when the market value is 0 or NULL.

    Both sides are narrowed first so the decimal quotient keeps 20 places
    instead of being cut to 6.
    """
    quotient = bill_sum.cast(T.DecimalType(24, 6)) / market_sum.cast(T.DecimalType(19, 0))
    return F.when(market_sum != 0, F.round(quotient, 8).cast("double"))


def pick_member_value(value: str, alias: str | None = None) -> Column:
    """One member's non-NULL value, chosen repeatably: the value of the
    member that sorts greatest by (is not a unit, BBL, value).  That prefers
    the property's representative lot."""
    v = F.col(value)
    order = F.struct(
        F.coalesce(~F.col("IsCondoUnit"), F.lit(False)).alias("a"),
        F.col("BoroughBlockLot").alias("b"),
        v.alias("v"),
    )
    return F.max(F.when(v.isNotNull(), order))["v"].alias(alias or value)


# Descriptive columns carried from one member onto the property.
PICKED_COLUMNS = [
    "CondoNumber", "AssemblyDistrict", "CouncilDistrict", "CommunityDistrict",
    "Latitude", "Longitude", "YearBuilt", "Address", "OwnerName", "TaxClass",
]


def roll_up(members: DataFrame, scenario_rate_col: str | None = None) -> DataFrame:
    """Collapse member rows into one row per ``PropertyGroupKey``.

    Sums (market, taxable, exempt, abatements, bill terms) are combined
    map-side before the shuffle, so a condominium holding a large share of
    all rows arrives at its reducer as one partial row per task.  The member
    list is the only per-member state, and it is the output itself.
    """
    bill_sum = F.sum(bill_term()).alias("_bill")
    aggs = [
        F.max(F.when(F.col("IsCondoUnit") == F.lit(False), F.col("BoroughBlockLot")))
        .alias("BoroughBlockLot"),
        F.array_join(F.array_sort(F.collect_list("BoroughBlockLot")), "|")
        .alias("ComponentPropertyBoroughBlockLots"),
        *[pick_member_value(c) for c in PICKED_COLUMNS],
        F.bool_or(F.col("condo_number").isNotNull()).alias("IsCondoProperty"),
        F.sum("CurrentMarketTotalValue").alias("CurrentMarketTotalValue"),
        F.sum("CurrentTaxableValue").alias("CurrentTaxableValue"),
        F.sum("CurrentExemptionValue").alias("CurrentExemptionValue"),
        F.sum("SumOfAppliedAbatements").alias("_abated"),
        bill_sum,
    ]
    if scenario_rate_col:
        aggs.append(F.sum(bill_term(scenario_rate_col)).alias("_scenario_bill"))
    rolled = members.groupBy("PropertyGroupKey").agg(*aggs)
    out = rolled.withColumn(
        "SumOfAppliedAbatements", F.col("_abated").cast("double")
    ).withColumn(
        "TaxBill", rounded_bill(F.col("_bill"))
    ).withColumn(
        "EffectiveTaxRate", effective_rate(F.col("_bill"), F.col("CurrentMarketTotalValue"))
    )
    if scenario_rate_col:
        out = out.withColumn("ScenarioTaxBill", rounded_bill(F.col("_scenario_bill"))).withColumn(
            "BillChange",
            (F.round(F.col("_scenario_bill"), 2) - F.round(F.col("_bill"), 2)).cast("double"),
        )
    return out


# Result columns of the tax-bill estimate, in order.
BILL_COLUMNS = [
    "BoroughBlockLot", "ComponentPropertyBoroughBlockLots", "CondoNumber",
    "AssemblyDistrict", "CouncilDistrict", "CommunityDistrict", "Latitude",
    "Longitude", "YearBuilt", "Address", "OwnerName", "TaxClass", "IsCondoProperty",
    "CurrentMarketTotalValue", "CurrentTaxableValue", "CurrentExemptionValue",
    "SumOfAppliedAbatements", "TaxBill", "EffectiveTaxRate",
]


def mappable(properties: DataFrame, require_latitude: bool = False) -> DataFrame:
    """Properties that can be placed on the map: some member has a lot
    longitude.  Latitude is tested only when asked."""
    cond = F.col("Longitude").isNotNull()
    if require_latitude:
        cond = cond & F.col("Latitude").isNotNull()
    return properties.where(cond)
