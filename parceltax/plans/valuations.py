"""Valuations that a parcel's size, age, borough and tax class don't explain."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.functions.ids import borough_digit
from parceltax.session import stable
from parceltax.sources.tables import BILLING_PERIOD, BILLING_YEAR, read_table

#: Fitting ends when no coefficient moves by more than this, or after this many passes.
SETTLED, PASSES = 1e-11, 100


def described_parcels(assessments: DataFrame, lots: DataFrame, year: int, period: int) -> DataFrame:
    """``parid, curmkttot, class, borough, size, age, y`` of each parcel with a value, units and a year.

    A parcel's row is its latest revision; ``y`` is the logarithm of its value.
    """
    latest = F.max(F.struct("extracrdt", "curmkttot", "condo_number", "curtaxclass")).alias("_row")
    parcels = assessments.where((F.col("year") == year) & (F.col("period") == period)).groupBy("parid").agg(latest).select(
        "parid", "_row.curmkttot", F.substring("_row.curtaxclass", 1, 1).alias("class")
    ).where((F.col("curmkttot") > 0) & F.col("class").isin("1", "2", "3", "4"))
    built = lots.groupBy(F.col("bbl").alias("parid")).agg(F.max("unitsres").alias("_units"), F.max("yearbuilt").alias("_year")).where(
        (F.col("_units") >= 0) & F.col("_year").between(1, year))
    return parcels.join(built, "parid").select(
        "parid", "curmkttot", "class", borough_digit().alias("borough"), F.log1p("_units").alias("size"),
        ((year - F.col("_year")) / 100).alias("age"), F.log("curmkttot").alias("y"))


def expected(parcels: DataFrame, fits: dict[tuple[str, int], tuple[float, float, float]]) -> DataFrame:
    """Add ``explained``. ``fits`` has a constant and two slopes for each class and borough, at most 36."""
    rows = [(*key, *map(float, fit)) for key, fit in fits.items()]
    known = parcels.sparkSession.createDataFrame(rows, "class string, borough int, _constant double, _size double, _age double")
    explained = F.col("_constant") + F.col("_size") * F.col("size") + F.col("_age") * F.col("age")
    return parcels.join(F.broadcast(known), ["class", "borough"]).withColumn("explained", explained)


def robust_fits(parcels: DataFrame) -> dict[tuple[str, int], tuple[float, float, float]]:
    """The fit of each class that minimises the sum of ``sqrt(1 + 4 r²)`` over its parcels' residuals r.

    Newton's method: each pass over the parcels sums the slopes and curvatures of that sum by class and
    borough, and a step that would raise it is halved. The first steps are weighted least squares,
    which lead near the minimum from anywhere.
    """
    columns = [F.lit(1.0), F.col("size"), F.col("age")]
    r = F.col("y") - F.col("explained")
    root = F.sqrt(1 + 4 * r * r)
    keys = sorted((row["class"], row["borough"]) for row in parcels.select("class", "borough").distinct().collect())
    places = {name: [key for key in keys if key[0] == name] for name, _ in keys}
    now = {name: np.zeros(len(boroughs) + 2) for name, boroughs in places.items()}
    steps = {name: np.zeros(len(boroughs) + 2) for name, boroughs in places.items()}
    losses = dict.fromkeys(places, np.inf)

    def fits() -> dict[tuple[str, int], tuple[float, float, float]]:
        return {key: (now[name][k], *now[name][-2:]) for name, boroughs in places.items() for k, key in enumerate(boroughs)}

    open_classes = set(places)
    for turn in range(PASSES):
        if not open_classes:
            break
        curve = 4 / root if turn < 4 else 4 / (root * root * root)
        sums = {
            (row["class"], row["borough"]): row
            for row in expected(parcels.where(F.col("class").isin(*open_classes)), fits()).groupBy("class", "borough").agg(
                F.sum(root).alias("loss"), *[F.sum(4 * r / root * one).alias(f"g{a}") for a, one in enumerate(columns)],
                *[F.sum(curve * columns[a] * columns[b]).alias(f"h{a}{b}") for a in range(3) for b in range(a, 3)],
            ).collect()
        }
        for name in sorted(open_classes):
            loss = sum(sums[key]["loss"] for key in places[name])
            if loss > losses[name] * (1 + 1e-12):
                steps[name] = steps[name] / 2
                now[name] = now[name] - steps[name]
                continue
            losses[name] = loss
            size = len(places[name])
            slope, bend = np.zeros(size + 2), np.zeros((size + 2, size + 2))
            for k, key in enumerate(places[name]):
                at = [k, size, size + 1]
                for a in range(3):
                    slope[at[a]] += sums[key][f"g{a}"]
                    for b in range(3):
                        bend[at[a], at[b]] += sums[key][f"h{min(a, b)}{max(a, b)}"]
            # classes whose parcels are all of one size or age leave a slope open: any choice explains the same
            steps[name] = np.linalg.lstsq(bend, slope, rcond=1e-13)[0]
            now[name] = now[name] + steps[name]
            if turn >= 4 and np.abs(steps[name]).max() < SETTLED:
                open_classes.remove(name)
    return fits()


def unusual_valuations(spark: SparkSession, data_dir: str, year: int = BILLING_YEAR, period: int = BILLING_PERIOD) -> DataFrame:
    """Each parcel's market value beside the value that similar parcels suggest."""
    parcels = stable(described_parcels(*(read_table(spark, data_dir, name) for name in ("assessments", "lots")), year, period))
    return expected(parcels, robust_fits(parcels)).select(
        "parid", "curmkttot", F.exp("explained").alias("ExpectedValue")
    ).withColumn("ValueRatio", F.col("curmkttot") / F.col("ExpectedValue"))
