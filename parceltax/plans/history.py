"""Valuations as they stood at an earlier moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parceltax.functions.ids import as_text
from parceltax.sources.tables import BILLING_PERIOD, BILLING_YEAR, extract_assessments, read_table


def value_spans(roll: DataFrame) -> DataFrame:
    """When each parcel's valuations were in force: ``bbl, _span`` with ``since, until, value``.

    A valuation holds from its extraction until the next one; the time before the first has a span
    without a value. Of valuations extracted at one time, the greatest market value counts, then the
    greatest taxable value. Rows without a time are left out.
    """
    revisions = roll.where(F.col("parid").isNotNull() & F.col("extracrdt").isNotNull()).groupBy(
        as_text("parid").alias("bbl"), "extracrdt"
    ).agg(F.max(F.struct("curmkttot", "curtxbtot")).alias("value"))
    by_time = Window.partitionBy("bbl").orderBy("extracrdt")
    timed = revisions.withColumn("until", F.lead("extracrdt").over(by_time)).withColumn("_first", F.lag("extracrdt").over(by_time).isNull())
    own = F.struct(F.col("extracrdt").alias("since"), "until", "value")
    before = F.struct(
        F.lit(None).cast("timestamp").alias("since"), F.col("extracrdt").alias("until"),
        F.lit(None).cast("struct<curmkttot:bigint,curtxbtot:bigint>").alias("value"),
    )
    return timed.select("bbl", F.explode(F.when(F.col("_first"), F.array(before, own)).otherwise(F.array(own))).alias("_span"))


def values_in_force(clicks: DataFrame, roll: DataFrame) -> DataFrame:
    """Each click with the valuation that its parcel had at that moment, and whether it was revised later.

    ``clicks`` has ``request_id, event_time, bbl``. A click meets exactly one span of its parcel, so the
    join adds no rows however often a parcel is clicked.
    """
    at, span = F.col("event_time"), F.col("_span")
    spans = value_spans(roll).withColumnRenamed("bbl", "_parcel")
    held = (F.col("bbl") == F.col("_parcel")) & (span["since"].isNull() | (span["since"] <= at)) & (span["until"].isNull() | (span["until"] > at))
    return clicks.join(spans, held, "left").select(
        "request_id", "event_time", "bbl",
        span["value"]["curmkttot"].alias("MarketValue"), span["value"]["curtxbtot"].alias("TaxableValue"),
        span["since"].alias("ValuedAt"), span["until"].isNotNull().alias("RevisedLater"),
    )


def value_at_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valuation in force at each click on the map, each request once."""
    clicks = read_table(spark, data_dir, "map_requests").where(F.col("kind") == "click")
    roll = extract_assessments(read_table(spark, data_dir, "assessments"), BILLING_YEAR, BILLING_PERIOD, all_columns=True)
    return values_in_force(clicks.dropDuplicates(["request_id"]).select("request_id", "event_time", "bbl"), roll)


# ------------------------------------------------------------------ oracle SQL

VALUE_AT_CLICK_SQL = """
WITH clicks AS (SELECT DISTINCT request_id, event_time, bbl FROM map_requests WHERE kind = 'click'),
roll AS (SELECT CAST(parid AS VARCHAR) AS id, * FROM assessments WHERE year = 2026 AND period = 3 AND extracrdt IS NOT NULL)
SELECT request_id, event_time, bbl, curmkttot AS MarketValue, curtxbtot AS TaxableValue, extracrdt AS ValuedAt,
  EXISTS (SELECT 1 FROM roll later WHERE later.id = bbl AND later.extracrdt > event_time) AS RevisedLater
FROM clicks LEFT JOIN roll ON id = bbl AND extracrdt <= event_time
QUALIFY row_number() OVER (PARTITION BY request_id
  ORDER BY extracrdt DESC NULLS LAST, curmkttot DESC NULLS LAST, curtxbtot DESC NULLS LAST) = 1
"""
