"""Publishing tables: namespace, replace, expiry; and row-count audits.

A published table is written with ``mode("overwrite")`` to the session
catalog, so publishing twice leaves the rows once.  The write time and an
expiry time are recorded as table properties (``written_at``, ``expires_at``,
ISO-8601 UTC); removing expired tables is the catalog's housekeeping, not this
code's.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TTL_DAYS = 56


def _quoted(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace when missing; leave it alone when present."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    """Where a published table's files live: a folder named after the table
    in the namespace's location."""
    described = spark.sql(f"DESCRIBE NAMESPACE `{namespace}`").collect()
    props = {r[0].strip().lower(): r[1] for r in described}
    return f"{props['location'].rstrip('/')}/{table}"


def publish(df: DataFrame, table: str, namespace: str,
            ttl_days: int = DEFAULT_TTL_DAYS) -> dict[str, str]:
    """Store ``df`` as ``namespace.table``, replacing any earlier version, and
    stamp its expiry ``ttl_days`` after the write.  Returns the recorded times.

    The table is written at its fixed place in the namespace's location.
    A session whose catalog does not know the table yet (a fresh in-memory
    catalog, say) still replaces the files an earlier session published there.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = _quoted(namespace, table)
    location = table_location(spark, namespace, table)
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    written_at = datetime.now(timezone.utc).replace(microsecond=0)
    expires_at = written_at + timedelta(days=ttl_days)
    props = {"written_at": written_at.isoformat(), "expires_at": expires_at.isoformat()}
    assignments = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({assignments})")
    return props


def table_expiry(spark: SparkSession, namespace: str, table: str) -> dict[str, datetime]:
    """The recorded write and expiry times of a published table."""
    props = {
        r["key"]: r["value"]
        for r in spark.sql(f"SHOW TBLPROPERTIES {_quoted(namespace, table)}").collect()
    }
    return {k: datetime.fromisoformat(props[k]) for k in ("written_at", "expires_at")}


def publish_report(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """One row describing a published table: its row count (read back from
    storage) and the whole days between its write and its expiry."""
    times = table_expiry(spark, namespace, table)
    days = (times["expires_at"] - times["written_at"]).days
    stored = spark.table(_quoted(namespace, table))
    return stored.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(namespace).alias("namespace"),
        F.lit(table).alias("table_name"),
        "row_count",
        F.lit(days).cast("int").alias("expires_in_days"),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each named table, counted by Spark."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
