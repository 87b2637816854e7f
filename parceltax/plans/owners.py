"""Holdings that are spread over several owner names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.operators.networks import networks, star_links
from parceltax.operators.search import strip_text
from parceltax.sources.tables import read_table


def owner_network_lots(lots: DataFrame) -> DataFrame:
    """Each lot's network: the lots that shared owners or addresses tie to it, over any number of links.

    Owners are equal whatever their case and white space; addresses are, within a borough, whatever
    their case and the width of their spaces. Blank texts tie nothing. Every row of a lot counts.
    """
    owner = F.upper(F.regexp_replace("ownername", r"(?U)\s+", ""))
    address = F.upper(F.regexp_replace(strip_text(F.col("address")), r"(?U)\s+", " "))
    rows = lots.where(F.col("bbl").isNotNull()).select(
        "bbl", F.when(owner != "", owner).alias("_owner"), F.when(address != "", F.concat_ws("|", "borough", address)).alias("_address"))
    owners = rows.where(F.col("_owner").isNotNull()).select("bbl", "_owner").distinct()
    addresses = rows.where(F.col("_address").isNotNull()).select("bbl", "_address").distinct()
    tied = networks(star_links(owners, "_owner", "bbl").union(star_links(addresses, "_address", "bbl")))
    members = rows.select("bbl").distinct().join(tied, F.col("bbl") == F.col("node"), "left").select(
        "bbl", F.coalesce("network", "bbl").alias("NetworkId"))
    sizes = members.join(owners, "bbl", "left").groupBy(F.col("NetworkId").alias("_id")).agg(
        F.count_distinct("bbl").alias("NetworkLots"), F.count_distinct("_owner").alias("NetworkOwners"))
    return members.join(sizes, F.col("NetworkId") == F.col("_id")).drop("_id")


def owner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network of every lot in the lot file, with its size."""
    return owner_network_lots(read_table(spark, data_dir, "lots"))
