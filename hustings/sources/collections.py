"""Collection files: how a search's region and party are encoded in a file name.

A search collection stores one file per region and party:

* province searches: ``<province>_<province_label>.csv``
* riding searches: ``politicalTweetsRiding<riding_label><riding>.csv`` (no
  separator between label and riding)
* keyword searches: ``keyword_search_<n>.csv`` (all parties at once)

Every post row carries its ``source_file``.  A *cell* is one expected
(region, party) file; jobs join posts to a cell table on the exact file name,
which is an equi-join against a small table instead of parsing names per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hustings.operators.parties import Party

# The eight provinces the province sentiment job analyses.
SENTIMENT_PROVINCES = (
    "British Columbia", "New Brunswick", "Newfoundland and Labrador", "Nova Scotia",
    "Ontario", "Prince Edward Island", "Quebec", "Saskatchewan",
)

# The ten provinces of the province map.
MAP_PROVINCES = (
    "Alberta", "British Columbia", "Manitoba", "New Brunswick", "Newfoundland and Labrador",
    "Nova Scotia", "Ontario", "Prince Edward Island", "Quebec", "Saskatchewan",
)

RIDING_FILE_PREFIX = "politicalTweetsRiding"

CELL_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("party_ord", T.IntegerType()),
    T.StructField("file_label", T.StringType()),
    T.StructField("file_name", T.StringType()),
])


def province_file(province: str, label: str) -> str:
    return f"{province}_{label}.csv"


def province_cells(spark: SparkSession, provinces: tuple[str, ...] | list[str],
                   parties: list[Party]) -> DataFrame:
    """Cell table for provinces x parties: fixed size, built on the driver."""
    rows = [("province", prov, p.party, p.party_ord, p.province_label,
             province_file(prov, p.province_label))
            for prov in provinces for p in parties]
    return spark.createDataFrame(rows, CELL_SCHEMA)


def riding_cells(ridings: DataFrame, parties: list[Party]) -> DataFrame:
    """Cell table for each riding of ``ridings(riding)`` x parties.

    Each riding row is expanded over the party literals with ``explode``,
    which stays inside the task (no cross join).
    """
    party_array = F.array(*[
        F.struct(F.lit(p.party).alias("party"), F.lit(p.party_ord).alias("party_ord"),
                 F.lit(p.riding_label).alias("file_label"))
        for p in parties])
    return (ridings.select(F.col("riding").alias("region"), F.explode(party_array).alias("p"))
            .select(F.lit("riding").alias("level"), "region", "p.party", "p.party_ord",
                    F.col("p.file_label").alias("file_label"),
                    F.concat(F.lit(RIDING_FILE_PREFIX), F.col("p.file_label"), F.col("region"),
                             F.lit(".csv")).alias("file_name")))


def distinct_ridings(riding_points: DataFrame) -> DataFrame:
    """The distinct non-null riding names of a riding point table."""
    return riding_points.select("riding").where(F.col("riding").isNotNull()).distinct()


def cell_rows(posts: DataFrame, cells: DataFrame, broadcast_cells: bool) -> DataFrame:
    """Posts rows of each cell, joined on the exact file name.

    ``broadcast_cells`` is for cell tables of fixed size (provinces x
    parties).  Riding cells grow with the riding table, so they are left to
    AQE, which broadcasts them only when their measured size is small.
    """
    right = F.broadcast(cells) if broadcast_cells else cells
    return posts.join(right, posts["source_file"] == right["file_name"], "inner")


def decode_region_party(source_file: Column, near: Column, parties: list[Party]) -> Column:
    """``struct<region, party>`` decoded from a file name, for untyped imports.

    ``<region>_<province_label>.csv`` and
    ``politicalTweetsRiding<riding_label><region>.csv`` name their region and
    party, with the label matched case-sensitively and whole; the longest
    label wins when several fit.  Any other name gives ``near`` and no party.
    """
    rules = []
    for p in parties:
        suffix = f"_{p.province_label}.csv"
        rules.append((len(suffix),
                      source_file.endswith(suffix) & (F.length(source_file) > len(suffix)),
                      source_file.substr(F.lit(1), F.length(source_file) - len(suffix)),
                      p.party))
        prefix = f"{RIDING_FILE_PREFIX}{p.riding_label}"
        rules.append((len(prefix), source_file.startswith(prefix) & source_file.endswith(".csv")
                      & (F.length(source_file) > len(prefix) + 4),
                      source_file.substr(F.lit(len(prefix) + 1),
                                         F.length(source_file) - (len(prefix) + 4)),
                      p.party))
    region: Column = near
    party: Column = F.lit(None).cast("string")
    # Apply the shortest rule first so that longer labels override it.
    for _, cond, reg, name in sorted(rules, key=lambda r: r[0]):
        region = F.when(cond, reg).otherwise(region)
        party = F.when(cond, F.lit(name)).otherwise(party)
    return F.struct(region.alias("region"), party.alias("party"))
