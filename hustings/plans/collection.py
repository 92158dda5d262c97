"""Posts read back from the files that a search collection stored them in."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hustings import schemas
from hustings.operators.parties import Party
from hustings.operators.search import filter_regions
from hustings.sources import collections as C
from hustings.sources import files


def collected_posts(spark: SparkSession, folder: str, parties: list[Party], riding_points: DataFrame,
                    regions: Iterable[str] | None = None) -> DataFrame:
    """Every record of the province and riding files in ``folder``, with its level, region and party.

    Looks for the files of the eight studied provinces and of all ridings of
    ``riding_points``, or only of those named in ``regions``.  A file that several
    regions and parties share gives its records to each of them.
    """
    cells = C.province_cells(spark, C.SENTIMENT_PROVINCES, parties).unionByName(
        C.riding_cells(C.distinct_ridings(riding_points), parties))
    if regions is not None:
        cells = filter_regions(cells, regions)
    found = files.scan_collection_files(spark, folder, cells, broadcast_cells=False)
    return found.select("level", "region", "party", "source_file", *schemas.POST_RECORD_COLUMNS)
