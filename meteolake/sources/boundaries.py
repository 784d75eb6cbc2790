"""Province map features: GeoJSON geometry text into nested coordinate arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.dimensions import code_to_int

POLYGONS_TYPE = "array<array<array<array<double>>>>"
_POLYGON_TYPE = "array<array<array<double>>>"


def read_boundaries(boundaries: DataFrame) -> DataFrame:
    """One row per feature: integer codes, name, and ``polygons`` as polygon, ring, vertex, [x, y].

    A Polygon becomes a list of one polygon; a MultiPolygon keeps its polygons in
    order.  Ring order and winding are kept; each polygon's first ring is its outer ring.
    """
    geo = F.from_json(F.col("geometry"), "struct<type:string,coordinates:string>")
    parsed = boundaries.withColumn("_g", geo)
    coords = F.col("_g.coordinates")
    polygons = (
        F.when(F.col("_g.type") == "Polygon", F.array(F.from_json(coords, _POLYGON_TYPE)))
        .when(F.col("_g.type") == "MultiPolygon", F.from_json(coords, POLYGONS_TYPE))
    )
    return parsed.select(
        code_to_int(F.col("province_code")).alias("province_code"), "name",
        code_to_int(F.col("community_code")).alias("community_code"), polygons.alias("polygons"),
    )
