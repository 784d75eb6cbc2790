"""Planar geometry of map areas: ring areas and area-weighted centroids.

Rings are exploded into rows and reduced with ``aggregate`` over vertex indices,
so the arithmetic stays in the JVM; areas are then combined with a grouped sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.common import broadcast_checked


def _ring_sums(ring: Column) -> Column:
    """Shoelace sums of a closed ring: (2A, 6A*cx, 6A*cy) with signed A."""
    idx = F.sequence(F.lit(0), F.size(ring) - 2)
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def step(acc, i):
        x0, y0 = ring[i][0], ring[i][1]
        x1, y1 = ring[i + 1][0], ring[i + 1][1]
        cross = x0 * y1 - x1 * y0
        return F.struct((acc["a"] + cross).alias("a"), (acc["mx"] + (x0 + x1) * cross).alias("mx"),
                        (acc["my"] + (y0 + y1) * cross).alias("my"))

    return F.when(F.size(ring) >= 2, F.aggregate(idx, zero, step)).otherwise(zero)


def area_centroids(bounds: DataFrame, key: str = "province_code") -> DataFrame:
    """Area and area-weighted planar centroid of each feature (lon/lat degrees, no reprojection).

    Each polygon's first ring weighs +|A| and its holes -|A|, whatever their
    winding.  ``cx``/``cy`` are NULL when the total area is 0, as it is for a feature
    without rings.
    """
    polys = bounds.select(key, F.posexplode_outer("polygons").alias("_pi", "_poly"))
    rings = polys.select(key, F.posexplode_outer("_poly").alias("_ri", "_ring"))
    sums = rings.select(key, "_ri", _ring_sums(F.col("_ring")).alias("s"))
    twice = F.col("s.a")
    area = F.abs(twice) / 2
    sign = F.when(F.col("_ri") > 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    cx = F.when(twice != 0, F.col("s.mx") / (F.lit(3.0) * twice))
    cy = F.when(twice != 0, F.col("s.my") / (F.lit(3.0) * twice))
    weighted = sums.select(key, (sign * area).alias("w"), cx.alias("cx"), cy.alias("cy"))
    totals = weighted.groupBy(key).agg(
        F.sum("w").alias("area"),
        F.sum(F.when(F.col("w") != 0, F.col("w") * F.col("cx")).otherwise(F.lit(0.0))).alias("_sx"),
        F.sum(F.when(F.col("w") != 0, F.col("w") * F.col("cy")).otherwise(F.lit(0.0))).alias("_sy"),
    )
    nonzero = F.col("area") != 0
    return totals.select(key, "area", F.when(nonzero, F.col("_sx") / F.col("area")).alias("cx"),
                         F.when(nonzero, F.col("_sy") / F.col("area")).alias("cy"))


def attach_metric(areas: DataFrame, metrics: DataFrame, on: str = "province_code", value: str = "value") -> DataFrame:
    """Keep every area and attach its metric by key (NULL when the area has no metric row)."""
    return areas.join(metrics.select(on, F.col(value).alias("value")), on, "left")


def areas_without_data(areas: DataFrame, metrics: DataFrame, on: str = "province_code", value: str = "value") -> DataFrame:
    """Areas with no metric row or a NULL metric."""
    present = metrics.where(F.col(value).isNotNull()).select(on)
    return areas.join(present, on, "left_anti")


def _ring_holds(ring: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point to the east crosses the closed ring an odd number of times."""

    def crossed(i: Column) -> Column:
        x0, y0, x1, y1 = ring[i][0], ring[i][1], ring[i + 1][0], ring[i + 1][1]
        return ((y0 > y) != (y1 > y)) & (x < (x1 - x0) * (y - y0) / (y1 - y0) + x0)

    edges = F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(F.array().cast("array<int>"))
    return F.size(F.filter(edges, crossed)) % 2 == 1


#: Polygons, once for each square degree that they touch, that a join may broadcast.
BROADCAST_POLYGONS = 2_000


def locate_points(points: DataFrame, areas: DataFrame, x: str, y: str, key: str = "province_code", out: str = "located") -> DataFrame:
    """Add ``out``: the smallest ``key`` of the areas that hold each point, or NULL.

    A point lies in an area if it is inside the first ring of one of its polygons and in none of that
    polygon's other rings. Points and polygons meet by square degree, so a point is only held
    against the polygons around it. Points without a coordinate lie nowhere; all rows are kept.
    """
    shapes = areas.select(F.col(key).alias("_key"), F.explode("polygons").alias("_rings")).where(F.size("_rings") > 0)

    def squares(axis: int) -> Column:
        values = F.transform(F.col("_rings")[0], lambda p: F.floor(p[axis]).cast("int"))
        return F.explode(F.sequence(F.array_min(values), F.array_max(values)))

    shapes = shapes.where(F.size(F.col("_rings")[0]) > 0).withColumn("_column", squares(0)).withColumn("_row", squares(1))
    places = points.select(F.col(x).alias("_x"), F.col(y).alias("_y")).where("_x is not null and _y is not null").distinct()
    places = places.withColumns({"_column": F.floor("_x").cast("int"), "_row": F.floor("_y").cast("int")})
    met = places.join(broadcast_checked(shapes, BROADCAST_POLYGONS), ["_column", "_row"])
    inside = _ring_holds(F.col("_rings")[0], F.col("_x"), F.col("_y"))
    hole = F.exists(F.slice("_rings", 2, F.greatest(F.size("_rings"), F.lit(1))), lambda ring: _ring_holds(ring, F.col("_x"), F.col("_y")))
    found = met.where(inside & ~hole).groupBy("_x", "_y").agg(F.min("_key").alias(out))
    others = [c for c in points.columns if c != out]
    return points.join(found, (F.col(x) == F.col("_x")) & (F.col(y) == F.col("_y")), "left").select(*others, out)
