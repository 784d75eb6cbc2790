"""Density-based outliers of station-days, without comparing pairs of rows.

Each station-day is a point in the space of its standardized measures (z-scores
against the table's mean and population deviation).  The space is cut into a
grid of cubes of side ``eps``; a point's neighbourhood is its own cube and the
adjacent ones (3^d cubes).  A cube is dense when its neighbourhood holds at least
``min_points`` points.  A point is a density outlier when neither its own cube nor
an adjacent one is dense: the noise points of a DBSCAN-like clustering with a
grid-shaped neighbourhood.  Points at the border of a cluster belong to it.

Only occupied cubes are counted (a grouped aggregate), each cube's count is
spread to its 3^d neighbours (rows = occupied cubes x 3^d, independent of how
many points share a cube) and summed again, dense cubes are spread in the same
way, and the result is joined back to the points by cube.  No pair of points is ever
emitted, so a crowded cube costs no more than a sparse one.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.common import broadcast_checked, broadcast_keyed
from meteolake.session import checkpoint_root

DEFAULT_FEATURES = ("temp_mean", "temp_min", "temp_max")


def density_outliers(facts: DataFrame, features: Sequence[str] = DEFAULT_FEATURES, eps: float = 0.25,
                     min_points: int = 5, keep: Sequence[str] = ("station_id", "date")) -> DataFrame:
    """Every row with its grid-neighbourhood count and outlier flag (NULL when a feature is missing).

    The table of cubes is checkpointed and broadcast if it is small. Rows with a missing feature
    stay out of the join, as they would all share one key.
    """
    checkpoint_root(facts.sparkSession)
    feats = list(features)
    pts = facts.select(*keep, *[F.col(f).cast("double").alias(f) for f in feats])
    complete = F.lit(True)
    for f in feats:
        complete = complete & F.col(f).isNotNull()
    stats = pts.where(complete).agg(*[x for f in feats for x in (F.avg(f).alias(f"_m_{f}"), F.stddev_pop(f).alias(f"_s_{f}"))])
    cells = pts.crossJoin(broadcast_keyed(stats)).select(
        *keep, *feats, complete.alias("_complete"),
        *[F.when(complete, F.floor(F.try_divide(F.col(f) - F.col(f"_m_{f}"),
                                                F.when(F.col(f"_s_{f}") > 0, F.col(f"_s_{f}"))) / F.lit(eps))
                 ).cast("bigint").alias(f"_c{i}")
          for i, f in enumerate(feats)],
    )
    cell_cols = [f"_c{i}" for i in range(len(feats))]
    occupied = cells.where(F.col("_complete")).groupBy(*cell_cols).agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.array(*[F.array(*[F.lit(d) for d in delta]) for delta in itertools.product((-1, 0, 1), repeat=len(feats))])

    def adjacent(cubes: DataFrame, value: str) -> DataFrame:
        """``value`` of each cube, once for every cube of its neighbourhood."""
        return cubes.select(*cell_cols, value, F.explode(offsets).alias("_d")).select(
            *[(F.col(c) + F.col("_d")[i]).alias(c) for i, c in enumerate(cell_cols)], value)

    density = adjacent(occupied, "_n").groupBy(*cell_cols).agg(F.sum("_n").alias("neighbors"))
    density = density.join(occupied.select(*cell_cols), cell_cols, "left_semi")
    dense = density.withColumn("_dense", F.col("neighbors") >= F.lit(min_points))
    reached = adjacent(dense, "_dense").groupBy(*cell_cols).agg(F.max("_dense").alias("_clustered"))
    density = broadcast_checked(density.join(reached, cell_cols).checkpoint())
    judged = cells.where(F.col("_complete")).join(density, cell_cols, "left").select(
        *keep, *feats, "neighbors", (~F.col("_clustered")).alias("is_outlier"))
    missing = pts.where(~complete).select(
        *keep, *feats, F.lit(None).cast("bigint").alias("neighbors"), F.lit(None).cast("boolean").alias("is_outlier"))
    return judged.unionByName(missing)
