"""Exact nearest neighbour on the sphere without pairing every point with every other.

Points are placed in square latitude/longitude cells. Each point looks only
at the points of its own and the eight surrounding cells (an equi-join on
cell id with a fan-out of nine). The best candidate is accepted when it is
strictly closer than any point outside that 3x3 block could be; points that
cannot be decided move on to cells four times larger. At the last level one
block covers the whole sphere, so every point is decided.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.columns import EARTH_RADIUS_KM, haversine_km

# Cell sizes in degrees, finest first. Each divides 360, so cells are equally wide all round; 180 degrees makes one 3x3 block cover the sphere.
CELL_DEGREES = (0.25, 1.0, 4.0, 15.0, 60.0, 180.0)


def _cells(df: DataFrame, size: float, lat: str, lon: str) -> DataFrame:
    ncols = max(1, math.ceil(360.0 / size))
    return df.withColumn("_ci", F.floor((F.col(lat) + 90.0) / size).cast("long")).withColumn(
        "_cj", F.pmod(F.floor((F.col(lon) + 180.0) / size).cast("long"), F.lit(ncols))
    )


def _safe_radius(size: float, lat: str, lon: str) -> F.Column:
    """Distance below which no point outside the 3x3 block around a point's cell can lie."""
    if size >= 180.0:
        return F.lit(float("inf"))
    ci = F.floor((F.col(lat) + 90.0) / size)
    lo_edge = (ci - 1) * size - 90.0
    hi_edge = (ci + 2) * size - 90.0
    to_lat_edge = F.least(
        F.when(lo_edge <= -90.0, F.lit(float("inf"))).otherwise(F.radians(F.col(lat) - lo_edge)),
        F.when(hi_edge >= 90.0, F.lit(float("inf"))).otherwise(F.radians(hi_edge - F.col(lat))),
    ) * EARTH_RADIUS_KM
    if 3 * size >= 360.0:
        return to_lat_edge
    cj = F.floor((F.col(lon) + 180.0) / size)
    west = (F.col(lon) + 180.0) - (cj - 1) * size
    east = (cj + 2) * size - (F.col(lon) + 180.0)
    dlon = F.least(F.least(west, east), F.lit(90.0))
    # A point at least dlon degrees of longitude away is at least this far (great-circle).
    to_lon_edge = F.asin(F.cos(F.radians(F.col(lat))) * F.sin(F.radians(dlon))) * EARTH_RADIUS_KM
    return F.least(to_lat_edge, to_lon_edge)


def nearest_neighbours(points: DataFrame, key: str, lat: str, lon: str) -> DataFrame:
    """(key, neighbour_id, distance_km) for every point that has another point.

    Ties in distance go to the smaller neighbour key. ``points`` must hold
    valid coordinates and one row per key.
    """
    pending = points.select(key, lat, lon)
    found = []
    for size in CELL_DEGREES:
        ncols = max(1, math.ceil(360.0 / size))
        probe = _cells(pending, size, lat, lon).withColumn("_safe", _safe_radius(size, lat, lon))
        probe = probe.select(
            key, lat, lon, "_safe",
            F.explode(F.array(*[
                F.struct((F.col("_ci") + di).alias("ci"), F.pmod(F.col("_cj") + dj, F.lit(ncols)).alias("cj"))
                for di in (-1, 0, 1) for dj in (-1, 0, 1)
            ])).alias("_cell"),
        ).select(key, lat, lon, "_safe", "_cell.ci", "_cell.cj").distinct()
        targets = _cells(points, size, lat, lon).select(
            F.col(key).alias("_nid"), F.col(lat).alias("_nlat"), F.col(lon).alias("_nlon"),
            F.col("_ci").alias("ci"), F.col("_cj").alias("cj"),
        )
        cand = probe.join(targets, ["ci", "cj"]).filter(F.col("_nid") != F.col(key)).withColumn(
            "_d", haversine_km(F.col(lat), F.col(lon), F.col("_nlat"), F.col("_nlon"))
        )
        best = cand.groupBy(key, "_safe").agg(F.min(F.struct("_d", "_nid")).alias("_b")).select(
            key, "_safe", F.col("_b._d").alias("distance_km"), F.col("_b._nid").alias("neighbour_id")
        )
        decided = best.filter(F.col("distance_km") < F.col("_safe"))
        if size >= 180.0:
            decided = best
        found.append(decided.select(key, "neighbour_id", "distance_km"))
        pending = pending.join(decided.select(key), key, "left_anti")
        pending = pending.checkpoint(eager=True)
        if pending.isEmpty():
            break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out

