"""Pairs of points on the globe that lie near each other.

A spatial hash join: latitude bands at least as tall as the distance, and within
each band longitude cells at least as wide as the distance can span at the band's
most poleward latitude. Each point visits the 3 x 3 cells around it; any pair
within the distance shares a cell, and the exact distance then filters the
candidates. Only nearby pairs are ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.geo import EARTH_RADIUS_KM, haversine_km


def near_points(left: DataFrame, right: DataFrame, key: str, max_km: float) -> DataFrame:
    """``a, b, distance_km``: keys of all pairs of a left and a right point at most ``max_km`` apart.

    Both sides have ``key``, ``latitude`` and ``longitude`` in degrees. A point is near itself.
    """
    ang = max_km / EARTH_RADIUS_KM
    band_deg = math.degrees(ang) * 1.0001

    def cells_in_band(band: Column) -> Column:
        """Longitude cells around the globe for ``band`` (points of the bands next to it included)."""
        edge = F.greatest(F.abs((band - 1) * band_deg), F.abs((band + 2) * band_deg))
        cos_edge = F.cos(F.radians(F.least(F.lit(90.0), edge)))
        ratio = F.lit(math.sin(ang / 2)) / cos_edge
        width = F.degrees(2 * F.asin(F.least(F.lit(1.0), ratio))) * 1.0001
        return F.when((cos_edge <= 0) | (ratio >= 1), F.lit(1)).otherwise(
            F.greatest(F.lit(1), F.floor(F.lit(360.0) / width).cast("int")))

    def cell(lon: Column, n: Column) -> Column:
        return F.pmod(F.floor((lon + 180.0) / (F.lit(360.0) / n)).cast("int"), n)

    band = F.floor(F.col("latitude") / band_deg).cast("int")
    settled = right.select(F.col(key).alias("b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
                           band.alias("band"), cell(F.col("longitude"), cells_in_band(band)).alias("cell"))
    visits = left.select(F.col(key).alias("a"), F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
                         F.explode(F.array(band - 1, band, band + 1)).alias("band"))
    n = cells_in_band(F.col("band"))
    home = cell(F.col("lon_a"), n)
    visits = visits.withColumn("cell", F.explode(F.array_distinct(F.array(F.pmod(home - 1, n), home, F.pmod(home + 1, n)))))
    distance = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    pairs = visits.join(settled, ["band", "cell"]).select("a", "b", distance.alias("distance_km"))
    return pairs.where(F.col("distance_km") <= max_km)
