"""The five search anchors: where videos are searched and comments tagged.

The anchors are a fixed dimension of five rows. Operators use them as
literal expressions (a ``CASE`` or an exploded literal array), so they
never cost a join or a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Search anchors in search order (anchor_ord 0-4): country, latitude, longitude.
ANCHORS = (
    ("Morocco", 34.02, -6.83),
    ("France", 48.86, 2.35),
    ("Japan", 35.68, 139.76),
    ("USA", 40.71, -74.01),
    ("South Africa", -26.2, 28.04),
)
ANCHOR_COUNTRIES = tuple(country for country, _, _ in ANCHORS)
SEARCH_RADIUS_KM = 100.0
EARTH_RADIUS_KM = 6371.0

ANCHOR_SCHEMA = "anchor_ord INT, country STRING, latitude DOUBLE, longitude DOUBLE, location STRING"


def location_string(lat: float, lon: float) -> str:
    """The ``"lat,lon"`` string a location search takes, as written above."""
    return f"{lat!r},{lon!r}"


def anchor_rows() -> list[tuple]:
    return [(i, c, lat, lon, location_string(lat, lon)) for i, (c, lat, lon) in enumerate(ANCHORS)]


def anchors_df(spark: SparkSession) -> DataFrame:
    """The anchors as a five-row DataFrame."""
    return spark.createDataFrame(anchor_rows(), ANCHOR_SCHEMA)


def anchor_array() -> Column:
    """The anchors as a literal array of structs, to explode next to a row."""
    return F.array(*[
        F.struct(F.lit(i).cast("int").alias("anchor_ord"), F.lit(c).alias("country"),
                 F.lit(lat).cast("double").alias("latitude"),
                 F.lit(lon).cast("double").alias("longitude"),
                 F.lit(location_string(lat, lon)).alias("location"))
        for i, c, lat, lon, _ in anchor_rows()])


def _lookup(country: Column, pick) -> Column:
    expr = None
    for i, (name, lat, lon) in enumerate(ANCHORS):
        value = F.lit(pick(i, lat, lon))
        expr = F.when(country == name, value) if expr is None else expr.when(country == name, value)
    return expr


def anchor_latitude(country: Column) -> Column:
    """Latitude of the anchor named exactly ``country``, else null."""
    return _lookup(country, lambda i, lat, lon: lat).cast("double")


def anchor_longitude(country: Column) -> Column:
    """Longitude of the anchor named exactly ``country``, else null."""
    return _lookup(country, lambda i, lat, lon: lon).cast("double")


def anchor_ord(country: Column) -> Column:
    """Search order (0-4) of the anchor named exactly ``country``, else null."""
    return _lookup(country, lambda i, lat, lon: i).cast("int")


def is_anchor_country(country: Column) -> Column:
    return country.isin(*ANCHOR_COUNTRIES)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km (haversine, earth radius 6371 km)."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
