"""Places without a prescriber: the nearest place that has one, and the regions they form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.operators.components import connected_components
from rxkit.plans.cleaning import load_clean_claims, with_clean_claims
from rxkit.sinks.workspace import stored
from rxkit.sources import load_table

EARTH_RADIUS_KM = 6371.0

#: Edges of the cubic cells, on a sphere of radius 1.  The finest is about 12 km; the
#: widest cell holds the whole sphere.
CELL_EDGES = [4.0 / 2**i for i in range(12)]


def _on_sphere() -> list[Column]:
    """Coordinates of ``lat`` and ``lng`` on the unit sphere, moved to lie in 0..2."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return [1 + F.cos(lat) * F.cos(lng), 1 + F.cos(lat) * F.sin(lng), 1 + F.sin(lat)]


def _cell(edge: Column) -> list[Column]:
    return [F.floor(c / edge).alias(n) for c, n in zip(_on_sphere(), ("cx", "cy", "cz"))]


def _great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng2) - F.radians(lng1)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def nearest_places(points: DataFrame, targets: DataFrame) -> DataFrame:
    """``lat, lng, nearest_city_id, distance_km``: the closest target of every distinct point.

    Both inputs have ``lat`` and ``lng`` in degrees, ``targets`` also ``city_id``; ties go to
    the smallest id.  A point's smallest cell that also holds a target bounds the distance:
    no further than the cell's diagonal, which is shorter than two edges.  So the nearest
    target lies in the point's cell of twice that edge or in one of the cells around it, and
    only targets from there are compared.
    """
    edge = F.explode(F.array(*map(F.lit, CELL_EDGES)))
    cells = ["edge", "cx", "cy", "cz"]
    by_cell = targets.select("city_id", "lat", "lng", edge.alias("edge")).select(
        F.col("city_id").alias("nearest_city_id"), F.col("lat").alias("__lat"), F.col("lng").alias("__lng"), "edge", *_cell(F.col("edge"))
    )
    # The widest cells are searched when even the second widest holds no target.
    found = (
        points.select("lat", "lng").distinct().select("lat", "lng", edge.alias("edge")).select("lat", "lng", "edge", *_cell(F.col("edge")))
        .join(by_cell.select(cells).distinct(), cells)
        .groupBy("lat", "lng")
        .agg(F.least(2 * F.min("edge"), F.lit(CELL_EDGES[0])).alias("edge"))
    )
    around = found.select("lat", "lng", "edge", *_cell(F.col("edge")))
    around = reduce(
        lambda df, c: df.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1))), cells[1:], around
    )
    distance = _great_circle_km("lat", "lng", "__lat", "__lng")
    best = around.join(by_cell, cells).groupBy("lat", "lng").agg(F.min(F.struct(distance.alias("km"), "nearest_city_id")).alias("b"))
    return best.select("lat", "lng", "b.nearest_city_id", F.col("b.km").alias("distance_km"))


def _by_service(cities: DataFrame, claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cities without and with a prescriber; names match claims as in the city report."""
    served = claims.select(F.col("presc_state").alias("state_id"), F.col("presc_city").alias("__city")).distinct()
    keyed = cities.select("city_id", "city", "state_id", "population", "lat", "lng", F.upper("city").alias("__city"))
    return tuple(keyed.join(served, ["state_id", "__city"], how) for how in ("left_anti", "left_semi"))


def _on_map() -> Column:
    return (F.abs("lat") < float("inf")) & (F.abs("lng") < float("inf"))


def nearest_city_with_prescriber(cities: DataFrame, claims: DataFrame) -> DataFrame:
    """Each city without a prescriber, and the closest city of any state that has one.

    Cities match claims as in the city report.  A city without finite coordinates is never
    the nearest one, and has no nearest city itself.
    """
    without, having = _by_service(cities, claims)
    nearest = nearest_places(without.where(_on_map()), having.where(_on_map()))
    return without.join(nearest, ["lat", "lng"], "left").select(
        "city_id", "city", "state_id", "population", "nearest_city_id", "distance_km"
    )


def neighbours(places: DataFrame, km: float) -> DataFrame:
    """``a, b``: every two ``places`` (``city_id, lat, lng``) that are at most ``km`` apart, once.

    Places are dealt into cells whose edge is that distance, so only those in the same or
    in touching cells are compared.
    """
    # A straight line through the sphere is never longer than the way around it.
    edge = F.lit(km / EARTH_RADIUS_KM)
    cells = ["cx", "cy", "cz"]
    placed = places.select(F.col("city_id").alias("a"), "lat", "lng", *_cell(edge))
    around = reduce(lambda df, c: df.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1))), cells, placed)
    others = placed.withColumnsRenamed({"a": "b", "lat": "__lat", "lng": "__lng"})
    near = _great_circle_km("lat", "lng", "__lat", "__lng") <= km
    return around.join(others, cells).where((F.col("a") < F.col("b")) & near).select("a", "b")


def underserved_regions(cities: DataFrame, claims: DataFrame, km: float = 50) -> DataFrame:
    """Regions of cities without a prescriber, joined from neighbour to neighbour up to ``km`` apart.

    A city without such a neighbour, or without finite coordinates, is a region of its own.
    """
    without, _ = _by_service(cities, claims)
    without = stored(cities.sparkSession, without.select("city_id", "lat", "lng", "population"), "unserved-cities")
    regions = connected_components(neighbours(without.where(_on_map()), km))
    placed = without.join(regions.withColumnRenamed("node", "city_id"), "city_id", "left").select(
        "city_id", F.coalesce("component", "city_id").alias("region_id"), "population"
    )
    totals = placed.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("region_cities"), F.sum("population").alias("region_population")
    )
    return placed.join(totals, "region_id").select("city_id", "region_id", "region_cities", "region_population")


def underserved_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return underserved_regions(load_table(spark, data_dir, "us_cities"), load_clean_claims(spark, data_dir))


def nearest_city_with_prescriber_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_city_with_prescriber(load_table(spark, data_dir, "us_cities"), load_clean_claims(spark, data_dir))


# Compares every pair of cities.
NEAREST_CITY_WITH_PRESCRIBER_SQL = with_clean_claims(
    """
, c AS (
  SELECT *, EXISTS (SELECT 1 FROM clean_claims WHERE presc_state = state_id AND presc_city = upper(city)) AS served
  FROM us_cities
), d AS (
  SELECT a.city_id, b.city_id AS other,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS km
  FROM (SELECT * FROM c WHERE NOT served AND isfinite(lat) AND isfinite(lng)) a,
       (SELECT * FROM c WHERE served AND isfinite(lat) AND isfinite(lng)) b
), n AS (SELECT city_id, min((km, other)) AS m FROM d GROUP BY 1)
SELECT c.city_id, city, state_id, population, m[2] AS nearest_city_id, m[1] AS distance_km
FROM c LEFT JOIN n USING (city_id) WHERE NOT served
"""
)

# Follows neighbours, found among all pairs of cities, until no city is new.
UNDERSERVED_REGIONS_SQL = with_clean_claims(
    """
, c AS (
  SELECT city_id, lat, lng, population FROM us_cities
  WHERE NOT EXISTS (SELECT 1 FROM clean_claims WHERE presc_state = state_id AND presc_city = upper(city))
), n AS MATERIALIZED (
  SELECT a.city_id AS a, b.city_id AS b
  FROM (SELECT * FROM c WHERE isfinite(lat) AND isfinite(lng)) a, (SELECT * FROM c WHERE isfinite(lat) AND isfinite(lng)) b
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) <= 50
), reached AS (
  SELECT city_id AS a, city_id AS b FROM c
  UNION
  SELECT r.a, n.b FROM reached r JOIN n ON n.a = r.b
), regions AS (SELECT a AS city_id, min(b) AS region_id FROM reached GROUP BY a)
SELECT city_id, region_id, count(*) OVER w AS region_cities, CAST(sum(population) OVER w AS BIGINT) AS region_population
FROM regions JOIN c USING (city_id) WINDOW w AS (PARTITION BY region_id)
"""
).replace("WITH ", "WITH RECURSIVE ", 1)
