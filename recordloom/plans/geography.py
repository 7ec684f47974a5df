"""Geospatial analysis of member addresses and provider practice locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.geo import parse_coordinates
from recordloom.operators.clustering import fit_centroids, nearest_centroid
from recordloom.operators.nearest import find_nearest_site
from recordloom.operators.skew import lookup_join
from recordloom.records import party, provider
from recordloom.sinks.filesystem import read_json, write_json
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint_counted, new_scratch_path

_COUNTY_KEY = ["state_code", "county_code"]
_COORDINATE_FIELDS = ("latitude", "longitude")


def county_provider_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare provider, member and resident counts per county, including counties with none.

    Addresses are mapped to counties by zip only. A provider counts in each county where it has a
    role.
    """
    areas = read_table(spark, data_dir, "postal_areas")
    parties = party.live_parties(read_table(spark, data_dir, "party_records"), "zip")
    roles = provider.current_roles(
        read_table(spark, data_dir, "provider_records"), "zip_part1"
    )

    party_counts = parties.groupBy(F.substring("zip", 1, 5).alias("zip")).count()
    practices = roles.selectExpr("zip_part1 AS zip", "entity_id")
    addresses = party_counts.unionByName(practices, allowMissingColumns=True)
    with_county = lookup_join(addresses, areas.select("zip", *_COUNTY_KEY), ["zip"])
    counties = with_county.unionByName(areas, allowMissingColumns=True).groupBy(
        _COUNTY_KEY
    )
    return counties.agg(
        F.zeroifnull(F.sum("residents")).alias("residents"),
        F.zeroifnull(F.sum("count")).alias("n_parties"),
        F.count_distinct("entity_id").alias("n_providers"),
    ).selectExpr(
        "*",
        "try_divide(n_parties, n_providers) AS parties_per_provider",
        "try_divide(10000 * n_providers, residents) AS providers_per_10k",
    )


def party_nearest_practice(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Measure access to care as each geocoded party's nearest current practice within the radius."""
    parties = party.live_parties(
        read_table(spark, data_dir, "party_records"), *_COORDINATE_FIELDS
    )
    roles = provider.current_roles(
        read_table(spark, data_dir, "provider_records"), *_COORDINATE_FIELDS
    )
    party_points = _select_valid_coordinates(parties, "rowkey").withColumnRenamed(
        "rowkey", "seeker"
    )
    practices = _select_valid_coordinates(roles, "entity_id").withColumnRenamed(
        "entity_id", "site"
    )
    nearest = find_nearest_site(party_points, practices, radius_km)
    return nearest.toDF("rowkey", "provider_entity_id", "distance_km")


def practice_service_areas(
    spark: SparkSession, data_dir: str, output: str | None = None, n_areas: int = 12
) -> DataFrame:
    """Cluster the current practice locations into compact service areas, weighted by role count.

    The centroids are saved in ``output`` for :func:`assign_service_areas`.
    """
    output = output or new_scratch_path(spark, "service-areas")
    roles = provider.current_roles(
        read_table(spark, data_dir, "provider_records"), *_COORDINATE_FIELDS
    )
    points, n_points = checkpoint_counted(
        _select_valid_coordinates(roles)
        .groupBy(*_COORDINATE_FIELDS)
        .agg(F.count("*").alias("n_roles"))
    )
    centroids = (
        fit_centroids(points, _COORDINATE_FIELDS, "n_roles", n_areas, tolerance=0.01)
        if n_points
        else []
    )
    write_json(spark, f"{output}/centres.json", centroids)
    return assign_service_areas(points, output)


def assign_service_areas(points: DataFrame, folder: str) -> DataFrame:
    """Assign each point to the nearest saved service area, adding the area's id and centroid."""
    centroids = read_json(points.sparkSession, f"{folder}/centres.json")
    return points.withColumn(
        "_area", nearest_centroid(_COORDINATE_FIELDS, centroids)
    ).selectExpr(
        *points.columns,
        "_area.number AS area_id",
        "_area.centre[0] AS centre_latitude",
        "_area.centre[1] AS centre_longitude",
    )


def _select_valid_coordinates(df: DataFrame, *keep_columns: str) -> DataFrame:
    point = parse_coordinates(*map(F.col, _COORDINATE_FIELDS))
    return (
        df.select(*keep_columns, point.alias("point"))
        .dropna()
        .select(*keep_columns, "point.*")
    )
