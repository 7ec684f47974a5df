"""Exact geospatial nearest-neighbour search, for any number of query points and any site density.

Locations are converted to 3D Cartesian coordinates, which avoids special cases at the poles and the
date line, and indexed in a hierarchical grid of cubes. Each query starts with the few large cubes
within its search radius. Each iteration checks one representative site per child cube and prunes
cubes that cannot contain a closer one. Only cubes with few sites are searched exhaustively, so a
query is never compared with every site in a dense area.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.operators.skew import salted_join
from recordloom.workspace import checkpoint_concurrently, checkpoint_measured

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
_CUTS_PER_EDGE = 4
_MIN_EDGE_KM = 1e-7


def find_nearest_site(
    queries: DataFrame, sites: DataFrame, radius_km: float, leaf_size: int = 256
) -> DataFrame:
    """Return the nearest ``site`` and its great-circle ``distance_km`` for each ``seeker``.

    Both inputs have ``latitude`` and ``longitude`` in degrees. Ties between co-located sites go to
    the smallest ``site``. Site and distance are null if no site is within the radius (inclusive).
    """
    unique_sites = sites.groupBy("latitude", "longitude").agg(
        F.min("site").alias("site")
    )
    (sites, _), (queries, n_queries) = checkpoint_concurrently(
        _to_cartesian(unique_sites, "site"), _to_cartesian(queries, "seeker")
    )

    edge_km = 2.0 ** math.ceil(math.log2(2 * radius_km))
    probes = _find_cubes_in_radius(queries, radius_km, edge_km)
    n_probes = 8 * n_queries
    matches = queries.select("seeker")
    while True:
        joined = salted_join(
            probes, _build_cube_index(sites, edge_km), ["cube", "in_full"], n_probes
        )
        pruned, counts = checkpoint_measured(
            _prune_candidates(joined), n_open=F.sum(F.size("cubes"))
        )
        matches = matches.unionByName(
            pruned.select("seeker", "best"), allowMissingColumns=True
        )
        edge_km = edge_km / _CUTS_PER_EDGE
        n_probes = counts["n_open"]
        if not n_probes or edge_km < _MIN_EDGE_KM:
            break
        probes = pruned.select("seeker", *_AXES, "reach", F.inline("cubes")).selectExpr(
            "seeker",
            *_AXES,
            "reach",
            "inner_cube AS cube",
            f"n_sites <= {leaf_size} AS in_full",
        )

    nearest = matches.groupBy("seeker").agg(F.min("best").alias("best"))
    distance_km = (
        2 * EARTH_RADIUS_KM * F.asin(F.col("best.chord") / (2 * EARTH_RADIUS_KM))
    )
    return nearest.select(
        "seeker",
        F.when(distance_km <= radius_km, F.col("best.site")).alias("site"),
        F.when(distance_km <= radius_km, distance_km).alias("distance_km"),
    )


def _to_cartesian(locations: DataFrame, id_col: str) -> DataFrame:
    lat_rad = F.radians("latitude")
    lon_rad = F.radians("longitude")
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return locations.select(
        id_col,
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def _per_axis(template: str, separator: str = ", ") -> str:
    """Repeat the SQL template for each axis, substituting x, y and z for ``{0}``."""
    return separator.join(template.format(axis) for axis in _AXES)


def _cube_key_sql(edge_km: float) -> str:
    """Return SQL for a point's cube key. Cubes whose hashes collide are just searched together."""
    return f"xxhash64({_per_axis(f'floor({{0}} / {edge_km}D)')})"


def _find_cubes_in_radius(
    queries: DataFrame, radius_km: float, edge_km: float
) -> DataFrame:
    """Return up to eight cubes per query. Chords are shorter than arcs, so no match is missed."""
    probes = queries.withColumn("reach", F.lit(float(radius_km)))
    for axis in _AXES:
        indices = f"sequence(floor(({axis} - reach) / {edge_km}D), floor(({axis} + reach) / {edge_km}D))"
        probes = probes.selectExpr("*", f"explode({indices}) AS step_{axis}")
    cube_key = f"xxhash64({_per_axis('step_{0}')}) AS cube"
    return probes.selectExpr("seeker", *_AXES, "reach", cube_key, "false AS in_full")


def _build_cube_index(sites: DataFrame, edge_km: float) -> DataFrame:
    """Index each cube's contents both as individual sites and as a bounding box per child cube."""
    site_entries = sites.selectExpr(
        f"{_cube_key_sql(edge_km)} AS cube",
        f"{_cube_key_sql(edge_km / _CUTS_PER_EDGE)} AS inner_cube",
        "struct(site, x, y, z) AS example",
        "1L AS n_sites",
        *(f"{axis} AS {bound}_{axis}" for bound in ("min", "max") for axis in _AXES),
    )
    boxes = site_entries.groupBy("cube", "inner_cube").agg(
        F.min("example").alias("example"),
        F.count("*").alias("n_sites"),
        *(
            F.expr(f"{bound}({bound}_{a}) AS {bound}_{a}")
            for bound in ("min", "max")
            for a in _AXES
        ),
    )
    return site_entries.selectExpr("*", "true AS in_full").union(
        boxes.selectExpr("*", "false")
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Return each query's ``best`` site, updated radius (``reach``) and the ``cubes`` within it."""
    site_dist_sq = _per_axis("pow({0} - example.{0}, 2)", " + ")
    box_dist_sq = _per_axis("pow(greatest(min_{0} - {0}, {0} - max_{0}, 0), 2)", " + ")
    distances = candidates.selectExpr(
        "*", f"sqrt({site_dist_sq}) AS chord", f"sqrt({box_dist_sq}) AS gap"
    )
    nearest = (
        distances.filter("gap <= reach")
        .groupBy("seeker", *_AXES, "reach")
        .agg(
            F.expr("min(struct(chord, example.site)) AS best"),
            F.expr(
                "collect_list(if(n_sites > 1, struct(inner_cube, n_sites, gap), NULL)) cubes"
            ),
        )
    )
    return nearest.selectExpr(
        "seeker",
        *_AXES,
        "best",
        "least(reach, best.chord) AS reach",
        "filter(cubes, cube -> cube.gap < best.chord) AS cubes",
    )
