"""One place under several business ids: near each other and with nearly the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.graphs import connected_groups
from reviewlens.operators.listings import EARTH_RADIUS_KM, distance_km, on_sphere
from reviewlens.sources.storage import written

#: How far apart two listings of one place may lie, and how many percent of the longer
#: name may be typed differently.
MOST_KM, MOST_PERCENT = 0.1, 20
#: Width of the cubes in which listings meet, as a multiple of MOST_KM. In wider cubes
#: fewer listings are copied to a neighbouring one, but more that lie apart are compared.
CUBE_WIDTH = 3
#: MOST_KM on the unit sphere, with room for rounding.
REACH = MOST_KM / EARTH_RADIUS_KM * 1.001


def plain_name(name: Column) -> Column:
    """A name in lower case with nothing but letters, their marks and digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]", "")


def same_place_businesses(businesses: DataFrame) -> DataFrame:
    """(gmap_id, place_id, n_ids): the ids that stand for one place, under the lowest of them.

    Listings meet in cubes, each in its own and in those that lie within MOST_KM.
    Equal names at one position are compared once, so the pairs of a cube are only as
    many as there are different names close together.
    """
    listed = businesses.where("gmap_id IS NOT NULL")
    named = (
        listed.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .select("gmap_id", "latitude", "longitude", plain_name(F.col("name")).alias("name"))
        .where("name <> ''")
    )
    spot = ["name", "latitude", "longitude"]
    named = written(named.distinct(), "named-places")
    spots = written(named.groupBy(*spot).agg(F.min("gmap_id").alias("first")), "spots")
    same_spot = named.join(spots, spot).select(F.col("first").alias("a"), F.col("gmap_id").alias("b"))
    spots = spots.withColumns(on_sphere())
    others = spots.select(
        F.col("first").alias("other"),
        F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"),
        F.col("name").alias("other_name"),
        *("x", "y", "z"),
    )
    spots = spots.withColumns({axis: _cube(F.col(axis)) for axis in "xyz"})
    longer = F.greatest(F.length("name"), F.length("other_name"))
    most = F.floor(longer * MOST_PERCENT / 100).cast("int")
    as_long = F.abs(F.length("name") - F.length("other_name")) <= most
    alike = F.levenshtein("name", "other_name") <= most
    pairs = (
        spots.join(_in_cubes_within_reach(others), ["x", "y", "z"])
        .where((F.col("first") < F.col("other")) & as_long & (distance_km() <= MOST_KM) & alike)
        .select(F.col("first").alias("a"), F.col("other").alias("b"))
    )
    groups = connected_groups(pairs.unionByName(same_spot))
    # Most ids are alone at their place and in no group, so only the others are counted.
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_ids"))
    grouped = groups.join(sizes, "group_id").withColumnRenamed("id", "gmap_id")
    return (
        listed.select("gmap_id").distinct()
        .join(grouped, "gmap_id", "left")
        .select(
            "gmap_id",
            F.coalesce("group_id", "gmap_id").alias("place_id"),
            F.coalesce("n_ids", F.lit(1)).alias("n_ids"),
        )
    )


def _cube(position: Column) -> Column:
    return F.floor(position / (CUBE_WIDTH * REACH))


def _in_cubes_within_reach(spots: DataFrame) -> DataFrame:
    """Each row once per cube that MOST_KM reaches into; ``x``, ``y`` and ``z`` become the cube's."""
    for axis in "xyz":
        cubes = F.sequence(_cube(F.col(axis) - REACH), _cube(F.col(axis) + REACH))
        spots = spots.withColumn(axis, F.explode(cubes))
    return spots
