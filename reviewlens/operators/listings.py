"""The state of the business store: current listings, missing reviews, lost states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.states import UNKNOWN_STATE, resolve_state, zip_state
from reviewlens.sources.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS
from reviewlens.sources.storage import written

EARTH_RADIUS_KM = 6371.0

# The search for neighbours halves a cube around the globe so many times per level.
# Cells of the last level are about 400 m wide.
BITS_PER_LEVEL = 3
SEARCH_LEVELS = 5


def row_digest(columns: dict[str, Column]) -> Column:
    """A digest that tells rows apart, nulls and empty values included."""
    return F.md5(F.to_json(F.struct(*[value.alias(name) for name, value in columns.items()])))


def current_business_listings(businesses: DataFrame) -> DataFrame:
    """One whole listing row per business: the copy with the most listed reviews.

    Listed counts grow over time, so the largest is the latest; null is lowest.
    Differing copies with the same count are told apart by a digest of their values,
    never by their place in the input.
    """
    values = {c: F.col(c) for c in BUSINESS_COLUMNS}
    values["MISC"] = F.array_sort(F.map_entries("MISC"))
    newest = F.struct(F.col("num_of_reviews"), row_digest(values))
    return (
        businesses.where(F.col("gmap_id").isNotNull())
        .groupBy(F.col("gmap_id").alias("id"))
        .agg(F.max_by(F.struct(*BUSINESS_COLUMNS), newest).alias("listing"))
        .select("listing.*")
    )


def review_completeness(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Check per business whether the review files hold the reviews its listing counts.

    (gmap_id, n_listings, listed_reviews, n_reviews, status) for every id in either
    table. Repeated review rows count once; they are compared by digest, and spread by
    it too, so a busy business is no larger a task than others.
    """
    values = {c: F.col(c) for c in REVIEW_COLUMNS}
    values["rating"] = F.col("rating") + F.lit(0.0)
    found = (
        reviews.where(F.col("gmap_id").isNotNull())
        .select("gmap_id", row_digest(values).alias("digest"))
        .distinct()
        .groupBy("gmap_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    listed = (
        businesses.where(F.col("gmap_id").isNotNull())
        .groupBy("gmap_id")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.max("num_of_reviews").alias("listed_reviews"),
        )
    )
    status = (
        F.when(F.col("n_listings") == 0, F.lit("unlisted"))
        .when(F.col("listed_reviews").isNull(), F.lit("unknown"))
        .when(F.col("n_reviews") < F.col("listed_reviews"), F.lit("incomplete"))
        .otherwise(F.lit("complete"))
    )
    return (
        listed.join(found, "gmap_id", "full")
        .select(
            "gmap_id",
            F.coalesce("n_listings", F.lit(0)).cast("long").alias("n_listings"),
            "listed_reviews",
            F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
        )
        .withColumn("status", status)
    )


def nearest_listing_states(businesses: DataFrame, states: list[tuple[str, str]]) -> DataFrame:
    """Suggest a state for listings whose address names none.

    (gmap_id, address, state, distance_km) per such listing row: the state of the
    nearest listing with a known one, along the globe. ZIP-form addresses name a
    state outside the study and are left out, as are rows without a valid position.
    """
    placed = businesses.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ).select(
        "gmap_id",
        "address",
        "latitude",
        "longitude",
        resolve_state(F.col("address"), states).alias("state"),
    )
    unnamed = F.col("address").isNull() | (zip_state(F.col("address")) == UNKNOWN_STATE)
    open_rows = placed.where((F.col("state") == UNKNOWN_STATE) & unnamed).drop("state")
    # Many listings share a position: each is searched, and searched for, once.
    places = written(
        placed.where(F.col("state") != UNKNOWN_STATE)
        .groupBy("latitude", "longitude")
        .agg(F.min("state").alias("state"))
        .withColumns(on_sphere()),
        "known-places",
    )
    nearest = _nearest(open_rows.select("latitude", "longitude").distinct(), places)
    return open_rows.join(nearest, ["latitude", "longitude"], "left").select(
        "gmap_id", "address", "state", "distance_km"
    )


def on_sphere() -> dict[str, Column]:
    """The position as a point on the unit sphere, where no meridian is an edge."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }


def _axis_cell(axis: str, level: int) -> Column:
    cells = 1 << (BITS_PER_LEVEL * level)
    return F.least(F.floor((F.col(axis) + 1) * F.lit(cells / 2)), F.lit(cells - 1))


def _cell(level: int) -> Column:
    """Number of the cubic cell of a level that holds the point (x, y, z)."""
    cells = 1 << (BITS_PER_LEVEL * level)
    x, y, z = (_axis_cell(axis, level) for axis in "xyz")
    return (x * cells + y) * cells + z


def _nearest(points: DataFrame, places: DataFrame) -> DataFrame:
    """(latitude, longitude, state, distance_km) of the place nearest to each point.

    The search descends from large cells to small ones. On each level, the places
    that stand for the cells bound the distance to the nearest place from above, and
    cells that lie wholly beyond that bound are dropped. So few cells stay per point,
    however far its nearest place is, and every join is on a cell number.
    """
    found = points.withColumns({f"p{axis}": value for axis, value in on_sphere().items()})
    found = found.withColumn("cell", F.lit(0).cast("long"))
    per_point = Window.partitionBy("latitude", "longitude")
    for level in range(1, SEARCH_LEVELS + 1):
        width = 2 / (1 << (BITS_PER_LEVEL * level))
        corner = [(_axis_cell(axis, level) * width - 1).alias(f"from_{axis}") for axis in "xyz"]
        cells = (
            places.groupBy(_cell(level - 1).alias("cell"), _cell(level).alias("inner"), *corner)
            .agg(F.min(F.struct("x", "y", "z")).alias("place"))
        )
        if level == 1:
            # At most 8 x 8 x 8 rows, whatever the data; all points start in one cell.
            cells = F.broadcast(cells)
        beyond = sum(
            F.pow(
                F.greatest(
                    F.col(f"from_{a}") - F.col(f"p{a}"),
                    F.col(f"p{a}") - F.col(f"from_{a}") - width,
                    F.lit(0.0),
                ),
                2,
            )
            for a in "xyz"
        )
        reached = sum(F.pow(F.col(f"place.{a}") - F.col(f"p{a}"), 2) for a in "xyz")
        found = (
            found.join(cells, "cell")
            .withColumn("bound", F.min(F.sqrt(reached)).over(per_point))
            # Rounding must not drop the cell of an equally near place.
            .where(F.sqrt(beyond) <= F.col("bound") + 1e-12)
            .select("latitude", "longitude", "px", "py", "pz", F.col("inner").alias("cell"))
        )
    there = places.select(
        _cell(SEARCH_LEVELS).alias("cell"),
        F.col("latitude").alias("to_latitude"),
        F.col("longitude").alias("to_longitude"),
        "state",
    )
    # Distances that agree to a micrometre are equal, so the first state wins.
    best = F.min(F.struct(F.round(distance_km(), 9).alias("distance_km"), "state"))
    return (
        found.join(there, "cell")
        .groupBy("latitude", "longitude")
        .agg(best.alias("best"))
        .select("latitude", "longitude", "best.state", "best.distance_km")
    )


def distance_km() -> Column:
    """Great-circle distance from (latitude, longitude) to (to_latitude, to_longitude)."""
    latitude, to_latitude = F.radians("latitude"), F.radians("to_latitude")
    across = F.radians(F.col("to_longitude") - F.col("longitude"))
    haversine = F.pow(F.sin((to_latitude - latitude) / 2), 2) + F.cos(latitude) * F.cos(
        to_latitude
    ) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
