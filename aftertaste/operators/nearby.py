"""Compare each restaurant with nearby restaurants of the same cuisine.

Coordinates are mapped to the unit sphere and bucketed into a 3D grid, so the poles and the date
line need no special handling. The spatial join probes only the eight cells around each location.
Restaurants with the same location and rating are aggregated into one row before the join.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    floor,
    inline,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from aftertaste.operators.joins import lookup_join
from aftertaste.operators.keys import deduplicate_reviews
from aftertaste.workspace import materialize

EARTH_RADIUS_KM = 6371.0

_LOCATION_KEYS = ["category", "latitude", "longitude", "level"]
_AXES = ("x", "y", "z")


def compare_with_neighbours(
    restaurants: DataFrame, reviews: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """For each restaurant with valid coordinates, return its average stars, the count and average
    of rated same-cuisine competitors within ``radius_km``, and its ``local_rank`` among them.
    """
    if radius_km < 0:
        raise ValueError(f"radius_km must not be negative, not {radius_km}")
    rated_reviews = deduplicate_reviews(
        reviews.filter(col("stars").isNotNull()), "business_id", "stars"
    )
    avg_ratings = rated_reviews.groupBy("business_id").agg(
        avg("stars").alias("average_stars")
    )
    geocoded = restaurants.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    geocoded = geocoded.select("business_id", "category", "latitude", "longitude")
    rating_key = coalesce(F.round("average_stars", 9), lit(-math.inf))
    geocoded = materialize(
        geocoded.join(avg_ratings, "business_id", "left").withColumn(
            "level", rating_key
        )
    )
    locations = geocoded.groupBy(*_LOCATION_KEYS).agg(
        count("*").alias("restaurants"),
        count("average_stars").alias("rated"),
        F.sum("average_stars").alias("star_sum"),
    )
    neighbour_stats = materialize(
        _aggregate_neighbours(materialize(locations), radius_km)
    )

    # A rated restaurant is included in its own neighbour totals, so subtract its contribution.
    own_stars = col("average_stars")
    is_rated = col("average_stars").isNotNull()
    competitor_count = col("rated") - is_rated.cast("long")
    return lookup_join(
        geocoded, neighbour_stats, _LOCATION_KEYS, key_rows="restaurants"
    ).select(
        "business_id",
        "category",
        own_stars,
        competitor_count.alias("competitor_count"),
        try_divide(col("star_sum") - zeroifnull(own_stars), competitor_count).alias(
            "competitor_stars"
        ),
        when(is_rated, col("better") + 1).alias("local_rank"),
    )


def _aggregate_neighbours(locations: DataFrame, radius_km: float) -> DataFrame:
    """Aggregate the restaurants within ``radius_km`` of each location: the number ``rated``, their
    ``star_sum``, and the number with a higher rating (``better``).
    """
    chord_length = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    cell_size = 2 * chord_length + 1e-9
    lat = radians("latitude")
    lon = radians("longitude")
    point = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    locations = locations.withColumns(dict(zip(_AXES, point)))

    def get_grid_cell(offsets: tuple[float, ...]) -> Column:
        indices = [
            floor(col(axis) / cell_size + offset)
            for axis, offset in zip(_AXES, offsets)
        ]
        return struct(
            *(index.alias(f"cube_{axis}") for index, axis in zip(indices, _AXES))
        )

    neighbour = struct(*_AXES, "level", "rated", "star_sum").alias("other")
    candidates = locations.filter("rated > 0").select(
        "category", neighbour, inline(array(get_grid_cell((0, 0, 0))))
    )
    probes = locations.select(
        "*", inline(array(*map(get_grid_cell, product((-0.5, 0.5), repeat=3))))
    )
    pairs = lookup_join(
        probes, candidates, ["category", *(f"cube_{axis}" for axis in _AXES)], "left"
    )
    in_radius = (
        sqrt(sum((col(axis) - col("other")[axis]) ** 2 for axis in _AXES))
        <= chord_length
    )

    def sum_if(field: str, condition: Column) -> Column:
        return F.sum(when(condition, col("other")[field]).otherwise(0))

    return pairs.groupBy(*_LOCATION_KEYS, "restaurants").agg(
        sum_if("rated", in_radius).alias("rated"),
        sum_if("star_sum", in_radius).alias("star_sum"),
        sum_if("rated", in_radius & (col("other.level") > col("level"))).alias(
            "better"
        ),
    )
