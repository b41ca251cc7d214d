"""Restaurant recommendations based on popularity in the areas a user has visited.

A user's next liked restaurant is modelled as a mixture over the cities and states of their past
reviews plus a global component, with probability proportional to popularity within each area.
Only the top few restaurants in each of a user's areas are scored, so the cost scales with the
number of reviews and avoids a cross join of users and restaurants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    lower,
    sequence,
    trim,
    zeroifnull,
)

from aftertaste.functions.ratings import POSITIVE, has_polarity
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.ordering import number_rows, top_per_group
from aftertaste.operators.restaurants import join_businesses
from aftertaste.operators.sizing import estimate_task_count
from aftertaste.workspace import materialize

# Popularity added per visit, also used as every restaurant's baseline. A liked visit adds 1 more.
_VISIT_WEIGHT = 0.3

# Candidates generated per area for each requested recommendation.
_CANDIDATE_MULTIPLIER = 2

PROPOSALS_PER_TASK = 500_000


def recommend(restaurants: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return ``k`` unseen restaurants per reviewer of ``restaurants``, or all if fewer remain."""
    catalog = restaurants.select("business_id", _area_keys().alias("areas"))
    grouped_reviews = reviews.filter(col("user_id").isNotNull()).groupBy(
        "user_id", "business_id"
    )
    visits = grouped_reviews.agg(bool_or(has_polarity(POSITIVE)).alias("liked"))
    visits = materialize(join_businesses(visits, catalog, "areas"))
    visit_score = count_if("liked") + _VISIT_WEIGHT * count("*")
    visit_score = visits.groupBy("business_id").agg(visit_score.alias("popularity"))
    catalog = catalog.join(visit_score, "business_id", "left")
    popularity = zeroifnull("popularity") + _VISIT_WEIGHT
    catalog = materialize(catalog.withColumn("popularity", popularity))

    # Spark would size partitions by the visits, but each one fans out into dozens of candidates.
    candidates_per_visit = 2 * _CANDIDATE_MULTIPLIER * k + k + 2
    num_partitions = estimate_task_count(
        reviews.sparkSession, visits.count() * candidates_per_visit, PROPOSALS_PER_TASK
    )
    max_visits = (
        visits.groupBy("user_id").count().agg(zeroifnull(F.max("count"))).head()[0]
    )
    visits = visits.repartition(num_partitions, "user_id")

    seen = visits.select(
        "user_id", "business_id", lit(None).cast("double").alias("chance")
    )
    candidates = _get_local_candidates(catalog, visits, k).unionByName(
        _get_global_candidates(catalog, visits, max_visits, k)
    )
    candidates_with_seen = candidates.unionByName(seen).repartition(
        num_partitions, "user_id"
    )
    scored = candidates_with_seen.groupBy("user_id", "business_id").agg(
        F.sum(col("chance").cast("decimal(28, 18)")).alias("chance"),
        bool_or(isnull("chance")).alias("is_seen"),
    )
    order = [desc("chance"), "business_id"]
    top_k = top_per_group(
        scored.filter("NOT is_seen"), ["user_id"], order, k, "recommendation_rank"
    )
    return top_k.select("user_id", "business_id", "recommendation_rank")


def _area_keys() -> Column:
    city_key = concat_ws("/", "state", coalesce(lower(trim("city")), lit("")))
    return array("state", city_key)


def _get_local_candidates(catalog: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Score the top restaurants in each visit's city and state, splitting its weight equally."""
    area_restaurants = catalog.select(
        explode("areas").alias("area"), "business_id", "popularity"
    )
    totals = area_restaurants.groupBy("area").agg(
        F.round(F.sum("popularity"), 1).alias("total")
    )
    order = [desc("popularity"), "business_id"]
    top_restaurants = top_per_group(
        area_restaurants, ["area"], order, _CANDIDATE_MULTIPLIER * k, "place"
    )
    top_restaurants = materialize(top_restaurants.join(totals, "area"))
    user_areas = visits.select("user_id", explode("areas").alias("area")).groupBy(
        "user_id", "area"
    )
    score = (col("count") / 2 * col("popularity") / col("total")).alias("chance")
    candidates = lookup_join(user_areas.count(), top_restaurants, ["area"])
    return candidates.select("user_id", "business_id", score)


def _get_global_candidates(
    catalog: DataFrame, visits: DataFrame, max_visits: int, k: int
) -> DataFrame:
    """Score the most popular restaurants overall, with the weight of a single visit.

    Each user gets enough candidates to leave ``k`` after excluding those they have reviewed.
    """
    ranked = number_rows(
        catalog.drop("areas"), [desc("popularity"), "business_id"], "place"
    )
    ranked = materialize(ranked.filter(col("place") <= max_visits + k))
    ranks = explode(sequence(lit(1), col("count") + k)).alias("place")
    user_ranks = visits.groupBy("user_id").count().select("user_id", ranks)
    total = catalog.select(F.round(F.sum("popularity"), 1)).scalar()
    score = (col("popularity") / total).alias("chance")
    return lookup_join(user_ranks, ranked, ["place"]).select(
        "user_id", "business_id", score
    )
