"""DuckDB SQL reference queries for :mod:`aftertaste.plans.restaurants`."""

from aftertaste.functions.listings import REVISED_CUISINE_RULES
from aftertaste.plans.common_sql import (
    BUSINESS_TOPICS,
    CUISINE,
    IN_US,
    IS_US_RESTAURANT,
    RESTAURANTS,
    first_match_sql,
)

# The index column is omitted because its values are nondeterministic.
US_RESTAURANTS_WITHOUT_INDEX = f"""
SELECT business_id, business_name, city, state, avg_star AS stars, categories, category
FROM {RESTAURANTS}
"""

RESTAURANT_REVIEWS = f"""
SELECT review_id, business_id, business_name, state, category, avg_star, stars AS review_star,
       user_id, review_date, text
FROM reviews JOIN {RESTAURANTS} USING (business_id)
"""

_COUNTS = (
    "count(DISTINCT business_id) AS business_count, count(review_id) AS review_count"
)

_STAGES = {
    "listed": "true",
    "us": IN_US,
    "restaurant": IS_US_RESTAURANT,
    "cuisine": f"{IS_US_RESTAURANT} AND {CUISINE} IS NOT NULL",
}

RESTAURANT_SELECTION_FUNNEL = "UNION ALL".join(f"""
SELECT '{stage}' AS stage, {_COUNTS}
FROM businesses LEFT JOIN reviews USING (business_id) WHERE {condition}
""" for stage, condition in _STAGES.items())

UNCLASSIFIED_RESTAURANT_TAGS = f"""
SELECT topic, {_COUNTS}
FROM businesses JOIN {BUSINESS_TOPICS} USING (business_id) LEFT JOIN reviews USING (business_id)
WHERE {IS_US_RESTAURANT} AND {CUISINE} IS NULL AND topic <> 'Restaurants'
GROUP BY topic
"""

CUISINE_RULE_CHANGE = f"""
SELECT coalesce({CUISINE}, 'none') AS old_category,
       coalesce({first_match_sql(REVISED_CUISINE_RULES)}, 'none') AS new_category, {_COUNTS}
FROM businesses LEFT JOIN reviews USING (business_id)
WHERE {IS_US_RESTAURANT} GROUP BY ALL
"""
