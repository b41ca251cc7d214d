"""DuckDB SQL equivalents of the queries in :mod:`aftertaste.plans.topics`."""

from aftertaste.plans.common_sql import BUSINESS_TOPICS

REVIEW_TOPICS = f"""
SELECT topic, count(*) AS review_count,
       row_number() OVER (ORDER BY count(*) DESC, topic) AS topic_rank
FROM {BUSINESS_TOPICS} JOIN reviews USING (business_id) GROUP BY topic
"""

TOPIC_PAIRS = f"""
SELECT a.topic AS topic_a, b.topic AS topic_b, count(DISTINCT business_id) AS business_count,
       count(review_id) AS review_count, avg(stars) AS average_stars
FROM {BUSINESS_TOPICS} a JOIN {BUSINESS_TOPICS} b USING (business_id)
LEFT JOIN reviews USING (business_id)
WHERE a.topic < b.topic GROUP BY ALL
"""

TOPIC_FAMILIES = f"""
WITH RECURSIVE
sizes AS (SELECT topic, count(*) AS listings FROM {BUSINESS_TOPICS} GROUP BY topic),
shared AS (
    SELECT a.topic AS source, b.topic AS target, count(*) AS together
    FROM {BUSINESS_TOPICS} a JOIN {BUSINESS_TOPICS} b USING (business_id) GROUP BY ALL
),
links AS (
    SELECT source, target
    FROM shared JOIN sizes a ON a.topic = source JOIN sizes b ON b.topic = target
    WHERE 5 * together >= a.listings + b.listings - together
),
reachable(topic, other) AS (
    SELECT topic, topic FROM sizes
    UNION SELECT topic, target FROM reachable JOIN links ON other = source
),
families AS (SELECT topic, min(other) AS family, count(*) AS family_size FROM reachable GROUP BY 1),
tallies AS (
    SELECT family, count(review_id) AS family_reviews
    FROM (SELECT DISTINCT family, business_id FROM families JOIN {BUSINESS_TOPICS} USING (topic))
    LEFT JOIN reviews USING (business_id) GROUP BY family
)
SELECT topic, family, family_size, family_reviews FROM families JOIN tallies USING (family)
"""
