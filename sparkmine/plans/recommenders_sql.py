"""DuckDB reference SQL for the prediction queries that do not need a fitted model."""

from sparkmine.plans.ratings_sql import (
    ENCODED_IDS_CTE,
    RATINGS_CTE,
    VALID_RATING_FILTER,
    similarity_sql,
)

MEANS_CTE = f"""{RATINGS_CTE},
user_means AS (SELECT user_id, avg(stars) AS user_mean FROM train GROUP BY ALL),
business_means AS (SELECT business_id, avg(stars) AS business_mean FROM train GROUP BY ALL)"""

_PAIRS_CTE = f"""{MEANS_CTE},
test AS (SELECT * FROM test_ratings WHERE {VALID_RATING_FILTER}),
pairs AS (
    SELECT *, coalesce(user_mean, business_mean, 3) AS fallback,
           CASE WHEN user_mean IS NOT NULL THEN 'user' WHEN business_mean IS NOT NULL THEN 'business' ELSE 'default' END
               AS fallback_tier
    FROM (SELECT user_id, business_id, count(*) AS test_rows FROM test GROUP BY ALL)
    LEFT JOIN user_means USING (user_id) LEFT JOIN business_means USING (business_id)
)"""


def _evidence_cte(ratings_table: str) -> str:
    return f"""
evidence AS (
    SELECT pairs.user_id, pairs.business_id, user_b AS neighbor_id, weight, rater.stars AS neighbor_stars,
           mean_b AS neighbor_mean
    FROM pairs JOIN {ratings_table} rater ON rater.business_id = pairs.business_id
    JOIN {similarity_sql(ratings_table)} ON user_a = pairs.user_id AND user_b = rater.user_id
)"""


def _predictions_sql(neighbors_query: str, zero_offset: float = 0) -> str:
    return f"""
offsets AS (
    SELECT user_id, business_id, count(*) AS neighbors,
           coalesce(sum(weight * (neighbor_stars - neighbor_mean)) / nullif(sum(abs(weight)), 0), {zero_offset})
               AS shift
    FROM ({neighbors_query}) GROUP BY ALL
),
predictions AS (
    SELECT user_id, business_id, if(shift IS NULL, fallback_tier, 'neighbors') AS tier,
           coalesce(neighbors, 0)::INT AS neighbors, round(coalesce(user_mean + shift, fallback), 9) AS unclamped,
           if(unclamped <= 0, 0.3, least(unclamped, 5)) AS prediction
    FROM pairs LEFT JOIN offsets USING (user_id, business_id)
)"""


def _error_histogram_sql(predictions_query: str) -> str:
    return f"""
WITH errors AS (
    SELECT round(abs(stars - prediction), 9) AS gap
    FROM test_ratings JOIN ({predictions_query}) USING (user_id, business_id) WHERE {VALID_RATING_FILTER}
)
SELECT bucket::INT AS bucket, (SELECT count(*) FROM errors WHERE least(floor(gap), 4) = bucket) AS ratings,
       (SELECT sqrt(avg(gap * gap)) FROM errors) AS rmse
FROM range(5) AS buckets(bucket)
"""


_WEIGHTED_NEIGHBORS = "SELECT * FROM evidence WHERE weight <> 0"

_NEAREST_NEIGHBORS = """
    SELECT * FROM evidence WHERE weight > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY round(weight, 9) DESC, neighbor_id) <= 20
"""

_LATER_NEIGHBORS = """
    SELECT evidence.* FROM evidence
    JOIN user_nos own ON own.user_id = evidence.user_id JOIN user_nos other ON other.user_id = neighbor_id
    WHERE other.user_no - own.user_no > 0
"""

COLD_START_PAIRS = f"""
WITH {_PAIRS_CTE}
SELECT user_id, business_id,
       CASE fallback_tier WHEN 'user' THEN 'new_business' WHEN 'business' THEN 'new_user' ELSE 'both_new' END AS reason,
       test_rows
FROM pairs WHERE user_mean IS NULL OR business_mean IS NULL
"""

BASELINE_PREDICTIONS = f"""
WITH {_PAIRS_CTE} SELECT user_id, business_id, fallback_tier AS tier, fallback AS prediction FROM pairs
"""

BASELINE_ERRORS = _error_histogram_sql(BASELINE_PREDICTIONS)

BASELINE_PREDICTION_LINES = f"""
SELECT 0::BIGINT AS line_id, 'UserId,BusinessId,Pred_rating' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY user_id, business_id), concat_ws(',', user_id, business_id, round(prediction, 9))
FROM ({BASELINE_PREDICTIONS})
"""

NEIGHBOR_RATINGS = f"WITH {_PAIRS_CTE}, {_evidence_cte('train')} SELECT * FROM evidence"

USER_CF_PREDICTIONS = f"""
WITH {_PAIRS_CTE}, {_evidence_cte("train")}, {_predictions_sql(_WEIGHTED_NEIGHBORS)}
SELECT user_id, business_id, tier, prediction FROM predictions
"""

SCORED_USER_CF_PREDICTIONS = f"""
SELECT line_no, user_id, business_id, stars, tier, prediction, round(abs(stars - prediction), 9) AS "error"
FROM test_ratings JOIN ({USER_CF_PREDICTIONS}) USING (user_id, business_id) WHERE {VALID_RATING_FILTER}
"""

USER_CF_ERRORS = _error_histogram_sql(USER_CF_PREDICTIONS)

NEAREST_NEIGHBOR_PREDICTIONS = f"""
WITH {_PAIRS_CTE}, {_evidence_cte("train")}, {_predictions_sql(_NEAREST_NEIGHBORS)}
SELECT user_id, business_id, neighbors, prediction FROM predictions
"""

LEGACY_PREDICTIONS = f"""
WITH {_PAIRS_CTE}, {ENCODED_IDS_CTE}, {_evidence_cte("train")}, {_predictions_sql(_LATER_NEIGHBORS, zero_offset=3)}
SELECT user_id, business_id, prediction FROM predictions
"""
