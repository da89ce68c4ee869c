"""DuckDB reference SQL for the rating queries."""

VALID_RATING_FILTER = "user_id <> '' AND business_id <> '' AND stars BETWEEN 1 AND 5"

RATINGS_CTE = f"""
train AS (SELECT user_id, business_id, avg(stars) AS stars FROM train_ratings WHERE {VALID_RATING_FILTER} GROUP BY ALL)"""

ENCODED_IDS_CTE = f"""
labeled AS (
    SELECT 'test' AS origin, * FROM test_ratings WHERE {VALID_RATING_FILTER}
    UNION ALL SELECT 'train', * FROM train_ratings WHERE {VALID_RATING_FILTER}
),
placed AS (SELECT *, row_number() OVER (ORDER BY origin = 'train', line_no) AS place FROM labeled),
user_nos AS (SELECT user_id, row_number() OVER (ORDER BY min(place)) AS user_no FROM placed GROUP BY user_id),
business_nos AS (
    SELECT business_id, row_number() OVER (ORDER BY min(place)) AS business_no FROM placed GROUP BY business_id
),
pool_rows AS (
    SELECT origin, line_no, user_no, user_id, business_id, stars FROM labeled JOIN user_nos USING (user_id)
    WHERE if(origin = 'train', user_no < 14000, user_no > 5800)
)"""

LATEST_RATINGS_CTE = f"""
latest AS (
    SELECT user_id, business_id, rating_id, stars, count(*) OVER pair AS versions
    FROM (SELECT DISTINCT ON (rating_id) * FROM rating_feed WHERE {VALID_RATING_FILTER})
    WINDOW pair AS (PARTITION BY user_id, business_id)
    QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1
)"""

_MERGED_CTE = """
merged AS (
    SELECT user_id, business_id, coalesce(latest.stars, train.stars) AS stars, rating_id,
           CASE WHEN rating_id IS NULL THEN 'kept' WHEN train.stars IS NULL THEN 'inserted' ELSE 'updated' END
               AS outcome
    FROM train FULL JOIN latest USING (user_id, business_id)
)"""


def similarity_sql(ratings_table: str) -> str:
    """Build a subquery for the Pearson similarity between distinct users, with each pair in both directions."""
    return f"""(
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared, avg(a.stars) AS mean_a, avg(b.stars) AS mean_b,
           if(abs(covar_pop(a.stars, b.stars)) <= 1e-9, 0, corr(a.stars, b.stars)) AS weight
    FROM {ratings_table} a JOIN {ratings_table} b ON a.business_id = b.business_id AND a.user_id <> b.user_id
    GROUP BY ALL
)"""


ID_DICTIONARIES = f"""
WITH {ENCODED_IDS_CTE}
SELECT 'user' AS kind, user_id AS text_id, user_no AS id_no FROM user_nos
UNION ALL SELECT 'business', * FROM business_nos
"""

ENCODED_RATINGS = f"""
WITH {ENCODED_IDS_CTE}
SELECT origin, line_no, user_no, business_no, stars, user_id, business_id
FROM labeled JOIN user_nos USING (user_id) JOIN business_nos USING (business_id)
"""

POOL_SLICES = f"WITH {ENCODED_IDS_CTE} SELECT * FROM pool_rows"

MEAN_RATINGS = f"""
WITH {RATINGS_CTE}
SELECT 'user' AS kind, user_id AS text_id, count(*) AS ratings, avg(stars) AS mean_stars FROM train GROUP BY ALL
UNION ALL SELECT 'business', business_id, count(*), avg(stars) FROM train GROUP BY ALL
"""

CO_RATINGS = f"""
WITH {RATINGS_CTE}
SELECT a.user_id AS user_a, b.user_id AS user_b, business_id, a.stars AS stars_a, b.stars AS stars_b
FROM train a JOIN train b USING (business_id) WHERE a.user_id < b.user_id
"""

USER_SIMILARITY = (
    f"WITH {RATINGS_CTE} SELECT * FROM {similarity_sql('train')} WHERE user_a < user_b"
)

COMPACT_GRAPH = f"""
WITH {RATINGS_CTE},
raters AS (SELECT business_id, count(*) > max(count(*)) OVER () // 2 AS is_popular FROM train GROUP BY business_id),
rated AS (SELECT * FROM train JOIN raters USING (business_id)),
profiles AS (
    SELECT user_id, list((business_id, stars) ORDER BY business_id) FILTER (is_popular) AS profile,
           if(count(*) > 5000, user_id, NULL) AS heavy_user
    FROM rated GROUP BY user_id HAVING bool_or(is_popular)
),
members AS (SELECT user_id, min(user_id) OVER (PARTITION BY profile, heavy_user) AS class_id FROM profiles),
direct AS (
    SELECT DISTINCT a.user_id AS user_a, b.user_id AS user_b
    FROM rated a JOIN rated b USING (business_id) WHERE NOT a.is_popular
),
edges AS {similarity_sql("train")}
SELECT *, false AS is_class, 1::BIGINT AS links FROM edges SEMI JOIN direct USING (user_a, user_b) WHERE user_a < user_b
UNION ALL
SELECT a.class_id, b.class_id, max(shared), max(mean_a), max(mean_b), max(weight), true, count(*)
FROM edges ANTI JOIN direct USING (user_a, user_b)
JOIN members a ON a.user_id = user_a JOIN members b ON b.user_id = user_b
WHERE (a.class_id, user_a) < (b.class_id, user_b) GROUP BY a.class_id, b.class_id
"""

TOP_NEIGHBORS = f"""
WITH {RATINGS_CTE}, rounded AS (SELECT * REPLACE (round(weight, 9) AS weight) FROM {similarity_sql("train")})
SELECT user_a AS user_id,
       (row_number() OVER (PARTITION BY user_a ORDER BY weight DESC, shared DESC, user_b))::INT AS rank_no,
       user_b AS neighbor_id, shared, weight
FROM rounded WHERE weight > 0 QUALIFY rank_no <= 10
"""

LIKE_MINDED_USERS = f"""
SELECT user_a, user_b, shared, weight FROM ({USER_SIMILARITY}) WHERE shared >= 5 AND round(weight, 9) >= 0.8
"""

MERGED_RATINGS = (
    f"WITH {RATINGS_CTE}, {LATEST_RATINGS_CTE}, {_MERGED_CTE} SELECT * FROM merged"
)

REFRESHED_SIMILARITY = f"""
WITH {RATINGS_CTE}, {LATEST_RATINGS_CTE}, {_MERGED_CTE},
touched AS (
    SELECT DISTINCT least(a.user_id, b.user_id) AS user_a, greatest(a.user_id, b.user_id) AS user_b
    FROM latest a JOIN merged b USING (business_id)
)
SELECT user_a, user_b, current.shared, current.weight, earlier.weight AS old_weight
FROM touched
JOIN {similarity_sql("merged")} current USING (user_a, user_b)
LEFT JOIN {similarity_sql("train")} earlier USING (user_a, user_b)
"""
