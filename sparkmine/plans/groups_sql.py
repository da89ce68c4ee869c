"""DuckDB reference SQL for the queries on predefined clusters."""

from sparkmine.plans.text_sql import HASHED_VECTOR_CTES, WORDS_CTES

_TOP_WORDS_CTE = """
top_words AS (
    SELECT stars, (row_number() OVER (PARTITION BY stars ORDER BY count(*) DESC, word))::INT AS rank_no, word,
           count(*) AS occurrences
    FROM words WHERE stars IS NOT NULL GROUP BY stars, word QUALIFY rank_no <= 10
)"""


def _cluster_means_sql(assignments_table: str) -> str:
    """Build SQL for the centroid of each cluster. A document with no words adds a row with a null bucket."""
    return f"""
    SELECT cluster_id, bucket, coalesce(sum(tfidf), 0) / size AS center_value
    FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size FROM {assignments_table}) LEFT JOIN vectors USING (doc_id)
    GROUP BY cluster_id, bucket, size"""


def _assignment_cte(step: int) -> str:
    return f"""
distances_{step} AS MATERIALIZED (
    SELECT doc_id, cluster_id, greatest(doc_length + center_length - 2 * coalesce(product, 0), 0) AS sq_distance
    FROM doc_lengths
    JOIN (SELECT cluster_id, sum(center_value ^ 2) AS center_length FROM centers_{step} GROUP BY ALL) USING (cluster_id)
    LEFT JOIN (
        SELECT doc_id, cluster_id, sum(tfidf * center_value) AS product
        FROM vectors JOIN centers_{step} USING (bucket) GROUP BY ALL
    ) USING (doc_id, cluster_id)
),
assigned_{step} AS MATERIALIZED (
    SELECT doc_id, min(cluster_id) AS cluster_id, arg_min(sq_distance, cluster_id) AS sq_distance
    FROM (SELECT * FROM distances_{step} QUALIFY sq_distance <= min(sq_distance) OVER (PARTITION BY doc_id) + 1e-9)
    GROUP BY doc_id
)"""


def _update_centers_cte(step: int) -> str:
    return f"""
centers_{step + 1} AS MATERIALIZED ({_cluster_means_sql(f"assigned_{step}")}
    UNION ALL SELECT * FROM centers_{step} ANTI JOIN assigned_{step} USING (cluster_id)
)"""


STAR_CENTERS = f"""{HASHED_VECTOR_CTES},
given AS (SELECT doc_id, stars AS cluster_id FROM corpus WHERE stars IS NOT NULL),
centers_0 AS MATERIALIZED ({_cluster_means_sql("given")}),
doc_lengths AS MATERIALIZED (
    SELECT doc_id, coalesce(sum(tfidf ^ 2), 0) AS doc_length,
           unnest((SELECT list(DISTINCT cluster_id) FROM given)) AS cluster_id
    FROM corpus LEFT JOIN vectors USING (doc_id) GROUP BY doc_id
),{_assignment_cte(0)}"""

TOP_WORDS = f"WITH {WORDS_CTES}, {_TOP_WORDS_CTE} SELECT * FROM top_words"

WORD_COUNTS = f"""
WITH {WORDS_CTES}
SELECT stars, row_number() OVER (PARTITION BY stars ORDER BY count(*) DESC, word) AS rank_no, word,
       count(*) AS occurrences
FROM words WHERE stars IS NOT NULL GROUP BY stars, word
"""

MEMBERS = """
SELECT doc_id, stars, row_number() OVER (PARTITION BY stars ORDER BY doc_id) AS member_no,
       count(*) OVER (PARTITION BY stars) AS cluster_size
FROM review_texts WHERE text IS NOT NULL AND stars IS NOT NULL
"""

CENTERS = f"""
WITH {STAR_CENTERS} SELECT cluster_id AS stars, bucket, center_value FROM centers_0 WHERE bucket IS NOT NULL
"""

CLUSTER_REPORT = f"""
WITH {STAR_CENTERS}, {_TOP_WORDS_CTE},
errors AS (
    SELECT cluster_id AS stars, count(*) AS cluster_size, sqrt(sum(sq_distance)) AS cluster_error
    FROM given JOIN distances_0 USING (doc_id, cluster_id) GROUP BY ALL
)
SELECT errors.*, coalesce(terms, '') AS terms, sum(cluster_error ^ 2) OVER () AS wsse
FROM errors
LEFT JOIN (SELECT stars, string_agg(word, ' ' ORDER BY rank_no) AS terms FROM top_words GROUP BY ALL) USING (stars)
"""

NEAREST_CENTERS = f"""
WITH {STAR_CENTERS}
SELECT doc_id, stars, cluster_id AS nearest_stars, sq_distance FROM assigned_0 JOIN corpus USING (doc_id)
"""

WARM_START_ASSIGNMENT = f"""
WITH {STAR_CENTERS}{"".join(f",{_update_centers_cte(step)},{_assignment_cte(step + 1)}" for step in range(20))}
SELECT * FROM assigned_20
"""

# Compute silhouette scores directly from the definition, using all pairwise document distances.
SILHOUETTES = f"""
WITH {HASHED_VECTOR_CTES},
members AS MATERIALIZED (
    SELECT doc_id, stars, coalesce(sum(tfidf ^ 2), 0) AS squared_length
    FROM corpus LEFT JOIN vectors USING (doc_id) WHERE stars IS NOT NULL GROUP BY ALL
),
products AS (
    SELECT a.doc_id, b.doc_id AS other_id, sum(a.tfidf * b.tfidf) AS product
    FROM vectors a JOIN vectors b USING (bucket) GROUP BY ALL
),
to_clusters AS (
    SELECT a.doc_id, b.stars AS other_stars, avg(a.squared_length + b.squared_length - 2 * coalesce(product, 0)) AS gap
    FROM members a JOIN members b ON a.doc_id <> b.doc_id
    LEFT JOIN products ON products.doc_id = a.doc_id AND other_id = b.doc_id
    GROUP BY ALL
),
scored AS (
    SELECT doc_id, stars, min(gap) FILTER (other_stars = stars) AS own_distance,
           min(gap) FILTER (other_stars <> stars) AS other_distance,
           greatest(own_distance, other_distance) AS larger,
           coalesce(CASE WHEN larger >= 1e-9 THEN round((other_distance - own_distance) / larger, 6) END, 0)
               AS silhouette
    FROM members LEFT JOIN to_clusters USING (doc_id) GROUP BY doc_id, stars
)
SELECT * EXCLUDE (larger), avg(silhouette) OVER (PARTITION BY stars) AS cluster_silhouette FROM scored
"""
