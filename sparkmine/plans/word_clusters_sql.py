"""DuckDB reference SQL for the word clustering queries."""

from sparkmine.plans.text_sql import TFIDF_CTES


def _build_assignment_cte(iteration: int) -> str:
    return f"""
assigned_{iteration} AS MATERIALIZED (
    SELECT word, weight, list_position(gaps, list_min(gaps)) AS cluster_id, centroids[cluster_id] AS centroid
    FROM (
        SELECT *, [abs(weight - value) FOR value IN centroids] AS gaps
        FROM (SELECT *, (SELECT list(centroid ORDER BY cluster_id) FROM centroids_{iteration}) AS centroids FROM weights)
    )
)"""


def _build_centroid_update_cte(iteration: int) -> str:
    return f"""
centroids_{iteration + 1} AS MATERIALIZED (
    SELECT cluster_id, coalesce(avg(weight), previous.centroid) AS centroid
    FROM centroids_{iteration} previous LEFT JOIN assigned_{iteration} USING (cluster_id) GROUP BY cluster_id, previous.centroid
)"""


def _build_kmeans_ctes(weight_expr: str, num_iterations: int) -> str:
    iteration_ctes = "".join(
        f",{_build_centroid_update_cte(i)},{_build_assignment_cte(i + 1)}"
        for i in range(num_iterations)
    )
    return f"""{TFIDF_CTES},
weights AS MATERIALIZED (SELECT word, {weight_expr} AS weight FROM scores),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY md5('20181031' || min(word))))::INT AS cluster_id, weight AS centroid,
           min(word) AS name
    FROM weights GROUP BY weight QUALIFY cluster_id <= 5
),{_build_assignment_cte(0)}{iteration_ctes}"""


def _build_report_sql(weight_expr: str) -> str:
    return f"""
WITH {_build_kmeans_ctes(weight_expr, 20)},
clusters AS (
    SELECT cluster_id, last.centroid, count(word) AS cluster_size,
           sqrt(coalesce(sum((weight - last.centroid) ^ 2), 0)) AS cluster_error,
           coalesce(array_to_string(list(word ORDER BY weight DESC, word)[:10], ' '), '') AS terms
    FROM centroids_20 last LEFT JOIN assigned_20 USING (cluster_id) GROUP BY cluster_id, last.centroid
)
SELECT *, sum(cluster_error ^ 2) OVER () AS wsse FROM clusters
"""


CLUSTERS_BY_COUNT = _build_report_sql("occurrences")

CLUSTERS_BY_LEGACY_TFIDF = _build_report_sql("round(last_score, 9)")

SEED_ASSIGNMENT = f"""
WITH {_build_kmeans_ctes("occurrences", 0)} SELECT *, word IN (SELECT name FROM centroids_0) AS is_seed FROM assigned_0
"""

ASSIGNMENT_BY_MEAN_TFIDF = (
    f"WITH {_build_kmeans_ctes('round(mean_score, 9)', 20)} SELECT * FROM assigned_20"
)
