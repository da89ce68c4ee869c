"""DuckDB reference SQL for the final results of the streaming queries, computed over the full tables."""

from sparkmine.plans.groups_sql import STAR_CENTERS
from sparkmine.plans.ratings_sql import LATEST_RATINGS_CTE, VALID_RATING_FILTER
from sparkmine.plans.recommenders_sql import MEANS_CTE
from sparkmine.plans.text_sql import TFIDF_CTES

_DEDUPLICATED_FEED_CTE = f"feed AS (SELECT DISTINCT ON (rating_id) * FROM rating_feed WHERE {VALID_RATING_FILTER})"

BUSINESS_MEANS = f"""
WITH {_DEDUPLICATED_FEED_CTE} SELECT business_id, count(*) AS ratings, avg(stars) AS mean_stars FROM feed GROUP BY ALL
"""

LATEST_RATINGS = f"WITH {LATEST_RATINGS_CTE} SELECT * FROM latest"

DAILY_ERRORS = f"""
WITH {_DEDUPLICATED_FEED_CTE}, {MEANS_CTE},
errors AS (
    SELECT rated_at::DATE AS rated_day, round(abs(stars - coalesce(user_mean, business_mean, 3)), 9) AS gap
    FROM feed LEFT JOIN user_means USING (user_id) LEFT JOIN business_means USING (business_id)
    WHERE rated_at IS NOT NULL
)
SELECT rated_day, count(*) AS ratings, sqrt(avg(gap * gap)) AS rmse,
       count(*) FILTER (gap < 1) AS errors_0, count(*) FILTER (gap >= 1 AND gap < 2) AS errors_1,
       count(*) FILTER (gap >= 2 AND gap < 3) AS errors_2, count(*) FILTER (gap >= 3 AND gap < 4) AS errors_3,
       count(*) FILTER (gap >= 4) AS errors_4
FROM errors GROUP BY rated_day
"""

WORD_STATISTICS = (
    f"WITH {TFIDF_CTES} SELECT word, occurrences, doc_freq, idf FROM scores"
)

CLUSTER_TOTALS = f"""
WITH {STAR_CENTERS}
SELECT cluster_id, count(*) AS cluster_size, sqrt(sum(sq_distance)) AS cluster_error FROM assigned_0 GROUP BY ALL
"""
