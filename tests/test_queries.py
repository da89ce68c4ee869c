"""Tests that deterministic queries match their DuckDB reference SQL and that no plan uses unscalable operators."""

import re
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from sparkmine.plans import (
    document_clusters,
    groups,
    groups_sql,
    itemsets,
    itemsets_sql,
    loads,
    loads_sql,
    ratings,
    ratings_sql,
    recommenders,
    recommenders_sql,
    salaries,
    salaries_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    word_clusters,
    word_clusters_sql,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_tables_equal,
    data_dir,
    get_physical_plan,
    run_duckdb_sql,
)

QUERIES_WITH_REFERENCE_SQL = {
    salaries.salary_count_report: salaries_sql.SALARY_COUNTS,
    salaries.salary_stats_report: salaries_sql.NUMBERED_SALARY_STATS,
    salaries.annual_salaries: salaries_sql.ANNUAL_SALARIES,
    salaries.salary_type_counts: salaries_sql.SALARY_TYPE_COUNTS,
    salaries.salary_count_file: salaries_sql.SALARY_COUNT_LINES,
    loads.survey_csv_load: loads_sql.PARSED_RESPONSE_LINES,
    loads.rating_lines_load: loads_sql.PARSED_RATING_LINES,
    loads.basket_lines_load: loads_sql.BASKET_LOAD_SUMMARY,
    loads.corpus_line_numbering: loads_sql.NUMBERED_CORPUS_LINES,
    ratings.id_dictionaries: ratings_sql.ID_DICTIONARIES,
    ratings.encoded_ratings: ratings_sql.ENCODED_RATINGS,
    ratings.rating_pool_slices: ratings_sql.POOL_SLICES,
    ratings.mean_ratings: ratings_sql.MEAN_RATINGS,
    ratings.co_ratings: ratings_sql.CO_RATINGS,
    ratings.user_similarity: ratings_sql.USER_SIMILARITY,
    ratings.compact_similarity_graph: ratings_sql.COMPACT_GRAPH,
    ratings.user_top_neighbors: ratings_sql.TOP_NEIGHBORS,
    ratings.approx_similar_users: ratings_sql.LIKE_MINDED_USERS,
    ratings.ratings_upsert: ratings_sql.MERGED_RATINGS,
    ratings.user_similarity_refresh: ratings_sql.REFRESHED_SIMILARITY,
    recommenders.cold_start_pairs: recommenders_sql.COLD_START_PAIRS,
    recommenders.fallback_predictions: recommenders_sql.BASELINE_PREDICTIONS,
    recommenders.fallback_error_report: recommenders_sql.BASELINE_ERRORS,
    recommenders.fallback_prediction_file: recommenders_sql.BASELINE_PREDICTION_LINES,
    recommenders.neighbor_ratings: recommenders_sql.NEIGHBOR_RATINGS,
    recommenders.user_cf_rating_predictions: recommenders_sql.USER_CF_PREDICTIONS,
    recommenders.user_cf_nearest_predictions: recommenders_sql.NEAREST_NEIGHBOR_PREDICTIONS,
    recommenders.user_cf_legacy_predictions: recommenders_sql.LEGACY_PREDICTIONS,
    recommenders.user_cf_error_report: recommenders_sql.USER_CF_ERRORS,
    recommenders.user_cf_errors: recommenders_sql.SCORED_USER_CF_PREDICTIONS,
    itemsets.basket_sets: itemsets_sql.BASKET_SETS,
    itemsets.frequent_items: itemsets_sql.FREQUENT_ITEMS,
    itemsets.frequent_itemsets_report: itemsets_sql.FREQUENT_ITEMSETS,
    itemsets.itemset_report_lines: itemsets_sql.REPORT_LINES,
    itemsets.son_chunk_candidates: itemsets_sql.CHUNK_CANDIDATES,
    itemsets.son_frequent_itemsets: itemsets_sql.FREQUENT_ITEMSETS,
    itemsets.watched_set_support: itemsets_sql.WATCHED_SUPPORT,
    itemsets.maximal_itemsets: itemsets_sql.MAXIMAL_ITEMSETS,
    itemsets.association_rules: itemsets_sql.ASSOCIATION_RULES,
    itemsets.basket_item_suggestions: itemsets_sql.ITEM_SUGGESTIONS,
    itemsets.co_rated_business_sets: itemsets_sql.CO_RATED_SETS,
    itemsets.frequent_word_sets: itemsets_sql.WORD_SETS,
    itemsets.frequent_itemsets_refresh: itemsets_sql.ITEMSET_TRENDS,
    text.corpus_stats: text_sql.CORPUS_STATS,
    text.word_counts_ranked: text_sql.RANKED_WORD_COUNTS,
    text.term_frequencies: text_sql.TERM_FREQUENCIES,
    text.word_idf: text_sql.WORD_IDF,
    text.word_tfidf_scores: text_sql.WORD_TFIDF,
    text.document_keywords: text_sql.DOCUMENT_KEYWORDS,
    text.hashed_term_counts: text_sql.HASHED_COUNTS,
    text.hashed_tfidf_vectors: text_sql.HASHED_TFIDF,
    word_clusters.word_clusters_by_count: word_clusters_sql.CLUSTERS_BY_COUNT,
    word_clusters.word_clusters_by_tfidf: word_clusters_sql.CLUSTERS_BY_LEGACY_TFIDF,
    word_clusters.word_seed_assignment: word_clusters_sql.SEED_ASSIGNMENT,
    word_clusters.word_kmeans_assignments: word_clusters_sql.ASSIGNMENT_BY_MEAN_TFIDF,
    groups.group_top_words: groups_sql.TOP_WORDS,
    groups.group_word_counts: groups_sql.WORD_COUNTS,
    groups.group_members: groups_sql.MEMBERS,
    groups.group_centers: groups_sql.CENTERS,
    groups.group_cluster_report: groups_sql.CLUSTER_REPORT,
    groups.group_silhouette_report: groups_sql.SILHOUETTES,
    groups.nearest_center_assignment: groups_sql.NEAREST_CENTERS,
    groups.document_kmeans_warm_start: groups_sql.WARM_START_ASSIGNMENT,
    streams.stream_salary_stats: salaries_sql.SALARY_STATS,
    streams.stream_business_means: streams_sql.BUSINESS_MEANS,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS,
    streams.stream_daily_prediction_error: streams_sql.DAILY_ERRORS,
    streams.stream_watched_set_support: itemsets_sql.WATCHED_SUPPORT,
    streams.stream_word_statistics: streams_sql.WORD_STATISTICS,
    streams.stream_cluster_assignment: streams_sql.CLUSTER_TOTALS,
}

# Queries whose results depend on model fitting, a sketch or the partitioning. Other tests check their results.
QUERIES_WITHOUT_REFERENCE_SQL = [
    salaries.partition_layout_report,
    salaries.country_keyed_partitions,
    salaries.approx_salary_quantiles,
    salaries.response_partition_profile,
    recommenders.als_rating_predictions,
    recommenders.als_error_report,
    recommenders.als_factors,
    recommenders.als_user_fold_in,
    recommenders.als_parameter_search,
    recommenders.als_top_recommendations,
    recommenders.als_ranking_report,
    recommenders.recommender_comparison,
    itemsets.approx_frequent_itemsets,
    text.similar_documents,
    text.approx_vocabulary_size,
    text.approx_frequent_words,
    document_clusters.document_kmeans,
    document_clusters.document_bisecting_kmeans,
    document_clusters.document_gaussian_mixture,
    document_clusters.document_kmeans_centers,
    document_clusters.mixture_parameters,
    document_clusters.kmeans_k_sweep,
    document_clusters.embedding_kmeans,
    document_clusters.embedding_mixture_memberships,
    streams.stream_als_scoring,
    streams.stream_online_kmeans,
]

# Matches cross joins, nested loop joins, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|windowspecdefinition\(\S+ (ASC|DESC)"
)

# Planning and scheduling dominate the runtime on small inputs, so run several queries concurrently.
CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir) -> Iterator[dict[tuple, Future]]:
    """Run the selected queries concurrently and yield a future of (input directory, result, physical plans) for each.

    The plans cover the final result and every DataFrame that the query checkpoints or writes.
    """
    datasets = {
        "generated": (data_dir("sf0.01"), {}),
        "odd": (odd_dir, CLUSTER_LIKE_SETTINGS),
    }
    df_class = type(spark.range(0))
    thread_state = threading.local()
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def recording_checkpoint(df: DataFrame) -> DataFrame:
        getattr(thread_state, "plans", []).append(get_physical_plan(df))
        return original_checkpoint(df)

    def recording_write(df: DataFrame) -> DataFrameWriter:
        getattr(thread_state, "plans", []).append(get_physical_plan(df))
        return original_write(df)

    def run_query(
        query: Callable, dataset_name: str
    ) -> tuple[str, pa.Table, list[str]]:
        input_dir, settings = datasets[dataset_name]
        session, thread_state.plans = spark.newSession(), []
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = query(session, input_dir)
        return (
            input_dir,
            result_df.toArrow(),
            [*thread_state.plans, get_physical_plan(result_df)],
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", recording_checkpoint)
        patch.setattr(df_class, "write", property(recording_write))
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL, ids=lambda query: query.__name__
)
@pytest.mark.parametrize("tables", ["generated", "odd"])
def test_query_matches_reference_sql_and_has_scalable_plans(runs, query, tables):
    input_dir, result, plans = runs[query, tables].result()
    assert_tables_equal(
        result, run_duckdb_sql(QUERIES_WITH_REFERENCE_SQL[query], input_dir)
    )
    for plan in plans:
        assert not UNSCALABLE_OPERATOR_PATTERN.search(plan), plan


@pytest.mark.parametrize(
    "query", QUERIES_WITHOUT_REFERENCE_SQL, ids=lambda query: query.__name__
)
@pytest.mark.parametrize("tables", ["odd"])
def test_query_returns_rows_and_has_scalable_plans(runs, query, tables):
    _, result, plans = runs[query, tables].result()
    assert result.num_rows > 0
    for plan in plans:
        assert not UNSCALABLE_OPERATOR_PATTERN.search(plan), plan
