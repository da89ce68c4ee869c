"""Queries that prepare, summarize and update the ratings."""

from pyspark.sql import DataFrame, SparkSession

from sparkmine.jobs.rating_stores import RatingStore, SimilarityStore
from sparkmine.jobs.ratings import build_and_save_similarity_graph
from sparkmine.operators.batching import split_batches, timestamp_sort_key
from sparkmine.operators.ratings import graph, ids, similarity
from sparkmine.operators.ratings.matrix import (
    PAIR_KEYS,
    USER,
    RatingMatrix,
    average_ratings,
    mean_ratings_by_id,
)
from sparkmine.sources.tables import read_table, table_path
from sparkmine.workspace import new_scratch_path

MERGE_BATCHES = 3

# The legacy neighbor pool contains training rows with a user index below the first bound
# and test rows with a user index above the second.
POOL_TRAIN_BELOW = 14000
POOL_TEST_ABOVE = 5800


def training_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Build the rating matrix from valid training ratings, averaging duplicate user-business pairs."""
    return RatingMatrix.from_rows(read_table(spark, data_dir, "train_ratings"))


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense integer index to each user and business, in order of first appearance."""
    return ids.build_id_dictionary(
        _read_labeled_ratings(spark, data_dir)
    ).table.withColumnRenamed("no", "id_no")


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test ratings with integer-encoded IDs and the string IDs decoded from them."""
    ratings_df = _read_labeled_ratings(spark, data_dir)
    id_dictionary = ids.build_id_dictionary(ratings_df)
    decoded_df = ids.decode_ids(
        ids.encode_ids(ratings_df, id_dictionary), id_dictionary
    )
    return decoded_df.select(
        "origin", "line_no", "user_no", "business_no", "stars", *PAIR_KEYS
    )


def rating_pool_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy neighbor pool: training rows of low-index users and test rows of high-index users."""
    ratings_df = _read_labeled_ratings(spark, data_dir)
    indexed_df = ids.build_id_dictionary(ratings_df, (USER,)).attach(
        ratings_df, (USER,)
    )
    pool_df = ids.legacy_neighbor_pool(indexed_df, POOL_TRAIN_BELOW, POOL_TEST_ABOVE)
    return pool_df.select("origin", "line_no", "user_no", *PAIR_KEYS, "stars")


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of the training ratings for each user and business."""
    return mean_ratings_by_id(
        average_ratings(read_table(spark, data_dir, "train_ratings"))
    )


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of users who rated the same business, with both ratings."""
    return similarity.co_ratings(training_matrix(spark, data_dir))


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-rating count, co-rating means and Pearson correlation of user pairs with a business in common."""
    return build_and_save_similarity_graph(
        spark, table_path(data_dir, "train_ratings"), new_scratch_path(spark, "graph")
    ).expand()


def compact_similarity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity graph in its storage format: user edges, and class edges with their user pair counts.

    A class groups users with identical ratings on all popular businesses, meaning those with more than half
    as many raters as the most-rated business.
    """
    matrix = training_matrix(spark, data_dir)
    return graph.SimilarityGraph.of(matrix, bar=matrix.most_per_business // 2).rows()


def user_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar users for each user."""
    return graph.top_neighbors(training_matrix(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user pairs with at least 5 co-rated businesses and a Pearson correlation of at least 0.8."""
    return similarity.like_minded_users(training_matrix(spark, data_dir))


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored training ratings in batches ordered by ``logged_at``, and return the result."""
    store = RatingStore(spark, new_scratch_path(spark, "ratings"))
    store.initialize(read_table(spark, data_dir, "train_ratings"))
    batches, _ = split_batches(
        read_table(spark, data_dir, "rating_feed"),
        timestamp_sort_key("logged_at"),
        MERGE_BATCHES,
    )
    for batch_index, batch_df in enumerate(batches):
        store.merge(batch_df, f"feed-{batch_index}")
    return store.read().select(*PAIR_KEYS, "stars", "rating_id", "outcome")


def user_similarity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the similarity graph, merge the feed into it, and return the affected pairs with old and new weights."""
    store = SimilarityStore(spark, new_scratch_path(spark, "similarity"))
    store.initialize(read_table(spark, data_dir, "train_ratings"))
    return store.merge(read_table(spark, data_dir, "rating_feed"), "feed")


def _read_labeled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("train_ratings", "test_ratings")
    )
    return ids.labeled_ratings(train_df, test_df)
