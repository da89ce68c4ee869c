"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

from datetime import date, datetime
from math import log, sqrt
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from sparkmine.operators.clustering.centers import Centers
from sparkmine.operators.clustering.kmeans import FitSettings
from sparkmine.operators.clustering.text_model import TextClusterModel
from sparkmine.operators.ratings.als import MODEL_SCHEMA, AlsModel
from sparkmine.operators.ratings.matrix import Profiles
from sparkmine.operators.text.features import tfidf_vectors
from sparkmine.operators.text.words import split_documents
from sparkmine.plans.streams import stream_online_kmeans
from sparkmine.plans.text import read_review_documents
from sparkmine.sources.tables import TEXTS_SCHEMA, WATCHED_SETS_SCHEMA
from sparkmine.streaming.baskets import WatchedSetSupport
from sparkmine.streaming.clusters import ClusterAssignment, OnlineKMeans
from sparkmine.streaming.job import StreamJob
from sparkmine.streaming.ratings import (
    AlsScoring,
    BusinessMeans,
    DailyPredictionError,
    LatestRatings,
)
from sparkmine.streaming.redeliveries import deduplicate_within_partitions
from sparkmine.streaming.salaries import SalaryStats
from sparkmine.streaming.text import WordStatistics
from tests.support import create_arrow_table, data_dir, create_df, collect_sorted_rows

MARCH = datetime(2024, 3, 1, 23, 59)
APRIL = datetime(2024, 4, 30)

# The second batch has a duplicate and a late rating; the third adds one with a null event time and an invalid one.
FEED_BATCHES = [
    [(1, "u", "b", 5.0, APRIL, APRIL), (2, "v", "b", 1.0, MARCH, APRIL)],
    [(1, "u", "b", 5.0, APRIL, APRIL), (3, "u", "b", 3.0, MARCH, APRIL)],
    [
        (3, "u", "b", 3.0, MARCH, APRIL),
        (4, "v", "b", 2.0, None, APRIL),
        (5, "v", "c", 45.0, APRIL, APRIL),
    ],
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job over three micro-batches, restarting it for each one.

    Simulates two failures: the first batch fails before its output is committed, and the second fails after
    its output is committed but before Spark records the commit in the checkpoint.
    """
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "home"
    input_dir.mkdir()

    def delete_with_checksum(path: Path) -> None:
        path.unlink()
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)

    def run_batches(
        job_class: type[StreamJob], batches: list[list[tuple]], *job_args
    ) -> StreamJob:
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                create_arrow_table(rows, job_class.input_schema),
                input_dir / f"{batch_id}.parquet",
            )
            job = job_class(spark, str(input_dir), str(job_dir), *job_args)
            job.catch_up()
            if batch_id == 0:
                delete_with_checksum(max(job_dir.glob("results/*/_SUCCESS")))
            if batch_id < 2:
                delete_with_checksum(job_dir / f"checkpoint/commits/{batch_id}")
        return job

    return run_batches


def test_salary_statistics(run):
    duplicate_row = (1, None, "10", "Monthly")
    batches = [
        [duplicate_row, (2, "A", "5", None)],
        [(3, "", "1.5", "Yearly")],
        [duplicate_row],
    ]
    assert collect_sorted_rows(run(SalaryStats, batches).current()) == [
        (None, 3, 1, 120, 80.5),
        ("A", 1, 5, 5, 5.0),
    ]


def test_business_means_count_each_rating_once(run):
    assert collect_sorted_rows(run(BusinessMeans, FEED_BATCHES).current()) == [
        ("b", 4, 2.75)
    ]


def test_removes_duplicates_within_partition_before_shuffle(spark):
    distinct_rows = [(None, None), (None, "a"), (1, "a"), (1, "b"), (2, "a")]
    duplicates_df = create_df(
        spark, distinct_rows * 2 + [(1, "a")] * 25_000, "place bigint, item string"
    ).coalesce(1)
    deduplicated = collect_sorted_rows(
        deduplicate_within_partitions(duplicates_df, ["place", "item"])
    )
    assert set(deduplicated) == set(distinct_rows) and len(deduplicated) == len(
        distinct_rows
    )


@pytest.mark.parametrize("remembered_keys, most_copies", [(4, 1), (0, 30)])
def test_deduplicates_hot_keys_when_key_cache_overflows(
    spark, configure, remembered_keys, most_copies
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 AND id > 2000 THEN -1 ELSE id % 1500 END AS place"
    df = spark.range(3_000, numPartitions=1).selectExpr(key_expr, "id")
    deduplicated = collect_sorted_rows(
        deduplicate_within_partitions(df, ["place"], remembered_keys)
    )
    assert (
        set(collect_sorted_rows(df.groupBy("place").min("id")))
        <= set(deduplicated)
        <= set(collect_sorted_rows(df))
    )
    assert (
        max(sum(key == hot_key for key, _ in deduplicated) for hot_key in (None, -1))
        == most_copies
    )


def test_late_rating_does_not_overwrite_newer_rating(run):
    assert collect_sorted_rows(run(LatestRatings, FEED_BATCHES).current()) == [
        ("u", "b", 1, 5.0, 2),
        ("v", "b", 2, 1.0, 2),
    ]


def test_late_ratings_update_daily_error_for_their_event_date(spark, run):
    means_df = create_df(
        spark,
        [("user", "u", 1, 4.0)],
        "kind string, text_id string, ratings bigint, mean_stars double",
    )
    assert collect_sorted_rows(
        run(DailyPredictionError, FEED_BATCHES, Profiles(means_df)).current()
    ) == [
        (date(2024, 3, 1), 2, approx(sqrt(2.5)), 0, 1, 1, 0, 0),
        (date(2024, 4, 30), 1, 1.0, 0, 1, 0, 0, 0),
    ]


def test_each_rating_is_scored_once(spark, run, tmp_path):
    profiles_df = create_df(
        spark,
        [("user", "u", 1, 4.0, [2.0]), ("business", "b", 1, 2.5, [1.75])],
        MODEL_SCHEMA,
    )
    AlsModel(Profiles(profiles_df), rank=1).save(f"{tmp_path}/model")
    assert collect_sorted_rows(
        run(AlsScoring, FEED_BATCHES, f"{tmp_path}/model").current(),
        "rating_id",
        "tier",
        "prediction",
    ) == [
        (1, "model", 3.5),
        (2, "business", 2.5),
        (3, "model", 3.5),
        (4, "business", 2.5),
    ]


def test_basket_counts_toward_support_once_when_itemset_is_complete(spark, run):
    itemsets_df = create_df(
        spark,
        [(1, ["a", "b"]), (2, ["a"]), (3, ["a", "b", "c"]), (4, ["z"]), (5, [""])],
        WATCHED_SETS_SCHEMA,
    )
    batches = [
        [("1", "a"), ("2", "a"), ("2", "b")],
        [("1", "b"), ("2", "a"), ("3", "c")],
        [("1", "c"), ("1", "b")],
    ]
    assert collect_sorted_rows(
        run(WatchedSetSupport, batches, itemsets_df).current()
    ) == [(1, 2, 2), (2, 1, 2), (3, 3, 1), (4, 1, 0)]


def test_idf_updates_when_new_documents_lack_the_term(run):
    batches = [
        [(1, "a a", 5)],
        [(2, " b", 5), (3, None, 5)],
        [(4, " ", 5), (5, "b", None)],
    ]
    assert collect_sorted_rows(run(WordStatistics, batches).current()) == [
        ("", 1, 1, approx(log(4))),
        ("a", 2, 1, approx(log(4))),
        ("b", 2, 2, approx(log(2))),
    ]


def test_each_review_is_assigned_once(spark, run, tmp_path):
    # With a single hash bucket and an IDF weight of 1, a document's feature vector is its word count.
    TextClusterModel(Centers.numbered(np.array([[1.0], [5.0]])), np.ones(1)).save(
        spark, f"{tmp_path}/model"
    )
    batches = [
        [(1, "a", 1), (2, "a b c", 1)],
        [(3, "a b c d", None)],
        [(4, " ", 2), (5, None, 2)],
    ]
    job = run(ClusterAssignment, batches, f"{tmp_path}/model")
    assert collect_sorted_rows(job.assignments.read()) == [
        (1, 1, 0.0),
        (2, 1, 4.0),
        (3, 2, 1.0),
        (4, 1, 1.0),
    ]
    assert collect_sorted_rows(job.current()) == [(1, 3, approx(sqrt(5))), (2, 1, 1.0)]


def test_online_kmeans_centers_converge_to_topic_means(spark, run):
    texts = [
        "tea milk",
        "bolt nut",
        "tea tea milk",
        "nut bolt bolt",
        "milk tea sugar",
        "nut nut bolt",
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    job = run(
        OnlineKMeans, [rows[:2], rows[2:4], rows[4:]], FitSettings(k=2, max_iter=2)
    )
    vectors_df = tfidf_vectors(split_documents(create_df(spark, rows, TEXTS_SCHEMA)))
    points = np.array(
        [
            features.toArray()
            for _, features in collect_sorted_rows(vectors_df, "doc_id", "features")
        ]
    )

    held_out_df = split_documents(
        create_df(
            spark, [(0, "sugar tea", None), (1, "bolt screw", None)], TEXTS_SCHEMA
        )
    )
    (_, drinks_cluster), (_, tools_cluster) = collect_sorted_rows(
        job.model().assign(held_out_df), "doc_id", "cluster_id"
    )
    centers = job.clusters().centers.matrix
    np.testing.assert_allclose(
        centers[[drinks_cluster - 1, tools_cluster - 1]],
        [points[::2].mean(axis=0), points[1::2].mean(axis=0)],
    )
    assert set(collect_sorted_rows(job.current(), "cluster_id", "cluster_size")) == {
        (1, 3),
        (2, 3),
    }


def test_online_kmeans_on_reviews_has_no_empty_clusters(spark):
    dataset_dir = data_dir("sf0.01")
    sizes = dict(
        collect_sorted_rows(
            stream_online_kmeans(spark, dataset_dir)
            .select("cluster_id", "cluster_size")
            .distinct()
        )
    )
    assert sum(sizes.values()) == read_review_documents(spark, dataset_dir).count()
    assert len(sizes) == 8 and min(sizes.values()) >= 5


def test_starting_stream_does_not_modify_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    SalaryStats(spark, str(tmp_path), f"{tmp_path}/_home").catch_up()
    assert spark.conf.getAll == original_conf
