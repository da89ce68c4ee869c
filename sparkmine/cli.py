"""Data mining jobs on Spark. Input paths are read as text files, or as Parquet tables if they end in .parquet."""

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sparkmine.jobs import clustering, itemsets, loads, ratings, salaries, text
from sparkmine.jobs.rating_stores import RatingStore, SimilarityStore
from sparkmine.operators.clustering.word_clusters import FEATURES
from sparkmine.operators.ratings.als import AlsSettings
from sparkmine.operators.ratings.matrix import Profiles
from sparkmine.operators.ratings.user_cf import NeighborRules
from sparkmine.session import build_session
from sparkmine.sources.batch_table import BatchTable
from sparkmine.sources.deliveries import LINE_FORMATS
from sparkmine.sources.readers import read_basket_items, read_ratings
from sparkmine.sources.tables import RATING_FEED_SCHEMA, WATCHED_SETS_SCHEMA
from sparkmine.streaming.baskets import WatchedSetSupport
from sparkmine.streaming.clusters import ClusterAssignment, OnlineKMeans
from sparkmine.streaming.job import StreamJob
from sparkmine.streaming.ratings import (
    AlsScoring,
    BusinessMeans,
    DailyPredictionError,
    LatestRatings,
)
from sparkmine.streaming.salaries import SalaryStats
from sparkmine.streaming.text import WordStatistics

Arguments = argparse.Namespace

# Maps each streaming job name to its class and an optional loader for the static input passed with --using.
STREAM_JOBS = {
    "salary-stats": (SalaryStats, None),
    "business-means": (BusinessMeans, None),
    "latest-ratings": (LatestRatings, None),
    "daily-error": (
        DailyPredictionError,
        lambda spark, path: Profiles.from_rows(read_ratings(spark, path)),
    ),
    "als-scoring": (AlsScoring, lambda _, model_path: model_path),
    "watched-sets": (
        WatchedSetSupport,
        lambda spark, path: spark.read.schema(WATCHED_SETS_SCHEMA).parquet(path),
    ),
    "word-statistics": (WordStatistics, None),
    "cluster-assignment": (ClusterAssignment, lambda _, model_path: model_path),
    "online-kmeans": (OnlineKMeans, None),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(), args)


def _run_salary_counts(spark: SparkSession, args: Arguments) -> None:
    """Count the respondents who reported a salary, in total and per country."""
    salaries.count_salaries(spark, args.input, args.output, args.multiline)


def _run_salary_stats(spark: SparkSession, args: Arguments) -> None:
    """Report the count, minimum, maximum and mean of annual salaries per country."""
    salaries.summarize_salaries(spark, args.input, args.output, args.multiline)


def _run_compare_layouts(spark: SparkSession, args: Arguments) -> None:
    """Compare the partition layout of the survey responses before and after repartitioning."""
    salaries.compare_layouts(
        spark, args.input, args.output, args.partitions, args.multiline
    )


def _run_als(spark: SparkSession, args: Arguments) -> None:
    """Predict the test ratings with ALS matrix factorization."""
    result = ratings.predict_with_als(
        spark, args.train, args.test, args.output, _build_als_settings(args)
    )
    print(*result.error_report, sep="\n")


def _run_evaluate_als(spark: SparkSession, args: Arguments) -> None:
    """Report the precision, recall and NDCG of the top-10 ALS recommendations on the test ratings."""
    result = ratings.evaluate_recommendations(
        spark, args.train, args.test, args.output, _build_als_settings(args)
    )
    print(*result.report, sep="\n")


def _build_als_settings(args: Arguments) -> AlsSettings:
    return AlsSettings(args.rank, args.iterations, args.reg, args.seed)


def _run_train_als(spark: SparkSession, args: Arguments) -> None:
    """Train an ALS model and save it for later scoring."""
    ratings.train_als(spark, args.train, args.model, _build_als_settings(args))


def _run_update_als(spark: SparkSession, args: Arguments) -> None:
    """Fold the users from a Parquet rating feed into a saved ALS model without retraining it."""
    updated_model = ratings.update_als(
        spark, args.model, args.train, args.feed, args.output, args.reg
    )
    updated_model.profiles.table.groupBy("kind", "outcome").count().show()


def _run_user_cf(spark: SparkSession, args: Arguments) -> None:
    """Predict the test ratings with user-based collaborative filtering."""
    rules = NeighborRules(
        args.nearest, args.later_only, args.zero_offset, args.pool and tuple(args.pool)
    )
    print(
        *ratings.predict_with_neighbors(
            spark, args.train, args.test, args.output, rules
        ).error_report,
        sep="\n",
    )


def _run_similarity(spark: SparkSession, args: Arguments) -> None:
    """Save the user similarity graph, grouping users with the same ratings of popular businesses into classes."""
    ratings.build_and_save_similarity_graph(spark, args.train, args.output)


def _run_itemsets(spark: SparkSession, args: Arguments) -> None:
    """Report all itemsets that occur in at least SUPPORT baskets."""
    itemsets.report_itemsets(
        spark, args.input, args.support, args.output, args.method, args.chunks
    )


def _run_recommend_items(spark: SparkSession, args: Arguments) -> None:
    """Recommend additional items for each basket using association rules."""
    itemsets.recommend_items(
        spark, args.input, args.support, args.confidence, args.output
    )


def _run_cluster_words(spark: SparkSession, args: Arguments) -> None:
    """Cluster the vocabulary by word count (W), legacy TF-IDF (T) or mean TF-IDF (M)."""
    result = clustering.cluster_words(
        spark, args.corpus, args.feature, args.k, args.iterations, args.output
    )
    print(f"Documents: {result.documents}\nDistinct words: {result.distinct_words}")


def _run_cluster_documents(spark: SparkSession, args: Arguments) -> None:
    """Cluster the documents with k-means (K), bisecting k-means (B) or a Gaussian mixture (G)."""
    result = clustering.cluster_documents(
        spark,
        args.corpus,
        args.algorithm,
        args.k,
        args.iterations,
        args.output,
        args.features,
    )
    result.report.orderBy("cluster_id").show(args.k, truncate=False)


def _run_related_documents(spark: SparkSession, args: Arguments) -> None:
    """Find the K nearest neighbors of each document by TF-IDF similarity."""
    text.find_related(spark, args.corpus, args.k, args.output)


def _run_load(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new files into a table, quarantining invalid lines."""
    loads.load_files(spark, args.kind, args.input, args.table).lines.groupBy(
        "status"
    ).count().show()


def _run_merge_ratings(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet batch of the rating feed into the stored ratings."""
    feed = spark.read.schema(RATING_FEED_SCHEMA).parquet(args.feed)
    store = (
        SimilarityStore(spark, args.store)
        if args.with_similarity
        else RatingStore(spark, args.store)
    )
    if args.start_from:
        store.initialize(read_ratings(spark, args.start_from))
    store.merge(feed, args.batch)


def _run_merge_baskets(spark: SparkSession, args: Arguments) -> None:
    """Merge basket files into the stored baskets and update the frequent itemsets."""
    trends = itemsets.ItemsetStore(spark, args.store).merge(
        read_basket_items(spark, args.input), args.batch
    )
    trends.groupBy("trend").count().show()


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a result table under HOME as Parquet files arrive in INBOX."""
    job = _build_stream_job(spark, args.job, args.inbox, args.home, args.using)
    if args.every:
        job.start(args.max_files, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.max_files)
        job.current().show()


def _build_stream_job(
    spark: SparkSession, name: str, src_dir: str, job_dir: str, static_path: str | None
) -> StreamJob:
    job_class, load_static_input = STREAM_JOBS[name]
    if load_static_input is None:
        return job_class(spark, src_dir, job_dir)
    if static_path is None:
        raise SystemExit(f"The {name} stream needs --using")
    return job_class(spark, src_dir, job_dir, load_static_input(spark, static_path))


def _run_list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List the directories of TABLE that were superseded by a rewrite, so a retention job can delete them."""
    for folder in BatchTable(spark, args.table, StructType()).superseded_folders():
        print(folder)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, such as itemsets.maximal_itemsets, and write the result as Parquet."""
    module_name, _, function_name = args.name.partition(".")
    query = getattr(
        importlib.import_module(f"sparkmine.plans.{module_name}"), function_name
    )
    query(spark, args.data_dir).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkmine", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    arg_options = {
        "support": {"type": int},
        "confidence": {"type": float},
        "k": {"type": int},
        "iterations": {"type": int},
        "feature": {"choices": FEATURES},
        "algorithm": {"choices": clustering.ALGORITHM_NAMES},
        "kind": {"choices": LINE_FORMATS},
        "job": {"choices": STREAM_JOBS},
    }

    def add_command(
        name: str, fn: Callable[[SparkSession, Arguments], None], pos_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=fn.__doc__, description=fn.__doc__)
        subparser.set_defaults(run=fn)
        for arg_name in pos_args.split():
            subparser.add_argument(arg_name, **arg_options.get(arg_name, {}))
        return subparser

    counts_cmd = add_command("salary-counts", _run_salary_counts, "input output")
    stats_cmd = add_command("salary-stats", _run_salary_stats, "input output")
    layouts_cmd = add_command("layouts", _run_compare_layouts, "input output")
    layouts_cmd.add_argument("--partitions", type=int, default=2)
    for subparser in (counts_cmd, stats_cmd, layouts_cmd):
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="quoted fields may hold line breaks",
        )

    for als_cmd in (
        add_command("als", _run_als, "train test output"),
        add_command("judge-als", _run_evaluate_als, "train test output"),
        add_command("train-als", _run_train_als, "train model"),
    ):
        als_cmd.add_argument("--rank", type=int, default=AlsSettings.rank)
        als_cmd.add_argument("--iterations", type=int, default=AlsSettings.max_iter)
        als_cmd.add_argument(
            "--reg",
            type=float,
            default=AlsSettings.reg,
            help="regularization per rating",
        )
        als_cmd.add_argument("--seed", type=int, default=AlsSettings.seed)
    update_cmd = add_command("update-als", _run_update_als, "model train feed output")
    update_cmd.add_argument(
        "--reg", type=float, default=AlsSettings.reg, help="regularization per rating"
    )

    cf_cmd = add_command("user-cf", _run_user_cf, "train test output")
    cf_cmd.add_argument(
        "--nearest", type=int, help="use only this many of the most similar raters"
    )
    cf_cmd.add_argument(
        "--later-only",
        action="store_true",
        help="use only raters who first appear after the user",
    )
    cf_cmd.add_argument(
        "--zero-offset",
        type=float,
        default=0.0,
        help="stars to add if all neighbors weigh 0",
    )
    cf_cmd.add_argument(
        "--pool",
        type=int,
        nargs=2,
        metavar=("TRAIN_BELOW", "TEST_ABOVE"),
        help="take neighbors from the training rows of early users and the test rows of late ones",
    )

    add_command("similarity", _run_similarity, "train output")

    itemsets_cmd = add_command("itemsets", _run_itemsets, "input support output")
    itemsets_cmd.add_argument(
        "--method", choices=itemsets.METHODS, default=itemsets.METHODS[0]
    )
    itemsets_cmd.add_argument(
        "--chunks",
        type=int,
        help="for the son method; by default one per 50,000 baskets, or four",
    )
    add_command("suggest", _run_recommend_items, "input support confidence output")

    add_command(
        "cluster-words", _run_cluster_words, "corpus feature k iterations output"
    )
    documents_cmd = add_command(
        "cluster-documents",
        _run_cluster_documents,
        "corpus algorithm k iterations output",
    )
    documents_cmd.add_argument(
        "--features",
        type=int,
        help="hashed buckets; by default 15000, or 32 for a mixture",
    )
    add_command("related", _run_related_documents, "corpus k output")

    add_command("load", _run_load, "kind input table")
    merge_cmd = add_command("merge-ratings", _run_merge_ratings, "feed batch store")
    merge_cmd.add_argument(
        "--start-from",
        metavar="TRAIN",
        help="training ratings to start a new store from",
    )
    merge_cmd.add_argument(
        "--with-similarity",
        action="store_true",
        help="keep the similarity graph up to date too",
    )
    add_command("merge-baskets", _run_merge_baskets, "input batch store")

    stream_cmd = add_command("stream", _run_stream, "job inbox home")
    stream_cmd.add_argument(
        "--using",
        metavar="PATH",
        help="the training ratings, saved model or watched sets to use",
    )
    stream_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at this interval, such as '1 minute'",
    )
    stream_cmd.add_argument("--max-files", type=int, help="the most files per batch")

    add_command("superseded", _run_list_superseded, "table")
    add_command("query", _run_query, "name data_dir output")
    return parser
