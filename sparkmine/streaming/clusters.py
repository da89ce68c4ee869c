"""Streaming jobs that cluster incoming reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sqrt

from sparkmine.operators.clustering.kmeans import FitSettings
from sparkmine.operators.clustering.online import STATE_SCHEMA, OnlineClusters
from sparkmine.operators.clustering.text_model import TextClusterModel
from sparkmine.operators.text.features import HASH_BUCKETS
from sparkmine.operators.text.words import split_documents
from sparkmine.sources import tables
from sparkmine.sources.batch_table import BatchTable
from sparkmine.streaming.job import StreamJob


class ClusterAssignment(StreamJob):
    """Appends each review's nearest saved centroid to ``assignments`` and maintains per-cluster size and error."""

    input_schema = tables.TEXTS_SCHEMA
    result_schema = "cluster_id int, cluster_size bigint, sq_distance double"

    def __init__(
        self, spark: SparkSession, input_dir: str, job_dir: str, model_path: str
    ):
        super().__init__(spark, input_dir, job_dir)
        self.model = TextClusterModel.load(spark, model_path)
        self.assignments = BatchTable(
            spark,
            f"{job_dir}/assignments",
            "doc_id bigint, cluster_id int, sq_distance double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.model.assign(split_documents(stream_df))

    def finish(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        self.assignments.commit(batch_df, batch_id)
        deltas = self.assignments.read_batches([batch_id]).select(
            "cluster_id", lit(1), "sq_distance"
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("cluster_size", "sq_distance")
        )
        return (
            self.results.read_last_batch()
            .union(deltas)
            .groupBy("cluster_id")
            .agg(*sum_exprs)
        )

    def current(self) -> DataFrame:
        error = sqrt("sq_distance").alias("cluster_error")
        return self.results.read_last_batch().select(
            "cluster_id", "cluster_size", error
        )


class OnlineKMeans(StreamJob):
    """Updates and saves the k-means centroids on every micro-batch of reviews."""

    input_schema = tables.TEXTS_SCHEMA
    result_schema = STATE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        job_dir: str,
        settings: FitSettings = FitSettings(max_iter=3),
        decay: float = 1.0,
        num_features: int = HASH_BUCKETS,
    ):
        super().__init__(spark, input_dir, job_dir)
        self.settings = settings
        self.decay = decay
        self.num_features = num_features

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return split_documents(stream_df).select("words")

    def finish(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return (
            self.clusters()
            .updated(batch_df, self.settings, self.decay)
            .to_table(self.spark)
        )

    def clusters(self) -> OnlineClusters:
        """Return the cluster state as of the last committed micro-batch."""
        return OnlineClusters.from_table(
            self.results.read_last_batch(), self.num_features
        )

    def model(self) -> TextClusterModel:
        """Return a model that assigns documents to the current centroids."""
        clusters = self.clusters()
        return TextClusterModel(clusters.centers, clusters.weights)

    def current(self) -> DataFrame:
        return self.clusters().describe(self.spark)
