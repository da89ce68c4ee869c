"""Schemas and readers for the Parquet tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

RESPONSES_SCHEMA = (
    "respondent bigint, country string, salary string, salary_type string"
)
RATINGS_SCHEMA = "line_no bigint, user_id string, business_id string, stars double"
RATING_FEED_SCHEMA = (
    "rating_id bigint, user_id string, business_id string, stars double, "
    "rated_at timestamp_ntz, logged_at timestamp_ntz"
)
BASKET_ITEMS_SCHEMA = "basket_id string, item string"
WATCHED_SETS_SCHEMA = "set_id bigint, members array<string>"
TEXTS_SCHEMA = "doc_id bigint, text string, stars int"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "survey_responses": RESPONSES_SCHEMA,
    "train_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
    "basket_items": BASKET_ITEMS_SCHEMA,
    "watched_sets": WATCHED_SETS_SCHEMA,
    "review_texts": TEXTS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
    "survey_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "basket_lines": LINES_SCHEMA,
}

TABLE_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}{TABLE_SUFFIX}"


def is_parquet_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw text files."""
    return path.rstrip("/").endswith(TABLE_SUFFIX)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
