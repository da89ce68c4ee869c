"""Read text files as DataFrames of numbered lines and parse the three supported input formats.

A lines DataFrame has ``line_id``, ``file_name`` and ``line`` columns. Each ``parse_*_lines`` function preserves every
line and adds a ``status`` column and the format's fields, which are null unless the status is "ok".
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from sparkmine.functions.numbers import parse_decimal
from sparkmine.functions.ratings import MAX_STARS, MIN_STARS
from sparkmine.functions.text import (
    is_fully_parsed,
    null_if_empty,
    raw_csv_fields,
    unquote,
)
from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.operators.ordering import row_index_in_partition, running_total

STATUS_OK = "ok"
STATUS_HEADER = "header"
STATUS_BLANK = "blank"
STATUS_MALFORMED = "malformed"
STATUS_BAD_FIELDS = "bad_fields"
STATUS_BAD_STARS = "bad_stars"

# Maps each column used by the salary jobs to its CSV header name.
RESPONSE_HEADERS = {
    "country": "Country",
    "salary": "Salary",
    "salary_type": "SalaryType",
}

FILE_ORDER_COLUMNS = ["file_name", "split_start", "scan_position"]


def scan_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read each ``line`` of the text files at ``path``, with the ``FILE_ORDER_COLUMNS`` needed to restore file order."""
    return spark.read.text(path, lineSep=line_end).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("scan_position"),
        col("value").alias("line"),
    )


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a file scan's input splits so its tasks read the same byte ranges in every job, without persisting data.

    Spark otherwise recomputes the splits for each job from the current configuration and core count.
    """
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a DataFrame of lines, numbered from 0 in order of file name and position in the file.

    The lines are neither sorted nor materialized. An initial scan counts the lines per split, and only those counts
    are sorted. Later scans read the same splits and add each split's offset to compute ``line_id``.
    """
    # Cast to binary so the strings leave the scan without being decoded.
    scan_df = scan_lines(spark, path).withColumns(
        {name: col(name).cast("binary") for name in ("file_name", "line")}
    )
    position = col("scan_position")
    split_keys = {
        "task": position - row_index_in_partition(position),
        "split": xxhash64("file_name", "split_start"),
    }
    lines = with_fixed_splits(scan_df).withColumns(split_keys)
    grouped_by_split = lines.groupBy("file_name", "split_start", *split_keys)
    splits_df = grouped_by_split.agg(
        count("*").alias("lines"), F.max(position).alias("last_position")
    )
    splits_df = running_total(
        splits_df, ["file_name", "split_start"], col("lines"), "lines_so_far"
    )
    offsets_df = materialize_lookup_table(
        splits_df.selectExpr(*split_keys, "lines_so_far - 1 - last_position AS shift")
    )
    return lookup_join(lines, offsets_df, list(split_keys)).selectExpr(
        "scan_position + shift AS line_id",
        "string(file_name) AS file_name",
        "string(line) AS line",
    )


def parse_response_lines(lines: DataFrame) -> DataFrame:
    """Parse quoted CSV lines into ``country``, ``salary`` and ``salary_type``, using each file's own header."""
    line, fields = col("line"), col("fields")
    header_names = transform(fields, unquote)
    headers_df = materialize_lookup_table(
        _get_file_headers(lines)
        .withColumn("fields", raw_csv_fields(col("header")))
        .select(
            "file_name",
            "header",
            when(is_fully_parsed(fields, col("header")), size(fields)).alias("width"),
            *(
                array_position(header_names, name).alias(f"{column}_at")
                for column, name in RESPONSE_HEADERS.items()
            ),
        )
    )
    status = (
        when(line == col("header"), STATUS_HEADER)
        .when(line == "", STATUS_BLANK)
        .when(is_fully_parsed(fields, line) & (size(fields) == col("width")), STATUS_OK)
        .otherwise(STATUS_MALFORMED)
    )
    field_exprs = {
        column: null_if_empty(unquote(get(fields, col(f"{column}_at").cast("int") - 1)))
        for column in RESPONSE_HEADERS
    }
    return _with_parse_status(
        lookup_join(lines, headers_df, "file_name").withColumn(
            "fields", raw_csv_fields(line)
        ),
        status,
        field_exprs,
    )


def parse_rating_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Parse unquoted ``user,business,stars`` lines. Repeated headers within a file are also marked as headers.

    The header is the file's first line. Pass ``heads`` to restrict the header search to a subset of the lines.
    """
    user_id, business_id, raw_stars = _parse_leading_fields(3)
    stars = parse_decimal(raw_stars)
    status = (
        when(col("line") == col("header"), STATUS_HEADER)
        .when(
            raw_stars.isNull() | (user_id == "") | (business_id == ""),
            STATUS_BAD_FIELDS,
        )
        .when(stars.between(MIN_STARS, MAX_STARS), STATUS_OK)
        .otherwise(STATUS_BAD_STARS)
    )
    field_exprs = {"user_id": user_id, "business_id": business_id, "stars": stars}
    headers_df = materialize_lookup_table(
        _get_file_headers(lines if heads is None else heads)
    )
    return _with_parse_status(
        lookup_join(lines, headers_df, "file_name"), status, field_exprs
    )


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """Parse unquoted ``basket,item`` lines from files without a header."""
    field_exprs = parse_basket_fields()
    status = when(
        (field_exprs["basket_id"] != "") & (field_exprs["item"] != ""), STATUS_OK
    ).otherwise(STATUS_BAD_FIELDS)
    return _with_parse_status(lines, status, field_exprs)


def parse_basket_fields() -> dict[str, Column]:
    """Return expressions that extract ``basket_id`` and ``item`` from the ``line`` column, ignoring extra fields."""
    return dict(zip(("basket_id", "item"), _parse_leading_fields(2)))


def _parse_leading_fields(num_fields: int) -> list[Column]:
    fields = split("line", ",", num_fields + 1)
    return [get(fields, i) for i in range(num_fields)]


def _get_file_headers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(min_by("line", "line_id").alias("header"))


def _with_parse_status(
    lines: DataFrame, status: Column, field_exprs: dict[str, Column]
) -> DataFrame:
    fields = (
        when(col("status") == STATUS_OK, expr).alias(name)
        for name, expr in field_exprs.items()
    )
    return lines.withColumn("status", status).select(
        "line_id", "file_name", "line", "status", *fields
    )
