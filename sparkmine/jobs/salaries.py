"""Jobs that write CSV reports from the salary survey. Each job returns its report as a DataFrame."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators.ordering import number_rows
from sparkmine.operators.partitions import LayoutProfile, compare_partitioning
from sparkmine.operators.salaries import (
    count_with_total,
    countries_with_salary,
    salary_stats,
)
from sparkmine.sources.readers import read_responses
from sparkmine.sources.reports import write_csv_report, write_summary

STAT_COLUMNS = ["respondents", "min_salary", "max_salary", "mean_salary"]


def count_salaries(
    spark: SparkSession, input_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Count the respondents who reported a salary, in total and per country."""
    report = count_with_total(
        countries_with_salary(read_responses(spark, input_path, multiline)), "country"
    )
    write_csv_report(report, output_path, ["row_no"], ["label", "respondents"])
    return report


def summarize_salaries(
    spark: SparkSession, input_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Report the count, minimum, maximum and mean of annual salaries per country."""
    report = number_rows(
        salary_stats(read_responses(spark, input_path, multiline)),
        ["country"],
        "row_no",
    )
    formatted_report = report.withColumn(
        "mean_salary", report["mean_salary"].cast("decimal(19, 2)")
    )
    write_csv_report(
        formatted_report, output_path, ["row_no"], ["country", *STAT_COLUMNS]
    )
    return report.select("country", "row_no", *STAT_COLUMNS)


def compare_layouts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    num_partitions: int = 2,
    multiline: bool = False,
) -> DataFrame:
    """Benchmark a per-country count on the survey responses before and after repartitioning.

    The report has one line per partition layout, with its name, row count per partition and elapsed milliseconds.
    """
    countries = countries_with_salary(read_responses(spark, input_path, multiline))
    profiles = compare_partitioning(countries, "country", num_partitions)
    write_summary(
        spark, [_format_layout_line(profile) for profile in profiles], output_path
    )
    report = {
        "layout": [profile.layout for profile in profiles],
        "partition_count": pa.array(
            [len(profile.partition_rows) for profile in profiles], pa.int32()
        ),
        "partition_rows": [
            ",".join(map(str, profile.partition_rows)) for profile in profiles
        ],
        "total_rows": [sum(profile.partition_rows) for profile in profiles],
        "countries": [profile.groups for profile in profiles],
    }
    return spark.createDataFrame(pa.table(report))


def _format_layout_line(profile: LayoutProfile) -> str:
    return ",".join(
        f'"{field}"'
        for field in (profile.layout, *profile.partition_rows, profile.elapsed_ms)
    )
