"""Queries on the salary survey responses."""

from pyspark.sql import DataFrame, SparkSession

from sparkmine.jobs.salaries import compare_layouts, count_salaries, summarize_salaries
from sparkmine.operators import partitions, salaries
from sparkmine.sources.lines import read_lines
from sparkmine.sources.tables import read_table, table_path
from sparkmine.workspace import new_scratch_path, write_table

RESPONSES_TABLE = "survey_responses"


def salary_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents who reported a salary, in total and per country. Also writes a CSV report."""
    return count_salaries(
        spark,
        table_path(data_dir, RESPONSES_TABLE),
        new_scratch_path(spark, "salary-counts"),
    )


def salary_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, minimum, maximum and mean of annual salaries per country. Also writes a CSV report."""
    return summarize_salaries(
        spark,
        table_path(data_dir, RESPONSES_TABLE),
        new_scratch_path(spark, "salary-stats"),
    )


def partition_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the partition layout of responses with a salary, as read and after repartitioning into two partitions.

    Also writes a report that includes timings.
    """
    return compare_layouts(
        spark, table_path(data_dir, RESPONSES_TABLE), new_scratch_path(spark, "layouts")
    )


def annual_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of parseable salaries, with the reported and annualized amounts."""
    annual_df = salaries.annual_salaries(read_table(spark, data_dir, RESPONSES_TABLE))
    return write_table(
        annual_df.select("respondent", "country", "amount", "annual_salary"),
        new_scratch_path(spark, "annual-salaries"),
    )


def salary_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response counts and annualization multiplier for each pay period."""
    return salaries.salary_type_counts(read_table(spark, data_dir, RESPONSES_TABLE))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual salary quartiles per country, which are less sensitive to outliers than the mean."""
    return salaries.salary_quartiles(read_table(spark, data_dir, RESPONSES_TABLE))


def country_keyed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's partition and the resulting skew when responses are partitioned in two by country."""
    countries_df = salaries.countries_with_salary(
        read_table(spark, data_dir, RESPONSES_TABLE)
    )
    return partitions.profile_key_partitions(countries_df, "country").withColumnRenamed(
        "rows", "respondents"
    )


def response_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses with a salary per input partition, including empty partitions."""
    return partitions.partition_profile(
        salaries.countries_with_salary(read_table(spark, data_dir, RESPONSES_TABLE))
    )


def salary_count_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the salary count CSV report and read it back as raw lines."""
    report_path = new_scratch_path(spark, "salary-counts")
    count_salaries(spark, table_path(data_dir, RESPONSES_TABLE), report_path)
    return read_lines(spark, report_path).drop("file_name")
