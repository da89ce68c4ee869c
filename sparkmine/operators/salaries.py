"""Clean and aggregate salary survey responses.

``responses`` is a DataFrame with the string columns ``country``, ``salary`` and ``salary_type``. Countries are
matched exactly, "NA" is treated as a regular country value, and null and empty countries form one group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, percentile_approx

from sparkmine.functions.numbers import AMOUNT_DECIMAL_TYPE, rounded_weighted_mean
from sparkmine.functions.reuse import with_pushdown_barrier
from sparkmine.functions.salaries import (
    MISSING_VALUE_SENTINELS,
    annualize,
    is_answered,
    periods_per_year,
    parse_salary,
    strip_commas,
)
from sparkmine.functions.text import null_if_empty
from sparkmine.operators.ordering import number_rows

# The label of the first row in the count report.
TOTAL_LABEL = "Total"

# Amounts at or above this limit are data entry errors, and approach the limit of a double's integer precision.
AMOUNT_LIMIT = 1e15

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def drop_sentinels(
    df: DataFrame, column: str, sentinels: tuple[str, ...] = MISSING_VALUE_SENTINELS
) -> DataFrame:
    """Drop rows where ``column`` is missing or exactly matches one of ``sentinels``."""
    return df.filter(is_answered(col(column), sentinels))


def countries_with_salary(responses: DataFrame) -> DataFrame:
    """Return the ``country`` of every response that has a salary value, whether or not it can be parsed."""
    return drop_sentinels(responses, "salary").select(
        null_if_empty(col("country")).alias("country")
    )


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count ``respondents`` per key."""
    return df.groupBy(key).agg(count("*").alias("respondents"))


def count_with_total(df: DataFrame, key: str) -> DataFrame:
    """Return ``row_no``, ``label`` and ``respondents``: a total row first (even if 0), then each key in order."""
    counts = number_rows(
        count_by_key(df, key).withColumnRenamed(key, "label"),
        ["label"],
        "row_no",
        start=2,
    )
    total = counts.agg(
        lit(1).cast("bigint").alias("row_no"),
        lit(TOTAL_LABEL).alias("label"),
        coalesce(F.sum("respondents"), lit(0)).alias("respondents"),
    )
    return total.unionByName(counts)


def annual_salaries(responses: DataFrame) -> DataFrame:
    """Keep responses with a valid salary, and add the parsed ``amount`` and the ``annual_salary``."""
    amount = col("amount")
    return (
        responses.withColumn("country", null_if_empty(col("country")))
        .withColumn("amount", with_pushdown_barrier(parse_salary(col("salary"))))
        .filter(F.abs(amount) < AMOUNT_LIMIT)
        .withColumn("annual_salary", annualize(amount, col("salary_type")))
    )


def salary_stats(responses: DataFrame) -> DataFrame:
    """Return each country's count, truncated minimum and maximum, and mean annual salary rounded to the cent.

    The mean uses decimal arithmetic, so rounding does not depend on partitioning or batching. Batch input is
    pre-aggregated so that duplicate answers are parsed once. Streams allow only one aggregation, so each row is parsed.
    """
    answers = responses.select("country", "salary", "salary_type")
    answers = (
        answers.withColumn("count", lit(1))
        if answers.isStreaming
        else answers.groupBy(answers.columns).count()
    )
    # The parsed double may have lost precision, so use it only when the raw string cannot be cast to a decimal.
    decimal_amount = coalesce(
        *(
            value.try_cast(AMOUNT_DECIMAL_TYPE)
            for value in (strip_commas(col("salary")), col("amount"))
        )
    )
    weight = periods_per_year(col("salary_type")) * col("count")
    return (
        annual_salaries(answers)
        .groupBy("country")
        .agg(
            F.sum("count").alias("respondents"),
            F.min("annual_salary").cast("bigint").alias("min_salary"),
            F.max("annual_salary").cast("bigint").alias("max_salary"),
            rounded_weighted_mean(decimal_amount, weight, F.sum("count")).alias(
                "mean_salary"
            ),
        )
    )


def salary_quartiles(responses: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return each country's count and annual salary quartiles, with relative rank error at most 1 / ``accuracy``."""
    quartiles = percentile_approx("annual_salary", list(QUARTILES.values()), accuracy)
    return (
        annual_salaries(responses)
        .groupBy("country")
        .agg(
            count("*").alias("respondents"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def salary_type_counts(responses: DataFrame) -> DataFrame:
    """Return each salary type's response count, count of responses with a salary, and annual multiplier."""
    return (
        responses.groupBy(null_if_empty(col("salary_type")).alias("salary_type"))
        .agg(
            count("*").alias("responses"),
            count_if(is_answered(col("salary"))).alias("with_salary"),
        )
        .withColumn("multiplier", periods_per_year(col("salary_type")))
    )
