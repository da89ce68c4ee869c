"""Streaming jobs on survey responses."""

from pyspark.sql import DataFrame

from sparkmine.operators.salaries import salary_stats
from sparkmine.sources import tables
from sparkmine.streaming.job import StreamJob


class SalaryStats(StreamJob):
    """Maintains the count, minimum, maximum and mean of annual salaries per country."""

    input_schema = tables.RESPONSES_SCHEMA
    result_schema = "country string, respondents bigint, min_salary bigint, max_salary bigint, mean_salary double"
    result_keys = ("country",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return salary_stats(stream_df)
