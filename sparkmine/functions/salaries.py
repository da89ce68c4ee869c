"""Column expressions for parsing and annualizing free-text salary responses."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

from sparkmine.functions.numbers import parse_decimal

# Salary responses that are treated as missing values.
MISSING_VALUE_SENTINELS = ("NA", "0")

# Pay periods per year by salary type. Any other type is treated as yearly.
PERIODS_PER_YEAR = {"Monthly": 12, "Weekly": 52}


def is_answered(
    answer: Column, sentinels: tuple[str, ...] = MISSING_VALUE_SENTINELS
) -> Column:
    """Check that ``answer`` is neither empty nor a missing-value sentinel. Returns null for null input.

    Values are compared as raw strings, so "0.00" counts as answered but "0" does not.
    """
    return ~answer.isin("", *sentinels)


def strip_commas(text: Column) -> Column:
    """Remove thousands separators, regardless of their position."""
    return replace(text, lit(","), lit(""))


def parse_salary(salary: Column) -> Column:
    """Parse a salary response as a double, returning null if it is missing or not numeric."""
    cleaned = strip_commas(salary)
    return when(is_answered(cleaned), parse_decimal(cleaned))


def periods_per_year(salary_type: Column) -> Column:
    """Return the number of pay periods per year for ``salary_type``."""
    periods = lit(1)
    for name, count in PERIODS_PER_YEAR.items():
        periods = when(salary_type == name, count).otherwise(periods)
    return periods


def annualize(amount: Column, salary_type: Column) -> Column:
    """Convert a per-period amount to an annual amount."""
    return amount * periods_per_year(salary_type)
