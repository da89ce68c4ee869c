"""Column expressions for numeric parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, when

# A decimal number with optional sign, exponent and surrounding spaces. A plain cast would also accept "NaN" or "4f".
DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"

SCORE_SCALE = 1e9

AMOUNT_DECIMAL_TYPE = "decimal(33, 18)"


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not a valid decimal number."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def round_score(score: Column) -> Column:
    """Round to nine decimal places so floating-point summation order cannot affect ties or threshold checks."""
    return floor(score * SCORE_SCALE + 0.5) / SCORE_SCALE


def rounded_weighted_mean(amount: Column, weight: Column, divisor: Column) -> Column:
    """Compute ``sum(amount * weight) / divisor``, rounded half up to two decimals with no intermediate rounding.

    Amounts must have an absolute value below 1e15 and are kept to 18 decimal places. No decimal type can hold their
    sum at that scale, and Spark would silently round it. To avoid this, amounts are scaled by 1000 and their integer
    and fractional parts are summed separately. The mean is then truncated to three decimals, which is enough to
    round correctly to two.
    """
    scaled = amount.cast(AMOUNT_DECIMAL_TYPE) * 1000
    whole = F.sum(floor(scaled) * weight)
    frac = F.sum((scaled - floor(scaled)).cast("decimal(15, 15)") * weight)
    total = whole + when(whole + floor(frac) >= 0, floor(frac)).otherwise(ceil(frac))
    return F.round((total - total % divisor) / divisor / 1000, 2).cast("double")
