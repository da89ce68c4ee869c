"""Column expressions for star ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

MIN_STARS = 1.0
MAX_STARS = 5.0

# Covariances within this tolerance of zero are treated as floating-point error.
COVARIANCE_TOLERANCE = 1e-9


def is_valid_rating() -> Column:
    """Check that ``user_id`` and ``business_id`` are non-empty and ``stars`` is within the valid range."""
    return expr(
        f"user_id <> '' AND business_id <> '' AND stars >= {MIN_STARS} AND stars <= {MAX_STARS}"
    )


def clamp_prediction(
    prediction: Column, low_fill: float, upper_bound: float = MAX_STARS
) -> Column:
    """Replace non-positive predictions with ``low_fill`` and cap the rest at ``upper_bound``."""
    return (
        when(prediction <= 0, low_fill)
        .when(prediction > upper_bound, upper_bound)
        .otherwise(prediction)
    )


def moment_terms(a: Column, b: Column) -> dict[str, Column]:
    """Return the terms that two users' ratings of one business contribute to the sums used by ``pearson``."""
    return {
        "shared": lit(1),
        "sum_a": a,
        "sum_b": b,
        "sum_ab": a * b,
        "sum_aa": a * a,
        "sum_bb": b * b,
    }


def pearson(prefix: str = "") -> Column:
    """Compute the Pearson correlation of two users from summed ``moment_terms`` columns prefixed with ``prefix``.

    Returns 0 when the covariance is zero, including when there is only one co-rated business or when either user
    gave all co-rated businesses the same rating.
    """
    n, a, b, ab, aa, bb = (
        prefix + name
        for name in ("shared", "sum_a", "sum_b", "sum_ab", "sum_aa", "sum_bb")
    )
    scaled_cov = f"({n} * {ab} - {a} * {b})"
    scaled_var_product = f"({n} * {aa} - {a} * {a}) * ({n} * {bb} - {b} * {b})"
    return expr(
        f"CASE WHEN abs({scaled_cov}) <= {COVARIANCE_TOLERANCE}D * {n} * {n} THEN 0D "
        f"ELSE greatest(-1D, least(1D, try_divide({scaled_cov}, sqrt({scaled_var_product})))) END"
    )
