"""Rates, rounding and integer conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.util import as_col


def percent(num, den) -> Column:
    """``num / den * 100`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double")) * F.lit(100.0)


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def truncate_int(c) -> Column:
    """Drop the fraction toward zero; NaN, infinities and out-of-range values give NULL."""
    return as_col(c).try_cast("bigint")


def round_half_up(c, digits: int = 2) -> Column:
    """Round half away from zero, as SQL ``ROUND`` does."""
    return F.round(as_col(c), digits)


def is_missing(c, dtype) -> Column:
    """NULL, or NaN for floating-point columns."""
    from pyspark.sql import types as T

    c = as_col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
