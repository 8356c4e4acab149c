"""Text parsing and splitting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.util import as_col


def is_blank(c) -> Column:
    """True for exactly ``''``; NULL for NULL, so a NULL is neither blank nor present."""
    return as_col(c) == F.lit("")


def is_present(c) -> Column:
    """True for any text other than ``''``; NULL for NULL."""
    return as_col(c) != F.lit("")


def lenient_int(c) -> Column:
    """Read text as a whole number without ever failing.

    NULL stays NULL. Otherwise the leading optional minus sign and digits give the value, so
    ``''`` or text that does not start with a digit gives 0 and ``'12.7'`` gives 12. A value
    outside the bigint range gives NULL.
    """
    c = as_col(c)
    digits = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(digits == F.lit(""), F.lit(0).cast("bigint"))
        .otherwise(digits.try_cast("bigint"))
    )


def grouped_number(c) -> Column:
    """Read a number written with grouping commas (``'1,783.0'`` -> 1783.0); NULL if not a number."""
    return F.regexp_replace(as_col(c), ",", "").try_cast("double")


def split_first(c, sep: str = ",") -> tuple[Column, Column]:
    """Split text at the first ``sep`` into (before, after), nothing trimmed.

    Without a separator ``before`` is ``''`` and ``after`` the whole text; NULL gives NULL.
    """
    c = as_col(c)
    pos = F.locate(sep, c)
    before = F.when(c.isNull(), F.lit(None).cast("string")).when(
        pos > 0, c.substr(F.lit(1), pos - 1)
    ).otherwise(F.lit(""))
    after = c.substr(pos + len(sep), F.length(c) + 1)
    return before, after


def split_address(c, sep: str = ",") -> tuple[Column, Column, Column]:
    """First, second-to-last and last ``sep`` fields of the text, nothing trimmed.

    With no separator all three are the whole text; with two fields the middle one equals
    the first; with four, the third field is the second-to-last.
    """
    c = as_col(c)
    first = F.substring_index(c, sep, 1)
    last = F.substring_index(c, sep, -1)
    middle = F.substring_index(F.substring_index(c, sep, -2), sep, 1)
    return first, middle, last


# English month names, January first, as written in release texts.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def parse_release(c) -> tuple[Column, Column]:
    """Parse ``'Month D, YYYY (Country)'`` into (date, country).

    The date is NULL unless the text has that form with a capitalised English month name and
    names a real calendar day. The country is the text inside the last pair of parentheses.
    """
    c = as_col(c)
    pattern = r"^(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2}), ([0-9]{4}) \(.*\)$"
    month_name = F.regexp_extract(c, pattern, 1)
    day = F.regexp_extract(c, pattern, 2)
    year = F.regexp_extract(c, pattern, 3)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_name)
    date = F.when(
        month_name != F.lit(""),
        F.try_to_date(F.concat_ws("-", year, month_no.cast("string"), day), "y-M-d"),
    )
    country = F.regexp_extract(c, r"(?s)^.*\(([^()]*)\)", 1)
    has_parens = c.rlike(r"\([^()]*\)")
    return date, F.when(has_parens, country)
