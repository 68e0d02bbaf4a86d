"""Text-to-value parsing used by the vendor and screener readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The longest leading decimal number after leading (Unicode) white space.
LEADING_NUMBER = r"(?U)^[\s\x{FEFF}]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def plain_number(c: str | Column) -> Column:
    """Text as a double when it is a plain decimal number, else null (never NaN).

    '--', '', 'NaN', '1,024.50' and other unreadable text give null.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.rlike(PLAIN_NUMBER), x.try_cast("double"))


def leading_number_or_zero(c: str | Column) -> Column:
    """The longest leading decimal number of the text after leading white space, else 0.

    '19.8x' gives 19.8 and ' 7.5' gives 7.5; null, empty, unparsable text and 'NaN' give 0.
    """
    x = F.col(c) if isinstance(c, str) else c
    head = F.regexp_extract(x, LEADING_NUMBER, 1)
    return F.coalesce(F.when(head != "", head.try_cast("double")), F.lit(0.0))


def iso_date(c: str | Column) -> Column:
    """Text in the form YYYY-MM-DD as a date; null when the text is not a valid date."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.rlike(ISO_DATE), F.try_to_date(x, "yyyy-MM-dd"))


def date_bound(value) -> Column:
    """A date parameter written as '2021-01-01' or '20210101' (or a date) as a date literal."""
    if value is None:
        raise ValueError("a date bound is required")
    if hasattr(value, "isoformat"):
        return F.lit(value.isoformat()).cast("date")
    digits = str(value).strip().replace("-", "")
    if len(digits) != 8 or not digits.isdigit():
        raise ValueError(f"unreadable date bound: {value!r}")
    return F.to_date(F.lit(digits), "yyyyMMdd")


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN read as null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.nanvl(x, F.lit(None).cast("double"))
