"""Display formatting and list-text splitting, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dekker's splitting constant (2^27 + 1).
_SPLIT = 134217729.0
# White space trimmed from list items: Unicode white space (U+3000 included) and the BOM.
_EDGE_SPACE = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"


def _product_error(a: Column, b: float) -> Column:
    """The rounding error of the double product a*b (b an exact integer below 2^26)."""
    c = F.lit(_SPLIT) * a
    hi = c - (c - a)
    lo = a - hi
    p = a * F.lit(b)
    return (hi * F.lit(b) - p) + lo * F.lit(b)


def fixed2(x: Column) -> Column:
    """x with exactly two decimals, rounded from the exact binary value, halves away from zero.

    The JVM's %.2f rounds the shortest decimal text of the double, which is
    wrong when that text ends on a half (1.005 is stored as 1.00499999...). Only
    then is the exact value compared with the half, through an error-free
    product, and rounded down toward zero when it lies below.
    """
    x = F.when(x == 0, F.lit(0.0)).otherwise(x)
    text = x.cast("string")
    half = text.rlike(r"^-?[0-9]+\.[0-9][0-9]5$")
    ax = F.abs(x)
    thousandths = F.regexp_replace(F.regexp_replace(text, "-", ""), r"\.", "").cast("double")
    p = ax * F.lit(1000.0)
    below = (p < thousandths) | ((p == thousandths) & (_product_error(ax, 1000.0) < 0))
    truncated = F.regexp_replace(text, r"5$", "")
    return F.when(x.isNull(), F.lit(None).cast("string")).when(half & below, truncated).otherwise(
        F.format_string("%.2f", x)
    )


def shortest_decimal(x: Column) -> Column:
    """The shortest round-trip decimal text of a double, without exponent, '-0' or a trailing '.0' (9.0 -> '9').

    Only magnitudes that no decimal type holds keep their exponent.
    """
    text = F.when(x == 0, F.lit("0")).otherwise(x.cast("string"))
    plain = F.when(F.abs(x) < 1, text.try_cast("decimal(38,30)")).otherwise(text.try_cast("decimal(38,10)")).cast("string")
    written = F.when(text.contains("E"), F.coalesce(F.regexp_replace(plain, r"0+$", ""), text)).otherwise(text)
    return F.regexp_replace(written, r"\.0?$", "")


def split_reason_list(text: Column) -> Column:
    """List text such as "['a', 'b']" or 'a,b' as an array of trimmed items.

    Every '[', ']' and apostrophe is removed, the rest is split at each comma and
    each piece trimmed of Unicode white space; null or empty text gives [''].
    """
    cleaned = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\[\]']", "")
    return F.transform(F.split(cleaned, ",", -1), lambda item: F.regexp_replace(item, _EDGE_SPACE, ""))
