"""Native Column expressions for parsing feed text.

Everything here compiles to Catalyst expressions (no Python UDF), so the
parsing runs inside whole-stage codegen next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Prices keep 8 decimals exactly; 32-bit floats would invent ties.
PRICE_TYPE = DecimalType(18, 8)
VOLUME_TYPE = DecimalType(28, 8)

# Day, month and four-digit year, each separated by one non-digit character
# (09.03.2020, 9/3/2020, 09-03-2020).
_DAY_FIRST = r"^([0-9]{1,2})[^0-9]([0-9]{1,2})[^0-9]([0-9]{4})$"

_ISO_TIMESTAMP = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_affixes(c: Column | str, prefix: str = "", suffix: str = "") -> Column:
    """Remove one leading `prefix` and one trailing `suffix`, exactly and case-sensitively."""
    out = _col(c)
    if prefix:
        out = F.when(out.startswith(prefix),
                     out.substr(F.lit(len(prefix) + 1), F.length(out))).otherwise(out)
    if suffix:
        out = F.when(out.endswith(suffix),
                     out.substr(F.lit(1), F.length(out) - len(suffix))).otherwise(out)
    return out


def text_decimal(c: Column | str, dtype: DecimalType = PRICE_TYPE) -> Column:
    """Plain or exponent decimal text to a decimal; blank or junk becomes null."""
    return _col(c).try_cast(dtype)


def locale_decimal(c: Column | str, dtype: DecimalType = PRICE_TYPE) -> Column:
    """Spanish-locale number text ('70.858,35') to a decimal.

    Every '.' (thousands separator) is deleted and ',' becomes the decimal
    point; '-', blank or junk becomes null.
    """
    return F.translate(_col(c), ",.", ".").try_cast(dtype)


def lenient_timestamp(c: Column | str) -> Column:
    """ISO-8601 text (any fraction length, 'Z' suffix) to a timestamp; junk becomes null.

    Date and time of day must both be there: a cast alone takes '2021' for a
    year's first day and '12:30' for a time today.
    """
    text = _col(c)
    return F.when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp"))


def is_number(c: Column | str) -> Column:
    """Whether text is a plain or exponent number of any size; false for null."""
    return F.coalesce(_col(c).rlike(_NUMBER), F.lit(False))


def day_first_date(c: Column | str) -> Column:
    """Day-first date text ('09.03.2020', '9/3/2020') to a timestamp at UTC midnight.

    Impossible dates such as 31.02 become null. Assumes a UTC session.
    """
    text = _col(c)
    iso = F.concat_ws("-", F.regexp_extract(text, _DAY_FIRST, 3),
                      F.regexp_extract(text, _DAY_FIRST, 2),
                      F.regexp_extract(text, _DAY_FIRST, 1))
    return F.try_to_timestamp(iso, F.lit("yyyy-M-d"))


def text_int_at(c: Column | str, start: int, length: int) -> Column:
    """Characters [start, start+length) (1-based) read as an int, null unless all digits."""
    part = F.substring(_col(c), start, length)
    return F.when(part.rlike("^[0-9]+$"), part.try_cast("int"))


def calendar_parts(ts: Column | str) -> list[Column]:
    """year, month and day-of-month columns of a timestamp (session zone, UTC in jobs)."""
    t = _col(ts)
    return [F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day")]


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values: exact decimal sum divided by their count, as double.

    Spark's avg on doubles depends on summation order; the decimal sum does
    not, so results are reproducible across partitionings.
    """
    v = _col(c)
    return F.try_divide(F.sum(v).cast("double"), F.count(v))
