"""Lenient casts from delivered text: text of the wrong shape becomes NULL.

Spark's own casts accept more than the feeds allow ('1d' as a double, '2024' as
a date), so each cast first checks the text's shape with a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Accepted date shapes and the pattern each is parsed with.
DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy"),
)

# Timestamps: date and time separated by a space or 'T'.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Boolean words, compared ignoring case.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_double(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def to_long_half_up(col: Column | str) -> Column:
    """Decimal text to an integer, rounding half away from zero ('57.5' is 58)."""
    c = _c(col)
    exact = c.try_cast("decimal(38,18)")
    return F.when(c.rlike(DECIMAL_TEXT), F.round(exact, 0).try_cast("bigint"))


def to_date_any(col: Column | str) -> Column:
    """ISO, M/D/YYYY or D-Mon-YYYY text to a date; impossible dates are NULL."""
    c = _c(col)
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_date(c, fmt))
                        for shape, fmt in DATE_FORMATS])


def to_timestamp_ntz(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_TEXT),
                  F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def to_boolean(col: Column | str) -> Column:
    lowered = F.lower(_c(col))
    return (F.when(lowered.isin(*TRUE_WORDS), F.lit(True))
            .when(lowered.isin(*FALSE_WORDS), F.lit(False)))


CASTS = {
    "double": to_double,
    "long": to_long_half_up,
    "date": to_date_any,
    "timestamp": to_timestamp_ntz,
    "bool": to_boolean,
}


def cast_as(kind: str, col: Column | str) -> Column:
    return CASTS[kind](col)


def gps_part(col: Column | str, part: int) -> Column:
    """Latitude (part 1) or longitude (part 2) of "lat,lon" text.

    The split is at the first comma; the second part runs to any further comma.
    """
    piece = F.split_part(_c(col), F.lit(","), F.lit(part))
    return to_double(F.trim(piece))
