"""Exact arithmetic for reported figures.

Money is summed as decimals and every reported ratio is rounded half away from
zero from the exact quotient, so results do not depend on float summation
order or on intermediate rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used to carry delivered prices as exact decimals.
MONEY = "decimal(38,10)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """A double price as an exact decimal (through its shortest decimal text).

    A number too large for it is no price: null, so sums leave it out.
    """
    return _c(col).try_cast(MONEY)


def round_half_up_ratio(num: Column, den: Column, digits: int) -> Column:
    """round(num / den, digits), half away from zero, from the exact quotient.

    num and den are integral decimals or longs; NULL when den is 0 or NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scale = 10 ** digits
    mag = F.abs(n) * scale
    ad = F.abs(d)
    q = (mag * 2 + ad).cast("decimal(38,0)")
    units = F.floor(q / (ad * 2).cast("decimal(38,0)"))
    # floor of an exact decimal quotient may be off by one at the last place;
    # correct it with integer arithmetic.
    units = F.when(units * ad * 2 > q, units - 1).otherwise(units)
    units = F.when((units + 1) * ad * 2 <= q, units + 1).otherwise(units)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (units * sign).cast("double") / F.lit(float(scale))
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), value)


def pct(part: Column | str, total: Column | str) -> Column:
    """part / total * 100, rounded half up to 2 decimals; NULL when total is 0."""
    return round_half_up_ratio(_c(part).cast("decimal(38,0)") * 100, _c(total), 2)


def decimal_ratio(num: Column, den: Column, digits: int, num_scale: int = 10) -> Column:
    """round(num / den, digits) where num is a decimal with num_scale places."""
    unscaled = (num * (10 ** num_scale)).cast("decimal(38,0)")
    den_scaled = den.cast("decimal(38,0)") * (10 ** num_scale)
    return round_half_up_ratio(unscaled, den_scaled, digits)


def round_money(total: Column, digits: int = 2) -> Column:
    """An exact decimal sum rounded half up and returned as a double."""
    return F.round(total, digits).cast("double")
