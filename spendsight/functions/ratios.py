"""Division that never fails and rounds the way the reports state.

Spark runs in ANSI mode, where ``x / 0`` raises; every ratio here goes
through ``try_divide`` so a zero or missing divisor gives NULL. Integer
operands are widened to decimals first, so the quotient is an exact decimal
with at least ten fractional digits before the final rounding:

* ``decimal_ratio(..., mode="half_up")`` rounds half away from zero, as SQL
  decimal casts do;
* ``mode="half_even"`` rounds half to even, as Python's ``round`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _as_decimal(c: Column, integral: bool) -> Column:
    return c.cast(DecimalType(20, 0)) if integral else c


def decimal_ratio(num: Column, den: Column, places: int, precision: int = 38,
                  scale_by: int = 1, mode: str = "half_up",
                  num_integral: bool = False, den_integral: bool = False) -> Column:
    """``scale_by * num / den`` rounded to ``places`` as ``decimal(precision, places)``.

    NULL when ``den`` is zero or NULL, ``num`` is NULL, or the quotient has more
    digits than the declared type, so one extreme row can't stop a job. Pass
    ``num_integral``/``den_integral`` for integer columns so the division is
    done in decimal arithmetic rather than floating point.
    """
    n = _as_decimal(num, num_integral)
    if scale_by != 1:
        n = n * F.lit(scale_by).cast(DecimalType(len(str(scale_by)), 0))
    q = F.try_divide(n, _as_decimal(den, den_integral))
    if mode == "half_even":
        q = F.bround(q, places)
    elif mode != "half_up":
        raise ValueError(f"unknown rounding mode {mode!r}")
    return q.try_cast(DecimalType(precision, places))


def double_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL on a zero or NULL divisor or NULL dividend."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def mean_from_parts(total: Column, count: Column) -> Column:
    """A mean rebuilt from a pre-aggregated sum and non-null count, as a double."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def share_pct(part: Column, whole: Column, places: int = 1) -> Column:
    """Percentage share rounded half to even, as a double; NULL when whole is 0."""
    return decimal_ratio(part, whole, places, scale_by=100,
                         mode="half_even").cast("double")


def zero_if_null(c: Column) -> Column:
    """Report totals count an empty or all-missing sum as zero."""
    return F.coalesce(c, F.lit(0))
