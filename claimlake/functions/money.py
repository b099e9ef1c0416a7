"""Money expressions.

Amounts arrive as doubles.  From Silver on they are exact ``decimal(18,2)``
cents, so sums are exact on any number of partitions, and every rounding is
half-up on exact values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; other values pass."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def to_money(col: Column | str) -> Column:
    """Double dollars to exact cents, rounding the delivered value half-up.

    NaN and values that do not fit become NULL instead of failing the job.
    """
    return nan_to_null(col).try_cast(MONEY)


def sum_money(col: Column | str) -> Column:
    """Exact sum ignoring NULL; 0 when there is nothing to add."""
    return F.coalesce(F.sum(_c(col)), F.lit(0).cast(MONEY))


def as_double(col: Column | str) -> Column:
    return _c(col).cast("double")


def mean_of(total: Column, count: Column) -> Column:
    """An exact sum divided by a count, as a double; NULL for no values."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half-up (away from zero) to ``places`` decimals.

    Both arguments are exact decimals or integers (up to 6 decimal places).
    The quotient is formed with integer arithmetic on decimal(38,0), so no
    intermediate rounding can move a tie; the result is a double.  NULL when
    ``den`` is 0 or either side is NULL.
    """
    scale = 10 ** places
    unit = F.lit(10 ** 6)
    n_int = (F.abs(num).cast("decimal(38,6)") * unit).cast("decimal(38,0)")
    d_int = (F.abs(den).cast("decimal(38,6)") * unit).cast("decimal(38,0)")
    top = (n_int * F.lit(2 * scale) + d_int).cast("decimal(38,0)")
    bottom = (d_int * F.lit(2)).cast("decimal(38,0)")
    q0 = F.floor(top / bottom).cast("decimal(38,0)")
    # Decimal division rounds its quotient; when that rounds up to the next
    # integer, q0 is one too large, which q0 * bottom > top reveals.
    q = F.when(q0 * bottom > top, q0 - 1).otherwise(q0)
    sign = F.when((num < 0) != (den < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(den != 0, sign * q.cast("double") / F.lit(float(scale)))


def round_money(col: Column | str) -> Column:
    """Round an exact amount half-up to cents and return a double."""
    return F.round(_c(col).cast("decimal(38,6)"), 2).cast("double")
