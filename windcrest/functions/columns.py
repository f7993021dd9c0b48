"""NaN- and infinity-aware column predicates and per-turbine array reductions.

Spark orders NaN above every number, so ``NaN > 50`` is true. Every bound
check here therefore guards NaN explicitly; infinities are ordinary values
that fall outside any finite bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windcrest.functions.contracts import Bound

POS_INF = float("inf")


def is_nan(c: Column) -> Column:
    """True for NaN, false for numbers, null for null."""
    return F.isnan(c)


def is_inf(c: Column) -> Column:
    return F.abs(c) == F.lit(POS_INF)


def is_missing(c: Column) -> Column:
    """Null or NaN: a NaN cell counts as missing."""
    return c.isNull() | F.coalesce(F.isnan(c), F.lit(False))


def below(c: Column, bound: Bound) -> Column:
    """Non-missing value strictly below the minimum (false when no minimum)."""
    if bound.min is None:
        return F.lit(False)
    return F.coalesce(~F.isnan(c) & (c < F.lit(bound.min)), F.lit(False))


def above(c: Column, bound: Bound) -> Column:
    if bound.max is None:
        return F.lit(False)
    return F.coalesce(~F.isnan(c) & (c > F.lit(bound.max)), F.lit(False))


def out_of_range(c: Column, bound: Bound) -> Column:
    return below(c, bound) | above(c, bound)


def in_range(c: Column, bound: Bound) -> Column:
    """Non-null, not NaN and within the inclusive bound (infinities fail finite bounds)."""
    ok = c.isNotNull() & ~F.isnan(c)
    if bound.min is not None:
        ok = ok & (c >= F.lit(bound.min))
    if bound.max is not None:
        ok = ok & (c <= F.lit(bound.max))
    return F.coalesce(ok, F.lit(False))


def finite_in_range(c: Column, bound: Bound) -> Column:
    return in_range(c, bound) & ~is_inf(c)


# ---------------------------------------------------------------- arrays


def element_count(arr: Column) -> Column:
    """Number of elements; null for a null array."""
    return F.array_size(arr).cast("int")


def array_sum(arr: Column) -> Column:
    """Sum in double (float32 sums drop whole watts above 2**24); empty sums to 0."""
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))


REDUCTIONS = ("sum", "mean", "max", "min")


def reduce_array(arr: Column, how: str) -> Column:
    """Reduce a per-turbine array: ``sum``, ``mean``, ``max`` or ``min``.

    An empty array sums to 0 and has a null mean, max and min. A NaN element
    makes the sum and mean NaN and, as NaN sorts above numbers, the max NaN.
    """
    if how == "sum":
        return array_sum(arr)
    if how == "mean":
        return F.try_divide(array_sum(arr), F.array_size(arr).cast("double"))
    if how == "max":
        return F.array_max(arr).cast("double")
    if how == "min":
        return F.array_min(arr).cast("double")
    raise ValueError(f"unknown reduction {how!r}; expected one of {REDUCTIONS}")


def any_nan(arr: Column) -> Column:
    return F.exists(arr, lambda x: F.isnan(x))


def any_inf(arr: Column) -> Column:
    return F.exists(arr, lambda x: F.abs(x) == F.lit(POS_INF))


def count_out_of_range(arr: Column, bound: Bound) -> Column:
    """Elements outside the bound: infinities count, NaN and null do not."""
    return F.array_size(F.filter(arr, lambda x: out_of_range(x, bound))).cast("int")


def all_finite_in_range(arr: Column, bound: Bound) -> Column:
    return F.forall(arr, lambda x: finite_in_range(x, bound))
