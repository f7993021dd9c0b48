"""Closed-form statistics expressed as Spark columns (no Python in the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided Kolmogorov-Smirnov p-value.

    With lambda = d * sqrt(n*m/(n+m)):
    p = 2 * sum_{k=1..terms} (-1)^(k-1) * exp(-2 k^2 lambda^2), clamped to [0, 1],
    and 1 when lambda < 0.2 (where the series converges too slowly). Null without d.
    """
    n = n.cast("double")
    m = m.cast("double")
    lam = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0).cast("double"),
        lambda acc, k: acc
        + F.pow(F.lit(-1.0), (k - 1).cast("double")) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    return F.when(lam < F.lit(0.2), F.lit(1.0)).when(lam.isNotNull(), p)


def pct_change(cur: Column, ref: Column) -> Column:
    """100 * (cur - ref) / |ref|; null when the baseline value is 0."""
    return F.try_divide(F.lit(100.0) * (cur - ref), F.abs(ref))


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin from lo to hi; hi goes to the last bin.

    A constant column (lo == hi) puts every value in bin 1.
    """
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) / width).cast("int") + F.lit(1)
    return (
        F.when(hi == lo, F.lit(1))
        .otherwise(F.least(F.lit(bins), F.greatest(F.lit(1), raw)))
        .cast("int")
    )
