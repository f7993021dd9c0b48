"""Exact ranks, percentiles and empirical distribution functions at scale.

A window partitioned by group would put a whole group (often a whole column)
into one task. Instead:

1. count rows per distinct (group, value), so ties collapse map-side;
2. range-partition those counts by (group, value), so each partition is one
   bucket of neighbouring values, and write them with their bucket's number;
3. run the cumulative sum inside each (group, bucket);
4. add each bucket's offset, a running sum over the small per-bucket totals.

Buckets follow the session's shuffle partitions, at every size. They only
decide where sums are cut, never a rank, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windcrest.operators.common import join_small
from windcrest.sources.storage import materialize


def cumulative(counts: DataFrame, groups: list[str], value: str, count_cols: list[str]) -> DataFrame:
    """Add ``cum_<c>`` (rows with value <= this value) and ``total_<c>`` per group.

    ``counts`` holds one row per distinct (groups, value) with count columns.
    """
    cut = counts.repartitionByRange(*groups, value).withColumn("_bucket", F.spark_partition_id())
    cut = materialize(cut, counts.sparkSession, "ranked-values")
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    offsets = cut.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(c) for c in count_cols]).select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in count_cols],
        *[F.sum(c).over(whole).alias(f"total_{c}") for c in count_cols],
    )
    local = cut.select("*", *[F.sum(c).over(inside).alias(f"_local_{c}") for c in count_cols])
    return join_small(local, offsets, [*groups, "_bucket"]).select(
        *counts.columns,
        *[(F.col(f"_off_{c}") + F.col(f"_local_{c}")).alias(f"cum_{c}") for c in count_cols],
        *[f"total_{c}" for c in count_cols],
    )


def value_counts(long: DataFrame, groups: list[str], value: str = "value") -> DataFrame:
    """Rows per distinct non-missing (groups, value)."""
    v = F.col(value)
    return (
        long.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def exact_percentiles(
    long: DataFrame,
    groups: list[str],
    probs: list[float],
    value: str = "value",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics.

    Returns one row per group with columns ``p_<i>`` for each probability (in
    order). Missing values are dropped; an all-missing group has no row.
    """
    cum = cumulative(counts if counts is not None else value_counts(long, groups, value), groups, value, ["n"])

    def at(place):  # the value at a place of the sorted rows, counted from 0
        return F.max(F.when((F.col("cum_n") - F.col("n") <= place) & (place < F.col("cum_n")), F.col(value)))

    places = [F.lit(p) * (F.col("total_n") - 1) for p in probs]
    picked = cum.groupBy(*groups).agg(
        *[at(F.floor(x)).alias(f"_low{i}") for i, x in enumerate(places)],
        *[at(F.ceil(x)).alias(f"_high{i}") for i, x in enumerate(places)],
        *[F.max(x - F.floor(x)).alias(f"_part{i}") for i, x in enumerate(places)],
    )
    return picked.select(*groups, *[
        (F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * F.col(f"_part{i}")).cast("double").alias(f"p_{i}")
        for i in range(len(probs))
    ])


def ks_statistics(long: DataFrame, groups: list[str], side: str, pairs: list[tuple[str, str]],
                  value: str = "value") -> DataFrame:
    """Two-sample KS statistic per group and pair of sides: max |F_a(x) - F_b(x)| over all values.

    ``long`` holds (groups..., side, value). All sides are counted in one pass;
    ties are handled together because the distribution functions are evaluated
    after each distinct value. Returns groups, a, b, n (values of side a), m
    (of side b) and d; where a side has no values there is no row.
    """
    v = F.col(value)
    names = {s: f"n{i}" for i, s in enumerate(dict.fromkeys(s for pair in pairs for s in pair))}
    counts = (
        long.where(v.isNotNull() & ~F.isnan(v) & F.col(side).isin(*names))
        .groupBy(*groups, value)
        .agg(*[F.count_if(F.col(side) == s).cast("long").alias(n) for s, n in names.items()])
    )
    cum = cumulative(counts, groups, value, list(names.values()))

    def share(s):
        return F.try_divide(f"cum_{names[s]}", f"total_{names[s]}")

    gaps = cum.groupBy(*groups).agg(
        *[F.max(F.abs(share(a) - share(b))).alias(f"_d{i}") for i, (a, b) in enumerate(pairs)],
        *[F.max(f"total_{n}").alias(n) for n in names.values()],
    )
    rows = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(names[a]).alias("n"), F.col(names[b]).alias("m"),
                 F.col(f"_d{i}").alias("d"))
        for i, (a, b) in enumerate(pairs)
    ])
    return gaps.select(*groups, F.inline(rows)).where("d IS NOT NULL")


def ks_statistic(long: DataFrame, groups: list[str], side: str, a: str, b: str, value: str = "value") -> DataFrame:
    """:func:`ks_statistics` of one pair: groups, n, m and d."""
    return ks_statistics(long, groups, side, [(a, b)], value).drop("a", "b")
