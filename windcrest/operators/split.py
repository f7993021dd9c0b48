"""Leak-free splitting by layout, and bounded sampling for distribution checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windcrest.operators.common import join_small


def _shuffle_key(key: str, seed: int):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def assign_splits(
    df: DataFrame,
    key: str = "layout_id",
    cuts: tuple[float, float] = (0.7, 0.85),
    seed: int = 42,
    names: tuple[str, str, str] = ("train", "validation", "test"),
) -> DataFrame:
    """One row per distinct key with its split, by a seeded shuffle of keys.

    Keys are ordered by the hex MD5 of ``"<seed>:<key>"``; with n keys,
    positions below floor(cuts[0]*n) are train, below floor(cuts[1]*n)
    validation, the rest test (cuts in binary double arithmetic). The global
    rank runs over distinct keys only, never over rows.
    """
    keys = df.select(key).distinct().withColumn("_h", _shuffle_key(key, seed))
    ranked = keys.select(
        key,
        (F.row_number().over(Window.orderBy("_h", key)) - 1).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
    )
    n = F.col("_n").cast("double")
    a = F.floor(n * F.lit(cuts[0]).cast("double"))
    b = F.floor(n * F.lit(cuts[1]).cast("double"))
    return ranked.select(
        key,
        F.when(F.col("_pos") < a, names[0]).when(F.col("_pos") < b, names[1]).otherwise(names[2]).alias("split"),
    )


def split_groups(df: DataFrame, key: str = "layout_id", cuts=(0.7, 0.85), seed: int = 42) -> DataFrame:
    """Attach each row's split; all rows of a key share it."""
    return join_small(df, assign_splits(df, key, cuts, seed), [key])


def hashed_split(df: DataFrame, key: str = "layout_id", cuts=(0.7, 0.85), seed: int = 42) -> DataFrame:
    """Split by a per-key hash threshold: no global ranking, stable as keys are added.

    u = first 16 hex digits of md5("<seed>:<key>") / 16**16. Computed on the
    row itself, so it needs no shuffle at all.
    """
    prefix = F.substring(_shuffle_key(key, seed), 1, 16)
    # conv() returns the unsigned value as decimal text; as double it keeps
    # 53 bits, which is ample for comparing against the two cuts.
    u = F.conv(prefix, 16, 10).cast("double") / F.lit(float(16**16))
    return df.withColumn(
        "split",
        F.when(u < F.lit(cuts[0]), "train").when(u < F.lit(cuts[1]), "validation").otherwise("test"),
    )


def two_stage_sample(
    df: DataFrame,
    by: str = "split",
    group: str = "layout_id",
    row_key: str = "scenario_id",
    size: int = 10000,
    seed: int = 42,
) -> DataFrame:
    """Per split: g = min(n, max(3, n // 10)) groups, then min(rows, size // g) rows each.

    Choices are fixed by hashing the seed with the keys. The group ranking runs
    over distinct (split, group) pairs; within a chosen group the rows with the
    smallest hashes are kept, found without sorting the whole group.
    """
    groups = df.groupBy(by, group).agg(F.count(F.lit(1)).alias("_rows"))
    w_split = Window.partitionBy(by)
    chosen = (
        groups.withColumn("_h", F.xxhash64(F.lit(seed), F.col(group)))
        .withColumn("_n", F.count(F.lit(1)).over(w_split))
        .withColumn("_g", F.least(F.col("_n"), F.greatest(F.lit(3), F.floor(F.col("_n") / 10)).cast("long")))
        .withColumn("_rank", F.row_number().over(w_split.orderBy("_h", group)))
        .where(F.col("_rank") <= F.col("_g"))
        .select(by, group, F.floor(F.lit(size) / F.col("_g")).cast("long").alias("_quota"))
    )
    h = F.xxhash64(F.lit(seed), F.col(group), F.col(row_key))
    rows = join_small(df, chosen, [by, group]).withColumn("_h", h)
    # Exact selection without sorting a whole (possibly hot) group in one task:
    # a bounded sketch of each chosen group's row hashes gives a threshold at
    # or above its quota-th smallest hash (the sketch's rank error is at most
    # rows/accuracy), so only about twice the quota survives into the window.
    fracs = [2.0 ** -k for k in range(30, -1, -1)]
    accuracy = 100_000
    need = F.col("_q") / F.col("_rows") + F.lit(2.0 / accuracy)
    cuts = rows.groupBy(by, group).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("_quota").alias("_q"),
        F.percentile_approx("_h", fracs, accuracy).alias("_cuts"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in fracs]).alias("f"), F.col("_cuts").alias("c"))
    thresholds = cuts.select(
        by, group, F.get(F.filter(pairs, lambda x: x["f"] >= need), 0)["c"].alias("_thr")
    )
    kept = join_small(rows, thresholds, [by, group]).where(
        F.col("_thr").isNull() | (F.col("_h") <= F.col("_thr"))
    )
    w_rows = Window.partitionBy(by, group).orderBy("_h", row_key)
    return (
        kept.withColumn("_r", F.row_number().over(w_rows))
        .where(F.col("_r") <= F.col("_quota"))
        .drop("_r", "_quota", "_h", "_thr")
    )
