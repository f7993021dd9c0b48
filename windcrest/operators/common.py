"""Plan-shape helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcrest.sources.storage import materialize


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``big`` with a side that is usually small.

    The small side is written to the session's shared folder and read back
    (computed once, lineage cut), so that Spark knows its size in bytes and
    broadcasts it only below the session's threshold; otherwise it plans a
    shuffle join, in which adaptive execution splits skewed partitions.
    """
    return big.join(materialize(small, big.sparkSession, "small-side"), on, how)


def require_columns(df: DataFrame, cols: list[str], what: str = "input") -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing column(s) {missing}")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unpivot_columns(df: DataFrame, ids: list[str], cols: list[str], name: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Long form (ids..., column_name, value) with every value cast to double."""
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot(ids, cols, name, value)


def sql_type_name(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()
