"""Steps that several of the text operators share."""

from __future__ import annotations

import hashlib
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windcrest.sources.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in the session's shared folder and read back, so that lost executors cost no long recomputation."""
    return materialize(df, df.sparkSession, name)


def hash_share(row_key: Column, rows: int, wanted: int) -> Column:
    """True for about ``wanted`` of ``rows`` rows, chosen by their key's hash, so alike in every run."""
    share = min(1.0, wanted / max(rows, 1))
    return F.pmod(F.xxhash64(row_key, F.lit("sample")), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))


def running_start(rows: DataFrame, group: str, order: list[str], amount: str) -> DataFrame:
    """Adds ``start``: the sum of ``amount`` over the earlier rows of the same group.

    A group may hold most of the table, so no task takes a whole group: rows
    fall into about as many hashed chunks as a chunk has rows, chunk totals are
    summed first, and each chunk then counts on from its own offset.
    """
    chunks = max(1, math.isqrt(rows.count()))
    cut = rows.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(group, "chunk").agg(F.sum(amount).alias("total"))
               .select(group, "chunk", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy(group, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.join(offsets, [group, "chunk"])
            .withColumn("start", F.col("offset") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop("chunk", "offset"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones. Paths shrink to
    stars in a logarithmic number of rounds. The smallest neighbours are
    written before they are joined, which lets Spark split a hub's rows.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest")
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        edges = written(edges, "edges")
        low = written(edges.groupBy("a").agg(F.min("b").alias("low")), "smallest")
        edges = (edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).where("a != b").distinct())
        edges = written(edges, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def sorted_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` stored in the order of ``order`` (nulls first), with ``place``, a long that rises with it.

    Ranges of the whole order go to different tasks, so no conversation or
    other group has to fit one of them.
    """
    cut = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(cut.withColumn("place", F.monotonically_increasing_id()), "sorted")


def joined_sha256(pieces: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """(key, sha256): lowercase hex hash of the texts of each key, joined in order by ``separator``.

    A key's texts pass through one task as a stream, which never holds them together.
    """
    rows = pieces.select(key, order, F.col(text).alias("text")).repartition(key).sortWithinPartitions(key, order)

    def hashed(batches):
        last = state = None
        for batch in batches:
            done = []
            for k, piece in zip(batch[key], batch["text"]):
                if state is not None and k == last:
                    state.update(f"{separator}{piece}".encode())
                    continue
                if state is not None:
                    done.append((last, state.hexdigest()))
                last, state = k, hashlib.sha256(piece.encode())
            yield pd.DataFrame(done, columns=[key, "sha256"])
        if state is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=[key, "sha256"])

    return rows.mapInPandas(hashed, f"{key} {pieces.schema[key].dataType.simpleString()}, sha256 string")
