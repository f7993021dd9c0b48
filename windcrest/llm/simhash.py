"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits are linked.

Fingerprints meet in groups that share two of five bit blocks: with at most
three differing bits, two blocks always agree, so no link is lost. Inside a
group they are sorted by Gray rank and indexed as a tree whose nodes hold the
bits all their members share; pairs of nodes whose shared bits already differ
too often are dropped whole.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.llm.common import connected_components, written

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASHED_AT_ONCE = 1 << 15
FANOUT = 16
GROUP_ROWS = 1000  # larger groups are compared in pieces of this size, every piece with every other


def fingerprint(words: list[bytes], shingle: int) -> int:
    """Bit i is 1 if over half of the hashed word shingles have it set; 0 without words."""
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle else list(map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), HASHED_AT_ONCE):
        part = shingles[i:i + HASHED_AT_ONCE]
        h = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(42)), np.uint64, len(part))
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(shingles), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each whole text as a long. Only A-Z are lower-cased; null counts as empty."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint((t or "").encode().translate(LOWER).split(), shingle) for t in texts], dtype="int64")

    return of_texts(text)


def gray_rank(bits: Column) -> Column:
    """The place of a bit pattern in the order in which neighbours differ in one bit."""
    return reduce(lambda x, n: x.bitwiseXOR(F.shiftrightunsigned(x, n)), (1, 2, 4, 8, 16, 32), bits)


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j of Gray-ordered fingerprints that differ in at most ``max_bits`` bits."""
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    levels = [(prints, np.full(len(prints), full))]
    while len(levels[-1][0]) > FANOUT:
        bits, mask = levels[-1]
        at = np.arange(0, len(bits), FANOUT)
        ones, zeros = np.bitwise_and.reduceat(bits & mask, at), np.bitwise_and.reduceat(~bits & mask, at)
        levels.append((ones, ones | zeros))
    i, j = np.triu_indices(len(levels[-1][0]))
    for level in range(len(levels) - 1, -1, -1):
        bits, mask = levels[level]
        near = np.bitwise_count((bits[i] ^ bits[j]) & mask[i] & mask[j]) <= max_bits
        i, j = i[near], j[near]
        if level:
            child = np.arange(FANOUT)
            below = len(levels[level - 1][0])
            i, j = np.broadcast_arrays((i[:, None] * FANOUT + child)[:, :, None], (j[:, None] * FANOUT + child)[:, None, :])
            i, j = i.ravel(), j.ravel()
            inside = (i <= j) & (j < below)
            i, j = i[inside], j[inside]
    return i[i < j], j[i < j]


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of n items reaches over the links (i, j)."""
    root = np.arange(n)
    while True:
        new = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints of column ``print`` (distinct longs) within ``max_bits`` bits.

    Each group returns one link per fingerprint at most, to the smallest index
    it reaches there, which keeps every connection without listing all pairs.
    """
    blocks = [sum(1 << b for b in range(k, 64, max_bits + 2)) for k in range(max_bits + 2)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    rows = prints.select("print", F.posexplode(F.array(*[F.lit(m).bitwiseAND(F.col("print")) for m in signed])).alias("table", "shared"))
    key = ["table", "shared"]
    sizes = rows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / F.lit(GROUP_ROWS)).cast("int")
    cells = (
        rows.join(sizes, key)
        .withColumn("piece", F.pmod(F.hash("print"), pieces))
        .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
        .groupBy(*key, F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
        .agg(F.sort_array(F.collect_list(gray_rank(F.col("print")))).alias("ranks"))
    )

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(groups: pd.Series) -> pd.Series:
        out = []
        for ranks in groups:
            r = np.asarray(ranks, np.int64).view(np.uint64)
            bits = r ^ (r >> np.uint64(1))
            root = roots(len(bits), *close_pairs(bits, max_bits))
            moved = np.flatnonzero(root != np.arange(len(root)))
            signed_bits = bits.view(np.int64)
            out.append([{"a": int(signed_bits[k]), "b": int(signed_bits[root[k]])} for k in moved])
        return pd.Series(out)

    return cells.select(F.explode(linked("ranks")).alias("link")).select("link.a", "link.b")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id, group_print, text_key.

    ``component_id`` is the smallest doc_id among all documents reachable over
    links, the document itself included; null ids count only where a group has
    no other. Null and empty texts have fingerprint 0, linked like any other.
    ``group_print`` names the group where ids are null or repeated, and
    ``text_key`` hashes the text. Other input columns are ignored; an empty
    table gives an empty result.
    """
    marked = written(documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                                      fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    prints = written(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "prints")
    groups = connected_components(links(prints.select("print"), max_bits)).withColumnRenamed("node", "print")
    placed = prints.join(groups, "print", "left").withColumn("group_print", F.coalesce("component", "print"))
    named = placed.groupBy("group_print").agg(F.min("first_id").alias("component_id"))
    placed = written(placed.select("print", "group_print").join(named, "group_print"), "groups")
    return marked.join(placed, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "group_print", "text_key")


def keep_one(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``documents`` with one document of each near-duplicate group left: the one with the smallest doc_id."""
    stay = (near_duplicates(documents, shingle, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("group_print").agg(F.min(F.struct("doc_id", "text_key")).alias("stays")).select("stays.*"))
    same = documents["doc_id"].eqNullSafe(stay["doc_id"]) & (F.xxhash64(documents["text"]) == stay["text_key"])
    return documents.join(stay, same, "left_semi").dropDuplicates(["doc_id", "text"])
