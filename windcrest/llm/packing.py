"""Pack documents into batches of similar length.

Dynamic programming over the histogram of all lengths finds the bucket
boundaries that waste the least padding. Inside a bucket, batches fill up to a
token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.llm.common import running_start, word_count, written

BUCKETS = 12
BATCH_TOKENS = 16_384
STEPS = 64  # histogram bins for each doubling of length, which bounds the histogram


def bin_top(length: Column) -> Column:
    """The largest length of a length's bin: exact up to 64, then 64 bins for each doubling."""
    wide = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 5, F.lit(0)).cast("int")
    grain = F.pow(F.lit(2.0), wide).cast("long")
    return F.ceil(length / grain) * grain


def best_boundaries(tops: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bucket boundaries, out of the sorted bin tops, with the least total padded length."""
    n = len(tops)
    before = np.concatenate([[0], np.cumsum(counts, dtype=float)])
    cost = np.where(np.arange(n + 1) == 0, 0.0, np.inf)  # of the first i bins
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for i in range(1, n + 1):
            ways = cost[:i] + (before[i] - before[:i]) * tops[i - 1]
            cut[i] = int(np.argmin(ways))
            new[i] = ways[cut[i]]
        cost = new
        cuts.append(cut)
    out, i = [], n
    for cut in reversed(cuts):
        out.append(int(tops[i - 1]))
        i = cut[i]
    return out[::-1]


def pack(documents: DataFrame, tokens: Column | None = None, keep_columns: bool = False, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Every document with its batch: doc_id, n_tokens, padded_length (of the bucket), batch, slot and padding.

    ``tokens`` gives a document's length (default: its words; null text has
    none). A batch holds as many documents, each padded to the bucket's length,
    as its budget allows; a document longer than the budget has a batch of its
    own, whole. ``keep_columns`` returns the input's columns too, unless one
    has the name of a new column.
    """
    length = F.coalesce(tokens if tokens is not None else word_count(F.col("text")), F.lit(0)).cast("long")
    rows = written(documents.select("doc_id", length.alias("n_tokens"), F.xxhash64("doc_id", "text").alias("mixed"),
                                    *([F.struct("*").alias("row")] if keep_columns else [])), "lengths")
    histogram = rows.groupBy(bin_top(F.col("n_tokens")).alias("top")).count().orderBy("top").collect()
    tops, counts = np.array([r[0] for r in histogram], np.int64), np.array([r[1] for r in histogram], np.int64)
    edges = best_boundaries(tops, counts, buckets) or [0]
    bounds = F.array(*[F.lit(e).cast("long") for e in edges])
    padded = F.array_min(F.filter(bounds, lambda b: b >= F.col("n_tokens")))
    placed = running_start(rows.withColumn("padded_length", padded).withColumn("one", F.lit(1)), "padded_length", ["mixed", "doc_id"], "one")
    fits = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    new = {
        "n_tokens": F.col("n_tokens"), "padded_length": F.col("padded_length"),
        "batch": F.floor(F.col("start") / fits), "slot": (F.col("start") % fits).cast("int"),
        "padding": F.col("padded_length") - F.col("n_tokens"),
    }
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in new] if keep_columns else [F.col("doc_id")]
    return placed.select(*kept, *[c.alias(n) for n, c in new.items()])
