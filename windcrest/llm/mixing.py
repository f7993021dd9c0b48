"""Mix sources to target weights.

Each source's words are packed into blocks of fixed length. Every output shard
draws how many blocks each source gives it, the drawn slots walk through a
pseudorandom permutation of the source's blocks, and a join by block index
fetches the words.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windcrest.llm.common import running_start, word_count, written

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
BUDGET = 1.5  # words of the mix for each word of the input
MOST_USES = 2  # no text is taken more often
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
PRIMES = (1_000_003, 15_485_863)  # steps of the permutation; a source with as many blocks as both divide is out of reach


def source_targets(sized: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most_uses: float = MOST_USES) -> DataFrame:
    """Per source: source_size and target in words.

    ``sized`` has (source, size). Sources by code point, null last, take the
    weights in turn. A target stops at ``most_uses`` times the source's size;
    what it can't use is shared among the others by weight. So a common level
    exists up to which every source is filled: sources reach their limit in
    order of limit per weight, and the level follows from the running sums.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_uses))
    every = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) * float(budget) - F.coalesce(F.sum("limit").over(full), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = limited.withColumn("level", level).withColumn(
        "common", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(every))
    return levels.select("source", "source_size", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target"))


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 7,
               most_uses: int = MOST_USES) -> DataFrame:
    """(shard, source_key, use, block) for every slot of the mix.

    A shard's slots draw their sources with one uniform number from each of
    equal strata, so the counts are a multinomial draw whose spread stays below
    one block at each boundary between sources. The draws only need the
    cumulative shares, so no slot is generated to be counted.
    """
    blocks = targets.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / F.lit(float(block_words))))
    wanted = blocks.withColumn("slots", F.col("target") / F.col("source_size") * F.col("blocks"))
    before = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, -1)
    total = wanted.agg(F.sum("slots")).first()[0] or 0.0
    shards = max(1, math.ceil(total / shard_slots))
    each = total / shards
    up_to = F.coalesce(F.sum("slots").over(before), F.lit(0.0)) / shards

    def drawn(edge):  # slots of the shard below a cumulative share
        uniform = F.pmod(F.xxhash64("shard", F.floor(edge), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
        return F.floor(edge) + (uniform < edge - F.floor(edge)).cast("long")

    counts = (wanted.withColumn("low", up_to).withColumn("high", F.least(F.col("low") + F.col("slots") / shards, F.lit(each)))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .withColumn("n", drawn(F.col("high")) - drawn(F.col("low"))))
    earlier = Window.partitionBy("source_key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    slots = (counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("n > 0")
             .withColumn("slot", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)))
             .where(F.col("slot") < F.col("blocks") * most_uses))
    step = F.when(F.col("blocks") % PRIMES[0] != 0, PRIMES[0]).otherwise(PRIMES[1])
    moved = F.pmod((F.col("slot") % F.col("blocks")) * step + F.pmod(F.xxhash64("source_key", F.lit(seed)), F.col("blocks")), F.col("blocks"))
    return slots.select("shard", "source_key", F.floor(F.col("slot") / F.col("blocks")).cast("int").alias("use"), moved.alias("block"))


def mix(documents: DataFrame, keep_rows: bool = False, block_words: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the mix, and the pieces of them that the mix takes.

    First table: doc_id, source_key, size, start, source_size, target, and the
    whole row as ``row`` if ``keep_rows``. Second: source_key and start (of the
    document), shard, use (0 or 1), first (word) and words. Null text has size
    0 and is never taken; a null source is a source of its own.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    sized = documents.select("doc_id", "source", key.alias("source_key"), word_count(F.col("text")).alias("size"),
                             F.xxhash64("doc_id", "text").alias("tie"), *([F.struct("*").alias("row")] if keep_rows else []))
    sized = written(sized, "sized")
    targets = written(source_targets(sized).withColumn("source_key", key), "targets")
    placed = written(running_start(sized, "source_key", ["doc_id", "tie"], "size").drop("tie", "source")
                     .join(targets.drop("source"), "source_key"), "placed")
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = (placed.where("size > 0").select("source_key", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
              .withColumn("first", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
              .withColumn("words", F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")) - F.col("first")))
    # Slots grow with the corpus, but Spark guesses their size from the few rows of targets and would broadcast them.
    taken = pieces.join(draw_slots(targets, block_words, seed=seed).hint("merge"), ["source_key", "block"])
    return placed, taken.select("source_key", "start", "shard", "use", "first", "words")


def taken_words(documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (the words that the mix takes) for every document."""
    placed, taken = mix(documents)
    words = taken.groupBy("source_key", "start").agg(F.sum("words").alias("taken")).withColumn("some", F.lit(True))
    return (placed.withColumn("some", F.col("size") > 0).join(words, ["source_key", "start", "some"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents with the input's columns.

    A document that is taken twice gives two rows. The text of each holds the
    passages taken, in their order and with their white space; ``n_chars``, if
    there, is the new length.
    """
    placed, taken = mix(documents, keep_rows=True)
    passages = taken.groupBy("source_key", "start", "use").agg(
        F.sort_array(F.collect_list(F.struct("first", "words"))).alias("passages"), F.sum("words").alias("taken"))
    words = F.regexp_extract_all("row.text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("passages", lambda p: F.slice(words, (p["first"] + 1).cast("int"), p["words"].cast("int")))), "")
    rows = placed.where("size > 0").join(passages, ["source_key", "start"]).withColumn(
        "new_text", F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(cut))
    changed = {"text": F.col("new_text"), "n_chars": F.char_length("new_text").cast("long")}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
