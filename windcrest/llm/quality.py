"""Text quality by a sparse rule ensemble.

Trees over text statistics are cut into their paths; each path is a rule that
holds or not. A lasso logistic regression keeps the few rules that matter, and
those become one Spark column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.llm.common import WORD, written
from windcrest.llm.trees import read_tree, rules

KEPT_FROM = 0.3  # documents scored below are of low quality


COUNTED = {  # what is counted in the whole text
    "words": WORD,
    "symbols": r"[^\p{L}\p{N}\s.,]",
    "capitals": r"\p{Lu}",
    "digits": "[0-9]",
    "repeats": r"(?<!\S)(\S++)(?=\s\1(?!\S))",
    "bars": "[|]",
    "stops": r"[.](?!\S)",
}
STATISTICS = {  # what the rules may test, as SQL text over the counts c
    "words": "double(c.words)",
    "word_length": "c.chars / greatest(c.words, 1)",
    "symbols_per_word": "c.symbols / greatest(c.words, 1)",
    "capital_share": "c.capitals / greatest(c.chars, 1)",
    "digit_share": "c.digits / greatest(c.chars, 1)",
    "repeats_per_word": "c.repeats / greatest(c.words, 1)",
    "bars_per_word": "c.bars / greatest(c.words, 1)",
    "stops_per_word": "c.stops / greatest(c.words, 1)",
}
# The text is counted inside one expression that names it once, so that a pushed-down filter doesn't count it again for each rule.
STATISTICS_SQL = f"transform(array(counts), c -> named_struct({', '.join(f"'{n}', {e}" for n, e in STATISTICS.items())}))"


def counts(text: Column) -> Column:
    """A struct with the counts of the whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.char_length(text).alias("chars"), *[F.regexp_count(text, F.lit(p)).alias(n) for n, p in COUNTED.items()]).alias("counts")


def count_texts(documents: DataFrame) -> DataFrame:
    """doc_id and the counts of every document, stored: who learns from them and scores them reads each text once."""
    return written(documents.select("doc_id", counts(F.col("text"))), "counts")


def _counted(rows: DataFrame) -> Column:
    """The rows' counts, taken from their text unless they have them already."""
    return F.col("counts") if "counts" in rows.columns else counts(F.col("text"))


@dataclass
class RuleModel:
    """Weighted rules; each rule is a tuple of conditions (statistic, "<=" or ">", threshold)."""

    intercept: float
    weights: list[tuple[tuple, float]]

    def score(self) -> Column:
        """Probability of good quality, from 0 to 1, over a column ``counts``."""
        terms = [f"{self.intercept!r}D", *(f"CASE WHEN {rule_sql(r)} THEN {w!r}D ELSE 0D END" for r, w in self.weights)]
        return F.expr(f"transform({STATISTICS_SQL}, s -> 1 / (1 + exp(-({' + '.join(terms)}))))[0]")


def rule_sql(rule: tuple, prefix: str = "s.") -> str:
    return " AND ".join(f"{prefix}{name} {side} {threshold!r}D" for name, side, threshold in rule)


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Learn from rows (text or counts, quality 0 or 1); other labels are ignored.

    With one label only, every score is that label; without labels it is 0.5.
    """
    names = list(STATISTICS)
    rows = labelled.where("quality IN (0, 1)").select(F.col("quality").cast("double").alias("label"), _counted(labelled))
    rows = written(rows.select("label", F.expr(f"inline({STATISTICS_SQL})")), "statistics")
    seen = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleModel({0.0: -20.0, 1.0: 20.0}.get(next(iter(seen), None), 0.0), [])
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=7).fit(vectors)
    found = list(dict.fromkeys(r for t in forest.trees for r in rules(read_tree(t, names))))
    if not found:
        share = seen[1.0] / sum(seen.values())
        return RuleModel(math.log(share / (1 - share)), [])
    # Rows that keep the same rules are alike to the regression: one row stands for all of them.
    held = rows.select("label", F.expr(f"array({', '.join(f'double({rule_sql(r, "")})' for r in found)})").alias("held"))
    alike = held.groupBy("label", "held").agg(F.count("*").cast("double").alias("weight"))
    lasso = LogisticRegression(labelCol="label", weightCol="weight", regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=200)
    fitted = lasso.fit(written(alike.orderBy("label", "held"), "rules").select("label", "weight", array_to_vector("held").alias("features")))
    return RuleModel(float(fitted.intercept), [(r, float(w)) for r, w in zip(found, fitted.coefficients) if w])


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts and quality of all labelled documents but the fifth that is held out.

    Texts are counted before they meet their labels, so however many labels there are, no text is shuffled.
    """
    labels = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = written(labels.dropDuplicates(["doc_id"]), "labels")
    return documents.select("doc_id", _counted(documents)).join(chosen, "doc_id").select("counts", "quality")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(documents: DataFrame, model: RuleModel) -> DataFrame:
    """doc_id, held_out, score and predicted (1: good) for every document (with text or counts); null text counts as empty."""
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), _counted(documents))
    scored = rows.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEPT_FROM).cast("int"))


def keep_good(documents: DataFrame, model: RuleModel) -> DataFrame:
    """The documents of good quality, unchanged."""
    rows = documents.select(F.struct("*").alias("row"), counts(F.col("text")))
    return rows.where(model.score() >= KEPT_FROM).select("row.*")
