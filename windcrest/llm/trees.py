"""Fitted decision trees as Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEST = re.compile(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def read_tree(model, names: Sequence[str]):
    """A tree as nested tuples (name, threshold, branch up to it, branch above it); a leaf is its predicted value."""
    lines = iter([x.strip() for x in model.toDebugString.splitlines()[1:] if x.strip()])

    def node():
        line = next(lines)
        if line.startswith("Predict:"):
            return float(line.split(":")[1])
        _, feature, _, threshold = TEST.fullmatch(line).groups()
        low = node()
        next(lines)  # its Else line
        return names[int(feature)], float(threshold), low, node()

    return node()


def rules(tree) -> list[tuple[tuple[str, str, float], ...]]:
    """Every path from the root to another node, as conditions (name, "<=" or ">", threshold)."""
    if not isinstance(tree, tuple):
        return []
    name, threshold, low, high = tree
    out = []
    for side, below in (("<=", low), (">", high)):
        here = (name, side, threshold)
        out += [(here,)] + [(here, *rest) for rest in rules(below)]
    return out


def tree_sql(tree, prefix: str = "") -> str:
    """The tree's value as SQL text, which Spark parses at once; ``prefix`` goes before each feature's name."""
    if not isinstance(tree, tuple):
        return repr(float(tree)) + "D"
    name, threshold, low, high = tree
    return f"CASE WHEN {prefix}{name} <= {threshold!r}D THEN {tree_sql(low, prefix)} ELSE {tree_sql(high, prefix)} END"


class BoostedScore:
    """Boosted trees fitted on a table; scores rows with a plain SQL expression.

    With ``weight``, a row stands for as many equal ones as that column says.

    Without rows of both labels there is nothing to learn, and every score is
    the share of positive labels (0.5 without any row).
    """

    def __init__(self, rows: DataFrame, names: Sequence[str], label: str = "label", rounds: int = 10, depth: int = 3,
                 weight: str | None = None):
        seen = {r[0]: r[1] for r in rows.groupBy(label).agg(F.sum(weight or F.lit(1))).collect()}
        self.names, self.trees = list(names), []
        self.base = seen.get(1, 0) / max(1, sum(seen.values())) if seen else 0.5
        if len(seen) > 1:
            vectors = VectorAssembler(inputCols=self.names, outputCol="features").transform(rows)
            trees = GBTClassifier(labelCol=label, maxIter=rounds, maxDepth=depth, seed=7, stepSize=0.3)
            if weight:  # Spark takes a missing name for a column
                trees.setWeightCol(weight)
            fitted: GBTClassificationModel = trees.fit(vectors.select("features", label, *([weight] if weight else [])))
            self.trees = [(w, read_tree(t, self.names)) for w, t in zip(fitted.treeWeights, fitted.trees)]

    def sql(self, prefix: str = "") -> str:
        """The probability of label 1, from 0 to 1, as SQL text over the features' columns."""
        if not self.trees:
            return f"{float(self.base)!r}D"
        margin = " + ".join(f"{float(w)!r}D * ({tree_sql(t, prefix)})" for w, t in self.trees)
        return f"(1 / (1 + exp(-2 * ({margin}))))"
