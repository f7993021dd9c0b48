"""Identify languages with error-correcting output codes.

Every language has a codeword. For each bit, a naive Bayes classifier over
character n-grams tells the languages with a 1 from those with a 0. A text gets
the language whose codeword its bits' log-odds contradict least, and is marked
ambiguous if another one comes close.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcrest.llm.common import hash_share
from windcrest.llm.quality import held_out

NGRAMS = 1 << 13  # hashed pairs and triples of characters
FIT_ROWS = 2_000  # about so many labelled texts of a language are enough to fit
UNKNOWN = "und"
CLOSE = 0.9  # texts scored below are marked ambiguous


def letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter. Planes above the third have none."""
    table = np.full(0x40000, 32, np.uint32)
    for i in range(len(table)):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def ngram_counts(text: str | None, table: np.ndarray) -> np.ndarray | None:
    """Counts of the hashed pairs and triples in the whole text; None without a letter."""
    codes = table[np.minimum(np.frombuffer((text or "").encode("utf-32-le"), np.uint32), len(table) - 1)]
    word = codes != 32
    if not word.any():
        return None
    keep = word.copy()
    keep[1:] |= word[:-1]  # one space after each word is enough
    codes = np.concatenate([[32], codes[keep], [32]]).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(40503)
    triples = pairs[:-1] * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)
    return np.bincount(np.concatenate([pairs, triples]) >> np.uint32(19), minlength=NGRAMS)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 for each language: every way to split up to five languages, else random splits."""
    if languages <= 5:
        bits = [[1 if split >> k & 1 else -1 for k in range(languages)] for split in range(1, 1 << (languages - 1))]
    else:
        width = 10 * int(np.ceil(np.log2(languages)))
        bits = np.random.default_rng(seed).choice([-1, 1], (width, languages)).tolist()
        bits = [b for b in bits if len(set(b)) == 2]
    return np.array(bits, float).reshape(-1, languages).T


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # n-grams x bits: log-odds of a 1
    letters: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the decoding weight, 0 to 1."""
        counts = ngram_counts(text, self.letters)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        # Long texts repeat their evidence; the root keeps the bits from being overconfident.
        odds = counts @ self.weights / np.sqrt(counts.sum())
        loss = np.logaddexp(0, -self.codes * odds) @ np.abs(odds) / max(np.abs(odds).sum(), 1e-12)
        weight = np.exp((loss.min() - loss) * len(odds))
        best = int(np.argmin(loss))
        return self.languages[best], float(weight[best] / weight.sum())


def training_rows(documents: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Texts with their language, none of the fifth that is held out: about ``rows`` of each language, or all if it has fewer."""
    known = documents.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    common = known.groupBy("lang").count().where(F.col("count") > rows).collect()
    drawn = [F.when(F.col("lang") == r["lang"], hash_share(F.col("doc_id"), r["count"], rows)) for r in common]
    return known.where(F.coalesce(*drawn, F.lit(True))).select("lang", "text")


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from a bounded table (lang, text). Tasks add up the n-grams of each language; texts without letters count nothing."""

    table = letters()

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts = ngram_counts(text, table)
                if counts is not None:
                    sums[lang] = sums.get(lang, 0) + counts
        yield pd.DataFrame({"lang": list(sums), "counts": [c.tolist() for c in sums.values()]})

    sums: dict[str, np.ndarray] = {}
    for r in labelled.select("lang", "text").repartition(6).mapInPandas(totals, "lang string, counts array<long>").collect():
        sums[r["lang"]] = sums.get(r["lang"], 0) + np.array(r["counts"], float)
    names = sorted(sums)
    codes = codewords(len(names)) if len(names) > 1 else np.zeros((len(names), 0))
    shares = np.array([sums[n] / sums[n].sum() for n in names]).reshape(len(names), NGRAMS)
    smooth = 0.1 / NGRAMS
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    odds = np.log(shares.T @ ones / np.maximum(ones.sum(0), 1) + smooth) - np.log(shares.T @ zeros / np.maximum(zeros.sum(0), 1) + smooth)
    return LanguageModel(names, codes, odds, table)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred, score and ambiguous for every document, from its whole text.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", "found.*", (F.col("found.score") < CLOSE).alias("ambiguous"))
