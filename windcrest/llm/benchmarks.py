"""Benchmark decontamination: passages of test questions and answers inside training documents.

Every run of ``window`` consecutive words of a benchmark item goes into one
Aho-Corasick automaton, which scans each document once. Words are compared in
lower case and without punctuation; what is found is mapped back to the
document as it was written. The automaton travels to the tasks, so its size is
bounded: a benchmark of more windows than ``WINDOWS_AT_ONCE`` takes further
automata, each with its own scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windcrest.llm.common import written

WINDOW = 10
WINDOWS_AT_ONCE = 100_000  # about 250 MB of automaton
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# A-Z become lower case; other ASCII signs but digits and letters become spaces.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
FOUND = "n_words long, hits array<struct<word:int,words:int,start:int,end:int>>, items array<string>"


def folded_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def line_of(words: list[bytes]) -> str:
    """Words between single spaces, a character for each byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def automata(benchmark: DataFrame, window: int, at_once: int) -> Iterator[ahocorasick.Automaton]:
    """Automata over all windows of all items; each match gives the window's number of words and its item ids."""
    automaton, added = ahocorasick.Automaton(), 0
    for item in benchmark.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        words = folded_words(item.text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            part = words[start:start + window]
            line = line_of(part)
            if line not in automaton:
                automaton.add_word(line, (len(part), set()))
            if item.item is not None:
                automaton.get(line)[1].add(item.item)
            added += 1
            if added == at_once:
                automaton.make_automaton()
                yield automaton
                automaton, added = ahocorasick.Automaton(), 0
    if added:
        automaton.make_automaton()
        yield automaton


def search(text: str | None, automaton: ahocorasick.Automaton | None, hits: list[dict], items: list[str]) -> tuple:
    """(words, hits, items) of a text, with the hits and items of earlier scans.

    A hit is a run of words that windows cover: its first word's number, its
    words, and where it starts and ends in ``text`` (code points, end exclusive).
    """
    words = folded_words(text)
    matches = list(automaton.iter(line_of(words))) if automaton and words else []
    if not matches:
        return len(words), hits, items
    spaces = np.cumsum([len(w) + 1 for w in words])
    last = np.searchsorted(spaces, [end for end, _ in matches])
    first = last + 1 - np.array([n for _, (n, _) in matches])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.append(first, [h["word"] for h in hits]).astype(int), 1)
    np.add.at(edges, np.append(last + 1, [h["word"] + h["words"] for h in hits]).astype(int), -1)
    covered = np.cumsum(edges) > 0
    turns = np.flatnonzero(np.diff(covered, prepend=False))
    places = [m.span() for m in WORD.finditer(text)]
    runs = [{"word": int(a), "words": int(b - a), "start": places[a][0], "end": places[b - 1][1]}
            for a, b in zip(turns[::2], turns[1::2])]
    return len(words), runs, sorted(set(items).union(*(ids for _, (_, ids) in matches)))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """One row per document: doc_id, n_words, hits and items (ids of the benchmark items found, as strings, sorted).

    An item of fewer than ``window`` words is one window, one without words
    none. Null texts have no words. Items without an id mark words but appear
    in no list; repeated items count once. Other input columns are ignored; an
    empty benchmark gives documents without hits.
    """
    spark = documents.sparkSession
    nothing = F.lit(None).cast(f"struct<{', '.join(c.replace(' ', ':', 1) for c in FOUND.split(', '))}>")
    rows = documents.select("doc_id", "text", nothing.alias("found"))

    def scanned(rows: DataFrame, automaton) -> DataFrame:
        shared = spark.sparkContext.broadcast(automaton)

        @F.pandas_udf(FOUND)
        def scan(texts: pd.Series, hits: pd.Series, items: pd.Series) -> pd.DataFrame:
            earlier = ((list(h) if h is not None else [], list(i) if i is not None else []) for h, i in zip(hits, items))
            return pd.DataFrame([search(t, shared.value, *e) for t, e in zip(texts, earlier)], columns=["n_words", "hits", "items"])

        return rows.withColumn("found", scan("text", "found.hits", "found.items"))

    waiting = None
    for automaton in automata(benchmark, window, at_once):
        if waiting is not None:
            rows = written(scanned(rows, waiting), "scanned")
        waiting = automaton
    return scanned(rows, waiting).select("doc_id", "found.*")
