"""Shared beginnings, repairs and benchmark passages on odd rows. All turns, texts and items are made up for these tests."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from windcrest.llm import benchmarks, prefix_tree, role_repair

TURNS = "conv_id long, turn long, role string, text string, place string, mark string"


def turns(spark, conversations):
    rows = [(c, t, role, text, "old", "old") for c, said in conversations.items() for t, (role, text) in enumerate(said)]
    return spark.createDataFrame(rows, TURNS)


def test_tree_counts_every_beginning(spark):
    rng = random.Random(2)
    said = {c: [("user" if t % 2 == 0 else "assistant", rng.choice(["yes", "no", None, ""])) for t in range(rng.randint(0, 5))] for c in range(300)}
    said |= {c: [("user", "copy")] * 3 for c in range(300, 500)}
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    nodes, ends = prefix_tree.prefix_tree(turns(spark, said).repartition(7), ids)
    members = {}
    for c, path in said.items():
        path = tuple((role, text or "") for role, text in path)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    childless = [p for p in members if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)]
    expected = sorted((len(p), min(m), len(m), sum(q[:len(p)] == p for q in childless),
                       sum((len(n) - 1) * len(q[-1][1]) for q, n in members.items() if q and q[:len(p)] == p)) for p, m in members.items())
    got = nodes.select("depth", "conv_id", "n_convs", "n_leaves", "saved").collect()
    assert sorted(map(tuple, got)) == expected
    assert nodes.selectExpr("sum(n_children)").first()[0] == len(members) - 1
    last = ends.join(nodes.select("node", "depth"), "node").select("conv_id", "depth").collect()
    assert {r.conv_id: r.depth for r in last} == {c: len(p) for c, p in said.items()}


def test_tree_of_odd_tables(spark):
    odd = spark.createDataFrame([(1, None, None, None, "", ""), (None, 1, "user", "lost", "", ""), (1, 2, "user", "x" * 100_000, "", "")], TURNS)
    nodes, ends = prefix_tree.prefix_tree(odd)
    assert sorted((r.depth, r.n_convs) for r in nodes.collect()) == [(0, 1), (1, 1), (2, 1)] and ends.count() == 1
    nodes, ends = prefix_tree.prefix_tree(odd.limit(0))
    assert nodes.isEmpty() and ends.isEmpty()


def plain_repair(marks):
    """The cheapest of all edits with two inserts at most."""
    best = None
    for inserts in range(3):
        for places in product(range(len(marks) + 1), repeat=inserts):
            steps = [m for i in range(len(marks) + 1) for m in ["+"] * places.count(i) + [*marks[i:i + 1]]]
            choices = [["Iu", "Ia"] if m == "+" else ["D"] if m == "x" else ["D", "K" + m.lower(), "Ru", "Ra"] for m in steps]
            for edits in product(*choices):
                if re.fullmatch("(s?(ua)+)?", "".join(e[1:] for e in edits)):
                    cost = sum({"I": 5, "D": 2, "K": 0, "R": 1}[e[0]] + 5 * (m.isupper() and e != "D") for e, m in zip(edits, steps))
                    found = (cost, "".join(e[0] for e in edits))
                    best = min(best or found, found)
    return best


def test_cheapest_edits_match_all_edits():
    rng = random.Random(4)
    for _ in range(150):
        marks = "".join(rng.choice("suaoSUAxuaua") for _ in range(rng.randint(0, 4)))
        assert role_repair.cheapest_edits(marks) == plain_repair(marks), marks
    cost, audit = role_repair.cheapest_edits("ua" * 5000 + "a")
    assert (cost, audit) == (2, "K" * 9999 + "DK")


def test_repaired_conversations_are_sound(spark):
    said = {1: [("user", "Hi."), ("user", "Hi."), ("assistant", "Yes?")], 2: [("assistant", " \t"), (None, None)], 3: [("system", "Be kind."), ("user", "Go on!")],
            4: [("robot", "Well."), ("assistant", "Cut o")], 5: [("user", "A b."), ("assistant", "c. ")]}
    report, left = role_repair.repair_conversations(turns(spark, said))
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert got == {1: (0, 1, 0, 1, 2, "KDK"), 2: (2, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 0, 2, "RR"), 4: (0, 0, 1, 1, 4, "DD"), 5: (0, 0, 0, 0, 0, "KK")}
    assert sorted(map(tuple, left.collect())) == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (3, 0, "user", "Be kind."),
                                                (3, 1, "assistant", "Go on!"), (5, 0, "user", "A b."), (5, 1, "assistant", "c. ")]
    report, left = role_repair.repair_conversations(turns(spark, said).limit(0))
    assert report.isEmpty() and left.isEmpty()


def plain_passages(text, items, window):
    words = [(m[0].lower() if m[0].isascii() else re.sub("[A-Z]", lambda c: c[0].lower(), m[0]), *m.span())
             for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    said, hit, found = [w[0] for w in words], set(), set()
    for item, sought in items:
        sought = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), sought or ""))
        for k in range(max(len(sought) - window, 0) + 1 if sought else 0):
            part = sought[k:k + window]
            for i in range(len(said) - len(part) + 1):
                if said[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found |= {str(item)} - {"None"}
    return len(words), [words[i][1:] for i in sorted(hit)], sorted(found)


@pytest.mark.parametrize("at_once", [7, 100_000])
def test_passages_match_plain_search(spark, at_once):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "10", "ÉA", "zz"]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.randint(3, 7))) for i in range(9)] + [(9, "zz"), (9, "zz"), (10, None), (11, "?!"), (None, "10 10")]
    texts = [text(rng.randint(1, 60)) for _ in range(60)] + [None, "", "...", "b" * 100_000]
    documents = spark.createDataFrame([(i, t, "old", -1) for i, t in enumerate(texts)], "doc_id long, text string, hits string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in benchmarks.find_passages(documents, benchmark, 4, at_once).collect():
        n_words, hit, found = plain_passages(texts[r.doc_id], items, 4)
        assert (r.n_words, sum(h.words for h in r.hits), r["items"]) == (n_words, len(hit), found)
        assert all(any(h.start <= a and b <= h.end for h in r.hits) for a, b in hit)
    assert benchmarks.find_passages(documents, benchmark.limit(0)).where("size(hits) = 0 AND size(items) = 0").count() == len(texts)
    assert benchmarks.find_passages(documents.limit(0), benchmark).isEmpty()
