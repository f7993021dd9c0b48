"""Operators on documents, against plain versions and on odd rows. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from windcrest.llm import languages, mixing, packing, pii, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, start string"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    words = {"en": "the river runs over old stones and then turns away from town".split(),
             "de": "der alte mann ging über die brücke und sah zum fluss hinab".split()}
    rows = []
    for i in range(160):
        lang = "en" if i % 2 else "de"
        text = " ".join(rng.choice(words[lang]) for _ in range(rng.randint(30, 120))) + "."
        rows.append([i, text, lang, f"s{i % 3}"])
    rows[7][1] += " Mail a.b@c-d.org or +1 (555) 123-4567, 10.0.0.1, 4111 1111 1111 1111."
    rows[9][1] = rows[8][1]
    rows += [[200, None, None, None], [201, "", "en", "s0"], [202, " \t\n", "de", "s1"], [203, "x" * 50_000, None, None],
             [204, "😀 1.2.3.4.5.6.7.8 a@b.c_d@e.f", "en", "s0"], [5, rows[5][1], "en", "s2"], [None, "lost id", "en", "s1"]]
    return spark.createDataFrame([(*r, len(r[1] or ""), "old", "old") for r in rows], SCHEMA).cache()


def plain_base(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text or ""):
            d = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(c if i % 2 == 0 else sum(divmod(2 * c, 10)) for i, c in enumerate(d[::-1])) % 10 == 0
            good = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(d) <= 19 and luhn, "phone": 9 <= len(d) <= 15}[kind]
            if good:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(found))


def test_personal_data_matches_plain_search(documents):
    judge = pii.AddedSpans(documents)
    texts = [r.text for r in documents.orderBy("doc_id", "text").collect()]
    got = pii.find_personal_data(documents.select("doc_id", "text").orderBy("doc_id", "text"), judge).orderBy("doc_id").collect()
    assert sorted(r.base_sha256 for r in got) == sorted(hashlib.sha256(plain_base(t).encode()).hexdigest() for t in texts)
    clean = pii.redact(documents, judge)
    assert clean.columns == documents.columns
    by_id = {r.doc_id: r for r in clean.collect()}
    assert "[EMAIL] or [PHONE], [IP], [CARD]." in by_id[7].text and by_id[7].n_chars == len(by_id[7].text)
    assert by_id[200].text is None and by_id[1].text == {r.doc_id: r.text for r in documents.collect()}[1]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_plain_links(documents):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in documents.collect()]
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert set(got) == {(i, f"{p:016x}") for i, p in rows}
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][1] ^ rows[b][1]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    for k, (i, p) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[k] and rows[j][0] is not None]
        assert got[i, f"{p:016x}"] == min(ids, default=None)
    kept = simhash.keep_one(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group))


def test_close_fingerprints_are_all_found():
    import numpy as np

    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(30)]))
    rank = prints.copy()
    for n in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(n)
    prints = prints[np.argsort(rank)]
    i, j = simhash.close_pairs(prints, 3)
    expected = np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 3, 1)
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(a.tolist() for a in np.nonzero(expected))))


def test_mix_reaches_its_targets(spark):
    rows = [(i, "word " * (5 + i % 40), "big" if i % 3 else f"s{i % 9}") for i in range(6000)] + [(9001, None, None), (9002, "one two", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.taken_words(documents)
    assert got.count() == len(rows) and got.where("taken > 2 * size").isEmpty()
    shares = got.groupBy("target").agg(F.sum("taken").alias("taken"), F.countDistinct("source_size").alias("n"), F.first("source_size").alias("size")).collect()
    for r in shares:
        assert abs(r.taken - r.n * r.target) <= max(0.03 * r.taken, 3 * mixing.BLOCK_WORDS) and r.target <= 2 * r["size"]
    again = mixing.taken_words(documents.repartition(5))
    assert got.exceptAll(again).isEmpty()


def test_mixed_texts_have_the_taken_words(documents):
    taken = documents.where("doc_id < 200").dropDuplicates(["doc_id"])
    words = mixing.mixed_documents(taken).groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n"))
    expected = mixing.taken_words(taken).where("taken > 0").select("doc_id", "taken")
    assert words.exceptAll(expected).isEmpty() and expected.exceptAll(words).isEmpty()
    assert mixing.mixed_documents(documents).columns == documents.columns
    assert mixing.taken_words(documents.limit(0)).isEmpty()


def test_batches_hold_every_document_once(documents):
    got = packing.pack(documents, keep_columns=True)
    assert got.count() == documents.count() and "start" in got.columns
    assert got.where("padding < 0").isEmpty()
    assert got.groupBy("padded_length", "batch", "slot").count().where("count > 1").isEmpty()
    assert got.groupBy("padded_length", "batch").count().where("count > 1 AND count * padded_length > 16384").isEmpty()
    assert packing.pack(documents.limit(0)).isEmpty()


def test_boundaries_waste_least():
    from itertools import combinations

    import numpy as np

    tops, counts = np.array([1, 4, 6, 7, 20, 22]), np.array([9, 1, 5, 2, 3, 1])
    cost = lambda edges: sum(c * min(e for e in edges if e >= t) for t, c in zip(tops, counts))
    best = min(cost((*e, 22)) for e in combinations(tops[:-1].tolist(), 2))
    assert cost(packing.best_boundaries(tops, counts, 3)) == best


def test_quality_rules_tell_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
        good = i % 3 > 0
        rows.append((i, " ".join(word() + ("" if good else "$$$") for _ in range(40)), int(good)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_rules(quality.training_rows(labelled.drop("quality"), labelled.drop("text")))
    got = quality.score_documents(labelled, model).join(labelled, "doc_id").where("held_out")
    assert got.count() > 100 and got.where("predicted != quality").count() <= 2
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id long, text string")
    assert quality.score_documents(odd, model).where("score BETWEEN 0 AND 1").count() == 3
    assert quality.score_documents(odd, quality.fit_rules(labelled.limit(0))).where("score = 0.5").count() == 3


def test_texts_are_not_shuffled_to_their_quality_labels(spark):
    rows = spark.range(50).selectExpr("id AS doc_id", "repeat('a b ', 10) AS text", "int(id % 2) AS quality")
    learnt = quality.training_rows(rows.drop("quality"), rows.drop("text"))
    assert "text" not in learnt.columns and set(learnt.columns) == {"counts", "quality"}
    assert {r.words for r in learnt.select("counts.words").collect()} == {20}


def test_languages_of_held_out_texts(spark, documents):
    model = languages.fit_languages(languages.training_rows(documents))
    assert model.languages == ["de", "en"]
    got = languages.identify(documents, model).join(documents.select("doc_id", "lang"), "doc_id").where("held_out AND doc_id < 200")
    assert got.count() > 10 and got.where("lang != lang_pred").isEmpty()
    assert {r.lang_pred for r in languages.identify(documents, model).where("doc_id IN (200, 201, 202)").collect()} == {"und"}
    assert len({tuple(c) for c in languages.codewords(12)}) == 12


def test_rare_languages_stay_in_the_sample(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2000 == 7, "fi").otherwise("en").alias("lang"), F.lit("text").alias("text"))
    drawn = {r["lang"]: r["count"] for r in languages.training_rows(rows, 100).groupBy("lang").count().collect()}
    known = rows.where(~quality.held_out(F.col("doc_id")) & (F.col("lang") == "fi")).count()
    assert drawn["fi"] == known > 0 and 50 < drawn["en"] < 200


def test_numbers_with_distant_digits_are_found(spark):
    # Made-up phone numbers, each the only number of its text.
    texts = ["call +4--9--1--5--1--2--3--4--5 now", "+1...2...3...4...5...6...7...8...9"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.base] for r in pii.with_spans(rows).collect()}
    assert got == {0: ["+4--9--1--5--1--2--3--4--5"], 1: ["+1...2...3...4...5...6...7...8...9"]}


def test_models_learn_from_every_document(spark, monkeypatch):
    rows = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), (F.col("id") % 2).cast("int").alias("quality"))
    learnt = quality.training_rows(rows.drop("quality"), rows.drop("text"))
    assert learnt.count() == rows.where("crc32(string(doc_id)) % 5 != 0").count()
    searched, search = [], pii.with_spans
    monkeypatch.setattr(pii, "with_spans", lambda documents: searched.append(documents.count()) or search(documents))
    pii.AddedSpans(rows)
    assert searched == [25_000]
