"""Operators on web pages and embeddings, against brute force and on odd rows. All pages are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from windcrest.llm import embeddings, topk, urls, wrappers
from windcrest.llm.trees import BoostedScore


def texts(spark, pages: list[tuple[str, str | None]]) -> list[str]:
    """What the job extracts from pages (host, html), in their order."""
    rows = [(i, f"http://{host}/x", source) for i, (host, source) in enumerate(pages)]
    return [r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_odd_pages_and_telling_names(spark):
    cases = [
        (None, ""), ("", ""), ("<p>a<div class='user comments'>no</div><p>b", "a\nb"), ("a < b <!-- c", "a < b"),
        ("<article><header><h1>T</h1></header><p>x<script>'</p>'</script> y</article><footer>f</footer>", "T\nx y"),
        ("<div>" * 3000 + "deep", "deep"), ("<p>two &amp; 3<br>x</p>", "two & 3 x"),
        ("<body class='has-sidebar'><p>x</p></body>", "x"),
        ("<article class='has-comments'><header class='entry-header'><h1>T</h1></header>x<div class=ad>no</div></article>", "T\nx"),
        ("<div class='with-sidebar'><main>x</main><div class=sidebar>no</div></div>", "x"),
        ("<form id=page><div>all of the page</div></form>", "all of the page"), ("<p>some text</p><form>Name</form>", "some text"),
        ("<article><section id=search>How search works</section><div class=social-history>x</div><div class=reader-feedback>no</div></article>", "How search works\nx"),
    ]
    assert texts(spark, [(f"h{i}.b", source) for i, (source, _) in enumerate(cases)]) == [text for _, text in cases]


def test_templates_without_telling_names(spark):
    def page(i):
        notice = "<div>Sale ends soon</div>" if i % 3 == 0 else ""  # only on some pages, which shifts what follows
        return f"<div>Our shop</div>{notice}<div class=x{i}><p>We write about tea.</p><p>own {i}</p></div><div><div>Call us</div><div>now</div></div>"

    got = texts(spark, [("a.b", page(i)) for i in range(12)] + [("c.d", f"<p>shared opening</p><p>own {i}</p>") for i in range(4)])
    assert [t.replace("Sale ends soon\n", "") for t in got[:12]] == [f"We write about tea.\nown {i}" for i in range(12)]
    assert got[12:] == [f"shared opening\nown {i}" for i in range(4)]


def test_simple_tree_matching_is_the_best():
    rng = np.random.default_rng(6)

    def tree(depth):
        return wrappers.Slot(str(rng.choice(["a", "b"])), int(rng.integers(3)), [tree(depth - 1) for _ in range(rng.integers(4) if depth else 0)], 0)

    def size(a, b):
        return 1 + pairs(a.children, b.children) if a.tag == b.tag else 0

    def pairs(left, right):
        if not left or not right:
            return 0
        return max(pairs(left[1:], right), pairs(left, right[1:]), size(left[0], right[0]) + pairs(left[1:], right[1:]))

    for _ in range(60):
        a, b = tree(3), tree(3)
        matching = wrappers.Matching()
        assert matching.size(a, b) == size(a, b)
        sizes, left, right = matching.children(a, b)
        found = matching.pairs(sizes, left, right)
        assert found == sorted(found) and len({i for i, _ in found}) == len({j for _, j in found}) == len(found)
        gained = sum(matching.gain(sizes, left[i], right[j:j + 1], True)[0] for i, j in found)
        assert gained == matching.best(sizes, left, right)[-1]


def test_pages_keep_repeated_passages(spark):
    rows = [(i, "http://a.b/x", f"<nav>n{i}</nav><article><p>same</p><p>own {i}</p></article>") for i in range(20)] + [(99, None, None)]
    got = {r.page_id: r for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 21 and got[3].text == "same\nown 3" and got[3].n_chars == 10 and got[99].text == ""


def test_templates_are_judged_from_all_pages_of_a_host(spark):
    def body(i):
        return "<div>Our notice</div>" + "".join(f"<p>{i} {k}</p>" for k in range(i % 5 + 1)) + "<div>Call us</div>"

    rows = [(i, "http://a.b/x", body(i)) for i in range(30)] + [(100 + i, "http://two.b/x", f"<p>shared</p><p>own {i}</p>") for i in range(2)]
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == "\n".join(f"{i} {k}" for k in range(i % 5 + 1)) for i in range(30))
    assert got[100] == "shared\nown 0" and got[101] == "shared\nown 1"


def test_url_rules(spark):
    rows = [(1, "HTTPS://WWW.Example.com/en/a?b"), (2, "http://x.example.com/en/"), (3, "http://a.net/fr/x"), (4, "http://a.com"),
            (5, None), (6, "no url"), (7, "http://xcom/"), (8, "http://m.com/x")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert {i: r.rule for i, r in got.items()} == {
        1: "www.example.com/en/", 2: "example.com/en/", 3: "net/fr/", 4: None, 5: None, 6: None, 7: None, 8: "com/"}
    assert (got[1].host, got[1].path, got[1].verdict, got[5].host, got[4].path) == ("www.example.com", "/en/a", "allow", "", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16))
    x[900:1200] = x[:300] + rng.normal(size=(300, 16)) * 0.05
    x[1200:1300] = x[5]
    x[1300:] = x[7] + rng.normal(size=(200, 16)) * 0.02
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2020, [0.0] * 16), (2001, [float("nan")] * 16), (2002, [None, 1.0]), (2040, []), (2003, [1e30] * 16)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").cache()


def test_top_k_is_exact(vectors):
    rows = {r.vec_id: r.embedding for r in vectors.collect()
            if r.embedding is not None and all(v is not None and np.isfinite(v) for v in r.embedding)}
    whole = {i: [int(np.floor(64 * v)) for v in e] for i, e in rows.items()}
    got = {}
    for r in topk.top_k(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {i for i in rows if i % 100 == 0}
    for q in got:
        score = {i: max(min(sum(a * b for a, b in zip(whole[q], v)), 2**63 - 1), -2**63) for i, v in whole.items() if i != q}
        assert got[q] == sorted(score.items(), key=lambda s: (-s[1], s[0]))[:20]


def test_similar_vectors_are_found(vectors):
    got = embeddings.near_duplicates(vectors)
    assert got.count() == vectors.count()
    assert embeddings.recall(vectors, got) >= 0.9
    by_id = {r.vec_id: r for r in got.collect()}
    assert by_id[1250].component_id == 5 and by_id[1250].n_links >= 100 and not by_id[1250].kept
    assert all(by_id[i].n_links == 0 and by_id[i].kept for i in (2000, 2001, 2002, 2020, 2040))


def test_no_link_below_the_limit(vectors):
    rows = [(r.vec_id, r.embedding) for r in vectors.where("vec_id < 1500").collect()]
    x = np.array([e for _, e in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    true = (x @ x.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicates(vectors.where("vec_id < 1500")).collect()}
    assert all(got[i] <= true[k] for k, (i, _) in enumerate(rows))


def test_urls_without_a_rule_follow_what_the_rules_say_of_their_folder(spark):
    # Invented URLs: in com, the rules block /en/ and allow the rest; no rule covers org.
    rows = [(i, f"https://site{i % 7}.example.{'org' if i >= 300 else 'com'}/{'en' if i % 2 else 'de'}/{i}") for i in range(400)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).where("page_id >= 300").collect()
    assert {(r.path[:4], r.rule, r.verdict) for r in got} == {("/en/", None, "block"), ("/de/", None, "allow")}


def test_trees_learn_with_and_without_weights(spark):
    rows = spark.range(40).selectExpr("double(id) AS x", "double(id > 20) AS label", "1D AS weight")
    for weight in (None, "weight"):
        score = BoostedScore(rows, ["x"], weight=weight).sql()
        assert rows.where(f"({score} > 0.5) != (label = 1)").isEmpty()


def test_suffixes_outside_the_fitted_sample_count(spark):
    # Invented URLs: 300 folders with ten pages each, every third folder blocked.
    rows = [(f"https://example.org/f{i % 300}/{i}", i % 3 == 0) for i in range(3000)]
    judge = urls.UrlJudge(spark.createDataFrame(rows, "url string, blocked boolean"), fit_rows=200)
    shares = {r.folder: r.folder_blocked for r in judge.stats["folder"].collect()}
    assert len(shares) == 300 and all((shares[f"f{i}"] > 0.8) == (i % 3 == 0) for i in range(300))


def test_all_noisy_copies_of_a_vector_are_found(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 384))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[1:1001] = 0.98 * x[0] + np.sqrt(1 - 0.98**2) * x[1:1001]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert embeddings.recall(rows, embeddings.near_duplicates(rows), 1500) >= 0.99


def classes(x: np.ndarray, least: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """Links of every row and the smallest row that it reaches, by comparing all rows."""
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= least
    low = np.arange(len(x))
    while (low != (new := np.where(near, low, len(x)).min(1))).any():
        low = new
    return near.sum(1) - 1, low


def test_families_larger_than_a_shard(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 400)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 24))
    x[:1500] = x[0] + rng.normal(size=(1500, 24)) * 0.12  # one family over several shards
    x[1500:2100] = x[1500] * rng.uniform(0.5, 2, size=(600, 1))  # these differ in length only
    links, low = classes(x)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = embeddings.near_duplicates(rows).orderBy("vec_id").toPandas()
    found = got["n_links"].to_numpy()
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert (got["component_id"].to_numpy() == low).mean() >= 0.99


def test_no_vectors(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
