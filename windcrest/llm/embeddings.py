"""Near-duplicate embeddings over a robust-pruned flat graph.

Vectors are dealt to overlapping cluster shards. Each shard links every vector
to near ones that no closer link already covers; the adjacency lists of all
shards are united. A greedy search from the medoid then finds each vector's
surroundings and widens as long as it meets vectors in range, also from shard
to shard; every link is verified by its exact cosine.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windcrest.llm.common import connected_components, sorted_rows, written
from windcrest.llm.simhash import roots
from windcrest.llm.topk import as_matrix, is_finite

SHARD_ROWS = 8000  # larger shards are split again
OVERLAP = 4  # shards that a vector belongs to
CENTERS = 256  # most of one split
DEALT_ROWS = 16_384
CANDIDATES, DEGREE, ALPHA = 48, 16, 1.2
BEAM = 12
QUERIES_AT_ONCE = 256
EDGES_AT_ONCE = 1 << 15  # whose vectors are gathered together
ALIKE = 9  # decimals of a cosine that tell centers apart
SHARD = "node long, vector array<double>, copies long, shard long, home boolean"
FOUND = "node long, shard long, links long, met array<struct<shard:long,entry:long>>, joined long"

log = logging.getLogger(__name__)


def unit_rows(vectors) -> np.ndarray:
    rows = as_matrix(vectors)
    top = np.abs(rows).max(1, keepdims=True)
    rows = rows / np.where(top > 0, top, 1)  # keeps squares of very large and small numbers in range
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def into_shards(vectors: DataFrame) -> DataFrame:
    """Each vector in its nearest shards; ``home`` marks the nearest one, where it is counted.

    Centers are vectors of the table itself, so dense regions get more of them.
    A shard that is still too large is split again around centers of its own;
    of all shards of a level a vector keeps the nearest OVERLAP, so copies don't
    multiply. Where centers hardly tell the vectors apart, chance deals them,
    so that every split makes shards smaller.
    """
    rows = vectors.withColumns({"shard": F.lit(0).cast("long"), "home": F.lit(True), "above": F.lit(None).cast("long")})
    done = None
    while True:
        rows = written(rows, "shards")
        sizes = written(rows.groupBy("shard").agg(F.count("*").alias("count"), F.max("above").alias("before")).where(F.col("count") > SHARD_ROWS), "sizes")
        fits = rows.join(sizes, "shard", "left_anti").drop("above")
        done = fits if done is None else done.unionByName(fits)
        if sizes.isEmpty():
            return done
        large = rows.join(sizes, "shard").withColumn("pieces", F.ceil(F.col("count") / F.lit(float(DEALT_ROWS))).cast("int"))
        place = Window.partitionBy("shard").orderBy(F.xxhash64("node"), "node")
        wanted = F.least(F.lit(CENTERS), F.greatest(F.lit(8), F.ceil(F.col("count") * 5 / F.lit(float(SHARD_ROWS)))))
        centers = written(large.withColumn("place", F.row_number().over(place)).where(F.col("place") <= CENTERS).where(F.col("place") <= wanted)
                   .select("shard", "place", F.col("vector").alias("center"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")), "centers")
        dealt = large.withColumns({"piece": F.pmod(F.hash("node"), F.col("pieces")), "mixed": F.coalesce(F.col("count") > F.col("before") / 2, F.lit(False))})

        def nearest(v: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
            c = c.sort_values("place")
            both = as_matrix([*v["vector"], *c["center"]])
            close = np.round(both[:len(v)] @ both[len(v):].T, ALIKE)
            close[v["mixed"].to_numpy(bool)] = 0
            chance = np.random.default_rng(int(c["shard"].iloc[0]) % 2**32 + int(c["piece"].iloc[0])).random(close.shape)
            order = np.lexsort((chance, -close), axis=1)[:, :OVERLAP]
            out = v.loc[v.index.repeat(order.shape[1])]
            return pd.DataFrame({"node": out["node"], "vector": out["vector"], "copies": out["copies"],
                                 "shard": out["shard"] * (CENTERS + 1) + order.ravel() + 1,
                                 "home": out["home"] & (np.arange(len(out)) % order.shape[1] == 0),
                                 "above": out["count"], "close": np.take_along_axis(close, order, 1).ravel()})

        split = dealt.groupBy("shard", "piece").cogroup(centers.groupBy("shard", "piece")).applyInPandas(nearest, f"{SHARD}, above long, close double")
        best = Window.partitionBy("node").orderBy(F.desc("home"), F.desc("close"), F.xxhash64("node", "shard"))
        rows = split.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= OVERLAP).drop("rank", "close")


def pruned_graph(x: np.ndarray) -> np.ndarray:
    """For each vector up to DEGREE near ones; a candidate goes once a chosen one is clearly closer to it. -1 fills up.

    Free places take vectors that are practically equal, which would cover each other and fall apart into small groups.
    """
    n, size = len(x), min(CANDIDATES, len(x) - 1)
    graph = np.full((n, DEGREE), -1)
    for at in range(0, n if size > 0 else 0, QUERIES_AT_ONCE):
        rows = np.arange(at, min(at + QUERIES_AT_ONCE, n))
        every = x[rows] @ x.T
        every[np.arange(len(rows)), rows] = -np.inf
        near = np.argpartition(-every, size - 1, axis=1)[:, :size]
        own = np.take_along_axis(every, near, 1)
        order = np.argsort(-own, axis=1)
        near, own = np.take_along_axis(near, order, 1), np.take_along_axis(own, order, 1)
        near_vectors, alive, line = x[near], np.ones(near.shape, bool), np.arange(len(rows))
        equal = own > 1 - 10.0**-ALIKE
        for slot in range(min(DEGREE, size)):
            first = alive.argmax(1)
            some = alive[line, first]
            graph[rows[some], slot] = near[line, first][some]
            equal[line[some], first[some]] = False
            between = np.einsum("ncd,nd->nc", near_vectors, near_vectors[line, first])
            alive &= ALPHA**2 * (1 - between) > 1 - own
            alive[line, first] = False
        place = (graph[rows] >= 0).sum(1)[:, None] + np.cumsum(equal, axis=1) - 1
        i, k = np.nonzero(equal & (place < DEGREE))
        graph[rows[i], place[i, k]] = near[i, k]
    return graph


def edges_of(offsets: np.ndarray, ends: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every edge of ``nodes``: the place of its node there, its number among the node's edges, and its end."""
    degree = offsets[nodes + 1] - offsets[nodes]
    place = np.repeat(np.arange(len(nodes)), degree)
    number = np.arange(len(place)) - np.repeat(np.cumsum(degree) - degree, degree)
    return place, number, ends[offsets[nodes][place] + number]


def cosines(target: np.ndarray, q: np.ndarray, x: np.ndarray, node: np.ndarray) -> np.ndarray:
    parts = [slice(at, at + EDGES_AT_ONCE) for at in range(0, len(q), EDGES_AT_ONCE)]
    return np.concatenate([np.zeros(0), *[np.einsum("nd,nd->n", target[q[p]], x[node[p]]) for p in parts]])


def in_range(x: np.ndarray, offsets: np.ndarray, ends: np.ndarray, target: np.ndarray, entry: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``target``, vector of ``x``) with a cosine of at least ``least``, found over the graph.

    Each search starts from the medoid and from its own ``entry``. The edges of
    vector i are ``ends[offsets[i]:offsets[i + 1]]``, however many they are.
    """
    line = np.arange(len(target))
    seen = np.zeros((len(target), len(x)), bool)
    nodes = np.column_stack([np.full(len(target), int(np.argmax(x @ x.mean(0)))), entry])
    near = np.einsum("qwd,qd->qw", x[nodes], target)
    seen[line[:, None], nodes] = True
    near[nodes[:, 0] == entry, 0] = -np.inf  # the medoid itself starts once
    q, k = np.nonzero(near >= least)
    found = [(line[q], nodes[q, k])]
    opened = ~np.isfinite(near)
    while True:
        rest = np.where(opened, -np.inf, near)
        best = rest.argmax(1)
        active = np.flatnonzero(np.isfinite(rest[line, best]))
        if not len(active):
            break
        opened[line, best] = True
        q, k, end = edges_of(offsets, ends, nodes[active, best[active]])
        q = active[q]
        fresh = ~seen[q, end]
        q, k, end = q[fresh], k[fresh], end[fresh]
        seen[q, end] = True
        score = cosines(target, q, x, end)
        found.append((q[score >= least], end[score >= least]))
        new, close = np.zeros((len(target), k.max(initial=-1) + 1), np.int64), np.full((len(target), k.max(initial=-1) + 1), -np.inf)
        new[q, k], close[q, k] = end, score
        nodes, near = np.hstack([nodes, new]), np.hstack([near, close])
        opened = np.hstack([opened, ~np.isfinite(close)])
        keep = np.argpartition(-near, min(BEAM, near.shape[1]) - 1, axis=1)[:, :BEAM]
        nodes, near, opened = (np.take_along_axis(a, keep, 1) for a in (nodes, near, opened))
    waiting, found = [tuple(np.concatenate(a) for a in zip(*found))], []
    while waiting:
        of, node = waiting.pop()
        found.append((of, node))
        # Edges of large families are many: so many vectors at a time that theirs fit.
        part = (np.cumsum(offsets[node + 1] - offsets[node]) - 1) // (32 * EDGES_AT_ONCE)
        for at in np.split(np.arange(len(node)), np.flatnonzero(np.diff(part)) + 1) if len(node) else []:
            place, _, end = edges_of(offsets, ends, node[at])
            q = of[at][place]
            fresh = ~seen[q, end]
            pairs = np.unique(q[fresh] * len(x) + end[fresh])
            q, end = pairs // len(x), pairs % len(x)
            seen[q, end] = True
            close = cosines(target, q, x, end) >= least
            if close.any():
                waiting.append((q[close], end[close]))
    return tuple(np.concatenate(a) for a in zip(*found))


def searched(shards: DataFrame, queries: DataFrame, least: float) -> DataFrame:
    """What each of ``queries`` (node, vector, shard, entry) finds in its shard.

    ``links`` counts the vectors in range that are at home there, and ``met`` has
    an entry for every other shard where a vector in range is at home. Rows
    without a shard name the smallest node, ``joined``, that a node is connected
    with by links found here.
    """
    sizes = queries.groupBy("shard").agg(F.ceil(F.count("*") / F.lit(float(DEALT_ROWS))).cast("int").alias("pieces"))
    sizes = written(sizes, "query-counts")
    asked = queries.join(sizes, "shard").select("node", "vector", "shard", "entry", F.pmod(F.hash("node"), F.col("pieces")).alias("piece"))
    held = shards.join(sizes, "shard").select(*shards.columns, F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))

    def search(v: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        v = v.sort_values("node")
        both = as_matrix([*v["vector"], *asked["vector"]])
        x, target, ids, copies, lives = both[:len(v)], both[len(v):], v["node"].to_numpy(), v["copies"].to_numpy(), v["lives"].to_numpy()
        start = np.repeat(np.arange(len(ids)), [len(a) for a in v["near"]])
        end = np.concatenate([*v["near"], np.zeros(0, np.int64)]).astype(np.int64)
        place = np.minimum(np.searchsorted(ids, end), len(ids) - 1)
        here = ids[place] == end
        edges = np.unique(np.concatenate([start[here] * len(ids) + place[here], place[here] * len(ids) + start[here]]))
        offsets, ends = np.searchsorted(edges, np.arange(len(ids) + 1) * len(ids)), edges % len(ids)
        nodes, entry, shard = asked["node"].to_numpy(), np.searchsorted(ids, asked["entry"].to_numpy()), v["shard"].iloc[0]
        links, met, root = np.zeros(len(nodes), np.int64), [[] for _ in nodes], np.arange(len(ids) + len(nodes))
        names = np.concatenate([ids, nodes])
        for at in range(0, len(nodes), QUERIES_AT_ONCE):
            q, other = in_range(x, offsets, ends, target[at:at + QUERIES_AT_ONCE], entry[at:at + QUERIES_AT_ONCE], least)
            q += at
            itself = ids[other] == nodes[q]
            np.add.at(links, q, np.where(~itself & (lives[other] == shard), copies[other], 0))
            # Each other home is met once, through one of its vectors.
            away = np.flatnonzero(lives[other] != shard)
            away = away[np.lexsort((other[away], lives[other[away]], q[away]))]
            first = np.ones(len(away), bool)
            first[1:] = (np.diff(q[away]) != 0) | (np.diff(lives[other[away]]) != 0)
            for i, o in zip(q[away[first]], other[away[first]]):
                met[i].append({"shard": lives[o], "entry": ids[o]})
            root = roots(len(names), np.concatenate([q + len(ids), np.arange(len(names))]), np.concatenate([other, root]))
        lowest = pd.Series(names).groupby(root).transform("min").to_numpy()
        tied = lowest != names
        return pd.concat([pd.DataFrame({"node": nodes, "shard": pd.array([shard] * len(nodes), "Int64"), "links": links, "met": met, "joined": nodes}),
                          pd.DataFrame({"node": names[tied], "shard": pd.array([None] * tied.sum(), "Int64"), "links": 0, "met": [[]] * tied.sum(), "joined": lowest[tied]})])

    return held.groupBy("shard", "piece").cogroup(asked.groupBy("shard", "piece")).applyInPandas(search, FOUND)


def near_duplicates(vectors: DataFrame, least: float = 0.95, audited: int = 256) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors with a cosine of at least ``least``
    that the graph finds (approximate), ``component_id`` is the smallest vec_id
    reachable over links, and ``kept`` marks the row that has it. Vectors that
    are null, zero or not finite link with nothing. Equal vectors are searched
    for once and counted with their number.

    A search begins in the vector's home shard. Where it meets vectors in range
    that are at home elsewhere, it goes on there, until it meets no new shard; so
    families may be larger than any shard. At the end ``audited`` rows are
    compared with all others, and a recall under 0.9 is warned of.
    """
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    keys = [F.when(F.coalesce(usable, F.lit(False)), F.xxhash64(*more, "embedding")).alias(name) for name, more in (("key", []), ("key2", [F.lit("second")]))]
    marked = written(vectors.select("vec_id", *keys, "embedding"), "vectors")

    @F.pandas_udf("array<double>")
    def unit(v: pd.Series) -> pd.Series:
        return pd.Series(list(unit_rows(list(v))))

    distinct = marked.where("key IS NOT NULL").groupBy("key", "key2").agg(
        F.min("vec_id").alias("first_id"), F.min("embedding").alias("embedding"), F.count("*").alias("copies"))
    distinct = sorted_rows(distinct.select("key", "key2", "first_id", "copies", unit("embedding").alias("vector")), ["key", "key2"]).withColumnRenamed("place", "node")
    members = written(into_shards(distinct.select("node", "vector", "copies")), "members")

    def link(v: pd.DataFrame) -> pd.DataFrame:
        ids = v["node"].to_numpy()
        graph = pruned_graph(as_matrix(v["vector"].to_list()))
        return pd.DataFrame({"node": ids, "near": [ids[g[g >= 0]].tolist() for g in graph]})

    lists = members.groupBy("shard").applyInPandas(link, "node long, near array<long>")
    lists = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    homes = members.where("home").select("node", F.col("shard").alias("lives"))
    shards = written(members.join(homes, "node").join(lists, "node"), "graph")

    queries = members.where("home").select("node", "vector", "shard", F.col("node").alias("entry"))
    found = None
    while not queries.isEmpty():
        new = written(searched(shards, queries, least), "found")
        found = new if found is None else found.unionByName(new)
        met = new.select("node", F.inline("met")).groupBy("node", "shard").agg(F.min("entry").alias("entry"))
        queries = written(met.join(found.select("node", "shard"), ["node", "shard"], "left_anti").join(distinct.select("node", "vector"), "node"), "queries")

    counts = distinct.drop("vector")
    if found is not None:
        components = connected_components(found.where("node != joined").select(F.col("node").alias("a"), F.col("joined").alias("b")))
        counts = counts.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node").join(components, "node", "left")
    else:
        counts = counts.withColumns({"links": F.lit(0), "component": F.col("node")})
    counts = counts.withColumn("component", F.coalesce("component", "node"))
    named = counts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = written(counts.join(named, "component").select("key", "key2", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"), "placed")
    rows = marked.select("vec_id", "key", "key2").join(placed, ["key", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"))
    if audited and (share := recall(marked, rows, audited, least)) < 0.9:
        log.warning("only %.3f of the links of %d audited vectors were found", share, audited)
    return rows


def recall(vectors: DataFrame, found: DataFrame, queries: int = 1000, least: float = 0.95) -> float:
    """The share of links that ``found`` has, of those that a full comparison finds for a bounded number of rows."""
    usable = vectors.where(is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    asked = usable.orderBy(F.xxhash64("vec_id")).limit(queries).toPandas()
    if asked.empty:
        return 1.0
    ids, target = asked["vec_id"].to_numpy(), unit_rows(asked["embedding"].to_list())

    def count(batches):
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            x = unit_rows(batch["embedding"].to_list())
            if len(x):
                total += ((target @ x.T >= least) & (ids[:, None] != batch["vec_id"].to_numpy())).sum(1)
        yield pd.DataFrame({"vec_id": ids, "links": total})

    true = usable.mapInPandas(count, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    have, all_links = true.join(found, "vec_id").agg(F.sum(F.least("links", "n_links")), F.sum("links")).first()
    return 1.0 if not all_links else have / all_links
