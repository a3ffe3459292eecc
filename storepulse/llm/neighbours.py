"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a bounded sample is cut into balanced partitions, and a
small classifier learns to tell a vector's partition, weighing where its
neighbours lie.  It deals every vector to one partition and routes each query to
the most probable ones.  Partitions still too large are cut again in the same way,
each with a classifier of its own, so their number grows with the table.  In the
last partitions all vectors are compared exactly.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.common import among_first, broadcast_if_small, saved
from storepulse.sources.tables import read_table

NEAREST = 20
# Vectors of a partition that its graph and classifier are fitted on, and links of each.
SAMPLE_VECTORS = 8192
GRAPH_LINKS = 12
# Wanted vectors in a partition; one of half as many again is cut further.
PARTITION_VECTORS = 2500
# Vectors handled in one task.
BLOCK_VECTORS = 8192
# A partition that passes on a greater share of its vectors to one part can't be told apart and stays whole.
LARGEST_SHARE = 0.75
# A query is routed until its partitions hold its neighbours with this probability.
COVERAGE = 0.98


def neighbour_graph(x: np.ndarray, links: int = GRAPH_LINKS) -> np.ndarray:
    """The ``links`` other rows of largest inner product for each row."""
    links = min(links, len(x) - 1)
    out = np.empty((len(x), links), np.int64)
    for i in range(0, len(x), 1024):
        near = x[i:i + 1024] @ x.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        out[i:i + 1024] = np.argpartition(-near, links - 1, axis=1)[:, :links]
    return out


def balanced_partitions(graph: np.ndarray, depth: int, seed: int = 3) -> np.ndarray:
    """2 ** depth partitions of equal size: each half is cut at the median of its slowest-mixing vector."""
    rng = np.random.default_rng(seed)
    part = np.zeros(len(graph), np.int64)
    for _ in range(depth):
        value = rng.normal(size=len(graph))
        same = part[graph] == part[:, None]
        degree = np.maximum(same.sum(1), 1)
        for _ in range(60):
            value = 0.5 * value + 0.5 * (value[graph] * same).sum(1) / degree
            mean = np.bincount(part, value) / np.maximum(np.bincount(part), 1)
            value -= mean[part]
            value /= np.sqrt(np.bincount(part, value ** 2) / np.maximum(np.bincount(part), 1) + 1e-30)[part]
        order = np.lexsort([value, part])
        rank = np.empty(len(part), np.int64)
        first = np.searchsorted(part[order], part)
        rank[order] = np.arange(len(part))
        part = 2 * part + (rank - first >= np.bincount(part)[part] / 2)
    return part


@dataclass
class Router:
    """A classifier with one hidden layer: probabilities of the partitions for each vector."""

    weights: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.weights[0] + self.weights[1], 0)

    def probabilities(self, x: np.ndarray, hidden: np.ndarray | None = None) -> np.ndarray:
        logits = (self.hidden(x) if hidden is None else hidden) @ self.weights[2] + self.weights[3]
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_router(sample: np.ndarray, depth: int, width: int = 128, epochs: int = 25, seed: int = 3) -> Router:
    """Learn, from unit vectors, the share of each partition among a vector and its graph neighbours."""
    rng = np.random.default_rng(seed)
    count, x = 2 ** depth, unit(sample)
    weights = [rng.normal(0, np.sqrt(2 / x.shape[1]) * 3, (x.shape[1], width)), np.zeros(width),
               rng.normal(0, 0.05, (width, count)), np.zeros(count)]
    router = Router(weights)
    if not depth:
        return router
    graph = neighbour_graph(sample)
    part = balanced_partitions(graph, depth)
    target = np.zeros((len(x), count))
    np.add.at(target, (np.arange(len(x))[:, None], part[graph]), 0.5 / graph.shape[1])
    target[np.arange(len(x)), part] += 0.5
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 256):
            pick = order[i:i + 256]
            hidden = router.hidden(x[pick])
            error = (router.probabilities(x[pick], hidden) - target[pick]) / len(pick)
            back = (error @ weights[2].T) * (hidden > 0)
            step += 1
            for w, g, a, b in zip(weights, (x[pick].T @ back, back.sum(0), hidden.T @ error, error.sum(0)), first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= 0.004 * (1 - epoch / epochs) * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-9)
    return router


def nearest_in_block(queries: pd.DataFrame, block: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The ``nearest`` other rows of the block for each query, by exact inner product, ties to the smaller id."""
    if not len(queries) or not len(block):
        return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})
    block = block.sort_values(["vec_id", "row"], ignore_index=True)
    x, ids, rows = np.stack(block.vector.to_numpy()), block.vec_id.to_numpy(), block.row.to_numpy()
    found = []
    for i in range(0, len(queries), 256):
        part = queries.iloc[i:i + 256]
        q = np.stack(part.vector.to_numpy())
        rough = q @ x.T
        rough[part["query"].to_numpy()[:, None] == rows] = -np.inf
        take = min(nearest, len(ids))
        least = -np.partition(-rough, take - 1, axis=1)[:, take - 1]
        for own, own_id, query, near, low in zip(part["query"], part.query_id, q, rough, least):
            # Sums in one fixed order, so that equal vectors score equally wherever they stand.
            near_by = np.flatnonzero((near >= low - 1e-9 * max(1, abs(low))) & (near > -np.inf))
            score = (x[near_by] * query).sum(1)
            best = np.argsort(-score, kind="stable")[:nearest]
            found.append(pd.DataFrame({"query": own, "query_id": own_id, "vec_id": ids[near_by[best]], "score": score[best]}))
    return pd.concat(found)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """row, vec_id and vector (doubles) of the rows that take part.

    Left out: null ids and vectors, null or non-finite components, and zero
    vectors.  Rows that repeat an id are rows of their own, told apart by ``row``.
    """
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter("vec_id is not null and vector is not null").filter(finite)
            .filter(F.exists("vector", lambda v: v != 0)))
    return saved(rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector"))


def _fitted(held: DataFrame, large: DataFrame) -> DataFrame:
    """part, weights: a classifier for each of the ``large`` partitions (part, n)."""
    pick = F.xxhash64("row")
    place = F.row_number().over(Window.partitionBy("part").orderBy(pick, "row"))
    sample = (held.join(large, "part").filter(among_first(pick, SAMPLE_VECTORS, F.col("n")))
              .withColumn("place", place).filter(F.col("place") <= SAMPLE_VECTORS))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place")
        depth = min(max(1, round(np.log2(frame.n.iloc[0] / PARTITION_VECTORS))), int(np.log2(max(2, len(frame) / 32))))
        router = fit_router(np.stack(frame.vector.to_numpy()), depth)
        return pd.DataFrame({"part": [frame.part.iloc[0]], "weights": [pickle.dumps(router.weights)]})

    return sample.select("part", "n", "place", "vector").groupBy("part").applyInPandas(fit, "part string, weights binary")


def _probabilities(frame: pd.DataFrame, router: pd.DataFrame) -> np.ndarray:
    return Router(pickle.loads(router.weights.iloc[0])).probabilities(unit(np.stack(frame.vector.to_numpy())))


def _deal(frame: pd.DataFrame, router: pd.DataFrame) -> pd.DataFrame:
    """Each vector in the most probable part of its partition."""
    if len(frame):
        frame = frame.assign(child=_probabilities(frame, router).argmax(1))
    else:
        frame = frame.assign(child=[])
    return frame[["row", "vec_id", "vector", "part", "child"]]


def search(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, coverage: float = COVERAGE) -> DataFrame:
    """query_id, rank, vec_id, score: the nearest other rows of ``vectors`` for each row of ``queries``.

    Both hold row, vec_id and vector as ``usable`` returns them, and the queries are
    among the vectors.  Vectors of different lengths never meet.  Fewer rows come
    back only where there are fewer candidates.  Of equal vectors only those with the
    smallest ids can be among the nearest, so the others are left out.
    """
    length = F.size("vector").cast("string").alias("part")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id", "row"))
    held = saved(vectors.withColumn("place", place).filter(F.col("place") <= nearest + 1)
                 .select("row", "vec_id", "vector", length))
    routed = queries.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"),
                            F.col("vector").alias("vector"), length)
    sizes = saved(held.groupBy("part").agg(F.count("*").alias("n")).withColumn("divisible", F.lit(True)))
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / BLOCK_VECTORS) - 1))

    def in_block(row: str):
        return F.pmod(F.xxhash64(row), F.ceil(F.col("n") / BLOCK_VECTORS)).alias("block")

    def route(frame: pd.DataFrame, router: pd.DataFrame) -> pd.DataFrame:
        """The most probable parts, until they hold the neighbours likely enough and enough vectors."""
        if not len(frame):
            return pd.DataFrame({"query": [], "query_id": [], "vector": [], "part": []})
        p = _probabilities(frame, router)
        count = np.zeros(p.shape[1], np.int64)
        for part in router.parts.iloc[0]:
            count[part["child"]] = part["n"]
        order = np.argsort(-p, axis=1)
        own = np.take_along_axis(p, order, 1)
        query, at = np.nonzero(((np.cumsum(own, 1) - own < coverage) | (np.cumsum(count[order], 1) - count[order] <= nearest))
                               & (count[order] > 0))
        out = frame.iloc[query]
        return pd.DataFrame({"query": out["query"].to_numpy(), "query_id": out.query_id.to_numpy(),
                             "vector": out.vector.to_numpy(),
                             "part": [f"{a}/{b}" for a, b in zip(out.part, order[query, at])]})

    while number := (large := sizes.filter(F.col("divisible") & (F.col("n") > 1.5 * PARTITION_VECTORS)).select("part", "n")).count():
        large = broadcast_if_small(large, number)
        routers = saved(_fitted(held, large))
        blocks = routers.join(large, "part").select("part", "weights", block.alias("block"))
        dealt = saved(held.join(large, "part").select("row", "vec_id", "vector", "part", in_block("row"))
                      .groupBy("part", "block").cogroup(blocks.groupBy("part", "block"))
                      .applyInPandas(_deal, "row long, vec_id long, vector array<double>, part string, child int"))
        parts = saved(dealt.groupBy("part", "child").agg(F.count("*").alias("n")))
        known = routers.join(parts.groupBy("part").agg(F.collect_list(F.struct("child", "n")).alias("parts")), "part")
        known = known.join(large, "part").select("part", "weights", "parts", block.alias("block"))
        sent = (routed.join(large, "part").select("query", "query_id", "vector", "part", in_block("query"))
                .groupBy("part", "block").cogroup(known.groupBy("part", "block"))
                .applyInPandas(route, "query long, query_id long, vector array<double>, part string"))
        child = F.concat_ws("/", "part", "child").alias("part")
        routed = saved(routed.join(large, "part", "left_anti").unionByName(sent))
        held = saved(held.join(large, "part", "left_anti").unionByName(dealt.select("row", "vec_id", "vector", child)))
        whole = large.withColumnRenamed("n", "total")
        sizes = saved(sizes.join(large, "part", "left_anti").unionByName(parts.join(whole, "part").select(
            child, "n", (F.col("n") <= LARGEST_SHARE * F.col("total")).alias("divisible"))))

    # Both sides of a partition that stayed large are met block by block.
    sizes = broadcast_if_small(sizes.select("part", "n"), sizes.count())
    asked = routed.join(sizes, "part").select("query", "query_id", "vector", "part", in_block("query").alias("own"), block.alias("other"))
    offered = held.join(sizes, "part").select("row", "vec_id", "vector", "part", in_block("row").alias("other"), block.alias("own"))
    found = asked.groupBy("part", "own", "other").cogroup(offered.groupBy("part", "own", "other")).applyInPandas(
        lambda q, b: nearest_in_block(q, b, nearest), "query long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def run_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all embeddings."""
    vectors = usable(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return search(vectors, vectors.filter("vec_id % 20 = 0"))
