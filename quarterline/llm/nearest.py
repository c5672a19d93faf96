"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree cuts space by random hyperplanes, each at the median of a sample, down
to small leaves. Every vector is filed under one leaf of each tree. A query
visits the leaves of all trees in order of their distance from it, and the
vectors in these leaves are ranked by their exact cosine.

How many leaves a query must visit depends on the vectors: on their number, and
on how much structure they have. So some queries are first compared with all
vectors, which shows how far down a query's order its true neighbours lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterline.llm.rows import staged, table

TREES = 24
# At most so many vectors, chosen by hash, place the hyperplanes; every vector is filed.
SAMPLE = 50_000
LEAF_VECTORS = 64
# No leaf holds fewer vectors of the sample, so that the trees stay small beside a large table.
LEAF_SAMPLE = 16
# Every query visits at least so many leaves, over all trees.
VISITS = 400
# A length that few vectors share needs no tree: up to so many are one leaf, which all their queries visit.
ONE_LEAF = 1000
# At most so many queries, chosen by hash, are compared with all vectors; the visits are raised until these find
# RECALL of their true neighbours. The recall of all queries differs from theirs by about 0.01.
TRIALS = 300
RECALL = 0.96


@dataclass
class Forest:
    """Node i sends a vector to ``right[i]`` if its product with ``normals[i]`` exceeds ``cuts[i]``, else to ``left[i]``; a leaf has left = -1."""

    roots: list[int]
    normals: np.ndarray
    cuts: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """[vectors, trees]: the leaf of each vector in each tree."""
        node = np.tile(np.array(self.roots, np.int64), (len(vectors), 1))
        while True:
            row, tree = np.nonzero(self.left[node] >= 0)
            if not len(row):
                return node
            at = node[row, tree]
            above = np.einsum("ij,ij->i", vectors[row], self.normals[at]) > self.cuts[at]
            node[row, tree] = np.where(above, self.right[at], self.left[at])

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """[vectors, nodes]: squared distances to the planes between a vector and a node add up, as in a k-d tree."""
        margins = vectors @ self.normals.T - self.cuts
        total, level = np.zeros_like(margins), np.array(self.roots)
        while len(level := level[self.left[level] >= 0]):
            margin, left, right = margins[:, level], self.left[level], self.right[level]
            total[:, left] = total[:, level] + np.maximum(margin, 0) ** 2
            total[:, right] = total[:, level] + np.minimum(margin, 0) ** 2
            level = np.concatenate([left, right])
        return total

    def search(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """[vectors, visits]: the ``visits`` leaves nearest to each vector, or all if there are fewer."""
        leaves = np.flatnonzero(self.left < 0)
        if visits >= len(leaves):
            return np.tile(leaves, (len(vectors), 1))
        return np.concatenate([leaves[np.argpartition(self.distances(vectors[at:at + 32])[:, leaves], visits - 1)[:, :visits]]
                               for at in range(0, len(vectors), 32)])

    def visits_to_meet(self, vector: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For each of ``others``, how many leaves ``vector`` visits until it has met it in one of the trees."""
        distances = self.distances(vector[None])[0]
        nearest = distances[self.leaves(others)].min(axis=1)
        return np.searchsorted(np.sort(distances[self.left < 0]), nearest, side="right")


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Divided by the largest component first, so that no square overflows or vanishes.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow_forest(sample: np.ndarray, leaf_size: int, trees: int = TREES, seed: int = 7) -> Forest:
    """Trees over unit vectors ``sample``, cut until a node has at most ``leaf_size`` of them."""
    rng = np.random.default_rng(seed)
    normals, cuts, left, right, roots = [], [], [], [], []

    def add() -> int:
        normals.append(np.zeros(sample.shape[1])), cuts.append(0.0), left.append(-1), right.append(-1)
        return len(left) - 1

    for _ in range(trees):
        roots.append(add())
        open_nodes = [(roots[-1], np.arange(len(sample)))]
        while open_nodes:
            node, members = open_nodes.pop()
            if len(members) <= leaf_size:
                continue
            a, b = sample[rng.choice(members, 2, replace=False)]
            normal = a - b
            length = np.linalg.norm(normal)
            if length == 0:
                continue
            normal /= length
            products = sample[members] @ normal
            cut = np.median(products)
            above = products > cut
            if not above.any():
                continue
            normals[node], cuts[node] = normal, cut
            left[node], right[node] = add(), add()
            open_nodes += [(left[node], members[~above]), (right[node], members[above])]
    return Forest(roots, np.array(normals), np.array(cuts), np.array(left), np.array(right))


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _file(forest, visits: int | None):
    """Batches of (key, vector) to a row for each leaf: all leaves that hold it, or with ``visits`` those that a query visits."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                units = _unit(_vectors(part.column("vector")))
                found = forest.value.leaves(units) if visits is None else forest.value.search(units, visits)
                row = np.repeat(np.arange(len(units)), [len(leaves) for leaves in found])
                yield pa.record_batch([pa.array(np.concatenate(found).astype(np.int64)), *part.take(pa.array(row)).columns],
                                      names=["leaf", *part.schema.names])

    return spread


def _closest(trials, count: int):
    """Batches of (ids, vector) to the task's ``count`` vectors nearest to each trial query: (trial, score, copies, vector)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = _unit(trials.value)
        each = np.arange(len(asked))[:, None]
        scores, copies = np.empty((len(asked), 0)), np.empty((len(asked), 0), np.int64)
        near = np.empty((len(asked), 0, asked.shape[1]))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                own = _vectors(part.column("vector"))
                both = np.concatenate([scores, asked @ _unit(own).T], axis=1)
                best = np.argpartition(both, -count)[:, -count:] if both.shape[1] > count else np.tile(np.arange(both.shape[1]), (len(asked), 1))
                held, new = scores.shape[1], best >= scores.shape[1]
                times = np.concatenate([copies, np.tile(pc.list_value_length(part.column("ids")).to_numpy(), (len(asked), 1))], axis=1)
                kept = np.empty((*best.shape, asked.shape[1]))
                kept[new], kept[~new] = own[best[new] - held], near[np.nonzero(~new)[0], best[~new]]
                scores, copies, near = both[each, best], times[each, best], kept
        if scores.size:
            yield pa.record_batch([pa.array(np.repeat(each[:, 0], scores.shape[1])), pa.array(scores.ravel()), pa.array(copies.ravel()),
                                   pa.array(list(near.reshape(-1, asked.shape[1])), pa.list_(pa.float64()))], names=["trial", "score", "copies", "vector"])

    return compare


def _visits_for(recall: float, forest, filed: DataFrame, asking: DataFrame, k: int) -> int:
    """The leaves that a query must visit to find ``recall`` of its ``k`` neighbours, by comparing some of ``asking`` with all vectors."""
    # Hashed otherwise than the sample that placed the hyperplanes.
    chosen = asking.select("vector").distinct().orderBy(F.xxhash64("vector", F.lit(1))).limit(TRIALS).toArrow()
    if not chosen.num_rows:
        return 0
    trials = _vectors(chosen["vector"].combine_chunks())
    best = Window.partitionBy("trial").orderBy(F.desc("score"))
    compared = filed.select("ids", "vector").mapInArrow(_closest(filed.sparkSession.sparkContext.broadcast(trials), k + 1),
                                                        "trial long, score double, copies long, vector array<double>")
    found = (compared.withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= k + 1).orderBy("trial", "nth").toArrow())
    trial, vectors, copies = found["trial"].to_numpy(), _vectors(found["vector"].combine_chunks()), found["copies"].to_numpy().copy()
    copies[(vectors == trials[trial]).all(axis=1)] -= 1  # the query itself
    units, visits = _unit(vectors), []
    for i, query in enumerate(_unit(trials)):
        rows = trial == i
        visits.append(np.repeat(forest.value.visits_to_meet(query, units[rows]), copies[rows])[:k])
    visits = np.sort(np.concatenate(visits))
    return int(visits[int(np.ceil(recall * len(visits))) - 1]) if len(visits) else 0


def _nearest(k: int):
    """The ``k`` best of a leaf's vectors for each query that visits the leaf."""
    def rank(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        asking, found, scored = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        if len(queries) and len(members):
            units, own = _unit(np.stack(members["vector"])), members["ids"].to_numpy()
            ids, place = np.concatenate(own), np.repeat(np.arange(len(own)), [len(i) for i in own])
            asked, names = _unit(np.stack(queries["vector"])), queries["query_id"].to_numpy()
            for at in range(0, len(asked), 256):
                for query, scores in zip(names[at:at + 256], np.clip(asked[at:at + 256] @ units.T, -1, 1)):
                    # The k + 1 best vectors are enough: the query's own may be one of them.
                    least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
                    near = np.flatnonzero((scores[place] >= least) & (ids != query))
                    best = near[np.lexsort((ids[near], -scores[place[near]]))[:k]]
                    asking.append(np.full(len(best), query)), found.append(ids[best]), scored.append(scores[place[best]])
        return pd.DataFrame({"query_id": np.concatenate(asking), "vec_id": np.concatenate(found), "score": np.concatenate(scored)})

    return rank


def _grown(filed: DataFrame, asking: DataFrame, k: int, visits: int, leaf_vectors: int, sample: int) -> tuple[DataFrame, DataFrame]:
    """The vectors ``filed`` under the leaves of a forest grown for them, and the queries ``asking`` under the leaves they visit."""
    spark = filed.sparkSession
    total = filed.count()
    chosen = filed.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toArrow()
    points = _unit(_vectors(chosen["vector"].combine_chunks()))
    leaf_size = max(LEAF_SAMPLE, leaf_vectors * len(points) // total)
    forest = spark.sparkContext.broadcast(grow_forest(points, leaf_size))

    vector_type = filed.schema["vector"].dataType.simpleString()
    members = filed.mapInArrow(_file(forest, None), f"leaf long, ids array<long>, vector {vector_type}")
    visits = max(visits, _visits_for(RECALL, forest, filed, asking, k))
    return members, asking.mapInArrow(_file(forest, visits), f"leaf long, query_id long, vector {vector_type}")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       visits: int = VISITS, leaf_vectors: int = LEAF_VECTORS, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest other vectors of each row where ``is_query`` holds, by cosine.

    Returns query_id, rank (from 1), vec_id and score; equal scores are ordered
    by id. Rows are known by their id: a row repeated as a whole counts once, and
    an id is never its own neighbour. Vectors that are NULL, zero, or hold NULL
    or non-finite components take no part, nor do rows without id. A cosine needs
    two vectors of one length, so each length is searched on its own. An empty
    table gives an empty result. Other columns are not read.

    Each query visits at least ``visits`` leaves, and more where the table needs
    them for a recall of ``RECALL``.

    Equal vectors are filed once with their ``k + 1`` smallest ids, which are all
    that a result can need, so a vector that repeats often costs no more.
    """
    spark = vectors.sparkSession
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
              .filter(F.col("id").isNotNull() & F.col("vector").isNotNull()).filter(~odd & F.exists("vector", lambda x: x != 0)))
    length = F.size("vector")
    # One row per length, the commonest first.
    lengths = usable.groupBy(length.alias("length")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "length").collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    smallest = Window.partitionBy("vector").orderBy("id")
    filed = staged(usable.select("id", "vector").withColumn("nth", F.row_number().over(smallest)).filter(F.col("nth") <= k + 1)
                   .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "distinct-vectors").select("ids", "vector")
    asking = usable.filter("asks").select(F.col("id").alias("query_id"), "vector").distinct()

    grown = [row["length"] for i, row in enumerate(lengths) if i == 0 or row["rows"] > ONE_LEAF]
    leaves = [_grown(filed.filter(length == n), asking.filter(length == n), k, visits, leaf_vectors, sample) for n in grown]
    if len(grown) < len(lengths):
        # Leaves of the forests are numbered from 0.
        leaves.append(tuple(rows.filter(~length.isin(grown)).select(F.lit(-1).cast("long").alias("leaf"), *rows.columns) for rows in (filed, asking)))
    members, queries = (reduce(DataFrame.unionByName, rows).groupBy(length.alias("length"), "leaf") for rows in zip(*leaves))
    found = queries.cogroup(members).applyInPandas(_nearest(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours in table ``embeddings`` of every vector whose id is divisible by 50."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
