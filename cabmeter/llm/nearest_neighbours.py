"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm.tables import read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
#: Hash tables, functions per table, cell width (vectors are scaled to length one
#: at most) and buckets visited per table.
TABLES = 4
FUNCTIONS = 4
WIDTH = 1.5
PROBES = 27
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
CALL_QUERIES = 128


class HashTables:
    """Tables of vectors under random projections cut into cells of equal width.

    Inner products are turned into distances first: vectors are scaled into the
    unit ball and get one more coordinate that lifts them onto the sphere.
    """

    def __init__(self, vectors: np.ndarray, tables: int, functions: int, width: float, probes: int) -> None:
        rng = np.random.default_rng(11)
        x = vectors / np.sqrt((vectors**2).sum(axis=1)).max()
        x = np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x**2).sum(axis=1)))])
        self.probes, self.width = probes, width
        self.steps = np.array(list(product((0, -1, 1), repeat=functions)))
        self.mix = rng.integers(1, 2**62, functions) | 1
        self.tables = []
        for _ in range(tables):
            axes, shift = rng.standard_normal((x.shape[1], functions)), rng.random(functions)
            cells = np.floor(x @ axes / width + shift).astype(np.int64)
            buckets, of_row = np.unique((cells * self.mix).sum(axis=1), return_inverse=True)
            self.tables.append((axes, shift, buckets, of_row))

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """Which vectors each query meets in the buckets it visits, over all tables.

        A neighbouring bucket is likelier to hold near vectors the nearer the
        query lies to the borders in between; the likeliest are visited first.
        """
        q = queries / np.sqrt((queries**2).sum(axis=1, keepdims=True))
        met = None
        for axes, shift, buckets, of_row in self.tables:
            at = q @ axes[:-1] / self.width + shift
            cell = np.floor(at).astype(np.int64)
            below = at - cell
            cost = (below**2) @ (self.steps == -1).T + ((1 - below) ** 2) @ (self.steps == 1).T
            first = np.argsort(cost, axis=1, kind="stable")[:, : self.probes]
            keys = ((cell[:, None, :] + self.steps[first]) * self.mix).sum(axis=2)
            spot = np.minimum(np.searchsorted(buckets, keys), len(buckets) - 1)
            visited = np.zeros((len(q), len(buckets)), dtype=bool)
            row, col = np.nonzero(buckets[spot] == keys)
            visited[row, spot[row, col]] = True
            hit = visited[:, of_row]
            met = hit if met is None else met | hit
        return met


def search_cell(rows: pd.DataFrame, k: int, settings: tuple) -> pd.DataFrame:
    """The best ``k`` candidates of one block of vectors for each query of one block."""
    asks = rows["asks"].to_numpy()
    if asks.all() or not asks.any():
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, query_ids = rows["id"].to_numpy()[~asks], rows["id"].to_numpy()[asks]
    x = np.array(rows["embedding"][~asks].tolist(), dtype=np.float64)
    q = np.array(rows["embedding"][asks].tolist(), dtype=np.float64)
    tables, found = HashTables(x, *settings), []
    for start in range(0, len(q), CALL_QUERIES):
        part, part_ids = q[start : start + CALL_QUERIES], query_ids[start : start + CALL_QUERIES]
        met = tables.candidates(part)
        # A query that meets too few vectors goes on to all other buckets of the block.
        met |= met.sum(axis=1, keepdims=True) <= k
        met &= part_ids[:, None] != ids[None, :]
        rough = np.where(met, part @ x.T, -np.inf)
        for i, scores in enumerate(rough):
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            near = np.flatnonzero((scores >= least - 1e-9 * max(1.0, abs(least))) & met[i]) if np.isfinite(
                least) else np.flatnonzero(met[i])
            exact = (x[near] * part[i]).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), part_ids[i]), ids[near][best], exact[best]))
    query, vec, score = (np.concatenate(c) for c in zip(*found))
    return pd.DataFrame({"query_id": query, "vec_id": vec, "score": score})


def length_class() -> Column:
    """The power of two nearest to the length of ``embedding``."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v * v))
    return F.greatest(F.lit(-1100), F.least(F.lit(1100), F.round(F.log2(length)))).cast("int")


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, tables: int = TABLES,
    functions: int = FUNCTIONS, width: float = WIDTH, probes: int = PROBES,
) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for every query.

    Both inputs have ``vec_id`` and ``embedding``.  Vectors of similar length are
    dealt to blocks of bounded size, each with hash tables of its own, and every
    query visits buckets in each block.  Candidates of all tables are merged and ranked by the
    exact product in double precision, ties to the smaller ``vec_id``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  A query does
    not find its own id.  Vectors that are null, empty, zero or hold null or
    non-finite components take no part; lengths must agree; a repeated id counts once.
    """
    sound = lambda df: (
        df.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where(F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v)))
        .where(F.exists("embedding", lambda v: v != 0)).dropDuplicates(["id"])
    )
    x, q = sound(vectors), sound(queries)
    # One row for every power of two among the lengths, so at most some 2,000.
    classes = x.groupBy(length_class().alias("class")).count().orderBy("class").collect()
    first, share, blocks = [], [], 0
    for row in classes or [{"class": 0, "count": 1}]:
        first += [F.lit(row["class"]), F.lit(blocks)]
        share += [F.lit(row["class"]), F.lit(-(-row["count"] // BLOCK_VECTORS))]
        blocks += -(-row["count"] // BLOCK_VECTORS)
    asks = max(1, -(-queries.count() // BLOCK_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of_class = lambda values: F.element_at(F.create_map(*values), length_class())
    block = (of_class(first) + F.pmod(F.xxhash64("id"), of_class(share))).cast("int")
    cells = (
        x.withColumn("asks", F.lit(False)).withColumn("block", block).withColumn("ask", every(asks))
        .unionByName(q.withColumn("asks", F.lit(True)).withColumn("ask", deal(asks)).withColumn("block", every(blocks)))
        .withColumn("width", F.size("embedding"))
    )
    settings = (tables, functions, width, probes)
    found = cells.groupBy("width", "block", "ask").applyInPandas(
        lambda rows: search_cell(rows, k, settings), "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every twentieth embedding of a table folder among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
