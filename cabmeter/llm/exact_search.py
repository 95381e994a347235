"""Exact top-k search by inner product, as tiled matrix products."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.tables import read_table

NEIGHBOURS = 5
QUERY_EVERY = 50
#: Grid of whole numbers on which the components of a vector are compared.
GRID = 256
#: Components of the vectors in one shard and of the queries in one block.
SHARD_VALUES = 1 << 19
BLOCK_VALUES = 1 << 20
#: Queries of one matrix product.
TILE_QUERIES = 256
#: Lists of one query that are merged at a time.
MERGED_LISTS = 32

LONG = np.iinfo(np.int64)


def matrix(rows: pa.Table, grid: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors on the grid; of rows with one id the least vector counts."""
    ids = rows["id"].to_numpy()
    values = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = np.floor(values.reshape(len(ids), -1) * grid)
    ids, first = np.unique(ids, return_index=True)
    if len(first) < len(x):
        order = np.lexsort((*x.T[::-1], rows["id"].to_numpy()))
        first = order[np.searchsorted(rows["id"].to_numpy()[order], ids)]
    return ids, x[first]


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits become the nearest number that fits."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(queries) @ whole(vectors).T
    return np.clip(exact, LONG.min + 1, LONG.max).astype(np.int64)


def best_of_tile(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest scores in each row, ties to the smaller column."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        row, col = np.nonzero(scores >= least[:, None])
    else:
        row, col = (a.ravel() for a in np.indices(scores.shape))
    order = np.lexsort((col, -scores[row, col], row))
    row, col = row[order], col[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], col[place < k]


def search_tiles(rows: pa.Table, k: int, grid: float) -> pa.Table:
    """The best ``k`` vectors of one shard for each query of one block."""
    asks = rows["asks"].to_numpy()
    found = [(np.empty(0, np.int64),) * 3]
    if asks.any() and not asks.all():
        query_ids, queries = matrix(rows.filter(pa.array(asks)), grid)
        ids, vectors = matrix(rows.filter(pa.array(~asks)), grid)
        for start in range(0, len(queries), TILE_QUERIES):
            part = query_ids[start : start + TILE_QUERIES]
            scores = products(queries[start : start + TILE_QUERIES], vectors)
            spot = np.minimum(np.searchsorted(ids, part), len(ids) - 1)
            own = np.flatnonzero(ids[spot] == part)
            scores[own, spot[own]] = LONG.min
            row, col = best_of_tile(scores, k)
            kept = scores[row, col] > LONG.min
            row, col = row[kept], col[kept]
            found.append((part[row], ids[col], scores[row, col]))
    query, vec, score = (np.concatenate(c) for c in zip(*found))
    shard = np.full(len(query), rows["shard"][0].as_py(), np.int64)
    return pa.table({"query_id": query, "shard": shard, "vec_id": vec, "score": score})


def merged(lists: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` best of all ``nearest`` lists that share a query and a shard."""
    best = F.slice(F.sort_array(F.flatten(F.collect_list("nearest")), asc=False), 1, k)
    return lists.groupBy("query_id", "shard").agg(best.alias("nearest"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, grid: float = GRID) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, found exactly.

    Both inputs have ``vec_id`` and ``embedding``.  Each component x counts as
    floor(grid * x), so that scores are whole numbers and ties are real.  Shards
    of vectors meet blocks of queries in cells of bounded size.  A cell multiplies
    them tile by tile and keeps ``k`` vectors a query; the lists of a query are
    then merged in a tree, a bounded number at a time.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller ``vec_id``.  A query does not find its own id.  Rows without an id, and
    vectors that are null, empty or hold null or non-finite components take no
    part.  Only vectors of equal length are compared; of those that share an id, the
    least vector counts.
    """
    sound = lambda df: df.select(F.col("vec_id").cast("bigint").alias("id"), "embedding").where(
        F.col("id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    )
    x, q = sound(vectors), sound(queries)
    values = lambda df: df.agg(F.sum(F.size("embedding"))).first()[0] or 0
    shards, blocks = max(1, ceil(values(x) / SHARD_VALUES)), max(1, ceil(values(q) / BLOCK_VALUES))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = (
        x.withColumn("asks", F.lit(False)).withColumn("shard", deal(shards)).withColumn("block", every(blocks))
        .unionByName(q.withColumn("asks", F.lit(True)).withColumn("block", deal(blocks)).withColumn("shard", every(shards)))
        .withColumn("width", F.size("embedding"))
    )
    found = cells.groupBy("width", "shard", "block").applyInArrow(
        lambda rows: search_tiles(rows, k, grid), "query_id bigint, shard bigint, vec_id bigint, score bigint"
    )
    # A later id sorts lower, so that the smaller id wins a tie.
    one = F.struct("score", (-F.col("vec_id")).alias("later"))
    lists, parts = found.select("query_id", "shard", F.array(one).alias("nearest")), shards
    while True:
        parts = ceil(parts / MERGED_LISTS)
        lists = merged(lists.withColumn("shard", F.floor(F.col("shard") / MERGED_LISTS)), k)
        if parts == 1:
            break
    return lists.select("query_id", F.posexplode("nearest").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), (-F.col("found.later")).alias("vec_id"), "found.score"
    )


def embedding_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every fiftieth embedding of a table folder among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
