"""Exact search against every product of small tables."""

import math
import random

import numpy as np
import pytest

from cabmeter.llm import exact_search

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def expected(queries, vectors, k):
    usable = {}
    for i, v, _ in vectors:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            grid = [math.floor(float(np.float32(x)) * 256) for x in v]
            usable[i] = min(usable.get(i, grid), grid)
    out = set()
    for q in {q for q, _, _ in queries if q in usable}:
        scored = sorted(
            (-max(-(2**63) + 1, min(2**63 - 1, sum(a * b for a, b in zip(usable[q], v)))), i)
            for i, v in usable.items() if i != q and len(v) == len(usable[q])
        )[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    return out


@pytest.mark.parametrize("scale", [1, 1e12])
def test_same_rows_as_all_products(spark, monkeypatch, scale):
    # Small shards and blocks, so that lists of many cells are merged in several turns.
    monkeypatch.setattr(exact_search, "SHARD_VALUES", 60)
    monkeypatch.setattr(exact_search, "BLOCK_VALUES", 40)
    monkeypatch.setattr(exact_search, "MERGED_LISTS", 3)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.1, 0.5, rng.random()]) * scale for _ in range(4)], "x") for i in range(300)]
    rows += [(i + 1000, rows[0][1], "x") for i in range(40)]
    rows += [(2000, None, "x"), (2001, [], "x"), (2002, [1.0, None, 0.0, 0.0], "x"), (2003, [float("nan")] * 4, "x"),
             (2004, [float("inf"), 0.0, 0.0, 0.0], "x"), (2005, [0.0] * 4, "x"), (2006, [1.0, 2.0], "x"), (None, [1.0] * 4, "x")]
    rows += [rows[5], (7, [9.0, 9.0, 9.0, 9.0], "y")]
    queries = [r for r in rows if r[0] is not None and r[0] % 5 == 0]
    got = exact_search.top_k(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(rows, SCHEMA), 6).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(queries, rows, 6)


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_search.top_k(empty, empty).collect() == []
    pair = spark.createDataFrame([(0, [0.5], None), (1, [-0.5], None)], SCHEMA)
    assert [tuple(r) for r in exact_search.top_k(pair, pair).orderBy("query_id").collect()] == [(0, 1, 1, -16384), (1, 1, 0, -16384)]
    assert exact_search.top_k(pair.limit(1), pair.limit(1)).collect() == []
