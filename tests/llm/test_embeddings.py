import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.llm import binary_code_dedup as dedup
from cabmeter.llm import nearest_neighbours as nn

SCHEMA = "vec_id bigint, embedding array<float>, label int, block string, size int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows, n = [], 0
    for centre in rng.standard_normal((40, 32)):
        for _ in range(int(rng.integers(1, 12))):
            rows.append((n, [float(v) for v in centre + 0.08 * rng.standard_normal(32)], n % 2, "x", 1))
            n += 1
    rows += [(n + i, rows[5][1], 1, "x", 1) for i in range(6)]
    n += 6
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows += [(n + i, v, 1, None, None) for i, v in enumerate(odd)] + [(n + 10, rows[0][1], None, "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def exact_groups(rows, least=0.98):
    links = {r.vec_id: set() for r in rows}
    unit = {}
    for r in rows:
        v = np.array([np.nan if x is None else x for x in r.embedding or []], dtype=float)
        if r.label is not None and len(v) and np.isfinite(v).all() and np.linalg.norm(v):
            unit[r.vec_id] = (r.label, v / np.linalg.norm(v))
    for a, (la, x) in unit.items():
        for b, (lb, y) in unit.items():
            if a != b and la == lb and len(x) == len(y) and x @ y >= least:
                links[a].add(b)
    out = {}
    for a in links:
        seen, todo = {a}, [a]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[a] = (len(links[a]), min(seen))
    return out


def test_linked_vectors_match_all_exact_comparisons(vectors):
    expected = exact_groups(vectors.collect())
    found = {r.vec_id: (r.n_links, r.component_id) for r in dedup.near_duplicate_vectors(vectors).collect()}
    assert found == expected
    assert sum(n > 0 for n, _ in expected.values()) > 50


def test_large_groups_are_compared_block_by_block(vectors, monkeypatch):
    monkeypatch.setattr(dedup, "BLOCK_VECTORS", 3)
    found = {r.vec_id: (r.n_links, r.component_id) for r in dedup.near_duplicate_vectors(vectors).collect()}
    assert found == exact_groups(vectors.collect())


def test_codes_are_not_sent_to_every_task(spark, capsys):
    codes = spark.createDataFrame([(1, 0), (1, 3), (1, 1023)], "label int, code bigint")
    pairs = dedup.near_codes(codes, ["label"], 7, 4)
    assert [(r.low, r.high) for r in pairs.collect()] == [(0, 3)]
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_empty_and_repeated_vectors(spark, vectors):
    assert dedup.near_duplicate_vectors(vectors.limit(0)).count() == 0
    twice = vectors.where("vec_id < 20")
    assert dedup.near_duplicate_vectors(twice.union(twice)).count() == 20


def test_neighbours_reach_recall_and_exact_scores(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = table.collect()
    x = np.array([r.embedding for r in rows], dtype=np.float64)
    at = {r.vec_id: i for i, r in enumerate(rows)}
    found = {}
    for r in nn.nearest(table.where("vec_id % 20 = 0"), table).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for query, near in found.items():
        scores = x @ x[at[query]]
        scores[at[query]] = -np.inf
        best = {rows[i].vec_id for i in np.argsort(-scores)[:20]}
        hits += len(best & {v for v, _ in near.values()})
        assert sorted(near) == list(range(1, 21))
        for v, s in near.values():
            assert s == pytest.approx(scores[at[v]], abs=1e-12)
    assert hits / (20 * len(found)) >= 0.9


def test_neighbours_of_odd_and_equal_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(40, None), (41, [0.0, 0.0]), (42, [float("nan"), 1.0]), (43, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nn.nearest(table, table, k=5).where("query_id = 2").orderBy("rank")
    assert [(r.vec_id, r.score) for r in found.collect()] == [(i, 1.0) for i in (0, 1, 3, 4, 5)]
    assert nn.nearest(table, table).where(F.col("query_id").isin(40, 41, 42, 43)).count() == 0
    assert nn.nearest(table.limit(0), table).count() == 0


def test_one_very_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(9)
    x = rng.standard_normal((1500, 16))
    x[7] *= 1000
    x[8] /= 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = nn.nearest(table.where("vec_id % 20 = 0"), table).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found.query_id.nunique() == 75
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(near.vec_id))
    assert hits / len(found) >= 0.9
