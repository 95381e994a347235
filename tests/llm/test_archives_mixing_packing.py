import gzip
import hashlib
import io
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabmeter.llm import length_packing, source_mixing
from cabmeter.llm import warc_salvage as warc


def page(i, html="<p>x</p>", refers_to=None):
    digest = hashlib.sha1((html or "").encode()).hexdigest()
    return {"page_id": i, "url": f"http://a.example/{i}", "html": html, "digest": digest, "refers_to": refers_to}


def read(data):
    return list(warc.read_archive(pa.BufferReader(data), len(data)))


def test_pages_survive_a_round_trip(spark, scratch):
    same, small = "<html>é" + "y" * 1500, "z" * 500
    rows = [(1, "http://a/ b\r\nX: 1", same), (2, None, same), (3, "u", small), (4, "u", small), (5, "u", None), (6, "u", "")]
    rows += [(7, "u", "WARC/1.1\r\n\r\n" * 3), (8, "u", "w" * 3_000_000), (9, "http://a.example/" + "q" * 70_000, "long")]
    found = {r.page_id: r for r in warc.archived_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{scratch}/warc").collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", 2) if i == 1 else ("response", None)
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == kind


@pytest.mark.parametrize("packed", [True, False])
def test_records_behind_damage_are_recovered(packed):
    members = [warc.record_bytes(page(i, f"<p>{i}</p>" * 50), "2024-01-01T00:00:00Z") for i in range(6)]
    if not packed:
        members = [gzip.decompress(m) for m in members]
    starts = np.cumsum([0, *map(len, members)]).tolist()
    data = bytearray(b"".join(members))
    middle = starts[2] + len(members[2]) * 7 // 10
    data[middle : middle + 20] = b"?" * 20  # deliberately damaged for the test
    data[starts[4] + len(members[4]) - 40] ^= 1
    found = read(bytes(data[:-5]))
    whole = [r["record_id"] for r in found if "record_id" in r]
    assert whole == [f"<urn:page:{i}>" for i in (0, 1, 3)]
    assert [(r["start"], r["stop"]) for r in found if "problem" in r] == [(starts[2], starts[3]), (starts[4], len(data) - 5)]


def test_archives_without_records():
    assert read(b"") == []
    assert [(r["start"], r["stop"]) for r in read(b"noise" * 9)] == [(0, 45)]


def test_one_member_with_many_records():
    data = b"".join(gzip.decompress(warc.record_bytes(page(i), "2024-01-01T00:00:00Z")) for i in range(3))
    out = io.BytesIO()
    with gzip.GzipFile(fileobj=out, mode="wb") as f:
        f.write(data)
    assert len(read(out.getvalue())) == 3


@pytest.mark.parametrize("length", [b"9" * 30, b"99999999999999999", b"5000", b"-1", b""])
@pytest.mark.parametrize("packed", [True, False])
def test_absurd_lengths_are_damage(length, packed):
    members = [gzip.decompress(warc.record_bytes(page(i), "2024-01-01T00:00:00Z")) for i in range(3)]
    # A wrong length, made up for the test.
    start = members[1].index(b"Content-Length: ") + 16
    members[1] = members[1][:start] + length + members[1][members[1].index(b"\r\n", start) :]
    found = read(b"".join(map(gzip.compress, members)) if packed else b"".join(members))
    assert [r["record_id"] for r in found if "record_id" in r] == ["<urn:page:0>", "<urn:page:2>"]
    assert sum("problem" in r for r in found) == 1


def test_one_bad_record_in_a_member_of_many():
    members = [gzip.decompress(warc.record_bytes(page(i), "2024-01-01T00:00:00Z")) for i in range(4)]
    members[1] = members[1].replace(b"<p>x</p>", b"<p>y</p>")  # no longer fits its digest
    packed = gzip.compress(b"".join(members))
    found = read(packed + gzip.compress(members[0]))
    assert [r.get("record_id", r.get("problem")) for r in found] == [
        "<urn:page:0>", "wrong digest", "<urn:page:2>", "<urn:page:3>", "<urn:page:0>"]


def test_targets_are_capped_and_reshared(spark):
    rows = [("a", 10, 5.0), ("b", 100, 2.0), ("c", 1000, 1.0), (None, 0, 5.0)]
    found = {r.source: r.target for r in source_mixing.capped_targets(
        spark.createDataFrame(rows, "source string, source_size bigint, weight double")).collect()}
    assert found == {"a": 30, "b": 300, "c": 780, None: 0}


def test_sources_meet_their_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "w " * int(rng.integers(0, 60)), [None, "a", "b", "c", "c", "c"][i % 6], 1) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9000, None, "a", 1)], "doc_id bigint, text string, source string, size int")
    found = source_mixing.plan_and_mix(docs).collect()
    assert len(found) == len(rows) + 1
    source = {r[0]: r[2] for r in rows} | {9000: "a"}
    for name in (None, "a", "b", "c"):
        of = [r for r in found if source[r.doc_id] == name]
        assert abs(sum(r.size * r.copies for r in of) - of[0].target) <= 60
        assert max(r.copies for r in of) <= 3
        assert max(r.copies for r in of) - min(r.copies for r in of) <= 1
    again = {r.doc_id: r.copies for r in source_mixing.plan_and_mix(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in found}
    assert source_mixing.plan_and_mix(docs.limit(0)).count() == 0


def test_documents_are_drawn_at_their_own_chances(spark):
    # Sources with the same sizes are drawn independently, so they stand for repeated draws.
    sizes, sources = [1, 4, 25, 100, 400] * 60, 80
    rows = [(i * 1000 + j, f"s{i}", n) for i in range(sources) for j, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    total = sum(sizes)
    rates = [(f"s{i}", total, (0.3 + i % 2) * total) for i in range(sources)]
    found = source_mixing.mix_sources(docs, spark.createDataFrame(rates, "source string, source_size bigint, target double")).toPandas()
    found["source"], found["sampled"] = found.doc_id // 1000, found.copies - (found.doc_id // 1000) % 2
    for i, part in found.groupby("source"):
        assert abs((part["size"] * part.copies).sum() - (0.3 + i % 2) * total) <= 200
        assert (part["size"] * part.chance).sum() == pytest.approx(0.3 * total)
    chance = found.groupby("size").chance.first()
    assert chance[1] == 1 > chance[100] == pytest.approx(2 * chance[400])
    assert found.groupby("size").sampled.mean().to_dict() == pytest.approx(chance.to_dict(), abs=0.03)


def test_bucket_bounds_are_optimal():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = np.sort(rng.choice(50, 8, replace=False)) + 1
        counts = rng.integers(1, 20, 8)
        cost = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
        best = min(cost([*c, lengths[-1]]) for c in combinations(lengths[:-1], 2))
        assert cost(length_packing.best_bounds(lengths, counts, 3)) == best


def test_batches_hold_every_row_within_the_budget(spark, monkeypatch):
    monkeypatch.setattr(length_packing, "SHARD_ROWS", 100)
    rng = np.random.default_rng(2)
    rows = [(i // 2, int(n)) for i, n in enumerate([*rng.integers(0, 900, 1500), 0, 0, 5000])]
    docs = spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint")
    found = length_packing.pack_by_length(docs, buckets=4, batch_tokens=2000).toPandas()
    assert sorted(zip(found.doc_id, found.n_tokens)) == sorted(rows)
    assert (found.n_tokens <= found.padded_length).all() and not found.duplicated(["bucket", "batch", "slot"]).any()
    for _, bucket in found.groupby("bucket"):
        sizes = bucket.groupby("batch").size()
        fit = max(1, 2000 // bucket.padded_length.iloc[0])
        assert sorted(sizes.index) == list(range(len(sizes))) and (sizes.iloc[:-1] == fit).all() and sizes.iloc[-1] <= fit
    assert length_packing.pack_by_length(docs.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_drops_copies(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = raw = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == raw.columns and kept.count() > 0, name
        docs = kept
    assert docs.where("text rlike '[a-z]@mail[0-9]'").count() == 0
    assert corpus_pipeline.STAGES[4][1](spark, docs, folder).count() == docs.count()


def test_stages_keep_documents_without_an_id(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").limit(100)
    docs = docs.withColumn("doc_id", F.lit(None).cast("bigint")).withColumn("score", F.lit("x")).withColumn("copies", F.lit("y"))
    docs = docs.union(docs).cache()
    texts = docs.select("text").distinct().count()
    stages = dict(corpus_pipeline.STAGES)
    assert 0 < stages["near duplicates"](spark, docs, folder).count() <= texts
    assert stages["personal data"](spark, docs, folder).count() == docs.count()
    for name in ("toxicity", "near duplicates", "source mix"):
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns and kept.exceptAll(docs.union(docs).union(docs)).isEmpty()
        assert kept.count() > texts / 2


def test_pages_without_an_id_are_stored_themselves(spark, scratch):
    html = "x" * 2000
    pages = spark.createDataFrame([(None, "u", html), (1, "u", html), (2, None, html), (None, None, None)], "page_id int, url string, html string")
    found = warc.archived_pages(pages, f"{scratch}/warc").select("page_id", "record_type", "refers_to").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, "response", None), (None, "response", None), (1, "revisit", 2), (2, "response", None),
    ]))
