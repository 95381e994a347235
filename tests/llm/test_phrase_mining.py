"""Phrase counts against counting every phrase in small texts."""

import random
import re
from collections import Counter

import pytest

from cabmeter.llm import phrase_mining as pm

SCHEMA = "lang string, text string, phrase string"


def counts(docs):
    found, total = Counter(), Counter()
    for lang, text, _ in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    found[lang, " ".join(words[i : i + size])] += 1
    return found, total


def expected(docs, least, percent, top):
    f, total = counts(docs)
    chosen = {k: n for k, n in f.items() if n >= least and " " in k[1]}
    out = set()
    for lang in total:
        rows = []
        for (l, phrase), a in chosen.items():
            if l != lang or any(
                m == lang and longer != phrase and f" {phrase} " in f" {longer} " and 100 * n >= percent * a
                for (m, longer), n in chosen.items()
            ):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = f[lang, " ".join(words[:k])], f[lang, " ".join(words[k:])]
                cuts.append((2_000_000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            rows.append((-score, -a, phrase.encode(), left, right))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    words = ["The", "of", "ümlaut", "a", "b", "c-d", "ring", "x\x0by", "Z"]
    passage = "all that the river brings to the wide harbour of our old town in may"
    out = [
        (rng.choice(["en", "de", None]), " ".join(rng.choice(words) + rng.choice(["", "", "", ".", "\t", "\n"]) for _ in range(rng.randint(0, 60))), "x")
        for _ in range(120)
    ]
    out += [("en", f"{rng.choice(words)} {passage} {rng.choice(words)}", None)] * 3 + [("en", passage, None)] * 9
    return out + [("en", "round and round and round and round and", "")] * 6 + [("de", None, None), (None, "", None), ("fr", "!?", None)]


@pytest.mark.parametrize("top", [2000, 7])
def test_same_phrases_as_plain_counts(spark, docs, top):
    table = spark.createDataFrame(docs, SCHEMA).repartition(5)
    got = {tuple(r) for r in pm.collocations(table, min_count=5, top=top).collect()}
    assert got == expected(docs, 5, 80, top)


def test_paths_keep_all_counts(spark, docs):
    edges = pm.count_edges(spark.createDataFrame(docs, SCHEMA), 5)
    paths = pm.compact_paths(edges, 5)
    found = {r["phrase"]: r["n"] for r in paths.where("lang = 'en'").collect()}
    assert found["all that the river brings to the wide harbour of our old town in may"] == 12
    f, _ = counts(docs)
    got = {(r["lang"], r["phrase"]): r["n"] for r in pm.phrase_counts(paths).where("n >= 5").collect()}
    assert got == {k: n for k, n in f.items() if n >= 5}


def test_slices_do_not_change_counts(monkeypatch, docs):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"lang": [d[0] or "und" for d in docs], "text": [d[1] or "" for d in docs]})
    every = [[(l.as_py(), p.as_py()) for l, p in zip(names.take(pa.array(w.lang)), w.vocabulary.take(pa.array(w.word)))] for w, names in pm.read_words(batch)]
    monkeypatch.setattr(pm, "SLICE_BYTES", 50)
    parts = [[(l.as_py(), p.as_py()) for l, p in zip(names.take(pa.array(w.lang)), w.vocabulary.take(pa.array(w.word)))] for w, names in pm.read_words(batch)]
    assert len(parts) > 10 and sum(parts, []) == sum(every, [])


def test_no_documents(spark):
    assert pm.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
