import hashlib
import os
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from cabmeter.llm import license_scan, personal_data, simhash_dedup, token_counts, toxicity
from cabmeter.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, size int, value string, score string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1, "v", "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/documents.parquet").dropDuplicates(["doc_id"]).cache()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (7, 8), (300, 200)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)} | {200: 200, 300: 200}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_all_comparisons(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "TREE_SIZE", 8)
    rows = documents.collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    group = {d: d for d in prints}

    def find(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = sorted((find(a), find(b)))
                group[y] = x
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicate_groups(documents).collect()}
    assert found == {d: (f"{prints[d]:016x}", find(d)) for d in ids}


def test_fingerprints_of_odd_texts(spark):
    docs = table(spark, [None, "", " \n", "one", "One", "a b c d " * 60_000])
    found = {r.doc_id: r for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    assert [found[i].component_id for i in range(5)] == [0, 0, 0, 3, 3]
    assert found[5].fingerprint == f"{plain_fingerprint('a b c d ' * 60_000):016x}"
    assert simhash_dedup.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_match_whole_text_encoding(spark, documents, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    counter = token_counts.TokenCounter(path)
    odd = ["", " ", "a  b", "don't 'tis", "x\n\ny <|endoftext|> z", "1a²b", "日本 語", "é́ ñ", "a b \tc", "w" * 5000]
    texts = odd + [r.text or "" for r in documents.limit(150).collect()]
    expected = [n if t else 0 for t, n in zip(texts, counter.encode(texts))]
    found = token_counts.count_tokens(table(spark, texts), path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == expected
    assert [r.n_bytes for r in found] == [len(t.encode()) for t in texts]


def test_null_text_has_no_tokens(spark):
    row = token_counts.count_tokens(table(spark, [None]), token_counts.default_vocabulary()).first()
    assert (row.n_bytes, row.n_tokens, row.over_limit) == (0, 0, False)


def test_licence_phrases_match_a_plain_scan(spark, documents):
    extra = ["GNU general-public license; CC BY cc by", "KMIT mit İ license MIT License", "apache", None, ""]
    docs = documents.select("doc_id", "text").union(
        table(spark, extra).select(F.col("doc_id") + 10**6, "text")
    )
    found = {r.doc_id: r for r in license_scan.license_summary(docs).collect()}
    for row in docs.collect():
        low = re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [
            (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        got = found[row.doc_id]
        starts = [i for i, _ in places]
        assert (got.n_words, got.n_base, got.first_word, got.last_word, got.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})),
        )
        assert set(got.base_labels.split(",")) - {""} <= set(got.labels.split(","))


def test_changed_licence_notice_is_recognised(spark):
    notice = (
        "permission is hereby granted free of charge to any person getting a copy of this software and "
        "associated documentation files"
    )
    docs = table(spark, ["foo " * 50 + notice, "of this and in source", "x"])
    found = {r.doc_id: r for r in license_scan.license_summary(docs).collect()}
    assert [found[i].labels for i in range(3)] == ["mit", "", ""]
    assert 0.8 <= found[0].score < 1 and found[2].score == 0


def test_notice_with_one_added_word_is_recognised(spark):
    docs = table(spark, [
        "licensed under the CC BY-NC 4.0", "licensed under the CC BY-SA 4.0", "licensed under",
        "licensed under licensed under licensed under CC BY-NC 4.0",
    ])
    found = {r.doc_id: r for r in license_scan.license_summary(docs).collect()}
    assert [found[i].labels for i in range(4)] == ["cc-by,cc-by-nc-4.0", "cc-by,cc-by-sa-4.0", "", "cc-by,cc-by-nc-4.0"]
    assert found[2].score == 0


def test_repeated_numbers_are_no_licence(spark):
    docs = table(spark, ["rated 4.0 4.0 4.0 4.0 4.0 by users", "2.0 " * 6, "version 2 " * 9, "4.0 " * 5000])
    for row in license_scan.license_summary(docs).collect():
        assert row.labels == "" and row.score < 0.6


def luhn(digits):
    total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in enumerate([
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15
            ):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_identifiers_match_plain_patterns(spark, documents):
    # Invented identifiers, valid and broken.
    extra = [
        "a@b.c_d@e.f 🙂 x@y.z", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004", "4111 1111 1111 1111, 4111-1111-1111-1112",
        "+1 (017) 555-7713 +12 +999999999999999999", "9" * 30_000, "a" * 50_000, "+" * 9, "@", "", None,
        "é +49 30 1234567\n+49 30 1234567",
    ]
    docs = documents.select("doc_id", "text").union(table(spark, extra).select(F.col("doc_id") + 10**6, "text"))
    found = {r.doc_id: r for r in personal_data.personal_data_summary(docs).collect()}
    for row in docs.collect():
        spans, got = plain_spans(row.text), found[row.doc_id]
        base = ",".join(f"{personal_data.KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert [got[f"n_{k}"] for k in personal_data.KINDS] == [sum(x[1] == i for x in spans) for i in range(4)]
        assert got.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(got.spans.split(","))


def test_terms_that_give_an_identifier_away_are_removed(spark):
    # Invented people: "redfox" always stands beside one address, "the" everywhere.
    texts = [f"redfox {i} wrote the note {i * 7} from fox@mail.example on day {i}" for i in range(8)]
    texts += [f"the weather of day {i} was fine" for i in range(200)] + ["copied lynx text lynx@mail.example end"] * 20
    docs = table(spark, texts)
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[3] == "[TERM] 3 [TERM] the [TERM] 21 [TERM] [EMAIL] [TERM] day 3"
    assert clean[20] == texts[20]
    assert clean[210] == "copied lynx text [EMAIL] end"
    assert personal_data.sanitise(docs).columns == docs.columns


def test_name_in_a_fixed_signature_is_removed(spark):
    # Invented letters: each has its own words above the same signature.
    letter = lambda i: " ".join(f"w{(i * 37 + j * j) % 101}" for j in range(60))
    texts = [f"{letter(i)}\nregards Jane Redfox jane@mail.example" for i in range(6)]
    texts += [f"{letter(i)} regards" for i in range(6, 300)]
    texts += [f"{letter(400)} {i} Tom Greylynx tom@mail.example {letter(401)}" for i in range(6)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).collect()}
    assert [clean[i].split("\n")[1] for i in range(6)] == ["regards [TERM] [TERM] [EMAIL]"] * 6
    assert all("Tom Greylynx [EMAIL]" in clean[i] for i in range(300, 306))


def test_telling_name_is_removed_without_its_identifier(spark):
    # Invented people and letters.
    texts = [f"{i} a{i} b{i} c{i} Redfox fox@mail.example" for i in range(12)] + ["\u00e9 met Redfox today"]
    texts += [f"met someone today {i}" for i in range(2000)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(table(spark, texts)).where("doc_id < 14").collect()}
    assert clean[3] == "3 a3 b3 c3 [TERM] [EMAIL]"
    assert clean[12] == "\u00e9 met [TERM] today" and clean[13] == texts[13]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_exactly_the_near_words():
    import itertools

    import numpy as np

    terms = ["abcab", "abbba", "cab"]
    machine = toxicity.build_automaton(terms, ["ccca"], ["abcaa"])
    for n in range(1, 7):
        words = ["".join(w) for w in itertools.product("abcx", repeat=n)]
        codes = np.frombuffer(" ".join(words).encode("utf-32-le"), dtype=np.uint32)
        _, word, said, starts = toxicity.match_words(codes, machine)
        assert len(starts) == len(words)
        got = dict(zip(word.tolist(), said.tolist()))
        for i, w in enumerate(words):
            expected = (
                toxicity.EXACT if w in terms or w.startswith("ccca") else toxicity.ORDINARY if w == "abcaa"
                else toxicity.FUZZY if any(len(t) >= 5 and distance(w, t) == 1 for t in terms) else 0
            )
            assert got.get(i, 0) == expected, w


def test_quotation_and_misspelling_change_the_score(spark):
    machine = toxicity.build_automaton(list(toxicity.INSULTS))
    import numpy as np

    scores = [
        r.score for r in toxicity.score_toxicity(
            table(spark, ["you stupid idiot", "you stuupid idi0t", 'he said "stupid idiot" then', "fine day", None, ""]),
            (machine, np.array([2.0, 1.0, 0.5, 0.2, -3.0])),
        ).orderBy("doc_id").collect()
    ]
    assert scores[0] > scores[1] > scores[2] > scores[3] == scores[4] == scores[5]


def test_misspelling_in_few_clean_texts_still_counts(spark):
    import numpy as np

    # Invented texts and labels, some of them wrong.
    rows = [(f"you idi0t number {i}" if i < 3 else f"bad {i}", 1) for i in range(20)]
    rows += [(f"fine day {i}", 0) for i in range(90)] + [("what an idi0t", 0)]
    rows += [(f'they wrote "idi0t" on wall {i}', 0) for i in range(5)] + [(f"the crown of king {i}", 0) for i in range(4)]
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, toxic int")
    machine, _ = toxicity.fit_detector(labelled)
    codes = np.frombuffer("idi0t crown".encode("utf-32-le"), dtype=np.uint32)
    assert toxicity.match_words(codes, machine)[2].tolist() == [toxicity.FUZZY, toxicity.ORDINARY]


def test_toxicity_on_held_out_texts(spark, data_root):
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    rows = found.join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean)
    assert wins / len(toxic) / len(clean) > 0.9
    flagged = [r for r in rows if r.predicted]
    assert sum(r.toxic for r in flagged) / len(flagged) > 0.95


@pytest.fixture(scope="module")
def repeated(spark, documents):
    """Documents of which some repeat, some lost their id and some share one id."""
    few = documents.orderBy("doc_id").limit(300)
    shared = few.withColumn("doc_id", F.lit(7).cast("bigint"))
    return few.union(few).union(few.withColumn("doc_id", F.lit(None).cast("bigint"))).union(shared).cache()


@pytest.mark.parametrize("summary", [license_scan.license_summary, personal_data.personal_data_summary])
def test_every_row_is_read_by_itself(repeated, summary):
    alone = repeated.select("text").distinct().withColumn("doc_id", F.xxhash64("text"))
    fixed = {"labels", "base_labels", "n_words", "n_base", "first_word", "last_word", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"}
    columns = sorted(fixed & set(summary(alone).columns))
    expected = repeated.select("doc_id", F.xxhash64("text").alias("t")).join(
        summary(alone).withColumnRenamed("doc_id", "t"), "t"
    ).select("doc_id", *columns)
    found = summary(repeated).select("doc_id", *columns)
    assert found.count() == repeated.count()
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_sanitising_keeps_rows_and_clashing_columns(spark):
    schema = "doc_id int, text string, key string"
    told = lambda text: spark.createDataFrame(
        [(None, text, "k"), (1, text, "k"), (1, text, "k"), (1, "calm", None), (2, None, "k")], schema
    )
    # The address is made up for the test.
    found = personal_data.sanitise(told("write to someone@example.org now"))
    expected = told("write to [EMAIL] now")
    assert found.count() == 5 and found.exceptAll(expected).isEmpty()
