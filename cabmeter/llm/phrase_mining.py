"""Fixed phrases of a corpus, counted in a weighted de Bruijn graph.

The nodes of the graph are stretches of three words, and every place in a text
where four words follow each other is an edge between two of them.  Only edges
are counted in the texts, and the shorter stretches at the ends of pieces.  The
count of a shorter phrase is the flow through it: all that starts with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm.components import connected_components
from cabmeter.llm.tables import read_table, staged

EDGE_WORDS = 4
MIN_COUNT = 30
#: A phrase goes when a longer one has this share of its places, in per cent.
COVERED_PERCENT = 80
TOP_PHRASES = 2000
SCORE_SCALE = 2_000_000
#: Stretches of two and three words are counted in so many cells (as a power of two)
#: to tell rare ones in advance.  Those that share a cell only cost work, never a count.
CELL_BITS = 26
BLOCK_CELLS = 1 << 16
SLICE_BYTES = 1 << 22
RANKING_PARTS = 64

#: Lower case for A-Z, a line feed for every character that ends a piece, a space for a tab.
PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" "
)


class Words:
    """All words of some texts, by number.

    ``pair`` and ``triple`` have the cells of what starts at each word and stays
    within its piece, and -1 where no piece has so many words left.
    """

    def __init__(self, pieces: pa.Array, langs: np.ndarray, lang_names: pa.Array) -> None:
        split = pc.split_pattern(pieces, " ")
        words, piece = split.flatten(), pc.list_parent_indices(split)
        filled = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(filled).dictionary_encode()
        piece = piece.filter(filled).to_numpy()
        self.vocabulary, self.word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.lang = langs[piece]
        text_hash = lambda a: pd.util.hash_array(a.to_numpy(zero_copy_only=False), categorize=False)
        word_hash = text_hash(self.vocabulary)[self.word] if len(piece) else np.empty(0, np.uint64)
        mixed = text_hash(lang_names)[self.lang]
        self.pair, self.triple = (np.full(len(piece), -1) for _ in range(2))
        for ahead, cells in enumerate((None, self.pair, self.triple)):
            size = max(0, len(piece) - ahead)
            mixed = (mixed[:size] ^ word_hash[ahead:]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            if cells is not None:
                inside = piece[:size] == piece[ahead:]
                cells[:size][inside] = (mixed[inside] >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def read_words(batch: pa.RecordBatch) -> Iterator[tuple[Words, pa.Array]]:
    """The words of a batch of texts, in slices of bounded size."""
    text, lang = batch.column("text").cast(pa.large_string()), batch.column("lang").dictionary_encode()
    _, offsets, data = text.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(PLAIN))
    text = pa.LargeStringArray.from_buffers(len(text), offsets, plain, None, 0, text.offset)
    split = pc.split_pattern(text, "\n")
    pieces, langs = split.flatten(), lang.indices.to_numpy()[pc.list_parent_indices(split).to_numpy()]
    slices = np.cumsum(pc.binary_length(pieces).to_numpy()) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(pieces)]
    for start, end in zip(cuts, cuts[1:]):
        yield Words(pieces[start:end], langs[start:end], lang.dictionary), lang.dictionary


def cell_counts(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.RecordBatch]:
    """Stretches per cell in the texts of one task, up to ``enough``: places in a block of cells, and their counts."""
    counts = np.zeros(1 << CELL_BITS, np.min_scalar_type(2 * enough))
    for batch in batches:
        for words, _ in read_words(batch):
            for cells in (words.pair, words.triple):
                cell, n = np.unique(cells[cells >= 0], return_counts=True)
                counts[cell] = np.minimum(counts[cell] + n, enough)
    for block, part in enumerate(counts.reshape(-1, BLOCK_CELLS)):
        place = np.flatnonzero(part).astype(np.uint16)
        if len(place):
            yield pa.RecordBatch.from_pydict({"block": [block], "place": [place.tobytes()], "n": [part[place].tobytes()]})


def frequent_cells(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each block, and keep one bit a cell."""
    rows = (row for batch in batches for row in batch.to_pylist())
    kind = np.min_scalar_type(2 * enough)
    for block, parts in groupby(rows, key=lambda r: r["block"]):
        counts = np.zeros(BLOCK_CELLS, kind)
        for part in parts:
            place = np.frombuffer(part["place"], np.uint16)
            counts[place] = np.minimum(counts[place] + np.frombuffer(part["n"], kind), enough)
        yield pa.RecordBatch.from_pydict({"block": [block], "bits": [np.packbits(counts >= enough).tobytes()]})


def frequent_stretches(docs: DataFrame, min_count: int) -> np.ndarray:
    """One bit per cell: whether all that fall into it are frequent enough together.  Its size is fixed."""
    counts = docs.mapInArrow(lambda b: cell_counts(b, min_count), "block bigint, place binary, n binary")
    found = counts.repartition("block").sortWithinPartitions("block").mapInArrow(
        lambda b: frequent_cells(b, min_count), "block bigint, bits binary"
    )
    out = np.zeros((1 << CELL_BITS) // 8, np.uint8).reshape(-1, BLOCK_CELLS // 8)
    for row in found.collect():
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def longest_grams(words: Words, langs: pa.Array, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Different phrases that start at some word and go on for four words, or up to a piece end or a rare stretch."""
    pair, triple = ((c >= 0) & (bits[c >> 3] >> (7 - (c & 7)).astype(np.uint8) & 1).astype(bool) for c in (words.pair, words.triple))
    at = np.arange(len(pair))
    size = max(1, len(words.vocabulary))
    key = words.lang * size + words.word
    for length in range(1, EDGE_WORDS + 1):
        more = pair[at + length - 1] if length < EDGE_WORDS else np.zeros(len(at), dtype=bool)
        if length > 1:
            more = more & triple[at + length - 2]
        _, first, n = np.unique(key[~more], return_index=True, return_counts=True)
        start = at[~more][first]
        parts = [words.vocabulary.take(pa.array(words.word[start + i])) for i in range(length)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
        yield pa.RecordBatch.from_pydict({
            "lang": langs.take(pa.array(words.lang[start])).cast(pa.string()), "phrase": phrase.cast(pa.string()), "n": n,
        })
        at = at[more]
        # Numbers instead of the keys themselves keep the next keys within 64 bits.
        key = np.unique(key[more], return_inverse=True)[1] * size + words.word[at + length]


def count_edges(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each edge, and each shorter stretch at an end, occurs: ``lang``, ``phrase``, ``n``.

    Two or three words that are too rare together end a stretch as a piece end does,
    as no phrase with ``min_count`` places holds them.  So every word of the corpus
    starts exactly one counted stretch.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    bits = docs.sparkSession.sparkContext.broadcast(frequent_stretches(docs, min_count))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, langs in read_words(batch):
                yield from longest_grams(words, langs, bits.value)

    return docs.mapInArrow(grams, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def words_of(phrase: Column | str) -> Column:
    return F.split(phrase, " ")


def stretch(words: Column, start: Column | int, length: Column | int) -> Column:
    """``length`` words from place ``start`` (from 1), as text."""
    return F.array_join(F.slice(words, start, length), " ")


def compact_paths(edges: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Join frequent edges with equal counts wherever a node has one way in and one way out.

    Returns all rows of ``edges``, with each such path as one row: a long phrase
    whose every stretch of four words occurs ``n`` times.  One task holds one path,
    which is as long as a passage that the texts share.
    """
    frequent = (F.size(words_of("phrase")) == EDGE_WORDS) & (F.col("n") >= min_count)
    edge = F.struct("lang", "phrase")
    words = words_of("phrase")
    # Each edge leaves the node of its first words and enters that of its last ones.
    ways = edges.where(frequent).select("lang", "n", edge.alias("edge"), F.inline(F.array(
        F.struct(stretch(words, 1, EDGE_WORDS - 1).alias("node"), F.lit(True).alias("leaves")),
        F.struct(stretch(words, 2, EDGE_WORDS - 1).alias("node"), F.lit(False).alias("leaves")),
    )))
    joints = ways.groupBy("lang", "node").agg(
        F.max(F.when(~F.col("leaves"), F.col("edge"))).alias("a"), F.max(F.when(F.col("leaves"), F.col("edge"))).alias("b"),
        F.count_if("leaves").alias("leaving"), F.count("*").alias("ways"), F.min("n").alias("least"), F.max("n").alias("most"),
    ).where("leaving = 1 and ways = 2 and least = most")
    paths = connected_components(joints.select("a", "b")).select("id.*", F.col("component").alias("path"))

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        following = {tuple(p.split(" ")[:-1]): p for p in rows["phrase"]}
        entered = {tuple(p.split(" ")[1:]) for p in rows["phrase"]}
        # A ring has no first edge; it is opened at its least one.
        at = min((s for s in following if s not in entered), default=min(following))
        path = list(at)
        while at in following:
            path.append(following.pop(at).rsplit(" ", 1)[1])
            at = tuple(path[1 - EDGE_WORDS :])
        return pd.DataFrame({"lang": rows["lang"][:1], "phrase": " ".join(path), "n": rows["n"][:1]})

    placed = edges.where(frequent).join(paths, ["lang", "phrase"], "left")
    joined = placed.where("path is not null").groupBy("path").applyInPandas(walk, "lang string, phrase string, n bigint")
    return edges.where(~frequent).unionByName(placed.where("path is null").drop("path")).unionByName(joined)


def phrase_counts(paths: DataFrame) -> DataFrame:
    """Places of every phrase of up to four words: all that goes through it, and what ends with it."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - EDGE_WORDS + 1))
    each = paths.withColumn("words", words_of("phrase")).select("lang", "n", "words", F.explode(starts).alias("start")).select(
        "lang", "n", F.slice("words", F.col("start"), F.lit(EDGE_WORDS)).alias("words")
    )
    lengths = F.sequence(F.lit(1), F.least(F.lit(EDGE_WORDS - 1), F.size("words")))
    shorter = (
        each.select("lang", "n", "words", F.explode(lengths).alias("length"))
        .groupBy("lang", stretch(F.col("words"), F.lit(1), F.col("length")).alias("phrase")).agg(F.sum("n").alias("n"))
    )
    # An edge is counted already, and stands on one path only.
    return shorter.unionByName(each.where(F.size("words") == EDGE_WORDS).select("lang", F.array_join("words", " ").alias("phrase"), "n"))


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP_PHRASES
) -> DataFrame:
    """The phrases of two to four words in each language whose parts occur together most.

    ``docs`` has ``lang`` and ``text``; a null language is ``und``, a null text has no
    words.  Phrases do not cross punctuation or line ends.  A phrase with ``a``
    places is cut in two where the score 2,000,000 * a / (l + r) is least, with the
    counts ``l`` and ``r`` of both parts (whole numbers, first cut on a tie).
    Phrases below ``min_count`` places are left out, and those that have at least
    ``covered_percent`` of their places inside one longer phrase.

    Returns the ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    edges = staged(count_edges(docs, min_count), "edges")
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = staged(phrase_counts(compact_paths(edges, min_count)).where(F.col("n") >= min_count), "phrases")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words_of("phrase").alias("words"))
    phrases = phrases.withColumn("size", F.size("words")).where("size > 1")

    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    covers = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    free = phrases.join(covers, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True))
    )

    part = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = (
        free.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .withColumn("l_part", stretch(F.col("words"), F.lit(1), F.col("k")))
        .withColumn("r_part", stretch(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")))
        .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
        .withColumn("score", F.call_function("div", exact("a") * SCORE_SCALE, exact("l") + exact("r")))
    )
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    first = lambda *groups: F.row_number().over(Window.partitionBy("lang", *groups).orderBy(*best))
    ranked = scored.withColumn("place", first(share)).where(F.col("place") <= top).withColumn("rank", first())
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed phrases of the documents of a table folder."""
    return collocations(read_table(spark, folder, "documents"))
