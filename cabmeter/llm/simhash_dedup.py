"""Near-duplicate documents by SimHash fingerprints, found with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.components import connected_components
from cabmeter.llm.tables import in_blocks, read_table, staged

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints in one tree at most; a larger shard is cut into several trees.
TREE_SIZE = 2048
#: Shingles hashed at once, so that a text of any length needs little memory.
HASH_BATCH = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; zero for a text without words.

    Words are runs without ASCII white space, with A-Z in lower case.  A bit is
    set if more than half of the shingle hashes, repeats included, have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, HASH_BATCH):
        stop = min(n, start + HASH_BATCH)
        shifted = (words[start + i : stop + i] for i in range(shingle_words))
        shingles = map(b" ".join, zip(*shifted)) if len(words) > shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def prints(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", prints("text").alias("fingerprint"))


class BKTree:
    """Tree of fingerprints in which each child hangs on the bit distance to its parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, item: int) -> None:
        if self.root is None:
            self.root = (value, item, {})
            return
        node = self.root
        while True:
            d = (node[0] ^ value).bit_count()
            child = node[2].get(d)
            if child is None:
                node[2][d] = (value, item, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Items at most ``radius`` bits away; follows only edges that can lead to one."""
        stack = [self.root] if self.root else []
        while stack:
            other, item, children = stack.pop()
            d = (other ^ value).bit_count()
            if d <= radius:
                yield item
            if children:
                stack.extend(children[e] for e in range(d - radius, d + radius + 1) if e in children)


def spanning_links(values: list[int], sides: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius`` bits, without cycles.

    Every fingerprint probes the tree.  Within one block each is added after its
    probe; of two blocks, the first is the tree and the second probes it.
    """
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    mask, tree, links = (1 << 64) - 1, BKTree(), []
    across = min(sides) != max(sides)
    order = sorted(range(len(values)), key=sides.__getitem__) if across else range(len(values))
    for i in order:
        value = values[i] & mask
        if not across or sides[i] != min(sides):
            for j in tree.within(value, radius):
                if (a := find(i)) != (b := find(j)):
                    root[a] = b
                    links.append((values[i], values[j]))
        if not across or sides[i] == min(sides):
            tree.add(value, i)
    return links


def shard_keys(max_bits: int) -> list[int]:
    """Bit masks of which two fingerprints agree on one at least, if close enough.

    The 64 bits are cut into ``max_bits + 2`` pieces.  As many differing bits as
    allowed leave two pieces untouched, so that each pair of pieces is a mask.
    """
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    pieces = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(pieces, 2)]


def fingerprint_components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Component of each distinct ``fingerprint`` that lies near another one.

    Distinct fingerprints are dealt to shards that share the bits of a mask.
    Every shard becomes one BK-tree, or a tree per block if it is large, and all
    fingerprints of the shard probe it.  Returns ``id`` and ``component``.
    """
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("shard"))
        for i, m in enumerate(shard_keys(max_bits))
    ])
    rows = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    sizes = rows.groupBy("mask", "shard").agg(F.count("*").alias("size")).where("size > 1")
    cells = (
        in_blocks(rows.join(sizes, ["mask", "shard"]), ["mask", "shard"], "size", "fingerprint", TREE_SIZE)
        .groupBy("mask", "shard", "cell_low", "cell_high")
        .agg(F.collect_list(F.struct("fingerprint", "block")).alias("members"))
        .select(F.col("members.fingerprint").alias("values"), F.col("members.block").alias("sides"))
    )

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def near(values: pd.Series, sides: pd.Series) -> pd.Series:
        return pd.Series([
            [{"a": a, "b": b} for a, b in spanning_links(v.tolist(), s.tolist(), max_bits)]
            for v, s in zip(values, sides)
        ])

    return connected_components(cells.select(F.explode(near("values", "sides")).alias("l")).select("l.*"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group every document with those whose fingerprints are reachable by close ones.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lower-case hex digits) and ``component_id``, the smallest ``doc_id``
    reachable.  Null, empty and blank texts have the fingerprint zero and link
    like any other; repeated rows stay repeated; other columns are ignored.
    """
    prints = staged(with_fingerprint(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = fingerprint_components(classes.select("fingerprint"), max_bits)
    placed = classes.join(found, F.col("fingerprint") == F.col("id"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    placed = staged(placed, "classes")
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    of_class = placed.join(least, "component").select("fingerprint", "component_id")
    return prints.join(of_class, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a table folder."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
