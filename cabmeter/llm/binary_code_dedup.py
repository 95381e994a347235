"""Near-duplicate embeddings by learned binary codes and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.components import connected_components
from cabmeter.llm.tables import in_blocks, read_table, staged

MIN_COSINE = 0.98
#: Vectors that the rotation is learned from; all vectors are encoded and compared.
FIT_VECTORS = 10_000
FIT_ROUNDS = 50
#: Codes are compared up to this many differing bits, through this many tables.
#: With one flipped bit probed per table, 4 tables find every pair up to 7 bits.
MAX_BITS = 7
TABLES = 4
BLOCK_VECTORS = 1024


def unit_rows(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length one, and which of them have a direction at all."""
    x = np.array([[np.nan if v is None else v for v in row] for row in vectors], dtype=np.float64)
    with np.errstate(all="ignore"):
        top = np.abs(x).max(axis=1, keepdims=True)
        x = x / top
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    good = np.isfinite(x).all(axis=1)
    return np.where(good[:, None], x, 0.0), good


def learn_rotation(x: np.ndarray, rounds: int = FIT_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are balanced codes close to the vectors.

    Principal axes, 64 at most, are turned step by step so that the projected
    vectors come as near as possible to the corners of the cube.
    """
    mean = x.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov(x - mean, rowvar=False, ddof=0).reshape(x.shape[1], -1))
    axes = axes[:, ::-1][:, :64]
    y = (x - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(7).standard_normal((y.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, vt = np.linalg.svd(y.T @ np.where(y @ turn > 0, 1.0, -1.0))
        turn = u @ vt
    return mean, axes @ turn


def encode(x: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Signs of the projected vectors as signed 64-bit numbers."""
    bits = (x - mean) @ projection > 0
    full = np.zeros((len(x), 64), dtype=bool)
    full[:, : bits.shape[1]] = bits
    return np.packbits(full, axis=1, bitorder="little").view("<i8")[:, 0]


def fit_rotations(vectors: DataFrame, fit_vectors: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A rotation for each vector length among a repeatable sample of vectors."""
    order = F.xxhash64("vec_id")
    # Twice the sample lies below this hash, so that tasks do not each send a whole sample to be sorted.
    share = min(1.0, 2 * fit_vectors / max(vectors.count(), 1))
    low = vectors if share == 1.0 else vectors.where(order < int((share - 0.5) * 2**64))
    sample = low.orderBy(order, "vec_id").limit(fit_vectors).select("embedding").toPandas()
    out = {}
    for size, rows in sample.groupby(sample["embedding"].map(len))["embedding"]:
        x, good = unit_rows(list(rows))
        if good.sum() > 1:
            out[size] = learn_rotation(x[good])
    return out


def near_codes(codes: DataFrame, keys: list[str], max_bits: int, tables: int) -> DataFrame:
    """Pairs of distinct codes of a group that differ in few bits, the smaller first.

    Every code stands in one table per piece of its bits.  It looks up its own
    pieces and those with one bit flipped.  Both sides hold many rows per code, which
    Spark's size estimate leaves out, so the join must not send one of them to every task.
    """
    width = 64 // tables
    piece = lambda t: F.shiftrightunsigned("code", t * width).bitwiseAND(F.lit((1 << width) - 1))
    spots = F.array(*[F.struct(F.lit(t).alias("table"), piece(t).alias("piece")) for t in range(tables)])
    flips = F.array(*[F.lit(f).cast("bigint") for f in [0, *(1 << i for i in range(width))]])
    held = codes.select(*keys, F.col("code").alias("low"), F.explode(spots).alias("s")).select(*keys, "low", "s.*")
    asked = (
        codes.select(*keys, F.col("code").alias("high"), F.explode(spots).alias("s"))
        .select(*keys, "high", "s.table", "s.piece", F.explode(flips).alias("flip"))
        .withColumn("piece", F.col("piece").bitwiseXOR(F.col("flip"))).drop("flip")
    )
    close = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits
    return held.hint("merge").join(asked, [*keys, "table", "piece"]).where((F.col("low") < F.col("high")) & close).select(
        *keys, "low", "high"
    ).distinct()


def compare_cell(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Exact links of one cell: for each vector their number and the smallest id reached.

    A cell holds two blocks, or one block with itself.  Vectors of the cell's own
    code meet all others; those of neighbouring codes meet only the former.
    """
    x, _ = unit_rows(list(rows["embedding"]))
    ids, home, block = (rows[c].to_numpy() for c in ("vec_id", "home", "block"))
    linked = (x @ x.T >= min_cosine) & (home[:, None] | home[None, :])
    if rows["cell_low"].iat[0] != rows["cell_high"].iat[0]:
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    least = ids.copy()
    while True:
        reached = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reached == least).all():
            break
        least = reached
    out = pd.DataFrame({"a": ids, "b": least, "n": linked.sum(axis=1)})
    return out[out["n"] > 0]


def near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, fit_vectors: int = FIT_VECTORS,
    max_bits: int = MAX_BITS, tables: int = TABLES,
) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``min_cosine``.

    Codes only choose what is compared; each link is checked on the original
    vectors.  Vectors of one code form a group, large groups are compared block
    by block, and only counts and connections leave a task, never pairs.

    Returns one row per ``vec_id``: ``n_links``, ``component_id`` (smallest id
    reachable) and ``kept`` (it is that id).  Vectors that are null, zero or hold
    null or non-finite components, and those without a label, link with nothing.
    Only vectors of equal length are compared.  A repeated ``vec_id`` counts once.
    """
    rows = embeddings.select("vec_id", "embedding", "label").dropDuplicates(["vec_id"])
    sound = staged(
        rows.where("label is not null and size(embedding) > 0")
        .where(F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v)))
        .where(F.exists("embedding", lambda v: v != 0)),
        "vectors",
    )
    rotations = fit_rotations(sound, fit_vectors)

    @F.pandas_udf("bigint")
    def codes(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in parts:
            out = np.zeros(len(vectors), dtype=np.int64)
            sizes = vectors.map(len).to_numpy()
            for size in np.unique(sizes):
                if size in rotations:
                    at = sizes == size
                    out[at] = encode(unit_rows(list(vectors[at]))[0], *rotations[size])
            yield pd.Series(out)

    keys = ["label", "width"]
    coded = sound.select("vec_id", "label", F.size("embedding").alias("width"), codes("embedding").alias("code"))
    coded = staged(coded, "codes")
    counts = coded.groupBy(*keys, "code").agg(F.count("*").alias("n"))
    pairs = near_codes(counts.select(*keys, "code"), keys, max_bits, tables)
    around = pairs.select(*keys, F.col("low").alias("cell"), F.col("high").alias("code"), F.lit(False).alias("home"))
    own = counts.select(*keys, F.col("code").alias("cell"), "code", F.lit(True).alias("home"))
    # There may be a code for every vector, so its tables are as large as the input.
    cells = staged(around.union(own).hint("merge").join(counts, [*keys, "code"]), "cells")
    sizes = cells.groupBy(*keys, "cell").agg(F.sum("n").alias("size")).where("size > 1")
    members = (
        cells.drop("n").hint("merge").join(sizes, [*keys, "cell"]).join(coded.hint("merge"), [*keys, "code"])
        .join(sound.select("vec_id", "embedding"), "vec_id")
    )
    found = staged(
        in_blocks(members, [*keys, "cell"], "size", "vec_id", BLOCK_VECTORS)
        .groupBy(*keys, "cell", "cell_low", "cell_high")
        .applyInPandas(lambda rows: compare_cell(rows, min_cosine), "a bigint, b bigint, n bigint"),
        "found",
    )
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("links"))
    groups = connected_components(found).withColumnRenamed("id", "vec_id")
    return rows.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of a table folder."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
