"""Batches of texts of similar length, with the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm.tables import read_table, staged
from cabmeter.llm.token_counts import default_vocabulary, token_count

BUCKETS = 16
#: Tokens of a batch, padding included.
BATCH_TOKENS = 65_536
#: Lengths are counted exactly up to this many tokens, and in steps of at most
#: one part in this many above, so that the histogram stays small.
FINE_LENGTHS = 256
#: Texts that are numbered in one task.
SHARD_ROWS = 100_000


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of the buckets that pad ``counts`` texts the least.

    ``lengths`` rises.  For one bucket more at a time, the cheapest way to cover
    all shorter lengths is extended by a bucket that ends at each length.
    """
    n = len(lengths)
    texts = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    steps = []
    for _ in range(min(buckets, n)):
        after, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        after[0] = 0
        for j in range(1, n + 1):
            options = cost[:j] + (texts[j] - texts[:j]) * lengths[j - 1]
            start[j] = np.argmin(options)
            after[j] = options[start[j]]
        steps.append(start)
        cost = after
    bounds, j = [], n
    for start in reversed(steps):
        if j > 0:
            bounds.append(int(lengths[j - 1]))
            j = start[j]
    return bounds[::-1]


def pack_by_length(docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``n_tokens``) to a batch.

    The histogram of all lengths decides the bucket bounds.  A batch holds as
    many texts of one bucket as fit when all are padded to its bound; a text
    longer than the budget has a batch for itself.  Only the last batch of a
    bucket can be partly filled.

    Returns ``doc_id``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch``
    (from 0 in each bucket) and ``slot`` (from 0 in each batch).  Texts without
    tokens are packed too; repeated rows take a slot each; an empty table has no
    batches.
    """
    docs = staged(docs.select("doc_id", "n_tokens"), "lengths")
    step = F.greatest(F.lit(1), F.pow(F.lit(2), F.floor(F.log2(F.greatest(F.col("n_tokens"), F.lit(1)) / FINE_LENGTHS)))).cast("bigint")
    histogram = docs.groupBy(F.floor(F.col("n_tokens") / step).alias("bin"), step.alias("step")).agg(
        F.max("n_tokens").alias("length"), F.count("*").alias("texts")
    ).toPandas().sort_values("length")
    if histogram.empty:
        bounds, shards = [0], 1
    else:
        bounds = best_bounds(histogram["length"].to_numpy(), histogram["texts"].to_numpy(), buckets)
        shards = int(-(-histogram["texts"].sum() // SHARD_ROWS))
    known = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    placed = (
        docs.withColumn("bucket", F.size(F.filter(known, lambda b: b < F.col("n_tokens"))))
        .withColumn("padded_length", F.get(known, F.col("bucket")))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    )
    earlier = Window.partitionBy("bucket").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("bucket", "shard").agg(F.count("*").alias("rows")).select(
        "bucket", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("bucket", "shard").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    fit = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))))
    return (
        placed.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["bucket", "shard"])
        .withColumn("place", F.col("place") + F.col("offset")).withColumn("fit", fit)
        .select(
            "doc_id", "n_tokens", "bucket", "padded_length",
            F.floor(F.col("place") / F.col("fit")).alias("batch"), (F.col("place") % F.col("fit")).alias("slot"),
        )
    )


def pack_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Count the tokens of whole texts and pack them."""
    return pack_by_length(docs.select("doc_id", token_count("text", vocabulary_path).alias("n_tokens")))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of all documents of a table folder."""
    return pack_documents(read_table(spark, folder, "documents"), default_vocabulary())
