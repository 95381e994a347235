"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.llm.tables import read_table, staged

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source gives its whole size so many times at most.
MAX_REPEATS = 3
SEED = 17
#: Sampling ranks per source that are counted before documents are ranked singly.
RANK_STEPS = 4096


def text_size(text: str) -> Column:
    """Number of words, runs without ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources their weight by their place in code-point order, null last."""
    ranked = sources.orderBy(F.asc_nulls_last("source")).rdd.zipWithIndex().map(
        lambda x: (*x[0], float(weights[x[1] % len(weights)]))
    )
    return sources.sparkSession.createDataFrame(ranked, T.StructType([*sources.schema, T.StructField("weight", T.DoubleType())]))


def capped_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the sum of all sizes by weight, no source above its size times ``max_repeats``.

    ``sources`` has ``source``, ``source_size`` and ``weight``.  What capped
    sources leave over goes to the others by weight, until none is above its cap.
    Adds ``target``.  Only two sums reach the driver in each turn.
    """
    cap = F.col("source_size") * max_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        held, open_weight, n = sources.agg(
            F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)
        ).first()
        if n == capped or not open_weight:
            break
        level, capped = (total - held) / open_weight, n
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level))


def chance_scales(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``_source`` and ``scale``: a document's chance is ``scale / sqrt(size)``, at most 1.

    The scale makes the expected words of every source equal to its ``rest``.  Short
    documents may reach chance 1; what they leave is shared by the longer ones.
    Documents are counted per size first, so a source has few rows to put in order.
    """
    sizes = docs.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).join(
        plan.where("rest > 0").select("_source", "rest"), F.col("source").eqNullSafe(F.col("_source"))
    )
    shorter = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    longer = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    certain = F.coalesce(F.sum(F.col("size") * F.col("n")).over(shorter), F.lit(0))
    scale = (F.col("rest") - certain) / F.sum(F.sqrt("size") * F.col("n")).over(longer)
    return sizes.withColumn("scale", scale).where(F.col("scale") <= F.sqrt("size") * (1 + 1e-12)).groupBy("_source").agg(
        F.min_by("scale", "size").alias("scale")
    )


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Choose how often each document is taken, so that sources meet their targets.

    ``docs`` has ``doc_id``, ``source`` and ``size``; ``targets`` has ``source``,
    ``source_size`` and ``target`` in the unit of ``size``.  Every document of a
    source is taken ``target / source_size`` times, rounded down.  The rest of the
    target goes to a sample in which short documents have better chances, so that
    it holds more different documents (see ``chance_scales``).  Documents are ranked
    by random odds over inclusion odds and taken in this order until the rest is
    filled, so the sample has a fixed size for any seed.  At the cut, a document is
    taken if at least half of it fits.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``chance`` (of one more
    copy than is certain) and ``copies``.  Null is a source like any other.  Copies of
    a row are drawn one after the other.  Empty documents have no chance.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / float(2**53)
    plan = targets.withColumn("certain", F.floor(rate)).withColumn(
        "rest", F.col("target") - F.col("certain") * F.col("source_size")
    ).withColumnRenamed("source", "_source")
    scales = staged(chance_scales(docs, plan), "scales").withColumnRenamed("_source", "_scaled")
    plan = plan.join(scales, F.col("_source").eqNullSafe(F.col("_scaled")), "left").drop("_scaled")
    chance = F.when(F.col("size") > 0, F.least(F.lit(1.0), F.col("scale") / F.sqrt("size")))
    # Random odds over inclusion odds, q, as q / (1 + q): the same order between 0 and 1.
    against, favour = F.col("draw") * (1 - F.col("chance")), (1 - F.col("draw")) * F.col("chance")
    ranked = (
        docs.select("doc_id", "source", "size")
        .join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("draw", draw).withColumn("chance", F.coalesce(chance, F.lit(0.0)))
        .withColumn("order", F.when(F.col("chance") > 0, against / (against + favour)))
        .withColumn("step", F.floor(F.col("order") * RANK_STEPS))
    )
    ranked = staged(ranked, "ranked")
    so_far = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (
        ranked.where("chance > 0").groupBy("source", "step", "rest").agg(F.sum("size").alias("held"))
        .withColumn("until", F.sum("held").over(so_far)).withColumn("before", F.col("until") - F.col("held"))
    )
    cut = steps.where("before <= rest and until > rest").groupBy("source").agg(
        F.min_by("step", "step").alias("cut"), F.min_by("before", "step").alias("before")
    ).withColumnRenamed("source", "_source")
    # Stored first: Spark then knows how small it is, and leaves the documents where they are.
    cut = staged(cut, "cuts")
    placed = ranked.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    inside = Window.partitionBy("source").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = ["doc_id", "size", "source_size", "target", "chance"]
    at_cut = F.coalesce(F.col("step") == F.col("cut"), F.lit(False)) & (F.col("chance") > 0)
    early = (F.col("chance") > 0) & (F.coalesce("cut", F.lit(RANK_STEPS + 1)) > F.col("step"))
    sure = placed.where(~at_cut).select(*columns, (F.col("certain") + early.cast("int")).alias("copies"))
    close = placed.where(at_cut).withColumn("upto", F.col("before") + F.sum("size").over(inside)).select(
        *columns, (F.col("certain") + (F.col("upto") - F.col("size") / 2 <= F.col("rest")).cast("int")).alias("copies")
    )
    return sure.union(close)


def plan_and_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Mix documents by word counts, with weights that repeat over the sorted sources."""
    sized = docs.select("doc_id", "source", text_size("text").alias("size"))
    sized = staged(sized, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_sources(sized, staged(capped_targets(staged(cyclic_weights(sources, weights), "weights"), max_repeats), "targets"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document of a table folder."""
    return plan_and_mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"),
        F.col("copies").cast("int").alias("copies"),
    )
