"""From raw documents to training batches: filter, deduplicate, sanitise, mix and pack.

Every stage takes the documents that the stage before it kept and returns
documents with the same columns; the last returns the batches.  Rows may repeat,
and any column may be null, ``doc_id`` included.  ``run`` writes each stage's
result to shared storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import length_packing, personal_data, simhash_dedup, source_mixing, toxicity
from cabmeter.llm.tables import keyed_rows, read_table, row_key, staged
from cabmeter.llm.token_counts import default_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score stays below the threshold."""
    score = toxicity.toxicity_score(spark, "text", toxicity.fit_on_labels(spark, docs, folder))
    return docs.where(score < toxicity.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    groups = simhash_dedup.near_duplicate_groups(
        docs.select(row_key().alias("doc_id"), "text"), simhash_dedup.SHINGLE_WORDS, simhash_dedup.MAX_BITS
    )
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return keyed_rows(docs).join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts, and measure the texts anew."""
    clean = personal_data.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents, so that the sources meet their target weights."""
    plan = source_mixing.plan_and_mix(docs.select(row_key().alias("doc_id"), "source", "text"))
    # Rows that repeat are taken equally often.
    copies = plan.groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies")).where("copies > 0")
    each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return keyed_rows(docs).join(copies, "key").select("row", each).select("row.*")


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the documents to batches of similar length."""
    return length_packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_by_source),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
