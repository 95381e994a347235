"""Reading and staging of tables for the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.session import job_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a table folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files that outlive any executor, and what led
    to them is computed once.
    """
    path = job_dir(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def row_key() -> Column:
    """Key of a row with ``doc_id`` and ``text``, also where the id is null or repeats.

    Only rows that agree in both share it.  Joins and groups treat it as any
    other value, as it is never null itself.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_key"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``key`` of each row and the whole ``row``, whatever its columns are called."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def in_blocks(df: DataFrame, keys: list[str], size: str, row_key: str, most: int) -> DataFrame:
    """Deal the rows of every group to cells, in which each pair of its rows meets.

    A group of ``size`` rows is cut into blocks of about ``most`` rows.  Each
    pair of blocks is a cell, so a group of one block is a single cell, while a
    huge group spreads over many tasks that each hold two blocks.  Adds
    ``block`` (the row's own) and ``cell_low`` and ``cell_high`` (the pair).
    """
    blocks = F.ceil(F.col(size) / most).cast("int")
    own = F.pmod(F.xxhash64(F.col(row_key)), blocks).cast("int")
    return (
        df.withColumn("block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("cell_low", F.least("block", "_other"))
        .withColumn("cell_high", F.greatest("block", "_other"))
        .drop("_other")
    )
