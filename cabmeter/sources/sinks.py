"""Writers: Parquet tables, small headed CSV reports and JSON documents.

Large results are written with one file per task.  Only the report tables,
whose size is fixed by the number of steps, classes, models or vocabulary
entries, are coalesced into a single file so that they read like the
spreadsheets they replace.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage.

    Later stages re-read the written files, which live on shared storage and
    survive the loss of any executor.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """A small report table as one headed CSV file, quotes escaped by doubling."""
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )


def write_summary_json(df: DataFrame, path: str) -> None:
    """A one-row nested summary as a single JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def file_state(spark: SparkSession, path: str) -> str:
    """A short text that changes whenever a file below ``path`` is added, changed or removed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    # Only names, sizes and times are read.
    state = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash")).first()
    return f"{state['n']}:{state['hash']}"
