"""A Parquet trip table keyed by trip_id that absorbs re-delivered records.

Each merge reads the latest version of the table, drops the rows whose key
arrives again, adds the batch (one row per key) and writes the result as the
next version.  A version counts once its write has finished, so a merge that is
cut short leaves the table as it was.  Earlier versions stay for readers that
still use them.  Both shuffles are keyed by trip_id, a near-unique key, so no
task receives a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabmeter.sources.sinks import path_exists


def _versions(spark: SparkSession, path: str) -> int:
    """Number of finished versions of the table."""
    n = 0
    while path_exists(spark, f"{path}/version-{n}/_SUCCESS"):
        n += 1
    return n


def _write_next(spark: SparkSession, path: str, rows: DataFrame) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/version-{_versions(spark, path)}")


def reset_keyed_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create (or empty) the keyed table with the given schema."""
    _write_next(spark, path, spark.createDataFrame([], schema))


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/version-{_versions(spark, path) - 1}")


def merged(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key is not in ``batch``, plus one batch row per key."""
    incoming = batch.dropDuplicates([key])
    kept = current.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def upsert(spark: SparkSession, path: str, batch: DataFrame, key: str) -> None:
    """Merge ``batch`` into the keyed table at ``path``: replace or insert by key."""
    _write_next(spark, path, merged(read_keyed_table(spark, path), batch, key))
