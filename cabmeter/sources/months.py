"""One table of clean trips with a partition per month of delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.operators import cleaning


def load_months(raw: DataFrame, month: str, path: str) -> None:
    """Clean the delivered files and put each in place of its month's old rows.

    Months that are not delivered stay as they are.  A month of which no row is
    clean ends up empty, so its old rows go too.
    """
    clean = cleaning.clean_monthly_files(raw, month)
    clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    delivered = raw.where(F.col(month).rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z")).select(F.col(month).alias("month")).distinct()
    # The driver sees calendar months only, never rows.
    for row in delivered.join(clean.select("month").distinct(), "month", "left_anti").collect():
        clean.drop("month").limit(0).write.mode("overwrite").parquet(f"{path}/month={row.month}")


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """All months; a filter on ``month`` skips the files of the others."""
    table = spark.read.option("basePath", path).schema(_schema(spark, path)).parquet(path)
    return table.select("month", *cleaning.CLEAN_TRIP_COLUMNS)


def _schema(spark: SparkSession, path: str) -> T.StructType:
    """The table's schema, with months as text whatever they look like."""
    fields = [f for f in spark.read.parquet(path).schema if f.name != "month"]
    return T.StructType([*fields, T.StructField("month", T.StringType())])
