"""Streaming versions of cleaning, the audit, the hourly rate and scoring.

Trip records and requests arrive as files in a folder.  Each job is a
Structured Streaming query with a checkpoint on shared storage:

* cleaning and scoring are stateless row maps written to a Parquet file sink,
  which commits each micro-batch exactly once; a restart resumes from the
  checkpoint without losing or repeating rows;
* the audit and the hourly rate keep running counts in the state store (one
  global row, or one row per pickup hour - state that does not grow with the
  data) and republish their small result table after every batch.

No watermark is set: late records (pickups long past) must still count, and
the state is bounded by the number of steps or hours, not by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabmeter.operators import cleaning
from cabmeter.operators.exported_model import ExportedModel
from cabmeter.operators.scoring import score_requests
from cabmeter.sources.tables import RAW_TRIP_SCHEMA, REQUEST_SCHEMA


def trip_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_TRIP_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_clean_trips(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append the clean rows of arriving trip files to the clean table."""
    clean = cleaning.clean_trips(trip_stream(spark, source, files_per_batch))
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", output
    ).outputMode("append")
    return _run(writer, available_now)


def stream_cleaning_audit(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep running survivor counts and republish the audit table after each batch."""
    counts = cleaning.survivor_counts(trip_stream(spark, source, files_per_batch))

    def publish(batch: DataFrame, _epoch: int) -> None:
        cleaning.audit_from_counts(batch).coalesce(1).write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def stream_hourly_long_trip_rate(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep running long-trip sums and counts per pickup hour; republish the rates."""
    clean = cleaning.clean_trips(trip_stream(spark, source, files_per_batch))
    sums = clean.groupBy("pickup_hour").agg(
        F.sum("long_trip").alias("long_trips"), F.count(F.lit(1)).alias("trips")
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        rates = batch.select(
            "pickup_hour", (F.col("long_trips").cast("double") / F.col("trips")).alias("long_trip_rate")
        )
        rates.coalesce(1).write.mode("overwrite").parquet(output)

    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def stream_score_requests(
    spark: SparkSession, source: str, model: ExportedModel, output: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append scored rows of arriving requests, scored with a fixed exported model."""
    scored = score_requests(request_stream(spark, source, files_per_batch), model)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", output
    ).outputMode("append")
    return _run(writer, available_now)
