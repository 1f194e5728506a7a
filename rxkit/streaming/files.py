"""Continuous ingest of claim CSV files landing in a folder.

The file source remembers every file it has processed in the checkpoint,
and the Parquet file sink commits each micro-batch's files through its own
log, so a restart neither skips nor repeats a landed file.  The claim schema
is declared, so no inference pass ever runs on arriving files, and a file whose header
differs from it stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxkit.sources import CLAIM_SCHEMA, CSV_GLOB


def claim_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (
        spark.readStream.schema(CLAIM_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("pathGlobFilter", CSV_GLOB)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing)


def start_claim_file_ingest(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every new claim file of ``landing`` to the Parquet table folder ``table``."""
    writer = (
        claim_file_stream(spark, landing)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
