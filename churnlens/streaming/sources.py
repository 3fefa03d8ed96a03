"""Streaming reads of export tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlens import schemas


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<name>.parquet`` of an export folder with its declared schema.

    The table may be a folder of files (each new file is picked up as it lands)
    or a single file, which the file source reads from its parent folder through a
    name filter.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)
