"""Readers for the raw tables, batch and streaming, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkdim.sources.schemas import RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``source_dir`` (one Parquet dataset each)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_raw_stream(spark: SparkSession, source_dir: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of newly arriving Parquet files."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(source_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isFile():
        # A single-file dataset: watch it through a glob on its own name.
        path = os.path.join(os.path.dirname(path), os.path.basename(path) + "*")
    return reader.parquet(path)
