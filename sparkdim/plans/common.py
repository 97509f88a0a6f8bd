"""Helpers shared by the jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from sparkdim.session import run_folder


class Warehouse:
    """The folder one job run stores its tables in.

    ``root`` defaults to a fresh folder under the session's checkpoint
    folder; pass an existing folder to keep building the same tables.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = root if root is not None else run_folder(spark, name)

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)
