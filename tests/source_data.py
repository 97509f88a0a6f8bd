"""Where tests find their tables, and how they write small ones of their own."""

from __future__ import annotations

import os

from sparkdim.sources.schemas import RAW_SCHEMAS


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def write_source(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write small tables with the declared raw schemas as a source folder.

    Columns missing from a row dict are NULL.
    """
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        schema = RAW_SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
