"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuvee.sources.tables import new_work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once as Parquet to the cluster's shared folder and read back.

    Later jobs read the table instead of repeating the work, and no executor holds the
    only copy of a part."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
