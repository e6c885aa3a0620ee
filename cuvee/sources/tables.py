"""Access to the warehouse's Parquet tables and to shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cuvee.schema import SPLIT_TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_split(spark: SparkSession, base_dir: str, split: str) -> DataFrame:
    """Read the sample table of a data set: 'train', 'validation' or 'test'."""
    return read_table(spark, base_dir, SPLIT_TABLES[split])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh folder of its own (and the setting is then filled in),
    because on a cluster a machine-local folder is invisible to the executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    made = tempfile.mkdtemp(prefix="cuvee-")
    sc.setCheckpointDir(made)
    spark.conf.set("spark.checkpoint.dir", made)
    return made


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under the shared folder, for one run of one job; its first writer makes it."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
