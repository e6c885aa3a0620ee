"""Stored sample tables that take batches in any order and rewrite only what a batch touches.

Rows lie in buckets by their sample's hash. Merging a batch reads and writes the buckets
of its samples alone. Each merge writes a folder of its own under ``data``; the table
``commits`` then names, in one file, the new folder of every bucket it replaced. A merge
that fails before that changes nothing and can simply be run again. One merge runs at a
time, and each writes its commit in a folder of its own. All files may lie on any Hadoop-compatible file system.

Two kinds of table are kept this way: the current row of each sample (``merge_batch``) and
all versions of each sample with the time each was replaced (``add_to_history``)."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators.samples import merge_corrections, version_history

COMMITS = "version bigint, bucket int, buckets int, folder string"
KEY = "sample_id"
_BUCKET = "key_bucket"


def _all_commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMITS).option("recursiveFileLookup", True).parquet(f"{table_dir}/commits")
    except AnalysisException:
        return None


def _commits(spark: SparkSession, table_dir: str, upto: int | None = None) -> list:
    """The last commit of each bucket, up to a version."""
    commits = _all_commits(spark, table_dir)
    if commits is None:
        return []
    if upto is not None:
        commits = commits.where(F.col("version") <= upto)
    return commits.groupBy("bucket").agg(F.max_by(F.struct("version", "bucket", "buckets", "folder"), "version").alias("c")).select("c.*").collect()


def _folders(table_dir: str, commits: list) -> list[str]:
    return [f"{table_dir}/data/{c['folder']}/{_BUCKET}={c['bucket']}" for c in commits]


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers of a stored table, ascending."""
    commits = _all_commits(spark, table_dir)
    return sorted(r["version"] for r in commits.select("version").distinct().collect()) if commits else []


def current_version(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame | None:
    """The latest version of a stored table, or an earlier one; None before the first merge."""
    found = _commits(spark, table_dir, version)
    return spark.read.parquet(*_folders(table_dir, found)) if found else None


def expired_folders(spark: SparkSession, table_dir: str, keep: int = 1) -> list[str]:
    """Folders that none of the last ``keep`` versions reads, for the storage's own clean-up.

    Nothing is deleted here. Remains of failed merges aren't listed."""
    done = versions(spark, table_dir)
    used = {f for v in done[-keep:] for f in _folders(table_dir, _commits(spark, table_dir, v))}
    every = _all_commits(spark, table_dir).collect() if done else []
    return sorted(set(_folders(table_dir, every)) - used)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")


def _merge(
    spark: SparkSession, table_dir: str, batch: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame], buckets: int
) -> DataFrame:
    found = _commits(spark, table_dir)
    buckets = found[0]["buckets"] if found else buckets
    batch = batch.withColumn(_BUCKET, _bucket(buckets)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = {r[0] for r in batch.select(_BUCKET).distinct().collect()}
        if touched:
            before = [c for c in found if c["bucket"] in touched]
            stored = spark.read.parquet(*_folders(table_dir, before)).withColumn(_BUCKET, _bucket(buckets)) if before else None
            folder, version = uuid.uuid4().hex, max((c["version"] for c in found), default=0) + 1
            # Spark leaves this shuffle out where the rows already lie by bucket.
            combine(stored, batch).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{table_dir}/data/{folder}")
            commit = spark.createDataFrame([(version, b, buckets, folder) for b in sorted(touched)], COMMITS)
            commit.coalesce(1).write.parquet(f"{table_dir}/commits/{folder}")
        out = current_version(spark, table_dir)
        return combine(None, batch).drop(_BUCKET) if out is None else out
    finally:
        batch.unpersist()


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame, buckets: int = 64) -> DataFrame:
    """Upsert ``batch`` into the curated table at ``table_dir`` and return the new version.

    The table holds the row with the latest received_at of each sample. ``buckets`` counts
    for a new table only; choose it so that one task can rewrite a bucket."""
    return _merge(spark, table_dir, batch, merge_corrections, buckets)


def add_to_history(spark: SparkSession, table_dir: str, batch: DataFrame, buckets: int = 64) -> DataFrame:
    """Add ``batch`` to the history at ``table_dir`` and return it.

    The history holds every distinct row and ``replaced_at``, when its sample's next version
    was received. A sample as known at time t is its rows with received_at <= t and a
    ``replaced_at`` that is null or later than t. Late versions take their place in between."""

    def combine(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        return version_history(rows if stored is None else stored.drop("replaced_at").unionByName(rows), part=_BUCKET)

    return _merge(spark, table_dir, batch, combine, buckets)
