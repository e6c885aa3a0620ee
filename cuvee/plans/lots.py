"""Approximate numbers of distinct lots, kept up to date without rereading earlier samples.

Each batch adds one HyperLogLog sketch for every producer and month. Sketches of several
batches, or of the months of a year, merge into one that counts each lot once. A batch
that is added again, or only in part because of a failure and then again, changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.columns import utc_month

#: 2**12 registers: a standard error of about 1.6%.
PRECISION = 12


def add_batch(path: str, samples: DataFrame) -> None:
    """Add the lots of some samples to the sketches stored at ``path``.

    Lots are compared without case and outer spaces; rows without a producer, lot or time of
    measurement don't count."""
    known = samples.where("producer_id IS NOT NULL AND lot_code IS NOT NULL AND measured_at IS NOT NULL")
    sketches = known.groupBy("producer_id", utc_month("measured_at").alias("month")).agg(
        F.hll_sketch_agg(F.upper(F.trim("lot_code")), F.lit(PRECISION)).alias("lots")
    )
    sketches.write.mode("append").parquet(path)


def compact(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the sketches of all batches at ``path`` to ``new_path``, with one row for each producer and month."""
    merged = spark.read.parquet(path).groupBy("producer_id", "month").agg(F.hll_union_agg("lots").alias("lots"))
    merged.write.parquet(new_path)


def lots_by_period(spark: SparkSession, path: str) -> DataFrame:
    """(producer_id, period, lots): distinct lots for each month ('2025-03') and year ('2025')."""
    periods = F.explode(F.array("month", F.substring("month", 1, 4)))
    sketches = spark.read.parquet(path).select("producer_id", periods.alias("period"), "lots")
    merged = sketches.groupBy("producer_id", "period").agg(F.hll_union_agg("lots").alias("lots"))
    return merged.select("producer_id", "period", F.hll_sketch_estimate("lots").alias("lots"))
