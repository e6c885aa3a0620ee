"""Sample-level operations: current versions, producer joins, producer rankings.

"Current version" is a per-sample aggregation (max of a struct led by
received_at), which Spark combines map-side and which does not depend on
the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions.columns import is_whole_in_range, norm_text
from cuvee.schema import QUALITY


def latest_per_key(df: DataFrame, key: str = "sample_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the largest ``order``.

    Ties on ``order`` are broken by the other columns, so the pick is the
    same whatever the input order or batching; exact repeats collapse.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(f"`{c}`") for c in rest])
    return (
        df.groupBy(key)
        .agg(F.max(packed).alias("_latest"))
        .select(key, *[F.col(f"_latest.`{c}`").alias(c) for c in [order, *rest]])
        .select(*[F.col(f"`{c}`") for c in df.columns])
    )


def merge_corrections(current: DataFrame | None, batch: DataFrame, key: str = "sample_id", order: str = "received_at") -> DataFrame:
    """Upsert a batch into a curated table: newest ``order`` wins per ``key``.

    Idempotent (merging the same batch twice changes nothing) and
    independent of batch order.
    """
    merged = batch if current is None else current.unionByName(batch)
    return latest_per_key(merged, key, order)


def enrich_with_producers(samples: DataFrame, producers: DataFrame) -> DataFrame:
    """Attach producer name (trimmed) and country (trimmed, lower case) and normalise color.

    Every sample row stays, with null name and country when the producer is
    unknown.  The producer table is broadcast after a size check, so the
    hot producer does not concentrate rows in one shuffle partition.
    """
    dim = producers.select(
        "producer_id",
        F.trim("producer_name").alias("producer_name"),
        norm_text("country").alias("country"),
    )
    return samples.join(dim, "producer_id", "left").select(
        "sample_id",
        "received_at",
        "producer_id",
        "producer_name",
        "country",
        norm_text("color").alias("color_norm"),
        F.col(QUALITY).alias("quality"),
    )


def producer_quality_top(
    samples: DataFrame, producers: DataFrame, k: int = 10, min_samples: int = 30
) -> DataFrame:
    """Top ``k`` producers by mean quality among those with ``min_samples`` labelled rows."""
    rows = samples.where(F.col("producer_id").isNotNull() & is_whole_in_range(QUALITY))
    stats = rows.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(QUALITY).alias("mean_quality")
    )
    ordering = [F.col("mean_quality").desc(), F.col("n").desc(), F.col("producer_id").asc()]
    top = stats.where(F.col("n") >= min_samples).orderBy(*ordering).limit(k)
    names = producers.select("producer_id", F.trim("producer_name").alias("producer_name"))
    from pyspark.sql import Window

    # ``top`` has at most k rows, so Spark broadcasts it on its own.
    ranked = top.join(names, on="producer_id", how="left").withColumn(
        "rank", F.row_number().over(Window.orderBy(*ordering)).cast("int")
    )
    return ranked.select("rank", "producer_id", "producer_name", F.col("n").cast("bigint"), "mean_quality")


def approx_distinct_lots(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct lots (trimmed, upper-cased lot_code) per producer, via HyperLogLog++."""
    rows = samples.where(F.col("producer_id").isNotNull() & F.col("lot_code").isNotNull())
    return rows.groupBy("producer_id").agg(
        F.approx_count_distinct(F.upper(F.trim("lot_code")), rsd).cast("bigint").alias("lots")
    )


def version_history(rows: DataFrame, key: str = "sample_id", order: str = "received_at", part: str | None = None) -> DataFrame:
    """Distinct rows with ``replaced_at``: the next later ``order`` of the same ``key``, null for the current version.

    Null equals null, and NaN equals NaN. Rows that share ``key`` and ``order`` all stay. The rows
    are shuffled once, by ``part`` if given: a column that is the same for all rows of a key."""
    part = part or key
    later = Window.partitionBy(part, key).orderBy(F.unix_micros(order).desc()).rangeBetween(Window.unboundedPreceding, -1)
    return rows.repartition(part).distinct().withColumn("replaced_at", F.min(order).over(later))
