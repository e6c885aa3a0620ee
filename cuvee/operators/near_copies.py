"""Held-out samples whose measurements nearly equal those of a training sample.

Two values are near if they differ by at most a share of the larger one, so their
logarithms lie within a fixed distance. Rows meet in the cells of a grid over logarithms:
a training row stands in its own cell, a held-out row in every cell that a near value
could lie in. Only rows that share a cell are compared."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.columns import all_finite
from cuvee.schema import MEASUREMENTS

#: Measurements that vary by a large factor, so that a grid over them sets rows apart.
GRID: tuple[str, ...] = (
    "residual_sugar", "free_sulfur_dioxide", "total_sulfur_dioxide", "chlorides", "volatile_acidity", "citric_acid", "sulphates",
)
#: Width of a cell in distances. Wider cells need fewer copies of a row, narrower ones fewer comparisons.
WIDTH = 4


def _cell(value: Column, shift: float, width: float) -> Column:
    """The cell of a value whose logarithm is moved by ``shift``; zero and each sign have cells of their own."""
    place = F.floor(F.ln(F.abs(value)) / width + shift / width + 0.5)
    return F.when(value == 0, F.lit(None)).otherwise(2 * place + F.when(value < 0, 1).otherwise(0)).cast("bigint")


def _difference(own: Column, other: Column) -> Column:
    return F.when(own == other, 0.0).otherwise(F.abs(own - other) / F.greatest(F.abs(own), F.abs(other)))


def near_copies(
    held_out: DataFrame,
    train: DataFrame,
    limit: float = 0.05,
    key: str = "sample_id",
    measurements: Sequence[str] = MEASUREMENTS,
    grid: Sequence[str] = GRID,
) -> DataFrame:
    """(held_out_id, train_sample_id, difference) of every pair of samples with near rows.

    Rows differ by the largest of |a - b| / max(|a|, |b|) over the measurements, and samples by
    the least difference of their rows. Every pair of at most ``limit`` (below 1) is found.
    Rows with a missing or infinite measurement don't count; repeated rows count once."""
    if not 0 <= limit < 1:
        raise ValueError("limit must be from 0 to below 1")
    # A little more than the limit, against rounding.
    reach = -math.log1p(-limit) * (1 + 1e-9) + 1e-12
    width = WIDTH * max(reach, 1e-3)

    def side(rows: DataFrame, name: str) -> DataFrame:
        values = F.array(*[F.col(c).cast("double") for c in measurements])
        kept = rows.where(all_finite(measurements)).select(F.col(key).alias(name), values.alias(f"{name}_values"), *grid).distinct()
        return kept

    own = side(train, "train_sample_id").withColumn("cell", F.array(*[_cell(F.col(c), 0.0, width) for c in grid])).drop(*grid)
    other = side(held_out, "held_out_id").withColumn("cell", F.array().cast("array<bigint>"))
    for c in grid:
        cells = F.array_distinct(F.array(_cell(F.col(c), -reach, width), _cell(F.col(c), reach, width)))
        other = other.withColumn("next", F.explode(cells)).withColumn("cell", F.array_append("cell", F.col("next"))).drop("next")
    # A hash joins faster than the cells themselves; rows that share it by chance are compared and dropped.
    own, other = (rows.withColumn("cell", F.xxhash64("cell")) for rows in (own, other.drop(*grid)))
    apart = F.array_max(F.zip_with("held_out_id_values", "train_sample_id_values", _difference))
    pairs = other.join(own, "cell").select("held_out_id", "train_sample_id", apart.alias("difference")).where(F.col("difference") <= limit)
    return pairs.groupBy("held_out_id", "train_sample_id").agg(F.min("difference").alias("difference"))
