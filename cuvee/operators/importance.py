"""How much a model's quality depends on each measurement.

A measurement is judged by permuting its values over all rows. Equal rows are counted once
with their number, so that a row repeated without end is no burden, and ranks are given
bucket by bucket, so that no task sees all rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.operators.linear_model import LinearModel
from cuvee.operators.metrics import metrics_from_confusion

#: Distinct rows that one task puts in order.
BUCKET_ROWS = 100_000
#: Ranks that a repeated row covers in one piece.
PIECE = 4096


def _random_ranks(groups: DataFrame, seed: int, salt: str) -> DataFrame:
    """Each of the rows ``n`` times, with a ``rank`` from 0 without gaps, in random order.

    The order depends on the seed and the rows themselves, not on where they are stored."""
    columns = [c for c in groups.columns if c != "n"]
    keyed = groups.withColumn("_key", F.xxhash64(F.lit(seed), F.lit(salt), *columns))
    keyed = keyed.withColumn("_bucket", F.pmod("_key", F.lit(1 + groups.count() // BUCKET_ROWS)))
    before = Window.partitionBy("_bucket").orderBy("_key", *columns).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row a bucket
    starts = keyed.groupBy("_bucket").agg(F.sum("n").alias("_size")).select(
        "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")
    )
    ranked = keyed.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(starts, "_bucket")
    # A row that repeats very often is dealt out in pieces before it is repeated.
    pieces = ranked.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / PIECE))))
    first = F.col("_start") + F.col("_before")
    low = first + F.col("_piece") * PIECE
    high = F.least(low + PIECE, first + F.col("n")) - 1
    pieces = pieces.select(*columns, low.alias("_low"), high.alias("_high")).repartition("_low")
    return pieces.select(*columns, F.explode(F.sequence("_low", "_high")).alias("rank"))


def with_permuted_values(groups: DataFrame, columns: list[str], seed: int) -> DataFrame:
    """Rows with ``other``: the values of ``columns`` from a random row, each row's used exactly once.

    ``groups`` holds each distinct row with its number ``n``."""
    places = _random_ranks(groups, seed, "places")
    donors = groups.groupBy(*columns).agg(F.sum("n").alias("n"))
    donors = _random_ranks(donors, seed, "values").select("rank", F.struct(*columns).alias("other"))
    return places.join(donors, "rank").drop("rank")


def _prediction(scores: Column) -> Column:
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("double")


def permutation_importance(model: LinearModel, rows: DataFrame, label: str, measurements: list[str], seed: int = 0) -> DataFrame:
    """(column_name, rows, base_f1, shuffled_f1, f1_drop) for every measurement.

    ``rows`` have a label and finite measurements. All measurements take their values from
    the same random rows, one measurement at a time, so one join serves them all. Without
    rows the metrics are null."""
    spark = rows.sparkSession
    groups = rows.groupBy(label, *measurements).agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    paired = with_permuted_values(groups, measurements, seed)
    # A measurement moves each class's score by its weight times the change of its value.
    steps = [F.struct(F.lit("").alias("column_name"), F.lit(0.0).alias("step"), F.array(*[F.lit(0.0)] * model.num_classes).alias("weights"))]
    for c in measurements:
        weights = [float(ws[model.terms.index(c)]) if c in model.terms else 0.0 for ws in model.coefficients]
        change = F.col(f"other.{c}") - F.col(c)
        steps.append(F.struct(F.lit(c).alias("column_name"), change.alias("step"), F.array(*map(F.lit, weights)).alias("weights")))
    moved = paired.select(F.col(label).alias("label"), F.array(*model.score_columns()).alias("scores"), F.explode(F.array(*steps)).alias("case"))
    moved = moved.withColumn("scores", F.zip_with("scores", "case.weights", lambda score, weight: score + weight * F.col("case.step")))
    predicted = moved.select("case.column_name", "label", _prediction(F.col("scores")).alias("prediction"))
    confusion = predicted.groupBy("column_name", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    try:
        found = {r["column_name"]: r for r in metrics_from_confusion(confusion, ("column_name",)).collect()}
    finally:
        groups.unpersist()
    base_row = found.get("", {"rows": 0, "f1": None})
    out = []
    for c in measurements:
        f1 = found[c]["f1"] if c in found else None
        out.append((c, base_row["rows"], base_row["f1"], f1, None if f1 is None else base_row["f1"] - f1))
    return spark.createDataFrame(out, "column_name string, rows bigint, base_f1 double, shuffled_f1 double, f1_drop double")
