"""Data-quality checks and reports over the sample tables.

Reports aggregate with map-side partial aggregation, so their shuffles carry
a few rows per partition whatever the table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions.columns import is_finite, is_present, label_status, norm_text, utc_date
from cuvee.schema import LABEL_HIGH, LABEL_LOW, MEASUREMENTS, QUALITY

_INF = float("inf")


def tag_splits(tables: Mapping[str, DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Union the tables with a ``split`` column naming where each row came from."""
    frames = []
    for split, df in tables.items():
        cols = [F.col(f"`{c}`") for c in columns] if columns else [F.col("*")]
        frames.append(df.select(F.lit(split).alias("split"), *cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tag_labels(df: DataFrame, label: str = QUALITY, low: float = LABEL_LOW, high: float = LABEL_HIGH) -> DataFrame:
    """sample_id, received_at, label and label_status ('missing', 'out_of_range', 'fractional', 'ok')."""
    return df.select(
        "sample_id",
        "received_at",
        F.col(label).alias("label"),
        label_status(label, low, high).alias("label_status"),
    )


def sample_rule_violation(df: DataFrame) -> DataFrame:
    """Add ``color_norm`` and ``reason``: the first lab rule the row breaks, else null."""
    meas = list(MEASUREMENTS)
    missing = F.lit(False)
    infinite = F.lit(False)
    for c in meas:
        missing = missing | ~is_present(c)
        infinite = infinite | (F.abs(F.col(c)) == _INF)
    q = F.col(QUALITY)
    color = norm_text("color")
    reason = (
        F.when(missing, F.lit("missing_measurement"))
        .when(infinite, F.lit("infinite_measurement"))
        .when(~is_present(q), F.lit("missing_label"))
        .when(F.rint(q) != q, F.lit("fractional_label"))
        .when((q < LABEL_LOW) | (q > LABEL_HIGH), F.lit("label_out_of_range"))
        .when(color.isNull() | ~color.isin("red", "white"), F.lit("bad_color"))
    )
    return df.withColumn("color_norm", color).withColumn("reason", reason)


def missing_value_report(tables: Mapping[str, DataFrame], columns: Sequence[str] = (*MEASUREMENTS, QUALITY)) -> DataFrame:
    """Per (split, column): rows, nulls, nans, infinities and rows the incomplete-row filter drops."""
    tagged = tag_splits(tables, columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        col = F.col(f"`{c}`")
        aggs += [
            F.sum(F.when(col.isNull(), 1).otherwise(0)).alias(f"{c}__nulls"),
            F.sum(F.when(F.isnan(col), 1).otherwise(0)).alias(f"{c}__nans"),
            F.sum(F.when(F.abs(col) == _INF, 1).otherwise(0)).alias(f"{c}__inf"),
        ]
    wide = tagged.groupBy("split").agg(*aggs)
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"`{c}__nulls`").alias("nulls"),
                    F.col(f"`{c}__nans`").alias("nans"),
                    F.col(f"`{c}__inf`").alias("infinities"),
                )
                for c in columns
            ]
        )
    )
    return wide.select("split", "rows", per_col.alias("c")).select(
        "split",
        "c.column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("c.nulls").cast("bigint").alias("nulls"),
        F.col("c.nans").cast("bigint").alias("nans"),
        F.col("c.infinities").cast("bigint").alias("infinities"),
        (F.col("c.nulls") + F.col("c.nans")).cast("bigint").alias("dropped"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per split: rows, distinct rows (null = null, NaN = NaN), distinct ids, ids on 2+ distinct rows.

    One scan: rows are counted per distinct row, then per sample id, then
    per split, each step combined map-side.
    """
    tagged = tag_splits(tables)
    copies = tagged.groupBy(*[F.col(f"`{c}`") for c in tagged.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = copies.groupBy("split", "sample_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("rows")
    )
    return per_id.groupBy("split").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("versions").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("ids"),
        F.sum(F.when(F.col("versions") >= 2, 1).otherwise(0)).cast("bigint").alias("reused_ids"),
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats, comparing every column; corrected versions stay."""
    return df.dropDuplicates()


def measurement_overlap(test: DataFrame, train: DataFrame, columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """(test_sample_id, train_sample_id, rows): samples whose measurements are all equal.

    Each side is first counted per (measurements, sample_id), so repeated rows
    cross the join once and ``rows`` multiplies the counts back.
    """
    keys = list(columns)
    def side(df: DataFrame, name: str) -> DataFrame:
        ok = df.where(F.lit(True) if not keys else F.expr(" AND ".join(f"`{c}` IS NOT NULL AND NOT isnan(`{c}`)" for c in keys)))
        return ok.groupBy(*keys, "sample_id").agg(F.count(F.lit(1)).alias(f"{name}_rows")).withColumnRenamed(
            "sample_id", f"{name}_sample_id"
        )
    pairs = side(test, "test").join(side(train, "train"), on=keys, how="inner")
    return pairs.groupBy("test_sample_id", "train_sample_id").agg(
        F.sum(F.col("test_rows") * F.col("train_rows")).cast("bigint").alias("rows")
    )


def label_distribution(tables: Mapping[str, DataFrame], label: str = QUALITY) -> DataFrame:
    """Per (split, label): rows n and share of the split's labelled rows."""
    tagged = tag_splits(tables, [label]).where(is_present(label))
    counts = tagged.groupBy("split", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("split"))
    return counts.select("split", "label", F.col("n").cast("bigint"), (F.col("n") / total).alias("share"))


def majority_baseline(tables: Mapping[str, DataFrame], label: str = QUALITY) -> DataFrame:
    """Accuracy and weighted F1 of always predicting the split's most frequent label."""
    tagged = tag_splits(tables, [label]).where(is_present(label))
    counts = tagged.groupBy("split", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("split").agg(
        F.sum("n").alias("rows"),
        F.max(F.struct(F.col("n"), (-F.col("label")).alias("neg_label"))).alias("top"),
    )
    n_maj = F.col("top.n")
    rows = F.col("rows")
    return best.select(
        "split",
        (-F.col("top.neg_label")).alias("majority_label"),
        rows.cast("bigint").alias("rows"),
        (n_maj / rows).alias("accuracy"),
        ((n_maj / rows) * 2.0 * n_maj / (n_maj + rows)).alias("f1"),
    )


def late_arrivals(samples: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC measurement day: rows, rows received more than a day late, largest lag in hours."""
    lag = F.unix_micros("received_at") - F.unix_micros("measured_at")
    rows = samples.where(F.col("measured_at").isNotNull()).select(
        utc_date("measured_at").alias("day"), lag.alias("lag")
    )
    limit = int(late_after_hours * 3_600_000_000)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("lag") > limit, 1).otherwise(0)).cast("bigint").alias("late"),
        (F.max("lag") / 3_600_000_000.0).alias("max_lag_hours"),
    )

