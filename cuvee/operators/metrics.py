"""Classification metrics from one confusion count.

Every metric here is derived from ``confusion_counts``: one aggregation of
the scored rows by (group, label, prediction).  Its partial aggregation runs
map-side, so a hot group or class costs no more than a cold one, and the
shuffle carries at most (groups x classes^2) rows whatever the input size.
Accuracy, per-class figures and weighted F1 are then computed on that small
table, so one scan feeds all of them.

Weighted F1 is sum over true classes c of (n_c / N) * 2 tp_c / (n_c + m_c),
with n_c rows labelled c, m_c rows predicted c and tp_c rows that are both.
Labels and predictions are compared as exact doubles; rows without a label
(null or NaN) are not counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.columns import is_present


def confusion_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Row count ``n`` per (by..., label, prediction), skipping unlabelled rows."""
    return (
        scored.where(is_present(label))
        .groupBy(*by, label, prediction)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_counts(
    confusion: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Per (by..., class_value): support, predicted and tp, from confusion counts.

    A class appears if it occurs as a label or as a prediction.
    """
    n = F.col("n")
    as_label = F.struct(
        F.col(label).alias("class_value"),
        n.alias("support"),
        F.lit(0).cast("bigint").alias("predicted"),
        F.when(F.col(label) == F.col(prediction), n).otherwise(F.lit(0)).cast("bigint").alias("tp"),
    )
    as_prediction = F.struct(
        F.col(prediction).cast("double").alias("class_value"),
        F.lit(0).cast("bigint").alias("support"),
        n.alias("predicted"),
        F.lit(0).cast("bigint").alias("tp"),
    )
    return (
        confusion.select(*by, F.explode(F.array(as_label, as_prediction)).alias("c"))
        .select(*by, "c.*")
        .groupBy(*by, "class_value")
        .agg(
            F.sum("support").alias("support"),
            F.sum("predicted").alias("predicted"),
            F.sum("tp").alias("tp"),
        )
    )


def metrics_from_confusion(
    confusion: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Rows, accuracy and weighted F1 per group from confusion counts.

    Counts are summed for each class and then for each group, so no task holds the
    classes of a group, however many values a real-valued model predicts. Cells
    without a label (null or NaN) count for nothing but keep their group."""
    truth, guess = F.col(label).cast("double"), F.col(prediction).cast("double")
    n = F.when(truth.isNotNull() & ~F.isnan(truth), F.col("n").cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    none = F.lit(0).cast("bigint")
    hit = F.when(truth == guess, n).otherwise(none)
    sides = F.array(
        F.struct(truth.alias("value"), n.alias("support"), none.alias("predicted"), hit.alias("tp")),
        F.struct(guess.alias("value"), none.alias("support"), n.alias("predicted"), none.alias("tp")),
    )
    classes = confusion.select(*by, F.explode(sides).alias("side")).groupBy(*by, F.col("side.value").alias("value"))
    counted = classes.agg(*(F.sum(f"side.{c}").alias(c) for c in ("support", "predicted", "tp")))
    term = F.when(F.col("support") > 0, 2.0 * F.col("support") * F.col("tp") / (F.col("support") + F.col("predicted")))
    sums = counted.groupBy(*by).agg(
        F.coalesce(F.sum("support"), none).alias("rows"), F.sum("tp").alias("tp"), F.sum(term).alias("f1_sum")
    )
    some = F.col("rows") > 0
    return sums.select(
        *by,
        "rows",
        F.when(some, F.col("tp") / F.col("rows")).alias("accuracy"),
        F.when(some, F.col("f1_sum") / F.col("rows")).alias("f1"),
    )


def metrics_for_every_group(
    scored: DataFrame,
    by: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Like ``classification_metrics``, but every group present in ``scored`` gets a row.

    Unlabelled rows are counted into cells too and dropped only when the
    metric is computed, so a group with no labelled row still appears (rows
    0, null metrics) without a second scan.
    """
    conf = scored.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("n"))
    return metrics_from_confusion(conf, by, label, prediction)


def classification_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Rows, accuracy and weighted F1 per group of labelled scored rows.

    Two shuffles: the confusion count (combined map-side) and one pass that
    gathers each group's few confusion cells.  Without grouping columns the
    result is always one row (rows 0 and null metrics when nothing counts).
    """
    conf = confusion_counts(scored, by, label, prediction)
    return metrics_from_confusion(conf, by, label, prediction)


def per_class_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Support, predicted, tp, precision, recall and F1 per (by..., class_value)."""
    classes = class_counts(confusion_counts(scored, by, label, prediction), by, label, prediction)
    support, predicted, tp = F.col("support"), F.col("predicted"), F.col("tp")
    return classes.select(
        *by,
        "class_value",
        "support",
        "predicted",
        "tp",
        F.when(predicted > 0, tp / predicted).alias("precision"),
        F.when(support > 0, tp / support).alias("recall"),
        (2.0 * tp / (support + predicted)).alias("f1"),
    )


def single_group_metrics(
    scored: DataFrame,
    key: str,
    value: int,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Metrics of the rows where ``key == value``; one row even when there are none."""
    metrics = classification_metrics(scored.where(F.col(key) == value), (), label, prediction)
    return metrics.select(F.lit(value).cast("bigint").alias(key), "rows", "accuracy", "f1")
