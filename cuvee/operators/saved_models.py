"""Many saved linear models at once, as a table with one row per model.

Rows meet their model in an ordinary join on ``model_id``, so a job's plan stays the
same however many models are saved, and no weights reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.columns import is_finite
from cuvee.schema import FEATURE_ORDER


def model_table(weights: DataFrame) -> DataFrame:
    """(model_id, family, classes): each class has its label, intercept and one weight
    per measurement in feature order, null where the model has no such term.

    Repeated weight rows are copies. A linear model has one class without a label."""

    def weight(term: str) -> Column:
        return F.max(F.when(F.col("term") == term, F.col("weight")))

    classes = weights.groupBy("model_id", "family", "class_label").agg(
        F.coalesce(weight("intercept"), F.lit(0.0)).alias("intercept"), F.array(*map(weight, FEATURE_ORDER)).alias("weights")
    )
    return classes.groupBy("model_id", "family").agg(
        F.collect_list(F.struct("class_label", "intercept", "weights")).alias("classes")
    )


def measurement_array() -> Column:
    """The measurements of a row in the order that ``model_prediction`` expects."""
    return F.array(*[F.col(c).cast("double") for c in FEATURE_ORDER])


def model_prediction(classes: Column, measurements: Column) -> Column:
    """The class with the highest score, the smallest on ties; a linear model's score itself.

    Null without a model or measurements, or where a measurement that the model uses is
    null, NaN or infinite."""

    def usable(one: Column) -> Column:
        return F.forall(F.zip_with(one["weights"], measurements, lambda w, x: w.isNull() | is_finite(x)), lambda ok: ok)

    def scored(one: Column) -> Column:
        terms = F.zip_with(one["weights"], measurements, lambda w, x: F.when(w.isNull(), 0.0).otherwise(w * x))
        score = F.aggregate(terms, one["intercept"], lambda total, term: total + term)
        return F.struct(score.alias("score"), (-one["class_label"]).alias("below"))

    best = F.array_max(F.transform(classes, scored))
    chosen = F.coalesce((-best["below"]).cast("double"), best["score"])
    return F.when(measurements.isNotNull() & F.forall(classes, usable), chosen)


def for_every_model(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Each row once for every saved model, with the column ``model_id``.

    Only the models' ids reach the driver."""
    ids = [r["model_id"] for r in weights.select("model_id").distinct().orderBy("model_id").collect()]
    return rows.withColumn("model_id", F.explode(F.array(*map(F.lit, ids)).cast("array<bigint>")))
