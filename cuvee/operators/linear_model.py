"""Linear models as column expressions.

A multinomial model gives class k the score intercept_k + sum_j w_kj x_j and
predicts the class with the highest score (the smallest class on ties); a
``linear`` model has one score, used as is.  Scoring is a projection built
from built-in expressions, so it runs inside whole-stage code generation,
needs no shuffle and ships only the coefficients (a few hundred doubles)
with the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.functions.columns import all_finite
from cuvee.schema import FEATURE_ORDER

# One model is coefficients, not data; refuse to pull anything larger to the driver.
MAX_MODEL_ROWS = 100_000

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("class_label", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass(frozen=True)
class LinearModel:
    """Intercepts and coefficients of a linear model, one row per class."""

    family: str
    terms: tuple[str, ...]
    intercepts: tuple[float, ...]
    coefficients: tuple[tuple[float, ...], ...]
    model_id: int | None = None

    @property
    def num_classes(self) -> int:
        return len(self.intercepts)

    def score_columns(self) -> list[Column]:
        """One score expression per class (a single one for a linear model)."""
        cols = []
        for b, ws in zip(self.intercepts, self.coefficients):
            expr = F.lit(float(b))
            for term, w in zip(self.terms, ws):
                expr = expr + F.lit(float(w)) * _q(term).cast("double")
            cols.append(expr)
        return cols

    def usable_rows(self) -> Column:
        """Rows whose measurements used by the model are finite."""
        return all_finite(self.terms)

    def score(self, df: DataFrame, probabilities: bool = True) -> DataFrame:
        """Add ``scores`` (array, class order), ``probabilities`` and ``prediction``.

        For a linear model ``prediction`` is the single score.
        """
        if self.family == "linear":
            return df.withColumn("prediction", self.score_columns()[0])
        out = df.withColumn("scores", F.array(*self.score_columns()))
        top = F.array_max("scores")
        out = out.withColumn(
            "prediction", (F.array_position("scores", top) - 1).cast("double")
        )
        if probabilities:
            shifted = F.transform("scores", lambda s: F.exp(s - top))
            total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
            out = out.withColumn(
                "probabilities", F.transform(shifted, lambda e: e / total)
            )
        return out

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability`` (of the predicted class) only."""
        if self.family == "linear":
            return self.score(df)
        scored = self.score(df, probabilities=False)
        top = F.array_max("scores")
        total = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - top))
        return scored.withColumn("probability", 1.0 / total).drop("scores")

    def weight_rows(self) -> list[tuple]:
        rows = []
        for k, (b, ws) in enumerate(zip(self.intercepts, self.coefficients)):
            cls = None if self.family == "linear" else k
            rows.append((self.model_id, self.family, cls, "intercept", float(b)))
            for term, w in zip(self.terms, ws):
                rows.append((self.model_id, self.family, cls, term, float(w)))
        return rows

    def weights_frame(self, spark: SparkSession) -> DataFrame:
        """The model as rows (model_id, family, class_label, term, weight)."""
        return spark.createDataFrame(self.weight_rows(), WEIGHTS_SCHEMA)


def _term_order(terms: set[str]) -> tuple[str, ...]:
    known = [t for t in FEATURE_ORDER if t in terms]
    return tuple(known + sorted(terms - set(known)))


def model_from_rows(rows: Sequence, model_id: int | None = None) -> LinearModel:
    """Build a model from (family, class_label, term, weight) rows.

    Classes run from 0 to the largest class label; a class without rows
    never wins (its score is minus infinity).  Repeated rows are copies.
    """
    if not rows:
        raise ValueError(f"no weights for model {model_id}")
    families = {r["family"] for r in rows}
    if len(families) != 1:
        raise ValueError(f"model {model_id} mixes families {sorted(families)}")
    family = families.pop()
    by_class: dict[int, dict[str, float]] = {}
    for r in rows:
        cls = 0 if family == "linear" else int(r["class_label"])
        by_class.setdefault(cls, {})[r["term"]] = float(r["weight"])
    terms = _term_order({t for ws in by_class.values() for t in ws if t != "intercept"})
    n_classes = 1 if family == "linear" else max(by_class) + 1
    intercepts, coefs = [], []
    for k in range(n_classes):
        ws = by_class.get(k)
        if ws is None:
            intercepts.append(float("-inf"))
            coefs.append(tuple(0.0 for _ in terms))
        else:
            intercepts.append(ws.get("intercept", 0.0))
            coefs.append(tuple(ws.get(t, 0.0) for t in terms))
    return LinearModel(family, terms, tuple(intercepts), tuple(coefs), model_id)


def model_from_weights(weights: DataFrame, model_id: int) -> LinearModel:
    """Load one model from a (model_id, family, class_label, term, weight) table."""
    rows = (
        weights.where(F.col("model_id") == model_id)
        .select("family", "class_label", "term", "weight")
        .limit(MAX_MODEL_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"model {model_id} has more than {MAX_MODEL_ROWS} weight rows")
    return model_from_rows(rows, model_id)
