import numpy as np
import pytest
from pyspark.sql import functions as F

from cuvee.operators import importance
from cuvee.operators.linear_model import LinearModel
from cuvee.plans import scoring
from cuvee.schema import MEASUREMENTS

SCHEMA = "quality double, a double, b double, c double"
# Class 1 where a > 0; b counts a little, c not at all.
MODEL = LinearModel("multinomial", ("a", "b"), (0.0, 0.0), ((0.0, 0.0), (1.0, 0.1)))


def made_up_rows(n=600):
    draw = np.random.default_rng(4)
    rows = [(float(a > 0) if i % 9 else 0.5, float(a), float(b), 7.0) for i, (a, b) in enumerate(draw.standard_normal((n, 2)))]
    return rows + [rows[0]] * (n // 2)  # one row makes up a third


def weighted_f1(label, predicted):
    return sum((label == c).mean() * 2 * ((label == c) & (predicted == c)).sum() / ((label == c).sum() + (predicted == c).sum()) for c in set(label))


def test_every_value_is_used_once(spark, monkeypatch):
    monkeypatch.setattr(importance, "BUCKET_ROWS", 50)
    monkeypatch.setattr(importance, "PIECE", 7)
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)

    def permuted(df):
        groups = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
        return sorted(map(tuple, importance.with_permuted_values(groups, ["a", "b", "c"], 3).select("quality", "a", "other.b", "b").collect()))

    found = permuted(df)
    assert [r[:2] for r in found] == sorted(r[:2] for r in rows)
    assert sorted(r[2] for r in found) == sorted(r[2] for r in rows)
    # Copies get values of different rows, and storage doesn't matter.
    assert len({r[2] for r in found if r[1] == rows[0][1]}) > 100
    assert permuted(df.repartition(7)) == found


def test_drop_is_near_the_mean_of_many_permutations(spark):
    rows = made_up_rows()
    found = {r["column_name"]: r for r in importance.permutation_importance(MODEL, spark.createDataFrame(rows, SCHEMA), "quality", ["a", "b", "c"]).collect()}
    x, draw = np.array(rows), np.random.default_rng(1)

    def f1(a, b):
        return weighted_f1(x[:, 0], (a + 0.1 * b > 0).astype(float))

    base = f1(x[:, 1], x[:, 2])
    assert all(r["rows"] == len(rows) and r["base_f1"] == pytest.approx(base) for r in found.values())
    mean = np.mean([f1(draw.permutation(x[:, 1]), x[:, 2]) for _ in range(200)])
    assert found["a"]["shuffled_f1"] == pytest.approx(mean, abs=2 / len(rows) ** 0.5)
    assert found["a"]["f1_drop"] > 0.2 and found["c"]["f1_drop"] == 0


def test_no_rows(spark):
    rows = importance.permutation_importance(MODEL, spark.createDataFrame([], SCHEMA), "quality", ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [("a", 0, None, None, None), ("b", 0, None, None, None)]


def test_saved_model_on_validation_rows(spark, small_dir):
    rows = scoring.measurement_importance(spark, small_dir, model_id=102)
    again = scoring.measurement_importance(spark, small_dir, model_id=102).collect()
    assert rows.collect() == again and [r["column_name"] for r in again] == list(MEASUREMENTS)
    assert sum(r["f1_drop"] == 0 for r in again) >= 8  # the model has three terms
    assert max(r["f1_drop"] for r in again) > 0.02
