import numpy as np
import pytest

from cuvee.operators.resampling import f1_difference
from cuvee.plans import scoring

SCHEMA = "sample_id long, label double, a double, b double"


def weighted_f1(label, predicted):
    return sum(2 * ((label == c) & (predicted == c)).sum() * (label == c).sum() / ((label == c).sum() + (predicted == c).sum()) for c in np.unique(label)) / len(label)


def made_up_rows(samples=400):
    draw = np.random.default_rng(2)
    label = draw.integers(4, 7, samples).astype(float)
    a, b = (np.where(draw.random(samples) < right, label, draw.integers(4, 7, samples)).astype(float) for right in (0.6, 0.5))
    rows = list(zip(range(samples), label.tolist(), a.tolist(), b.tolist()))
    return rows + [rows[i] for i in range(0, samples, 3)] + [rows[0]] * 20


def test_interval_equals_a_plain_bootstrap(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    found = f1_difference(df, seed=1).first()
    x, draw = np.array(rows), np.random.default_rng(0)
    assert found["rows"] == len(rows)
    assert found["difference"] == pytest.approx(weighted_f1(x[:, 1], x[:, 2]) - weighted_f1(x[:, 1], x[:, 3]))
    own = [np.flatnonzero(x[:, 0] == s) for s in range(400)]
    drawn = []
    for _ in range(3000):
        y = x[np.concatenate([own[s] for s in draw.integers(0, 400, 400)])]
        drawn.append(weighted_f1(y[:, 1], y[:, 2]) - weighted_f1(y[:, 1], y[:, 3]))
    lower, upper = np.percentile(drawn, [2.5, 97.5])
    assert found["lower"] == pytest.approx(lower, abs=0.1 * (upper - lower))
    assert found["upper"] == pytest.approx(upper, abs=0.1 * (upper - lower))
    assert f1_difference(df.repartition(5), seed=1).first() == found


def test_no_rows(spark):
    assert tuple(f1_difference(spark.createDataFrame([], SCHEMA)).first()) == (0, None, None, None, None, None)


def test_saved_models(spark, small_dir):
    r = scoring.model_difference_interval(spark, small_dir).first()
    assert (r["model_a"], r["model_b"]) == (101, 102) and r["lower"] < r["difference"] < r["upper"]
