import os

import numpy as np
import pytest

from cuvee.operators.linear_model import LinearModel, model_from_rows

TERMS = ("alcohol", "sulphates")


def rows_frame(spark, rows):
    return spark.createDataFrame(rows, "sample_id bigint, alcohol double, sulphates double")


def test_scores_match_numpy_and_ties_go_to_smallest_class(spark):
    model = LinearModel(
        "multinomial",
        TERMS,
        (0.0, 1.0, 1.0),
        ((0.0, 0.0), (0.5, -1.0), (0.5, -1.0)),
    )
    data = [(1, 10.0, 0.5), (2, 0.0, 1.0), (3, 2.0, 3.0)]
    out = {r["sample_id"]: r for r in model.score(rows_frame(spark, data)).collect()}
    b = np.array(model.intercepts)
    w = np.array(model.coefficients)
    for sid, a, s in data:
        z = b + w @ np.array([a, s])
        p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
        assert out[sid]["scores"] == pytest.approx(list(z))
        assert out[sid]["probabilities"] == pytest.approx(list(p))
        assert out[sid]["prediction"] == float(np.argmax(z))
    # Classes 1 and 2 always tie; the smaller one wins.
    assert out[1]["prediction"] == 1.0


def test_predict_probability_of_chosen_class(spark):
    model = LinearModel("multinomial", TERMS, (0.0, 0.0), ((1.0, 0.0), (0.0, 1.0)))
    row = model.predict(rows_frame(spark, [(1, 2.0, 1.0)])).first()
    assert row["prediction"] == 0.0
    assert row["probability"] == pytest.approx(1 / (1 + np.exp(-1.0)))


def test_model_from_rows_fills_missing_terms_and_classes():
    rows = [
        {"family": "multinomial", "class_label": 0, "term": "intercept", "weight": 1.0},
        {"family": "multinomial", "class_label": 2, "term": "intercept", "weight": 2.0},
        {"family": "multinomial", "class_label": 2, "term": "pH", "weight": 3.0},
    ]
    m = model_from_rows(rows, 7)
    assert m.num_classes == 3 and m.terms == ("pH",)
    assert m.intercepts[1] == float("-inf") and m.coefficients[0] == (0.0,)
