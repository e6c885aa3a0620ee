"""Reports whose results are approximate or come from fits, checked against exact or recomputed values."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cuvee.operators import metrics
from cuvee.operators.linear_model import model_from_rows
from cuvee.operators.prepare import training_rows
from cuvee.plans import reports, training
from cuvee.schema import MEASUREMENTS
from cuvee.sources.tables import read_split


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for f in os.listdir(small_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(small_dir, f)}')")
    return con


def test_distinct_lots_within_tolerance(spark, small_dir, duck):
    exact = dict(
        duck.execute(
            """SELECT producer_id, count(DISTINCT upper(trim(lot_code))) FROM (
                 SELECT producer_id, lot_code FROM train_samples UNION ALL SELECT producer_id, lot_code FROM validation_samples
                 UNION ALL SELECT producer_id, lot_code FROM test_samples)
               WHERE producer_id IS NOT NULL AND lot_code IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = {r["producer_id"]: r["lots"] for r in reports.approx_distinct_lots(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for pid, n in exact.items():
        assert abs(got[pid] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantiles_rank_error(spark, small_dir, duck):
    got = reports.feature_quantiles_approx(spark, small_dir).collect()
    assert len(got) == 55
    for r in got:
        col = r["column_name"]
        values = np.array([v for (v,) in duck.execute(f"SELECT {col} FROM train_samples WHERE isfinite({col})").fetchall()])
        n = len(values)
        lo = np.sum(values < r["value"]) + 1
        hi = np.sum(values <= r["value"])
        target = r["p"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (col, r["p"])


def test_training_summary_equals_recomputed_metrics(spark, small_dir):
    train = training_rows(read_split(spark, small_dir, "train"))
    coef = training.logreg_fit(spark, small_dir).collect()
    rows = [{"family": "multinomial", "class_label": r["class_label"], "term": r["term"], "weight": r["weight"]} for r in coef]
    model = model_from_rows(rows)
    scored = model.score(train, probabilities=False).withColumnRenamed("quality", "label")
    expected = metrics.classification_metrics(scored).first()
    summary = training.training_summary(spark, small_dir).first()
    assert summary["rows"] == expected["rows"] == train.count()
    # Two fits of the same rows agree to solver precision, so their metrics agree closely.
    assert summary["accuracy"] == pytest.approx(expected["accuracy"], abs=0.01)
    assert summary["f1"] == pytest.approx(expected["f1"], abs=0.01)
    assert len(coef) == 12 * model.num_classes


def test_tuning_marks_one_best_setting(spark, small_dir):
    rows = training.tune_on_validation(spark, small_dir).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    best = max(r["f1"] for r in rows)
    assert chosen[0]["f1"] == best
    assert chosen[0]["set_id"] == min(r["set_id"] for r in rows if r["f1"] == best)


def test_measurement_outliers_flag_infinity(spark, small_dir, duck):
    got = reports.outlier_rows(spark, small_dir).where(F.col("z").isNull()).count()
    infinite = sum(duck.execute(f"SELECT count(*) FROM train_samples WHERE isinf({c})").fetchall()[0][0] for c in MEASUREMENTS)
    assert got == infinite
