"""Scoring with many saved models, audits of the log, and jobs over delimited files.
All samples, logs and files here are made up for the tests."""

import datetime
import os

from cuvee.operators.linear_model import WEIGHTS_SCHEMA
from cuvee.plans import scoring_log
from cuvee.schema import FEATURE_ORDER

DAY = datetime.datetime(2024, 5, 1)
SAMPLES = "sample_id long, received_at timestamp, quality double, " + ", ".join(f"{c} double" for c in FEATURE_ORDER)
# Class 1 wins above alcohol 10, class 0 below, and both score the same at 10.
WEIGHTS = [
    (1, "multinomial", 0, "intercept", 10.0),
    (1, "multinomial", 1, "intercept", 0.0),
    (1, "multinomial", 1, "alcohol", 1.0),
    (2, "linear", None, "intercept", 0.5),
    (2, "linear", None, "alcohol", 0.25),
]


def sample(number, alcohol, day=0, pH=3.0):
    values = {"alcohol": alcohol, "pH": pH}
    return (number, DAY + datetime.timedelta(days=day), 5.0, *(values.get(c, 1.0) for c in FEATURE_ORDER))


def test_missing_scores_are_appended_once(spark, tmp_dir):
    samples = spark.createDataFrame(
        [sample(1, 9.0), sample(1, 12.0, day=1), sample(2, 10.0), sample(2, 10.0), sample(3, 8.0, pH=None)], SAMPLES
    )
    weights = spark.createDataFrame(WEIGHTS + WEIGHTS[:1], WEIGHTS_SCHEMA)
    log = spark.createDataFrame(
        [(1, 2, 0.0, DAY, 0.7)], "model_id long, sample_id long, prediction double, scored_at timestamp, probability double"
    )
    log.write.parquet(tmp_dir + "/log")
    new = scoring_log.append_missing_scores(spark, tmp_dir + "/log", samples, weights)
    assert sorted((r["model_id"], r["sample_id"], r["prediction"]) for r in new.collect()) == [(1, 1, 1.0), (2, 1, 3.5), (2, 2, 3.0)]
    assert spark.read.parquet(tmp_dir + "/log").count() == 4
    assert scoring_log.append_missing_scores(spark, tmp_dir + "/log", samples, weights).count() == 0
    assert spark.read.parquet(tmp_dir + "/log").count() == 4


def test_audit_reports_rows_that_disagree(spark, tmp_dir):
    spark.createDataFrame([sample(1, 9.0), sample(1, 9.0), sample(1, 12.0, day=1), sample(4, None)], SAMPLES).write.parquet(
        tmp_dir + "/test_samples.parquet"
    )
    spark.createDataFrame([sample(2, 10.0), sample(2, 11.0)], SAMPLES).write.parquet(tmp_dir + "/validation_samples.parquet")
    spark.createDataFrame(WEIGHTS, WEIGHTS_SCHEMA).write.parquet(tmp_dir + "/model_weights.parquet")
    later = DAY + datetime.timedelta(days=1)
    log = [
        (1, DAY, 1, DAY, 0.0),  # right
        (1, later, 1, DAY, 0.0), (1, later, 1, DAY, 0.0),  # wrong, logged twice
        (2, DAY, 2, DAY, 3.25),  # right for one of two versions with the same time
        (2, later, 1, DAY, 1.0),  # no such version
        (4, DAY, 1, DAY, 1.0),  # a measurement in use is null
        (1, DAY, 9, DAY, 1.0),  # no such model
    ]
    spark.createDataFrame(
        log, "sample_id long, sample_received_at timestamp, model_id long, scored_at timestamp, prediction double"
    ).write.parquet(tmp_dir + "/prediction_log.parquet")
    got = [(r["sample_id"], r["model_id"], r["recomputed"]) for r in scoring_log.prediction_audit(spark, tmp_dir).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, 1.0), (1, 1, 1.0), (2, 1, None), (4, 1, None), (1, 9, None)], key=str)


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write(text)
