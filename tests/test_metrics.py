from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuvee.operators import metrics


def frame(spark, pairs):
    return spark.createDataFrame([(float(a) if a is not None else None, float(b)) for a, b in pairs], "label double, prediction double")


def brute(pairs):
    pairs = [(a, b) for a, b in pairs if a is not None and a == a]
    n_all = len(pairs)
    if not n_all:
        return 0, None, None
    n = Counter(a for a, _ in pairs)
    m = Counter(b for _, b in pairs)
    tp = Counter(a for a, b in pairs if a == b)
    acc = sum(tp.values()) / n_all
    f1 = sum((n[c] / n_all) * 2 * tp[c] / (n[c] + m[c]) for c in n)
    return n_all, acc, f1


# Ten hand-countable rows: accuracy 0.5, weighted F1 0.4*(6/10) + 0.4*(4/7) + 0.2*0.
HAND = [(5, 5)] * 3 + [(5, 6)] + [(6, 6)] * 2 + [(6, 5), (6, 7)] + [(4, 5)] * 2


def test_hand_counted_values(spark):
    row = metrics.classification_metrics(frame(spark, HAND)).first()
    assert row["rows"] == 10
    assert row["accuracy"] == pytest.approx(0.5)
    assert row["f1"] == pytest.approx(0.468571, abs=1e-6)


def test_fractional_label_is_a_miss(spark):
    row = metrics.classification_metrics(frame(spark, HAND + [(4.5, 5)])).first()
    assert row["accuracy"] == pytest.approx(0.454545, abs=1e-6)
    assert row["f1"] == pytest.approx(0.406139, abs=1e-6)


def test_unlabelled_rows_are_skipped(spark):
    pairs = HAND + [(None, 5), (float("nan"), 6)]
    row = metrics.classification_metrics(frame(spark, pairs)).first()
    assert row["rows"] == 10


def test_no_rows_gives_null_metrics(spark):
    df = frame(spark, [(5, 5)]).withColumn("model_id", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1))
    row = metrics.single_group_metrics(df, "model_id", 2).first()
    assert row["rows"] == 0 and row["accuracy"] is None and row["f1"] is None


def test_per_class_counts(spark):
    rows = {r["class_value"]: r for r in metrics.per_class_metrics(frame(spark, HAND)).collect()}
    assert rows[5.0]["support"] == 4 and rows[5.0]["predicted"] == 6 and rows[5.0]["tp"] == 3
    assert rows[7.0]["support"] == 0 and rows[7.0]["recall"] is None and rows[7.0]["f1"] == 0.0
    assert rows[4.0]["predicted"] == 0 and rows[4.0]["precision"] is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([3.0, 4.0, 5.0, 6.0, 5.5, None]), st.sampled_from([3.0, 5.0, 6.0, 8.0])), min_size=1, max_size=30))
def test_matches_brute_force(spark, pairs):
    n, acc, f1 = brute(pairs)
    row = metrics.classification_metrics(frame(spark, pairs)).collect()
    if n == 0:
        assert row[0]["rows"] == 0 and row[0]["accuracy"] is None and row[0]["f1"] is None
        return
    assert row[0]["rows"] == n
    assert row[0]["accuracy"] == pytest.approx(acc)
    assert row[0]["f1"] == pytest.approx(f1)


def test_equals_mllib_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    pairs = HAND + [(4.5, 5), (8, 8), (3, 8), (8, 6)]
    df = frame(spark, pairs)
    ours = metrics.classification_metrics(df).first()
    for name, value in (("f1", ours["f1"]), ("accuracy", ours["accuracy"])):
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=name)
        assert ev.evaluate(df) == pytest.approx(value)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([3.0, 5.0, 6.0, 5.5, None]), st.sampled_from([3.0, 5.0, 8.0])), min_size=1, max_size=25))
def test_confusion_and_per_class_match_brute_force(spark, pairs):
    df = frame(spark, pairs)
    labelled = [(a, b) for a, b in pairs if a is not None]
    got = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion_counts(df).collect()}
    assert got == dict(Counter(labelled))
    per = {r["class_value"]: r for r in metrics.per_class_metrics(df).collect()}
    classes = {a for a, _ in labelled} | {b for _, b in labelled}
    assert set(per) == classes
    for c in classes:
        support = sum(1 for a, _ in labelled if a == c)
        predicted = sum(1 for _, b in labelled if b == c)
        tp = sum(1 for a, b in labelled if a == b == c)
        r = per[c]
        assert (r["support"], r["predicted"], r["tp"]) == (support, predicted, tp)
        assert r["f1"] == pytest.approx(2 * tp / (support + predicted))
