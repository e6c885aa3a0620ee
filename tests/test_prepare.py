import pytest
from pyspark.errors import AnalysisException

from cuvee.operators import prepare
from cuvee.schema import FEATURE_ORDER, MEASUREMENTS

INF = float("inf")
NAN = float("nan")


def samples(spark):
    cols = ["sample_id", *MEASUREMENTS, "quality"]
    base = [float(i + 1) for i in range(len(MEASUREMENTS))]
    rows = [
        (1, *base, 5.0),
        (2, *base, None),
        (3, *([NAN] + base[1:]), 6.0),
        (4, *([INF] + base[1:]), 6.0),
        (5, *base, 5.5),
        (5, *base, 5.5),
        (6, *([None] + base[1:]), 7.0),
        (7, *([0.0] * len(MEASUREMENTS)), 42.0),
    ]
    schema = "sample_id bigint, " + ", ".join(f"{c} double" for c in MEASUREMENTS) + ", quality double"
    return spark.createDataFrame(rows, schema).select(*cols)


def test_rename_ignores_absent_names(spark):
    df = prepare.rename_columns(samples(spark), {"quality": "label", "not there": "x"})
    assert "label" in df.columns and "quality" not in df.columns


def test_select_keeps_order_and_fails_on_absent_name(spark):
    df = prepare.rename_columns(samples(spark), {"quality": "label"})
    out = prepare.select_columns(df, "label", FEATURE_ORDER, keep=("sample_id",))
    assert out.columns == ["sample_id", "label", *FEATURE_ORDER]
    with pytest.raises(AnalysisException):
        prepare.select_columns(df, "label", [*FEATURE_ORDER, "colour"]).columns


def test_drop_incomplete_keeps_infinity_and_odd_labels(spark):
    df = prepare.rename_columns(samples(spark), {"quality": "label"})
    kept = sorted(r["sample_id"] for r in prepare.drop_incomplete(df, ["label", *MEASUREMENTS]).collect())
    assert kept == [1, 4, 5, 5, 7]


def test_assemble_in_feature_order(spark):
    out = {r["sample_id"]: r for r in prepare.prepare(samples(spark), keep=("sample_id",)).collect()}
    expected = [float(MEASUREMENTS.index(c) + 1) for c in FEATURE_ORDER]
    assert out[1]["features"] == expected
    assert out[7]["features"] == [0.0] * 11
    assert out[4]["features"][FEATURE_ORDER.index("fixed_acidity")] == INF


def test_training_rows_need_whole_label_and_finite_features(spark):
    kept = sorted(r["sample_id"] for r in prepare.training_rows(samples(spark)).collect())
    assert kept == [1]
