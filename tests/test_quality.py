"""Rule order of the label and sample checks, on made-up rows with odd values."""

import datetime

from cuvee.operators import quality
from cuvee.schema import MEASUREMENTS

INF = float("inf")
NAN = float("nan")
SCHEMA = "sample_id bigint, received_at timestamp, color string, " + ", ".join(f"{c} double" for c in MEASUREMENTS) + ", quality double"
T = datetime.datetime(2025, 1, 1)


def rows(spark, cases):
    good = [1.0] * len(MEASUREMENTS)
    out = []
    for i, (color, first, quality_value) in enumerate(cases):
        out.append((i, T, color, first, *good[1:], quality_value))
    return spark.createDataFrame(out, SCHEMA)


def test_label_status_first_rule_wins(spark):
    df = rows(spark, [("red", 1.0, q) for q in (None, NAN, 0.0, 11.0, INF, -INF, 5.5, 42.5, 5.0, 1.0, 10.0)])
    got = [r["label_status"] for r in quality.tag_labels(df).orderBy("sample_id").collect()]
    assert got == ["missing", "missing", "out_of_range", "out_of_range", "out_of_range", "out_of_range",
                   "fractional", "out_of_range", "ok", "ok", "ok"]


def test_sample_rules_in_order(spark):
    cases = [
        (" Red ", 1.0, 5.0),      # clean, color normalised
        ("white", None, None),    # missing measurement before missing label
        ("white", NAN, 5.0),      # NaN counts as missing
        ("white", INF, 5.5),      # infinite measurement before fractional label
        ("white", 1.0, NAN),      # missing label
        ("white", 1.0, 5.5),      # fractional label before out of range
        ("white", 1.0, 11.0),     # out of range
        ("rose", 1.0, 5.0),       # bad color
        (None, 1.0, 5.0),         # null color is bad
    ]
    got = [(r["color_norm"], r["reason"]) for r in quality.sample_rule_violation(rows(spark, cases)).orderBy("sample_id").collect()]
    assert got == [
        ("red", None),
        ("white", "missing_measurement"),
        ("white", "missing_measurement"),
        ("white", "infinite_measurement"),
        ("white", "missing_label"),
        ("white", "fractional_label"),
        ("white", "label_out_of_range"),
        ("rose", "bad_color"),
        (None, "bad_color"),
    ]
