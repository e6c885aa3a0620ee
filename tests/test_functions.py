import datetime

from cuvee.functions.columns import utc_date, utc_hour_start, utc_month

UTC = datetime.timezone.utc


def test_utc_helpers_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        instant = datetime.datetime(2025, 1, 31, 23, 30, 5, 123456, tzinfo=UTC)
        df = spark.createDataFrame([(instant,)], "ts timestamp")
        row = df.select(
            utc_date("ts").alias("d"), utc_month("ts").alias("m"), utc_hour_start("ts").alias("h")
        ).first()
        assert row["d"] == datetime.date(2025, 1, 31)
        assert row["m"] == "2025-01"
        assert row["h"].astimezone(UTC) == datetime.datetime(2025, 1, 31, 23, 0, tzinfo=UTC)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_population_stability_edges(spark):
    import math

    from cuvee.operators.profiling import population_stability

    # Made-up columns: a is spread out, b is constant in training, c has no finite test value.
    train = spark.createDataFrame([(float(i), 1.0, float(i)) for i in range(20)], "a double, b double, c double")
    test = spark.createDataFrame([(float(i % 5), 2.0, float("nan")) for i in range(10)], "a double, b double, c double")
    got = {r["column_name"]: r for r in population_stability(train, test, ["a", "b", "c"]).collect()}
    assert got["b"]["psi"] is None and got["c"]["psi"] is None
    assert got["c"]["test_n"] == 0 and got["a"]["train_n"] == 20
    # Training 0..19 puts two values in each bin of width 1.9; test values
    # 0..4 (twice) land four, four and two in the first three bins.
    p = [2 / 20] * 10
    q = [4 / 10, 4 / 10, 2 / 10] + [0.0001] * 7
    expected = sum((qi - pi) * math.log(qi / pi) for pi, qi in zip(p, q))
    assert abs(got["a"]["psi"] - expected) < 1e-9


def test_outliers_on_a_constant_column(spark):
    from cuvee.operators.profiling import outlier_values

    # Made-up rows: a constant column with one infinite value, and a column with one far value.
    rows = [(i, 1.0, float(i % 2)) for i in range(50)] + [(50, float("inf"), 100.0)]
    df = spark.createDataFrame(rows, "sample_id bigint, a double, b double")
    got = sorted((r["sample_id"], r["column_name"], r["z"] is None) for r in outlier_values(df, ["a", "b"], keep=("sample_id",)).collect())
    assert got == [(50, "a", True), (50, "b", False)]


def test_correlation_without_a_complete_row(spark):
    from cuvee.operators.profiling import correlation_matrix

    rows = correlation_matrix(spark.createDataFrame([(1.0, None)], "a double, b double"), ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [("a", "a", None), ("a", "b", None), ("b", "a", None), ("b", "b", None)]
