import datetime
import os

from cuvee.operators.samples import latest_per_key, version_history
from cuvee.plans import curation

SCHEMA = "sample_id bigint, received_at timestamp, alcohol double, notes string"
T = datetime.datetime


def rows():
    return [
        (1, T(2025, 1, 1), 9.0, None),
        (1, T(2025, 1, 5), 9.4, "corrected"),
        (2, T(2025, 1, 2), 10.0, None),
        (2, T(2025, 1, 2), 10.0, None),
        (3, T(2025, 1, 3), 11.0, "a"),
        (3, T(2025, 1, 3), 11.5, "b"),
    ]


def test_latest_version_per_sample(spark):
    out = {r["sample_id"]: r for r in latest_per_key(spark.createDataFrame(rows(), SCHEMA)).collect()}
    assert out[1]["alcohol"] == 9.4 and out[1]["notes"] == "corrected"
    assert out[2]["alcohol"] == 10.0
    assert out[3]["received_at"] == T(2025, 1, 3)


def test_merge_is_idempotent_and_order_free(spark, tmp_dir):
    data = rows()
    batches = [spark.createDataFrame(data[:2], SCHEMA), spark.createDataFrame(data[2:4], SCHEMA), spark.createDataFrame(data[4:], SCHEMA)]
    results = []
    for name, order in (("forward", [0, 1, 2]), ("backward", [2, 1, 0, 1, 2])):
        table = os.path.join(tmp_dir, name)
        for i in order:
            merged = curation.merge_batch(spark, table, batches[i])
        results.append(sorted(tuple(r) for r in merged.collect()))
        assert curation.versions(spark, table) == list(range(1, len(order) + 1))
    assert results[0] == results[1]
    assert len(results[0]) == 3


def test_interrupted_merge_is_ignored(spark, tmp_dir):
    table = os.path.join(tmp_dir, "interrupted")
    first = curation.merge_batch(spark, table, spark.createDataFrame(rows()[:2], SCHEMA))
    # Made-up remains of a merge that stopped before its commit.
    spark.createDataFrame(rows()[4:], SCHEMA).write.parquet(f"{table}/data/unfinished")
    assert curation.versions(spark, table) == [1]
    assert curation.current_version(spark, table).collect() == first.collect()
    again = curation.merge_batch(spark, table, spark.createDataFrame(rows()[2:4], SCHEMA))
    assert curation.versions(spark, table) == [1, 2] and again.count() == 2


def test_small_batch_rewrites_only_its_buckets(spark, tmp_dir):
    first = spark.range(300).selectExpr("id AS sample_id", "timestamp'2025-01-01' AS received_at", "1.0D AS alcohol", "string(null) AS notes")
    curation.merge_batch(spark, tmp_dir, first, buckets=16)
    before = set(curation.current_version(spark, tmp_dir).inputFiles())
    late = spark.createDataFrame([(5, T(2025, 2, 1), 2.0, "new"), (5, T(2024, 2, 1), 3.0, "old")], SCHEMA)
    merged = curation.merge_batch(spark, tmp_dir, late)
    after = set(merged.inputFiles())
    assert len(before - after) == len(after - before) == 1
    assert merged.count() == 300 and merged.where("sample_id = 5").first()["notes"] == "new"
    # The earlier version can still be read, and what only it uses is listed.
    assert curation.current_version(spark, tmp_dir, 1).where("notes = 'new'").count() == 0
    assert [f.split("/data/")[1] in next(iter(before - after)) for f in curation.expired_folders(spark, tmp_dir)] == [True]
    assert curation.expired_folders(spark, tmp_dir, keep=2) == []
    # An empty batch changes nothing.
    assert set(curation.merge_batch(spark, tmp_dir, late.limit(0)).inputFiles()) == after


def test_history_keeps_every_version(spark, tmp_dir):
    data = [*rows(), (1, T(2025, 1, 3), float("nan"), None), (1, T(2025, 1, 3), float("nan"), None), (None, T(2025, 1, 1), 1.0, None)]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    want = set()
    for r in data:
        later = [s[1] for s in data if s[0] == r[0] and s[1] > r[1]]
        want.add(key((*r, min(later, default=None))))
    for name, order in (("forward", (0, 1, 2)), ("backward", (2, 1, 1, 0))):
        for i in order:
            history = curation.add_to_history(spark, os.path.join(tmp_dir, name), spark.createDataFrame(data[3 * i : 3 * i + 3], SCHEMA), buckets=4)
        got = [key(r) for r in history.collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_history_shuffles_its_rows_once(spark):
    rows = spark.range(10).selectExpr("id as sample_id", "timestamp_seconds(id) as received_at", "id % 2 as part", "id * 0.5D as alcohol")
    plan = version_history(rows, part="part").repartition("part")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_history_of_equal_and_missing_times(spark):
    rows = [(1, None, 0), (1, 10, 1), (1, 10, 2), (1, 10, 2), (1, 30, 3), (2, 20, 4)]
    rows = spark.createDataFrame(rows, "sample_id long, s long, n long").selectExpr("sample_id", "timestamp_seconds(s) as received_at", "n")
    got = version_history(rows).selectExpr("n", "unix_seconds(replaced_at)").collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [(0, 10), (1, 30), (2, 30), (3, None), (4, None)]
