import datetime

from cuvee.plans import lots

T = datetime.datetime
SCHEMA = "producer_id long, lot_code string, measured_at timestamp"


def test_batches_merge_without_counting_twice(spark, tmp_dir):
    first = [(1, "L1", T(2025, 1, 5)), (1, " l1", T(2025, 2, 5)), (1, "L2", T(2025, 1, 6)), (None, "L3", T(2025, 1, 6)), (1, None, T(2025, 1, 6))]
    late = [(1, "L1 ", T(2025, 1, 31, 23, 59)), (1, "L9", T(2024, 12, 31)), (2, "L1", T(2025, 1, 1)), (2, "L1", None)]
    path = f"{tmp_dir}/lots"
    for rows in (first, late, first):
        lots.add_batch(path, spark.createDataFrame(rows, SCHEMA))
    want = {(1, "2025-01", 2), (1, "2025-02", 1), (1, "2025", 2), (1, "2024-12", 1), (1, "2024", 1), (2, "2025-01", 1), (2, "2025", 1)}
    assert {tuple(r) for r in lots.lots_by_period(spark, path).collect()} == want
    lots.compact(spark, path, f"{tmp_dir}/compact")
    assert {tuple(r) for r in lots.lots_by_period(spark, f"{tmp_dir}/compact").collect()} == want
    assert spark.read.parquet(f"{tmp_dir}/compact").count() == 4
