"""Data-quality and profiling reports over the three sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import profiling, quality, samples
from cuvee.schema import MEASUREMENTS, QUALITY, SPLIT_TABLES
from cuvee.sources.tables import read_split, read_table


def _splits(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {s: read_split(spark, base_dir, s) for s in SPLIT_TABLES}


def validate_labels(spark: SparkSession, base_dir: str, low: float = 1, high: float = 10) -> DataFrame:
    """Tag each test label as missing, out_of_range, fractional or ok."""
    return quality.tag_labels(read_split(spark, base_dir, "test"), QUALITY, low, high)


VALIDATE_LABELS_SQL = """
SELECT sample_id, received_at, quality AS label,
       CASE WHEN quality IS NULL OR isnan(quality) THEN 'missing'
            WHEN quality < 1 OR quality > 10 THEN 'out_of_range'
            WHEN floor(quality) <> quality THEN 'fractional'
            ELSE 'ok' END AS label_status
FROM test_samples
"""


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of each quality value per data set, and its share of the labelled rows."""
    return quality.label_distribution(_splits(spark, base_dir))


LABEL_DISTRIBUTION_SQL = """
WITH t AS (
  SELECT 'train' AS split, quality FROM train_samples
  UNION ALL SELECT 'validation', quality FROM validation_samples
  UNION ALL SELECT 'test', quality FROM test_samples),
c AS (SELECT split, quality AS label, count(*) AS n FROM t
      WHERE quality IS NOT NULL AND NOT isnan(quality) GROUP BY split, quality)
SELECT split, label, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""


def missing_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, NaN and infinite counts per column and data set, and rows the filter drops."""
    return quality.missing_value_report(_splits(spark, base_dir))


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows and re-used sample ids per sample table."""
    return quality.duplicate_rows_report(_splits(spark, base_dir))


def dedup_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table without exact repeats; corrected versions kept."""
    return quality.dedup_rows(read_split(spark, base_dir, "train"))


DEDUP_SAMPLES_SQL = "SELECT DISTINCT * FROM train_samples"


def train_test_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test samples whose eleven measurements equal those of a training sample."""
    return quality.measurement_overlap(read_split(spark, base_dir, "test"), read_split(spark, base_dir, "train"))


_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASUREMENTS)
_ALL_EQUAL = " AND ".join(f"a.{c} = b.{c}" for c in MEASUREMENTS)
TRAIN_TEST_OVERLAP_SQL = f"""
SELECT a.sample_id AS test_sample_id, b.sample_id AS train_sample_id, count(*) AS rows
FROM (SELECT * FROM test_samples WHERE {_ALL_PRESENT}) a
JOIN (SELECT * FROM train_samples WHERE {_ALL_PRESENT}) b ON {_ALL_EQUAL}
GROUP BY 1, 2
"""


def majority_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of predicting each split's most frequent label."""
    return quality.majority_baseline(_splits(spark, base_dir))


def late_arrivals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC measurement day: samples, those received over a day late, and the largest lag."""
    tagged = quality.tag_splits(_splits(spark, base_dir), ["measured_at", "received_at"])
    return quality.late_arrivals(tagged)


def validate_and_load_samples(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check training samples against the lab's rules; load good rows, quarantine the rest.

    Writes one table partitioned by ``outcome`` (``clean`` / ``quarantine``)
    in a single pass and returns every row with its ``reason``.
    """
    from cuvee.sources.tables import new_work_dir

    path = out_dir or new_work_dir(spark, "validated-samples")
    checked = quality.sample_rule_violation(read_split(spark, base_dir, "train"))
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).select("sample_id", "received_at", "color_norm", "reason")


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of each measurement per data set."""
    return profiling.feature_summary(_splits(spark, base_dir))


def feature_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of each training measurement."""
    return profiling.feature_quantiles(read_split(spark, base_dir, "train"))


def feature_drift_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population stability index of each measurement, training against test."""
    return profiling.population_stability(read_split(spark, base_dir, "train"), read_split(spark, base_dir, "test"))


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measurements and quality on complete training rows."""
    return profiling.correlation_matrix(read_split(spark, base_dir, "train"), [*MEASUREMENTS, QUALITY])


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training values more than four standard deviations from their column mean."""
    return profiling.outlier_values(read_split(spark, base_dir, "train"))


def producer_quality_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten producers with the highest mean quality among those with 30+ labelled samples."""
    return samples.producer_quality_top(read_split(spark, base_dir, "train"), read_table(spark, base_dir, "producers"))


def approx_distinct_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct lots per producer across all samples."""
    tagged = quality.tag_splits(_splits(spark, base_dir), ["producer_id", "lot_code"])
    return samples.approx_distinct_lots(tagged)


def enrich_samples_with_producers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training samples with producer name and country and normalised color."""
    return samples.enrich_with_producers(read_split(spark, base_dir, "train"), read_table(spark, base_dir, "producers"))


ENRICH_SAMPLES_WITH_PRODUCERS_SQL = """
SELECT s.sample_id, s.received_at, s.producer_id, trim(p.producer_name) AS producer_name,
       lower(trim(p.country)) AS country, lower(trim(s.color)) AS color_norm, s.quality
FROM train_samples s LEFT JOIN producers p ON s.producer_id = p.producer_id
"""


def merge_sample_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per training sample: the latest received version."""
    return samples.latest_per_key(read_split(spark, base_dir, "train"))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """First rows of the raw training table by sample_id, received_at, quality (nulls first)."""
    train = read_split(spark, base_dir, "train")
    return (
        train.orderBy(
            F.col("sample_id").asc_nulls_first(),
            F.col("received_at").asc_nulls_first(),
            F.col(QUALITY).asc_nulls_first(),
        )
        .limit(n)
        .select("sample_id", "received_at", F.col(QUALITY).alias("label"), *MEASUREMENTS)
    )


_SPLITS_UNION = """
  SELECT 'train' AS split, * FROM train_samples
  UNION ALL SELECT 'validation', * FROM validation_samples
  UNION ALL SELECT 'test', * FROM test_samples"""

_COLUMNS12 = (*MEASUREMENTS, QUALITY)

MISSING_VALUE_REPORT_SQL = "WITH t AS (" + _SPLITS_UNION + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT split, '{c}' AS column_name, count(*) AS rows,
       count(*) - count({c}) AS nulls,
       sum(CASE WHEN isnan({c}) THEN 1 ELSE 0 END) AS nans,
       sum(CASE WHEN isinf({c}) THEN 1 ELSE 0 END) AS infinities,
       count(*) - count({c}) + sum(CASE WHEN isnan({c}) THEN 1 ELSE 0 END) AS dropped
FROM t GROUP BY split"""
    for c in _COLUMNS12
)

DUPLICATE_ROWS_REPORT_SQL = """
WITH t AS (""" + _SPLITS_UNION + """),
d AS (SELECT DISTINCT * FROM t),
v AS (SELECT split, sample_id, count(*) AS versions FROM d GROUP BY 1, 2)
SELECT r.split, r.rows, x.distinct_rows, x.ids, x.reused_ids
FROM (SELECT split, count(*) AS rows FROM t GROUP BY split) r
JOIN (SELECT split, sum(versions) AS distinct_rows, count(*) AS ids,
             sum(CASE WHEN versions >= 2 THEN 1 ELSE 0 END) AS reused_ids FROM v GROUP BY split) x
  ON r.split = x.split
"""

MAJORITY_BASELINE_SQL = """
WITH t AS (""" + _SPLITS_UNION + """),
c AS (SELECT split, quality AS label, count(*) AS n FROM t
      WHERE quality IS NOT NULL AND NOT isnan(quality) GROUP BY 1, 2),
r AS (SELECT split, label, n, sum(n) OVER (PARTITION BY split) AS rows,
             row_number() OVER (PARTITION BY split ORDER BY n DESC, label ASC) AS k FROM c)
SELECT split, label AS majority_label, rows, n / rows AS accuracy, (n / rows) * 2.0 * n / (n + rows) AS f1
FROM r WHERE k = 1
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH t AS (""" + _SPLITS_UNION + """)
SELECT CAST(measured_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(measured_at) > 86400000000 THEN 1 ELSE 0 END) AS late,
       max(epoch_us(received_at) - epoch_us(measured_at)) / 3600000000.0 AS max_lag_hours
FROM t WHERE measured_at IS NOT NULL GROUP BY 1
"""

FEATURE_SUMMARY_SQL = "WITH t AS (" + _SPLITS_UNION + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT split, '{c}' AS column_name, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT split, CASE WHEN isfinite({c}) THEN {c} END AS v FROM t) GROUP BY split"""
    for c in MEASUREMENTS
)

OUTLIER_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT sample_id, received_at, '{c}' AS column_name, {c} AS value,
       CASE WHEN isfinite({c}) THEN ({c} - s.mu) / s.sd END AS z
FROM train_samples, (SELECT avg({c}) AS mu, stddev_samp({c}) AS sd FROM train_samples WHERE isfinite({c})) s
WHERE isinf({c}) OR (isfinite({c}) AND abs({c} - s.mu) > 4 * s.sd)"""
    for c in MEASUREMENTS
)

PRODUCER_QUALITY_TOPK_SQL = """
WITH s AS (SELECT producer_id, count(*) AS n, avg(quality) AS mean_quality FROM train_samples
           WHERE producer_id IS NOT NULL AND isfinite(quality) AND quality BETWEEN 1 AND 10
             AND floor(quality) = quality GROUP BY 1 HAVING count(*) >= 30),
r AS (SELECT *, row_number() OVER (ORDER BY mean_quality DESC, n DESC, producer_id ASC) AS k FROM s)
SELECT CAST(k AS INTEGER) AS rank, r.producer_id, trim(p.producer_name) AS producer_name, n, mean_quality
FROM r LEFT JOIN producers p ON r.producer_id = p.producer_id WHERE k <= 10
"""

PREVIEW_ROWS_SQL = f"""
SELECT sample_id, received_at, quality AS label, {", ".join(MEASUREMENTS)}
FROM train_samples ORDER BY sample_id NULLS FIRST, received_at NULLS FIRST, quality NULLS FIRST LIMIT 5
"""

VALIDATE_AND_LOAD_SAMPLES_SQL = (
    """
SELECT sample_id, received_at, lower(trim(color)) AS color_norm,
  CASE WHEN """
    + " OR ".join(f"{c} IS NULL OR isnan({c})" for c in MEASUREMENTS)
    + """ THEN 'missing_measurement'
       WHEN """
    + " OR ".join(f"isinf({c})" for c in MEASUREMENTS)
    + """ THEN 'infinite_measurement'
       WHEN quality IS NULL OR isnan(quality) THEN 'missing_label'
       WHEN floor(quality) <> quality THEN 'fractional_label'
       WHEN quality < 1 OR quality > 10 THEN 'label_out_of_range'
       WHEN lower(trim(color)) IS NULL OR lower(trim(color)) NOT IN ('red', 'white') THEN 'bad_color'
  END AS reason
FROM train_samples
"""
)

FEATURE_CORRELATION_SQL = (
    "WITH t AS (SELECT * FROM train_samples WHERE "
    + " AND ".join(f"isfinite({c})" for c in _COLUMNS12)
    + ")\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL
            WHEN '{a}' = '{b}' THEN 1.0 ELSE corr({a}, {b}) END AS r FROM t"""
        for a in _COLUMNS12
        for b in _COLUMNS12
    )
)


def _long_sql(table: str) -> str:
    cols = ", ".join(MEASUREMENTS)
    return (
        f"SELECT column_name, value FROM (UNPIVOT (SELECT {cols} FROM {table}) "
        f"ON {cols} INTO NAME column_name VALUE value) WHERE isfinite(value)"
    )


FEATURE_DRIFT_PSI_SQL = f"""
WITH tr AS ({_long_sql("train_samples")}),
te AS ({_long_sql("test_samples")}),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in MEASUREMENTS)}) v(column_name)),
st AS (SELECT column_name, min(value) AS lo, max(value) AS hi, count(*) AS n FROM tr GROUP BY 1),
tn AS (SELECT column_name, count(*) AS n FROM te GROUP BY 1),
b AS (SELECT 'e' AS side, t.column_name,
             CAST(least(greatest(floor((t.value - st.lo) / ((st.hi - st.lo) / 10)), 0), 9) AS INTEGER) AS bin
      FROM tr t JOIN st ON t.column_name = st.column_name WHERE st.hi > st.lo
      UNION ALL
      SELECT 'a', t.column_name,
             CAST(least(greatest(floor((t.value - st.lo) / ((st.hi - st.lo) / 10)), 0), 9) AS INTEGER)
      FROM te t JOIN st ON t.column_name = st.column_name WHERE st.hi > st.lo),
c AS (SELECT column_name, side, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT st.column_name, r.bin FROM st CROSS JOIN (SELECT range AS bin FROM range(10)) r),
s AS (SELECT g.column_name,
             sum((greatest(coalesce(ca.n, 0) / tn.n, 0.0001) - greatest(coalesce(ce.n, 0) / st.n, 0.0001))
                 * ln(greatest(coalesce(ca.n, 0) / tn.n, 0.0001) / greatest(coalesce(ce.n, 0) / st.n, 0.0001))) AS psi
      FROM g JOIN st ON g.column_name = st.column_name JOIN tn ON g.column_name = tn.column_name
      LEFT JOIN c ce ON ce.column_name = g.column_name AND ce.side = 'e' AND ce.bin = g.bin
      LEFT JOIN c ca ON ca.column_name = g.column_name AND ca.side = 'a' AND ca.bin = g.bin
      WHERE st.hi > st.lo GROUP BY g.column_name)
SELECT names.column_name, coalesce(st.n, 0) AS train_n, coalesce(tn.n, 0) AS test_n, s.psi
FROM names LEFT JOIN st ON names.column_name = st.column_name
LEFT JOIN tn ON names.column_name = tn.column_name LEFT JOIN s ON names.column_name = s.column_name
"""
