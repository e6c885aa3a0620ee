"""Reports over the scoring log: metrics per model, producer, month, color and country.

All of them reduce the log to confusion counts first (see
``cuvee.operators.metrics``), so a hot model or producer is combined
map-side and the later steps work on a few rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.functions.columns import all_finite, is_present, norm_text, utc_month
from cuvee.operators import metrics
from cuvee.operators.samples import latest_per_key
from cuvee.operators.saved_models import for_every_model, measurement_array, model_prediction, model_table
from cuvee.schema import FEATURE_ORDER, QUALITY
from cuvee.sources.tables import new_work_dir, read_split, read_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scored_samples")


# Shared pieces of the SQL statements of results: counted rows, and weighted F1 from per-class counts.
_COUNTED = "SELECT * FROM scored_samples WHERE label IS NOT NULL AND NOT isnan(label)"


def _metrics_sql(keys: str, source: str) -> str:
    """SQL computing rows, accuracy and weighted F1 per ``keys`` of ``source``."""
    k = f"{keys}, " if keys else ""
    by = f"GROUP BY {keys}" if keys else ""
    on = " AND ".join(f"a.{x.strip()} IS NOT DISTINCT FROM p.{x.strip()}" for x in keys.split(",")) + " AND " if keys else ""
    ka = ", ".join(f"a.{x.strip()}" for x in keys.split(",")) + ", " if keys else ""
    return f"""
WITH src AS ({source}),
a AS (SELECT {k}label AS c, count(*) AS n, sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS tp
      FROM src GROUP BY {k}label),
p AS (SELECT {k}prediction AS c, count(*) AS m FROM src GROUP BY {k}prediction),
j AS (SELECT {ka}a.n, a.tp, coalesce(p.m, 0) AS m FROM a LEFT JOIN p ON {on}a.c = p.c)
SELECT {k}sum(n) AS rows, sum(tp) / sum(n) AS accuracy, sum(n * 2.0 * tp / (n + m)) / sum(n) AS f1
FROM j {by}
"""


def eval_accuracy(spark: SparkSession, base_dir: str, model_id: int = 101) -> DataFrame:
    """Share of one model's labelled log rows whose prediction equals the label."""
    m = metrics.single_group_metrics(_log(spark, base_dir), "model_id", model_id)
    return m.select("model_id", "rows", "accuracy")


EVAL_ACCURACY_SQL = f"""
SELECT CAST(101 AS BIGINT) AS model_id, count(label) AS rows,
       CASE WHEN count(label) > 0 THEN avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) END AS accuracy
FROM ({_COUNTED} AND model_id = 101) t
"""


def eval_weighted_f1(spark: SparkSession, base_dir: str, model_id: int = 101) -> DataFrame:
    """Weighted F1 of one model over its labelled log rows."""
    m = metrics.single_group_metrics(_log(spark, base_dir), "model_id", model_id)
    return m.select("model_id", "rows", "f1")


EVAL_WEIGHTED_F1_SQL = (
    "SELECT CAST(101 AS BIGINT) AS model_id, rows, f1 FROM ("
    + _metrics_sql("model_id", _COUNTED + " AND model_id = 101")
    + ") t"
)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count per (model, label, prediction) over the labelled log."""
    return metrics.confusion_counts(_log(spark, base_dir), ("model_id",)).select(
        "model_id", "label", "prediction", F.col("n").cast("bigint")
    )


CONFUSION_MATRIX_SQL = f"SELECT model_id, label, prediction, count(*) AS n FROM ({_COUNTED}) t GROUP BY 1, 2, 3"


def confusion_matrix_wide(spark: SparkSession, base_dir: str, model_id: int = 101) -> DataFrame:
    """One model's confusion matrix with one column per predicted class 3 to 8."""
    log = _log(spark, base_dir).where((F.col("model_id") == model_id) & is_present("label"))
    p = F.col("prediction")
    classes = [3, 4, 5, 6, 7, 8]
    aggs = [F.sum(F.when(p == c, 1).otherwise(0)).cast("bigint").alias(f"p{c}") for c in classes]
    aggs.append(F.sum(F.when(~p.isin(*[float(c) for c in classes]) | p.isNull(), 1).otherwise(0)).cast("bigint").alias("p_other"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return log.groupBy("label").agg(*aggs)


CONFUSION_MATRIX_WIDE_SQL = f"""
SELECT label,
  {", ".join(f"sum(CASE WHEN prediction = {c} THEN 1 ELSE 0 END) AS p{c}" for c in range(3, 9))},
  sum(CASE WHEN prediction IN (3, 4, 5, 6, 7, 8) THEN 0 ELSE 1 END) AS p_other,
  count(*) AS total
FROM ({_COUNTED} AND model_id = 101) t GROUP BY label
"""


def per_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class for each model."""
    return metrics.per_class_metrics(_log(spark, base_dir), ("model_id",))


PER_CLASS_METRICS_SQL = f"""
WITH src AS ({_COUNTED}),
k AS (SELECT model_id, label AS class_value, 1 AS s, 0 AS p, CASE WHEN label = prediction THEN 1 ELSE 0 END AS t FROM src
      UNION ALL SELECT model_id, prediction, 0, 1, 0 FROM src),
g AS (SELECT model_id, class_value, sum(s) AS support, sum(p) AS predicted, sum(t) AS tp FROM k GROUP BY 1, 2)
SELECT model_id, class_value, support, predicted, tp,
       CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
       CASE WHEN support > 0 THEN tp / support END AS recall,
       2.0 * tp / (support + predicted) AS f1
FROM g
"""


def metrics_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, accuracy and weighted F1 of every model in the log (rows 0 when none is labelled)."""
    return metrics.metrics_for_every_group(_log(spark, base_dir), ("model_id",))


METRICS_BY_MODEL_SQL = f"""
SELECT d.model_id, coalesce(m.rows, 0) AS rows, m.accuracy, m.f1
FROM (SELECT DISTINCT model_id FROM scored_samples) d
LEFT JOIN ({_metrics_sql("model_id", _COUNTED)}) m ON d.model_id = m.model_id
"""


def current_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest received row per sample_id of the test and validation tables."""
    both = read_split(spark, base_dir, "test").unionByName(read_split(spark, base_dir, "validation"))
    return latest_per_key(both.select("sample_id", "received_at", "producer_id", "color"))


def metrics_by_producer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of each model per producer of the scored samples."""
    log = _log(spark, base_dir).where(is_present("label"))
    joined = log.join(current_samples(spark, base_dir).select("sample_id", "producer_id"), on="sample_id", how="inner")
    return metrics.classification_metrics(joined, ("model_id", "producer_id"))


def metrics_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly (UTC) accuracy and weighted F1 of each model."""
    log = _log(spark, base_dir).withColumn("month", utc_month("scored_at"))
    return metrics.classification_metrics(log, ("model_id", "month"))


METRICS_BY_MONTH_SQL = _metrics_sql(
    "model_id, month",
    f"SELECT *, strftime(scored_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM ({_COUNTED}) t",
)


def metrics_rollup_color_country(spark: SparkSession, base_dir: str, model_id: int = 101) -> DataFrame:
    """One model's metrics by color and producer country, with color subtotals and a grand total.

    One grouping-sets aggregation counts (label, prediction) cells at all three
    levels at once (expanded and combined map-side); a second small pass
    turns each group's cells into metrics.
    """
    log = _log(spark, base_dir).where((F.col("model_id") == model_id) & is_present("label"))
    cur = current_samples(spark, base_dir)
    producers = read_table(spark, base_dir, "producers").select("producer_id", norm_text("country").alias("country_norm"))
    with_sample = log.join(cur, on="sample_id", how="inner")
    joined = with_sample.join(producers, "producer_id", "left").select(
        norm_text("color").alias("color_norm"), "country_norm", "label", "prediction"
    )
    cells = joined.groupingSets(
        [["color_norm", "country_norm", "label", "prediction"], ["color_norm", "label", "prediction"], ["label", "prediction"]],
        "color_norm",
        "country_norm",
        "label",
        "prediction",
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    # grouping_id bits are color, country, label, prediction: 0, 4 (country rolled up), 12 (both).
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 4, 1).otherwise(2)
    m = metrics.metrics_from_confusion(cells.withColumn("level", level), ("level", "color_norm", "country_norm"))
    return m.select(F.col("level").cast("int"), "color_norm", "country_norm", "rows", "accuracy", "f1")


def scoring_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved model and split: distinct samples, how many the model scored, how many it missed.

    The log is reduced to distinct (model, sample) pairs, which meet the samples on
    their id and are counted per model and split.
    """
    ids = {split: read_split(spark, base_dir, split).select("sample_id").distinct() for split in ("test", "validation")}
    samples = ids["test"].select("sample_id", F.lit("test").alias("split")).unionByName(
        ids["validation"].select("sample_id", F.lit("validation").alias("split"))
    )
    sizes = samples.groupBy("split").agg(F.count(F.lit(1)).alias("samples"))
    pairs = _log(spark, base_dir).select("model_id", "sample_id").distinct()
    scored = pairs.join(samples, "sample_id").groupBy("model_id", "split").agg(F.count(F.lit(1)).alias("scored"))
    models = read_table(spark, base_dir, "model_weights").select("model_id").distinct()
    grid = models.select("model_id", F.explode(F.array(*map(F.lit, ids))).alias("split"))
    counted = grid.join(sizes, "split", "left").join(scored, ["model_id", "split"], "left").na.fill(0, ["samples", "scored"])
    return counted.select("model_id", "split", "samples", "scored", (F.col("samples") - F.col("scored")).alias("unscored"))


def model_drift_by_producer(spark: SparkSession, base_dir: str, model_id: int = 101) -> DataFrame:
    """Weighted F1 of one model per producer and month, beside the producer's previous month.

    The window that looks back sees one row per producer and month."""
    log = _log(spark, base_dir).where((F.col("model_id") == model_id) & is_present("label"))
    samples = read_split(spark, base_dir, "test").select("sample_id", "received_at", "producer_id").unionByName(
        read_split(spark, base_dir, "validation").select("sample_id", "received_at", "producer_id")
    )
    rows = log.join(latest_per_key(samples), "sample_id").withColumn("month", utc_month("scored_at"))
    m = metrics.classification_metrics(rows, ("producer_id", "month"))
    earlier = Window.partitionBy("producer_id").orderBy("month")
    return m.select("producer_id", "month", "rows", "f1", F.lag("f1").over(earlier).alias("previous_f1"))


MODEL_DRIFT_BY_PRODUCER_SQL = """
WITH v AS (SELECT sample_id, received_at, producer_id FROM test_samples
           UNION ALL SELECT sample_id, received_at, producer_id FROM validation_samples),
c AS (SELECT sample_id, producer_id FROM (SELECT *, row_number() OVER (
        PARTITION BY sample_id ORDER BY received_at DESC, producer_id DESC NULLS LAST) AS k FROM v) t WHERE k = 1),
s AS (SELECT c.producer_id, strftime(l.scored_at AT TIME ZONE 'UTC', '%Y-%m') AS month, l.label, l.prediction
      FROM scored_samples l JOIN c ON l.sample_id = c.sample_id
      WHERE l.model_id = 101 AND l.label IS NOT NULL AND NOT isnan(l.label)),
a AS (SELECT producer_id, month, label AS c, count(*) AS n, count(*) FILTER (label = prediction) AS tp FROM s GROUP BY ALL),
p AS (SELECT producer_id, month, prediction AS c, count(*) AS m FROM s GROUP BY ALL),
g AS (SELECT a.producer_id, a.month, CAST(sum(n) AS BIGINT) AS rows, sum(n * 2.0 * tp / (n + coalesce(m, 0))) / sum(n) AS f1
      FROM a LEFT JOIN p ON a.producer_id IS NOT DISTINCT FROM p.producer_id AND a.month = p.month AND a.c = p.c
      GROUP BY 1, 2)
SELECT *, lag(f1) OVER (PARTITION BY producer_id ORDER BY month) AS previous_f1 FROM g
"""


def prediction_audit(spark: SparkSession, base_dir: str, tolerance: float = 1e-5) -> DataFrame:
    """Logged predictions that the saved weights do not give for the sample version that was scored.

    ``recomputed`` is null where the version or the model is gone or a measurement that
    the model uses is unusable. If several rows claim to be that version, the value
    nearest to the logged one counts. Repeated log rows are counted before the joins and
    written out again at the end."""
    columns = ["sample_id", "sample_received_at", "model_id", "scored_at", "prediction"]
    log = read_table(spark, base_dir, "prediction_log").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = [
        read_split(spark, base_dir, split).select(
            "sample_id", F.col("received_at").alias("sample_received_at"), measurement_array().alias("measurements")
        )
        for split in ("test", "validation")
    ]
    models = model_table(read_table(spark, base_dir, "model_weights"))
    value = model_prediction(F.col("classes"), F.col("measurements"))
    found = (
        log.join(versions[0].unionByName(versions[1]), ["sample_id", "sample_received_at"], "left")
        .join(models, "model_id", "left")
        .select(*columns, "copies", value.alias("value"))
    )
    off = F.abs(F.col("value") - F.col("prediction"))
    nearest = F.min(F.when(F.col("value").isNotNull(), F.struct(off.alias("off"), "value")))
    audited = found.groupBy(*columns, "copies").agg(nearest.alias("nearest"))
    wrong = audited.where(F.col("nearest").isNull() | (F.col("nearest.off") > tolerance))
    return wrong.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *columns, F.col("nearest.value").alias("recomputed")
    )


def append_missing_scores(spark: SparkSession, log_path: str, samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Score the current version of each sample with every model that has not scored it
    yet, append the predictions to the Parquet log at ``log_path``, and return them.

    Samples with an unusable measurement are left out. The new rows are stored before
    they are appended, so a run that stops half-way can be repeated: it scores what the
    log still lacks. Log columns that scoring does not know are null."""
    log = spark.read.parquet(log_path)
    current = latest_per_key(samples.select("sample_id", "received_at", QUALITY, *FEATURE_ORDER)).where(all_finite(FEATURE_ORDER))
    wanted = for_every_model(
        current.select("sample_id", F.col(QUALITY).alias("label"), measurement_array().alias("measurements")), weights
    )
    missing = wanted.join(log.select("model_id", "sample_id").distinct(), ["model_id", "sample_id"], "left_anti")
    scored = missing.join(model_table(weights), "model_id").select(
        "model_id", "sample_id", "label", model_prediction(F.col("classes"), F.col("measurements")).alias("prediction")
    )
    path = new_work_dir(spark, "new-scores")
    scored.withColumn("scored_at", F.current_timestamp()).write.parquet(path)
    new = spark.read.parquet(path)
    known = set(new.columns)
    new.select(
        *[(F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in log.schema.fields]
    ).write.mode("append").parquet(log_path)
    return new.select("model_id", "sample_id", "label", "prediction")


SCORING_COVERAGE_SQL = """
WITH ids AS (SELECT DISTINCT 'test' AS split, sample_id FROM test_samples
             UNION SELECT DISTINCT 'validation', sample_id FROM validation_samples),
m AS (SELECT DISTINCT model_id FROM model_weights),
g AS (SELECT m.model_id, s.split FROM m, (VALUES ('test'), ('validation')) s(split)),
t AS (SELECT split, count(*) AS samples FROM ids GROUP BY split),
c AS (SELECT l.model_id, ids.split, count(DISTINCT l.sample_id) AS scored
      FROM scored_samples l JOIN ids ON l.sample_id = ids.sample_id GROUP BY 1, 2)
SELECT g.model_id, g.split, coalesce(t.samples, 0) AS samples, coalesce(c.scored, 0) AS scored,
       coalesce(t.samples, 0) - coalesce(c.scored, 0) AS unscored
FROM g LEFT JOIN t ON g.split = t.split LEFT JOIN c ON g.model_id = c.model_id AND g.split = c.split
"""


def confident_errors_topk(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Per model, the ``k`` wrong predictions made with the highest probability.

    The rank filter lets Spark cut each partition to its own top ``k`` per
    model before the shuffle, so a model with most of the log costs no
    more than the others.
    """
    log = _log(spark, base_dir).where(
        is_present("label") & is_present("probability") & (F.col("prediction") != F.col("label"))
    )
    w = Window.partitionBy("model_id").orderBy(F.col("probability").desc(), F.col("sample_id").asc(), F.col("scored_at").asc())
    ranked = log.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("model_id", F.col("rank").cast("int"), "sample_id", "scored_at", "label", "prediction", "probability")


def calibration_by_bucket(spark: SparkSession, base_dir: str, buckets: int = 10) -> DataFrame:
    """Stated probability against observed accuracy in equal probability buckets per model."""
    log = _log(spark, base_dir).where(is_present("label") & is_present("probability"))
    p = F.col("probability")
    bucket = F.when(p == 1.0, F.lit(buckets - 1)).otherwise(F.floor(p * buckets)).cast("int")
    return log.groupBy("model_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("mean_probability"),
        F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
    )


CALIBRATION_BY_BUCKET_SQL = f"""
SELECT model_id, CAST(CASE WHEN probability = 1.0 THEN 9 ELSE floor(probability * 10) END AS INTEGER) AS bucket,
       count(*) AS n, avg(probability) AS mean_probability,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({_COUNTED} AND probability IS NOT NULL AND NOT isnan(probability)) t GROUP BY 1, 2
"""


_CURRENT_SQL = """
SELECT sample_id, producer_id, color FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id
                               ORDER BY received_at DESC, producer_id DESC NULLS LAST, color DESC NULLS LAST) AS k
  FROM (SELECT sample_id, received_at, producer_id, color FROM test_samples
        UNION ALL SELECT sample_id, received_at, producer_id, color FROM validation_samples) u) t
WHERE k = 1"""

METRICS_BY_PRODUCER_SQL = _metrics_sql(
    "model_id, producer_id",
    f"SELECT l.*, c.producer_id FROM ({_COUNTED}) l JOIN ({_CURRENT_SQL}) c ON l.sample_id = c.sample_id",
)

_ROLLUP_SOURCE = f"""
SELECT l.label, l.prediction, lower(trim(c.color)) AS color_norm, lower(trim(p.country)) AS country_norm
FROM ({_COUNTED} AND model_id = 101) l JOIN ({_CURRENT_SQL}) c ON l.sample_id = c.sample_id
LEFT JOIN producers p ON c.producer_id = p.producer_id"""

METRICS_ROLLUP_COLOR_COUNTRY_SQL = (
    "SELECT 0 AS level, color_norm, country_norm, rows, accuracy, f1 FROM ("
    + _metrics_sql("color_norm, country_norm", _ROLLUP_SOURCE)
    + ") a\nUNION ALL SELECT 1, color_norm, NULL, rows, accuracy, f1 FROM ("
    + _metrics_sql("color_norm", _ROLLUP_SOURCE)
    + ") b\nUNION ALL SELECT 2, NULL, NULL, rows, accuracy, f1 FROM ("
    + _metrics_sql("", _ROLLUP_SOURCE)
    + ") c"
)

CONFIDENT_ERRORS_TOPK_SQL = f"""
SELECT model_id, CAST(k AS INTEGER) AS rank, sample_id, scored_at, label, prediction, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY probability DESC, sample_id ASC, scored_at ASC) AS k
  FROM ({_COUNTED} AND probability IS NOT NULL AND NOT isnan(probability) AND prediction <> label) t) r
WHERE k <= 20
"""


def metrics_at_scoring_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 per model of the log without labels, from the sample version current at each prediction.

    ``stale`` counts the predictions that were made from an older version than the current one."""
    samples = read_split(spark, base_dir, "test").unionByName(read_split(spark, base_dir, "validation"))
    label = F.when(is_present(QUALITY), F.col(QUALITY))
    known = samples.groupBy("sample_id", "received_at").agg(F.min(label).alias("label"))
    until = F.lead("received_at").over(Window.partitionBy("sample_id").orderBy("received_at"))
    known = known.select(F.col("sample_id").alias("_id"), "received_at", "label", until.alias("until"))
    log = read_table(spark, base_dir, "prediction_log")
    log = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n"))
    current = (F.col("scored_at") >= F.col("received_at")) & (F.col("until").isNull() | (F.col("scored_at") < F.col("until")))
    joined = log.join(known, (F.col("sample_id") == F.col("_id")) & current, "left")
    stale = F.when(F.col("label").isNotNull() & (F.col("received_at") > F.col("sample_received_at")), F.col("n")).otherwise(0)
    cells = joined.groupBy("model_id", "label", "prediction").agg(F.sum("n").alias("n"), F.sum(stale).alias("stale"))
    found = metrics.metrics_from_confusion(cells, ("model_id",))
    return found.join(cells.groupBy("model_id").agg(F.sum("stale").alias("stale")), "model_id").select(
        "model_id", "rows", "stale", "accuracy", "f1"
    )


METRICS_AT_SCORING_TIME_SQL = """
WITH known AS (SELECT sample_id, received_at, min(quality) FILTER (quality IS NOT NULL AND NOT isnan(quality)) AS label
               FROM (SELECT * FROM test_samples UNION ALL SELECT * FROM validation_samples) GROUP BY ALL),
scored AS (SELECT p.*, k.received_at, k.label FROM prediction_log p
           ASOF LEFT JOIN known k ON p.sample_id = k.sample_id AND p.scored_at >= k.received_at),
src AS (SELECT * FROM scored WHERE label IS NOT NULL),
a AS (SELECT model_id, label AS c, count(*) AS n, count_if(label = prediction) AS tp FROM src GROUP BY ALL),
p AS (SELECT model_id, prediction AS c, count(*) AS m FROM src GROUP BY ALL),
f AS (SELECT a.model_id, sum(n * 2.0 * tp / (n + coalesce(m, 0))) / sum(n) AS f1 FROM a LEFT JOIN p USING (model_id, c) GROUP BY ALL)
SELECT s.model_id, count(label) AS rows, count_if(label IS NOT NULL AND received_at > sample_received_at) AS stale,
       avg(CASE WHEN label IS NOT NULL THEN CAST(label = prediction AS INT) END) AS accuracy, any_value(f.f1) AS f1
FROM scored s LEFT JOIN f ON s.model_id = f.model_id GROUP BY s.model_id
"""
