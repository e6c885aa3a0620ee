"""Scoring jobs: apply saved linear models to sample tables and evaluate them.

Scoring is a projection over the scan (see ``LinearModel``), so these jobs
have no shuffle except the small metric aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.functions.columns import all_finite
from cuvee.operators import metrics
from cuvee.operators.importance import permutation_importance
from cuvee.operators.linear_model import LinearModel, model_from_weights
from cuvee.operators.prepare import assemble_features, evaluation_rows
from cuvee.operators.resampling import f1_difference
from cuvee.operators.saved_models import for_every_model, measurement_array, model_prediction, model_table
from cuvee.schema import FEATURE_ORDER, MEASUREMENTS, QUALITY
from cuvee.sources.model_store import load_model, read_model_rows, save_model
from cuvee.sources.tables import new_work_dir, read_split, read_table


def _model(spark: SparkSession, base_dir: str, model_id: int) -> LinearModel:
    return model_from_weights(read_table(spark, base_dir, "model_weights"), model_id)


def score_table(model: LinearModel, df: DataFrame, keep=("sample_id", "received_at")) -> DataFrame:
    """(keep..., model_id, prediction, probability) for rows with all measurements finite."""
    rows = df.where(all_finite(MEASUREMENTS))
    scored = model.predict(rows)
    return scored.select(*keep, F.lit(model.model_id).cast("bigint").alias("model_id"), "prediction", "probability")


def batch_score(model: LinearModel, df: DataFrame) -> DataFrame:
    """(model_id, rows, accuracy, f1) of ``model`` on rows with finite label and measurements.

    Always one row; with no usable rows the metrics are null.
    """
    rows = evaluation_rows(df, MEASUREMENTS)
    scored = model.score(rows, probabilities=False).withColumnRenamed(QUALITY, "label")
    m = metrics.classification_metrics(scored)
    return m.select(F.lit(model.model_id).cast("bigint").alias("model_id"), "rows", "accuracy", "f1")


def batch_score_job(spark: SparkSession, base_dir: str, model_id: int = 101) -> DataFrame:
    """Score the test table with a saved model and report accuracy and weighted F1."""
    return batch_score(_model(spark, base_dir, model_id), read_split(spark, base_dir, "test"))


def batch_predict_job(spark: SparkSession, base_dir: str, model_id: int = 101, out_path: str | None = None) -> DataFrame:
    """Score every test row with complete measurements and write the predictions to a table."""
    path = out_path or new_work_dir(spark, "predictions")
    preds = score_table(_model(spark, base_dir, model_id), read_split(spark, base_dir, "test"))
    preds.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def predict(spark: SparkSession, base_dir: str, model_id: int = 102) -> DataFrame:
    """Class scores, probabilities and predicted class of each validation row."""
    model = _model(spark, base_dir, model_id)
    rows = read_split(spark, base_dir, "validation").where(model.usable_rows())
    return model.score(rows).select("sample_id", "scores", "probabilities", "prediction")


def preview_predictions(spark: SparkSession, base_dir: str, model_id: int = 101, n: int = 5) -> DataFrame:
    """First scored validation rows by sample_id and received_at, with their feature vectors."""
    model = _model(spark, base_dir, model_id)
    rows = evaluation_rows(read_split(spark, base_dir, "validation"))
    first = rows.orderBy(F.col("sample_id").asc_nulls_first(), F.col("received_at").asc_nulls_first()).limit(n)
    scored = assemble_features(model.score(first, probabilities=False), FEATURE_ORDER)
    return scored.select("sample_id", "features", F.col(QUALITY).alias("label"), "prediction")


def score_all_models_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score validation rows with every saved multinomial model and rank models by weighted F1.

    The rows are scanned once and joined to the models' weights; the ranking window
    sees one row per model.
    """
    weights = read_table(spark, base_dir, "model_weights").where("family = 'multinomial'")
    rows = evaluation_rows(read_split(spark, base_dir, "validation"))
    rows = for_every_model(rows.select(F.col(QUALITY).alias("label"), measurement_array().alias("measurements")), weights)
    scored = rows.join(model_table(weights), "model_id").select(
        "model_id", "label", model_prediction(F.col("classes"), F.col("measurements")).alias("prediction")
    )
    m = metrics.classification_metrics(scored, ("model_id",))
    rank = F.row_number().over(Window.orderBy(F.col("f1").desc_nulls_last(), F.col("model_id").asc()))
    return m.select("model_id", "rows", "accuracy", "f1", rank.cast("int").alias("rank"))


def _regression_rows(spark: SparkSession, base_dir: str, model_id: int):
    model = _model(spark, base_dir, model_id)
    rows = evaluation_rows(read_split(spark, base_dir, "validation"), MEASUREMENTS)
    return model, model.score(rows)


def regression_metrics(spark: SparkSession, base_dir: str, model_id: int = 103) -> DataFrame:
    """RMSE, MAE and R squared of a saved linear model on the validation samples."""
    _, scored = _regression_rows(spark, base_dir, model_id)
    err = F.col(QUALITY) - F.col("prediction")
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("sse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(QUALITY).alias("var"),
    )
    sst = F.col("var") * F.col("rows")
    return agg.select(
        F.lit(model_id).cast("bigint").alias("model_id"),
        F.col("rows").cast("bigint"),
        F.when(F.col("rows") > 0, F.sqrt(F.col("sse") / F.col("rows"))).alias("rmse"),
        "mae",
        F.when(sst > 0, 1.0 - F.col("sse") / sst).alias("r2"),
    )


REGRESSION_METRICS_SQL = """
WITH w AS (SELECT term, weight FROM model_weights WHERE model_id = 103),
v AS (SELECT * FROM validation_samples WHERE """ + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) < 'inf'::DOUBLE" for c in (QUALITY, *MEASUREMENTS)
) + """),
s AS (SELECT quality, (SELECT weight FROM w WHERE term = 'intercept') + """ + " + ".join(
    f"coalesce((SELECT weight FROM w WHERE term = '{c}'), 0) * {c}" for c in MEASUREMENTS
) + """ AS prediction FROM v)
SELECT CAST(103 AS BIGINT) AS model_id, count(*) AS rows,
       sqrt(avg((quality - prediction) ^ 2)) AS rmse, avg(abs(quality - prediction)) AS mae,
       CASE WHEN var_pop(quality) > 0 THEN 1 - sum((quality - prediction) ^ 2) / (var_pop(quality) * count(*)) END AS r2
FROM s
"""


def regression_as_classes(spark: SparkSession, base_dir: str, model_id: int = 103) -> DataFrame:
    """Round a linear model's score to a quality class (1 to 10) and report accuracy and weighted F1."""
    _, scored = _regression_rows(spark, base_dir, model_id)
    cls = F.least(F.greatest(F.round(F.col("prediction"), 0), F.lit(1.0)), F.lit(10.0))
    rows = scored.select(
        F.lit(model_id).cast("bigint").alias("model_id"), F.col(QUALITY).alias("label"), cls.alias("prediction")
    )
    return metrics.single_group_metrics(rows, "model_id", model_id)


def model_save(spark: SparkSession, base_dir: str, model_id: int = 101, path: str | None = None) -> DataFrame:
    """Save a model from the weights table (twice, the second replacing the first) and read it back."""
    path = path or new_work_dir(spark, "saved-model")
    model = _model(spark, base_dir, model_id)
    save_model(spark, model, path)
    save_model(spark, model, path)
    return read_model_rows(spark, path)


def model_load(spark: SparkSession, base_dir: str, model_id: int = 101, path: str | None = None) -> DataFrame:
    """Save a model, load it in a fresh session and score the validation table."""
    path = path or new_work_dir(spark, "saved-model")
    save_model(spark, _model(spark, base_dir, model_id), path)
    other = spark.newSession()
    loaded = load_model(other, path)
    rows = read_split(other, base_dir, "validation").where(all_finite(MEASUREMENTS))
    return loaded.score(rows, probabilities=False).select("sample_id", "received_at", "prediction")


_FINITE = " AND ".join(f"isfinite({c})" for c in MEASUREMENTS)


def _weights_sql(model_id: int) -> str:
    """DuckDB SQL: one row per class with its intercept ``b`` and a weight column per measurement."""
    cols = ", ".join(f"max(CASE WHEN term = '{c}' THEN weight END) AS w_{c}" for c in FEATURE_ORDER)
    return f"""SELECT class_label, max(CASE WHEN term = 'intercept' THEN weight END) AS b, {cols}
FROM model_weights WHERE model_id = {model_id} GROUP BY class_label"""


def _score_expr() -> str:
    """Intercept plus weight times measurement, added in feature order as the scorer does."""
    expr = "w.b"
    for c in FEATURE_ORDER:
        expr = f"({expr} + CASE WHEN w.w_{c} IS NULL THEN 0.0 ELSE w.w_{c} * r.{c} END)"
    return expr


def _scores_sql(table: str, model_id: int, where: str, keep: str) -> str:
    """DuckDB SQL: scored (keep..., label, prediction, probability) for a multinomial model."""
    return f"""
w AS ({_weights_sql(model_id)}),
r AS (SELECT row_number() OVER () AS rid, * FROM {table} WHERE {where}),
s AS (SELECT r.rid, w.class_label, {_score_expr()} AS score FROM r CROSS JOIN w),
m AS (SELECT rid, max(score) AS mx FROM s GROUP BY rid),
p AS (SELECT s.rid, min(s.class_label) AS k FROM s JOIN m ON s.rid = m.rid AND s.score = m.mx GROUP BY s.rid),
pr AS (SELECT s.rid, 1.0 / sum(exp(s.score - m.mx)) AS probability FROM s JOIN m ON s.rid = m.rid GROUP BY s.rid),
scored AS (SELECT {keep}, r.quality AS label, CAST(p.k AS DOUBLE) AS prediction, pr.probability
           FROM r JOIN p ON r.rid = p.rid JOIN pr ON r.rid = pr.rid)"""


def _metrics_of_scored(model_id: int) -> str:
    return f"""
a AS (SELECT label AS c, count(*) AS n, sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS tp
      FROM scored GROUP BY label),
q AS (SELECT prediction AS c, count(*) AS mm FROM scored GROUP BY prediction),
j AS (SELECT a.n, a.tp, coalesce(q.mm, 0) AS mm FROM a LEFT JOIN q ON a.c = q.c)
SELECT CAST({model_id} AS BIGINT) AS model_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       sum(tp) / sum(n) AS accuracy, sum(n * 2.0 * tp / (n + mm)) / sum(n) AS f1 FROM j"""


BATCH_SCORE_JOB_SQL = (
    "WITH"
    + _scores_sql("test_samples", 101, _FINITE + " AND isfinite(quality)", "r.sample_id")
    + ","
    + _metrics_of_scored(101)
)

BATCH_PREDICT_JOB_SQL = (
    "WITH"
    + _scores_sql("test_samples", 101, _FINITE, "r.sample_id, r.received_at")
    + "\nSELECT sample_id, received_at, CAST(101 AS BIGINT) AS model_id, prediction, probability FROM scored"
)

MODEL_LOAD_SQL = (
    "WITH"
    + _scores_sql("validation_samples", 101, _FINITE, "r.sample_id, r.received_at")
    + "\nSELECT sample_id, received_at, prediction FROM scored"
)

PREVIEW_PREDICTIONS_SQL = (
    "WITH"
    + _scores_sql(
        "validation_samples", 101, _FINITE + " AND isfinite(quality)",
        "r.sample_id, r.received_at, [" + ", ".join(f"r.{c}" for c in FEATURE_ORDER) + "] AS features",
    )
    + "\nSELECT sample_id, features, label, prediction FROM scored ORDER BY sample_id, received_at LIMIT 5"
)

MODEL_SAVE_SQL = "SELECT model_id, family, class_label, term, weight FROM model_weights WHERE model_id = 101"

REGRESSION_AS_CLASSES_SQL = """
WITH w AS (SELECT term, weight FROM model_weights WHERE model_id = 103),
v AS (SELECT * FROM validation_samples WHERE """ + _FINITE + """ AND isfinite(quality)),
scored AS (SELECT quality AS label,
       least(greatest(round((SELECT weight FROM w WHERE term = 'intercept') + """ + " + ".join(
    f"coalesce((SELECT weight FROM w WHERE term = '{c}'), 0) * {c}" for c in MEASUREMENTS
) + """), 1), 10) AS prediction FROM v),""" + _metrics_of_scored(103)


_USED = " AND ".join(f"(u.w_{c} IS NULL OR isfinite(v.{c}))" for c in FEATURE_ORDER)

PREDICT_SQL = f"""
WITH w AS ({_weights_sql(102)}),
u AS (SELECT {", ".join(f"max(w_{c}) AS w_{c}" for c in FEATURE_ORDER)} FROM w),
r AS (SELECT row_number() OVER () AS rid, v.* FROM validation_samples v CROSS JOIN u WHERE {_USED}),
sc AS (SELECT r.rid, w.class_label, {_score_expr()} AS score FROM r CROSS JOIN w),
agg AS (SELECT rid, list(score ORDER BY class_label) AS scores, max(score) AS mx FROM sc GROUP BY rid)
SELECT r.sample_id, agg.scores,
       list_transform(agg.scores, lambda s: exp(s - agg.mx) / list_sum(list_transform(agg.scores, lambda t: exp(t - agg.mx)))) AS probabilities,
       CAST(list_position(agg.scores, agg.mx) - 1 AS DOUBLE) AS prediction
FROM agg JOIN r ON agg.rid = r.rid
"""


_ALL_WEIGHTS_SQL = "SELECT model_id, class_label, max(CASE WHEN term = 'intercept' THEN weight END) AS b, " + ", ".join(
    f"max(CASE WHEN term = '{c}' THEN weight END) AS w_{c}" for c in FEATURE_ORDER
) + " FROM model_weights WHERE family = 'multinomial' GROUP BY model_id, class_label"

SCORE_ALL_MODELS_VALIDATION_SQL = f"""
WITH w AS ({_ALL_WEIGHTS_SQL}),
r AS (SELECT row_number() OVER () AS rid, * FROM validation_samples WHERE {_FINITE} AND isfinite(quality)),
s AS (SELECT w.model_id, r.rid, w.class_label, {_score_expr()} AS score FROM r CROSS JOIN w),
m AS (SELECT model_id, rid, max(score) AS mx FROM s GROUP BY 1, 2),
p AS (SELECT s.model_id, s.rid, CAST(min(s.class_label) AS DOUBLE) AS prediction
      FROM s JOIN m ON s.model_id = m.model_id AND s.rid = m.rid AND s.score = m.mx GROUP BY 1, 2),
scored AS (SELECT p.model_id, r.quality AS label, p.prediction FROM p JOIN r ON p.rid = r.rid),
a AS (SELECT model_id, label AS c, count(*) AS n, sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS tp
      FROM scored GROUP BY 1, 2),
q AS (SELECT model_id, prediction AS c, count(*) AS mm FROM scored GROUP BY 1, 2),
j AS (SELECT a.model_id, a.n, a.tp, coalesce(q.mm, 0) AS mm FROM a LEFT JOIN q ON a.model_id = q.model_id AND a.c = q.c),
g AS (SELECT model_id, sum(n) AS rows, sum(tp) / sum(n) AS accuracy, sum(n * 2.0 * tp / (n + mm)) / sum(n) AS f1
      FROM j GROUP BY model_id)
SELECT model_id, rows, accuracy, f1, CAST(row_number() OVER (ORDER BY f1 DESC NULLS LAST, model_id) AS INTEGER) AS rank
FROM g
"""


def measurement_importance(spark: SparkSession, base_dir: str, model_id: int = 101, seed: int = 0) -> DataFrame:
    """How much a saved model's validation F1 falls when one measurement is shuffled among the samples."""
    rows = evaluation_rows(read_split(spark, base_dir, "validation"), MEASUREMENTS)
    return permutation_importance(_model(spark, base_dir, model_id), rows, QUALITY, list(MEASUREMENTS), seed)


def model_difference_interval(
    spark: SparkSession, base_dir: str, model_a: int = 101, model_b: int = 102, seed: int = 0
) -> DataFrame:
    """Difference of two saved models' validation F1, with a 95% confidence interval."""
    rows = evaluation_rows(read_split(spark, base_dir, "validation"), MEASUREMENTS)
    for name, model_id in (("a", model_a), ("b", model_b)):
        rows = _model(spark, base_dir, model_id).score(rows, probabilities=False).withColumnRenamed("prediction", name).drop("scores")
    found = f1_difference(rows.select("sample_id", F.col(QUALITY).alias("label"), "a", "b"), seed=seed)
    ids = [F.lit(m).cast("bigint").alias(name) for name, m in (("model_a", model_a), ("model_b", model_b))]
    return found.select(*ids, "rows", "f1_a", "f1_b", "difference", "lower", "upper")
