"""Training jobs: fit, evaluate, tune, compare and cross-validate classifiers.

Fits run on MLlib's distributed solvers.  Training data that several fits
reuse is persisted (memory, spilling to disk) for the duration of the job
and released at the end.  Independent fits are submitted from a small
thread pool so that the cluster runs them side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.columns import all_finite, is_whole_in_range
from cuvee.operators import metrics, models
from cuvee.operators.linear_model import LinearModel
from cuvee.operators.prepare import drop_incomplete, evaluation_rows, training_rows
from cuvee.operators.samples import latest_per_key
from cuvee.schema import FEATURE_ORDER, MEASUREMENTS, QUALITY
from cuvee.sources.model_store import load_model, save_model
from cuvee.sources.tables import new_work_dir, read_split, read_table

# Fits submitted at once. Each is itself distributed and caches its own copy of the
# training rows (spilling to disk), so set it to 1 where one fit fills the cluster.
FIT_PARALLELISM = 10


def _cols(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return df.select(*extra, QUALITY, *FEATURE_ORDER)


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _score_metrics(predict: Callable[[DataFrame], DataFrame], rows: DataFrame, split: str) -> DataFrame:
    """One row (split, rows, accuracy, f1), also when ``rows`` is empty."""
    scored = predict(rows)
    m = metrics.classification_metrics(scored.withColumnRenamed(QUALITY, "label"))
    return m.select(F.lit(split).alias("split"), "rows", "accuracy", "f1")


def _train_and_report(
    fit: Callable[[DataFrame], object], train: DataFrame, validation: DataFrame
) -> DataFrame:
    train_rows = _persist(_cols(training_rows(train)))
    try:
        model = fit(train_rows)
        out = _score_metrics(model.predict, train_rows, "train").unionByName(
            _score_metrics(model.predict, _cols(evaluation_rows(validation)), "validation")
        )
        return _materialize(out)
    finally:
        train_rows.unpersist()


def _materialize(df: DataFrame) -> DataFrame:
    """Compute a small result now, so cached inputs can be released."""
    spark = df.sparkSession
    return spark.createDataFrame(df.collect(), df.schema)


class _LinearPredictor:
    def __init__(self, model: LinearModel):
        self.model = model

    def predict(self, df: DataFrame) -> DataFrame:
        return self.model.score(df, probabilities=False).drop("scores")


def logreg_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of unregularised multinomial logistic regression on the training samples."""
    rows = _persist(_cols(training_rows(read_split(spark, base_dir, "train"))))
    try:
        model = models.fit_logistic(rows)
    finally:
        rows.unpersist()
    return model.weights_frame(spark).select("class_label", "term", "weight")


def training_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of a freshly fitted classifier on its own training rows."""
    train = _persist(_cols(training_rows(read_split(spark, base_dir, "train"))))
    try:
        model = models.fit_logistic(train)
        out = _materialize(_score_metrics(_LinearPredictor(model).predict, train, "train"))
    finally:
        train.unpersist()
    return out.select("rows", "accuracy", "f1")


def linreg_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares weights of quality on the eleven measurements."""
    rows = training_rows(read_split(spark, base_dir, "train"))
    model = models.fit_linear_regression(rows, MEASUREMENTS)
    return model.weights_frame(spark).select("term", "weight")


def _param_sets(spark: SparkSession, base_dir: str, *families: str) -> list:
    """Grid rows of the given families, by set_id (a settings table, bounded in size)."""
    grid = read_table(spark, base_dir, "param_grid").where(F.col("family").isin(*families)).orderBy("set_id")
    return grid.collect()


def _given(value, default):
    return default if value is None else value


def _fitter(row) -> Callable[[DataFrame], object]:
    """A function from training rows to a fitted model, for one grid setting."""
    fam = row["family"]
    if fam == "logistic":
        return lambda df: _LinearPredictor(
            models.fit_logistic(
                df,
                max_iter=_given(row["max_iter"], 100),
                reg_param=_given(row["reg_param"], 0.0),
                elastic_net=_given(row["elastic_net"], 0.0),
            )
        )
    if fam == "decision_tree":
        return lambda df: models.fit_decision_tree(
            df, max_depth=_given(row["max_depth"], 5), seed=row["seed"]
        )
    if fam == "random_forest":
        return lambda df: models.fit_random_forest(
            df, num_trees=_given(row["num_trees"], 20), max_depth=_given(row["max_depth"], 5), seed=row["seed"]
        )
    if fam == "naive_bayes":
        return lambda df: models.fit_naive_bayes(
            df, smoothing=row["reg_param"] if row["reg_param"] is not None else 1.0
        )
    raise ValueError(f"not a classifier family: {fam}")


def _non_negative(df: DataFrame) -> DataFrame:
    pred = F.lit(True)
    for c in FEATURE_ORDER:
        pred = pred & (F.col(c) >= 0)
    return df.where(pred)


def _evaluate_sets(
    sets: list, train: DataFrame, validation: DataFrame, parallelism: int = FIT_PARALLELISM
) -> list[tuple[int, float | None, float | None]]:
    """Fit each setting on ``train`` and score ``validation``: (set_id, accuracy, f1)."""

    def run(row):
        t, v = train, validation
        if row["family"] == "naive_bayes":
            t, v = _non_negative(t), _non_negative(v)
        model = _fitter(row)(t)
        m = _score_metrics(model.predict, v, "validation").collect()
        acc, f1 = (m[0]["accuracy"], m[0]["f1"]) if m else (None, None)
        return int(row["set_id"]), acc, f1

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(run, sets))


def _best(results: list[tuple[int, float | None, float | None]]):
    ordered = sorted(results, key=lambda r: (-(r[2] if r[2] is not None else float("-inf")), r[0]))
    return ordered[0] if ordered else None


def tune_on_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit every logistic setting of the grid; mark the best validation F1 (ties to the lower set)."""
    sets = _param_sets(spark, base_dir, "logistic")
    train = _persist(_cols(training_rows(read_split(spark, base_dir, "train"))))
    validation = _persist(_cols(evaluation_rows(read_split(spark, base_dir, "validation"))))
    try:
        results = _evaluate_sets(sets, train, validation)
    finally:
        train.unpersist()
        validation.unpersist()
    best = _best(results)
    rows = [(sid, acc, f1, best is not None and sid == best[0]) for sid, acc, f1 in results]
    return spark.createDataFrame(rows, "set_id bigint, accuracy double, f1 double, chosen boolean")


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank classifier families by their best validation F1 over the grid's settings."""
    families = ("logistic", "decision_tree", "random_forest", "naive_bayes")
    train = _persist(_cols(training_rows(read_split(spark, base_dir, "train"))))
    validation = _persist(_cols(evaluation_rows(read_split(spark, base_dir, "validation"))))
    try:
        sets = _param_sets(spark, base_dir, *families)
        results = dict(zip((int(r["set_id"]) for r in sets), _evaluate_sets(sets, train, validation)))
    finally:
        train.unpersist()
        validation.unpersist()
    best = {}
    for fam in families:
        mine = [results[int(r["set_id"])] for r in sets if r["family"] == fam]
        if mine:
            best[fam] = _best(mine)
    scores = sorted((r[2] if r[2] is not None else float("-inf")) for r in best.values())
    rows = []
    for fam, (sid, acc, f1) in best.items():
        key = f1 if f1 is not None else float("-inf")
        rank = 1 + sum(1 for s in scores if s > key)
        rows.append((fam, sid, acc, f1, rank))
    return spark.createDataFrame(rows, "family string, best_set_id bigint, accuracy double, f1 double, rank int")


def _family_fit(spark: SparkSession, base_dir: str, family: str, choose: Callable) -> DataFrame:
    sets = [r for r in _param_sets(spark, base_dir, family) if choose(r)]
    if not sets:
        raise ValueError(f"no {family} setting in the grid matches")
    row = sets[0]
    train = read_split(spark, base_dir, "train")
    validation = read_split(spark, base_dir, "validation")
    if family == "naive_bayes":
        train = _non_negative(train.where(all_finite(FEATURE_ORDER)))
        validation = _non_negative(validation.where(all_finite(FEATURE_ORDER)))
    return _train_and_report(_fitter(row), train, validation)


def decision_tree_fit(spark: SparkSession, base_dir: str, max_depth: int = 5) -> DataFrame:
    """Training and validation metrics of the grid's decision tree of the given depth."""
    return _family_fit(spark, base_dir, "decision_tree", lambda r: r["max_depth"] == max_depth)


def random_forest_fit(spark: SparkSession, base_dir: str, num_trees: int = 20) -> DataFrame:
    """Training and validation metrics of the grid's random forest of the given size."""
    return _family_fit(spark, base_dir, "random_forest", lambda r: r["num_trees"] == num_trees)


def naive_bayes_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and validation metrics of multinomial naive Bayes on non-negative rows."""
    return _family_fit(spark, base_dir, "naive_bayes", lambda r: True)


def one_vs_rest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One binary logistic model per quality class; training and validation metrics."""
    return _train_and_report(
        lambda df: models.fit_one_vs_rest(df, parallelism=FIT_PARALLELISM),
        read_split(spark, base_dir, "train"),
        read_split(spark, base_dir, "validation"),
    )


def cross_validate(
    spark: SparkSession, base_dir: str, folds: int = 5, parallelism: int = FIT_PARALLELISM
) -> DataFrame:
    """Mean, min and max F1 over ``folds`` folds (sample_id modulo folds) per logistic setting."""
    sets = _param_sets(spark, base_dir, "logistic")
    train = _persist(
        _cols(training_rows(read_split(spark, base_dir, "train")), ["sample_id"]).withColumn(
            "fold", F.pmod(F.col("sample_id"), F.lit(folds))
        )
    )
    try:
        jobs = [(row, k) for row in sets for k in range(folds)]

        def run(job):
            row, k = job
            fit_rows = train.where(F.col("fold") != k)
            test_rows = train.where(F.col("fold") == k)
            model = _fitter(row)(fit_rows)
            m = _score_metrics(model.predict, test_rows, "fold").collect()
            return int(row["set_id"]), k, (m[0]["f1"] if m else None)

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results = list(pool.map(run, jobs))
    finally:
        train.unpersist()
    out = []
    for row in sets:
        sid = int(row["set_id"])
        f1s = [f for s, _, f in results if s == sid and f is not None]
        out.append((sid, sum(f1s) / len(f1s) if f1s else None, min(f1s) if f1s else None, max(f1s) if f1s else None))
    return spark.createDataFrame(out, "set_id bigint, mean_f1 double, min_f1 double, max_f1 double")


def train_validate(
    spark: SparkSession, train: DataFrame, validation: DataFrame, model_path: str
) -> DataFrame:
    """Fit on the training table, report training and validation metrics, save the model.

    Rows with a null or NaN label or feature are dropped from both tables.
    Training rows whose label is not a whole number from 1 to 10, or with an
    infinite feature, are left out of the fit and counted in ``rejected``.
    Metrics are computed with the model read back from ``model_path``.
    """
    prepared_train = drop_incomplete(_cols(train), [QUALITY, *FEATURE_ORDER])
    prepared_val = drop_incomplete(_cols(validation), [QUALITY, *FEATURE_ORDER])
    usable_pred = all_finite(FEATURE_ORDER) & is_whole_in_range(QUALITY)
    flagged = _persist(prepared_train.withColumn("_ok", usable_pred))
    try:
        usable = flagged.where("_ok").drop("_ok")
        counts = {r["_ok"]: r["n"] for r in flagged.groupBy("_ok").agg(F.count(F.lit(1)).alias("n")).collect()}
        rejected = counts.get(False, 0)
        fitted = models.fit_logistic(usable)
        save_model(spark, fitted, model_path)
        predictor = _LinearPredictor(load_model(spark, model_path))
        out = _materialize(
            _score_metrics(predictor.predict, usable, "train").unionByName(
                _score_metrics(predictor.predict, prepared_val, "validation")
            )
        )
    finally:
        flagged.unpersist()
    return out.select(
        "split",
        "rows",
        F.when(F.col("split") == "train", F.lit(rejected)).otherwise(F.lit(0)).cast("bigint").alias("rejected"),
        "accuracy",
        "f1",
    )


def train_validate_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on train_samples, report train and validation metrics, save the model."""
    path = model_path or new_work_dir(spark, "quality-model")
    return train_validate(spark, read_split(spark, base_dir, "train"), read_split(spark, base_dir, "validation"), path)


def _current_training_rows(samples: DataFrame) -> DataFrame:
    """The rows to learn from, of the current version of each sample."""
    # Only the columns the fit needs cross the per-sample shuffle.
    return _cols(training_rows(latest_per_key(samples.select("sample_id", "received_at", QUALITY, *FEATURE_ORDER))))


def retrain_on_current_samples(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Retrain on the current version of each training sample and report validation metrics."""
    train = _persist(_current_training_rows(read_split(spark, base_dir, "train")))
    validation = _cols(evaluation_rows(read_split(spark, base_dir, "validation")))
    path = model_path or new_work_dir(spark, "quality-model")
    try:
        model = models.fit_logistic(train)
        save_model(spark, model, path)
        predictor = _LinearPredictor(model)
        out = _materialize(
            _score_metrics(predictor.predict, train, "train").unionByName(
                _score_metrics(predictor.predict, validation, "validation")
            )
        )
    finally:
        train.unpersist()
    return out


def retrain_and_promote(spark: SparkSession, train: DataFrame, validation: DataFrame, model_path: str) -> DataFrame:
    """Retrain on current samples, and replace the model at ``model_path`` only if the new one is better.

    Both models are scored on the same validation rows. One row: model_id, rows, deployed_f1,
    candidate_f1, promoted. On a tie, and without validation rows, the old model stays. The
    new one keeps its model_id. It is saved in one step, so a run that fails leaves the old
    model in use.
    """
    deployed = load_model(spark, model_path)
    rows = _persist(_current_training_rows(train))
    judged = _persist(_cols(evaluation_rows(validation)))
    try:
        candidate = replace(models.fit_logistic(rows), model_id=deployed.model_id)
        old, new = (_score_metrics(_LinearPredictor(m).predict, judged, "validation").first() for m in (deployed, candidate))
    finally:
        rows.unpersist()
        judged.unpersist()
    promoted = new["f1"] is not None and new["f1"] > old["f1"]
    if promoted:
        save_model(spark, candidate, model_path)
    return spark.createDataFrame(
        [(deployed.model_id, old["rows"], old["f1"], new["f1"], promoted)],
        "model_id bigint, rows bigint, deployed_f1 double, candidate_f1 double, promoted boolean",
    )
