"""Each report with a SQL statement of its result is compared with DuckDB on the small tables."""

import datetime
import math
import os

import duckdb
import pytest

from cuvee.plans import intake, preparation, reports, scoring, scoring_log

CASES = {
    "validate_labels": (reports.validate_labels, reports.VALIDATE_LABELS_SQL),
    "label_distribution": (reports.label_distribution, reports.LABEL_DISTRIBUTION_SQL),
    "dedup_samples": (reports.dedup_samples, reports.DEDUP_SAMPLES_SQL),
    "train_test_overlap": (reports.train_test_overlap, reports.TRAIN_TEST_OVERLAP_SQL),
    "enrich_samples_with_producers": (reports.enrich_samples_with_producers, reports.ENRICH_SAMPLES_WITH_PRODUCERS_SQL),
    "missing_value_report": (reports.missing_value_report, reports.MISSING_VALUE_REPORT_SQL),
    "duplicate_rows_report": (reports.duplicate_rows_report, reports.DUPLICATE_ROWS_REPORT_SQL),
    "majority_baseline": (reports.majority_baseline, reports.MAJORITY_BASELINE_SQL),
    "late_arrivals_report": (reports.late_arrivals_report, reports.LATE_ARRIVALS_REPORT_SQL),
    "feature_summary": (reports.feature_summary, reports.FEATURE_SUMMARY_SQL),
    "feature_drift_psi": (reports.feature_drift_psi, reports.FEATURE_DRIFT_PSI_SQL),
    "feature_correlation": (reports.feature_correlation, reports.FEATURE_CORRELATION_SQL),
    "outlier_rows": (reports.outlier_rows, reports.OUTLIER_ROWS_SQL),
    "producer_quality_topk": (reports.producer_quality_topk, reports.PRODUCER_QUALITY_TOPK_SQL),
    "preview_rows": (reports.preview_rows, reports.PREVIEW_ROWS_SQL),
    "validate_and_load_samples": (reports.validate_and_load_samples, reports.VALIDATE_AND_LOAD_SAMPLES_SQL),
    "eval_accuracy": (scoring_log.eval_accuracy, scoring_log.EVAL_ACCURACY_SQL),
    "eval_weighted_f1": (scoring_log.eval_weighted_f1, scoring_log.EVAL_WEIGHTED_F1_SQL),
    "confusion_matrix": (scoring_log.confusion_matrix, scoring_log.CONFUSION_MATRIX_SQL),
    "confusion_matrix_wide": (scoring_log.confusion_matrix_wide, scoring_log.CONFUSION_MATRIX_WIDE_SQL),
    "per_class_metrics": (scoring_log.per_class_metrics, scoring_log.PER_CLASS_METRICS_SQL),
    "metrics_by_model": (scoring_log.metrics_by_model, scoring_log.METRICS_BY_MODEL_SQL),
    "metrics_by_month": (scoring_log.metrics_by_month, scoring_log.METRICS_BY_MONTH_SQL),
    "metrics_by_producer": (scoring_log.metrics_by_producer, scoring_log.METRICS_BY_PRODUCER_SQL),
    "metrics_rollup_color_country": (scoring_log.metrics_rollup_color_country, scoring_log.METRICS_ROLLUP_COLOR_COUNTRY_SQL),
    "scoring_coverage": (scoring_log.scoring_coverage, scoring_log.SCORING_COVERAGE_SQL),
    "metrics_at_scoring_time": (scoring_log.metrics_at_scoring_time, scoring_log.METRICS_AT_SCORING_TIME_SQL),
    "model_drift_by_producer": (scoring_log.model_drift_by_producer, scoring_log.MODEL_DRIFT_BY_PRODUCER_SQL),
    "calibration_by_bucket": (scoring_log.calibration_by_bucket, scoring_log.CALIBRATION_BY_BUCKET_SQL),
    "confident_errors_topk": (scoring_log.confident_errors_topk, scoring_log.CONFIDENT_ERRORS_TOPK_SQL),
    "regression_metrics": (scoring.regression_metrics, scoring.REGRESSION_METRICS_SQL),
    "regression_as_classes": (scoring.regression_as_classes, scoring.REGRESSION_AS_CLASSES_SQL),
    "batch_score_job": (scoring.batch_score_job, scoring.BATCH_SCORE_JOB_SQL),
    "predict": (scoring.predict, scoring.PREDICT_SQL),
    "score_all_models_validation": (scoring.score_all_models_validation, scoring.SCORE_ALL_MODELS_VALIDATION_SQL),
    "batch_predict_job": (scoring.batch_predict_job, scoring.BATCH_PREDICT_JOB_SQL),
    "model_load": (scoring.model_load, scoring.MODEL_LOAD_SQL),
    "model_save": (scoring.model_save, scoring.MODEL_SAVE_SQL),
    "preview_predictions": (scoring.preview_predictions, scoring.PREVIEW_PREDICTIONS_SQL),
    "select_columns": (preparation.select_columns, preparation.SELECT_COLUMNS_SQL),
    "drop_incomplete": (preparation.drop_incomplete, preparation.DROP_INCOMPLETE_SQL),
    "assemble_features": (preparation.assemble_features, preparation.ASSEMBLE_FEATURES_SQL),
    "prepare_dataset": (preparation.prepare_dataset, preparation.PREPARE_DATASET_SQL),
    "normalize_header": (intake.normalize_header, intake.NORMALIZE_HEADER_SQL),
    "ingest_sample_files": (intake.ingest_sample_files, intake.INGEST_SAMPLE_FILES_SQL),
    "file_ingest_stats": (intake.file_ingest_stats, intake.FILE_INGEST_STATS_SQL),
    "ingest_quarantine_report": (intake.ingest_quarantine_report, intake.INGEST_QUARANTINE_REPORT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else (v if math.isinf(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    base = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    return base, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    base, con = tables
    query, sql = CASES[name]
    got = _sorted(tuple(r) for r in query(spark, base).collect())
    want = _sorted(con.execute(sql).fetchall())
    assert got == want
