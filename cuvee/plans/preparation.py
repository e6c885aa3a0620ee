"""The preparation steps each job applies to a sample table, as stand-alone reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.operators import prepare as prep
from cuvee.schema import FEATURE_ORDER, MEASUREMENTS, QUALITY
from cuvee.sources.tables import read_split


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """sample_id, label and the eleven features in the model's feature order."""
    train = prep.rename_columns(read_split(spark, base_dir, "train"), {QUALITY: "label"})
    return prep.select_columns(train, "label", FEATURE_ORDER, keep=("sample_id",))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with label and all measurements present (infinity kept)."""
    train = prep.rename_columns(read_split(spark, base_dir, "train"), {QUALITY: "label"})
    rows = prep.select_columns(train, "label", MEASUREMENTS, keep=("sample_id", "received_at"))
    return prep.drop_incomplete(rows, ["label", *MEASUREMENTS])


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """(sample_id, label, features) for complete training rows."""
    return prep.prepare(read_split(spark, base_dir, "train"), keep=("sample_id",))


def prepare_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename, select, drop incomplete rows and assemble features of the validation table."""
    return prep.prepare(read_split(spark, base_dir, "validation"), keep=("sample_id",))


_FINITE_OR_INF = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("quality", *MEASUREMENTS))

SELECT_COLUMNS_SQL = f"SELECT sample_id, quality AS label, {', '.join(FEATURE_ORDER)} FROM train_samples"

DROP_INCOMPLETE_SQL = f"""
SELECT sample_id, received_at, quality AS label, {', '.join(MEASUREMENTS)}
FROM train_samples WHERE {_FINITE_OR_INF}
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT sample_id, quality AS label, [{', '.join(FEATURE_ORDER)}] AS features
FROM train_samples WHERE {_FINITE_OR_INF}
"""

PREPARE_DATASET_SQL = f"""
SELECT sample_id, quality AS label, [{', '.join(FEATURE_ORDER)}] AS features
FROM validation_samples WHERE {_FINITE_OR_INF}
"""
