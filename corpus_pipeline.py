"""Clean a text corpus in stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cuvee.llm import stages
from cuvee.llm.storage import stored
from cuvee.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("drop poor text", stages.drop_poor_text),
    ("drop near copies", stages.drop_near_copies),
    ("drop contaminated", stages.drop_contaminated),
    ("replace personal data", stages.replace_personal_data),
    ("encode", stages.encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the whole table ``documents``."""
    documents = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, base_dir)
