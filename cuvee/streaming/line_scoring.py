"""Scoring raw intake lines as they arrive, in any order.

A line can be read only with the header of its file, which may come later. Each
micro-batch adds the headers that it brings to a table, scores the lines whose header is
known, and writes the others to a table of waiting lines for the next batch. No task sees
a whole file. Every table has a folder for each batch, which a repeated batch replaces."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuvee.functions.columns import all_finite
from cuvee.operators.linear_model import LinearModel
from cuvee.schema import MEASUREMENTS
from cuvee.sources import intake

_TABLES = {
    "headers": "file_name string, names array<string>",
    "waiting": "file_name string, line_no bigint, values array<double>",
    "quarantine": "file_name string, line_no bigint, reason string, line string",
    "predictions": "file_name string, line_no bigint, prediction double, probability double",
}


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = _TABLES[table] + ", batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(f"{path}/{table}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _scorer(model: LinearModel, path: str) -> Callable[[DataFrame, int], None]:
    def write(rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/{table}/batch_id={batch_id}")

    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = intake.classify_lines(batch).persist()
        try:
            write(intake.header_arrays(batch), "headers", batch_id)
            write(intake.quarantined_lines(lines), "quarantine", batch_id)
            before = _read(spark, path, "waiting").where(F.col("batch_id") == batch_id - 1).drop("batch_id")
            todo = lines.where("status = 'parsed'").select("file_name", "line_no", "values").union(before)
            headers = _read(spark, path, "headers").where(F.col("batch_id") <= batch_id).dropDuplicates(["file_name"]).drop("batch_id")
            write(todo.join(headers, "file_name", "left_anti"), "waiting", batch_id)
            typed = todo.join(headers, "file_name").select("file_name", "line_no", *intake.typed_columns())
            scored = model.predict(typed.where(all_finite(MEASUREMENTS)))
            write(scored.select("file_name", "line_no", "prediction", "probability"), "predictions", batch_id)
        finally:
            lines.unpersist()

    return score


def start_line_scoring(
    lines: DataFrame, model: LinearModel, path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Score a stream of (file_name, line_no, line) with a multinomial model into tables under ``path``.

    Each line with all measurements gets one prediction, also after a restart. Malformed lines go
    to the quarantine. Lines of a file whose header never arrives keep waiting."""
    writer = lines.writeStream.foreachBatch(_scorer(model, path)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def scored_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, prediction, probability) of every line scored so far."""
    return _read(spark, path, "predictions").drop("batch_id")


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, reason, line) of every malformed line so far."""
    return _read(spark, path, "quarantine").drop("batch_id")
