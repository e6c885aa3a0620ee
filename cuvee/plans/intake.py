"""Intake jobs over the raw line table of the lab's export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators.prepare import rename_columns
from cuvee.schema import LAB_RENAMES
from cuvee.sources import intake
from cuvee.sources.tables import new_work_dir, read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sample_files")


def normalize_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean snake_case names for every header field of every intake file."""
    return intake.header_columns(_lines(spark, base_dir))


def ingest_sample_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse intake files into typed rows, quarantining malformed lines, and return the rows."""
    path = out_dir or new_work_dir(spark, "intake")
    intake.write_intake(_lines(spark, base_dir), path)
    return intake.read_intake_rows(spark, path)


def file_ingest_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, blank, parsed, quarantined and repeated counts per intake file."""
    return intake.file_stats(_lines(spark, base_dir))


def with_lab_names(rows: DataFrame) -> DataFrame:
    """Typed intake rows under the lab's spaced header names (quality kept)."""
    back = {v: k for k, v in LAB_RENAMES.items() if k != "quality"}
    return rows.select(
        "file_name", "line_no", *[F.col(f"`{c}`").alias(back.get(c, c)) for c in rows.columns if c not in ("file_name", "line_no")]
    )


def rename_intake_columns(spaced: DataFrame) -> DataFrame:
    """Apply the lab's twelve renames: spaces to underscores and quality to label."""
    return rename_columns(spaced, LAB_RENAMES)


NORMALIZE_HEADER_SQL = r"""
SELECT file_name, CAST(pos AS INTEGER) AS position,
       regexp_replace(trim(replace(name, '"', '')), ' +', '_', 'g') AS column_name
FROM (SELECT file_name,
             unnest(string_split(regexp_replace(line, '\r$', ''), ';')) AS name,
             generate_subscripts(string_split(regexp_replace(line, '\r$', ''), ';'), 1) AS pos
      FROM sample_files WHERE line_no = 1)
"""


_NULL_TOKENS_SQL = "('', 'NA', 'n/a', '?', 'nan', '-')"
_DECIMAL_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_LINES_SQL = rf"""
l AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM sample_files),
d AS (SELECT file_name, line_no, line, text, list_transform(string_split(text, ';'), lambda x: trim(x)) AS f
      FROM l WHERE line_no > 1),
c AS (SELECT *, CASE WHEN text = '' THEN 'blank'
                     WHEN len(f) <> 12 THEN 'quarantined'
                     WHEN len(list_filter(f, lambda x: NOT (x IN {_NULL_TOKENS_SQL} OR regexp_full_match(x, {_DECIMAL_SQL})))) > 0
                       THEN 'quarantined'
                     ELSE 'parsed' END AS status
      FROM d)"""

INGEST_SAMPLE_FILES_SQL = (
    "WITH"
    + _LINES_SQL
    + """,
h AS (SELECT file_name, list_transform(string_split(text, ';'),
             lambda x: regexp_replace(trim(replace(x, '"', '')), ' +', '_', 'g')) AS names FROM l WHERE line_no = 1)
SELECT c.file_name, c.line_no, """
    + ",\n       ".join(
        f"CASE WHEN list_position(h.names, '{col}') > 0 AND c.f[list_position(h.names, '{col}')] NOT IN {_NULL_TOKENS_SQL} "
        f"THEN CAST(c.f[list_position(h.names, '{col}')] AS DOUBLE) END AS {col}"
        for col in intake.INTAKE_COLUMNS
    )
    + """
FROM c LEFT JOIN h ON c.file_name = h.file_name WHERE c.status = 'parsed'
"""
)

FILE_INGEST_STATS_SQL = (
    "WITH"
    + _LINES_SQL
    + """,
p AS (SELECT file_name, line_no + 1 AS line_no, text AS previous_text FROM l)
SELECT a.file_name, a.lines, coalesce(b.blank, 0) AS blank, coalesce(b.parsed, 0) AS parsed,
       coalesce(b.quarantined, 0) AS quarantined, coalesce(b.repeated, 0) AS repeated
FROM (SELECT file_name, count(*) AS lines FROM sample_files GROUP BY 1) a
LEFT JOIN (SELECT c.file_name,
                  sum(CASE WHEN status = 'blank' THEN 1 ELSE 0 END) AS blank,
                  sum(CASE WHEN status = 'parsed' THEN 1 ELSE 0 END) AS parsed,
                  sum(CASE WHEN status = 'quarantined' THEN 1 ELSE 0 END) AS quarantined,
                  sum(CASE WHEN c.text = p.previous_text THEN 1 ELSE 0 END) AS repeated
           FROM c LEFT JOIN p ON c.file_name = p.file_name AND c.line_no = p.line_no GROUP BY 1) b
  ON a.file_name = b.file_name
"""
)


def ingest_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed intake lines with file, line number, reason and text, to send back to the lab.

    ``reason`` is ``field_count`` (not 12 fields) or ``bad_field`` (a field
    that is neither a null marker nor a dot-decimal number).
    """
    return intake.quarantined_lines(intake.classify_lines(_lines(spark, base_dir)))


INGEST_QUARANTINE_REPORT_SQL = (
    "WITH"
    + _LINES_SQL
    + """
SELECT file_name, line_no, CASE WHEN len(f) <> 12 THEN 'field_count' ELSE 'bad_field' END AS reason, line
FROM c WHERE status = 'quarantined'
"""
)
