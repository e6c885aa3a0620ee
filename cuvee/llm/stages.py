"""Stages of the corpus pipeline: (spark, documents, base_dir) -> documents.

Each needs the columns doc_id, lang and text, and keeps all columns of its input,
whatever their names, and every row that it does not decide against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import decontamination, language_model, pieces, simhash, surrogates
from cuvee.sources.tables import read_table

_OWN = ("doc_id", "lang", "text")


def _packed(documents: DataFrame) -> DataFrame:
    """The documents with all columns that no stage looks at in one, so that none of their
    names can clash with a column that an operator adds."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in _OWN]
    return documents.select(*_OWN, F.struct(F.lit(True).alias("_"), *others).alias("_others"))


def _columns(like: DataFrame) -> list[Column]:
    return [F.col(c) if c in _OWN else F.col(f"_others.`{c}`").alias(c) for c in like.columns]


def _unpacked(rows: DataFrame, like: DataFrame) -> DataFrame:
    return rows.select(*_columns(like))


def drop_poor_text(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that read like the trusted ones of their language.

    Null and empty texts go; repeated rows are judged alike."""
    rows = _packed(documents)
    quality = language_model.QualityFilter(rows, read_table(spark, base_dir, "labels"))
    return _unpacked(quality.judge(rows).where("accepted"), documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by id and text, so a repeated row stays once and rows without
    an id take part like others. Texts without words are near copies of each other."""
    rows = _packed(documents).withColumns({"_row": F.xxhash64("doc_id", "text"), "_check": F.xxhash64(F.lit(1), "doc_id", "text")})
    groups = simhash.near_duplicates(rows, key="_row")
    kept = groups.where("_row = component_id").select("_row").distinct()
    return _unpacked(rows.join(kept, "_row", "left_semi").dropDuplicates(["_row", "_check"]), documents)


def drop_contaminated(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Drop every document that holds ten words in a row of a benchmark item, repeated rows alike."""
    found = decontamination.benchmark_words(_packed(documents), read_table(spark, base_dir, "benchmark"), keep_text=True)
    return _unpacked(found.where("n_hit = 0"), documents)


def replace_personal_data(spark: SparkSession, documents: DataFrame, base_dir: str, key: str = "corpus") -> DataFrame:
    """Replace personal data and secrets, in repeated rows alike; ``key`` should come from a secret store."""
    return _unpacked(surrogates.replace_personal_data(_packed(documents), key), documents)


def encode(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents as ``piece_ids`` instead of texts. If they have a column of that
    name, it stays, and the new one gets an underscore at its end."""
    to = "piece_ids"
    while to in documents.columns:
        to += "_"
    rows = pieces.encode(_packed(documents), pieces.Pieces(pieces.model_path()))
    return rows.select(*_columns(documents.drop("text")), F.col("piece_ids").alias(to))
