"""Turn a raw sample table into the (label, features) table a model needs.

Each step is a projection or a filter, so Catalyst collapses the chain into
one narrow stage over the scan, prunes unused columns and pushes the
null checks down to Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.columns import all_finite, all_present, is_whole_in_range
from cuvee.schema import FEATURE_ORDER, LABEL, QUALITY


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``old -> new``; a name the table lacks is ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def select_columns(
    df: DataFrame,
    label: str | None = LABEL,
    features: Sequence[str] = FEATURE_ORDER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Keep ``keep``, the label and the features, in that order.

    Naming a column the table lacks raises Spark's analysis error.
    """
    cols = [*keep, *([label] if label else []), *features]
    return df.select(*[F.col(f"`{c}`") for c in cols])


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns``; infinity is kept."""
    return df.where(all_present(columns))


def assemble_features(
    df: DataFrame, features: Sequence[str] = FEATURE_ORDER, out: str = "features"
) -> DataFrame:
    """Add ``out``: an array of the feature values as doubles, in the given order."""
    return df.withColumn(out, F.array(*[F.col(f"`{c}`").cast("double") for c in features]))


def prepare(
    df: DataFrame,
    label: str | None = LABEL,
    features: Sequence[str] = FEATURE_ORDER,
    rename: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
    assemble: bool = True,
) -> DataFrame:
    """Rename, select, drop incomplete rows and (optionally) assemble features.

    With ``rename=None`` the table's ``quality`` column becomes the label.
    """
    if rename is None:
        rename = {QUALITY: LABEL} if label == LABEL else {}
    out = select_columns(rename_columns(df, rename), label, features, keep)
    out = drop_incomplete(out, [*([label] if label else []), *features])
    if assemble:
        out = assemble_features(out, features).select(
            *keep, *([label] if label else []), "features"
        )
    return out


def training_rows(
    df: DataFrame,
    features: Sequence[str] = FEATURE_ORDER,
    label: str = QUALITY,
) -> DataFrame:
    """Rows a classifier may learn from: finite features and a whole label from 1 to 10."""
    return df.where(all_finite(features) & is_whole_in_range(label))


def evaluation_rows(
    df: DataFrame,
    features: Sequence[str] = FEATURE_ORDER,
    label: str = QUALITY,
) -> DataFrame:
    """Rows a model can be scored and judged on: finite label and features.

    Fractional or out-of-range labels stay; they count as misses.
    """
    return df.where(all_finite([label, *features]))
