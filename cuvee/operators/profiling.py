"""Per-measurement statistics: summaries, quantiles, drift, correlation, outliers.

Statistics are wide single-pass aggregations (one aggregate per column),
which Spark combines map-side; per-column results are then unpivoted.
Only finite values count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.columns import is_finite, is_present
from cuvee.operators.quality import tag_splits
from cuvee.schema import MEASUREMENTS

PSI_FLOOR = 0.0001


def _finite(c: str):
    return F.when(is_finite(c), F.col(f"`{c}`"))


def _unpivot_structs(fields: Sequence[str], make) -> F.Column:
    return F.explode(F.array(*[make(c) for c in fields]))


def feature_summary(tables: Mapping[str, DataFrame], columns: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Per (split, column): n, mean, sample stddev (null below 2 values), min, max."""
    tagged = tag_splits(tables, columns)
    aggs = []
    for c in columns:
        v = _finite(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = tagged.groupBy("split").agg(*aggs)
    cols = _unpivot_structs(
        columns,
        lambda c: F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}__n`").alias("n"),
            F.col(f"`{c}__mean`").alias("mean"),
            F.col(f"`{c}__sd`").alias("stddev"),
            F.col(f"`{c}__min`").alias("min"),
            F.col(f"`{c}__max`").alias("max"),
        ),
    )
    out = wide.select("split", cols.alias("s")).select("split", "s.*")
    return out.withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev")))


def feature_quantiles(
    df: DataFrame,
    columns: Sequence[str] = MEASUREMENTS,
    probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged map-side), rank error 1/accuracy."""
    ps = [float(p) for p in probabilities]
    aggs = [F.percentile_approx(_finite(c), ps, accuracy).alias(c) for c in columns]
    wide = df.agg(*aggs)
    rows = _unpivot_structs(
        columns,
        lambda c: F.struct(F.lit(c).alias("column_name"), F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col(f"`{c}`").alias("value")).alias("pv")),
    )
    return (
        wide.select(rows.alias("r"))
        .select("r.column_name", F.explode("r.pv").alias("pv"))
        .select("column_name", F.col("pv.p").alias("p"), F.col("pv.value").alias("value"))
    )


def _long_values(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(extra..., column_name, value) for each finite value of each column."""
    values = _unpivot_structs(
        columns, lambda c: F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
    )
    return (
        df.select(*extra, values.alias("v"))
        .select(*extra, "v.column_name", "v.value")
        .where(is_finite("value"))
    )


def population_stability(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str] = MEASUREMENTS, bins: int = 10
) -> DataFrame:
    """PSI per column between ``expected`` (sets the bins) and ``actual``.

    Equal-width bins span the expected min..max; values outside go to the end
    bins.  Shares are floored at 0.0001.  Null when the expected values are all
    equal or a side is empty.
    """
    exp_long = _long_values(expected, columns)
    stats = exp_long.groupBy("column_name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n_exp")
    )
    width = (F.col("hi") - F.col("lo")) / bins
    both = exp_long.select(F.lit("e").alias("side"), "column_name", "value").unionByName(
        _long_values(actual, columns).select(F.lit("a").alias("side"), "column_name", "value")
    )
    # One row per measurement column: bounded by the schema, so broadcasting is safe.
    binned = both.join(F.broadcast(stats), on="column_name", how="left").select(
        "side",
        "column_name",
        F.when(
            F.col("hi") > F.col("lo"),
            F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / width), F.lit(0)), F.lit(bins - 1)),
        ).cast("int").alias("bin"),
    )
    counts = binned.groupBy("column_name", "side", "bin").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("side") == "e", F.col("n")).otherwise(0)).alias("train_n"),
        F.sum(F.when(F.col("side") == "a", F.col("n")).otherwise(0)).alias("test_n"),
        # A flat column has no bins (bin is null); it is flagged below and gets no PSI.
        F.map_from_entries(F.collect_list(F.when((F.col("side") == "e") & F.col("bin").isNotNull(), F.struct("bin", "n")))).alias("e"),
        F.map_from_entries(F.collect_list(F.when((F.col("side") == "a") & F.col("bin").isNotNull(), F.struct("bin", "n")))).alias("a"),
        F.max(F.col("bin").isNull()).alias("flat"),
    )
    def share(m, total, i):
        return F.greatest(F.coalesce(F.element_at(F.col(m), i), F.lit(0)) / F.col(total), F.lit(PSI_FLOOR))
    psi = F.aggregate(
        F.sequence(F.lit(0), F.lit(bins - 1)),
        F.lit(0.0),
        lambda acc, i: acc
        + (share("a", "test_n", i) - share("e", "train_n", i)) * F.log(share("a", "test_n", i) / share("e", "train_n", i)),
    )
    names = expected.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(per_col, on="column_name", how="left")
    ok = (F.col("train_n") > 0) & (F.col("test_n") > 0) & ~F.col("flat")
    return out.select(
        "column_name",
        F.coalesce(F.col("train_n"), F.lit(0)).cast("bigint").alias("train_n"),
        F.coalesce(F.col("test_n"), F.lit(0)).cast("bigint").alias("test_n"),
        F.when(ok, psi).alias("psi"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (a, b), a = b included, over rows with all columns finite.

    MLlib computes the matrix with one distributed pass (a tree aggregation
    of the rows' Gram matrix); only the k x k matrix reaches the driver.
    r(a, b) = r(b, a), r(a, a) = 1, and r is null when a column is constant or no row is complete.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    cols = list(columns)
    pred = F.lit(True)
    for c in cols:
        pred = pred & is_finite(c)
    rows = df.where(pred).select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    vec = VectorAssembler(inputCols=[f"c{i}" for i in range(len(cols))], outputCol="v").transform(rows)
    spread = rows.agg(*[F.stddev_pop(f"c{i}").alias(f"c{i}") for i in range(len(cols))]).first()
    # Without a complete row every spread is null, and so is every r.
    matrix = None if spread[0] is None else Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            const = not spread[i] or not spread[j]
            r = None if const else (1.0 if i == j else float(matrix[min(i, j), max(i, j)]))
            if r is not None and r != r:
                r = None
            out.append((a, b, r))
    return df.sparkSession.createDataFrame(out, "column_a string, column_b string, r double")


def outlier_values(
    df: DataFrame, columns: Sequence[str] = MEASUREMENTS, threshold: float = 4.0, keep: Sequence[str] = ("sample_id", "received_at")
) -> DataFrame:
    """(keep..., column_name, value, z) for values more than ``threshold`` sample sd from the mean.

    Infinite values are always reported, with z null.
    """
    values = _unpivot_structs(
        columns, lambda c: F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
    )
    long = df.select(*keep, values.alias("v")).select(*keep, "v.column_name", "v.value").where(is_present("value"))
    stats = (
        long.where(is_finite("value"))
        .groupBy("column_name")
        .agg(F.avg("value").alias("mu"), F.stddev_samp("value").alias("sd"))
    )
    # One row per measurement column: bounded by the schema, so broadcasting is safe.
    joined = long.join(F.broadcast(stats), on="column_name", how="left")
    infinite = F.abs(F.col("value")) == float("inf")
    flagged = infinite | (F.abs(F.col("value") - F.col("mu")) > threshold * F.col("sd"))
    return joined.where(flagged).select(
        *keep,
        "column_name",
        "value",
        F.when(~infinite, (F.col("value") - F.col("mu")) / F.col("sd")).alias("z"),
    )
