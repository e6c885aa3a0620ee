"""How far a difference between two models could be chance: bootstrap over samples.

Samples whose rows have the same labels and predictions count alike, so they are drawn
together: m samples, each drawn a Poisson(1) number of times, come up Poisson(m) times.
The work after one pass over the rows therefore grows with the kinds of samples alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.operators.metrics import metrics_from_confusion


def f1_difference(scored: DataFrame, sample: str = "sample_id", draws: int = 2000, seed: int = 0) -> DataFrame:
    """One row: rows, f1_a, f1_b, difference, and its 2.5th and 97.5th percentiles lower and upper.

    ``scored`` has a ``label`` and the predictions ``a`` and ``b`` of two models. Each draw takes
    as many samples as there are on average, with replacement and with all their rows, the same
    for both models. Without rows all figures but ``rows`` are null."""
    cells = scored.groupBy(sample, "label", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    kinds = cells.groupBy(sample).agg(F.array_sort(F.collect_list(F.struct("label", "a", "b", "n"))).alias("cells"))
    kinds = kinds.groupBy("cells").agg(F.count(F.lit(1)).alias("samples"))
    seeded = kinds.select("cells", "samples", F.xxhash64(F.lit(seed), "cells").alias("seed"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[float, float, float], np.ndarray] = {}
        for batch in batches:
            for kind in batch.to_pylist():
                times = np.random.default_rng(kind["seed"] % (1 << 64)).poisson(kind["samples"], draws)
                times = np.append(kind["samples"], times)  # draw 0 is the table as it is
                for cell in kind["cells"]:
                    key = (cell["label"], cell["a"], cell["b"])
                    total[key] = total.get(key, 0) + times * cell["n"]
        for (label, a, b), n in total.items():
            columns = [np.arange(draws + 1), *(np.full(draws + 1, x) for x in (label, a, b)), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["draw", "label", "a", "b", "n"])

    drawn = seeded.mapInArrow(draw, "draw long, label double, a double, b double, n long")
    sides = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("prediction")) for m in ("a", "b")]))
    confusion = drawn.select("draw", "label", "n", sides.alias("side")).groupBy("draw", "side.model", "label", "side.prediction")
    f1 = metrics_from_confusion(confusion.agg(F.sum("n").alias("n")), ("draw", "model"))
    per_draw = f1.groupBy("draw").agg(
        F.max("rows").alias("rows"), *[F.max(F.when(F.col("model") == m, F.col("f1"))).alias(f"f1_{m}") for m in ("a", "b")]
    )
    apart = F.col("f1_a") - F.col("f1_b")
    whole = F.col("draw") == 0
    return per_draw.agg(
        F.coalesce(F.max(F.when(whole, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows"),
        *[F.max(F.when(whole, c)).alias(name) for c, name in ((F.col("f1_a"), "f1_a"), (F.col("f1_b"), "f1_b"), (apart, "difference"))],
        F.percentile(F.when(~whole, apart), F.lit(0.025)).alias("lower"),
        F.percentile(F.when(~whole, apart), F.lit(0.975)).alias("upper"),
    )
