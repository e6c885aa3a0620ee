"""Connected components of large graphs of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.storage import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
    return least.select("_a", F.least("_a", "_least").alias("_least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with over any
    number of steps, for every node that is not itself the smallest.

    ``links`` has two columns of long numbers; links with a null or of a node with
    itself count for nothing. Two steps alternate: each node's larger neighbours are
    hung onto the smallest one, then its smaller neighbours are, until every component
    is a star. The rounds grow with the logarithm of a component's size. No group is
    ever gathered: a step is a minimum by key and a join, and each round's links are
    checkpointed."""
    now = stored(links.toDF("a", "b").where("a != b").distinct(), "links")
    mark = None
    while True:
        both = now.union(now.select("b", "a"))
        larger = both.join(_smallest_neighbour(both), F.col("a") == F.col("_a")).where("b > a")
        down = larger.select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        least = _smallest_neighbour(down)
        smaller = down.join(least, F.col("a") == F.col("_a")).where("b != _least").select(F.col("b").alias("a"), "_least")
        now = smaller.union(least).distinct().toDF("a", "b").checkpoint()
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            return now.toDF("node", "component")
        mark = found


def groups_in(close: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows and columns with a true cell, and for each a column that stands for its group,
    the rows and columns that true cells connect."""
    rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    close = close[np.ix_(rows, columns)]
    of_column, none = np.arange(len(columns)), len(columns)
    while True:
        of_row = np.where(close, of_column, none).min(1)
        lower = np.where(close, of_row[:, None], none).min(0)
        if (lower == of_column).all():
            return rows, columns[of_row], columns, columns[of_column]
        of_column = lower
