"""Near-duplicate embeddings by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.components import components, groups_in
from cuvee.llm.storage import stored


@dataclass
class Forest:
    """Trees that split vectors by random directions. ``cuts`` maps (tree, node) to the
    two ends of the overlap: vectors between them go to both sides. Node k has the
    children 2k and 2k + 1; nodes without a cut are leaves."""

    cuts: dict[tuple[int, int], tuple[float, float]]
    trees: int

    @staticmethod
    def direction(tree: int, node: int, size: int) -> np.ndarray:
        return np.random.default_rng([tree, node]).standard_normal(size)

    @classmethod
    def grown(cls, sample: np.ndarray, depth: int, trees: int, overlap: float) -> Forest:
        forest = cls({}, trees)
        for tree in range(trees):
            todo = [(1, sample)]
            while todo:
                node, own = todo.pop()
                if node >= 1 << depth or len(own) < 16:
                    continue
                along = own @ cls.direction(tree, node, sample.shape[1])
                low, high = np.quantile(along, [0.5 - overlap, 0.5 + overlap])
                forest.cuts[tree, node] = (low, high)
                todo += [(2 * node, own[along <= high]), (2 * node + 1, own[along >= low])]
        return forest

    def route(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, indices of its vectors); a leaf's number holds its tree and node."""
        for tree in range(self.trees):
            todo = [(1, np.arange(len(vectors)))]
            while todo:
                node, own = todo.pop()
                cut = self.cuts.get((tree, node))
                if cut is None:
                    yield node * self.trees + tree, own
                elif len(own):
                    along = vectors[own] @ self.direction(tree, node, vectors.shape[1])
                    todo += [(2 * node, own[along <= cut[1]]), (2 * node + 1, own[along >= cut[0]])]


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors in double precision at length 1; they have one dimension and are not zero."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links_in_leaf(
    leaf: int, unit: np.ndarray, sizes: np.ndarray, leaves: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a leaf, the vectors that it links with and shares no earlier
    leaf with; and (vector, vector) pairs that connect what the leaf's links connect."""
    counts, pairs = np.zeros(len(unit), np.int64), [np.zeros((0, 2), np.int64)]
    earlier = np.where(leaves < leaf, leaves, -1)
    for k in range(0, len(unit), 512):
        close = unit[k : k + 512] @ unit.T >= least
        close[np.arange(len(close)), np.arange(k, k + len(close))] = False
        one, other = np.nonzero(close)
        if not len(one):
            continue
        for c in range(0, len(one), 50_000):
            i, j = one[c : c + 50_000] + k, other[c : c + 50_000]
            shared = np.zeros(len(i), bool)
            for column in earlier.T:
                own = column[i]
                shared |= ((own[:, None] == earlier[j]) & (own >= 0)[:, None]).any(1)
            np.add.at(counts, i[~shared], sizes[j[~shared]])
        rows, of_row, columns, of_column = groups_in(close)
        pairs += [np.stack([rows + k, of_row], axis=1), np.stack([columns, of_column], axis=1)]
    return counts, np.concatenate(pairs)


def similar_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    least: float = 0.9,
    trees: int = 12,
    leaf_rows: int = 2000,
    overlap: float = 0.06,
    sample_rows: int = 20_000,
) -> DataFrame:
    """``key``, ``n_links`` (other vectors at a cosine of ``least`` or more),
    ``component_id`` (the smallest key reachable over links) and ``kept`` of every row.

    Equal vectors count once and are never compared. The others go down ``trees`` trees
    of random splits, fitted on a sample of about ``sample_rows``; near a split they go
    to both sides. Vectors that share a leaf are compared in double precision, so no link
    is false, and a few may be missed. Each leaf returns sums and a few links for a vector,
    not pairs; a pair that shares several leaves counts in the first. Vectors that are
    null, empty, zero or hold null, NaN or infinity link with nothing, nor do vectors
    of unequal length. Keys are unique whole numbers; rows without one come back unlinked."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull(), F.lit(False))
    good = rows.where(valid)
    classes = stored(good.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("n")), "vector-classes")
    forests = {}
    for size, total in [tuple(r) for r in classes.groupBy(F.size("vector")).count().collect()]:
        own = classes.where(F.size("vector") == size)
        some = F.pmod(F.xxhash64("first"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_rows / total))
        sample = own.where(some).select(F.col("vector").cast("array<float>")).toArrow().column(0)
        depth = max(0, int(np.ceil(np.log2(total / leaf_rows))))
        forests[size] = Forest.grown(_unit(sample), depth, trees, overlap) if len(sample) else Forest({}, trees)
    shared = spark.sparkContext.broadcast(forests)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(lengths):
                own = batch.take(pa.array(np.flatnonzero(lengths == size)))
                routed = list(shared.value[int(size)].route(_unit(own.column("vector"))))
                leaf = np.concatenate([np.full(len(at), leaf) for leaf, at in routed])
                at = np.concatenate([at for _, at in routed])
                order = np.argsort(at, kind="stable")
                counts = np.bincount(at, minlength=own.num_rows)
                leaves = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(leaf[order])
                )
                for k in range(0, len(at), 10_000):
                    part = pa.array(at[k : k + 10_000])
                    columns = [pa.array(np.full(len(part), int(size))), pa.array(leaf[k : k + 10_000]), leaves.take(part)]
                    yield pa.RecordBatch.from_arrays(
                        [*columns, *(own.column(c).take(part) for c in ("vector", "first", "n"))],
                        ["size", "leaf", "leaves", "vector", "first", "n"],
                    )

    def link(leaf: pa.Table) -> pa.Table:
        ids, lists = leaf.column("first").to_numpy(), leaf.column("leaves").combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        leaves = np.full((len(ids), lengths.max()), -1, np.int64)
        leaves[np.arange(lengths.max()) < lengths[:, None]] = lists.flatten().to_numpy()
        counts, pairs = _links_in_leaf(
            leaf.column("leaf")[0].as_py(), _unit(leaf.column("vector")), leaf.column("n").to_numpy(), leaves, least
        )
        pairs = np.unique(pairs, axis=0)
        some = np.flatnonzero(counts)
        return pa.table(
            {
                "a": np.concatenate([ids[pairs[:, 0]], ids[some]]),
                "b": np.concatenate([ids[pairs[:, 1]], ids[some]]),
                "n": np.concatenate([np.zeros(len(pairs), np.int64), counts[some]]),
            }
        )

    dealt = classes.mapInArrow(deal, "size long, leaf long, leaves array<long>, vector array<double>, first long, n long")
    found = stored(dealt.groupBy("size", "leaf").applyInArrow(link, "a long, b long, n long"), "vector-links")
    linked = found.groupBy(F.col("a").alias("_a")).agg(F.sum("n").alias("_links"))
    of_class = (
        classes.join(linked, F.col("first") == F.col("_a"), "left")
        .join(components(found.select("a", "b")), F.col("first") == F.col("node"), "left")
        .select(
            F.col("vector").alias("_vector"),
            (F.coalesce("_links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    linked_rows = good.join(of_class, F.col("vector") == F.col("_vector")).select("id", "n_links", "component_id")
    others = rows.where(~valid).select("id", F.lit(0).cast("long"), "id")
    return linked_rows.union(others).select(
        F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
