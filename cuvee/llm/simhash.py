"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm import tokens
from cuvee.llm.components import components, groups_in
from cuvee.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprints(column: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text: a bit is set if it is set in over half of
    the hashes of the text's shingles, repeats included. A text of fewer words than a
    shingle is one shingle; one without words, or null, has fingerprint 0."""
    found = tokens.words(column, tokens.SPACED_WORDS)
    sizes = np.diff(found.row)
    counts = np.where(sizes > 0, np.maximum(sizes - shingle + 1, 1), 0)
    starts = np.cumsum(counts) - counts
    first = np.repeat(found.row[:-1] - starts, counts) + np.arange(counts.sum())
    last = first + np.repeat(np.minimum(sizes, shingle), counts) - 1
    text, digest = found.text.tobytes().replace(b"\xff", b"\0"), xxhash.xxh64_intdigest
    spans = zip(found.start[first].tolist(), found.end[last].tolist(), strict=True)
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in spans), np.uint64, len(first))
    out = np.zeros(len(sizes), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, starts[some], axis=0, dtype=np.int32)
        packed = np.packbits(2 * ones > counts[some, None], axis=1, bitorder="little")
        out[some] = packed.view("<u8").ravel()
    return out


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class VantageTree:
    """A vantage-point tree over a sample of fingerprints, whose leaves are shards.

    Each inner node has a fingerprint as its vantage point and a radius: fingerprints
    within the radius go to the near side, the others to the far side."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 0) -> None:
        self.nodes: list[tuple[int, int, int, int]] = []  # vantage point, radius, near and far child
        self.leaves = 0
        self.root = self._grow(np.unique(sample), leaves, np.random.default_rng(seed))

    def _grow(self, own: np.ndarray, leaves: int, rng: np.random.Generator) -> int:
        """Index of a node, or -1 - n for leaf n."""
        if leaves > 1 and len(own) > 2:
            vantage = own[rng.integers(len(own))]
            away = distance(own, vantage)
            radius = int(np.median(away))
            if (away > radius).any():
                at = len(self.nodes)
                self.nodes.append((0, 0, 0, 0))
                near = self._grow(own[away <= radius], leaves - leaves // 2, rng)
                far = self._grow(own[away > radius], leaves // 2, rng)
                self.nodes[at] = (int(vantage), radius, near, far)
                return at
        self.leaves += 1
        return -self.leaves

    def route(self, prints: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, bool]]:
        """(leaf, indices, home): each fingerprint has one home leaf, and visits each
        later leaf that can hold a fingerprint within ``reach`` of it. Of two linked
        fingerprints, the one with the earlier home so visits the other's."""
        todo = [(self.root, np.arange(len(prints)), True)]
        while todo:
            at, own, home = todo.pop()
            if not len(own):
                continue
            if at < 0:
                yield -1 - at, own, home
                continue
            vantage, radius, near, far = self.nodes[at]
            away = distance(prints[own], np.uint64(vantage)).astype(int)
            if home:
                todo += [(near, own[away <= radius], True), (far, own[away > radius], True)]
                todo.append((far, own[(away <= radius) & (away + reach > radius)], False))
            else:
                todo += [(near, own[away - reach <= radius], False), (far, own[away + reach > radius], False)]


def linked(own: np.ndarray, others: np.ndarray, reach: int, rng: np.random.Generator, block: int = 512) -> Iterator[np.ndarray]:
    """Links (an array of two columns) that connect all of ``others`` and ``own`` that lie within ``reach``."""
    if not len(own) or not len(others):
        return
    if len(own) > block:
        vantage = own[rng.integers(len(own))]
        away = distance(own, vantage).astype(int)
        radius = int(np.median(away))
        if (away > radius).any():
            of = distance(others, vantage).astype(int)
            yield from linked(own[away <= radius], others[of - reach <= radius], reach, rng, block)
            yield from linked(own[away > radius], others[of + reach > radius], reach, rng, block)
            return
    for k in range(0, len(others), 4096):
        part = others[k : k + 4096]
        close = distance(part[:, None], own[None, :]) <= reach
        close &= part[:, None] != own[None, :]
        if close.any():
            rows, of_row, columns, of_column = groups_in(close)
            yield np.stack([part[rows], own[of_row]], axis=1)
            yield np.stack([own[columns], own[of_column]], axis=1)


def _with_fingerprints(documents: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, "text"):
            prints = fingerprints(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints)], ["key", "print"])

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(hashed, "key long, print long")


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    leaf_rows: int = 16_384,
    sample_rows: int = 50_000,
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row: the
    smallest key that fingerprints at ``max_bits`` or fewer differing bits connect it
    with, itself included.

    Equal fingerprints count once. A vantage-point tree over a sample of at most about
    ``sample_rows`` fingerprints deals them into shards of about ``leaf_rows``; every
    fingerprint also visits the shards that its neighbourhood reaches into, so no pair
    is missed whatever the sample. Each shard is searched with a tree of its own and
    returns links in the number of its rows, however dense a group is. Keys are whole
    numbers; rows with a repeated key are rows like any other, and null keys never name
    a component that has others. An empty table gives an empty result."""
    spark = documents.sparkSession
    prints = stored(_with_fingerprints(documents, key, text, shingle), "fingerprints")
    classes = stored(prints.groupBy("print").agg(F.min("key").alias("first")), "fingerprint-classes")
    total = classes.count()
    some = F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_rows / max(total, 1)))
    sample = classes.where(some).select("print").toArrow().column(0).to_numpy().view(np.uint64)
    tree = spark.sparkContext.broadcast(VantageTree(sample, -(-total // leaf_rows)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for leaf, at, home in tree.value.route(own.view(np.uint64), max_bits):
                columns = [np.full(len(at), leaf), own[at], np.full(len(at), home)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["leaf", "print", "home"])

    def link(shard: pa.Table) -> pa.Table:
        own = shard.column("print").to_numpy().view(np.uint64)
        home = shard.column("home").to_numpy()
        found = [np.zeros((0, 2), np.uint64), *linked(own[home], own, max_bits, np.random.default_rng(0))]
        links = np.unique(np.concatenate(found), axis=0).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    routed = classes.select("print").mapInArrow(deal, "leaf long, print long, home boolean")
    groups = components(routed.groupBy("leaf").applyInArrow(link, "a long, b long"))
    labelled = classes.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = labelled.join(least, "component").select(F.col("print").alias("_print"), "component_id")
    return prints.join(of_print, F.col("print") == F.col("_print")).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
