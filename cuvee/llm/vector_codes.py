"""Short codes for vectors: product quantisation in whole numbers.

Vectors are cut into parts, and each part position has a codebook. Points lie in blocks
that are sorted along a Hilbert curve, so that neighbours share a block. A block keeps its
bounding box and the sums of its points. The box rules most codebook entries out at once,
and where it leaves one, the sums stand for all points of the block."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.storage import stored

BLOCK = 32
CHUNK_ROWS = 50_000
#: Larger whole numbers could overflow 64-bit sums of squares.
LARGEST = 1 << 26


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of non-negative whole points (rows) along a Hilbert curve through their box.

    John Skilling's transform, for all points at once. Only the leading bits of at most 62
    columns count, which is enough to bring neighbours together."""
    points = points[:, :62].astype(np.int64)
    size = points.shape[1]
    bits = max(1, min(8, 62 // size))
    x = (points >> max(0, int(points.max(initial=0)).bit_length() - bits)).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(size):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, size):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(size):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def _blocks(points: np.ndarray) -> dict[str, np.ndarray]:
    """One part of many vectors as sorted blocks; the last block is filled up with its last point."""
    order = np.argsort(hilbert_keys(points - points.min(0)), kind="stable")
    filled = np.concatenate([order, np.full(-len(order) % BLOCK, order[-1])])
    blocks = points[filled].reshape(-1, BLOCK, points.shape[1])
    starts = np.arange(0, len(order), BLOCK)
    return {
        "order": order.astype(np.int64),
        "points": blocks.astype(np.int64),
        "low": blocks.min(1).astype(np.int64),
        "high": blocks.max(1).astype(np.int64),
        "sums": np.add.reduceat(points[order], starts, axis=0).astype(np.int64),
    }


def _shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """(block, entry) -> whether the entry can be the nearest one of a point in the block's box."""
    below, above = low[:, None] - book, book - high[:, None]
    near = (np.maximum(np.maximum(below, above), 0) ** 2).sum(-1)
    far = (np.maximum(np.abs(book - low[:, None]), np.abs(book - high[:, None])) ** 2).sum(-1)
    return near <= far.min(1, keepdims=True)


def _nearest(points: np.ndarray, listed: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every point of some blocks; the lower entry wins ties.

    Blocks with shortlists of like length are worked out together. Entries behind a shorter
    list are further away than those on it, so they change nothing."""
    entry = np.zeros(points.shape[:2], np.int64)
    distance = np.zeros(points.shape[:2], np.int64)
    first = np.argsort(~listed, axis=1, kind="stable")
    width = np.minimum(-(-listed.sum(1) // 4) * 4, len(book))
    for w in np.unique(width):
        for own in np.array_split(at := np.flatnonzero(width == w), -(-len(at) // 1024)):
            short = first[own, :w]
            apart = ((points[own][:, :, None] - book[short][:, None]) ** 2).sum(-1)
            best = apart.argmin(-1)
            entry[own] = np.take_along_axis(short, best, axis=1)
            distance[own] = np.take_along_axis(apart, best[:, :, None], axis=2)[:, :, 0]
    return entry, distance


def _totals(blocks: dict[str, np.ndarray], book: np.ndarray) -> np.ndarray:
    """Per entry, the number of its points and their sums."""
    rows, size = len(blocks["order"]), book.shape[1]
    listed = _shortlists(blocks["low"], blocks["high"], book)
    sure = listed.sum(1) == 1
    held = np.minimum(BLOCK, rows - np.arange(0, rows, BLOCK))
    out = np.zeros((len(book), size + 1), np.int64)
    np.add.at(out, listed[sure].argmax(1), np.column_stack([held[sure], blocks["sums"][sure]]))
    entry, _ = _nearest(blocks["points"][~sure], listed[~sure], book)
    real = np.arange(BLOCK) < held[~sure][:, None]
    np.add.at(out[:, 0], entry[real], 1)
    np.add.at(out[:, 1:], entry[real], blocks["points"][~sure][real])
    return out


def _codes(blocks: dict[str, np.ndarray], book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every vector's part, in the vectors' order."""
    order = blocks["order"]
    entry, distance = _nearest(blocks["points"], _shortlists(blocks["low"], blocks["high"], book), book)
    out = np.empty((2, len(order)), np.int64)
    out[0, order], out[1, order] = entry.ravel()[: len(order)], distance.ravel()[: len(order)]
    return out[0], out[1]


_ARRAYS = ("order", "points", "low", "high", "sums")


def _pack(batches: Iterator[pa.RecordBatch], parts: int, scale: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def row() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        held.clear()
        values = table.column("vector").chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
        whole = np.floor(values * scale)
        if np.abs(whole).max() >= LARGEST:
            raise ValueError(f"vector components must stay below {LARGEST / scale:g}")
        own = [_blocks(p) for p in np.split(whole.astype(np.int64), parts, axis=1)]
        rows = table.column("row").chunk(0)
        columns = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)]
        columns += [pa.array([[b[name].tobytes() for b in own]], pa.list_(pa.binary())) for name in _ARRAYS]
        return pa.RecordBatch.from_arrays(columns, ["rows", *_ARRAYS])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK_ROWS:
            yield row()
    if held:
        yield row()


def _unpacked(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.Array, list[dict[str, np.ndarray]]]]:
    """The rows of each chunk and the blocks of its parts."""
    shapes = {"order": (-1,), "points": (-1, BLOCK, size)}
    for k in range(batch.num_rows):
        chunk = {name: batch.column(name)[k].as_py() for name in _ARRAYS}
        yield batch.column("rows")[k].values, [
            {name: np.frombuffer(chunk[name][p], np.int64).reshape(shapes.get(name, (-1, size))) for name in _ARRAYS}
            for p in range(len(chunk["order"]))
        ]


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def compress(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """The other columns of every vector in ``row``, its ``code`` (one entry number for each
    part) and ``error`` (squared distance to what the code stands for), and the codebooks
    (part, entry, component).

    A component x counts as floor(``scale`` * x). Codebooks start as the parts of the vectors
    with the ``entries`` smallest keys. Each round gives every part to the nearest entry, the
    lower one on ties, and moves each entry to the mean of its parts, rounded down; an entry
    without parts stays. All arithmetic is exact, so the result doesn't depend on how the
    rows are dealt out. Only codebooks and their sums reach the driver.

    Vectors that are null, empty or hold null, NaN or infinity are left out, and so are those
    of another length than the first one's, which ``parts`` must divide. Repeated rows and
    keys count every time. An empty table gives no rows and empty codebooks. Components of
    262,144 or more (at the usual scale) raise an error, because sums could overflow."""
    spark = vectors.sparkSession
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector]
    rows = vectors.select(F.struct(*others).alias("row"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    rows = rows.where(_usable(F.col("vector")))
    first_key = F.col("row").getField(key).asc_nulls_last()
    start = [r["vector"] for r in rows.orderBy(first_key, "vector").limit(entries).select("vector").collect()]
    length = len(start[0]) if start else parts
    if length % parts:
        raise ValueError(f"{parts} equal parts can't be cut from {length} components")
    size = length // parts
    start = np.floor(np.array([v for v in start if len(v) == length], float).reshape(-1, parts, size) * scale)
    books = start.astype(np.int64).transpose(1, 0, 2)

    kind = rows.schema["row"].dataType.simpleString()
    schema = f"rows array<{kind}>, " + ", ".join(f"{name} array<binary>" for name in _ARRAYS)
    chunks = stored(
        rows.where(F.size("vector") == length).mapInArrow(lambda batches: _pack(batches, parts, scale), schema), "vector-blocks"
    )

    for _ in range(rounds if len(start) else 0):

        def totals(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            out = np.zeros((parts, books.shape[1], size + 1), np.int64)
            for batch in batches:
                for _, own in _unpacked(batch, size):
                    out += np.stack([_totals(blocks, book) for blocks, book in zip(own, books)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(out.size)), pa.array(out.ravel())], ["cell", "total"])

        summed = chunks.select(*_ARRAYS, "rows").mapInArrow(totals, "cell long, total long").groupBy("cell").agg(F.sum("total"))
        found = np.zeros(books.shape[:2] + (size + 1,), np.int64)
        for cell, total in summed.collect():
            found.ravel()[cell] = total
        count = found[:, :, :1]
        books = np.where(count > 0, found[:, :, 1:] // np.maximum(count, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own_rows, own in _unpacked(batch, size):
                done = [_codes(blocks, book) for blocks, book in zip(own, books)]
                code = np.stack([entry for entry, _ in done], axis=1).astype(np.int32)
                ends = pa.array(np.arange(0, code.size + 1, parts, dtype=np.int32))
                columns = [own_rows, pa.ListArray.from_arrays(ends, pa.array(code.ravel())), pa.array(sum(d for _, d in done))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "code", "error"])

    return chunks.mapInArrow(encode, f"row {kind}, code array<int>, error long"), books
