"""Benchmark passages found in training documents by Wu-Manber search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from cuvee.llm import tokens
from cuvee.llm.storage import stored

WINDOW_WORDS = 10
LANE_WORDS = 512


class BlockShiftSearch:
    """Wu-Manber search for many patterns of the same number of words.

    Words stand for the letters of the classic method. The last two words under the
    search window (the block) tell how far the window can move without missing a
    pattern; where that is nowhere, the block's bucket lists the patterns that end so,
    and their text is compared with the document's."""

    def __init__(self, patterns: Iterable[bytes], length: int) -> None:
        self.length = length
        self.width = min(2, length)
        self.patterns = sorted(patterns)
        joined = pa.array([p.decode() for p in self.patterns], pa.string())
        found = tokens.words(joined, tokens.ALNUM_WORDS)
        hashes = tokens.span_hashes(found.text, found.start, found.end).reshape(-1, length)
        blocks = self._blocks(hashes)
        places = blocks.shape[1]
        shift = np.repeat(np.arange(places)[None, ::-1], len(blocks), axis=0)
        order = np.lexsort((shift.ravel(), blocks.ravel()))
        self.blocks, first = np.unique(blocks.ravel()[order], return_index=True)
        self.shifts = shift.ravel()[order][first]
        self.farthest = places
        #: Suffix buckets: the last block of a pattern -> the texts of the patterns.
        self.buckets: dict[int, dict[bytes, int]] = defaultdict(dict)
        for number, (last, text) in enumerate(zip(blocks[:, -1].tolist(), self.patterns, strict=True)):
            self.buckets[last][text] = number

    def _blocks(self, hashes: np.ndarray) -> np.ndarray:
        if self.width == 1:
            return hashes
        return tokens.mixed(hashes[..., :-1] * np.uint64(3) + hashes[..., 1:])

    def find(self, found: tokens.Words) -> list[tuple[int, int]]:
        """(first word, pattern number) of each occurrence."""
        blocks = self._blocks(tokens.span_hashes(found.text, found.start, found.end))
        # Each lane is a stretch of end positions; all lanes move at once, each by its own shift.
        row_first, row_last = found.row[:-1] + self.length, found.row[1:]
        counts = np.maximum(0, -(-(row_last - row_first + 1) // LANE_WORDS))
        lane_row = np.repeat(np.arange(len(counts)), counts)
        lane_number = np.arange(len(lane_row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = row_first[lane_row] + lane_number * LANE_WORDS  # one past the window's last word
        stop = np.minimum(at + LANE_WORDS - 1, row_last[lane_row])
        ends = []
        while len(at):
            block = blocks[at - self.width]
            place = np.minimum(np.searchsorted(self.blocks, block), len(self.blocks) - 1)
            shift = np.where(self.blocks[place] == block, self.shifts[place], self.farthest)
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            live = at <= stop
            at, stop = at[live], stop[live]
        hits = []
        text = memoryview(found.text.tobytes())
        for end in np.concatenate(ends).tolist() if ends else []:
            first = end - self.length
            bucket = self.buckets.get(int(blocks[end - self.width]), {})
            number = bucket.get(bytes(text[found.start[first] : found.end[end - 1]]))
            if number is not None:
                hits.append((first, number))
        return hits


def item_windows(item_ids: list, texts: list[str | None], length: int = WINDOW_WORDS) -> dict[int, dict[bytes, set]]:
    """Number of words -> window text -> items with it. An item of fewer words than ``length`` is one window."""
    out: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    found = tokens.words(pa.array(texts, pa.string()), tokens.ALNUM_WORDS)
    text = found.text.tobytes()
    for item, first, last in zip(item_ids, found.row[:-1].tolist(), found.row[1:].tolist(), strict=True):
        size = min(length, last - first)
        for k in range(first, last - size + 1 if size else first):
            out[size][text[found.start[k] : found.end[k + size - 1]]].add(item)
    return {size: dict(windows) for size, windows in out.items()}


#: Column -> its type in Spark and in Arrow.
FOUND = {
    "_spans": (ArrayType(IntegerType()), pa.list_(pa.int32())),
    "_items": (ArrayType(StringType()), pa.list_(pa.string())),
    "_n_words": (LongType(), pa.int64()),
}


def _merged(flat: list[int]) -> list[int]:
    """(first, size, first, size, ...) of the same stretches without overlap."""
    out: list[int] = []
    for first, size in sorted(zip(flat[::2], flat[1::2], strict=True)):
        if out and first <= out[-2] + out[-1]:
            out[-1] = max(out[-1], first + size - out[-2])
        else:
            out += [first, size]
    return out


def _search(documents: DataFrame, windows: dict[int, dict[bytes, set]], text: str, keep_text: bool) -> DataFrame:
    """Add the words and items of the given windows to the columns of ``FOUND``."""
    shared = documents.sparkSession.sparkContext.broadcast(windows)
    kept = [f for f in documents.schema.fields if f.name not in FOUND and (keep_text or f.name != text)]
    names = [*(f.name for f in kept), *FOUND]
    schema = StructType([*kept, *(StructField(name, kind) for name, (kind, _) in FOUND.items())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [(BlockShiftSearch(w, size), [w[p] for p in sorted(w)]) for size, w in shared.value.items() if size]
        for batch in tokens.slices(batches, text):
            words = tokens.words(batch.column(text), tokens.ALNUM_WORDS)
            spans, items = batch.column("_spans").to_pylist(), batch.column("_items").to_pylist()
            for one, owners in searches:
                hits = one.find(words)
                rows = np.searchsorted(words.row, [first for first, _ in hits], side="right") - 1
                for row, (first, number) in zip(rows.tolist(), hits, strict=True):
                    spans[row] += [first - int(words.row[row]), one.length]
                    items[row] += [str(i) for i in owners[number] if i is not None]
            new = [[_merged(x) for x in spans], [sorted(set(x)) for x in items], np.diff(words.row)]
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(x, kind) for x, (_, kind) in zip(new, FOUND.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.mapInArrow(search, schema)


def benchmark_words(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    keep_text: bool = False,
    length: int = WINDOW_WORDS,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """The documents with ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark window) and ``hit_items`` (ids of the items found, as sorted strings).

    ``benchmark`` has ``item_id`` and ``text``. Its windows are sent to every task, so
    it is searched in blocks of about ``block_bytes``, one after the other, however
    large it is. A null or wordless text has no words and no hits; windows of items
    without an id count as hits but name no item. Columns of the same names are replaced."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    columns = [c for c in documents.columns if c not in ("n_words", "n_hit", "hit_items", *FOUND)]
    rows = documents.select(*(F.col(f"`{c}`") for c in columns))
    rows = rows.withColumns({"_spans": F.array().cast("array<int>"), "_items": F.array().cast("array<string>")})
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = item_windows([r["item_id"] for r in own], [r["text"] for r in own], length)
        last = block == blocks - 1
        rows = _search(rows, windows, text, keep_text or not last)
        rows = rows if last else stored(rows, "decontamination")
    sizes = F.filter("_spans", lambda x, i: i % 2 == 1)
    return rows.select(
        *(F.col(f"`{c}`") for c in columns if keep_text or c != text),
        F.col("_n_words").alias("n_words"),
        F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_hit"),
        F.col("_items").alias("hit_items"),
    )
