"""Ranked search for the documents that share most weighted terms with a query.

The index holds blocks of documents of like length. A block keeps one bit for each document
in every slice of a Bloom signature, so that a few byte operations tell for thousands of
documents which of a query's terms they may hold. Weighted sums of slices are upper bounds
of the scores. Only documents whose bound could still reach the best ones are scored
exactly, from the term counts that the block keeps as well."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.llm.storage import stored
from cuvee.llm.tokens import ALNUM_WORDS, mixed, slices, span_hashes, text_bytes, words
from cuvee.sources.tables import new_work_dir

SLICE_BYTES = 1 << 20
#: Slices that each entry of a signature sets, and bits for each entry of the fullest document.
HASHES, BITS = 4, 10
#: A term stands in a signature once for each of these counts that it reaches.
LEVELS = (1, 2, 4, 8)


def _cut(column: pa.Array) -> Iterator[pa.Array]:
    """The texts as they are, or one long text in pieces that end between words."""
    data, _ = text_bytes(column)
    if len(column) > 1 or len(data) <= 2 * SLICE_BYTES:
        yield column
        return
    first, gaps = 0, np.flatnonzero(ALNUM_WORDS[data] == 0)
    while first < len(data):
        at = np.searchsorted(gaps, first + SLICE_BYTES)
        last = int(gaps[at]) + 1 if at < len(gaps) else len(data)
        yield pa.array([data[first:last].tobytes()], pa.large_binary())
        first = last


def _summed(row: np.ndarray, term: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) in order, and their total times."""
    order = np.lexsort((term, row))
    row, term, times = row[order], term[order], times[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    starts = np.flatnonzero(new)
    return row[starts], term[starts], np.add.reduceat(times, starts) if len(starts) else times


def term_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, times) of every distinct term of each text; terms are 64-bit hashes."""
    found = []
    for part in _cut(column):
        w = words(part, ALNUM_WORDS)
        row = np.repeat(np.arange(len(part)), np.diff(w.row))
        found.append(_summed(row, span_hashes(w.text, w.start, w.end), np.ones(len(row), np.int64)))
    return found[0] if len(found) == 1 else _summed(*map(np.concatenate, zip(*found)))


def _places(term: np.ndarray, level: int, width: int) -> np.ndarray:
    """(hash function, term) -> the slice that an entry sets."""
    with np.errstate(over="ignore"):
        one = mixed(term + np.uint64(level) * np.uint64(0x9E3779B97F4A7C15))
    step = (one >> np.uint64(32)) | np.uint64(1)
    return ((one[None] % np.uint64(width) + np.arange(HASHES, dtype=np.uint64)[:, None] * (step % np.uint64(width))) % np.uint64(width)).astype(np.int64)


_INDEX = (
    "docs array<long>, n_docs long, n_terms long, width long, lengths binary, slices binary, "
    "terms binary, held binary, ends binary, ranks binary, times binary"
)


def _block(ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, times: np.ndarray, width: int) -> dict:
    """One row of the index; document d has the next ``sizes[d]`` of the terms."""
    doc = np.repeat(np.arange(len(ids)), sizes)
    bits = np.zeros((width, len(ids)), bool)
    for level in LEVELS:
        own = times >= level
        bits[_places(term[own], level, width), doc[own]] = True
    terms, rank = np.unique(term, return_inverse=True)
    ends = np.cumsum(sizes)
    lengths = np.add.reduceat(times, ends - sizes)
    return {
        "docs": ids,
        "n_docs": len(ids),
        "n_terms": int(lengths.sum()),
        "width": width,
        "lengths": lengths.astype(np.int64).tobytes(),
        "slices": np.packbits(bits, axis=1).tobytes(),
        "terms": terms.tobytes(),
        "held": np.bincount(rank, minlength=len(terms)).astype(np.int32).tobytes(),
        "ends": ends.astype(np.int64).tobytes(),
        "ranks": rank.astype(np.int32).tobytes(),
        "times": times.astype(np.int32).tobytes(),
    }


def _blocks(ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, times: np.ndarray) -> Iterator[dict]:
    """Blocks of documents whose numbers of terms lie within a factor of four."""
    starts = np.cumsum(sizes) - sizes
    entries = sum(np.add.reduceat(times >= level, starts, dtype=np.int64) for level in LEVELS)
    order = np.argsort(entries, kind="stable")
    kind = np.ceil(np.log2(entries[order] + 1) / 2).astype(int)
    for own in np.split(order, np.flatnonzero(np.diff(kind)) + 1):
        width = -(-int(entries[own].max()) * BITS // 64) * 64
        most = min(4096, max(8, (1 << 25) // width))
        for part in np.array_split(own, -(-len(own) // most)):
            at = np.repeat(starts[part] - np.cumsum(sizes[part]) + sizes[part], sizes[part]) + np.arange(sizes[part].sum())
            yield _block(ids[part], sizes[part], term[at], times[at], width)


def _index(batches: Iterator[pa.RecordBatch], gathered: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []

    def rows() -> Iterator[pa.RecordBatch]:
        for block in _blocks(*map(np.concatenate, zip(*held))):
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in block.items()})
        held.clear()

    for batch in slices(batches, "text", SLICE_BYTES):
        row, term, times = term_counts(batch.column("text"))
        own, sizes = np.unique(row, return_counts=True)
        if len(own):
            held.append((batch.column("id").to_numpy()[own], sizes, term, times))
        if sum(len(h[2]) for h in held) >= gathered:
            yield from rows()
    if held:
        yield from rows()


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text", gathered: int = 1_000_000) -> DataFrame:
    """The stored index of all documents with an id (a whole number) and at least one term.

    Terms are runs of 0-9, A-Z, a-z and all non-ASCII characters, with A-Z lower-cased.
    A task gathers about ``gathered`` term counts before it forms blocks of documents of like length."""
    rows = documents.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    return stored(
        rows.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(lambda batches: _index(batches, gathered), _INDEX),
        "search-index",
    )


@dataclass
class Queries:
    """Some queries: all their terms in order, and for each query the places of its terms there and how often it has them."""

    terms: np.ndarray
    own: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        found = [term_counts(pa.array([text], pa.string())) for text in texts]
        terms = np.unique(np.concatenate([term for _, term, _ in found]))
        return cls(terms, [(np.searchsorted(terms, term), times) for _, term, times in found])


def _document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """The number of documents that hold each term, from the blocks' own counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, held in zip(batch.column("terms"), batch.column("held")):
                own, held = np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(held.as_buffer(), np.int32)
                at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                total += np.where(own[at] == terms, held[at], 0)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    out = np.zeros(len(terms), np.int64)
    for term, n in index.select("terms", "held").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _gain(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """A term's share of its weight: it grows with its count, and slower in long documents."""
    return 1_000_000_000 * times // (1000 * times + 12 * damping)


class _Best:
    """The best (score, document) of each query so far; equal scores go by the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.score = np.zeros((queries, k), np.int64)
        self.doc = np.full((queries, k), np.iinfo(np.int64).min)

    def open(self, query: int, bound: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Whether documents with these bounds could still be among the best."""
        least, last = self.score[query, -1], self.doc[query, -1]
        return (bound > least) | ((bound == least) & (docs < last))

    def add(self, query: int, score: np.ndarray, docs: np.ndarray) -> None:
        score, docs = np.concatenate([self.score[query], score]), np.concatenate([self.doc[query], docs])
        order = np.lexsort((docs, -score))[: self.score.shape[1]]
        self.score[query], self.doc[query] = score[order], docs[order]


def _search_block(row: dict, queries: Queries, n_docs: int, n_terms: int, best: _Best) -> None:
    read = {name: np.frombuffer(row[name], kind) for name, kind in _KINDS.items()}
    docs, lengths, width = np.array(row["docs"], np.int64), read["lengths"], row["width"]
    slices_ = read["slices"].reshape(width, -1)
    damping = 75 + 25 * lengths * n_docs // n_terms
    seen = [np.bitwise_and.reduce(slices_[_places(queries.terms, level, width)], axis=0) for level in LEVELS]
    # What a term can add if it reaches one level but not the next.
    most = [_gain(np.minimum(lengths, high - 1), damping) for high in LEVELS[1:]] + [_gain(lengths, damping)]
    steps = np.diff(np.stack(most), axis=0, prepend=0)
    rank = np.minimum(np.searchsorted(read["terms"], queries.terms), len(read["terms"]) - 1)
    rank = np.where(read["terms"][rank] == queries.terms, rank, -1)
    keys = None

    for query, (terms, times) in enumerate(queries.own):
        weight = queries.weights[terms] * times
        if not weight.any():
            continue
        bits = [np.unpackbits(level[terms], axis=1, count=len(docs)) for level in seen]
        bound = sum((weight.astype(float) @ b).astype(np.int64) * step for b, step in zip(bits, steps))
        left = np.flatnonzero(best.open(query, bound, docs) & (bound > 0))
        left = left[np.argsort(-bound[left], kind="stable")]
        # The most promising ones go first, because they raise the bar for the others.
        for own in np.split(left, [best.score.shape[1]]):
            own = own[best.open(query, bound[own], docs[own])]
            if not len(own):
                continue
            if keys is None:
                of = np.repeat(np.arange(len(docs)), np.diff(read["ends"], prepend=0))
                keys = of * len(read["terms"]) + read["ranks"]
            term, at = np.nonzero((bits[0][:, own] == 1) & (rank[terms] >= 0)[:, None])
            wanted = own[at] * len(read["terms"]) + rank[terms[term]]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            real = keys[place] == wanted
            score = np.zeros(len(own), np.int64)
            np.add.at(score, at[real], weight[term[real]] * _gain(read["times"][place[real]].astype(np.int64), damping[own[at[real]]]))
            best.add(query, score[score > 0], docs[own[score > 0]])


_KINDS = {
    "lengths": np.int64, "slices": np.uint8, "terms": np.uint64, "ends": np.int64, "ranks": np.int32, "times": np.int32,
}


def _query_blocks(queries: DataFrame, most: int) -> Iterator[list]:
    """Rows of (key, text), in lists of about ``most`` characters."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row[1] or "") + 100
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(
    index: DataFrame, queries: DataFrame, key: str = "item_id", text: str = "text", k: int = 20, block_chars: int = 1_000_000
) -> DataFrame:
    """``key``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    With N documents, of n terms each and L in all, a term in df documents weighs
    floor(1000 ln((2N + 2) / (2df + 1))). Found tf times, it adds that weight times
    floor(10**9 tf / (1000 tf + 12m)), with m = 75 + floor(25 n N / L), once for each time that
    the query has it. Only scores above 0 count; equal scores go by the smaller id.

    Queries are read in blocks of about ``block_chars`` characters, and each block goes through
    the whole index once. Every task returns at most ``k`` documents for a query, and they are
    exact, because a document is left out only if its upper bound can't beat ``k`` others. A
    query without terms gives no rows; a repeated one is answered each time."""
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    item = queries.select(F.col(f"`{key}`").alias("item"), F.col(f"`{text}`"))
    kind = item.schema["item"].dataType.simpleString()
    path, answered = new_work_dir(spark, "rankings"), False

    for rows in _query_blocks(item, block_chars) if n_docs else ():
        asked = Queries.of([row[1] for row in rows])
        if not len(asked.terms):
            continue
        found_in = _document_frequencies(index, asked.terms).tolist()
        asked.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) if df else 0 for df in found_in])
        sent = spark.sparkContext.broadcast(asked)

        def find(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = _Best(len(sent.value.own), k)
            for batch in batches:
                for i in range(batch.num_rows):
                    _search_block(batch.slice(i, 1).to_pylist()[0], sent.value, n_docs, n_terms, best)
            query, place = np.nonzero(best.score)
            columns = [query.astype(np.int32), best.doc[query, place], best.score[query, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

        found = index.drop("held", "n_docs", "n_terms").mapInArrow(find, "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        asked_rows = spark.createDataFrame([(row[0], i) for i, row in enumerate(rows)], f"item {kind}, query int")
        top.join(asked_rows, "query").select("item", "rank", "doc_id", "score").write.mode("append").parquet(path)
        answered = True

    schema = f"item {kind}, rank int, doc_id long, score long"
    out = spark.read.schema(schema).parquet(path) if answered else spark.createDataFrame([], schema)
    return out.withColumnRenamed("item", key)
