"""Exact removal of repeated byte strings by prefix-free parsing.

Texts are cut into phrases where a rolling hash triggers. Neighbouring phrases overlap by
one byte less than the length of a repeat, so the start of every suffix that matters lies
in one phrase, and the order of the corpus's suffixes up to that length follows from the
dictionary of distinct phrases and the places where the parse has them. A repeated text
costs one dictionary phrase for each stretch, not one entry for each byte."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.llm import tokens
from cuvee.llm.repeats import BitTable, starts_within, window_minima
from cuvee.llm.storage import stored

LENGTH = 100
TRIGGER = 32
SLICE_BYTES = 1 << 20


class Phrases:
    """The phrases of many texts, which lie in ``data`` at the offsets ``at``. Phrase i holds the starts ``first[i]`` to ``last[i]``
    of strings of ``length`` bytes; ``anchor[i]`` is the hash of its trigger, the
    ``trigger`` bytes with the smallest hash in each of these strings."""

    def __init__(self, data: np.ndarray, at: np.ndarray, length: int, trigger: int) -> None:
        self.data, self.at, self.length = data, at, length
        self.hashes = tokens.SpanHashes(data)
        ends = np.minimum(np.arange(len(data)) + trigger, len(data))
        rolling = self.hashes.of(np.arange(len(data)), ends)
        starts = starts_within(self.at, length)
        where = window_minima(rolling, length - trigger + 1)[starts] if len(starts) else starts
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(where) != 0) | (np.diff(starts) != 1)
        begin = np.flatnonzero(new)
        self.first = starts[begin]
        self.last = starts[np.append(begin[1:], len(starts)) - 1] if len(begin) else self.first
        self.place = where[begin]
        self.anchor = rolling[self.place]
        self.row = np.searchsorted(self.at, self.first, side="right") - 1

    def contents(self) -> np.ndarray:
        return self.hashes.of(self.first, self.last + self.length)


def _phrases(batches: Iterator[pa.RecordBatch], length: int, trigger: int, most: int | None = None) -> Iterator[tuple[Phrases, np.ndarray, np.ndarray]]:
    """The phrases of about ``most`` bytes of text at a time, with the id of each
    phrase's text and the phrase's place in it.

    A longer text is taken in parts that overlap by one byte less than ``length``, so that
    each string lies in exactly one. Phrases end at a part's end; strings that other texts
    have in a longer phrase are then found by their suffixes."""
    most = most or SLICE_BYTES
    for batch in batches:
        data, at = tokens.text_bytes(batch.column("text"))
        ids, row = batch.column("id").to_numpy(), 0
        while row < len(ids):
            end = max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1)
            first, size = int(at[row]), int(at[end] - at[row])
            for base in range(0, max(size - length + 1, 1), most):
                last = min(base + most + length - 1, size)
                offsets = at[row : end + 1] - first if size <= most else np.array([0, last - base])
                found = Phrases(data[first + base : first + last], offsets, length, trigger)
                yield found, ids[row:end][found.row], found.first - found.at[found.row] + base
            row = end


def _scan(documents: DataFrame, length: int, trigger: int, schema: str, rows: Callable) -> DataFrame:
    """Apply ``rows`` (phrases, their ids and places -> columns) to the documents slice by slice."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _phrases(batches, length, trigger):
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in rows(*found)], names)

    return documents.mapInArrow(run, schema)


def repeated_spans(documents: DataFrame, length: int = LENGTH, trigger: int = TRIGGER) -> DataFrame:
    """``id``, ``first`` and ``last``: starts of strings of ``length`` bytes that also
    start earlier, in a text with a smaller id or further ahead in the same one."""
    spark = documents.sparkSession

    def anchors(found: Phrases, ids: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        return list(np.unique(found.anchor, return_counts=True))

    counted = _scan(documents, length, trigger, "anchor long, n long", anchors)
    repeated = counted.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    anchor_table = spark.sparkContext.broadcast(BitTable(repeated, 28))

    def parse(found: Phrases, ids: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        some = anchor_table.value.has(found.anchor)
        return [found.anchor[some], found.contents()[some], ids[some], places[some], (found.last - found.first)[some]]

    # The parse, without phrases whose trigger occurs once: none of their strings is repeated.
    found = _scan(documents, length, trigger, "anchor long, phrase long, id long, first long, more long", parse)
    place = F.struct("id", "first")
    # One shuffle brings together the phrases with one trigger, and so also equal phrases.
    near, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "phrase")
    parsed = found.repartition("anchor").sortWithinPartitions("anchor", "phrase").select(
        "*", F.min(place).over(same).alias("of"), (F.min("phrase").over(near) != F.max("phrase").over(near)).alias("mixed")
    )
    parsed = stored(parsed.select("anchor", "phrase", "id", "first", "more", (place != F.col("of")).alias("again"), "mixed"), "parse")
    later = parsed.where("again")
    # Different phrases with one trigger can share strings; only their suffixes are compared.
    dictionary = parsed.where("mixed and not again")
    mixed_table = spark.sparkContext.broadcast(BitTable(dictionary.select("anchor"), 26))
    # One number for a phrase at its first place, so that its later copies are not taken up again.
    entry = F.col("phrase").bitwiseXOR(F.shiftleft("id", 32)).bitwiseXOR(F.col("first"))
    phrase_table = spark.sparkContext.broadcast(BitTable(dictionary.select(entry.alias("entry")), 26))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, ids, places in _phrases(batches, length, trigger):
            entry = found.contents() ^ (ids.astype(np.uint64) << np.uint64(32)) ^ places.astype(np.uint64)
            rows = []
            for k in np.flatnonzero(phrase_table.value.has(entry) & mixed_table.value.has(found.anchor)):
                content = found.data[found.first[k] : found.last[k] + length].tobytes()
                rows.append((int(found.anchor[k].view(np.int64)), ids[k], places[k], content))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], ["anchor", "id", "first", "content"])

    # Equal strings have the same trigger. The dictionary's bytes are shuffled, and only behind
    # the shuffle become a row for each suffix.
    each = documents.mapInArrow(suffixes, "anchor long, id long, first long, content binary").repartition("anchor")
    count = F.length("content") - length
    each = each.select("*", F.explode(F.sequence(F.lit(0), count)).alias("k"))
    string = F.expr(f"substring(content, k + 1, {length})")
    each = each.select(
        "anchor", "id", (F.col("first") + F.col("k")).alias("first"), F.xxhash64(string).alias("one"), F.xxhash64(F.lit(1), string).alias("two")
    )
    same = Window.partitionBy("anchor", "one", "two")
    again = each.withColumn("least", F.min(place).over(same)).where(place != F.col("least"))
    return later.select("id", "first", (F.col("first") + F.col("more")).alias("last")).union(again.select("id", "first", "first"))


def _covered(spans: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal (start, end) runs of bytes that strings at the given starts cover."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(map(tuple, spans.tolist())):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last + length))
        else:
            out.append((first, last + length))
    return out


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, trigger: int = TRIGGER) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes) of every text.

    Removed is each byte covered by a string of ``length`` bytes that also starts
    earlier in the corpus, judged on the texts as they came in. Keys are unique whole
    numbers; rows without one are left whole and removed from nobody else. Null is an
    empty text. Repeats never reach across texts."""
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    spans = repeated_spans(rows.where("id is not null"), length, trigger)
    # A text's spans are at most as many as its bytes.
    spans = spans.groupBy(F.col("id").alias("_id")).agg(F.flatten(F.collect_list(F.array("first", "last"))).alias("spans"))
    joined = rows.join(spans, F.col("id") == F.col("_id"), "left").select("id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, "text"):
            out = []
            for id_, body, own in zip(*(batch.column(c) for c in ("id", "text", "spans")), strict=True):
                data = (body.as_py() or "").encode()
                runs = _covered(own.values.to_numpy().reshape(-1, 2), length) if own.is_valid else []
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((id_.as_py(), len(data), len(data) - len(kept), len(runs), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 4 + [pa.binary()], strict=True)],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    done = joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("id", key)
