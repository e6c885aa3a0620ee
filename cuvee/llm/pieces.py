"""SentencePiece encoding by a search over shared prefixes, and decoding."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cuvee.llm import tokens

MODEL_FILE = "piece_bpe_32k.model"
_MARK = "▁"


class Pieces:
    """The pieces of a SentencePiece model of merges, with a space for the word mark.

    A text's pieces are those that the model's merges give: of all neighbours that form
    a piece, the best-ranked pair is joined first, the left one of equals. Characters
    that no piece covers become bytes. A mark that a text itself holds is kept as bytes,
    so that decoding gives it back."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.rank: dict[str, float] = {}
        self.number: dict[str, int] = {}
        self.byte_number: dict[int, int] = {}
        values: list[bytes] = []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i).replace(_MARK, " ")
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_number[value] = i
                values.append(bytes([value]))
            elif model.is_control(i) or model.is_unused(i) or model.is_unknown(i):
                values.append(b"")
            else:
                self.rank[piece], self.number[piece] = -model.get_score(i), i
                values.append(piece.encode())
        self.values = values
        #: Pieces that merges arrive at; only these can be in a result.
        self.reached = {p for p in self.rank if self.merged(p) == [p]}
        #: Ends of pieces: a search from the right stops where no piece ends so.
        self.ends = {p[k:] for p in self.reached for k in range(len(p))}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, merge by merge."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, one: str, other: str) -> bool:
        """Whether the two pieces, side by side, are what merges make of their characters."""
        pair = one, other
        known = self.neighbours.get(pair)
        if known is None:
            if len(self.neighbours) > 500_000:
                self.neighbours.clear()
            known = self.neighbours[pair] = self.merged(one + other) == [one, other]
        return known

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """(word, piece numbers) of distinct words.

        Up to each place of a word exactly one last piece stays apart from the last piece
        before it, so the pieces follow from left to right. Sorted words are a trie walked
        depth-first: what two neighbours share at their start is worked out once."""
        reached, ends, number, apart = self.reached, self.ends, self.number, self._stay_apart
        back, last = [0], ""
        for word in sorted(words):
            same, most = 0, min(len(word), len(last))
            while same < most and word[same] == last[same]:
                same += 1
            del back[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                starts = [end - 1]
                for start in range(end - 2, -1, -1):
                    piece = word[start:end]
                    if piece not in ends:
                        break
                    if piece in reached:
                        starts.append(start)
                while len(starts) > 1:
                    start = starts[-1]
                    if not start or apart(word[back[start] : start], word[start:end]):
                        break
                    starts.pop()
                back.append(starts[-1])
            out, end = [], len(word)
            while end:
                piece = word[back[end] : end]
                if piece in number:
                    out.append(number[piece])
                else:
                    out += [self.byte_number[b] for b in reversed(piece.encode())]
                end = back[end]
            out.reverse()
            yield word, out
            last = word


def model_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _schema(documents: DataFrame, name: str, kind: ArrayType | StringType) -> tuple[list[str], StructType]:
    if name in documents.columns:
        raise ValueError(f"the documents already have a column {name!r}; name another one for the result")
    return documents.columns, StructType([*documents.schema.fields, StructField(name, kind)])


def _marked_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts with the spaces before them, and the number of the first
    word of each text. Every text but an empty one begins with one more space."""
    column = column.fill_null("")
    data, at = tokens.text_bytes(pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise("", column, " ")))
    space = data == tokens.SPACE
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(first)
    offsets = pa.py_buffer(np.append(start, len(data)).astype(np.int64))
    words = pa.Array.from_buffers(pa.large_string(), len(start), [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])
    return words, np.searchsorted(start, at)


def encode(documents: DataFrame, pieces: Pieces, text: str = "text", to: str = "piece_ids", most_words: int = 200_000) -> DataFrame:
    """Add the piece numbers of each whole text; null for null, none for an empty text.

    Pieces do not reach from one word into the next one's mark, so a text's pieces are
    those of its words, and a task splits each distinct word once. It remembers up to
    ``most_words`` words and then starts anew. All rows and columns are kept, repeated
    rows too; a column named ``to`` that is already there is an error."""
    shared = documents.sparkSession.sparkContext.broadcast(pieces)
    names, schema = _schema(documents, to, ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, np.ndarray] = {}
        for batch in tokens.slices(batches, text):
            column = batch.column(text)
            words, first = _marked_words(column)
            coded = words.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if len(known) > most_words:
                known.clear()
            known.update((word, np.array(ids, np.int32)) for word, ids in pieces_of(set(distinct).difference(known)))
            found = [known[word] for word in distinct]
            ends = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
            of_word = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
            each = of_word.take(coded.indices)
            ids = pa.ListArray.from_arrays(
                pa.array(each.offsets.to_numpy()[first]), each.values, mask=column.is_null() if column.null_count else None
            )
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), ids], [*names, to])

    def pieces_of(words: set[str]) -> Iterator[tuple[str, list[int]]]:
        return shared.value.encode_words(words)

    return documents.mapInArrow(run, schema)


def decode(documents: DataFrame, pieces: Pieces, ids: str = "piece_ids", to: str = "decoded") -> DataFrame:
    """Add the text that each array of piece numbers stands for; null for null.

    Numbers that no encoded text gives may form broken characters, which are replaced."""
    values = documents.sparkSession.sparkContext.broadcast(pieces.values)
    names, schema = _schema(documents, to, StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = pa.array(values.value, pa.large_binary())
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                column = batch.column(ids)
                data, at = tokens.text_bytes(value.take(column.flatten()))
                at = at[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0))])]
                data = np.delete(data, at[:-1][np.diff(at) > 0])  # the space before each text
                at = np.concatenate([[0], np.cumsum(np.maximum(np.diff(at) - 1, 0))])
                texts = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(at), pa.py_buffer(data)])
                texts = pc.if_else(column.is_valid(), texts, None)
                try:
                    texts = texts.cast(pa.large_string())
                except pa.ArrowInvalid:
                    texts = pa.array([t if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), texts.cast(pa.string())], [*names, to])

    return documents.mapInArrow(run, schema)
