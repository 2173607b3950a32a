"""Packs tokenized documents into training sequences of one fixed length.

Harmonic packing: a piece of class k is at most 1/k of the capacity, and a bin
of class k takes exactly k pieces.  A bin is full by count alone, so every
worker fills its own bins without looking at any other.  Documents may be cut,
so lengths that would leave a class's bins partly empty give up a piece of
exactly 1/(k+1) of the capacity first, until little is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.llm import tokens

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Share of a bin that a class may leave empty before a length is cut instead.
MAX_LOSS = 0.02
ROWS_PER_BATCH = 4_000


def cut(length: int, capacity: int = CAPACITY, max_loss: float = MAX_LOSS) -> list[tuple[int, int]]:
    """(piece length, pieces per bin) in document order, together ``length`` tokens."""
    pieces = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        per_bin = capacity // rest
        piece = rest
        if capacity - per_bin * rest > max_loss * capacity:
            per_bin += 1
            piece = capacity // per_bin
        pieces.append((piece, per_bin))
        rest -= piece
    return pieces


class Bins:
    """One worker's open bins by class, and its finished sequences.

    A piece is (document id, start, ids, tokens of the document).
    """

    def __init__(self, first_sequence: int, capacity: int):
        self.next_sequence = first_sequence
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = {}

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        for length, per_bin in cut(total, self.capacity):
            pieces = self.open.setdefault(per_bin, [])
            pieces.append((doc_id, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(pieces) == per_bin:
                yield from self._close(self.open.pop(per_bin))

    def finish(self) -> Iterator[tuple]:
        """Joins what is left of all classes, cutting pieces where a sequence is full; only the last one has a gap."""
        sequence, room = [], self.capacity
        for doc_id, start, ids, total in (p for k in sorted(self.open) for p in self.open[k]):
            while ids:
                head, ids = ids[: 4 * room], ids[4 * room :]
                sequence.append((doc_id, start, head, total))
                start += len(head) // 4
                room -= len(head) // 4
                if not room:
                    yield from self._close(sequence)
                    sequence, room = [], self.capacity
        if sequence:
            yield from self._close(sequence)
        self.open = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.next_sequence, offset, ids
            offset += len(ids) // 4
        self.next_sequence += 1


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY,
                   with_ids: bool = False, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document, placed in a sequence of at most ``capacity`` tokens.

    Columns: the id, ``start`` (the document's tokens before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence; ``with_ids`` adds the piece's ids as ``ids``,
    little-endian unsigned 32-bit.  Each document ends with the id 1, so a null
    or empty text is one token.  Other columns are ignored and repeated rows are
    packed each.  There is no shuffle: each input partition fills its own
    sequences and leaves at most one of them partly empty.
    """
    vocabulary = tokens.read_vocabulary(tokenizer_dir)
    id_field = docs.select(id_column).schema[0]
    ddl = (f"`{id_column}` {id_field.dataType.simpleString()}, start long, length long, ids_crc32 long, "
           "doc_tokens long, sequence_id long, offset long") + ", ids binary" * with_ids
    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.word_encoder(vocabulary)
        bins = Bins(TaskContext.get().partitionId() << 33, capacity)
        id_type = pa.null()

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))[: len(names)]
            types = [id_type, *[pa.int64()] * 6, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        rows: list[tuple] = []
        for part in batches:
            id_type = part.column(0).type
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                rows += bins.add(doc_id, encoder.encode(text.as_py() or "") + end)
                if len(rows) >= ROWS_PER_BATCH:
                    yield batch(rows)
                    rows = []
        rows += bins.finish()
        if rows:
            yield batch(rows)

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pack, ddl)
