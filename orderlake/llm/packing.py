"""Packing documents' token ids into sequences of a fixed length with hardly any padding.

Each task packs its documents as they come and keeps a fixed number of open
sequences. A document goes where it leaves the least room. If none has enough, the
fullest is closed; where that would leave more than a little padding, it is filled
with the document's first ids. At the end a task merges its open sequences into full
ones, and the one that remains is merged with those of other tasks.

A null or empty text is just its end id. Every id lies in exactly one piece. Null and
repeated document ids are packed like others.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.encoding import encoded, id_lists, replace_ids, tokenizer_file
from orderlake.llm.tables import read, saved

LENGTH = 2048
OPEN = 64
MAX_PADDING = 8
END_ID = 1
#: Tasks whose last sequences are merged in one task.
MERGED_TASKS = 512
FIELDS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "part", "is_open"]


class Packer:
    """Sequences that are being filled; a piece is (document, start, ids, document's ids in all)."""

    def __init__(self, first_id: int, length: int, n_open: int, max_padding: int) -> None:
        self.next_id, self.length, self.n_open, self.max_padding = first_id, length, n_open, max_padding
        self.open: list[tuple[int, int]] = []  # (room, number), least room first
        self.pieces: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []

    def _close(self, number: int, is_open: bool = False) -> None:
        offset = 0
        for doc, start, ids, total in self.pieces.pop(number):
            self.closed.append((doc, start, ids, total, self.next_id, offset, is_open))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: object, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids) >= self.length:
            self.pieces[-1] = [(doc, start, ids[: self.length], total)]
            self._close(-1)
            start, ids = start + self.length, ids[self.length :]
        if not len(ids):
            return
        at = bisect_left(self.open, (len(ids), -1))
        if at == len(self.open) and len(self.open) == self.n_open:
            room, number = self.open.pop(0)
            if room > self.max_padding:
                self.pieces[number].append((doc, start, ids[:room], total))
                start, ids = start + room, ids[room:]
            self._close(number)
            return self.add(doc, start, ids, total)
        if at == len(self.open):
            room, number = self.length, max(self.pieces, default=0) + 1
            self.pieces[number] = []
        else:
            room, number = self.open.pop(at)
        self.pieces[number].append((doc, start, ids, total))
        if room == len(ids):
            self._close(number)
        else:
            insort(self.open, (room - len(ids), number))

    def finish(self) -> None:
        """Fill the fullest sequences from the emptiest, so that one at most stays open."""
        while len(self.open) > 1:
            room, number = self.open.pop(0)
            other_room, other = self.open.pop()
            doc, start, ids, total = self.pieces[other].pop()
            self.pieces[number].append((doc, start, ids[:room], total))
            if len(ids) > room:
                self.pieces[other].append((doc, start + room, ids[room:], total))
            moved = min(room, len(ids))
            if self.pieces[other]:
                insort(self.open, (other_room + moved, other))
            else:
                del self.pieces[other]
            if room == moved:
                self._close(number)
            else:
                insort(self.open, (room - moved, number))
        for _, number in self.open:
            self._close(number, is_open=True)
        self.open = []

    def batch(self, part: int, doc_type: pa.DataType) -> pa.RecordBatch:
        """The pieces of closed sequences, which are then forgotten."""
        docs, starts, ids, totals, sequences, offsets, is_open = zip(*self.closed, strict=True) if self.closed else ([],) * 7
        at = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])
        longs = (pa.array(x, pa.int64()) for x in (starts, np.diff(at), totals, sequences, offsets, [part] * len(ids)))
        start, length, total, sequence, offset, parts = longs
        lists = id_lists(np.concatenate([np.empty(0, np.int32), *ids]), at)
        self.closed = []
        return pa.RecordBatch.from_arrays([pa.array(docs, doc_type), start, length, lists, total, sequence, offset, parts, pa.array(is_open, pa.bool_())], FIELDS)


def pack(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    length: int = LENGTH,
    n_open: int = OPEN,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset there."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        packer = Packer(part << 32, length, n_open, max_padding)
        for batch in batches:
            for first, ids, at in encoded(batch.column(1), tokenizer, end_id):
                for k, doc in enumerate(batch.column(0)[first : first + len(at) - 1].to_pylist()):
                    # A copy, as an open sequence would else keep all of these ids in memory.
                    packer.add(doc, 0, ids[at[k] : at[k + 1]].copy(), int(at[k + 1] - at[k]))
                yield packer.batch(part, batch.schema.types[0])
        packer.finish()
        if packer.closed:
            yield packer.batch(part, batch.schema.types[0])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        packer = Packer(1 << 62 | part << 32, length, n_open, max_padding)
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["doc_id"], row["start"], np.array(row["ids"], dtype=np.int32), row["doc_tokens"])
            yield packer.batch(part, batch.schema.types[0])
        packer.finish()
        if packer.closed:
            yield packer.batch(part, batch.schema.types[0])

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long, part long, is_open boolean"
    packed = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(fill, schema), "pieces")
    rest = packed.where("is_open")
    merged = rest.repartition(F.floor(F.col("part") / MERGED_TASKS)).sortWithinPartitions("part", "offset").mapInArrow(merge, schema)
    return packed.where("not is_open").union(merged).drop("part", "is_open")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return pieces.mapInArrow(replace_ids, schema)
