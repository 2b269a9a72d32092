"""Pack tokenized documents into fixed-length training sequences with little padding.

Harmonic packing: lengths fall into classes of reciprocal capacity, and a
sequence of class k takes k pieces, whatever their exact lengths. Documents are
cut where that saves padding: full sequences first, then the largest class size
that fits, until the rest fills its class's share but for a few tokens.

Every task fills its sequences on its own, so nothing is shuffled and a lost
task is simply run again. It holds at most one open sequence per class; at its
end it joins the pieces of those end to end, which leaves one short sequence.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm.common import read_table
from adlift.llm.tokens import encoder, tokenizer_path

CAPACITY = 1024
END_ID = 0
# Padding, in tokens per piece, that is not worth another cut.
TOLERANCE = 8
# Documents whose pieces are handed on together.
GROUP = 500


@lru_cache(maxsize=1 << 16)
def _cut_rest(rest: int, capacity: int, tolerance: int) -> tuple[int, ...]:
    pieces = []
    while rest:
        share = capacity // rest
        if capacity // share - rest > tolerance:
            pieces.append(capacity // (share + 1))
            rest -= pieces[-1]
        else:
            pieces.append(rest)
            rest = 0
    return tuple(pieces)


def cut_lengths(length: int, capacity: int = CAPACITY, tolerance: int = TOLERANCE) -> list[int]:
    """Lengths of the pieces that a document of ``length`` tokens is cut into."""
    return [capacity] * (length // capacity) + list(_cut_rest(length % capacity, capacity, tolerance))


class HarmonicPacker:
    """Places pieces ``(row, start, ids)`` in sequences numbered from ``first``."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next_id = capacity, first
        self.open: dict[int, list] = {}

    def add(self, row: tuple, start: int, ids: bytes) -> list[tuple]:
        """The placed pieces of the sequence that this piece completes, if it does."""
        share = self.capacity // (len(ids) // 4)
        pieces = self.open.setdefault(share, [])
        pieces.append((row, start, ids))
        return self._place(self.open.pop(share)) if len(pieces) == share else []

    def _place(self, pieces: list) -> list[tuple]:
        placed, offset = [], 0
        for row, start, ids in pieces:
            placed.append((*row, start, len(ids) // 4, ids, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1
        return placed

    def finish(self) -> list[tuple]:
        """The pieces of all incomplete sequences, joined end to end and cut at the capacity."""
        placed, current, room = [], [], self.capacity
        for share in sorted(self.open):
            for row, start, ids in self.open[share]:
                if len(ids) // 4 >= room:
                    placed += self._place([*current, (row, start, ids[: 4 * room])])
                    start, ids, current, room = start + room, ids[4 * room :], [], self.capacity
                if ids:
                    current.append((row, start, ids))
                    room -= len(ids) // 4
        return placed + (self._place(current) if current else [])


def pack(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Pieces of the tokenized documents with their place in a sequence.

    Columns: the key, ``doc_tokens`` (with the end id that closes each
    document), ``start`` (ids of the row's document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset``. Every id of every row lies in exactly one piece; the pieces
    fill a sequence from offset 0 without gaps. A NULL or empty text is its end
    id alone; repeated rows and NULL keys are packed like others; an empty
    table gives no sequences.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long"
    names = ["key", "doc_tokens", "start", "length", "ids", "sequence_id", "offset"]

    def run(batches):
        from pyspark import TaskContext

        encode, packer, key_type = encoder(tokenizer).encode_all, HarmonicPacker(capacity, TaskContext.get().partitionId() << 36), None

        def rows(placed: list) -> pa.RecordBatch:
            kinds = [key_type, *[pa.int64()] * 3, pa.binary(), *[pa.int64()] * 2]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*placed, strict=True), kinds, strict=True)], names=names
            )

        for batch in batches:
            key_type = batch.schema.types[0]
            for at in range(0, batch.num_rows, GROUP):
                part, placed = batch.slice(at, GROUP), []
                for k, found in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                    ids, start = found + end, 0
                    row = (k, len(ids) // 4)
                    for length in cut_lengths(len(ids) // 4, capacity):
                        placed += packer.add(row, start, ids[4 * start : 4 * (start + length)])
                        start += length
                if placed:
                    yield rows(placed)
        if placed := packer.finish():
            yield rows(placed)

    return docs.select(key, text).mapInArrow(run, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of 1024 tokens; ids are given by their checksum."""
    packed = pack(read_table(spark, data_dir, "documents"), tokenizer or tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
