"""Store a tokenized corpus as compact binary files, in document order.

A file holds blocks of 256 ids in patched frame-of-reference form: the block's
minimum is subtracted, the rest is packed at the bit width that fits nine ids
in ten, and the few larger ones follow in an exception list. An index of block
starts makes any stretch readable on its own, and a document index says which
ids belong to which document.

Layout: blocks; block starts (unsigned 64-bit, one more than blocks); document
index (Arrow stream of key and number of ids); then the lengths of both indexes
and the number of ids (three unsigned 64-bit). A block: minimum (32-bit), width
and number of exceptions (16-bit each), packed ids, exception positions (8-bit),
exception values (32-bit). All numbers are little-endian.
"""

from __future__ import annotations

import posixpath

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlift.llm.common import read_table
from adlift.llm.tokens import encoder, tokenizer_path
from adlift.session import materialize, run_folder

END_ID = 2
BLOCK = 256
PERCENTILE = 90
# Blocks that are encoded or decoded at once.
GROUP = 4096
# Texts that are tokenized together.
TEXTS = 500


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values at ``width`` bits each, as 64-bit words."""
    lanes = np.ascontiguousarray(values.T)
    words = np.zeros((BLOCK * width // 64, len(values)), np.uint64)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 64)
        words[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(words.T)
    lanes = np.zeros((BLOCK, words.shape[1]), np.uint64)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 64)
        lanes[i] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[i] |= words[word + 1] << np.uint64(64 - shift)
    return lanes.T & np.uint64((1 << width) - 1)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Patched frame-of-reference blocks of the ids; the last one is filled up with its own first id."""
    if not len(ids):
        return []
    full = np.concatenate([ids, np.full(-len(ids) % BLOCK, ids[len(ids) // BLOCK * BLOCK - (len(ids) % BLOCK == 0)], ids.dtype)])
    rows = full.reshape(-1, BLOCK).astype(np.uint64)
    low = rows.min(axis=1)
    rest = rows - low[:, None]
    usual = np.partition(rest, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.frexp(usual.astype(float))[1]
    large = rest >> widths.astype(np.uint64)[:, None] > 0
    count = large.sum(axis=1)
    heads = np.zeros(len(rows), [("low", "<u4"), ("width", "<u2"), ("count", "<u2")])
    heads["low"], heads["width"], heads["count"] = low, widths, count
    blocks: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        packed = _pack(rest[at] & np.uint64((1 << int(width)) - 1), int(width))
        for i, words in zip(at.tolist(), packed, strict=True):
            blocks[i] = heads[i].tobytes() + words.tobytes()
    for i in np.flatnonzero(count).tolist():
        where = np.flatnonzero(large[i])
        blocks[i] += where.astype(np.uint8).tobytes() + rest[i, where].astype("<u4").tobytes()
    return blocks


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    heads = raw[starts[:, None] + np.arange(8)].copy().view([("low", "<u4"), ("width", "<u2"), ("count", "<u2")])[:, 0]
    rows = np.zeros((len(starts), BLOCK), np.uint64)
    for width in np.unique(heads["width"]).tolist():
        at = np.flatnonzero(heads["width"] == width)
        size = BLOCK * width // 8
        rows[at] = _unpack(raw[starts[at, None] + 8 + np.arange(size)].copy().view("<u8").reshape(len(at), -1), width)
    for i in np.flatnonzero(heads["count"]).tolist():
        n, begin = int(heads["count"][i]), int(starts[i]) + 8 + BLOCK * int(heads["width"][i]) // 8
        rows[i, raw[begin : begin + n]] = np.frombuffer(data, "<u4", n, begin + n)
    return (rows + heads["low"][:, None]).astype("<u4").ravel()


class TokenFileWriter:
    """Writes documents' ids to one file; it appears under its name only when complete."""

    def __init__(self, path: str, attempt: int):
        self.store, self.path = fs.FileSystem.from_uri(path)
        self.partial = f"{self.path}.{attempt}.partial"
        self.store.create_dir(posixpath.dirname(self.path), recursive=True)
        self.out = self.store.open_output_stream(self.partial)
        self.starts, self.keys, self.sizes = [0], [], []
        self.held: list[bytes] = []
        self.held_ids = 0

    def add(self, key, ids: bytes) -> None:
        self.keys.append(key)
        self.sizes.append(len(ids) // 4)
        self.held.append(ids)
        self.held_ids += len(ids) // 4
        if self.held_ids >= GROUP * BLOCK:
            self._flush(self.held_ids // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.held), "<u4")
        for at in range(0, n, GROUP * BLOCK):
            blocks = encode_blocks(ids[at : min(n, at + GROUP * BLOCK)])
            self.out.write(b"".join(blocks))
            for block in blocks:
                self.starts.append(self.starts[-1] + len(block))
        self.held, self.held_ids = [ids[n:].tobytes()], len(ids) - n

    def close(self, key_type: pa.DataType) -> None:
        self._flush(self.held_ids)
        index = np.array(self.starts, "<u8").tobytes()
        table = pa.table({"key": pa.array(self.keys, key_type), "n": pa.array(self.sizes, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        docs = sink.getvalue().to_pybytes()
        self.out.write(index + docs + np.array([len(index), len(docs), sum(self.sizes)], "<u8").tobytes())
        self.out.close()
        self.store.move(self.partial, self.path)


def read_token_file(path: str):
    """Each document of a file in order: its key and its ids as little-endian unsigned 32-bit integers."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        size = file.size()
        index_size, docs_size, n = np.frombuffer(file.read_at(24, size - 24), "<u8").tolist()
        docs = pa.ipc.open_stream(file.read_at(docs_size, size - 24 - docs_size)).read_all()
        starts = np.frombuffer(file.read_at(index_size, size - 24 - docs_size - index_size), "<u8").astype(np.int64)
        held, at = b"", 0
        for key, length in zip(docs["key"].to_pylist(), docs["n"].to_pylist(), strict=True):
            parts, have = [held], len(held)
            while have < 4 * length:
                some = starts[at : at + GROUP + 1]
                ids = decode_blocks(file.read_at(int(some[-1] - some[0]), int(some[0])), some[:-1] - some[0])
                parts.append(ids[: n - at * BLOCK].tobytes())
                have += len(parts[-1])
                at += len(some) - 1
            data = b"".join(parts) if len(parts) > 1 else held
            yield key, data[: 4 * length]
            held = data[4 * length :]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Write the documents' ids to files under ``folder`` in ascending order of the key.

    Returns one row per file: ``part`` (files in order), ``path``, ``n_ids``.
    A NULL or empty text is its end id alone; NULL keys come first; repeated
    keys keep all their rows; an empty table writes no file. The folder must be
    one that all executors share.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        from pyspark import TaskContext

        task, writer, key_type = TaskContext.get(), None, None
        encode = encoder(tokenizer).encode_all
        path = f"{folder}/ids-{task.partitionId():06d}.pfor"
        for batch in batches:
            key_type = batch.schema.types[0]
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                for k, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                    writer = writer or TokenFileWriter(path, task.taskAttemptId())
                    writer.add(k, ids + end)
        if writer:
            writer.close(key_type)
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "path": [path], "n_ids": [sum(writer.sizes)]})

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    return materialize(ordered.mapInArrow(run, "part long, path string, n_ids long"), "token-files")


def read_token_files(files: DataFrame, key_type: str = "long") -> DataFrame:
    """The documents in the files: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, size = [], 0
                for key, ids in read_token_file(path):
                    rows.append((key, start, len(ids) // 4, ids))
                    start, size = start + len(ids) // 4, size + len(ids)
                    if size > 1 << 22:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    def batch_of(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(dict(zip(("key", "start", "n_tokens", "ids"), map(list, zip(*rows, strict=True)), strict=True)))

    # One row per file.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(run, f"key {key_type}, start long, n_tokens long, ids binary")


def stored_document_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize the corpus into binary files and report each document as read back from them."""
    folder = folder or run_folder(spark, "token-ids")
    files = write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer or tokenizer_path())
    back = read_token_files(files)
    return back.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
