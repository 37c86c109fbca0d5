"""Token files: all ids of a run of documents in one array, with Elias-Fano encoded boundaries.

A file holds, in this order, the ids as little-endian unsigned integers (16 bits if the vocabulary
allows, else 32), the ends of the documents and the document ids, both as Elias-Fano sequences, and a
footer with the lengths of the parts.  An Elias-Fano sequence keeps the low bits of ascending numbers
packed and their high bits in unary, about two bits a number more than the low ones; the places of
every 512th one-bit let ``select`` find a single boundary without decoding the others.

Documents are written in ascending order of their ids, one file per range of ids.  A file's name holds
the task attempt that wrote it, and only files named in the table of files count, so a repeated or
lost attempt does no harm.

Odd input: NULL ids come first; documents with the same id stand side by side; a NULL or empty text
holds the end token alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.hashing import blocks
from creditlake.llm.texts import documents, stored
from creditlake.llm.tokenizing import read_local, shared_pieces
from creditlake.workspace import new_work_dir

EVERY = 512
END = 2
#: Ids decoded at once when a file is read.
READ_IDS = 1 << 22

Batches = Iterator[pa.RecordBatch]


@dataclass
class EliasFano:
    """An ascending sequence of whole numbers from 0."""

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        v = np.asarray(values, dtype=np.uint64)
        n = len(v)
        low_bits = max(0, (int(v[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((v[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (v >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), ones[::EVERY].astype("<u8"))

    def _value(self, i: np.ndarray, ones: np.ndarray) -> np.ndarray:
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return ((ones - i) << self.low_bits) + low

    def select(self, i: int) -> int:
        """The number at place ``i``, from one stretch of the high bits."""
        start = int(self.samples[i // EVERY])
        seen, byte = i - i % EVERY, start >> 3
        skip = start & 7
        while True:
            part = np.flatnonzero(np.unpackbits(self.high[byte : byte + 256], bitorder="little")[skip:]) + skip
            if seen + len(part) > i:
                return int(self._value(np.array([i]), np.array([8 * byte + part[i - seen]]))[0])
            seen, byte, skip = seen + len(part), byte + 256, 0

    def decode(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return np.concatenate([self._value(np.arange(a, min(a + READ_IDS, self.n)), ones[a : a + READ_IDS]) for a in range(0, self.n, READ_IDS)] or [ones])

    def to_bytes(self) -> bytes:
        parts = [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        return np.array([self.n, self.low_bits, *map(len, parts)], dtype="<u8").tobytes() + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, a, b, _ = (int(x) for x in np.frombuffer(data, "<u8", 5))
        return cls(n, low_bits, np.frombuffer(data, np.uint8, a, 40), np.frombuffer(data, np.uint8, b, 40 + a), np.frombuffer(data, "<u8", offset=40 + a + b))


def id_type(tokenizer) -> str:
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def packed(tokenizer, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Every piece's ids as a file holds them."""
    ids = ids.astype(id_type(tokenizer))
    data, cuts = ids.tobytes(), (starts * ids.itemsize).tolist()
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END) -> DataFrame:
    """Writes the files and returns the stored table of them: ``part, path, n_docs, n_ids``."""
    model = docs.sparkSession.sparkContext.broadcast(read_local(tokenizer))

    def write(batches: Batches) -> Batches:
        task = TaskContext.get()
        ends, ids, nulls, total, out = [], [], 0, 0, None
        for block in blocks(batches, "text"):
            if out is None:
                pieces = shared_pieces(model.value, packed)
                kind = id_type(pieces.tokenizer)
                last, width = np.array([end], dtype=kind).tobytes(), np.dtype(kind).itemsize
                files, base = pa.fs.FileSystem.from_uri(folder)
                files.create_dir(base)
                path = f"{base}/part-{task.partitionId():06d}-{task.taskAttemptId()}.ids"
                out = files.open_output_stream(path)
            sizes = []
            for stretches in pieces.each(block.column("text").fill_null("").to_pylist()):
                size = len(last)
                for values in stretches:
                    size += out.write(b"".join(values))
                out.write(last)
                sizes.append(size // width)
            ends.append(total + np.cumsum(sizes))
            total = int(ends[-1][-1])
            nulls += block.column("doc_id").null_count
            ids.append(block.column("doc_id").drop_null().to_numpy())
        if out is None:
            return
        known = np.concatenate(ids)
        least = int(known[0]) if len(known) else 0
        boundaries, names = EliasFano.encode(np.concatenate(ends)).to_bytes(), EliasFano.encode(known - least).to_bytes()
        out.write(boundaries + names + np.array([width, total, len(boundaries), len(names), nulls, least], dtype="<i8").tobytes())
        out.close()
        n_docs = nulls + len(known)
        yield pa.record_batch({"part": pa.array([task.partitionId()], pa.int64()), "path": [path], "n_docs": pa.array([n_docs], pa.int64()), "n_ids": pa.array([total], pa.int64())})

    ordered = docs.select(docs["doc_id"].cast("long"), docs["text"]).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-file-table")


def read_token_files(table: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files alone; start counts ids over all files."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = table.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Batches) -> Batches:
        files, _ = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                with files.open_input_file(path) as f:
                    size = f.size()
                    width, total, a, b, nulls, least = (int(x) for x in np.frombuffer(f.read_at(48, size - 48), "<i8"))
                    ends = EliasFano.from_bytes(f.read_at(a, width * total)).decode()
                    names = EliasFano.from_bytes(f.read_at(b, width * total + a)).decode() + least
                    starts = np.concatenate(([0], ends[:-1]))
                    i = 0
                    while i < len(ends):
                        k = max(i + 1, int(np.searchsorted(ends, starts[i] + READ_IDS, side="right")))
                        ids = np.frombuffer(f.read_at(width * int(ends[k - 1] - starts[i]), width * int(starts[i])), f"<u{width}").astype("<u4")
                        sums = [zlib.crc32(ids[s - starts[i] : e - starts[i]]) for s, e in zip(starts[i:k], ends[i:k])]
                        doc_id = [int(names[j - nulls]) if j >= nulls else None for j in range(i, k)]
                        yield pa.record_batch({"doc_id": pa.array(doc_id, pa.int64()), "start": base + starts[i:k], "n_tokens": ends[i:k] - starts[i:k], "ids_crc32": pa.array(sums, pa.int64())})
                        i = k

    spread = placed.select("path", "base").repartition(max(1, table.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system named, as pyarrow needs it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return full if "://" in full else full.replace(":/", ":///", 1)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written for the corpus."""
    folder = qualified(spark, new_work_dir(spark, "token-files"))
    table = write_token_files(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_token_files(table, folder)
