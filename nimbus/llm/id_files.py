"""Token ids in binary files with a minimal perfect hash index.

A shard file holds the raw ids of its documents one after the other, then an
index. A minimal perfect hash maps each document key to a slot of its own; the
slot holds the document's place and a fingerprint of the key, which exposes keys
that the file does not have. So any document is read in constant time, without
a search and without keeping the keys in memory.

The hash is built in levels: each level has a bit for every key that met no
other key there; the rest move on to the next level. A key's slot is the number
of set bits before its own.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.storage import new_folder, written
from nimbus.llm.word_tokens import shared_encoder

MAGIC = b"IDSHARD1"
FOOTER = "<Q8s"


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of the keys, a different one for each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct 64-bit keys to the slots 0 to n - 1, one each."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes, rest = [], [], keys
        while len(rest):
            size = -(-2 * len(rest) // 64) * 64
            at = (mixed(rest, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size)[at] == 1
            bits = np.zeros(size, np.uint8)
            bits[at[alone]] = 1
            levels.append(np.packbits(bits, bitorder="little").view("<u8"))
            sizes.append(size)
            rest = rest[~alone]
        return cls(np.concatenate(levels) if levels else np.zeros(0, "<u8"), np.array(sizes, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some of the keys that were not given to ``of``."""
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self.starts[level] + (mixed(keys[rest], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[rest[hit]] = (self.before[at >> 6] + below)[hit]
            rest = rest[~hit]
            if not len(rest):
                break
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def storage_uri(path: str) -> str:
    """``path`` as pyarrow names it: Spark's ``s3a`` and ``s3n`` are ``s3``, a local file has no scheme."""
    return re.sub("^s3[an]://", "s3://", re.sub("^file:/(?!/)", "/", path))


def filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system that holds ``path``, which may be a URI, and the path in it."""
    return pa.fs.FileSystem.from_uri(storage_uri(path))


class ShardWriter:
    """Writes one shard file; ``add`` takes documents in the order they are stored."""

    def __init__(self, path: str, id_type: str):
        fs, inner = filesystem(path)
        fs.create_dir(inner.rpartition("/")[0], recursive=True)
        self.file = fs.open_output_stream(inner, buffer_size=1 << 20)
        self.id_type, self.keys, self.lengths = id_type, [], []

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.file.write(ids.astype(self.id_type).tobytes())
        self.keys.append(key)
        self.lengths.append(len(ids))

    def close(self) -> None:
        offsets = np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int64)
        known = np.array([k is not None for k in self.keys], bool)
        keys = np.array([k or 0 for k in self.keys], np.int64)
        places = np.flatnonzero(known)
        distinct, first = np.unique(keys[places], return_index=True)
        hashed = PerfectHash.of(distinct.astype(np.uint64))
        slots = hashed.slots(distinct.astype(np.uint64))
        place, prints = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.uint32)
        place[slots], prints[slots] = places[first], fingerprints(distinct)
        index = io.BytesIO()
        np.savez(index, offsets=offsets, keys=keys, known=known, words=hashed.words, sizes=hashed.sizes,
                 place=place, prints=prints, id_type=np.array(self.id_type))
        at = int(offsets[-1]) * np.dtype(self.id_type).itemsize
        self.file.write(index.getvalue() + struct.pack(FOOTER, at, MAGIC))
        self.file.close()


class ShardReader:
    """Reads documents of one shard file by key or by place."""

    def __init__(self, path: str):
        fs, inner = filesystem(path)
        self.file = fs.open_input_file(inner)
        size, footer = self.file.size(), struct.calcsize(FOOTER)
        at, magic = struct.unpack(FOOTER, self.file.read_at(footer, size - footer))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token-id shard, or was not finished")
        index = np.load(io.BytesIO(self.file.read_at(size - footer - at, at)))
        self.offsets, self.keys, self.known = index["offsets"], index["keys"], index["known"]
        self.place, self.prints, self.id_type = index["place"], index["prints"], np.dtype(str(index["id_type"]))
        self.hashed = PerfectHash(index["words"], index["sizes"])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where the documents with these keys stand; -1 for keys not in the file."""
        slots = self.hashed.slots(keys.astype(np.uint64))
        if not len(self.place):
            return slots
        right = (slots >= 0) & (self.prints[slots] == fingerprints(keys))
        return np.where(right, self.place[slots], -1)

    def ids(self, place: int) -> np.ndarray:
        start, end = self.offsets[place], self.offsets[place + 1]
        width = self.id_type.itemsize
        return np.frombuffer(self.file.read_at(int(end - start) * width, int(start) * width), self.id_type)

    def get(self, key: int) -> np.ndarray | None:
        place = int(self.places(np.array([key], np.int64))[0])
        return None if place < 0 else self.ids(place)


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode whole texts and write them to shard files in ascending ``doc_id`` order.

    Returns one row per file: ``shard, path, first_key, last_key, n_docs, n_ids,
    start``, where ``start`` counts the ids in all files before it. A task that
    is repeated writes a new file; only files of finished tasks are listed.
    """
    end = np.array([end_id], "<u4").tobytes()
    encoders = shared_encoder(docs.sparkSession, tokenizer)

    def write(batches):
        encoder, writer, total = encoders.value, None, 0
        for batch in batches:
            if writer is None and batch.num_rows:
                path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids"
                writer = ShardWriter(path, "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode(text.as_py()) + end, "<u4")
                writer.add(key, ids)
                total += len(ids)
        if writer is not None:
            writer.close()
            known = [k for k in (writer.keys[0], writer.keys[-1]) if k is not None] or [None]
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "path": path, "first_key": known[0],
                "last_key": known[-1], "n_docs": len(writer.keys), "n_ids": total}],
                schema=pa.schema([("shard", pa.int32()), ("path", pa.string()), ("first_key", pa.int64()),
                                  ("last_key", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    files = written(ordered.mapInArrow(
        write, "shard int, path string, first_key long, last_key long, n_docs long, n_ids long"), "id-files")
    # One row per file, so a single ordered pass over them is small.
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    return files.withColumn("start", before)


def read_ids(files: DataFrame) -> DataFrame:
    """Look up every document of the listed files by its key and digest its ids.

    Returns ``doc_id, start, n_tokens, ids_crc32``.
    """

    def read(batches):
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                shard = ShardReader(path)
                n = len(shard.keys)
                places = np.where(shard.known, shard.places(shard.keys), np.arange(n))
                # A key that occurs again leads to its first document; the others are read by place.
                again = places != np.arange(n)
                again[again] = shard.keys[places[again]] == shard.keys[again]
                places = np.where(again, np.arange(n), places)
                sums = [zlib.crc32(shard.ids(p).astype("<u4").tobytes()) for p in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys, mask=~shard.known), pa.array(base + shard.offsets[places]),
                     pa.array(np.diff(shard.offsets)[places]), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row stands for a whole file; a fixed number of partitions keeps one file per task.
    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_and_read_documents(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the ids of all documents, read the files back and describe what they hold.

    A missing or empty text is stored as the end id alone. Rows without
    ``doc_id`` come first and, like rows that repeat a ``doc_id``, are read by
    place. Other columns are ignored; an empty table gives no rows.
    """
    folder = new_folder(docs.sparkSession, "ids")
    return read_ids(write_ids(docs, tokenizer, folder, end_id))
