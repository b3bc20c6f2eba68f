"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks that are pre-tokenised in parallel.
In each overlap, a place where both chunks end a pre-token is a place where the
two scans run in step again; the text is divided there, and the pieces are
encoded in parallel, too, with the same result as the whole. From an overlap
without such a place on, the text stays in one piece. Only ids are then joined in
order; decoding joins their bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.storage import written

#: The split pattern that belongs to the rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CHUNK, OVERLAP = 1 << 16, 1 << 10


class ByteEncoder:
    """Encodes and decodes with the ranks of a .tiktoken file, given as its content."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        parsed = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parsed, special_tokens={})
        self.tokens = [b""] * (max(parsed.values()) + 1)
        for token, rank in parsed.items():
            self.tokens[rank] = token

    def __reduce__(self):
        return ByteEncoder, (self.ranks,)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def token_ends(text: str, low: int, high: int) -> list[int]:
    """Places from ``low`` to ``high`` where a pre-token ends that is no white space.

    What follows white space can change how it is divided, so it is no place to cut.
    """
    ends = (m.end() for m in regex.finditer(PATTERN, text))
    return [e for e in ends if low <= e <= high and not text[e - 1].isspace()]


RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def digests(encoder: ByteEncoder, parts: Iterable[np.ndarray]) -> tuple[int, str, str]:
    """Number and digest of the ids in all parts, and digest of the text that they decode to."""
    n, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
    for ids in parts:
        n += len(ids)
        ids_hash.update(ids.tobytes())
        text_hash.update(encoder.decode(ids))
    return n, ids_hash.hexdigest(), text_hash.hexdigest()


def pieces_of(scanned: DataFrame, chunk: int) -> DataFrame:
    """The part of every chunk that counts, and the ``piece`` of its text that it belongs to.

    ``scanned`` has the places of pre-token ends in the first and the last overlap of
    each chunk (``heads``, ``tails``). Each chunk begins ``chunk`` characters after the
    one before it.
    """
    order = Window.partitionBy("row").orderBy("k")
    shared = F.array_min(F.array_intersect(F.transform("tails", lambda e: e - chunk), F.lead("heads").over(order)))
    places = scanned.select("row", "k", shared.alias("cut"), F.lead("k").over(order).isNotNull().alias("goes_on"))
    out_of_step = F.count_if(F.col("goes_on") & F.col("cut").isNull()).over(order)
    places = places.withColumn("cut", F.when(out_of_step == 0, F.col("cut")))
    return places.select("row", "k", F.coalesce(F.lag("cut").over(order), F.lit(0)).alias("first"),
                         F.when(F.col("goes_on"), F.coalesce("cut", F.lit(0)) + chunk).alias("end"),
                         F.count("cut").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("piece"))


def encode_documents(docs: DataFrame, ranks_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode every whole text, decode the ids, and return the digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``. A missing text
    counts as empty and has no ids. Each row is encoded on its own, also when it
    repeats another or has no ``doc_id``; other columns are ignored; an empty
    table gives no rows.
    """
    with open(ranks_path, "rb") as file:
        encoders = docs.sparkSession.sparkContext.broadcast(ByteEncoder(file.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.char_length("text") > chunk + overlap

    def encode(batches):
        for batch in batches:
            found = [digests(encoders.value, [encoders.value.encode(t.as_py())]) for t in batch.column(1)]
            n, ids, text = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    def cut(batches):
        for batch in batches:
            for row, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                parts = [text[at: at + chunk + overlap] for at in range(0, len(text) - overlap, chunk)]
                for k, part in enumerate(parts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row], pa.int64()), pa.array([doc_id], batch.schema.field(1).type), pa.array([k], pa.int32()), pa.array([part])],
                        names=["row", "doc_id", "k", "part"])

    def scan(batches):
        for batch in batches:
            parts = batch.column("part").to_pylist()
            # The last characters may belong to a contraction that goes on after the chunk.
            places = [token_ends(p, 1, len(p) - 3) for p in parts]
            heads = [[e for e in x if e <= overlap] for x in places]
            tails = [[e for e in x if e >= chunk] for x in places]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                names=[*batch.schema.names, "heads", "tails"])

    def encode_piece(table: pa.Table) -> pa.Table:
        table = table.sort_by("k")
        text = "".join(part[first:end] for part, first, end in zip(*(table[c].to_pylist() for c in ("part", "first", "end"))))
        return table.select(["row", "doc_id", "piece"]).slice(0, 1).append_column("ids", [[encoders.value.encode(text).tobytes()]])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        n, ids, text = digests(encoders.value, (np.frombuffer(x.as_py(), "<u4") for x in table["ids"]))
        return pa.table({"doc_id": table["doc_id"].slice(0, 1), "n_tokens": [n], "ids_sha256": [ids],
                         "decoded_sha256": [text]})

    chunks = texts.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        cut, f"row long, doc_id {kind}, k int, part string")
    scanned = written(chunks.repartition("row", "k").mapInArrow(
        scan, f"row long, doc_id {kind}, k int, part string, heads array<int>, tails array<int>"), "chunks")
    encoded = (scanned.drop("heads", "tails").join(pieces_of(scanned, chunk), ["row", "k"]).groupBy("row", "piece")
               .applyInArrow(encode_piece, f"row long, doc_id {kind}, piece long, ids binary"))
    return texts.where(~long).mapInArrow(encode, f"doc_id {kind}, {RESULT}").unionAll(
        encoded.groupBy("row").applyInArrow(join, f"doc_id {kind}, {RESULT}"))
