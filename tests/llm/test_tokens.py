"""Token ids, their files, and packing, against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nimbus.llm import byte_tokens, id_files, packing, word_tokens
from nimbus.llm.storage import new_folder

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, RANKS = f"{FOLDER}/word_bpe_49k.json", f"{FOLDER}/byte_bpe_50k.tiktoken"

# Made-up texts: empty, missing, repeated, odd characters, contractions, special-token look-alikes, very long.
TEXTS = ["", None, "Hello, WORLD! it's 2024", "Hello, WORLD! it's 2024", "  a \n\n b\t", "é İ Σς K \x1c x y",
         "<|endoftext|> a<|endoftext|>b", "don''t ''s 's!'s", "ÀÉß×÷ 12ab34", "日本語 text", "word " * 20_000, "x" * 9_000]


def frame(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 0)],
                                 "doc_id long, text string, start int")


def expected():
    tokenizer = Tokenizer.from_file(WORDS)
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in TEXTS]


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from("aB'stré ,.!\n1<|>")))
def test_word_encoder_equals_the_library(text):
    encoder = _encoder()
    assert encoder.encode(text) == np.array(
        encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _encoder(kept={}):
    if not kept:
        with open(WORDS, encoding="utf-8") as file:
            kept["e"] = word_tokens.WordEncoder(file.read(), remembered=50)
    return kept["e"]


def test_id_files_round_trip(spark):
    ids = expected()
    ids.insert(4, ids[3])
    got = sorted((r.start, r.n_tokens, r.ids_crc32) for r in
                 id_files.store_and_read_documents(frame(spark), WORDS).collect())
    starts = np.cumsum([0, *map(len, ids)])
    assert got == [(int(s), len(x), zlib.crc32(x.tobytes())) for s, x in zip(starts, ids)]
    assert id_files.store_and_read_documents(frame(spark).limit(0), WORDS).count() == 0


def test_keyed_access(spark):
    files = id_files.write_ids(frame(spark), WORDS, new_folder(spark, "ids")).collect()
    ids = expected()
    found = {}
    for file in files:
        shard = id_files.ShardReader(file.path)
        found |= {k: shard.get(k) for k in range(-50, 100) if shard.get(k) is not None}
    assert found.keys() == set(range(len(TEXTS)))
    assert all((found[k] == ids[k]).all() for k in found)


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000)).astype(np.uint64)
    assert sorted(id_files.PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_packing_places_every_token(spark):
    rows = packing.pack_documents(frame(spark), WORDS).collect()
    ids = expected()
    want = Counter()
    for i, x in [*enumerate(ids), (3, ids[3])]:
        for k in range(0, len(x), 4096):
            want[i, k // 4096, k, len(x[k:k + 4096]), zlib.crc32(x[k:k + 4096].tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.pack_documents(frame(spark).limit(0), WORDS).count() == 0


@pytest.mark.parametrize("seed,low,high", [(0, 1, 4096), (1, 1, 300), (2, 1000, 3000), (3, 4096, 4096), (4, 1, 1)])
def test_plans_are_close_to_the_bound(seed, low, high):
    lengths = np.random.default_rng(seed).integers(low, high + 1, 20_000)
    counts = np.bincount(lengths, minlength=4097)
    plan = packing.plan_sequences(counts)
    used = Counter()
    for combination, times in plan:
        assert sum(combination) <= 4096
        for x in combination:
            used[x] += times
    assert used == Counter(lengths.tolist())
    bound = max(-(-int(lengths.sum()) // 4096), int((lengths > 2048).sum()))
    assert sum(times for _, times in plan) <= 1.01 * bound + 1


@pytest.mark.parametrize("chunk,overlap", [(1 << 16, 1 << 10), (50, 20), (7, 5)])
def test_byte_tokens_equal_the_library(spark, chunk, overlap):
    texts = [t for t in TEXTS if len(t or "") < 10_000 or chunk > 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with open(RANKS, "rb") as file:
        encoding: tiktoken.Encoding = byte_tokens.ByteEncoder(file.read()).encoding
    got = {r.doc_id: tuple(r)[1:] for r in byte_tokens.encode_documents(docs, RANKS, chunk, overlap).collect()}
    for i, text in enumerate(texts):
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        assert got[i] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                          hashlib.sha256((text or "").encode()).hexdigest())
    assert byte_tokens.encode_documents(docs.limit(0), RANKS).count() == 0


def test_long_texts_are_encoded_in_several_pieces(spark, monkeypatch):
    """Most pieces hold one chunk; a stretch without a place to cut stays whole with all that follows."""
    sizes, original = [], byte_tokens.pieces_of

    def counted(*args):
        found = original(*args)
        sizes.extend(sorted(r["count"] for r in found.groupBy("row", "piece").count().collect()))
        return found

    monkeypatch.setattr(byte_tokens, "pieces_of", counted)
    docs = spark.createDataFrame([(1, "some words " * 100), (2, "some words " * 20 + "x" * 300 + " and more" * 20)], "doc_id long, text string")
    byte_tokens.encode_documents(docs, RANKS, 100, 20).count()
    assert len(sizes) > 12 and sizes[-1] > 4 and sizes[-2] == 1


def test_id_files_take_the_names_that_spark_uses_for_storage():
    assert id_files.storage_uri("s3a://bucket/a") == "s3://bucket/a"
    assert id_files.storage_uri("file:/tmp/a") == "/tmp/a"
    assert id_files.storage_uri("hdfs://host/a") == "hdfs://host/a"
