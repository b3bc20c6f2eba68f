"""Hashes of the words and word sequences of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Lower-case value of every byte that belongs to a word: ASCII letters and digits, and all of UTF-8's
#: longer characters. Other bytes, at 0, separate words.
WORD_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint64)
WORD_BYTES[65:91] = np.arange(97, 123)

BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; another salt gives an independent hash."""
    x = x + np.uint64((salt + 1) * BASE & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def portions(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into runs of about ``size`` bytes, with the place of each."""
    texts = texts.fill_null("")
    ends = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = int(ends[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield at, texts.slice(at, end - at)
        at = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in the texts, in order, and the first word of each text.

    The second array has one more entry, the number of all words.
    """
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    letters = WORD_BYTES[raw]
    inside = np.concatenate([[False], letters > 0, [False]])
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # A text's first byte starts a word even if the text before it ends with one.
    borders = offsets[(offsets > 0) & (offsets < len(raw))]
    starts[borders] = inside[1:-1][borders]
    ends[borders - 1] = inside[1:-1][borders - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = powers(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * up[:-1], dtype=np.uint64)])
    return mixed((sums[last] - sums[first]) * down[first]), np.searchsorted(first, offsets)


def token_hashes(texts: pa.Array, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every token in the texts, in order, its kind, and the first token of each text.

    A token is a longest run of bytes of one kind; ``kinds`` gives the kind of every
    byte, 0 for those between tokens. The last array has one more entry, the number
    of all tokens.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    found = kinds[raw]
    new = np.ones(len(raw) + 1, bool)
    new[1:-1] = found[1:] != found[:-1]
    new[offsets] = True
    borders = np.flatnonzero(new)
    tokens = found[borders[:-1]] > 0
    first, last = borders[:-1][tokens], borders[1:][tokens]
    up, down = powers(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * up[:-1], dtype=np.uint64)])
    return mixed((sums[last] - sums[first]) * down[first]), found[first], np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``length`` words within a text, and the text it is from.

    A text with fewer words, but at least one, has one run of all its words.
    """
    n = np.diff(firsts)
    texts = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(words)) - firsts[texts]
    whole = place + length <= n[texts]
    short = (place == 0) & (n[texts] < length)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    up, _ = powers(length + 1)
    for i in range(length):
        there = place + i < n[texts]
        runs += np.where(there, padded[i: i + len(words)], np.uint64(0)) * up[i + 1]
    taken = whole | short
    return mixed(runs[taken], 1), texts[taken]
