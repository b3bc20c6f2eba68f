"""Token ids of whole texts by a tokenizer that drops white space.

Such a tokenizer encodes every word on its own, so a word's ids can be
remembered. That makes encoding several times faster than passing whole texts,
with the same ids.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

# Words of printable ASCII and composed Latin-1 letters: normalising them is plain lower-casing.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
# The tokenizer's own split pattern, restricted to those characters.
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class WordEncoder(dict):
    """Maps a word to its ids, packed as little-endian unsigned 32-bit integers.

    At most ``remembered`` words are held; then the memory is emptied and fills
    anew, which changes the speed only.
    """

    def __init__(self, definition: str, remembered: int = 300_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.remembered = remembered

    def __reduce__(self):
        return WordEncoder, (self.definition, self.remembered)

    def __missing__(self, word: str) -> bytes:
        if "<|" not in word and _PLAIN.fullmatch(word):
            parts = _PARTS.findall(word.lower())
            if len(parts) == 1:
                ids = self._part(parts[0])
            else:
                ids = b"".join([self[p] for p in parts])
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        if not part.isascii():
            part = self.bytes_as_letters.pre_tokenize_str(part)[0][0]
        return np.array([t.id for t in self.model.tokenize(part)], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; a missing text counts as empty."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def shared_encoder(spark: SparkSession, path: str) -> Broadcast:
    """The encoder for a tokenizer file that the driver reads.

    A broadcast value is built once in each Python worker and stays there between
    tasks, with the words it remembers.
    """
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(WordEncoder(file.read()))
